import hashlib
import io
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark import TaskContext

from tests.llm.corpus import generate_text, with_conflicting_columns
from tillhouse.llm import warc
from tillhouse.llm.seekable import SeekableReader, SeekableWriter

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURE_TIME = datetime(2024, 5, 1, tzinfo=UTC)
SMALL_FRAME_LAYOUT = warc.ArchiveLayout(frame_bytes=4000, bundle_bytes=6000)

# Synthetic pages. 500 two-byte characters just meet the minimum payload size for a revisit record.
ROWS = [
    *(
        (page_id, f"https://example.com/{page_id}", generate_text(page_id))
        for page_id in range(40)
    ),
    *(
        (page_id, f"https://example.com/copy/{page_id}", "é" * 500)
        for page_id in (50, 52, 51)
    ),
    *((page_id, "https://example.com/small", "x" * 999) for page_id in (60, 61)),
    (70, None, None),
    (
        71,
        "https://example.com/a b\r\nWARC-Type: revisit",
        "WARC/1.1\r\n\r\nContent-Length: 1\r\n\r\n",
    ),
    (72, "https://example.com/long", generate_text(72, 200_000)),
    (73, "https://example.com/twice", "y" * 2000),
    (73, "https://example.com/twice", "y" * 2000),
    (None, "https://example.com/no-id", "y" * 2000),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "with space"
    pages_df = with_conflicting_columns(
        spark.createDataFrame(ROWS, PAGE_SCHEMA)
    ).selectExpr("*", "1 AS payload", "2 AS content")
    warc.write_archive(
        pages_df, str(archive_dir), CAPTURE_TIME, layout=SMALL_FRAME_LAYOUT
    )
    return archive_dir


def test_all_payloads_round_trip(spark, archive):
    records = warc.resolve_revisits(
        warc.read_records(spark, str(archive)), "payload"
    ).collect()
    expected = [(page_id, (html or "").encode()) for page_id, _, html in ROWS]
    assert sorted(
        ((row.page_id, bytes(row.payload)) for row in records), key=str
    ) == sorted(expected, key=str)
    assert all(
        row.payload_digest == hashlib.sha1(row.payload).hexdigest() for row in records
    )
    revisits = {
        row.page_id: row.original_page_id
        for row in records
        if row.record_type == "revisit"
    }
    assert revisits == {50: 52, 51: 52, None: 73}
    urls = {row.page_id: row.url for row in records}
    assert (urls[70], urls[71]) == (
        "about:blank",
        "https://example.com/a%20b%0D%0AWARC-Type:%20revisit",
    )


def test_bundles_are_valid_zstandard_and_index_offsets_locate_records(spark, archive):
    index = warc.read_index(spark, str(archive)).collect()
    assert len({row.bundle for row in index}) > 1 and any(
        row.frame and row.offset for row in index
    )
    for row in index:
        compressed = (archive / "bundles" / row.bundle).read_bytes()
        reader = SeekableReader(io.BytesIO(compressed))
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(compressed, read_across_frames=True)
            .read()
        )
        assert decompressed == b"".join(map(reader.frame, range(len(reader))))
        record = reader.frame(row.frame)[row.offset : row.offset + row.length]
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and f"WARC-Record-ID: {row.record_id}".encode() in record
        )


def test_reads_single_record_by_id(spark, archive):
    record_ids_df = (
        warc.read_records(spark, str(archive))
        .filter("page_id = 17")
        .select("record_id")
    )
    (record,) = warc.read_records(spark, str(archive), record_ids_df).collect()
    assert bytes(record.payload) == generate_text(17).encode()


def test_task_retry_does_not_lose_or_duplicate_records(spark, tmp_path, monkeypatch):
    original_write_bundles = warc._write_bundles

    def fail_on_first_attempt(*args):
        for i, locations in enumerate(original_write_bundles(*args)):
            if i == 2 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("planned loss")
            yield locations

    monkeypatch.setattr(warc, "_write_bundles", fail_on_first_attempt)
    warc.write_archive(
        spark.createDataFrame(ROWS[:40], PAGE_SCHEMA),
        str(tmp_path),
        CAPTURE_TIME,
        layout=SMALL_FRAME_LAYOUT,
    )
    indexed_bundle_count = (
        warc.read_index(spark, str(tmp_path)).select("bundle").distinct().count()
    )
    assert len(list((tmp_path / "bundles").iterdir())) > indexed_bundle_count
    assert sorted(
        row.page_id for row in warc.read_records(spark, str(tmp_path)).collect()
    ) == list(range(40))


def test_empty_input_writes_empty_archive_and_overwrite_fails(spark, tmp_path):
    warc.write_archive(
        spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path), CAPTURE_TIME
    )
    assert warc.resolve_revisits(
        warc.read_records(spark, str(tmp_path)), "payload"
    ).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        warc.write_archive(
            spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path), CAPTURE_TIME
        )


def test_corruption_is_isolated_to_one_frame():
    sink = io.BytesIO()
    writer = SeekableWriter(sink, frame_bytes=100, level=3)
    assert [writer.add(bytes([i]) * 40) for i in range(3)] == [(0, 0), (0, 40), (1, 0)]
    writer.finish()
    # Deliberately corrupt one byte in the first frame.
    corrupted = bytearray(sink.getvalue())
    corrupted[12] ^= 0xFF
    reader = SeekableReader(io.BytesIO(corrupted))
    assert reader.frame(1) == bytes([2]) * 40
    with pytest.raises(ValueError, match="damaged"):
        reader.frame(0)
    for truncated in (sink.getvalue()[:-1], sink.getvalue()[1:], b""):
        with pytest.raises(ValueError, match="seek table"):
            SeekableReader(io.BytesIO(truncated))
