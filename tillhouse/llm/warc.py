"""Web archives stored as seekable Zstandard bundles, with an index mapping record ids to frame offsets.

An archive is a directory. `bundles` holds WARC 1.1 files, and the Parquet table `index` stores each record's bundle,
frame and offset within the frame. Every task attempt writes uniquely named bundles, which become part of the archive
only when Spark commits the index. An executor failure can therefore leave an orphan file, but never a missing or
duplicate record. Bundles are opened with `pyarrow.fs`, which supports local mounts, HDFS and common object stores.
"""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    encode,
    first,
    length,
    regexp_replace,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.files import HadoopFolder
from tillhouse.llm.frames import hash_join_narrow
from tillhouse.llm.seekable import SeekableReader, SeekableWriter
from tillhouse.llm.words import null_to_empty
from tillhouse.operators.joins import lookup_join
from tillhouse.session import stored

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DEFAULT_URL = "about:blank"
BATCH_BYTES = 8 << 20
TASK_BYTES = 32 << 20

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Size and compression settings. Larger frames compress better; smaller ones make single-record reads cheaper."""

    frame_bytes: int = 1 << 20
    bundle_bytes: int = 1 << 30
    level: int = 6


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    revisit_bytes: int = 1000,
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new archive.

    The payload is the UTF-8 encoded HTML. Payloads of at least `revisit_bytes` are deduplicated: the page with the
    largest id becomes the response record, and the others become revisit records without a payload. Duplicates are
    found by aggregating digests rather than payloads, so a heavily duplicated page does not cause task skew.

    Null HTML becomes an empty payload, a null URL becomes `about:blank`, and extra columns are ignored. Duplicate rows
    each get a record with the same record id. Pages with a null id are also archived, and their id sorts lowest.
    Empty input produces an empty index. The write fails if `folder` already contains an index.
    """
    payload = encode(null_to_empty("html"), "UTF-8")
    pages = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    pages = pages.withColumn("content", sha2("payload", 256)).withColumn(
        "record_id", _record_id()
    )
    large_pages = stored(
        pages.filter(length("payload") >= revisit_bytes).drop("payload"), "payloads"
    )
    original = F.max(struct("page_id", "record_id", "url")).alias("original")
    duplicates = (
        large_pages.groupBy("content")
        .agg(original, count("*").alias("copies"))
        .filter("copies > 1")
    )
    revisits = lookup_join(large_pages, duplicates, "content", "inner").filter(
        "record_id != original.record_id"
    )
    records = hash_join_narrow(
        pages, revisits.select("record_id", "original").distinct(), "record_id", "left"
    )

    root = HadoopFolder(pages.sparkSession, folder)
    bundles_uri = root.uri("bundles")
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_bundles(_iter_rows(batches), bundles_uri, date, layout)

    records.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA)).write.parquet(
        root.path("index")
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, which maps each `record_id` to its `bundle`, `frame`, and `offset` and `length` in that frame."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        HadoopFolder(spark, folder).path("index")
    )


def read_records(
    spark: SparkSession, folder: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Read all records in an archive, or those with a `record_id` in `wanted`, loading only the frames needed.

    A revisit has a null `payload` and references its response in `refers_to`. `payload_digest` is the hex SHA-1 of the
    full payload. Reads are partitioned by frame, so large bundles are read in parallel. Corrupt data fails the read.
    """
    index = read_index(spark, folder)
    if wanted is not None:
        index = stored(
            index.join(wanted.select("record_id").distinct(), "record_id", "left_semi"),
            "places",
        )
    bundles_uri = HadoopFolder(spark, folder).uri("bundles")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _read_frames(_iter_rows(batches), bundles_uri)

    # Size partitions by total record bytes. Spark would size them by the index, which is far smaller.
    num_partitions = index.selectExpr(
        f"coalesce(sum(length), 0) div {TASK_BYTES} + 1"
    ).first()[0]
    index = index.repartition(num_partitions, "bundle", "frame").sortWithinPartitions(
        "bundle", "frame"
    )
    return index.drop("record_id").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Populate each revisit's `columns` from its response, and add that response's page id as `original_page_id`."""
    records = stored(records, "records")
    originals = (
        records.filter("record_type = 'response'")
        .join(
            records.selectExpr("refers_to AS record_id").distinct(),
            "record_id",
            "left_semi",
        )
        .groupBy(col("record_id").alias("refers_to"))
        .agg(first(struct("page_id", *columns)).alias("original"))
    )
    resolved_columns = {column: col("original")[column] for column in columns} | {
        "original_page_id": col("original.page_id")
    }
    revisits = lookup_join(
        records.filter("record_type = 'revisit'"), originals, "refers_to"
    ).withColumns(resolved_columns)
    return records.filter("record_type = 'response'").unionByName(
        revisits.drop("original"), allowMissingColumns=True
    )


def _record_id() -> Column:
    """Derive a deterministic version 8 UUID from the page, so record ids are stable across reruns and retries."""
    digest = sha2(to_json(struct("page_id", "url", "content")), 256)
    return regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-a$4-$5>"
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        rows_per_slice = max(
            1, batch.num_rows * BATCH_BYTES // max(batch.nbytes, BATCH_BYTES)
        )
        for start in range(0, batch.num_rows, rows_per_slice):
            yield from batch.slice(start, rows_per_slice).to_pylist()


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(location, safe=":/@"))


def _write_bundles(
    pages: Iterator[dict], location: str, date: str, layout: ArchiveLayout
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_filesystem(location)
    for first_page in pages:
        fs.create_dir(folder)
        filename = f"{uuid.uuid4().hex}.warc.zst"
        entries = []
        with fs.open_output_stream(f"{folder}/{filename}", compression=None) as sink:
            writer = SeekableWriter(sink, layout.frame_bytes, layout.level)
            writer.add(_build_warcinfo_record(filename, date))
            for page in chain([first_page], pages):
                record = _build_page_record(page, date)
                frame, offset = writer.add(record)
                if offset == 0:
                    yield pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)
                    entries.clear()
                entries.append(
                    dict(
                        zip(
                            INDEX_SCHEMA.names,
                            (page["record_id"], filename, frame, offset, len(record)),
                        )
                    )
                )
                if sink.tell() >= layout.bundle_bytes:
                    break
            writer.finish()
        yield pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)


def _read_frames(entries: Iterator[dict], location: str) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_filesystem(location)
    for filename, bundle_entries in groupby(entries, itemgetter("bundle")):
        with fs.open_input_file(f"{folder}/{filename}") as source:
            reader = SeekableReader(source)
            for frame_number, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                frame = reader.frame(frame_number)
                records = [
                    _parse_record(
                        frame[entry["offset"] : entry["offset"] + entry["length"]]
                    )
                    for entry in frame_entries
                ]
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _serialize_record(fields: dict, block: bytes) -> bytes:
    fields = fields | {
        "WARC-Block-Digest": _labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: tillhouse\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": _labelled_digest(payload),
        "Content-Type": "application/http;msgtype=response",
    }
    if not original:
        return _serialize_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return _serialize_record(fields | revisit_fields, http_header)


def _encode_uri(url: str | None) -> str:
    """Percent-encode a URL so that spaces and line breaks cannot corrupt the header."""
    return quote(url, safe=string.punctuation) if url else DEFAULT_URL


def _labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    block = body[: int(fields["Content-Length"])]
    payload = (
        block.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None
    )
    if (
        payload is not None
        and _labelled_digest(payload) != fields["WARC-Payload-Digest"]
    ):
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} doesn't match its digest."
        )
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "refers_to": fields.get("WARC-Refers-To"),
        "payload_digest": base64.b32decode(
            fields["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex(),
        "payload": payload,
    }
