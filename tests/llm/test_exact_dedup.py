import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tillhouse.llm.exact_dedup import DedupStream


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return groups


def assert_duplicate_groups(stream, rows):
    expected = [
        (doc_id, min(ids), len(ids))
        for ids in reference_duplicate_groups(rows).values()
        for doc_id in ids
    ]
    actual = stream.groups().collect()
    assert sorted(
        (row.doc_id, row.keep_id, row.group_size) for row in actual
    ) == sorted(expected)
    assert sorted(row.doc_id for row in actual if row.kept) == sorted(
        map(min, reference_duplicate_groups(rows).values())
    )
    return actual


def write_landing_file(stream, rows):
    documents(stream.spark, rows).coalesce(1).write.parquet(
        stream.landing, mode="append"
    )
    return stream


def test_edge_case_rows(spark):
    long_text = generate_text(1, 150_000)
    rows = [
        (5, "a  b"),
        (3, "a\r\n\tb"),
        (4, "a b "),
        (6, "A b"),
        (7, "a\u00a0b"),
        (8, None),
        (9, ""),
        (10, " "),
    ]
    rows += [
        (11, long_text),
        (12, long_text + "!"),
        (13, long_text.replace(" ", "  ")),
        (14, "twice"),
        (14, "twice"),
    ]
    stream = DedupStream.over(
        with_conflicting_columns(documents(spark, [*rows, (None, "a b")]))
    ).advance()
    digests = {row.doc_id: row.digest for row in assert_duplicate_groups(stream, rows)}
    assert digests[3] == hashlib.sha256(b"a b").hexdigest()


def test_state_persists_across_restarts_and_stores_no_text(spark, tmp_path):
    def create_stream():
        return DedupStream(
            spark, str(tmp_path / "landing zone"), str(tmp_path / "state")
        )

    first_batch = [(10, "one"), (11, "one"), (12, "two")]
    second_batch = [(1, "one"), (20, "three")]
    write_landing_file(create_stream(), first_batch).advance()
    stream = write_landing_file(create_stream(), second_batch).advance().advance()
    original_ids = {row.doc_id: row.copy_of for row in stream.verdicts().collect()}
    assert original_ids == {10: None, 11: 10, 12: None, 1: 10, 20: None}
    assert_duplicate_groups(stream, first_batch + second_batch)

    state = (
        spark.read.format("statestore")
        .load(f"{stream.folder}/checkpoint")
        .select("value.*")
        .collect()
    )
    assert sorted((row[0].doc_id, row[0].locator.row) for row in state) == [
        (10, 0),
        (12, 2),
        (20, 1),
    ]
    assert "RocksDB" in (tmp_path / "state/checkpoint/offsets/0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_batch_rereads_only_files_with_matching_originals(spark, tmp_path):
    stream = write_landing_file(
        DedupStream(spark, str(tmp_path / "in"), str(tmp_path / "state")),
        [(1, "unrelated")],
    )
    (unrelated_file,) = (tmp_path / "in").glob("part-*")
    write_landing_file(stream, [(2, "same")]).advance()
    unrelated_file.write_bytes(b"corrupted on purpose")
    assert_duplicate_groups(
        write_landing_file(stream, [(3, "same")]).advance(),
        [(1, "unrelated"), (2, "same"), (3, "same")],
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (doc_id, rng.choice("abcdef") * rng.randint(1, 2))
        for doc_id in rng.sample(range(500), 60)
    ]
    stream = DedupStream(
        spark,
        str(tmp_path / "in"),
        str(tmp_path / "state"),
        lambda text: F.hex(length(text)),
    )
    assert_duplicate_groups(
        write_landing_file(write_landing_file(stream, rows[:30]), rows[30:]).advance(
            files_per_batch=1
        ),
        rows,
    )


def test_batch_replay_is_idempotent(spark, tmp_path):
    class FailingDedupStream(DedupStream):
        def _log_verdicts(self, batch_df):
            super()._log_verdicts(batch_df)
            raise OSError("stopped before the commit")

    rows = [(1, "same"), (2, "same")]
    paths = (str(tmp_path / "in"), str(tmp_path / "state"))
    with pytest.raises(Exception, match="stopped before the commit"):
        write_landing_file(FailingDedupStream(spark, *paths), rows).advance()
    assert_duplicate_groups(DedupStream(spark, *paths).advance(), rows)
