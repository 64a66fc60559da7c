from itertools import accumulate

import pytest
from pyspark.sql.functions import col, expr, lit

from tillhouse.llm.frames import settings, with_prefix_sums
from tillhouse.llm.words import collapse_whitespace, split_words
from tillhouse.session import stored


def test_prefix_sums_span_buckets_and_handle_null_keys(spark):
    df = spark.range(300).selectExpr("id", "IF(id % 3 = 0, NULL, 'hot') AS key")
    rows = with_prefix_sums(
        df, ["key"], expr("id div 17"), ["id"], {"before": col("id")}
    ).collect()
    for key in (None, "hot"):
        group = sorted((row.id, row.before) for row in rows if row.key == key)
        assert [prefix_sum for _, prefix_sum in group] == list(
            accumulate((row_id for row_id, _ in group), initial=0)
        )[:-1]


def test_words_split_only_on_ascii_whitespace(spark):
    text = lit(" a\x0b\x0cb\u00a0c\td  e\x1c ")
    row = spark.range(1).select(split_words(text), collapse_whitespace(text)).first()
    assert tuple(row) == (["a", "b\u00a0c", "d", "e\x1c"], " a b\u00a0c d e\x1c ")


def test_empty_dataframe_can_be_materialized(spark):
    assert stored(spark.range(0), "nothing").collect() == []


def test_spark_conf_is_restored_after_exception(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with pytest.raises(KeyError), settings(
        spark, {"spark.sql.shuffle.partitions": "3", "tillhouse.trial": "on"}
    ):
        raise KeyError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("tillhouse.trial", None),
    ) == (original_partitions, None)
