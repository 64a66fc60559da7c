"""Counts over a whole text that tell prose from junk, in SQL functions alone."""

from __future__ import annotations

from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from tillhouse.llm.words import WORD_PATTERN, null_to_empty, split_words

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3


def text_statistics(docs: DataFrame, *carried: str) -> DataFrame:
    """For each row, the `carried` columns and these counts of its `text`, which are all 0 for null.

    * `n_words`, and `word_chars`, the code points in them;
    * `n_symbols` (any of `#*$%&|<>`), `n_capitals`, and `n_non_letters` (neither letters, marks nor white space);
    * `n_lines` that have a word, and `n_dup_lines`, those of them that equal an earlier line;
    * `n_repeat_words`, the words in three-word windows that occur more than once, the first time included.
    """
    text = null_to_empty("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Most of a text is small letters and spaces. Removing them once leaves little for three counts to read.
    # Listed one by one they become a lookup table, which a range doesn't.
    rest = regexp_replace(text, f"[{ascii_lowercase} ]+", "")
    parts = docs.select(
        *carried,
        rest.alias("_rest"),
        split_words(text).alias("_words"),
        lines.alias("_lines"),
    )
    counts = {
        "n_words": size("_words"),
        "word_chars": length(concat_ws("", "_words")),
        "n_symbols": regexp_count("_rest", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("_lines") - size(array_distinct("_lines")),
        "n_repeat_words": _count_words_in_repeats(col("_windows")),
        "n_lines": size("_lines"),
        "n_capitals": regexp_count("_rest", lit(r"\p{Lu}")),
        "n_non_letters": regexp_count("_rest", lit(r"[^\p{L}\x20\x09-\x0D\p{M}]")),
    }
    parts = parts.withColumn("_hashes", _sorted_window_hashes(col("_words")))
    parts = parts.withColumn(
        "_windows", _candidate_duplicate_windows(col("_words"), col("_hashes"))
    )
    return parts.select(
        *carried, *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _following_words(words: Column, start: Column) -> list[Column]:
    return [get(words, start + step) for step in range(1, WINDOW_WORDS)]


def _sorted_window_hashes(words: Column) -> Column:
    """A long for each window: a hash in the upper half and its start in the lower. These sort far faster than texts.

    The windows at the last words are each short by another number of words, and so never equal any other.
    """

    def packed(word: Column, start: Column) -> Column:
        return shiftleft(xxhash64(word, *_following_words(words, start)), 32).bitwiseOR(
            start
        )

    return sort_array(transform(words, packed))


def _candidate_duplicate_windows(words: Column, hashes: Column) -> Column:
    """The windows that share their hash with another, spelled out and sorted, so that equal ones are side by side."""

    def equals_next(place: Column) -> Column:
        return (
            shiftright(get(hashes, place).bitwiseXOR(get(hashes, place + 1)), 32) == 0
        )

    def spelled(place: Column) -> Column:
        start = get(hashes, place).bitwiseAND((1 << 32) - 1).cast("int")
        phrase = concat_ws(" ", get(words, start), *_following_words(words, start))
        return struct(phrase.alias("phrase"), start.alias("start"))

    firsts = F.filter(sequence(lit(0), size(hashes)), equals_next)
    twins = array_distinct(
        flatten(transform(firsts, lambda place: array(place, place + 1)))
    )
    return sort_array(transform(twins, spelled))


def _count_words_in_repeats(windows: Column) -> Column:
    def has_twin(window: Column, place: Column) -> Column:
        return window["phrase"].isin(
            get(windows, place - 1)["phrase"], get(windows, place + 1)["phrase"]
        )

    starts = F.filter(windows, has_twin)["start"]
    covered = transform(
        starts, lambda start: array(*(start + step for step in range(WINDOW_WORDS)))
    )
    return size(array_distinct(flatten(covered)))
