"""Render chat logs as training text using only built-in SQL functions.

A service that logs the whole conversation on every request produces one snapshot per reply, each a prefix of the next.
Training on all of them would repeat the opening turns many times, so only the maximal conversations are rendered.

The input has one row per turn: `conv_id`, `turn`, `role` and `text`. Turns are ordered by number, with ties broken by
role and text; only their relative order matters. Duplicate rows count once. A null turn number defaults to
`UNNUMBERED_TURN`, a null text to the empty string and a null role to 'unknown'. Rows with a null conversation id and
any extra columns are ignored. Empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    length,
    lit,
    replace,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.frames import hash_join_narrow, with_prefix_sums
from tillhouse.llm.words import null_to_empty
from tillhouse.session import stored

# Conversations are split into parts spanning this many turn numbers, so no task holds an unbounded conversation.
PART_TURNS = 1024

# Default for a null turn number, which sorts the turn last in any conversation of typical length.
UNNUMBERED_TURN = PART_TURNS - 1

ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"
HASH_LANES = ("lane_a", "lane_b")


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: `opening`, role, `after_role`, text, `closing`, `after_turn`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"


def deduplicate_conversations(turns_df: DataFrame) -> DataFrame:
    """Return the `conv_id` and `n_turns` of each conversation that is not a proper prefix of another.

    Among identical conversations the smallest id is kept, and `n_copies` counts them. Each prefix has a rolling 128-bit
    hash: the previous hash plus a hash of the new turn and its position. Prefixes are deduplicated before the
    anti-join, so an opening turn shared by all conversations contributes only one row.
    """
    turns_df = _clean_turns(turns_df).withColumn("text", unhex(sha2("text", 256)))
    turns_df = stored(turns_df.distinct(), "turns")
    window_args = ["conv_id"], col("part"), ["turn", "role", "text"]
    turns_df = stored(
        with_prefix_sums(turns_df, *window_args, {"position": lit(1)}), "positions"
    )
    turn_hashes = {
        lane: xxhash64(lit(lane), "position", "role", "text").cast("decimal(28)")
        for lane in HASH_LANES
    }
    rolling_hashes = [
        (col(lane) + turn_hash).alias(lane) for lane, turn_hash in turn_hashes.items()
    ]
    prefix = struct((col("position") + 1).alias("n_turns"), *rolling_hashes)
    parent_prefix = struct(col("position").alias("n_turns"), *HASH_LANES)
    prefixes_df = with_prefix_sums(turns_df, *window_args, turn_hashes).select(
        "conv_id", prefix.alias("prefix"), parent_prefix.alias("extends")
    )
    prefixes_df = stored(prefixes_df, "prefixes")

    conversations_df = prefixes_df.groupBy("conv_id").agg(
        F.max("prefix").alias("prefix")
    )
    distinct_df = conversations_df.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    proper_prefixes_df = prefixes_df.selectExpr("extends AS prefix").distinct()
    return distinct_df.join(proper_prefixes_df, "prefix", "left_anti").select(
        "conv_id", "prefix.n_turns", "n_copies"
    )


def render_chats(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each maximal conversation as `text`, with `trained_spans` as end-exclusive code point offsets.

    A span covers a reply by the trained role and its closing token. Special tokens inside a turn are escaped with a
    zero-width space to prevent turn injection. Each conversation produces one row unless its turn numbers run past
    `PART_TURNS`, in which case its rows must be concatenated in `part` order to get the full text.
    """
    conversations_df = stored(deduplicate_conversations(turns_df), "conversations")
    parts_df = stored(
        _clean_turns(turns_df)
        .select("conv_id", "part")
        .distinct()
        .join(conversations_df, "conv_id"),
        "parts",
    )
    turns_df = hash_join_narrow(
        _clean_turns(turns_df), parts_df, ["conv_id", "part"]
    ).distinct()

    header = concat(
        lit(template.opening),
        _escape_special_tokens("role", template),
        lit(template.after_role),
    )
    body = concat(_escape_special_tokens("text", template), lit(template.closing))
    turns_df = turns_df.withColumns({"head": header, "body": body})
    turns_df = turns_df.withColumn(
        "piece", concat("head", "body", lit(template.after_turn))
    )
    part_window = Window.partitionBy("conv_id", "part").orderBy(
        "turn", "role", sha2("text", 256)
    )
    end_offset = F.sum(length("piece")).over(part_window) - len(template.after_turn)
    span = struct((col("end") - length("body")).alias("start"), "end")
    rendered_turns = sort_array(collect_list(struct("end", "piece")))
    return (
        turns_df.withColumn("end", end_offset)
        .groupBy("conv_id", "part", "n_turns", "n_copies")
        .agg(
            concat_ws("", rendered_turns["piece"]).alias("text"),
            sort_array(
                collect_list(when(col("role") == template.trained_role, span))
            ).alias("trained_spans"),
        )
    )


def _clean_turns(turns_df: DataFrame) -> DataFrame:
    turns_df = turns_df.filter("conv_id IS NOT NULL").select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(UNNUMBERED_TURN)).alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        null_to_empty("text").alias("text"),
    )
    return turns_df.withColumn("part", expr(f"turn div {PART_TURNS}"))


def _escape_special_tokens(column: str, template: ChatTemplate) -> Column:
    text = col(column)
    for token in (template.opening, template.closing):
        if len(token.strip()) > 1:
            text = replace(
                text, lit(token), lit(token[0] + ZERO_WIDTH_SPACE + token[1:])
            )
    return text
