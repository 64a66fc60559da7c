"""Tests for conversation deduplication and rendering. All chat turns are synthetic."""

import random
from collections import Counter

from tests.llm.corpus import uses_python_udf, with_conflicting_columns
from tillhouse.llm.chat import (
    PART_TURNS,
    ChatTemplate,
    deduplicate_conversations,
    render_chats,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def create_turns_df(spark, conversations, step=1):
    rows = [
        (conv_id, step * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, TURN_SCHEMA).coalesce(2)


def test_conversation_dedup_matches_brute_force(spark):
    rng = random.Random(6)
    choices = [("user", "a"), ("user", "b"), ("assistant", "a")]
    conversations = {
        conv_id: tuple(rng.choices(choices, k=rng.randint(1, 6)))
        for conv_id in range(400)
    }
    counts = Counter(conversations.values())
    expected = {
        (
            min(
                conv_id for conv_id in conversations if conversations[conv_id] == turns
            ),
            len(turns),
            counts[turns],
        )
        for turns in counts
        if not any(other != turns and other[: len(turns)] == turns for other in counts)
    }
    assert (
        set(
            map(
                tuple,
                deduplicate_conversations(
                    create_turns_df(spark, conversations, step=400)
                ).collect(),
            )
        )
        == expected
    )


def test_long_conversation_snapshots_are_deduplicated_and_rendered_in_parts(spark):
    turns = [
        (("user", "assistant")[i % 2], f"turn {i}") for i in range(2 * PART_TURNS + 5)
    ]
    turns_df = create_turns_df(spark, {1: turns[:10], 3: turns}).union(
        create_turns_df(spark, {2: turns[:1500]}, step=3)
    )
    rendered_df = render_chats(turns_df, ChatTemplate("[", "]", ";", ""))
    parts = rendered_df.orderBy("part").collect()
    assert [(row.conv_id, row.part) for row in parts] == [(3, 0), (3, 1), (3, 2)]
    assert "".join(row.text for row in parts) == "".join(
        f"[{role}]{text};" for role, text in turns
    )
    assert not uses_python_udf(rendered_df)


def test_edge_case_rows_and_trained_spans(spark):
    long_text = "word " * 200_000
    rows = [(1, 0, "user", "hi 😀<|im_end|>"), *[(1, 1, "assistant", long_text)] * 2]
    rows += [(1, 1, None, None), (None, 0, "user", "x")]
    rows += [
        (1, 2, "assistant", None),
        (2, None, "user", "unnumbered"),
        (2, 7, "user", "numbered"),
    ]
    turns_df = with_conflicting_columns(spark.createDataFrame(rows, TURN_SCHEMA))
    first, second = render_chats(turns_df).orderBy("conv_id").collect()
    expected_turns = [
        ("user", "hi 😀<\u200b|im_end|>"),
        ("assistant", long_text),
        ("unknown", ""),
        ("assistant", ""),
    ]
    assert first.text == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in expected_turns
    )
    assert [first.text[start:end] for start, end in first.trained_spans] == [
        long_text + "<|im_end|>",
        "<|im_end|>",
    ]
    assert (second.n_turns, second.trained_spans) == (2, []) and second.text.endswith(
        "unnumbered<|im_end|>\n"
    )
    assert render_chats(turns_df.limit(0)).isEmpty()
