"""Test chat event replay with hand-written cases and lossless round-trip rendering. All messages are synthetic."""

import random
from itertools import groupby, product

import pytest
from pyspark.sql.functions import col, lit

from tests.tables import rows_of
from vacancylake.llm.chat import format_log, extract_masked_texts, parse_turns, render
from vacancylake.sources.tables import create_small_table

EVENTS_SCHEMA = (
    "conv_id int, seq int, message_id string, kind string, role string, text string"
)
MESSAGES_SCHEMA = "conv_id int, message_id int, position int, role string, text string"

EVENT_LOG = [
    (1, 1, "ask", "create", "user", "Helo"),
    (1, 2, "answer", "create", "assistant", None),
    (1, 3, "answer", "delta", None, "Wrong "),
    (1, 4, "answer", "delta", None, "start"),
    (1, 5, "aside", "create", "user", "never mind"),
    (1, 6, "aside", "delete", None, None),
    (1, 7, "aside", "delta", None, "late"),
    (1, 8, "ask", "edit", None, "Hello"),
    (1, 9, "answer", "regenerate", None, ""),
    (1, 10, "answer", "delta", None, "Hi "),
    (1, 10, "answer", "delta", None, "Hi "),
    (1, 11, "answer", "delta", None, "Hi "),
    (1, 12, "answer", "typing", None, "ignored"),
    (1, 13, "answer", "delta", None, "thére"),
    (1, 14, "answer", None, None, "ignored"),
    (2, 1, "tied", "delta", "tool", "+"),
    (2, 1, "tied", "edit", "tool", "b"),
    (2, 1, "tied", "edit", "tool", "a"),
    (2, 2, "back", "delete", None, None),
    (2, 3, "back", "edit", "user", "restored"),
    (None, 2, None, "delta", None, "second"),
    (None, None, None, "delta", None, "first "),
]


def parse_rendered(rendered):
    turns = parse_turns(col("text"))
    loss = extract_masked_texts(col("text"), col("loss_spans"))
    return rows_of(
        rendered.withColumns({"turns": turns, "loss": loss}).orderBy("conv_id", "part")
    )


@pytest.mark.parametrize("part_bytes", [None, 1000])
def test_applies_events_in_sequence_regardless_of_arrival_order(spark, part_bytes):
    events = create_small_table(
        spark, random.Random(1).sample(EVENT_LOG, len(EVENT_LOG)), EVENTS_SCHEMA
    ).withColumn("event", lit("clash"))
    actual = {
        row["conv_id"]: row
        for row in rows_of(format_log(events, part_bytes=part_bytes))
    }
    assert {conv_id: row["text"] for conv_id, row in actual.items()} == {
        1: "<|im_start|>user\nHello<|im_end|>\n<|im_start|>assistant\nHi Hi thére<|im_end|>\n",
        2: "<|im_start|>tool\nb+<|im_end|>\n<|im_start|>user\nrestored<|im_end|>\n",
        None: "<|im_start|>\nfirst second<|im_end|>\n",
    }
    assert actual[1]["loss_spans"] == [{"start": 55, "length": 12}]
    assert actual[2]["loss_spans"] == []


def test_text_and_role_cannot_inject_turn_delimiters(spark):
    fragments = [
        "<",
        "|",
        "\\",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
        "😀",
        "\n",
        "",
    ]
    texts = ["".join(combination) for combination in product(fragments, repeat=3)] + [
        "long " * 200_000
    ]
    roles = ["user", "assistant", "a b+\n<|im_end|>%"]
    rows = [
        (n, turn, turn, role, text)
        for n, text in enumerate(texts)
        for turn, role in enumerate(roles)
    ]
    for text, row in zip(
        texts,
        parse_rendered(render(create_small_table(spark, rows, MESSAGES_SCHEMA))),
        strict=True,
    ):
        assert row["text"].count("<|") == 2 * len(roles)
        assert row["turns"] == [{"role": role, "text": text} for role in roles]
        assert row["loss"] == [text]


def test_splits_long_conversation_losslessly(spark, like_a_cluster):
    rows = [
        (
            None if n < 900 else n % 5,
            n,
            n // 2,
            ("user", "assistant")[n % 2],
            f"line {n}",
        )
        for n in range(1000)
    ]
    messages = create_small_table(spark, rows, MESSAGES_SCHEMA)
    parts = parse_rendered(render(messages, part_bytes=2000))
    assert max(len(row["text"]) for row in parts) < 2100
    grouped = [
        list(conv_parts) for _, conv_parts in groupby(parts, lambda row: row["conv_id"])
    ]
    for unsplit, conv_parts in zip(
        parse_rendered(render(messages)), grouped, strict=True
    ):
        assert "".join(row["text"] for row in conv_parts) == unsplit["text"]
        assert [text for row in conv_parts for text in row["loss"]] == unsplit["loss"]


@pytest.mark.parametrize(("hot_id", "broadcast_bytes"), [(7, "10485760"), (None, "-1")])
def test_splits_only_oversized_conversations(spark, configure, hot_id, broadcast_bytes):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    kinds = ("create", "regenerate", "delta")
    hot_key_rows = [
        (hot_id, 10 + n, f"m{n // 3}", kinds[n % 3], "assistant", f"<|é{n}")
        for n in range(900)
    ]
    events = create_small_table(
        spark, EVENT_LOG + hot_key_rows, EVENTS_SCHEMA
    ).withColumn("outsized", lit("clash"))
    parts = parse_rendered(format_log(events, part_bytes=2000))
    assert max(len(row["text"].encode()) for row in parts) < 2100
    assert {row["conv_id"] for row in parts if row["part"] > 0} == {hot_id}
    grouped = [
        list(conv_parts) for _, conv_parts in groupby(parts, lambda row: row["conv_id"])
    ]
    for unsplit, conv_parts in zip(
        parse_rendered(format_log(events, part_bytes=None)), grouped, strict=True
    ):
        assert "".join(row["text"] for row in conv_parts) == unsplit["text"]
        assert [text for row in conv_parts for text in row["loss"]] == unsplit["loss"]


def test_handles_empty_log_and_plans_one_shuffle_without_python_udfs(spark):
    assert format_log(create_small_table(spark, [], EVENTS_SCHEMA)).count() == 0
    plan = (
        format_log(create_small_table(spark, EVENT_LOG, EVENTS_SCHEMA))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Python" not in plan
    assert plan.count("Exchange") == 1
