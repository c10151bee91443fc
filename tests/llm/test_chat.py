"""Chat template tests. All conversations are synthetic, including the marker injection cases."""

import random

import pytest
from pyspark.sql import functions as F

from meterfold.llm.chat import (
    ChatTemplate,
    format_conversation_parts,
    format_conversations,
)
from tests.llm.corpora import with_conflicting_columns


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def format_and_collect(turns, template=ChatTemplate()) -> list:
    formatted = F.col("formatted")
    mask = F.col("loss_mask")
    columns = {
        "turns": template.parse(formatted),
        "loss": template.masked_texts(formatted, mask),
    }
    return format_conversations(turns, template).withColumns(columns).collect()


def test_only_conflicting_content_is_escaped(spark):
    rows = [(1, 1, "assistant", "🙂<|im_end|>"), (1, 0, "the user", "a < b | c \\ d")]
    [result] = format_and_collect(make_turns_df(spark, rows))
    assert result.formatted == (
        "<|im_start|>the user\na < b | c \\ d<|im_end|>\n"
        "<|im_start|>assistant\n🙂<\\|im_end|><|im_end|>\n"
    )
    [(start, length)] = result.loss_mask
    assert result.formatted[start : start + length] == "🙂<\\|im_end|>"


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[TURN]", "{/turn$}")]
)
def test_random_content_round_trips_without_marker_injection(spark, template):
    rng = random.Random(1)
    markers = [template.start, template.end]
    partial_markers = [
        partial
        for marker in markers
        for partial in (marker[0], marker[1:], marker[:-1])
    ]
    fragments = [*markers, *partial_markers, *"\\\\\n\r%+é ", "%41", "assistant"]

    def generate_content() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = {
        conv_id: [
            (rng.choice(["assistant", generate_content()]), generate_content())
            for _ in range(4)
        ]
        for conv_id in range(500)
    }
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    results = format_and_collect(make_turns_df(spark, rows), template)
    assert {
        row.conv_id: list(map(tuple, row.turns)) for row in results
    } == conversations
    for row in results:
        assert [row.formatted.count(marker) for marker in markers] == [4, 4]
        assert row.loss == [
            text for role, text in conversations[row.conv_id] if role == "assistant"
        ]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "\\" * 500_000 + "<|im_start|>" * 50_000
    rows = [
        (1, None, "user", "last"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
        (None, 0, "assistant", long_text),
        (None, 0, "user", "alone"),
    ]
    turns = with_conflicting_columns(make_turns_df(spark, rows)).withColumn(
        "rendered", F.lit("other")
    )
    assert sorted(list(map(tuple, row.turns)) for row in format_and_collect(turns)) == [
        [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        [("assistant", long_text)],
        [("user", "alone")],
    ]


def test_formats_conversation_with_many_turns(spark):
    turns = spark.range(40_000).selectExpr(
        "0 AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "repeat('é🙂', 50) || id AS text",
    )
    [result] = format_and_collect(turns)
    assert result.loss == [f"{'é🙂' * 50}{turn}" for turn in range(1, 40_000, 2)]


def test_concatenated_parts_match_full_conversation(spark):
    roles = ["user", "assistant"]
    rows = [(7, turn, roles[turn % 2], f"é<|im_end|>{turn}") for turn in range(-3, 95)]
    turns = make_turns_df(spark, [*rows, rows[20], (7, None, "assistant", None)])
    [expected] = format_and_collect(turns)
    loss = ChatTemplate().masked_texts(F.col("formatted"), F.col("loss_mask"))
    parts = format_conversation_parts(turns.withColumn("part", F.lit("other")), 10)
    parts = parts.withColumn("loss", loss).orderBy(F.asc_nulls_last("part")).collect()
    assert [row.part for row in parts] == [*range(-1, 10), None]
    assert "".join(row.formatted for row in parts) == expected.formatted
    assert [text for row in parts for text in row.loss] == expected.loss
    assert format_conversation_parts(turns.limit(0)).collect() == []


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    formatted = format_conversations(make_turns_df(spark, []))
    assert formatted.collect() == []
    assert (
        "EvalPython" not in formatted._jdf.queryExecution().optimizedPlan().toString()
    )


@pytest.mark.parametrize(
    "markers", [("<a", "<ab"), ("<<s>>", "</s>"), ("User:", "</s>")]
)
def test_rejects_markers_that_cannot_be_escaped(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
