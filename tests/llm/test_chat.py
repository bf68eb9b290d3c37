"""Tests for chat formatting. All conversations are synthetic."""

import random
import re

from pyspark.sql import functions as F

from tests.llm.made_up import documents
from wagewright.llm.chat import (
    PartVisitor,
    format_conversations,
    parse_turns,
    extract_loss_texts,
)

TURN_SCHEMA = "conv_id bigint, turn int, role string, text string"
PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"


def test_formats_turns_in_order_with_loss_spans_on_assistant_turns_only(spark):
    rows = [
        (1, 2, "assistant", "Año 🌳"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "¿Qué?"),
    ]
    formatted_df = format_conversations(documents(spark, rows, TURN_SCHEMA))
    (row,) = formatted_df.collect()
    assert row.text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\n¿Qué?<|im_end|>\n"
        "<|im_start|>assistant\nAño 🌳<|im_end|>\n"
    )
    (span,) = row.loss_spans
    assert (
        row.text[span.start : span.end]
        == row.text.encode()[span.byte_start : span.byte_end].decode()
        == "Año 🌳"
    )
    assert not re.search(
        "Python|Pandas|Arrow",
        formatted_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_arbitrary_text_and_roles_round_trip_without_turn_injection(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
        "<|image|>",
        "\n",
        "$1",
        "%",
        "é",
        " ",
    ]

    def random_text():
        return rng.choice(
            [None] + ["".join(rng.choices(fragments, k=rng.randrange(7)))] * 8
        )

    roles = ["user", "assistant", "assistant"]
    rows = [
        (
            rng.choice([None, *range(30)]),
            i,
            rng.choice([*roles, random_text()]),
            random_text(),
        )
        for i in range(600)
    ]
    rows += [(99, i, "assistant", "long " * 40) for i in range(3000)] + [
        (98, 0, "user", "<" + "\\" * 200_000)
    ]
    text, spans = F.col("text"), F.col("loss_spans")
    formatted_df = format_conversations(documents(spark, rows, TURN_SCHEMA))
    actual = formatted_df.select(
        "conv_id", "text", parse_turns(text), extract_loss_texts(text, spans)
    ).collect()
    assert len(actual) == 33
    for conv_id, full_text, turns, loss_texts in actual:
        expected = [
            (role or "", content or "")
            for row_conv_id, _, role, content in rows
            if row_conv_id == conv_id
        ]
        assert list(map(tuple, turns)) == expected
        assert loss_texts == [
            content for role, content in expected if role == "assistant"
        ]
        assert full_text.count("<|") == 2 * len(expected)


def test_order_is_deterministic_for_tied_duplicate_and_null_turns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        *[(1, 0, "assistant", "c")] * 2,
    ]
    (turns,) = (
        format_conversations(documents(spark, rows, TURN_SCHEMA))
        .select(parse_turns(F.col("text")))
        .first()
    )
    assert [turn.text for turn in turns] == ["c", "c", "a", "b", "last"]


def test_skewed_conversation_is_split_into_segments(spark):
    rows = [(1, i, "assistant", f"é{i}") for i in range(250)] + [
        (2, 0, "assistant", "other")
    ]
    formatted_df = format_conversations(
        documents(spark, rows, TURN_SCHEMA), segment_turns=100, max_group_rows=20
    )
    segments = sorted(formatted_df.collect())
    assert [(*row[:2], len(row.loss_spans)) for row in segments] == [
        (1, 0, 100),
        (1, 1, 100),
        (1, 2, 50),
        (2, 0, 1),
    ]
    assert [
        row.text[span.start : span.end] for row in segments for span in row.loss_spans
    ] == [row[3] for row in rows]


def test_typed_parts_become_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "See <"},
        {"text": "|image|>"},
        {"type": "Image", "uri": "cat.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
    ]
    assistant_parts = [
        {"type": "document", "uri": "a.pdf", "pages": 3},
        None,
        {"type": "video"},
        {"type": "image"},
    ]
    rows = [
        (1, 5, "assistant", assistant_parts),
        (1, 3, "user", user_parts),
        (1, 7, "user", None),
    ]
    turns_df = documents(
        spark,
        rows,
        f"conv_id bigint, turn int, role string, parts array<{PART_SCHEMA}>",
    )
    (row,) = format_conversations(
        turns_df, PartVisitor(tokens_per_page=100), content_column="parts"
    ).collect()
    assert row.text == (
        "<|im_start|>user\nSee <\n|image|>\n<|image|>\n<|audio|><|im_end|>\n"
        "<|im_start|>assistant\n<|document|>\n\n<|attachment|>\n<|image|><|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    )
    assert list(map(tuple, row.attachments)) == [
        (0, 2, "image", "cat.png", 3),
        (0, 3, "audio", "purr.wav", 38),
        (1, 0, "document", "a.pdf", 300),
        (1, 2, "attachment", None, 1),
        (1, 3, "image", None, 1),
    ]
    assert row.attachment_tokens == 343


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(documents(spark, [], TURN_SCHEMA)).collect() == []
