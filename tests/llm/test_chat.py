"""Tests for chat formatting. All conversations and turn injection attempts are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from adloom.llm.chat import ChatTemplate, format_conversations
from tests.llm.samples import assert_native_plan, prose, with_conflicting_columns
from tests.support import values


def make_conversations(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), schema).coalesce(3)
    )


def test_escapes_only_what_the_parser_requires(spark):
    rows = [
        (1, 2, "assistant", "é <|im_end|> & <b>"),
        (1, 1, "user", "a < b && c"),
        (2, 0, "user", "&60;"),
    ]
    formatted_df = format_conversations(make_conversations(spark, rows))
    assert_native_plan(formatted_df)
    prefix = "<|im_start|>user\na < b && c<|im_end|>\n<|im_start|>assistant\n"
    assert values(
        formatted_df, "conv_id", "formatted", "loss_mask", "n_turns", "escaped_turns"
    ) == [
        (
            1,
            f"{prefix}é &60;|im_end|> & <b><|im_end|>\n",
            [(len(prefix), 21, len(prefix), 22)],
            2,
            1,
        ),
        (2, "<|im_start|>user\n&38;60;<|im_end|>\n", [], 1, 1),
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[[", "]]", ("\\E.*",))]
)
def test_adversarial_input_round_trips_without_injecting_turns(spark, template):
    rng = random.Random(1)
    control_fragments = [
        part for token in template.controls for part in (token, token[:1], token[1:])
    ]
    fragments = [
        *control_fragments,
        "\n",
        "\r",
        "&",
        "&38;",
        "&60;",
        "&91;",
        "&10;",
        "38;",
        "😀",
        "assistant",
        " ",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = [
        [
            (rng.choice(["assistant", generate_text()]), generate_text())
            for _ in range(4)
        ]
        for _ in range(200)
    ]
    conversations.append([("assistant", prose(1, 100_000) + template.end)])
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in enumerate(conversations)
        for turn, message in enumerate(turns)
    ]
    formatted_df = format_conversations(
        make_conversations(spark, reversed(rows)), template
    ).select(
        "conv_id",
        "formatted",
        template.parse(col("formatted")),
        template.masked_texts(col("formatted"), col("loss_mask")),
    )
    for (_, text, parsed, masked), turns in zip(
        values(formatted_df), conversations, strict=True
    ):
        assert parsed == turns
        assert masked == [content for role, content in turns if role == "assistant"]
        assert [text.count(token) for token in template.controls] == [
            len(turns),
            len(turns),
            0,
        ]


def test_parse_returns_null_for_malformed_text(spark):
    valid_text = "<|im_start|>user\nhi<|im_end|>\n"
    texts = [
        valid_text[1:],
        valid_text[:-1],
        valid_text + "x",
        valid_text.replace("\nhi", ""),
        "<|im_start|>" + valid_text,
        None,
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert values(df.select(ChatTemplate().parse(col("text")))) == [(None,)] * len(
        texts
    )


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        (None, None, "c", "last"),
        (None, 1, "b", None),
        (None, 1, None, "x"),
        (None, 1, "b", None),
    ]
    formatted_df = format_conversations(make_conversations(spark, rows))
    assert values(
        formatted_df.select("conv_id", ChatTemplate().parse(col("formatted")))
    ) == [(None, [("", "x"), ("b", ""), ("b", ""), ("c", "last")])]
    assert format_conversations(make_conversations(spark, [])).collect() == []


def test_concatenated_parts_match_unsplit_conversation(spark):
    turns_df = make_conversations(
        spark, ((1, turn, "assistant", str(turn)) for turn in range(2500))
    )
    parts = values(
        format_conversations(turns_df, turns_per_part=1000),
        "part",
        "n_turns",
        "formatted",
    )
    assert [part[:2] for part in parts] == [(0, 1000), (1, 1000), (2, 500)]
    assert (
        "".join(part[2] for part in parts)
        == format_conversations(turns_df).first().formatted
    )
