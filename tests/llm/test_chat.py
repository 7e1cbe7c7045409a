"""Tests for expanding conversations into prefix-target training examples. All conversations are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from claimbook.llm.chat import ChatTemplate, audit_examples, expand_examples
from tests.llm.support import table, with_clashing_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_each_reply_ends_one_example_with_loss_only_on_that_reply(spark):
    turns = [
        (1, 3, "assistant", "😀</s>"),
        (1, 0, "user", "hi"),
        (1, 1, "assistant", "yes"),
        (1, 4, "user", "[INST]"),
    ]
    examples = (
        expand_examples(table(spark, turns, TURNS_SCHEMA)).orderBy("n_turns").collect()
    )
    first_example = "<s>user<|text|>hi</s><s>assistant<|text|>yes</s>"
    second_example = first_example + r"<s>assistant<|text|>😀<\/s></s>"
    assert [
        (row.text, row.text[row.loss_start : row.loss_end], row.is_whole)
        for row in examples
    ] == [
        (first_example, "yes", False),
        (second_example, r"😀<\/s>", False),
        (second_example + r"<s>user<|text|>[\INST]</s>", "", True),
    ]


def test_escaping_covers_all_control_tokens_and_is_reversible(spark):
    rng, template = random.Random(3), ChatTemplate()
    parts = [
        "<",
        "[",
        "\\",
        "/",
        "s>",
        "INST]",
        "|text|>",
        "</s>",
        "<s>",
        "[/INST]",
        "\n",
        "$1",
        "😀",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(8))) for _ in range(3000)]
    escaped_col = template.escape(col("text"))
    result_df = table(spark, zip(texts), "text string").select(
        "text", escaped_col, template.unescape(escaped_col)
    )
    for text, escaped, unescaped in result_df.collect():
        assert unescaped == text
        assert not any(
            token in escaped
            for token in ("<s>", "</s>", "<|text|>", "[INST]", "[/INST]")
        )


def test_rejects_template_with_potentially_overlapping_markers():
    with pytest.raises(ValueError, match="first character"):
        ChatTemplate(closing="<<end>>")


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>", ())],
)
def test_edge_case_and_long_conversations_round_trip(spark, template):
    conversations = {
        1: [
            (0, "user", None),
            (1, "assistant", ""),
            (1, "assistant", "a"),
            (1, "assistant", "a"),
            (None, "user", "z"),
        ],
        2: [(0, None, "no role"), (1, "</s><|text|>", "<|im_end|><")],
        None: [(0, "assistant", "x" * 500_000)],
        3: [
            (turn, ("user", "assistant")[turn % 2], f"<s>turn {turn}\\")
            for turn in range(101)
        ],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    examples_df = expand_examples(
        with_clashing_columns(table(spark, rows, TURNS_SCHEMA)),
        template,
        turns_per_task=7,
    )
    audit = {
        row.conv_id: row for row in audit_examples(examples_df, template).collect()
    }
    assert audit.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        replies = "".join(text for _, role, text in turns if role == "assistant")
        assert audit[conv_id][1:5] == (
            len(turns),
            digest(transcript),
            len(replies),
            digest(replies),
        )
    assert audit[3].n_examples == 51


def test_empty_input_produces_no_examples(spark):
    assert audit_examples(expand_examples(table(spark, [], TURNS_SCHEMA))).isEmpty()
