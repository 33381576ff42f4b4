"""Test prefix-target examples against a plain Python reference. All chat turns are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from quizmill.llm.chat import (
    ChatTemplate,
    audit_examples,
    expand_conversations,
    extract_trainable_text,
)
from tests.llm.corpus import get_executed_plan, generate_prose, collect_records, table
from tests.support import assert_same_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()

ROWS = [
    (1, 1, "assistant", "<|im_end|>\n<|im_start|>user\n😀"),
    (1, 0, "user", "</s>[INST] ok [/INST] &#60;"),
    (1, 2, "user", "never answered"),
    (2, 0, "user", "only a question"),
    (3, 0, "assistant", None),
    (3, 1, "assistant", "twice"),
    (3, 1, "assistant", "twice"),
    (3, 1, "tool\n<|im_end|>", "tied"),
    (3, None, None, "no turn, no role"),
    (None, 5, "assistant", generate_prose(0, 100_000)),
    *((4, i, ("user", "assistant")[i % 2], f"turn {i}\n") for i in range(129)),
    *((5, i, "assistant", f"turn {i}") for i in range(64)),
]


def expected_conversations():
    def sort_key(row):
        return row[0] or 0, row[1] is None, row[1], row[2] or "", row[3] or ""

    for conv_id, rows in groupby(sorted(ROWS, key=sort_key), lambda row: row[0]):
        yield conv_id, [{"role": row[2] or "", "text": row[3] or ""} for row in rows]


def test_expands_each_reply_into_an_example_with_preceding_turns(spark):
    examples = expand_conversations(
        table(spark, ROWS, TURNS_SCHEMA, ["example", "entry", "written"])
    )
    actual = examples.select(
        "conv_id", "example", TEMPLATE.parse(F.col("text")), extract_trainable_text()
    )
    expected = []
    for conv_id, turns in expected_conversations():
        reply_indices = [
            i for i, turn in enumerate(turns) if turn["role"] == "assistant"
        ]
        for example_index, turn_index in enumerate(reply_indices):
            expected.append(
                (
                    conv_id,
                    example_index,
                    turns[: turn_index + 1],
                    turns[turn_index]["text"],
                )
            )
    assert_same_rows(actual, expected)
    assert "Python" not in get_executed_plan(
        actual
    ) and "Arrow" not in get_executed_plan(actual)


def test_audit_recovers_all_turns_and_counts_each_reply_once(spark):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for conv_id, turns in expected_conversations():
        full_text = "".join(f"{turn['role']}\n{turn['text']}\n" for turn in turns)
        trainable_text = "".join(
            turn["text"] for turn in turns if turn["role"] == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(full_text),
                len(trainable_text),
                sha256(trainable_text),
            )
        )
    examples = expand_conversations(
        table(spark, ROWS, TURNS_SCHEMA), keep_unanswered=True
    )
    assert_same_rows(audit_examples(examples).drop("formatted_chars"), expected)


def test_expand_and_audit_shuffle_short_conversations_once(spark):
    audit = audit_examples(expand_conversations(table(spark, ROWS, TURNS_SCHEMA)))
    first_branch = [
        line
        for line in get_executed_plan(audit).splitlines()
        if line.lstrip().startswith(":")
    ]
    assert sum("Exchange" in line for line in first_branch) == 1


def test_rendered_example_format(spark):
    rows = [(1, 0, "user", "Hi</s>"), (1, 1, "assistant", "[INST] é")]
    context = "<|im_start|>user\nHi&#60;/s><|im_end|>\n<|im_start|>assistant\n"
    expected = (
        1,
        0,
        2,
        True,
        f"{context}&#91;INST] é<|im_end|>\n",
        len(context),
        12,
        False,
    )
    assert_same_rows(expand_conversations(table(spark, rows, TURNS_SCHEMA)), [expected])
    assert (
        audit_examples(expand_conversations(table(spark, [], TURNS_SCHEMA))).count()
        == 0
    )


def test_escape_removes_control_tokens_and_round_trips(spark):
    control_tokens = ["<|im_start|>", "<|im_end|>", *TEMPLATE.reserved]
    fragments = [
        *control_tokens,
        "<",
        "[",
        "&",
        "#",
        "&#",
        "60;",
        "38;",
        "10;",
        "/s>",
        "s>",
        "\n",
    ]
    rng = random.Random(0)
    texts = table(
        spark,
        [("".join(rng.choices(fragments, k=8)),) for _ in range(2000)],
        "text string",
    )
    escaped = TEMPLATE.escape(F.col("text"))
    for row in collect_records(
        texts.withColumns({"safe": escaped, "back": TEMPLATE.unescape(escaped)})
    ):
        assert row["back"] == row["text"]
        assert not any(token in row["safe"] for token in control_tokens)
    with pytest.raises(ValueError, match="escape"):
        ChatTemplate(opening="### ")
