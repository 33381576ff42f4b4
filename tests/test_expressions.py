"""Hand-computed cases for parsing and business rules. All texts, even malformed ones, are synthetic."""

import pytest
from pyspark.sql import functions as F

from quizmill.functions import paths, prompts, replies, retry, text
from quizmill.operators import documents, grading, integrity
from quizmill.operators.replies import parse_replies
from quizmill.sources.lookups import apply_keyed_updates
from tests.support import assert_same_rows, create_dataset_df

BLOCK_CASES = {
    "đầu\nCâu 1: x?\nA. 1\nB. 2\n\nCâu 2. y?": [
        (1, "x?", {"A": "1", "B": "2"}),
        (2, "y?", {}),
    ],
    "Câu 1. x? A. 1 B.2 C. 3": [(1, "x?", {"A": "1", "B": "2", "C": "3"})],
    "Câu 1. x\r\nA. 1\r2\r\nB.\r\n\r\n": [(1, "x", {"A": "1\n2", "B": ""})],
    "Câu 1. x\nA. 1\n\n![](a.png)": [(1, "x", {"A": "1"})],
    "CÂU 7. 𝑥\nA. 1": [(7, "CÂU 7. 𝑥", {"A": "1"})],
    "Câu 2. xem câu 1 rồi tính\nA. 1": [
        (2, "xem", {}),
        (1, "câu 1 rồi tính", {"A": "1"}),
    ],
    "Câu 1. Cho điểm A. Tính x\nA. 1": [(1, "Cho điểm", {"A": "1"})],
    "Câu 1. Cho SA. Tính x\nA. 1": [(1, "Cho SA. Tính x", {"A": "1"})],
    "Câu 1. x\nA. 1\nC. 3\nD. góc ABC.": [(1, "x", {"A": "1", "C": "", "D": "góc AB"})],
    "Câu 2147483648. x\nB. 2": [(None, "x\nB. 2", {})],
    "không có gì": [],
}

REPLY_CASES = {
    'a ```json {"correct_answer":"B"} ``` b': (0, "B"),
    'x^{2} so {"correct_answer":"C"} end': (0, "C"),
    '{"correct_answer":"A","correct_answer":null}': (0, None),
    '{"correct_answer": [1, {"a": true}]}': (0, '[1,{"a":true}]'),
    r'{"correct_answer":"\frac 1"}': (0, "\frac 1"),
    r'{"correct_answer":"\\sqrt \pi \underline x"}': (1, r"\sqrt \pi \underline x"),
    "{'correct_answer' : 'A'}": (2, "A"),
    '{"correct_answer":"A"} and {"e":"2"}': (None, None),
    '{"correct_answer":"A"}, {"e":"2"}': (None, None),
    '{"correct_answer":"A",}': (None, None),
    '{"correct_answer":NaN}': (None, None),
    "```[1]```": (None, None),
    "```null```": (None, None),
}


def evaluate(spark, expression, inputs):
    df = spark.createDataFrame([(value,) for value in inputs], "x string")
    return dict(df.select("x", expression(F.col("x"))).collect())


def parse(spark, texts):
    files = [{"path": f"{n}.md", "text": text} for n, text in enumerate(texts)]
    blocks = documents.segment_questions(
        create_dataset_df(spark, "exam_documents", files)
    )
    parsed = {file["path"]: [] for file in files}
    for row in documents.parse_blocks(blocks).orderBy("block_no").collect():
        parsed[row.path].append(
            (row.question_number, row.question_content, row.options)
        )
    return dict(zip(texts, parsed.values()))


def test_parses_blocks_into_stems_and_options(spark):
    assert parse(spark, list(BLOCK_CASES)) == BLOCK_CASES


def test_multi_megabyte_question_is_not_truncated(spark):
    stem = "các SA.  c " * 200_000 + "x"
    option = "B C\n" * 200_000 + "y"
    (parsed,) = parse(spark, [f"Câu 1. {stem} A. {option}"]).values()
    assert parsed == [(1, stem, {"A": option})]


def test_replies_are_parsed_strictly_and_repaired(spark):
    calls = create_dataset_df(
        spark, "model_calls", ({"response": reply} for reply in REPLY_CASES)
    )
    rows = parse_replies(calls).collect()
    assert {
        row.response: (row.repair_level, row.correct_answer) for row in rows
    } == REPLY_CASES


def test_retry_delays_match_for_logged_and_live_calls(spark):
    delays = {
        "429": 60,
        "503": 240,
        "503 retry in 7.5s": 9.5,
        "high demand": 60,
        "400": None,
    }
    assert (
        evaluate(spark, lambda error: retry.retry_delay(error, F.lit(2)), delays)
        == delays
    )
    assert {error: retry.seconds_before_retry(error, 2) for error in delays} == delays


def test_safe_stem(spark):
    stems = {
        "a.b/đề thi (1).pdf": "đềthi1",
        "!!!.pdf": "output",
        "v.2_x-².PDF": "v2_x-²",
    }
    assert evaluate(spark, paths.safe_stem, stems) == stems


def test_percentages_round_exact_halves_to_even(spark):
    expected = {
        "6.25": "6.2%",
        "18.75": "18.8%",
        "0.15": "0.1%",
        "0": "0.0%",
        "100": "100.0%",
    }
    assert (
        evaluate(spark, lambda x: text.format_percent(x.cast("double")), expected)
        == expected
    )


def test_restore_latex_is_idempotent(spark):
    expected = {
        "\frac\t\times \neq\n": "\\frac\t\\times \\neq\n",
        "\nequal\r\n": "\nequal\r\n",
    }
    assert evaluate(spark, replies.restore_latex, expected) == expected
    second_pass = evaluate(spark, replies.restore_latex, expected.values())
    assert all(before == after for before, after in second_pass.items())


@pytest.mark.parametrize("has_figures", [True, False])
def test_prompt_contains_question_verbatim(spark, has_figures):
    content = "100% {options} \\frac{1}{2} $1"
    options = '{"A": "{content}"}'
    (prompt,) = evaluate(
        spark,
        lambda x: prompts.build_prompt(x, F.lit(options), F.lit(has_figures)),
        [content],
    ).values()
    assert 0 < prompt.index(content) < prompt.index(options)
    assert (prompts.FIGURE_HINT in prompt) == has_figures
    assert all(
        word in prompt for word in ("correct_answer", "Trung bình", "Hình học", "\\\\")
    )


def test_missing_answer_key_counts_as_incorrect_and_is_excluded_from_confusion_matrix(
    spark,
):
    pairs = [("A", "A"), ("A", "a"), (None, "B"), ("C", None)]
    rows = ({"correct_answer": key, "ai_answer": answer} for key, answer in pairs)
    graded = grading.grade_questions(create_dataset_df(spark, "questions", rows))
    summary = grading.compute_summary_metrics(graded).first()
    assert (summary.solved, summary.correct, summary.accuracy_text) == (3, 1, "33.3%")
    assert sum(row.questions for row in grading.confusion_matrix(graded).collect()) == 2


def test_enrichments_overwrite_with_nulls_and_never_insert(spark):
    before = [{"id": 1, "difficulty_level": "Khó"}, {"id": 2, "ai_answer": "D"}]
    updates = create_dataset_df(
        spark, "questions", ({"id": n, "ai_answer": "A"} for n in (1, 3))
    )
    updates = updates.select("id", "ai_answer", "prompt", *updates.columns[8:11])
    after = apply_keyed_updates(
        create_dataset_df(spark, "questions", before), updates, ["id"]
    )
    assert_same_rows(
        after["id", "ai_answer", "difficulty_level"], [(1, "A", None), (2, "D", None)]
    )


def test_validate_papers_applies_defaults_and_length_checks(spark):
    papers = spark.createDataFrame([("101",), ("9" * 51,), (None,)], "code string")
    assert [tuple(row)[1:] for row in integrity.validate_papers(papers).collect()] == [
        ("2025", 50, None),
        ("2025", 50, "long_code"),
        ("2025", 50, "no_code"),
    ]
