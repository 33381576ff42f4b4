"""Grade the model's stored answers against the answer keys and aggregate the results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quizmill.functions.text import format_percent
from quizmill.operators.figures import with_figure_state
from quizmill.operators.groups import join_aggregate
from quizmill.operators.requests import join_papers
from quizmill.schemas import PAPER_KEY
from quizmill.vocabulary import (
    ALGEBRA,
    DIFFICULTIES,
    GEOMETRY,
    ANSWER_LETTERS,
    CORRECT_LABEL,
    UNCLASSIFIED,
    INCORRECT_LABEL,
)

# An answer is correct only if it exactly matches the answer key. A null key counts as incorrect.
IS_CORRECT = "(ai_answer = correct_answer) IS TRUE"

# Maps each column of the detail listing to its display header.
DISPLAY_HEADERS = {
    "question_number": "Câu",
    "difficulty_level": "Độ khó",
    "category": "Chủ đề",
    "correct_answer": "Đáp án",
    "ai_answer": "AI trả lời",
    "question_content": "Nội dung câu hỏi",
    "answer_explanation": "Giải thích của AI",
    "prompt": "Prompt gửi AI",
    "is_correct_str": "Kết quả",
}


def percent(numerator: str, denominator: str) -> str:
    """Build a SQL percentage expression that evaluates to 0 when the denominator is 0."""
    return f"coalesce(try_divide(100D * {numerator}, {denominator}), 0D)"


def solved(questions: DataFrame) -> DataFrame:
    """Return the questions with a non-null model answer, including empty answers."""
    return questions.filter("ai_answer IS NOT NULL")


def fill_missing_labels(questions: DataFrame) -> DataFrame:
    """Fill null difficulty and category values with the unclassified label."""
    return questions.fillna(UNCLASSIFIED, ["difficulty_level", "category"])


def grade_questions(questions: DataFrame) -> DataFrame:
    """Return solved questions with null labels filled, plus ``is_correct`` and ``is_correct_str``."""
    return fill_missing_labels(solved(questions)).selectExpr(
        "*",
        f"{IS_CORRECT} AS is_correct",
        f"if({IS_CORRECT}, '{CORRECT_LABEL}', '{INCORRECT_LABEL}') AS is_correct_str",
    )


def count_questions_by(graded: DataFrame, *columns: str) -> DataFrame:
    """Count ``questions`` grouped by ``columns``. Also accepts pre-aggregated counts."""
    total = F.sum("questions") if "questions" in graded.columns else F.count("*")
    return graded.groupBy(*columns).agg(total.alias("questions"))


def build_base_counts(graded: DataFrame) -> DataFrame:
    """Build the small pre-aggregated table from which every report summary can be derived."""
    answer_cols = ["correct_answer", "ai_answer", "is_correct", "is_correct_str"]
    return count_questions_by(graded, "difficulty_level", "category", *answer_cols)


def compute_summary_metrics(graded: DataFrame) -> DataFrame:
    """Return one row with solved, per-category and correct counts, and raw and formatted accuracy."""
    weight = "questions" if "questions" in graded.columns else "1L"
    conditions = {
        "solved": "true",
        "algebra": f"category = '{ALGEBRA}'",
        "geometry": f"category = '{GEOMETRY}'",
        "correct": "is_correct",
    }
    totals = (
        f"coalesce(sum(if({c}, {weight}, 0)), 0) AS {name}"
        for name, c in conditions.items()
    )
    return (
        graded.selectExpr(*totals)
        .withColumn(
            "accuracy", F.expr("coalesce(try_divide(correct, solved) * 100, 0D)")
        )
        .withColumn("accuracy_text", format_percent(F.col("accuracy")))
    )


def order_groups(counts: DataFrame, *order: Column | str) -> DataFrame:
    """Sort a small summary table and add a 1-based ``position`` column."""
    return counts.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def difficulty_histogram(graded: DataFrame) -> DataFrame:
    """Count questions per difficulty, ordered from easy to hard with unknown labels last."""
    level_index = F.array_position(F.lit(list(DIFFICULTIES)), F.col("difficulty_level"))
    return order_groups(
        count_questions_by(graded, "difficulty_level"),
        level_index == 0,
        level_index,
        "difficulty_level",
    )


def category_share(graded: DataFrame) -> DataFrame:
    """Return each category's question count and share of the total."""
    return count_questions_by(graded, "category").selectExpr(
        "*", "questions / sum(questions) OVER () AS share"
    )


def confusion_matrix(graded: DataFrame) -> DataFrame:
    """Count questions by answer key and model answer, excluding those without an answer key."""
    answer_cols = ["correct_answer", "ai_answer"]
    return order_groups(
        count_questions_by(graded.filter("correct_answer IS NOT NULL"), *answer_cols),
        *answer_cols,
    )


def outcome_counts(graded: DataFrame) -> DataFrame:
    """Count correct and incorrect answers."""
    return count_questions_by(graded, "is_correct_str").orderBy("is_correct_str")


def select_details(graded: DataFrame) -> DataFrame:
    """Select the id and detail listing columns of every graded question."""
    return graded.select("id", *DISPLAY_HEADERS)


def format_detail_listing(graded: DataFrame) -> DataFrame:
    """Select the detail listing columns and rename them to their display headers."""
    return graded.select(*DISPLAY_HEADERS).toDF(*DISPLAY_HEADERS.values())


def compute_paper_scores(questions: DataFrame, papers: DataFrame) -> DataFrame:
    """Compute each paper's accuracy and its stored, solved, solved geometry and correct counts."""
    counts = questions.groupBy("paper_id").agg(
        F.count("*").alias("stored"),
        F.count("ai_answer").alias("solved"),
        F.expr(
            f"count_if(ai_answer IS NOT NULL AND category = '{GEOMETRY}') AS geometry"
        ),
        F.expr(f"count_if({IS_CORRECT}) AS correct"),
    )
    return (
        papers.selectExpr("id AS paper_id", *PAPER_KEY)
        .join(counts, "paper_id", "left")
        .fillna(0)
        .withColumn("accuracy", F.expr(percent("correct", "solved")))
    )


def rank_papers(scores: DataFrame) -> DataFrame:
    """Add ``rank_in_year`` by ascending accuracy; null for papers with no solved questions.

    The window sorts only each year's distinct accuracy values, not all of its papers.
    """
    keys = ["academic_year", "accuracy"]
    lower_count_sql = (
        "sum(count) OVER (PARTITION BY academic_year ORDER BY accuracy) - count"
    )
    ranks = (
        scores.filter("solved > 0")
        .groupBy(*keys)
        .count()
        .selectExpr(*keys, f"{lower_count_sql} AS lower")
    )
    return (
        join_aggregate(scores, ranks, keys, "left")
        .withColumn("rank_in_year", F.expr("if(solved > 0, int(lower + 1), NULL)"))
        .drop("lower")
    )


def accuracy_cube(questions: DataFrame, papers: DataFrame) -> DataFrame:
    """Compute accuracy by year, category and difficulty, including all subtotals."""
    dimensions = ["academic_year", "category", "difficulty_level"]
    measures = {
        "solved": "true",
        "keyed": "correct_answer IS NOT NULL",
        "correct": "is_correct",
    }
    return (
        join_papers(grade_questions(questions), papers)
        .groupBy(*dimensions)
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in measures.items()
            )
        )
        .cube(*dimensions)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .selectExpr(
            "*",
            f"{percent('correct', 'solved')} AS accuracy",
            "try_divide(100D * correct, keyed) AS keyed_accuracy",
        )
    )


def compute_letter_metrics(questions: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and bias (predicted / actual count) per answer letter."""
    letter_structs = ", ".join(
        f"""struct('{letter}' AS letter,
            count_if(correct_answer = '{letter}') AS as_key,
            count_if(ai_answer = '{letter}') AS as_answer,
            count_if(correct_answer = '{letter}' AND ai_answer = '{letter}') AS hits)"""
        for letter in ANSWER_LETTERS
    )
    return (
        solved(questions)
        .filter("correct_answer IS NOT NULL")
        .selectExpr(f"array({letter_structs}) AS letters")
        .selectExpr("inline(letters)")
        .selectExpr(
            "*",
            "try_divide(hits, as_answer) AS answer_precision",
            "try_divide(hits, as_key) AS answer_recall",
            "try_divide(2 * hits, as_key + as_answer) AS f1",
            "try_divide(as_answer, as_key) AS bias",
        )
    )


def accuracy_by_figure_state(
    questions: DataFrame, papers: DataFrame, figures: DataFrame
) -> DataFrame:
    """Compute accuracy by category and by whether the figures were available to the model."""
    return (
        with_figure_state(join_papers(solved(questions), papers), figures)
        .groupBy("figure_state", "category")
        .agg(F.count("*").alias("solved"), F.expr(f"count_if({IS_CORRECT}) AS correct"))
        .withColumn("accuracy", F.expr(percent("correct", "solved")))
    )
