"""Run data quality checks on the stored questions and normalize them for export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizmill.functions.json_text import decode_image_refs, decode_options
from quizmill.functions.markup import LATEX_FIGURE
from quizmill.functions.text import SPACE
from quizmill.operators.requests import join_papers
from quizmill.schemas import PAPER_KEY
from quizmill.vocabulary import DEFAULT_TOTAL_QUESTIONS, ANSWER_LETTERS


def check_paper_completeness(papers: DataFrame, questions: DataFrame) -> DataFrame:
    """Check each paper's stored question numbers against the range from 1 to its declared total.

    The first gap is either 1 or follows a stored number, so only those candidates are checked. The
    full range is never generated, and a paper's numbers are never sorted or collected.
    """
    expected_totals = papers.selectExpr(
        "id AS paper_id",
        f"greatest(coalesce(total_questions, {DEFAULT_TOTAL_QUESTIONS}), 0) AS expected",
    )
    candidates = questions.join(expected_totals, "paper_id").selectExpr(
        "paper_id",
        "expected",
        """inline(array(
            struct(bigint(question_number) AS number, 1 AS held,
                   int(correct_answer IS NULL) AS keyless),
            struct(question_number + 1L AS number, 0 AS held, 0 AS keyless)))""",
    )
    number_counts = (
        candidates.unionByName(
            expected_totals.selectExpr("*", "1L AS number", "0 AS held", "0 AS keyless")
        )
        .groupBy("paper_id", "expected", "number")
        .agg(F.sum("held").alias("held"), F.sum("keyless").alias("keyless"))
        .withColumn("in_range", F.expr("(number BETWEEN 1 AND expected) IS TRUE"))
    )
    return (
        number_counts.groupBy("paper_id", "expected")
        .agg(
            F.expr("sum(held) AS stored"),
            F.expr("expected - count_if(in_range AND held > 0) AS missing"),
            F.expr(
                "int(min(if(in_range AND held = 0, number, NULL))) AS first_missing"
            ),
            F.expr("sum(if(in_range, 0, held)) AS stray"),
            F.expr("sum(keyless) AS without_key"),
        )
        .withColumn("complete", F.expr("missing = 0 AND stray = 0"))
    )


def find_question_defects(questions: DataFrame) -> DataFrame:
    """Return one row per question and detected scanning or parsing defect."""
    content = F.col("question_content")
    has_all_labels = " AND ".join(
        f"array_contains(labels, '{letter}')" for letter in ANSWER_LETTERS
    )
    checks = {
        "empty_stem": content.rlike(rf"\A{SPACE}*+\z"),
        "marker_left": content.rlike(rf"(?iu)\Acâu{SPACE}++[0-9]"),
        "open_formula": ~content.rlike(r"\A[^$]*+(?:\$[^$]*+\$[^$]*+)*+\z"),
        "unlinked_figure": content.contains(LATEX_FIGURE),
        "no_options": F.isnull("labels"),
        "missing_option": F.expr(f"NOT ({has_all_labels})"),
        "empty_option": F.array_contains("texts", ""),
        "equal_options": F.expr(
            "array_distinct(array_remove(texts, '')) != array_remove(texts, '')"
        ),
        "image_in_option": F.expr("contains(array_join(texts, ' '), '![')"),
        "key_not_offered": F.expr("NOT array_contains(labels, correct_answer)"),
    }
    defect = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return (
        questions.withColumn("options", decode_options(F.col("options")))
        .withColumns(
            {"labels": F.map_keys("options"), "texts": F.map_values("options")}
        )
        .select("id", defect.alias("defect"), "paper_id")
        .filter("defect IS NOT NULL")
    )


def build_export_rows(questions: DataFrame, papers: DataFrame) -> DataFrame:
    """Return the questions of registered papers, with options and image lists as compact JSON."""
    return join_papers(questions, papers).select(
        "id",
        *PAPER_KEY,
        "question_number",
        "question_content",
        F.to_json(decode_options(F.col("options"))).alias("options_json"),
        F.to_json(decode_image_refs(F.col("image_urls"))).alias("images_json"),
    )
