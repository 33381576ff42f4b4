"""Jobs that grade the model's stored answers."""

from pyspark.sql import DataFrame, SparkSession

from quizmill.operators import grading, sampling
from quizmill.sources.reports import publish_report
from quizmill.sources.scratch import checkpoint
from quizmill.sources.workspace import Workspace


def _load_graded_questions(
    spark: SparkSession, data_dir: str, bank_dir: str | None
) -> DataFrame:
    return grading.grade_questions(
        Workspace(spark, data_dir, bank_dir).read("questions")
    )


def publish_evaluation(workspace: Workspace, questions: DataFrame) -> DataFrame:
    """Publish all report tables for one snapshot of the bank and return the stored summary metrics."""
    graded = grading.grade_questions(questions)
    base_counts = checkpoint(grading.build_base_counts(graded))
    tables = {
        "headline": grading.compute_summary_metrics(base_counts),
        "difficulty": grading.difficulty_histogram(base_counts),
        "category": grading.category_share(base_counts),
        "confusion": grading.confusion_matrix(base_counts),
        "outcomes": grading.outcome_counts(base_counts),
        "details": grading.format_detail_listing(graded),
    }
    report_dir = publish_report(workspace.spark, workspace.bank / "evaluation", tables)
    return workspace.spark.read.schema(tables["headline"].schema).parquet(
        report_dir / "headline"
    )


def evaluate_model(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Publish summary metrics, four breakdowns and per-question grades under ``evaluation``."""
    workspace = Workspace(spark, data_dir, bank_dir)
    return publish_evaluation(workspace, workspace.read("questions"))


def difficulty_histogram(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Count answered questions per difficulty label, from easy to hard."""
    return grading.difficulty_histogram(
        _load_graded_questions(spark, data_dir, bank_dir)
    )


def category_share(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Return the count and share of answered questions per category."""
    return grading.category_share(_load_graded_questions(spark, data_dir, bank_dir))


def confusion_matrix(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Count questions for each combination of correct answer and model answer."""
    return grading.confusion_matrix(_load_graded_questions(spark, data_dir, bank_dir))


def outcome_counts(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Count the model's correct and incorrect answers."""
    return grading.outcome_counts(_load_graded_questions(spark, data_dir, bank_dir))


def graded_question_details(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Return each answered question with its grade, and write a display copy to ``graded_listing``."""
    workspace = Workspace(spark, data_dir, bank_dir)
    graded = grading.grade_questions(workspace.read("questions"))
    workspace.table("graded_listing").replace(grading.format_detail_listing(graded))
    return grading.select_details(graded)


def accuracy_by_paper(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Score the model on each paper and rank papers within each year from hardest to easiest."""
    workspace = Workspace(spark, data_dir, bank_dir)
    scores = grading.compute_paper_scores(
        workspace.read("questions"), workspace.read("exam_papers")
    )
    return grading.rank_papers(scores.drop("geometry"))


def accuracy_cube(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Compute accuracy by year, category and difficulty, including all subtotals."""
    workspace = Workspace(spark, data_dir, bank_dir)
    return grading.accuracy_cube(
        workspace.read("questions"), workspace.read("exam_papers")
    )


def answer_letter_metrics(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Compute precision, recall and over-prediction per answer letter to detect position bias."""
    return grading.compute_letter_metrics(
        Workspace(spark, data_dir, bank_dir).read("questions")
    )


def accuracy_by_figure_state(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Show how missing figures affect the model's accuracy."""
    workspace = Workspace(spark, data_dir, bank_dir)
    return grading.accuracy_by_figure_state(
        workspace.read("questions"),
        workspace.read("exam_papers"),
        workspace.read("figures"),
    )


def accuracy_intervals(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Estimate 95% confidence intervals for accuracy with a cluster bootstrap over papers."""
    questions = Workspace(spark, data_dir, bank_dir).read("questions")
    return sampling.accuracy_intervals(questions, seed=seed)


def review_sample(
    spark: SparkSession,
    data_dir: str,
    bank_dir: str | None = None,
    size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Sample answered questions for manual review, stratified by category, difficulty and grade."""
    questions = Workspace(spark, data_dir, bank_dir).read("questions")
    return sampling.review_sample(questions, size, seed)
