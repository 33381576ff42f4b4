"""Jobs that train on answered questions and label the bank without model calls."""

from pyspark.sql import DataFrame, SparkSession

from quizmill.operators import learning, topics
from quizmill.sources.workspace import Workspace


def _questions(spark: SparkSession, data_dir: str, bank_dir: str | None) -> DataFrame:
    return Workspace(spark, data_dir, bank_dir).read("questions", for_parsing=True)


def predict_category(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Classify every question as algebra or geometry, with a confidence score."""
    return learning.predict_category(_questions(spark, data_dir, bank_dir))


def predict_difficulty(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Predict the difficulty label of every question."""
    return learning.predict_difficulty(_questions(spark, data_dir, bank_dir))


def predict_wrong_answers(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Score the risk that each model answer is wrong, to prioritise review where no key exists."""
    workspace = Workspace(spark, data_dir, bank_dir)
    return learning.predict_wrong_answers(
        workspace.read("questions"),
        workspace.read("exam_papers"),
        workspace.read("figures"),
    )


def discover_topics(
    spark: SparkSession,
    data_dir: str,
    bank_dir: str | None = None,
    seed: int = 0,
    min_questions: int = 0,
) -> DataFrame:
    """Cluster questions into up to twenty topics using only their text.

    Words that occur in fewer than ``min_questions`` questions, such as OCR errors, are ignored.
    """
    questions = _questions(spark, data_dir, bank_dir)
    return topics.discover_topics(questions, seed=seed, min_questions=min_questions)
