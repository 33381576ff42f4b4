"""Jobs that compare models and combine their answers."""

from pyspark.sql import DataFrame, SparkSession

from quizmill.operators import call_log, consensus, votes
from quizmill.sources.workspace import Workspace


def _load_votes(workspace: Workspace) -> DataFrame:
    return votes.extract_votes(workspace.current_calls())


def model_scoreboard(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Compare models by failures, JSON repairs, accuracy and latency."""
    workspace = Workspace(spark, data_dir, bank_dir)
    return call_log.compute_model_metrics(
        workspace.read("model_calls", for_parsing=True), workspace.read("questions")
    )


def majority_answers(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Combine the models' answers to each question by majority vote."""
    return votes.majority_vote(_load_votes(Workspace(spark, data_dir, bank_dir)))


def compare_models(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Compare each pair of models on the questions that both answered, using McNemar's test."""
    workspace = Workspace(spark, data_dir, bank_dir)
    return votes.compare_models(_load_votes(workspace), workspace.read("questions"))


def suspect_answer_keys(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """List the answer keys that are missing or probably wrong according to model consensus."""
    workspace = Workspace(spark, data_dir, bank_dir)
    return votes.find_suspect_keys(
        _load_votes(workspace),
        workspace.read("questions"),
        workspace.read("exam_papers"),
    )


def weighted_consensus(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Infer the most likely answers without answer keys, weighting models by mutual agreement."""
    return consensus.weighted_consensus(
        _load_votes(Workspace(spark, data_dir, bank_dir))
    )


def calibrate_difficulty(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Fit a Rasch model to estimate question difficulty and model ability on a common scale."""
    workspace = Workspace(spark, data_dir, bank_dir)
    return consensus.fit_rasch_model(
        _load_votes(workspace), workspace.read("questions")
    )
