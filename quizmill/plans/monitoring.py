"""Jobs that monitor model calls: errors, backlog, outages, retry compliance, volume and latency."""

from pyspark.sql import DataFrame, SparkSession

from quizmill.operators import call_log
from quizmill.sources.workspace import Workspace


def _calls(spark: SparkSession, data_dir: str, bank_dir: str | None) -> DataFrame:
    return Workspace(spark, data_dir, bank_dir).read("model_calls")


def triage_call_errors(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Determine whether to retry each failed call and how long to back off."""
    return call_log.triage_errors(_calls(spark, data_dir, bank_dir))


def enrichment_backlog(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Count questions per year that are answered, have a usable stored reply or need a new call."""
    workspace = Workspace(spark, data_dir, bank_dir)
    return call_log.summarize_backlog(
        workspace.read("questions"),
        workspace.read("exam_papers"),
        workspace.current_calls(),
    )


def stuck_questions(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Find pending questions whose model calls repeatedly fail, and report the cause."""
    workspace = Workspace(spark, data_dir, bank_dir)
    return call_log.find_stuck_questions(
        workspace.read("questions"), workspace.current_calls()
    )


def outage_episodes(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Find the periods in which a model was unavailable."""
    return call_log.detect_outages(_calls(spark, data_dir, bank_dir))


def early_retries(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Find retries that workers made sooner than the backoff policy allows."""
    return call_log.find_early_retries(_calls(spark, data_dir, bank_dir))


def approx_questions_called(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct questions sent to each model, per day and overall."""
    return call_log.approx_count_questions(_calls(spark, data_dir, bank_dir))


def call_latency_quantiles(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Estimate median and tail latency per model, to size workers and timeouts."""
    return call_log.compute_latency_quantiles(_calls(spark, data_dir, bank_dir))
