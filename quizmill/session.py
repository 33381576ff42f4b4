"""SparkSession factory with the recommended configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Python workers hold several copies of a batch, and rows may be whole files.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Recording call sites costs a dozen JVM round trips for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job has more stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. Jobs produce the same results on any session."""
    builder = SparkSession.builder.appName("quizmill").config(
        map={**SPARK_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
