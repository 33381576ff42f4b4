"""Shared DataFrame helpers for materializing intermediate tables and filtering rows by verdict."""

from collections.abc import Callable
from contextlib import ExitStack
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizmill.llm.sieve import join_with_prefilter
from quizmill.sources.scratch import ScratchFolder

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"

# Cleanup callbacks to run when the innermost materialize_with_cleanup call exits.
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets a cap.

    With Spark's default, each task can hold several off-heap copies of tens of megabytes of text.
    The setting is not restored, because Spark reads it only when the DataFrame is evaluated.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to shared scratch storage and read it back to truncate its lineage."""
    folder = ScratchFolder(df.sparkSession, label)
    if stack := _cleanup_stack.get():
        stack.callback(folder.remove)
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def materialize_with_cleanup(compute: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of ``compute``, then delete the intermediate tables it materialized.

    They are also deleted on failure. Only the returned DataFrame is safe to use afterwards.
    """
    with ExitStack() as stack:
        token = _cleanup_stack.set(stack)
        try:
            df = compute()
        finally:
            _cleanup_stack.reset(token)
        return materialize(df, label)


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(col_name, F.lit(""))


def text_bytes(col_name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(col_name).cast("binary")


def row_key() -> Column:
    """Build a key from id and text hash, to distinguish documents with null or duplicate ids."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text")).alias("row_key")


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with working columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, replacing fields of the same name."""
    if conflicts := [
        name for name in df.schema["row"].dataType.names if name.lower() in extra_cols
    ]:
        df = df.withColumn("row", F.col("row").dropFields(*conflicts))
    return df.select("row.*", *extra_cols)


def filter_by_verdicts(docs_df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``verdicts_df``, deduplicated by ``row_key``.

    Only dropped or duplicated keys are joined, so as long as those are few, most texts are not
    shuffled.
    """
    exceptions_df = materialize(
        verdicts_df.groupBy("row_key")
        .agg(F.count("*").alias("copies"), F.bool_or("kept").alias("kept"))
        .filter("copies > 1 OR NOT kept"),
        "exceptions",
    )
    keyed_df = docs_df.select(row_key(), pack_row())
    duplicate_keys_df = exceptions_df.filter("kept")
    result_df = join_with_prefilter(keyed_df, exceptions_df, "row_key", "left_anti")
    if not duplicate_keys_df.isEmpty():
        min_row = F.min_by("row", F.col("row").cast("string")).alias("row")
        deduplicated_df = (
            join_with_prefilter(keyed_df, duplicate_keys_df, "row_key", "left_semi")
            .groupBy("row_key")
            .agg(min_row)
        )
        result_df = result_df.union(deduplicated_df)
    return unpack_row(result_df)
