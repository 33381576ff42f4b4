"""Run streaming queries that write to the bank's tables exactly once, even across restarts."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quizmill.operators.groups import union_all
from quizmill.sources.following import FileTreeTracker
from quizmill.sources.scratch import checkpoint, is_local
from quizmill.sources.workspace import Workspace

# Takes a micro-batch and the idempotency tag to use for all of its writes.
BatchHandler = Callable[[DataFrame, str], None]

_STREAM_DEFAULTS = {
    # Keep state on disk, since the call ids retained for deduplication would outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Update mode does not wait for the watermark, so no-data micro-batches produce no output.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a stream. By default, the job processes all available data and stops.

    With ``every``, such as '1 minute', it keeps running and polls for new files at that interval.
    Directory trees are then also scanned for overwritten files every ``sweep_seconds``. For a large
    tree, a single scan detects both new and overwritten files at the shorter of the two intervals.
    """

    files_per_batch: int | None = None
    every: str | None = None
    sweep_seconds: int = 300


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    workspace: Workspace,
    name: str,
    stream: DataFrame,
    handler: BatchHandler,
    pace: TriggerConfig,
) -> StreamingQuery:
    """Start a streaming query that is checkpointed in the bank directory.

    On restart, Spark replays the unfinished batch. The batch gets the same tag, so any writes it
    already committed are skipped.
    """

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch, f"{query_id}.{batch_id}")

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(handle_batch)
        .trigger(**trigger)
    )
    settings = dict(_STREAM_DEFAULTS)
    if is_local(workspace.spark):
        # Each shuffle partition opens its own state store, and they are not coalesced at runtime.
        settings["spark.sql.shuffle.partitions"] = str(
            workspace.spark.sparkContext.defaultParallelism
        )
    with _temporary_defaults(workspace.spark, settings):
        return writer.start(checkpointLocation=workspace.bank / f"streams/{name}")


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def _seconds(spark: SparkSession, interval: str) -> int:
    """Convert an interval such as '1 minute' to whole seconds, with a minimum of one."""
    interval_end = F.timestamp_seconds(F.lit(0)) + F.lit(interval).cast("interval")
    return max(spark.range(1).select(F.unix_seconds(interval_end)).first()[0], 1)


class InputFileStream:
    """A named stream of documents, answer key files or both, read from tables or a directory tree.

    Batches have the columns path, text, modified_at and ``dataset``. A file in a tree is read once
    per version, is reprocessed when overwritten, and appears at most once per batch.
    """

    def __init__(self, workspace: Workspace, name: str, datasets: Sequence[str]):
        self._work = workspace
        self._name = name
        self._datasets = datasets
        self._trees: dict[str, FileTreeTracker] = {}

    def run(self, handler: BatchHandler, pace: TriggerConfig) -> None:
        """Pass each micro-batch to ``handler`` until the stream terminates."""
        for dataset in self._datasets:
            if tracker := self._work.followed_tree(
                dataset, self._name, pace.files_per_batch
            ):
                self._trees[dataset] = tracker
        self._sweep(caught_up=False)
        query = self._start(handler, pace)
        if not pace.every:
            await_queries(query)
            if self._sweep(caught_up=True):
                await_queries(self._start(handler, pace))
            return
        try:
            poll_seconds = min(
                pace.sweep_seconds, _seconds(self._work.spark, pace.every)
            )
            while not query.awaitTermination(
                pace.sweep_seconds if self._is_watched() else poll_seconds
            ):
                is_idle = (
                    query.lastProgress is not None
                    and not query.status["isDataAvailable"]
                )
                self._sweep(caught_up=is_idle or not self._is_watched())
                needs_restart = any(
                    t.is_watched and t.is_large for t in self._trees.values()
                )
                if needs_restart and is_idle and query.isActive:
                    query.stop()
                    query = self._start(handler, pace)
        finally:
            query.stop()

    def _is_watched(self) -> bool:
        return all(tracker.is_watched for tracker in self._trees.values())

    def _sweep(self, caught_up: bool) -> bool:
        return any([tracker.sweep(caught_up) for tracker in self._trees.values()])

    def _start(self, handler: BatchHandler, pace: TriggerConfig) -> StreamingQuery:
        def handle_batch(batch: DataFrame, tag: str) -> None:
            handler(self._new_versions(batch, tag) if self._trees else batch, tag)

        stream = union_all(
            *(self._stream(name, pace.files_per_batch) for name in self._datasets)
        )
        return start(self._work, self._name, stream, handle_batch, pace)

    def _stream(self, dataset: str, files_per_batch: int | None) -> DataFrame:
        stream = self._work.stream(dataset, files_per_batch, for_parsing=True)
        if tracker := self._trees.get(dataset):
            stream = stream.unionByName(tracker.stream())
        return stream.withColumn("dataset", F.lit(dataset))

    def _new_versions(self, batch: DataFrame, tag: str) -> DataFrame:
        checkpointed = checkpoint(
            batch.withColumn("arrival", F.monotonically_increasing_id())
        )
        by_dataset = {
            name: checkpointed.filter(F.col("dataset") == name)
            for name in self._datasets
        }
        by_dataset |= {
            name: tracker.take(by_dataset[name], tag)
            for name, tracker in self._trees.items()
        }
        return union_all(*by_dataset.values()).drop("arrival")
