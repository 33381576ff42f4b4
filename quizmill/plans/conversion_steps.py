"""Restartable steps that incrementally update the tables of converted uploads."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizmill.functions.text import digest
from quizmill.operators import conversion
from quizmill.operators.conversion import FIGURE_MAP_TYPE, Converter, to_named_converter
from quizmill.operators.skew import salted_join
from quizmill.schemas import BINARY, INT, LONG, STRING, TIMESTAMP, build_schema
from quizmill.sources import trees
from quizmill.sources.lookups import broadcast_if_small, only
from quizmill.sources.scratch import (
    checkpoint,
    run_concurrently,
    checkpoint_with_metrics,
    create_small_df,
    stage_as_parquet,
)
from quizmill.sources.workspace import Workspace

_RESULT_FIELDS = {
    "status": STRING,
    "markdown": STRING,
    "error": STRING,
    "figures": FIGURE_MAP_TYPE,
}
# The run that sent the content to the converter, and the path of the source upload.
_LINEAGE_FIELDS = {"converted_in": INT, "converted_from": STRING}

CONVERSIONS_SCHEMA = build_schema(
    converter=STRING, digest=BINARY, **_RESULT_FIELDS, **_LINEAGE_FIELDS
)
UPLOADS_SCHEMA = build_schema(
    path=STRING,
    stem=STRING,
    **_RESULT_FIELDS,
    length=LONG,
    modified_at=TIMESTAMP,
    converter=STRING,
    digest=BINARY,
    **_LINEAGE_FIELDS,
)
RUNS_SCHEMA = build_schema(
    run_no=INT,
    converter=STRING,
    uploads=LONG,
    refused=LONG,
    changed=LONG,
    converter_calls=LONG,
    converter_failures=LONG,
)

_FILE_VERSION_COLUMNS = ["path", "length", "modified_at"]


class ConversionRun:
    """An incremental run that hashes uploads, converts new content and upserts the results.

    ``conversions`` holds one result per converter and content digest. It is written after each
    batch (wave) of tasks, so an interruption loses at most one batch. ``converted`` holds the
    current state of every upload. A run is committed once its row is in ``conversion_runs``; until
    then, a restart resumes it with the same run number. Failed conversions are retried only if
    ``retry_failed`` is set.
    """

    def __init__(
        self,
        workspace: Workspace,
        converter: Callable[[], Converter],
        retry_failed: bool = False,
    ):
        self.work = workspace
        self.converter = to_named_converter(converter)
        self._outcomes = workspace.table("conversions", ["converter", "digest"]).create(
            CONVERSIONS_SCHEMA
        )
        self._uploads = workspace.table("converted", ["path"]).create(UPLOADS_SCHEMA)
        self._runs = workspace.table("conversion_runs", ["run_no"]).create(RUNS_SCHEMA)
        self.run_no = (
            1 if self._runs.is_new() else self._runs.highest("run_no").first()[0] + 1
        )
        self._retries = retry_failed and not self._outcomes.is_new()
        self._is_own = F.col("converter") == self.converter.identity
        is_retryable = F.expr(f"status = 'failed' AND converted_in < {self.run_no}")
        self._is_settled = self._is_own & ~(is_retryable & self._retries).eqNullSafe(
            True
        )

    def run(self) -> DataFrame:
        """Update the tables and return the stored rows for this run's uploads.

        ``reused`` is false for an upload whose content was converted in this run; among duplicates,
        that is the one with the lowest path. ``reused`` and ``converted_in`` are null unless the
        upload's status is "converted".
        """
        uploads, contents = self._identify()
        flagged, metrics = checkpoint_with_metrics(
            self._mark_changes(uploads),
            uploads=F.count("*"),
            refused=F.count("reject_reason"),
            changed=F.count_if("changed"),
            cost=F.sum(F.when(F.col("changed"), self.converter.cost(F.col("size")))),
        )
        changed = flagged.filter("changed")
        if metrics["cost"]:
            self._convert(
                changed.filter("digest IS NOT NULL"), contents, metrics["cost"]
            )
        stored, call_counts = run_concurrently(
            self.work.spark,
            lambda: self._file(changed) if metrics["changed"] else None,
            self._calls,
        )
        self._report(metrics | call_counts)
        if stored is None or metrics["changed"] < metrics["uploads"]:
            stored = only(self._uploads.read(), flagged.select("path"))
        is_newly_converted = f"converted_in = {self.run_no} AND converted_from = path"
        return stored.withColumns(
            {
                "run_no": F.lit(self.run_no),
                "converted_in": F.expr("if(status = 'converted', converted_in, NULL)"),
                "reused": F.expr(
                    f"if(status = 'converted', NOT ({is_newly_converted}), NULL)"
                ),
            }
        )

    def _identify(self) -> tuple[DataFrame, DataFrame]:
        """Return all uploads, with ``digest`` and ``size`` for valid ones, and the file contents.

        For a directory tree, only valid files with a new length or modification time are read, and
        each is read only once.
        """
        content = F.expr("if(reject_reason IS NULL, content, NULL)")
        metadata_cols = {
            "digest": digest(content),
            "size": F.length(content).cast("long"),
        }
        if not self.work.is_tree("source_files"):
            files = conversion.validate_files(self.work.delivered("source_files"))
            return files.withColumns(metadata_cols).drop("content"), files.filter(
                "reject_reason IS NULL"
            )
        listing = conversion.validate_files(
            trees.list_files(self.work.spark, self.work.data.path)
        )
        known_digests = (
            self._uploads.read()
            .filter(self._is_settled)
            .select(*_FILE_VERSION_COLUMNS, "digest")
        )
        listing = checkpoint(listing.join(known_digests, _FILE_VERSION_COLUMNS, "left"))
        needs_digest = F.expr("reject_reason IS NULL AND digest IS NULL")
        staged = stage_as_parquet(
            trees.read_listed(listing.filter(needs_digest), self.work.data.path),
            "uploads",
        )
        hashed = staged.withColumns(metadata_cols).drop("content")
        return (
            hashed.unionByName(listing.filter(~needs_digest), allowMissingColumns=True),
            staged,
        )

    def _mark_changes(self, uploads: DataFrame) -> DataFrame:
        """Add ``changed``, which is true if this version of the upload needs to be processed."""
        if self._uploads.is_new():
            return uploads.withColumn("changed", F.lit(True))
        version = F.struct("length", "modified_at", "digest")
        stored_versions = (
            self._uploads.read()
            .filter(self._is_settled)
            .select("path", version.alias("held"))
        )
        joined = uploads.join(stored_versions, "path", "left")
        return joined.withColumn("changed", ~version.eqNullSafe(F.col("held"))).drop(
            "held"
        )

    def _convert(
        self, uploads: DataFrame, contents: DataFrame, total_cost: int
    ) -> None:
        """Deduplicate by digest, convert content with no final result, and write each batch."""
        dedup_aggs = F.min("path").alias("path"), F.max("size").alias("size")
        pending = uploads.groupBy("digest").agg(*dedup_aggs)
        if not self._outcomes.is_new():
            pending = pending.join(
                self._outcomes.read().filter(self._is_settled), "digest", "left_anti"
            )
        write_results = (
            self._outcomes.upsert if self._retries else self._outcomes.append
        )
        lineage_cols = {
            "converter": F.lit(self.converter.identity),
            "converted_in": F.lit(self.run_no),
            "converted_from": F.col("path"),
        }
        for batch in self._waves(checkpoint(pending), contents, total_cost):
            write_results(
                conversion.convert_documents(batch, self.converter).withColumns(
                    lineage_cols
                )
            )

    def _waves(
        self, pending: DataFrame, contents: DataFrame, total_cost: int
    ) -> Iterator[DataFrame]:
        """Yield batches of pending files with their content, split into tasks of similar cost."""
        cores = self.work.spark.sparkContext.defaultParallelism
        cost_per_task = min(self.converter.bytes_per_task, -(-total_cost // cores))
        assignments, metrics = checkpoint_with_metrics(
            conversion.assign_tasks_by_cost(
                pending, self.converter.cost(F.col("size")), cost_per_task
            ),
            files=F.count("*"),
            tasks=F.coalesce(F.max("task") + 1, F.lit(0)),
        )
        assignments = broadcast_if_small(assignments.drop("size"), metrics["files"])
        tasks_per_batch = min(
            self.converter.tasks_per_wave or 4 * cores, max(metrics["tasks"], 1)
        )
        files = contents.select("path", "length", "content").join(assignments, "path")
        files = files.withColumn("wave", F.expr(f"task div {tasks_per_batch}"))
        if metrics["tasks"] > tasks_per_batch:
            files = stage_as_parquet(files, "uploads", partition_by="wave")
        partition_id = (F.col("task") % tasks_per_batch).cast("int")
        for batch_id in range(-(-metrics["tasks"] // tasks_per_batch)):
            yield files.filter(f"wave = {batch_id}").repartitionById(
                tasks_per_batch, partition_id
            )

    def _file(self, changed: DataFrame) -> DataFrame:
        """Upsert the changed uploads, each with its conversion result or rejection status."""
        hashed = changed.filter("digest IS NOT NULL").select(
            *_FILE_VERSION_COLUMNS, "stem", "digest"
        )
        digest_counts = hashed.groupBy("digest").count()
        results = self._outcomes.read().filter(self._is_own).drop("converter")
        if self.run_no > 1:
            results = only(results, digest_counts.select("digest"))
        updates = salted_join(
            hashed, results, "digest", "count", "path", sizes=digest_counts
        ).unionByName(
            conversion.with_default_status(changed.filter("digest IS NULL")),
            allowMissingColumns=True,
        )
        return self._uploads.upsert(
            updates.withColumn("converter", F.lit(self.converter.identity))
        )

    def _calls(self) -> dict[str, int]:
        """Count this run's converter calls and failures, including those before a restart."""
        run_results = self._outcomes.read().filter(
            self._is_own & (F.col("converted_in") == self.run_no)
        )
        count_exprs = (
            "count(*) AS converter_calls",
            "count(error) AS converter_failures",
        )
        return run_results.selectExpr(*count_exprs).first().asDict()

    def _report(self, metrics: dict[str, int]) -> None:
        record = metrics | {"run_no": self.run_no, "converter": self.converter.identity}
        self._runs.append(
            create_small_df(
                self.work.spark,
                [tuple(map(record.get, RUNS_SCHEMA.names))],
                RUNS_SCHEMA,
            )
        )
