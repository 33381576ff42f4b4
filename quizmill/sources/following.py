"""Stream a directory tree so that each version of a file is ingested once.

Spark's file source reads each path only once and skips empty files and files named ``_*``, so
processed versions are tracked in a state table. A sweep reconciles the tree's listing with that
table and copies only the missed files to a Parquet staging folder, the stream's second source.

The file source also collects the full listing on the driver, whereas a sweep keeps it on the
executors. The file source therefore watches only small trees; large trees rely on sweeps alone.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizmill.functions.paths import file_name
from quizmill.schemas import STRING, TEXT_FILES, TIMESTAMP, build_schema
from quizmill.sources import file_source, trees
from quizmill.sources.folders import Folder
from quizmill.sources.lookups import join_stored, force_shuffle_join, only
from quizmill.sources.scratch import checkpoint
from quizmill.sources.tables import Table

PROCESSED_FILES = build_schema(path=STRING, modified_at=TIMESTAMP, taken_in=STRING)

# Maximum number of files, matching or not, in a tree watched by the file source.
MAX_WATCHED_FILES = 1000

_FILE_VERSION_KEY = ["path", "modified_at"]
_MISSED_FILES_DIR = "missed.parquet"


class FileTreeTracker:
    """Track the files under ``root`` that match ``name_regex`` (or the equivalent ``glob``).

    A file version is identified by path and modification time. The stream's state table and
    staging folder are stored in ``notes``. Each sweep updates ``is_large``. If the stream starts
    while the tree is small, or before any sweep, it uses the file source and sets ``is_watched``.
    """

    def __init__(
        self,
        root: Folder,
        name_regex: str,
        glob: str,
        notes: Folder,
        files_per_batch: int | None = None,
    ):
        self._root = root
        self._names = name_regex
        self._glob = glob
        self._notes = notes
        self._taken = Table(root.spark, notes / "taken").create(PROCESSED_FILES)
        self._files_per_batch = files_per_batch
        self.is_large = self.is_watched = False

    def stream(self) -> DataFrame:
        """Stream path, text and modified_at from both sources. Pass each batch to :meth:`take`."""
        self.is_watched = not self.is_large
        if self.is_watched:
            source_df = file_source.stream(
                self._root, self._glob, self._files_per_batch
            )
        else:
            source_df = file_source.idle_stream(self._root, self._notes)
        # When the batch size is limited, each staged Parquet file holds one batch.
        max_files_per_trigger = 1 if self._files_per_batch else None
        missed_df = file_source.stream_parquet(
            self._notes, _MISSED_FILES_DIR, TEXT_FILES, max_files_per_trigger
        )
        return (
            trees.decode_text_files(source_df)
            .select(*TEXT_FILES.names)
            .union(missed_df)
        )

    def take(self, batch_df: DataFrame, tag: str) -> DataFrame:
        """Return the latest version of each file in the batch, unless it was already processed.

        The batch must be materialized, with a sequence number in ``arrival``. The state table is
        written first, so if a file changes before its batch is replayed, the table keeps the
        version used by the batch's earlier writes and a sweep picks up the newer one.
        """
        versions_df = batch_df.select(*_FILE_VERSION_KEY).distinct()
        self._taken.append(versions_df.withColumn("taken_in", F.lit(tag)), tag)
        latest_df = batch_df.groupBy("path").agg(
            F.max(F.struct("modified_at", "arrival")).alias("last")
        )
        processed_df = self._taken.read().filter(F.col("taken_in") != tag)
        joined_df = join_stored(
            latest_df.select("path", "last.*"), processed_df, _FILE_VERSION_KEY, "left"
        )
        return only(
            batch_df, checkpoint(joined_df.filter("taken_in IS NULL").select("arrival"))
        )

    def sweep(self, caught_up: bool) -> bool:
        """Stage the file versions that the file source misses and return whether there were any.

        Ordinary new paths are left to the file source until it has ``caught_up``. After that they
        are staged too, because it may have listed them while they were still empty. New paths in
        a large tree are always staged.
        """
        spark = self._root.spark
        processed_df = self._taken.read()
        files_df = trees.list_files(spark, self._root.path)
        self.is_large = files_df.count() > MAX_WATCHED_FILES
        # Truncate timestamps to match the file source's millisecond precision.
        matching_df = files_df.filter(
            file_name("path").rlike(rf"(?s)\A(?:{self._names})\z")
        ).withColumn("modified_at", F.timestamp_millis(F.unix_millis("modified_at")))
        missed_df = matching_df.join(
            force_shuffle_join(processed_df), _FILE_VERSION_KEY, "left_anti"
        )
        if self._notes.has(_MISSED_FILES_DIR):
            staged_df = spark.read.schema(TEXT_FILES).parquet(
                self._notes / _MISSED_FILES_DIR
            )
            missed_df = missed_df.join(
                force_shuffle_join(staged_df), _FILE_VERSION_KEY, "left_anti"
            )
        if not (caught_up or self.is_large):
            seen_paths_df = force_shuffle_join(
                processed_df.selectExpr("path", "true AS overwritten").distinct()
            )
            is_skipped = F.col("overwritten") | file_source.is_ignored_file()
            missed_df = (
                missed_df.join(seen_paths_df, "path", "left")
                .filter(is_skipped)
                .drop("overwritten")
            )
        if (missed_df := checkpoint(missed_df)).isEmpty():
            return False
        decoded_df = trees.decode_text_files(
            trees.read_listed(missed_df, self._root.path)
        )
        write_options = (
            {"maxRecordsPerFile": self._files_per_batch}
            if self._files_per_batch
            else {}
        )
        writer = decoded_df.select(*TEXT_FILES.names).write.options(**write_options)
        writer.parquet(self._notes / _MISSED_FILES_DIR, mode="append")
        return True
