"""Batch and streaming reads of directory trees on any Hadoop file system, using ``binaryFile``.

The source follows Hadoop's convention that a name starting with an underscore or a dot marks a
file that is still being written. It skips those and empty files. Path, length and modification time
come from the file listing, so Spark applies filters on them before opening any file.
"""

import re

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from quizmill.functions.paths import file_name
from quizmill.sources import lookups
from quizmill.sources.folders import Folder

_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _escape_glob(folder: Folder) -> str:
    """Return the folder's absolute path with glob metacharacters escaped."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", folder.absolute())


def _load_files(
    reader: DataFrameReader | DataStreamReader, root: Folder, glob: str = ""
) -> DataFrame:
    """Load relative path, length, modified_at and content with a batch or streaming reader."""
    files = reader.load(
        glob or _escape_glob(root), "binaryFile", _SCHEMA, recursiveFileLookup="true"
    )
    decoded_path = F.url_decode(
        F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    )
    return files.select(
        F.substr(decoded_path, F.lit(len(root.absolute().rstrip("/")) + 2)).alias(
            "path"
        ),
        F.col("_metadata.file_size").alias("length"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        "content",
    )


def scan_files(
    root: Folder, name_regex: str = ".*", max_bytes: int | None = None
) -> DataFrame:
    """Read files whose name matches ``name_regex``. Those over ``max_bytes`` have null content."""
    files = _load_files(root.spark.read, root).filter(
        file_name("path").rlike(rf"(?s)\A(?:{name_regex})\z")
    )
    if max_bytes is None:
        return files
    within_limit = F.col("length") <= max_bytes
    oversized = files.filter(~within_limit).drop("content")
    return files.filter(within_limit).unionByName(oversized, allowMissingColumns=True)


def read_listed_files(files: DataFrame, root: Folder) -> DataFrame:
    """Add the ``content`` of each listed file.

    For a small list, the paths are pushed down as a filter, so no other file is opened. Otherwise
    all files up to the maximum listed length are read, and the join drops the unlisted ones.
    """
    n_files, max_length = files.agg(F.count("*"), F.max("length")).first()
    contents = (
        scan_files(root).filter(F.col("length") <= max_length).select("path", "content")
    )
    if n_files <= lookups.MAX_BROADCAST_ROWS:
        hashes = files.select(F.xxhash64("path")).toArrow().column(0).to_pylist()
        contents = contents.filter(
            f"xxhash64(path) IN ({', '.join(map(str, hashes)) or 'NULL'})"
        )
    return files.join(lookups.force_shuffle_join(contents), "path", "left")


def is_ignored_file() -> Column:
    """Return a predicate on ``path`` and ``length`` matching the files that the source skips."""
    return F.col("path").rlike(r"(?:\A|/)[._]") | (F.col("length") == 0)


def _create_stream_reader(
    folder: Folder, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that processes files oldest first, with no effective age limit."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return folder.spark.readStream.options(maxFileAge="36500d", **rate_limit)


def stream(root: Folder, glob: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files whose name matches ``glob``, processing each path once."""
    return _load_files(
        _create_stream_reader(root, files_per_batch).option("pathGlobFilter", glob),
        root,
    )


def idle_stream(root: Folder, notes: Folder) -> DataFrame:
    """Return a placeholder source that lists no files but can replay a :func:`stream` batch.

    A restarted streaming query must keep the same sources. This one globs for a nonexistent name
    in the small folder ``notes``.
    """
    return _load_files(
        _create_stream_reader(root, None), root, f"{_escape_glob(notes)}/{{nothing}}"
    )


def stream_parquet(
    folder: Folder, name: str, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from a Parquet file or a growing Parquet folder, which need not exist yet."""
    reader = _create_stream_reader(folder, files_per_batch).schema(schema)
    return reader.parquet(f"{_escape_glob(folder)}/{{{name}}}")
