"""Read directory trees of exam files as DataFrames, one row per file.

If PyArrow supports the file system, executors both list and read the files. This includes empty
files and names that start with an underscore, and no single process holds the full listing. Other
file systems, and streams, use Spark's built-in file source (see :mod:`quizmill.sources.file_source`).
In both cases, filters on path, length or modification time apply before a file is opened, and no
files are opened unless the query selects their content. Dotfiles are skipped, except for figures.
"""

import logging
import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quizmill.functions.binding import project_once
from quizmill.functions.paths import file_name
from quizmill.schemas import FIGURE_KEY, TEXT_FILES
from quizmill.sources import file_source
from quizmill.sources.folders import Folder
from quizmill.sources.scratch import checkpoint, checkpoint_with_metrics

DOCUMENT_NAME_PATTERN = r".*\.md"
KEY_FILE_NAME_PATTERN = r"result\.(csv|cdv)"
DOCUMENT_GLOB = "*.md"
KEY_FILE_GLOB = "result.{csv,cdv}"

_BATCH_BYTES = 32 * 1024 * 1024
_BYTES_PER_TASK = 128 * 1024 * 1024
_OPEN_COST_BYTES = 64 * 1024

# Number of folders a listing task visits before the remainder is redistributed across tasks.
FOLDERS_PER_TASK = 256

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "length": pa.int64(),
        "micros": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
_ENTRY_DDL = "path string, length long, micros long, is_folder boolean"


def open_tree(uri: str) -> fs.FileSystem:
    """Return a PyArrow file system rooted at a Hadoop-style URI, for use in tasks."""
    filesystem, root = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    return fs.SubTreeFileSystem(root, filesystem)


def _resolve_pyarrow_uri(folder: Folder) -> str | None:
    """Return the URI that tasks use to open the folder, or None if PyArrow cannot access it."""
    try:
        open_tree(folder.uri())
    except (pa.ArrowException, OSError) as exc:
        message = (
            "reading %s through Spark's file source, without empty, _* and .* files: %s"
        )
        logging.getLogger(__name__).warning(message, folder.path, exc)
        return None
    return folder.uri()


def list_files(
    spark: SparkSession,
    root: str,
    names: str = ".*",
    folders_per_task: int = FOLDERS_PER_TASK,
    with_hidden: bool = False,
) -> DataFrame:
    """List files under ``root`` whose name matches ``names``: relative path, length, modified_at."""
    if not (uri := _resolve_pyarrow_uri(Folder(spark, root))):
        return file_source.scan_files(Folder(spark, root), names).drop("content")

    def walk_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_tree(uri)
        name_pattern = re.compile(names, re.DOTALL)
        queue = deque(path for batch in batches for path in batch["path"].to_pylist())
        for _ in range(len(queue) + folders_per_task):
            if not queue:
                return
            files = []
            for entry in filesystem.get_file_info(fs.FileSelector(queue.popleft())):
                if entry.base_name.startswith(".") and not with_hidden:
                    continue
                if entry.type == fs.FileType.Directory:
                    queue.append(entry.path)
                elif entry.is_file and name_pattern.fullmatch(entry.base_name):
                    micros = entry.mtime_ns // 1000
                    files.append(
                        {"path": entry.path, "length": entry.size, "micros": micros}
                    )
            if files:
                yield pa.RecordBatch.from_pylist(files, _ENTRY_SCHEMA)
        yield pa.RecordBatch.from_pylist(
            [{"path": p, "is_folder": True} for p in queue], _ENTRY_SCHEMA
        )

    folders, files = spark.range(1, numPartitions=1).selectExpr("'' AS path"), None
    while True:
        entries, metrics = checkpoint_with_metrics(
            folders.mapInArrow(walk_folders, _ENTRY_DDL), folders=F.count("is_folder")
        )
        new_files = entries.filter("is_folder IS NULL")
        files = new_files if files is None else files.union(new_files)
        if not metrics["folders"]:
            return files.selectExpr(
                "path", "length", "timestamp_micros(micros) AS modified_at"
            )
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            metrics["folders"] // folders_per_task,
        )
        folders = (
            entries.filter("is_folder")
            .select("path")
            .repartition(num_partitions, "path")
        )


def _content_column(uri: str, max_bytes: int | None) -> Column:
    """Return the bytes at ``path`` as a column, which allows column pruning and filter pushdown."""

    def read_file(filesystem: fs.FileSystem, path: str) -> bytes | None:
        try:
            with filesystem.open_input_stream(path, compression=None) as stream:
                return stream.read()
        except (FileNotFoundError, PermissionError):
            return None

    @F.arrow_udf("binary")
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem = open_tree(uri)
        for paths in batches:
            contents, buffered_bytes = [], 0
            for num_read, path in enumerate(paths.to_pylist(), 1):
                contents.append(None if path is None else read_file(filesystem, path))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _BATCH_BYTES or num_read == len(paths):
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0

    within_size_limit = (
        F.lit(True) if max_bytes is None else F.col("length") <= max_bytes
    )
    return read_files(F.when(within_size_limit, F.col("path")))


def _repartition_by_size(files: DataFrame) -> DataFrame:
    """Repartition a file listing based on the total size of its files."""
    cost_bytes = files.agg(F.sum(F.col("length") + _OPEN_COST_BYTES)).first()[0] or 0
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(max(parallelism, cost_bytes // _BYTES_PER_TASK), "path")


def read_listed(files: DataFrame, root: str) -> DataFrame:
    """Add a ``content`` column to a file listing, opening only the listed files, once per action.

    The content is null if the file no longer exists or permission is denied. Other errors fail the
    task so that Spark retries it.
    """
    folder = Folder(files.sparkSession, root)
    if not (uri := _resolve_pyarrow_uri(folder)):
        return file_source.read_listed_files(files, folder)
    return _repartition_by_size(files).select(
        "*", project_once(content=_content_column(uri, None))
    )


def read_binary(
    spark: SparkSession,
    root: str,
    names: str = ".*",
    max_bytes: int | None = None,
    folders_per_task: int = FOLDERS_PER_TASK,
) -> DataFrame:
    """Read files under ``root`` whose name matches ``names``: path, length, modified_at, content.

    Files larger than ``max_bytes`` are not opened and have null content. Filtering on the content
    column reads files twice; :func:`read_listed` avoids this.
    """
    if not (uri := _resolve_pyarrow_uri(Folder(spark, root))):
        return file_source.scan_files(Folder(spark, root), names, max_bytes)
    listing = _repartition_by_size(list_files(spark, root, names, folders_per_task))
    return listing.withColumn("content", _content_column(uri, max_bytes))


def decode_text_files(files: DataFrame) -> DataFrame:
    """Decode ``content`` as UTF-8 into ``text`` and rename ``length`` to ``size_bytes``."""
    text_expr = "try_validate_utf8(CAST(content AS string)) AS text"
    return files.selectExpr("path", text_expr, "modified_at", "length AS size_bytes")


def read_text_files(spark: SparkSession, root: str, names: str) -> DataFrame:
    """Read whole files as path, text, modified_at and size_bytes. Invalid UTF-8 gives null text."""
    return decode_text_files(read_binary(spark, root, names))


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """Read the Markdown exam documents under a folder."""
    return read_text_files(spark, root, DOCUMENT_NAME_PATTERN)


def read_key_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the answer key files under a folder."""
    return read_text_files(spark, root, KEY_FILE_NAME_PATTERN)


def list_figures(
    spark: SparkSession, root: str, papers_at_root: bool = False
) -> DataFrame:
    """List files of any extension under ``<year>/<code>`` folders, except documents and answer keys.

    Returns academic_year, code, name, path, length and modified_at. The name is the remainder of
    the path and may start with a dot. With ``papers_at_root``, year and code are the first two path
    segments. Otherwise they may be nested under delivery folders, and each file is assigned to the
    nearest ancestor containing a document, falling back to the nearest whose parent is named like a
    year, then to its own folder. Duplicates across deliveries are resolved by keeping the path that
    sorts last.
    """
    is_document = file_name("path").rlike(rf"(?s)\A(?:{DOCUMENT_NAME_PATTERN})\z")
    is_key_file = file_name("path").rlike(rf"\A(?:{KEY_FILE_NAME_PATTERN})\z")
    listing = list_files(spark, root, with_hidden=True)
    files = listing.withColumn("parts", F.split("path", "/"))
    max_level_expr = "1" if papers_at_root else "size(parts) - 2"
    candidates = (
        files.filter(~is_document & ~is_key_file & (F.size("parts") > 2))
        .selectExpr("*", f"explode(sequence(1, {max_level_expr})) AS level")
        .selectExpr(
            *listing.columns,
            "level",
            "slice(parts, 1, level + 1) AS folder",
            "parts[level - 1] AS academic_year",
            "parts[level] AS code",
            "array_join(slice(parts, level + 2, size(parts)), '/') AS name",
        )
    )
    if papers_at_root:
        return candidates.select(*FIGURE_KEY, *listing.columns)
    document_folders = files.filter(is_document).selectExpr(
        "slice(parts, 1, size(parts) - 1) AS folder", "true AS has_document"
    )
    priority = F.expr("struct(has_document, academic_year RLIKE '^[0-9]{4,}$', level)")
    return (
        candidates.join(document_folders.distinct(), "folder", "left")
        .groupBy(*listing.columns)
        .agg(F.max_by(F.struct(*FIGURE_KEY), priority).alias("key"))
        .select("key.*", F.struct(*listing.columns).alias("file"))
        .groupBy(*FIGURE_KEY)
        .agg(F.max("file").alias("file"))
        .select(*FIGURE_KEY, "file.*")
    )
