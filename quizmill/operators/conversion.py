"""Validate uploaded files and convert them to Markdown with a user-supplied converter."""

import hashlib
import inspect
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass
from functools import cache, partial
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import MapType, StructType

from quizmill.functions import markup
from quizmill.functions.binding import project_once
from quizmill.functions.paths import file_name, safe_stem
from quizmill.functions.text import digest
from quizmill.operators.groups import hash_bucket, with_prefix_sum
from quizmill.operators.isolation import Aborted, Isolated
from quizmill.schemas import BINARY, STRING, build_schema
from quizmill.vocabulary import DEFAULT_YEAR, MAX_UPLOAD_BYTES, UPLOAD_EXTENSIONS

FIGURE_MAP_TYPE = MapType(STRING, BINARY)

_RESULT_SCHEMA = build_schema(
    status=STRING, markdown=STRING, error=STRING, figures=FIGURE_MAP_TYPE
)
_TASK_ASSIGNMENT_BUCKETS = 4096


class Converted(NamedTuple):
    """Markdown and the figures it links to. Converters may return this instead of a string."""

    markdown: str
    figures: dict[str, bytes]


Converter = Callable[[bytes], str | Converted]


@dataclass(frozen=True)
class NamedConverter:
    """A converter factory with its cache key and batching settings.

    Cached results are reused only for the same ``name`` and ``version``. A task processes about
    ``bytes_per_task`` or ``files_per_task``, whichever is reached first. Results are persisted
    after every ``tasks_per_wave`` tasks, which defaults to four per core.

    If ``seconds_per_file`` is set, the converter runs in a subprocess with that timeout. A file
    that times out or crashes the subprocess fails in the same way as one that raises an exception.
    """

    factory: Callable[[], Converter]
    name: str
    version: str
    bytes_per_task: int = 32 * 1024 * 1024
    files_per_task: int = 20
    tasks_per_wave: int | None = None
    seconds_per_file: float | None = None

    def __call__(self) -> Converter:
        return self.factory()

    @property
    def identity(self) -> str:
        """The cache key for this converter's results."""
        return f"{self.name}@{self.version}"

    def cost(self, size: Column) -> Column:
        """Return a file's scheduling cost in bytes, or null if its size is null."""
        min_cost = max(self.bytes_per_task // self.files_per_task, 1)
        return F.when(size.isNotNull(), F.greatest(size, F.lit(min_cost)))


def to_named_converter(factory: Callable[[], Converter]) -> NamedConverter:
    """Wrap a factory in a ``NamedConverter`` unless it already is one.

    A plain factory is versioned by a hash of its pickled form and module source, so any change to
    either reconverts all uploads. Pass a ``NamedConverter`` to control cache invalidation.
    """
    if isinstance(factory, NamedConverter):
        return factory
    target = getattr(factory, "func", factory)
    target = target if hasattr(target, "__qualname__") else type(target)
    version_hash = hashlib.sha256(cloudpickle.dumps(factory))
    with suppress(OSError, TypeError):
        version_hash.update(inspect.getsource(inspect.getmodule(target)).encode())
    name = f"{target.__module__}.{target.__qualname__}"
    return NamedConverter(factory, name, version_hash.hexdigest()[:16])


def validate_files(
    files: DataFrame,
    extensions: Sequence[str] = UPLOAD_EXTENSIONS,
    max_bytes: int = MAX_UPLOAD_BYTES,
) -> DataFrame:
    """Add ``reject_reason`` ('bad_extension', 'too_large' or null) and the output ``stem``."""
    is_allowed = file_name("path").rlike(
        rf"(?is).(?:{'|'.join(map(re.escape, extensions))})\z"
    )
    reason = F.when(~is_allowed, "bad_extension").when(
        F.col("length") > max_bytes, "too_large"
    )
    return files.withColumns(
        {"reject_reason": reason, "stem": F.when(is_allowed, safe_stem("path"))}
    )


def with_default_status(
    validated_files: DataFrame,
    extensions: Sequence[str] = UPLOAD_EXTENSIONS,
    max_bytes: int = MAX_UPLOAD_BYTES,
) -> DataFrame:
    """Add the default ``status`` and ``error``, which apply to rejected or unreadable files."""
    error = (
        F.when(
            F.col("reject_reason") == "bad_extension",
            f"not a {' or '.join(extensions)} file",
        )
        .when(F.col("reject_reason") == "too_large", f"larger than {max_bytes} bytes")
        .otherwise("the file could not be read")
    )
    status = F.coalesce("reject_reason", F.lit("failed"))
    return validated_files.withColumns({"status": status, "error": error})


def assign_tasks_by_cost(
    files: DataFrame, cost: Column, cost_per_task: int
) -> DataFrame:
    """Assign zero-based task ids. A task exceeds ``cost_per_task`` by at most its last file's cost."""
    chunk = hash_bucket(["path"], _TASK_ASSIGNMENT_BUCKETS)
    with_offsets = with_prefix_sum(
        files, "task", F.least(cost, F.lit(cost_per_task)), [], chunk, ["path"]
    )
    return with_offsets.withColumn("task", F.expr(f"task div {cost_per_task}"))


def _outcome(convert: Converter, content: bytes) -> dict[str, Any]:
    try:
        result = convert(content)
        markdown, figures = (result, {}) if isinstance(result, str) else result
        figures = {name.encode(): bytes(data) for name, data in dict(figures).items()}
        return {
            "status": "converted",
            "markdown": markdown.encode(),
            "figures": figures,
        }
    except Exception as exc:
        message = f"{type(exc).__name__}: {exc}"
        return {"status": "failed", "error": message.encode(errors="replace")}


def _isolated_outcome(isolated: Isolated, content: bytes) -> dict[str, Any]:
    try:
        return isolated(content)
    except Aborted as exc:
        return {"status": "failed", "error": f"the converter {exc}"}


@contextmanager
def _open_converter(
    factory: Callable[[], Converter],
) -> Iterator[Callable[[bytes], dict[str, Any]]]:
    """Yield a per-task conversion function that lazily loads the converter on first use."""
    if timeout_seconds := getattr(factory, "seconds_per_file", None):
        with closing(
            Isolated(lambda: partial(_outcome, factory()), timeout_seconds)
        ) as runner:
            yield partial(_isolated_outcome, runner)
    else:
        get_converter = cache(factory)
        yield lambda content: _outcome(get_converter(), content)


def convert_documents(
    files: DataFrame,
    converter_factory: Callable[[], Converter],
    extensions: Sequence[str] = UPLOAD_EXTENSIONS,
    max_bytes: int = MAX_UPLOAD_BYTES,
) -> DataFrame:
    """Convert each file, replacing its content with stem, status, markdown, error and figures.

    The factory runs once per task to avoid reloading the OCR model. The content of rejected files
    is never sent to Python workers, and an exception fails only the file that raised it.
    """
    content = F.expr("if(reject_reason IS NULL, content, NULL)")
    validated_files = validate_files(files, extensions, max_bytes).withColumn(
        "content", content
    )
    pending_files = with_default_status(validated_files, extensions, max_bytes).drop(
        "reject_reason"
    )
    passthrough_schema = pending_files.drop(
        "content", "status", "error"
    ).schema.toNullable()
    schema = StructType([*passthrough_schema, *_RESULT_SCHEMA])
    arrow_schema = to_arrow_schema(schema)

    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with _open_converter(converter_factory) as convert:
            for batch in batches:
                results = batch.drop_columns("content").to_pylist()
                for result, data in zip(results, batch["content"]):
                    if data.is_valid:
                        result.update({"error": None} | convert(data.as_py()))
                yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return pending_files.mapInArrow(convert_partition, schema)


def to_exam_documents(conversions: DataFrame) -> DataFrame:
    """Map converted uploads that contain a paper code to documents in that paper's folder.

    Rows have path, text, modified_at, upload_path, academic_year and code. The file name is the
    hex-encoded full upload path, so names are unique and preserve the uploads' sort order.
    """
    documents = conversions.where("status = 'converted'").select(
        F.col("path").alias("upload_path"),
        F.col("markdown").alias("text"),
        "modified_at",
        project_once(
            academic_year=F.coalesce(
                markup.extract_year("markdown"), F.lit(DEFAULT_YEAR)
            ),
            code=markup.extract_paper_code("markdown"),
        ),
    )
    path = F.format_string("%s/%s/%s.md", "academic_year", "code", F.hex("upload_path"))
    return documents.where("code IS NOT NULL").withColumn("path", path)


def find_name_collisions(files: DataFrame) -> DataFrame:
    """Return output stems shared by multiple valid files, with the latest file's path for each."""
    return (
        validate_files(files)
        .where("reject_reason IS NULL")
        .groupBy("stem", digest("content"))
        .agg(
            F.count("*").alias("files"),
            F.expr("max(struct(modified_at, path)) AS latest"),
        )
        .toDF("stem", "digest", "files", "latest")
        .groupBy("stem")
        .agg(
            F.sum("files").alias("files"),
            F.count("digest").alias("contents"),
            F.expr("max(latest).path AS latest_path"),
        )
        .where("files > 1")
    )
