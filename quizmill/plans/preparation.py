"""Jobs that prepare raw uploads for loading: slicing bundles and converting files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizmill.adapters.converters import layout_converter, text_layer_converter
from quizmill.operators import boundaries, conversion, slicing
from quizmill.plans.conversion_steps import ConversionRun
from quizmill.schemas import SLICE_MANIFEST
from quizmill.sources.scratch import checkpoint
from quizmill.sources.workspace import Workspace


def derive_slice_manifest(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Detect each paper's page range in the bundled sources from the codes in its headers.

    The ranges are upserted into the bank's ``slice_manifest``, replacing previous ones for the same
    sources, and ``slice_source_papers`` uses them along with any manual entries. Sources without a
    paper code are listed in ``sources_without_papers``. Returns one row per detected paper.
    """
    workspace = Workspace(spark, data_dir, bank_dir)
    segments = checkpoint(
        boundaries.split_page_segments(workspace.read("source_pages"))
    )
    ranges = checkpoint(boundaries.detect_paper_ranges(segments))
    workspace.table("sources_without_papers").replace(
        boundaries.find_sources_without_papers(segments)
    )
    manifest = workspace.table("slice_manifest", ["source_id"]).create(SLICE_MANIFEST)
    previous_entries = manifest.read().join(
        segments.select("source_id").distinct(), "source_id"
    )
    entry_id_offset = manifest.read().selectExpr("coalesce(-min(entry_id), 0)").scalar()
    manifest.upsert(boundaries.to_manifest(ranges, previous_entries, entry_id_offset))
    return ranges


def slice_source_papers(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Split bundled sources into one page sequence per paper, according to the manifest.

    Pages are written to ``sliced_pages`` sorted by slice, so a filter on slice_id reads few files.
    Every slice in the manifest overwrites its previous output, even if it is now empty.
    """
    workspace = Workspace(spark, data_dir, bank_dir)
    manifest = workspace.read("slice_manifest")
    sort_columns = ["slice_id", "slice_page_no"]
    pages = slicing.slice_pages(workspace.read("source_pages"), manifest)
    pages = pages.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    return workspace.table("sliced_pages", key=["slice_id"]).upsert(
        pages, clear=manifest
    )


def slice_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the manifest against its sources for unused pages, shared pages and empty slices."""
    workspace = Workspace(spark, data_dir)
    return slicing.compute_slice_coverage(
        workspace.read("source_pages"), workspace.read("slice_manifest")
    )


def bundles_to_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the questions of every slice, flagging those that belong to an adjacent paper."""
    workspace = Workspace(spark, data_dir)
    return slicing.parse_slice_questions(
        workspace.read("source_pages"), workspace.read("slice_manifest")
    )


def admit_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which uploads would be converted and their output names, using only path and size."""
    files = Workspace(spark, data_dir).read("source_files").select("path", "length")
    return conversion.validate_files(files)


def convert_source_files(
    spark: SparkSession,
    data_dir: str,
    bank_dir: str | None = None,
    converter: Callable[[], conversion.Converter] = text_layer_converter,
) -> DataFrame:
    """Convert valid uploads to Markdown and record every file's status in ``converted``.

    Same as ``convert_new_uploads``, but returns each upload's error instead of its run history.
    """
    converted = ConversionRun(Workspace(spark, data_dir, bank_dir), converter).run()
    return converted.select("path", "stem", "status", "markdown", "error")


def convert_new_uploads(
    spark: SparkSession,
    data_dir: str,
    bank_dir: str | None = None,
    converter: Callable[[], conversion.Converter] = text_layer_converter,
    retry_failed: bool = False,
) -> DataFrame:
    """Incrementally update ``converted``, processing only content that is new to this converter.

    Files are deduplicated by content regardless of path, and modified files are reconverted.
    Rejected files are never opened, nor are files in a directory tree whose size and modification
    time are unchanged. Failed conversions are retried only with ``retry_failed``. Uploads removed
    from the input are retained. ``conversion_runs`` records the number of converter calls per run.

    Returns this run's uploads, each with the run it was ``converted_in`` and whether it ``reused``
    a previous conversion or that of a duplicate file.
    """
    converted = ConversionRun(
        Workspace(spark, data_dir, bank_dir), converter, retry_failed
    ).run()
    return converted[
        "run_no", "path", "stem", "status", "markdown", "converted_in", "reused"
    ]


def convert_scanned_pdfs(
    spark: SparkSession,
    data_dir: str,
    bank_dir: str | None = None,
    converter: Callable[[], conversion.Converter] = layout_converter,
) -> DataFrame:
    """Run OCR on unconverted scans and store their Markdown and figures.

    OCR is much slower than reading, so files are distributed across small tasks. Failed scans are
    retried. The result excludes uploads converted by previous runs.
    """
    converted = ConversionRun(
        Workspace(spark, data_dir, bank_dir), converter, retry_failed=True
    ).run()
    return converted.filter("converted_in IS NULL OR converted_in = run_no").select(
        "path",
        "stem",
        "status",
        "markdown",
        "error",
        F.map_keys("figures").alias("figures"),
    )


def output_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads whose outputs would overwrite each other if they were saved by name."""
    return conversion.find_name_collisions(
        Workspace(spark, data_dir).read("source_files")
    )
