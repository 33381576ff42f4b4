"""Versioned reports whose tables are published atomically as a set."""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quizmill.sources.folders import Folder
from quizmill.sources.scratch import run_concurrently
from quizmill.sources.tables import TEXT_CODEC


def publish_report(
    spark: SparkSession,
    path: str,
    tables: Mapping[str, DataFrame],
    file_format: str = "parquet",
) -> Folder:
    """Write the tables as a new report version under ``path`` and return its folder."""
    root = Folder(spark, path)
    versions = root.marked()
    next_version = int(versions[-1].partition("-")[0]) + 1 if versions else 1
    version_folder = Folder(spark, root / f"{next_version:09d}-{uuid.uuid4().hex[:8]}")
    options = {"compression": TEXT_CODEC} if file_format == "parquet" else {}
    writes = (
        partial(df.write.save, version_folder / name, file_format, **options)
        for name, df in tables.items()
    )
    run_concurrently(spark, *writes)
    version_folder.write_text("_SUCCESS", "")
    return version_folder


def read_report(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table from the latest committed report version under ``path``."""
    root = Folder(spark, path)
    versions = root.marked()
    if not versions:
        raise FileNotFoundError(f"no report has been published at {path}")
    return spark.read.parquet(root / f"{versions[-1]}/{name}")
