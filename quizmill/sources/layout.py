"""File layout for large writes, using Spark's native bucketing and partitioning.

Rows are bucketed by their unique key, so updates join without shuffling the stored rows and
buckets are not skewed. They are also hash-partitioned by the lookup column, so a lookup reads only
the matching partitions. A layout affects query plans, never results.
"""

import hashlib
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quizmill.sources.folders import MARK_SUCCESS_SETTING, Folder

# Bucket and partition counts both grow with the square root of the row count, which keeps files
# at about this size or larger.
ROWS_PER_FILE = 100_000
BUCKETS_PER_PARTITION = 16
MAX_PARTITIONS = 1024

PARTITION_COLUMN = "shelf"


def _hash_partition_id(column: str, shelves: int) -> Column:
    return (
        F.pmod(F.xxhash64(F.col(column).cast("string")), F.lit(shelves))
        .cast("int")
        .alias(PARTITION_COLUMN)
    )


def get_partition_ids(values_df: DataFrame) -> list[int]:
    """Return the distinct partition ids of a single column's values, modulo ``MAX_PARTITIONS``."""
    partition_ids_df = values_df.select(
        _hash_partition_id(*values_df.columns, MAX_PARTITIONS)
    ).distinct()
    return [partition_id for (partition_id,) in partition_ids_df.collect()]


class Layout(NamedTuple):
    """Bucket count and partition count (``shelves``, a power of two). Zero means plain files."""

    buckets: int = 0
    shelves: int = 0

    @classmethod
    def for_rows(cls, n_rows: int) -> "Layout":
        """Choose a layout for ``n_rows``, using plain files if they cannot fill two partitions."""
        n_partitions = min(
            math.isqrt(n_rows // (ROWS_PER_FILE * BUCKETS_PER_PARTITION)),
            MAX_PARTITIONS,
        )
        n_partitions = 1 << (n_partitions.bit_length() - 1) if n_partitions > 1 else 0
        return cls(n_partitions * BUCKETS_PER_PARTITION, n_partitions)

    def write(
        self,
        df: DataFrame,
        folder: Folder,
        key: Sequence[str],
        shelve_by: str,
        **options: str,
    ) -> None:
        """Write rows to a new folder. Input that is already bucketed by ``key`` is not shuffled."""
        partitioned_df = self.align(df, key).select(
            "*", _hash_partition_id(shelve_by, self.shelves)
        )
        options |= {"path": folder.absolute(), MARK_SUCCESS_SETTING: "true"}
        writer = partitioned_df.write.partitionBy(PARTITION_COLUMN).bucketBy(
            self.buckets, *key
        )
        writer.saveAsTable(_table_name(folder), "parquet", **options)

    def align(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Repartition by ``key`` into one Spark partition per bucket."""
        return df.repartition(self.buckets, *key)

    def read_buckets(
        self, folder: Folder, schema: StructType, key: Sequence[str]
    ) -> DataFrame:
        """Read a folder with one task per bucket. Spark supports this only for catalog tables."""
        spark = folder.spark
        table_name = _table_name(folder)
        if not spark.catalog.tableExists(table_name):
            location = folder.absolute().replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}, {PARTITION_COLUMN} int) USING parquet"
                f" PARTITIONED BY ({PARTITION_COLUMN}) CLUSTERED BY ({', '.join(key)})"
                f" INTO {self.buckets} BUCKETS LOCATION '{location}'"
            )
        spark.catalog.recoverPartitions(table_name)
        return spark.table(table_name).drop(PARTITION_COLUMN)

    def read(
        self,
        root: Folder,
        folders: Sequence[str],
        schema: StructType,
        partition_ids: Sequence[int] | None,
    ) -> DataFrame:
        """Read subfolders in this layout, pruned to any ids from :func:`get_partition_ids`."""
        reader = root.spark.read.option("basePath", root.path)
        paths = [root / f for f in folders]
        if not self.shelves:
            return reader.schema(schema).parquet(*paths)
        df = reader.schema(
            StructType(list(schema)).add(PARTITION_COLUMN, "integer")
        ).parquet(*paths)
        if partition_ids is not None:
            df = df.filter(
                F.col(PARTITION_COLUMN).isin(
                    sorted({pid % self.shelves for pid in partition_ids})
                )
            )
        return df.drop(PARTITION_COLUMN)


def _table_name(folder: Folder) -> str:
    return f"bucketed_{hashlib.sha256(folder.absolute().encode()).hexdigest()[:24]}"
