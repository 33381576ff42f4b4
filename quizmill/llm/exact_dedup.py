"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table, bucketed and sorted by digest. New digests are repartitioned to match
its buckets and sort-merge joined, so the index is scanned but never shuffled, whatever its size.
"""

import hashlib
import json
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quizmill.llm.frames import filter_by_verdicts, materialize, row_key, text_or_empty
from quizmill.operators.skew import salted_join
from quizmill.sources.folders import Folder

# Matches runs of ASCII whitespace other than a single plain space.
_IRREGULAR_WHITESPACE_PATTERN = r"\s{2,}|[\t-\r]"
_INDEX_METADATA_FILE = "_index.json"


def text_digest(text: Column) -> Column:
    """Return the SHA-256 of the text after collapsing each run of ASCII whitespace to one space."""
    return F.unhex(
        F.sha2(F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "), 256)
    )


class DigestIndex:
    """Persistent mapping from each seen text's ``digest`` to the retained document's ``keep_id``.

    The index is created at ``path`` if it does not exist. ``buckets`` defaults to the session's
    shuffle partition count; an existing index keeps its own bucket count. Concurrent writers are
    not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        folder = Folder(spark, path)
        if not folder.has(_INDEX_METADATA_FILE):
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            folder.write_text(_INDEX_METADATA_FILE, json.dumps({"buckets": buckets}))
        self.spark = spark
        self.buckets = json.loads(folder.read_text(_INDEX_METADATA_FILE))["buckets"]
        location = folder.absolute()
        self._table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
        )
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keep_id long) USING parquet"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS"
            f" LOCATION '{escaped_location}'"
        )

    def read(self) -> DataFrame:
        """Refresh the index table and return its current entries."""
        self.spark.catalog.refreshTable(self._table)
        return self.spark.table(self._table)

    def merge(self, digests_df: DataFrame, how: str) -> DataFrame:
        """Sort-merge join distinct digests with the index, bucket by bucket."""
        repartitioned_df = digests_df.repartition(self.buckets, "digest")
        return repartitioned_df.join(self.read().hint("merge"), "digest", how)

    def add(self, entries_df: DataFrame) -> None:
        """Append the (digest, keep_id) entries whose digest is not yet in the index."""
        new_entries_df = self.merge(entries_df.select("digest", "keep_id"), "left_anti")
        new_entries_df.write.insertInto(self._table)


def find_exact_duplicates(
    docs_df: DataFrame, index: DigestIndex, instalments: int = 1
) -> DataFrame:
    """Add documents to the index and return a deduplication verdict for each row.

    The result has doc_id, keep_id, group_size, kept, digest and row_key. For a text already in the
    index, the earlier document is kept; among new duplicates, the smallest id is kept.
    ``group_size`` counts the matching texts in ``docs_df``. New entries are appended in
    ``instalments`` batches of ascending ids, which bounds the size of each write. The call is
    idempotent: a rerun, even after a partial failure, gives the same verdicts and adds no entry
    twice.

    Null text is treated as empty, and texts are hashed in full regardless of length. Duplicate rows
    count towards ``group_size`` and get the same verdict. A null id is kept only if its text has no
    other id. Extra columns are ignored, and empty input gives empty output.
    """
    digest = text_digest(text_or_empty()).alias("digest")
    digests_df = materialize(docs_df.select("doc_id", row_key(), digest), "digests")
    groups_df = digests_df.groupBy("digest").agg(
        F.count("*").alias("group_size"), F.min("doc_id").alias("keep_id")
    )
    groups_df = materialize(groups_df, "groups")
    for batch_df in _split_by_id_range(groups_df, instalments):
        index.add(batch_df)
    canonical_df = materialize(
        index.merge(groups_df.drop("keep_id"), "inner"), "keepers"
    )
    return salted_join(
        digests_df, canonical_df, "digest", "group_size", "row_key"
    ).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "digest",
        "row_key",
    )


def drop_exact_duplicates(docs_df: DataFrame, index: DigestIndex) -> DataFrame:
    """Return each document kept by :func:`find_exact_duplicates` once, with all its columns."""
    return filter_by_verdicts(docs_df, find_exact_duplicates(docs_df, index))


def _split_by_id_range(groups_df: DataFrame, n_splits: int) -> list[DataFrame]:
    """Split the groups into ``keep_id`` ranges of roughly equal size, with null ids in the last."""
    probabilities = [i / n_splits for i in range(1, n_splits)]
    bounds = (
        groups_df.approxQuantile("keep_id", probabilities, 0.01)
        if probabilities
        else []
    )
    predicates = [
        F.coalesce(F.col("keep_id") <= bound, F.lit(False)) for bound in bounds
    ]
    return [
        groups_df.filter(current & ~previous)
        for previous, current in pairwise([F.lit(False), *predicates, F.lit(True)])
    ]
