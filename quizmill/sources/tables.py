"""Parquet tables with atomic append, update and replace operations.

Every write goes to a new numbered commit directory and becomes visible once Spark has written its
``_SUCCESS`` marker, so an interrupted job leaves the table unchanged. Small updates are
merge-on-read: only the changed rows are written, and readers drop older rows with the same key.
Large updates write a new snapshot. Files are never overwritten or deleted. Concurrent writers are
not supported.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from functools import cached_property, partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quizmill.sources import lookups
from quizmill.sources.folders import MARK_SUCCESS_SETTING, Folder
from quizmill.sources.layout import Layout, get_partition_ids
from quizmill.sources.lookups import (
    broadcast_if_small,
    is_large,
    prefilter_by_keys,
    force_shuffle_join,
    apply_keyed_updates,
)
from quizmill.sources.scratch import checkpoint, run_concurrently, create_small_df

_DEFINITION_FILE = "_table.json"

# Every read must merge the upserts since the last snapshot, so this many trigger compaction.
MAX_UPSERTS = 64

# An update that affects at least this fraction of the rows rewrites the whole table.
REWRITE_THRESHOLD = 0.05

# Compresses text-heavy tables (questions, prompts, replies) far better than Spark's default codec.
TEXT_CODEC = "zstd"


def list_tables(folder: Folder) -> list[str]:
    """Return the names of the tables directly under a folder."""
    return folder.marked(_DEFINITION_FILE)


class _Commit(NamedTuple):
    number: str
    kind: str
    attempt: str
    tag: str

    @property
    def folder(self) -> str:
        return "commit=" + "-".join(self)

    @property
    def layout(self) -> Layout:
        return Layout(*map(int, self.attempt.split("x")[1:]))


class Table:
    """A Parquet table at ``path``, with rows updated and deleted by the ``key`` columns.

    Writes return the rows as stored. A write with a ``tag`` is idempotent: repeating it returns the
    rows of the original commit, so micro-batches are safe to replay. If ``shelve_by`` is set, large
    appends and snapshots are partitioned on that column using a :class:`Layout`. ``codec`` sets the
    compression codec and defaults to the session configuration.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        shelve_by: str | None = None,
        codec: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._design = dict(
            key=key, partition_by=partition_by, shelve_by=shelve_by, codec=codec
        )
        self._last_number: int | None = None
        self._last_changes: tuple[list[_Commit], DataFrame | None] = [], None

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.folder.has(_DEFINITION_FILE)

    def is_new(self) -> bool:
        """Return whether the table has neither base data nor a completed commit."""
        return not (self.exists() and (self._definition["base"] or self._commits()))

    def reads_base(self) -> bool:
        """Return whether the table still depends on its base files."""
        return self._live()[1] is not None

    def create(self, schema: StructType, base: str | None = None) -> "Table":
        """Create the table if it does not exist, referencing the Parquet data at ``base`` in place."""
        if not self.exists():
            definition_json = json.dumps(
                {"schema": schema.jsonValue(), "base": base, **self._design}
            )
            self.folder.write_text(_DEFINITION_FILE, definition_json)
            self._definition = json.loads(definition_json)
        return self

    def read(self) -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame."""
        return self._visible(self._current())

    def read_for(self, values: DataFrame) -> DataFrame:
        """Return a superset of the rows matching these ``shelve_by`` values, pruning large tables."""
        if not is_large(df := self.read()):
            return df
        lookup_keys = checkpoint(
            values.select(self._definition["shelve_by"]).distinct()
        )
        pruned_df = self._current(
            partial(self._scan, shelves=get_partition_ids(lookup_keys))
        )
        return prefilter_by_keys(self._visible(pruned_df), lookup_keys)

    def deleted(self) -> DataFrame:
        """Return the keys of deleted rows."""
        return self._current().filter("_deleted").select(*self._definition["key"])

    def highest(self, *columns: str) -> DataFrame:
        """Return one row with each column's maximum, floored at 0. Includes keys of deleted rows."""
        lower_bounds = (max([0, *self._noted("max", column)]) for column in columns)
        max_exprs = (
            f"greatest(max({name}), {bound}) AS {name}"
            for name, bound in zip(columns, lower_bounds)
        )
        return self._scan_plain().selectExpr(*max_exprs)

    def append(self, df: DataFrame, tag: str = "", n_rows: int = 0) -> DataFrame:
        """Append rows, using the estimated row count ``n_rows`` to choose the layout."""
        return self._write("append", self._conform(df), tag, n_rows)

    def upsert(
        self, df: DataFrame, tag: str = "", clear: DataFrame | None = None
    ) -> DataFrame:
        """Insert rows, replacing all existing rows whose key is in ``df`` or ``clear``."""
        df = self._conform(df)
        if clear is not None:
            df = df.unionByName(self._tombstones(clear), allowMissingColumns=True)
        if sum(commit.kind == "upsert" for commit in self._live()[0]) >= MAX_UPSERTS:
            self.compact()
        return self._write("upsert", df, tag)

    def update(
        self, updates_df: DataFrame, tag: str = "", among: DataFrame | None = None
    ) -> int:
        """Apply the columns of ``updates_df``, including nulls, to existing rows with the same key.

        Returns the row count of ``updates_df``, which is evaluated several times and should be
        materialized or cheap to compute. If ``among`` is a subset of the table known to contain the
        target rows, a small update reads only that subset.
        """
        key = self._definition["key"]
        update_count, row_count = run_concurrently(
            self.spark, updates_df.count, self._size
        )
        if update_count >= max(REWRITE_THRESHOLD * row_count, 1):
            existing_df = self._current(self._scan_buckets).drop("commit")
            if (layout := self._layout(row_count)).buckets:
                # Align with the buckets so that the join and the write share one shuffle.
                existing_df = layout.align(existing_df, key)
            self._write(
                "snapshot",
                apply_keyed_updates(existing_df, updates_df, key),
                tag,
                row_count,
            )
        elif update_count:
            existing_df = self.read() if among is None else among
            target_df = existing_df.drop(
                *(name for name in updates_df.columns if name not in key)
            )
            target_df = target_df.join(
                broadcast_if_small(updates_df.select(*key), update_count),
                key,
                "left_semi",
            )
            self.upsert(updates_df.join(force_shuffle_join(target_df), key), tag)
        return update_count

    def delete(self, keys: DataFrame) -> None:
        """Delete all rows with the given keys."""
        self._write("upsert", self._tombstones(keys))

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the contents of the table with ``df``."""
        return self._write("snapshot", self._conform(df))

    def compact(self) -> None:
        """Rewrite the table as a single snapshot, so that older commits are no longer read."""
        row_count = self._size() if self._definition.get("shelve_by") else 0
        self._write(
            "snapshot", self._current(self._scan_buckets).drop("commit"), "", row_count
        )

    @cached_property
    def _definition(self) -> dict:
        return json.loads(self.folder.read_text(_DEFINITION_FILE))

    @cached_property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._definition["schema"]).toNullable()

    def _commits(self) -> list[_Commit]:
        names = (name.removeprefix("commit=") for name in self.folder.marked())
        commits = [_Commit(*name.split("-", 3)) for name in names]
        self._last_number = int(commits[-1].number) if commits else 0
        return commits

    def _live(self) -> tuple[list[_Commit], str | None]:
        """Return the commits from the last snapshot onward, and the base path if there is no snapshot."""
        commits = self._commits()
        snapshot_indices = [
            i for i, commit in enumerate(commits) if commit.kind == "snapshot"
        ]
        return commits[max(snapshot_indices, default=0) :], (
            None if snapshot_indices else self._definition["base"]
        )

    @cached_property
    def _file_schema(self) -> StructType:
        return StructType(list(self._schema)).add("_deleted", "boolean")

    def _noted(self, agg_func: str, column: str) -> list[int]:
        """Return an aggregate per commit with a layout, cached in its directory to avoid rescans."""

        def compute_aggregate(commit: _Commit) -> int:
            return (
                self._scan([commit]).selectExpr(f"{agg_func}({column})").first()[0] or 0
            )

        return [
            self.folder.remember(
                f"{commit.folder}/_{agg_func}.{column}",
                partial(compute_aggregate, commit),
            )
            for commit in self._live()[0]
            if commit.layout.shelves
        ]

    def _scan_plain(self) -> DataFrame:
        commits, base = self._live()
        return self._scan(
            [commit for commit in commits if not commit.layout.shelves], base
        )

    def _size(self) -> int:
        return sum(self._noted("count", "commit")) + self._scan_plain().count()

    def _scan(
        self,
        commits: list[_Commit],
        base: str | None = None,
        shelves: list[int] | None = None,
    ) -> DataFrame:
        schema = StructType(list(self._file_schema)).add("commit", "string")
        dfs = []
        if base:
            base_df = self.spark.read.schema(schema).parquet(base)
            dfs.append(base_df.withColumn("commit", F.lit("")))
        for layout in sorted({commit.layout for commit in commits}):
            folders = [commit.folder for commit in commits if commit.layout == layout]
            dfs.append(layout.read(self.folder, folders, schema, shelves))
        if not dfs:
            return create_small_df(self.spark, [], schema)
        return reduce(lambda acc, df: acc.unionByName(df), dfs)

    def _scan_buckets(
        self, commits: list[_Commit], base: str | None = None
    ) -> DataFrame:
        """Scan using the bucketing of the largest live commit, so only the other rows are shuffled."""
        largest = max(self._live()[0], key=lambda commit: commit.layout, default=None)
        if not (largest and largest.layout.buckets):
            return self._scan(commits, base)
        layout = largest.layout
        key = self._definition["key"]
        remaining_df = layout.align(
            self._scan([c for c in commits if c != largest], base), key
        )
        if largest not in commits:
            return remaining_df
        folder = Folder(self.spark, self.folder / largest.folder)
        bucketed_df = layout.read_buckets(folder, self._file_schema, key)
        bucketed_df = bucketed_df.withColumn("commit", F.lit("-".join(largest)))
        return remaining_df.unionByName(bucketed_df, allowMissingColumns=True)

    def _current(self, scan_fn: Callable[..., DataFrame] | None = None) -> DataFrame:
        """Return the rows and tombstones that have not been superseded by a later upsert."""
        scan_fn, (commits, base) = scan_fn or self._scan, self._live()
        upserts = [commit for commit in commits if commit.kind == "upsert"]
        last_idx = commits.index(upserts[-1]) if upserts else 0
        if not upserts or not (base or last_idx):
            return scan_fn(commits, base)
        older_df = scan_fn(commits[:last_idx], base)
        changed_keys = self._changes(commits[: last_idx + 1], base)
        unchanged_df = older_df.alias("older").join(
            changed_keys.alias("changed"), self._supersedes(), "left_anti"
        )
        return unchanged_df.unionByName(scan_fn(commits[last_idx:]))

    def _supersedes(self) -> Column:
        key_conditions = (
            f"older.`{name}` = changed.`{name}`" for name in self._definition["key"]
        )
        return F.expr(" AND ".join([*key_conditions, "older.commit < changed.commit"]))

    def _changes(self, commits: list[_Commit], base: str | None) -> DataFrame:
        """Return the upserted keys that may supersede a row, each with its latest ``commit``.

        Keys compress so well that Spark would broadcast millions of them, so they are counted
        explicitly. A large set is filtered to the keys that actually supersede a row, which avoids
        shuffling the older rows when most keys are inserts. The result is cached until the next
        upsert.
        """
        cached_commits, changed_keys = self._last_changes
        if cached_commits == commits:
            return changed_keys
        key = self._definition["key"]
        upserts = [c for c in commits if c.kind == "upsert"]
        changed_keys = self._scan(upserts).select(*key, "commit")
        exceeds_broadcast_limit = changed_keys.count() > lookups.MAX_BROADCAST_ROWS
        if len(upserts) > 1:
            changed_keys = changed_keys.groupBy(*key).agg(
                F.max("commit").alias("commit")
            )
        if exceeds_broadcast_limit:
            older_df = force_shuffle_join(self._scan(commits[:-1], base)).alias("older")
            superseding_keys = changed_keys.alias("changed").join(
                older_df, self._supersedes(), "left_semi"
            )
            changed_keys = checkpoint(superseding_keys)
            changed_keys = broadcast_if_small(changed_keys, changed_keys.count())
        self._last_changes = commits, changed_keys
        return changed_keys

    def _visible(self, df: DataFrame) -> DataFrame:
        columns = (f"`{name}`" for name in self._schema.names)
        return df.filter("_deleted IS NULL").selectExpr(*columns)

    def _conform(self, df: DataFrame) -> DataFrame:
        if not self.exists():
            self.create(df.schema)
        return df.to(self._schema)

    def _tombstones(self, keys: DataFrame) -> DataFrame:
        return keys.selectExpr(*self._definition["key"], "true AS _deleted")

    def _layout(self, n_rows: int) -> Layout:
        return Layout.for_rows(n_rows if self._definition.get("shelve_by") else 0)

    def _write(
        self, kind: str, df: DataFrame, tag: str = "", n_rows: int = 0
    ) -> DataFrame:
        if kind == "upsert" and not self._definition["key"]:
            raise ValueError(
                f"the table at {self.folder.path} has no key to change rows by"
            )
        # List existing commits only on the first write, or for a tagged write that may be a replay.
        existing_commits = self._commits() if tag or self._last_number is None else []
        commit = next((c for c in existing_commits if tag and c.tag == tag), None)
        if commit is None:
            self._last_number += 1
            definition = self._definition
            layout = self._layout(n_rows)
            options = (
                {"compression": definition["codec"]} if definition.get("codec") else {}
            )
            attempt = "x".join([uuid.uuid4().hex[:8], *map(str, filter(None, layout))])
            commit = _Commit(f"{self._last_number:09d}", kind, attempt, tag)
            folder = Folder(self.spark, self.folder / commit.folder)
            if layout.shelves:
                layout.write(
                    df, folder, definition["key"], definition["shelve_by"], **options
                )
            else:
                writer = df.write.options(**options).option(
                    MARK_SUCCESS_SETTING, "true"
                )
                writer.parquet(
                    folder.path, partitionBy=definition["partition_by"] or None
                )
        return self._visible(self._scan([commit]))
