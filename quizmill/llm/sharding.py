"""Assign indivisible groups of rows to shards using best-fit-decreasing bin packing.

Groups of similar size are interchangeable, so the packing is planned on a bounded-size histogram
of size classes. Executors then assign groups to shards according to that plan.
"""

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quizmill.llm.avl import BalancedTree
from quizmill.llm.frames import materialize, unpack_row, pack_row
from quizmill.llm.skew import assign_rows_to_runs, add_index_within_key
from quizmill.operators.skew import salted_join
from quizmill.sources.scratch import create_small_df

# Sizes are rounded up to this many significant bits: under 0.1% error, at most 56,000 classes.
SIZE_BITS = 11


class Run(NamedTuple):
    """An assignment of ``n_rows`` groups of a size class, from ``first_rank`` on, to one shard."""

    size_class: int
    first_rank: int
    n_rows: int
    shard: int


_RUN_SCHEMA = "size_class long, first_rank long, n_rows long, shard int"


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Run]:
    """Assign each group, largest first, to the fullest shard it fits in, or else to a new shard.

    The chosen shard remains the best fit for the next group of the same size, so a whole run is
    assigned in one step. A group that exceeds the capacity gets its own shard.
    """
    shards_by_space = BalancedTree()
    runs = []
    n_shards = 0
    for size, count in sorted(histogram.items(), reverse=True):
        n_assigned = 0
        while n_assigned < count:
            space, shard = shards_by_space.pop_ceiling((size, 0)) or (
                max(capacity, size),
                n_shards,
            )
            run_length = min(count - n_assigned, space // size)
            runs.append(Run(size, n_assigned, run_length, shard))
            shards_by_space.add((space - run_length * size, shard))
            n_assigned = n_assigned + run_length
            n_shards = max(n_shards, shard + 1)
    return runs


def find_shard_capacity(histogram: Mapping[int, int], shards: int) -> int:
    """Find a capacity just large enough for best fit decreasing to use at most ``shards`` shards.

    The search starts from the average shard load, excluding groups that need their own shard.
    """

    def is_feasible(capacity: int) -> bool:
        return all(
            run.shard < shards for run in best_fit_decreasing(histogram, capacity)
        )

    total_size = sum(size * count for size, count in histogram.items())
    shards_left = shards
    for size, count in sorted(histogram.items(), reverse=True):
        if size * shards_left > total_size:
            total_size = total_size - size * count
            shards_left = shards_left - count
    lower_bound = -(-total_size // shards_left) - 1
    step = 1
    while not is_feasible(lower_bound + step):
        lower_bound, step = lower_bound + step, 2 * step
    while step > 1:
        step //= 2
        if not is_feasible(lower_bound + step):
            lower_bound += step
    return lower_bound + 1


def rebalance_shards(runs: list[Run], shards: int) -> list[Run]:
    """Move groups to the least-loaded shard until no move improves the balance.

    This is needed because best fit leaves all spare capacity in the last shards. Afterwards, no
    shard exceeds the minimum load by more than the size of its own smallest group.
    """
    shard_counts = [Counter() for _ in range(shards)]
    loads = [0] * shards
    for run in runs:
        shard_counts[run.shard][run.size_class] += run.n_rows
        loads[run.shard] += run.size_class * run.n_rows
    min_queue = BalancedTree()
    max_queue = BalancedTree()

    def enqueue(shard: int) -> None:
        min_queue.add((loads[shard], shard))
        max_queue.add((-loads[shard], shard))

    for shard in range(shards):
        enqueue(shard)
    while most_loaded := max_queue.pop_ceiling(()):
        source_load, source = -most_loaded[0], most_loaded[1]
        target_load, target = min_queue.pop_ceiling(())
        gap = source_load - target_load if source_load == loads[source] else 0
        candidates = (
            item for item in shard_counts[source].items() if item[0] < gap and item[1]
        )
        moves = [
            (size, min(max(gap // (2 * size), 1), count)) for size, count in candidates
        ]
        if not moves:
            min_queue.add((target_load, target))
            continue
        size, count = min(moves, key=lambda move: abs(2 * move[0] * move[1] - gap))
        min_queue.pop_ceiling((source_load, source))
        for shard, delta in (source, -count), (target, count):
            shard_counts[shard][size] += delta
            loads[shard] += size * delta
            enqueue(shard)

    balanced_runs, next_rank = [], Counter()
    for shard, size_counts in enumerate(shard_counts):
        for size, count in (+size_counts).items():
            balanced_runs.append(Run(size, next_rank[size], count, shard))
            next_rank[size] += count
    return balanced_runs


def assign_shards(
    df: DataFrame,
    group_key: Column,
    size: Column,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive, zero-based ``slot`` within it to every row.

    Rows with the same ``group_key`` go to the same shard. Pass either ``capacity``, the maximum
    total ``size`` per shard, to use as few shards as best fit can, or ``shards``, to get that many
    shards of near-equal size. A shard exceeds the capacity only if it holds a single group. No
    shard is empty while another holds two or more groups.

    Null keys form one group, and a null size counts as 0. Duplicate rows get distinct slots. Ties
    are broken by hash, so the result is independent of partitioning. Empty input gives empty
    output. Other columns pass through, unless they have the same name as an output column.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    keyed_df = materialize(
        df.select(
            pack_row(),
            F.coalesce(F.unhex(F.md5(group_key.cast("string"))), F.lit(b"")).alias(
                "group_key"
            ),
            size.cast("long").alias("size"),
        ).withColumn("draw", F.xxhash64(F.col("row").cast("string"))),
        "rows",
    )
    groups = keyed_df.groupBy("group_key").agg(
        F.greatest(F.sum("size"), F.lit(1)).alias("size"),
        F.count("*").alias("n_members"),
    )
    low_bits = f"greatest(length(bin(size)) - {SIZE_BITS}, 0)"
    size_class = (
        f"shiftleft(shiftright(size - 1, {low_bits}) + 1, {low_bits}) AS size_class"
    )
    groups = materialize(
        groups.selectExpr("group_key", "n_members", size_class), "groups"
    )

    histogram = dict(groups.groupBy("size_class").count().collect())
    runs = best_fit_decreasing(
        histogram, capacity or find_shard_capacity(histogram, shards)
    )
    runs = rebalance_shards(runs, shards) if shards else runs
    plan = create_small_df(df.sparkSession, runs, StructType.fromDDL(_RUN_SCHEMA))
    assignments = materialize(
        assign_rows_to_runs(groups, plan, "size_class", ["group_key"]), "homes"
    )
    sharded_df = salted_join(keyed_df, assignments, "group_key", "n_members", "draw")
    sharded_df = materialize(sharded_df.select("row", "draw", "shard"), "placed")
    return unpack_row(
        add_index_within_key(sharded_df, "slot", "shard", ["draw"]), "shard", "slot"
    )
