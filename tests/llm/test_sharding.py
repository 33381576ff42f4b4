"""Test the AVL tree and bin packing against list-based references, and check shard invariants."""

import bisect
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quizmill.llm.avl import BalancedTree
from quizmill.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    find_shard_capacity,
    rebalance_shards,
)
from tests.llm.corpus import generate_prose, collect_records, table


def test_avl_tree_matches_sorted_list_and_stays_balanced():
    rng = random.Random(0)
    tree = BalancedTree()
    reference = list(range(2000))
    for item in reference:
        tree.add(item)
    for _ in range(6000):
        item = rng.randrange(2100)
        if rng.random() < 0.4:
            tree.add(item)
            bisect.insort(reference, item)
        else:
            idx = bisect.bisect_left(reference, item)
            assert tree.pop_ceiling(item) == (
                reference.pop(idx) if idx < len(reference) else None
            )
        assert tree.height <= 1.45 * (len(reference) + 2).bit_length()


def reference_best_fit(sizes, capacity):
    """Return the best-fit shard for each size. `sizes` must be sorted in descending order."""
    free_space, shards = [], []
    for size in sizes:
        candidates = [
            (free, shard) for shard, free in enumerate(free_space) if free >= size
        ]
        _, shard = min(candidates, default=(None, len(free_space)))
        free_space[shard : shard + 1] = [
            (free_space[shard] if candidates else capacity) - size
        ]
        shards.append(shard)
    return shards


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_decreasing_matches_reference(seed):
    sizes = sorted(random.Random(seed).choices(range(1, 120, 3), k=400), reverse=True)
    runs = best_fit_decreasing(Counter(sizes), 100)
    assert [run.shard for run in runs for _ in range(run.n_rows)] == reference_best_fit(
        sizes, 100
    )


@given(
    st.dictionaries(st.integers(1, 50), st.integers(1, 10**9), max_size=6),
    st.integers(1, 30),
)
def test_rebalanced_shards_are_locally_optimal(histogram, n_shards):
    runs = rebalance_shards(
        best_fit_decreasing(histogram, find_shard_capacity(histogram, n_shards)),
        n_shards,
    )
    loads, assigned_counts = [0] * n_shards, Counter()
    for run in runs:
        assert run.first_rank == assigned_counts[run.size_class] and run.n_rows > 0
        assigned_counts[run.size_class] += run.n_rows
        loads[run.shard] += run.size_class * run.n_rows
    assert assigned_counts == Counter(histogram)
    assert all(loads[run.shard] - min(loads) <= run.size_class for run in runs)


def test_capacity_splits_load_evenly_excluding_oversized_groups():
    assert find_shard_capacity({1: 24 * 10**12}, 24) == 10**12
    assert find_shard_capacity({10**9: 1, 10: 230}, 24) == 100
    assert find_shard_capacity({7: 5}, 2) == 21


def compute_shard_sizes(spark, rows, **shard_kwargs):
    docs_df = table(spark, rows, "doc_id long, text string", ["shard", "size", "draw"])
    assigned = collect_records(
        assign_shards(docs_df, F.col("text"), F.octet_length("text"), **shard_kwargs)
    )
    assert Counter((row["doc_id"], row["text"]) for row in assigned) == Counter(rows)
    assert {(row["size"], row["draw"]) for row in assigned} == {("size", "draw")}
    assert len({(row["text"], row["shard"]) for row in assigned}) == len(
        {text for _, text in rows}
    )
    shards = defaultdict(list)
    for row in assigned:
        shards[row["shard"]].append(row)
    for shard_rows in shards.values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
    return [
        sum(len((r["text"] or "").encode()) for r in shards[i])
        for i in range(len(shards))
    ]


ROWS = [
    *enumerate(
        [*(generate_prose(i % 1500, i % 50) for i in range(2000)), *["x" * 100] * 1000]
    ),
    *[
        (None, None),
        (None, None),
        (7, None),
        (8, "twice"),
        (8, "twice"),
        (9, "y" * 500_000),
    ],
]


def test_fixed_shard_count_is_balanced_except_for_oversized_groups(spark):
    sizes = compute_shard_sizes(spark, ROWS, shards=10)
    assert sizes[:2] == [500_000, 100_000] and len(sizes) == 10
    assert max(sizes[2:]) <= 1.005 * min(sizes[2:])


def test_fixed_capacity_minimizes_shard_count(spark):
    sizes = compute_shard_sizes(spark, ROWS, capacity=20_000)[2:]
    assert max(sizes) <= 20_000 and len(sizes) == -(-sum(sizes) // 20_000)
    with pytest.raises(ValueError, match="either"):
        compute_shard_sizes(spark, ROWS, capacity=1, shards=1)


def test_equal_sized_groups_are_spread_across_all_shards(spark):
    sizes = compute_shard_sizes(spark, [(i, f"{i:03}") for i in range(100)], shards=24)
    assert Counter(sizes) == {12: 20, 15: 4}


def test_shard_assignments_match_reference_best_fit(spark):
    sizes = sorted(random.Random(0).sample(range(1, 900), 300), reverse=True)
    sizes_df = table(spark, [(size,) for size in sizes], "size long")
    assigned_df = assign_shards(
        sizes_df, F.col("size"), F.col("size"), capacity=1000
    ).sort(F.desc("size"))
    assert [row["shard"] for row in collect_records(assigned_df)] == reference_best_fit(
        sizes, 1000
    )
