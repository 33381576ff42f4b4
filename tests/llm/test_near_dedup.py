"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations
from unittest.mock import patch

from quizmill.llm import near_dedup, prefix_filter
from quizmill.llm.frames import text_bytes
from quizmill.llm.near_dedup import find_near_duplicate_groups
from quizmill.operators.pairing import join_on_signature
from tests.llm.corpus import generate_prose, collect_records, table, split_words
from tests.support import assert_same_rows


def shingles(text):
    words = split_words(text, lower=True)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_groups(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = 0 if b in groups[a] else len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            for i in merged:
                groups[i] = merged
    for (doc_id, _), doc_shingles, group in zip(rows, shingle_sets, groups):
        min_id = min(
            (rows[i][0] for i in group if rows[i][0] is not None), default=None
        )
        yield doc_id, len(doc_shingles), min_id, min_id == doc_id


def apply_random_edits(text, n_edits, seed):
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_groups_match_brute_force_with_fewer_comparisons(spark):
    unique_words = [f"w{i}" for i in range(400)]
    long_text = generate_prose("long", 60_000)
    texts = [
        *(
            apply_random_edits(generate_prose("family", 150), seed % 6, seed)
            for seed in range(600)
        ),
        *(
            f"{generate_prose('passage', 70)} {generate_prose(seed, 15 + seed % 30)}"
            for seed in range(400)
        ),
        *[generate_prose("copied", 30)] * 700,
        *(" ".join(unique_words[start : start + 104]) for start in range(100, 290, 12)),
        *(" ".join(unique_words[:size]) for size in (7, 8, 44, 33, 5)),
        *(
            long_text,
            long_text + " more",
            long_text[: len(long_text) // 2] + generate_prose("other half", 30_000),
        ),
        *(None, None, "", " \t\n", "Ab cd", "aB\fCD", "ab cd ab", "É", "é", "ab\xa0cd"),
    ]
    rows = [(5000 - i, text) for i, text in enumerate(texts)]
    rows += [
        rows[0],
        (None, "ab cd"),
        (None, "no other"),
        (-3, "one id"),
        (-3, "another text"),
    ]
    docs_df = table(
        spark, rows, "doc_id long, text string", ["node", "kept", "row_key", "buckets"]
    )
    with patch.object(near_dedup, "_verify", wraps=near_dedup._verify) as verify_spy:
        result = find_near_duplicate_groups(docs_df)
    assert_same_rows(result.drop("row_key"), reference_groups(rows))
    n_hot_bucket_pairs = 600 * 599 // 2 + 400 * 399 // 2
    assert (
        sum(call.args[0].count() for call in verify_spy.call_args_list)
        < n_hot_bucket_pairs / 3
    )


def make_templated_pages(count, cardinality):
    """Yield pages from one template with ten fields, each taking one of `cardinality` values."""
    rng = random.Random(0)
    words = generate_prose("template", 200).split()
    for _ in range(count):
        words[10::20] = (f"field{i}={rng.randrange(cardinality)}" for i in range(10))
        yield " ".join(words)


def test_splitting_hot_buckets_reduces_join_size_without_losing_matches(
    spark, monkeypatch
):
    texts = [
        *make_templated_pages(800, 24),
        *(generate_prose("apart", 99) + f" {suffix}" for suffix in range(9)),
    ]
    texts += [text[: -20 * i] for i, text in enumerate(texts[:10], 1)]
    # A page with half its fields from each of two others is a borderline near-duplicate of both.
    pages = [text.split() for text in texts[:200]]
    texts += [
        " ".join(first[:100] + second[100:])
        for first, second in zip(pages[::2], pages[1::2])
    ]
    labels = [i if i % 7 else -1 for i in range(len(texts))]
    rows = [
        (i, labels[i], labels.count(labels[i]), text) for i, text in enumerate(texts)
    ]
    nodes_df = table(spark, rows, "node long, label long, group_size long, text string")
    shingle_sets = [set(map(hash, shingles(text))) for text in texts]
    expected_pairs = {
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if labels[a] != labels[b]
        and 175 * len(shingle_sets[a] & shingle_sets[b])
        >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    }

    def count_joined_pairs(split_threshold):
        monkeypatch.setattr(prefix_filter, "CROWD", split_threshold)
        with patch.object(
            prefix_filter, "join_on_signature", wraps=join_on_signature
        ) as join_spy:
            candidates_df = prefix_filter.find_candidate_pairs(
                nodes_df.withColumn("text", text_bytes()), 5, 75
            )
        pairs = {
            tuple(sorted((row["node"], row["partner"])))
            for row in collect_records(candidates_df)
        }
        assert (
            len(expected_pairs) > 100
            and expected_pairs <= pairs
            and len(pairs) < len(texts) ** 2 / 100
        )
        left_df, right_df = join_spy.call_args.args
        return left_df.join(right_df, "signature").filter("node < other_node").count()

    assert (
        count_joined_pairs(split_threshold=2)
        < count_joined_pairs(split_threshold=len(texts)) / 2
    )


def test_verification_cells_respect_pair_and_shingle_limits(spark):
    sizes = [10, 4096, 5000, 300_000, 9_000_000]
    rows = [(0, i, -1, sizes[i // 1500]) for i in range(7500)]
    pairs_df = table(spark, rows, "home long, node long, partner long, size long")
    assigned_df = near_dedup.assign_verification_cells(pairs_df).join(
        pairs_df, ["node", "partner"]
    )
    cells = collect_records(
        assigned_df.groupBy("cell").agg({"*": "count", "size": "sum"})
    )
    assert sum(cell["count(1)"] for cell in cells) == len(rows)
    assert max(cell["count(1)"] for cell in cells) == near_dedup.PAIRS_PER_CELL
    for cell in cells:
        assert (
            cell["count(1)"] == 1 or cell["sum(size)"] <= near_dedup.SHINGLES_PER_CELL
        )
