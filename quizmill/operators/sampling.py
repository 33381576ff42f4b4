"""Seeded sampling and resampling of graded questions. Results do not depend on partitioning."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizmill.operators.grading import grade_questions, percent
from quizmill.operators.groups import hash_bucket, top_n_per_group

STRATUM_COLUMNS = ["category", "difficulty_level", "is_correct"]

_NUM_SHARDS = 8
_RESAMPLE_SCHEMA = (
    "category string, resample long, papers long, solved long, correct long"
)


def review_sample(
    questions: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of solved questions, with sampling weights.

    Each stratum contributes up to ``per_stratum`` questions with the lowest seeded hashes.
    """
    graded = grade_questions(questions)
    order_by = [F.xxhash64(F.lit(seed), "id"), "id"]
    sampled = top_n_per_group(
        graded.select("id", *STRATUM_COLUMNS), STRATUM_COLUMNS, order_by, per_stratum
    )
    return (
        sampled.join(graded.groupBy(*STRATUM_COLUMNS).count(), STRATUM_COLUMNS)
        .join(graded.select("id", "answer_explanation"), "id")
        .selectExpr(
            "id",
            *STRATUM_COLUMNS,
            "answer_explanation",
            "count AS stratum_size",
            f"count / least(count, {per_stratum}) AS weight",
        )
    )


def _resample_shard(shard: dict, resamples: int, seed: int) -> pa.RecordBatch:
    """Return one shard's partial totals for the original sample (row 0) and each resample.

    All shards of a category use a shared seed to compute the same allocation of draws to shards.
    Each then samples its own allocation, which is exactly equivalent to sampling with replacement
    from the whole category.
    """
    shard_sizes = np.array(shard["shard_sizes"])
    shard_no = shard["place"]
    solved, correct, papers = np.array(
        [list(group.values()) for group in shard["kinds"]]
    ).T
    seeds = [seed % 2**64, shard["category_seed"]]
    draws_per_shard = np.random.default_rng(seeds).multinomial(
        shard_sizes.sum(), shard_sizes / shard_sizes.sum(), resamples
    )
    shard_rng = np.random.default_rng([*seeds, shard_no])
    sample_counts = np.vstack(
        [
            papers,
            shard_rng.multinomial(
                draws_per_shard[:, shard_no - 1], papers / papers.sum()
            ),
        ]
    )
    return pa.record_batch(
        {
            "category": pa.array([shard["category"]] * len(sample_counts), pa.string()),
            "resample": np.arange(len(sample_counts)),
            "papers": sample_counts.sum(axis=1),
            "solved": sample_counts @ solved,
            "correct": sample_counts @ correct,
        }
    )


def accuracy_intervals(
    questions: DataFrame, resamples: int = 2000, seed: int = 0
) -> DataFrame:
    """Compute accuracy per category and overall, with a 95% cluster bootstrap interval by paper.

    Papers with equal counts of solved and correct questions are interchangeable, so resampling
    cost scales with the number of distinct (solved, correct) pairs, not the number of papers.
    """

    def resample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _resample_shard(shard, resamples, seed) for shard in batch.to_pylist()
            )

    paper_counts = (
        grade_questions(questions.filter("paper_id IS NOT NULL"))
        .groupingSets([["category", "paper_id"], ["paper_id"]], "category", "paper_id")
        .agg(F.count("*").alias("solved"), F.expr("count_if(is_correct) AS correct"))
        .groupBy("category", "solved", "correct")
        .count()
    )
    ordered_window = "PARTITION BY category ORDER BY shard"
    unbounded_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    shards = (
        paper_counts.groupBy(
            "category", hash_bucket(["solved", "correct"], _NUM_SHARDS).alias("shard")
        )
        .agg(
            F.expr("sort_array(collect_list(struct(solved, correct, count))) AS kinds"),
            F.sum("count").alias("papers"),
        )
        .selectExpr(
            "category",
            "kinds",
            "shiftrightunsigned(xxhash64(category), 1) AS category_seed",
            f"row_number() OVER ({ordered_window}) AS place",
            f"collect_list(papers) OVER ({unbounded_window}) AS shard_sizes",
        )
    )
    return (
        shards.repartition(_NUM_SHARDS, "category", "place")
        .mapInArrow(resample_batches, _RESAMPLE_SCHEMA)
        .groupBy("category", "resample")
        .agg(*(F.sum(name).alias(name) for name in ("papers", "solved", "correct")))
        .withColumn("accuracy", F.expr(percent("correct", "solved")))
        .groupBy("category")
        .agg(
            *(
                F.expr(f"max({name}) FILTER (WHERE resample = 0) AS {name}")
                for name in ("papers", "solved", "accuracy")
            ),
            F.expr("percentile(accuracy, 0.025) FILTER (WHERE resample > 0) AS low"),
            F.expr("percentile(accuracy, 0.975) FILTER (WHERE resample > 0) AS high"),
        )
    )
