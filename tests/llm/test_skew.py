"""Skew handling: a key holding a third of the rows is spread across tasks without losing rows."""

import pyarrow as pa
from pyspark.sql import functions as F

from quizmill.llm.frames import limit_arrow_batch_size, filter_by_verdicts, row_key
from quizmill.llm.skew import add_index_within_key
from quizmill.operators.skew import salted_join
from quizmill.sources import lookups
from tests.llm.corpus import table
from tests.support import assert_same_rows


def test_join_and_indexing_spread_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    skewed_df = session.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id div 4) AS key"
    )
    joined_df = salted_join(
        skewed_df, skewed_df.groupBy("key").count(), "key", "count", "id"
    )
    indexed_df = add_index_within_key(skewed_df, "number", "key", ["id"])
    for result in joined_df, indexed_df:
        partition_sizes = [
            count
            for _, count in result.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 15_000
    hot_key_indices = indexed_df.filter("key = -1").toArrow()["number"].to_pylist()
    assert sorted(hot_key_indices) == list(range(30_000))


def test_filter_by_verdicts_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 0)
    rows = [
        (1, "a", "t"),
        (1, "a", "s"),
        (1, "drop", "s"),
        (None, None, None),
        (None, "drop", ""),
    ]
    docs_df = table(spark, rows, clashing=["row_key", "copies", "copies"])
    filtered_df = filter_by_verdicts(
        docs_df, docs_df.select(row_key(), F.expr("NOT text <=> 'drop' AS kept"))
    )
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select(docs_df.columns[:3]), [(1, "a", "s"), (None, None, None)]
    )


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def measure_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts_df = (
        spark.newSession()
        .range(40, numPartitions=1)
        .selectExpr("repeat('x', 1000000) AS text")
    )
    sizes = [
        size
        for (size,) in limit_arrow_batch_size(texts_df)
        .mapInArrow(measure_batch_sizes, "size long")
        .collect()
    ]
    assert sum(sizes) >= 40_000_000 and max(sizes) < 10_000_000
