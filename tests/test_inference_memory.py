"""Tests for task memory usage during model inference. Requests and replies are synthetic."""

import tracemalloc

import pyarrow as pa

from quizmill.operators.inference import UNTHROTTLED, Model, run_inference


def test_task_does_not_buffer_replies_for_entire_batch(spark):
    num_requests, reply_bytes = 5000, 10_000

    def report_memory(request):
        if request.question_id == 0:
            # Arrow's first conversion imports pandas; exclude that from the measurement.
            pa.array([0])
            tracemalloc.start()
        allocated_bytes, _ = tracemalloc.get_traced_memory()
        if request.question_id == num_requests - 1:
            tracemalloc.stop()
        return str(allocated_bytes).ljust(reply_bytes)

    class MemoryReportingModel(Model):
        def connect(self):
            return report_memory

    requests = spark.range(num_requests, numPartitions=1).selectExpr(
        "id",
        "'?' AS prompt",
        "'{}' AS options",
        "CAST(array() AS array<string>) AS images",
    )
    calls = run_inference(requests, MemoryReportingModel(), UNTHROTTLED)
    rows = calls.selectExpr(
        "question_id", "call_id", "bigint(trim(response)) AS held"
    ).collect()
    assert [row.question_id for row in rows] == list(range(num_requests))
    assert len({row.call_id for row in rows}) == num_requests
    assert reply_bytes < max(row.held for row in rows) < num_requests * reply_bytes / 5
