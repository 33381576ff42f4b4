"""Pair each exact-result job with its pure Python reference implementation."""

import pytest

from quizmill.catalog import JOBS
from tests.plain import bank, calls, chains, documents
from tests.support import assert_columns, read_tables

REFERENCE_JOBS = {
    name: getattr(module, name)
    for module in (documents, calls, bank, chains)
    for name in JOBS
    if hasattr(module, name)
}

APPROXIMATE_JOBS = (
    *("accuracy_intervals", "approx_questions_called", "calibrate_difficulty"),
    *("call_latency_quantiles", "discover_topics", "review_sample"),
    *("predict_category", "predict_difficulty", "predict_wrong_answers"),
)


@pytest.mark.parametrize("name", APPROXIMATE_JOBS)
def test_approximate_jobs_return_expected_columns(spark, empty_dir, name):
    assert_columns(JOBS[name](spark, empty_dir), name)


def test_every_reference_job_returns_rows_for_edge_case_data(awkward_dir):
    assert [
        name
        for name, job in REFERENCE_JOBS.items()
        if not list(job(read_tables(awkward_dir)))
    ] == []
