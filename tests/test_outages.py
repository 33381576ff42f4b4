"""Questions remain eligible for retry after a provider outage. Papers and errors are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from quizmill.functions.retry import is_service_error
from quizmill.operators.inference import UNTHROTTLED, Model, ModelUnavailableError
from quizmill.plans.enrichment import enrich_pending_questions
from quizmill.streaming.answers import stream_answer_questions
from tests.support import (
    assert_same_rows,
    append_log_line,
    count_log_lines,
    read_bank_table,
    write_tables,
)

# Use a single task so calls run sequentially, in batches of about five questions.
SEQUENTIAL_LIMITS = replace(UNTHROTTLED, rate=0.1, questions_per_task=5, patience=4)


class QuotaLimitedProvider(Model):
    """Fake provider that fails after ``allowance`` calls and always rejects question 1."""

    policy = UNTHROTTLED

    def __init__(self, log, allowance=1000, error="503 UNAVAILABLE"):
        self.log = log
        self.allowance = allowance
        self.error = error

    def connect(self):
        return self.ask

    def ask(self, request):
        append_log_line(self.log, request.question_id)
        if request.question_id == 1:
            raise ValueError("400 the prompt has 14031 tokens")
        if count_log_lines(self.log).total() > self.allowance:
            raise OSError(self.error)
        return '{"correct_answer": "A"}'


def write_bank_with_questions(folder, question_ids):
    question = {"paper_id": 1, "question_content": "x", "category": "Đại số"}
    return write_tables(
        folder,
        exam_papers=[{"id": 1, "academic_year": "2031", "code": "101"}],
        questions=[question | {"id": n, "question_number": n} for n in question_ids],
    )


def test_identifies_service_errors(spark):
    service_errors = ["429 quota", "503", "HTTP 401: bad key", "403 PERMISSION_DENIED"]
    other_errors = [None, "", "400 the prompt has 14031 tokens", "timed out"]
    errors = spark.createDataFrame(
        [(error,) for error in service_errors + other_errors], "error string"
    )
    result = errors.select("error", is_service_error(F.col("error")))
    assert_same_rows(
        result,
        [(error, error in service_errors) for error in service_errors + other_errors],
    )


def test_restarted_stream_retries_only_service_errors(spark, tmp_path, bank_dir):
    data_dir = write_bank_with_questions(tmp_path / "in", [1, 2, 3])
    outage_log = tmp_path / "1"
    recovery_log = tmp_path / "2"
    result = stream_answer_questions(
        spark, data_dir, bank_dir, model=QuotaLimitedProvider(outage_log, allowance=0)
    )
    assert_same_rows(result[["outcome"]], [("failed",)] * 3)
    result = stream_answer_questions(
        spark, data_dir, bank_dir, model=QuotaLimitedProvider(recovery_log)
    )
    assert_same_rows(
        result["stored_id", "outcome"], [(1, "failed"), (2, "asked"), (3, "asked")]
    )
    assert count_log_lines(recovery_log) == {"2": 1, "3": 1}


@pytest.mark.parametrize("error", ["503 UNAVAILABLE", "401 the key has expired"])
def test_job_aborts_during_outage_and_persists_successful_calls(
    spark, tmp_path, bank_dir, error
):
    data_dir = write_bank_with_questions(tmp_path / "in", range(2, 62))
    outage_log = tmp_path / "1"
    recovery_log = tmp_path / "2"
    with pytest.raises(ModelUnavailableError):
        enrich_pending_questions(
            spark,
            data_dir,
            bank_dir,
            QuotaLimitedProvider(outage_log, 7, error),
            SEQUENTIAL_LIMITS,
        )
    assert len(count_log_lines(outage_log)) < 30
    enrich_pending_questions(
        spark, data_dir, bank_dir, QuotaLimitedProvider(recovery_log)
    )
    assert count_log_lines(recovery_log).total() == 60 - 7
    assert (
        read_bank_table(spark, bank_dir, "questions").filter("ai_answer = 'A'").count()
        == 60
    )
