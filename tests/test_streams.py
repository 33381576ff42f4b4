"""Check that streams match batch results across micro-batch boundaries and mid-batch crashes."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quizmill.catalog import JOBS
from quizmill.sources import lookups
from quizmill.streaming.runner import TriggerConfig
from tests.plain import calls as plain
from tests.support import (
    arrow_table,
    assert_same_rows,
    read_tables,
    crash_at_write,
    read_bank_table,
)
from tests.test_exact_results import REFERENCE_JOBS

# Streaming job -> (input tables, table whose second write is followed by a simulated crash).
STREAMS = {
    "stream_load_documents": (["exam_documents"], "live_questions"),
    "stream_regrade_papers": (["answer_key_files"], "grading_keys"),
    "stream_questions_with_keys": (
        ["exam_documents", "answer_key_files"],
        "arrived_keys",
    ),
    "stream_merge_replies": (["model_calls"], "streamed_answers"),
    "stream_model_accuracy": (["model_calls"], "daily_accuracy"),
    "stream_call_health": (["model_calls"], "call_health"),
    "stream_stuck_alerts": (["model_calls"], "stuck_alerts"),
}


def write_in_parts(folder, table_name, rows, parts=4):
    rows = random.Random(1).sample([vars(row) for row in rows], len(rows))
    part_size = len(rows) // parts + 1
    overlap = 20 if table_name == "model_calls" else 0
    (folder / f"{table_name}.parquet").mkdir()
    for part in range(parts):
        part_path = folder / f"{table_name}.parquet" / f"{part}.parquet"
        pq.write_table(
            arrow_table(
                table_name, rows[part * part_size : (part + 1) * part_size + overlap]
            ),
            part_path,
        )
        os.utime(part_path, (part + 1, part + 1))


def check_side_outputs(spark, job, data, bank_dir):
    calls = plain.log(data)
    if job == "stream_call_health":
        late_call_ids = [
            (c.call_id,)
            for c in calls
            if (c.logged_at - c.called_at).total_seconds() > 3600
        ]
        assert_same_rows(
            read_bank_table(spark, bank_dir, "late_calls").select("call_id"),
            late_call_ids,
        )
    if job == "stream_merge_replies":
        failed_call_ids = [(c.call_id,) for c in calls if c.status != "answered"]
        assert_same_rows(
            read_bank_table(spark, bank_dir, "quarantined_replies").select("call_id"),
            failed_call_ids,
        )
        answers = {q.id: q.ai_answer for q in data.questions}
        answers |= {row[0]: row[4] for row in plain.stream_merge_replies(data)}
        assert_same_rows(
            read_bank_table(spark, bank_dir, "questions")["id", "ai_answer"],
            answers.items(),
        )
    if job == "stream_load_documents":
        report = REFERENCE_JOBS["question_load_report"](data)
        skipped_documents = [
            (row[0], row[2])
            for row in report
            if row[2] in ("unregistered", "unreadable")
        ]
        assert_same_rows(
            read_bank_table(spark, bank_dir, "live_skipped_documents"),
            skipped_documents,
        )


@pytest.mark.parametrize("job", STREAMS)
def test_stream_matches_batch_result_after_crash(
    spark, awkward_dir, tmp_path, bank_dir, monkeypatch, job
):
    monkeypatch.setattr(lookups, "SMALL_TABLE_BYTES", 0)
    data, (input_tables, crash_table) = read_tables(awkward_dir), STREAMS[job]
    for filename in ("exam_papers.parquet", "questions.parquet"):
        (tmp_path / filename).write_bytes(Path(awkward_dir, filename).read_bytes())
    for table_name in input_tables:
        write_in_parts(tmp_path, table_name, getattr(data, table_name))

    with crash_at_write(crash_table, write=2, after=True):
        JOBS[job](spark, str(tmp_path), bank_dir, TriggerConfig(files_per_batch=1))
    result_df = JOBS[job](
        spark, str(tmp_path), bank_dir, TriggerConfig(files_per_batch=1)
    )

    assert_same_rows(result_df, REFERENCE_JOBS[job](data))
    check_side_outputs(spark, job, data, bank_dir)
    assert not spark.streams.active


def test_failure_streak_spans_batches_and_late_answer_retracts_alert(
    spark, tmp_path, bank_dir
):
    calls_dir = tmp_path / "model_calls.parquet"
    calls_dir.mkdir()

    def ingest_calls_and_get_alerts(*timestamps, response=None):
        base_call = {"question_id": 1, "response": response}
        calls = (base_call | {"call_id": ts, "logged_at": ts} for ts in timestamps)
        pq.write_table(
            arrow_table("model_calls", calls), calls_dir / f"{timestamps[0]}.parquet"
        )
        alerts_df = JOBS["stream_stuck_alerts"](spark, str(tmp_path), bank_dir)
        return alerts_df["first_call_id", "call_id"].collect()

    assert ingest_calls_and_get_alerts(10, 20, 30) == []
    assert ingest_calls_and_get_alerts(40, 50, 60) == [(10, 50)]
    # A synthetic late-arriving reply, logged between the first two failures.
    assert ingest_calls_and_get_alerts(15, response='{"correct_answer": "A"}') == [
        (20, 60)
    ]


def test_running_stream_picks_up_new_files(spark, awkward_dir, tmp_path, bank_dir):
    data = read_tables(awkward_dir)
    papers_file = "exam_papers.parquet"
    (tmp_path / papers_file).write_bytes(Path(awkward_dir, papers_file).read_bytes())
    (tmp_path / "outbox").mkdir()
    write_in_parts(tmp_path / "outbox", "exam_documents", data.exam_documents)
    job = JOBS["stream_load_documents"]
    trigger = TriggerConfig(every="100 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, str(tmp_path), bank_dir, trigger)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                for staged_path in (tmp_path / "outbox").iterdir():
                    staged_path.rename(tmp_path / staged_path.name)
                query.processAllAvailable()
                query.processAllAvailable()
            finally:
                query.stop()
    assert_same_rows(future.result(), REFERENCE_JOBS["stream_load_documents"](data))
