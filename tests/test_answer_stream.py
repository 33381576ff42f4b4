"""Streaming answers call the model once per question version, despite reordering and crashes."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from hashlib import sha256
from pathlib import Path

import pytest

from quizmill.adapters.offline import ChecksumModel
from quizmill.catalog import JOBS
from quizmill.streaming.answers import stream_answer_questions
from quizmill.streaming.runner import TriggerConfig
from tests.plain import chains
from tests.support import (
    assert_same_rows,
    write_file_tree,
    append_log_line,
    count_log_lines,
    read_tables,
    crash_at_write,
    read_bank_table,
    write_tables,
)
from tests.test_streams import write_in_parts


class RecordingModel(ChecksumModel):
    """Checksum model that logs the content of every request."""

    def __init__(self, log_path):
        self.log = log_path

    def connect(self):
        def call_model(request):
            append_log_line(self.log, request.content)
            return ChecksumModel().connect()(request)

        return call_model


@pytest.fixture
def tree(tmp_path):
    """Create an input directory with one answered question, one pending and no documents yet."""
    question = {"paper_id": 1, "options": '{ "B": "22", "A": "1" }'}
    answered = {
        "question_content": "first",
        "ai_answer": "D",
        "answer_explanation": "by hand",
    }
    write_tables(
        tmp_path / "tree",
        exam_papers=[{"id": 1, "academic_year": "2031", "code": "101"}],
        questions=[
            question | answered | {"id": 10, "question_number": 1},
            question | {"id": 20, "question_number": 2, "question_content": "pending"},
        ],
    )
    (tmp_path / "tree" / "exam_documents.parquet").unlink()
    return tmp_path / "tree"


def send(tree, mtime, *stems):
    """Write a document with the given mtime and question stems. Uppercase stems get no options."""
    blocks = (
        f"Câu {n}. {s}" + "\nA. 1\nB. 22" * s.islower()
        for n, s in enumerate(stems, 1)
        if s
    )
    write_file_tree(tree, {"2031/101/.draft": "\n\n".join(blocks).encode()})
    os.utime(tree / "2031/101/.draft", (mtime, mtime))
    (tree / "2031/101/.draft").rename(tree / f"2031/101/{mtime}.md")


def expected_answer_row(stem):
    return stem, "B", sha256(stem.encode()).hexdigest()


def test_recovers_without_data_loss_or_duplicate_calls(
    spark, awkward_dir, tmp_path, bank_dir
):
    data = read_tables(awkward_dir)
    tables = ("exam_papers", "questions", "figures")
    for file in (f"{name}.parquet" for name in tables):
        (tmp_path / file).write_bytes(Path(awkward_dir, file).read_bytes())
    write_in_parts(tmp_path, "exam_documents", data.exam_documents, parts=3)
    run = partial(
        stream_answer_questions,
        spark,
        str(tmp_path),
        bank_dir,
        TriggerConfig(1),
        ChecksumModel(),
    )
    with crash_at_write("questions", after=True):
        run()
    with crash_at_write("model_calls", write=2, after=True):
        run()
    assert_same_rows(run(), chains.stream_answer_questions(data))
    calls_df = read_bank_table(spark, bank_dir, "model_calls")
    assert calls_df.count() == calls_df["question_id", "wording"].distinct().count()
    assert (
        calls_df.count() == read_bank_table(spark, bank_dir, "routed_replies").count()
    )
    skipped_df = read_bank_table(spark, bank_dir, "skipped_arrivals")
    assert {row.status for row in skipped_df.collect()} == {
        "unregistered",
        "unreadable",
    }


def test_reverted_question_reuses_stored_answer(spark, tree, tmp_path, bank_dir):
    model = RecordingModel(tmp_path / "asked")
    run = partial(
        stream_answer_questions, spark, str(tree), bank_dir, TriggerConfig(1), model
    )
    send(tree, 10, "second", "", "HOPELESS")
    send(tree, 20, "third", "other", "mended")
    send(tree, 30, "first", "pending", "HOPELESS")
    run()
    send(tree, 25, "too late", "too late", "too late", "new")
    assert_same_rows(
        run().drop("paper_id"),
        [
            (1, 10, "kept", "first", "D", "by hand"),
            (2, 20, "asked", *expected_answer_row("pending")),
            (3, None, "failed", "HOPELESS", None, None),
            (4, None, "asked", *expected_answer_row("new")),
        ],
    )
    expected_requests = (
        "second",
        "third",
        "pending",
        "other",
        "HOPELESS",
        "mended",
        "new",
    )
    assert count_log_lines(model.log) == dict.fromkeys(expected_requests, 1)


def test_revision_marks_stored_reply_as_outdated(spark, tree, tmp_path, bank_dir):
    run = partial(
        stream_answer_questions, spark, str(tree), bank_dir, model=ChecksumModel()
    )
    with crash_at_write("model_calls", after=True):
        JOBS["enrich_pending_questions"](spark, str(tree), bank_dir, ChecksumModel())
    send(tree, 10, "", "revised")
    assert run().filter("stored_id = 20").first()[-3:] == expected_answer_row("revised")
    (outdated,) = read_bank_table(spark, bank_dir, "outdated_replies").collect()
    assert (
        outdated.reason == "other_wording"
        and expected_answer_row("pending")[2] in outdated.response
    )


def test_stream_writes_answers_while_running(spark, tree, tmp_path, bank_dir):
    model = RecordingModel(tmp_path / "asked")
    trigger = TriggerConfig(every="100 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_answer_questions, spark, str(tree), bank_dir, trigger, model
        )
        while not (
            future.done() or (count_log_lines(model.log) and spark.streams.active)
        ):
            time.sleep(0.1)
        send(tree, 10, "", "", "new")
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                query.processAllAvailable()
                answers_df = read_bank_table(spark, bank_dir, "questions")[
                    "question_content", "ai_answer"
                ]
            finally:
                query.stop()
    assert future.result().count() == 3
    assert_same_rows(answers_df, [("first", "D"), ("pending", "B"), ("new", "B")])
