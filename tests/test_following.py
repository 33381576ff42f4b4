"""Tests for streaming files that are modified in place. All papers and answer keys are synthetic."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quizmill.adapters.offline import LongestOptionModel
from quizmill.catalog import JOBS
from quizmill.sources.following import FileTreeTracker
from quizmill.sources.workspace import Workspace
from quizmill.streaming.runner import InputFileStream, TriggerConfig
from tests.support import arrow_table, assert_same_rows, write_file_tree, crash_at_write

PAPER, KEYS = "2031/101/101.md", "2031/result.csv"


@pytest.fixture
def root(tmp_path):
    """Create an input directory with one registered paper and no documents yet."""
    (tmp_path / "cây").mkdir()
    papers = [{"id": 1, "academic_year": "2031", "code": "101"}]
    for name, rows in ("exam_papers", papers), ("questions", []):
        pq.write_table(arrow_table(name, rows), tmp_path / "cây" / f"{name}.parquet")
    return str(tmp_path / "cây")


def save(root, path, text, mtime_seconds):
    """Write a file atomically, with a modification time of sub-millisecond precision."""
    temp_file = Path(
        write_file_tree(Path(root, path).parent, {".draft": text.encode()}), ".draft"
    )
    os.utime(temp_file, ns=(mtime_seconds * 10**9 + 123_456_789,) * 2)
    temp_file.replace(Path(root, path))


def collect_streamed_texts(
    spark, root, bank_dir, name="texts", pace=TriggerConfig(), seen=None
):
    """Run a stream once and return the document texts it receives, sorted."""
    seen = [] if seen is None else seen
    stream = InputFileStream(Workspace(spark, root, bank_dir), name, ["exam_documents"])
    stream.run(
        lambda batch, tag: seen.extend(row.text for row in batch.collect()), pace
    )
    return sorted(seen)


def test_each_stream_processes_each_file_version_once(spark, root, bank_dir):
    for path, text in ("a.md", "a1"), ("b.md", "b1"), ("_c.md", "c1"), ("d.md", ""):
        save(root, path, text, 10)
    assert collect_streamed_texts(spark, root, bank_dir) == ["", "a1", "b1", "c1"]
    for path, text in ("a.md", "a2"), ("_c.md", "c2"), ("d.md", "d2"), ("e.md", "e1"):
        save(root, path, text, 20)
    assert collect_streamed_texts(spark, root, bank_dir, "other") == [
        "a2",
        "b1",
        "c2",
        "d2",
        "e1",
    ]
    assert collect_streamed_texts(spark, root, bank_dir) == ["a2", "c2", "d2", "e1"]
    assert collect_streamed_texts(spark, root, bank_dir) == []


def test_file_discovered_while_empty_is_processed_once_written(
    spark, root, bank_dir, monkeypatch
):
    save(root, "a.md", "", 10)
    with monkeypatch.context() as sweep_patch:
        sweep_patch.setattr(FileTreeTracker, "sweep", lambda self, caught_up: False)
        assert collect_streamed_texts(spark, root, bank_dir) == []
    save(root, "a.md", "filled", 20)
    assert collect_streamed_texts(spark, root, bank_dir) == ["filled"]


def test_file_versions_are_deduplicated_across_sources(spark, root, bank_dir):
    for mtime_seconds, name in enumerate("ab"):
        save(root, f"{name}.md", name, mtime_seconds)
    assert (
        Workspace(spark, root, bank_dir)
        .followed_tree("exam_documents", "texts")
        .sweep(True)
    )
    assert collect_streamed_texts(
        spark, root, bank_dir, pace=TriggerConfig(files_per_batch=1)
    ) == ["a", "b"]


def test_running_stream_detects_modified_files(spark, root, bank_dir):
    save(root, "a.md", "a1", 10)
    seen = []
    trigger = TriggerConfig(every="200 milliseconds", sweep_seconds=1)

    def wait_until_seen(count):
        deadline = time.monotonic() + 120
        while len(seen) < count and not future.done() and time.monotonic() < deadline:
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            collect_streamed_texts, spark, root, bank_dir, pace=trigger, seen=seen
        )
        wait_until_seen(1)
        save(root, "a.md", "a2", 20)
        save(root, "_b.md", "b1", 20)
        wait_until_seen(3)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert future.result() == ["a1", "a2", "b1"]


def test_modification_between_crash_and_replay_is_not_lost(spark, root, bank_dir):
    save(root, PAPER, "Câu 1. draft", 10)
    with crash_at_write("live_questions", after=True):
        JOBS["stream_load_documents"](spark, root, bank_dir)
    save(root, PAPER, "Câu 1. the final wording", 20)
    result = JOBS["stream_load_documents"](spark, root, bank_dir)
    assert_same_rows(result[["question_content"]], [("the final wording",)])


def test_modified_documents_and_answer_keys_replace_previous_versions(
    spark, root, bank_dir
):
    save(root, PAPER, "Câu 1. x\nCâu 2. y\nCâu 3. z", 10)
    save(root, KEYS, "ma_de,cau_hoi,dap_an\n101,1,A\n101,2,A\n101,3,A", 10)
    JOBS["stream_questions_with_keys"](spark, root, bank_dir)
    save(root, PAPER, "Câu 1. x\nCâu 3. z", 20)
    save(root, KEYS, "ma_de,cau_hoi,dap_an\n101,3,D\n101,2,C", 25)
    result = JOBS["stream_questions_with_keys"](spark, root, bank_dir)
    columns = "block_no", "question_number", "correct_answer"
    assert_same_rows(result[columns], [(1, 1, "A"), (2, 3, "D")])


def test_modifying_question_in_place_invalidates_its_answer(spark, root, bank_dir):
    for mtime_seconds, options, answer in (10, "A. 1\nB. 22", "B"), (
        20,
        "A. 333\nB. 22",
        "A",
    ):
        save(root, PAPER, f"Câu 1. x\n{options}", mtime_seconds)
        result = JOBS["stream_answer_questions"](
            spark, root, bank_dir, model=LongestOptionModel()
        )
        assert_same_rows(result[["ai_answer"]], [(answer,)])
