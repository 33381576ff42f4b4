"""Tests for streaming directory trees too large to list on the driver. All files are synthetic."""

import time
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest

from quizmill.sources import file_source, following
from quizmill.sources.workspace import Workspace
from quizmill.streaming.runner import InputFileStream, TriggerConfig
from tests.support import SimulatedCrash, write_file_tree
from tests.test_following import collect_streamed_texts, save


def test_large_tree_is_not_listed_by_file_source(spark, tmp_path, bank_dir):
    texts = [str(n) for n in range(1100)]
    root = write_file_tree(
        tmp_path / "tree", {f"{text[-1]}/{text}.md": text.encode() for text in texts}
    )
    batches = []
    with patch.object(
        file_source, "stream", side_effect=AssertionError("listed on the driver")
    ):
        InputFileStream(
            Workspace(spark, root, bank_dir), "texts", ["exam_documents"]
        ).run(
            lambda batch, tag: batches.append([row.text for row in batch.collect()]),
            TriggerConfig(500),
        )
        assert (
            sorted(sum(batches, [])) == sorted(texts) and max(map(len, batches)) <= 500
        )
        for path, text in (
            ("7/7.md", "edited"),
            ("_new.md", ""),
            ("7/7.txt", "no document"),
        ):
            save(root, path, text, int(time.time()) + 10)
        assert collect_streamed_texts(spark, root, bank_dir) == ["", "edited"]


def test_failed_batch_is_replayed_after_tree_exceeds_file_limit(
    spark, tmp_path, bank_dir, monkeypatch
):
    def fail_batch(batch, tag):
        raise SimulatedCrash("stopped for the test")

    monkeypatch.setattr(following, "MAX_WATCHED_FILES", 1)
    root = str(tmp_path / "tree")
    save(root, "x/a.md", "a", 10)
    with pytest.raises(Exception, match="stopped for the test"):
        InputFileStream(
            Workspace(spark, root, bank_dir), "texts", ["exam_documents"]
        ).run(fail_batch, TriggerConfig())
    save(root, "x/b.md", "b", 20)
    assert collect_streamed_texts(spark, root, bank_dir) == ["a", "b"]


def test_running_stream_stops_using_file_source_above_file_limit(
    spark, tmp_path, bank_dir, monkeypatch
):
    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not (condition() or future.done()) and time.monotonic() < deadline:
            time.sleep(0.1)

    monkeypatch.setattr(following, "MAX_WATCHED_FILES", 1)
    root, seen = str(tmp_path / "tree"), []
    save(root, "a.md", "a", 10)
    trigger = TriggerConfig(every="200 milliseconds", sweep_seconds=1)
    idle_patch = patch.object(file_source, "idle_stream", wraps=file_source.idle_stream)
    with idle_patch as idle_spy, ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            collect_streamed_texts, spark, root, bank_dir, pace=trigger, seen=seen
        )
        wait_until(lambda: seen)
        save(root, "b.md", "b", 20)
        wait_until(lambda: idle_spy.called and spark.streams.active)
        save(root, "c.md", "c", 30)
        wait_until(lambda: len(seen) == 3)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert future.result() == ["a", "b", "c"] and idle_spy.call_count == 1
