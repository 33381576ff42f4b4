"""Tests for reading directory trees from Hadoop-only filesystems and as streams."""

import uuid
from pathlib import Path

import pytest

from quizmill.adapters.offline import LongestOptionModel
from quizmill.catalog import JOBS
from quizmill.sources import lookups, trees
from quizmill.streaming.runner import TriggerConfig
from tests.plain import documents as plain
from tests.support import (
    assert_same_rows,
    write_file_tree,
    write_text_tree,
    read_tables,
    read_bank_table,
)

PAPER = {
    "lô 1/2031/101/đề %20+[1]#.md": "NĂM 2031 Mã đề 101\nCâu 1. ![](1 +.png)\nA. 1\nB. 22".encode(),
    "lô 1/2031/101/1 +.png": b"figure",
    "lô 1/2031/result.csv": b"ma_de,cau_hoi,dap_an\n101,1,B",
    "x=1/scan.pdf": b"%PDF-1\ntext",
}


@pytest.fixture
def mounted(spark, tmp_path):
    """Mount ``tmp_path`` in Hadoop ViewFs and return its URI, which PyArrow cannot open."""
    mount_table = f"store{uuid.uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./files"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/files"


def count_scanned_files(df):
    """Execute ``df`` and sum ``numFiles`` over the binary file scans that read content."""

    def visit(node):
        if (
            "binaryFile" in node.nodeName()
            and "content" in node.schema().catalogString()
        ):
            yield node.metrics().apply("numFiles").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from visit(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            yield from visit(node.plan())
        for child_index in range(node.children().size()):
            yield from visit(node.children().apply(child_index))

    df.collect()
    return sum(visit(df._jdf.queryExecution().executedPlan()))


def test_loads_files_from_hadoop_only_filesystem(spark, tmp_path, mounted):
    write_file_tree(tmp_path / "cây [1]", PAPER)
    root = f"{mounted}/cây [1]"
    assert_same_rows(trees.read_binary(spark, root)["path", "content"], PAPER.items())
    scores = JOBS["documents_to_scores"](spark, root, None, LongestOptionModel())
    assert_same_rows(scores, [("2031", "101", 1, 1, 1, 1, 100.0)])
    converted = JOBS["convert_source_files"](spark, root).filter("status = 'converted'")
    assert_same_rows(converted["path", "markdown"], [("x=1/scan.pdf", "text")])


def test_scans_only_selected_files_on_hadoop_only_filesystem(
    spark, tmp_path, mounted, monkeypatch
):
    write_file_tree(tmp_path, PAPER)
    assert count_scanned_files(JOBS["admit_source_files"](spark, mounted)) == 0
    assert count_scanned_files(trees.read_binary(spark, mounted, max_bytes=20)) == 2
    assert (
        count_scanned_files(
            trees.read_binary(spark, mounted).filter("path LIKE '%.pdf'")
        )
        == 1
    )
    selected = trees.list_files(spark, mounted).filter("length = 6")
    assert count_scanned_files(trees.read_listed(selected, mounted)) == 1
    assert trees.read_listed(selected.limit(0), mounted).isEmpty()
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 0)
    assert [row.content for row in trees.read_listed(selected, mounted).collect()] == [
        b"figure"
    ]


@pytest.mark.parametrize("job", ["stream_load_documents", "stream_regrade_papers"])
def test_stream_ingests_directory_incrementally(
    spark, awkward_dir, tmp_path, bank_dir, job
):
    data = read_tables(awkward_dir)
    root = tmp_path / "cây 100%"
    tables = ("exam_papers.parquet", "questions.parquet")
    write_file_tree(
        root, {name: Path(awkward_dir, name).read_bytes() for name in tables}
    )
    for offset in 1, 0:
        write_text_tree(root, (data.exam_documents + data.answer_key_files)[offset::2])
        result = JOBS[job](
            spark, str(root), bank_dir, TriggerConfig(files_per_batch=40)
        )
    assert_same_rows(result, getattr(plain, job)(data))
    if job == "stream_load_documents":
        skipped = read_bank_table(spark, bank_dir, "live_skipped_documents").filter(
            "status = 'unreadable'"
        )
        report = plain.question_load_report(data)
        assert_same_rows(
            skipped[["path"]], [row[:1] for row in report if row[2] == "unreadable"]
        )
