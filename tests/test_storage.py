"""Tests for tables, reports, directory trees and the shared scratch directory."""

from hashlib import sha256
from pathlib import Path
from unittest.mock import Mock, patch

import pytest

from quizmill.plans.ingestion import load_figure_tree, load_questions
from quizmill.plans.parsing import scan_document_tree
from quizmill.sources import tables, trees
from quizmill.sources.reports import publish_report, read_report
from quizmill.sources.scratch import get_scratch_root
from quizmill.sources.tables import Table
from quizmill.sources.workspace import Workspace
from tests.plain import documents as plain
from tests.support import assert_columns, assert_same_rows, write_file_tree, read_tables


def rows(spark, **values):
    return spark.sql("VALUES " + ", ".join(map(str, values.items()))).toDF(
        "name", "value"
    )


def read_as_dict(table):
    return dict(table.read().collect())


@pytest.fixture
def table(spark, bank_dir):
    return Table(spark, bank_dir, key=["name"])


def test_last_write_wins_without_modifying_base_data(spark, table, tmp_path):
    base_path = str(tmp_path / "base")
    base_df = rows(spark, a=1, b=1, c=1)
    base_df.write.parquet(base_path)
    table.create(base_df.schema, base_path).upsert(rows(spark, a=2, d=2))
    snapshot_df = table.read()
    table.delete(rows(spark, b=0, d=0))
    table.append(rows(spark, b=3))
    assert sorted(table.read().collect()) == [("a", 2), ("b", 3), ("c", 1)]
    assert dict(snapshot_df.collect()) == {"a": 2, "b": 1, "c": 1, "d": 2}
    assert dict(spark.read.parquet(base_path).collect()) == {"a": 1, "b": 1, "c": 1}
    table.replace(rows(spark, z=9))
    assert read_as_dict(Table(spark, table.folder.path)) == {"z": 9}


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(rows(spark, a=1))
    failing_df = spark.range(8).selectExpr(
        "'a' AS name", "if(id < 7, 2, raise_error('lost')) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df)
    assert read_as_dict(table) == {"a": 1}
    table.upsert(rows(spark, a=3))
    assert read_as_dict(table) == {"a": 3}


def test_tagged_write_is_idempotent(spark, table):
    table.append(rows(spark, a=1), tag="feed-1.0")
    assert table.append(rows(spark, b=2), tag="feed-1.0").collect() == [("a", 1)]
    assert table.read().count() == 1


def test_compaction_merges_upserts_and_tracks_deleted_keys(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_UPSERTS", 2)
    table.upsert(rows(spark, a=1, z=1))
    table.delete(rows(spark, z=0))
    table.upsert(rows(spark, b=2))
    assert read_as_dict(table) == {"a": 1, "b": 2}
    assert not any("commit=000000001" in file for file in table.read().inputFiles())
    id_table = Table(spark, table.folder / "numbered", key=["id"])
    id_table.append(spark.range(5))
    id_table.delete(spark.range(4, 5))
    id_table.compact()
    assert (id_table.read().count(), id_table.highest("id").first().id) == (4, 4)


@pytest.mark.parametrize("changed", [2, 50])
def test_only_small_updates_use_merge_on_read(spark, bank_dir, changed):
    table = Table(spark, bank_dir, key=["id"])
    table.append(spark.range(100).selectExpr("id", "'old' AS value"))
    table.delete(spark.range(1, 2))
    table.update(
        spark.range(-1, changed).selectExpr("id", "CAST(NULL AS string) AS value")
    )
    assert read_as_dict(table) == {
        n: None if n < changed else "old" for n in range(100) if n != 1
    }
    assert ("Join" in table.read()._jdf.queryExecution().toString()) == (changed == 2)
    assert table.deleted().collect() == [(1,)]


def test_subsequent_appends_do_not_list_earlier_commits(spark, table):
    table.append(rows(spark, a=1))
    with patch.object(table.folder, "marked", side_effect=AssertionError):
        table.append(rows(spark, b=2))
    assert read_as_dict(table) == {"a": 1, "b": 2}


def test_publish_report_is_atomic(spark, bank_dir):
    publish_report(spark, bank_dir, {"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(1).selectExpr("int(raise_error('lost')) AS id")
    with pytest.raises(Exception, match="lost"):
        publish_report(spark, bank_dir, {"a": spark.range(2), "b": failing_df})
    assert read_report(spark, bank_dir, "a").count() == 1


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_spark)


def test_tree_scan_includes_all_visible_markdown_files(spark, tmp_path):
    bom_text = "\N{BYTE ORDER MARK}Câu 1\r\n"
    files = {
        "lô 1/2031/001/đề %20+[1]:#.md": bom_text.encode(),
        "_staging/2031/001/_empty.md": b"",
        "x=1/folder.md/broken.md": b"\xff",
        "top.md": b"x",
        **dict.fromkeys((".hidden/a.md", "a/.b.md", "a/c.MD", "a/d.md.gz"), b"x"),
    }
    assert_same_rows(
        scan_document_tree(spark, write_file_tree(tmp_path / "cây 100%", files)),
        [
            ("lô 1/2031/001/đề %20+[1]:#.md", "2031", "001", True, 11, bom_text),
            ("_staging/2031/001/_empty.md", "2031", "001", True, 0, ""),
            ("x=1/folder.md/broken.md", "x=1", "folder.md", False, 1, None),
            ("top.md", None, None, True, 1, "x"),
        ],
    )


def test_distributed_listing_skips_content_of_oversized_files(spark, tmp_path):
    files = {f"{a}/{b}/deep/{b}.pdf": b"x" * b for a in range(12) for b in range(4)}
    files_df = trees.read_binary(
        spark, write_file_tree(tmp_path, files), max_bytes=2, folders_per_task=1
    )
    expected = [
        (path, len(data), data if len(data) < 3 else None)
        for path, data in files.items()
    ]
    assert_same_rows(files_df.drop("modified_at"), expected)


def test_reads_files_under_paper_dir_as_figures_keeping_latest(spark, tmp_path):
    files = {
        "a/2031/101/1.png": b"old",
        "b/2031/101/1.png": b"new",
        "1.png": b"",
        "a/b/c.md": b"",
    }
    files |= {
        f"a/2031/101/{name}": b"x"
        for name in ("f.jfif", "g", "images/h.png", "result.csv")
    }
    files |= {"mock/2032/a.md": b"", "mock/2032/scans/page 1/i": b"x"}
    workspace = Workspace(spark, write_file_tree(tmp_path, files))
    other_figures = [
        ("2031", "101", name, b"x") for name in ("f.jfif", "g", "images/h.png")
    ]
    other_figures.append(("mock", "2032", "scans/page 1/i", b"x"))
    assert_same_rows(
        workspace.read("figures"), [("2031", "101", "1.png", b"new"), *other_figures]
    )
    figure_keys_df = spark.sql(
        "SELECT '2031' AS academic_year, '101' AS code, 'f.jfif' AS name"
    )
    assert_same_rows(workspace.figures(figure_keys_df), other_figures[:1])


def test_loaded_figures_are_merged_with_later_inputs(spark, tmp_path, bank_dir):
    files = {"2031/001/images/hình %20.MD": b"1", "2031/001/_empty": b""}
    skipped_files = dict.fromkeys(
        ("2031/001/a.md", "2031/001/x/result.cdv", "2031/loose.png"), b""
    )
    loaded_df = load_figure_tree(
        spark, write_file_tree(tmp_path / "tree", files | skipped_files), bank_dir
    )
    assert_columns(loaded_df, "load_figure_tree")
    figures = [(*path.split("/", 2), data) for path, data in files.items()]
    assert_same_rows(
        loaded_df, [(*f[:3], len(f[3]), sha256(f[3]).hexdigest()) for f in figures]
    )
    later_dir = write_file_tree(
        tmp_path / "later", {"2031/001/_empty": b"other", "2031/001/new": b"2"}
    )
    merged_df = Workspace(spark, later_dir, bank_dir).read("figures")
    assert_same_rows(merged_df, [*figures, ("2031", "001", "new", b"2")])


def test_file_tree_and_table_inputs_load_same_questions(spark, awkward_dir, tmp_path):
    data = read_tables(awkward_dir)
    files = {
        file.path: b"\xff" if file.text is None else file.text.encode()
        for file in data.exam_documents + data.answer_key_files
    }
    for name in ("exam_papers.parquet", "questions.parquet"):
        files[name] = Path(awkward_dir, name).read_bytes()
    loaded_df = load_questions(spark, write_file_tree(tmp_path, files))
    assert_same_rows(loaded_df.drop("id"), plain.load_questions(data))
