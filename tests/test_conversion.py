"""Conversion deduplicates by content and opens each file at most once. Uploads are synthetic."""

import os
from dataclasses import replace
from datetime import timedelta
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from quizmill.catalog import JOBS
from quizmill.operators.conversion import Converted, NamedConverter, to_named_converter
from quizmill.operators.groups import union_all
from quizmill.plans.preparation import admit_source_files, convert_new_uploads
from quizmill.sources import trees
from quizmill.vocabulary import MAX_UPLOAD_BYTES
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


def uppercase_converter(log, content):
    append_log_line(log, content.decode())
    if content == b"torn":
        raise ValueError("unreadable scan \ud800")
    return Converted(content.decode().upper(), {"1.png": content})


@pytest.fixture
def calls(tmp_path):
    return tmp_path / "calls"


@pytest.fixture
def converter(calls):
    return NamedConverter(lambda: partial(uppercase_converter, calls), "shout", "1")


@pytest.fixture
def opened(tmp_path, monkeypatch):
    """Patch open_tree to log every file that tasks open, and return the log path."""
    log = tmp_path / "opened"
    open_tree = trees.open_tree

    def open_tree_spy(uri):
        tree = open_tree(uri)

        def open_input_stream_spy(path, **options):
            append_log_line(log, path)
            return tree.open_input_stream(path, **options)

        return SimpleNamespace(
            get_file_info=tree.get_file_info, open_input_stream=open_input_stream_spy
        )

    monkeypatch.setattr(trees, "open_tree", open_tree_spy)
    return log


def write_uploads(data_dir, contents):
    files = [
        {"path": path, "length": 9, "content": data} for path, data in contents.items()
    ]
    return write_tables(data_dir, source_files=files)


def read_conversion_runs(spark, bank_dir, *columns):
    return (
        read_bank_table(spark, bank_dir, "conversion_runs")
        .sort("run_no")
        .select(*columns)
        .collect()
    )


def test_incremental_runs_match_reference_implementation(
    spark, awkward_dir, tmp_path, bank_dir
):
    data = read_tables(awkward_dir)
    first_batch = [vars(file) for file in data.source_files]
    revised = [
        f
        | {
            "content": f["content"] + b"\n",
            "modified_at": f["modified_at"] + timedelta(n % 2),
        }
        for n, f in enumerate(first_batch[::3])
        if f["content"] is not None
    ]
    second_batch = revised + [
        file | {"path": f"!/{file['path']}"} for file in first_batch
    ]
    runs = [first_batch, second_batch, second_batch, first_batch]
    expected = chains.convert_new_uploads(
        data, [[SimpleNamespace(**f) for f in r] for r in runs]
    )
    results = [
        convert_new_uploads(
            spark, write_tables(tmp_path / str(n), source_files=files), bank_dir
        )
        for n, files in enumerate(runs)
    ]
    assert_same_rows(union_all(*results), expected)
    call_counts = [
        report[0] for report in read_conversion_runs(spark, bank_dir, "converter_calls")
    ]
    assert call_counts[0] > call_counts[1] > 0 == call_counts[2] == call_counts[3]


def test_reads_and_converts_only_new_or_changed_files(
    spark, tmp_path, bank_dir, converter, calls, opened
):
    files = {
        "a.pdf": b"x",
        "copy/a.PDF": b"x",
        "b.pdf": b"y",
        "c.pdf": b"torn",
        "d.txt": b"z",
    }
    tree = write_file_tree(tmp_path / "tree", files | {"huge.pdf": b""})
    os.truncate(f"{tree}/huge.pdf", MAX_UPLOAD_BYTES + 1)
    assert admit_source_files(spark, tree).filter("reject_reason IS NULL").count() == 4
    assert len(admit_source_files(spark, tree).collect()) == 6 and not count_log_lines(
        opened
    )

    run = partial(convert_new_uploads, spark, tree, bank_dir, converter)
    run()
    run()
    assert count_log_lines(opened) == dict.fromkeys(files.keys() - {"d.txt"}, 1)
    write_file_tree(tmp_path / "tree", {"b.pdf": b"yy", "e.pdf": b"y"})
    assert_same_rows(
        run().drop("run_no", "stem"),
        [
            ("a.pdf", "converted", "X", 1, True),
            ("copy/a.PDF", "converted", "X", 1, True),
            ("b.pdf", "converted", "YY", 3, False),
            ("c.pdf", "failed", None, None, None),
            ("d.txt", "bad_extension", None, None, None),
            ("e.pdf", "converted", "Y", 1, True),
            ("huge.pdf", "too_large", None, None, None),
        ],
    )
    assert count_log_lines(opened).total() == 6 and count_log_lines(calls) == {
        "x": 1,
        "y": 1,
        "torn": 1,
        "yy": 1,
    }
    metrics = "uploads", "refused", "changed", "converter_calls", "converter_failures"
    assert read_conversion_runs(spark, bank_dir, *metrics) == [
        (6, 2, 6, 3, 1),
        (6, 2, 0, 0, 0),
        (7, 2, 2, 1, 0),
    ]
    duplicate = (
        read_bank_table(spark, bank_dir, "converted").filter("path = 'e.pdf'").first()
    )
    assert duplicate.figures == {"1.png": b"y"}


def test_reconverts_only_on_new_converter_version_or_retry(
    spark, tmp_path, bank_dir, converter, calls
):
    data_dir = write_uploads(
        tmp_path, {"a.pdf": b"fine", "b.pdf": b"torn", "c.pdf": None}
    )
    JOBS["uploads_to_questions"](spark, data_dir, bank_dir, converter)
    JOBS["convert_source_files"](spark, data_dir, bank_dir, converter)
    assert count_log_lines(calls) == {"fine": 1, "torn": 1}
    assert (
        convert_new_uploads(
            spark, data_dir, bank_dir, converter, retry_failed=True
        ).count()
        == 3
    )
    assert count_log_lines(calls) == {"fine": 1, "torn": 2}
    v2_df = convert_new_uploads(
        spark, data_dir, bank_dir, replace(converter, version="2")
    )
    assert v2_df.filter("status = 'converted'")["converted_in", "reused"].collect() == [
        (4, False)
    ]
    convert_new_uploads(spark, data_dir, bank_dir, converter)
    assert count_log_lines(calls) == {"fine": 2, "torn": 3}


def test_reingests_only_changed_uploads(spark, tmp_path, bank_dir, converter):
    texts = {
        name: f"Mã đề {code} Câu 1. x"
        for name, code in (("a.pdf", 101), ("b.pdf", 102))
    }
    for run, change in enumerate([{}, {}, {"b.pdf": "Mã đề 102 Câu 2. y"}]):
        contents = {name: text.encode() for name, text in (texts | change).items()}
        data_dir = write_uploads(tmp_path / str(run), contents)
        result_df = JOBS["uploads_to_questions"](spark, data_dir, bank_dir, converter)
    assert_same_rows(
        result_df["path", "question_number"], [("a.pdf", None), ("b.pdf", 2)]
    )
    assert (
        spark.read.parquet(f"{bank_dir}/uploads/exam_documents/commit=*").count() == 3
    )


def test_unnamed_factory_identity_depends_on_code_and_arguments():
    factories = [
        lambda: bytes.decode,
        lambda: bytes.hex,
        partial(uppercase_converter, 1),
        partial(uppercase_converter, 2),
    ]
    identities = [to_named_converter(factory).identity for factory in factories * 2]
    assert len(set(identities)) == 4 and identities[:4] == identities[4:]


def test_committed_batches_survive_crash(spark, tmp_path, bank_dir, converter, calls):
    data_dir = write_uploads(
        tmp_path, {f"{n}.pdf": str(n % 12).encode() for n in range(30)}
    )
    batched_converter = replace(converter, files_per_task=2, tasks_per_wave=2)
    with crash_at_write("conversions", write=3):
        convert_new_uploads(spark, data_dir, bank_dir, batched_converter)
    assert (
        0
        < read_bank_table(spark, bank_dir, "conversions").count()
        == count_log_lines(calls).total()
        < 12
    )
    result_df = convert_new_uploads(spark, data_dir, bank_dir, batched_converter)
    assert count_log_lines(calls) == dict.fromkeys(map(str, range(12)), 1)
    assert_same_rows(
        result_df.groupBy("converted_in", "reused").count(), [(1, 0, 12), (1, 1, 18)]
    )
    assert read_conversion_runs(spark, bank_dir, "run_no", "converter_calls") == [
        (1, 12)
    ]


def test_balances_tasks_by_bytes_and_deduplicates_content(spark, tmp_path, calls):
    def log_content_size(content):
        append_log_line(calls, f"{TaskContext.get().taskAttemptId()} {len(content)}")
        return "text"

    sizes = [*range(100, 300), 3000, 3001, 3002]
    contents = {f"{size}.pdf": b"x" * size for size in sizes}
    contents |= {f"copy {n}.pdf": b"x" * 100 for n in range(600)}
    converter = NamedConverter(
        lambda: log_content_size, "weigh", "1", bytes_per_task=4000, files_per_task=99
    )
    result_df = convert_new_uploads(
        spark, write_uploads(tmp_path, contents), None, converter
    )
    assert result_df.filter("markdown = 'text'").count() == len(contents)
    sizes_by_task = {}
    for task_id, size in map(str.split, count_log_lines(calls).elements()):
        sizes_by_task.setdefault(task_id, []).append(int(size))
    assert (
        sorted(size for task_sizes in sizes_by_task.values() for size in task_sizes)
        == sizes
    )
    assert len(sizes_by_task) <= sum(sizes) / 4000 + 1
    assert all(
        sum(task_sizes) - max(task_sizes) < 4000
        for task_sizes in sizes_by_task.values()
    )


def test_tree_scan_supports_predicate_pushdown_and_column_pruning(
    spark, tmp_path, opened
):
    tree = write_file_tree(tmp_path / "tree", {"a": b"1", "b": b"22", "c": b"33"})
    files_df = trees.read_binary(spark, tree)
    assert len(files_df.drop("content").collect()) == 3
    assert files_df.filter("length > 1 AND path != 'c'").first().content == b"22"
    assert count_log_lines(opened) == {"b": 1}


def test_figure_reload_reads_and_writes_only_changed_files(
    spark, tmp_path, bank_dir, opened
):
    files = {"2031/101/a.png": b"1", "2031/101/.b.png": b"2", "2031/101/.scans/c": b"3"}
    load = partial(
        JOBS["load_figure_tree"],
        spark,
        write_file_tree(tmp_path / "tree", files),
        bank_dir,
    )
    initial_rows = sorted(load().collect())
    initial_files = read_bank_table(spark, bank_dir, "figures").inputFiles()
    assert [row.name for row in initial_rows] == [".b.png", ".scans/c", "a.png"]
    assert sorted(load().collect()) == initial_rows and count_log_lines(
        opened
    ) == dict.fromkeys(files, 1)
    assert set(read_bank_table(spark, bank_dir, "figures").inputFiles()) == set(
        initial_files
    )
    write_file_tree(tmp_path / "tree", {"2031/101/a.png": b"new"})
    assert sorted(row.size_bytes for row in load().collect()) == [1, 1, 3]
    assert count_log_lines(opened).total() == 4
    assert_same_rows(
        read_bank_table(spark, bank_dir, "figures")[["content"]],
        [(b"new",), (b"2",), (b"3",)],
    )
