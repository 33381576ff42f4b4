"""Both bank tables are initialized from one source, and deliveries load without data loss."""

import shutil
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from quizmill.catalog import JOBS
from quizmill.plans.deliveries import extend_bank
from quizmill.sources.origin import BANK_TABLES
from quizmill.sources.tables import Table
from quizmill.sources.workspace import Workspace
from tests.plain import chains
from tests.plain import documents as plain
from tests.support import (
    SimulatedCrash,
    arrow_table,
    assert_same_rows,
    write_file_tree,
    read_tables,
    crash_at_write,
    read_bank_table,
    write_tables,
)

NEW_PAPER = {"2099/777/a.md": "NĂM 2099 Mã đề 777\nCâu 1. new\nA. 1\nB. 2".encode()}
KEY_HEADER = b"ma_de,cau_hoi,dap_an\n"


def papers_by_question(papers, questions):
    paper_keys = {paper.id: (paper.academic_year, paper.code) for paper in papers}
    return {question.id: paper_keys.get(question.paper_id) for question in questions}


def stored_papers_by_question(spark, bank_dir):
    return papers_by_question(
        *(read_bank_table(spark, bank_dir, name).collect() for name in BANK_TABLES)
    )


def input_papers_by_question(data_dir):
    return papers_by_question(
        read_tables(data_dir).exam_papers, read_tables(data_dir).questions
    )


@pytest.mark.parametrize(
    "first", ["load_exam_papers", "merge_replies", "next_pending_batch"]
)
def test_first_job_initializes_both_tables(
    spark, awkward_dir, tmp_path, bank_dir, first
):
    JOBS[first](spark, awkward_dir, bank_dir)
    for job in ("load_exam_papers", "load_questions"):
        JOBS[job](spark, write_file_tree(tmp_path / "delivery", NEW_PAPER), bank_dir)
    existing = input_papers_by_question(awkward_dir)
    assert stored_papers_by_question(spark, bank_dir) == existing | {
        max(existing) + 1: ("2099", "777")
    }


def test_revision_resolves_paper_after_questions_only_job(spark, tmp_path, bank_dir):
    data_dir = write_tables(
        tmp_path / "old",
        exam_papers=[{"id": 4, "academic_year": "2099", "code": "777"}],
        questions=[
            {"id": 9, "paper_id": 4, "question_number": 1, "question_content": "old"}
        ],
    )
    JOBS["merge_replies"](spark, data_dir, bank_dir)
    JOBS["reload_revised_documents"](
        spark, write_file_tree(tmp_path / "delivery", NEW_PAPER), bank_dir
    )
    assert_same_rows(
        read_bank_table(spark, bank_dir, "questions")["id", "question_content"],
        [(9, "new")],
    )


@pytest.mark.parametrize("take_over", [False, True])
def test_recovers_from_partial_initialization(
    spark, awkward_dir, tmp_path, bank_dir, take_over
):
    original_create = Table.create

    def crash_on_questions(table, *args):
        if table.folder.path.endswith("/questions"):
            raise SimulatedCrash
        return original_create(table, *args)

    workspace = Workspace(
        spark, awkward_dir, bank_dir, awkward_dir if take_over else None
    )
    with patch.object(Table, "create", crash_on_questions), pytest.raises(
        SimulatedCrash
    ):
        workspace.read("questions")
    other_bank = write_tables(tmp_path / "other", questions=[{"id": 1, "paper_id": 0}])
    JOBS["next_pending_batch"](spark, other_bank, bank_dir)
    orphan_ids = {
        q.id
        for q in read_tables(awkward_dir).questions
        if take_over and q.paper_id == 999
    }
    expected = {
        n: paper
        for n, paper in input_papers_by_question(awkward_dir).items()
        if n not in orphan_ids
    }
    assert stored_papers_by_question(spark, bank_dir) == expected


def test_new_question_does_not_inherit_orphaned_reply(spark, tmp_path, bank_dir):
    # Synthetic replies to questions that were deleted from the existing bank.
    calls = [
        {"question_id": n, "response": '{"correct_answer": "A"}'}
        for n in (1, 2, 2**63 - 1)
    ]
    source_dir = write_tables(tmp_path / "old", model_calls=calls)
    extend_bank(
        spark,
        write_file_tree(tmp_path / "delivery", NEW_PAPER),
        bank_dir,
        existing_bank=source_dir,
    )
    assert JOBS["merge_replies"](spark, source_dir, bank_dir)[
        "id", "ai_answer"
    ].collect() == [(3, None)]


def test_source_may_change_only_after_compaction(spark, awkward_dir, tmp_path):
    data_dir = str(shutil.copytree(awkward_dir, tmp_path / "old"))
    uncompacted_dir = str(tmp_path / "in place")
    compacted_dir = str(tmp_path / "compacted")
    for bank_dir in uncompacted_dir, compacted_dir:
        JOBS["next_pending_batch"](spark, data_dir, bank_dir)
    JOBS["compact_bank"](spark, compacted_dir)
    pq.write_table(
        arrow_table("exam_papers", []), Path(data_dir, "exam_papers.parquet")
    )
    with pytest.raises(RuntimeError, match="has changed"):
        JOBS["next_pending_batch"](spark, data_dir, uncompacted_dir)
    assert JOBS["next_pending_batch"](spark, data_dir, compacted_dir).count() == 10


def test_deliveries_produce_same_bank_after_crashes(
    spark, awkward_dir, tmp_path, bank_dir
):
    data = read_tables(awkward_dir)
    table_names = ("exam_documents", "answer_key_files")
    deliveries = [
        {name: getattr(data, name)[offset::2] for name in table_names}
        for offset in (1, 0)
    ]
    runs = []
    for index, tables in enumerate(deliveries):
        (delivery_dir := tmp_path / str(index)).mkdir()
        for name, rows in tables.items():
            pq.write_table(
                arrow_table(name, map(vars, rows)), delivery_dir / f"{name}.parquet"
            )
        runs.append(
            partial(extend_bank, spark, str(delivery_dir), bank_dir, awkward_dir)
        )

    for table in ("exam_papers", "answer_keys"):
        with crash_at_write(table, after=True):
            runs[0]()
    runs[0]()
    with crash_at_write("questions", after=True):
        runs[1]()
    expected = list(
        chains.extend_bank(data, [SimpleNamespace(**tables) for tables in deliveries])
    )
    assert {row[5] for row in expected} == {None, 0, 1, 2}
    for _ in range(2):
        assert_same_rows(runs[1](), expected)
    assert read_bank_table(spark, bank_dir, "deliveries").count() == 2
    rejects_df = read_bank_table(spark, bank_dir, "delivered_key_rejects").drop(
        "delivery"
    )
    assert_same_rows(rejects_df, plain.answer_key_rejects(data))


def test_deliveries_support_reused_paths_and_out_of_order_replay(
    spark, tmp_path, bank_dir
):
    key_files = [
        {"2099/result.csv": KEY_HEADER + lines}
        for lines in (b"777,1,A\n777,2,B", b"777,1,C")
    ]
    first_dir, second_dir = (
        write_file_tree(tmp_path / str(n), files | NEW_PAPER)
        for n, files in enumerate(key_files)
    )
    for delivery_dir in first_dir, second_dir, first_dir:
        result_df = extend_bank(spark, delivery_dir, bank_dir)
    assert_same_rows(result_df, [("2099", "777", None, 1, None, 1, "new", "C", None)])
    outcomes_df = read_bank_table(spark, bank_dir, "delivered_documents")[
        "delivery", "status", "reasons"
    ]
    assert_same_rows(
        outcomes_df, [(1, "loaded", None), (2, "rejected", "number_taken")]
    )
    third_dir = write_file_tree(
        tmp_path / "3", {"2099/777/b.md": "Câu 2. later".encode()}
    )
    assert (
        JOBS["load_questions"](spark, third_dir, bank_dir).first().correct_answer == "B"
    )
