"""Tests that a refresh avoids redundant reads. All questions and calls are synthetic."""

from unittest.mock import patch

from quizmill.adapters.offline import LongestOptionModel
from quizmill.plans.enrichment_steps import EnrichmentRun
from quizmill.sources.tables import Table
from quizmill.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    create_dataset_df,
    read_bank_table,
    write_tables,
)


def create_revised_bank(spark, folder, bank_dir, calls):
    """Return a workspace whose bank has question 1 revised and question 3 newly added."""
    questions = [{"id": n, "question_content": "old wording"} for n in (1, 2)]
    data_dir = write_tables(folder, questions=questions, model_calls=calls)
    workspace = Workspace(spark, data_dir, bank_dir)
    revised = create_dataset_df(
        spark, "questions", [{"id": n, "question_content": "new"} for n in (1, 3)]
    )
    workspace.revisions.supersede(revised.select("id"), workspace.questions.read())
    workspace.questions.upsert(revised)
    return workspace


def test_pre_revision_calls_are_quarantined_in_one_pass_without_reading_questions(
    spark, tmp_path, bank_dir
):
    logged = [(10, 1), (10, 1), (11, 2), (11, 2), (12, 3), (13, None)]
    calls = [
        {"call_id": call_id, "question_id": question_id}
        for call_id, question_id in logged
    ]
    workspace = create_revised_bank(spark, tmp_path / "data", bank_dir, calls)
    call_log = workspace.delivered("model_calls")
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_log = call_log.rdd.map(lambda call: rows_read.add(1) or call).toDF(
        call_log.schema
    )
    with patch.object(Table, "read", autospec=True, side_effect=Table.read) as read_spy:
        current = workspace.revisions.current(instrumented_log, set_aside=True)
    assert rows_read.value == len(calls)
    assert not any(
        call.args[0].folder.path.endswith("/questions")
        for call in read_spy.call_args_list
    )
    assert_same_rows(current[["call_id"]], [(11,), (11,), (13,)])
    outdated = read_bank_table(spark, bank_dir, "outdated_replies")["call_id", "reason"]
    assert_same_rows(outdated, [(10, "logged_before"), (12, "logged_before")])


def test_post_revision_calls_are_checked_for_stale_prompts(spark, tmp_path, bank_dir):
    earlier_call = {"call_id": 10, "question_id": 1, "prompt": "old wording"}
    workspace = create_revised_bank(spark, tmp_path / "data", bank_dir, [earlier_call])
    logged = [
        (20, 1, "old wording"),
        (21, 1, "new"),
        (22, 1, None),
        (23, 3, "old wording"),
    ]
    later_calls = [dict(zip(earlier_call, call)) for call in logged]
    call_log = create_dataset_df(
        spark, "model_calls", [earlier_call, *later_calls, *later_calls]
    )
    current = workspace.revisions.current(call_log, set_aside=True)
    assert_same_rows(current[["call_id"]], [(21,), (22,), (23,)] * 2)
    outdated = read_bank_table(spark, bank_dir, "outdated_replies")["call_id", "reason"]
    assert_same_rows(outdated, [(10, "logged_before"), (20, "replaced_prompt")])


def test_outcomes_do_not_rescan_input_for_pending_questions(spark, tmp_path, bank_dir):
    question = {
        "paper_id": 1,
        "question_content": "x",
        "options": '{"A": "1", "B": "22"}',
    }
    data_dir = write_tables(
        tmp_path / "data",
        exam_papers=[{"id": 1, "academic_year": "2031", "code": "101"}],
        questions=[question | {"id": 1}, question | {"id": 2}, {"id": 3}],
        model_calls=[
            {"call_id": 7, "question_id": 1, "response": '{"correct_answer": "A"}'}
        ],
    )
    workspace = Workspace(spark, data_dir, bank_dir)
    outcomes = EnrichmentRun(
        workspace, LongestOptionModel(), use_input_log=True
    ).resume()
    assert not any(data_dir in file for file in outcomes.inputFiles())
    assert_same_rows(outcomes, [(1, "recovered", "A", 0), (2, "asked", "B", 1)])


def test_resumed_run_scans_bank_for_work_items_once(spark, tmp_path, bank_dir):
    question = {
        "paper_id": 1,
        "question_content": "x",
        "options": '{"A": "1", "B": "22"}',
    }
    call = {"call_id": 7, "question_id": 1, "response": '{"correct_answer": "A"}'}
    data_dir = write_tables(
        tmp_path / "data",
        exam_papers=[{"id": 1, "academic_year": "2031", "code": "101"}],
        questions=[*(question | {"id": n} for n in (1, 1, 2, None)), {"id": 3}],
        model_calls=[call, call, {"call_id": 8}],
    )
    job = EnrichmentRun(
        Workspace(spark, data_dir, bank_dir), LongestOptionModel(), use_input_log=True
    )
    with patch.object(job, "items", wraps=job.items) as items_spy:
        outcomes = job.resume()
    assert_same_rows(outcomes, [*[(1, "recovered", "A", 0)] * 8, (2, "asked", "B", 1)])
    assert items_spy.call_count == 1
