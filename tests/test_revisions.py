"""Multi-job tests on one bank: revisions, multiple logs and reruns. All replies are synthetic."""

import json
from collections import Counter
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quizmill.adapters.offline import LongestOptionModel
from quizmill.catalog import JOBS
from quizmill.operators.conversion import Converted
from tests.plain import calls as plain
from tests.support import (
    arrow_table,
    assert_same_rows,
    read_tables,
    crash_at_write,
    read_bank_table,
    write_tables,
)

HEADER = "NĂM 2031 Mã đề 101\n"
FIRST = "Câu 1. old wording\nA. long\nB. x"
REVISED = "Câu 1. new wording\nA. x\nB. long"


def delivery(folder, text, **tables):
    document = {"path": "2031/101/a.md", "text": HEADER + text, "modified_at": 0}
    return write_tables(folder, exam_documents=[document], **tables)


def make_model_call(call_id, answer, question_id=1):
    response = json.dumps({"correct_answer": answer})
    return {
        "call_id": call_id,
        "question_id": question_id,
        "called_at": 0,
        "response": response,
    }


def write_single_question_bank(folder, **tables):
    paper = {"id": 1, "academic_year": "2031", "code": "101"}
    question = {
        "id": 1,
        "paper_id": 1,
        "question_number": 1,
        "question_content": "old wording",
    }
    question["options"] = '{"A": "long", "B": "x"}'
    return delivery(folder, FIRST, exam_papers=[paper], questions=[question], **tables)


@pytest.mark.parametrize(
    ("job", "stopped_after"),
    [
        ("enrich_pending_questions", "superseded_calls"),
        ("resume_enrichment", "questions"),
        ("drain_backlog", "superseded_calls"),
        ("documents_to_scores", "questions"),
    ],
)
def test_revised_question_is_enriched_again(
    spark, tmp_path, bank_dir, job, stopped_after
):
    initial_dir = write_single_question_bank(tmp_path / "1")
    revised_dir = delivery(tmp_path / "2", REVISED)
    enrich = partial(JOBS[job], spark, initial_dir, bank_dir, LongestOptionModel())
    revise = partial(JOBS["reload_revised_documents"], spark, revised_dir, bank_dir)
    enrich()
    assert read_bank_table(spark, bank_dir, "questions").first().ai_answer == "A"
    with crash_at_write(stopped_after, after=True):
        revise()
    if stopped_after != "questions":
        revise()
    enrich()
    (question,) = read_bank_table(spark, bank_dir, "questions").collect()
    assert question.ai_answer == "B" and "new wording" in question.prompt
    assert read_bank_table(spark, bank_dir, "model_calls").count() == 2


def test_merges_only_replies_logged_after_revision(spark, tmp_path, bank_dir):
    data_dir = write_single_question_bank(tmp_path / "1")
    log_dir = str(tmp_path / "log")
    calls_dir = Path(tmp_path, "log", "model_calls.parquet")
    calls_dir.mkdir(parents=True)
    pq.write_table(
        arrow_table("model_calls", [make_model_call(1, "A"), make_model_call(2, "C")]),
        calls_dir / "1.parquet",
    )
    JOBS["load_exam_papers"](spark, data_dir, bank_dir)
    JOBS["merge_replies"](spark, data_dir, bank_dir)
    run_stream = partial(JOBS["stream_merge_replies"], spark, log_dir, bank_dir)
    assert run_stream().first().ai_answer == "A"

    JOBS["reload_revised_documents"](spark, delivery(tmp_path / "2", REVISED), bank_dir)
    assert JOBS["merge_replies"](spark, log_dir, bank_dir).first().ai_answer is None
    assert run_stream().isEmpty()
    pq.write_table(
        arrow_table("model_calls", [make_model_call(2, "C"), make_model_call(3, "B")]),
        calls_dir / "2.parquet",
    )
    assert_same_rows(run_stream()["call_id", "ai_answer"], [(3, "B")])
    assert read_bank_table(spark, bank_dir, "questions").first().ai_answer == "B"


def test_merges_late_reply_unless_prompt_is_stale(spark, tmp_path, bank_dir):
    old_options_json = '{"A": "long", "B": "x"}'
    swapped_options = "\nA. x\nB. long"
    same_options = "\nA. long\nB. x"
    # Each case: (text replacing "old wording", late call's prompt, whether its reply is merged).
    cases = [
        ("new wording" + same_options, f"Solve: old wording {old_options_json}", False),
        ("new wording" + same_options, "Solve: new wording", True),
        ("new wording" + same_options, "Solve question 3", True),
        ("new wording" + same_options, None, True),
        ("old wording, longer" + same_options, "Solve: old wording, longer", True),
        ("old wording, longer" + same_options, "Solve: old wording", False),
        ("old" + same_options, "Solve: old wording", False),
        ("old" + same_options, "Solve: old", True),
        ("old wording" + swapped_options, f"old wording {old_options_json}", False),
        ("old wording" + swapped_options, f"old wording {same_options}", False),
        ("old wording" + swapped_options, f"old wording {swapped_options}", True),
    ]
    question = {
        "paper_id": 1,
        "question_content": "old wording",
        "options": old_options_json,
    }
    data_dir = delivery(
        tmp_path / "1",
        "\n\n".join(f"Câu {n}. {case[0]}" for n, case in enumerate(cases)),
        exam_papers=[{"id": 1, "academic_year": "2031", "code": "101"}],
        questions=[
            question | {"id": n, "question_number": n} for n in range(len(cases))
        ],
        model_calls=(
            initial_calls := [make_model_call(n, "A", n) for n in range(len(cases))]
        ),
    )
    JOBS["reload_revised_documents"](spark, data_dir, bank_dir)
    # The second log reuses the call IDs and also contains a duplicate of one call from the first.
    late_calls = [
        make_model_call(n, "B", n) | {"prompt": case[1]} for n, case in enumerate(cases)
    ]
    log_dir = write_tables(tmp_path / "2", model_calls=[*late_calls, initial_calls[0]])
    for _ in range(2):
        merged_rows = (
            JOBS["merge_replies"](spark, log_dir, bank_dir).sort("id").collect()
        )
    assert [row.ai_answer for row in merged_rows] == [
        "B" if case[2] else None for case in cases
    ]
    expected_outdated = [
        (n, "replaced_prompt") for n, case in enumerate(cases) if not case[2]
    ]
    outdated_df = read_bank_table(spark, bank_dir, "outdated_replies")[
        "question_id", "reason"
    ]
    assert_same_rows(outdated_df, [*expected_outdated, (0, "logged_before")])


def test_refresh_commits_questions_only_twice(spark, awkward_dir, bank_dir):
    JOBS["refresh_bank"](spark, awkward_dir, bank_dir, LongestOptionModel())
    assert len(list(Path(bank_dir, "questions").glob("commit=*"))) == 2


def test_input_log_is_still_read_after_enrichment_crash(spark, sample_dir, bank_dir):
    with crash_at_write("model_calls"):
        JOBS["enrich_pending_questions"](
            spark, sample_dir, bank_dir, LongestOptionModel()
        )
    resumed_df = JOBS["resume_enrichment"](
        spark, sample_dir, bank_dir, LongestOptionModel()
    )
    data = read_tables(sample_dir)
    assert_same_rows(resumed_df, plain.resume_enrichment(data))
    models_df = JOBS["model_scoreboard"](spark, sample_dir, bank_dir).select("model")
    assert_same_rows(
        models_df, {(c.model,) for c in data.model_calls} | {(LongestOptionModel.name,)}
    )


def test_refresh_recovers_from_crash_at_each_stage(spark, tmp_path, bank_dir):
    answer_key_file = {
        "path": "2031/result.csv",
        "text": "ma_de,cau_hoi,dap_an\n101,1,B\n101,x,A\n101,2,D",
    }
    initial_data = read_tables(write_single_question_bank(tmp_path / "1"))
    data_dir = delivery(
        tmp_path / "2",
        f"{REVISED}\n\nCâu 2. added\nA. long\nB. x",
        exam_papers=map(vars, initial_data.exam_papers),
        questions=map(vars, initial_data.questions),
        answer_key_files=[answer_key_file],
        model_calls=[make_model_call(1, "C"), make_model_call(2, "C", question_id=2)],
    )
    refresh = partial(
        JOBS["refresh_bank"], spark, data_dir, bank_dir, LongestOptionModel()
    )
    for table_name in ("superseded_calls", "questions", "model_calls"):
        with crash_at_write(table_name, after=True):
            refresh()
    result_df = refresh()["question_content", "correct_answer", "ai_answer"]
    assert_same_rows(result_df, [("new wording", "B", "B"), ("added", "D", "A")])
    assert [
        read_bank_table(spark, bank_dir, t).count()
        for t in ("model_calls", "routed_replies")
    ] == [2, 2]
    assert (
        read_bank_table(spark, bank_dir, "answer_key_rejects").first().line == "101,x,A"
    )


def convert_with_figure(content):
    return Converted(content.decode(), {"images/1.png": content[-5:]})


def test_ingests_uploads_and_figures_exactly_once(spark, tmp_path, bank_dir):
    text = f"{HEADER}Câu 1. ![](images/1.png) "
    contents = {
        "a.pdf": f"{text}first",
        "a.pdf (1).pdf": f"{text}later",
        "b.pdf": "no header",
    }
    files = [
        {"path": p, "length": 9, "content": text.encode()}
        for p, text in contents.items()
    ]
    data_dir = write_tables(tmp_path, source_files=files)
    run_job = partial(
        JOBS["uploads_to_questions"],
        spark,
        data_dir,
        bank_dir,
        lambda: convert_with_figure,
    )
    with crash_at_write("figures"):
        run_job()
    assert Counter(row.status for row in run_job().collect()) == {
        "rejected": 2,
        "no_paper": 1,
    }

    assert read_bank_table(spark, bank_dir, "figures").first() == (
        "2031",
        "101",
        "images/1.png",
        b"first",
    )
    assert_same_rows(
        JOBS["attach_figures"](spark, data_dir, bank_dir)[["found"]], [(True,)]
    )
    assert_same_rows(
        read_bank_table(spark, bank_dir, "unfiled_uploads"),
        [("b.pdf", "no_paper", None)],
    )
    report_df = JOBS["question_load_report"](spark, f"{bank_dir}/uploads", bank_dir)
    assert_same_rows(report_df["paper_id", "blocks"], [(1, 1)] * 2)
