"""Tests for jobs that write to the bank: persisted output, idempotency and crash recovery."""

import json
from collections import Counter

import pytest

from quizmill.adapters.offline import LongestOptionModel
from quizmill.plans import end_to_end, evaluation, ingestion, preparation, replies
from quizmill.plans.quality import reuse_variant_answers
from quizmill.sources.reports import read_report
from tests.plain import bank as plain_bank
from tests.plain import calls as plain_calls
from tests.plain import documents as plain_documents
from tests.support import (
    assert_same_rows,
    read_tables,
    crash_at_write,
    read_bank_table,
    collect_tuples,
    write_tables,
)


def questions_by_id(spark, bank_dir):
    rows = read_bank_table(spark, bank_dir, "questions").toArrow().to_pylist()
    assert len({row["id"] for row in rows} - {None}) == len(rows)
    return {row["id"]: row for row in rows}


def input_questions_by_id(data_dir):
    return {q.id: vars(q) for q in read_tables(data_dir).questions}


def test_paper_load_assigns_sequential_ids_and_is_idempotent(
    spark, awkward_dir, bank_dir
):
    first_df = ingestion.load_exam_papers(spark, awkward_dir, bank_dir)
    inserted = first_df.filter("is_new").orderBy("academic_year", "code").collect()
    # Orphaned questions reference paper ID 999, so it must not be assigned to a new paper.
    assert inserted and [paper.id for paper in inserted] == list(
        range(1000, 1000 + len(inserted))
    )
    second_df = ingestion.load_exam_papers(spark, awkward_dir, bank_dir)
    assert_same_rows(
        second_df.filter("NOT is_new").drop("is_new"),
        collect_tuples(first_df.drop("is_new")),
    )
    documents = read_tables(awkward_dir).exam_documents
    unreadable = [
        (d.path,) for d in documents if d.text is None and d.path.endswith(".md")
    ]
    assert_same_rows(
        read_bank_table(spark, bank_dir, "unreadable_documents"), unreadable
    )


def test_question_load_appends_pending_rows_and_is_idempotent(
    spark, awkward_dir, bank_dir
):
    inserted = ingestion.load_questions(spark, awkward_dir, bank_dir).collect()
    assert ingestion.load_questions(spark, awkward_dir, bank_dir).isEmpty()

    load_log_df = read_bank_table(spark, bank_dir, "document_loads")
    report = plain_documents.question_load_report(read_tables(awkward_dir))
    assert_same_rows(load_log_df.drop("reasons"), report)
    assert all(
        bool(row.reasons) == (row.status == "rejected") for row in load_log_df.collect()
    )
    stored_questions = questions_by_id(spark, bank_dir)
    for question in inserted:
        row = stored_questions.pop(question.id)
        assert json.loads(row["options"] or "{}").get("A") == question.option_a
        assert (
            row["options"] != "{}"
            and row["image_urls"] != "[]"
            and row["ai_answer"] is None
        )
    assert inserted and stored_questions == input_questions_by_id(awkward_dir)
    rejects = plain_documents.answer_key_rejects(read_tables(awkward_dir))
    assert_same_rows(read_bank_table(spark, bank_dir, "answer_key_rejects"), rejects)


def test_side_outputs_can_be_read_back(spark, awkward_dir, bank_dir):
    data = read_tables(awkward_dir)
    ingestion.load_answer_keys(spark, awkward_dir, bank_dir)
    rejects = plain_documents.answer_key_rejects(data)
    assert_same_rows(read_bank_table(spark, bank_dir, "answer_key_rejects"), rejects)

    ingestion.question_load_report(spark, awkward_dir, bank_dir)
    report = list(plain_documents.question_load_report(data))
    totals = {
        "files_found": len(report),
        "questions_loaded": sum(row[4] for row in report),
    }
    totals |= Counter(f"files_{row[2]}" for row in report)
    assert read_bank_table(spark, bank_dir, "load_totals").first().asDict() == totals

    evaluation.graded_question_details(spark, awkward_dir, bank_dir)
    listing = [row[1:] for row in plain_bank.graded_question_details(data)]
    assert_same_rows(read_bank_table(spark, bank_dir, "graded_listing"), listing)

    ingestion.reload_revised_documents(spark, awkward_dir, bank_dir)
    skipped = [
        (row[0], row[2]) for row in report if row[2] in ("unregistered", "unreadable")
    ]
    assert_same_rows(read_bank_table(spark, bank_dir, "skipped_documents"), skipped)


def test_revision_preserves_id_and_answer_key_and_clears_model_answer(
    spark, tmp_path, bank_dir
):
    existing = {
        "paper_id": 1,
        "question_content": "x",
        "correct_answer": "B",
        "ai_answer": "A",
    }
    existing |= {
        "options": '{ "B": "2", "A": "1" }',
        "category": "Hình học",
        "prompt": "p",
    }
    text = "Câu 1. x\nA. 1\nB. 2\n\nCâu 2. x\nA. 1\nB. 3\n\nCâu 3. new"
    data_dir = write_tables(
        tmp_path,
        exam_papers=[{"id": 1, "academic_year": "2031", "code": "101"}],
        questions=[existing | {"id": 10 * n, "question_number": n} for n in (1, 2)],
        exam_documents=[{"path": "2031/101/a.md", "text": text, "modified_at": 0}],
    )
    first_df = ingestion.reload_revised_documents(spark, data_dir, bank_dir)
    assert [row.action for row in first_df.sort("question_number").collect()] == [
        *("keep", "update", "insert")
    ]
    second_df = ingestion.reload_revised_documents(spark, data_dir, bank_dir)
    assert {row.action for row in second_df.collect()} == {"keep"}
    assert_same_rows(
        read_bank_table(spark, bank_dir, "questions")[
            "id", "correct_answer", "prompt", "category"
        ],
        [
            (10, "B", "p", "Hình học"),
            (20, "B", None, "Đại số"),
            (21, None, None, "Đại số"),
        ],
    )


def test_key_corrections_update_only_correct_answer(spark, awkward_dir, bank_dir):
    expected = input_questions_by_id(awkward_dir)
    for change in ingestion.apply_key_corrections(
        spark, awkward_dir, bank_dir
    ).collect():
        expected[change.id] = expected[change.id] | {
            "correct_answer": change.new_answer
        }
    assert ingestion.apply_key_corrections(spark, awkward_dir, bank_dir).isEmpty()
    assert (
        questions_by_id(spark, bank_dir)
        == expected
        != input_questions_by_id(awkward_dir)
    )


def test_merge_replies_is_idempotent(spark, awkward_dir, bank_dir):
    expected = input_questions_by_id(awkward_dir)
    for row in (
        replies.merge_replies(spark, awkward_dir, bank_dir).drop("call_id").collect()
    ):
        expected[row.id] = expected[row.id] | row.asDict()
    replies.merge_replies(spark, awkward_dir, bank_dir)
    assert questions_by_id(spark, bank_dir) == expected


@pytest.mark.parametrize("job", [replies.repair_latex_escapes, reuse_variant_answers])
def test_proposed_changes_are_written_only_when_applied(
    spark, awkward_dir, bank_dir, job
):
    expected = input_questions_by_id(awkward_dir)
    proposed = job(spark, awkward_dir, bank_dir).collect()
    for row in proposed:
        expected[row.id] = {
            name: getattr(row, name, old) for name, old in expected[row.id].items()
        }
    assert_same_rows(job(spark, awkward_dir, bank_dir, apply=True), proposed)
    assert questions_by_id(spark, bank_dir) == expected
    assert proposed and job(spark, awkward_dir, bank_dir).isEmpty()


def test_persistent_bank_requires_explicit_model(spark, awkward_dir, bank_dir):
    with pytest.raises(ValueError, match="name the model"):
        end_to_end.documents_to_scores(spark, awkward_dir, bank_dir)


def test_failure_partition_retains_raw_responses(spark, awkward_dir, bank_dir):
    replies.route_replies(spark, awkward_dir, bank_dir)
    failures_df = spark.read.parquet(f"{bank_dir}/routed_replies/*/outcome=failure")
    calls = plain_calls.log(read_tables(awkward_dir))
    expected = [
        (c.call_id, c.response)
        for c in calls
        if c.status not in ("answered", "no_answer")
    ]
    assert_same_rows(failures_df.select("call_id", "response"), expected)


def test_reslicing_overwrites_only_slices_in_manifest(spark, tmp_path, bank_dir):
    pages = [{"source_id": "s", "page_no": n} for n in (1, 2, 3)]
    initial = {"a": (1, 3), "b": (1, 2), "c": (3, 3)}
    revised = {"a": (2, 2), "b": (5, 3)}
    for run, page_ranges in enumerate((initial, revised)):
        manifest = [
            {
                "entry_id": n,
                "source_id": "s",
                "slice_id": name,
                "start_page": start,
                "end_page": end,
            }
            for n, (name, (start, end)) in enumerate(page_ranges.items())
        ]
        data_dir = write_tables(
            tmp_path / str(run), source_pages=pages, slice_manifest=manifest
        )
        preparation.slice_source_papers(spark, data_dir, bank_dir)
    sliced_df = read_bank_table(spark, bank_dir, "sliced_pages")
    assert_same_rows(sliced_df.select("slice_id", "page_no"), [("a", 2), ("c", 3)])


def test_evaluation_report_contains_all_tables(spark, awkward_dir, bank_dir):
    evaluation.evaluate_model(spark, awkward_dir, bank_dir)
    data = read_tables(awkward_dir)
    report_dir = f"{bank_dir}/evaluation"
    for name, expected in {
        "difficulty": plain_bank.difficulty_histogram(data),
        "category": plain_bank.category_share(data),
        "confusion": plain_bank.confusion_matrix(data),
        "outcomes": plain_bank.outcome_counts(data),
        "details": [row[1:] for row in plain_bank.graded_question_details(data)],
    }.items():
        assert_same_rows(read_report(spark, report_dir, name), expected)
    assert read_report(spark, report_dir, "details").columns == [
        *("Câu", "Độ khó", "Chủ đề", "Đáp án", "AI trả lời", "Nội dung câu hỏi"),
        *("Giải thích của AI", "Prompt gửi AI", "Kết quả"),
    ]


def test_pipeline_resumes_after_crashes_without_reprocessing(
    spark, awkward_dir, bank_dir
):
    for table in ("exam_papers", "questions", "model_calls"):
        with crash_at_write(table, after=True):
            end_to_end.documents_to_scores(
                spark, awkward_dir, bank_dir, LongestOptionModel()
            )
    scores_df = end_to_end.documents_to_scores(
        spark, awkward_dir, bank_dir, LongestOptionModel()
    )
    expected = list(plain_documents.documents_to_scores(read_tables(awkward_dir)))
    assert_same_rows(scores_df, expected)
    successful_calls_df = read_bank_table(spark, bank_dir, "model_calls").filter(
        "error IS NULL"
    )
    assert successful_calls_df.count() == sum(paper[3] for paper in expected) > 0
    for table in ("model_calls", "routed_replies"):
        assert read_bank_table(spark, bank_dir, table).count() == sum(
            paper[2] for paper in expected
        )
