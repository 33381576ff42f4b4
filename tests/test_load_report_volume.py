"""Load reports shuffle only answer keys that can get a document rejected. All exams are synthetic."""

from unittest.mock import patch

from quizmill.catalog import JOBS
from quizmill.operators import loading
from quizmill.plans import ingestion
from quizmill.sources.workspace import Workspace
from tests.support import assert_same_rows, collect_tuples, write_tables

TEXT = "Câu 1. x\nA. 1\n\nCâu 2. y\nA. 2"
PAPERS = [{"id": n, "academic_year": "2031", "code": f"10{n}"} for n in (1, 2, 3)]
KEYS = [
    {
        "path": "2031/result.csv",
        "text": "ma_de,cau_hoi,dap_an\n101,1,A\n102,1,AB\n103,1,AB",
    },
    {"path": "2031/result.cdv", "text": "ma_de,cau_hoi,dap_an\n102,2,B\n103,1,C"},
]


def test_joins_only_overlong_answer_keys_and_questions_from_their_papers(
    spark, tmp_path, bank_dir
):
    documents = [{"path": f"2031/10{n}/a.md", "text": TEXT} for n in (1, 2, 3)]
    tables = {
        "exam_papers": PAPERS,
        "exam_documents": documents,
        "answer_key_files": KEYS,
    }
    data_dir = write_tables(tmp_path / "data", **tables)
    with patch.object(
        loading, "attach_answer_keys", wraps=loading.attach_answer_keys
    ) as attach_spy:
        report = JOBS["question_load_report"](spark, data_dir, bank_dir)
    questions, answer_keys = attach_spy.call_args.args
    assert_same_rows(questions["code", "question_number"], [("102", 1), ("102", 2)])
    assert_same_rows(answer_keys["code", "correct_answer"], [("102", "AB")])
    assert_same_rows(
        report["paper_id", "status"], [(1, "loaded"), (2, "rejected"), (3, "loaded")]
    )


def test_edge_case_documents_validate_identically_with_and_without_answers(
    spark, tmp_path, bank_dir
):
    texts = {
        "a.md": TEXT,
        "null.md": None,
        "empty.md": "",
        "huge.md": "Câu 99999999999. x",
    }
    folders = "2031/101/", "2031/102/", "2031/103/", "2031/999/", ""
    documents = [
        {"path": f + name, "text": text}
        for f in folders
        for name, text in texts.items()
    ]
    data_dir = write_tables(
        tmp_path / "data",
        exam_papers=[*PAPERS, PAPERS[1] | {"id": 4}, {"id": 5}],
        exam_documents=[*documents, *documents[:2], {"path": None, "text": TEXT}],
        answer_key_files=[*KEYS, *KEYS, {"path": "2030/result.csv"}],
        questions=[{"id": 1}, *({"id": 2, "paper_id": 4, "question_number": 2},) * 2],
    )
    workspace = Workspace(spark, data_dir, bank_dir)
    plan_with_answers, plan_without_answers = (
        ingestion.plan_document_load(
            workspace, workspace.read("exam_documents"), with_answers=with_answers
        ).selectExpr("* EXCEPT (numbers, answers)", "sort_array(numbers) AS numbers")
        for with_answers in (True, False)
    )
    assert_same_rows(plan_without_answers, collect_tuples(plan_with_answers))
