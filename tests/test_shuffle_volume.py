"""Check that text columns are not shuffled unnecessarily. All questions and calls are synthetic."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq

from quizmill.adapters.offline import LongestOptionModel
from quizmill.catalog import JOBS
from quizmill.operators.figures import attach_images
from quizmill.sources import lookups
from quizmill.sources.tables import Table
from quizmill.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    collect_exchanges,
    create_dataset_df,
    read_bank_table,
    write_tables,
)

PAPER = {"academic_year": "2031", "code": "101"}


def count_shuffled_rows(df, column):
    """Count the rows in all shuffles that include the given column."""
    return sum(count for columns, count in collect_exchanges(df) if column in columns)


def test_superseding_many_ids_does_not_shuffle_existing_text(
    spark, tmp_path, bank_dir, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 5)
    data_dir = write_tables(
        tmp_path / "data",
        questions=[{"id": n, "question_content": "old"} for n in range(20)],
        model_calls=[
            {"call_id": 100 + n, "question_id": n, "response": "A"} for n in range(20)
        ],
    )
    workspace = Workspace(spark, data_dir, bank_dir)
    questions_df = workspace.questions.read()
    with patch.object(
        Table, "_write", autospec=True, side_effect=Table._write
    ) as write_spy:
        workspace.revisions.supersede(spark.range(18, 60), questions_df)
    wordings_df, calls_df = (call.args[2] for call in write_spy.call_args_list)
    assert (
        count_shuffled_rows(wordings_df, "question_content"),
        count_shuffled_rows(calls_df, "response"),
    ) == (0, 0)
    assert_same_rows(
        read_bank_table(spark, bank_dir, "replaced_wordings")[["id"]], [(18,), (19,)]
    )
    assert_same_rows(
        read_bank_table(spark, bank_dir, "superseded_calls")[["call_id"]],
        [(118,), (119,)],
    )


def test_attach_images_shuffles_only_questions_with_image_urls(spark):
    image_urls = [None] * 20 + ['["a.png","b.png"]', "not JSON"]
    rows = [
        {"id": n, "question_content": "x", "image_urls": urls}
        for n, urls in enumerate(image_urls)
    ]
    questions_df = create_dataset_df(spark, "questions", rows).selectExpr(
        "*", "'2031' academic_year", "'101' code"
    )
    figures_df = create_dataset_df(
        spark, "figures", [PAPER | {"name": "a.png", "content": b"figure"}]
    )
    result_df = attach_images(questions_df, figures_df)
    assert count_shuffled_rows(result_df, "question_content") == 2
    expected = [(n, int(n == 20), int(n == 20)) for n in range(22)]
    assert_same_rows(result_df.selectExpr("id", "size(images)", "missing"), expected)


def test_large_anti_join_does_not_shuffle_rows_outside_id_range(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 2)
    ids = [None, 4, *range(30)]
    questions_df = create_dataset_df(spark, "questions", [{"id": n} for n in ids])
    unmatched_df = lookups.anti_join_ids(questions_df, spark.range(3, 8, 2))
    assert count_shuffled_rows(unmatched_df, "question_content") == 6
    assert_same_rows(unmatched_df[["id"]], [(n,) for n in ids if n not in (3, 5, 7)])
    assert lookups.anti_join_ids(questions_df, spark.range(0)).count() == len(ids)


def test_tables_with_prompts_use_zstd_compression(spark, tmp_path, bank_dir):
    document = {"path": "2031/101/a.md", "text": "Câu 1. x\nA. 1\nB. 22"}
    tables = {"exam_papers": [PAPER | {"id": 1}], "exam_documents": [document]}
    data_dir = write_tables(tmp_path / "data", **tables)
    JOBS["refresh_bank"](spark, data_dir, bank_dir, LongestOptionModel())
    for table_name in "questions", "model_calls", "routed_replies", "evaluation":
        file_metadata = map(
            pq.read_metadata, Path(bank_dir, table_name).rglob("*.parquet")
        )
        assert {
            meta.row_group(0).column(0).compression
            for meta in file_metadata
            if meta.num_rows
        } == {"ZSTD"}
