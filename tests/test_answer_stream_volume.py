"""Tests for how often the answer stream materializes its input, using synthetic questions."""

from unittest.mock import patch

from quizmill.adapters.offline import ChecksumModel
from quizmill.streaming.answers import stream_answer_questions
from tests.support import assert_same_rows, read_bank_table, write_tables


def test_checkpoints_text_only_for_comparison_ids_and_model_calls(
    spark, tmp_path, bank_dir
):
    data_dir = write_tables(
        tmp_path / "data",
        exam_papers=[{"id": 1, "academic_year": "2031", "code": "101"}],
        exam_documents=[{"path": "2031/101/a.md", "text": "Câu 1. x\nA. 1\nB. 22"}],
    )
    df_class = type(spark.range(0))
    with patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as spy:
        result_df = stream_answer_questions(
            spark, data_dir, bank_dir, model=ChecksumModel()
        )
    assert (
        sum("question_content" in call.args[0].columns for call in spy.call_args_list)
        == 3
    )
    assert_same_rows(result_df["outcome", "ai_answer"], [("asked", "B")])
    sources_df = read_bank_table(spark, bank_dir, "question_sources")
    assert_same_rows(sources_df, [(1, 1, None, "2031/101/a.md")])
