"""Only failed calls are shuffled for deduplication. All questions and calls are synthetic."""

from unittest.mock import patch

from quizmill.catalog import JOBS
from quizmill.operators import replies
from tests.support import assert_same_rows, read_bank_table, write_tables


def test_deduplicates_calls_without_shuffling_entire_log(spark, tmp_path, bank_dir):
    reply_template = '{"correct_answer": "%s"}'
    logged = [
        (1, 1, reply_template % "A"),
        (2, 1, reply_template % "B"),
        (3, 2, None),
        (4, 2, "no JSON"),
        (5, 3, reply_template % "C"),
        (6, None, reply_template % "D"),
        (7, None, ""),
    ]
    calls = [
        {
            "call_id": call_id,
            "question_id": question_id,
            "response": response,
            "called_at": 0,
        }
        for call_id, question_id, response in logged
    ]
    questions = [{"id": 1}, {"id": 2}, {"id": 3, "ai_answer": "A"}]
    data_dir = write_tables(
        tmp_path / "data", questions=questions, model_calls=calls * 2
    )
    shuffled_call_ids = []
    distinct_calls = replies.distinct_calls

    def distinct_calls_spy(df):
        shuffled_call_ids.extend(row.call_id for row in df.select("call_id").collect())
        return distinct_calls(df)

    with patch.object(replies, "distinct_calls", distinct_calls_spy):
        merged = JOBS["stream_merge_replies"](spark, data_dir, bank_dir)
    assert set(shuffled_call_ids) == {3, 4, 7}
    assert_same_rows(merged["id", "call_id", "ai_answer"], [(1, 1, "A")])
    quarantined = read_bank_table(spark, bank_dir, "quarantined_replies")[
        "call_id", "status"
    ]
    assert_same_rows(quarantined, [(3, "empty"), (4, "unparsed"), (7, "empty")])
    stored_questions = read_bank_table(spark, bank_dir, "questions")["id", "ai_answer"]
    assert_same_rows(stored_questions, [(1, "A"), (2, None), (3, "A")])
