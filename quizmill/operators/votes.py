"""Aggregate and compare multiple models' answers to a question as votes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizmill.operators.replies import route_replies
from quizmill.operators.requests import join_papers
from quizmill.schemas import PAPER_KEY
from quizmill.vocabulary import ANSWER_LETTERS


def extract_votes(calls: DataFrame) -> DataFrame:
    """Return each model's earliest valid answer (A to D) for each question."""
    return (
        route_replies(calls)
        .filter(F.col("ai_answer").isin(*ANSWER_LETTERS))
        .groupBy("question_id", "model")
        .agg(F.expr("min_by(ai_answer, struct(called_at, call_id)) AS answer"))
    )


def build_ballots(votes: DataFrame) -> DataFrame:
    """Collect each question's votes into a ``ballot`` array sorted by model.

    The array has at most one entry per model.
    """
    ballot = F.expr("sort_array(collect_list(struct(model, answer))) AS ballot")
    return votes.groupBy("question_id").agg(ballot)


def build_ballots_with_keys(votes: DataFrame, questions: DataFrame) -> DataFrame:
    """Join ballots to ``correct_answer``, keeping only stored questions with an answer key."""
    answer_keys = questions.selectExpr("id AS question_id", "correct_answer").dropna()
    return build_ballots(votes).join(answer_keys, "question_id")


def majority_vote(votes: DataFrame) -> DataFrame:
    """Return each question's most-voted answer. Ties go to the first letter and set ``tied``."""
    counts_sql = ", ".join(
        f"count_if(answer = '{letter}')" for letter in ANSWER_LETTERS
    )
    return (
        votes.groupBy("question_id")
        .agg(F.expr(f"array({counts_sql}) AS counts"), F.count("*").alias("voters"))
        .withColumn("votes", F.array_max("counts"))
        .selectExpr(
            "question_id",
            f"substr('{''.join(ANSWER_LETTERS)}', int(array_position(counts, votes)), 1) AS answer",
            "votes",
            "voters",
            "sort_array(counts, false)[1] = votes AS tied",
        )
    )


def compare_models(votes: DataFrame, questions: DataFrame) -> DataFrame:
    """Compare each pair of models on the questions both voted on, with McNemar's statistic.

    Questions are pre-aggregated by ballot and answer key, so model pairs are generated once per
    distinct combination instead of once per question.
    """
    a_correct = "a.answer = correct_answer"
    b_correct = "b.answer = correct_answer"
    count_conditions = {
        "common": "true",
        "same_answer": "a.answer = b.answer",
        "both_right": f"{a_correct} AND {b_correct}",
        "only_a": f"{a_correct} AND NOT {b_correct}",
        "only_b": f"{b_correct} AND NOT {a_correct}",
    }
    return (
        build_ballots_with_keys(votes, questions)
        .groupBy("ballot", "correct_answer")
        .count()
        .selectExpr("*", "posexplode(ballot) AS (place, a)")
        .selectExpr("*", "explode(slice(ballot, place + 2, size(ballot))) AS b")
        .groupBy(F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b"))
        .agg(
            *(
                F.expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
        .selectExpr(
            "*", "try_divide(pow(only_a - only_b, 2), only_a + only_b) AS mcnemar"
        )
    )


def find_suspect_keys(
    votes: DataFrame, questions: DataFrame, papers: DataFrame
) -> DataFrame:
    """Return the questions with a consensus answer whose answer key is missing or differs from it.

    Consensus requires at least three matching votes and at least 75% of all votes.
    """
    consensus = (
        majority_vote(votes)
        .filter("votes >= 3 AND 4 * votes >= 3 * voters")
        .selectExpr("question_id AS id", "answer AS suggested", "votes", "voters")
    )
    mismatches = questions.join(consensus, "id").filter(
        "NOT correct_answer <=> suggested"
    )
    return join_papers(mismatches, papers, "left").selectExpr(
        "id",
        *PAPER_KEY,
        "question_number",
        "correct_answer",
        "suggested",
        "votes",
        "voters",
        "if(correct_answer IS NULL, 'missing', 'disputed') AS finding",
    )
