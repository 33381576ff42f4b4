"""Match variants of a question across shuffled papers by a fingerprint of its normalized text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizmill.functions.binding import project_once
from quizmill.functions.json_text import decode_options
from quizmill.functions.text import digest, normalize_text
from quizmill.operators.grading import solved
from quizmill.operators.groups import first_per_group, join_aggregate
from quizmill.operators.requests import filter_pending
from quizmill.sources.scratch import checkpoint


def with_fingerprint(questions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the questions that have options and no figures, normalized, with a ``fingerprint``.

    The fingerprint hashes ``content`` and the option ``texts``, ignoring option order. ``key_text``
    and ``answer_text`` are the option texts selected by the answer key and the model's answer.
    """
    return (
        questions.filter("image_urls IS NULL AND options IS NOT NULL")
        .select("*", project_once(choices=decode_options(F.col("options"))))
        .filter("choices IS NOT NULL")
        .select(
            "id",
            "correct_answer",
            "ai_answer",
            *extra_cols,
            normalize_text(F.col("question_content")).alias("content"),
            F.map_keys("choices").alias("labels"),
            F.transform(F.map_values("choices"), normalize_text).alias("texts"),
        )
        .select(
            "*",
            digest(F.concat_ws("\n", "content", F.sort_array("texts"))).alias(
                "fingerprint"
            ),
            F.expr(
                "get(texts, int(array_position(labels, correct_answer)) - 1) AS key_text"
            ),
            F.expr(
                "get(texts, int(array_position(labels, ai_answer)) - 1) AS answer_text"
            ),
        )
    )


def match_variants(questions: DataFrame) -> DataFrame:
    """Return each fingerprinted question with its group's lowest id, size and paper count."""
    variants = with_fingerprint(questions, "paper_id")
    variants = checkpoint(
        variants.select("id", "paper_id", "fingerprint", "key_text", "answer_text")
    )
    groups = variants.groupBy("fingerprint").agg(
        F.min("id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.count_distinct("paper_id").alias("papers"),
    )
    return join_aggregate(variants, groups, ["fingerprint"]).select(
        "id", "group_id", "group_size", "papers", "key_text", "answer_text"
    )


def find_variant_conflicts(questions: DataFrame) -> DataFrame:
    """Return the variant groups whose answer keys or model answers select different option texts.

    The collected sets are bounded by one question's option count, regardless of group size.
    """
    per_key = (
        with_fingerprint(questions)
        .groupBy("fingerprint", "key_text")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("questions"),
            F.collect_set("answer_text").alias("answers"),
        )
    )
    most_common_key_sql = (
        "min(struct(-questions AS fewer, key_text)) FILTER (WHERE key_text IS NOT NULL)"
    )
    return (
        per_key.groupBy("fingerprint")
        .agg(
            F.expr("min(id) AS group_id"),
            F.expr("sum(questions) AS group_size"),
            F.expr("count(key_text) AS distinct_keys"),
            F.expr(
                "size(array_distinct(flatten(collect_list(answers)))) AS distinct_answers"
            ),
            F.expr(f"{most_common_key_sql} AS usual"),
            F.expr("sum(if(key_text IS NULL, 0, questions)) AS keyed"),
        )
        .filter("distinct_keys > 1 OR distinct_answers > 1")
        .selectExpr(
            "group_id",
            "group_size",
            "distinct_keys",
            "bigint(distinct_answers) AS distinct_answers",
            "usual.key_text AS usual_key",
            "keyed + coalesce(usual.fewer, 0) AS odd_keys",
        )
    )


def reuse_answers(questions: DataFrame) -> DataFrame:
    """Return answers for pending questions, copied from the answered variant with the lowest id.

    Each answer is remapped to the pending question's own option label.
    """
    classification_cols = ["difficulty_level", "category"]
    answered = (
        with_fingerprint(solved(questions), *classification_cols)
        .filter("answer_text IS NOT NULL")
        .selectExpr(
            "fingerprint", "id AS donor_id", "answer_text", *classification_cols
        )
    )
    donors = first_per_group(answered, ["fingerprint"], ["donor_id"])
    pending = with_fingerprint(filter_pending(questions)).select(
        "id", "fingerprint", "labels", "texts"
    )
    remapped_label_sql = "get(labels, int(array_position(texts, answer_text)) - 1)"
    return join_aggregate(pending, donors, ["fingerprint"]).selectExpr(
        "id", "donor_id", f"{remapped_label_sql} AS ai_answer", *classification_cols
    )


def get_paper_fingerprints(questions: DataFrame) -> DataFrame:
    """Return each paper's distinct question fingerprints, each with its lowest question ``id``."""
    fingerprinted = with_fingerprint(
        questions.filter("paper_id IS NOT NULL"), "paper_id"
    )
    return fingerprinted.groupBy("paper_id", "fingerprint").agg(F.min("id").alias("id"))
