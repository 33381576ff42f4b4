"""Match rows between a source and a target question bank whose ids are independent.

Matching runs on narrow rows of ids and fingerprints. Duplicates are counted before each join so
that hot keys can be salted: even a question that makes up a third of a bank causes no task skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizmill.functions.wording import question_fingerprint
from quizmill.operators.groups import union_all
from quizmill.operators.integrity import assign_ids
from quizmill.operators.skew import salted_join
from quizmill.schemas import PAPER_KEY, QUESTION_KEY
from quizmill.sources.scratch import checkpoint


def find_new_papers(
    source: DataFrame, target: DataFrame, last_id: Column | int
) -> DataFrame:
    """Return source papers whose year and code are not in the target, with ids above ``last_id``."""
    new_papers = source.drop("id").join(target, PAPER_KEY, "left_anti")
    return assign_ids(new_papers, last_id, PAPER_KEY)


def _summarize_questions(questions: DataFrame) -> DataFrame:
    flag_exprs = (
        "correct_answer IS NOT NULL AS has_key",
        "ai_answer IS NOT NULL AS has_answer",
    )
    return questions.select(
        "id", *QUESTION_KEY, question_fingerprint(), *map(F.expr, flag_exprs)
    )


def _version_key() -> Column:
    """Build the ``version`` join key from the slot (paper and number) and the wording fingerprint.

    If the paper or number is null, each distinct wording gets its own slot.
    """
    fallback_key = F.expr(
        "if(paper_id IS NULL OR question_number IS NULL, wording, NULL) AS loose"
    )
    return F.struct(
        F.struct(*QUESTION_KEY, fallback_key).alias("slot"), "wording"
    ).alias("version")


def _remap_paper_ids(questions: DataFrame, paper_ids: DataFrame) -> DataFrame:
    """Summarize questions under the target's paper ids, with a ``version`` (null for orphans)."""
    summaries = _summarize_questions(questions).withColumn(
        "link", F.struct(F.col("paper_id").alias("id"))
    )
    summaries = checkpoint(summaries.drop("paper_id"))
    papers = paper_ids.withColumn("link", F.struct(F.col("source_id").alias("id")))
    key_counts = summaries.groupBy("link").count()
    remapped = salted_join(
        summaries, papers.drop("source_id"), "link", "count", "id", "left", key_counts
    )
    is_orphan = F.expr("link.id IS NOT NULL AND paper_id IS NULL")
    return checkpoint(
        remapped.withColumn("version", F.when(~is_orphan, _version_key()))
    )


def _aggregate_versions(source: DataFrame, target: DataFrame) -> DataFrame:
    """Aggregate both banks to one row per version.

    ``holder`` is the canonical row, taken from the target if it has one. The other columns give the
    source row count and the lowest source ids that have an answer key and a model answer.
    """
    columns = "version", "id", "has_key", "has_answer"
    combined = union_all(
        source.filter("version IS NOT NULL").selectExpr(*columns, "true AS is_offer"),
        _summarize_questions(target)
        .select("*", _version_key())
        .selectExpr(*columns, "false AS is_offer"),
    )
    return combined.groupBy("version").agg(
        F.expr("min(struct(is_offer, id, has_key, has_answer)) AS holder"),
        F.expr("count_if(is_offer) AS offers"),
        F.expr("min(if(is_offer AND has_key, id, NULL)) AS key_from"),
        F.expr("min(if(is_offer AND has_answer, id, NULL)) AS answer_from"),
    )


def _assign_target_ids(versions: DataFrame, last_id: Column | int) -> DataFrame:
    """Return the source versions with their existing or new ``target`` id (null on conflict)."""
    with_slot = versions.selectExpr("*", "version.slot", "holder.id AS first_id")
    slots = with_slot.groupBy("slot").agg(
        F.count("*").alias("rivals"), F.min("holder").alias("owner")
    )
    candidates = salted_join(
        with_slot.filter("offers > 0"), slots, "slot", "rivals", "first_id"
    )
    is_new = F.expr("holder.is_offer AND holder = owner")
    with_ids = assign_ids(checkpoint(candidates), last_id, ["holder"], is_new)
    return with_ids.selectExpr(
        *versions.columns, "if(holder.is_offer, id, holder.id) AS target"
    )


def plan_merge(
    source: DataFrame, paper_ids: DataFrame, target: DataFrame, last_id: Column | int
) -> DataFrame:
    """Determine each source question's merge ``outcome`` and its ``id`` in the target bank.

    ``paper_ids`` maps each source paper's ``source_id`` to its ``paper_id`` in the target bank, and
    includes its year and code. A question is

    - 'orphan' if it references a paper missing from that mapping;
    - 'matched' if a target or inserted question has the same paper, number and wording (null-safe);
    - 'conflict' if its paper and number belong to another wording, in the target or with a lower id;
    - 'inserted' otherwise, with an id above ``last_id``.

    If a question has no answer key, ``gave_key`` marks the first of its matches that can backfill
    it. ``gave_answer`` does the same for the model answer.
    """
    remapped = _remap_paper_ids(source, paper_ids)
    versions = checkpoint(
        _assign_target_ids(checkpoint(_aggregate_versions(remapped, target)), last_id)
    )
    resolved = salted_join(
        remapped.filter("version IS NOT NULL"), versions, "version", "offers", "id"
    )
    return resolved.unionByName(
        remapped.filter("version IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "id AS source_id",
        *PAPER_KEY,
        *QUESTION_KEY,
        """CASE WHEN version IS NULL THEN 'orphan' WHEN target IS NULL THEN 'conflict'
            WHEN holder.is_offer AND holder.id = id THEN 'inserted'
            ELSE 'matched' END AS outcome""",
        "if(holder.is_offer, NULL, target) AS stored_id",
        "(target IS NOT NULL AND NOT holder.has_key AND id <=> key_from) AS gave_key",
        "(target IS NOT NULL AND NOT holder.has_answer AND id <=> answer_from) AS gave_answer",
        "target AS id",
    )
