"""Database-style constraints for Parquet: surrogate ids, unique keys, limits and foreign keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizmill.functions import rules
from quizmill.functions.binding import project_once
from quizmill.functions.json_text import is_json
from quizmill.operators.groups import (
    hash_bucket,
    union_all,
    join_aggregate,
    with_prefix_sum,
)
from quizmill.schemas import QUESTIONS
from quizmill.vocabulary import (
    ALGEBRA,
    DEFAULT_TOTAL_QUESTIONS,
    DEFAULT_YEAR,
    MAX_CODE_CHARS,
    MAX_YEAR_CHARS,
)

_ID_BUCKETS = 16_384


def assign_ids(
    df: DataFrame,
    last_id: Column | int,
    unique_by: Sequence[str],
    num_ids: Column | int = 1,
    chunk: Column | None = None,
) -> DataFrame:
    """Reserve ``num_ids`` consecutive ids above ``last_id`` for each row; ``id`` is the first.

    Ids are contiguous and deterministic, so a retried task assigns the same ones. Rows are
    numbered within hash buckets, or within ``chunk`` if ids should follow its order. Rows that
    reserve no ids get a null ``id``.
    """
    num_ids = F.lit(num_ids).cast("long")
    chunk = hash_bucket(unique_by, _ID_BUCKETS) if chunk is None else chunk
    with_offsets = with_prefix_sum(df, "id", num_ids, [], chunk, unique_by)
    return with_offsets.withColumn(
        "id", F.when(num_ids > 0, F.col("id") + F.lit(last_id) + 1)
    )


def enforce_unique(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order_col: str,
    on_conflict: str = "skip",
) -> DataFrame:
    """Add ``conflict``: 'exists', 'duplicate', or null if the row can be inserted.

    Among incoming rows with the same keys, the one with the lowest ``order_col`` is accepted; that
    column must be unique. Null keys never conflict. With ``on_conflict='reject_batch'``, any
    conflict also marks all other rows as 'batch_rejected', like a failed multi-row INSERT.
    """
    if on_conflict not in ("skip", "reject_batch"):
        raise ValueError(
            f"on_conflict must be 'skip' or 'reject_batch', not {on_conflict!r}"
        )
    conflicting_keys = (
        union_all(
            incoming.selectExpr(*keys, order_col),
            existing.selectExpr(*keys, f"NULL AS {order_col}"),
        )
        .dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            F.expr(f"bool_or({order_col} IS NULL) AS is_stored"),
            F.min(order_col).alias("holder"),
            F.count("*").alias("claims"),
        )
        .filter("claims > 1 AND holder IS NOT NULL")
    )
    conflict_sql = f"CASE WHEN is_stored THEN 'exists' WHEN holder < {order_col} THEN 'duplicate' END"
    flagged = join_aggregate(incoming, conflicting_keys, keys, "left").withColumn(
        "conflict", F.expr(conflict_sql)
    )
    if on_conflict == "reject_batch":
        batch_status = conflicting_keys.selectExpr("max('batch_rejected')").scalar()
        flagged = flagged.withColumn("conflict", F.coalesce("conflict", batch_status))
    return flagged.drop("is_stored", "holder", "claims")


def check_references(questions: DataFrame, papers: DataFrame) -> DataFrame:
    """Add an ``orphan`` flag that is true when a non-null paper_id has no matching paper."""
    paper_ids = papers.selectExpr("id AS paper_id", "true AS orphan")
    is_orphan = F.expr("paper_id IS NOT NULL AND orphan IS NULL")
    return questions.join(paper_ids, "paper_id", "left").withColumn("orphan", is_orphan)


def validate_papers(papers: DataFrame) -> DataFrame:
    """Add defaults for missing columns and list violated rules in ``reasons`` (null if valid)."""
    defaults = {
        "academic_year": DEFAULT_YEAR,
        "total_questions": DEFAULT_TOTAL_QUESTIONS,
    }
    missing_cols = {
        name: F.lit(value)
        for name, value in defaults.items()
        if name not in papers.columns
    }
    reasons = rules.list_violated_rules(
        no_code=F.isnull("code"),
        long_code=F.length("code") > MAX_CODE_CHARS,
        long_year=F.length("academic_year") > MAX_YEAR_CHARS,
    )
    return papers.withColumns(missing_cols).withColumn("reasons", reasons)


def validate_questions(candidates: DataFrame, papers: DataFrame) -> DataFrame:
    """Normalise the category, list all violated rules in ``reasons`` and add a ``valid`` flag."""

    def is_malformed_json(col_name: str) -> Column:
        return F.isnotnull(col_name) & ~is_json(F.col(col_name))

    category = rules.canonical_category(F.coalesce("category", F.lit(ALGEBRA)))
    reasons = rules.list_violated_rules(
        no_content=F.isnull("question_content"),
        long_content=rules.text_too_long("question_content"),
        bad_options=is_malformed_json("options"),
        bad_images=is_malformed_json("image_urls"),
        long_answer=rules.answer_too_long("correct_answer"),
        long_difficulty=rules.difficulty_too_long("difficulty_level"),
        bad_category=F.isnull("category"),
        unknown_paper=F.col("orphan"),
    )
    return (
        check_references(candidates, papers)
        .withColumn("category", category)
        .select(*candidates.columns, project_once(reasons=reasons))
        .withColumn("valid", F.isnull("reasons"))
    )


def to_question_rows(df: DataFrame) -> DataFrame:
    """Conform ``df`` to the question table schema.

    Missing columns are filled with null, except ``category``, which defaults to algebra.
    """
    if "category" not in df.columns:
        df = df.withColumn("category", F.lit(ALGEBRA))
    return df.to(QUESTIONS)


def cascade_delete(
    papers: DataFrame, questions: DataFrame, delete_requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the papers matched by the delete requests and the questions that reference them."""
    papers_to_delete = papers.join(
        delete_requests.selectExpr("paper_id AS id").distinct(), "id", "left_semi"
    )
    paper_ids = papers_to_delete.selectExpr("id AS paper_id")
    return papers_to_delete, join_aggregate(
        questions, paper_ids, ["paper_id"], "left_semi"
    )
