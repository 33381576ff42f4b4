"""Load deliveries into a question bank incrementally, tracking each question's source delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizmill.operators import answer_keys
from quizmill.operators.documents import with_path_keys
from quizmill.operators.groups import union_all
from quizmill.plans import ingestion
from quizmill.schemas import ANSWER_KEY, INT, LONG, PAPER_KEY, STRING, build_schema
from quizmill.sources.lookups import (
    is_large,
    prefilter_by_keys,
    force_shuffle_join,
    only,
    filter_newer_rows,
)
from quizmill.sources.scratch import run_concurrently
from quizmill.sources.workspace import Workspace

# One row per delivery: its id, content fingerprint, and the bank's max ids before it was loaded.
DELIVERIES_SCHEMA = build_schema(
    delivery=INT,
    folder=STRING,
    files=LONG,
    fingerprint=LONG,
    last_paper_id=LONG,
    last_question_id=LONG,
)


def extend_bank(
    spark: SparkSession,
    data_dir: str,
    bank_dir: str | None = None,
    existing_bank: str | None = None,
) -> DataFrame:
    """Load one delivery of documents and answer keys into a bank, seeding the bank first if new.

    A new bank is seeded with the papers and questions of ``existing_bank``, which defaults to the
    input folder. The job then registers the delivery's papers, loads its questions and applies its
    answer keys to stored questions. Keys are retained in ``answer_keys`` for late-arriving documents.

    The load is idempotent: ``deliveries`` identifies each delivery by its content fingerprint, so a
    rerun resumes an interrupted load and is a no-op after a completed one. For every delivery,
    ``delivered_documents`` records each document's outcome and the reason for it, and
    ``delivered_key_rejects`` lists the rejected key files and lines.

    Returns the full bank: one row per question with the delivery that loaded it (0 for seeded
    questions), plus one row per paper that has no questions.
    """
    workspace = Workspace(
        spark, data_dir, bank_dir, take_over=existing_bank or data_dir
    )
    if existing_bank:
        workspace.require_take_over()
    documents = workspace.read("exam_documents", for_parsing=True)
    key_files = workspace.read("answer_key_files", for_parsing=True)
    delivery_id = _register_delivery(workspace, union_all(documents, key_files))
    tag = f"delivery.{delivery_id}"

    def append_audit_rows(table_name: str, df: DataFrame) -> None:
        workspace.table(table_name).append(
            df.select(F.lit(delivery_id).alias("delivery"), "*"), tag
        )

    changed_keys, _ = run_concurrently(
        spark,
        lambda: _upsert_answer_keys(workspace, key_files, tag),
        lambda: ingestion.register_papers(workspace, documents),
    )
    append_audit_rows(
        "delivered_key_rejects", workspace.table("answer_key_rejects").read()
    )
    keys = workspace.kept_keys.read()
    outcomes = ingestion.plan_document_load(
        workspace, documents, _prefilter_keys(keys, with_path_keys(documents))
    )
    append_audit_rows("delivered_documents", outcomes.drop("numbers", "answers"))
    inserted, _ = ingestion.append_documents(workspace, documents, outcomes, tag)
    append_audit_rows("delivered_questions", inserted.select("id"))
    # Unchanged keys were already applied when the key or its question arrived, whichever was later.
    ingestion.correct_keys(workspace, only(keys, changed_keys.select(*ANSWER_KEY)))
    return _summarize_bank(workspace)


def _prefilter_keys(keys: DataFrame, papers: DataFrame) -> DataFrame:
    """Return a superset of these papers' answer keys, to reduce the shuffle for small deliveries."""
    return (
        prefilter_by_keys(keys, papers.select(*PAPER_KEY).distinct())
        if is_large(keys)
        else keys
    )


def _register_delivery(workspace: Workspace, files: DataFrame) -> int:
    """Return the delivery id for these files, registering the delivery first if it is new."""
    deliveries_table = workspace.table("deliveries", ["delivery"]).create(
        DELIVERIES_SCHEMA
    )
    fingerprint_expr = F.coalesce(
        F.bit_xor(F.xxhash64("path", "modified_at", "text")), F.lit(0)
    )
    file_count, fingerprint = files.agg(F.count("*"), fingerprint_expr).first()
    match_sql = (
        f"if(files = {file_count} AND fingerprint = {fingerprint}, delivery, NULL)"
    )
    existing_id, max_id = (
        deliveries_table.read().selectExpr(f"max({match_sql})", "max(delivery)").first()
    )
    if existing_id:
        return existing_id
    new_delivery = workspace.questions.highest("id").select(
        F.lit((max_id or 0) + 1).alias("delivery"),
        F.lit(workspace.data.absolute()).alias("folder"),
        F.lit(file_count).alias("files"),
        F.lit(fingerprint).alias("fingerprint"),
        workspace.papers.highest("id").scalar().alias("last_paper_id"),
        F.col("id").alias("last_question_id"),
    )
    return deliveries_table.append(new_delivery).first().delivery


def _upsert_answer_keys(
    workspace: Workspace, key_files: DataFrame, tag: str
) -> DataFrame:
    """Upsert the incoming answer keys that take precedence over stored keys, and return them.

    Keys are stored with ``line_no`` 0, so a file redelivered at the same path overrides its
    previous version.
    """
    keys_table = workspace.kept_keys.create(answer_keys.STORED_KEYS_SCHEMA)
    incoming_keys = ingestion.parse_delivered_keys(workspace, key_files)
    newer_keys = filter_newer_rows(
        incoming_keys, keys_table.read(), ANSWER_KEY, answer_keys.precedence_order()
    )
    return keys_table.upsert(newer_keys.withColumn("line_no", F.lit(0)), tag)


def _summarize_bank(workspace: Workspace) -> DataFrame:
    """Return the bank with delivery lineage. Rows that predate the first delivery count as seeded."""
    first_delivery = workspace.table("deliveries").read().filter("delivery = 1").first()
    seeded_paper_id_sql = (
        f"if(id <= {first_delivery.last_paper_id}, id, NULL) AS stored_paper_id"
    )
    papers = workspace.papers.read().selectExpr(
        "id AS paper_id", *PAPER_KEY, seeded_paper_id_sql
    )
    stored_questions = workspace.questions.read()
    questions = (
        stored_questions.join(
            force_shuffle_join(workspace.table("delivered_questions").read()),
            "id",
            "left",
        )
        .withColumn(
            "stored_id",
            F.when(F.col("id") <= first_delivery.last_question_id, F.col("id")),
        )
        .join(papers, "paper_id", "left")
        .selectExpr(
            *PAPER_KEY,
            "stored_paper_id",
            "question_number",
            "stored_id",
            "if(stored_id IS NULL, delivery, 0) AS delivery",
            "question_content",
            "correct_answer",
            "ai_answer",
        )
    )
    empty_papers = papers.join(
        stored_questions.select("paper_id").distinct(), "paper_id", "left_anti"
    )
    return questions.unionByName(
        empty_papers.drop("paper_id"), allowMissingColumns=True
    )
