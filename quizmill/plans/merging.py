"""Merge a source bank into an existing target bank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizmill.operators import merging
from quizmill.schemas import PAPER_KEY
from quizmill.sources.lookups import force_shuffle_join, only, apply_keyed_updates
from quizmill.sources.origin import Origin
from quizmill.sources.scratch import checkpoint, checkpoint_with_metrics
from quizmill.sources.workspace import Workspace
from quizmill.vocabulary import MODEL_COLUMNS


def merge_bank(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Merge another bank's papers and questions into this one, even if their ids overlap.

    ``data_dir`` is a bank folder or holds the two tables as Parquet. Papers are matched by year and
    code, and questions by paper, number and wording. A match may backfill a missing key or model
    answer, but never overwrites one. New papers and questions get new ids. A different wording for
    an existing number is a 'conflict' and is skipped, as is an 'orphan' whose paper is unknown.
    Figures and call logs are not copied; ``merged_questions`` maps source to target question ids.

    The merge is idempotent, and rerunning it resumes an interrupted one. Returns one row per source
    question, with ``stored_id`` set if it matches a question that was already in the target.
    """
    workspace = Workspace(spark, data_dir, bank_dir, start_empty=True)
    if not (source := Origin.at(workspace.data, copied=True)).folder:
        raise FileNotFoundError(f"{data_dir} holds no papers or questions")
    paper_ids = _merge_papers(workspace, source.read(spark, "exam_papers"))
    source_questions = source.read(spark, "questions")
    last_id = workspace.bank_tables.last_question_id()
    plan, metrics = checkpoint_with_metrics(
        merging.plan_merge(
            source_questions, paper_ids, workspace.questions.read(), last_id
        ),
        inserts=F.expr("count_if(outcome = 'inserted')"),
        gifts=F.expr("count_if(gave_key OR gave_answer)"),
    )
    source_rows = source_questions.withColumnRenamed("id", "source_id").drop("paper_id")
    if metrics["inserts"]:
        inserted = _remap_question_ids(source_rows, plan.filter("outcome = 'inserted'"))
        workspace.questions.append(inserted, n_rows=metrics["inserts"])
    if metrics["gifts"]:
        _backfill_matched_questions(workspace, source_rows, plan)
    merge_log = plan.select(F.lit(source.folder).alias("source"), "*")
    workspace.table("merged_questions", ["source", "source_id"]).upsert(merge_log)
    return plan.drop("paper_id", "id")


def _merge_papers(workspace: Workspace, offered: DataFrame) -> DataFrame:
    """Register missing papers and return the mapping from source to target paper ids."""
    last_id = workspace.bank_tables.last_paper_id()
    workspace.papers.append(
        merging.find_new_papers(offered, workspace.papers.read(), last_id)
    )
    target_ids = workspace.papers.read().selectExpr(*PAPER_KEY, "id AS paper_id")
    return offered.selectExpr("id AS source_id", *PAPER_KEY).join(target_ids, PAPER_KEY)


def _remap_question_ids(source_rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the planned source rows with target ids. A small plan shuffles only those rows."""
    id_mapping = force_shuffle_join(plan.select("source_id", "id", "paper_id"))
    return only(source_rows, plan.select("source_id")).join(id_mapping, "source_id")


def _backfill_matched_questions(
    workspace: Workspace, source_rows: DataFrame, plan: DataFrame
) -> None:
    """Backfill missing keys and model answers from matched source rows in a single update."""
    target_ids = plan.filter("gave_key OR gave_answer").select("id")
    rows = only(workspace.questions.read(), target_ids).select(
        "id", "correct_answer", *MODEL_COLUMNS
    )
    for flag_column, columns in ("gave_key", ["correct_answer"]), (
        "gave_answer",
        MODEL_COLUMNS,
    ):
        updates = _remap_question_ids(source_rows, plan.filter(flag_column)).select(
            "id", *columns
        )
        rows = apply_keyed_updates(rows, updates, ["id"])
    workspace.questions.update(checkpoint(rows))
