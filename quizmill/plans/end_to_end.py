"""Multi-stage pipelines. Rerun any job with the same arguments to resume after an interruption."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizmill.adapters.converters import text_layer_converter
from quizmill.operators import conversion, loading
from quizmill.operators.grading import compute_paper_scores
from quizmill.operators.groups import first_per_group
from quizmill.operators.inference import CallPolicy, Model
from quizmill.operators.requests import join_papers
from quizmill.plans import ingestion
from quizmill.plans.conversion_steps import ConversionRun
from quizmill.plans.enrichment_steps import EnrichmentRun, create_baseline_model
from quizmill.plans.evaluation import publish_evaluation
from quizmill.schemas import FIGURE_KEY, FIGURES, PAPER_KEY, QUESTION_KEY
from quizmill.sources.lookups import only
from quizmill.sources.scratch import checkpoint, run_concurrently
from quizmill.sources.workspace import Workspace

_GRADE_SQL = "if(ai_answer IS NULL, NULL, ai_answer <=> correct_answer)"


def documents_to_scores(
    spark: SparkSession,
    data_dir: str,
    bank_dir: str | None = None,
    model: Model | None = None,
    policy: CallPolicy | None = None,
    retry_failed: bool = False,
) -> DataFrame:
    """Register papers, load questions and answer keys, run inference, and score each paper.

    A new bank starts empty. Every stage skips data already in the bank, so a rerun resumes an
    interrupted run or ingests a new delivery. Questions that previously failed inference are
    retried only with ``retry_failed``. Trial runs default to the longest-option baseline model.
    """
    workspace = Workspace(spark, data_dir, bank_dir, start_empty=True)
    model = model or create_baseline_model(workspace)
    documents = workspace.read("exam_documents", for_parsing=True)
    ingestion.register_papers(workspace, documents)
    ingestion.append_documents(workspace, documents)
    EnrichmentRun(workspace, model, policy).run(retry_failed)
    questions = workspace.questions.read()
    publish_evaluation(workspace, questions)
    scores = compute_paper_scores(questions, workspace.papers.read())
    return scores.drop("paper_id").withColumnRenamed("stored", "loaded")


def refresh_bank(
    spark: SparkSession,
    data_dir: str,
    bank_dir: str | None = None,
    model: Model | None = None,
    policy: CallPolicy | None = None,
) -> DataFrame:
    """Upsert revised questions and answer keys, answer pending questions, and regrade the bank.

    Logged replies are reused only if the question text is unchanged. The questions table is written
    at most twice: once for text and keys, and once for answers. Trial runs default to the
    longest-option baseline model.

    Returns every question of a registered paper, with the action the delivery applied to it, the
    source of its answer, and its grade before and after the refresh.
    """
    workspace = Workspace(spark, data_dir, bank_dir)
    model = model or create_baseline_model(workspace)
    old_grades = workspace.questions.read().selectExpr(
        "id", "id AS stored_id", f"{_GRADE_SQL} AS was_correct"
    )
    (revisions, revised_questions), keys = run_concurrently(
        spark,
        lambda: ingestion.find_delivered_revisions(workspace),
        lambda: ingestion.get_effective_keys(workspace),
    )
    ingestion.upsert_revisions(workspace, revised_questions, keys)
    outcomes = EnrichmentRun(workspace, model, policy, use_input_log=True).resume()
    questions = workspace.questions.read()
    publish_evaluation(workspace, questions)
    return (
        join_papers(questions, workspace.papers.read())
        .join(old_grades, "id", "left")
        .join(revisions.selectExpr("stored_id AS id", "action"), "id", "left")
        .join(outcomes.select("id", "outcome"), "id", "left")
        .selectExpr(
            *QUESTION_KEY,
            "stored_id",
            "coalesce(action, if(stored_id IS NULL, 'insert', 'untouched')) AS action",
            "coalesce(outcome, 'kept') AS outcome",
            "question_content",
            "correct_answer",
            "ai_answer",
            "was_correct",
            f"{_GRADE_SQL} AS is_correct",
        )
    )


def _store_documents(workspace: Workspace, documents: DataFrame) -> DataFrame:
    """Upsert new or changed documents and return the stored row for every input document."""
    table = workspace.table("uploads/exam_documents", ["upload_path"])
    if table.is_new():
        return table.upsert(documents)
    version_cols = "upload_path", F.xxhash64("text", "modified_at").alias("version")
    incoming = checkpoint(documents.select(*version_cols))
    changed_paths = checkpoint(
        incoming.subtract(table.read().select(*version_cols)).select("upload_path")
    )
    if not changed_paths.isEmpty():
        table.upsert(only(documents, changed_paths))
    return only(table.read(), incoming.select("upload_path"))


def _store_figures(
    workspace: Workspace, converted: DataFrame, documents: DataFrame
) -> None:
    """Append new figures, deduplicating by paper and name and preferring loaded documents."""
    table = workspace.table("figures", FIGURE_KEY).create(FIGURES)
    figure_files = converted.selectExpr(
        "path AS upload_path", "explode(figures) AS (name, content)"
    )
    candidates = (
        figure_files.join(documents, "upload_path")
        .join(workspace.table("document_loads").read(), "path")
        .selectExpr(*FIGURE_KEY, "upload_path", "status != 'loaded' AS refused")
        .join(table.read(), FIGURE_KEY, "left_anti")
    )
    deduplicated = first_per_group(candidates, FIGURE_KEY, ["refused", "upload_path"])
    table.append(figure_files.join(deduplicated, ["upload_path", "name"]))


def uploads_to_questions(
    spark: SparkSession,
    data_dir: str,
    bank_dir: str | None = None,
    converter: Callable[[], conversion.Converter] = text_layer_converter,
) -> DataFrame:
    """Convert uploads, register the papers they reference, and load their questions and figures.

    As in ``convert_new_uploads``, identical content is converted only once. Documents are stored in
    the bank's ``uploads`` folder, which any loading job accepts as its input folder. Uploads that
    fail conversion or reference no paper are listed in ``unfiled_uploads``.

    Returns one row per new question, plus one row per upload that produced none.
    """
    workspace = Workspace(spark, data_dir, bank_dir)
    converted = ConversionRun(workspace, converter).run()
    documents = _store_documents(workspace, conversion.to_exam_documents(converted))
    rejected_uploads = workspace.table("unfiled_uploads").replace(
        converted.join(
            documents.selectExpr("upload_path AS path"), "path", "left_anti"
        ).selectExpr(
            "path", "if(status = 'converted', 'no_paper', status) AS status", "error"
        )
    )

    papers = ingestion.register_papers(workspace, documents.select("path", "text"))
    inserted, outcomes = ingestion.append_documents(
        workspace, documents.select("path", "text")
    )
    _store_figures(workspace, converted, documents)

    questions = loading.flatten_questions(inserted).drop("id", "category")
    return (
        documents.join(outcomes, "path")
        .join(papers, PAPER_KEY)
        .withColumn(
            "question_number", F.expr("explode_outer(if(loaded > 0, numbers, NULL))")
        )
        .join(questions, QUESTION_KEY, "left")
        .selectExpr(
            "upload_path AS path",
            "status",
            *PAPER_KEY,
            "is_new AS new_paper",
            *questions.drop("paper_id").columns,
        )
        .unionByName(rejected_uploads.drop("error"), allowMissingColumns=True)
    )
