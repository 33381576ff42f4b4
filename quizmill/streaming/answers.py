"""Streaming job that ingests documents into the bank and answers their questions with a model."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizmill.adapters.offline import ChecksumModel
from quizmill.functions.wording import question_fingerprint
from quizmill.operators import loading
from quizmill.operators.documents import (
    VERSION_ORDER,
    resolve_papers,
    skipped_documents,
)
from quizmill.operators.inference import CallPolicy, Model
from quizmill.operators.requests import join_papers
from quizmill.plans import ingestion
from quizmill.plans.enrichment_steps import EnrichmentRun, require_trial_mode
from quizmill.schemas import INT, LONG, QUESTION_KEY, STRING, TIMESTAMP, build_schema
from quizmill.sources.lookups import filter_newer_rows
from quizmill.sources.scratch import run_concurrently, checkpoint_with_metrics
from quizmill.sources.workspace import Workspace
from quizmill.streaming.runner import InputFileStream, TriggerConfig

# Tracks the source document of each question's current wording.
QUESTION_SOURCES = build_schema(
    paper_id=LONG, question_number=INT, modified_at=TIMESTAMP, path=STRING
)


class _AnswerBatchProcessor:
    """Micro-batch handler. Every step is idempotent, so batches are safe to replay."""

    def __init__(self, workspace: Workspace, enrichment: EnrichmentRun):
        self._work = workspace
        self._enrichment = enrichment
        self._sources = workspace.table(
            "question_sources", QUESTION_KEY, shelve_by="paper_id"
        )
        self._sources.create(QUESTION_SOURCES)
        self._caught_up = False

    def take(self, documents: DataFrame, tag: str) -> None:
        """Upsert the new and revised questions in these documents, then request their answers."""
        workspace = self._work
        papers = self._work.papers.read()
        incoming_df = loading.get_latest_questions(documents, papers)
        paper_ids = resolve_papers(documents, papers).select("paper_id")
        newer_df = filter_newer_rows(
            incoming_df, self._sources.read_for(paper_ids), QUESTION_KEY, VERSION_ORDER
        )
        skipped_table = workspace.table("skipped_arrivals")
        (accepted_df, revised_df), _ = run_concurrently(
            workspace.spark,
            lambda: ingestion.find_revisions(
                workspace, newer_df, paper_ids, *VERSION_ORDER
            ),
            lambda: skipped_table.append(skipped_documents(documents, papers), tag),
        )
        revised_df, metrics = checkpoint_with_metrics(
            workspace.revisions.restore(revised_df),
            changed=F.count("*"),
            returned=F.count_if("returned"),
        )
        ingestion.upsert_revisions(workspace, revised_df)
        # Mark documents as processed only after the upsert, or a crash could lose their revisions.
        self._sources.upsert(accepted_df, tag)
        if not self._caught_up:
            self.catch_up()
        elif metrics["changed"]:
            self._enrichment.answer(revised_df, maybe_asked=metrics["returned"] > 0)

    def catch_up(self) -> None:
        """Backfill all pending answers in the bank once per run, so later batches can be incremental."""
        if not self._caught_up:
            self._enrichment.run(retry_failed=False)
            self._caught_up = True


def stream_answer_questions(
    spark: SparkSession,
    data_dir: str,
    bank_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    model: Model | None = None,
    policy: CallPolicy | None = None,
) -> DataFrame:
    """Ingest incoming documents into the bank and call a model once per pending question wording.

    The latest document determines a question's wording, regardless of arrival order. A revised
    question has its answer cleared and is sent to the model again, unless it reverts to an earlier
    wording, in which case that wording's answer is restored. Pending questions already in the bank
    are also answered, and failures are not retried until the wording changes. Replies for superseded
    wordings are written to ``outdated_replies``, and unregistered or unreadable documents to
    ``skipped_arrivals``.

    Returns every question of a registered paper. The outcome is 'kept' if its wording and answer
    are unchanged since the stream first started, and otherwise 'asked' or 'failed'. A trial run
    without a model guesses the longest option.
    """
    workspace = Workspace(spark, data_dir, bank_dir)
    if model is None:
        require_trial_mode(workspace)
        model = ChecksumModel()
    baseline_table = workspace.table("questions_before_answering", ["id"])
    if baseline_table.is_new():
        answered_wording = F.when(
            F.isnotnull("ai_answer"), question_fingerprint()
        ).alias("answered_wording")
        baseline_table.replace(
            workspace.questions.read().select("id", answered_wording)
        )

    processor = _AnswerBatchProcessor(
        workspace, EnrichmentRun(workspace, model, policy)
    )
    # Process the backlog first to avoid paying for model calls on wordings that are already superseded.
    for trigger in dict.fromkeys([replace(pace, every=None), pace]):
        InputFileStream(workspace, "answer_questions", ["exam_documents"]).run(
            processor.take, trigger
        )
        processor.catch_up()

    outcome = F.when(F.isnull("ai_answer"), "failed")
    outcome = outcome.when(
        F.col("answered_wording") == question_fingerprint(), "kept"
    ).otherwise("asked")
    return (
        join_papers(workspace.questions.read(), workspace.papers.read())
        .join(baseline_table.read().withColumn("stored_id", F.col("id")), "id", "left")
        .select(
            *QUESTION_KEY,
            "stored_id",
            outcome.alias("outcome"),
            "question_content",
            "ai_answer",
            F.expr(
                "if(ai_answer IS NULL, NULL, answer_explanation) AS answer_explanation"
            ),
        )
    )
