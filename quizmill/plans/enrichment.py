"""Jobs that enrich pending questions with model-generated answers, explanations and labels."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizmill.adapters.hosted import HostedModel
from quizmill.operators import figures, replies, requests
from quizmill.operators.groups import union_all
from quizmill.operators.inference import CallPolicy, Model
from quizmill.plans.enrichment_steps import (
    EnrichmentRun,
    create_baseline_model,
    create_replay_model,
)
from quizmill.schemas import INT, LONG, build_schema
from quizmill.sources.scratch import checkpoint_with_metrics, create_small_df
from quizmill.sources.workspace import Workspace
from quizmill.vocabulary import REPLY_COLUMNS

_PASSES_SCHEMA = build_schema(
    pass_no=INT, asked=LONG, attempts=LONG, answered=LONG, still_pending=LONG
)

# Number of passes covered by each call to Model.prepare.
_PASSES_PREPARED = 16


def _load_work_items(workspace: Workspace) -> DataFrame:
    return requests.build_work_items(
        workspace.read("questions"), workspace.read("exam_papers")
    )


def next_pending_batch(
    spark: SparkSession,
    data_dir: str,
    bank_dir: str | None = None,
    size: int = requests.BATCH_SIZE,
) -> DataFrame:
    """Fetch the unanswered questions with the lowest ids, with their paper's year and code."""
    return requests.get_next_batch(
        _load_work_items(Workspace(spark, data_dir, bank_dir)), size
    )


def attach_figures(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Resolve the image links of pending questions to figure files and flag missing files."""
    workspace = Workspace(spark, data_dir, bank_dir)
    items = _load_work_items(workspace)
    return figures.describe_links(
        items, workspace.figures(figures.explode_figure_links(items))
    )


def build_model_requests(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Preview the model request for each pending question: its prompt and attached figures."""
    workspace = Workspace(spark, data_dir, bank_dir)
    items = _load_work_items(workspace)
    return requests.build_requests(
        items, workspace.figures(figures.explode_figure_links(items))
    ).selectExpr(
        "id",
        "size(images) AS attached",
        "missing",
        "aggregate(images, 0L, (bytes, image) -> bytes + length(image.data)) AS attached_bytes",
        "size(images) > 0 AS figure_hint",
        "prompt",
    )


def enrich_pending_questions(
    spark: SparkSession,
    data_dir: str,
    bank_dir: str | None = None,
    model: Model | None = None,
    policy: CallPolicy | None = None,
) -> DataFrame:
    """Run one inference pass over all pending questions, with retries, and merge the valid replies.

    Trial runs default to replaying the input folder's ``model_calls``. Returns one row per
    submitted question with its attempt count, final status, and values in the bank after the merge.
    """
    workspace = Workspace(spark, data_dir, bank_dir)
    final_attempts = EnrichmentRun(
        workspace, model or create_replay_model(workspace), policy
    ).run()
    statuses = final_attempts.selectExpr("id", "attempt AS attempts", "status")
    return statuses.join(
        workspace.questions.read().select("id", "correct_answer", *REPLY_COLUMNS), "id"
    )


def solve_with_live_model(
    spark: SparkSession,
    data_dir: str,
    bank_dir: str,
    url: str,
    model_name: str,
    policy: CallPolicy | None = None,
) -> DataFrame:
    """Send every pending question with its figures to a hosted model, within its rate limit.

    ``url`` is a chat-completions endpoint. Executors read the API key from QUIZMILL_API_KEY.
    """
    return enrich_pending_questions(
        spark, data_dir, bank_dir, HostedModel(url, model_name), policy
    )


def resume_enrichment(
    spark: SparkSession,
    data_dir: str,
    bank_dir: str | None = None,
    model: Model | None = None,
    policy: CallPolicy | None = None,
) -> DataFrame:
    """Merge replies logged by interrupted runs, then run inference on the remaining questions.

    Replies are recovered from ``model_calls`` in both the input folder and the bank. Trial runs
    default to the baseline model. Returns each pending question with an outcome of 'recovered',
    'asked' or 'failed'.
    """
    workspace = Workspace(spark, data_dir, bank_dir)
    return EnrichmentRun(
        workspace, model or create_baseline_model(workspace), policy, use_input_log=True
    ).resume()


def _get_remaining_items(
    pending: DataFrame, final_attempts: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Return the work items still unanswered after a pass, and its ``attempts`` and ``left`` counts."""
    is_unanswered = ~F.expr(replies.IS_ANSWERED)
    joined, metrics = checkpoint_with_metrics(
        pending.join(final_attempts, "id"),
        attempts=F.sum("attempt"),
        left=F.count_if(is_unanswered),
    )
    attempted = joined.withColumn(
        "earlier_attempts", F.expr("earlier_attempts + attempt")
    )
    return attempted.filter(is_unanswered).drop("attempt", "status"), metrics


def drain_backlog(
    spark: SparkSession,
    data_dir: str,
    bank_dir: str | None = None,
    model: Model | None = None,
    policy: CallPolicy | None = None,
) -> DataFrame:
    """Repeat enrichment passes until no questions are pending or a pass makes no progress.

    Only unanswered work items carry over between passes, without their figure data. New answers are
    merged into the bank at the end, and questions that are still pending are written to
    ``left_pending``. Returns one row per pass.
    """
    workspace = Workspace(spark, data_dir, bank_dir)
    enrichment = EnrichmentRun(
        workspace, model or create_replay_model(workspace), policy
    )
    enrichment.recover()
    pending = enrichment.items().withColumn("earlier_attempts", F.lit(0))
    pass_stats, pass_results = [], []
    for pass_no in count(1):
        if pass_no % _PASSES_PREPARED == 1:
            max_total_attempts = (
                pass_no + _PASSES_PREPARED - 1
            ) * enrichment.policy.max_attempts
            prepared = enrichment.model.prepare(pending, max_total_attempts)
            pending, metrics = checkpoint_with_metrics(prepared, left=F.count("*"))
        if not (num_items := metrics["left"]):
            break
        pass_results.append(enrichment.ask(pending))
        pending, metrics = _get_remaining_items(
            pending, pass_results[-1].select("id", "attempt", "status")
        )
        pass_stats.append(
            (
                pass_no,
                num_items,
                metrics["attempts"],
                num_items - metrics["left"],
                metrics["left"],
            )
        )
        if metrics["left"] == num_items:
            break
    if pass_results:
        enrichment.merge(replies.to_enrichments(union_all(*pass_results)))
    workspace.table("left_pending").replace(
        pending.selectExpr("id", "earlier_attempts AS attempts")
    )
    return create_small_df(spark, pass_stats, _PASSES_SCHEMA)
