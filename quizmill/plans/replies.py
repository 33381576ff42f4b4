"""Jobs that parse a log of raw model replies and merge the valid ones into the bank."""

from pyspark.sql import DataFrame, SparkSession

from quizmill.operators import replies
from quizmill.operators.requests import filter_pending
from quizmill.plans.enrichment_steps import get_reply_table
from quizmill.sources.lookups import broadcast_if_small
from quizmill.sources.scratch import checkpoint
from quizmill.sources.workspace import Workspace
from quizmill.vocabulary import REPLY_COLUMNS, REPLY_KEYS


def _distinct_responses(workspace: Workspace) -> DataFrame:
    calls = workspace.read("model_calls", for_parsing=True)
    return calls.filter("response IS NOT NULL").select("call_id", "response").distinct()


def extract_reply_json(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Extract the JSON payload from each free-text reply and report the strategy used."""
    payloads = replies.extract_payloads(
        _distinct_responses(Workspace(spark, data_dir, bank_dir))
    )
    return payloads.select("call_id", "strategy", "payload")


def parse_reply_json(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Parse each reply, repairing unescaped LaTeX and single quotes where needed."""
    parsed = replies.parse_replies(
        _distinct_responses(Workspace(spark, data_dir, bank_dir))
    )
    return parsed.select("call_id", "repair_level", *REPLY_KEYS)


def route_replies(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Write every call to ``routed_replies`` as a valid update or a failure with its raw text."""
    workspace = Workspace(spark, data_dir, bank_dir)
    calls = replies.distinct_calls(workspace.read("model_calls", for_parsing=True))
    routed = get_reply_table(workspace).replace(
        replies.to_reply_records(replies.route_replies(calls))
    )
    return routed.select("call_id", "question_id", "status", *REPLY_COLUMNS)


def merge_replies(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Update pending questions from the call log in one write. Answered questions never change.

    Calls for a wording that has since been revised are written to ``outdated_replies`` instead.
    Returns all questions after the merge, with the call_id that each update came from.
    """
    workspace = Workspace(spark, data_dir, bank_dir)
    pending = filter_pending(workspace.questions.read())
    enrichments = replies.to_enrichments(
        replies.route_replies(workspace.current_calls(set_aside=True))
    )
    updates = checkpoint(enrichments.join(pending, "id", "left_semi"))
    n_updated = workspace.questions.update(updates.drop("call_id"))
    return (
        workspace.questions.read()
        .join(
            broadcast_if_small(updates.select("id", "call_id"), n_updated), "id", "left"
        )
        .select(
            "id", "call_id", "correct_answer", "ai_answer", "prompt", *REPLY_COLUMNS[1:]
        )
    )


def repair_latex_escapes(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None, apply: bool = False
) -> DataFrame:
    """Repair stored explanations in which LaTeX commands were decoded as control characters.

    The repair is heuristic, so the bank is updated only with ``apply``.
    """
    workspace = Workspace(spark, data_dir, bank_dir)
    repaired = replies.repair_explanations(workspace.read("questions"))
    if apply:
        workspace.questions.update(repaired.drop("repairs"))
    return repaired
