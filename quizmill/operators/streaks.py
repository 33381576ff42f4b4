"""Track consecutive failed calls per question across incremental batches of the call log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizmill.functions import times
from quizmill.operators.groups import last_per_group, with_prefix_max, top_n_per_group
from quizmill.operators.replies import IS_ANSWERED
from quizmill.schemas import INT, LONG, TIMESTAMP, build_schema
from quizmill.sources.scratch import checkpoint

# State per question: the last processed call, and the current streak's first call and length.
# The length is capped at the alert threshold.
STREAK_STATE_SCHEMA = build_schema(
    question_id=LONG,
    seen_at=TIMESTAMP,
    seen_call_id=LONG,
    first_call_id=LONG,
    failures=INT,
)

_ORDER_COLUMNS = ["logged_at", "call_id"]
_STREAK_KEY = ["question_id", "opened_by"]


def find_out_of_order_questions(calls: DataFrame, state: DataFrame) -> DataFrame:
    """Return the ids of questions with a call at or before their last processed call."""
    earliest = calls.groupBy("question_id").agg(
        F.min(F.struct(*_ORDER_COLUMNS)).alias("earliest")
    )
    out_of_order = earliest.join(state, "question_id").filter(
        "earliest <= struct(seen_at, seen_call_id)"
    )
    return out_of_order.select("question_id")


def update_streaks(
    calls: DataFrame, state: DataFrame, threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Process the next batch of calls and return the new alerts and the updated state rows.

    ``calls`` must be deduplicated and materialized, have a status, and come after all calls already
    in the state. An answered call starts a new, empty streak. To handle questions with very many
    calls, ordering is bucketed by minute and only a streak's first ``threshold`` failures are
    collected.
    """
    answered_call = F.expr(f"if({IS_ANSWERED}, struct(logged_at, call_id), NULL)")
    minute = times.period_index("logged_at", times.MINUTE)
    keyed_calls = with_prefix_max(
        calls, "opened_by", answered_call, ["question_id"], minute, _ORDER_COLUMNS
    )
    keyed_calls = keyed_calls.withColumn(
        "opened_by", F.coalesce(answered_call, "opened_by")
    )
    failed_call_sql = (
        f"if({IS_ANSWERED}, NULL, struct(logged_at AS alerted_at, call_id, status))"
    )
    streaks = checkpoint(
        top_n_per_group(keyed_calls, _STREAK_KEY, _ORDER_COLUMNS, threshold + 1)
        .groupBy(*_STREAK_KEY)
        .agg(F.expr(f"sort_array(collect_list({failed_call_sql})) AS failed"))
        .join(state, "question_id", "left")
        .selectExpr(
            *_STREAK_KEY,
            "failed",
            "if(opened_by IS NULL, coalesce(failures, 0), 0) AS carried",
            """coalesce(if(opened_by IS NULL, first_call_id, NULL), get(failed, 0).call_id)
                AS first_call_id""",
        )
    )
    alerts = (
        streaks.withColumn("last", F.expr(f"get(failed, {threshold} - carried - 1)"))
        .filter("last IS NOT NULL")
        .select("question_id", "first_call_id", "last.*")
    )
    streak_lengths = streaks.selectExpr(
        *_STREAK_KEY,
        "first_call_id",
        f"least(carried + size(failed), {threshold}) AS failures",
    )
    latest_calls = calls.groupBy("question_id").agg(
        F.max(F.struct(*_ORDER_COLUMNS)).alias("last")
    )
    state_updates = (
        last_per_group(streak_lengths, ["question_id"], ["opened_by"])
        .join(latest_calls, "question_id")
        .selectExpr("*", "last.logged_at AS seen_at", "last.call_id AS seen_call_id")
    )
    return alerts, state_updates.select(*STREAK_STATE_SCHEMA.names)
