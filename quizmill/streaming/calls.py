"""Streaming jobs over the model call log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType

from quizmill.functions import retry, times
from quizmill.operators import replies
from quizmill.operators.grading import IS_CORRECT, percent
from quizmill.operators.groups import first_per_group
from quizmill.operators.streaks import (
    STREAK_STATE_SCHEMA,
    update_streaks,
    find_out_of_order_questions,
)
from quizmill.schemas import LONG, STRING, TIMESTAMP, build_schema
from quizmill.sources.lookups import (
    join_stored,
    prefilter_by_keys,
    only,
    anti_join_keys,
)
from quizmill.sources.revisions import call_key
from quizmill.sources.scratch import checkpoint, run_concurrently
from quizmill.sources.workspace import Workspace
from quizmill.streaming.runner import TriggerConfig, start, await_queries
from quizmill.vocabulary import MODEL_COLUMNS, REPLY_COLUMNS

STREAMED_ANSWERS = build_schema(
    id=LONG,
    call_id=LONG,
    call_key=LONG,
    model=STRING,
    answered_at=TIMESTAMP,
    **dict.fromkeys(MODEL_COLUMNS, STRING),
)
DAILY_ACCURACY = build_schema(
    model=STRING,
    call_date=DateType(),
    category=STRING,
    answered=LONG,
    correct=LONG,
    accuracy=DoubleType(),
)
ALERTS = build_schema(
    call_id=LONG,
    question_id=LONG,
    first_call_id=LONG,
    alerted_at=TIMESTAMP,
    status=STRING,
)


def _stream_calls_for_parsing(workspace: Workspace, pace: TriggerConfig) -> DataFrame:
    return workspace.stream("model_calls", pace.files_per_batch, for_parsing=True)


def stream_merge_replies(
    spark: SparkSession,
    data_dir: str,
    bank_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Merge each pending question's earliest valid answer into the bank as replies are logged.

    ``streamed_answers`` records which call answered each question, so an earlier call that arrives
    late still takes precedence. Calls for a superseded question revision go to
    ``outdated_replies``, and failed calls go to ``quarantined_replies``.
    """
    workspace = Workspace(spark, data_dir, bank_dir)
    answers_table = workspace.table("streamed_answers", ["id"]).create(STREAMED_ANSWERS)
    quarantine_table = workspace.table("quarantined_replies", ["call_id"])
    filter_current = workspace.revisions.standing

    def upsert_answers(records: DataFrame, tag: str) -> None:
        valid = records.filter(replies.IS_ANSWERED).withColumnsRenamed(
            {"question_id": "id", "called_at": "answered_at"}
        )
        statuses = workspace.questions.read().selectExpr(
            "id", "ai_answer IS NULL AS pending"
        )
        existing = filter_current(answers_table.read()).selectExpr(
            "id", "struct(answered_at, call_id) AS held"
        )
        earliest = first_per_group(
            valid.to(STREAMED_ANSWERS), ["id"], ["answered_at", "call_id"]
        )
        updates = join_stored(
            join_stored(earliest, statuses, ["id"]), existing, ["id"], "left"
        ).filter("if(held IS NULL, pending, struct(answered_at, call_id) < held)")
        workspace.questions.update(
            answers_table.upsert(updates, tag).select("id", *MODEL_COLUMNS), tag
        )

    def merge_batch(batch: DataFrame, tag: str) -> None:
        calls = workspace.revisions.current(batch, set_aside=True)
        routed = replies.route_replies(calls.select("*", call_key()))
        records = checkpoint(replies.to_reply_records(routed, "call_key"))
        # Answered calls are already deduplicated by selecting the earliest per question.
        failed = replies.distinct_calls(records.filter(f"NOT {replies.IS_ANSWERED}"))
        run_concurrently(
            spark,
            lambda: upsert_answers(records, tag),
            lambda: quarantine_table.upsert(failed, tag),
        )

    await_queries(
        start(
            workspace,
            "merge_replies",
            _stream_calls_for_parsing(workspace, pace),
            merge_batch,
            pace,
        )
    )
    return filter_current(answers_table.read()).select(
        "id", "call_id", "model", "answered_at", *REPLY_COLUMNS
    )


def stream_model_accuracy(
    spark: SparkSession,
    data_dir: str,
    bank_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each model's accuracy per UTC day and category in ``daily_accuracy``.

    Duplicate calls must be dropped however late they arrive, so the state store retains the id of
    every answered call. Calls are pre-aggregated per question before the join with the answer keys.
    """
    workspace = Workspace(spark, data_dir, bank_dir)
    answer_keys = workspace.read("questions").selectExpr(
        "id AS question_id", "correct_answer"
    )
    group_cols = ["model", "call_date", "category"]
    accuracy_table = workspace.table("daily_accuracy", group_cols).create(
        DAILY_ACCURACY
    )

    def update_accuracy(batch: DataFrame, tag: str) -> None:
        answer_counts = checkpoint(
            batch.groupBy(*group_cols, "question_id", "ai_answer").count()
        )
        totals = (
            join_stored(answer_counts, answer_keys, ["question_id"])
            .groupBy(*group_cols)
            .agg(
                F.sum("count").alias("more"),
                F.expr(f"sum(if({IS_CORRECT}, count, 0)) AS hits"),
            )
            .join(accuracy_table.read(), group_cols, "left")
            .fillna(0)
            .selectExpr(
                *group_cols, "answered + more AS answered", "correct + hits AS correct"
            )
        )
        accuracy_table.upsert(
            totals.withColumn("accuracy", F.expr(percent("correct", "answered"))), tag
        )

    answered_calls = (
        replies.route_replies(_stream_calls_for_parsing(workspace, pace))
        .filter(replies.IS_ANSWERED)
        .withColumn("call_date", times.utc_date("called_at"))
        .select("call_id", *group_cols, "question_id", "ai_answer")
        .dropDuplicates(["call_id"])
    )
    await_queries(
        start(workspace, "model_accuracy", answered_calls, update_accuracy, pace)
    )
    return accuracy_table.read()


def stream_call_health(
    spark: SparkSession,
    data_dir: str,
    bank_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain call, error and rate-limit counts per model and sliding hour in ``call_health``.

    Calls logged more than an hour after they were made go to ``late_calls`` instead. Files may
    arrive out of order, so the state store retains every call id and no window is ever closed.
    """
    workspace = Workspace(spark, data_dir, bank_dir)
    calls = workspace.stream("model_calls", pace.files_per_batch)
    is_late = times.elapsed("called_at", "logged_at") > times.HOUR
    window_metrics = (
        calls.filter(~is_late)
        .select("call_id", "model", "called_at", "error", "latency_ms")
        .dropDuplicates(["call_id"])
        .groupBy(
            "model",
            F.window("called_at", "1 hour", "15 minutes").start.alias("window_start"),
        )
        .agg(
            F.count("*").alias("calls"),
            F.count("error").alias("errors"),
            F.count_if(
                retry.contains_any(F.col("error"), retry.RATE_LIMIT_ERRORS)
            ).alias("rate_limited"),
            F.max("latency_ms").alias("max_latency_ms"),
        )
    )
    health_table = workspace.table("call_health", ["model", "window_start"]).create(
        window_metrics.schema
    )
    late_calls_table = workspace.table("late_calls", ["call_id"]).create(calls.schema)

    def upsert_metrics(batch: DataFrame, tag: str) -> None:
        # State only advances if the batch is computed, so materialize it even if a replay skips the write.
        health_table.upsert(checkpoint(batch), tag)

    def upsert_late_calls(batch: DataFrame, tag: str) -> None:
        late_calls_table.upsert(replies.distinct_calls(batch), tag)

    await_queries(
        start(workspace, "call_health", window_metrics, upsert_metrics, pace),
        start(workspace, "late_calls", calls.filter(is_late), upsert_late_calls, pace),
    )
    return health_table.read()


def stream_stuck_alerts(
    spark: SparkSession,
    data_dir: str,
    bank_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    failures: int = 5,
) -> DataFrame:
    """Append an alert to ``stuck_alerts`` once a question has ``failures`` consecutive failed calls.

    Calls are ordered by logged_at, then call_id. In-order calls only need the open streaks in
    ``failure_streaks``. A question that receives an out-of-order or duplicate call is recomputed
    from its history in ``call_outcomes``, and alerts that are no longer valid are retracted.
    """
    workspace = Workspace(spark, data_dir, bank_dir)
    alerts_table = workspace.table("stuck_alerts", ["call_id"]).create(ALERTS)
    streaks_table = workspace.table("failure_streaks", ["question_id"]).create(
        STREAK_STATE_SCHEMA
    )
    history_table = workspace.table("call_outcomes")

    def update_alerts(batch: DataFrame, tag: str) -> None:
        calls = history_table.append(batch.distinct(), tag)
        state = prefilter_by_keys(streaks_table.read(), calls.select("question_id"))
        out_of_order_ids = checkpoint(find_out_of_order_questions(calls, state))
        if out_of_order_ids.isEmpty():
            new_alerts, changed_streaks = update_streaks(calls, state, failures)
            alerts_table.append(new_alerts, tag)
        else:
            full_history = only(history_table.read(), out_of_order_ids).distinct()
            calls = checkpoint(
                anti_join_keys(calls, out_of_order_ids).unionByName(full_history)
            )
            new_alerts, changed_streaks = update_streaks(
                calls, anti_join_keys(state, out_of_order_ids), failures
            )
            existing_alerts = only(alerts_table.read(), out_of_order_ids)
            retracted = existing_alerts.join(new_alerts, "call_id", "left_anti")
            alerts_table.upsert(
                new_alerts.join(existing_alerts, ALERTS.names, "left_anti"),
                tag,
                clear=retracted,
            )
        streaks_table.upsert(changed_streaks, tag)

    routed = replies.route_replies(_stream_calls_for_parsing(workspace, pace))
    outcomes = routed.select("question_id", "logged_at", "call_id", "status")
    await_queries(start(workspace, "stuck_alerts", outcomes, update_alerts, pace))
    return alerts_table.read()
