"""Analyze the model call log: errors, backlog, outages, retries, volume and latency.

One repeatedly failing question can skew the log, so calls are aggregated before they are joined
to the question bank.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizmill.functions import retry, times
from quizmill.operators.grading import IS_CORRECT, percent
from quizmill.operators.groups import join_aggregate, with_prefix_max
from quizmill.operators.replies import IS_ANSWERED, route_replies
from quizmill.operators.requests import filter_pending, join_papers

FAILED_STATUSES = (
    "call_error",
    "empty",
    "invalid",
    "model_error",
    "no_answer",
    "unparsed",
)


def triage_errors(calls: DataFrame) -> DataFrame:
    """Return each failed call's retryability, retry delay and whether it will be retried."""
    error, attempt = F.col("error"), F.col("attempt")
    return (
        calls.filter("error IS NOT NULL")
        .select(
            "call_id",
            "question_id",
            retry.is_retryable(error).alias("retryable"),
            retry.retry_delay(error, attempt).alias("wait_seconds"),
            retry.will_retry(error, attempt).alias("will_retry"),
        )
        .distinct()
    )


def summarize_backlog(
    questions: DataFrame, papers: DataFrame, calls: DataFrame
) -> DataFrame:
    """Count questions per year that are solved, recoverable from the log, failing or untried."""
    per_question = (
        route_replies(calls)
        .selectExpr("question_id AS id", "call_id", f"{IS_ANSWERED} AS answered")
        .distinct()
        .groupBy("id")
        .agg(F.count("*").alias("calls"), F.bool_or("answered").alias("answered"))
    )
    return (
        join_papers(questions, papers)
        .join(per_question, "id", "left")
        .groupBy("academic_year")
        .agg(
            F.expr("count(*) AS total"),
            F.expr("count(ai_answer) AS solved"),
            F.expr("count_if(ai_answer IS NULL AND answered) AS recoverable"),
            F.expr("count_if(ai_answer IS NULL AND NOT answered) AS failing"),
            F.expr("count_if(ai_answer IS NULL AND calls IS NULL) AS untried"),
            F.expr("coalesce(sum(calls), 0) AS calls"),
        )
        .selectExpr(
            "*", f"{retry.PAUSE_SECONDS} * (failing + untried) AS pause_seconds"
        )
    )


def find_stuck_questions(
    questions: DataFrame, calls: DataFrame, min_runs: int = 3
) -> DataFrame:
    """Return pending questions attempted in at least ``min_runs`` runs without a valid answer."""
    per_run = (
        route_replies(calls)
        .selectExpr("question_id AS id", "run_id", "called_at", "call_id", "status")
        .distinct()
        .groupBy("id", "run_id")
        .agg(
            F.expr("count(*) AS calls"),
            F.expr("min(called_at) AS first_called_at"),
            F.expr("max(struct(called_at, call_id, status)) AS last_call"),
            *(
                F.expr(f"count_if(status = '{s}') AS {s}")
                for s in ("answered", *FAILED_STATUSES)
            ),
        )
    )
    status_ranks_sql = ", ".join(
        f"struct(-sum({s}) AS fewer, '{s}' AS status)" for s in FAILED_STATUSES
    )
    total_calls = calls.selectExpr("count(DISTINCT call_id)").scalar()
    return (
        per_run.groupBy("id")
        .agg(
            F.expr("sum(calls) AS calls"),
            F.expr("count(*) AS runs"),
            F.expr("min(first_called_at) AS first_called_at"),
            F.expr("max(last_call).called_at AS last_called_at"),
            F.expr(f"least({status_ranks_sql}).status AS main_status"),
            F.expr("max(last_call).status AS last_status"),
            F.expr("sum(answered) AS answered"),
        )
        .filter(f"runs >= {min_runs} AND answered = 0")
        .drop("answered")
        .join(filter_pending(questions), "id", "left_semi")
        .withColumn("call_share", F.col("calls") / total_calls)
    )


def compute_model_metrics(calls: DataFrame, questions: DataFrame) -> DataFrame:
    """Compute call outcome counts, accuracy and mean answer latency per model."""
    per_answer = (
        route_replies(calls)
        .selectExpr(
            "call_id",
            "model",
            "question_id AS id",
            "ai_answer",
            "error IS NOT NULL AS failed",
            f"{IS_ANSWERED} AND repair_level > 0 AS repaired",
            f"if({IS_ANSWERED}, latency_ms, NULL) AS latency_ms",
        )
        .distinct()
        .groupBy("model", "id", "ai_answer")
        .agg(
            F.expr("count(*) AS calls"),
            F.expr("count_if(failed) AS failed"),
            F.expr("count(ai_answer) AS answered"),
            F.expr("count_if(repaired) AS repaired"),
            F.expr("sum(latency_ms) AS total_ms"),
            F.expr("count(latency_ms) AS timed"),
        )
    )
    answer_keys = questions.selectExpr("id", "correct_answer", "true AS stored")
    graded_sql = "sum(if(stored, answered, 0))"
    correct_sql = f"sum(if({IS_CORRECT}, answered, 0))"
    return (
        per_answer.join(answer_keys, "id", "left")
        .groupBy("model")
        .agg(
            F.expr("sum(calls) AS calls"),
            F.expr("sum(failed) AS call_errors"),
            F.expr("sum(calls - failed - answered) AS unusable"),
            F.expr("sum(answered) AS answered"),
            F.expr("sum(repaired) AS repaired"),
            F.expr(f"{graded_sql} AS graded"),
            F.expr(f"{correct_sql} AS correct"),
            F.expr(f"{percent(correct_sql, graded_sql)} AS accuracy"),
            F.expr("try_divide(sum(total_ms), sum(timed)) AS mean_latency_ms"),
        )
    )


def detect_outages(calls: DataFrame, max_gap_minutes: int = 10) -> DataFrame:
    """Sessionize the minutes in which at least half of a model's calls had outage errors.

    Only per-minute aggregates are sorted, so the sort scales with the time range, not the log size.
    """
    refused_question_id = F.when(
        retry.contains_any(F.col("error"), retry.OUTAGE_ERRORS), F.col("question_id")
    )
    minute = times.period_index("called_at", times.MINUTE)
    bucketed_calls = calls.select(
        "call_id", "model", minute.alias("minute"), refused_question_id.alias("refused")
    )
    window_sql = "OVER (PARTITION BY model ORDER BY minute)"
    outage_minutes = (
        bucketed_calls.distinct()
        .groupBy("model", "minute")
        .agg(F.count("*").alias("calls"), F.count("refused").alias("refused_calls"))
        .filter("2 * refused_calls >= calls")
        .selectExpr(
            "*", f"minute - lag(minute) {window_sql} <= {max_gap_minutes} AS continues"
        )
        .selectExpr(
            "model", "minute", f"max(if(continues, NULL, minute)) {window_sql} AS first"
        )
        .selectExpr("*", "count(*) OVER (PARTITION BY model, first) AS down_minutes")
    )
    return (
        join_aggregate(
            bucketed_calls.filter("refused IS NOT NULL").distinct(),
            outage_minutes,
            ["model", "minute"],
        )
        .groupBy("model", F.expr("timestamp_seconds(first * 60)").alias("started_at"))
        .agg(
            F.expr("timestamp_seconds((max(minute) + 1) * 60) AS ended_at"),
            F.expr("max(down_minutes) AS down_minutes"),
            F.expr("count(*) AS refused_calls"),
            F.expr("count(DISTINCT refused) AS questions"),
        )
    )


def find_early_retries(calls: DataFrame) -> DataFrame:
    """Return retries issued sooner after a transient error than the backoff policy allows."""
    delay_ms = F.round(retry.retry_delay(F.col("error"), F.col("attempt")) * 1000)
    max_delay_ms = F.when(delay_ms.isNotNull(), 2**63 - 1)
    call_columns = ["called_at", "call_id", "attempt", "latency_ms"]
    attempts = calls.select(
        "run_id",
        "question_id",
        *call_columns,
        F.coalesce(delay_ms.try_cast("long"), max_delay_ms).alias("wait_ms"),
    ).distinct()
    with_previous = with_prefix_max(
        attempts,
        "previous",
        F.struct(*call_columns, "wait_ms"),
        keys=["run_id", "question_id"],
        chunk=times.period_index("called_at", 10 * times.MINUTE),
        order=["called_at", "call_id"],
    )
    return (
        with_previous.filter("attempt = previous.attempt + 1L")
        .withColumn(
            "gap_ms",
            times.elapsed("previous.called_at", "called_at", times.MILLISECOND),
        )
        .selectExpr(
            "call_id",
            "previous.call_id AS previous_call_id",
            "run_id",
            "question_id",
            "gap_ms - coalesce(previous.latency_ms, 0) AS waited_ms",
            "previous.wait_ms AS required_ms",
        )
        .filter("waited_ms < required_ms")
    )


def approx_count_questions(
    calls: DataFrame, relative_error: float = 0.015
) -> DataFrame:
    """Estimate distinct questions per model and UTC day with HyperLogLog, including subtotals."""
    return (
        calls.withColumn("call_date", times.utc_date("called_at"))
        .cube("model", "call_date")
        .agg(F.approx_count_distinct("question_id", relative_error).alias("questions"))
    )


def compute_latency_quantiles(calls: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 latency per model and failure flag using mergeable sketches."""
    quantiles_sql = "percentile_approx(latency_ms, array(0.5, 0.9, 0.99), 2000)"
    return (
        calls.filter("latency_ms IS NOT NULL")
        .selectExpr("call_id", "model", "error IS NOT NULL AS failed", "latency_ms")
        .distinct()
        .groupBy("model", "failed")
        .agg(
            F.expr("count(*) AS calls"),
            F.expr(f"{quantiles_sql}[0] AS p50_ms"),
            F.expr(f"{quantiles_sql}[1] AS p90_ms"),
            F.expr(f"{quantiles_sql}[2] AS p99_ms"),
        )
    )
