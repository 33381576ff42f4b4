"""Turn raw model replies into validated updates of the question bank.

A call may be logged more than once. These operators keep the duplicates, since they do not affect
selecting one call per question; callers that count calls apply ``distinct`` to the columns they need.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizmill.functions import replies as reply_text
from quizmill.functions import rules
from quizmill.functions.binding import project_once
from quizmill.functions.json_text import get_member, parse_json_object
from quizmill.operators.groups import first_per_group
from quizmill.vocabulary import ALGEBRA, MODEL_COLUMNS, REPLY_COLUMNS, REPLY_KEYS

IS_ANSWERED = "status = 'answered'"
IS_USABLE = "status IN ('answered', 'no_answer')"


def distinct_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate calls by call_id."""
    return calls.dropDuplicates(["call_id"])


def extract_payloads(calls: DataFrame) -> DataFrame:
    """Add the JSON ``payload`` of each response and the ``strategy`` used to extract it."""
    response = F.col("response")
    return calls.withColumns(
        {
            "strategy": reply_text.extraction_strategy(response),
            "payload": reply_text.extract_json(response),
        }
    )


def parse_replies(calls: DataFrame) -> DataFrame:
    """Add ``repair_level``, the reply's top-level ``keys`` and the four requested fields.

    Level 0 parses as is, 1 after escaping invalid backslashes, 2 after also replacing single quotes.
    Escaping leaves valid JSON unchanged, so one parse covers the first two levels.
    """
    input_cols = calls.columns
    escaped = F.col("mended")
    fallback = F.when(
        escaped.contains("'"), parse_json_object(reply_text.normalize_quotes(escaped))
    )
    parsed = (
        calls.withColumn("payload", reply_text.extract_json(F.col("response")))
        .withColumn("mended", reply_text.escape_invalid_backslashes(F.col("payload")))
        .withColumn("first_try", parse_json_object(escaped))
        .select(
            *input_cols,
            project_once(
                members=F.coalesce("first_try", fallback),
                level=F.expr("if(first_try IS NULL, 2, if(mended = payload, 0, 1))"),
            ),
        )
    )
    members = F.col("members")
    return parsed.select(
        *input_cols,
        F.expr("if(members IS NULL, NULL, level) AS repair_level"),
        F.map_keys(members).alias("keys"),
        *(get_member(members, key).alias(key) for key in REPLY_KEYS),
    )


def route_replies(calls: DataFrame) -> DataFrame:
    """Add each call's ``status``, its repair_level and, if it is usable, the values to store.

    Usable calls are 'answered' or 'no_answer'. Failures are 'call_error', 'empty', 'unparsed',
    'model_error' or 'invalid' (the reply violates one of the bank's validation rules).
    """
    reply_category = rules.canonical_category(F.col("category"))
    category = F.when(F.array_contains("keys", "category"), reply_category).otherwise(
        ALGEBRA
    )
    is_invalid = (
        rules.answer_too_long("ai_answer")
        | rules.difficulty_too_long("difficulty_level")
        | rules.text_too_long("answer_explanation")
        | F.isnull("category")
    )
    status_sql = """CASE
        WHEN error IS NOT NULL THEN 'call_error'
        WHEN coalesce(response, '') = '' THEN 'empty'
        WHEN repair_level IS NULL THEN 'unparsed'
        WHEN array_contains(keys, 'error') THEN 'model_error'
        WHEN invalid THEN 'invalid'
        WHEN ai_answer IS NULL THEN 'no_answer'
        ELSE 'answered' END"""
    return (
        parse_replies(calls)
        .withColumns({"ai_answer": F.col("correct_answer"), "category": category})
        .withColumn("invalid", is_invalid)
        .select("*", project_once(status=F.expr(status_sql)))
        .selectExpr(
            *calls.columns,
            "status",
            "repair_level",
            *(f"if({IS_USABLE}, {name}, NULL) AS {name}" for name in REPLY_COLUMNS),
        )
    )


def to_reply_records(routed: DataFrame, *extra_cols: str) -> DataFrame:
    """Project routed calls to the output schema, with an ``outcome`` of 'update' or 'failure'.

    Only failures keep the raw response.
    """
    return routed.selectExpr(
        "call_id",
        "run_id",
        "question_id",
        "model",
        "attempt",
        "called_at",
        "status",
        *REPLY_COLUMNS,
        f"if({IS_USABLE}, prompt, NULL) AS prompt",
        f"if({IS_USABLE}, NULL, response) AS response",
        "error",
        f"if({IS_USABLE}, 'update', 'failure') AS outcome",
        *extra_cols,
    )


def to_enrichments(routed: DataFrame) -> DataFrame:
    """Return the earliest answered call per question ``id``, or else its latest usable call."""
    usable = routed.filter(IS_USABLE).selectExpr(
        "question_id AS id", "call_id", "called_at", "status", *MODEL_COLUMNS
    )
    order_by = [
        F.expr(f"NOT {IS_ANSWERED}"),
        F.expr(f"if({IS_ANSWERED}, unix_micros(called_at), ~unix_micros(called_at))"),
        F.expr(f"if({IS_ANSWERED}, call_id, ~call_id)"),
    ]
    return first_per_group(usable, ["id"], order_by).select(
        "id", "call_id", *MODEL_COLUMNS
    )


def repair_explanations(questions: DataFrame) -> DataFrame:
    """Find and repair the explanations whose LaTeX was decoded into control characters."""
    repair_count = project_once(
        repairs=reply_text.count_corrupted_latex("answer_explanation")
    )
    return (
        questions.filter("answer_explanation IS NOT NULL")
        .select("id", repair_count, "answer_explanation")
        .filter("repairs > 0")
        .withColumn(
            "answer_explanation", reply_text.restore_latex(F.col("answer_explanation"))
        )
    )
