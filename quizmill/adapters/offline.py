"""Offline models: a replay of recorded calls and a heuristic baseline."""

import hashlib
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizmill.operators.groups import top_n_per_group
from quizmill.operators.inference import (
    UNTHROTTLED,
    ModelCallError,
    Client,
    Model,
    Request,
)
from quizmill.operators.replies import distinct_calls
from quizmill.sources.lookups import prefilter_by_keys
from quizmill.vocabulary import ALGEBRA, GEOMETRY, ANSWER_LETTERS


def _replay_response(request: Request) -> str | None:
    recorded_calls = request.context or []
    if request.attempt > len(recorded_calls):
        raise ModelCallError("no recorded call is left for this question")
    call = recorded_calls[request.attempt - 1]
    if call["error"] is not None:
        raise ModelCallError(call["error"], call["response"])
    return call["response"]


class ReplayModel(Model):
    """Replays a question's nth recorded call as the result of its nth attempt.

    Use it to dry-run a job or a policy change without paying for new calls. Recorded calls are
    joined onto the questions. They are capped at the maximum number of attempts per question
    before the shuffle by question, so a question with many calls does not cause skew.
    """

    name = "replay"
    policy = UNTHROTTLED

    def __init__(self, calls: DataFrame):
        self._calls = calls

    def __getstate__(self) -> dict:
        return {}

    def prepare(self, items: DataFrame, attempts: int) -> DataFrame:
        order_cols = ["called_at", "call_id"]
        calls = self._calls.selectExpr(
            "question_id AS id", *order_cols, "response", "error"
        )
        relevant_calls = distinct_calls(prefilter_by_keys(calls, items.select("id")))
        calls_by_question = (
            top_n_per_group(relevant_calls, ["id"], order_cols, attempts)
            .groupBy("id")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(place, response, error))) AS context"
                )
            )
        )
        return items.drop("context").join(calls_by_question, "id", "left")

    def connect(self) -> Client:
        return _replay_response


def _parse_offered_options(options: str | None) -> dict[str, str]:
    try:
        decoded = json.loads(options or "{}")
    except (ValueError, RecursionError):
        return {}
    if not isinstance(decoded, dict) or not all(
        isinstance(v, str) for v in decoded.values()
    ):
        return {}
    return {label: decoded[label] for label in ANSWER_LETTERS if label in decoded}


def _pick_longest_option(request: Request, **further: str) -> str:
    options = _parse_offered_options(request.options)
    if not options:
        raise ModelCallError("the question has no options to choose from")
    reply = {
        "correct_answer": max(options, key=lambda label: len(options[label])),
        "category": GEOMETRY if request.images else ALGEBRA,
    }
    return json.dumps(reply | further, ensure_ascii=False)


class LongestOptionModel(Model):
    """Baseline that any real model should beat.

    It picks the longest option and classifies questions with a figure as geometry.
    """

    name = "longest-option"
    policy = UNTHROTTLED

    def connect(self) -> Client:
        return _pick_longest_option


def _pick_with_checksum(request: Request) -> str:
    checksum = hashlib.sha256((request.content or "").encode()).hexdigest()
    return _pick_longest_option(request, answer_explanation=checksum)


class ChecksumModel(LongestOptionModel):
    """Longest-option baseline that returns the SHA-256 of the question text as its explanation.

    After a dry run with this model, each answer in the bank can be traced to a question version.
    """

    def connect(self) -> Client:
        return _pick_with_checksum
