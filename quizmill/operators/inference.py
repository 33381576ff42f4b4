"""Send requests to a model from the executors, with pauses and retries, and log every attempt."""

import hashlib
import json
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from quizmill.functions.retry import MAX_ATTEMPTS, PAUSE_SECONDS, seconds_before_retry
from quizmill.schemas import BANK_MODEL_CALLS

_MAX_TASKS = 2**24

# As Python objects, requests and replies take many times their size, so a task holds only so many.
_REQUEST_BATCH_SIZE = 256

# Throttling never slows a job to less than one question a minute.
_MIN_RATE = 1 / 60


class Request(NamedTuple):
    """What a client gets for one attempt. It never holds the answer key.

    ``images`` are dicts of name, mime_type and data. ``attempt`` counts from 1 through all passes
    of a job. ``context`` is whatever :meth:`Model.prepare` added, and ``content`` the question as
    the prompt holds it. ``key`` is the same for every retry, and after a lost task or a restart, so
    a provider that honours it charges once.
    """

    question_id: int
    prompt: str
    options: str | None
    images: list[dict[str, Any]]
    attempt: int
    context: Any = None
    content: str | None = None
    key: str | None = None


Client = Callable[[Request], str | None]


class ModelCallError(Exception):
    """A failed call that may still have produced some text, which is logged with the error."""

    def __init__(self, message: str, partial_reply: str | None = None):
        super().__init__(message)
        self.partial_reply = partial_reply


class ModelUnavailableError(Exception):
    """The provider turns every call away. All replies so far are stored, so start again later."""


@dataclass(frozen=True)
class CallPolicy:
    """How fast a model is asked.

    At most ``rate`` questions start per second over the whole cluster. Each task pauses for
    ``pause_seconds`` after a question, and as many tasks run as the rate then allows. Replies are
    stored in waves of about ``questions_per_task`` for every task, which bounds the paid calls that
    a stop or a lost executor repeats. Without a rate there is one wave in any number of tasks.

    The rate follows the provider's quota by additive increase and multiplicative decrease (Chiu and
    Jain, 1989). It is halved after a wave in which more than ``tolerated_share`` of the attempts
    were throttled. After any other it rises, by a step that makes up for the last halving in
    ``recovery_waves``.

    Once whole waves in a row have been turned away, ``patience`` attempts or more in all, the job
    raises :class:`ModelUnavailable` instead of sending the next wave. That too needs a rate.
    """

    rate: float | None = 5.0
    pause_seconds: float = PAUSE_SECONDS
    max_attempts: int = MAX_ATTEMPTS
    questions_per_task: int = 100
    sleep: Callable[[float], None] = time.sleep
    tolerated_share: float = 0.02
    recovery_waves: int = 8
    patience: int = 1000

    @property
    def tasks(self) -> int | None:
        """How many tasks may ask at the same time."""
        return self.rate and max(1, int(self.rate * self.pause_seconds))

    @property
    def pause(self) -> float:
        """A task's wait after each question. It is longer if even one task would be too fast."""
        return (
            max(self.pause_seconds, 1 / self.rate) if self.rate else self.pause_seconds
        )

    def adjust(
        self, rate: float, step: float, throttled_share: float
    ) -> tuple[float, float]:
        """The rate and the step for the next wave, from those of the last and how that went."""
        if throttled_share <= self.tolerated_share:
            return min(rate + step, self.rate), step
        halved = max(rate / 2, min(_MIN_RATE, self.rate))
        return halved, halved / self.recovery_waves


def _noop_sleep(seconds: float) -> None:
    """Stands in for sleeping where calls cost nothing."""


# For models that run on the executors themselves: any number of tasks, one wave and no waiting.
UNTHROTTLED = CallPolicy(rate=None, sleep=_noop_sleep)


class Model(ABC):
    """A model that can be asked. Its client returns the reply's text or raises.

    ``name`` goes into the call log, and ``policy`` applies unless a job is given another.
    """

    name: str = "model"
    policy: CallPolicy = CallPolicy()

    @abstractmethod
    def connect(self) -> Client:
        """Open a client. This runs once per task, on a pickled copy of the model."""

    def prepare(self, items: DataFrame, attempts: int) -> DataFrame:
        """Optionally add a ``context`` column that serves each question's first ``attempts``."""
        return items


def _encode_text(text: Any) -> bytes | None:
    return None if text is None else str(text).encode(errors="replace")


def _attempt_call(client: Client, request: Request) -> dict[str, Any]:
    started = time.time_ns()
    try:
        response, error = client(request), None
    except Exception as failure:
        response, error = getattr(failure, "partial_reply", None), str(failure)
    ended = time.time_ns()
    return {
        "question_id": request.question_id,
        "prompt": request.prompt,
        "request_key": request.key,
        "response": _encode_text(response),
        "error": error and _encode_text(error).decode(),
        "called_at": started // 1000,
        "latency_ms": (ended - started) // 1_000_000,
        "logged_at": ended // 1000,
    }


def _build_request(row: dict[str, Any], model: str) -> Request:
    """A request before its first attempt in a pass. A later pass wants a new reply and key."""
    earlier = row.get("earlier_attempts", 0)
    key = hashlib.sha256(
        json.dumps([model, row["id"], row["prompt"], earlier]).encode()
    )
    for image in row["images"]:
        key.update(image["data"])
    sent = row["id"], row["prompt"], row["options"], row["images"]
    return Request(
        *sent, earlier, row.get("context"), row.get("question_content"), key.hexdigest()
    )


def _ask(
    client: Client, request: Request, policy: CallPolicy
) -> Iterator[dict[str, Any]]:
    """The attempts for one question. Only temporary errors are retried, with no wait at the end."""
    for attempt in range(1, policy.max_attempts + 1):
        call = _attempt_call(
            client, request._replace(attempt=request.attempt + attempt)
        )
        yield call | {"attempt": attempt}
        wait = seconds_before_retry(call["error"], attempt)
        if wait is None or attempt == policy.max_attempts:
            return
        policy.sleep(wait)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _REQUEST_BATCH_SIZE):
            yield batch.slice(start, _REQUEST_BATCH_SIZE)


def run_inference(
    requests: DataFrame,
    model: Model,
    policy: CallPolicy = CallPolicy(),
    run_id: int = 1,
    last_call_id: int = 0,
) -> DataFrame:
    """Ask the model about each request and return every attempt as a row of the call log.

    Every action on the result asks again, so store it once and work from the stored copy. Call
    ids lie above ``last_call_id``; tasks interleave theirs, so none is used twice.
    """
    stride = policy.tasks or _MAX_TASKS
    layout = to_arrow_schema(BANK_MODEL_CALLS)

    def ask_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = None
        call_id = last_call_id + 1 + TaskContext.get().partitionId()
        for batch in _split_batches(batches):
            calls = []
            for row in batch.to_pylist():
                client = client or model.connect()
                origin = {
                    "run_id": run_id,
                    "model": model.name,
                    "wording": row.get("wording"),
                }
                for call in _ask(client, _build_request(row, model.name), policy):
                    calls.append(call | origin | {"call_id": call_id})
                    call_id += stride
                policy.sleep(policy.pause)
            yield pa.RecordBatch.from_pylist(calls, layout)

    if policy.tasks:
        # Partitioning by id itself could be merged with an earlier join's and lose the count.
        requests = requests.repartition(policy.tasks, F.xxhash64("id"))
    return requests.mapInArrow(ask_all, BANK_MODEL_CALLS)
