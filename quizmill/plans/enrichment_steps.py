"""Resumable steps shared by all jobs that run model inference."""

import math
from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizmill.adapters.offline import LongestOptionModel, ReplayModel
from quizmill.functions.retry import (
    RATE_LIMIT_ERRORS,
    contains_any,
    is_service_error,
    will_retry,
)
from quizmill.functions.wording import question_fingerprint
from quizmill.operators import replies, requests
from quizmill.operators.figures import explode_figure_links
from quizmill.operators.groups import hash_bucket
from quizmill.operators.inference import (
    CallPolicy,
    Model,
    ModelUnavailableError,
    run_inference,
)
from quizmill.schemas import DOUBLE, LONG, STRING, build_schema
from quizmill.sources.lookups import (
    prefilter_by_keys,
    force_shuffle_join,
    anti_join_keys,
    anti_join_ids,
)
from quizmill.sources.scratch import checkpoint, create_small_df, stage_as_parquet
from quizmill.sources.tables import TEXT_CODEC, Table
from quizmill.sources.workspace import Workspace
from quizmill.vocabulary import MODEL_COLUMNS

# One row per batch of calls: its request rate, attempt and throttle counts, and the adjusted rate.
CALL_RATES_SCHEMA = build_schema(
    model=STRING,
    last_call_id=LONG,
    rate=DOUBLE,
    attempts=LONG,
    throttled=LONG,
    next_rate=DOUBLE,
    step=DOUBLE,
)

# Offset for generated call and run ids, so they do not collide with ids from an input log.
GENERATED_IDS_START = 2**62


def get_reply_table(workspace: Workspace) -> Table:
    """Return the routed replies table, partitioned into ``outcome=update`` and ``outcome=failure``."""
    return workspace.table(
        "routed_replies", key=["call_id"], partition_by=["outcome"], codec=TEXT_CODEC
    )


def require_trial_mode(workspace: Workspace) -> None:
    """Raise outside trial mode, so a default offline model never writes answers to a real bank."""
    if not workspace.is_trial:
        raise ValueError(
            "name the model whose answers should be written into this bank"
        )


def create_replay_model(workspace: Workspace) -> Model:
    """Create an offline model that replays the input folder's call log."""
    require_trial_mode(workspace)
    return ReplayModel(workspace.delivered("model_calls"))


def create_baseline_model(workspace: Workspace) -> Model:
    """Create an offline model that picks the longest option."""
    require_trial_mode(workspace)
    return LongestOptionModel()


class RateController:
    """Adaptive rate limit for one model across all tasks, persisted in ``call_rates`` between runs."""

    def __init__(self, workspace: Workspace, model: str, policy: CallPolicy):
        self._model = model
        self._policy = policy
        self._log = workspace.table("call_rates")
        self._rate, self._step = policy.rate, 0.0
        if policy.rate and not self._log.is_new():
            adjusted_rates = self._log.read().filter(
                (F.col("model") == model) & (F.col("step") > 0)
            )
            for latest in adjusted_rates.orderBy(F.desc("last_call_id")).take(1):
                self._rate = min(latest.next_rate, policy.rate)
                self._step = latest.step

    @property
    def policy(self) -> CallPolicy:
        """The call policy for the next batch."""
        return replace(self._policy, rate=self._rate)

    def record(self, last_call_id: int, attempts: int, throttled: int) -> None:
        """Log a batch's metrics and adjust the rate based on its fraction of throttled calls."""
        if self._rate and attempts:
            next_state = self._policy.adjust(
                self._rate, self._step, throttled / attempts
            )
            log_row = (
                self._model,
                last_call_id,
                self._rate,
                attempts,
                throttled,
                *next_state,
            )
            self._log.append(
                create_small_df(self._log.spark, [log_row], CALL_RATES_SCHEMA)
            )
            self._rate, self._step = next_state


class EnrichmentRun:
    """Enrichment steps: call the model, log the raw replies, route them by outcome, and merge.

    Each step reads only the persisted output of the previous one. After an interruption at any
    point, the next run recovers the replies already paid for and submits only the remaining
    questions. Recovery reads the bank's call log and, with ``use_input_log``, the input folder's.
    """

    def __init__(
        self,
        workspace: Workspace,
        model: Model,
        policy: CallPolicy | None = None,
        use_input_log: bool = False,
    ):
        self.work = workspace
        self.model = model
        self.policy = policy or model.policy
        self._has_calls = not workspace.calls.is_new()
        self._may_have_unfiled = self._has_calls
        self._uses_input_log = use_input_log and workspace.data.has(
            "model_calls.parquet"
        )
        max_ids = (
            workspace.calls.highest("call_id", "run_id").first()
            if self._has_calls
            else (0, 0)
        )
        self._last_call_id, self._last_run_id = (
            max(max_id, GENERATED_IDS_START) for max_id in max_ids
        )
        self._rates = RateController(workspace, model.name, self.policy)
        self._unread_wave: DataFrame | None = None
        self._turned_away = 0

    def items(self) -> DataFrame:
        """Return work items for the currently pending questions."""
        return requests.build_work_items(
            self.work.questions.read(), self.work.papers.read()
        )

    def recover(self) -> None:
        """Merge logged replies that match the current text of pending questions."""
        if (recovered := self._recovered(self.items())) is not None:
            self.merge(recovered)

    def ask(self, prepared_items: DataFrame) -> DataFrame:
        """Submit each work item once, with retries, and return its final attempt as a routed reply.

        Figures are joined only at this point, so earlier steps do not carry the image bytes.
        """
        self._last_run_id += 1
        requests_df = requests.build_requests(
            prepared_items, self.work.figures(explode_figure_links(prepared_items))
        )
        num_tasks = self._rates.policy.tasks
        num_buckets = num_tasks and math.ceil(
            prepared_items.count() / self.policy.questions_per_task
        )
        if not num_tasks or num_buckets <= num_tasks:
            calls = self._store_wave(requests_df)
        else:
            for batch in self._waves(requests_df, num_buckets):
                self._store_wave(batch)
            calls = self.work.calls.read().filter(f"run_id = {self._last_run_id}")
        is_final_attempt = ~will_retry(
            F.col("error"), F.col("attempt"), self.policy.max_attempts
        )
        return (
            self._file(calls)
            .filter(is_final_attempt)
            .withColumn("id", F.col("question_id"))
        )

    def merge(self, enrichments: DataFrame) -> None:
        """Update the bank's questions with one usable reply per question ``id``."""
        self.work.questions.update(enrichments.select("id", *MODEL_COLUMNS))

    def run(
        self, retry_failed: bool = True, items: DataFrame | None = None
    ) -> DataFrame:
        """Recover logged replies, submit the remaining items, merge both, and return final attempts.

        Without ``retry_failed``, a question is not resubmitted until its text is revised. Calls
        rejected by the provider do not count, because they never reached the model. Pass already
        materialized work ``items`` to avoid rescanning the bank.
        """
        enrichments, final_attempts = self._replies(
            self.items() if items is None else items, retry_failed
        )
        self.merge(enrichments)
        return final_attempts

    def answer(self, questions: DataFrame, maybe_asked: bool) -> None:
        """Answer the pending questions among these stored rows without scanning the whole bank.

        Each version of a question's text is submitted once. The call log is searched only when
        ``maybe_asked`` indicates that some may have been submitted before.
        """
        items = requests.build_work_items(questions, self.work.papers.read())
        enrichments, _ = self._replies(
            items, retry_failed=False, search_log=maybe_asked
        )
        answered = questions.drop(*MODEL_COLUMNS).join(
            force_shuffle_join(enrichments), "id"
        )
        self.work.questions.upsert(answered)

    def resume(self) -> DataFrame:
        """Run enrichment and return each pending question's outcome: recovered, asked or failed."""
        items = checkpoint(self.items())
        final_attempts = self.run(items=items).select("id", "attempt")
        return (
            items.select("id")
            .join(self.work.questions.read(), "id")
            .join(final_attempts, "id", "left")
            .selectExpr(
                "id",
                """CASE WHEN attempt IS NULL THEN 'recovered' WHEN ai_answer IS NULL THEN 'failed'
                    ELSE 'asked' END AS outcome""",
                "ai_answer",
                "coalesce(attempt, 0) AS new_calls",
            )
        )

    def _replies(
        self, items: DataFrame, retry_failed: bool, search_log: bool = True
    ) -> tuple[DataFrame, DataFrame]:
        """Return at most one usable reply per work item, and the submitted items' final attempts."""
        recovered = self._recovered(items) if search_log else None
        if recovered is not None:
            items = anti_join_ids(
                items, recovered.filter("ai_answer IS NOT NULL").select("id")
            )
            if not retry_failed:
                accepted_calls = self.work.calls.read().filter(
                    ~is_service_error(F.col("error"))
                )
                attempted = accepted_calls.selectExpr("question_id AS id", "wording")
                items = items.select("*", question_fingerprint()).join(
                    attempted, ["id", "wording"], "left_anti"
                )
        final_attempts = self.ask(
            self.model.prepare(checkpoint(items), self.policy.max_attempts)
        )
        enrichments = final_attempts.filter(replies.IS_USABLE).select(
            "id", *MODEL_COLUMNS
        )
        if recovered is not None:
            enrichments = enrichments.unionByName(
                recovered.join(enrichments, "id", "left_anti")
            )
        return enrichments, final_attempts

    def _recovered(self, items: DataFrame) -> DataFrame | None:
        """Return logged replies matching each work item's current text, or None if there is no log.

        For a small set of items, only their calls are parsed. Otherwise the log is first reduced to
        one reply per question, to avoid shuffling raw replies by question.
        """
        workspace = self.work
        if self._may_have_unfiled:
            reply_table = get_reply_table(workspace)
            bank_calls = workspace.calls.read()
            self._file(
                anti_join_keys(bank_calls, reply_table.read()[["call_id"]])
                if reply_table.exists()
                else bank_calls
            )
            self._may_have_unfiled = False
        if not (self._has_calls or self._uses_input_log):
            return None
        pending_ids = checkpoint(items.select("id"))
        call_log = workspace.calls.read()
        if self._uses_input_log:
            call_log = workspace.kept_and_delivered("model_calls", for_parsing=True)
        calls = prefilter_by_keys(call_log, pending_ids.toDF("question_id"))
        routed = replies.route_replies(
            workspace.revisions.current(calls, set_aside=True)
        )
        enrichments = replies.to_enrichments(routed)
        return checkpoint(
            enrichments.join(pending_ids, "id").select("id", *MODEL_COLUMNS)
        )

    def _file(self, calls: DataFrame) -> DataFrame:
        return get_reply_table(self.work).append(
            replies.to_reply_records(replies.route_replies(calls))
        )

    def _waves(self, requests_df: DataFrame, num_buckets: int) -> Iterator[DataFrame]:
        """Yield request batches with one hash bucket per task, sized by the current rate limit."""
        buckets_per_partition = self.policy.tasks
        first_bucket = 0
        bucketed = requests_df.withColumn("lot", hash_bucket(["id"], num_buckets))
        staged = stage_as_parquet(
            bucketed.selectExpr("*", f"lot div {buckets_per_partition} AS part"),
            "requests",
            "part",
        )
        while first_bucket < num_buckets:
            last_bucket = first_bucket + self._rates.policy.tasks - 1
            pruned = staged.filter(
                F.col("part").between(
                    first_bucket // buckets_per_partition,
                    last_bucket // buckets_per_partition,
                )
            )
            yield pruned.filter(F.col("lot").between(first_bucket, last_bucket))
            first_bucket = last_bucket + 1

    def _store_wave(self, batch: DataFrame) -> DataFrame:
        self._read_wave()
        if self.policy.rate and self._turned_away >= self.policy.patience:
            raise ModelUnavailableError(
                f"{self.model.name} turned {self._turned_away} calls away"
            )
        calls = run_inference(
            batch, self.model, self._rates.policy, self._last_run_id, self._last_call_id
        )
        stored_calls = self._unread_wave = self.work.calls.append(calls)
        self._has_calls = True
        if self.policy.rate:
            self._read_wave()
        return stored_calls

    def _read_wave(self) -> None:
        """Record the last batch's max call id and error counts. Can be deferred without a rate limit."""
        if (batch := self._unread_wave) is not None:
            max_call_id, attempts, throttled, service_errors = batch.agg(
                F.max("call_id"),
                F.count("*"),
                F.count_if(contains_any(F.col("error"), RATE_LIMIT_ERRORS)),
                F.count_if(is_service_error(F.col("error"))),
            ).first()
            self._last_call_id, self._unread_wave = (
                max_call_id or self._last_call_id,
                None,
            )
            self._turned_away = (
                self._turned_away + attempts if service_errors == attempts else 0
            )
            self._rates.record(self._last_call_id, attempts, throttled)
