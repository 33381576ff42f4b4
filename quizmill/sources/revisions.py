"""Prevent replies to an earlier version of a question from being applied to the current version.

Timestamps are not reliable enough for this. A call is outdated for one of three reasons:

- 'other_wording': the bank made the call and logged it with another version's fingerprint.
- 'logged_before': the call was already in an input log when the question was revised.
- 'replaced_prompt': the call reached an input log later, but its prompt matches a replaced version.

A late-arriving call in an input log with no prompt is indistinguishable from a new call, so it is
treated as current.
"""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizmill.functions.binding import project_once
from quizmill.functions.wording import prompt_match_score, question_fingerprint
from quizmill.operators.groups import union_all, join_aggregate
from quizmill.schemas import MODEL_CALLS
from quizmill.sources.folders import Folder
from quizmill.sources.lookups import (
    broadcast_if_small,
    join_stored,
    force_shuffle_join,
    only,
    anti_join_keys,
)
from quizmill.sources.scratch import checkpoint, create_small_df
from quizmill.sources.tables import Table
from quizmill.vocabulary import MODEL_COLUMNS

_LOCATION = "location"
_CALL_KEY_COLUMNS = ["question_id", "call_key"]

# Columns specific to one version of a question, which are archived and restored with it.
_VERSION_COLUMNS = ["question_content", "options", "image_urls", *MODEL_COLUMNS]


def call_key() -> Column:
    """Hash a call into a key, since ids repeat across logs and a log may be in several folders."""
    return F.xxhash64(*MODEL_CALLS.names).alias("call_key")


def _select_call_identifiers(calls_df: DataFrame) -> DataFrame:
    """Select only the call identifiers. Spark would push a lookup join below a plain ``select``."""
    id_columns = {name: F.col(name) for name in ("question_id", "call_id")}
    return calls_df.select(project_once(**id_columns, call_key=call_key()))


class RevisionHistory:
    """Track a bank's ``replaced_wordings``, ``superseded_calls`` and registered input logs."""

    def __init__(self, bank: Folder):
        self._spark = bank.spark
        self._input_logs = Folder(bank.spark, bank / "input_logs")
        self._questions = Table(bank.spark, bank / "questions")
        self._replaced = Table(
            bank.spark, bank / "replaced_wordings", ["id", "wording"]
        )
        self._superseded = Table(bank.spark, bank / "superseded_calls")
        self._set_aside = Table(bank.spark, bank / "outdated_replies")

    def watch_log(self, data_dir: str) -> None:
        """Register a folder with ``model_calls``, since revisions may come from another folder."""
        entry_path = f"{hashlib.sha256(data_dir.encode()).hexdigest()[:24]}/{_LOCATION}"
        if not self._input_logs.has(entry_path):
            self._input_logs.write_text(entry_path, data_dir)

    def supersede(self, ids_df: DataFrame, stored_df: DataFrame) -> None:
        """Archive the stored versions of these questions and mark their logged calls superseded.

        Call this before writing the new versions.
        """
        # Exclude new questions: they have nothing to archive and could exceed the broadcast limit.
        existing_ids_df = checkpoint(only(stored_df.select("id"), ids_df))
        self._replaced.upsert(
            only(stored_df, existing_ids_df).select(
                "id", question_fingerprint(), *_VERSION_COLUMNS
            )
        )
        self._superseded.append(
            only(_select_call_identifiers(self._logged()), ids_df.toDF("question_id"))
        )

    def restore(self, revised_df: DataFrame) -> DataFrame:
        """Restore the archived column values of questions that revert to an earlier version.

        These questions are flagged in the ``returned`` column.
        """
        if self._replaced.is_new():
            return revised_df.withColumn("returned", F.lit(False))
        join_keys = ["id", "wording"]
        archived_df = self._replaced.read().select(
            *join_keys, F.struct(*_VERSION_COLUMNS).alias("earlier")
        )
        joined_df = join_stored(
            revised_df.select("*", question_fingerprint()),
            archived_df,
            join_keys,
            "left",
        )
        restore_exprs = {
            name: F.expr(f"if(earlier IS NULL, {name}, earlier.{name})")
            for name in _VERSION_COLUMNS
        }
        is_reverted = F.isnotnull("earlier").alias("returned")
        return joined_df.withColumns(restore_exprs).select(
            *revised_df.columns, is_reverted
        )

    def current(self, calls_df: DataFrame, set_aside: bool = False) -> DataFrame:
        """Filter out outdated calls. With ``set_aside``, quarantine them in ``outdated_replies``.

        Calls for revised questions are selected in one pass, and only those are checked. No other
        raw replies are shuffled unless those questions or calls exceed the broadcast limit.
        """
        if self._superseded.is_new():
            return calls_df
        keyed_df = calls_df.select("*", call_key())
        revised_ids_df = union_all(
            self._replaced.read().selectExpr("id AS question_id"),
            self._superseded.read().select("question_id"),
        )
        candidates_df = checkpoint(
            only(keyed_df, checkpoint(revised_ids_df.distinct()))
        )
        outdated_df = checkpoint(self._outdated(candidates_df))
        if set_aside:
            self._list(candidates_df, outdated_df)
        return anti_join_keys(keyed_df, outdated_df.drop("reason")).select(
            *calls_df.columns
        )

    def standing(self, answers_df: DataFrame) -> DataFrame:
        """Drop merged answers whose call was superseded, by question ``id`` and ``call_key``."""
        if self._superseded.is_new():
            return answers_df
        return anti_join_keys(
            answers_df,
            self._superseded.read().selectExpr("question_id AS id", "call_key"),
        )

    def _outdated(self, calls_df: DataFrame) -> DataFrame:
        """Return one row per outdated call, with its question_id, call_key and ``reason``.

        'logged_before' takes precedence, so versions are only compared for questions with later
        calls.
        """
        superseded_df = self._superseded.read().select(_CALL_KEY_COLUMNS)
        superseded_df = broadcast_if_small(superseded_df, superseded_df.count())
        calls_by_reason = {
            "logged_before": calls_df.join(
                superseded_df, _CALL_KEY_COLUMNS, "left_semi"
            )
        }
        later_df = calls_df.join(
            superseded_df, _CALL_KEY_COLUMNS, "left_anti"
        ).selectExpr("question_id AS id")
        if not (question_ids_df := checkpoint(later_df.distinct())).isEmpty():
            calls_by_reason |= self._about_other_versions(calls_df, question_ids_df)
        labeled_dfs = (
            df.select(*_CALL_KEY_COLUMNS, F.lit(reason).alias("why"))
            for reason, df in calls_by_reason.items()
        )
        return (
            union_all(*labeled_dfs)
            .groupBy(_CALL_KEY_COLUMNS)
            .agg(F.min("why").alias("reason"))
        )

    def _about_other_versions(
        self, calls_df: DataFrame, ids_df: DataFrame
    ) -> dict[str, DataFrame]:
        """Return the calls that refer to non-current versions of these questions, by reason."""
        revised_ids_df = checkpoint(
            only(self._replaced.read(), ids_df).select("id").distinct()
        )
        current_df = only(self._questions.read(), revised_ids_df).select(
            "id", question_fingerprint(), *_VERSION_COLUMNS[:2]
        )
        versions_df = union_all(
            checkpoint(current_df).withColumn("is_present", F.lit(True)),
            self._replaced.read().select(
                *current_df.columns, F.lit(False).alias("is_present")
            ),
        ).withColumnRenamed("id", "question_id")
        if "wording" not in calls_df.columns:
            calls_df = calls_df.withColumn("wording", F.lit(None).cast("long"))
        candidates_df = only(calls_df, revised_ids_df.toDF("question_id")).select(
            *_CALL_KEY_COLUMNS, "wording", "prompt"
        )
        internal_calls_df = candidates_df.filter("wording IS NOT NULL")
        external_calls_df = candidates_df.filter(
            "wording IS NULL AND prompt IS NOT NULL"
        )
        return {
            "other_wording": internal_calls_df.join(
                versions_df.filter("is_present"),
                ["question_id", "wording"],
                "left_anti",
            ),
            "replaced_prompt": _filter_stale_prompt_calls(
                external_calls_df, versions_df.drop("wording")
            ),
        }

    def _list(self, calls_df: DataFrame, outdated_df: DataFrame) -> None:
        if not self._set_aside.is_new():
            outdated_df = outdated_df.join(
                self._set_aside.read(), _CALL_KEY_COLUMNS, "left_anti"
            )
        if not outdated_df.isEmpty():
            deduplicated_df = only(
                calls_df, outdated_df.select(_CALL_KEY_COLUMNS)
            ).dropDuplicates(_CALL_KEY_COLUMNS)
            quarantined_df = deduplicated_df.join(
                force_shuffle_join(outdated_df), _CALL_KEY_COLUMNS
            )
            self._set_aside.append(
                quarantined_df.select(*MODEL_CALLS.names, "call_key", "reason")
            )

    def _logged(self) -> DataFrame:
        calls_df = create_small_df(self._spark, [], MODEL_CALLS)
        filename = "model_calls.parquet"
        for name in self._input_logs.marked(_LOCATION):
            folder = Folder(
                self._spark, self._input_logs.read_text(f"{name}/{_LOCATION}")
            )
            if folder.has(filename):
                calls_df = calls_df.union(
                    self._spark.read.schema(MODEL_CALLS).parquet(folder / filename)
                )
        return calls_df


def _filter_stale_prompt_calls(
    calls_df: DataFrame, versions_df: DataFrame
) -> DataFrame:
    """Return calls whose prompt matches a replaced question version better than the current one.

    Repeated calls for a question share the same prompt, so prompts are deduplicated before scoring.
    """
    match_score = prompt_match_score(
        F.col("prompt"), F.col("question_content"), F.col("options")
    )
    key_columns = ["question_id", F.xxhash64("prompt").alias("prompt_key")]
    stale_prompts_df = (
        calls_df.select("question_id", "prompt")
        .distinct()
        .join(force_shuffle_join(versions_df), "question_id")
        .select(*key_columns, match_score.alias("evidence"), "is_present")
        .groupBy("question_id", "prompt_key")
        .agg(F.expr("max(struct(evidence, is_present)).is_present AS is_present"))
        .filter("NOT is_present")
    )
    return join_aggregate(
        calls_df.select(*key_columns, "call_key"),
        stale_prompts_df,
        ["question_id", "prompt_key"],
    )
