"""Fit weighted consensus and Rasch models to votes.

Questions with the same vote pattern are interchangeable in both fits, so votes are first aggregated
into pattern counts. The number of patterns depends on the number of models rather than questions,
and the iterations never rescan the questions.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizmill.operators.groups import join_aggregate
from quizmill.operators.votes import build_ballots, build_ballots_with_keys
from quizmill.sources.scratch import checkpoint, checkpoint_with_metrics
from quizmill.vocabulary import ANSWER_LETTERS

# Up to this many cells (patterns x models), iterate on the driver to avoid Spark job overhead.
MAX_LOCAL_CELLS = 200_000

TIE_MARGIN = 1e-9
_TOLERANCE = 1e-6
_MAX_STEPS = 200
_BISECTION_STEPS = 60


class _VotePatterns:
    """Vote pattern counts, each with a ``models`` array, checkpointed for repeated aggregation."""

    def __init__(self, patterns: DataFrame, models: list[str], max_local_cells: int):
        self.models = models
        self.rows, metrics = checkpoint_with_metrics(patterns, count=F.count("*"))
        fits_on_driver = 0 < metrics["count"] * len(models) <= max_local_cells
        self._batches = (
            self.rows.toArrow().combine_chunks().to_batches()
            if fits_on_driver
            else None
        )

    def map(
        self, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply a function to every batch of patterns."""
        if self._batches is None:
            return self.rows.mapInArrow(lambda batches: map(func, batches), schema)
        results = pa.Table.from_batches(map(func, self._batches))
        return self.rows.sparkSession.createDataFrame(results, schema)

    def total(self, func: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
        """Sum ``func`` over all batches. It must return a matrix with one column per model."""
        if self._batches is not None:
            return sum(map(func, self._batches))

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            values = np.ravel(sum(map(func, batches), 0.0))
            yield pa.record_batch({"cell": np.arange(len(values)), "value": values})

        partial_sums = self.rows.mapInArrow(sum_partition, "cell long, value double")
        sums = (
            partial_sums.groupBy("cell")
            .agg(F.sum("value").alias("value"))
            .toArrow()
            .sort_by("cell")
        )
        return sums["value"].to_numpy().reshape(-1, len(self.models))


def _build_vote_matrix(
    batch: pa.RecordBatch, models: list[str], values: np.ndarray | int
) -> np.ndarray:
    """Build a patterns-by-models matrix with ``values`` where a model voted and 0 elsewhere."""
    model_indexes = pc.index_in(batch["models"].flatten(), pa.array(models)).to_numpy()
    pattern_indexes = np.repeat(
        np.arange(len(batch)), batch["models"].value_lengths().to_numpy()
    )
    matrix = np.zeros((len(batch), len(models)))
    matrix[pattern_indexes, model_indexes] = values
    return matrix


def _sum_vote_shares(
    models: list[str], weights: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    """Return each model's summed vote shares and vote count on questions with multiple voters."""
    answer_codes = (
        pc.index_in(batch["answers"].flatten(), pa.array(ANSWER_LETTERS)).to_numpy() + 1
    )
    choices = _build_vote_matrix(batch, models, answer_codes)
    vote_mask = choices > 0
    support = sum(
        (choices == n) * ((choices == n) @ weights)[:, None]
        for n in np.unique(answer_codes)
    )
    question_counts = batch["count"].to_numpy() * (vote_mask.sum(axis=1) > 1)
    return np.stack(
        [question_counts / (vote_mask @ weights) @ support, question_counts @ vote_mask]
    )


def _compute_weighted_answers(
    ballots: DataFrame, models: list[str], weights: np.ndarray
) -> DataFrame:
    weight_by_model = F.map_from_arrays(
        F.lit(models).cast("array<string>"),
        F.lit(weights.tolist()).cast("array<double>"),
    )
    support_sql = ", ".join(
        f"aggregate(votes, 0D, (sum, vote) -> sum + if(vote.answers = '{letter}', vote.weights, 0))"
        for letter in ANSWER_LETTERS
    )
    is_max_share_sql = (
        f"transform(shares, share -> share >= array_max(shares) - {TIE_MARGIN})"
    )
    return (
        ballots.withColumn(
            "weights", F.transform("models", lambda model: weight_by_model[model])
        )
        .selectExpr(
            "question_id",
            "arrays_zip(answers, weights) AS votes",
            "aggregate(weights, 0D, (sum, weight) -> sum + weight) AS total",
        )
        .selectExpr(
            "*",
            f"transform(array({support_sql}), support -> support / total) AS shares",
        )
        .selectExpr("*", f"int(array_position({is_max_share_sql}, true)) AS winner")
        .selectExpr(
            "question_id",
            f"substr('{''.join(ANSWER_LETTERS)}', winner, 1) AS answer",
            "element_at(shares, winner) AS confidence",
            "bigint(size(votes)) AS voters",
        )
    )


def weighted_consensus(
    votes: DataFrame, iterations: int = 10, max_local_cells: int = MAX_LOCAL_CELLS
) -> DataFrame:
    """Return each question's consensus answer, weighting models by their agreement with others.

    An answer's share is its voters' fraction of the total weight on the question. Each iteration
    sets a model's weight to the mean share of its votes on questions with at least two voters.
    """
    pattern_exprs = ["ballot.model AS models", "ballot.answer AS answers"]
    ballots = checkpoint(build_ballots(votes).selectExpr("question_id", *pattern_exprs))
    models = sorted(
        row[0] for row in ballots.selectExpr("explode(models)").distinct().collect()
    )
    weights = np.ones(len(models))
    patterns = _VotePatterns(
        ballots.groupBy("models", "answers").count(), models, max_local_cells
    )
    for _ in range(iterations if models else 0):
        share_sums, vote_counts = patterns.total(
            partial(_sum_vote_shares, models, weights)
        )
        weights = np.where(
            vote_counts > 0, share_sums / np.maximum(vote_counts, 1), weights
        )
    return _compute_weighted_answers(ballots, models, weights)


def _fit_difficulties(
    models: list[str], abilities: np.ndarray, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pattern's optimal difficulty given the abilities, and each vote's P(correct)."""
    vote_mask = _build_vote_matrix(batch, models, 1)
    correct_counts = batch["correct"].to_numpy()
    low = -correct_counts
    high = vote_mask.sum(axis=1) - correct_counts
    for _ in range(_BISECTION_STEPS):
        difficulty = (low + high) / 2
        p_correct = vote_mask * (1 + np.tanh((abilities - difficulty[:, None]) / 2)) / 2
        is_too_low = p_correct.sum(axis=1) - correct_counts > difficulty
        low = np.where(is_too_low, difficulty, low)
        high = np.where(is_too_low, high, difficulty)
    return difficulty, p_correct


def _compute_newton_terms(
    models: list[str], abilities: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    """Stack the expected correct votes per model on their Jacobian with respect to the abilities."""
    _, p_correct = _fit_difficulties(models, abilities, batch)
    question_counts = batch["count"].to_numpy()
    variance = p_correct * (1 - p_correct)
    schur_correction = (
        variance.T * (question_counts / (1 + variance.sum(axis=1)))
    ) @ variance
    return np.vstack(
        [
            question_counts @ p_correct,
            np.diag(question_counts @ variance) - schur_correction,
        ]
    )


def _compute_strengths(
    models: list[str], abilities: np.ndarray, batch: pa.RecordBatch
) -> pa.RecordBatch:
    strength = pa.array(np.exp(_fit_difficulties(models, abilities, batch)[0]))
    return batch.select(["models", "correct"]).append_column("strength", strength)


def _fit_abilities(patterns: _VotePatterns, correct_counts: np.ndarray) -> np.ndarray:
    """Fit abilities with damped Newton steps, profiling out the difficulties at each step."""
    abilities = np.zeros(len(correct_counts))
    for _ in range(_MAX_STEPS):
        terms = patterns.total(
            partial(_compute_newton_terms, patterns.models, abilities)
        )
        step = np.linalg.solve(
            terms[1:] + np.eye(len(correct_counts)),
            correct_counts - terms[0] - abilities,
        )
        step_norm = np.abs(step).max()
        abilities = abilities + step / max(step_norm, 1)
        if step_norm < _TOLERANCE:
            return abilities
    raise RuntimeError(f"abilities did not settle within {_MAX_STEPS} steps")


def fit_rasch_model(
    votes: DataFrame, questions: DataFrame, max_local_cells: int = MAX_LOCAL_CELLS
) -> DataFrame:
    """Fit a Rasch model with standard normal priors, returning a row per model and per question.

    A vote is correct with probability ``1 / (1 + exp(difficulty - ability))``. ``strength`` is the
    exponential of a model's ability or a question's difficulty at the posterior mode.
    """
    graded = checkpoint(
        build_ballots_with_keys(
            votes, questions.filter(F.col("correct_answer").isin(*ANSWER_LETTERS))
        )
        .selectExpr(
            "question_id",
            "ballot.model AS models",
            "transform(ballot, vote -> vote.answer = correct_answer) AS marks",
            "bigint(size(ballot)) AS votes",
        )
        .selectExpr("*", "bigint(size(array_remove(marks, false))) AS correct")
    )
    per_model = (
        graded.selectExpr("inline(arrays_zip(models, marks))")
        .groupBy(F.col("models").alias("model"))
        .agg(F.count("*").alias("votes"), F.expr("count_if(marks) AS correct"))
        .toArrow()
        .sort_by("model")
    )
    models = per_model["model"].to_pylist()
    patterns = _VotePatterns(
        graded.groupBy("models", "correct").count(), models, max_local_cells
    )
    abilities = (
        _fit_abilities(patterns, per_model["correct"].to_numpy())
        if models
        else np.zeros(0)
    )

    schema = "models array<string>, correct long, strength double"
    strengths = patterns.map(partial(_compute_strengths, models, abilities), schema)
    question_rows = join_aggregate(graded, strengths, ["models", "correct"]).selectExpr(
        "string(NULL) AS model", "question_id", "votes", "correct", "strength"
    )
    model_rows = votes.sparkSession.createDataFrame(
        per_model.append_column("strength", pa.array(np.exp(abilities)))
    )
    return question_rows.unionByName(model_rows, allowMissingColumns=True)
