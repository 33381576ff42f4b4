"""Check invariants and error bounds for jobs that return estimates, samples or predictions."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quizmill.operators import learning as learners
from quizmill.operators import sampling
from quizmill.operators.topics import discover_topics
from quizmill.plans import comparison, evaluation, learning, monitoring
from quizmill.sources.workspace import Workspace
from quizmill.vocabulary import DIFFICULTIES
from tests.plain import group_by
from tests.plain.bank import solved
from tests.plain.calls import log, votes
from tests.support import assert_same_rows, create_dataset_df, read_tables

PREDICTION_JOBS = (
    learning.predict_category,
    learning.predict_difficulty,
    learning.predict_wrong_answers,
    learning.discover_topics,
)


@pytest.fixture(params=["awkward_dir", "sample_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_question_estimates(spark, data_dir):
    question_ids = {}
    for c in read_tables(data_dir).model_calls:
        for key in (
            (m, d) for m in (c.model, None) for d in (c.called_at.date(), None)
        ):
            question_ids.setdefault(key, set()).add(c.question_id)
    rows = monitoring.approx_questions_called(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(list(question_ids))
    for row in rows:
        assert row.questions == pytest.approx(
            len(question_ids[row[:2]]), rel=0.05, abs=2
        )


def test_latency_quantiles(spark, data_dir):
    timed_calls = (c for c in log(read_tables(data_dir)) if c.latency_ms is not None)
    groups = group_by(timed_calls, lambda c: (c.model, c.error is not None))
    for row in monitoring.call_latency_quantiles(spark, data_dir).collect():
        latencies = np.array([c.latency_ms for c in groups.pop(row[:2])])
        assert row.calls == len(latencies)
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            assert value in latencies
            assert (
                np.mean(latencies < value) - 0.005
                <= quantile
                <= np.mean(latencies <= value) + 0.005
            )
    assert not groups


def test_calibration_converges_to_optimum(spark, data_dir):
    data = read_tables(data_dir)
    rows = comparison.calibrate_difficulty(spark, data_dir).collect()
    fitted = {row.model or row.question_id: row for row in rows}
    gradients = {key: -math.log(row.strength) for key, row in fitted.items()}
    votes_by_question = votes(data)
    outcomes = {key: [] for key in fitted}
    for q in (q for q in data.questions if q.correct_answer in ("A", "B", "C", "D")):
        for model, answer in votes_by_question.get(q.id, {}).items():
            is_correct = answer == q.correct_answer
            residual = is_correct - 1 / (
                1 + fitted[q.id].strength / fitted[model].strength
            )
            for key, sign in ((model, 1), (q.id, -1)):
                gradients[key] += sign * residual
                outcomes[key].append(is_correct)
    assert all(abs(gradient) < 1e-5 for gradient in gradients.values())
    assert [row[2:4] for row in rows] == [
        (len(group), sum(group)) for group in outcomes.values()
    ]


def test_intervals_match_reference_bootstrap(spark, data_dir):
    questions = [q for q in solved(read_tables(data_dir)) if q.paper_id is not None]
    groups = group_by(questions, lambda q: q.category) | group_by(
        questions, lambda q: None
    )
    for row in evaluation.accuracy_intervals(spark, data_dir).collect():
        papers = group_by(groups.pop(row.category), lambda q: q.paper_id).values()
        sizes, num_correct = np.array(
            [(len(p), sum(q.right for q in p)) for p in papers]
        ).T
        assert row[1:4] == pytest.approx(
            (len(sizes), sizes.sum(), 100 * num_correct.sum() / sizes.sum())
        )
        resamples = np.random.default_rng(0).integers(
            len(sizes), size=(50_000, len(sizes))
        )
        bounds = np.percentile(
            100 * num_correct[resamples].sum(1) / sizes[resamples].sum(1),
            [1, 5, 95, 99],
        )
        assert bounds[0] <= row.low <= bounds[1] and bounds[2] <= row.high <= bounds[3]
    assert not groups


def test_sample_covers_every_stratum(spark, data_dir):
    strata = group_by(
        solved(read_tables(data_dir)), lambda q: (q.category, q.level, q.right)
    )
    samples = group_by(
        evaluation.review_sample(spark, data_dir).collect(), lambda row: row[1:4]
    )
    assert samples.keys() == strata.keys()
    for key, rows in samples.items():
        size = len(strata[key])
        members = {(q.id, q.answer_explanation) for q in strata[key]}
        assert len(rows) == len({(r.id, r.answer_explanation) for r in rows} & members)
        assert len(rows) == min(size, 20) and {r[5:] for r in rows} == {
            (size, size / len(rows))
        }


@pytest.mark.parametrize("draw", [sampling.review_sample, sampling.accuracy_intervals])
def test_sampling_depends_on_seed_not_partitioning(spark, sample_dir, draw):
    questions_df = Workspace(spark, sample_dir).read("questions")
    baseline = draw(questions_df, seed=1).collect()
    assert set(draw(questions_df.repartition(5), seed=1).collect()) == set(baseline)
    assert set(draw(questions_df, seed=2).collect()) != set(baseline)


def held_out_gain(rows, labels, questions):
    """Return held-out accuracy minus that of a majority-class baseline fit on training labels."""
    held_out_ids = {
        q.id for q in questions if q.id in labels and (q.paper_id or 1) % 5 == 0
    }
    assert (
        len(rows) == len(questions)
        and {row.id for row in rows if row.held_out} == held_out_ids
    )
    majority_label = Counter(
        labels[n] for n in labels.keys() - held_out_ids
    ).most_common(1)[0][0]
    scored = [(row.predicted, labels[row.id]) for row in rows if row.held_out]
    return np.mean(
        [
            (predicted == label) - (majority_label == label)
            for predicted, label in scored
        ]
    )


def test_category_prediction_beats_majority_baseline(spark, sample_dir):
    data = read_tables(sample_dir)
    rows = learning.predict_category(spark, sample_dir).collect()
    assert (
        held_out_gain(rows, {q.id: q.category for q in solved(data)}, data.questions)
        >= 0.2
    )
    assert all(0.5 <= row.confidence <= 1 for row in rows)


def test_difficulty_prediction_beats_majority_baseline(spark, sample_dir):
    data = read_tables(sample_dir)
    rows = learning.predict_difficulty(spark, sample_dir).collect()
    labels = {q.id: q.level for q in solved(data) if q.level in DIFFICULTIES}
    assert held_out_gain(rows, labels, data.questions) >= 0.15


def test_wrong_answer_risk_meets_minimum_auc(spark, sample_dir):
    is_correct_by_id = {q.id: q.right for q in solved(read_tables(sample_dir))}
    rows = learning.predict_wrong_answers(spark, sample_dir).collect()
    assert len(rows) == len(is_correct_by_id) and all(
        0 <= row.risk <= 1 for row in rows
    )
    held_out = group_by(
        (row for row in rows if row.held_out), lambda row: is_correct_by_id[row.id]
    )
    risk_diffs = np.subtract.outer(
        *([row.risk for row in held_out[label]] for label in (False, True))
    )
    assert (np.sign(risk_diffs).mean() + 1) / 2 >= 0.62


def test_held_out_labels_do_not_leak_into_predictions(spark, awkward_dir):
    questions_df = Workspace(spark, awkward_dir).read("questions")
    relabelled_df = questions_df.withColumn(
        "category", F.expr("if(paper_id % 5 = 0, 'x', category)")
    )
    expected = learners.predict_category(questions_df).collect()
    assert_same_rows(learners.predict_category(relabelled_df), expected)


@pytest.mark.parametrize(
    ("answer", "expected"), [(None, (None, None)), ("A", ("Đại số", 1.0))]
)
def test_prediction_with_one_label_or_none(spark, answer, expected):
    rows = [
        {"id": 1, "question_content": "", "category": "Đại số", "ai_answer": answer}
    ]
    assert (
        learners.predict_category(create_dataset_df(spark, "questions", rows)).first()[
            2:
        ]
        == expected
    )


def test_topics_are_more_granular_than_categories(spark, sample_dir):
    questions = {q.id: q for q in read_tables(sample_dir).questions}
    rows = learning.discover_topics(spark, sample_dir).collect()
    topics = group_by(rows, lambda row: (row.topic, row.topic_size, row.terms))
    assert len(rows) == len(questions) and 10 <= len(topics) <= 20
    totals, majority_count = Counter(), 0
    for (_, size, terms), members in topics.items():
        members = [questions[row.id] for row in members]
        vocabulary = {
            word for q in members for word in q.question_content.lower().split()
        }
        assert (
            size == len(members) <= 0.4 * len(rows) and set(terms.split()) <= vocabulary
        )
        categories = Counter(q.category for q in members if q.ai_answer is not None)
        totals = totals + categories
        majority_count = majority_count + max(categories.values(), default=0)
    assert majority_count - max(totals.values()) >= 0.1 * totals.total()
    by_content = group_by(rows, lambda row: questions[row.id].question_content)
    assert all(len({row.topic for row in group}) == 1 for group in by_content.values())


@pytest.mark.parametrize(
    "contents", [["hàm"], ["", "", ""], ["hàm số", "hàm số", "mặt cầu"]]
)
def test_topic_discovery_with_few_distinct_texts(spark, contents):
    rows = (
        {"id": n, "question_content": content} for n, content in enumerate(contents)
    )
    topics_df = discover_topics(create_dataset_df(spark, "questions", rows))
    assert_same_rows(
        topics_df["id", "topic_size"], enumerate(map(contents.count, contents))
    )


@pytest.mark.parametrize("job", PREDICTION_JOBS)
def test_predictions_handle_edge_cases_and_empty_input(
    spark, awkward_dir, empty_dir, job
):
    data = read_tables(awkward_dir)
    rows = job(spark, awkward_dir).collect()
    expected = solved(data) if job is learning.predict_wrong_answers else data.questions
    assert sorted(row.id for row in rows) == [q.id for q in expected]
    assert all(None not in tuple(row) for row in rows)
    assert job(spark, empty_dir).collect() == []
