"""Tests for model inference and document converters. All replies, keys and files are synthetic."""

import io
import json
import sys
import urllib.error
from collections import Counter
from functools import partial
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from quizmill.adapters.converters import layout_converter
from quizmill.adapters.hosted import HostedModel
from quizmill.adapters.offline import ReplayModel
from quizmill.operators.conversion import Converted
from quizmill.operators.inference import (
    UNTHROTTLED,
    ModelCallError,
    CallPolicy,
    Model,
    Request,
    run_inference,
)
from quizmill.operators.requests import build_requests, build_work_items
from quizmill.plans import enrichment, preparation
from quizmill.sources.workspace import Workspace
from tests.plain import calls as plain
from tests.support import (
    assert_same_rows,
    append_log_line,
    count_log_lines,
    read_tables,
    crash_at_write,
    read_bank_table,
    write_tables,
)

PAPER = {"id": 1, "academic_year": "2031", "code": "101"}


class ScriptedModel(Model):
    """Fake model that raises the errors listed in ``options``, one per attempt, then succeeds."""

    def connect(self):
        def call_model(request):
            errors = json.loads(request.options)
            if request.attempt <= len(errors):
                raise OSError(errors[request.attempt - 1])
            image_contents = [bytes(image["data"]).decode() for image in request.images]
            return json.dumps(
                {"correct_answer": "A", "answer_explanation": " ".join(image_contents)}
            )

        return call_model


def write_scripted_bank(folder, *error_sequences, **overrides):
    questions = [
        {"id": n, "paper_id": 1, "question_content": "x", "options": json.dumps(errors)}
        | overrides
        for n, errors in enumerate(error_sequences)
    ]
    figures = [PAPER | {"name": name, "content": name.encode()} for name in ("a", "b")]
    return write_tables(
        folder, exam_papers=[PAPER], questions=questions, figures=figures
    )


def test_sleeps_between_retries_and_after_each_question(spark, tmp_path):
    data_dir = write_scripted_bank(
        tmp_path, ["429", "503"], ["429 retry in 1s"] * 3, ["400"]
    )
    policy = CallPolicy(sleep=partial(append_log_line, tmp_path / "waits"))
    result = enrichment.enrich_pending_questions(
        spark, data_dir, None, ScriptedModel(), policy
    )
    assert_same_rows(
        result.select("id", "attempts", "status"),
        [(0, 3, "answered"), (1, 3, "call_error"), (2, 1, "call_error")],
    )
    delay_counts = Counter(map(float, (tmp_path / "waits").read_text().split()))
    assert delay_counts == {10: 3, 60: 1, 240: 1, 3: 2}


def test_requests_include_figures_in_link_order_and_omit_answer_key(
    spark, tmp_path, bank_dir
):
    data_dir = write_scripted_bank(
        tmp_path, [], image_urls='["b", "x", "a", "b"]', correct_answer="§"
    )
    enrichment.enrich_pending_questions(
        spark, data_dir, bank_dir, ScriptedModel(), UNTHROTTLED
    )
    question = read_bank_table(spark, bank_dir, "questions").first()
    assert (question.answer_explanation, question.correct_answer) == ("b a b", "§")
    assert "hình vẽ đính kèm" in question.prompt and "§" not in question.prompt


def test_resume_does_not_repeat_persisted_successful_calls(spark, tmp_path, bank_dir):
    data_dir = write_scripted_bank(tmp_path, *[[]] * 29, ["400"])
    policy = CallPolicy(rate=0.3, questions_per_task=3, sleep=UNTHROTTLED.sleep)
    run = partial(
        enrichment.resume_enrichment, spark, data_dir, bank_dir, ScriptedModel(), policy
    )
    with crash_at_write("model_calls", write=3):
        run()
    num_stored = (
        read_bank_table(spark, bank_dir, "model_calls").filter("error IS NULL").count()
    )
    outcomes = Counter(row.outcome for row in run().collect())
    assert 0 < num_stored < 29 and outcomes == {
        "recovered": num_stored,
        "asked": 29 - num_stored,
        "failed": 1,
    }
    assert run().collect() == [(29, "failed", None, 1)]
    calls = read_bank_table(spark, bank_dir, "model_calls").collect()
    assert sorted(call.question_id for call in calls if call.response) == list(
        range(29)
    )
    assert len({call.call_id for call in calls}) == len(calls)


def test_default_policy_splits_rate_limit_across_tasks(spark, tmp_path, bank_dir):
    data_dir = write_scripted_bank(tmp_path, *[[]] * 1000)

    def record_delay(seconds):
        append_log_line(tmp_path / f"waits-{TaskContext.get().partitionId()}", seconds)

    policy = CallPolicy(sleep=record_delay)
    enrichment.enrich_pending_questions(
        spark, data_dir, bank_dir, ScriptedModel(), policy
    )
    task_delays = [
        list(map(float, file.read_text().split())) for file in tmp_path.glob("waits-*")
    ]
    assert (
        len(task_delays) == 50
        and sum(len(delays) / sum(delays) for delays in task_delays) <= policy.rate
    )
    assert len(list(Path(bank_dir, "model_calls").glob("commit=*"))) == 1


@pytest.mark.parametrize("rate", [0.01, 0.1, 0.25, 5, 1234.5])
def test_task_throughput_scales_with_rate_limit_without_exceeding_it(rate):
    policy = CallPolicy(rate)
    assert rate / 2 < policy.tasks / policy.pause <= rate


class ConnectionLimitedProvider(Model):
    """Fake provider that serves the first ``connections`` partitions and throttles the rest."""

    def __init__(self, connections):
        self.connections = connections

    def connect(self):
        def call_model(request):
            if TaskContext.get().partitionId() >= self.connections:
                raise OSError("429")
            return '{"correct_answer": "A"}'

        return call_model


def test_rate_backs_off_when_throttled_and_recovers_in_later_runs(
    spark, tmp_path, bank_dir
):
    policy = CallPolicy(
        1.6, questions_per_task=20, sleep=UNTHROTTLED.sleep, recovery_waves=1
    )
    data_dir = write_scripted_bank(tmp_path, *[[]] * 600)
    run = partial(enrichment.resume_enrichment, spark, data_dir, bank_dir)
    run(ConnectionLimitedProvider(2), policy)
    assert (
        run(ConnectionLimitedProvider(99), policy)
        .filter("outcome != 'asked'")
        .isEmpty()
    )
    batches = (
        read_bank_table(spark, bank_dir, "call_rates").sort("last_call_id").collect()
    )
    assert [batch.rate for batch in batches] == pytest.approx(
        [1.6, 0.8, 0.4, 0.2, 0.4, 0.6, 0.8, 1.0]
    )
    throttle_ratios = [batch.throttled / batch.attempts for batch in batches]
    assert (
        throttle_ratios[0]
        > throttle_ratios[1]
        > throttle_ratios[2]
        > 0
        == max(throttle_ratios[3:])
    )
    answered = read_bank_table(spark, bank_dir, "model_calls").filter("error IS NULL")
    assert_same_rows(answered[["question_id"]], [(n,) for n in range(600)])


def test_adjusted_rate_stays_within_bounds():
    policy = CallPolicy(rate=4)
    assert policy.adjust(4, 0, 0.02) == (4, 0) and policy.adjust(3.9, 0.25, 0) == (
        4,
        0.25,
    )
    assert (
        policy.adjust(4, 0, 0.03) == (2, 0.25)
        and policy.adjust(0.02, 1, 1)[0] == 1 / 60
    )


def test_rerun_task_sends_same_idempotency_keys(spark, tmp_path):
    class KeyLoggingModel(ScriptedModel):
        def connect(self):
            call_model = ScriptedModel().connect()
            return lambda request: append_log_line(
                tmp_path / "keys", request.key
            ) or call_model(request)

    workspace = Workspace(
        spark, write_scripted_bank(tmp_path, [], ["503"], [], image_urls='["a"]')
    )
    requests = build_requests(
        build_work_items(workspace.read("questions"), workspace.papers.read()),
        workspace.figures(),
    )
    first_run, rerun = (
        run_inference(requests.repartition(n), KeyLoggingModel(), UNTHROTTLED).collect()
        for n in (1, 3)
    )
    assert count_log_lines(tmp_path / "keys") == Counter(
        call.request_key for call in first_run + rerun
    )
    assert sorted(count_log_lines(tmp_path / "keys").values()) == [2, 2, 4]
    for expr in (
        "'other' AS prompt",
        "slice(images, 1, 0) AS images",
        "3 AS earlier_attempts",
    ):
        run_inference(
            requests.withColumn(expr.split()[-1], F.expr(expr)),
            KeyLoggingModel(),
            UNTHROTTLED,
        ).collect()
    assert len(count_log_lines(tmp_path / "keys")) == 12


def test_drain_backlog_persists_answers_and_pending_questions(
    spark, awkward_dir, bank_dir, monkeypatch
):
    monkeypatch.setattr(enrichment, "_PASSES_PREPARED", 2)
    expected_passes = plain.drain_backlog(read_tables(awkward_dir))
    model = ReplayModel(spark.read.parquet(f"{awkward_dir}/model_calls.parquet"))
    assert_same_rows(
        enrichment.drain_backlog(spark, awkward_dir, bank_dir, model), expected_passes
    )
    pending = read_bank_table(spark, bank_dir, "left_pending").select("id").collect()
    assert len(expected_passes) > 2 and len(pending) == expected_passes[-1][-1]
    assert_same_rows(
        enrichment.build_model_requests(spark, awkward_dir, bank_dir)[["id"]], pending
    )


def test_hosted_model_posts_prompt_figures_and_key(monkeypatch):
    monkeypatch.setenv("QUIZMILL_API_KEY", "made-up")
    mock_send = MagicMock(
        return_value=io.BytesIO(b'{"choices": [{"message": {"content": "{}"}}]}')
    )
    call_model = HostedModel(
        "https://models.invalid/chat", "solver", send=mock_send
    ).connect()
    figures = [{"mime_type": "image/png", "data": b"1"}]
    assert call_model(Request(1, "đề", None, figures, 1, key="once")) == "{}"
    http_request = mock_send.call_args.args[0]
    text, image = json.loads(http_request.data)["messages"][0]["content"]
    assert (text["text"], image["image_url"]["url"]) == (
        "đề",
        "data:image/png;base64,MQ==",
    )
    assert http_request.headers["Authorization"] == "Bearer made-up"
    assert http_request.get_header("Idempotency-key") == "once"
    mock_send.return_value = io.BytesIO(b"<html>")
    with pytest.raises(ModelCallError, match="no completion"):
        call_model(Request(1, "đề", None, [], 1))


def raise_rate_limit_error(post, timeout):
    raise urllib.error.HTTPError(
        post.full_url, 429, "Busy", {"Retry-After": "7"}, io.BytesIO(b"!")
    )


def test_hosted_model_honors_retry_after_header(spark, tmp_path):
    model = HostedModel(
        "https://models.invalid/chat", "solver", send=raise_rate_limit_error
    )
    policy = CallPolicy(sleep=partial(append_log_line, tmp_path / "waits"))
    enrichment.enrich_pending_questions(
        spark, write_scripted_bank(tmp_path, []), None, model, policy
    )
    assert (tmp_path / "waits").read_text().split() == ["9.0", "9.0", "10"]


def stub_converter(content):
    if content == b"torn":
        raise ValueError("unreadable scan")
    return Converted("![](1.png)", {"1.png": content})


def test_pdf_conversion_stores_figures_and_retries_only_failures(
    spark, tmp_path, bank_dir
):
    contents = {"a.pdf": b"fine", "b.pdf": b"torn", "c.txt": b"fine"}
    files = [
        {"path": path, "length": 4, "content": data} for path, data in contents.items()
    ]
    data_dir = write_tables(tmp_path, source_files=files)
    run = partial(
        preparation.convert_scanned_pdfs,
        spark,
        data_dir,
        bank_dir,
        lambda: stub_converter,
    )
    assert (run().count(), run().count()) == (3, 2)
    assert sorted(
        read_bank_table(spark, bank_dir, "converted")[
            "path", "error", "figures"
        ].collect()
    ) == [
        ("a.pdf", None, {"1.png": b"fine"}),
        ("b.pdf", "ValueError: unreadable scan", None),
        ("c.txt", "not a .pdf file", None),
    ]


def test_layout_converter_loads_its_models_once(monkeypatch):
    mock_marker, figure = MagicMock(), MagicMock()
    figure.save.side_effect = lambda buffer, format: buffer.write(format.encode())
    mock_marker.output.text_from_rendered.return_value = (
        "text",
        "md",
        {"1.png": figure},
    )
    monkeypatch.setitem(sys.modules, "marker", mock_marker)
    monkeypatch.setitem(sys.modules, "marker.converters", mock_marker.converters)
    convert = layout_converter()
    assert convert(b"1") == convert(b"2") == ("text", {"1.png": b"PNG"})
    mock_marker.models.create_model_dict.assert_called_once()
