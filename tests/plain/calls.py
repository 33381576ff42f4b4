"""Reference implementations for response parsing, enrichment and call log analytics."""

from collections import Counter
from datetime import timedelta
from functools import cache
from itertools import combinations
from types import SimpleNamespace

from tests.plain import group_by, is_correct, deduplicate, ratio
from tests.plain.documents import longest
from tests.plain.text import (
    DIGITS,
    WHITESPACE,
    normalize_category,
    compact,
    skip_chars,
    parse_stored_options,
    parse_strict_json,
    exceeds_text_limit,
)

REPLY_KEYS = ("correct_answer", "answer_explanation", "difficulty_level", "category")


def payload(response):
    if len(parts := response.split("```")) > 2:
        return "fence", parts[1].removeprefix("json").strip(WHITESPACE)
    starts = [pos for pos, c in enumerate(response) if c == "{"]
    end = response.rfind("}") + 1
    for pos in starts:
        if (
            response[pos + 1 :].lstrip(WHITESPACE)[:16].replace("'", '"')
            == '"correct_answer"'
        ):
            return "keyed", response[pos:end]
    return (
        ("braces", response[starts[0] : end])
        if starts and starts[0] < end
        else ("none", None)
    )


def _escape_backslashes(text):
    parts = []
    while "\\" in text:
        prefix, _, text = text.partition("\\")
        is_unicode = (
            text[:1] == "u" and skip_chars(text, 1, DIGITS + "abcdefABCDEF") >= 5
        )
        if text and (text[0] in '"\\/bfnrt' or is_unicode):
            parts = [*parts, prefix, "\\", text[0]]
            text = text[1:]
        else:
            parts += [prefix, "\\\\"]
    return "".join(parts) + text


def _normalize_quotes(text):
    chars = list(text)
    for colon in (pos for pos, c in enumerate(text) if c == ":"):
        parts = text[:colon].rstrip(WHITESPACE).rsplit("'", 2)
        if len(parts) == 3 and not parts[2] and parts[1].replace("_", "a").isalnum():
            chars[len(parts[0])] = chars[len(parts[0]) + len(parts[1]) + 1] = '"'
    text, pos = "".join(chars), 0
    while (colon := text.find(":", pos)) >= 0:
        start, pos = skip_chars(text, colon + 1, WHITESPACE), colon + 1
        end = text.find("'", start + 1)
        if text[start : start + 1] == "'" and end > 0 and "\n" not in text[start:end]:
            chars[start], chars[end], pos = '"', '"', end + 1
    return "".join(chars)


@cache
def parse_response(response):
    text = payload(response)[1] or ""
    for repair_level, repair in enumerate(
        (str, _escape_backslashes, _normalize_quotes)
    ):
        text = repair(text)
        if isinstance(reply := parse_strict_json(text), dict):
            text_types = (str, type(None))
            return repair_level, {
                k: v if isinstance(v, text_types) else compact(v)
                for k, v in reply.items()
            }
    return None, {}


def route_call(response, error):
    """Return a call's status and its parsed (answer, explanation, difficulty, category)."""
    repair_level, reply = parse_response(response or "")
    answer, explanation, difficulty = map(reply.get, REPLY_KEYS[:3])
    category = normalize_category(reply.get("category", "Đại số") or "")
    oversized = (
        len(answer or "") > 1
        or len(difficulty or "") > 50
        or exceeds_text_limit(explanation)
    )
    failures = {
        "call_error": error is not None,
        "empty": not response,
        "unparsed": repair_level is None,
        "model_error": "error" in reply,
        "invalid": oversized or not category,
    }
    for status in filter(failures.get, failures):
        return status, (None,) * 4
    status = "no_answer" if answer is None else "answered"
    return status, (answer, explanation, difficulty, category)


def log(t):
    """Return deduplicated calls in chronological order, with their status and parsed values."""
    calls = sorted(
        deduplicate(t.model_calls, lambda c: c.call_id),
        key=lambda c: (c.called_at, c.call_id),
    )
    routed = ((c, *route_call(c.response, c.error)) for c in calls)
    return [
        SimpleNamespace(**vars(c), status=s, values=v, answer=v[0])
        for c, s, v in routed
    ]


def _calls_by_question(t):
    return group_by(log(t), lambda c: c.question_id)


def _answered_calls(calls):
    return [c for c in calls if c.status == "answered"]


def _error_contains(error, *keywords):
    return any(keyword in (error or "") for keyword in keywords)


def retry_delay(error, attempt):
    if not _error_contains(
        error, "429", "RESOURCE_EXHAUSTED", "503", "UNAVAILABLE", "high demand"
    ):
        return None
    for hint in error.split("retry in ")[1:]:
        int_end = skip_chars(hint, 0, DIGITS)
        end = (
            skip_chars(hint, int_end + 1, DIGITS)
            if hint[int_end : int_end + 1] == "."
            else int_end
        )
        if int_end and hint[end : end + 1] == "s":
            return float(hint[:end]) + 2
    return 120 * attempt if _error_contains(error, "503", "UNAVAILABLE") else 60


def pending_questions(t):
    papers = {p.id: (p.academic_year, p.code) for p in t.exam_papers}
    pending = [q for q in t.questions if q.ai_answer is None and q.paper_id in papers]
    return [(q, papers[q.paper_id]) for q in sorted(pending, key=lambda q: q.id)]


def _stored_values(question):
    return (
        question.ai_answer,
        question.answer_explanation,
        question.difficulty_level,
        question.category,
    )


def extract_reply_json(t):
    return [(c.call_id, *payload(c.response)) for c in log(t) if c.response is not None]


def parse_reply_json(t):
    for c in log(t):
        if c.response is not None:
            repair_level, reply = parse_response(c.response)
            yield c.call_id, repair_level, *map(reply.get, REPLY_KEYS)


def route_replies(t):
    return [(c.call_id, c.question_id, c.status, *c.values) for c in log(t)]


def merge_replies(t):
    calls = _calls_by_question(t)
    for q in t.questions:
        ranked = _answered_calls(calls[q.id]) + [
            c for c in calls[q.id][::-1] if c.status == "no_answer"
        ]
        if ranked and q.ai_answer is None:
            c = ranked[0]
            yield q.id, c.call_id, q.correct_answer, c.answer, c.prompt, *c.values[1:]
        else:
            yield q.id, None, q.correct_answer, q.ai_answer, q.prompt, *_stored_values(
                q
            )[1:]


def _replay_calls(call_iter):
    for attempt in (1, 2, 3):
        call = next(call_iter, SimpleNamespace(error="spent", status="call_error"))
        if retry_delay(call.error, attempt) is None:
            break
    return attempt, call


def enrich_pending_questions(t):
    calls = _calls_by_question(t)
    for q, _ in pending_questions(t):
        attempts, last_call = _replay_calls(iter(calls[q.id]))
        values = (
            last_call.values
            if last_call.status in ("answered", "no_answer")
            else _stored_values(q)
        )
        yield q.id, attempts, last_call.status, q.correct_answer, *values


def drain_backlog(t):
    calls, passes = _calls_by_question(t), []
    pending = [iter(calls[q.id]) for q, _ in pending_questions(t)]
    while pending and (not passes or passes[-1][3]):
        results = [(call_iter, *_replay_calls(call_iter)) for call_iter in pending]
        pending = [
            call_iter
            for call_iter, _, last_call in results
            if last_call.status != "answered"
        ]
        attempts = sum(row[1] for row in results)
        remaining = len(pending)
        passes.append(
            (
                len(passes) + 1,
                len(results),
                attempts,
                len(results) - remaining,
                remaining,
            )
        )
    return passes


def resume_enrichment(t):
    calls = _calls_by_question(t)
    for q, _ in pending_questions(t):
        if answered := _answered_calls(calls[q.id]):
            yield q.id, "recovered", answered[0].answer, 0
        else:
            answer = longest(parse_stored_options(q.options))
            yield q.id, "asked" if answer else "failed", answer, 1


def triage_call_errors(t):
    for c in log(t):
        if c.error is not None:
            delay = retry_delay(c.error, c.attempt)
            retryable = delay is not None
            yield c.call_id, c.question_id, retryable, delay, retryable and c.attempt < 3


def enrichment_backlog(t):
    calls = _calls_by_question(t)
    years = {p.id: p.academic_year for p in t.exam_papers}
    matched_questions = (q for q in t.questions if q.paper_id in years)
    for year, questions in group_by(
        matched_questions, lambda q: years[q.paper_id]
    ).items():
        pending = [calls[q.id] for q in questions if q.ai_answer is None]
        recoverable = sum(bool(_answered_calls(c)) for c in pending)
        untried = pending.count([])
        unanswered = len(pending) - recoverable
        call_count = sum(len(calls[q.id]) for q in questions)
        state_counts = (
            len(questions) - len(pending),
            recoverable,
            unanswered - untried,
            untried,
        )
        yield year, len(questions), *state_counts, call_count, 10 * unanswered


def stuck_questions(t):
    by_question = _calls_by_question(t)
    total_calls = len({c.call_id for c in t.model_calls})
    for q in t.questions:
        calls = by_question[q.id]
        run_count = len({c.run_id for c in calls})
        status_counts = Counter(c.status for c in calls)
        if q.ai_answer is None and run_count >= 3 and not _answered_calls(calls):
            time_range = calls[0].called_at, calls[-1].called_at
            top_status = max(sorted(status_counts), key=status_counts.get)
            yield q.id, len(calls), run_count, *time_range, top_status, calls[
                -1
            ].status, len(calls) / total_calls


def model_scoreboard(t):
    answer_keys = {q.id: q.correct_answer for q in t.questions}
    for model, calls in group_by(log(t), lambda c: c.model).items():
        answered, error_count = _answered_calls(calls), sum(
            c.error is not None for c in calls
        )
        matched_calls = (c for c in answered if c.question_id in answer_keys)
        grades = [
            is_correct(c.answer, answer_keys[c.question_id]) for c in matched_calls
        ]
        latencies = [c.latency_ms for c in answered if c.latency_ms is not None]
        yield (
            *(
                model,
                len(calls),
                error_count,
                len(calls) - error_count - len(answered),
                len(answered),
            ),
            sum(parse_response(c.response)[0] > 0 for c in answered),
            *(len(grades), sum(grades), ratio(100 * sum(grades), len(grades), 0)),
            ratio(sum(latencies), len(latencies)),
        )


def votes(t):
    votes_by_question = {}
    for c in log(t):
        if c.answer in ("A", "B", "C", "D"):
            votes_by_question.setdefault(c.question_id, {}).setdefault(
                c.model, c.answer
            )
    return votes_by_question


def majority_answers(t):
    for question_id, model_votes in votes(t).items():
        counts = Counter(model_votes.values())
        top_answers = sorted(
            label for label in counts if counts[label] == max(counts.values())
        )
        yield question_id, top_answers[0], counts[top_answers[0]], len(
            model_votes
        ), len(top_answers) > 1


def compare_models(t):
    votes_by_question, comparisons = votes(t), []
    for q in t.questions:
        for a, b in combinations(sorted(votes_by_question.get(q.id, {})), 2):
            if q.correct_answer is not None:
                comparisons.append(
                    (
                        (a, b),
                        votes_by_question[q.id][a],
                        votes_by_question[q.id][b],
                        q.correct_answer,
                    )
                )
    for pair, rows in group_by(comparisons, lambda row: row[0]).items():
        contingency = Counter(
            (a == answer_key, b == answer_key) for _, a, b, answer_key in rows
        )
        only_a = contingency[True, False]
        only_b = contingency[False, True]
        agreements = [r[1] == r[2] for r in rows]
        mcnemar = ratio((only_a - only_b) ** 2, only_a + only_b)
        yield *pair, len(rows), sum(agreements), contingency[
            True, True
        ], only_a, only_b, mcnemar


def suspect_answer_keys(t):
    questions_by_id = {q.id: q for q in t.questions}
    papers = {p.id: (p.academic_year, p.code) for p in t.exam_papers}
    for question_id, answer, vote_count, total_votes, _ in majority_answers(t):
        q = questions_by_id.get(question_id)
        if (
            q
            and vote_count >= max(3, 0.75 * total_votes)
            and answer != q.correct_answer
        ):
            question_key = *papers.get(q.paper_id, (None, None)), q.question_number
            finding = "missing" if q.correct_answer is None else "disputed"
            yield q.id, *question_key, q.correct_answer, answer, vote_count, total_votes, finding


def weighted_consensus(t):
    votes_by_question = votes(t)
    weights = {
        model: 1.0
        for model_votes in votes_by_question.values()
        for model in model_votes
    }

    def vote_share(model_votes, label):
        support = sum(
            weights[model] for model in model_votes if model_votes[model] == label
        )
        return support / sum(weights[model] for model in model_votes)

    for _ in range(10):
        shares = [
            (m, vote_share(v, v[m]))
            for v in votes_by_question.values()
            if len(v) > 1
            for m in v
        ]
        for model, model_shares in group_by(shares, lambda row: row[0]).items():
            weights[model] = sum(row[1] for row in model_shares) / len(model_shares)
    for question_id, model_votes in votes_by_question.items():
        max_share = max(vote_share(model_votes, label) for label in "ABCD")
        answer = next(
            label
            for label in "ABCD"
            if vote_share(model_votes, label) >= max_share - 1e-9
        )
        yield question_id, answer, vote_share(model_votes, answer), len(model_votes)


def outage_episodes(t):
    minute_buckets = group_by(
        log(t), lambda c: (c.model, c.called_at.replace(second=0, microsecond=0))
    )
    outages = []
    for (model, minute), calls in sorted(minute_buckets.items()):
        unavailable_calls = [
            c
            for c in calls
            if _error_contains(c.error, "503", "UNAVAILABLE", "high demand")
        ]
        if 2 * len(unavailable_calls) >= len(calls):
            same_model = outages and outages[-1][0] == model
            if not same_model or minute - outages[-1][1][-1] > timedelta(minutes=10):
                outages.append((model, [], []))
            outages[-1][1].append(minute)
            outages[-1][2].extend(c.question_id for c in unavailable_calls)
    for model, minutes, question_ids in outages:
        yield model, minutes[0], minutes[-1] + timedelta(minutes=1), len(minutes), len(
            question_ids
        ), len({*question_ids})


def early_retries(t):
    for key, calls in group_by(log(t), lambda c: (c.run_id, c.question_id)).items():
        for previous, c in zip(calls, calls[1:]):
            delay = retry_delay(previous.error, previous.attempt)
            gap_ms = (c.called_at - previous.called_at) // timedelta(milliseconds=1)
            waited_ms = gap_ms - (previous.latency_ms or 0)
            if (
                delay is not None
                and c.attempt == previous.attempt + 1
                and waited_ms < round(delay * 1000)
            ):
                yield c.call_id, previous.call_id, *key, waited_ms, round(delay * 1000)


def stream_merge_replies(t):
    calls = _calls_by_question(t)
    for q in t.questions:
        for c in _answered_calls(calls[q.id])[:1] if q.ai_answer is None else []:
            yield q.id, c.call_id, c.model, c.called_at, *c.values


def stream_model_accuracy(t):
    answer_keys = {q.id: q.correct_answer for q in t.questions}
    matched_calls = (c for c in _answered_calls(log(t)) if c.question_id in answer_keys)
    daily_groups = group_by(
        matched_calls, lambda c: (c.model, c.called_at.date(), c.values[3])
    )
    for key, calls in daily_groups.items():
        correct_count = sum(
            is_correct(c.answer, answer_keys[c.question_id]) for c in calls
        )
        yield *key, len(calls), correct_count, 100 * correct_count / len(calls)


def stream_call_health(t):
    windows = {}
    for c in log(t):
        window_start = c.called_at.replace(
            minute=c.called_at.minute // 15 * 15, second=0, microsecond=0
        )
        for offset in (
            (0, 15, 30, 45) if c.logged_at - c.called_at <= timedelta(hours=1) else ()
        ):
            windows.setdefault(
                (c.model, window_start - timedelta(minutes=offset)), []
            ).append(c)
    for key, calls in windows.items():
        rate_limited = sum(
            _error_contains(c.error, "429", "RESOURCE_EXHAUSTED") for c in calls
        )
        max_latency_ms = max(
            (c.latency_ms for c in calls if c.latency_ms is not None), default=None
        )
        yield *key, len(calls), sum(
            c.error is not None for c in calls
        ), rate_limited, max_latency_ms


def stream_stuck_alerts(t):
    failure_streaks = {}
    for c in sorted(log(t), key=lambda c: (c.logged_at, c.call_id)):
        streak = failure_streaks.setdefault(c.question_id, [])
        streak.append(c.call_id)
        if c.status == "answered":
            streak.clear()
        elif len(streak) == 5:
            yield c.call_id, c.question_id, streak[0], c.logged_at, c.status
