"""Reference implementations of the question bank maintenance, grading and audit jobs."""

import hashlib
from collections import Counter
from itertools import combinations, count, product
from string import ascii_letters
from types import SimpleNamespace

from tests.plain import group_by, is_correct, deduplicate, ratio
from tests.plain.calls import pending_questions
from tests.plain.documents import figure_bytes
from tests.plain.text import (
    INVALID_JSON,
    DIGITS,
    WHITESPACE,
    normalize_category,
    compact,
    skip_chars,
    parse_stored_links,
    parse_stored_options,
    parse_strict_json,
    normalize_text,
    exceeds_text_limit,
)


def _paper_keys_by_id(t):
    return {p.id: (p.academic_year, p.code) for p in t.exam_papers}


def solved(t):
    return [
        SimpleNamespace(
            **vars(q),
            right=is_correct(q.ai_answer, q.correct_answer),
            level=(
                "Chưa phân loại" if q.difficulty_level is None else q.difficulty_level
            ),
        )
        for q in t.questions
        if q.ai_answer is not None
    ]


def next_pending_batch(t):
    for q, paper_key in pending_questions(t)[:10]:
        yield q.id, q.question_number, q.question_content, q.options, q.image_urls, *paper_key


def attach_figures(t):
    figures = figure_bytes(t)
    for q, paper_key in pending_questions(t):
        for position, name in enumerate(parse_stored_links(q.image_urls), 1):
            if (data := figures.get((*paper_key, name))) is None:
                yield q.id, position, name, False, None, None, None
            else:
                yield q.id, position, name, True, "image/png", len(
                    data
                ), hashlib.sha256(data).hexdigest()


def build_model_requests(t):
    links = group_by(attach_figures(t), lambda row: row[0])
    for q, _ in pending_questions(t):
        sizes = [row[5] for row in links[q.id] if row[3]]
        yield q.id, len(sizes), len(links[q.id]) - len(sizes), sum(sizes), bool(sizes)


def create_bank_tables(t):
    papers = _paper_keys_by_id(t) | {None: (None, None)}
    for q in t.questions:
        if q.paper_id in papers:
            yield (
                *(
                    q.id,
                    q.paper_id,
                    *papers[q.paper_id],
                    q.question_number,
                    q.question_content,
                ),
                *(q.options, q.correct_answer, q.ai_answer, q.category, q.image_urls),
            )


def _unique_imports(t):
    return sorted(
        deduplicate(t.question_imports, lambda row: row.import_id),
        key=lambda row: row.import_id,
    )


def validate_question_imports(t):
    valid_paper_ids = {None, *_paper_keys_by_id(t)}
    for row in _unique_imports(t):
        category = (
            "Đại số" if row.category is None else normalize_category(row.category)
        )
        checks = {
            "no_content": row.question_content is None,
            "long_content": exceeds_text_limit(row.question_content),
            "bad_options": row.options is not None
            and parse_strict_json(row.options) is INVALID_JSON,
            "bad_images": row.image_urls is not None
            and parse_strict_json(row.image_urls) is INVALID_JSON,
            "long_answer": len(row.correct_answer or "") > 1,
            "long_difficulty": len(row.difficulty_level or "") > 50,
            "bad_category": category is None,
            "unknown_paper": row.paper_id not in valid_paper_ids,
        }
        reasons = ",".join(filter(checks.get, checks))
        yield row.import_id, not reasons, reasons or None, category


def append_question_imports(t):
    conflict_status = {(q.paper_id, q.question_number): "exists" for q in t.questions}
    for row, (_, is_valid, _, _) in zip(
        _unique_imports(t), validate_question_imports(t)
    ):
        unique_key = (row.paper_id, row.question_number)
        if not is_valid:
            yield row.import_id, *unique_key, "invalid"
        elif None in unique_key or unique_key not in conflict_status:
            conflict_status[unique_key] = "duplicate"
            yield row.import_id, *unique_key, "inserted"
        else:
            yield row.import_id, *unique_key, conflict_status[unique_key]


def delete_papers_cascade(t):
    deleted_ids = {d.paper_id for d in t.paper_deletions} & set(_paper_keys_by_id(t))
    yield from (
        ("exam_papers", p.id, p.id) for p in t.exam_papers if p.id not in deleted_ids
    )
    yield from (
        ("questions", q.id, q.paper_id)
        for q in t.questions
        if q.paper_id not in deleted_ids
    )


def export_bank_json(t):
    papers = _paper_keys_by_id(t)
    for q in t.questions:
        values = dict(
            sorted(parse_stored_options(q.options).items())
        ), parse_stored_links(q.image_urls)
        if q.paper_id in papers:
            encoded = (compact(value) if value else None for value in values)
            yield q.id, *papers[
                q.paper_id
            ], q.question_number, q.question_content, *encoded


def repair_latex_escapes(t):
    for q in t.questions:
        text = q.answer_explanation or ""
        chars = list(text)
        for i in (i for i, c in enumerate(text) if c in "\b\f\t\r\n"):
            word = text[i + 1 : skip_chars(text, i + 1, ascii_letters)]
            if word in ("eq", "otin", "abla") if text[i] == "\n" else word:
                chars[i] = compact(text[i]).strip('"')
        if num_repairs := len("".join(chars)) - len(text):
            yield q.id, num_repairs, "".join(chars)


def evaluate_model(t):
    rows = solved(t)
    categories = Counter(q.category for q in rows)
    num_correct = sum(q.right for q in rows)
    accuracy = ratio(num_correct, len(rows), 0) * 100
    yield len(rows), categories["Đại số"], categories[
        "Hình học"
    ], num_correct, accuracy, f"{accuracy:.1f}%"


def difficulty_histogram(t):
    counts = Counter(q.level for q in solved(t))
    known_levels = [
        label for label in ("Dễ", "Trung bình", "Khó", "Rất khó") if label in counts
    ]
    ordered_levels = known_levels + sorted(counts.keys() - known_levels)
    return [
        (label, counts[label], position)
        for position, label in enumerate(ordered_levels, 1)
    ]


def category_share(t):
    counts = Counter(q.category for q in solved(t))
    return [
        (label, frequency, frequency / counts.total())
        for label, frequency in counts.items()
    ]


def _answer_pairs(t):
    return [
        (q.correct_answer, q.ai_answer)
        for q in solved(t)
        if q.correct_answer is not None
    ]


def confusion_matrix(t):
    counts = Counter(_answer_pairs(t))
    return [
        (*pair, counts[pair], position)
        for position, pair in enumerate(sorted(counts), 1)
    ]


def outcome_counts(t):
    return Counter("Đúng" if q.right else "Sai" for q in solved(t)).items()


def graded_question_details(t):
    for q in solved(t):
        yield (
            *(
                q.id,
                q.question_number,
                q.level,
                q.category,
                q.correct_answer,
                q.ai_answer,
            ),
            *(
                q.question_content,
                q.answer_explanation,
                q.prompt,
                "Đúng" if q.right else "Sai",
            ),
        )


def _score(rows):
    num_correct = sum(q.right for q in rows)
    return len(rows), num_correct, ratio(100 * num_correct, len(rows), 0)


def accuracy_by_paper(t):
    question_counts = Counter(q.paper_id for q in t.questions)
    by_paper = group_by(solved(t), lambda q: q.paper_id)
    for papers in group_by(t.exam_papers, lambda p: p.academic_year).values():
        scores = {p.id: _score(by_paper[p.id]) for p in papers}
        for p in papers:
            num_lower = sum(
                s[0] > 0 and s[2] < scores[p.id][2] for s in scores.values()
            )
            rank = num_lower + 1 if scores[p.id][0] else None
            yield p.id, p.academic_year, p.code, question_counts[p.id], *scores[
                p.id
            ], rank


def accuracy_cube(t):
    papers, cells = _paper_keys_by_id(t), {}
    for q in solved(t):
        if q.paper_id in papers:
            for cell in product(
                (papers[q.paper_id][0], None), (q.category, None), (q.level, None)
            ):
                cells.setdefault(cell, []).append(q)
    for cell, rows in cells.items():
        (num_solved, num_correct, accuracy), labeled = _score(rows), [
            q.correct_answer for q in rows
        ]
        labeled = num_solved - labeled.count(None)
        yield *cell, num_solved, labeled, num_correct, accuracy, ratio(
            100 * num_correct, labeled
        )


def answer_letter_metrics(t):
    pairs = _answer_pairs(t)
    for letter in "ABCD":
        support, predicted = (sum(pair[i] == letter for pair in pairs) for i in (0, 1))
        true_positives = pairs.count((letter, letter))
        ratios = (
            (true_positives, predicted),
            (true_positives, support),
            (2 * true_positives, support + predicted),
            (predicted, support),
        )
        yield letter, support, predicted, true_positives, *(
            ratio(*operands) for operands in ratios
        )


def accuracy_by_figure_state(t):
    papers = _paper_keys_by_id(t)
    figures = figure_bytes(t)

    def get_figure_state(q):
        found = [
            (*papers[q.paper_id], name) in figures
            for name in parse_stored_links(q.image_urls)
        ]
        if not found:
            return (
                "unlinked" if "\\includegraphics" in q.question_content else "no_figure"
            )
        return (
            "all_found" if all(found) else "some_found" if any(found) else "none_found"
        )

    questions_with_paper = (q for q in solved(t) if q.paper_id in papers)
    for key, rows in group_by(
        questions_with_paper, lambda q: (get_figure_state(q), q.category)
    ).items():
        yield *key, *_score(rows)


def paper_completeness(t):
    by_paper = group_by(t.questions, lambda q: q.paper_id)
    for p in t.exam_papers:
        num_expected = 50 if p.total_questions is None else max(p.total_questions, 0)
        rows = by_paper[p.id]
        valid_numbers = [
            q.question_number
            for q in rows
            if 1 <= (q.question_number or 0) <= num_expected
        ]
        num_missing = num_expected - len(set(valid_numbers))
        num_invalid = len(rows) - len(valid_numbers)
        first_missing = (
            next(n for n in count(1) if n not in valid_numbers) if num_missing else None
        )
        num_unlabeled = sum(q.correct_answer is None for q in rows)
        yield p.id, num_expected, len(
            rows
        ), num_missing, first_missing, num_invalid, num_unlabeled, not (
            num_missing or num_invalid
        )


def question_defects(t):
    for q in t.questions:
        text, options = q.question_content, parse_stored_options(q.options)
        nonempty_options, number_start = [
            value for value in options.values() if value
        ], skip_chars(text, 3, WHITESPACE)
        checks = {
            "empty_stem": not text.strip(WHITESPACE),
            "marker_left": text[:3].lower() == "câu"
            and 3 < number_start < skip_chars(text, number_start, DIGITS),
            "open_formula": text.count("$") % 2,
            "unlinked_figure": "\\includegraphics" in text,
            "no_options": not options,
            "missing_option": options and set("ABCD") - set(options),
            "empty_option": "" in options.values(),
            "equal_options": len(set(nonempty_options)) < len(nonempty_options),
            "image_in_option": any("![" in value for value in nonempty_options),
            "key_not_offered": options and q.correct_answer not in (None, *options),
        }
        yield from ((q.id, defect, q.paper_id) for defect in filter(checks.get, checks))


def _latex_targets(text):
    while "\\includegraphics" in text:
        text = rest = text.partition("\\includegraphics")[2]
        if rest.startswith("["):
            rest = rest.partition("]")[2]
        if rest.startswith("{") and "}" in rest:
            target, _, text = rest[1:].partition("}")
            yield target


def _resolve_link(target, filenames):
    candidates = [
        prefix + target + suffix
        for prefix, suffix in product(("", "images/"), ("", ".png", ".jpg"))
    ]
    matches = [
        name
        for name in filenames
        if name.encode().lower() in (c.encode().lower() for c in candidates)
    ]
    return target if target in filenames else min(matches, default=None)


def repair_figure_links(t):
    papers = _paper_keys_by_id(t)
    files = group_by(figure_bytes(t), lambda key: key[:2])
    for q in (q for q in t.questions if q.paper_id in papers):
        filenames, original_links = [
            key[2] for key in files[papers[q.paper_id]]
        ], parse_stored_links(q.image_urls)
        links = [_resolve_link(link, filenames) or link for link in original_links]
        for name in (
            _resolve_link(target, filenames)
            for target in _latex_targets(q.question_content)
        ):
            if name is not None and name not in links:
                links.append(name)
        if num_repairs := len(links) - sum(
            a == b for a, b in zip(links, original_links)
        ):
            yield q.id, "\n".join(links), num_repairs, q.ai_answer is not None


def _variant_groups(t):
    questions = []
    for q in sorted(t.questions, key=lambda q: q.id):
        option_texts = {
            label: normalize_text(text)
            for label, text in parse_stored_options(q.options).items()
        }
        if option_texts and q.image_urls is None:
            answer_texts = {
                "key": option_texts.get(q.correct_answer),
                "answer": option_texts.get(q.ai_answer),
            }
            questions.append(
                SimpleNamespace(**vars(q), **answer_texts, texts=option_texts)
            )
    return group_by(
        questions,
        lambda q: (normalize_text(q.question_content), *sorted(q.texts.values())),
    )


def match_question_variants(t):
    for group in _variant_groups(t).values():
        num_papers = len({q.paper_id for q in group} - {None})
        yield from (
            (q.id, group[0].id, len(group), num_papers, q.key, q.answer) for q in group
        )


def variant_conflicts(t):
    for group in _variant_groups(t).values():
        key_counts = Counter(q.key for q in group if q.key is not None)
        answers = {q.answer for q in group} - {None}
        most_common_key = max(sorted(key_counts), key=key_counts.get, default=None)
        if len(key_counts) > 1 or len(answers) > 1:
            num_conflicting = key_counts.total() - key_counts[most_common_key]
            yield group[0].id, len(group), len(key_counts), len(
                answers
            ), most_common_key, num_conflicting


def reuse_variant_answers(t):
    for group in _variant_groups(t).values():
        source = next((q for q in group if q.answer is not None), None)
        for q in group:
            if source and q.ai_answer is None:
                label = min(
                    label for label, text in q.texts.items() if text == source.answer
                )
                yield q.id, source.id, label, source.difficulty_level, source.category


def pairwise_overlaps(sets):
    for a, b in combinations(sorted(sets), 2):
        num_common = len(sets[a] & sets[b])
        yield a, b, num_common, num_common / (len(sets[a]) + len(sets[b]) - num_common)


def match_misread_variants(t):
    shingle_sets = {}
    for (content, *option_texts), group in _variant_groups(t).items():
        words = content.split(" ")
        shingle_sets[group[0].id] = {*zip(words, words[1:], words[2:]), *option_texts}
    return [
        (a, b, jaccard)
        for a, b, _, jaccard in pairwise_overlaps(shingle_sets)
        if jaccard >= 0.8
    ]


def paper_overlap(t):
    group_ids_by_paper = {}
    for group in _variant_groups(t).values():
        for paper_id in {q.paper_id for q in group} - {None}:
            group_ids_by_paper.setdefault(paper_id, set()).add(group[0].id)
    return [row for row in pairwise_overlaps(group_ids_by_paper) if row[2] >= 10]


def connected_components(nodes, links):
    components = {node: {node} for node in nodes}
    for a, b, *_ in links:
        if a in components and b in components and b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def paper_families(t):
    papers = _paper_keys_by_id(t)
    for paper_id, cluster in connected_components(papers, paper_overlap(t)).items():
        yield paper_id, min(cluster), len(cluster), len(
            {papers[member][0] for member in cluster}
        )
