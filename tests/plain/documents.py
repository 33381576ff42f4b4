"""Reference implementations for ingesting uploads, page slices, documents and answer keys."""

import csv
import unicodedata
from collections import Counter
from datetime import timedelta
from functools import cache
from itertools import accumulate
from types import SimpleNamespace

from tests.plain import group_by, is_correct, deduplicate, ratio
from tests.plain.text import (
    DIGITS,
    WHITESPACE,
    parse_int,
    skip_chars,
    parse_stored_links,
    parse_stored_options,
    exceeds_text_limit,
)


def folders(path):
    return tuple(([None, None] + path.split("/"))[-3:-1])


def _skip_word(text, pos, word):
    """Return the offset after ``word`` and its required trailing whitespace, or None if no match."""
    end = pos + len(word)
    if text[pos:end].lower() == word and skip_chars(text, end, WHITESPACE) > end:
        return skip_chars(text, end, WHITESPACE)
    return None


@cache
def header(text):
    years, codes = [], []
    for pos, char in enumerate(text):
        if text.startswith("NĂM", pos) and (start := _skip_word(text, pos, "năm")):
            years.append(text[start : skip_chars(text, start, DIGITS)])
        start = char in "mM" and (
            _skip_word(text, pos, "mã") or _skip_word(text, pos, "mâ")
        )
        if start and text[start : start + 2].lower() == "đề":
            next_pos = _skip_word(text, start, "đề")
            end = (
                next_pos + 3
                if next_pos and text[next_pos : next_pos + 3].lower() == "thi"
                else start + 2
            )
            start = skip_chars(text, end, WHITESPACE + ":-")
            codes.append(text[start : skip_chars(text, start, DIGITS)])
    year = next((digits[:4] for digits in years if len(digits) >= 4), None)
    return year, next((digits[:3] for digits in codes if len(digits) >= 3), None)


def _parse_options(text):
    starts = [
        pos
        for pos in range(len(text) - 1)
        if text[pos] in "ABCD" and text[pos + 1] == "."
    ]
    return {
        text[pos]: text[pos + 2 : end]
        .lstrip(WHITESPACE)
        .split("\n\n")[0]
        .strip(WHITESPACE)
        for pos, end in zip(starts, [*starts[1:], len(text)])
    }


def _extract_links(block):
    for line in block.split("\n"):
        while ")" in (rest := line.partition("![")[2].partition("](")[2]):
            target, _, line = rest.partition(")")
            yield target


@cache
def blocks(text):
    text = text.replace("\r\n", "\n").replace("\r", "\n")
    markers = []
    for pos, char in enumerate(text):
        if char in "cC" and (start := _skip_word(text, pos, "câu")):
            end = skip_chars(text, start, DIGITS)
            if start < end < len(text) and text[end] in WHITESPACE + ":.":
                markers.append((pos, end - pos, parse_int(text[start:end])))
    parsed_blocks = []
    for (pos, length, number), end in zip(
        markers, [m[0] for m in markers[1:]] + [len(text)]
    ):
        block = text[pos:end]
        option_starts = [
            block.find(f"{space}A.") + 1
            for space in WHITESPACE
            if f"{space}A." in block
        ]
        head = block[: min(option_starts, default=len(block))]
        stem = (
            head[skip_chars(head, length, WHITESPACE + ":.") :]
            if head.startswith("Câu")
            else head
        )
        parsed_blocks.append(
            SimpleNamespace(
                no=len(parsed_blocks) + 1,
                number=number,
                text=block,
                stem=stem.strip(WHITESPACE),
                options=_parse_options(block[len(head) :]),
                links=list(_extract_links(block)),
            )
        )
    return parsed_blocks


def _markdown_documents(t):
    return sorted(
        (d for d in t.exam_documents if d.path.endswith(".md")), key=lambda d: d.path
    )


def _all_blocks(t):
    return [(d, b) for d in _markdown_documents(t) for b in blocks(d.text or "")]


def _paper_ids(t):
    return {(p.academic_year, p.code): p.id for p in t.exam_papers}


def _entries(t):
    return deduplicate(
        sorted(t.slice_manifest, key=lambda e: e.entry_id), lambda e: e.slice_id
    )


def _pages_by_source(t):
    pages = deduplicate(t.source_pages, lambda p: (p.source_id, p.page_no))
    return group_by(sorted(pages, key=lambda p: p.page_no), lambda p: p.source_id)


def _tokenize_page(text):
    """Yield a page's tokens in order: paper codes, "marker" (question start) and "option"."""
    text = text.replace("\r\n", "\n").replace("\r", "\n")
    block_starts = set(
        accumulate((-len(b.text) for b in reversed(blocks(text))), initial=len(text))
    )
    for pos, char in enumerate(text):
        if char in "mM" and (
            code := header("m" + text[pos + 1 :].lower().partition("m")[0])[1]
        ):
            yield code
        elif pos in block_starts:
            yield "marker"
        elif char in "ABCD" and f"\n{text}"[pos : pos + 3] == f"\n{char}.":
            yield "option"


def derive_slice_manifest(t):
    for source_id, pages in _pages_by_source(t).items():
        papers = []
        for page in pages:
            for token_index, token in enumerate(_tokenize_page(page.text or "")):
                if token.isdigit() and (not papers or papers[-1].code != token):
                    if papers and token_index:
                        papers[-1].end, papers[-1].shares = page.page_no, True
                    year = header(page.text)[0] or "2025"
                    span = {"start": page.page_no, "end": page.page_no, "shares": False}
                    papers.append(
                        SimpleNamespace(year=year, code=token, **span, questions=0)
                    )
                elif papers:
                    papers[-1].questions += token == "marker"
            if papers:
                papers[-1].end = page.page_no
        yield from (
            (source_id, paper_no, *vars(paper).values())
            for paper_no, paper in enumerate(papers, 1)
        )


def slice_source_papers(t):
    pages = _pages_by_source(t)
    for e in _entries(t):
        if None not in (e.start_page, e.end_page):
            slice_pages = [
                p for p in pages[e.source_id] if e.start_page <= p.page_no <= e.end_page
            ]
            for slice_page_no, p in enumerate(slice_pages, 1):
                yield e.slice_id, slice_page_no, p.source_id, p.page_no, p.text


def slice_coverage(t):
    sliced = list(slice_source_papers(t))
    slices_per_page = Counter(row[2:4] for row in sliced)
    nonempty_slices = {row[0] for row in sliced}
    pages = _pages_by_source(t)
    entries = group_by(_entries(t), lambda e: e.source_id)
    for source_id in {*pages, *entries}:
        counts = [slices_per_page[source_id, p.page_no] for p in pages[source_id]]
        yield (
            source_id,
            len(counts),
            len(entries[source_id]),
            sum(e.slice_id not in nonempty_slices for e in entries[source_id]),
            counts.count(0),
            sum(count > 1 for count in counts),
            sum(not p.text for p in pages[source_id]),
        )


def bundles_to_questions(t):
    for slice_id, pages in group_by(slice_source_papers(t), lambda row: row[0]).items():
        text = "\n".join(row[4] for row in pages if row[4] is not None)
        (year, code), number_counts = header(text), Counter(
            b.number for b in blocks(text)
        )
        for b in blocks(text):
            is_duplicate = b.number is not None and number_counts[b.number] > 1
            yield slice_id, b.no, year or "2025", code, b.number, b.stem, len(
                b.options
            ), is_duplicate


def _output_stem(file):
    name = file.path.split("/")[-1]
    if len(name) < 5 or name[-4:].lower() != ".pdf":
        return None
    valid_chars = (
        c for c in name[:-4] if c in "-_" or unicodedata.category(c)[0] in "LN"
    )
    return "".join(valid_chars) or "output"


def convert_source_files(t):
    for f in t.source_files:
        text = (f.content or b"").decode(errors="ignore")
        if _output_stem(f) is None or f.length > 52428800:
            yield f.path, _output_stem(f), (
                "too_large" if _output_stem(f) else "bad_extension"
            ), None
        elif text.encode() == f.content and text.startswith("%PDF-") and "\n" in text:
            yield f.path, _output_stem(f), "converted", text.split("\n", 1)[1].replace(
                "\f", "\n\n"
            )
        else:
            yield f.path, _output_stem(f), "failed", None


def admit_source_files(t):
    for f, (_, stem, status, _) in zip(t.source_files, convert_source_files(t)):
        yield f.path, f.length, (
            None if status in ("converted", "failed") else status
        ), stem


def output_name_collisions(t):
    for stem, files in group_by(
        (f for f in t.source_files if f.length <= 52428800), _output_stem
    ).items():
        if stem and len(files) > 1:
            contents = {f.content for f in files} - {None}
            yield stem, len(files), len(contents), max(
                (f.modified_at, f.path) for f in files
            )[1]


def read_paper_headers(t):
    for d in _markdown_documents(t):
        if d.text is not None:
            year, code = header(d.text)
            matches_path = code is not None and folders(d.path) == (
                year or "2025",
                code,
            )
            yield d.path, year or "2025", year is None, code, *folders(
                d.path
            ), matches_path


def segment_question_blocks(t):
    return [(d.path, b.no, b.number, b.text) for d, b in _all_blocks(t)]


def parse_question_stems(t):
    return [
        (d.path, b.no, b.number, b.stem, bool(b.options)) for d, b in _all_blocks(t)
    ]


def parse_question_options(t):
    for d, b in _all_blocks(t):
        yield from (
            (d.path, b.no, label, b.number, text) for label, text in b.options.items()
        )


def extract_image_links(t):
    for d, b in _all_blocks(t):
        for link_no, target in enumerate(b.links, 1):
            yield d.path, b.no, link_no, b.number, target, target.startswith(
                ("http://", "https://")
            )


def _parse_csv_fields(line):
    return [field.strip(WHITESPACE) for field in next(csv.reader([line]))]


def _parse_key_lines(t):
    """Return valid answer key lines per question, in ascending precedence, and rejected records."""
    valid, rejects = [], []
    for f in sorted(t.answer_key_files, key=lambda f: (f.path.endswith("cdv"), f.path)):
        if f.path.split("/")[-1] not in ("result.csv", "result.cdv"):
            continue
        text = (f.text or "").removeprefix("\N{BYTE ORDER MARK}").replace("\r\n", "\n")
        lines = [
            (line_no, line) for line_no, line in enumerate(text.split("\n"), 1) if line
        ]
        columns = (
            [name.lower() for name in _parse_csv_fields(lines[0][1])] if lines else []
        )
        if not {"ma_de", "cau_hoi", "dap_an"} <= set(columns):
            reason = (
                "unreadable"
                if f.text is None
                else "missing_column" if lines else "empty"
            )
            rejects.append((f.path, 0, reason, None))
            continue
        for line_no, line in lines[1:]:
            fields = _parse_csv_fields(line) + [""] * len(columns)
            code, digits, answer = (
                fields[columns.index(n)] for n in ("ma_de", "cau_hoi", "dap_an")
            )
            if code and parse_int(digits) is not None:
                question_key = (folders(f.path)[1] or "", code, parse_int(digits))
                valid.append(
                    SimpleNamespace(slot=question_key, answer=answer or None, file=f)
                )
            else:
                rejects.append(
                    (f.path, line_no, "bad_number" if code else "no_code", line)
                )
    return group_by(valid, lambda line: line.slot), rejects


def _resolve_answer_keys(t):
    return {key: lines[-1].answer for key, lines in _parse_key_lines(t)[0].items()}


def load_answer_keys(t):
    return [
        (*key, lines[-1].answer, lines[-1].file.path)
        for key, lines in _parse_key_lines(t)[0].items()
    ]


def answer_key_rejects(t):
    return _parse_key_lines(t)[1]


def answer_key_conflicts(t):
    for question_key, lines in _parse_key_lines(t)[0].items():
        answers = {line.answer for line in lines} - {None}
        files = {line.file.path for line in lines}
        if len(answers) > 1:
            yield *question_key, len(lines), len(files), "|".join(
                sorted(answers)
            ), lines[-1].answer


def answer_key_coverage(t):
    in_documents = {
        key
        for d, b in _all_blocks(t)
        if None not in (key := (*folders(d.path), b.number))
    }
    in_key_files = {key for key, answer in _resolve_answer_keys(t).items() if answer}
    for paper, question_keys in group_by(
        in_documents | in_key_files, lambda key: key[:2]
    ).items():
        match_counts = Counter(
            (key in in_documents, key in in_key_files) for key in question_keys
        )
        yield *paper, match_counts[True, True], match_counts[True, False], match_counts[
            False, True
        ]


def _count_header_papers(t):
    return Counter((row[1], row[3]) for row in read_paper_headers(t) if row[3])


def load_exam_papers(t):
    doc_counts = _count_header_papers(t)
    for p in t.exam_papers:
        yield p.academic_year, p.code, p.total_questions, False, doc_counts[
            p.academic_year, p.code
        ]
    yield from (
        (*paper, 50, True, doc_counts[paper])
        for paper in doc_counts.keys() - _paper_ids(t).keys()
    )


def unregistered_documents(t):
    paper_ids = _paper_ids(t)
    header_papers = {row[0]: (row[1], row[3]) for row in read_paper_headers(t)}
    for d in _markdown_documents(t):
        if folders(d.path) not in paper_ids:
            yield d.path, *folders(d.path), paper_ids.get(header_papers.get(d.path))


def load(t, paper_ids, existing_questions):
    """Yield each Markdown document with its paper ID, load status and (block, answer) pairs."""
    existing_keys = {(q.paper_id, q.question_number) for q in existing_questions}
    answers = _resolve_answer_keys(t)
    for d in _markdown_documents(t):
        paper_id = paper_ids.get(folders(d.path))
        block_answers = [
            (b, answers.get((*folders(d.path), b.number))) for b in blocks(d.text or "")
        ]
        incoming_keys = {
            (paper_id, b.number) for b, _ in block_answers if b.number is not None
        }
        oversized = any(
            exceeds_text_limit(b.stem) or len(answer or "") > 1
            for b, answer in block_answers
        )
        if paper_id is None:
            status = "unregistered"
        elif not block_answers:
            status = "unreadable" if d.text is None else "no_questions"
        elif (
            len(incoming_keys) < len(block_answers)
            or incoming_keys & existing_keys
            or oversized
        ):
            status = "rejected"
        else:
            status = "loaded"
            existing_keys |= incoming_keys
        yield d, paper_id, status, block_answers


def question_load_report(t):
    for d, paper_id, status, block_answers in load(t, _paper_ids(t), t.questions):
        yield d.path, paper_id, status, len(block_answers), (
            len(block_answers) if status == "loaded" else 0
        )


def paper_load_report(t):
    for key, rows in group_by(
        question_load_report(t), lambda r: (*folders(r[0]), r[2])
    ).items():
        yield *key, len(rows), sum(row[3] for row in rows), sum(row[4] for row in rows)


def load_questions(t):
    for _, paper_id, status, block_answers in load(t, _paper_ids(t), t.questions):
        for b, answer in block_answers if status == "loaded" else []:
            links = "\n".join(b.links) if b.links else None
            yield paper_id, b.number, b.stem, *map(
                b.options.get, "ABCD"
            ), links, answer, "Đại số"


def longest(options):
    candidates = [(-len(options[label]), label) for label in "ABCD" if label in options]
    return min(candidates)[1] if candidates else None


def figure_bytes(t):
    readable = (f for f in t.figures if f.content is not None)
    return {(f.academic_year, f.code, f.name): f.content for f in readable}


def documents_to_scores(t):
    papers = {paper: [] for paper in _count_header_papers(t)}
    figures = figure_bytes(t)
    for _, paper, status, block_answers in load(
        t, {paper: paper for paper in papers}, []
    ):
        if status == "loaded":
            papers[paper] += block_answers
    for paper, block_answers in papers.items():
        answered = [(b, answer_key) for b, answer_key in block_answers if b.options]
        geometry = sum(
            any((*paper, name) in figures for name in b.links) for b, _ in answered
        )
        correct_count = sum(
            longest(b.options) == answer_key for b, answer_key in answered
        )
        yield *paper, len(block_answers), len(answered), geometry, correct_count, ratio(
            100 * correct_count, len(answered), 0
        )


def apply_key_corrections(t):
    answers = _resolve_answer_keys(t)
    papers = {paper_id: paper for paper, paper_id in _paper_ids(t).items()}
    for q in t.questions:
        new_answer = answers.get((*papers.get(q.paper_id, ()), q.question_number))
        if len(new_answer or "") == 1 and new_answer != q.correct_answer:
            grades = (
                is_correct(q.ai_answer, answer_key)
                for answer_key in (q.correct_answer, new_answer)
            )
            yield q.id, q.correct_answer, new_answer, *(
                (None, None) if q.ai_answer is None else grades
            )


def _latest_blocks(t, predicate):
    paper_ids, latest = _paper_ids(t), {}
    for d, b in sorted(
        _all_blocks(t), key=lambda x: (x[0].modified_at, x[0].path, -x[1].no)
    ):
        if folders(d.path) in paper_ids and b.number is not None and predicate(b):
            latest[paper_ids[folders(d.path)], b.number] = d, b
    return latest.items()


def latest_storable_blocks(t):
    return _latest_blocks(t, lambda b: not exceeds_text_limit(b.stem))


def reload_revised_documents(t):
    by_id_desc = sorted(t.questions, key=lambda q: -q.id)
    existing_questions = {(q.paper_id, q.question_number): q for q in by_id_desc}
    for question_key, (_, b) in latest_storable_blocks(t):
        if (q := existing_questions.get(question_key)) is None:
            yield *question_key, None, "insert", b.stem, None
        elif (q.question_content, parse_stored_options(q.options)) == (
            b.stem,
            b.options,
        ):
            yield *question_key, q.id, "keep", b.stem, q.ai_answer
        else:
            yield *question_key, q.id, "update", b.stem, None


def stream_load_documents(t):
    for question_key, (d, b) in _latest_blocks(t, lambda b: True):
        yield *question_key, d.path, b.stem, len(b.options), len(b.links)


def stream_regrade_papers(t):
    answers = {
        key: answer
        for key, answer in _resolve_answer_keys(t).items()
        if len(answer or "") == 1
    }
    answered = group_by(
        (q for q in t.questions if q.ai_answer is not None), lambda q: q.paper_id
    )
    for paper, paper_id in _paper_ids(t).items():
        if pairs := [
            (q, answers.get((*paper, q.question_number))) for q in answered[paper_id]
        ]:
            correct_count = sum(
                is_correct(q.ai_answer, new_answer or q.correct_answer)
                for q, new_answer in pairs
            )
            rekeyed_count = sum(new_answer is not None for _, new_answer in pairs)
            yield paper_id, len(
                pairs
            ), rekeyed_count, correct_count, 100 * correct_count / len(pairs)


def stream_questions_with_keys(t):
    lines = _parse_key_lines(t)[0]
    for d, b in _all_blocks(t):
        answer_columns = (None, None, None)
        for line in lines[(*folders(d.path), b.number)][-1:]:
            lag_seconds = (line.file.modified_at - d.modified_at) // timedelta(
                seconds=1
            )
            answer_columns = (line.answer, line.file.path, lag_seconds)
        yield d.path, b.no, b.number, *answer_columns


def _detect_image_format(content):
    if not content:
        return "unreadable" if content is None else "empty"
    if content.startswith(b"\x89PNG\r\n\x1a\n"):
        return "png"
    return "jpeg" if content.startswith(b"\xff\xd8\xff") else "other"


def audit_figures(t):
    papers = {paper_id: paper for paper, paper_id in _paper_ids(t).items()}
    copy_counts = Counter(f.content for f in t.figures if f.content is not None)
    document_refs = Counter(
        (*folders(d.path), name) for d, b in _all_blocks(t) for name in b.links
    )
    question_refs = Counter(
        (*papers.get(q.paper_id, ()), name)
        for q in t.questions
        for name in set(parse_stored_links(q.image_urls))
    )
    for f in t.figures:
        key = (f.academic_year, f.code, f.name)
        ref_counts = question_refs[key], document_refs[key]
        yield *key, _detect_image_format(f.content), copy_counts.get(
            f.content
        ), *ref_counts, not any(ref_counts)
