"""Reference implementations for pipelines that chain multiple jobs."""

from hashlib import sha256
from types import SimpleNamespace

from tests.plain import calls, documents, is_correct
from tests.plain.text import parse_stored_options


def _replace_tables(tables, **overrides):
    return SimpleNamespace(**vars(tables) | overrides)


def uploads_to_questions(t):
    existing_papers = {(p.academic_year, p.code): p.id for p in t.exam_papers}
    staged_docs, null_columns = [], (None,) * 8
    for index, (path, _, status, text) in enumerate(
        sorted(documents.convert_source_files(t))
    ):
        year, code = documents.header(text or "")
        if code:
            staged_path = f"{index:06}/{year or '2025'}/{code}/upload.md"
            staged_docs.append(
                SimpleNamespace(path=staged_path, text=text, upload=path)
            )
        else:
            yield path, (
                "no_paper" if status == "converted" else status
            ), None, None, None, *null_columns
    papers = {
        paper: paper for paper in (documents.folders(d.path) for d in staged_docs)
    } | existing_papers
    for d, _, status, block_answers in documents.load(
        _replace_tables(t, exam_documents=staged_docs), papers, t.questions
    ):
        paper = documents.folders(d.path)
        upload = d.upload, status, *paper, paper not in existing_papers
        for b, answer in block_answers if status == "loaded" else []:
            links = "\n".join(b.links) if b.links else None
            yield *upload, b.number, b.stem, *map(b.options.get, "ABCD"), links, answer
        if status != "loaded":
            yield *upload, *null_columns


def refresh_bank(t):
    def grade(answer, answer_key):
        return None if answer is None else is_correct(answer, answer_key)

    papers = {p.id: (p.academic_year, p.code) for p in t.exam_papers}
    answer_keys = {
        row[:3]: row[3]
        for row in documents.load_answer_keys(t)
        if len(row[3] or "") == 1
    }
    resumed = {row[0]: row[1:3] for row in calls.resume_enrichment(t)}
    revisions = {
        row[2] or row[:2]: row for row in documents.reload_revised_documents(t)
    }
    blocks = dict(documents.latest_storable_blocks(t))
    null_fields = {"id": None, "correct_answer": None, "ai_answer": None}
    inserted = [
        SimpleNamespace(paper_id=paper_id, question_number=number, **null_fields)
        for paper_id, number, _, action, *_ in revisions.values()
        if action == "insert"
    ]
    for q in (q for q in t.questions + inserted if q.paper_id in papers):
        question_key = q.paper_id, q.question_number
        action = (
            revisions[q.id or question_key][3]
            if (q.id or question_key) in revisions
            else "untouched"
        )
        if action in ("insert", "update"):
            block = blocks[question_key][1]
            content, answer = block.stem, documents.longest(block.options)
            outcome = "asked" if answer else "failed"
        else:
            content = q.question_content
            outcome, answer = resumed.get(q.id, ("kept", q.ai_answer))
        answer_key = answer_keys.get(
            (*papers[q.paper_id], q.question_number), q.correct_answer
        )
        grades = grade(q.ai_answer, q.correct_answer), grade(answer, answer_key)
        yield *question_key, q.id, action, outcome, content, answer_key, answer, *grades


def extend_bank(t, batches=None):
    """Load ``batches`` of documents and answer key files in order, by default ``t`` as one batch."""
    papers = {(p.academic_year, p.code): p.id for p in t.exam_papers}
    existing_paper_ids = set(papers.values())
    valid_questions = (
        q for q in t.questions if q.paper_id is None or q.paper_id in existing_paper_ids
    )
    bank = [_replace_tables(q, stored_id=q.id, delivery=0) for q in valid_questions]
    key_files = []
    for batch_no, batch in enumerate(batches or [t], 1):
        key_files += batch.answer_key_files
        inputs = _replace_tables(
            t, exam_documents=batch.exam_documents, answer_key_files=key_files
        )
        header_papers = (
            (row[1], row[3]) for row in documents.read_paper_headers(inputs) if row[3]
        )
        papers = {paper: paper for paper in header_papers} | papers
        for _, paper_id, status, block_answers in list(
            documents.load(inputs, papers, bank)
        ):
            base_row = SimpleNamespace(
                paper_id=paper_id, stored_id=None, delivery=batch_no, ai_answer=None
            )
            for b, answer_key in block_answers if status == "loaded" else []:
                parsed = {"question_number": b.number, "question_content": b.stem}
                bank.append(
                    _replace_tables(base_row, **parsed, correct_answer=answer_key)
                )
        answer_keys = {row[:3]: row[3] for row in documents.load_answer_keys(inputs)}
        papers_by_id = {paper_id: paper for paper, paper_id in papers.items()}
        for q in bank:
            answer_key = answer_keys.get(
                (*papers_by_id.get(q.paper_id, ()), q.question_number)
            )
            q.correct_answer = (
                answer_key if len(answer_key or "") == 1 else q.correct_answer
            )

    def get_paper_columns(paper_id):
        return *papers_by_id.get(paper_id, (None, None)), (
            paper_id if paper_id in existing_paper_ids else None
        )

    for q in bank:
        answers = q.correct_answer, q.ai_answer
        lineage = q.stored_id, q.delivery
        yield *get_paper_columns(
            q.paper_id
        ), q.question_number, *lineage, q.question_content, *answers
    for paper_id in papers_by_id.keys() - {q.paper_id for q in bank}:
        yield *get_paper_columns(paper_id), *[None] * 6


def convert_new_uploads(t, batches=None):
    """Convert ``batches`` of uploads, one per run, by default all source files in one run."""
    first_seen = {}
    for run_no, files in enumerate(batches or [t.source_files], 1):
        files = sorted(files, key=lambda f: f.path)
        for f, row in zip(
            files,
            documents.convert_source_files(_replace_tables(t, source_files=files)),
        ):
            if row[2] == "converted":
                first_upload = first_seen.setdefault(f.content, (run_no, f.path))
                yield run_no, *row, first_upload[0], first_upload != (run_no, f.path)
            else:
                yield run_no, *row, None, None


def stream_answer_questions(t):
    def simulate_model_call(content, options):
        if answer := documents.longest(options):
            return "asked", content, answer, sha256(content.encode()).hexdigest()
        return "failed", content, None, None

    blocks = dict(documents.latest_storable_blocks(t))
    revised_ids = set()
    for *question_key, stored_id, action, _, _ in documents.reload_revised_documents(t):
        if action != "keep":
            block = blocks[tuple(question_key)][1]
            revised_ids.add(stored_id)
            yield *question_key, stored_id, *simulate_model_call(
                block.stem, block.options
            )
    paper_ids = {p.id for p in t.exam_papers}
    for q in t.questions:
        if q.paper_id in paper_ids and q.id not in revised_ids:
            stored_result = (
                "kept",
                q.question_content,
                q.ai_answer,
                q.answer_explanation,
            )
            new_result = q.ai_answer is None and simulate_model_call(
                q.question_content, parse_stored_options(q.options)
            )
            yield q.paper_id, q.question_number, q.id, *(new_result or stored_result)
