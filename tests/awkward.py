"""Generate a small question bank of edge cases. All text, including malformed text, is synthetic."""

import json
import random
import unicodedata
from datetime import datetime, timedelta, timezone
from itertools import product

START = datetime(2031, 5, 4, 23, 0, tzinfo=timezone.utc)
YEARS = ("2025", "2031")
CODES = ("001", "101", "102", "103", "104", "205")
NBSP = "\N{NO-BREAK SPACE}"
BOM = "\N{BYTE ORDER MARK}"
OVERSIZED_TEXT = "ạ" * 22_000
FIGURE_NAMES = (
    "1.png",
    "1.PNG",
    "hình 2.png",
    "",
    "../1.png",
    "https://example.org/a.png",
)

HEADERS = (
    *(
        "NĂM {y}\nMã đề thi: {c}\n",
        "MÂ ĐỀ-{c}7 NĂM\n{y}9 ",
        "năm {y} mã" + NBSP + "đề{c}\n",
    ),
    *("NĂM 20 Mã đề 1 Mã đề THI {c}\n", "", BOM + "NĂM {y}\r\n"),
)
QUESTION_MARKERS = (
    *["Câu {}. "] * 6,
    "Câu {}:.\n",
    "CÂU {}. ",
    "câu" + NBSP + "0{} ",
    "Câu\n{}\n",
)
TEXT_FRAGMENTS = (
    *(
        "Tính 𝑥",
        " điểm A. ",
        "góc ABC.",
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        NBSP,
        "\x1c",
        "$",
        "B.",
        "A.",
    ),
    *(
        "![](1.png)",
        "![a]b](hình 2.png)",
        "![]()",
        "![x\n](1.png)",
        f"![]({FIGURE_NAMES[-1]})",
    ),
    *(
        "\\includegraphics{1}",
        unicodedata.normalize("NFD", "Câu 3. "),
        "Câu 4x",
        " cho hàm số ",
    ),
)
KEY_HEADERS = (
    *["ma_de,cau_hoi,dap_an"] * 4,
    BOM + '\r\n" MA_DE",Cau_Hoi ,dap_an,dap_an',
    "cau_hoi,ma_de,x,dap_an",
    "ma_de;cau_hoi;dap_an",
)
ANSWERS = (*"ABCDABCDABCD", "a", "E", "", "𝑥", None)
CATEGORIES = (
    *["Đại số", "Hình học"] * 6,
    *(
        "DAI SO",
        unicodedata.normalize("NFD", "hình học"),
        " Đại số",
        "Đại\x00 số",
        "",
        None,
    ),
)
DIFFICULTIES = (
    "Dễ",
    "Trung bình",
    "Khó",
    "Rất khó",
    "dễ",
    "",
    "Chưa phân loại",
    "𝑥",
    "ﬁ",
    None,
)
JSON_EDGE_CASES = (
    *(
        "{}",
        "[]",
        "null",
        "",
        " ",
        "1",
        '"a"',
        "[1]",
        '{"A": 1}',
        '{"A": null}',
        '["1.png", null]',
    ),
    *(
        '{"A": "x",}',
        "{'A': 'x'}",
        '{"A": "x"} y',
        '["1.png"]]',
        '{"A": "\t"}',
        '["\\q"]',
        "NaN",
    ),
    *(
        '{"B": "1", "A": "2", "B": "\\u00e9\\n/"}',
        ' [ "1.png" ,"1.png"] ',
        '{"E": "x"}',
        "1,2",
    ),
)
ERRORS = (
    *(
        "429",
        "503",
        "UNAVAILABLE retry in 7.5s",
        "high demand",
        "x15032 retry in 3.s",
        "",
        "400",
    ),
    *("RESOURCE_EXHAUSTED retry in 20ms, retry in 0.0004s", "unavailable, retry in 5s"),
)
REPLY_WRAPPERS = (
    *["@", "```json\n@\n```"] * 4,
    *(
        "x^{2} @ end",
        "```JSON @```",
        "````@```",
        "``` 1 ``` @",
        "@ or @",
        "[@]",
        "```[@]```",
    ),
    *("} @", "```json @", "```" + NBSP + "@```", "```@] x```"),
)


def _random_timestamp(rng, seconds=7200):
    return START + timedelta(
        seconds=rng.randrange(seconds), microseconds=rng.choice((0, 999_999))
    )


def _random_fragments(rng, max_count):
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_count)))


def _random_paper_text(rng, year, code):
    numbers = rng.sample(range(14, 34), rng.randint(0, 4))
    numbers += rng.choice([[]] * 12 + [numbers[:1], [2**31], [2**31 - 1], [1, 2]])
    text = rng.choice(HEADERS).format(y=year, c=code)
    for number in numbers:
        labels = rng.choice(("ABCD", "ABCD", "AC", "BCD", "ABDB", ""))
        separator = rng.choice(("\n", " ", "\r\n", "\n\n"))
        text += rng.choice(QUESTION_MARKERS).format(number) + _random_fragments(rng, 4)
        text += (
            "".join(
                f"{separator}{label}. {_random_fragments(rng, 2)}" for label in labels
            )
            + separator
        )
    return text


def _random_key_text(rng):
    lines = [rng.choice(KEY_HEADERS)]
    for _ in range(60):
        code = rng.choice((*CODES, *CODES, "1", "", '"101" ', NBSP + "102"))
        number = rng.choice(
            [rng.randint(1, 33)] * 12 + ["007", "-1", "+2", "1.0", "", 2**31, "٣"]
        )
        answer = rng.choice((*"ABCD" * 6, "a", " ", '"A,B"', '""""', "C,D", '"B'))
        lines.append(
            rng.choice(
                [f"{code},{number},{answer}"] * 20 + ["", " ", f"{code},{number}"]
            )
        )
    return rng.choice(("\n", "\r\n")).join(lines)


def _random_reply(rng):
    fields = [
        (
            "correct_answer",
            rng.choice((*ANSWERS, *"ABCD" * 4, "AB", 7, ["A", "é"], True)),
        ),
        (
            "answer_explanation",
            rng.choice(("\\frac \\sqrt", "\\underline", "it's", {"a": 1.5})),
        ),
        ("difficulty_level", rng.choice((*DIFFICULTIES, "k" * 50, "k" * 51))),
        ("category", rng.choice(CATEGORIES)),
    ]
    fields = [field for field in fields if rng.random() < 0.9]
    fields += rng.choice(
        [[]] * 20 + [[("error", None)], [("correct_answer", None)], fields[:1]]
    )
    ensure_ascii = rng.random() < 0.2
    text = ", ".join(
        f'"{key}": {json.dumps(value, ensure_ascii=ensure_ascii)}'
        for key, value in fields
    )
    text = (
        "{"
        + rng.choice((text, text.replace("\\\\", "\\"), text.replace("\\\\s", "\\s")))
        + "}"
    )
    text = rng.choice(
        [text] * 12 + [text.replace('"', "'")] * 3 + [text[:-1], text[:-1] + ",}"]
    )
    return rng.choice(REPLY_WRAPPERS).replace("@", text)


def _build_question_pool(rng):
    """Build the question pool for papers, including near-duplicates that differ by a word or two."""
    words = "cho hàm số có đồ thị tính giá trị lớn nhất của biểu thức trên đoạn".split()
    pool = []
    for _ in range(8):
        stem = rng.choices(words, k=rng.choice((0, 2, 12, 30)))
        option_texts = [f"${rng.randint(1, 5)}$ đơn vị" for _ in "ABCD"]
        pool += [
            (" ".join(stem + words[:n_extra]), option_texts) for n_extra in range(3)
        ]
    return pool


def _random_question(rng, stem, option_texts):
    options = json.dumps(
        dict(zip(rng.sample("ABCD", 4), option_texts)), ensure_ascii=False
    )
    stem_variants = [
        unicodedata.normalize("NFD", stem),
        NBSP + stem.replace(" ", " \n"),
    ]
    image_urls = json.dumps(rng.choices(FIGURE_NAMES, k=rng.randint(1, 3)))
    return {
        "question_content": rng.choice(
            [stem] * 16 + stem_variants + [_random_fragments(rng, 4), "CÂU 7. x"]
        ),
        "options": rng.choice(
            [options] * 12
            + [unicodedata.normalize("NFD", options), None, rng.choice(JSON_EDGE_CASES)]
        ),
        "image_urls": rng.choice(
            [None] * 12 + [image_urls, image_urls, rng.choice(JSON_EDGE_CASES)]
        ),
        "correct_answer": rng.choice(ANSWERS),
        "difficulty_level": rng.choice(DIFFICULTIES),
    }


def _bank(rng):
    totals = (None, -1, 0, 3, 13, 2**31 - 1)
    paper_keys = [(year, code) for year in YEARS for code in CODES[:-1]]
    papers = [
        {
            "id": 3 * n,
            "academic_year": year,
            "code": code,
            "total_questions": rng.choice(totals),
        }
        for n, (year, code) in enumerate(paper_keys)
    ]
    pool, questions = _build_question_pool(rng), []
    explanations = (
        None,
        "",
        "\frac \times\t1 \neq \nequal\rho \beta\nabla",
        "a\n\notin",
        "b\r\n",
    )
    for offset, paper_id in enumerate((0, 3, 6, 9, 15, 18, 21, 999, None)):
        for number, (stem, option_texts) in enumerate(pool[offset : offset + 17], 1):
            bank_fields = {
                "id": 2 * len(questions) - 4,
                "paper_id": paper_id,
                "question_number": rng.choice([number] * 12 + [None, 0, 1, 2**31 - 1]),
                "ai_answer": rng.choice((*ANSWERS, *[None] * 12)),
                "prompt": rng.choice((None, "stored prompt")),
                "answer_explanation": rng.choice(explanations),
                "category": rng.choice(("Đại số", "Đại số", "Hình học", "khác")),
            }
            questions.append(_random_question(rng, stem, option_texts) | bank_fields)
    imports = []
    for n in range(120):
        faults = [{"question_content": text} for text in (None, OVERSIZED_TEXT, "")]
        faults += [{"correct_answer": "AB", "difficulty_level": "k" * 51}]
        faults += [
            {
                "options": rng.choice(JSON_EDGE_CASES),
                "image_urls": rng.choice(JSON_EDGE_CASES),
            }
        ] * 4
        import_fields = {
            "import_id": 7 * n,
            "paper_id": rng.choice((0, 12, 12, 999, None)),
            "question_number": rng.choice((1, 2, 30, 31, None)),
            "category": rng.choice(CATEGORIES),
        }
        imports.append(
            _random_question(rng, *rng.choice(pool))
            | import_fields
            | rng.choice([{}] * 12 + faults)
        )
    contents = (
        None,
        b"",
        b"\x89PNG\r\n\x1a\n1",
        b"\x89PNG\r\n\x1a\n2",
        b"\xff\xd8\xff",
        b"\x89P",
    )
    return {
        "exam_papers": papers,
        "questions": questions,
        "question_imports": imports + imports[:9],
        "paper_deletions": [
            {"paper_id": p, "requested_at": START} for p in (3, 3, 12, 999, None)
        ],
        "figures": [
            {
                "academic_year": year,
                "code": code,
                "name": name,
                "content": rng.choice(contents),
            }
            for year, code in paper_keys
            for name in rng.sample(FIGURE_NAMES[:4], 3)
        ],
    }


def _calls(rng):
    calls = []
    for call_id in rng.sample(range(-50, 5000), 1200):
        question_id = rng.choice(
            (0, 2 * rng.randrange(-2, 30), 2 * rng.randrange(-4, 170))
        )
        called_at = _random_timestamp(rng)
        always_fails = question_id % 14 == 0
        log_delay = rng.choice([5] * 12 + [3600, 3601, 90_000, -30])
        calls.append(
            {
                "call_id": call_id,
                "run_id": rng.randrange(4),
                "question_id": question_id,
                "model": rng.choice(("alpha", "alpha", "Beta", "gamma", "đelta")),
                "attempt": rng.randint(1, 3),
                "called_at": rng.choice([called_at] * 9 + [START]),
                "latency_ms": rng.choice((None, *rng.sample(range(9000), 5))),
                "prompt": rng.choice((None, f"prompt {call_id}")),
                "response": rng.choice(
                    [_random_reply(rng)] * (0 if always_fails else 20)
                    + [None, "", "{}"]
                ),
                "error": rng.choice(ERRORS) if rng.random() < 0.3 else None,
                "logged_at": called_at + timedelta(seconds=log_delay),
            }
        )
    calls[0] |= {
        "response": json.dumps({"answer_explanation": OVERSIZED_TEXT}),
        "error": None,
    }
    return calls + calls[:60]


def _random_input_files(rng):
    documents, key_files = {}, {}
    for n in range(90):
        year, code = rng.choice(YEARS), rng.choice(CODES)
        name = rng.choice((*["đề thi.md"] * 8, "_a%20.md", "a.MD", "a.tex"))
        text = _random_paper_text(rng, year, rng.choice((code, code, code, "777")))
        documents[f"lô {n}/{year}/{code}/{name}"] = rng.choice([text] * 15 + [None, ""])
    documents |= {
        "loose.md": "Câu 1. x",
        "101/shallow.md": "Câu 1. x A. 1",
        "a/2031/104/long stem.md": f"Câu 40. {OVERSIZED_TEXT}\nA. 1\nCâu 40. y",
        "a/2031/104/long option.md": f"Câu 41. x\nA. {OVERSIZED_TEXT}",
        "a/2031/104/unchanged.md": "Câu 42. same\nA. 1\nB. 2",
    }
    for n in range(16):
        name = rng.choice(
            ("result.csv", "result.csv", "result.csv", "result.cdv", "Result.csv")
        )
        key_files[f"lô {n}/{rng.choice(YEARS)}/{name}"] = _random_key_text(rng)
    key_files |= {
        "result.csv": _random_key_text(rng),
        "x/result.csv": None,
        "y/result.cdv": BOM + "\r\n",
    }
    return {
        name: [
            {"path": p, "text": text, "modified_at": _random_timestamp(rng, 9)}
            for p, text in files.items()
        ]
        for name, files in (
            ("exam_documents", documents),
            ("answer_key_files", key_files),
        )
    }


def _uploads(rng):
    names = (
        "a.pdf",
        "a.PDF",
        "(a).pdf",
        ".pdf",
        "..pdf",
        "pdf",
        "a.pdf.zip",
        "x² đề.v-1_.Pdf",
    )
    contents = (
        None,
        b"",
        b"%PDF-1",
        b"%PDF-1\n",
        b"%PDF-\n\xff",
        "%PDF-1\nđề\f2\n".encode(),
    )
    files = [
        {
            "path": f"{n}.d/{unicodedata.normalize(rng.choice(('NFC', 'NFD')), rng.choice(names))}",
            "length": rng.choice((0, 9, 9, 52428800, 52428801)),
            "content": rng.choice(contents),
            "modified_at": _random_timestamp(rng, 2),
        }
        for n in range(70)
    ]
    pages = []
    page_bounds = (
        None,
        -(2**31),
        -3,
        0,
        1,
        5,
        40,
        63,
        64,
        65,
        128,
        150,
        5000,
        2**31 - 1,
    )
    for source_id in "abc":
        text = "".join(_random_paper_text(rng, "2031", code) for code in CODES * 2)
        page_breaks = sorted(rng.choices(range(len(text)), k=150))
        page_numbers = [*sorted(rng.sample(range(-5, 170), 149)), 4999, 2**31 - 1]
        for page_no, start, end in zip(
            page_numbers, [0, *page_breaks], [*page_breaks, len(text)]
        ):
            page_text = rng.choice([text[start:end]] * 15 + [None])
            pages.append(
                {"source_id": source_id, "page_no": page_no, "text": page_text}
            )
    manifest = [
        {
            "entry_id": n,
            "source_id": rng.choice("aabbz"),
            "slice_id": f"slice {rng.randrange(50)}",
            "start_page": rng.choice(page_bounds[:-3]),
            "end_page": rng.choice(page_bounds),
        }
        for n in rng.sample(range(70), 70)
    ]
    return {
        "source_files": files,
        "source_pages": pages + pages[:20],
        "slice_manifest": manifest,
    }


def _borderline_questions():
    """Link papers 0-3 and 3-15 by exactly ten shared questions, with paper 18 one below the threshold."""
    items_by_paper = {
        0: range(10),
        3: range(20),
        15: range(10, 29),
        18: range(20, 29),
        999: range(19, 29),
    }
    paper_items = [
        (paper_id, item) for paper_id, items in items_by_paper.items() for item in items
    ]
    return [
        {
            "id": 1000 + n,
            "paper_id": paper_id,
            "question_number": 100 + item,
            "question_content": f"bài {item}",
            "options": '{"A": "1", "B": "2"}',
            "correct_answer": ("A", "B", None)[n % 3],
            "category": "Đại số",
        }
        for n, (paper_id, item) in enumerate(paper_items)
    ]


def _borderline_votes():
    """Build calls with majority votes just above and below the threshold for flagging an answer key."""
    vote_patterns = enumerate(["AAA", "AAAB", "AAABB", "AA"] * 3)
    votes = [
        (n, model, letter)
        for n, pattern in vote_patterns
        for model, letter in enumerate(pattern)
    ]
    base_call = {"run_id": 9, "attempt": 1, "called_at": START, "logged_at": START}
    return [
        base_call
        | {"call_id": 9000 + index, "question_id": 1000 + n, "model": f"model {model}"}
        | {"response": json.dumps({"correct_answer": letter})}
        for index, (n, model, letter) in enumerate(votes)
    ]


def _uploaded_papers(documents):
    base_upload = {"length": 9, "modified_at": START}
    return [
        base_upload
        | {
            "path": f"scans/{n}/đề.pdf",
            "content": f"%PDF-1\n{document['text']}".encode(),
        }
        for n, document in enumerate(documents)
    ]


def _misspelled_links(paper):
    names = ("images/Ảnh.JPG", "Ảnh.png", "ảnh.png", "graph", "GRAPH.png", "x]")
    paper_key = {"academic_year": paper["academic_year"], "code": paper["code"]}
    latex_commands = (
        *(
            "\\includegraphics[a}]{Ảnh}\\includegraphics{Ảnh.PNG}",
            "\\includegraphics[]]{graph}",
        ),
        *(
            "\\includegraphics{\\includegraphics{graph}\\includegraphics{x]}",
            "no command",
        ),
    )
    url_lists = (
        None,
        '["Ảnh.jpg", "absent", "Ảnh.jpg"]',
        '["graph", "Graph", "Ảnh"]',
        '["graph"]',
    )
    questions = [
        {"id": 5000 + n, "paper_id": paper["id"], "category": "Đại số"}
        | {"question_content": content, "image_urls": image_urls}
        for n, (content, image_urls) in enumerate(product(latex_commands, url_lists))
    ]
    return questions, [paper_key | {"name": name, "content": b""} for name in names]


def generate_edge_case_tables(seed=0):
    """Generate every input table as a list of dicts. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    tables = {**_bank(rng), **_random_input_files(rng), **_uploads(rng)}
    tables["questions"] += _borderline_questions()
    tables["model_calls"] = _calls(rng) + _borderline_votes()
    tables["source_files"] += _uploaded_papers(tables["exam_documents"])
    questions, figures = _misspelled_links(tables["exam_papers"][0])
    tables["questions"] += questions
    tables["figures"] += figures
    return tables
