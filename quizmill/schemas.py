"""Explicit schemas for every dataset that jobs read. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING, TIMESTAMP = StringType(), TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SOURCE_FILES = build_schema(
    path=STRING, length=LONG, content=BINARY, modified_at=TIMESTAMP
)
SOURCE_PAGES = build_schema(source_id=STRING, page_no=INT, text=STRING)
SLICE_MANIFEST = build_schema(
    entry_id=LONG, source_id=STRING, slice_id=STRING, start_page=INT, end_page=INT
)
TEXT_FILES = build_schema(path=STRING, text=STRING, modified_at=TIMESTAMP)
FIGURES = build_schema(academic_year=STRING, code=STRING, name=STRING, content=BINARY)
FIGURE_FILES = build_schema(
    academic_year=STRING,
    code=STRING,
    name=STRING,
    length=LONG,
    modified_at=TIMESTAMP,
    size_bytes=LONG,
    sha256=STRING,
)
PAPERS = build_schema(id=LONG, code=STRING, academic_year=STRING, total_questions=INT)
QUESTIONS = build_schema(
    id=LONG,
    paper_id=LONG,
    question_number=INT,
    question_content=STRING,
    options=STRING,
    correct_answer=STRING,
    ai_answer=STRING,
    prompt=STRING,
    answer_explanation=STRING,
    difficulty_level=STRING,
    category=STRING,
    image_urls=STRING,
)
QUESTION_IMPORTS = build_schema(
    import_id=LONG,
    paper_id=LONG,
    question_number=INT,
    question_content=STRING,
    options=STRING,
    correct_answer=STRING,
    difficulty_level=STRING,
    category=STRING,
    image_urls=STRING,
)
PAPER_DELETIONS = build_schema(paper_id=LONG, requested_at=TIMESTAMP)
MODEL_CALLS = build_schema(
    call_id=LONG,
    run_id=LONG,
    question_id=LONG,
    model=STRING,
    attempt=INT,
    called_at=TIMESTAMP,
    latency_ms=INT,
    prompt=STRING,
    response=STRING,
    error=STRING,
    logged_at=TIMESTAMP,
)
# The bank's own call log adds the wording fingerprint and the request key passed to the client.
BANK_MODEL_CALLS = StructType(
    [*MODEL_CALLS, *build_schema(wording=LONG, request_key=STRING)]
)

DATASETS = {
    "source_files": SOURCE_FILES,
    "source_pages": SOURCE_PAGES,
    "slice_manifest": SLICE_MANIFEST,
    "exam_documents": TEXT_FILES,
    "answer_key_files": TEXT_FILES,
    "figures": FIGURES,
    "exam_papers": PAPERS,
    "questions": QUESTIONS,
    "question_imports": QUESTION_IMPORTS,
    "paper_deletions": PAPER_DELETIONS,
    "model_calls": MODEL_CALLS,
}

# Natural keys. Codes repeat across years, so a paper is identified by year and code together.
PAPER_KEY = ["academic_year", "code"]
QUESTION_KEY = ["paper_id", "question_number"]
ANSWER_KEY = [*PAPER_KEY, "question_number"]
FIGURE_KEY = [*PAPER_KEY, "name"]
