"""Streaming jobs over exam documents and answer key files.

Version precedence is determined by row values, never by arrival order, so there is no watermark
and late files are never dropped. A file overwritten in a directory tree is reprocessed as a newer
version. It replaces the questions and answer keys it contains and leaves all others unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from quizmill.functions import times
from quizmill.operators import answer_keys
from quizmill.operators import documents as docs
from quizmill.operators.grading import percent, solved
from quizmill.operators.groups import union_all
from quizmill.schemas import (
    ANSWER_KEY,
    INT,
    LONG,
    PAPER_KEY,
    QUESTION_KEY,
    STRING,
    TIMESTAMP,
    build_schema,
)
from quizmill.sources.lookups import (
    join_stored,
    only,
    filter_newer_rows,
    anti_join_keys,
)
from quizmill.sources.scratch import run_concurrently
from quizmill.sources.tables import Table
from quizmill.sources.workspace import Workspace
from quizmill.streaming.runner import InputFileStream, TriggerConfig

LIVE_QUESTIONS = build_schema(
    paper_id=LONG,
    question_number=INT,
    modified_at=TIMESTAMP,
    path=STRING,
    question_content=STRING,
    options=MapType(STRING, STRING),
    images=ArrayType(STRING),
)
ACTIVE_KEYS = build_schema(
    academic_year=STRING,
    code=STRING,
    question_number=INT,
    correct_answer=STRING,
    path=STRING,
    modified_at=TIMESTAMP,
    line_no=INT,
)
KEYED_QUESTIONS = build_schema(
    path=STRING,
    block_no=INT,
    question_number=INT,
    academic_year=STRING,
    code=STRING,
    modified_at=TIMESTAMP,
    correct_answer=STRING,
    key_path=STRING,
    key_lag_seconds=LONG,
)


def _upsert_answer_keys(table: Table, files: DataFrame, tag: str) -> DataFrame:
    """Upsert a batch of answer key files into the active keys and return the changed rows."""
    incoming = answer_keys.read_answer_keys(files)
    *file_order, line_order = answer_keys.precedence_order()
    updates = filter_newer_rows(
        incoming, table.read(), ANSWER_KEY, [*file_order, "modified_at", line_order]
    )
    return table.upsert(updates, tag)


def stream_load_documents(
    spark: SparkSession,
    data_dir: str,
    bank_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the latest version of each question into ``live_questions`` as documents arrive.

    Unregistered and unreadable documents are listed in ``live_skipped_documents``.
    """
    workspace = Workspace(spark, data_dir, bank_dir)
    papers = workspace.read("exam_papers")
    questions_table = workspace.table("live_questions", QUESTION_KEY).create(
        LIVE_QUESTIONS
    )

    def load_batch(batch: DataFrame, tag: str) -> None:
        blocks = docs.segment_questions(docs.resolve_papers(batch, papers))
        incoming = docs.parse_blocks(docs.get_latest_versions(blocks))
        updates = filter_newer_rows(
            incoming, questions_table.read(), QUESTION_KEY, docs.VERSION_ORDER
        )
        skipped = docs.skipped_documents(batch, papers)
        run_concurrently(
            spark,
            lambda: questions_table.upsert(updates, tag),
            lambda: workspace.table("live_skipped_documents").append(skipped, tag),
        )

    InputFileStream(workspace, "load_documents", ["exam_documents"]).run(
        load_batch, pace
    )
    return questions_table.read().selectExpr(
        *QUESTION_KEY,
        "path",
        "question_content",
        "size(options) AS option_count",
        "size(images) AS image_count",
    )


def _compute_paper_grades(
    papers: DataFrame, answers: DataFrame, keys: DataFrame
) -> DataFrame:
    valid_keys = keys.selectExpr(*ANSWER_KEY, "correct_answer AS key").filter(
        "length(key) = 1"
    )
    return (
        join_stored(
            join_stored(papers, answers, ["paper_id"]), valid_keys, ANSWER_KEY, "left"
        )
        .groupBy("paper_id")
        .agg(
            F.count("*").alias("solved"),
            F.count("key").alias("rekeyed"),
            F.expr("count_if(ai_answer = coalesce(key, correct_answer)) AS correct"),
        )
        .withColumn("accuracy", F.expr(percent("correct", "solved")))
    )


def stream_regrade_papers(
    spark: SparkSession,
    data_dir: str,
    bank_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update ``live_paper_scores`` as answer key files and their corrections arrive.

    The active answer keys are stored in ``grading_keys``. All papers are scored once; after that,
    each batch regrades only the papers whose keys it changed.
    """
    workspace = Workspace(spark, data_dir, bank_dir)
    answers = solved(workspace.read("questions")).select(
        *QUESTION_KEY, "correct_answer", "ai_answer"
    )
    papers = workspace.read("exam_papers").withColumnRenamed("id", "paper_id")
    keys_table = workspace.table("grading_keys", ANSWER_KEY).create(ACTIVE_KEYS)
    scores_table = workspace.table("live_paper_scores", ["paper_id"])

    def regrade_batch(batch: DataFrame, tag: str) -> None:
        changed_papers = (
            _upsert_answer_keys(keys_table, batch, tag).select(*PAPER_KEY).distinct()
        )
        papers_to_grade = (
            papers
            if scores_table.is_new()
            else papers.join(changed_papers, PAPER_KEY, "left_semi")
        )
        scores_table.upsert(
            _compute_paper_grades(papers_to_grade, answers, keys_table.read()), tag
        )

    InputFileStream(workspace, "regrade_papers", ["answer_key_files"]).run(
        regrade_batch, pace
    )
    if scores_table.is_new():
        scores_table.upsert(_compute_paper_grades(papers, answers, keys_table.read()))
    return scores_table.read()


def _join_blocks_with_keys(
    new_blocks: DataFrame,
    keys: DataFrame,
    changed: DataFrame,
    existing_blocks: DataFrame,
) -> DataFrame:
    """Join new blocks with the active answer keys, and existing blocks with the changed keys."""
    block_cols = [*docs.BLOCK_COLUMNS, *PAPER_KEY, "modified_at"]
    key_exprs = [
        *ANSWER_KEY,
        "correct_answer",
        "path AS key_path",
        "modified_at AS keyed_at",
    ]
    return union_all(
        join_stored(
            new_blocks.select(*block_cols),
            keys.selectExpr(*key_exprs),
            ANSWER_KEY,
            "left",
        ),
        join_stored(
            changed.selectExpr(*key_exprs),
            existing_blocks.select(*block_cols),
            ANSWER_KEY,
        ),
    ).withColumn(
        "key_lag_seconds", times.elapsed("modified_at", "keyed_at", times.SECOND)
    )


def stream_questions_with_keys(
    spark: SparkSession,
    data_dir: str,
    bank_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Join questions with their answer keys into ``keyed_questions``, regardless of arrival order.

    A question is written immediately and updated when its key or a correction arrives. Both inputs
    share one query, so each batch sees all earlier data from both. A reprocessed document replaces
    all of its previous blocks.
    """
    workspace = Workspace(spark, data_dir, bank_dir)
    keys_table = workspace.table("arrived_keys", ANSWER_KEY).create(ACTIVE_KEYS)
    questions_table = workspace.table("keyed_questions", ["path", "block_no"]).create(
        KEYED_QUESTIONS
    )

    def join_batch(batch: DataFrame, tag: str) -> None:
        changed_keys = _upsert_answer_keys(
            keys_table, batch.filter("dataset = 'answer_key_files'"), tag
        )
        documents = batch.filter("dataset = 'exam_documents'")
        blocks = docs.segment_questions(docs.with_path_keys(documents))
        existing, replaced = questions_table.read(), None
        if not questions_table.is_new():
            existing, replaced = anti_join_keys(existing, documents[["path"]]), only(
                existing, documents[["path"]]
            )
        questions_table.upsert(
            _join_blocks_with_keys(blocks, keys_table.read(), changed_keys, existing),
            tag,
            clear=replaced,
        )

    InputFileStream(
        workspace, "questions_with_keys", ["exam_documents", "answer_key_files"]
    ).run(join_batch, pace)
    return questions_table.read().drop(*PAPER_KEY, "modified_at")
