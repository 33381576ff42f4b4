"""Determine the question bank inserts and updates for a batch of new or revised documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizmill.functions import markup, rules
from quizmill.functions.json_text import decode_options, encode_json
from quizmill.functions.text import digest
from quizmill.operators import documents as docs
from quizmill.operators.answer_keys import attach_answer_keys
from quizmill.operators.claims import resolve_claims
from quizmill.operators.groups import first_per_group, join_aggregate
from quizmill.operators.integrity import assign_ids, to_question_rows
from quizmill.operators.requests import join_papers
from quizmill.schemas import ANSWER_KEY, PAPER_KEY, QUESTION_KEY
from quizmill.sources.lookups import broadcast_if_small, force_shuffle_join
from quizmill.sources.scratch import checkpoint
from quizmill.vocabulary import ALGEBRA, DEFAULT_TOTAL_QUESTIONS, ANSWER_LETTERS

_NO_KEY_SENTINEL = "\n"
_MAX_INLINE_ANSWERS = 64


def extract_header_papers(documents: DataFrame) -> DataFrame:
    """Return each distinct year and code in the document headers, with a ``documents`` count."""
    headers = docs.parse_paper_headers(documents).filter("code IS NOT NULL")
    return headers.groupBy(*PAPER_KEY).agg(F.count("*").alias("documents"))


def build_new_papers(
    incoming: DataFrame, existing: DataFrame, last_id: Column | int
) -> DataFrame:
    """Return the incoming papers that are not stored yet, assigning ids in year and code order."""
    new_papers = incoming.select(*PAPER_KEY).join(existing, PAPER_KEY, "left_anti")
    with_ids = assign_ids(new_papers, last_id, ["code"], chunk=F.col("academic_year"))
    return with_ids.withColumn("total_questions", F.lit(DEFAULT_TOTAL_QUESTIONS))


def _is_stem_too_long(block: Column) -> Column:
    stem = markup.extract_question_stem(markup.extract_block_head(block))
    return rules.text_too_long(block) & rules.text_too_long(stem)


def _slots(outlines: DataFrame) -> DataFrame:
    """Explode question markers into slots: one row each, with ``place`` and ``question_number``.

    A document without markers produces a single row in which both columns are null.
    """
    slots = outlines.selectExpr("*", "posexplode_outer(markers) AS (place, digits)")
    return slots.withColumn("question_number", F.expr("try_cast(digits AS int)"))


def _find_slots_with_long_keys(outlines: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all slots, populating ``correct_answer`` only where it exceeds the length limit.

    Only oversized answer keys cause a document to be rejected, so slots from papers without one
    skip the answer key join and its shuffle.
    """
    answers = keys.select(*ANSWER_KEY, "correct_answer")
    long_keys = checkpoint(answers.filter(rules.answer_too_long("correct_answer")))
    papers = (
        long_keys.select(*PAPER_KEY).distinct().withColumn("has_long_key", F.lit(True))
    )
    flagged = checkpoint(
        join_aggregate(outlines, force_shuffle_join(papers), PAPER_KEY, "left")
    )
    joined = attach_answer_keys(_slots(flagged.filter("has_long_key")), long_keys)
    return joined.unionByName(
        _slots(flagged.filter("has_long_key IS NULL")), allowMissingColumns=True
    )


def validate_documents(
    documents: DataFrame,
    keys: DataFrame,
    papers: DataFrame,
    existing: DataFrame,
    with_answers: bool = True,
) -> DataFrame:
    """Return one validation row per document: its paper, ``numbers``, ``answers`` and ``reasons``.

    Only question markers are extracted here. Stems and options are parsed later, for accepted
    documents. ``answers`` holds one character per question, in order, with a line feed for a
    missing answer key. It is only needed for loading: if ``with_answers`` is false, it is null
    and the other columns are unaffected.
    """
    has_long_stem = F.exists(markup.split_question_blocks("text"), _is_stem_too_long)
    outlines = documents.select(
        "path",
        F.isnotnull("text").alias("readable"),
        (rules.text_too_long("text") & has_long_stem).alias("long_stem"),
        markup.extract_marker_digits("text").alias("markers"),
    )
    outlines = docs.resolve_papers(outlines, papers, "left")
    if with_answers:
        slots = attach_answer_keys(_slots(outlines), keys)
        sorted_answers = F.sort_array(
            F.collect_list(F.struct("place", "correct_answer"))
        )
        answers = F.array_join(sorted_answers.correct_answer, "", _NO_KEY_SENTINEL)
    else:
        slots = _find_slots_with_long_keys(outlines, keys)
        answers = F.lit(None).cast("string")
    existing_numbers = (
        existing.selectExpr(*QUESTION_KEY, "true AS taken").dropna().distinct()
    )
    document_stats = (
        join_aggregate(slots, existing_numbers, QUESTION_KEY, "left")
        .groupBy("path", "paper_id", "readable", "long_stem")
        .agg(
            F.count("digits").alias("blocks"),
            F.count("question_number").alias("numbered"),
            F.bool_or("taken").alias("taken"),
            F.bool_or(rules.answer_too_long("correct_answer")).alias("long_answer"),
            F.collect_set("question_number").alias("numbers"),
            answers.alias("answers"),
        )
    )
    reasons = rules.list_violated_rules(
        bad_number=F.expr("numbered < blocks"),
        repeated_number=F.expr("size(numbers) < numbered"),
        number_taken=F.col("taken"),
        long_content=F.col("long_stem"),
        long_answer=F.col("long_answer"),
    )
    return document_stats.select(
        "path",
        "paper_id",
        "readable",
        "blocks",
        "numbers",
        "answers",
        reasons.alias("reasons"),
    )


def assign_load_status(validated: DataFrame) -> DataFrame:
    """Add each document's ``status``. Documents load in path order and are never partially loaded.

    ``validated`` is read several times and should be checkpointed.
    """
    candidates = validated.filter(
        "paper_id IS NOT NULL AND blocks > 0 AND reasons IS NULL"
    )
    accepted = resolve_claims(candidates.select("paper_id", "path", "numbers"))
    status = """CASE WHEN paper_id IS NULL THEN 'unregistered' WHEN NOT readable THEN 'unreadable'
        WHEN blocks = 0 THEN 'no_questions' WHEN granted THEN 'loaded' ELSE 'rejected' END"""
    return (
        validated.join(accepted.selectExpr("path", "true AS granted"), "path", "left")
        .withColumn("status", F.expr(status))
        .selectExpr(
            "path",
            "paper_id",
            "status",
            "blocks",
            "if(granted, blocks, 0) AS loaded",
            "if(status = 'rejected', coalesce(reasons, 'number_taken'), NULL) AS reasons",
            "numbers",
            "answers",
        )
    )


def load_totals(outcomes: DataFrame) -> DataFrame:
    """Return a single row with counts of files found, files per status and questions loaded."""
    statuses = ("loaded", "rejected", "no_questions", "unreadable", "unregistered")
    return outcomes.selectExpr(
        "count(*) AS files_found",
        *(f"count_if(status = '{status}') AS files_{status}" for status in statuses),
        "coalesce(sum(loaded), 0) AS questions_loaded",
    )


def build_load_report(outcomes: DataFrame) -> DataFrame:
    """Count files, blocks and loaded questions by paper folder and status."""
    return (
        docs.with_path_keys(outcomes)
        .groupBy(*PAPER_KEY, "status")
        .agg(
            F.count("*").alias("files"),
            F.sum("blocks").alias("blocks"),
            F.sum("loaded").alias("loaded"),
        )
    )


def build_new_questions(
    documents: DataFrame, outcomes: DataFrame, last_id: Column | int
) -> tuple[DataFrame, int]:
    """Return the question rows and row count for accepted documents, one id range per document."""
    accepted = outcomes.filter("status = 'loaded'").select(
        "path", "paper_id", "blocks", "answers"
    )
    sums = F.sum("blocks"), F.sum(F.ceil(F.col("blocks") / _MAX_INLINE_ANSWERS))
    n_rows, size_estimate = (total or 0 for total in accepted.agg(*sums).first())
    id_ranges = broadcast_if_small(
        assign_ids(accepted, last_id, ["path"], F.col("blocks")), size_estimate
    )
    blocks = docs.segment_questions(
        documents.select("path", "text").join(id_ranges, "path")
    )
    with_ids = blocks.selectExpr(
        "id + block_no - 1 AS id",
        *QUESTION_KEY,
        f"nullif(substr(answers, block_no, 1), '{_NO_KEY_SENTINEL}') AS correct_answer",
        "block",
    )
    encoded = {
        "options": encode_json(F.col("options")),
        "image_urls": encode_json(F.col("images")),
    }
    return to_question_rows(docs.parse_blocks(with_ids).withColumns(encoded)), n_rows


def flatten_questions(questions: DataFrame) -> DataFrame:
    """Flatten questions for display, with one column per option and one image URL per line."""
    return questions.withColumn(
        "options", F.from_json("options", "map<string,string>")
    ).selectExpr(
        *QUESTION_KEY,
        "id",
        "question_content",
        *(f"options['{label}'] AS option_{label.lower()}" for label in ANSWER_LETTERS),
        r"array_join(from_json(image_urls, 'array<string>'), '\n') AS image_urls",
        "correct_answer",
        "category",
    )


def get_latest_questions(documents: DataFrame, papers: DataFrame) -> DataFrame:
    """Parse the latest version of each question, ignoring versions whose stem is too long."""
    blocks = docs.segment_questions(docs.resolve_papers(documents, papers))
    return docs.parse_blocks(
        docs.get_latest_versions(blocks.filter(~_is_stem_too_long(F.col("block"))))
    )


def classify_revisions(
    incoming: DataFrame, existing: DataFrame, *extra_cols: str
) -> DataFrame:
    """Compare parsed questions with stored ones and add an ``action``: insert, update or keep.

    Columns named in ``extra_cols`` are passed through from ``incoming``.
    """
    stored = existing.dropna(subset=QUESTION_KEY).select(
        *QUESTION_KEY,
        F.col("id").alias("stored_id"),
        digest("question_content").alias("stored_digest"),
        F.col("options").alias("stored_options"),
        "correct_answer",
        "ai_answer",
    )
    same_options = F.col("options").eqNullSafe(
        F.to_json(decode_options(F.col("stored_options")))
    )
    action = (
        F.when(F.isnull("stored_id"), "insert")
        .when(
            (digest("question_content") == F.col("stored_digest")) & same_options,
            "keep",
        )
        .otherwise("update")
    )
    return (
        incoming.join(
            first_per_group(stored, QUESTION_KEY, ["stored_id"]), QUESTION_KEY, "left"
        )
        .withColumn("options", encode_json(F.col("options")))
        .withColumns({"action": action, "image_urls": encode_json(F.col("images"))})
        .selectExpr(
            *QUESTION_KEY,
            "stored_id",
            "action",
            "question_content",
            "if(action = 'keep', ai_answer, NULL) AS ai_answer",
            "options",
            "image_urls",
            "correct_answer",
            *extra_cols,
        )
    )


def build_upsert_rows(revisions: DataFrame, last_id: Column | int) -> DataFrame:
    """Build the rows to upsert. Updated rows keep their id and answer key and reset to pending."""
    changed = revisions.filter("action != 'keep'")
    with_ids = assign_ids(changed, last_id, QUESTION_KEY, F.isnull("stored_id"))
    return to_question_rows(
        with_ids.withColumns(
            {"id": F.coalesce("stored_id", "id"), "category": F.lit(ALGEBRA)}
        )
    )


def find_key_corrections(
    questions: DataFrame, papers: DataFrame, keys: DataFrame
) -> DataFrame:
    """Return stored questions corrected by a one-character answer key, with old and new grades."""
    new_answers = force_shuffle_join(
        keys.selectExpr(*ANSWER_KEY, "correct_answer AS new_answer")
    )
    return (
        join_aggregate(join_papers(questions, papers), new_answers, ANSWER_KEY)
        .filter("length(new_answer) = 1 AND NOT new_answer <=> correct_answer")
        .selectExpr(
            "id",
            "correct_answer AS old_answer",
            "new_answer",
            "if(ai_answer IS NULL, NULL, ai_answer <=> correct_answer) AS was_correct",
            "ai_answer = new_answer AS is_correct",
        )
    )
