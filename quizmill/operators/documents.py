"""Parse exam documents into headers, question blocks, options and figure links.

Parsing requires no shuffle: each document is expanded into rows by the task that reads it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizmill.functions import markup
from quizmill.functions.binding import project_once
from quizmill.functions.paths import grandparent_folder, parent_folder
from quizmill.operators.groups import last_per_group
from quizmill.schemas import PAPER_KEY, QUESTION_KEY
from quizmill.vocabulary import DEFAULT_YEAR, ANSWER_LETTERS

BLOCK_COLUMNS = ["path", "block_no", "question_number"]

# When several documents contain the same question, the last one in this sort order is kept.
VERSION_ORDER = ["modified_at", "path"]


def filter_markdown_files(documents: DataFrame) -> DataFrame:
    """Return the Markdown exam documents, including unreadable ones."""
    return documents.filter("endswith(path, '.md')")


def filter_readable(documents: DataFrame) -> DataFrame:
    """Return the Markdown exam documents with non-null text."""
    return filter_markdown_files(documents).filter("text IS NOT NULL")


def with_path_keys(documents: DataFrame) -> DataFrame:
    """Add ``academic_year`` and ``code``, parsed from each file's ``<year>/<code>`` folder."""
    return documents.withColumns(
        {"academic_year": grandparent_folder("path"), "code": parent_folder("path")}
    )


def parse_paper_headers(documents: DataFrame) -> DataFrame:
    """Parse the year and code from each document's text and compare them with its folder path."""
    headers = filter_readable(documents).select(
        "path",
        project_once(
            year=markup.extract_year("text"), code=markup.extract_paper_code("text")
        ),
        grandparent_folder("path").alias("folder_year"),
        parent_folder("path").alias("folder_code"),
    )
    return headers.withColumn(
        "academic_year", F.coalesce("year", F.lit(DEFAULT_YEAR))
    ).selectExpr(
        "path",
        "academic_year",
        "year IS NULL AS year_defaulted",
        "code",
        "folder_year",
        "folder_code",
        "(folder_year = academic_year AND folder_code = code) IS TRUE AS agrees",
    )


def resolve_papers(
    documents: DataFrame, papers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``paper_id`` by joining to the registered papers on the folder's year and code."""
    paper_ids = papers.selectExpr(*PAPER_KEY, "id AS paper_id")
    return with_path_keys(filter_markdown_files(documents)).join(
        paper_ids, PAPER_KEY, how
    )


def find_unregistered_documents(documents: DataFrame, papers: DataFrame) -> DataFrame:
    """Return the documents whose folder does not match a registered paper."""
    return resolve_papers(documents, papers, "left_anti")


def skipped_documents(documents: DataFrame, papers: DataFrame) -> DataFrame:
    """Return the path and status ('unregistered' or 'unreadable') of each skipped document."""
    document_flags = documents.selectExpr("path", "text IS NULL AS unreadable")
    return (
        resolve_papers(document_flags, papers, "left")
        .filter("paper_id IS NULL OR unreadable")
        .selectExpr(
            "path", "if(paper_id IS NULL, 'unregistered', 'unreadable') AS status"
        )
    )


def segment_questions(documents: DataFrame) -> DataFrame:
    """Return one row per question marker, replacing text with block_no, question_number and block."""
    passthrough_cols = [name for name in documents.columns if name != "text"]
    blocks = F.posexplode(markup.split_question_blocks("text")).alias("place", "block")
    return (
        filter_readable(documents)
        .select(*passthrough_cols, blocks)
        .select(
            *passthrough_cols,
            F.expr("place + 1 AS block_no"),
            markup.question_number("block").alias("question_number"),
            "block",
        )
    )


def split_stems(blocks: DataFrame) -> DataFrame:
    """Add each block's ``question_content`` and the ``options_text`` that follows it."""
    return (
        blocks.withColumn("head", markup.extract_block_head("block"))
        .withColumns(
            {
                "question_content": markup.extract_question_stem("head"),
                "options_text": markup.extract_options_text("block", "head"),
            }
        )
        .drop("head")
    )


def parse_blocks(blocks: DataFrame) -> DataFrame:
    """Parse each block into ``question_content``, an ``options`` map and an ``images`` array."""
    options = markup.parse_options(F.col("options_text"))
    images = markup.extract_image_refs("block")
    parsed = split_stems(blocks).withColumns({"options": options, "images": images})
    return parsed.drop("block", "options_text")


def extract_question_stems(blocks: DataFrame) -> DataFrame:
    """Return each block's question stem and a ``has_options`` flag."""
    return split_stems(blocks).selectExpr(
        *BLOCK_COLUMNS, "question_content", "options_text != '' AS has_options"
    )


def extract_question_options(blocks: DataFrame) -> DataFrame:
    """Unpivot the answer options into one row per block and option label."""
    option_cols = (
        markup.extract_option_value(F.col("options_text"), label).alias(label)
        for label in ANSWER_LETTERS
    )
    return (
        split_stems(blocks)
        .select(*BLOCK_COLUMNS, *option_cols)
        .unpivot(BLOCK_COLUMNS, list(ANSWER_LETTERS), "label", "option_text")
        .filter("option_text IS NOT NULL")
        .select("path", "block_no", "label", "question_number", "option_text")
    )


def image_links(blocks: DataFrame) -> DataFrame:
    """Return one row per Markdown image link, numbered within its block."""
    links = F.posexplode(markup.extract_image_refs("block")).alias("place", "target")
    return (
        blocks.filter("contains(block, '![')")
        .select(*BLOCK_COLUMNS, links)
        .selectExpr(
            "path",
            "block_no",
            "place + 1 AS link_no",
            "question_number",
            "target",
            "startswith(target, 'http://') OR startswith(target, 'https://') AS is_remote",
        )
    )


def get_latest_versions(blocks: DataFrame) -> DataFrame:
    """Deduplicate blocks by paper and question number.

    Keeps the first matching block of the latest document, ordered by modified_at and then path.
    """
    versions = blocks.select(*QUESTION_KEY, *VERSION_ORDER, "block_no", "block")
    order = [*VERSION_ORDER, -F.col("block_no")]
    return last_per_group(
        versions.filter("question_number IS NOT NULL"), QUESTION_KEY, order
    )
