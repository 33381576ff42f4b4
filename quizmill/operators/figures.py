"""Resolve the image links of questions against the figure files of their paper."""

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizmill.functions.json_text import decode_image_refs
from quizmill.functions.markup import LATEX_FIGURE
from quizmill.functions.text import digest
from quizmill.operators import documents as docs
from quizmill.operators.groups import union_all, join_aggregate
from quizmill.schemas import FIGURE_KEY, PAPER_KEY
from quizmill.sources.lookups import broadcast_if_small, force_shuffle_join
from quizmill.sources.scratch import checkpoint

# Every figure is sent to the model with this MIME type, regardless of its actual format.
MIME_TYPE = "image/png"

# Hex-encoded file signature of each image format.
MAGIC_BYTES = {"png": "89504E470D0A1A0A", "jpeg": "FFD8FF"}

# Prefixes and suffixes to try when matching a link target to a file name.
NAME_PREFIXES = ("", "images/")
NAME_SUFFIXES = ("", ".png", ".jpg")

_LATEX_TARGET_PATTERN = re.escape(LATEX_FIGURE) + r"(?:\[[^\]]*+\])?\{([^}]*+)\}"


def explode_figure_links(questions: DataFrame) -> DataFrame:
    """Return one row per question and link, with id, academic_year, code, place and name."""
    links = F.posexplode(decode_image_refs(F.col("image_urls"))).alias("place", "name")
    return questions.filter("image_urls IS NOT NULL").select("id", *PAPER_KEY, links)


def resolve_links(
    questions: DataFrame, figures: DataFrame, **metadata_cols: Column
) -> DataFrame:
    """Join each link to its figure, returning id, link_no, name, found and ``metadata_cols``.

    ``questions`` must have id, image_urls, academic_year and code. Metadata columns are computed
    before the join to avoid shuffling image bytes. Names are never treated as paths.
    """
    figure_metadata = figures.filter("content IS NOT NULL").select(
        *FIGURE_KEY,
        F.lit(True).alias("found"),
        *(col.alias(name) for name, col in metadata_cols.items()),
    )
    return (
        explode_figure_links(questions)
        .join(figure_metadata, FIGURE_KEY, "left")
        .selectExpr(
            "id",
            "place + 1 AS link_no",
            "name",
            "found IS TRUE AS found",
            *metadata_cols,
        )
    )


def describe_links(questions: DataFrame, figures: DataFrame) -> DataFrame:
    """Return every link with its figure's MIME type, size and checksum (null if not found)."""
    return resolve_links(
        questions,
        figures,
        mime_type=F.lit(MIME_TYPE),
        size_bytes=F.octet_length("content").cast("long"),
        sha256=F.sha2("content", 256),
    )


def attach_images(questions: DataFrame, figures: DataFrame) -> DataFrame:
    """Add ``images`` (matched figures in link order) and ``missing`` (the unmatched link count).

    The links are broadcast when small enough, so only the bytes of linked figures are shuffled.
    Questions without links are not shuffled at all.
    """
    links = explode_figure_links(questions)
    image_struct = f"struct(place, name, '{MIME_TYPE}' AS mime_type, content AS data)"
    images_by_question = (
        figures.filter("content IS NOT NULL")
        .join(broadcast_if_small(links, links.count()), FIGURE_KEY)
        .groupBy("id")
        .agg(F.expr(f"sort_array(collect_list({image_struct})) AS images"))
    )
    link_count = F.coalesce(
        F.array_size(decode_image_refs(F.col("image_urls"))), F.lit(0)
    )
    return (
        questions.filter("image_urls IS NOT NULL")
        .join(force_shuffle_join(images_by_question), "id", "left")
        .unionByName(questions.filter("image_urls IS NULL"), allowMissingColumns=True)
        .withColumn("images", F.expr("coalesce(images, array())"))
        .withColumn("missing", link_count - F.size("images"))
    )


def with_figure_state(questions: DataFrame, figures: DataFrame) -> DataFrame:
    """Add ``figure_state``: all_found, some_found, none_found, unlinked or no_figure."""
    state_sql = """CASE WHEN every(found) THEN 'all_found' WHEN any(found) THEN 'some_found'
        ELSE 'none_found' END AS link_state"""
    link_states = resolve_links(questions, figures).groupBy("id").agg(F.expr(state_sql))
    unlinked_state = F.when(
        F.col("question_content").contains(LATEX_FIGURE), "unlinked"
    )
    return (
        questions.withColumn("figure_state", unlinked_state.otherwise("no_figure"))
        .join(link_states, "id", "left")
        .withColumn("figure_state", F.coalesce("link_state", "figure_state"))
        .drop("link_state")
    )


def _resolve_targets(targets: DataFrame, figures: DataFrame) -> DataFrame:
    """Return the matching figure ``name`` per id, place and target, or null if none matches."""

    def ascii_lower(col_name: str) -> Column:
        return F.translate(col_name, ascii_uppercase, ascii_lowercase)

    candidate_names = [
        F.concat(F.lit(prefix), ascii_lower("target"), F.lit(suffix))
        for prefix in NAME_PREFIXES
        for suffix in NAME_SUFFIXES
    ]
    figure_names = figures.filter("content IS NOT NULL").select(
        *FIGURE_KEY, ascii_lower("name").alias("spelt")
    )
    return (
        targets.withColumn("spelt", F.explode(F.array(*candidate_names)))
        .join(force_shuffle_join(figure_names), [*PAPER_KEY, "spelt"], "left")
        .groupBy("id", "answered", "place", "is_link", "target")
        .agg(
            F.expr(
                "coalesce(min(name) FILTER (WHERE name = target), min(name)) AS name"
            )
        )
    )


def repair_links(questions: DataFrame, figures: DataFrame) -> DataFrame:
    """Return id, corrected ``links``, repairs and answered for questions with repairable links.

    A link is rewritten to the file name that differs from it only in ASCII case, folder or
    extension. Files referenced only by a LaTeX command in the question content are appended.
    """
    links = F.coalesce(decode_image_refs(F.col("image_urls")), F.array())
    latex_targets = F.coalesce(
        F.regexp_extract_all("question_content", F.lit(_LATEX_TARGET_PATTERN)),
        F.array(),
    )
    targets = (
        questions.withColumns({"links": links, "answered": F.isnotnull("ai_answer")})
        .select(
            "*", F.posexplode(F.concat("links", latex_targets)).alias("place", "target")
        )
        .withColumn("is_link", F.expr("place < size(links)"))
    )
    link_struct = "struct(place, coalesce(name, target) AS name)"
    return (
        _resolve_targets(targets, figures)
        .filter("is_link OR name IS NOT NULL")
        .groupBy("id", "answered")
        .agg(
            F.expr(
                f"sort_array(collect_list(if(is_link, {link_struct}, NULL))).name AS linked"
            ),
            F.expr(
                f"sort_array(collect_list(if(is_link, NULL, {link_struct}))).name AS named"
            ),
            F.expr("count_if(is_link AND name != target) AS renamed"),
        )
        .selectExpr(
            "id",
            "concat(linked, array_except(named, linked)) AS links",
            "int(renamed + size(array_except(named, linked))) AS repairs",
            "answered",
        )
        .filter("repairs > 0")
    )


def audit(figures: DataFrame, documents: DataFrame, questions: DataFrame) -> DataFrame:
    """Report each figure's detected format, number of identical copies and reference counts."""
    format_cases = " ".join(
        f"WHEN startswith(content, X'{magic}') THEN '{fmt}'"
        for fmt, magic in MAGIC_BYTES.items()
    )
    kind_sql = f"""CASE WHEN content IS NULL THEN 'unreadable' WHEN length(content) = 0 THEN 'empty'
        {format_cases} ELSE 'other' END AS kind"""
    files = checkpoint(
        figures.select(*FIGURE_KEY, F.expr(kind_sql), digest("content").alias("digest"))
    )
    duplicate_counts = files.dropna().groupBy("digest").count().filter("count > 1")

    link_names = F.explode(
        F.array_distinct(decode_image_refs(F.col("image_urls")))
    ).alias("name")
    question_links = questions.select(
        *PAPER_KEY, link_names, F.lit(True).alias("stored")
    )
    document_links = docs.with_path_keys(
        docs.image_links(docs.segment_questions(documents))
    )
    link_counts = (
        union_all(
            question_links,
            document_links.selectExpr(*PAPER_KEY, "target AS name", "false AS stored"),
        )
        .groupBy(*FIGURE_KEY)
        .agg(
            F.expr("count_if(stored) AS stored"),
            F.expr("count_if(NOT stored) AS delivered"),
        )
    )
    return (
        join_aggregate(files, duplicate_counts, ["digest"], "left")
        .join(link_counts, FIGURE_KEY, "left")
        .selectExpr(
            *FIGURE_KEY,
            "kind",
            "if(digest IS NULL, NULL, coalesce(count, 1)) AS copies",
            "coalesce(stored, 0) AS question_links",
            "coalesce(delivered, 0) AS document_links",
            "stored IS NULL AS unused",
        )
    )
