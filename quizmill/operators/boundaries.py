"""Detect paper boundaries in multi-paper sources from the paper headers.

Each page is reduced map-side to one narrow row per text segment between paper codes. Running
aggregates are then computed over chunks of pages, so a long source is never sorted in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizmill.functions import markup
from quizmill.operators.groups import with_prefix_max, with_prefix_sum
from quizmill.operators.integrity import assign_ids
from quizmill.sources.scratch import checkpoint
from quizmill.vocabulary import DEFAULT_YEAR, ANSWER_LETTERS

# Each chunk spans 2**CHUNK_BITS page numbers and is sorted in a single task.
CHUNK_BITS = 10

_OPTION_LINE_PATTERN = rf"(?:\A|[\n\r])[{''.join(ANSWER_LETTERS)}]\."
_POSITION_COLUMNS = ["page_no", "place"]


def split_page_segments(pages: DataFrame) -> DataFrame:
    """Split each page into segments at each paper ``code`` and count their question ``markers``.

    ``place`` 0 is the segment before the first code. It is dropped if the page has a code with no
    question marker or option line before it, since such a page has no content from the previous paper.
    """
    text = F.coalesce("text", F.lit(""))
    parsed = pages.select(
        "source_id",
        "page_no",
        F.coalesce(markup.extract_year(text), F.lit(DEFAULT_YEAR)).alias(
            "academic_year"
        ),
        F.regexp_extract_all(text, F.lit(markup.PAPER_CODE_PATTERN), 1).alias("codes"),
        F.split(text, markup.PAPER_CODE_PATTERN).alias("stretches"),
    )
    marker_count = F.regexp_count("stretch", F.lit(markup.QUESTION_MARKER_PATTERN))
    return (
        parsed.select("*", F.posexplode("stretches").alias("place", "stretch"))
        .withColumn("markers", marker_count)
        .withColumn("has_option", F.col("stretch").rlike(_OPTION_LINE_PATTERN))
        .filter("place > 0 OR size(codes) = 0 OR markers > 0 OR has_option")
        .selectExpr(
            "source_id",
            *_POSITION_COLUMNS,
            "academic_year",
            "get(codes, place - 1) AS code",
            "markers",
            "place < size(codes) AS page_goes_on",
        )
        .distinct()
    )


def detect_paper_ranges(segments: DataFrame) -> DataFrame:
    """Return one page range per source and paper, starting a new paper when the code changes.

    A paper ends on the page of its last segment. ``shares_page`` is true if the next paper starts
    on that page. ``segments`` is read twice and should be checkpointed.
    """
    window_args = ["source_id"], F.shiftright("page_no", CHUNK_BITS), _POSITION_COLUMNS
    code_position = F.when(F.isnotnull("code"), F.struct(*_POSITION_COLUMNS, "code"))
    start_flag = F.expr("int(code IS NOT NULL AND NOT code <=> previous.code)")
    flagged = with_prefix_max(
        segments, "previous", code_position, *window_args
    ).withColumn("starts", start_flag)
    return (
        with_prefix_sum(
            checkpoint(flagged.drop("previous")),
            "earlier",
            F.col("starts"),
            *window_args,
        )
        .withColumn("paper_no", F.expr("int(earlier + starts)"))
        .filter("paper_no > 0")
        .groupBy("source_id", "paper_no")
        .agg(
            F.expr("max(if(starts = 1, academic_year, NULL)) AS academic_year"),
            F.expr("max(code) AS code"),
            F.expr("min(page_no) AS start_page"),
            F.expr("max(page_no) AS end_page"),
            F.expr(
                "max(struct(page_no, place, page_goes_on)).page_goes_on AS shares_page"
            ),
            F.expr("sum(markers) AS questions"),
        )
    )


def find_sources_without_papers(segments: DataFrame) -> DataFrame:
    """Return sources with no paper code on any page, with their page and question marker counts."""
    return (
        segments.groupBy("source_id")
        .agg(F.count("*"), F.sum("markers"), F.count("code"))
        .toDF("source_id", "pages", "questions", "codes")
        .filter("codes = 0")
        .drop("codes")
    )


def to_manifest(
    ranges: DataFrame, previous_entries: DataFrame, id_offset: Column
) -> DataFrame:
    """Convert page ranges to manifest entries for slices named ``<source_id>/<paper_no>``.

    Slices in ``previous_entries`` that are no longer detected get an empty range, which clears
    their pages. Entry ids count down from ``-id_offset``, so a manual entry for the same slice
    overrides the derived one.
    """
    slices = ranges.withColumn("slice_id", F.concat_ws("/", "source_id", "paper_no"))
    stale_slices = previous_entries.select("source_id", "slice_id").join(
        slices, "slice_id", "left_anti"
    )
    entries = slices.unionByName(stale_slices, allowMissingColumns=True)
    numbered = assign_ids(entries, id_offset, ["slice_id"])
    return numbered.selectExpr(
        "-id AS entry_id", "source_id", "slice_id", "start_page", "end_page"
    )
