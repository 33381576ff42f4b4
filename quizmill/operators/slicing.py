"""Split bundled sources into papers by page range, and parse the resulting slices.

Ranges are joined to runs of 64 consecutive page numbers, each encoded as a bitmask. This keeps page
text out of the range join and avoids a cross product of pages and slices within a large source.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quizmill.functions import markup
from quizmill.operators.documents import split_stems
from quizmill.operators.groups import union_all, join_aggregate, last_per_group
from quizmill.sources.scratch import checkpoint, checkpoint_with_metrics
from quizmill.vocabulary import DEFAULT_YEAR

PAGE_KEY = ["source_id", "page_no"]

# Slices with more pages than this are parsed in parts of about this size.
PAGES_PER_PART = 256

# Grid levels for the binned range join: at level n, a cell covers 2**n runs. Each range is joined
# at the finest level where it overlaps at most two cells.
_GRID_BITS = (0, 5, 10, 15, 20, 26)

_PAGES_IN_MASK_SQL = "transform(filter(sequence(0, 63), bit -> bit_get(mask, bit) = 1), bit -> run * 64 + bit)"


def get_latest_entries(manifest: DataFrame) -> DataFrame:
    """Return the latest manifest entry per slice, since later entries supersede earlier ones."""
    return last_per_group(manifest, ["slice_id"], ["entry_id"])


def _compute_page_masks(pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute a bitmask per slice and run of the existing pages within the slice's range."""
    runs = (
        pages.groupBy("source_id", F.expr("shiftright(page_no, 6) AS run"))
        .agg(F.expr("bit_or(shiftleft(1L, page_no & 63)) AS present"))
        .withColumn("grid", F.explode(F.lit(list(_GRID_BITS))))
        .withColumn("cell", F.expr("shiftright(run, grid)"))
    )
    grid_cases = (
        f"WHEN (last_run >> {n}) - (first_run >> {n}) <= 1 THEN {n}" for n in _GRID_BITS
    )
    ranges = (
        entries.filter("start_page <= end_page")
        .selectExpr("*", "start_page >> 6 AS first_run", "end_page >> 6 AS last_run")
        .selectExpr("*", f"CASE {' '.join(grid_cases)} END AS grid")
        .selectExpr(
            "*", "explode(sequence(first_run >> grid, last_run >> grid)) AS cell"
        )
    )
    start_mask = "shiftleft(-1L, if(run = first_run, start_page & 63, 0))"
    end_mask = "shiftrightunsigned(-1L, if(run = last_run, 63 - (end_page & 63), 0))"
    return (
        ranges.join(runs, ["source_id", "grid", "cell"])
        .filter("run BETWEEN first_run AND last_run")
        .selectExpr(
            "slice_id",
            "source_id",
            "run",
            f"present & {start_mask} & {end_mask} AS mask",
        )
        .filter("mask != 0")
    )


def _build_slice_index(pages: DataFrame, manifest: DataFrame) -> DataFrame:
    """Map pages to their positions in each slice, with its page count in ``slice_pages``."""
    slice_window = "PARTITION BY slice_id"
    return (
        _compute_page_masks(pages, get_latest_entries(manifest))
        .selectExpr(
            "*",
            f"sum(bit_count(mask)) OVER ({slice_window} ORDER BY run) - bit_count(mask) AS earlier",
            f"sum(bit_count(mask)) OVER ({slice_window}) AS slice_pages",
        )
        .selectExpr("*", f"posexplode({_PAGES_IN_MASK_SQL}) AS (place, page_no)")
        .selectExpr(
            "slice_id",
            "int(earlier + place + 1) AS slice_page_no",
            *PAGE_KEY,
            "slice_pages",
        )
    )


def _join_page_text(index: DataFrame, pages: DataFrame) -> DataFrame:
    return index.join(pages.dropDuplicates(PAGE_KEY), PAGE_KEY)


def slice_pages(pages: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the existing pages in each slice's inclusive range, numbered consecutively from 1."""
    sliced = _join_page_text(_build_slice_index(pages, manifest), pages)
    return sliced.select("slice_id", "slice_page_no", *PAGE_KEY, "text")


def compute_slice_coverage(pages: DataFrame, manifest: DataFrame) -> DataFrame:
    """Count each source's pages, slices, empty slices, and unused, shared and blank pages."""
    entries = get_latest_entries(manifest)
    page_masks = _compute_page_masks(pages, entries)
    page_usage = (
        page_masks.groupBy("source_id", "run", "mask")
        .count()
        .selectExpr(
            "source_id",
            f"explode({_PAGES_IN_MASK_SQL}) AS page_no",
            "count AS uses",
            "false AS blank",
        )
    )
    per_page = (
        union_all(
            page_usage,
            pages.selectExpr(
                *PAGE_KEY, "0L AS uses", "coalesce(text, '') = '' AS blank"
            ),
        )
        .groupBy(*PAGE_KEY)
        .agg(F.sum("uses").alias("uses"), F.bool_or("blank").alias("blank"))
        .selectExpr("source_id", "true AS is_page", "uses", "blank")
    )
    per_slice = entries.join(
        page_masks.groupBy("slice_id").count(), "slice_id", "left"
    ).selectExpr(
        "source_id", "false AS is_page", "coalesce(count, 0) AS uses", "false AS blank"
    )
    return (
        union_all(per_page, per_slice)
        .groupBy("source_id")
        .agg(
            F.expr("count_if(is_page) AS pages"),
            F.expr("count_if(NOT is_page) AS slices"),
            F.expr("count_if(NOT is_page AND uses = 0) AS empty_slices"),
            F.expr("count_if(is_page AND uses = 0) AS unused_pages"),
            F.expr("count_if(is_page AND uses > 1) AS shared_pages"),
            F.expr("count_if(blank) AS textless_pages"),
        )
    )


def _concat_and_parse_pages(pages: DataFrame, *keys: str) -> DataFrame:
    """Concatenate each group's pages in order and parse the header fields and question blocks."""
    text = F.expr(
        r"array_join(sort_array(collect_list(struct(slice_page_no, text))).text, '\n')"
    )
    return (
        pages.groupBy(*keys)
        .agg(text.alias("text"))
        .select(
            *keys,
            markup.extract_year("text").alias("academic_year"),
            markup.extract_paper_code("text").alias("code"),
            markup.split_question_blocks("text").alias("blocks"),
        )
    )


def _explode_blocks(parts: DataFrame) -> DataFrame:
    blocks = parts.select("*", F.posexplode_outer("blocks").alias("place", "block"))
    number = markup.question_number("block")
    return (
        blocks.filter("place IS NOT NULL")
        .withColumn("question_number", number)
        .drop("blocks")
    )


def _parse_short_slices(pages: DataFrame) -> DataFrame:
    numbers = F.sort_array(
        F.transform("blocks", lambda block: markup.question_number(block))
    )
    slices = (
        _concat_and_parse_pages(pages, "slice_id")
        .withColumn("numbers", numbers)
        .withColumn(
            "repeats", F.expr("filter(numbers, (n, at) -> n = get(numbers, at + 1))")
        )
    )
    return _explode_blocks(slices).selectExpr(
        "*", "0 AS earlier", "array_contains(repeats, question_number) AS repeated"
    )


def _split_into_parts(pages: DataFrame, pages_per_part: int) -> DataFrame:
    """Assign page text to parts that begin at a question marker.

    No marker or header field can span the start of a marker, so parts can be parsed independently.
    A page containing a part boundary is split between the previous part and the new one.
    """
    pages = pages.withColumn(
        "stretch", F.expr(f"(slice_page_no - 1) div {pages_per_part}")
    )
    preceding_window = Window.partitionBy("slice_id").orderBy("stretch")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    marker_page_no = F.when(
        F.col("text").rlike(markup.QUESTION_MARKER_PATTERN), F.col("slice_page_no")
    )
    split_points = (
        pages.groupBy("slice_id", "stretch")
        .agg(F.min(marker_page_no).alias("cut"))
        .withColumn(
            "open_part", F.coalesce(F.max("cut").over(preceding_window), F.lit(0))
        )
    )
    split_page_sql = """inline(CASE
        WHEN slice_page_no = cut THEN array(
            struct(open_part AS part, lead AS text),
            struct(cut AS part, substr(text, length(lead) + 1) AS text))
        ELSE array(struct(if(slice_page_no > cut, cut, open_part) AS part, text)) END)"""
    return (
        pages.join(split_points, ["slice_id", "stretch"])
        .withColumn("lead", markup.extract_preamble("text"))
        .selectExpr("slice_id", "slice_page_no", split_page_sql)
    )


def _parse_long_slices(pages: DataFrame, pages_per_part: int) -> DataFrame:
    parts = checkpoint(
        _concat_and_parse_pages(
            _split_into_parts(pages, pages_per_part), "slice_id", "part"
        )
    )
    ordered_window = "PARTITION BY slice_id ORDER BY part"
    unbounded_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    part_metadata = parts.withColumn("blocks", F.size("blocks")).selectExpr(
        "slice_id",
        "part",
        f"sum(blocks) OVER ({ordered_window}) - blocks AS earlier",
        f"first(academic_year, true) OVER ({unbounded_window}) AS academic_year",
        f"first(code, true) OVER ({unbounded_window}) AS code",
    )
    join_keys = ["slice_id", "question_number"]
    counts = _explode_blocks(parts).dropna(subset=join_keys).groupBy(*join_keys).count()
    duplicates = counts.filter("count > 1").selectExpr(*join_keys, "true AS repeated")
    enriched_parts = parts.drop("academic_year", "code").join(
        part_metadata, ["slice_id", "part"]
    )
    return join_aggregate(
        _explode_blocks(enriched_parts), duplicates, join_keys, "left"
    )


def _to_questions(blocks: DataFrame) -> DataFrame:
    return split_stems(blocks).select(
        "slice_id",
        F.expr("int(earlier + place + 1) AS block_no"),
        F.coalesce("academic_year", F.lit(DEFAULT_YEAR)).alias("academic_year"),
        "code",
        "question_number",
        "question_content",
        markup.count_options(F.col("options_text")).alias("option_count"),
        F.expr("repeated IS TRUE AS repeated"),
    )


def parse_slice_questions(
    pages: DataFrame, manifest: DataFrame, pages_per_part: int = PAGES_PER_PART
) -> DataFrame:
    """Parse each slice's questions across page breaks and flag duplicate question numbers."""
    index, metrics = checkpoint_with_metrics(
        _build_slice_index(pages, manifest), longest=F.max("slice_pages")
    )
    pages = pages.filter("text IS NOT NULL")
    is_short = F.col("slice_pages") <= pages_per_part
    blocks = [_parse_short_slices(_join_page_text(index.filter(is_short), pages))]
    if (metrics["longest"] or 0) > pages_per_part:
        long_slices = _join_page_text(index.filter(~is_short), pages)
        blocks.append(_parse_long_slices(long_slices, pages_per_part))
    return union_all(*map(_to_questions, blocks))
