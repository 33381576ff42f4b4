"""Remove boilerplate lines that occur on many different sites, using only native Spark functions.

Only the number of distinct sites matters, so lines repeated within a single site are kept. Each
line's site count is estimated with HyperLogLog sketches, and computed exactly only when the
estimate is too close to the threshold to decide.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizmill.llm.frames import materialize, row_key, unpack_row, pack_row
from quizmill.operators.groups import hash_bucket
from quizmill.operators.skew import salted_join
from quizmill.sources.lookups import force_shuffle_join

_WHITE_SPACE = " \t\n\v\f\r"

# Each line's partial sketches are pre-aggregated in this many buckets before the final merge.
_MERGE_FANOUT = 32


@dataclass(frozen=True)
class BoilerplateRule:
    """Classify a line as boilerplate if it occurs on at least ``min_sites`` sites.

    Sketches have 2 ** ``sketch_bits`` registers. An estimate within ``doubt`` standard errors of
    the threshold is replaced by the exact count.
    """

    min_sites: int = 5
    sketch_bits: int = 10
    doubt: float = 6.0

    @property
    def margin(self) -> int:
        """The error margin, in sites, around the threshold within which an exact count is needed."""
        standard_error = 1.04 / math.sqrt(2**self.sketch_bits)
        return math.ceil(self.doubt * standard_error * self.min_sites)


def explode_lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Return row_key, line_no, site and line_hash (of the trimmed text) for each non-blank line."""
    lines = docs.select(row_key(), F.xxhash64(site_col).alias("site"), "text").select(
        "row_key", "site", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    trimmed = F.btrim("line", F.lit(_WHITE_SPACE))
    return lines.filter(trimmed != "").select(
        "row_key", "line_no", "site", F.unhex(F.md5(trimmed)).alias("line_hash")
    )


def find_boilerplate_lines(
    occurrences: DataFrame, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Return line_hash, n_uses, n_sites and whether n_sites is ``exact`` per boilerplate line."""
    sketches = occurrences.groupBy(
        "line_hash", hash_bucket(["site"], _MERGE_FANOUT)
    ).agg(
        F.hll_sketch_agg("site", rule.sketch_bits).alias("sketch"),
        F.count("*").alias("n_uses"),
    )
    estimates = sketches.groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_sites"),
        F.sum("n_uses").alias("n_uses"),
    )
    candidates = materialize(
        estimates.filter(f"n_sites >= {rule.min_sites - rule.margin}"), "spread"
    )
    above_margin = F.col("n_sites") > rule.min_sites + rule.margin
    exact_counts = (
        salted_join(
            occurrences,
            candidates.filter(~above_margin),
            "line_hash",
            "n_uses",
            "row_key",
        )
        .groupBy("line_hash", "n_uses")
        .agg(F.count_distinct("site").alias("n_sites"), F.lit(True).alias("exact"))
        .filter(f"n_sites >= {rule.min_sites}")
    )
    return exact_counts.unionByName(
        candidates.filter(above_margin).withColumn("exact", F.lit(False))
    )


def remove_boilerplate(
    docs: DataFrame, site_col: str = "source", rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Remove cross-site lines from ``text``, and add n_lines (before removal) and n_removed.

    Lines are split on line feeds and compared after trimming whitespace. Blank lines are kept, as is
    every row, even if all of its text is removed. Null text stays null and has zero lines. A null
    site counts as one site, and duplicate rows do not increase the site count. IDs may be null or
    duplicated, texts may have any length, and empty input gives an empty result. Other columns pass
    through unless their name collides with an added column.
    """
    occurrences = materialize(explode_lines(docs, site_col), "lines")
    boilerplate = materialize(find_boilerplate_lines(occurrences, rule), "boilerplate")
    lines_to_remove = (
        salted_join(occurrences, boilerplate, "line_hash", "n_uses", "row_key")
        .groupBy("row_key")
        .agg(F.collect_set("line_no").alias("cuts"))
    )
    rows = docs.select(row_key(), pack_row()).join(
        force_shuffle_join(lines_to_remove), "row_key", "left"
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "cuts"
    )
    cleaned = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    text = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(cleaned)
    rows = rows.withColumn("lines", F.split("row.text", "\n")).select(
        F.col("row").withField("text", text).alias("row"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("cuts"), F.lit(0)).cast("long").alias("n_removed"),
    )
    return unpack_row(rows, "n_lines", "n_removed")
