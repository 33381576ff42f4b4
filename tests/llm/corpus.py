"""Synthetic documents and DataFrame helpers for the tests."""

import random
import re
import string

from pyspark.sql.types import StructType

from quizmill.sources.scratch import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

_SYLLABLES = "ka lo mi ren tus pé vor an ie sch ung do ba ñe qui the of".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_prose(seed, n_words):
    """Generate text that compresses like prose and shares no long substring across seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def table(spark, rows, ddl=DOCUMENTS_SCHEMA, clashing=()):
    """Create a DataFrame from tuples, adding each ``clashing`` column with its name as its value."""
    df = create_small_df(spark, rows, StructType.fromDDL(ddl))
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in clashing))


def collect_records(df):
    return df.toArrow().to_pylist()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
