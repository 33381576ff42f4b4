"""Helpers that prevent an expensive expression from being evaluated more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` refers to it."""
    return F.transform(F.array(value), body)[0]


def project_once(**columns: Column) -> Column:
    """Project named columns so that downstream filters do not recompute them.

    Predicate pushdown copies a projected column's whole expression into the filter. These columns
    are produced by a single-row generator, which acts as a pushdown barrier.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )
