"""Expressions over slash-separated file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output name used when a file name has no valid characters.
FALLBACK_STEM = "output"


def file_name(path: Column | str) -> Column:
    """Return the last segment of a path."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column | str) -> Column:
    """Return the name of the file's parent folder; null if there is none."""
    return F.try_element_at(F.split(path, "/"), F.lit(-2))


def grandparent_folder(path: Column | str) -> Column:
    """Return the name of the folder above the parent; null if there is none."""
    return F.try_element_at(F.split(path, "/"), F.lit(-3))


def safe_stem(path: Column | str) -> Column:
    """Return the file name without extension, keeping only letters, numbers, hyphens and underscores."""
    stem = F.regexp_replace(file_name(path), r"(?!\A)\.[^.]*+\z|[^\p{L}\p{N}_-]", "")
    return F.coalesce(F.nullif(stem, F.lit("")), F.lit(FALLBACK_STEM))
