"""Validation rules that values must pass before they are stored in the bank."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from quizmill.vocabulary import (
    CATEGORIES,
    MAX_ANSWER_CHARS,
    MAX_DIFFICULTY_CHARS,
    MAX_TEXT_BYTES,
)

_LATIN_LETTERS = range(0x41, 0x2200)


def text_too_long(text: Column | str) -> Column:
    """Return whether a stem or explanation exceeds the bank's size limit in bytes."""
    return F.octet_length(text) > MAX_TEXT_BYTES


def answer_too_long(answer: Column | str) -> Column:
    """Return whether an answer is longer than one character. Any single character is allowed."""
    return F.length(answer) > MAX_ANSWER_CHARS


def difficulty_too_long(label: Column | str) -> Column:
    """Return whether a difficulty label exceeds the bank's length limit."""
    return F.length(label) > MAX_DIFFICULTY_CHARS


def _base_letter(letter: str) -> str:
    return unicodedata.normalize("NFD", letter)[0].lower().replace("đ", "d")


@cache
def _accent_insensitive_pattern(label: str) -> str:
    """Build a regex that matches a label ignoring case and accents, whether composed or decomposed."""
    variants: dict[str, str] = {" ": " "}
    for letter in map(chr, _LATIN_LETTERS):
        variants[_base_letter(letter)] = variants.get(_base_letter(letter), "") + letter
    label_pattern = "".join(
        rf"[{variants[_base_letter(letter)]}]\p{{Mn}}*+" for letter in label
    )
    return rf"\A\p{{Mn}}*+{label_pattern}\z"


def canonical_category(text: Column) -> Column:
    """Map text to its canonical category, ignoring case and accents; null if none matches."""
    return F.coalesce(
        F.when(text.isin(*CATEGORIES), text),
        *(
            F.when(text.rlike(_accent_insensitive_pattern(label)), label)
            for label in CATEGORIES
        ),
    )


def list_violated_rules(**rules: Column) -> Column:
    """Return the comma-separated names of the rules whose condition is true, in order; null if none."""
    names = F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return F.nullif(names, F.lit(""))
