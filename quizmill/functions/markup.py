"""Expressions that parse an exam paper's Markdown: header, question blocks, options and figures.

The patterns consume ordinary text with character classes and repeat groups possessively, so matching
is linear and does not recurse on very long questions. Substring search replaces regex where possible.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quizmill.functions.text import SPACE, first_match, normalize_newlines, strip
from quizmill.vocabulary import ANSWER_LETTERS

# Header fields: "NĂM 2031" gives the year and "Mã đề thi: 205" the paper code. OCR often misreads
# "mã" as "mâ".
YEAR_PATTERN = rf"NĂM{SPACE}++([0-9]{{4}})"
PAPER_CODE_PATTERN = rf"(?iu)m[ãâ]{SPACE}++đề(?:{SPACE}++thi)?[-:{SPACE}]*+([0-9]{{3}})"

# A question starts at a marker such as "Câu 12.", matched case-insensitively anywhere in the text.
QUESTION_MARKER_PATTERN = rf"[cC][âÂ][uU]{SPACE}++([0-9]++)[:.{SPACE}]"
_UP_TO_MARKER_PATTERN = rf"[^cC]*(?:(?!{QUESTION_MARKER_PATTERN})[cC][^cC]*)*+"

# Options start at the first "A." preceded by whitespace.
_FIRST_LABEL_PATTERN = rf"A(?<={SPACE}A)\."
_UP_TO_OPTIONS_PATTERN = rf"[^A]*(?:(?!{_FIRST_LABEL_PATTERN})A[^A]*)*+"
_LEADING_MARKER_PATTERN = rf"\ACâu{SPACE}++[0-9]++[:.{SPACE}]++"

IMAGE_LINK_PATTERN = r"!\[(?>[^\n]*?\]\()([^)\n]*+)\)"

# The LaTeX command for including a figure. It is not recognised as an image link.
LATEX_FIGURE = r"\includegraphics"


def extract_year(text: Column | str) -> Column:
    """Extract the first year in the text; null if there is none."""
    return first_match(text, YEAR_PATTERN)


def extract_paper_code(text: Column | str) -> Column:
    """Extract the first three-digit paper code in the text; null if there is none."""
    return first_match(text, PAPER_CODE_PATTERN)


def extract_preamble(text: Column | str) -> Column:
    """Extract the text before the first question marker, or the whole text if there is no marker."""
    return F.regexp_extract(text, rf"\A{_UP_TO_MARKER_PATTERN}", 0)


def split_question_blocks(text: Column | str) -> Column:
    """Split the text into one block per question marker, with line endings normalised to LF."""
    return F.regexp_extract_all(
        normalize_newlines(text),
        F.lit(QUESTION_MARKER_PATTERN + _UP_TO_MARKER_PATTERN),
        0,
    )


def extract_marker_digits(text: Column | str) -> Column:
    """Extract the digits of every question marker, a cheap way to list a document's questions."""
    return F.regexp_extract_all(
        text, F.lit(QUESTION_MARKER_PATTERN + _UP_TO_MARKER_PATTERN), 1
    )


def question_number(block: Column | str) -> Column:
    """Return the number in a block's marker; null if it overflows an int."""
    return F.regexp_extract(block, QUESTION_MARKER_PATTERN, 1).try_cast("int")


def extract_block_head(block: Column | str) -> Column:
    """Extract the text before option A, or the whole block if there is no option A."""
    substring_head = F.substring_index(block, "A.", 1)
    regex_head = F.regexp_extract(block, rf"\A{_UP_TO_OPTIONS_PATTERN}", 0)
    return F.when(substring_head.endswith("\n"), substring_head).otherwise(regex_head)


def extract_question_stem(head: Column | str) -> Column:
    """Extract the question text from a block's head. Only a marker spelt "Câu" is removed."""
    return strip(F.regexp_replace(head, _LEADING_MARKER_PATTERN, ""))


def extract_options_text(block: Column | str, head: Column | str) -> Column:
    """Extract the text after a block's head; empty if the block has no options."""
    return F.substr(block, F.length(head) + 1)


def extract_option_value(options: Column, label: str) -> Column:
    """Extract the value of a label's last occurrence in the options text; null if it is absent.

    A value ends at the next label, even inside a word, or at a blank line after its start.
    """
    value = F.substring_index(options, f"{label}.", -1)
    for other_label in ANSWER_LETTERS:
        if other_label != label:
            value = F.substring_index(value, f"{other_label}.", 1)
    return F.when(
        options.contains(f"{label}."), strip(F.substring_index(strip(value), "\n\n", 1))
    )


def count_options(options: Column) -> Column:
    """Count the distinct labels in the options text."""
    return sum(options.contains(f"{label}.").cast("int") for label in ANSWER_LETTERS)


def parse_options(options: Column) -> Column:
    """Parse the options text into a map from label to value, in label order."""
    values = F.array(
        *(extract_option_value(options, label) for label in ANSWER_LETTERS)
    )
    values_by_label = F.map_from_arrays(F.lit(list(ANSWER_LETTERS)), values)
    return F.map_filter(values_by_label, lambda _, value: value.isNotNull())


def extract_image_refs(block: Column | str) -> Column:
    """Extract the targets of a block's Markdown image links, preserving order and duplicates."""
    links = F.regexp_extract_all(block, F.lit(IMAGE_LINK_PATTERN), 1)
    return F.when(F.contains(block, F.lit("![")), links).otherwise(F.array())
