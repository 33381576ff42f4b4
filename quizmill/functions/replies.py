"""Expressions that extract and repair the JSON in a model's free-text reply."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quizmill.functions.text import SPACE, first_match, strip

# Extraction strategies in order of precedence: a code fence, an object whose first key is
# correct_answer, then the outermost braces.
_CODE_FENCE_PATTERN = r"```(?:json)?+((?>[^`]*)(?:`(?!``)[^`]*)*+)```"
_ANSWER_KEY_PATTERN = rf"""\{{{SPACE}*+["']correct_answer["']"""
_BRACES_PATTERN = r"(?s)\A(?>[^{]*)(\{.*\})"

# Matches an escaped backslash, or a backslash that does not start a valid JSON escape.
_BACKSLASH_PATTERN = r'\\(?:\\|(?!["/bfnrt]|u[0-9a-fA-F]{4}))'

# JSON decoding turns the start of LaTeX commands such as \frac or \neq into control characters.
# These patterns match the result, keyed by the letter that the escape sequence consumed.
_CORRUPTED_LATEX_PATTERNS = {
    "b": r"\x08(?=[A-Za-z])",
    "f": r"\f(?=[A-Za-z])",
    "n": r"\n(?=(?:eq|otin|abla)(?![A-Za-z]))",
    "r": r"\r(?=[A-Za-z])",
    "t": r"\t(?=[A-Za-z])",
}


def extraction_strategy(response: Column) -> Column:
    """Return the strategy that :func:`extract_json` uses: 'fence', 'keyed', 'braces' or 'none'."""
    return (
        F.when(response.contains("```") & response.rlike(_CODE_FENCE_PATTERN), "fence")
        .when(response.rlike(_ANSWER_KEY_PATTERN), "keyed")
        .when(response.rlike(_BRACES_PATTERN), "braces")
        .otherwise("none")
    )


def extract_json(response: Column) -> Column:
    """Extract the payload with the first matching strategy, without validating it; null if none matches."""
    fenced_payload = strip(
        F.get(F.regexp_extract_all(response, F.lit(_CODE_FENCE_PATTERN), 1), 0)
    )
    return F.coalesce(
        F.when(response.contains("```"), fenced_payload),
        F.when(
            response.rlike(_ANSWER_KEY_PATTERN),
            F.regexp_extract(response, rf"(?s){_ANSWER_KEY_PATTERN}.*\}}", 0),
        ),
        first_match(response, _BRACES_PATTERN),
    )


def escape_invalid_backslashes(payload: Column) -> Column:
    """Escape every backslash that does not start a valid JSON escape. Valid JSON is unchanged."""
    has_lone_backslash = F.replace(payload, F.lit("\\\\")).contains("\\")
    return F.when(
        has_lone_backslash, F.regexp_replace(payload, _BACKSLASH_PATTERN, r"\\\\")
    ).otherwise(payload)


def normalize_quotes(payload: Column | str) -> Column:
    """Replace single quotes with double quotes, first around keys and then around values."""
    with_normalized_keys = F.regexp_replace(
        payload, rf"'([\p{{L}}0-9_]++)'{SPACE}*+:", '"$1":'
    )
    return F.regexp_replace(with_normalized_keys, rf":{SPACE}*+'([^'\n]*+)'", ': "$1"')


def count_corrupted_latex(text: Column | str) -> Column:
    """Count the LaTeX commands that were decoded into control characters."""
    return F.regexp_count(text, F.lit("|".join(_CORRUPTED_LATEX_PATTERNS.values())))


def restore_latex(text: Column) -> Column:
    """Restore the backslash and first letter of corrupted LaTeX commands."""
    for letter, pattern in _CORRUPTED_LATEX_PATTERNS.items():
        text = F.regexp_replace(text, pattern, rf"\\{letter}")
    return text
