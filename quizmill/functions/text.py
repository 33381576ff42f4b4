"""Unicode-aware text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property, and the same set as a regex class.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"

# Matches Latin text, including Vietnamese, with only precomposed accents and no whitespace other
# than spaces. Such text is already in NFC.
_PLAIN_LATIN_PATTERN = r"\A(?>[ -~\xa1-\u02ff\u1e00-\u1eff]*)\z"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_newlines(text: Column | str) -> Column:
    """Convert CRLF and lone CR line endings to LF."""
    cr, lf = F.lit("\r"), F.lit("\n")
    replaced = F.replace(F.replace(text, F.lit("\r\n"), lf), cr, lf)
    return F.coalesce(F.when(F.contains(text, cr), replaced), text)


def first_match(text: Column | str, pattern: str) -> Column:
    """Return the first capture group of the first match; null if there is no match or it is empty."""
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def normalize_nfc(text: Column) -> Column:
    """Normalise to Unicode NFC using the ICU library that Spark bundles for collations."""
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    return F.when(
        text.isNotNull(),
        F.java_method(normalizer, F.lit("compose"), text, F.lit(False)),
    )


def normalize_text(text: Column) -> Column:
    """Normalise to NFC, collapse each run of whitespace into one space and trim."""
    normalized = F.regexp_replace(normalize_nfc(text), f"{SPACE}+", " ")
    return F.trim(
        F.when(text.rlike(_PLAIN_LATIN_PATTERN) & ~text.contains("  "), text).otherwise(
            normalized
        )
    )


def digest(value: Column | str) -> Column:
    """Return the binary SHA-256 of text or bytes, a compact key for shuffles and comparisons."""
    return F.unhex(F.sha2(value, 256))


def format_percent(percent: Column) -> Column:
    """Format with one decimal place, rounding half to even, and append a percent sign."""
    return F.concat(F.format_number(percent, 1), F.lit("%"))


def extract_words(text: Column | str) -> Column:
    """Tokenise text into lowercase words of two or more letters. LaTeX commands count as words."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}\p{L}+"), 0)
