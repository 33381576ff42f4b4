"""Expressions for parsing CSV records whose schema is known only at run time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quizmill.functions.text import strip

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf',((?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^,]*+)'


def split_fields(line: Column) -> Column:
    """Split a line into raw fields. Commas inside double quotes are not delimiters."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquote_field(field: Column) -> Column:
    """Remove the quoting and surrounding whitespace from a raw field."""
    quoted_content, suffix = (
        F.regexp_extract(field, rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)', n)
        for n in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted_content, F.lit('""'), F.lit('"')), suffix)
    return strip(F.when(field.startswith('"'), unquoted).otherwise(field))
