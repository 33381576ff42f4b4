"""Expressions that fingerprint question versions and match logged prompts to them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quizmill.functions.json_text import decode_options
from quizmill.functions.prompts import build_prompt


def question_fingerprint() -> Column:
    """Return a 64-bit hash of question_content and options, for comparing versions of a question.

    Options are hashed as label-to-text pairs regardless of JSON formatting; malformed ones as null.
    """
    canonical_options = F.to_json(decode_options(F.col("options")))
    return F.xxhash64("question_content", canonical_options).alias("wording")


def prompt_match_score(prompt: Column, content: Column, options: Column) -> Column:
    """Score how well a prompt matches a question version; null if it does not contain the content.

    The version with the highest score is the best match. An exact match with our own prompt ranks
    first. Otherwise versions rank by the number of content and option characters found, so a
    version that is a substring of another is not assigned the longer version's prompts.
    """

    def matched_length(text: Column) -> Column:
        return F.when(prompt.contains(text), F.length(text)).otherwise(0)

    def add_option_score(acc: Column, option: Column) -> Column:
        return (
            acc
            + matched_length(option.value)
            + matched_length(F.concat_ws(". ", option.key, option.value))
        )

    is_exact_match = prompt.isin(
        *(
            build_prompt(content, options, F.lit(has_figures))
            for has_figures in (True, False)
        )
    )
    option_chars = F.reduce(
        F.map_entries(decode_options(options)), F.lit(0), add_option_score
    )
    matched_chars = (
        F.length(content) + matched_length(options) + F.coalesce(option_chars, F.lit(0))
    )
    score = F.struct(is_exact_match.alias("is_own"), matched_chars.alias("characters"))
    return F.when(prompt.contains(content), score)
