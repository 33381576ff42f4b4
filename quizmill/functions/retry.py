"""Retry policy for model calls, as column expressions for call logs and as Python for live calls."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings of a provider's error message that indicate a transient failure.
RATE_LIMIT_ERRORS = ("429", "RESOURCE_EXHAUSTED")
UNAVAILABLE = ("503", "UNAVAILABLE")
OUTAGE_ERRORS = (*UNAVAILABLE, "high demand")
RETRYABLE_ERRORS = (*RATE_LIMIT_ERRORS, *OUTAGE_ERRORS)

# Matches a provider's authentication and authorisation errors.
AUTH_ERROR_PATTERN = r"\b(?:401|403|UNAUTHENTICATED|PERMISSION_DENIED)\b"

# Maximum attempts per question, then delays in seconds: the pause between questions, the default
# retry delay, the linear backoff step during an outage, and the margin added to a retry hint.
MAX_ATTEMPTS = 3
PAUSE_SECONDS = 10
RETRY_SECONDS = 60
OUTAGE_SECONDS = 120
HINT_MARGIN_SECONDS = 2
RETRY_HINT_PATTERN = r"retry in ([0-9]+(?:\.[0-9]*)?)s"


def contains_any(error: Column, keywords: Iterable[str]) -> Column:
    """Return whether an error message contains any of the keywords; null if there is no error."""
    return error.rlike("|".join(map(re.escape, keywords)))


def is_retryable(error: Column) -> Column:
    """Return whether an error is transient; null if there is no error."""
    return contains_any(error, RETRYABLE_ERRORS)


def is_service_error(error: Column) -> Column:
    """Return whether an error is due to quota, outage or auth rather than the question. Never null."""
    return (is_retryable(error) | error.rlike(AUTH_ERROR_PATTERN)).eqNullSafe(True)


def will_retry(
    error: Column, attempt: Column, max_attempts: int = MAX_ATTEMPTS
) -> Column:
    """Return whether this attempt will be retried. Never null."""
    return (is_retryable(error) & (attempt < max_attempts)).eqNullSafe(True)


def retry_delay(error: Column, attempt: Column) -> Column:
    """Return the seconds to wait after a failed attempt; null unless the error is transient."""
    hinted_delay = (
        F.regexp_extract(error, RETRY_HINT_PATTERN, 1).try_cast("double")
        + HINT_MARGIN_SECONDS
    )
    outage_delay = F.when(
        contains_any(error, UNAVAILABLE), attempt * float(OUTAGE_SECONDS)
    )
    return F.when(
        is_retryable(error),
        F.coalesce(hinted_delay, outage_delay, F.lit(float(RETRY_SECONDS))),
    )


def seconds_before_retry(error: str | None, attempt: int) -> float | None:
    """Compute :func:`retry_delay` in plain Python for a single live call."""
    if error is None or not any(keyword in error for keyword in RETRYABLE_ERRORS):
        return None
    if hint := re.search(RETRY_HINT_PATTERN, error):
        return float(hint[1]) + HINT_MARGIN_SECONDS
    return (
        OUTAGE_SECONDS * attempt
        if any(keyword in error for keyword in UNAVAILABLE)
        else RETRY_SECONDS
    )
