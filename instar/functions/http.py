"""Classification of the source's HTTP status codes. A null status represents a network error."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Retryable status codes and the maximum number of retries per request.
TRANSIENT_STATUSES = (429, 500, 502, 503, 504)
MAX_RETRIES = 5

# Maximum allowed failure rate for a crawl (inclusive).
MAX_FAILURE_PERCENT = 5


def is_transient(status_col: str) -> Column:
    """Return whether a request is retryable. Never null."""
    return expr(f"coalesce(`{status_col}` IN {TRANSIENT_STATUSES}, true)")


def is_success(status_col: str) -> Column:
    """Return whether the source responded with a non-error status. Never null."""
    return expr(f"`{status_col}` IS NOT NULL AND `{status_col}` < 400")


def exceeds_failure_threshold(failures: Column, total: Column) -> Column:
    """Return whether the failure rate exceeds the limit. Uses integer math so a rate exactly at the limit passes."""
    return failures * 100 > total * MAX_FAILURE_PERCENT
