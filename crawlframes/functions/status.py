"""Column expressions for fetch status: a three-digit HTTP code, or the exception name if the fetch raised one."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_IN_SNAPSHOT = "NotInSnapshot"
NO_STATUS = "NoStatus"
BAD_LINK = "ValueError"
RATE_LIMITED = "429"

# SQL predicate matching log entries for rate-limited requests.
IS_RATE_LIMITED = f"status = '{RATE_LIMITED}'"


def fetch_status(status_code: Column, error: Column) -> Column:
    return F.coalesce(error, status_code.cast("string"), F.lit(NO_STATUS))


def is_ok(status: Column) -> Column:
    return status.rlike(r"\A[0-3][0-9]{2}\z")


def classify_status(status: Column) -> Column:
    """Classify a status as 'OK' (code below 400), 'FAIL' (code 400 or above) or 'ERR' (anything else)."""
    return (
        F.when(is_ok(status), "OK")
        .when(status.rlike(r"\A[0-9]{3}\z"), "FAIL")
        .otherwise("ERR")
    )


def is_transient_failure(status: Column) -> Column:
    """Check whether a failure is retryable: rate limiting, a server error or no response."""
    return (status == RATE_LIMITED) | ~status.rlike(r"\A[0-46-9][0-9]{2}\z")
