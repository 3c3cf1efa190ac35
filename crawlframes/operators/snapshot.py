"""Build a snapshot of the latest valid response per URL and look up frontier URLs in it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframes.functions.status import NOT_IN_SNAPSHOT
from crawlframes.functions.urls import strip_fragment
from crawlframes.operators.sketches import prefilter_by_bloom
from crawlframes.operators.skew import top_per_group

SNAPSHOT_COLUMNS = [
    "url",
    "response_id",
    "host",
    "fetched_at",
    "status_code",
    "error",
    "content_type",
    "final_url",
    "html",
]

_IS_VALID = "(status_code IS NULL AND error IS NOT NULL) OR (status_code IS NOT NULL AND error IS NULL)"
_RESPONSE_COLUMNS = ["status_code", "error", "content_type", "html"]


def get_valid_responses(responses: DataFrame) -> DataFrame:
    """Return responses that have either a status code or an error, but not both."""
    return responses.filter(_IS_VALID)


def get_invalid_responses(responses: DataFrame, *id_columns: str) -> DataFrame:
    """Return invalid responses, deduplicated by ``id_columns``, with a rejection ``reason``."""
    reason = F.expr("IF(error IS NULL, 'no_status_or_error', 'both_status_and_error')")
    return (
        responses.filter(f"NOT ({_IS_VALID})")
        .dropDuplicates(list(id_columns))
        .withColumn("reason", reason)
    )


def get_latest_per_url(fetches: DataFrame, id_column: str = "response_id") -> DataFrame:
    """Return the latest row per URL by ``fetched_at``, even if that fetch failed. Ties are broken by highest ID."""
    return top_per_group(
        fetches, ["url"], [F.desc("fetched_at"), F.desc(id_column)], 1, "_age"
    ).drop("_age")


def get_current_pages(responses: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``url``, ``response_id``, ``fetched_at`` and ``columns`` from the latest valid response per URL.

    ``columns`` are evaluated before the shuffle, so pass analysed responses and project only what is needed here.
    """
    return get_latest_per_url(
        get_valid_responses(responses).select(
            "url", "response_id", "fetched_at", *columns
        )
    )


def get_request_urls(frontier: DataFrame) -> DataFrame:
    """Return the frontier's distinct request URLs, with fragments stripped."""
    return frontier.select(strip_fragment("url").alias("url")).distinct()


def fetch_stored(frontier: DataFrame, responses: DataFrame) -> DataFrame:
    """Run ``lookup_frontier_responses`` on raw responses, using a Bloom filter to drop unrequested URLs map-side."""
    return lookup_frontier_responses(
        frontier,
        get_current_pages(
            prefilter_by_bloom(responses, get_request_urls(frontier)),
            *_RESPONSE_COLUMNS,
        ),
    )


def lookup_frontier_responses(frontier: DataFrame, pages: DataFrame) -> DataFrame:
    """Look up the response for each distinct frontier ``url`` in ``pages``, which must have one row per URL.

    Exactly one of ``status_code`` and ``error`` is set in each output row.
    """
    responses = pages.selectExpr("url AS _page", *_RESPONSE_COLUMNS, "response_id")
    return (
        frontier.withColumn("_page", strip_fragment("url"))
        .join(responses, "_page", "left")
        .withColumn(
            "error",
            F.expr(
                f"IF(status_code IS NULL, coalesce(error, '{NOT_IN_SNAPSHOT}'), NULL)"
            ),
        )
        .select(*frontier.columns, "response_id", *_RESPONSE_COLUMNS)
    )
