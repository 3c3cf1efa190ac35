"""Redirect chain resolution over a table of single-hop HTTP responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframes.functions.pages import resolve_links
from crawlframes.functions.status import BAD_LINK, fetch_status
from crawlframes.functions.urls import clean_url, is_malformed, strip_fragment
from crawlframes.operators.skew import lookup, top_per_group
from crawlframes.sources.scratch import Scratch, materialize

MAX_REDIRECTS = 30
TOO_MANY_REDIRECTS_ERROR = "TooManyRedirects"
CONNECTION_ERROR = "ConnectionError"

_IS_REDIRECT_EXPR = "(error IS NULL AND status_code IN (301, 302, 303, 307, 308) AND location != '') IS TRUE AS redirects"
_IS_UNRESOLVED = "status IS NULL"


def resolve_redirect_chains(responses: DataFrame) -> DataFrame:
    """Return the final ``status``, ``final_url``, ``hops`` and ``total_ms`` for each URL that redirects.

    Each URL uses the response with the highest ``answer_id`` for that URL without its fragment. A chain has no final
    URL if it reaches a malformed location or a target with no response, or exceeds ``MAX_REDIRECTS``, which also ends
    loops. Each iteration joins every unresolved chain to its target's chain (pointer doubling), so five iterations
    reach that limit.
    """
    columns = [
        "url",
        "answer_id",
        "status_code",
        "error",
        "location",
        "answer_ms",
        _IS_REDIRECT_EXPR,
    ]
    with Scratch(responses.sparkSession) as scratch:
        latest_responses = scratch.table(
            top_per_group(
                responses.selectExpr(*columns), ["url"], [F.desc("answer_id")], 1, "age"
            )
        )
        chains, metrics = scratch.measured(
            _init_chains(latest_responses), open=F.count_if(F.expr(_IS_UNRESOLVED))
        )
        for _ in range(MAX_REDIRECTS.bit_length()):
            if metrics["open"]:
                chains, metrics = scratch.measured(
                    _apply_pointer_doubling(chains),
                    open=F.count_if(F.expr(_IS_UNRESOLVED)),
                )
        requested_urls = latest_responses.select(
            "url", strip_fragment("url").alias("page")
        )
        return materialize(
            lookup(
                requested_urls, chains.withColumnRenamed("url", "page"), "page"
            ).selectExpr(
                "url",
                f"IF(hops > {MAX_REDIRECTS}, '{TOO_MANY_REDIRECTS_ERROR}', status) AS status",
                f"IF(hops > {MAX_REDIRECTS}, NULL, final_url) AS final_url",
                f"least(hops, {MAX_REDIRECTS + 1}) AS hops",
                f"aggregate(slice(times, 1, {MAX_REDIRECTS + 1}), 0L, (total, ms) -> total + ms) AS total_ms",
            )
        )


def _init_chains(latest_responses: DataFrame) -> DataFrame:
    """Create a one-hop chain for each redirect. Its ``status`` is null if its ``target`` also redirects."""
    resolved = F.col("resolved")
    redirects = (
        latest_responses.filter("redirects")
        .withColumn(
            "resolved",
            F.explode_outer(resolve_links(F.array("location"), F.col("url"))),
        )
        .select(
            "url",
            "answer_ms",
            is_malformed(resolved).alias("malformed"),
            clean_url(resolved, keep_parameters=True).alias("target"),
        )
    )
    targets = latest_responses.select(
        F.col("url").alias("target"),
        "redirects",
        fetch_status(F.col("status_code"), F.col("error")).alias("status"),
        F.col("answer_ms").alias("target_ms"),
    )
    return lookup(redirects, targets, "target", "left").selectExpr(
        "url",
        "target",
        f"""CASE WHEN malformed THEN '{BAD_LINK}'
                 WHEN redirects IS NULL THEN '{CONNECTION_ERROR}'
                 WHEN NOT redirects THEN status END AS status""",
        "IF(NOT redirects, target, NULL) AS final_url",
        "1 AS hops",
        "IF(NOT redirects, array(answer_ms, target_ms), array(answer_ms)) AS times",
    )


def _apply_pointer_doubling(chains: DataFrame) -> DataFrame:
    unresolved_chains = chains.filter(_IS_UNRESOLVED).selectExpr(
        "url AS head", "target AS url", "hops AS head_hops", "times AS head_times"
    )
    extended_chains = lookup(unresolved_chains, chains, "url").selectExpr(
        "head AS url",
        "target",
        "status",
        "final_url",
        "head_hops + hops AS hops",
        "head_times || times AS times",
    )
    return chains.filter(f"NOT {_IS_UNRESOLVED}").unionByName(extended_chains)
