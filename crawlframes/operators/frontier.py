"""Frontier operators that select and schedule the URLs to fetch next. URLs are always compared by exact match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframes.functions.status import is_ok, is_transient_failure
from crawlframes.functions.urls import extract_host
from crawlframes.operators.entries import deduplicate_entries
from crawlframes.operators.link_graph import graph_edges, graph_nodes, link_pairs
from crawlframes.operators.skew import lookup, number_rows, top_per_group
from crawlframes.sources.scratch import materialize, materialize_with_metrics

_MAX_ARRAY_LINKS = 500


def seed_frontier(start_urls: DataFrame) -> DataFrame:
    """Return the distinct non-empty start URLs, without normalizing them."""
    return start_urls.filter("url != ''").select("url").distinct()


def distinct_links(pages: DataFrame) -> DataFrame:
    """Return the distinct non-null URLs in the ``links`` column."""
    return (
        pages.selectExpr("explode(links) AS url").filter("url IS NOT NULL").distinct()
    )


def drop_visited(
    frontier: DataFrame,
    visited: DataFrame,
    by: Sequence[str] = (),
    repeats: bool = False,
) -> DataFrame:
    """Anti-join the frontier against ``visited`` on ``url``, with a separate visited set for each ``by`` group.

    Set ``repeats`` if the frontier has duplicate URLs. One may be a hot key, so a skew-aware join is used.
    """
    join = lookup if repeats else DataFrame.join
    return join(frontier, visited.select(*by, "url"), [*by, "url"], "left_anti")


def next_frontier(pages: DataFrame) -> DataFrame:
    """Return the URLs linked from ``pages`` that are not already in ``pages``."""
    return drop_visited(distinct_links(pages), pages.select("url").distinct())


def cap_frontier(frontier: DataFrame, by: Sequence[str], largest_cap: int) -> DataFrame:
    """Keep each crawl's first ``max_urls`` URLs in sort order, or all of them if ``max_urls`` is 0 or less.

    Ordering by URL makes a capped crawl deterministic regardless of core count. ``largest_cap`` is an upper bound on
    ``max_urls``; as a constant, it lets Spark drop excess URLs before the shuffle.
    """
    if largest_cap <= 0:
        return frontier
    # Put each URL of an uncapped crawl in its own group, so a huge crawl is not shuffled to a single task.
    grouped = frontier.withColumn(
        "_group", F.expr("IF(max_urls > 0, '', CAST(url AS string))")
    )
    ranked = top_per_group(grouped, [*by, "_group"], ["url"], largest_cap, "_place")
    return ranked.filter("max_urls <= 0 OR _place <= max_urls").drop("_group", "_place")


def next_frontier_by_run(
    log: DataFrame, run_options: DataFrame, link_lists: DataFrame
) -> DataFrame:
    """Return the URLs that each logged run would fetch at its next depth, given its cap and the known links.

    A page's links are duplicated for every run that ends on it, so URLs are encoded as order-preserving integer ids.
    Logged URLs missing from the link lists get no id: they count towards their run's depth but have no edges.
    When one side of a join is materialized, a hot key can be split without the extra hash column of ``lookup``.
    """
    sorted_nodes = (
        graph_nodes(link_lists).repartitionByRange("url").sortWithinPartitions("url")
    )
    url_ids = materialize(
        sorted_nodes.withColumn("number", F.monotonically_increasing_id())
    )

    def encode_urls(df: DataFrame, column: str) -> DataFrame:
        joined = df.join(url_ids.withColumnRenamed("url", column), column)
        return joined.drop(column).withColumnRenamed("number", column)

    edges = materialize(graph_edges(link_lists, encode_urls))
    runs = log.groupBy("run_id").agg(
        F.expr("max(depth) AS last_depth"), F.expr("count(*) AS entries")
    )
    frontier = _expand_frontier(
        encode_urls(log.select("run_id", "url", "depth"), "url"),
        runs.join(run_options, "run_id"),
        edges,
    )
    return (
        frontier.withColumnRenamed("url", "number")
        .join(url_ids, "number")
        .select("run_id", "url", "depth")
    )


def _expand_frontier(log: DataFrame, runs: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute ``next_frontier_by_run`` for URLs of any orderable type.

    ``runs`` must have ``last_depth``, ``entries`` and ``max_urls``. A capped run only needs the first
    ``entries + max_urls`` sorted links of a page. When that limit (``reach``) is small, as it is for most runs, the
    whole run is processed in a single row using bounded arrays.
    """
    link_limit = f"IF(max_urls > 0 AND entries + max_urls <= {_MAX_ARRAY_LINKS}, CAST(entries + max_urls AS int), NULL)"
    runs, metrics = materialize_with_metrics(
        runs.selectExpr("run_id", "last_depth", "max_urls", f"{link_limit} AS reach"),
        largest=F.expr("max(IF(reach IS NULL, max_urls, 0))"),
    )
    pages = materialize(log.join(runs, "run_id"))
    links = edges.withColumnRenamed("src", "url")
    small_frontiers = _expand_frontier_by_arrays(
        pages.filter("reach IS NOT NULL"), links
    )
    large_frontiers = _expand_frontier_by_rows(
        pages.filter("reach IS NULL"), links, metrics["largest"] or 0
    )
    return small_frontiers.unionByName(large_frontiers).selectExpr(
        "run_id", "url", "last_depth + 1 AS depth"
    )


def _expand_frontier_by_arrays(pages: DataFrame, links: DataFrame) -> DataFrame:
    truncated_links = materialize(
        top_per_group(links, ["url"], ["dst"], _MAX_ARRAY_LINKS, "place")
        .groupBy("url")
        .agg(F.expr("sort_array(collect_list(dst)) AS links"))
    )
    return (
        pages.join(truncated_links, "url", "left")
        .withColumn(
            "links", F.expr("IF(depth = last_depth, slice(links, 1, reach), NULL)")
        )
        .groupBy("run_id", "last_depth", "max_urls")
        .agg(
            F.expr("collect_list(url) AS visited"),
            F.expr("flatten(collect_list(links)) AS found"),
        )
        .withColumn(
            "url",
            F.expr(
                "explode(slice(sort_array(array_except(found, visited)), 1, max_urls))"
            ),
        )
        .select("run_id", "last_depth", "url")
    )


def _expand_frontier_by_rows(
    pages: DataFrame, links: DataFrame, largest_cap: int
) -> DataFrame:
    outlinks = lookup(pages.filter("depth = last_depth").distinct(), links, "url")
    candidates = outlinks.selectExpr(
        "run_id", "last_depth", "max_urls", "dst AS url"
    ).distinct()
    return cap_frontier(
        drop_visited(candidates, pages, ["run_id"]), ["run_id"], largest_cap
    ).drop("max_urls")


def polite_fetch_schedule(link_lists: DataFrame, per_host: int) -> DataFrame:
    """Assign unvisited URLs to fetch waves, most linked first, with at most ``per_host`` URLs per host in each wave."""
    pending = (
        link_pairs(link_lists)
        .groupBy(F.col("dst").alias("url"))
        .agg(F.expr("count(*) AS referrers"), F.expr("bool_or(src = dst) AS visited"))
        .filter("NOT visited")
        .select("url", extract_host("url").alias("host"), "referrers")
    )
    ranked = number_rows(pending, ["host"], [F.desc("referrers"), "url"], "place")
    return ranked.selectExpr(
        "url", "host", "referrers", f"(place - 1) DIV {per_host:d} AS wave"
    )


def build_retry_queue(log: DataFrame) -> DataFrame:
    """URLs whose latest entries, across all runs, are an unbroken series of transient failures."""
    status = F.col("status")
    entries = log.withColumns(
        {"transient": is_transient_failure(status), "ok": is_ok(status)}
    )
    failed_urls = (
        entries.groupBy("url")
        .agg(
            F.expr(
                "max(IF(transient, NULL, struct(logged_at, entry_id))) AS last_answer"
            ),
            F.expr("bool_or(ok) AS ever_ok"),
            F.expr("bool_or(transient) AS has_failed"),
        )
        .filter("has_failed")
    )
    failures = deduplicate_entries(
        entries.filter("transient"), "url", "status", "logged_at"
    )
    return (
        lookup(failures, failed_urls, "url")
        .filter("last_answer IS NULL OR struct(logged_at, entry_id) > last_answer")
        .groupBy("url")
        .agg(
            F.expr("max_by(status, struct(logged_at, entry_id)) AS last_status"),
            F.expr("max(logged_at) AS last_tried"),
            F.expr("count(*) AS failures"),
            F.expr("min(logged_at) AS failing_since"),
            F.expr("bool_or(ever_ok) AS ever_ok"),
        )
    )
