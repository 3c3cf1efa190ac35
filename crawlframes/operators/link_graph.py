"""Link graph operators. Each URL is a node, with one edge to every other URL in any of its link lists."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframes.functions.urls import canonical_url, extract_host
from crawlframes.operators.skew import top_per_group, with_group_totals

_EXPLODE_NODES_EXPR = "explode(array_append(coalesce(links, array()), url))"


def link_pairs(link_lists: DataFrame) -> DataFrame:
    """Return the distinct ``(src, dst)`` edges, plus a self-loop for each visited page.

    Every node occurs as a ``dst``, so this single table describes the whole graph, including isolated pages.
    """
    pairs = link_lists.selectExpr("url AS src", f"{_EXPLODE_NODES_EXPR} AS dst")
    return pairs.filter("src IS NOT NULL AND dst IS NOT NULL").distinct()


def graph_edges(
    link_lists: DataFrame,
    encode_urls: Callable[[DataFrame, str], DataFrame] = lambda df, column: df,
) -> DataFrame:
    """Return the distinct ``(src, dst)`` edges. ``encode_urls`` may map a column's URLs one-to-one to compact ids.

    Source URLs are encoded before their links are exploded, and deduplication runs last, when the rows are narrow.
    """
    links = encode_urls(link_lists.select("url", "links"), "url").selectExpr(
        "url AS src", "explode(links) AS dst"
    )
    return encode_urls(links, "dst").filter("src != dst").distinct()


def graph_nodes(link_lists: DataFrame) -> DataFrame:
    return (
        link_lists.selectExpr(f"{_EXPLODE_NODES_EXPR} AS url")
        .filter("url IS NOT NULL")
        .distinct()
    )


def with_hosts(edges: DataFrame) -> DataFrame:
    return edges.withColumns(
        {"src_host": extract_host("src"), "dst_host": extract_host("dst")}
    )


def link_degrees(link_lists: DataFrame) -> DataFrame:
    """Compute each node's in-degree, out-degree and the number of other hosts that link to it."""
    endpoints = with_hosts(link_pairs(link_lists)).selectExpr(
        "src != dst AS is_edge",
        "stack(2, src, false, NULL, dst, true, nullif(src_host, dst_host)) AS (url, incoming, linking_host)",
    )
    return endpoints.groupBy("url").agg(
        F.expr("count_if(is_edge AND incoming) AS in_degree"),
        F.expr("count_if(is_edge AND NOT incoming) AS out_degree"),
        F.expr("count(DISTINCT linking_host) AS linking_hosts"),
        F.expr("bool_or(NOT is_edge) AS visited"),
    )


def top_linked_pages(link_lists: DataFrame, per_host: int) -> DataFrame:
    """Return each host's top pages by links from other hosts. Same-host links are filtered out before any shuffle."""
    inlink_counts = (
        link_lists.withColumn("src_host", extract_host("url"))
        .selectExpr("url AS src", "src_host", "explode(links) AS url")
        .filter(F.isnotnull("url") & (extract_host("url") != F.col("src_host")))
        .select("src", "url")
        .distinct()
        .groupBy("url")
        .agg(F.expr("count(*) AS outside_links"))
        .withColumn("host", extract_host("url"))
    )
    top_pages = top_per_group(
        inlink_counts, ["host"], [F.desc("outside_links"), "url"], per_host, "place"
    )
    return top_pages.selectExpr(
        "host", "CAST(place AS int) AS place", "url", "outside_links"
    )


def host_link_graph(edges: DataFrame) -> DataFrame:
    """Aggregate the graph to host level, with each host pair's share of its source host's outgoing edges."""
    host_keys = ["src_host", "dst_host"]
    host_pairs = (
        with_hosts(edges)
        .selectExpr(*host_keys, "stack(2, true, src, false, dst) AS (is_source, page)")
        .groupBy(*host_keys, "is_source", "page")
        .count()
        .groupBy(*host_keys)
        .agg(
            F.expr("sum(count) FILTER (WHERE is_source) AS edges"),
            F.expr("count_if(is_source) AS src_pages"),
            F.expr("count_if(NOT is_source) AS dst_pages"),
        )
    )
    with_totals = with_group_totals(
        host_pairs, ["src_host"], F.expr("sum(edges) AS leaving")
    )
    return with_totals.selectExpr(
        *host_keys, "edges", "src_pages", "dst_pages", "edges / leaving AS share"
    )


def url_variants(nodes: DataFrame) -> DataFrame:
    """Group URLs that share a canonical form but are crawled as separate pages."""
    return (
        nodes.filter("startswith(url, 'http://') OR startswith(url, 'https://')")
        .groupBy(canonical_url("url").alias("canonical"))
        .agg(
            F.expr("count(*) AS variants"),
            F.expr("sort_array(collect_list(url)) AS urls"),
        )
        .filter("variants > 1")
    )
