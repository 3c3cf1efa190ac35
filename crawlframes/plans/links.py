"""Jobs that build frontiers and analyze the link graph from the link lists of earlier crawls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframes.functions.urls import extract_host
from crawlframes.operators import (
    communities,
    frontier,
    link_graph,
    ranking,
    reachability,
    sketches,
)
from crawlframes.operators.entries import join_run_options
from crawlframes.sources.scratch import resolve_output_folder
from crawlframes.sources.stored_table import StoredTable
from crawlframes.sources.tables import read_repartitioned, read_table, read_tables


def _read_link_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_repartitioned(spark, input_dir, "link_lists")


def _read_link_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    return link_graph.link_pairs(_read_link_lists(spark, input_dir))


def distinct_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct link targets found by earlier crawls."""
    return frontier.distinct_links(_read_link_lists(spark, input_dir))


def drop_visited(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the rows of ``start_urls`` that no earlier crawl has visited, preserving duplicates."""
    start_urls, link_lists = read_tables(spark, input_dir, "start_urls", "link_lists")
    return frontier.drop_visited(
        start_urls, link_lists.select("url").distinct(), repeats=True
    ).select("start_id", "url")


def next_frontier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the URLs that earlier crawls discovered but never visited."""
    return frontier.next_frontier(_read_link_lists(spark, input_dir))


def cap_frontier(
    spark: SparkSession, input_dir: str, *, max_urls: int = 100
) -> DataFrame:
    """Return the first ``max_urls`` unvisited URLs per host in lexicographic order; 0 means no limit."""
    pending_urls = next_frontier(spark, input_dir).withColumns(
        {"host": extract_host("url"), "max_urls": F.lit(max_urls)}
    )
    return frontier.cap_frontier(pending_urls, ["host"], max_urls).select("host", "url")


def approx_next_frontier(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    reuse_summary: bool = False,
) -> DataFrame:
    """Approximate the next frontier with a Bloom filter of the visited set. False positives drop a few new URLs.

    The filter is saved. With ``reuse_summary``, links are tested against the filter saved by an earlier run.
    """
    link_lists = read_table(spark, input_dir, "link_lists")
    folder = resolve_output_folder(spark, output_dir)
    bloom_table = StoredTable(spark, f"{folder}/visited_filter")
    frontier_table = StoredTable(spark, f"{folder}/next_frontier")
    if not reuse_summary:
        bloom_table.replace(sketches.build_visited_bloom_filter(link_lists))
    frontier_table.replace(
        sketches.drop_probably_visited(
            sketches.deduplicate_links_per_batch(link_lists), bloom_table.read()
        )
    )
    return frontier_table.read()


def polite_fetch_schedule(
    spark: SparkSession, input_dir: str, *, per_host: int = 10
) -> DataFrame:
    """Split the frontier into waves in which no host gets more than ``per_host`` requests."""
    return frontier.polite_fetch_schedule(_read_link_lists(spark, input_dir), per_host)


def run_next_level(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the URLs that each logged run would fetch at its next depth, subject to its URL cap."""
    crawl_log, runs, studies = read_tables(
        spark, input_dir, "crawl_log", "crawl_runs", "studies"
    )
    return frontier.next_frontier_by_run(
        crawl_log, join_run_options(runs, studies), _read_link_lists(spark, input_dir)
    )


def url_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find groups of known URLs that normalize to the same canonical URL."""
    return link_graph.url_variants(
        link_graph.graph_nodes(_read_link_lists(spark, input_dir))
    )


def link_degrees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each known URL's in-degree and out-degree to identify hubs, orphan pages and dead ends."""
    return link_graph.link_degrees(_read_link_lists(spark, input_dir))


def top_linked_pages(
    spark: SparkSession, input_dir: str, *, per_host: int = 3
) -> DataFrame:
    """Return each host's top pages by inbound links from other hosts, for use as start URLs in later crawls."""
    return link_graph.top_linked_pages(_read_link_lists(spark, input_dir), per_host)


def host_link_graph(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate the link graph by host to show where a crawl crosses from one host to another."""
    return link_graph.host_link_graph(
        link_graph.graph_edges(_read_link_lists(spark, input_dir))
    )


def host_communities(
    spark: SparkSession, input_dir: str, *, min_gain: float = communities.MIN_GAIN
) -> DataFrame:
    """Detect communities of hosts that link mostly to each other, to help scope a crawl."""
    return communities.host_communities(_read_link_pairs(spark, input_dir), min_gain)


def link_distance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the shortest-path distance from the start URLs to each known URL; null if unreachable."""
    return reachability.compute_link_distances(
        _read_link_pairs(spark, input_dir), read_table(spark, input_dir, "start_urls")
    )


def link_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the connected components of the link graph, each of which needs its own start URL."""
    return reachability.find_connected_components(_read_link_pairs(spark, input_dir))


def strong_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find strongly connected components and flag those with no outgoing links as crawler traps."""
    return reachability.find_strong_components(_read_link_pairs(spark, input_dir))


def page_rank(
    spark: SparkSession, input_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for every known URL, so that a capped crawl can fetch the highest-ranked pages first."""
    return ranking.page_rank(_read_link_pairs(spark, input_dir), iterations, damping)


def approx_heavy_targets(
    spark: SparkSession, input_dir: str, *, one_in: int = 1000
) -> DataFrame:
    """Find approximate heavy hitters: URLs that receive a large share of all links and dominate frontiers."""
    return sketches.find_heavy_hitters(_read_link_lists(spark, input_dir), one_in)


def approx_crawl_size(
    spark: SparkSession, input_dir: str, *, max_depth: int = 4
) -> DataFrame:
    """Estimate how many URLs an uncapped crawl would visit starting from each visited page."""
    return sketches.estimate_crawl_sizes(_read_link_pairs(spark, input_dir), max_depth)
