"""Approximate queries using mergeable sketches, for cases where exact results would need a much larger shuffle."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframes.functions.times import utc_date
from crawlframes.functions.urls import extract_host
from crawlframes.operators.entries import deduplicate_entries
from crawlframes.operators.skew import lookup

# Visited URLs use a blocked Bloom filter: each URL sets all of its bits in one 64-bit word (Putze et al., 2007).
# It uses 3.4 bytes per URL and has a false positive rate below 0.1%.
_URLS_PER_WORD = 2.4
_BITS_PER_URL = 7
_WORDS_PER_ROW = 64
_MIN_WORDS = 1024
# Maximum size of a broadcast filter, in words. It stays selective up to roughly ten million URLs.
_MAX_BROADCAST_WORDS = 1 << 20
_URL_BITMASK_EXPR = " | ".join(
    f"shiftleft(1L, CAST((_bit_hash >>> {6 * n}) & 63 AS int))"
    for n in range(_BITS_PER_URL)
)


def estimate_distinct_urls_by_day(log: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct URL counts.

    Uses one HyperLogLog sketch per UTC day, with 0.8% error at the default precision.
    """
    daily_sketches = log.groupBy(utc_date("logged_at").alias("log_date")).agg(
        F.expr(f"hll_sketch_agg(xxhash64(url), {precision:d}) AS urls")
    )
    return daily_sketches.selectExpr(
        "log_date",
        "hll_sketch_estimate(urls) AS urls_day",
        "hll_sketch_estimate(hll_union_agg(urls) OVER (ORDER BY log_date RANGE 6 PRECEDING)) AS urls_week",
        "hll_sketch_estimate(hll_union_agg(urls) OVER (ORDER BY log_date)) AS urls_to_date",
    )


def estimate_latency_quantiles(log: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p95 and p99 fetch latency per host, with a rank error of at most ``1 / accuracy``."""
    fetches = deduplicate_entries(
        log.filter("fetch_ms IS NOT NULL"),
        extract_host("url").alias("host"),
        "fetch_ms",
    )
    quantiles = F.expr(
        f"percentile_approx(fetch_ms, array(0.5, 0.95, 0.99), {accuracy:d}) AS ms"
    )
    host_stats = fetches.groupBy("host").agg(F.expr("count(*) AS fetches"), quantiles)
    return host_stats.selectExpr(
        "host", "fetches", "ms[0] AS p50_ms", "ms[1] AS p95_ms", "ms[2] AS p99_ms"
    )


def build_visited_bloom_filter(visited: DataFrame) -> DataFrame:
    """Build a Bloom filter on ``url``, stored as a DataFrame so its size is not limited by one machine's memory."""
    approx_url_count = visited.selectExpr(
        "hll_sketch_estimate(hll_sketch_agg(xxhash64(url)))"
    ).first()[0]
    num_words = math.ceil(approx_url_count / _URLS_PER_WORD) + _MIN_WORDS
    words = (
        _with_bloom_positions(visited, num_words)
        .groupBy("_word")
        .agg(F.expr("bit_or(_bits) AS bits"))
    )
    return (
        words.groupBy(F.expr(f"_word - _word % {_WORDS_PER_ROW} AS first_word"))
        .agg(F.expr("map_from_entries(collect_list(struct(_word, bits))) AS set_words"))
        .selectExpr(
            f"{num_words}L AS size",
            "first_word",
            f"transform(sequence(0, {_WORDS_PER_ROW - 1}), n -> coalesce(set_words[first_word + n], 0L)) AS words",
        )
    )


def deduplicate_links_per_batch(pages: DataFrame) -> DataFrame:
    """Flatten ``links`` and deduplicate URLs within each Arrow batch, reducing skew from hot URLs without a shuffle."""

    def extract_distinct_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"url": batch["links"].flatten().unique().drop_null()})
            for batch in batches
        )

    return pages.select("links").mapInArrow(extract_distinct_links, "url string")


def drop_probably_visited(candidates: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return the distinct ``url`` values that do not match a filter from ``build_visited_bloom_filter``.

    A few unvisited URLs are also dropped as false positives. URLs are shuffled once to join with their filter row,
    and only those that survive the anti join are deduplicated.
    """
    size_row = bloom_filter.select("size").first()
    if size_row is None:
        return candidates.select("url").distinct()
    hashed_candidates = _with_bloom_positions(candidates, size_row["size"]).withColumn(
        "_row", F.expr(f"_word - _word % {_WORDS_PER_ROW}")
    )
    is_visited = F.expr(
        f"_row = first_word AND (words[CAST(_word % {_WORDS_PER_ROW} AS int)] & _bits) = _bits"
    )
    return (
        hashed_candidates.join(bloom_filter, is_visited, "left_anti")
        .select("_row", "url")
        .distinct()
        .select("url")
    )


def prefilter_by_bloom(rows: DataFrame, target_urls: DataFrame) -> DataFrame:
    """Keep rows whose ``url`` is in ``target_urls``, plus some false positives.

    Broadcasts a Bloom filter of bounded size, so ``rows`` is not shuffled.
    """
    grouped_by_word = _with_bloom_positions(target_urls, _MAX_BROADCAST_WORDS).groupBy(
        F.expr("_word AS word")
    )
    matches_filter = F.expr("_word = word AND (bits & _bits) = _bits")
    bloom_filter = F.broadcast(grouped_by_word.agg(F.expr("bit_or(_bits) AS bits")))
    return (
        _with_bloom_positions(rows, _MAX_BROADCAST_WORDS)
        .join(bloom_filter, matches_filter, "left_semi")
        .select(*rows.columns)
    )


def _with_bloom_positions(urls: DataFrame, num_words: int) -> DataFrame:
    hashed = urls.selectExpr(
        "*",
        f"pmod(xxhash64(url), {num_words}L) AS _word",
        "xxhash64(1, url) AS _bit_hash",
    )
    return hashed.selectExpr("*", f"{_URL_BITMASK_EXPR} AS _bits")


def find_heavy_hitters(link_lists: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find URLs that account for at least ``1 / one_in`` of all links.

    A fixed-size frequent-items sketch selects the candidates, and only those are counted individually. This avoids
    grouping by the long tail of URLs.
    """
    unique_lists = link_lists.select("list_id", "links").dropDuplicates(["list_id"])
    links = unique_lists.selectExpr("explode(links) AS url").filter("url IS NOT NULL")
    # The sketch holds at most 2 * one_in URLs, which bounds the size of the broadcast and the final window.
    candidates = links.freqItems(["url"], 0.5 / one_in).selectExpr(
        "explode(url_freqItems) AS candidate"
    )
    counts = (
        links.join(F.broadcast(candidates), F.expr("url = candidate"), "left")
        .groupBy(F.expr("candidate AS url"))
        .agg(
            F.expr("count(*) AS occurrences"), F.expr("sum(count(*)) OVER () AS total")
        )
    )
    return counts.filter(f"url IS NOT NULL AND occurrences * {one_in:d} >= total").drop(
        "total"
    )


def estimate_crawl_sizes(
    edges: DataFrame, max_depth: int = 4, precision: int = 10
) -> DataFrame:
    """Estimate how many URLs an uncapped crawl would visit from each visited page, for depths 2 to ``max_depth``.

    Reachable sets are stored as HyperLogLog sketches. Each iteration unions the previous sketches of a page's link
    targets (Boldi, Rosa and Vigna, "HyperANF", 2011). ``edges`` comes from ``link_pairs``, whose self-loops carry each
    page's own results into the next iteration.
    """
    reachable = edges.groupBy("src").agg(
        F.expr(f"hll_sketch_agg(xxhash64(dst), {precision:d}) AS urls"),
        F.expr("array(count(*)) AS sizes"),
    )
    for _ in range(2, max_depth):
        reachable = (
            lookup(edges, reachable.withColumnRenamed("src", "dst"), "dst")
            .groupBy("src")
            .agg(
                F.expr("hll_union_agg(urls) AS urls"),
                F.expr("max(sizes) FILTER (WHERE src = dst) AS sizes"),
            )
            .withColumn(
                "sizes",
                F.expr(
                    "array_append(sizes, greatest(array_max(sizes), hll_sketch_estimate(urls)))"
                ),
            )
        )
    return reachable.selectExpr("src", "posexplode(sizes)").selectExpr(
        "src AS url", "pos + 2 AS max_depth", "col AS pages"
    )
