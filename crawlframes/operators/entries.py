"""Deduplicated log entries and runs, used as inputs to the reports.

Log rows and run rows may be delivered twice. Duplicates match in every column, so deduplication uses only the id and
the columns that a report needs; the id prevents skew in that shuffle regardless of the size of any one run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframes.operators.partitions import spread
from crawlframes.operators.skew import lookup

_BLOCK_BITS = 10


def deduplicate_entries(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per ``entry_id``, with the given ``columns``."""
    return deduplicate_entries_with_blocks(log, *columns).drop("_block")


def deduplicate_entries_with_blocks(
    log: DataFrame, *columns: Column | str
) -> DataFrame:
    """Like ``deduplicate_entries``, but keep ``_block``, the id bucket used as the partition key to bound task size."""
    bucketed = log.select(
        "entry_id", *columns, F.shiftright("entry_id", _BLOCK_BITS).alias("_block")
    )
    return spread(bucketed, "_block").distinct()


def count_entries(log: DataFrame, *keys: str, **conditions: str) -> DataFrame:
    """Count distinct entries per group, both in total (``entries``) and for each named SQL condition.

    Ids are packed into 64-bit bitmaps before the shuffle. A run's ids are close together, so this shuffles far fewer
    rows than ``deduplicate_entries`` would, and never more.
    """
    predicates = {"entries": "true", **conditions}
    mask = "shiftleft(1L, CAST(entry_id & 63 AS int))"
    bitmap_counts = log.groupBy(*keys, F.expr("entry_id >> 6")).agg(
        *(
            F.expr(f"bit_count(bit_or(IF({condition}, {mask}, 0))) AS {name}")
            for name, condition in predicates.items()
        )
    )
    return bitmap_counts.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in predicates)
    )


def join_run_options(
    runs: DataFrame, studies: DataFrame, how: str = "inner"
) -> DataFrame:
    """Deduplicate runs and join each to the options of its study."""
    return lookup(runs.distinct(), studies.drop("started_at"), "study_id", how)


def count_by_depth(visits: DataFrame, *by: str) -> DataFrame:
    """Count pages attempted, keyword hits and links found at each crawled depth."""
    return visits.groupBy(*by, "depth").agg(
        F.expr("count(*) AS pages_crawled"),
        F.expr("count_if(keyword_found) AS keyword_hits"),
        F.expr("sum(links_found) AS links_found"),
    )


def crawl_totals(log: DataFrame) -> DataFrame:
    """Count pages attempted and keyword hits per run."""
    return count_entries(log, "run_id", total_hits="keyword_found").withColumnRenamed(
        "entries", "total_pages"
    )


def visited_by_run(log: DataFrame) -> DataFrame:
    """Return each run's distinct URLs, with the minimum fetch depth and whether any fetch found the keyword."""
    return log.groupBy("run_id", "url").agg(
        F.expr("min(depth) AS depth"), F.expr("bool_or(keyword_found) AS keyword_found")
    )
