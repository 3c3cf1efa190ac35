"""Track the set of URLs visited across all runs and its growth over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframes.functions.times import utc_date
from crawlframes.operators.entries import count_entries, deduplicate_entries
from crawlframes.sources.stored_table import StoredTable


class VisitedSet:
    """A persisted table with one row per visited URL, updated by upserting incremental loads of log entries."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, _aggregate_visits_by_url)

    def merge(self, entries: DataFrame, load_name: str) -> None:
        """Upsert a load of entries unless ``load_name`` was already merged. Different loads must not share entries."""
        load_number = len(self._table.loads) + 1
        visits = deduplicate_entries(
            entries, "url", "depth", "status", "logged_at"
        ).selectExpr(
            "url",
            "logged_at AS first_visited",
            "struct(logged_at, entry_id, status) AS latest",
            "1L AS visits",
            "depth AS min_depth",
            f"{load_number} AS first_load",
            f"{load_number} AS last_load",
        )
        self._table.upsert(_aggregate_visits_by_url(visits), load_name)

    def urls(self) -> DataFrame:
        """Return all visited URLs. ``outcome`` shows whether the latest load 'inserted', 'updated' or 'kept' a URL."""
        latest_load = len(self._table.loads)
        return self._table.read().selectExpr(
            "url",
            "first_visited",
            "latest.logged_at AS last_visited",
            "visits",
            "min_depth",
            "latest.status AS last_status",
            f"""CASE WHEN first_load = {latest_load} THEN 'inserted'
                     WHEN last_load = {latest_load} THEN 'updated'
                     ELSE 'kept' END AS outcome""",
        )


def _aggregate_visits_by_url(visits: DataFrame) -> DataFrame:
    return visits.groupBy("url").agg(
        F.expr("min(first_visited) AS first_visited"),
        F.expr("max(latest) AS latest"),
        F.expr("sum(visits) AS visits"),
        F.expr("min(min_depth) AS min_depth"),
        F.expr("min(first_load) AS first_load"),
        F.expr("max(last_load) AS last_load"),
    )


def compute_daily_discovery(log: DataFrame) -> DataFrame:
    """Count fetches and newly discovered URLs per UTC day. Each window partition has at most one row per day."""
    dated_log = log.withColumn("log_date", utc_date("logged_at"))
    daily_url_counts = (
        dated_log.select("url", "log_date")
        .distinct()
        .withColumn(
            "is_new", F.expr("log_date = min(log_date) OVER (PARTITION BY url)")
        )
        .groupBy("log_date")
        .agg(F.expr("count(*) AS urls"), F.expr("count_if(is_new) AS new_urls"))
    )
    daily_stats = (
        count_entries(dated_log, "log_date")
        .withColumnRenamed("entries", "fetches")
        .join(daily_url_counts, "log_date")
    )
    return daily_stats.selectExpr(
        "*",
        "sum(new_urls) OVER (ORDER BY log_date) AS known_urls",
        "1 - new_urls / fetches AS repeat_share",
    )
