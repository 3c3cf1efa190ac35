"""The page store read by crawls: the latest valid fetch of each URL, parsed once and bucketed by URL."""

import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlframes.functions.batches import SMALL_BATCH_CONFIG
from crawlframes.operators.pages import index_pages
from crawlframes.operators.snapshot import (
    get_invalid_responses,
    get_latest_per_url,
    get_valid_responses,
)
from crawlframes.session import run_concurrently, settings_filled_in
from crawlframes.sources.bodies import decode_bodies
from crawlframes.sources.buckets import read_buckets, write_buckets
from crawlframes.sources.folders import Folder, Manifest
from crawlframes.sources.scratch import Scratch
from crawlframes.sources.stored_table import StoredTable, get_single_part

# Each page has either a ``response_id`` or a ``fetch_id``. ``outcome`` is 'kept' or 'updated' for URLs from the initial
# build, and 'inserted' for URLs added later. The last four columns come from ``index_pages``.
_SCHEMA = (
    "url string, response_id bigint, fetch_id bigint, outcome string, host string, fetched_at timestamp, "
    "status_code int, error string, content_type string, final_url string, html string, lossy boolean, "
    "search_text string, has_bad_link boolean, links_found int, links array<string>"
)


class PageStore:
    """A bucketed table of pages in which every merge writes a new version.

    Reads and lookups never shuffle or sort stored pages. A manifest tracks the current version and the merged batches,
    and an interrupted write leaves the previous version readable. Only one writer at a time is supported.
    If ``version_per_batch`` is false, all pending batches go into one version, so the store is rewritten only once.
    """

    def __init__(self, spark: SparkSession, path: str, version_per_batch: bool = True):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._version_per_batch = version_per_batch
        self._manifest = Manifest(spark, self._folder.path, {"parts": [], "loads": []})
        self._rejected = StoredTable(spark, f"{path}/rejected_fetches")
        self._opened: dict[str, DataFrame] = {}

    def exists(self) -> bool:
        return bool(self._manifest["parts"])

    @property
    def version(self) -> str:
        """An identifier that changes whenever the stored pages may have changed."""
        return f"{self._manifest['build']}-{len(self._manifest['loads'])}"

    def build(self, responses: DataFrame, keep_bodies: bool = True) -> None:
        """Build the store from the latest valid response per URL, with one bucket per session shuffle partition.

        Responses are shuffled once and deduplicated before parsing. Crawls don't need the bodies after parsing.
        """
        num_buckets = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        latest_responses = get_latest_per_url(
            get_valid_responses(responses)
        ).withColumn("outcome", F.lit("kept"))
        with settings_filled_in(self._spark, SMALL_BATCH_CONFIG):
            part = self._write(
                _to_store_rows(latest_responses, keep_bodies), num_buckets
            )
        self._manifest.commit(
            parts=[part],
            build=part.removeprefix("part-"),
            buckets=num_buckets,
            loads=[],
        )

    def initialize(self, responses: DataFrame, keep_bodies: bool = True) -> "PageStore":
        """Build the store if it does not exist."""
        if not self.exists():
            self.build(responses, keep_bodies)
        return self

    def merge_pending(self, raw_fetches: DataFrame) -> None:
        """Merge every batch that is not in the store yet, in ascending order."""
        batch_nos = sorted(
            batch_no
            for (batch_no,) in raw_fetches.select("batch_no")
            .dropna()
            .distinct()
            .collect()
        )
        if self._version_per_batch:
            # Quarantine all invalid fetches up front to avoid a scan and a rewrite of the rejected table per batch.
            self._set_aside(raw_fetches, batch_nos)
            for batch_no in batch_nos:
                self.merge_batch(raw_fetches, batch_no)
        elif batch_nos:
            self.merge_batch(raw_fetches, *batch_nos)

    def merge_batch(
        self, raw_fetches: DataFrame, batch_no: int, *extra_batch_nos: int
    ) -> None:
        """Upsert one or more batches as a single version and quarantine their invalid fetches.

        Merging is idempotent, and batches may arrive out of order.
        """
        run_concurrently(
            self._spark,
            lambda: self._merge(raw_fetches, [batch_no, *extra_batch_nos]),
            lambda: self._set_aside(raw_fetches, [batch_no, *extra_batch_nos]),
        )

    def pages(self) -> DataFrame:
        """Return the stored pages, one row per URL."""
        if not self.exists():
            raise FileNotFoundError(
                f"No page store has been built in {self._folder.path}"
            )
        part = get_single_part(self._manifest["parts"], self._folder.path)
        if part not in self._opened:
            path = f"{self._folder.full_name}/{part}"
            self._opened = {
                part: read_buckets(
                    self._spark, path, _SCHEMA, "url", self._manifest["buckets"]
                )
            }
        return self._opened[part]

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the stored pages on ``url``. By default, rows without a stored page are dropped."""
        return df.join(self.pages().hint("merge"), "url", how)

    def rejected(self) -> DataFrame:
        return self._rejected.read()

    def _set_aside(self, raw_fetches: DataFrame, batch_nos: Sequence[int]) -> None:
        applied_loads = {
            name for load in self._rejected.loads for name in load.split(", ")
        }
        batch, loads = _get_unapplied_batches(raw_fetches, batch_nos, applied_loads)
        if loads:
            self._rejected.upsert(
                get_invalid_responses(batch, "batch_no", "fetch_id"), ", ".join(loads)
            )

    def _merge(self, raw_fetches: DataFrame, batch_nos: Sequence[int]) -> None:
        """Upsert the latest fetch per URL. It is parsed even if the stored page is newer, so the store is read only once."""
        batch, loads = _get_unapplied_batches(
            raw_fetches, batch_nos, self._manifest["loads"]
        )
        if not loads:
            return
        fetches = get_latest_per_url(get_valid_responses(batch), "fetch_id")
        with Scratch(self._spark) as scratch, settings_filled_in(
            self._spark, SMALL_BATCH_CONFIG
        ):
            updates = scratch.table(
                _to_store_rows(decode_bodies(fetches), keep_bodies=True)
            )
            part = self._write(self._with_pages(updates), self._manifest["buckets"])
        self._manifest.commit(parts=[part], loads=[*self._manifest["loads"], *loads])

    def _with_pages(self, updates: DataFrame) -> DataFrame:
        """Return the latest of the stored and incoming pages per URL. Timestamp ties prefer a raw fetch to a response."""
        joined = self.join(updates.selectExpr("url", "struct(*) AS new"), "full")
        is_newer = F.expr(
            "outcome IS NULL OR (new.fetched_at, new.fetch_id) > (fetched_at, fetch_id)"
        )
        new_values = {name: F.col(f"new.{name}") for name in updates.columns}
        new_values["outcome"] = F.expr(
            "IF(outcome IN ('kept', 'updated'), 'updated', 'inserted')"
        )
        return joined.select(
            *(
                F.when(is_newer, value).otherwise(F.col(name)).alias(name)
                for name, value in new_values.items()
            )
        )

    def _write(self, pages: DataFrame, num_buckets: int) -> str:
        part = f"part-{uuid.uuid4().hex}"
        write_buckets(pages, f"{self._folder.full_name}/{part}", "url", num_buckets)
        return part


def _get_unapplied_batches(
    raw_fetches: DataFrame, batch_nos: Sequence[int], applied_loads: Collection[str]
) -> tuple[DataFrame, list[str]]:
    """Return the fetches and load names of the given batches that are not in ``applied_loads``."""
    pending_batches = {
        name: batch_no
        for batch_no in batch_nos
        if (name := f"batch {batch_no}") not in applied_loads
    }
    return raw_fetches.filter(F.col("batch_no").isin(*pending_batches.values())), list(
        pending_batches
    )


def _to_store_rows(pages: DataFrame, keep_bodies: bool) -> DataFrame:
    """Parse pages and conform them to the store schema, filling missing columns with nulls."""
    indexed = index_pages(pages.withColumn("body", F.col("html")))
    if keep_bodies:
        indexed = indexed.withColumnRenamed("body", "html")
    existing_columns = set(indexed.columns)
    schema = StructType.fromDDL(_SCHEMA)
    return indexed.selectExpr(
        *(
            (
                f.name
                if f.name in existing_columns
                else f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            )
            for f in schema
        )
    )
