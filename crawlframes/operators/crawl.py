"""Breadth-first crawling, with the frontier and the visited set stored as tables.

All crawls advance together, one depth per step, so the number of Spark jobs depends only on the depth.
Crawl options are denormalized onto each frontier row to avoid joining with the requests at every depth.
"""

import logging
import time
from dataclasses import asdict, dataclass
from itertools import chain, count
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframes.operators.frontier import cap_frontier, drop_visited
from crawlframes.operators.sketches import prefilter_by_bloom
from crawlframes.session import run_concurrently
from crawlframes.sources.folders import Folder, Manifest
from crawlframes.sources.scratch import Scratch, write_with_metrics

log = logging.getLogger(__name__)

_OPTION_COLUMNS = ["request_id", "keyword", "async_mode", "max_depth", "max_urls"]
_FRONTIER_SCHEMA = "request_id bigint, keyword string, async_mode boolean, max_depth int, max_urls int, url string"
_VISITS_SCHEMA = (
    "request_id bigint, url string, status string, keyword_found boolean, links_found int, lossy boolean, "
    "depth int, attempt int"
)
_FINGERPRINT_EXPR = f"bit_xor(xxhash64({', '.join(_OPTION_COLUMNS)}, url))"
# Most links to already visited pages point to one of the last few depths.
_RECENT_DEPTHS = 6


@dataclass(frozen=True)
class CrawlRules:
    """Options that control which links a crawl follows and whether it records their paths.

    same_host: follow only links to the host of the start URL.
    focused: beyond the start pages, follow only links from pages that contain the keyword.
    keep_trails: add a ``trail`` column with the path of URLs to each visit. Ties go to the smallest parent URL.
    """

    same_host: bool = False
    focused: bool = False
    keep_trails: bool = False


class PageSource(Protocol):
    """Interface for supplying pages to a crawl."""

    @property
    def settings(self) -> dict:
        """Settings that must match in order to resume an interrupted crawl."""

    def prepare(self, crawl: "Crawl") -> None:
        """Run any setup that can overlap with saving the crawl's seeds."""

    def visit(self, crawl: "Crawl", scratch: Scratch) -> DataFrame:
        """Return the frontier with ``status``, ``keyword_found``, ``links_found``, ``lossy`` and ``links`` added.

        ``lossy`` indicates whether decoding the body lost bytes, if known. ``links`` holds the sorted, distinct links
        allowed by the crawl's rules and is only valid where ``links_found`` is above 0. Reading the result twice
        must not fetch or parse a page twice; ``scratch`` remains available until the depth is saved.
        """


class SettingsMismatchError(ValueError):
    """The folder contains a crawl created with different settings or seeds."""


class Crawl:
    """A batch of crawls whose state is checkpointed to a folder.

    Each depth writes ``visits/depth=D/attempt=A`` and the next frontier, then commits both. Reopening the folder
    resumes from the last commit; uncommitted data from an interrupted attempt is never read.
    ``settings`` are any additional values that must not change between attempts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: CrawlRules = CrawlRules(),
        **settings,
    ):
        self.spark = spark
        self.folder = str(folder)
        self.rules = rules
        self._settings = {**asdict(rules), **settings}
        defaults = {
            "settings": self._settings,
            "attempt": 0,
            "frontiers": [],
            "visits": [],
            "seconds": 0.0,
        }
        self._manifest = Manifest(
            spark, self.folder, defaults | {"outputs": None, "closed": False}
        )
        self._attempt = self._manifest["attempt"] + 1
        self._outputs = {}
        if (saved := self._manifest["settings"]) != self._settings:
            raise SettingsMismatchError(
                f"{self.folder} holds a crawl made with {saved}, not {self._settings}"
            )

    @property
    def started(self) -> bool:
        return bool(self._manifest["frontiers"])

    @property
    def depths_done(self) -> int:
        return len(self._manifest["visits"])

    @property
    def pending(self) -> int:
        """The number of rows in the frontier."""
        return self._manifest["frontiers"][-1]["rows"] if self.started else 0

    @property
    def seconds(self) -> float:
        """The total elapsed time of all completed depths, across attempts."""
        return self._manifest["seconds"]

    @property
    def finished(self) -> bool:
        return self._manifest["outputs"] is not None

    def start(self, seeds: DataFrame) -> None:
        """Save the seeds as the depth 0 frontier, unless already started. A capped crawl must have a single seed."""
        if self.started:
            return
        if self.rules.keep_trails:
            seeds = seeds.withColumn("trail", F.array("url"))
        invalid = (
            seeds.filter("max_urls > 0")
            .groupBy("request_id")
            .count()
            .filter("count > 1")
        )
        part = self._new_part(0)
        frontier, is_valid = run_concurrently(
            self.spark, lambda: self._save_frontier(seeds, part), invalid.isEmpty
        )
        if not is_valid:
            raise ValueError("A crawl with a cap must have a single start URL")
        self._manifest.commit(frontiers=[frontier])

    def began_with(self, seeds: DataFrame) -> bool:
        return (
            self._manifest["frontiers"][0]["fingerprint"]
            == seeds.selectExpr(_FINGERPRINT_EXPR).first()[0]
        )

    def run(
        self,
        source: PageSource,
        max_depth: int | None = None,
        *,
        close: bool = False,
        save_answers: bool = False,
    ) -> None:
        """Crawl until the frontier is empty or ``max_depth`` depths are complete.

        close: skip computing the frontier beyond ``max_depth``. The crawl cannot be extended later.
        save_answers: materialize each depth's pages in a scratch table, reused for its visits and the next frontier.
        This is worthwhile unless many crawls share a page, since its links are duplicated for each crawl.
        """
        if self._manifest["closed"] and (
            max_depth is None or max_depth > self.depths_done
        ):
            raise SettingsMismatchError(
                f"{self.folder} holds a crawl that was closed after {self.depths_done} depths"
            )
        while self.pending and (max_depth is None or self.depths_done < max_depth):
            self._crawl_depth(
                source, close and self.depths_done + 1 == max_depth, save_answers
            )

    def output_path(self, name: str) -> str:
        """Allocate a path for an output, adding a numeric suffix if an interrupted attempt already used the name."""
        folder = Folder(self.spark, self.folder)
        candidates = chain([name], (f"{name}-{suffix}" for suffix in count(2)))
        self._outputs[name] = next(
            candidate for candidate in candidates if not folder.has(candidate)
        )
        return f"{self.folder}/{self._outputs[name]}"

    def finish(self) -> None:
        """Mark all outputs as written and commit their names. Until then the crawl is treated as interrupted."""
        self._manifest.commit(outputs=self._outputs)

    def frontier(self) -> DataFrame:
        """Return the URLs of the next depth, each with its crawl options."""
        parts = [self._manifest["frontiers"][-1]["part"]] if self.pending else []
        return self._read("frontier", parts, _FRONTIER_SCHEMA).drop("depth", "attempt")

    def visits(self) -> DataFrame:
        """Return one row per crawl and visited URL, including failures, with the attempt that completed its depth."""
        return self._read("visits", self._manifest["visits"], _VISITS_SCHEMA)

    def _crawl_depth(self, source: PageSource, close: bool, save_answers: bool) -> None:
        start_time = time.monotonic()
        depth = self.depths_done
        frontier_size = self.pending
        part = self._new_part(depth)
        next_part = self._new_part(depth + 1)
        is_last = close or self._manifest["frontiers"][-1]["max_depth"] == depth + 1
        with Scratch(self.spark) as scratch:
            fetched = source.visit(self, scratch)
            if save_answers and not is_last:
                fetched = scratch.table(fetched)
            _, next_frontier = run_concurrently(
                self.spark,
                lambda: fetched.drop(*_OPTION_COLUMNS[1:], "links").write.parquet(
                    f"{self.folder}/visits/{part}"
                ),
                lambda: (
                    {"rows": 0}
                    if is_last
                    else self._save_frontier(self._expand(fetched, depth), next_part)
                ),
            )
        self._manifest.commit(
            visits=[*self._manifest["visits"], part],
            frontiers=[*self._manifest["frontiers"], next_frontier],
            seconds=self.seconds + time.monotonic() - start_time,
            closed=close,
        )
        log.info(
            "Depth %d: visited %d URLs, %d are next", depth, frontier_size, self.pending
        )

    def _expand(self, fetched: DataFrame, depth: int) -> DataFrame:
        """Build the next frontier from this depth's distinct unvisited links, limited to each crawl's cap."""
        depth_filter = f"max_depth IS NULL OR max_depth > {depth + 1}"
        pages = fetched.filter(
            f"links IS NOT NULL AND links_found > 0 AND ({depth_filter})"
        )
        if self.rules.focused and depth > 0:
            pages = pages.filter("keyword_found")
        # Links are sorted, so a capped crawl only needs a prefix of each list: its cap plus its visited URL count.
        link_limit = f"IF(max_urls > 0, least(size(links), max_urls * {depth + 1}L + 1), size(links))"
        links = pages.selectExpr(
            "*", f"explode(slice(links, 1, CAST({link_limit} AS int))) AS link"
        )
        if self.rules.keep_trails:
            candidates = links.groupBy(*_OPTION_COLUMNS, "link").agg(
                F.expr("array_append(min_by(trail, url), link) AS trail")
            )
        else:
            candidates = links.select(*_OPTION_COLUMNS, "link").distinct()
        candidates = candidates.withColumnRenamed("link", "url")
        unvisited = drop_visited(
            candidates,
            self._visited_among(candidates).filter(depth_filter),
            ["request_id"],
        )
        return cap_frontier(
            unvisited, ["request_id"], self._manifest["frontiers"][-1]["largest_cap"]
        )

    def _visited_among(self, candidates: DataFrame) -> DataFrame:
        """Return a superset of the saved frontier rows whose URL is in ``candidates``.

        Older frontiers are Bloom-filtered on read, so a long crawl doesn't shuffle its full history at every depth.
        """
        parts = [frontier["part"] for frontier in self._manifest["frontiers"]]
        visited = self._read("frontier", parts[-_RECENT_DEPTHS:], _FRONTIER_SCHEMA)
        if older_parts := parts[:-_RECENT_DEPTHS]:
            visited = visited.union(
                prefilter_by_bloom(
                    self._read("frontier", older_parts, _FRONTIER_SCHEMA), candidates
                )
            )
        return visited

    def _save_frontier(self, frontier: DataFrame, part: str) -> dict:
        metrics = write_with_metrics(
            frontier,
            f"{self.folder}/frontier/{part}",
            largest_cap=F.expr("max(max_urls)"),
            max_depth=F.expr("IF(bool_or(max_depth IS NULL), NULL, max(max_depth))"),
            fingerprint=F.expr(_FINGERPRINT_EXPR),
        )
        return {"part": part, **metrics}

    def _new_part(self, depth: int) -> str:
        """Return the partition path for ``depth``, committing the attempt number first so attempts never share one."""
        if self._manifest["attempt"] != self._attempt:
            self._manifest.commit(attempt=self._attempt)
        return f"depth={depth}/attempt={self._attempt}"

    def _read(self, table: str, parts: list[str], schema: str) -> DataFrame:
        if self.rules.keep_trails:
            schema += ", trail array<string>"
        if not parts:
            return self.spark.createDataFrame([], schema)
        root = f"{self.folder}/{table}"
        return (
            self.spark.read.schema(schema)
            .option("basePath", root)
            .parquet(*(f"{root}/{part}" for part in parts))
        )
