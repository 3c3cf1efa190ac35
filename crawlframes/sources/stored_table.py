"""A Parquet table with atomic commits and idempotent named loads."""

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crawlframes.sources.folders import Folder, Manifest
from crawlframes.sources.scratch import write_with_metrics


class StoredTable:
    """Table with one Parquet directory ("part") per version and a manifest of the current part and applied loads.

    Each upsert writes a full new version, using ``merge`` to reduce the existing and incoming rows to one per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self.path = str(path)
        self._spark = spark
        self._merge = merge
        self._manifest = Manifest(spark, self.path, {"rows_by_part": {}, "loads": []})

    @property
    def loads(self) -> list[str]:
        """Names of the loads applied so far, oldest first."""
        return self._manifest["loads"]

    @property
    def _parts(self) -> dict[str, int]:
        return self._manifest["rows_by_part"]

    def exists(self) -> bool:
        return bool(self._parts)

    def read(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"No table has been committed in {self.path}")
        schema = StructType.fromJson(self._manifest["schema"])
        return self._spark.read.schema(schema).parquet(
            f"{self.path}/{get_single_part(self._parts, self.path)}"
        )

    def replace(self, rows: DataFrame, load: str | None = None) -> None:
        """Overwrite the table unless ``load`` was already applied. Readers see the old version until the commit."""
        if load not in self.loads:
            self._commit(rows, [load] if load else [])

    def upsert(
        self, rows: DataFrame, load: str, forget_earlier_loads: bool = False
    ) -> None:
        """Upsert ``rows``, which must be unique by key. This is a no-op if ``load`` was already applied.

        A stream only replays its latest batch, so it can set ``forget_earlier_loads`` to keep the manifest small.
        """
        if load in self.loads:
            return
        loads = [load] if forget_earlier_loads else [*self.loads, load]
        self._commit(
            self._merge(rows.unionByName(self.read())) if self.exists() else rows, loads
        )

    def unused_parts(self) -> list[str]:
        """List superseded and uncommitted parts. They are kept for active readers; a retention job may delete them."""
        parts = {
            name
            for name in Folder(self._spark, self.path).names()
            if name.startswith("part-")
        }
        return [f"{self.path}/{name}" for name in sorted(parts - self._parts.keys())]

    def _commit(self, rows: DataFrame, loads: list[str]) -> None:
        part = f"part-{uuid.uuid4().hex}"
        row_count = write_with_metrics(rows, f"{self.path}/{part}")["rows"]
        self._manifest.commit(
            schema=rows.schema.jsonValue(), rows_by_part={part: row_count}, loads=loads
        )


def get_single_part(parts: Collection[str], path: str) -> str:
    """Return the manifest's only part. Raise if there are unmerged parts, since none of them holds the full table."""
    if len(parts) > 1:
        raise ValueError(
            f"{path} has unmerged parts; call compact() on it with the release that wrote it"
        )
    return next(iter(parts))
