"""Folder operations on any file system Spark can write to, and manifests that track committed output."""

import json
import re
import time
import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

RUN_NAME_FORMAT = "%Y-%m-%d_%H-%M-%S"
_RUN_NAME = re.compile(r"\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d")


class Folder:
    """A local, HDFS or object store folder, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def full_name(self) -> str:
        """The fully qualified path, including the file system scheme, which resolves the same way on every node."""
        return self._fs.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """Return the entry names in ascending order, or an empty list if the folder doesn't exist."""
        if not self._fs.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def create(self) -> str:
        """Create the folder if it doesn't exist, and return its fully qualified path."""
        self._fs.mkdirs(self._root)
        return self.full_name

    def make(self, name: str) -> str:
        self._fs.mkdirs(self._child(name))
        return f"{self.path}/{name}"

    def read_json(self, name: str) -> dict:
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: dict) -> None:
        """Write a JSON file atomically. An existing file is never overwritten."""
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(
                f"{self.path}/{name} exists; is another job writing to this folder?"
            )

    def _child(self, name: str):
        return self._to_path(self._root, name)


class Manifest:
    """The committed state of a folder. Data files not listed in the manifest are uncommitted.

    Each commit adds a versioned JSON file and readers use the latest version, so an interrupted commit leaves the
    previous state intact. Assumes a single writer per folder at a time.
    """

    def __init__(self, spark: SparkSession, path: str, initial: dict):
        self._folder = Folder(spark, f"{path}/_manifest")
        versions = [name for name in self._folder.names() if name.endswith(".json")]
        self._version = int(versions[-1].removesuffix(".json")) if versions else 0
        self._state = initial | (
            self._folder.read_json(versions[-1]) if versions else {}
        )

    def __getitem__(self, key: str):
        return self._state[key]

    def commit(self, **changes) -> None:
        state = {**self._state, **changes}
        self._folder.write_json(f"{self._version + 1:010d}.json", state)
        self._version += 1
        self._state = state


def new_run_folder(spark: SparkSession, output_dir: str) -> str:
    """Create a folder named after the current UTC timestamp, waiting for the next second if it already exists."""
    folder = Folder(spark, output_dir)
    while folder.has(name := datetime.now(UTC).strftime(RUN_NAME_FORMAT)):
        time.sleep(0.2)
    return folder.make(name)


def latest_run_folder(spark: SparkSession, output_dir: str) -> str | None:
    """Return the latest folder created by ``new_run_folder`` in ``output_dir``, or ``None`` if there is none."""
    names = [
        name for name in Folder(spark, output_dir).names() if _RUN_NAME.fullmatch(name)
    ]
    return f"{output_dir}/{names[-1]}" if names else None
