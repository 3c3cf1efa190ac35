"""Helpers for writing small test tables and comparing results with expected rows or reference SQL."""

import math
from collections.abc import Callable, Iterable
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crawlframes.sources.tables import SCHEMAS, table_path

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after 23:50 UTC, a base time chosen so that small offsets cross midnight."""
    return datetime(2025, 3, 21, 23, 50, tzinfo=UTC) + timedelta(seconds=seconds)


def write_tables(base_dir: Path, **tables: list[tuple]) -> str:
    """Append one Parquet file to each named table in ``base_dir``."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        table_dir = Path(table_path(str(base_dir), name))
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        # Write to a temporary file and rename it, so a running stream never reads a partial file.
        part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        temp_path = table_dir / ".draft"
        pq.write_table(arrow_table, temp_path)
        temp_path.rename(part_path)
    return str(base_dir)


@cache
def records(input_dir: str, name: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(table_path(input_dir, name)).to_pylist()
    ]


def run_duckdb_query(input_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(table_path(input_dir, name))
            if path.exists():
                connection.read_parquet(
                    f"{path}/*.parquet" if path.is_dir() else str(path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, converting structs to tuples and timestamps to UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return _normalize_and_sort(table.to_pylist())


def assert_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual_rows = collect_rows(actual_df)
    expected_rows = _normalize_and_sort(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _close(actual_row, expected_row), f"got {actual_row}\nnot {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual_df: DataFrame, input_dir: str, sql: str) -> None:
    expected = run_duckdb_query(input_dir, sql)
    assert actual_df.columns == expected.column_names
    assert_rows(actual_df, collect_rows(expected))


def list_sql_job_names(module) -> list[str]:
    """Return the names of the jobs that have a SQL query constant in ``module``."""
    constants = {name: value for name, value in vars(module).items() if name.isupper()}
    return [
        name.lower()
        for name, sql in constants.items()
        if sql.split()[0] in ("WITH", "SELECT")
    ]


def read_text_lines(directory: Path) -> list[str]:
    """Read the lines of the text part files in ``directory``, in filename order."""
    return "".join(
        part_path.read_bytes().decode()
        for part_path in sorted(directory.glob("part-*"))
    ).split("\n")[:-1]


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_and_sort_columns(df: DataFrame, with_rows: bool = False) -> list[tuple]:
    """Return the columns of each executed shuffle and sort, or (columns, row count) per shuffle if ``with_rows`` is set."""
    df.collect()
    results = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            nodes.append(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        nodes += (
            node.children().apply(index) for index in range(node.children().size())
        )
        if (
            node_type == "ShuffleExchangeExec"
            or node_type == "SortExec"
            and not with_rows
        ):
            columns = tuple(node.schema().fieldNames())
            results.append(
                (columns, node.metrics().apply("shuffleRecordsWritten").value())
                if with_rows
                else columns
            )
    return results


def capture_writes(action: Callable[[], object]) -> list[DataFrame]:
    """Run ``action`` and return the DataFrames it writes, including intermediate tables."""
    with mock.patch.object(
        DataFrameWriter, "__init__", autospec=True, side_effect=DataFrameWriter.__init__
    ) as mock_init:
        action()
    return [call.args[1] for call in mock_init.call_args_list]


def count_scans(dfs: Iterable[DataFrame], path: str) -> int:
    """Count the scans in the optimized plans of ``dfs`` whose root paths contain ``path``."""
    leaves_per_plan = (
        df._jdf.queryExecution().optimizedPlan().collectLeaves() for df in dfs
    )
    leaves = [
        plan_leaves.apply(index)
        for plan_leaves in leaves_per_plan
        for index in range(plan_leaves.size())
    ]
    relations = [
        leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation"
    ]
    return sum(
        path in relation.location().rootPaths().toString() for relation in relations
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _normalize_value(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, tuple | list):
        return tuple(map(_normalize_value, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _normalize_and_sort(rows: Iterable) -> list[tuple]:
    return sorted(
        map(_normalize_value, rows),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _close(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted and type(got) is type(wanted)
