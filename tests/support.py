"""Helpers shared by the tests."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession

from ranlens.plans.sql import definitions, resolve_dependencies
from ranlens.session import create_local_session
from ranlens.sources.dataset import SCHEMAS

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}

_ARROW_TYPE_NAMES = {"bigint": "int64", "int": "int32"}


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed mid-run."""


def start_session() -> SparkSession:
    """Start a local session in a time zone far from the network's to expose time zone bugs."""
    conf = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
    }
    spark = create_local_session("ranlens-tests", os.cpu_count(), "6g", conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_sample_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str | None]) -> Iterator[None]:
    """Temporarily override the session config; a value of ``None`` unsets the key."""

    def apply_conf(conf: Mapping[str, str | None]) -> None:
        for key, value in conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

    original_conf = {key: spark.conf.get(key, None) for key in values}
    apply_conf(values)
    try:
        yield
    finally:
        apply_conf(original_conf)


def create_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so reading it starts no Python workers."""
    schema = _parse_arrow_schema(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def create_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Create an Arrow table with the schema of the named input table."""
    return pa.Table.from_pylist(list(rows), _parse_arrow_schema(SCHEMAS[table_name]))


def create_input_df(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def append_parquet_file(folder: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Atomically add a Parquet file to an input table, so streams never read a partial file."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(create_arrow_table(table_name, rows), table_dir / "_landing")
    (table_dir / "_landing").rename(table_dir / f"part-{part_number}.parquet")


def write_tables(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all input tables; any missing from ``tables`` are written empty."""
    for table_name in SCHEMAS:
        append_parquet_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def write_measurement_files(root: Path, lines: Sequence[Mapping]) -> str:
    """Write each measurement line to a new text file in its hourly folder."""
    for row in lines:
        folder = root / row["folder"]
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"{len(list(folder.iterdir()))}.txt").write_text(row["line"] + "\n")
    return str(root)


def write_grid_csv(folder: Path, rows: Sequence[Mapping]) -> str:
    csv.write_csv(create_arrow_table("grid_info", rows), folder / "grid.csv")
    return str(folder / "grid.csv")


class Sql:
    """Runs DuckDB queries over a folder of input tables and the library's SQL definitions."""

    def __init__(self, folder: str):
        self.connection = duckdb.connect()
        for table_name in SCHEMAS:
            path = Path(folder, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            self.connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')"
            )

    def table(self, query: str, uses: str | None = None) -> pa.Table:
        """Run a query, first materializing the ``uses`` definition and its dependencies."""
        for name in resolve_dependencies(f"-- uses: {uses}") if uses else ():
            self.connection.execute(
                f"CREATE TABLE IF NOT EXISTS {name} AS\n{definitions()[name]}"
            )
        return pa.table(self.connection.sql(query))

    def rows(self, query: str, uses: str | None = None) -> list[tuple]:
        return collect_sorted_rows(self.table(query, uses))

    def defined(self, name: str) -> pa.Table:
        return self.table(f"FROM {name}", uses=name)


def collect_sorted_rows(data: pa.Table | DataFrame | Iterable) -> list[tuple]:
    """Collect rows as nested tuples, sorted by non-float fields first to tolerate float error."""
    if isinstance(data, DataFrame):
        data = data.collect()
    elif isinstance(data, pa.Table):
        data = zip(*(column.to_pylist() for column in data.columns))
    return sorted(map(_to_nested_tuples, data), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, tolerating float error from summation order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""
    with settings(df.sparkSession, SHUFFLE_JOIN_CONF):
        df = df.select("*")
        df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    exchanges = (node for node in nodes if node.nodeName() == "Exchange")
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    )


def _parse_arrow_schema(schema_ddl: str) -> pa.Schema:
    fields = (column.split() for column in schema_ddl.split(", "))
    return pa.schema(
        [(name, _ARROW_TYPE_NAMES.get(dtype, dtype)) for name, dtype in fields]
    )


def _to_nested_tuples(value):
    if isinstance(value, Mapping):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
