"""Decode the store's log of puts (versioned single-column writes) and merge it into event rows.

Conflicting writes to a column resolve to the highest version. Ties prefer a delete, then the
greatest byte value, so applying the log is order-independent and idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from ranlens.signalling.events import SERVICE_REQUEST, TRIGGER_COLUMN, VALUE_COLUMNS
from ranlens.sources.dataset import EVENT_TABLES

ROW_KEY_COLUMNS = ("event_name", "row_key")

_HAS_VALUE_SQL = f"coalesce({', '.join(VALUE_COLUMNS)}) IS NOT NULL"


def decode_puts(puts: DataFrame) -> DataFrame:
    """Reconstruct rows from the put log alone, decoding to strings and dropping all-null rows."""
    value_exprs = (
        f"{_decode_utf8_sql(f'put_{name}')} AS {name}" for name in VALUE_COLUMNS
    )
    return (
        _get_latest_writes(puts)
        .selectExpr(*ROW_KEY_COLUMNS, *value_exprs)
        .filter(_HAS_VALUE_SQL)
    )


def merge_puts(rows: DataFrame, puts: DataFrame) -> DataFrame:
    """Upsert the put log into the event rows and record each row's ``outcome``.

    An existing value is treated as a write with version ``written_ms``. In the result, that column
    holds the row's latest version. The log is compacted to one row per key before the join.
    """
    valid_puts = puts.filter(
        col("event_name").isin([name.upper() for name in EVENT_TABLES])
        & (
            (col("qualifier") != TRIGGER_COLUMN)
            | (col("event_name") == SERVICE_REQUEST)
        )
    )
    existing_rows = rows.select(
        *ROW_KEY_COLUMNS, "written_ms", struct(*VALUE_COLUMNS).alias("old")
    )

    def build_merge_sql(name: str) -> str:
        existing_write_sql = _write("written_ms", f"CAST(old.{name} AS BINARY)")
        should_apply_sql = f"put_{name} IS NOT NULL AND (old.{name} IS NULL OR put_{name} > {existing_write_sql})"
        return f"if({should_apply_sql}, {_decode_utf8_sql(f'put_{name}')}, old.{name}) AS {name}"

    versions_sql = ", ".join(f"put_{name}.version" for name in VALUE_COLUMNS)
    latest_version_sql = f"greatest(written_ms, {versions_sql}) AS latest"
    return (
        existing_rows.join(
            _get_latest_writes(valid_puts), list(ROW_KEY_COLUMNS), "full"
        )
        .selectExpr(
            *ROW_KEY_COLUMNS,
            *map(build_merge_sql, VALUE_COLUMNS),
            "old",
            latest_version_sql,
        )
        .filter(f"old IS NOT NULL OR {_HAS_VALUE_SQL}")
        .selectExpr(
            *ROW_KEY_COLUMNS,
            *VALUE_COLUMNS,
            f"""CASE WHEN old IS NULL THEN 'inserted'
                     WHEN old = struct({", ".join(VALUE_COLUMNS)}) THEN 'unchanged'
                     ELSE 'updated' END AS outcome""",
            "latest AS written_ms",
        )
    )


def _get_latest_writes(puts: DataFrame) -> DataFrame:
    """Return one row per key with each column's latest write, or null, as ``put_<column>``."""
    write_sql = _write("version_ms", "value_bytes")
    latest_writes = (
        expr(f"max(if(qualifier = '{n}', {write_sql}, NULL)) AS put_{n}")
        for n in VALUE_COLUMNS
    )
    return (
        puts.filter(col("qualifier").isin(*VALUE_COLUMNS))
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(*latest_writes)
    )


def _write(version: str, value: str) -> str:
    """Return SQL for a write as a struct that sorts in order of precedence."""
    return f"named_struct('version', {version}, 'deletes', {value} IS NULL, 'value', {value})"


def _decode_utf8_sql(write_sql: str) -> str:
    """Return SQL that decodes a write's bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return f"make_valid_utf8(CAST({write_sql}.value AS STRING))"
