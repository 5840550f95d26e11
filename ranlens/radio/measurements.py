"""Parsing measurement lines.

A handset report is delivered as one line per detected neighbour; each line repeats the serving
cell's values and the handset's position. Columns other than ``line`` pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    get,
    regexp_extract,
    size,
    split,
    struct,
    substring,
    when,
)

from ranlens.functions.text import MISSING_MARKER, parse_number
from ranlens.operators.evaluation import with_columns_once
from ranlens.radio.grid import Grid

# Line format: the separator, minimum field count and zero-based indexes of the fields in use.
SEPARATOR = r"\|"
FIELD_COUNT = 36
FIELD_INDEXES = {
    "ecgi": 5,
    "reportid": 6,
    "LteScRSRP": 8,
    "LteNcRSRP": 9,
    "LteScRSRQ": 10,
    "LteNcRSRQ": 11,
    "LteScEarfcn": 16,
    "LteScPci": 17,
    "LteNcEarfcn": 18,
    "LteNcPci": 19,
    "UELongitude": 34,
    "UELatitude": 35,
}
REPORT_TIME_FIELD = 1
POSITION_FIELDS = ("UELongitude", "UELatitude")
NUMERIC_FIELDS = ("LteScRSRP", "LteNcRSRP", "LteScRSRQ", "LteNcRSRQ", *POSITION_FIELDS)

# Fields that a well-formed line may mark as missing: no signal, no neighbour or no position.
OPTIONAL_FIELDS = ("LteScRSRP", "LteNcRSRP", *POSITION_FIELDS)

MALFORMED_STATUSES = ("short", "bad_number")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split each line into raw ``fields`` and extract the twelve in use, null if unparseable."""
    split_lines = with_columns_once(
        lines, fields=split("line", SEPARATOR, FIELD_COUNT + 1)
    )
    string_cols = {
        name: expr(_field_sql(name))
        for name in FIELD_INDEXES
        if name not in NUMERIC_FIELDS
    }
    numeric_cols = {name: parse_number(_field_sql(name)) for name in NUMERIC_FIELDS}
    return with_columns_once(split_lines, **numeric_cols).withColumns(string_cols)


def is_complete() -> Column:
    """Return whether a parsed line has all its fields."""
    return size("fields") >= FIELD_COUNT


def is_usable() -> Column:
    """Return whether a parsed line has serving and neighbour signal values and a position.

    The position is in the last required fields, so a usable line is also complete.
    """
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in NUMERIC_FIELDS))


def is_marked_missing(name: str) -> Column:
    return expr(f"{_field_sql(name)} = '{MISSING_MARKER}'")


def classify_line() -> Column:
    """Classify a parsed line as 'usable', 'missing' a value, or one of ``MALFORMED_STATUSES``."""
    any_missing = expr(
        f"'{MISSING_MARKER}' IN ({', '.join(map(_field_sql, OPTIONAL_FIELDS))})"
    )
    return (
        when(is_usable(), "usable")
        .when(~is_complete(), "short")
        .when(any_missing, "missing")
        .otherwise("bad_number")
    )


def is_malformed() -> Column:
    return classify_line().isin(*MALFORMED_STATUSES)


def parse_error_details() -> Column:
    """Return a struct of the raw line and its error details, or null if it is not malformed."""
    bad_field_cases = " ".join(
        f"WHEN {name} IS NULL THEN {FIELD_INDEXES[name]}" for name in NUMERIC_FIELDS
    )
    details = struct(
        "line",
        classify_line().alias("reason"),
        size(split("line", SEPARATOR)).alias("field_count"),
        when(is_complete(), expr(f"CASE {bad_field_cases} END")).alias("bad_field"),
    )
    return when(is_malformed(), details)


def parse_usable_lines(lines: DataFrame) -> DataFrame:
    """Return the typed fields of the lines that have signal values and a position."""
    return (
        parse_lines(lines)
        .filter(is_usable())
        .select(*origin_columns(lines), *FIELD_INDEXES)
    )


def parse_dated_lines(lines: DataFrame) -> DataFrame:
    """Return every line's typed fields and ``reported`` date (``yyyy-MM-dd``, or '' if absent)."""
    report_time = get("fields", REPORT_TIME_FIELD)
    report_date = regexp_extract(report_time, "^[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).alias(
        "reported"
    )
    return parse_lines(lines).select(
        *origin_columns(lines), *FIELD_INDEXES, report_date
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines with ``reason``, ``field_count`` and the first ``bad_field``."""
    lineage_cols = origin_columns(lines)
    malformed = parse_lines(lines).filter(is_malformed())
    return malformed.select(*lineage_cols, parse_error_details().alias("fault")).select(
        *lineage_cols, "fault.*"
    )


def assign_lines_to_grid(lines: DataFrame, grid: Grid) -> DataFrame:
    """Assign usable lines to grid squares, dropping those outside the grid.

    Lines are not shuffled as long as the grid lookup is broadcast.
    """
    return grid.place(parse_usable_lines(lines), *POSITION_FIELDS)


def folder_day(folder_col: str = "folder") -> Column:
    """Extract the ``yyyyMMdd`` date from an hourly folder name."""
    return substring(folder_col, 1, 8)


def origin_columns(lines: DataFrame) -> list[str]:
    """Return the lineage columns that identify a line's source."""
    return [name for name in lines.columns if name != "line"]


def _field_sql(name: str) -> str:
    return f"get(fields, {FIELD_INDEXES[name]})"
