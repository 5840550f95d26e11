"""Salted row keys of the event store: ``hbaseNN-<13 digits of epoch milliseconds>...``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    lpad,
    pmod,
    substr,
    substring,
    xxhash64,
)

from ranlens.functions.clock import TimeRange

# Row key prefix, number of salt buckets, and the pattern that event keys match.
ROW_KEY_PREFIX = "hbase"
NUM_SALT_BUCKETS = 24
_EVENT_KEY_PATTERN = rf"\A{ROW_KEY_PREFIX}[0-9]{{2}}-[0-9]{{13}}"


def is_event_key(key: str) -> Column:
    return col(key).rlike(_EVENT_KEY_PATTERN) & substring(key, 6, 2).between(
        "01", f"{NUM_SALT_BUCKETS:02d}"
    )


def extract_salt(key: str) -> Column:
    return substring(key, 6, 2).try_cast("int")


def extract_event_time(key: str) -> Column:
    return substring(key, 9, 13).try_cast("bigint")


def extract_unsalted_key(key: str) -> Column:
    """Strip the prefix and salt, leaving the part shared by all deliveries of an event."""
    return substr(key, lit(9))


def compute_uniform_salt(unsalted_key: str) -> Column:
    """Compute a uniformly distributed salt that is the same for every delivery of an event."""
    return (pmod(xxhash64(unsalted_key), lit(NUM_SALT_BUCKETS)) + 1).cast("int")


def build_salted_key(salt: str, unsalted_key: str) -> Column:
    padded_salt = lpad(col(salt).cast("string"), 2, "0")
    return concat(lit(ROW_KEY_PREFIX), padded_salt, lit("-"), unsalted_key)


def key_in_time_range(key: str, time_range: TimeRange) -> Column:
    """Build a predicate for ``time_range`` with one key range per salt bucket.

    Plain comparisons on the stored key are pushed down to the Parquet reader, which skips row
    groups and pages outside the range when the table is sorted by key.
    """
    start = _format_time_bound(time_range.start_ms)
    end = _format_time_bound(time_range.end_ms)
    prefixes = (
        f"{ROW_KEY_PREFIX}{salt:02d}-" for salt in range(1, NUM_SALT_BUCKETS + 1)
    )
    return expr(
        " OR ".join(f"({key} >= '{p}{start}' AND {key} < '{p}{end}')" for p in prefixes)
    )


def _format_time_bound(time_ms: int) -> str:
    """Format ``time_ms`` as a lexicographic key bound; ':' sorts after every digit."""
    return f"{max(time_ms, 0):013d}" if time_ms < 10**13 else ":"
