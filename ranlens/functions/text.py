"""Parsers for numbers and identifiers in manually entered or corrupted text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, substring_index, when

# Sentinel for missing values in the measurement files.
MISSING_MARKER = "NIL"


def parse_number(expr: str) -> Column:
    """Parse the SQL expression's value as a finite decimal number or null, ignoring padding."""
    return F.expr(parse_number_sql(expr))


def parse_number_sql(expr: str) -> str:
    """Build the SQL expression for :func:`parse_number`.

    A cast is much cheaper than a regular expression, but it also accepts hexadecimal and suffixed
    literals, which the letter checks reject, and infinities, which ``v - v`` turns into NaN. The
    missing marker is checked first because it is common and a failing cast is slow.
    """
    has_invalid_letter = " OR ".join(
        f"contains({expr}, '{letter}')" for letter in "dDfFxX"
    )
    value = f"try_cast(if({expr} = '{MISSING_MARKER}' OR {has_invalid_letter}, NULL, {expr}) AS DOUBLE)"
    return f"nanvl({value} - {value} + {value}, NULL)"


def is_digits(column: str) -> Column:
    """Check whether the string consists only of ASCII digits."""
    return col(column).rlike(r"\A[0-9]+\z")


def parse_int(column: str) -> Column:
    """Parse ASCII digits as an ``int`` ('007' is 7); return null on other input or overflow."""
    return when(is_digits(column), col(column)).try_cast("int")


def parse_short_int(column: str) -> Column:
    """Parse like :func:`parse_int`, but return null for more than nine digits."""
    return when(length(column) <= 9, parse_int(column))


def is_id_present(column: str) -> Column:
    """Check that an identifier is not null, empty or the missing marker."""
    return ~col(column).isin(MISSING_MARKER, "")


def extract_tracking_area_code(tai: str) -> Column:
    """Extract the area code from a ``country-network-area`` identifier."""
    return substring_index(tai, "-", -1)


def to_short_ecgi(ecgi: str) -> Column:
    """Shorten ``country-network-station-cell`` to the ``station-cell`` used in measurements."""
    return substring_index(ecgi, "-", -2)
