"""Distance and neighbourhood helpers for geographic and grid coordinates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_M = 6_371_000

Offset = tuple[int, int]


def great_circle_m(
    longitude_a: str, latitude_a: str, longitude_b: str, latitude_b: str
) -> Column:
    """Return the haversine distance in metres between two positions given in degrees."""

    def haversine(a: str, b: str) -> str:
        return f"pow(sin(radians({a} - {b}) / 2), 2)"

    cos_product = f"cos(radians({latitude_a})) * cos(radians({latitude_b}))"
    hav_lat = haversine(latitude_a, latitude_b)
    hav_lon = haversine(longitude_a, longitude_b)
    hav_angle = f"{hav_lat} + {cos_product} * {hav_lon}"
    return expr(
        f"{2 * EARTH_RADIUS_M} * asin(sqrt(least(1, greatest(0, {hav_angle}))))"
    )


def squared_length(dx: Column, dy: Column) -> Column:
    """Compute ``dx * dx + dy * dy`` as a bigint to avoid overflow on the widest grid."""
    dx, dy = dx.cast("bigint"), dy.cast("bigint")
    return dx * dx + dy * dy


def offsets_within_square(max_offset: int) -> list[Offset]:
    """Return all offsets of at most ``max_offset`` squares along each axis, including (0, 0)."""
    deltas = range(-max_offset, max_offset + 1)
    return [(dx, dy) for dy in deltas for dx in deltas]


def offsets_within_radius(radius: int) -> list[Offset]:
    """Return all offsets with a Euclidean distance of at most ``radius`` squares."""
    return [
        (dx, dy)
        for dx, dy in offsets_within_square(radius)
        if dx * dx + dy * dy <= radius * radius
    ]


def explode_offsets(offsets: Iterable[Offset]) -> Column:
    """Explode each row into one row per offset, with columns ``dx`` and ``dy``."""
    structs = ", ".join(f"named_struct('dx', {dx}, 'dy', {dy})" for dx, dy in offsets)
    return expr(f"inline(array({structs}))")
