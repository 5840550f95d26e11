"""Map grid indexing and position-to-square lookup.

A *square* is a cell of the map grid; the word *cell* is reserved for radio cells.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, get, lit, when

from ranlens.functions.text import parse_number
from ranlens.operators import intervals
from ranlens.operators.evaluation import with_columns_once
from ranlens.operators.ordering import running_totals, sliced_running_totals
from ranlens.workspace import materialize_measuring

AXES = ("longitude", "latitude")
SQUARE_COLUMNS = ("id", "xIndex", "yIndex")

# Up to this many intervals (a 1,000 km wide grid of 100 m squares), the axes are indexed in a
# single task. Larger axes are indexed in slices.
SMALL_AXES_THRESHOLD = 20_000

# Broadcast limit for lookup segments: about 100 MB, enough for the whole globe in 100 m squares.
MAX_BROADCAST_SEGMENTS = 2_000_000

# Larger lookups use a shuffle join, salted to spread each location's rows over this many keys.
_SALT_BUCKETS = 64

# Rank expressions for adjacent intervals. A shared edge belongs to the one with the lower rank.
EDGE_RULES = {"deepest": "-depth", "low": "idx", "high": "-idx"}

_AXIS_SHAPE_COLUMNS = ["axis", "size", "bucket_width"]

# The depth at which a binary search finds idx; 31 iterations cover any int range.
_SEARCH_DEPTH_SQL = """
    aggregate(
        sequence(1, 31),
        named_struct('lo', 0L, 'hi', total - 1, 'depth', 0),
        (s, step) -> CASE
            WHEN idx < (s.lo + s.hi) DIV 2
                THEN named_struct('lo', s.lo, 'hi', (s.lo + s.hi) DIV 2 - 1, 'depth', step)
            WHEN idx > (s.lo + s.hi) DIV 2
                THEN named_struct('lo', (s.lo + s.hi) DIV 2 + 1, 'hi', s.hi, 'depth', step)
            ELSE s END
    ).depth
"""


class Grid:
    """A spatial index built from a grid definition with one row of string bounds per square.

    Squares are numbered in row-major order from 1 at the south-west. By default the numbering
    matches the published coverage tables: the first column and row are a margin to which no
    position is assigned, and a shared edge belongs to the interval that a binary search of the
    axis reaches later. Use ``keep_margin`` and ``edge_rule`` to override these defaults.
    """

    def __init__(
        self,
        definition: DataFrame,
        keep_margin: bool = False,
        edge_rule: str = "deepest",
        small_axes: int = SMALL_AXES_THRESHOLD,
        broadcast_pieces: int = MAX_BROADCAST_SEGMENTS,
    ):
        self.definition = definition
        self.first_index = 0 if keep_margin else 1
        self._shares = 1

        # One extra interval is enough to detect that the axes exceed the threshold.
        axis_intervals = _distinct_intervals(definition)
        self._axes = _index_axes(axis_intervals.limit(small_axes + 1), running_totals)
        segments = _pieces(self._axes, edge_rule).toArrow()
        shapes = segments.group_by(_AXIS_SHAPE_COLUMNS).aggregate([]).to_pylist()
        if sum(shape["size"] for shape in shapes) <= small_axes:
            segments = broadcast(definition.sparkSession.createDataFrame(segments))
        else:
            self._axes = _index_axes(axis_intervals, sliced_running_totals)
            segments, metrics = materialize_measuring(
                _pieces(self._axes, edge_rule), size=count("*")
            )
            shapes = segments.select(_AXIS_SHAPE_COLUMNS).distinct().collect()
            if metrics["size"] <= broadcast_pieces:
                segments = broadcast(segments)
            else:
                self._shares = _SALT_BUCKETS

        self.pieces = segments.select(*intervals.SEGMENT_COLUMNS)
        self.width, self.height = _get_axis_values(shapes, "size", otherwise=0)
        self.bucket_widths = _get_axis_values(shapes, "bucket_width", otherwise=1.0)

    @property
    def side(self) -> int:
        """The larger grid dimension, an upper bound on both indexes."""
        return max(self.width, self.height)

    @property
    def axes(self) -> DataFrame:
        """The axis intervals: ``axis``, ``idx``, ``low``, ``high`` and binary search ``depth``."""
        return self._axes.withColumn("axis", get(lit(list(AXES)), col("axis")))

    def locate(self, df: DataFrame, longitude: str, latitude: str) -> DataFrame:
        """Add ``id``, ``xIndex`` and ``yIndex``, all null for positions outside the grid."""
        is_inside = self._is_inside()
        indexes = {name: when(is_inside, col(name)) for name in ("xIndex", "yIndex")}
        return self._numbered(
            self._indexed(df, longitude, latitude).withColumns(indexes)
        )

    def place(self, df: DataFrame, longitude: str, latitude: str) -> DataFrame:
        """Filter to rows inside the grid and add the square's ``id``, ``xIndex`` and ``yIndex``."""
        return self._numbered(
            self._indexed(df, longitude, latitude).filter(self._is_inside())
        )

    def squares(self) -> DataFrame:
        """Return every square that can contain a position, even if the definition omits it."""
        all_ids = self.definition.sparkSession.range(1, self.width * self.height + 1)
        return self.with_indexes(all_ids).filter(self._is_inside())

    def with_indexes(self, squares: DataFrame) -> DataFrame:
        """Add ``xIndex`` and ``yIndex``, derived from ``id``."""
        width = max(self.width, 1)
        return squares.selectExpr(
            "*",
            f"int((id - 1) % {width}) AS xIndex",
            f"int((id - 1) DIV {width}) AS yIndex",
        )

    def _indexed(self, df: DataFrame, longitude: str, latitude: str) -> DataFrame:
        x_bucket_width, y_bucket_width = self.bucket_widths
        df = intervals.lookup_interval(
            df, longitude, self.pieces, 0, x_bucket_width, "xIndex", self._shares
        )
        return intervals.lookup_interval(
            df, latitude, self.pieces, 1, y_bucket_width, "yIndex", self._shares
        )

    def _is_inside(self) -> Column:
        return expr(f"xIndex >= {self.first_index} AND yIndex >= {self.first_index}")

    def _numbered(self, df: DataFrame) -> DataFrame:
        square_id = f"{self.width}L * yIndex + xIndex + 1 AS id"
        return df.selectExpr("* EXCEPT (xIndex, yIndex)", square_id, "xIndex", "yIndex")


def with_bounds(squares: DataFrame, definition: DataFrame) -> DataFrame:
    """Inner join squares to the grid definition, keeping its original ``id`` and bound values."""
    bounds = definition.selectExpr(
        "id",
        "latitude_min AS latitudeMin",
        "latitude_max AS latitudeMax",
        "longitude_min AS longitudeMin",
        "longitude_max AS longitudeMax",
    )
    return bounds.join(squares.withColumn("id", col("id").cast("string")), "id")


def _distinct_intervals(definition: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"{axis}, {name}_min, {name}_max" for axis, name in enumerate(AXES)
    )
    raw_bounds = definition.selectExpr(
        f"stack({len(AXES)}, {stack_args}) AS (axis, low, high)"
    )
    parsed_bounds = with_columns_once(
        raw_bounds, low=parse_number("low"), high=parse_number("high")
    )
    return parsed_bounds.filter("low < high").distinct()


def _index_axes(
    axis_intervals: DataFrame, running_totals_fn: Callable[..., DataFrame]
) -> DataFrame:
    running_counts = running_totals_fn(
        axis_intervals, ["axis"], ["low", "high"], lit(1)
    )
    indexed = running_counts.selectExpr("*", "CAST(running - 1 AS INT) AS idx")
    return indexed.selectExpr(
        "axis", "idx", "low", "high", f"{_SEARCH_DEPTH_SQL} AS depth"
    )


def _pieces(axes: DataFrame, edge_rule: str) -> DataFrame:
    return intervals.build_disjoint_segments(
        axes.selectExpr("*", f"{EDGE_RULES[edge_rule]} AS rank")
    )


def _get_axis_values(shapes: list, column: str, otherwise: float) -> list:
    """Return the value of ``column`` per axis, or ``otherwise`` for an axis with no intervals."""
    values = {shape["axis"]: shape[column] for shape in shapes}
    return [values.get(axis, otherwise) for axis in range(len(AXES))]
