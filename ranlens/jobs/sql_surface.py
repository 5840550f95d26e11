"""Input table views and a grid lookup function for ad hoc SQL queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ranlens.functions.text import parse_number_sql
from ranlens.operators.intervals import lookup_interval_sql
from ranlens.radio.grid import Grid
from ranlens.sources.dataset import SCHEMAS, Dataset

_PIECES_VIEW = "grid_lookup_pieces"
_SQUARE_TYPE = "STRUCT<id: BIGINT, xIndex: INT, yIndex: INT>"


def run_sql(dataset: Dataset, statement: str) -> DataFrame:
    """Register the dataset views and grid lookup function, then run the SQL statement."""
    register_views(dataset)
    register_grid_lookup(Grid(dataset.table("grid_info")))
    return dataset.spark.sql(statement)


def register_views(dataset: Dataset) -> None:
    """Register each table as a temp view of the same name, replacing or dropping stale views."""
    for name in SCHEMAS:
        if dataset.has(name):
            dataset.table(name).createOrReplaceTempView(name)
        else:
            dataset.spark.catalog.dropTempView(name)


def register_grid_lookup(grid: Grid) -> None:
    """Register ``grid_square(longitude, latitude)``, which accepts numbers or strings.

    It returns a struct of ``id``, ``xIndex`` and ``yIndex``, all -1 if no square matches. As a SQL
    UDF, it is planned as hash joins against the grid axes and runs no Python code.
    """
    grid.pieces.createOrReplaceTempView(_PIECES_VIEW)
    column_sql, row_sql = (
        lookup_interval_sql("degrees", _PIECES_VIEW, axis, width)
        for axis, width in enumerate(grid.bucket_widths)
    )
    functions = {
        "grid_degrees(text STRING) RETURNS DOUBLE": parse_number_sql("text"),
        "grid_column(degrees DOUBLE) RETURNS INT": column_sql,
        "grid_row(degrees DOUBLE) RETURNS INT": row_sql,
        f"grid_square_at(x INT, y INT) RETURNS {_SQUARE_TYPE}": f"""if(
            x >= {grid.first_index} AND y >= {grid.first_index},
            named_struct('id', {grid.width}L * y + x + 1, 'xIndex', x, 'yIndex', y),
            named_struct('id', -1L, 'xIndex', -1, 'yIndex', -1)
        )""",
        f"grid_square(longitude STRING, latitude STRING) RETURNS {_SQUARE_TYPE}": (
            "grid_square_at(grid_column(grid_degrees(longitude)), grid_row(grid_degrees(latitude)))"
        ),
    }
    spark = grid.pieces.sparkSession
    for signature, body in functions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
