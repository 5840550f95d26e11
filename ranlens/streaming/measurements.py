"""Tables updated incrementally from a stream of measurement lines. The grid and sites are static."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, max_by

from ranlens.radio import measurements, neighbours, serving
from ranlens.radio.grid import Grid
from ranlens.sources.layers import LayeredTable
from ranlens.streaming.runner import StreamOutput, Runner

_TOTAL_COLUMNS = ("lines", "rsrp_sum", "rsrq_sum")


def ingest_lines(
    lines_df: DataFrame,
    grid: Grid,
    target_path: str,
    quarantine_path: str,
    runner: Runner,
) -> tuple[StreamOutput, StreamOutput]:
    """Append grid-assigned lines to a table partitioned by day, and quarantine malformed lines."""
    assigned_df = measurements.assign_lines_to_grid(lines_df, grid).withColumn(
        "day", measurements.folder_day()
    )
    return (
        runner.append("placed", assigned_df, target_path, ["day"]),
        runner.append(
            "malformed",
            measurements.find_malformed_lines(lines_df),
            quarantine_path,
            ["reason"],
        ),
    )


def maintain_serving_cells_table(
    lines_df: DataFrame, grid: Grid, target_path: str, runner: Runner
) -> StreamOutput:
    """Maintain a layered table of serving cells, appending the cells updated by each micro-batch.

    Each line is parsed once and feeds two groups of a single aggregation: cell and code, which
    accumulates signal totals, and report, which tracks only the first and last batch times. Keying
    by report instead of storing a set per cell distributes a hot cell's state across all tasks.

    The minimum code is selected at read time, because aggregating a string column would make
    Spark sort all the lines.
    """
    report_totals_df = serving.lines_to_report_totals(
        measurements.assign_lines_to_grid(lines_df, grid)
    )
    stack_expr = """stack(
        2, reportid, NULL, NULL, NULL, NULL, NULL, code, lines, rsrp_sum, rsrq_sum
    ) AS (reportid, code, lines, rsrp_sum, rsrq_sum)"""
    updates_df = (
        report_totals_df.selectExpr(*serving.SQUARE_CELL_KEY, stack_expr)
        # In a streaming query this is the batch timestamp, which stays the same on replay.
        .withColumn("batch_time", current_timestamp())
        .groupBy(*serving.SQUARE_CELL_KEY, "reportid", "code")
        .agg(
            *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )

    def merge_totals(df: DataFrame) -> DataFrame:
        """Sum the report counts and keep the latest totals for each cell and code.

        Line counts only increase, so the row with the highest count is the latest.
        """
        return df.groupBy(*serving.SQUARE_CELL_KEY, "code").agg(
            F.sum("reportNum").alias("reportNum"),
            *(max_by(name, "lines").alias(name) for name in _TOTAL_COLUMNS),
        )

    def build_layer(batch_df: DataFrame) -> DataFrame:
        return merge_totals(
            batch_df.selectExpr(
                "*", "bigint(is_new AND reportid IS NOT NULL) AS reportNum"
            )
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.add(build_layer(batch_df), batch_id):
            # A replayed batch is already in the table, but its state must still be computed.
            batch_df.write.format("noop").mode("append").save()

    def read_serving_cells() -> DataFrame:
        grouped_by_cell = table.read().groupBy(*serving.SQUARE_CELL_KEY)
        totals_df = grouped_by_cell.agg(
            F.sum("reportNum").alias("reportNum"), *serving.signal_aggregates()
        )
        return serving.with_mean_signals(totals_df).select(*serving.TABLE_COLUMNS)

    table = LayeredTable(
        lines_df.sparkSession, target_path, build_layer(updates_df).schema, merge_totals
    )
    return StreamOutput(
        runner.each_batch("cells", updates_df, write_batch), read_serving_cells
    )


def maintain_unknown_neighbours_table(
    lines_df: DataFrame,
    grid: Grid,
    sites_df: DataFrame,
    target_path: str,
    runner: Runner,
) -> StreamOutput:
    """Maintain a layered table of neighbours that match no known site nearby.

    The table is the only state. Each micro-batch appends its results without reading existing rows.
    """

    def find_unmatched(batch_df: DataFrame) -> DataFrame:
        return neighbours.find_unmatched_neighbours(
            measurements.assign_lines_to_grid(batch_df, grid), sites_df
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(find_unmatched(batch_df), batch_id)

    schema = find_unmatched(lines_df).schema
    table = LayeredTable(
        lines_df.sparkSession, target_path, schema, neighbours.merge_unexplained
    )
    return StreamOutput(
        runner.each_batch("findings", lines_df, write_batch), table.read
    )
