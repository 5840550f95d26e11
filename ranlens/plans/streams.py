"""Structured Streaming jobs.

Output tables and the checkpoint are stored under ``target``; rerunning with the same target
processes only new files. A job stops once it has processed them, unless a trigger ``interval`` is
set to keep polling for more. Each micro-batch reads at most ``files_per_batch`` files per table, so
little work is lost if a job is interrupted during a large backlog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_distinct

from ranlens.plans.network import Network
from ranlens.plans.targets import get_output_folder
from ranlens.signalling.events import TRIGGER_COLUMN
from ranlens.sources.dataset import StreamedDataset
from ranlens.streaming import events, kpis, measurements
from ranlens.streaming.runner import Runner, await_outputs
from ranlens.workspace import materialize

FILES_PER_BATCH = 1000


def kpi_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the KPI table, revising an hour whenever late events arrive."""
    target, runner = _prepare_stream(spark, target, "kpi_stream", interval)
    source = StreamedDataset(spark, data_dir, files_per_batch)
    (kpi_table,) = await_outputs(
        kpis.maintain_kpi_table(source.event_rows(), f"{target}/kpis", runner)
    )
    return kpi_table


def kpi_closed_hours_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Publish each hour's success rates exactly once, after a fixed grace period for late data."""
    target, runner = _prepare_stream(spark, target, "kpi_closed_hours_stream", interval)
    source = StreamedDataset(spark, data_dir, files_per_batch)
    outputs = kpis.publish_closed_hours(
        source.event_rows(), f"{target}/hours", f"{target}/rejects", runner
    )
    closed_hours, _ = await_outputs(*outputs)
    return closed_hours


def event_dedup_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate events, keeping the first delivery of each."""
    target, runner = _prepare_stream(spark, target, "event_dedup_stream", interval)
    source = StreamedDataset(spark, data_dir, files_per_batch)
    output = events.deduplicate_event_stream(
        source.event_rows(), f"{target}/events", runner
    )
    (deduplicated,) = await_outputs(output)
    id_columns = ("event_name", "key_tail", "row_key", "event_ms", "written_ms")
    return deduplicated.select(*id_columns, "mme_info", "tac", "result", TRIGGER_COLUMN)


def failure_burst_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Detect bursts of failures per core node and area without waiting for the hour to end."""
    target, runner = _prepare_stream(spark, target, "failure_burst_stream", interval)
    source = StreamedDataset(spark, data_dir, files_per_batch)
    output = events.maintain_bursts_table(
        source.event_rows(), f"{target}/bursts", runner
    )
    (bursts,) = await_outputs(output)
    return bursts.drop("day", "end_day")


def measurement_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest on-grid measurement lines and quarantine malformed ones.

    Return the line count, report count and mean RSRP per hourly folder and grid square.
    """
    target, runner = _prepare_stream(
        spark, target, "measurement_ingest_stream", interval
    )
    source = StreamedDataset(spark, data_dir, files_per_batch)
    lines = source.table("mro_lines")
    grid = Network(spark, data_dir).grid
    on_grid_lines, _ = await_outputs(
        *measurements.ingest_lines(
            lines, grid, f"{target}/lines", f"{target}/quarantine", runner
        )
    )
    return on_grid_lines.groupBy("folder", "id").agg(
        count("*").alias("line_count"),
        count_distinct("ecgi", "reportid").alias("reports"),
        avg("LteScRSRP").alias("mean_rsrp"),
    )


def scell_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the serving-cell table instead of rebuilding it from all lines."""
    target, runner = _prepare_stream(spark, target, "scell_stream", interval)
    source = StreamedDataset(spark, data_dir, files_per_batch)
    lines = source.table("mro_lines")
    grid = Network(spark, data_dir).grid
    (cells,) = await_outputs(
        measurements.maintain_serving_cells_table(
            lines, grid, f"{target}/cells", runner
        )
    )
    return cells


def unknown_neighbour_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Detect neighbours that match no inventory site: new, misconfigured or foreign cells."""
    target, runner = _prepare_stream(
        spark, target, "unknown_neighbour_stream", interval
    )
    source = StreamedDataset(spark, data_dir, files_per_batch)
    lines = source.table("mro_lines")
    network = Network(spark, data_dir)
    (unknown_neighbours,) = await_outputs(
        measurements.maintain_unknown_neighbours_table(
            lines,
            network.grid,
            materialize(network.sites),
            f"{target}/findings",
            runner,
        )
    )
    return unknown_neighbours


def _prepare_stream(
    spark: SparkSession, target: str | None, name: str, interval: str | None
) -> tuple[str, Runner]:
    if interval and not target:
        raise ValueError("A job that keeps running needs a target that outlasts it.")
    output_folder = get_output_folder(spark, target, name)
    return output_folder, Runner(f"{output_folder}/checkpoint", interval)
