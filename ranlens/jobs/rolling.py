"""Rolling-window serving-cell table, refreshed without reparsing unchanged folders."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from ranlens.radio import serving
from ranlens.radio.grid import Grid
from ranlens.radio.measurements import folder_day, assign_lines_to_grid
from ranlens.sources.filesystem import HadoopPath
from ranlens.sources.tables import PartitionedTable, overwrite_table

_DAY_FORMAT = "%Y%m%d"


@dataclass(frozen=True)
class RollingWindowTable:
    """Publishes to ``target``, storing partial aggregates for each hourly folder under ``store``.

    The aggregates are per report and unrounded, so a window can deduplicate reports across days
    and round its means only at the end. They are valid only for the grid they were computed with.
    """

    lines: DataFrame
    grid: Grid
    store: str
    target: str
    days: int = 3

    def refresh(self, end_day: str) -> DataFrame:
        """Publish and return the table for the window ending on ``end_day`` (``yyyyMMdd``)."""
        end = datetime.strptime(end_day, _DAY_FORMAT)
        window_days = [
            (end - timedelta(days=offset)).strftime(_DAY_FORMAT)
            for offset in range(self.days)
        ]
        self._catch_up(window_days)
        report_totals = self._tallies().read_partitions(
            f"day={day}" for day in window_days
        )
        cells = serving.serving_cells(serving.merge_report_totals(report_totals))
        return overwrite_table(cells.select(*serving.TABLE_COLUMNS), self.target)

    def _catch_up(self, days: Sequence[str]) -> None:
        """Aggregate the folders for ``days`` that are new or whose line count has changed.

        Change detection reads only the ``folder`` column. The line-count manifests are written
        last, so a folder is reprocessed if its aggregation was interrupted.
        """
        manifests = {
            day: json.loads(self._note(day).read_text(otherwise="{}")) for day in days
        }
        window_lines = self.lines.filter(
            reduce(or_, (col("folder").startswith(day) for day in days))
        )
        line_counts = window_lines.groupBy(folder_day(), "folder").count().collect()
        pending = [
            (day, folder, count)
            for day, folder, count in line_counts
            if manifests[day].get(folder) != count
        ]
        if not pending:
            return
        lines = self.lines.filter(
            col("folder").isin([folder for _, folder, _ in pending])
        )
        partition_cols = {"day": folder_day(), "source": xxhash64("folder")}
        located = assign_lines_to_grid(lines, self.grid).withColumns(partition_cols)
        self._tallies().replace_partitions(
            serving.aggregate_report_totals(located, *partition_cols)
        )
        for day, folder, count in pending:
            manifests[day][folder] = count
        for day in {day for day, _, _ in pending}:
            self._note(day).write_text(json.dumps(manifests[day]))

    def _tallies(self) -> PartitionedTable:
        schema = StructType.fromDDL(
            f"{serving.REPORT_TOTALS_SCHEMA}, day string, source bigint"
        )
        return PartitionedTable(
            self.lines.sparkSession, self.store, schema, ("day", "source")
        )

    def _note(self, day: str) -> HadoopPath:
        return HadoopPath(self.lines.sparkSession, f"{self.store}/_tallied/{day}.json")
