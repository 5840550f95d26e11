"""Streaming event KPIs, either upserted as events arrive or published once per closed hour."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ranlens.functions.clock import HOUR_MS, MINUTE_MS
from ranlens.signalling import kpis
from ranlens.signalling.events import decode_events
from ranlens.sources.filesystem import HadoopPath
from ranlens.sources.tables import PartitionedTable, overwrite_table, read_table
from ranlens.streaming.runner import StreamOutput, Runner
from ranlens.workspace import materialize


def maintain_kpi_table(
    stream_df: DataFrame, target: str, runner: Runner
) -> StreamOutput:
    """Upsert each KPI row whenever its counts change, rewriting only the affected hours.

    Late events are always accepted, so there is no watermark. The state is one row of counters per
    hour, node and area, so it grows with the output table rather than with event volume.
    """
    kpi_df = kpis.to_kpi_table_rows(
        kpis.with_hour_labels(kpis.hourly_counts(decode_events(stream_df)))
    )
    return runner.upsert("kpis", kpi_df, target, ["date_id", "hour_id"], kpis.TABLE_KEY)


def publish_closed_hours(
    stream_df: DataFrame,
    target: str,
    rejects: str,
    runner: Runner,
    tolerance_ms: int = 10 * MINUTE_MS,
) -> tuple[StreamOutput, StreamOutput]:
    """Append each hour's success rates once, and write rejected events to ``rejects``.

    An event is accepted if its write time is within ``tolerance_ms`` of its event time. An hour
    closes once an accepted event is twice that tolerance past the hour's end. The source tables
    advance independently, so closing also waits for the slowest. Without a trigger interval, the
    job publishes after consuming all available input. With one, it publishes the hours that every
    source seen so far has passed. Events arriving for a closed hour are rejected as 'hour_closed'.
    """
    state = OpenHoursState(
        stream_df, f"{runner.checkpoint}/open", target, rejects, tolerance_ms
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state.add(batch_df, batch_id)
        if runner.interval:
            state.publish(more_to_come=True)

    def finalize() -> None:
        state.publish(more_to_come=bool(runner.interval))

    query = runner.each_batch("hours", stream_df, process_batch)
    return StreamOutput(query, state.published.read, finalize), StreamOutput(
        query, state.rejected.read
    )


@dataclass(frozen=True)
class _Progress:
    """Checkpointed stream progress.

    ``written_ms`` holds each source table's high-water mark. Hours before ``closed_ms`` are closed.
    """

    batches: int = 0
    version: int = 0
    closed_ms: int = 0
    event_ms: int = 0
    written_ms: dict[str, int] = field(default_factory=dict)


class OpenHoursState:
    """Versioned counts for the hours that have not been published yet.

    Each version is written alongside the previous one and committed by updating the progress file,
    so an interrupted step can safely be retried.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        folder: str,
        target: str,
        rejects: str,
        tolerance_ms: int,
    ):
        self._spark = stream_df.sparkSession
        self._folder = folder
        self._tolerance_ms = tolerance_ms
        self._note = HadoopPath(self._spark, f"{folder}/progress.json")
        events_df = self._judged(stream_df, _Progress())
        counts_df = kpis.hourly_counts(events_df)
        self._schema = counts_df.schema
        rates_schema = kpis.compute_success_rates(counts_df).schema
        rejects_schema = events_df.select(
            *stream_df.columns, "event_ms", "reason", "batch"
        ).schema
        self.published = PartitionedTable(
            self._spark, target, rates_schema, ("hour_ms",)
        )
        self.rejected = PartitionedTable(
            self._spark, rejects, rejects_schema, ("batch",)
        )

    def counts(self) -> DataFrame:
        """Read the current version of the counts."""
        return read_table(
            self._spark, self._path(self._progress().version), self._schema
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Aggregate a batch's valid events and reject the rest. Skip batches already processed."""
        progress = self._progress()
        if batch_id < progress.batches:
            return
        events_df = materialize(self._judged(batch_df, progress))
        self.rejected.replace_partitions(events_df.filter("reason IS NOT NULL"))
        accepted_df = events_df.filter("reason IS NULL")
        max_times = (
            accepted_df.groupBy("event_name").max("written_ms", "event_ms").collect()
        )
        high_water_marks = {
            name: max(ms, progress.written_ms.get(name, ms))
            for name, ms, _ in max_times
        }
        totals_df = (
            self.counts()
            .unionByName(kpis.hourly_counts(accepted_df))
            .groupBy(*kpis.HOURLY_GROUP_KEY, "eventName", "application")
            .agg(
                F.sum("attempts").alias("attempts"),
                F.sum("successes").alias("successes"),
            )
        )
        updated_progress = replace(
            progress,
            batches=batch_id + 1,
            event_ms=max([progress.event_ms, *(ms for _, _, ms in max_times)]),
            written_ms=progress.written_ms | high_water_marks,
        )
        self._store(totals_df, updated_progress)

    def publish(self, more_to_come: bool) -> None:
        """Close the hours behind the watermark, publish them and evict them from the state."""
        progress = self._progress()
        watermarks = [progress.event_ms - 2 * self._tolerance_ms]
        if more_to_come:
            watermarks += [
                ms - self._tolerance_ms for ms in progress.written_ms.values()
            ]
        closed_ms = max(progress.closed_ms, min(watermarks) // HOUR_MS * HOUR_MS)
        progress = replace(progress, closed_ms=closed_ms)
        # Save progress first so a crash cannot reopen an hour that a reader may have seen.
        self._save(progress)
        counts_df = self.counts()
        is_closed = col("hour_ms") < closed_ms
        if not counts_df.filter(is_closed).isEmpty():
            self.published.replace_partitions(
                kpis.compute_success_rates(counts_df.filter(is_closed))
            )
            self._store(counts_df.filter(~is_closed), progress)

    def _judged(self, df: DataFrame, progress: _Progress) -> DataFrame:
        lower_bound, upper_bound = (
            f"event_ms {sign} {self._tolerance_ms}" for sign in "-+"
        )
        return decode_events(df).selectExpr(
            *df.columns,
            *("event_ms", "hour_ms", "tac"),
            f"""CASE WHEN NOT written_ms BETWEEN {lower_bound} AND {upper_bound} THEN 'out_of_time'
                     WHEN hour_ms < {progress.closed_ms} THEN 'hour_closed' END AS reason""",
            f"{progress.batches}L AS batch",
        )

    def _store(self, counts_df: DataFrame, progress: _Progress) -> None:
        overwrite_table(counts_df, self._path(progress.version + 1))
        self._save(replace(progress, version=progress.version + 1))

    def _progress(self) -> _Progress:
        return _Progress(**json.loads(self._note.read_text(otherwise="{}")))

    def _save(self, progress: _Progress) -> None:
        self._note.write_text(json.dumps(asdict(progress)))

    def _path(self, version: int) -> str:
        return f"{self._folder}/counts-{version % 2}"
