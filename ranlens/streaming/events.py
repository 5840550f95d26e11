"""Event streaming jobs with unbounded state: deduplication and failure burst detection.

State is stored in a table partitioned by event time rather than on the executors. Each batch reads
only the partitions its events affect, so retaining history only costs storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, count, explode, lit

from ranlens.functions.clock import local_day
from ranlens.operators.lookup import MAX_BROADCAST_ROWS
from ranlens.signalling import bursts
from ranlens.signalling.events import decode_events, deduplicate_events
from ranlens.sources.tables import PartitionedTable
from ranlens.streaming.runner import StreamOutput, Runner
from ranlens.workspace import materialize, materialize_measuring

_EVENT_KEY = ["event_name", "key_tail"]


def deduplicate_event_stream(
    stream_df: DataFrame, target: str, runner: Runner, most_writes: int = 32
) -> StreamOutput:
    """Deduplicate events, keeping the earliest delivery no matter how late duplicates arrive.

    New events are appended to their hourly partition, where a replayed batch matches them as
    duplicates. A partition is rewritten only when an earlier delivery arrives out of order, or for
    compaction once more than ``most_writes`` batches have appended to it.
    """

    def deduplicate(batch_df: DataFrame) -> DataFrame:
        return deduplicate_events(decode_events(batch_df))

    target_table = PartitionedTable(
        stream_df.sparkSession, target, deduplicate(stream_df).schema, ("hour_ms",)
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        target_table.recover()
        if target_table.is_empty():
            target_table.append(deduplicate(batch_df))
            return
        incoming_df, batch_metrics = materialize_measuring(
            deduplicate(batch_df), size=count("*")
        )
        partitions = target_table.partitions_of(incoming_df)
        existing_df = target_table.read_partitions(partitions).selectExpr(
            *_EVENT_KEY, "event_ms", "struct(written_ms, row_key) AS held"
        )
        if batch_metrics["size"] <= MAX_BROADCAST_ROWS:
            existing_df = existing_df.join(
                broadcast(incoming_df.select("event_ms")), "event_ms", "left_semi"
            )
        joined_df = incoming_df.join(existing_df, [*_EVENT_KEY, "event_ms"], "left")
        changes_df, change_metrics = materialize_measuring(
            joined_df.filter("held IS NULL OR struct(written_ms, row_key) < held"),
            earlier=count("held"),
        )
        target_table.append(changes_df.filter("held IS NULL"))
        if change_metrics["earlier"]:
            target_table.upsert(changes_df.filter("held IS NOT NULL"), _EVENT_KEY)
        target_table.compact(partitions, most_writes)

    return StreamOutput(
        runner.each_batch("events", stream_df, process_batch), target_table.read
    )


def maintain_bursts_table(
    stream_df: DataFrame, target: str, runner: Runner
) -> StreamOutput:
    """Maintain a table of failure bursts. A late failure may extend a burst or merge two.

    All failure spans, including those too short to report, are stored in a state table next to the
    checkpoint. Both tables are partitioned by ``day`` and ``end_day``, so the partitions a batch
    affects can be identified from their paths, regardless of span length. Each span is tagged with
    the ID of the last batch that updated it, which is used to detect replayed batches.
    """

    def build_spans(batch_df: DataFrame) -> DataFrame:
        return bursts.build_failure_spans(decode_events(batch_df))

    def with_state_columns(spans_df: DataFrame, batch_id: int) -> DataFrame:
        return _with_span_days(spans_df).withColumn(
            "batch", lit(batch_id).cast("bigint")
        )

    def make_table(path: str, template_df: DataFrame) -> PartitionedTable:
        return PartitionedTable(
            stream_df.sparkSession, path, template_df.schema, ("day", "end_day")
        )

    state_table = make_table(
        f"{runner.checkpoint}/runs", with_state_columns(build_spans(stream_df), 0)
    )
    target_table = make_table(
        target, _with_span_days(bursts.filter_bursts(build_spans(stream_df)))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            state_table.replace_partitions(
                with_state_columns(bursts.merge_spans(build_spans(batch_df)), batch_id)
            )
            target_table.replace_partitions(
                _with_span_days(bursts.filter_bursts(state_table.read()))
            )
            return
        new_spans_df = materialize(build_spans(batch_df))
        if not (days := _get_affected_days(new_spans_df)):
            return

        def merge_new_spans(existing_df: DataFrame) -> DataFrame:
            series_df = new_spans_df.select(*bursts.SERIES_KEY).distinct()
            join_keys = list(bursts.SERIES_KEY)
            affected_df = existing_df.join(series_df, join_keys, "left_semi").select(
                new_spans_df.columns
            )
            merged_df = with_state_columns(
                bursts.merge_spans(new_spans_df.unionByName(affected_df)), batch_id
            )
            return merged_df.unionByName(
                existing_df.join(series_df, join_keys, "left_anti")
            )

        state_table.recover()
        if (
            state_table.read_partitions(_find_overlapping_partitions(state_table, days))
            .filter(col("batch") == batch_id)
            .isEmpty()
        ):
            state_table.rewrite(
                _find_overlapping_partitions(state_table, days), merge_new_spans
            )
        bursts_df = _with_span_days(
            bursts.filter_bursts(
                state_table.read_partitions(
                    _find_overlapping_partitions(state_table, days)
                )
            )
        )
        target_table.replace_partitions(
            bursts_df,
            target_table.read_partitions(
                _find_overlapping_partitions(target_table, days)
            ),
        )

    return StreamOutput(
        runner.each_batch("bursts", stream_df, process_batch), target_table.read
    )


def _with_span_days(spans_df: DataFrame) -> DataFrame:
    return spans_df.withColumns(
        {"day": local_day("start_ms"), "end_day": local_day("end_ms")}
    )


def _get_affected_days(spans_df: DataFrame) -> list[str]:
    bounds = local_day(f"start_ms - {bursts.MAX_GAP_MS}"), local_day(
        f"end_ms + {bursts.MAX_GAP_MS}"
    )
    days_df = spans_df.select(explode(array(*bounds).cast("array<string>"))).distinct()
    return [day for (day,) in days_df.collect()]


def _find_overlapping_partitions(table: PartitionedTable, days: list[str]) -> set[str]:
    """Return the partitions whose date range includes any of the given days."""
    partitions = table.stored_partitions().items()
    return {
        name
        for name, (start, end) in partitions
        if any(start <= day <= end for day in days)
    }
