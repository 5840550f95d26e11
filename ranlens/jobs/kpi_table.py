"""Jobs that publish the hourly KPI table: hourly append, backfill and late-event upsert."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or

from ranlens.functions.clock import TimeRange, get_last_complete_hour
from ranlens.signalling import kpis
from ranlens.signalling.events import decode_events, is_attributed, is_late
from ranlens.sources.stores import Store
from ranlens.sources.tables import PartitionedTable
from ranlens.workspace import materialize


def append_last_hour(
    event_rows: DataFrame,
    as_of: datetime,
    store: Store,
    table: str,
    keep_total_failures: bool = False,
) -> None:
    """Append the KPI rows for the last complete hour at ``as_of`` to ``table`` in ``store``."""
    counts = kpis.count_single_hour(
        decode_events(event_rows, get_last_complete_hour(as_of))
    )
    store.append(kpis.to_kpi_table_rows(counts, keep_total_failures), table)


def backfill(
    event_rows: DataFrame, target: str, time_range: TimeRange | None = None
) -> DataFrame:
    """Backfill ``time_range`` (default: all hours with events) and return the full table.

    Each hourly partition is overwritten in full, so the job is idempotent and safe to interrupt.
    Hours whose events are no longer in the event store are left unchanged.
    """
    events = decode_events(event_rows, time_range and time_range.whole_hours())
    counts = kpis.with_hour_labels(
        materialize(kpis.count_kpis(events, kpis.HOURLY_GROUP_KEY))
    )
    kpi_rows = kpis.to_kpi_table_rows(counts.filter(is_attributed()))
    table = _get_hourly_table(kpi_rows, target)
    table.replace_partitions(kpi_rows, also_those_of=counts)
    return table.read()


def publish_on_time_kpis(
    event_rows: DataFrame, target: str, time_range: TimeRange | None = None
) -> None:
    """Publish KPIs for the events visible to the hourly runs, recording their initial counts.

    Only the hourly partitions with on-time KPI rows are overwritten.
    """
    on_time = decode_events(event_rows, time_range and time_range.whole_hours()).filter(
        ~is_late()
    )
    initial_kpis = _with_change_status(
        kpis.to_kpi_table_rows(
            kpis.with_hour_labels(kpis.hourly_counts(on_time))
        ).selectExpr("*", "totalSample AS firstTotal", "succSample AS firstSucc")
    )
    _get_hourly_table(initial_kpis, target).replace_partitions(initial_kpis)


def upsert_late_kpis(
    event_rows: DataFrame, target: str, time_range: TimeRange | None = None
) -> DataFrame:
    """Upsert groups with late events into the published on-time KPIs and return the full table.

    Affected groups are recomputed from all their events rather than incremented, so the job is
    idempotent and a group that previously had only failures is inserted with complete counts.
    """
    events = decode_events(event_rows, time_range and time_range.whole_hours()).filter(
        is_attributed()
    )
    affected_groups = (
        kpis.count_kpis(
            events.withColumn("late", is_late()), [*kpis.HOURLY_GROUP_KEY, "late"]
        )
        .groupBy(*kpis.HOURLY_GROUP_KEY, "eventName", "application")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum("successes").alias("successes"),
            bool_or("late").alias("late"),
        )
        .filter("late")
    )
    recomputed = materialize(
        kpis.to_kpi_table_rows(kpis.with_hour_labels(affected_groups))
    )
    template = recomputed.selectExpr(
        "*", "bigint(NULL) AS firstTotal", "bigint(NULL) AS firstSucc"
    )
    table = _get_hourly_table(_with_change_status(template), target)
    table.recover()
    published = table.read_partitions(table.partitions_of(recomputed))
    # Force a sort-merge join: KPI rows compress so well that Spark would broadcast millions.
    initial_counts = published.select(*kpis.TABLE_KEY, "firstTotal", "firstSucc").hint(
        "merge"
    )
    changes = _with_change_status(
        recomputed.join(initial_counts, list(kpis.TABLE_KEY), "left")
    )
    table.upsert(changes, kpis.TABLE_KEY)
    return table.read()


def _with_change_status(kpi_rows: DataFrame) -> DataFrame:
    return kpi_rows.selectExpr(
        "*",
        """CASE WHEN firstTotal IS NULL THEN 'inserted'
                WHEN firstTotal = totalSample AND firstSucc = succSample THEN 'unchanged'
                ELSE 'updated' END AS outcome""",
    )


def _get_hourly_table(template: DataFrame, target: str) -> PartitionedTable:
    return PartitionedTable(
        template.sparkSession, target, template.schema, ("date_id", "hour_id")
    )
