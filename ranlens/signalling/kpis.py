"""The five signalling KPIs: attempts and successes per core node and tracking area."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, inline, lit, struct

from ranlens.functions.clock import local_date, local_hour
from ranlens.functions.text import extract_tracking_area_code
from ranlens.signalling.events import (
    SERVICE_REQUEST,
    TRIGGER_COLUMN,
    is_attributed,
    is_success,
)


@dataclass(frozen=True)
class Kpi:
    """A KPI definition: a source event table, a SQL ``condition`` and an output ``label``."""

    name: str
    label: str
    event_name: str
    condition: str = "true"

    def applies(self) -> Column:
        return (col("event_name") == self.event_name) & expr(self.condition)


# The published KPIs and their labels. A service request not initiated by the UE is a paging
# response, so it counts towards both the service and paging KPIs.
PAGING = Kpi("paging", "寻呼成功率", SERVICE_REQUEST, f"{TRIGGER_COLUMN} != 'UE'")
AREA_UPDATE = Kpi("tau", "TAU成功率", "L_TAU")
KPIS = (
    Kpi("attach", "ATTACH成功率", "L_ATTACH"),
    Kpi("service", "Service建立成功率", SERVICE_REQUEST),
    Kpi("bearer", "专载建立成功率", "L_DEDICATED_BEARER_ACTIVATE"),
    AREA_UPDATE,
    PAGING,
)

HOURLY_GROUP_KEY = ("hour_ms", "mme_info", "tac")
TABLE_KEY = ("date_id", "hour_id", "application", "mme_info", "parameterValue")


def count_kpis(
    events: DataFrame, keys: Sequence[str], kpis: Sequence[Kpi] = KPIS
) -> DataFrame:
    """Count ``attempts`` and ``successes`` per ``keys`` and KPI (``eventName``, ``application``).

    All KPIs are computed in one aggregation and then exploded into rows, so each event is read
    and grouped once even if it matches several KPIs. Supports streaming DataFrames.
    """
    counters = (
        struct(
            lit(kpi.event_name).alias("eventName"),
            lit(kpi.label).alias("application"),
            count_if(kpi.applies()).alias("attempts"),
            count_if(kpi.applies() & is_success()).alias("successes"),
        )
        for kpi in kpis
    )
    aggregated = events.groupBy(*keys).agg(array(*counters).alias("counters"))
    return aggregated.select(*keys, inline("counters")).filter("attempts > 0")


def hourly_counts(events: DataFrame, kpis: Sequence[Kpi] = KPIS) -> DataFrame:
    """Return KPI counts per event-time hour, core node and tracking area."""
    return count_kpis(events.filter(is_attributed()), HOURLY_GROUP_KEY, kpis)


def compute_success_rates(counts: DataFrame) -> DataFrame:
    """Return hourly counts with their ``success_rate``, including groups with no successes."""
    return counts.selectExpr(
        "hour_ms",
        "application",
        "mme_info",
        "tac",
        "attempts",
        "successes",
        "successes / attempts AS success_rate",
    )


def to_kpi_table_rows(
    counts: DataFrame, include_zero_successes: bool = False
) -> DataFrame:
    """Convert counts with a ``date_id`` and ``hour_id`` to the published KPI table schema.

    The table has historically omitted groups with no successes, so they are dropped by default.
    """
    if not include_zero_successes:
        counts = counts.filter("successes > 0")
    return counts.selectExpr(
        "date_id",
        "hour_id",
        "eventName",
        "application",
        "mme_info",
        "'tac' AS parameter",
        "tac AS parameterValue",
        "attempts AS totalSample",
        "successes AS succSample",
    )


def with_hour_labels(counts: DataFrame) -> DataFrame:
    """Add ``date_id`` and ``hour_id`` columns derived from ``hour_ms``."""
    return counts.withColumns(
        {
            "date_id": local_date("hour_ms"),
            "hour_id": local_hour("hour_ms").cast("string"),
        }
    )


def count_single_hour(events: DataFrame, kpis: Sequence[Kpi] = KPIS) -> DataFrame:
    """Return one hour's KPI counts, labelling each group with its most frequent date and hour."""
    counts_by_label = count_kpis(
        events.filter(is_attributed()), ["mme_info", "tac", "date_id", "hour_id"], kpis
    )
    return (
        counts_by_label.groupBy("eventName", "application", "mme_info", "tac")
        .agg(
            expr("max(struct(attempts, date_id, hour_id)) AS usual"),
            F.sum("attempts").alias("attempts"),
            F.sum("successes").alias("successes"),
        )
        .selectExpr("* EXCEPT (usual)", "usual.date_id", "usual.hour_id")
    )


def count_labelled_hour(rows: DataFrame, date_id: str, hour_id: str) -> DataFrame:
    """Return KPI counts for the loader-assigned ``date_id`` and ``hour_id``, ignoring row keys."""
    hour_rows = rows.filter((col("date_id") == date_id) & (col("hour_id") == hour_id))
    attributed = hour_rows.withColumn("tac", extract_tracking_area_code("tai")).filter(
        is_attributed()
    )
    return count_kpis(attributed, ["date_id", "hour_id", "mme_info", "tac"])
