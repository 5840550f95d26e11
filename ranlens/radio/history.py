"""Daily cell history: PCI changes and silent periods.

Lines are pre-aggregated by cell and day, so each window partition holds one row per day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    lag,
    lead,
    least,
    lit,
    struct,
    try_to_date,
)

from ranlens.functions.text import is_id_present, parse_short_int
from ranlens.operators.evaluation import with_columns_once
from ranlens.radio.measurements import folder_day
from ranlens.workspace import materialize_measuring

# A few lines still arrive from inactive cells, so a day below this share of the baseline is silent.
_SILENCE_THRESHOLD_RATIO = 0.2

# Number of recent active days used to compute a cell's baseline line count.
_RECENT_DAYS = 7

# A cell's active days, latest first, each with the baseline as of the end of that day.
_ACTIVE_DAYS_SQL = f"""
    aggregate(
        days,
        CAST(array() AS array<struct<day date, n bigint, usual_lines bigint>>),
        (active, next) -> if(
            next.n < {_SILENCE_THRESHOLD_RATIO} * get(active, 0).usual_lines,
            active,
            array_prepend(active, struct(
                next.day AS day,
                next.n AS n,
                sort_array(slice(array_prepend(active.n, next.n), 1, {_RECENT_DAYS}))[
                    least(size(active), {_RECENT_DAYS - 1}) DIV 2
                ] AS usual_lines
            ))
        )
    )
"""


def build_pci_history(lines: DataFrame) -> DataFrame:
    """Build each cell's EARFCN/PCI history, with a ``version`` and date range for each period.

    Every line with an ECGI, EARFCN and PCI counts, even if other fields are missing. Each day uses
    its most frequent pair, with ties broken by the smallest. A PCI change makes the neighbour
    table unreliable from ``first_day`` until the inventory is updated.
    """
    line_counts = lines.groupBy(
        "ecgi", folder_day().alias("day"), "LteScEarfcn", "LteScPci"
    ).count()
    parsed_counts = with_columns_once(
        line_counts,
        earfcn=parse_short_int("LteScEarfcn"),
        pci=parse_short_int("LteScPci"),
    )
    cell_window = Window.partitionBy("ecgi").orderBy("day")
    return (
        parsed_counts.filter(
            is_id_present("ecgi") & expr("earfcn IS NOT NULL AND pci IS NOT NULL")
        )
        .groupBy("ecgi", "day", struct("earfcn", "pci").alias("code"))
        .agg(F.sum("count").alias("n"))
        .groupBy("ecgi", "day")
        .agg(expr("min(struct(-n, code)).code AS code"), F.max("n").alias("n"))
        .withColumn("changed", ~col("code").eqNullSafe(lag("code").over(cell_window)))
        .withColumn("version", count_if("changed").over(cell_window).cast("int"))
        .groupBy("ecgi", "version", "code.earfcn", "code.pci")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("n").alias("line_count"),
        )
    )


def find_silent_periods(lines: DataFrame, end_date: date | None = None) -> DataFrame:
    """Find runs of consecutive days on which a cell's line count was far below its baseline.

    Every dated line with an ECGI counts, on the earlier of its report date (if any) and folder
    date. The baseline, ``usual_lines``, is the lower median over the cell's latest active days
    before the period, so silent days never reduce it. A higher baseline makes a chance gap less
    likely. A period is ``ongoing`` if it lasts through ``end_date``, the last complete day, which
    defaults to the latest report date.
    """
    line_counts = lines.groupBy(
        "ecgi", "reported", folder_day().alias("landed")
    ).count()
    dated_counts = with_columns_once(
        line_counts.filter(is_id_present("ecgi")),
        reported=try_to_date("reported"),
        landed=try_to_date("landed", "yyyyMMdd"),
    )
    dated_counts, metrics = materialize_measuring(
        dated_counts.withColumn("day", least("reported", "landed")).filter(
            "day IS NOT NULL"
        ),
        day=expr("string(coalesce(max(nvl2(reported, day, NULL)), max(day)))"),
    )
    last_day = lit(end_date or metrics["day"]).cast("date")
    next_active_day = lead("day").over(Window.partitionBy("ecgi").orderBy("day"))
    return (
        (dated_counts.filter(col("day") <= last_day) if end_date else dated_counts)
        .groupBy("ecgi", least("day", last_day).alias("day"))
        .agg(F.sum("count").alias("n"))
        .groupBy("ecgi")
        .agg(expr("sort_array(collect_list(struct(day, n))) AS days"))
        .selectExpr("ecgi", f"inline({_ACTIVE_DAYS_SQL})")
        .select(
            "ecgi",
            date_add("day", 1).alias("first_day"),
            coalesce(date_sub(next_active_day, 1), last_day).alias("last_day"),
            "usual_lines",
            next_active_day.isNull().alias("ongoing"),
        )
        .withColumn("silent_days", datediff("last_day", "first_day") + 1)
        .filter("silent_days > 0")
    )
