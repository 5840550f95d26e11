"""Tests for batch job outputs, including failure recovery and idempotent reruns.

The malformed lines are synthetic.
"""

from dataclasses import asdict, replace
from datetime import datetime
from threading import Event

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from ranlens.concurrency import run_concurrently
from ranlens.functions.clock import HOUR_MS, TimeRange
from ranlens.jobs import event_store, kpi_table
from ranlens.jobs.grid_tables import GridJob, TableNames
from ranlens.jobs.intake import MalformedLinesError
from ranlens.jobs.rolling import RollingWindowTable
from ranlens.plans.maps import carrier_reach_sketches
from ranlens.radio.grid import Grid
from ranlens.sources.database import Database, IdRanges
from ranlens.sources.dataset import Dataset
from tests import builders
from tests.builders import NINE_AM_MS, event, make_measurement, make_site
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    write_measurement_files,
    create_input_df,
    collect_sorted_rows,
    write_grid_csv,
    write_tables,
)

TEN_AM_MS = NINE_AM_MS + HOUR_MS
FIXED_NOW = datetime(2018, 11, 5, 10, 5)
COUNT_COLUMNS = ("hour_id", "mme_info", "totalSample", "succSample")


def create_attach_events_df(spark, *events):
    return create_input_df(spark, "l_service_request", events).withColumn(
        "event_name", lit("L_ATTACH")
    )


class TestKpiTable:
    def test_each_run_appends_last_complete_hour(self, spark, database):
        times = (NINE_AM_MS - 1, NINE_AM_MS, TEN_AM_MS - 1, TEN_AM_MS)
        events_df = create_attach_events_df(
            spark, *map(event, times), event(serial=1, result="success")
        )

        for now in (FIXED_NOW, FIXED_NOW.replace(hour=11)):
            kpi_table.append_last_hour(events_df, now, database, "kpis")

        kpi_df = database.read(spark, "kpis").select(*COUNT_COLUMNS)
        assert_same_rows(kpi_df, [("9", "MME1", 3, 2), ("10", "MME1", 1, 1)])

    @pytest.mark.parametrize(
        ("keep", "expected"), [(False, []), (True, [("9", "MME1", 1, 0)])]
    )
    def test_keeps_zero_success_groups_only_when_enabled(
        self, spark, database, keep, expected
    ):
        null_key_events = (event(serial=1, mme_info=None), event(serial=2, tai=None))
        events_df = create_attach_events_df(
            spark, event(result="REJECT"), *null_key_events
        )

        kpi_table.append_last_hour(
            events_df, FIXED_NOW, database, "kpis", keep_total_failures=keep
        )

        assert (
            collect_sorted_rows(database.read(spark, "kpis").select(*COUNT_COLUMNS))
            == expected
        )

    def test_backfill_overwrites_only_partitions_in_range(self, spark, tmp_path):
        hours = [NINE_AM_MS + n * HOUR_MS for n in range(3)]
        kpi_table.backfill(
            create_attach_events_df(spark, *map(event, hours)), str(tmp_path)
        )
        corrected_df = create_attach_events_df(
            spark,
            event(hours[0], mme_info="MME2"),
            event(hours[1], result="REJECT"),
            event(hours[2], mme_info="MME2"),
        )

        for _ in range(2):
            kpi_df = kpi_table.backfill(
                corrected_df, str(tmp_path), TimeRange(hours[0] + 1, hours[2])
            )
            assert_same_rows(
                kpi_df.select(*COUNT_COLUMNS),
                [("9", "MME2", 1, 1), ("11", "MME1", 1, 1)],
            )
        assert (tmp_path / "date_id=2018-11-05" / "hour_id=9").is_dir()

    def test_late_event_upsert_is_idempotent(self, spark, tmp_path):
        late_arrival = {"written_ms": TEN_AM_MS + 5 * 60_000}
        events_df = create_attach_events_df(
            spark,
            event(serial=1, mme_info="quiet"),
            event(serial=2, mme_info="growing"),
            event(serial=3, mme_info="growing", result="REJECT", **late_arrival),
            event(serial=4, mme_info="failing", result="REJECT"),
            event(serial=5, mme_info="failing", **late_arrival),
        )
        kpi_table.publish_on_time_kpis(events_df, str(tmp_path))

        for _ in range(2):
            kpi_df = kpi_table.upsert_late_kpis(events_df, str(tmp_path))
            assert collect_sorted_rows(
                kpi_df.select(*COUNT_COLUMNS[1:], "firstTotal", "outcome")
            ) == [
                ("failing", 2, 1, None, "inserted"),
                ("growing", 2, 1, 1, "updated"),
                ("quiet", 1, 1, 1, "unchanged"),
            ]

    def test_publish_and_upsert_preserve_other_hour_partitions(self, spark, tmp_path):
        late_event = event(TEN_AM_MS, serial=1, written_ms=TEN_AM_MS + 2 * HOUR_MS)
        events_df = create_attach_events_df(
            spark, event(), event(TEN_AM_MS), late_event
        )
        kpi_table.publish_on_time_kpis(
            events_df, str(tmp_path), TimeRange(NINE_AM_MS, TEN_AM_MS)
        )
        original_files = set(tmp_path.glob("date_id=*/*/*.parquet"))

        kpi_table.publish_on_time_kpis(
            events_df, str(tmp_path), TimeRange(TEN_AM_MS, TEN_AM_MS + 1)
        )
        kpi_df = kpi_table.upsert_late_kpis(events_df, str(tmp_path))

        assert_same_rows(
            kpi_df.select(*COUNT_COLUMNS), [("9", "MME1", 1, 1), ("10", "MME1", 2, 2)]
        )
        assert original_files and all(file.exists() for file in original_files)


class TestEventStore:
    def test_archives_valid_events_and_quarantines_invalid_keys(self, spark, tmp_path):
        archive_path = str(tmp_path / "archive")
        quarantine_path = str(tmp_path / "strays")
        event_store.archive_events(
            create_attach_events_df(spark, event(0), event(0, salt=25)),
            archive_path,
            quarantine_path,
        )

        archived_df = event_store.archive_events(
            create_attach_events_df(spark, event(), event(salt=0)),
            archive_path,
            quarantine_path,
        )

        assert collect_sorted_rows(archived_df.select("row_key")) == [
            (event()["row_key"],)
        ]
        assert pq.read_table(quarantine_path)["row_key"].to_pylist() == [
            event(salt=0)["row_key"]
        ]
        assert (
            tmp_path / "archive" / "event_name=L_ATTACH" / "local_date=2018-11-05"
        ).is_dir()

    def test_resalted_events_are_sorted_by_key_and_readable_by_time_range(
        self, spark, tmp_path
    ):
        times = range(NINE_AM_MS - HOUR_MS, TEN_AM_MS + HOUR_MS, 60_000)
        event_store.resalt_events(
            create_attach_events_df(spark, *map(event, reversed(times))), str(tmp_path)
        )

        hour_df = event_store.read_resalted_events(
            spark, str(tmp_path), TimeRange(NINE_AM_MS, TEN_AM_MS)
        )

        assert_same_rows(
            hour_df.select("event_ms"), [(time,) for time in times[60:120]]
        )
        files = list(tmp_path.glob("event_name=L_ATTACH/salt=*/*.parquet"))
        assert len(files) >= 20
        for file in files:
            keys = pq.ParquetFile(file).read()["new_key"].to_pylist()
            assert keys == sorted(keys)

    def test_apply_puts_is_idempotent(self, spark, messy_folder, tmp_path):
        dataset = Dataset(spark, messy_folder)
        args = (dataset.event_rows(), dataset.table("event_puts"), str(tmp_path))

        first_result = event_store.apply_puts(*args).toArrow()

        assert_same_rows(event_store.apply_puts(*args).toArrow(), first_result)


class TestGridJob:
    EXPECTED = {
        "ncell_report": [
            (6, "38400", "1", 1, -100.0, -12.0, "1-1", "Scell匹配"),
            (6, "38400", "2", 2, -100.5, -12.0, "2-1", "最近小区匹配"),
            (6, "38400", "99", 1, -100.0, -12.0, None, "最近小区匹配"),
        ],
        "scell_report": [
            (6, "1-1", "38400", "1", 2, -90.3, -8.0),
            (6, "1-2", "38400", "5", 1, -80.0, -8.0),
        ],
        "grid_summary": [("6", "1.000000", "2.000000", "1.000000", "2.000000", 3, 2)],
        "scell_avg": [(6, "38400", -86.9, -8.0, 3)],
        "ncell_avg": [(6, "38400", -100.3, -12.0, 4)],
    }

    @pytest.fixture
    def job(self, spark, database, tmp_path):
        lines = [
            make_measurement(),
            make_measurement(LteNcPci=99),
            make_measurement(reportid=2, LteScRSRP=-91, LteNcRSRP=-101),
            make_measurement(ecgi="1-2", LteScPci=5, LteScRSRP=-80, LteNcPci=1),
            make_measurement(UELongitude="NIL"),
            make_measurement(UELongitude=50),
            make_measurement(LteScRSRQ="-8,5"),
            {**make_measurement(), "line": "cut|short"},
            make_measurement("2018110600", ecgi="another-day"),
        ]
        sites = [
            make_site(1, "001-01-3-1", 3.5, 2.5),
            make_site(900_000, "001-01-2-1", 2.5, 1.5),
            make_site(2, "001-01-4-1", 1.5, 1.5, pci=None),
            make_site(3, "001-01-5-1", "1,5", 1.5),
            make_site(4, "001-01-6-1", 50, 1.5),
        ]
        database.overwrite(
            create_input_df(spark, "site_lte", sites), GridJob.site_table
        )
        return GridJob(
            measurement_root=write_measurement_files(tmp_path / "lines", lines),
            days=["20181104", "20181105"],
            grid_csv=write_grid_csv(tmp_path, builders.grid(width=4, height=3)),
            store=database,
            rejects=str(tmp_path / "rejects"),
            tables=TableNames(grid_summary="squares"),
            site_ranges=IdRanges(count=4),
        )

    def test_rerun_after_failure_writes_all_five_tables(self, spark, job, monkeypatch):
        original_write = Database.write
        job.store.overwrite(spark.range(3), job.tables.ncell_avg)

        def fail_on_scell_report(self, df, table, mode, *args):
            if table.startswith(job.tables.scell_report) and mode == "append":
                raise SimulatedJobFailure
            original_write(self, df, table, mode, *args)

        with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
            patch.setattr(Database, "write", fail_on_scell_report)
            job.run(spark)
        assert job.store.read(spark, job.tables.ncell_avg).count() == 3
        job.run(spark)

        for output_name, table_name in asdict(job.tables).items():
            assert_same_rows(
                job.store.read(spark, table_name), self.EXPECTED[output_name]
            )
        rejected_sites_df, rejected_lines_df = (
            spark.read.parquet(f"{job.rejects}/{name}") for name in ("sites", "lines")
        )
        expected_reasons = [(2, "no_code"), (3, "bad_position"), (4, "off_grid")]
        assert (
            collect_sorted_rows(rejected_sites_df.select("site_id", "reason"))
            == expected_reasons
        )
        assert collect_sorted_rows(rejected_lines_df.select("reason", "bad_field")) == [
            ("bad_number", 10),
            ("short", None),
        ]

    def test_strict_mode_fails_before_writing_any_table(self, spark, job):
        job.store.overwrite(spark.range(3), job.tables.ncell_report)

        with pytest.raises(MalformedLinesError, match="2 malformed"):
            replace(job, strict=True).run(spark)

        assert job.store.read(spark, job.tables.ncell_report).columns == ["id"]


def test_rolling_table_parses_each_day_once_and_drops_expired_days(spark, tmp_path):
    grid = Grid(create_input_df(spark, "grid_info", builders.grid(width=4, height=3)))
    initial_lines = [
        make_measurement("2018110100", ecgi="expires"),
        make_measurement("2018110200"),
    ]
    folders = (str(tmp_path / "days"), str(tmp_path / "cells"))
    table = RollingWindowTable(
        create_input_df(spark, "mro_lines", initial_lines), grid, *folders, days=2
    )
    assert table.refresh("20181102").count() == 2

    new_day_df = create_input_df(
        spark, "mro_lines", [make_measurement("2018110300", LteScRSRP=-91)]
    )
    for _ in range(2):
        cells_df = replace(table, lines=new_day_df).refresh("20181103")
        assert collect_sorted_rows(
            cells_df.select("ecgi", "reportNum", "LteScRSRP")
        ) == [("1-1", 1, -90.5)]


def test_rolling_table_loads_late_folders_and_files_incrementally(spark, tmp_path):
    grid = Grid(create_input_df(spark, "grid_info", builders.grid(width=4, height=3)))
    folders = (str(tmp_path / "days"), str(tmp_path / "cells"))

    def refresh_and_collect(*lines):
        table = RollingWindowTable(
            create_input_df(spark, "mro_lines", lines), grid, *folders
        )
        return collect_sorted_rows(
            table.refresh("20181102").select("ecgi", "reportNum")
        )

    on_time_line = make_measurement("2018110200", reportid=2)
    assert refresh_and_collect(make_measurement("2018110100"), on_time_line) == [
        ("1-1", 2)
    ]

    late_lines = [
        make_measurement("2018110100_retry", reportid=3),
        make_measurement("2018110200", reportid=4),
    ]
    assert refresh_and_collect(
        make_measurement("2018110100", ecgi="parsed-again"), on_time_line, *late_lines
    ) == [("1-1", 4)]


def test_daily_sketches_are_retained_without_source_lines(spark, tmp_path):
    for day, report_ids in {"20181101": range(3), "20181102": range(2, 5)}.items():
        lines = [
            make_measurement(f"{day}00", reportid=report_id) for report_id in report_ids
        ]
        data_dir = write_tables(
            tmp_path / day, {"mro_lines": lines, "grid_info": builders.grid(4, 3)}
        )
        reach_df = carrier_reach_sketches(spark, data_dir, str(tmp_path))

    totals_df = reach_df.select("folder_day", "day_reports", "total_reports")
    assert collect_sorted_rows(totals_df) == [("20181101", 3, 3), ("20181102", 3, 5)]


def test_concurrent_steps_inherit_job_group_and_propagate_failure(spark):
    sc = spark.sparkContext
    group_changed = Event()
    observed_groups = []

    def change_job_group_and_fail():
        sc.setLocalProperty("spark.jobGroup.id", "its own")
        group_changed.set()
        raise SimulatedJobFailure

    def record_job_group():
        assert group_changed.wait(60)
        observed_groups.append(sc.getLocalProperty("spark.jobGroup.id"))

    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        with pytest.raises(SimulatedJobFailure):
            run_concurrently(spark, change_job_group_and_fail, record_job_group)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    assert observed_groups == ["nightly"]
