"""End-to-end CLI tests, from arguments to output tables. The malformed line is synthetic."""

import pytest

from ranlens.cli import main
from ranlens.functions.clock import HOUR_MS
from ranlens.jobs.intake import MalformedLinesError
from ranlens.plans import all_plans
from tests import builders
from tests.builders import NINE_AM_MS, event, make_measurement, make_site
from tests.support import (
    write_measurement_files,
    collect_sorted_rows,
    write_grid_csv,
    write_tables,
)

GRID = builders.grid(width=4, height=3)
LINES = [
    make_measurement(),
    make_measurement(LteScRSRP="loud"),
    make_measurement(reportid="in the margin", UELongitude=0.5),
]


@pytest.fixture
def data(spark, tmp_path):
    tables = {
        "l_attach": [event(), event(NINE_AM_MS + HOUR_MS)],
        "site_lte": [make_site(1, "001-01-2-1", 2.5, 1.5)],
        "grid_info": GRID,
        "mro_lines": LINES,
    }
    return write_tables(tmp_path / "data", tables)


@pytest.fixture
def raw_inputs(spark, tmp_path):
    lines_dir = write_measurement_files(tmp_path / "lines", LINES)
    grid_csv = write_grid_csv(tmp_path, GRID)
    return f"--measurements {lines_dir} --grid {grid_csv}"


def run(command):
    main(command.split())


def test_hourly_kpis_writes_to_database(spark, data, database):
    run(
        f"hourly-kpis {data} --store {database.url} --table kpis --clock 2018-11-05T02:05Z"
    )

    assert collect_sorted_rows(database.read(spark, "kpis")) == [
        ("2018-11-05", "9", "L_ATTACH", "ATTACH成功率", "MME1", "tac", "10", 1, 1)
    ]


def test_grid_tables_writes_to_folder_with_custom_table_names(
    spark, data, raw_inputs, tmp_path
):
    run(
        f"grid-tables {raw_inputs} --days 20181105 --store {tmp_path}/out --site-store {data} "
        f"--rejects {tmp_path}/rejects --ncell-report heard --keep-margin"
    )

    assert len(list((tmp_path / "out").iterdir())) == 5
    ncell_report_df = spark.read.parquet(f"{tmp_path}/out/heard.parquet")
    assert collect_sorted_rows(ncell_report_df.select("id", "ecgi")) == [
        (5, "2-1"),
        (6, "2-1"),
    ]


def test_cell_worklist_uses_configured_stores_and_jdbc_drivers(spark, data, database):
    command = (
        f"cell-worklist {data} --site-store {data} --store {database.url} --table todo"
    )

    run(f"{command} --driver org.apache.derby.iapi.jdbc.AutoloadedDriver")

    assert collect_sorted_rows(database.read(spark, "todo")) == [
        ("1-1", 1, None, "unlisted", 1, 0)
    ]
    with pytest.raises(Exception, match="made.up.SiteClass"):
        run(f"{command} --site-store {database.url} --site-driver made.up.SiteClass")


def test_ingest_loads_late_file_in_already_processed_folder(
    spark, raw_inputs, tmp_path
):
    run(f"ingest {raw_inputs} --target {tmp_path}/out")
    write_measurement_files(tmp_path / "lines", [make_measurement(reportid="late")])
    run(f"ingest {raw_inputs} --target {tmp_path}/out")

    stored_df = spark.read.parquet(f"{tmp_path}/out/lines").select("folder", "reportid")
    assert collect_sorted_rows(stored_df) == [
        ("2018110500", "1"),
        ("2018110500", "late"),
    ]
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 1


def test_backfill_accepts_hour_range(spark, data, tmp_path):
    run(f"backfill {data} {tmp_path}/kpis --hours 2018-11-05T10:00 2018-11-05T12:00")

    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/kpis").select("hour_id")
    ) == [(10,)]


def test_run_accepts_analysis_specific_options(spark, data, tmp_path):
    statement = "SELECT grid_square(longitude, latitude).id AS id FROM site_lte"

    main(
        [
            "run",
            "grid_lookup_sql",
            data,
            "--statement",
            statement,
            "--output",
            f"{tmp_path}/out",
        ]
    )

    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [(7,)]
    with pytest.raises(MalformedLinesError):
        run(f"run measurement_quarantine {data} --strict")


def test_run_preserves_other_contents_of_target_folder(spark, data, tmp_path):
    before = set((tmp_path / "data").iterdir())

    run(f"run measurement_quarantine {data} --target {data}")

    assert set((tmp_path / "data").iterdir()) == {
        *before,
        tmp_path / "data/measurement_quarantine",
    }


def test_help_lists_every_analysis(capsys):
    with pytest.raises(SystemExit):
        run("run --help")

    assert set(all_plans()) <= set(capsys.readouterr().out.split())
