"""Command-line interface for the production jobs and built-in analyses."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ranlens.functions.clock import TimeRange, epoch_ms
from ranlens.jobs import kpi_table
from ranlens.jobs.grid_tables import GridJob, TableNames
from ranlens.jobs.worklist import WorklistJob
from ranlens.plans import all_plans
from ranlens.radio.grid import EDGE_RULES, Grid
from ranlens.session import create_session
from ranlens.sources.csv_files import read_grid_csv
from ranlens.sources.database import RESULTS_DB_ENV_PREFIX, SITES_DB_ENV_PREFIX
from ranlens.sources.dataset import Dataset
from ranlens.sources.stores import Store, open_store
from ranlens.sources.text_files import stream_measurement_files
from ranlens.streaming.measurements import ingest_lines
from ranlens.streaming.runner import Runner, await_outputs

_DATA_HELP = "folder of input tables"
_TIME_HELP = "ISO 8601, network time unless it has an offset"

# argparse settings for each optional plan parameter.
_PLAN_OPTIONS = {
    "target": {"help": "where the analysis publishes, in a folder of its own name"},
    "clock": {
        "type": datetime.fromisoformat,
        "help": f"the time of the run: {_TIME_HELP}",
    },
    "day": {
        "type": date.fromisoformat,
        "help": "the first day that is not learned from",
    },
    "end_days": {
        "nargs": "+",
        "metavar": "yyyyMMdd",
        "help": "the days to refresh for, in turn",
    },
    "strict": {"action": "store_true", "help": "fail if any line is malformed"},
    "statement": {"help": "the SQL to run"},
    "preview_rows": {"type": int, "help": "how many rows of the file to return"},
    "interval": {
        "help": "keep running and look for new files this often, such as '1 minute'"
    },
    "files_per_batch": {
        "type": int,
        "help": "the most files of each table that one batch takes",
    },
    "through": {
        "type": date.fromisoformat,
        "help": "the last day whose lines are complete",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ranlens").setLevel(logging.INFO)
    arguments.run(create_session(f"ranlens {arguments.command}"), arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ranlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    hourly = _add_subcommand(subparsers, "hourly-kpis", _run_hourly_kpis)
    hourly.add_argument("data_dir", help=_DATA_HELP)
    _add_store_arguments(hourly, "store", "driver", RESULTS_DB_ENV_PREFIX)
    hourly.add_argument("--table", required=True, help="the table to append to")
    hourly.add_argument(
        "--clock", type=datetime.fromisoformat, help=f"default now; {_TIME_HELP}"
    )
    hourly.add_argument(
        "--keep-total-failures",
        action="store_true",
        help="keep groups without any success",
    )

    grid = _add_subcommand(subparsers, "grid-tables", _run_grid_tables)
    _add_raw_input_arguments(grid)
    grid.add_argument("--days", required=True, nargs="+", metavar="yyyyMMdd")
    _add_store_arguments(grid, "store", "driver", RESULTS_DB_ENV_PREFIX)
    grid.add_argument(
        "--rejects", required=True, help="folder for unusable lines and sites"
    )
    grid.add_argument(
        "--site-table", default=GridJob.site_table, help="the inventory's table"
    )
    _add_store_arguments(
        grid, "site_store", "site_driver", SITES_DB_ENV_PREFIX, required=False
    )
    grid.add_argument("--strict", **_PLAN_OPTIONS["strict"])
    for table in fields(TableNames):
        grid.add_argument(
            _to_cli_flag(table.name), default=table.default, metavar="TABLE"
        )

    worklist = _add_subcommand(subparsers, "cell-worklist", _run_cell_worklist)
    worklist.add_argument("data_dir", help=_DATA_HELP)
    _add_store_arguments(worklist, "site_store", "site_driver", SITES_DB_ENV_PREFIX)
    worklist.add_argument(
        "--site-table", default=WorklistJob.site_table, help="the inventory"
    )
    _add_store_arguments(worklist, "store", "driver", RESULTS_DB_ENV_PREFIX)
    worklist.add_argument(
        "--table", default=WorklistJob.table, help="the table to replace"
    )

    ingest = _add_subcommand(subparsers, "ingest", _run_ingest)
    _add_raw_input_arguments(ingest)
    ingest.add_argument(
        "--target", required=True, help="folder for lines, quarantine, checkpoint"
    )
    ingest.add_argument("--interval", **_PLAN_OPTIONS["interval"])
    ingest.add_argument(
        "--files-per-batch", type=int, help="default all that have landed"
    )

    backfill = _add_subcommand(subparsers, "backfill", _run_backfill)
    backfill.add_argument("data_dir", help=_DATA_HELP)
    backfill.add_argument("target", help="folder of the KPI table")
    backfill.add_argument(
        "--hours",
        nargs=2,
        type=datetime.fromisoformat,
        metavar=("START", "END"),
        help=f"default all; {_TIME_HELP}",
    )

    analyses = _add_subcommand(subparsers, "run", _run_plan).add_subparsers(
        metavar="NAME", required=True
    )
    for name, plan in all_plans().items():
        analysis = analyses.add_parser(
            name, help=_get_doc_summary(plan), description=plan.__doc__
        )
        analysis.set_defaults(plan=plan)
        analysis.add_argument("data_dir", help=_DATA_HELP)
        analysis.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
        for option in list(inspect.signature(plan).parameters)[2:]:
            analysis.add_argument(
                _to_cli_flag(option), default=argparse.SUPPRESS, **_PLAN_OPTIONS[option]
            )
    return parser


def _run_hourly_kpis(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Append the KPIs for the last complete hour to a database table."""
    kpi_table.append_last_hour(
        Dataset(spark, arguments.data_dir).event_rows(),
        arguments.clock or datetime.now(timezone.utc),
        open_store(arguments.store, arguments.driver),
        arguments.table,
        arguments.keep_total_failures,
    )


def _run_grid_tables(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Overwrite the five coverage tables in a database with the results for the given days."""
    table_names = {
        table.name: getattr(arguments, table.name) for table in fields(TableNames)
    }
    GridJob(
        measurement_root=arguments.measurements,
        days=arguments.days,
        grid_csv=arguments.grid,
        store=open_store(arguments.store, arguments.driver),
        rejects=arguments.rejects,
        tables=TableNames(**table_names),
        site_table=arguments.site_table,
        site_store=arguments.site_store and _open_site_store(arguments),
        strict=arguments.strict,
        keep_margin=arguments.keep_margin,
        edge_rule=arguments.edge_rule,
    ).run(spark)


def _run_cell_worklist(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Check every cell against the inventory and publish the ranked list of those with findings."""
    store = open_store(arguments.store, arguments.driver)
    job = WorklistJob(
        _open_site_store(arguments), store, arguments.site_table, arguments.table
    )
    job.run(Dataset(spark, arguments.data_dir))


def _run_ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Parse measurement files added since the last run and assign their lines to grid squares."""
    lines = stream_measurement_files(
        spark, arguments.measurements, arguments.files_per_batch
    )
    grid = Grid(
        read_grid_csv(spark, arguments.grid), arguments.keep_margin, arguments.edge_rule
    )
    target = arguments.target
    runner = Runner(f"{target}/checkpoint", arguments.interval)
    await_outputs(
        *ingest_lines(lines, grid, f"{target}/lines", f"{target}/quarantine", runner)
    )


def _run_backfill(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Backfill hourly KPIs into a Parquet table, overwriting only the recomputed hours."""
    time_range = TimeRange(*map(epoch_ms, arguments.hours)) if arguments.hours else None
    kpi_table.backfill(
        Dataset(spark, arguments.data_dir).event_rows(), arguments.target, time_range
    )


def _run_plan(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a built-in analysis; 'run --help' lists them."""
    options = {
        name: value for name, value in vars(arguments).items() if name in _PLAN_OPTIONS
    }
    result: DataFrame = arguments.plan(spark, arguments.data_dir, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _add_subcommand(
    subparsers, name: str, handler: Callable
) -> argparse.ArgumentParser:
    parser = subparsers.add_parser(
        name, help=_get_doc_summary(handler), description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    return parser


def _add_store_arguments(
    parser: argparse.ArgumentParser,
    store_arg: str,
    driver_arg: str,
    env_prefix: str,
    required: bool = True,
) -> None:
    store_help = f"JDBC address (login from {env_prefix}_USER and {env_prefix}_PASSWORD), or a folder"
    parser.add_argument(_to_cli_flag(store_arg), required=required, help=store_help)
    parser.add_argument(
        _to_cli_flag(driver_arg),
        metavar="CLASS",
        help=f"JDBC class for {_to_cli_flag(store_arg)}",
    )


def _open_site_store(arguments: argparse.Namespace) -> Store:
    return open_store(arguments.site_store, arguments.site_driver, SITES_DB_ENV_PREFIX)


def _add_raw_input_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--measurements", required=True, help="folder of hour folders of text"
    )
    parser.add_argument("--grid", required=True, help="CSV file of the grid definition")
    parser.add_argument(
        "--keep-margin",
        action="store_true",
        help="use the grid's first column and row too",
    )
    parser.add_argument(
        "--edge-rule",
        choices=EDGE_RULES,
        default=GridJob.edge_rule,
        help="which of two squares owns their shared edge",
    )


def _get_doc_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"
