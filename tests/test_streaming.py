"""Streaming tests covering multiple micro-batches, restarts and batch replay."""

import random
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

import pytest

from ranlens.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from ranlens.plans import all_plans, streams
from ranlens.sources.dataset import EVENT_TABLES, StreamedDataset
from ranlens.streaming.events import deduplicate_event_stream
from ranlens.streaming.kpis import OpenHoursState, publish_closed_hours
from ranlens.streaming.measurements import maintain_serving_cells_table
from ranlens.streaming.runner import Runner, await_outputs
from tests.builders import NINE_AM_MS, event, grid, make_measurement
from tests.support import Sql, assert_same_rows, append_parquet_file, write_tables

STREAMING_PLANS = {
    name: plan
    for name, plan in all_plans().items()
    if plan.__module__ == streams.__name__
}
NUM_BATCHES = 3


def delete_last_commit(target_dir):
    """Delete each checkpoint's last commit to simulate a stop between write and commit."""
    for commits_dir in target_dir.glob("checkpoint/*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def run_in_batches(spark, name, tables, folder):
    """Run a plan in batches, forcing one replay, and return its result and target directory.

    Input is shuffled. Only the closed-hours stream may rely on rows arriving in write-time order.
    """
    data_dir = folder / "data"
    target_dir = folder / name
    rng = random.Random(name)
    write_tables(
        data_dir, {table: tables[table] for table in ("grid_info", "site_lte")}
    )
    source_tables = (*EVENT_TABLES, "mro_lines")
    records = [(table, row) for table in source_tables for row in tables[table]]
    rng.shuffle(records)
    if name == "kpi_closed_hours_stream":
        events = (record for record in records if record[0] in EVENT_TABLES)
        records = sorted(events, key=lambda record: record[1]["written_ms"])
    batch_size = -(-len(records) // NUM_BATCHES)
    for batch_index in range(NUM_BATCHES):
        batch = records[batch_index * batch_size : (batch_index + 1) * batch_size]
        for table in source_tables:
            append_parquet_file(
                data_dir, table, [row for source, row in batch if source == table]
            )
        if batch_index == NUM_BATCHES - 1:
            delete_last_commit(target_dir)
        result_df = STREAMING_PLANS[name](spark, str(data_dir), str(folder))
    return result_df.toArrow(), target_dir


@pytest.fixture(scope="module")
def runs(spark, messy_rows, tmp_path_factory):
    with ThreadPoolExecutor(len(STREAMING_PLANS)) as pool:
        return {
            name: pool.submit(
                run_in_batches, spark, name, messy_rows, tmp_path_factory.mktemp("s")
            )
            for name in STREAMING_PLANS
        }


@pytest.fixture(scope="module")
def sql(messy_folder):
    return Sql(messy_folder)


def test_kpi_stream_writes_one_file_per_hour_partition(runs):
    _, target_dir = runs["kpi_stream"].result()

    partitions = target_dir.glob("kpis/date_id=*/hour_id=*")

    assert {len(list(partition.glob("*.parquet"))) for partition in partitions} == {1}


def test_ingestion_writes_grid_assigned_and_quarantined_lines_exactly_once(
    spark, runs, sql
):
    _, target_dir = runs["measurement_ingest_stream"].result()

    for folder, name in {
        "lines": "grid_assign",
        "quarantine": "measurement_quarantine",
    }.items():
        expected = sql.defined(name)
        actual_df = spark.read.parquet(str(target_dir / folder))
        assert_same_rows(actual_df.select(expected.column_names), expected)


def test_events_outside_write_lag_tolerance_go_to_side_output(spark, runs, sql):
    _, target_dir = runs["kpi_closed_hours_stream"].result()
    rejects_query = (
        "SELECT row_key FROM event_archive WHERE abs(written_ms - event_ms) > 600000"
    )

    rejects_df = spark.read.parquet(str(target_dir / "rejects")).select("row_key")

    assert_same_rows(rejects_df, sql.rows(rejects_query, "event_archive"))


def test_late_failure_merges_two_bursts_across_midnight(spark, tmp_path):
    midnight = NINE_AM_MS - 9 * HOUR_MS
    times = (midnight - DAY_MS, midnight - MINUTE_MS, midnight + MINUTE_MS)
    failures = [
        event(time, serial, result="ABORT") for time in times for serial in range(5)
    ]
    data_dir = write_tables(tmp_path, {"l_attach": failures})
    target_dir = str(tmp_path / "target")
    assert streams.failure_burst_stream(spark, data_dir, target_dir).count() == 3

    append_parquet_file(tmp_path, "l_tau", [event(midnight, result=None)])
    bursts_df = streams.failure_burst_stream(spark, data_dir, target_dir).drop(
        "mme_info", "tac"
    )

    assert_same_rows(
        bursts_df, [(times[0], times[0], 5, 1), (times[1], times[2], 11, 2)]
    )


def test_running_stream_waits_for_all_tables_publishes_once_and_evicts_state(
    spark, tmp_path
):
    closing_time = NINE_AM_MS + HOUR_MS + 20 * MINUTE_MS
    lagging_events = [event(mme_info=None)]
    data_dir = write_tables(
        tmp_path,
        {"l_attach": [event(), event(closing_time - 1)], "l_tau": lagging_events},
    )
    runner = Runner(f"{data_dir}/checkpoint", interval="100 milliseconds")
    events_df = StreamedDataset(spark, data_dir).event_rows()
    hours, rejects = publish_closed_hours(
        events_df, f"{data_dir}/hours", f"{data_dir}/rejects", runner
    )
    try:
        hours.query.processAllAvailable()
        assert hours.read().isEmpty()

        append_parquet_file(tmp_path, "l_attach", [event(closing_time)])
        hours.query.processAllAvailable()
        assert hours.read().isEmpty()

        append_parquet_file(tmp_path, "l_tau", [event(closing_time, mme_info=None)])
        hours.query.processAllAvailable()

        assert_same_rows(hours.read().select("hour_ms", "attempts"), [(NINE_AM_MS, 1)])
        state = OpenHoursState(
            events_df, f"{runner.checkpoint}/open", "unused", "unused", 0
        )
        assert_same_rows(state.counts().select("hour_ms"), [(NINE_AM_MS + HOUR_MS,)])

        append_parquet_file(tmp_path, "l_tau", [event()])
        hours.query.processAllAvailable()

        assert hours.read().count() == 1
        assert_same_rows(
            rejects.read().select("event_name", "reason"), [("L_TAU", "hour_closed")]
        )
    finally:
        hours.query.stop()
        rejects.query.stop()


def test_closed_hours_are_independent_of_file_count_per_table(
    spark, messy_rows, sql, tmp_path
):
    for num_files, table in zip((1, 3, 1, 2), EVENT_TABLES):
        rows = sorted(messy_rows[table], key=lambda row: row["written_ms"])
        for chunk in batched(rows, -(-len(rows) // num_files)):
            append_parquet_file(tmp_path, table, chunk)

    closed_hours_df = streams.kpi_closed_hours_stream(
        spark, str(tmp_path), files_per_batch=1
    )

    assert_same_rows(closed_hours_df, sql.defined("kpi_closed_hours_stream"))


def run_batch_with_unreadable_files(spark, name, folder):
    """Run a batch while existing output files are corrupted and return (actual, expected)."""
    earlier_times = [NINE_AM_MS - days * DAY_MS for days in (2, 3)]
    tables = {
        "l_attach": [
            event(time, n, result="ABORT") for time in earlier_times for n in range(5)
        ],
        "mro_lines": [make_measurement(), make_measurement(ecgi="1-2")],
        "grid_info": grid(4, 3),
    }
    data_dir = write_tables(folder / "data", tables)
    target_dir = folder / "target"
    STREAMING_PLANS[name](spark, data_dir, str(target_dir))
    original_contents = {
        file: file.read_bytes() for file in target_dir.rglob("part-*.parquet")
    }
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))

    append_parquet_file(
        folder / "data",
        "l_tau",
        [event(serial=serial, result="ABORT") for serial in range(5)],
    )
    append_parquet_file(
        folder / "data",
        "mro_lines",
        [make_measurement(LteScRSRP=-80), make_measurement(reportid=2)],
    )
    result_df = STREAMING_PLANS[name](spark, data_dir, str(target_dir))

    assert original_contents and not any(
        any(file.read_bytes()) for file in original_contents
    )
    for file, content in original_contents.items():
        file.write_bytes(content)
    return result_df.toArrow(), Sql(data_dir).defined(name)


def test_hour_partition_is_compacted_after_repeated_appends(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"l_attach": [event()]})
    for serial in (1, 2):
        append_parquet_file(
            tmp_path, "l_attach", [event(serial=serial), event(salt=1 + serial)]
        )
    events_df = StreamedDataset(spark, data_dir, files_per_batch=1).event_rows()

    output = deduplicate_event_stream(
        events_df, f"{data_dir}/kept", Runner(f"{data_dir}/checkpoint"), most_writes=2
    )

    assert await_outputs(output)[0].count() == 3
    assert len(list(tmp_path.glob("kept/hour_ms=*/*.parquet"))) == 1


def test_stream_with_trigger_interval_requires_target(spark, messy_folder):
    with pytest.raises(ValueError, match="target"):
        streams.kpi_stream(spark, messy_folder, interval="1 minute")
