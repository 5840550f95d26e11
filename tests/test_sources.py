"""Tests for readers and writers. The edge-case strings and credentials are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ranlens import workspace
from ranlens.sources import stores
from ranlens.sources.csv_files import export_csv, read_grid_csv
from ranlens.sources.database import (
    SITES_DB_ENV_PREFIX,
    Database,
    IdRanges,
    RowCountMismatchError,
)
from ranlens.sources.filesystem import HadoopPath
from ranlens.sources.layers import LayeredTable
from ranlens.sources.tables import PartitionedTable
from ranlens.sources.text_files import read_measurement_files
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    write_measurement_files,
    collect_sorted_rows,
    settings,
    create_df,
)

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " padded ",
    'a,"b"',
    "two\nlines",
    "cr\r\n",
    "\\",
    "#",
    "寻呼成功率",
]


def create_ids_df(spark, *values):
    return create_df(spark, [(value,) for value in values], "id bigint")


def list_user_tables(spark, database):
    tables_df = database.read(spark, "sys.systables").filter("tabletype = 'T'")
    return [name for (name,) in collect_sorted_rows(tables_df.select("tablename"))]


def inject_duplicate_writes(monkeypatch, times):
    """Duplicate a row in the next `times` appends, simulating a task retried after commit."""
    original_write = Database.write
    remaining_duplicates = iter(range(times))

    def write_with_duplicate(self, df, table, mode, *args):
        original_write(self, df, table, mode, *args)
        if mode == "append" and next(remaining_duplicates, None) is not None:
            original_write(self, df.limit(1), table, "append")

    monkeypatch.setattr(Database, "write", write_with_duplicate)


def test_export_csv_writes_single_sorted_file_that_round_trips(spark, tmp_path):
    df = create_df(
        spark, enumerate(EDGE_CASE_STRINGS), "n int, text string"
    ).repartition(3)
    file = tmp_path / "export.csv"
    assert export_csv(create_ids_df(spark), str(file)).isEmpty()
    assert file.read_text() == "id\n"

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        exported_df = export_csv(df, str(file), order_by=["n"])

    assert list(tmp_path.glob("[!.]*")) == [file]
    assert file.read_text(encoding="utf-8").startswith('n,text\n0,\n1,""\n')
    assert list(map(tuple, exported_df.collect())) == list(enumerate(EDGE_CASE_STRINGS))


def test_failed_export_preserves_existing_file(spark, tmp_path):
    file = tmp_path / "export.csv"
    export_csv(create_ids_df(spark, 1), str(file))

    def yield_part_then_fail():
        yield HadoopPath(spark, __file__)
        raise SimulatedJobFailure

    with pytest.raises(SimulatedJobFailure):
        HadoopPath(spark, str(file)).write_joined(yield_part_then_fail())

    assert list(tmp_path.glob("[!.]*")) == [file]
    assert file.read_text() == "id\n1\n"


def test_iteration_state_keeps_only_latest_checkpoint(spark):
    state = workspace.IterationState()
    first_df, _ = state.store(create_ids_df(spark, 1), size=count("*"))
    first_files = first_df.inputFiles()

    second_df, _ = state.store(first_df.selectExpr("id + 1 AS id"), size=count("*"))

    assert collect_sorted_rows(second_df) == [(2,)]
    assert not any(HadoopPath(spark, file).exists() for file in first_files)


def test_temporary_steps_cleans_up_only_folders_created_in_context(spark):
    def create_folder():
        return HadoopPath(spark, workspace.new_folder(spark, "test"))

    existing_folder = create_folder()
    with pytest.raises(SimulatedJobFailure), workspace.temporary_steps():
        temp_folder = create_folder()
        raise SimulatedJobFailure

    assert [
        folder.exists() for folder in (existing_folder, temp_folder, create_folder())
    ] == [True, False, True]


def test_read_grid_csv_resolves_columns_by_header(spark, tmp_path):
    file = tmp_path / "grid.csv"
    file.write_text(
        "latitudeMin,latitudeMax,name,ID,longitude_min,longitudeMax\n3,4,x,01,1.0,2\n"
    )

    assert collect_sorted_rows(read_grid_csv(spark, str(file))) == [
        ("01", "1.0", "2", "3", "4")
    ]

    file.write_text("id,latitudeMin,latitudeMax,longitudeMin\n")
    with pytest.raises(ValueError, match="longitude_max"):
        read_grid_csv(spark, str(file))


def test_reads_only_hourly_folders_for_requested_days(spark, tmp_path):
    folders = ["2018110223", "2018110300", "2018110300_retry", "folder=2018110401"]
    root = write_measurement_files(
        tmp_path, [{"folder": name, "line": "a|b"} for name in folders]
    )

    lines_df = read_measurement_files(
        spark, root, ["20181103", "20181104", "20181105", "20181103"]
    )

    actual_folders = [
        folder for (folder,) in collect_sorted_rows(lines_df.select("folder"))
    ]
    assert actual_folders == ["2018110300", "2018110300_retry", "2018110401"]
    assert read_measurement_files(spark, root, ["20190101"]).isEmpty()
    with pytest.raises(ValueError):
        read_measurement_files(spark, root, ["2018*"])


@pytest.mark.parametrize("kind", ["database", "folder"])
def test_append_keeps_existing_rows_and_overwrite_replaces_them(
    spark, database, tmp_path, kind
):
    store = stores.open_store(database.url if kind == "database" else str(tmp_path))
    df = create_df(spark, enumerate(EDGE_CASE_STRINGS), "n int, text string")

    store.append(df, "results")
    store.append(df, "results")
    assert_same_rows(
        store.read(spark, "results"), 2 * list(enumerate(EDGE_CASE_STRINGS))
    )

    store.overwrite(create_ids_df(spark, 5), "results")
    assert collect_sorted_rows(store.read(spark, "results")) == [(5,)]


def test_partitioned_jdbc_read_includes_null_and_out_of_range_ids(spark, database):
    ids_df = create_ids_df(spark, None, -5, 1, 2000, 200_000, 10**12)
    database.overwrite(ids_df, "sites")

    assert_same_rows(database.read(spark, "sites", IdRanges()), ids_df)


def test_append_respects_existing_table_schema(spark, database):
    database.execute(spark, "CREATE TABLE results (source INT DEFAULT 7, id BIGINT)")

    database.append(create_ids_df(spark, 1), "results")

    assert collect_sorted_rows(database.read(spark, "results")) == [(7, 1)]


def test_task_retry_after_commit_does_not_duplicate_rows(spark, database, monkeypatch):
    inject_duplicate_writes(monkeypatch, times=1)

    database.append(create_ids_df(spark, 1, 2), "results")

    assert collect_sorted_rows(database.read(spark, "results")) == [(1,), (2,)]
    assert list_user_tables(spark, database) == ["RESULTS"]


def test_append_aborts_and_cleans_up_on_persistent_row_count_mismatch(
    spark, database, monkeypatch
):
    database.append(create_ids_df(spark, 1), "results")
    inject_duplicate_writes(monkeypatch, times=100)

    with pytest.raises(RowCountMismatchError):
        database.append(create_ids_df(spark, 2), "results")

    assert collect_sorted_rows(database.read(spark, "results")) == [(1,)]
    assert list_user_tables(spark, database) == ["RESULTS"]


def test_credentials_are_read_from_environment_and_hidden_from_repr(monkeypatch):
    monkeypatch.setenv("RANLENS_DB_USER", "made-up-user")
    monkeypatch.setenv("RANLENS_DB_PASSWORD", "made-up-password")

    database = stores.open_store("jdbc:derby:memory:unused")

    assert database.properties == {
        "user": "made-up-user",
        "password": "made-up-password",
    }
    assert "made-up" not in repr(database)


def test_sites_database_uses_only_its_own_credentials(monkeypatch):
    monkeypatch.setenv("RANLENS_DB_PASSWORD", "made-up-password")
    monkeypatch.setenv("RANLENS_SITE_DB_USER", "made-up-reader")

    database = stores.open_store(
        "jdbc:derby:memory:unused", "made.Up", SITES_DB_ENV_PREFIX
    )

    assert database.properties == {"driver": "made.Up", "user": "made-up-reader"}


def test_jdbc_driver_class_is_used_for_read_write_and_execute(spark, database):
    valid_driver_db = stores.open_store(
        database.url, "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    )
    missing_driver_db = stores.open_store(database.url, "made.up.JdbcClass")

    valid_driver_db.append(create_ids_df(spark, 1), "results")

    assert collect_sorted_rows(valid_driver_db.read(spark, "results")) == [(1,)]
    for operation in (
        lambda: missing_driver_db.read(spark, "results"),
        lambda: missing_driver_db.write(create_ids_df(spark, 2), "results", "append"),
        lambda: missing_driver_db.execute(spark, "DELETE FROM results"),
    ):
        with pytest.raises(
            Exception, match="ClassNotFoundException: made.up.JdbcClass"
        ):
            operation()


@pytest.mark.parametrize("step", ["write", "_renaming"])
def test_failure_during_load_or_swap_preserves_existing_table(
    spark, database, monkeypatch, step
):
    original_write = Database.write
    original_renaming = Database._renaming

    def fail_during_write(self, df, table, mode, *_):
        original_write(self, df.limit(1), table, mode)
        if mode == "append":
            raise SimulatedJobFailure("stopped")

    def fail_during_rename(self, names):
        return [original_renaming(self, names)[0], "stopped"]

    database.overwrite(create_ids_df(spark, 1), "results")
    monkeypatch.setattr(
        Database, step, fail_during_write if step == "write" else fail_during_rename
    )

    with pytest.raises(Exception, match="stopped"):
        database.overwrite(create_ids_df(spark, 2, 3), "results")

    assert collect_sorted_rows(database.read(spark, "results")) == [(1,)]
    assert list_user_tables(spark, database) == ["RESULTS"]


class TestLayeredTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        def sum_ids(df):
            return df.agg(F.sum("id").alias("id"))

        return LayeredTable(
            spark, str(tmp_path), create_ids_df(spark).schema, sum_ids, fan_in=2
        )

    def test_add_compacts_layers_and_is_idempotent(self, spark, table):
        for batch_id in range(7):
            assert table.add(create_ids_df(spark, 2**batch_id), batch_id)
            assert not table.add(create_ids_df(spark, 2**batch_id), batch_id)
            assert collect_sorted_rows(table.read()) == [(2 ** (batch_id + 1) - 1,)]
        assert len(list(Path(table.path).glob("layer-*"))) == 3

    def test_failure_before_commit_leaves_table_unchanged(
        self, spark, table, monkeypatch
    ):
        table.add(create_ids_df(spark, 1), 0)
        monkeypatch.setattr(HadoopPath, "write_text", lambda *_: None)

        table.add(create_ids_df(spark, 2), 1)

        assert collect_sorted_rows(table.read()) == [(1,)]
        with pytest.raises(ValueError, match="checkpoint"):
            table.add(create_ids_df(spark, 4), 2)


class TestPartitionedTable:
    COLUMNS = "day string, key int, value string"
    STORED = (("mon", 1, "old"), ("mon", 2, "old"), ("tue", 3, "old"))

    @pytest.fixture
    def table(self, spark, tmp_path):
        df = create_df(spark, self.STORED, self.COLUMNS)
        table = PartitionedTable(spark, str(tmp_path / "table"), df.schema, ("day",))
        table.replace_partitions(df)
        return table

    def test_upsert_replaces_by_key_and_rewrites_only_affected_partitions(
        self, spark, table
    ):
        unaffected_files = sorted(Path(table.path, "day=tue").iterdir())
        changes = [("mon", 1, "new"), ("wed", 4, "new")]

        table.upsert(create_df(spark, changes, self.COLUMNS), ["key"])

        assert_same_rows(table.read(), [*changes, *self.STORED[1:]])
        assert sorted(Path(table.path, "day=tue").iterdir()) == unaffected_files

    def test_append_does_not_commit_stale_output_from_killed_job(self, spark, table):
        stale_task_path = (
            f"{table.path}/_temporary/0/task_201811050000_0001_m_000000/day=mon"
        )
        table.read().drop("day").write.parquet(stale_task_path)
        new_rows = [("mon", 5, "new"), ("wed", 6, "new")]

        table.append(create_df(spark, new_rows, self.COLUMNS))

        assert_same_rows(table.read(), [*self.STORED, *new_rows])

    def test_rewrite_can_empty_a_partition(self, spark, table):
        new_rows = [("mon", 5, "new")]

        new_df = create_df(spark, new_rows, self.COLUMNS)
        table.rewrite(
            {"day=mon", "day=tue"}, lambda df: df.filter("key < 2").union(new_df)
        )

        assert_same_rows(table.read(), [self.STORED[0], *new_rows])

    def test_upsert_retry_recovers_partition_deleted_by_failed_write(
        self, spark, table, monkeypatch
    ):
        def delete_partition_then_fail(*_):
            for file in Path(table.path, "day=mon").glob("*.parquet"):
                file.unlink()
            raise SimulatedJobFailure

        changes_df = create_df(spark, [("mon", 1, "new")], self.COLUMNS)
        with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
            patch.setattr(PartitionedTable, "_write", delete_partition_then_fail)
            table.upsert(changes_df, ["key"])

        table.upsert(changes_df, ["key"])

        assert_same_rows(table.read(), [("mon", 1, "new"), *self.STORED[1:]])


class TestOnACluster:
    @pytest.fixture(autouse=True)
    def executors_elsewhere(self, spark, monkeypatch):
        for module in (workspace, stores):
            monkeypatch.setattr(module, "is_local", lambda spark: False)
        with settings(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ):
            yield

    def test_materialize_and_trial_store_use_shared_checkpoint_dir(
        self, spark, tmp_path
    ):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = workspace.materialize(create_ids_df(spark, 1))
            with stores.trial_store(spark) as store:
                assert Path(store.folder).parent == tmp_path

        assert collect_sorted_rows(materialized_df) == [(1,)]
        assert all(str(tmp_path) in file for file in materialized_df.inputFiles())

    def test_missing_checkpoint_dir_raises_without_local_fallback(
        self, spark, monkeypatch
    ):
        monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)

        with settings(spark, {"spark.checkpoint.dir": None}):
            with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
                workspace.materialize(create_ids_df(spark, 1))
