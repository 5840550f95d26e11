from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from ranlens.plans import all_plans
from ranlens.sources.database import embedded_database
from tests import builders
from tests.support import (
    Sql,
    get_physical_plan,
    get_sample_dir,
    start_session,
    write_tables,
)


@dataclass(frozen=True)
class PlanResults:
    """A directory of input tables and the results of the plans used by the selected tests."""

    name: str
    folder: str
    sql: Sql
    results: dict[str, Future]


@pytest.fixture(scope="session")
def spark():
    session = start_session()
    yield session
    session.stop()


@pytest.fixture
def database(spark):
    with embedded_database(spark) as empty_db:
        yield empty_db


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written as Parquet during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture(scope="session")
def messy_rows():
    return builders.generate_dirty_tables()


@pytest.fixture(scope="session")
def messy_folder(messy_rows, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), messy_rows)


@pytest.fixture(scope="session", params=["sample", "messy", "empty"])
def tables(request, spark, messy_folder, tmp_path_factory):
    """Run the selected plans concurrently, since small inputs leave most cores idle."""
    input_dir = {
        "sample": lambda: get_sample_dir("sf0.01"),
        "messy": lambda: messy_folder,
        "empty": lambda: write_tables(tmp_path_factory.mktemp("empty"), {}),
    }[request.param]()
    callspecs = [getattr(item, "callspec", None) for item in request.session.items]
    selected_plans = {
        s.params["plan"]
        for s in callspecs
        if s and s.params.get("tables") == request.param
    }
    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(lambda plan=plan: plan(spark, input_dir).toArrow())
            for name, plan in all_plans().items()
            if name in selected_plans
        }
    return PlanResults(request.param, input_dir, Sql(input_dir), futures)


@pytest.fixture
def result(tables, plan) -> pa.Table:
    """Return the result of the plan named by the test's ``plan`` parameter."""
    return tables.results[plan].result()
