"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from ranlens.functions.clock import HOUR_MS, TimeRange
from ranlens.plans.kpis import kpi_late_restatement
from ranlens.plans.network import Network
from ranlens.radio import serving
from ranlens.signalling import kpis
from ranlens.signalling.events import decode_events
from tests.builders import NINE_AM_MS, event
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    get_sample_dir,
    write_tables,
)

SLOW_OPERATORS = "CartesianProduct|NestedLoop|Python|Pandas|SinglePartition"


@pytest.fixture(scope="module")
def network(spark):
    return Network(spark, get_sample_dir("sf0.001"))


def test_grid_assignment_splits_lines_once_without_shuffle(network):
    plan = get_physical_plan(network.placed)

    assert plan.count("split(") == 1
    assert plan.count("BroadcastHashJoin") == 2
    assert not re.search(f"hashpartitioning|{SLOW_OPERATORS}", plan)


def test_kpis_use_one_scan_per_table_and_one_shuffle(network):
    plan = get_physical_plan(network.hourly_counts)

    assert plan.count("FileScan") == 4
    assert plan.count("Exchange") == 1


def test_hourly_run_pushes_down_key_ranges_and_prunes_columns(network):
    hour = TimeRange(NINE_AM_MS, NINE_AM_MS + HOUR_MS)

    plan = get_physical_plan(
        kpis.count_single_hour(decode_events(network.event_rows, hour))
    )

    assert len(re.findall(r"PushedFilters: .*Or\(Or\(", plan)) == 4
    assert "written_ms" not in plan


def test_serving_cells_first_shuffle_partitions_by_report_to_avoid_skew(network):
    *_, first_shuffle = re.findall(
        "hashpartitioning.*", get_physical_plan(network.serving_cells)
    )

    assert "reportid" in first_shuffle


def test_neighbour_identification_avoids_reparsing_and_cross_joins(network):
    plan = get_physical_plan(network.identified_neighbours)

    assert not re.search(rf"split\(|{SLOW_OPERATORS}", plan)


def test_dominant_cells_apply_window_group_limit_before_shuffle(network):
    plan = get_physical_plan(serving.find_dominant_cells(network.serving_cells))

    assert re.search("WindowGroupLimit.*Partial", plan)


def test_restatement_avoids_broadcast_joins(spark, tmp_path, written_plans):
    late_event = event(serial=1, written_ms=NINE_AM_MS + 2 * HOUR_MS)
    data_dir = write_tables(tmp_path, {"l_attach": [event(), late_event]})

    restated_df = kpi_late_restatement(spark, data_dir)

    assert_same_rows(
        restated_df.select("firstTotal", "totalSample", "outcome"), [(1, 2, "updated")]
    )
    assert re.findall(r"\w+Join", " ".join(written_plans)) == ["SortMergeJoin"] * 2
