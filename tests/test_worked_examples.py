"""Test analyses on small synthetic datasets against hand-calculated results."""

from datetime import date
from itertools import permutations

import pytest

from ranlens.plans import cells, events, kpis, maps
from ranlens.radio.areas import replan_areas
from tests.builders import NINE_AM_MS, event, grid, make_measurement, make_site
from tests.support import assert_same_rows, collect_sorted_rows, create_df, write_tables

NO_POSITION = {"UELongitude": "NIL", "UELatitude": "NIL"}
NO_NEIGHBOUR = dict.fromkeys(
    ("LteNcRSRP", "LteNcRSRQ", "LteNcEarfcn", "LteNcPci"), "NIL"
)


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(plan, **tables):
        return plan(spark, write_tables(tmp_path, {"grid_info": grid(30, 8), **tables}))

    return run_plan


def make_daily_measurements(ecgi, counts, first_day=1, **values):
    daily_counts = enumerate(counts, first_day)
    return [
        make_measurement(f"201811{day:02d}00", ecgi=ecgi, **values)
        for day, n in daily_counts
        for _ in range(n)
    ]


def november_date(day):
    return date(2018, 11, day)


def make_reports_at(x, y, count, **values):
    position = {"UELongitude": x + 0.5, "UELatitude": y + 0.5}
    return [
        make_measurement(reportid=f"{n} {values}", **position, **values)
        for n in range(count)
    ]


class TestSilences:
    def test_long_outage_uses_preceding_days_as_baseline(self, run):
        lines = make_daily_measurements(
            "down", [500, 500, 2, 2, 2]
        ) + make_daily_measurements("thin", [8, 0, 1, 9, 2])

        assert collect_sorted_rows(run(cells.cell_silences, mro_lines=lines)) == [
            ("down", november_date(3), november_date(5), 500, True, 3),
            ("thin", november_date(2), november_date(3), 8, False, 2),
        ]

    def test_reports_without_positions_count_as_activity(self, run):
        lines = make_daily_measurements("1-1", [100, 0, 100]) + make_daily_measurements(
            "1-1", [100], 2, **NO_POSITION
        )

        assert run(cells.cell_silences, mro_lines=lines).isEmpty()

    def test_detects_outage_affecting_most_cells(self, run):
        lines = [
            row for ecgi in "abc" for row in make_daily_measurements(ecgi, [70, 70])
        ]

        result_df = run(
            cells.cell_silences,
            mro_lines=lines + make_daily_measurements("up", [70] * 4),
        )

        assert collect_sorted_rows(result_df) == [
            (ecgi, november_date(3), november_date(4), 70, True, 2) for ecgi in "abc"
        ]

    def test_late_arriving_reports_are_counted_by_report_date(self, run):
        def make_reports(ecgi, report_day, arrival_day):
            return make_daily_measurements(
                ecgi, [10], arrival_day, time=f"2018-11-{report_day:02d} 23:00:00"
            )

        lines = make_reports("a", 1, 1) + make_reports("a", 2, 2)
        lines += make_reports("b", 1, 2) + make_reports("c", 2, 3)

        result_df = run(cells.cell_silences, mro_lines=lines)

        assert collect_sorted_rows(result_df) == [
            ("b", november_date(2), november_date(2), 10, True, 1)
        ]

    def test_through_date_excludes_incomplete_day(self, spark, tmp_path):
        data_dir = write_tables(
            tmp_path, {"mro_lines": make_daily_measurements("1-1", [50, 50, 1])}
        )

        assert cells.cell_silences(spark, data_dir, through=november_date(2)).isEmpty()


def test_code_history_includes_cells_without_neighbour_measurements(run):
    lines = make_daily_measurements("1-1", [2, 1], **NO_NEIGHBOUR)
    lines += make_daily_measurements(
        "1-1", [4], 3, LteScPci=9, **NO_NEIGHBOUR, **NO_POSITION
    )

    assert collect_sorted_rows(run(cells.cell_code_history, mro_lines=lines)) == [
        ("1-1", 1, 38400, 1, "20181101", "20181102", 3),
        ("1-1", 2, 38400, 9, "20181103", "20181103", 4),
    ]


def test_every_listed_cell_with_reports_has_an_azimuth_row(run):
    report_specs = {
        "1-1": (6, 3, 20),
        "1-2": (1, 1, 25),
        "1-3": (3, 5, 2),
        "1-4": (3, 3, 30),
    }
    planned_azimuths = [("1-1", 270), ("1-1", 440), ("1-2", -10), ("1-3", 180)]

    result_df = run(
        cells.cell_azimuths,
        mro_lines=[
            row
            for ecgi, spec in report_specs.items()
            for row in make_reports_at(*spec, ecgi=ecgi)
        ],
        site_lte=[make_site(n, f"001-01-1-{n}", 3.5, 3.5) for n in range(1, 6)],
        cell_antennas=[
            {"antenna_id": n, "ecgi": f"001-01-{ecgi}", "azimuth": azimuth}
            for n, (ecgi, azimuth) in enumerate(planned_azimuths)
        ],
    )

    expected = [
        ("1-1", 20, 90.0, 1.0, 80, 10.0, False),
        ("1-2", 25, 225.0, 1.0, 350, 125.0, True),
        ("1-3", 2, None, 1.0, 180, None, False),
        ("1-4", 30, None, None, None, None, False),
    ]
    assert_same_rows(result_df, expected)


def test_write_lag_uses_exact_percentiles_rounded_up_to_seconds(run):
    lags_ms = [-1500] + [1] * 9 + [2001] * 8 + [60_000, 3_600_000]
    rows = [
        event(serial=n, written_ms=NINE_AM_MS + lag) for n, lag in enumerate(lags_ms)
    ]

    result_df = run(events.event_write_lag, l_tau=[*rows, event(salt=25, written_ms=0)])

    assert collect_sorted_rows(result_df) == [
        ("L_TAU", "2018-11-05", 20, 1, 60, 3600, 3600)
    ]


def test_failure_causes_include_node_and_network_rates(run):
    results_by_node = {
        "sick": ["REJECT", "REJECT", None, "SUCCESS"],
        "well": ["REJECT"] + ["SUCCESS"] * 5,
    }
    rows = [
        event(serial=f"{node}{n}", mme_info=node, result=result)
        for node, node_results in results_by_node.items()
        for n, result in enumerate(node_results)
    ]

    result_df = run(kpis.kpi_failure_causes, l_attach=rows).drop(
        "local_date", "application"
    )

    expected = [
        ("sick", "REJECT", 2, 0.3, 0.5),
        ("sick", "OTHER", 1, 0.1, 0.25),
        ("well", "REJECT", 1, 0.3, 1 / 6),
    ]
    assert_same_rows(result_df, expected)


def test_grid_quality_classifies_squares_as_weak_interfered_good_or_unknown(run):
    lines = [
        *make_reports_at(1, 1, 4, LteScRSRP=-111, LteScRSRQ=-18),
        *make_reports_at(1, 1, 6),
        *make_reports_at(2, 1, 4, LteScRSRP=-110, LteScRSRQ=-13),
        *make_reports_at(2, 1, 6),
        *make_reports_at(3, 1, 3, LteScRSRQ=-12),
        *make_reports_at(4, 1, 2, LteScRSRP=-120),
    ]

    result_df = run(maps.grid_quality, mro_lines=lines + lines[:3])

    assert_same_rows(
        result_df.select(
            "xIndex", "weak_reports", "interfered_reports", "mean_rsrq", "diagnosis"
        ),
        [
            (1, 4, 0, -12.0, "weak"),
            (2, 0, 4, -10.0, "interfered"),
            (3, 0, 0, -12.0, "good"),
            (4, 2, 0, -8.0, "unknown"),
        ],
    )


def test_neighbour_audit_validates_nearest_site_matches_against_serving_cells(run):
    lines = [
        *(
            make_measurement(ecgi="1-1", LteScPci=1, LteNcPci=neighbour_pci)
            for neighbour_pci in (2, 3, 4, 5)
        ),
        make_measurement(ecgi="2-1", LteScPci=2, LteNcPci=1),
    ]
    sites = [
        make_site(1, "001-01-1-1", 1.5, 1.5, pci=1),
        make_site(2, "001-01-2-1", 5.5, 1.5, pci=2),
        make_site(3, "001-01-9-9", 2.5, 1.5, pci=2),
        make_site(4, "001-01-3-1", 21.5, 1.5, pci=3),
        make_site(5, "001-01-4-1", 22.5, 1.5, pci=4),
    ]

    result_df = run(cells.neighbour_match_audit, mro_lines=lines, site_lte=sites)

    assert collect_sorted_rows(result_df) == [("38400", 2, 2, 1, 1, 0.5)]


def test_grid_kpi_map_allocates_events_by_report_share_and_leaves_unmatched_unassigned(
    run,
):
    attach_events = [
        event(serial=n, result="SUCCESS" if n else "REJECT", tai=None) for n in range(5)
    ]
    row_keys = [row["row_key"] for row in attach_events]
    traces = [(0, "7-7"), (0, "1-1"), (1, "1-1"), (2, "1-1"), (2, None), (3, "7-7")]

    result_df = run(
        maps.grid_kpi_map,
        mro_lines=make_reports_at(1, 1, 3) + make_reports_at(2, 1, 1),
        l_attach=attach_events,
        event_cells=[
            {
                "trace_id": n,
                "event_name": "L_ATTACH",
                "row_key": row_keys[serial],
                "ecgi": ecgi,
            }
            for n, (serial, ecgi) in enumerate(traces)
        ],
    )

    expected = [(32, 1.5, 0.75, 0.5), (33, 0.5, 0.25, 0.5), (-1, 3.0, 3.0, 1.0)]
    assert_same_rows(result_df.drop("local_date", "application"), expected)


def test_replanning_recovers_known_areas_that_are_not_linearly_separable(spark):
    expected_layout = ["aaabbb", "aaaabb", "aabbbb", "cccddd", "cccddd", "cccddd"]
    area_by_position = {
        (x, y): area
        for y, row in enumerate(expected_layout)
        for x, area in enumerate(row)
    }
    loads_df = create_df(
        spark,
        [(f"{x}-{y}", str(x % 4), x, y, 1.0, 0.0) for x, y in area_by_position],
        "ecgi string, tac string, xIndex int, yIndex int, paging_load double, update_load double",
    )
    relation_rows = [
        (
            f"{a[0]}-{a[1]}",
            f"{b[0]}-{b[1]}",
            10 if area_by_position[a] == area_by_position[b] else 1,
        )
        for a, b in permutations(area_by_position, 2)
        if max(abs(a[0] - b[0]), abs(a[1] - b[1])) == 1
    ]
    relations_df = create_df(
        spark,
        relation_rows,
        "source_ecgi string, target_ecgi string, line_count bigint",
    )

    assignments = replan_areas(loads_df, relations_df).collect()

    area_pairs = {
        (area_by_position[row.xIndex, row.yIndex], row.new_area) for row in assignments
    }
    assert len(area_pairs) == len({row.new_area for row in assignments}) == 4
