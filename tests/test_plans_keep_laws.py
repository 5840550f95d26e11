"""Tests for plans that have no unique result or cannot be expressed in SQL.

Results are checked against brute-force references, invariants and guaranteed bounds.
"""

import math
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from ranlens.plans.planning import tracking_area_replan
from ranlens.radio.codes import PCI_COUNT
from ranlens.signalling.events import SERVICE_REQUEST, TRIGGER_COLUMN, VALUE_COLUMNS
from ranlens.sources.dataset import EVENT_TABLES
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_dir


def parametrize_plan(name):
    return pytest.mark.parametrize("plan", [name])


def replay_writes(writes):
    """Replay (table, key, column, version, bytes) writes and return each row's final text values."""
    rows = defaultdict(dict)
    sorted_writes = sorted(
        writes, key=lambda write: (write[3], write[4] is None, write[4] or b"")
    )
    for table, key, column, _, value in sorted_writes:
        rows[table, key][column] = (
            None if value is None else value.decode(errors="replace")
        )
    return {
        row_id: tuple(map(columns.get, VALUE_COLUMNS))
        for row_id, columns in rows.items()
    }


def read_event_puts(tables):
    return tables.sql.rows(
        "SELECT event_name, row_key, qualifier, version_ms, value_bytes FROM event_puts"
    )


def distance_metres(a, b):
    (lon_a, lat_a), (lon_b, lat_b) = np.radians(a), np.radians(b)
    return 6_371_000 * math.hypot(lat_a - lat_b, (lon_a - lon_b) * math.cos(lat_a))


@parametrize_plan("event_puts_decode")
def test_decoded_puts_match_log_replay(tables, result):
    rows = replay_writes(read_event_puts(tables))

    assert_same_rows(
        result, [(*key, *row) for key, row in rows.items() if set(row) != {None}]
    )


@parametrize_plan("event_puts_merge")
def test_merged_tables_match_replay_of_existing_rows_and_log(tables, result):
    rows = tables.sql.defined("event_rows").to_pylist()
    existing = {(row["event_name"], row["row_key"]): row for row in rows}
    writes = [
        (*key, column, row["written_ms"], row[column].encode())
        for key, row in existing.items()
        for column in VALUE_COLUMNS
        if row[column] is not None
    ] + [
        put
        for put in read_event_puts(tables)
        if put[0] in map(str.upper, EVENT_TABLES)
        and (put[2] != TRIGGER_COLUMN or put[0] == SERVICE_REQUEST)
    ]
    merged = {
        **dict.fromkeys(existing, (None,) * len(VALUE_COLUMNS)),
        **replay_writes(writes),
    }

    expected = []
    for key, values in merged.items():
        if key in existing:
            is_unchanged = values == tuple(map(existing[key].get, VALUE_COLUMNS))
            expected.append((*key, *values, "unchanged" if is_unchanged else "updated"))
        elif set(values) != {None}:
            expected.append((*key, *values, "inserted"))
    assert_same_rows(result, expected)


@parametrize_plan("event_salted_rewrite")
def test_salted_rewrite_keeps_latest_record_and_distributes_keys_evenly(tables, result):
    latest_records_query = """
        SELECT event_name, row_key[9:], event_ms, count(*),
               last(row_key ORDER BY written_ms, row_key)
        FROM event_archive GROUP BY ALL"""
    assert_same_rows(
        result.select(range(5)), tables.sql.rows(latest_records_query, "event_archive")
    )

    salts = {}
    for row in result.to_pylist():
        assert salts.setdefault(row["key_tail"], row["salt"]) == row["salt"]
        assert row["new_key"] == f"hbase{row['salt']:02d}-{row['key_tail']}"
    for salt, key_count in Counter(salts.values()).items():
        assert 1 <= salt <= 24 and key_count <= 1.25 * len(salts) / 24


@parametrize_plan("grid_reports_approx")
def test_approximate_counts_per_square_are_within_tolerance(tables, result):
    exact_rows = tables.sql.rows(
        """SELECT id, count(*), count(DISTINCT [ecgi, reportid]), count(DISTINCT ecgi)
           FROM grid_assign GROUP BY id""",
        "grid_assign",
    )

    for estimated, exact in zip(collect_sorted_rows(result), exact_rows, strict=True):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], abs=2, rel=0.05)


@parametrize_plan("carrier_reach_sketches")
def test_daily_and_cumulative_reach_estimates_are_within_tolerance(tables, result):
    exact_rows = tables.sql.rows(
        """WITH l AS (SELECT *, left(folder, 8) AS day, [ecgi, reportid] AS report FROM grid_assign)
           SELECT LteScEarfcn, d.day, count(*) FILTER (l.day = d.day),
                  count(DISTINCT id) FILTER (l.day = d.day),
                  count(DISTINCT report) FILTER (l.day = d.day),
                  count(DISTINCT id), count(DISTINCT report)
           FROM (SELECT DISTINCT LteScEarfcn, day FROM l) d JOIN l USING (LteScEarfcn)
           WHERE l.day <= d.day GROUP BY LteScEarfcn, d.day""",
        "grid_assign",
    )

    for estimated, exact in zip(collect_sorted_rows(result), exact_rows, strict=True):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], abs=3, rel=0.03)


@parametrize_plan("cell_rsrp_quantiles_approx")
def test_approximate_quantiles_are_observed_values_within_rank_error(tables, result):
    query = "SELECT ecgi, list(LteScRSRP) FROM measurement_parse GROUP BY ecgi"
    rsrp_by_cell = dict(tables.sql.rows(query, "measurement_parse"))

    assert sorted(result["ecgi"].to_pylist()) == sorted(rsrp_by_cell)
    for ecgi, line_count, *estimates in collect_sorted_rows(result):
        values = rsrp_by_cell[ecgi]
        assert line_count == len(values)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.01) * line_count + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.01) * line_count - 1
            )


@parametrize_plan("frequent_positions")
def test_finds_all_frequent_positions_and_excludes_rare_ones(tables, result):
    query = "SELECT UELongitude, UELatitude FROM measurement_parse"
    positions = tables.sql.rows(query, "measurement_parse")
    exact = Counter(positions)
    estimated = {(lon, lat): n for lon, lat, n in collect_sorted_rows(result)}

    assert len(estimated) == result.num_rows
    assert {
        position for position, n in exact.items() if n > len(positions) / 1000
    } <= set(estimated)
    for position, estimate in estimated.items():
        assert exact[position] >= len(positions) / 2000
        assert abs(exact[position] - estimate) <= len(positions) / 2000


@parametrize_plan("pci_replan")
def test_pci_replan_has_no_conflicts_or_unnecessary_changes(tables, result):
    query = "SELECT ecgi, earfcn, pci FROM site_positions WHERE is_current"
    assert_same_rows(result.select(range(3)), tables.sql.rows(query, "site_positions"))

    cells = {row["ecgi"]: row for row in result.to_pylist()}
    neighbours = defaultdict(set)
    conflicting_pcis = defaultdict(set)
    for source, target, *_ in collect_sorted_rows(
        tables.sql.defined("neighbour_relations")
    ):
        neighbours[source].add(target)
    for source, targets in neighbours.items():
        for a, b in combinations((targets | {source}) & set(cells), 2):
            if cells[a]["earfcn"] == cells[b]["earfcn"]:
                conflicting_pcis[a].add(cells[b]["new_pci"])
                conflicting_pcis[b].add(cells[a]["new_pci"])
    for ecgi, _, old_pci, new_pci in collect_sorted_rows(result):
        assert new_pci in range(PCI_COUNT) and new_pci not in conflicting_pcis[ecgi]
        assert (
            new_pci == old_pci
            or old_pci in conflicting_pcis[ecgi]
            or old_pci not in range(PCI_COUNT)
        )


@parametrize_plan("tracking_area_replan")
def test_area_replan_preserves_count_and_locality_and_improves_balance_and_cut(
    tables, result
):
    query = "SELECT ecgi, tac, xIndex, yIndex FROM site_positions WHERE is_current"
    actual_cells = result.select(["ecgi", "old_tac", "xIndex", "yIndex"])
    assert_same_rows(actual_cells, tables.sql.rows(query, "site_positions"))

    cells_pdf = result.to_pandas()
    assert cells_pdf["new_area"].nunique() == cells_pdf["old_tac"].nunique()
    sites = cells_pdf[["xIndex", "yIndex", "new_area"]].drop_duplicates().to_numpy()
    for *point, area in sites:
        areas_by_distance = sites[
            np.argsort(((sites[:, :2] - point) ** 2).sum(axis=1))[1:], 2
        ]
        assert area in areas_by_distance[:12] or area not in areas_by_distance
    if tables.name == "sample":
        assert cells_pdf["new_cut_lines"].sum() < cells_pdf["old_cut_lines"].sum()
    old_loads, new_loads = (
        cells_pdf.groupby(col)["paging_load"].sum() for col in ("old_tac", "new_area")
    )
    assert (new_loads**2).sum() <= (old_loads**2).sum()

    area_by_cell = dict(zip(cells_pdf["ecgi"], cells_pdf["new_area"]))
    relations = collect_sorted_rows(tables.sql.defined("neighbour_relations"))
    cut_weights = [
        n
        for a, b, n, *_ in relations
        if {a, b} <= set(area_by_cell) and area_by_cell[a] != area_by_cell[b]
    ]
    assert cells_pdf["new_cut_lines"].sum() == sum(cut_weights)


def test_multi_site_area_replan_respects_load_tolerance_and_reduces_cut(spark):
    cells_pdf = tracking_area_replan(spark, get_sample_dir("sf0.1")).toPandas()

    site_loads = (
        cells_pdf.groupby(["new_area", "xIndex", "yIndex"])["paging_load"]
        .sum()
        .groupby("new_area")
    )
    has_hot_site = site_loads.max() > site_loads.sum().mean() * 1.25
    area_loads = site_loads.sum()[~has_hot_site]
    residual_loads = (site_loads.sum() - site_loads.max())[has_hot_site]
    assert residual_loads.max() < 0.25 * area_loads.mean()
    assert area_loads.between(
        0.745 * area_loads.mean(), 1.255 * area_loads.mean()
    ).all()
    assert len(site_loads) == cells_pdf["old_tac"].nunique()
    assert cells_pdf["new_cut_lines"].sum() < 0.8 * cells_pdf["old_cut_lines"].sum()


@parametrize_plan("report_position_model")
def test_position_model_beats_cell_centroid_baseline(tables, result):
    reports = tables.sql.table(
        """FROM (SELECT f[6] AS ecgi, f[7] AS reportid, min(folder) < '20181106' AS early
                 FROM measurement_fields WHERE len(f) >= 36 AND n[9] IS NOT NULL GROUP BY ALL)
           LEFT JOIN (SELECT ecgi, reportid, [avg(UELongitude), avg(UELatitude)] AS truth
                      FROM grid_assign GROUP BY ALL) USING (ecgi, reportid)
           WHERE ecgi NOT IN ('', 'NIL') AND reportid NOT IN ('', 'NIL')""",
        "grid_assign",
    )
    train_labels = defaultdict(list)
    scoring_labels = {}
    for ecgi, reportid, in_train_period, label in collect_sorted_rows(reports):
        if in_train_period and label:
            train_labels[ecgi].append(label)
        else:
            scoring_labels[ecgi, reportid] = label
    expected = [
        (*key, label is not None)
        for key, label in scoring_labels.items()
        if key[0] in train_labels
    ]
    assert_same_rows(result.select(range(3)), expected)

    model_errors, baseline_errors = [], []
    for ecgi, reportid, held_out, *position in collect_sorted_rows(result):
        assert all(map(math.isfinite, position))
        if held_out:
            model_errors.append(
                distance_metres(scoring_labels[ecgi, reportid], position)
            )
            baseline_errors.append(
                distance_metres(
                    scoring_labels[ecgi, reportid], np.mean(train_labels[ecgi], axis=0)
                )
            )
    if tables.name == "sample":
        assert statistics.median(model_errors) <= 0.8 * statistics.median(
            baseline_errors
        )


@parametrize_plan("coverage_model")
def test_coverage_model_beats_mean_baseline_on_held_out_squares(tables, result):
    squares = """
        SELECT id, xIndex, yIndex, if((xIndex + 2 * yIndex) % 5 = 0, 'test', 'train'), mean_rsrp
        FROM grid_coverage
        UNION ALL SELECT id, xIndex, yIndex, 'unmeasured', NULL FROM grid_gap_fill"""
    assert_same_rows(result.select(range(5)), tables.sql.rows(squares, "grid_gap_fill"))

    squares = result.to_pandas()
    assert np.isfinite(squares["predicted_rsrp"]).all()
    if tables.name == "sample":
        test, train = (
            squares[squares["square_kind"] == kind] for kind in ("test", "train")
        )
        error = np.linalg.norm(test["measured_rsrp"] - test["predicted_rsrp"])
        assert error <= 0.75 * np.linalg.norm(
            test["measured_rsrp"] - train["measured_rsrp"].mean()
        )


@parametrize_plan("kpi_load_forecast")
def test_forecast_beats_mean_baseline(tables, result):
    attempts = tables.sql.rows(
        """SELECT application, tac,
                  (hour_ms - epoch_ms(TIMESTAMP '2018-11-05 16:00:00')) // 3600000,
                  sum(attempts)::INT
           FROM kpi_success_rates GROUP BY ALL""",
        "kpi_success_rates",
    )
    observed = {row[:3]: row[3] for row in attempts}
    history = Counter()
    for application, tac, hour, n in attempts:
        if -96 <= hour < 0:
            history[application, tac] += n
    expected = [
        (*key, hour, observed.get((*key, hour), 0))
        for key in history
        for hour in range(24)
    ]
    assert_same_rows(result.select(range(4)), expected)

    rows = collect_sorted_rows(result)
    assert all(0 <= forecast < math.inf for *_, forecast in rows)
    if tables.name == "sample":
        error = sum(abs(n - forecast) for *_, n, forecast in rows)
        assert error <= 0.75 * sum(
            abs(n - history[app, tac] / 96) for app, tac, _, n, _ in rows
        )


@parametrize_plan("area_profile_clusters")
def test_each_area_is_assigned_to_nearest_centroid(tables, result):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    query = "SELECT tac, local_hour, count(*) FROM event_archive WHERE tac IS NOT NULL GROUP BY ALL"
    for tac, hour, n in tables.sql.rows(query, "event_archive"):
        hourly_counts[tac][hour] = n
    expected = [
        (tac, int(n.sum()), int(n.argmax()))
        for tac, n in hourly_counts.items()
        if n.sum() >= 100
    ]
    assert_same_rows(result.select(range(3)), expected)

    members = defaultdict(list)
    for tac, event_count, _, cluster, _ in collect_sorted_rows(result):
        members[cluster].append(hourly_counts[tac] / event_count)
    assert set(members) == ({0, 1, 2} if expected else set())
    for tac, event_count, _, cluster, distance in collect_sorted_rows(result):
        distances = {
            k: math.dist(hourly_counts[tac] / event_count, np.mean(m, axis=0))
            for k, m in members.items()
        }
        assert distance == pytest.approx(distances[cluster]) == min(distances.values())


@parametrize_plan("failure_factor_model")
def test_failure_model_loss_is_within_tolerance_of_optimum(tables, result):
    factors = ("intercept", "event_name", "mme_info", "tac", "local_hour")
    groups = tables.sql.rows(
        """SELECT '', event_name, mme_info, tac, local_hour::VARCHAR,
                  count(*), count(*) FILTER (result IS DISTINCT FROM 'SUCCESS')
           FROM event_archive WHERE mme_info IS NOT NULL AND tac IS NOT NULL GROUP BY ALL""",
        "event_archive",
    )
    terms = collect_sorted_rows(result)
    expected_terms = {term for row in groups for term in zip(factors, row)} | {
        ("intercept", "")
    }
    assert sorted(term[:2] for term in terms) == sorted(expected_terms)
    if not groups:
        return

    design = np.array(
        [[t[:2] in zip(factors, row) for t in terms] for row in groups], float
    )
    events, failures = np.array([row[5:] for row in groups]).T
    assert [term[2:4] for term in terms] == list(
        zip(events @ design, failures @ design)
    )

    penalty = np.diag([float(factor != "intercept") for factor, *_ in terms])

    def compute_loss(coefs):
        logits = design @ coefs
        return (
            events @ np.logaddexp(0, logits)
            - failures @ logits
            + coefs @ penalty @ coefs / 2
        )

    optimal_coefs = np.zeros(len(terms))
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design @ optimal_coefs))
        hessian = design.T * (events * probs * (1 - probs)) @ design + penalty
        optimal_coefs -= np.linalg.solve(
            hessian, (events * probs - failures) @ design + penalty @ optimal_coefs
        )
    assert compute_loss(np.array([coef for *_, coef in terms])) <= 1.001 * compute_loss(
        optimal_coefs
    )
