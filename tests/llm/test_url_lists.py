"""Tests for point-in-time matching of captures to URL block/allow lists. All hosts are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, expr, lit, timestamp_seconds, unix_seconds

from ranlens.llm.url_lists import (
    ACTIONS,
    flag_blocked_captures,
    build_validity_intervals,
)
from tests.support import assert_same_rows, get_physical_plan, create_df

SECONDS_PER_DAY = 86_400


def create_entries_df(spark, rows):
    schema = (
        "list_name string, rule string, action string, dated bigint, expires bigint"
    )
    timestamp_columns = {
        name: timestamp_seconds(col(name) * SECONDS_PER_DAY)
        for name in ("dated", "expires")
    }
    return create_df(spark, rows, schema).withColumns(timestamp_columns)


def create_captures_df(spark, rows):
    captures_df = create_df(spark, rows, "url string, day bigint")
    return captures_df.withColumn(
        "fetched_at", timestamp_seconds(col("day") * SECONDS_PER_DAY)
    )


def compute_expected_verdict(entries, host, path, day):
    """Replay entries up to ``day`` and return the verdict of the most specific active match."""

    def sort_key(entry):
        return entry[3], ACTIONS.index(entry[2]), entry[4] is None, entry[4] or 0

    latest_entries = {
        entry[:2]: entry for entry in sorted(entries, key=sort_key) if entry[3] <= day
    }
    active_matches = [
        (rule.count("."), rule.count("/"), action == "block", name, rule)
        for name, rule, action, _, expires in latest_entries.values()
        if action != "remove" and (expires is None or day < expires)
        if f".{host}".endswith("." + rule.partition("/")[0])
        if f"{path}/".startswith("".join(rule.partition("/")[1:]) + "/")
    ]
    return max(active_matches, default=(0, 0, False, None, None))[2:]


def test_builds_validity_intervals_across_periods(spark):
    entries = [
        ("ads", "A.example", "block", 1, None),
        ("ads", "*.a.example.", "allow", 45, 50),
        ("ads", "https://a.example/", " BLOCK ", 200, None),
        ("ads", "a.example", "remove", 200, None),
        ("ads", "a.example", "remove", 201, None),
        (None, "b.example/x/", "block", 7, None),
        (None, "b.example/x", "block", 7, 9),
        ("ads", "c.example", "block", 9, 9),
        *(("ads", None, "block", 1, None), ("ads", "", "block", 1, None)),
        *(
            ("ads", "d.example", None, 1, None),
            ("ads", "d.example", "block", None, None),
        ),
    ]

    intervals_df = build_validity_intervals(create_entries_df(spark, entries))

    day_columns = {
        name: unix_seconds(name) / SECONDS_PER_DAY
        for name in ("valid_from", "valid_to")
    }
    assert_same_rows(
        intervals_df.withColumns(day_columns),
        [
            (True, "ads", "a.example", 1.0, 45.0),
            (False, "ads", "a.example", 45.0, 50.0),
            (True, "ads", "a.example", 200.0, 201.0),
            (True, "", "b.example/x", 7.0, None),
        ],
    )


@pytest.mark.parametrize("options", [{}, {"period_days": 3, "shares": 2}])
def test_verdicts_match_brute_force_replay(spark, options):
    rng = random.Random(14)
    hosts = ["example", "a.example", "www.a.example", "ba.example", "b.example"]
    paths = ["", "/x", "/x/y", "/xy"]
    entries = [
        (
            rng.choice("pq"),
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(ACTIONS),
            day,
            expires,
        )
        for day in rng.choices(range(70), k=250)
        for expires in [rng.choice([None, day + rng.randrange(15)])]
    ]
    visits = [
        (host, path, day) for host in hosts for path in paths for day in range(-1, 80)
    ]
    captures = [(f"https://{host}{path}?q=/x", day) for host, path, day in visits]

    flagged_df = flag_blocked_captures(
        create_captures_df(spark, captures),
        create_entries_df(spark, entries),
        **options,
    )

    assert_same_rows(
        flagged_df.select("url", "day", "blocked", "list_name", "rule"),
        [
            (*row, *compute_expected_verdict(entries, *visit))
            for row, visit in zip(captures, visits)
        ],
    )
    assert "Python" not in get_physical_plan(flagged_df)


def test_hot_host_with_frequent_rule_changes_is_flagged_at_second_granularity(spark):
    seconds_df = spark.range(200_000)
    entries_df = seconds_df.filter("id % 2 = 0").selectExpr(
        "'feed' AS list_name",
        "'busy.example' AS rule",
        "if(id % 4 = 0, 'block', 'allow') AS action",
        "timestamp_seconds(id) AS dated",
        "timestamp(NULL) AS expires",
    )
    captures_df = seconds_df.selectExpr(
        "id", "'busy.example' url", "timestamp_seconds(id) fetched_at"
    )

    flagged_df = flag_blocked_captures(captures_df, entries_df, shares=2)

    is_correct_expr = (
        "blocked = (id % 4 < 2) AND unix_seconds(valid_from) = id - id % 2"
    )
    assert_same_rows(
        flagged_df.groupBy(expr(is_correct_expr)).count(), [(True, 200_000)]
    )


def test_edge_case_captures_get_a_verdict_and_preserve_extra_columns(spark):
    blocked_urls = [
        *(
            "HTTP://user:pw@Bad.Example.:8080/",
            " bad.example",
            "//bad.example#x",
            " bad.example",
        ),
        *(
            "http://10.0.0.1/a",
            "http://[::1]:80/",
            "http://" + "a." * 9000 + "bad.example/" * 9000,
        ),
    ]
    allowed_urls = [
        None,
        "",
        "://",
        "http://bad.example@good.example/",
        "http://110.10.0.0.1/",
    ]
    rows = [(url, 5) for url in blocked_urls + allowed_urls] + [("bad.example", None)]
    rules = [
        ("l", rule, "block", 0, None) for rule in ("bad.example", "10.0.0.1", "[::1]")
    ]
    clashing_columns = {
        name: lit("mine") for name in ("visit", "labels", "entry", "rule", "blocked")
    }
    captures_df = create_captures_df(spark, rows).withColumns(clashing_columns)

    flagged_df = flag_blocked_captures(captures_df, create_entries_df(spark, rules))

    assert_same_rows(
        flagged_df.select("url", "visit", "labels", "entry", "blocked"),
        [(url, "mine", "mine", "mine", url in blocked_urls) for url, _ in rows],
    )


def test_empty_lists_block_nothing_and_empty_captures_return_no_rows(spark):
    captures_df = create_captures_df(spark, [("http://a.example", 1)])
    entries_df = create_entries_df(spark, [("l", "a.example", "block", 0, None)])

    assert_same_rows(
        flag_blocked_captures(captures_df, entries_df.limit(0)).select("blocked"),
        [(False,)],
    )
    assert flag_blocked_captures(captures_df.limit(0), entries_df).isEmpty()
