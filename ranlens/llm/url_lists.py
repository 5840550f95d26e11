"""Match web captures against URL blocklists and allowlists as of their fetch time.

Each list is a changelog of timestamped entries. An entry applies to a *rule*: a host, including
its subdomains, with an optional path prefix. Implemented in Spark SQL only, with no Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    last,
    lead,
    least,
    lit,
    lower,
    md5,
    pmod,
    regexp_count,
    regexp_extract,
    sequence,
    split,
    struct,
    substring_index,
    trim,
    unhex,
    unix_micros,
    unix_seconds,
)

from ranlens.operators.lookup import join_lookup
from ranlens.workspace import materialize, materialize_measuring

# Supported actions, in increasing precedence for entries with the same rule and timestamp.
ACTIONS = ("remove", "allow", "block")

# Rule histories and captures are partitioned by period, and captures are salted within a period,
# to avoid skew from rules with long histories and hosts with many captures.
PERIOD_DAYS = 30
NUM_SALT_BUCKETS = 64

VERDICT_COLUMNS = ("blocked", "list_name", "rule", "valid_from", "valid_to")

_PARTITION_KEYS = ["rule", "period", "share"]

# Matches an optional scheme and userinfo, the host, an optional port, and the path.
_URL_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)(?::[^/?#]*)?([^?#\s]*)"
)


def build_validity_intervals(
    entries: DataFrame, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Return the intervals in which each ``rule`` of each ``list_name`` was ``blocked`` or allowed.

    An entry has ``list_name``, ``rule``, ``action`` (block, allow or remove), ``dated`` and
    ``expires``. It is valid over ``[valid_from, valid_to)``, where ``valid_to`` is the earlier of
    its expiry and the list's next entry for the rule, or null if open-ended. Entries without a
    host, a date or a known action are dropped, duplicates are removed, and a null list name
    becomes an empty string.
    """
    action_priority = array_position(lit(list(ACTIONS)), lower(trim("action")))
    valid_entries = entries.select(
        coalesce("list_name", lit("")).alias("list_name"),
        *_parse_url("rule"),
        action_priority.alias("action"),
        col("dated").cast("timestamp").alias("valid_from"),
        col("expires").cast("timestamp").alias("expires"),
    ).filter("size(labels) > 0 AND action > 0 AND valid_from IS NOT NULL")
    rule = _format_rule(col("labels"), col("segments")).alias("rule")
    top_entry = F.max(struct("action", isnull("expires"), "expires")).alias("winner")
    changes = valid_entries.groupBy("list_name", rule, "valid_from").agg(top_entry)
    changes = changes.withColumn("period", _period_index("valid_from", period_days))

    rule_keys = ["list_name", "rule"]
    period_keys = ["list_name", "rule", "period"]
    next_period_from = lead(F.min("valid_from")).over(
        Window.partitionBy(rule_keys).orderBy("period")
    )
    next_entry_from = lead("valid_from").over(
        Window.partitionBy(period_keys).orderBy("valid_from")
    )
    joined_df = changes.join(
        changes.groupBy(period_keys).agg(next_period_from.alias("next_period")),
        period_keys,
    )
    intervals = joined_df.withColumns(
        {
            "blocked": col("winner.action") == 1 + ACTIONS.index("block"),
            "valid_to": least(next_entry_from, "next_period", "winner.expires"),
        }
    )
    active_intervals = intervals.filter(
        col("winner.action") != 1 + ACTIONS.index("remove")
    )
    return active_intervals.filter("valid_to IS NULL OR valid_to > valid_from").select(
        *VERDICT_COLUMNS
    )


def flag_blocked_captures(
    captures: DataFrame,
    entries: DataFrame,
    *,
    period_days: int = PERIOD_DAYS,
    shares: int = NUM_SALT_BUCKETS,
) -> DataFrame:
    """Add a ``blocked`` flag and the matching list entry to each capture (``url``, ``fetched_at``).

    Among the entries active at fetch time, the longest host and then the longest path takes
    precedence, so a path can be allowed on a blocked site. Ties prefer blocking, then the list name
    that sorts last. ``list_name``, ``rule``, ``valid_from`` and ``valid_to`` identify that entry.

    Hosts match case-insensitively; paths match exactly, by whole segments. A capture with no active
    entry, a null or empty URL or a null timestamp is not blocked, and the other four columns are
    null. All rows are preserved, including duplicates, and so are all input columns except those
    replaced by the five added ones.
    """
    intervals, max_depth = materialize_measuring(
        build_validity_intervals(entries, period_days),
        labels=F.max(regexp_count(substring_index("rule", "/", 1), lit(r"\.")) + 1),
        segments=F.max(regexp_count("rule", lit("/"))),
    )
    fetched_at = col("fetched_at").cast("timestamp")
    visit_key = unhex(md5(concat_ws(" ", unix_micros(fetched_at), "url"))).alias(
        "visit"
    )
    visits = captures.select(
        visit_key, fetched_at.alias("fetched_at"), *_parse_url("url")
    )
    visits = visits.filter("size(labels) > 0 AND fetched_at IS NOT NULL").distinct()
    probes = _explode_candidate_rules(
        visits, max_depth["labels"] or 1, max_depth["segments"] or 0
    ).withColumns(
        {
            "period": _period_index("fetched_at", period_days),
            "share": pmod(F.hash("visit"), shares),
        }
    )
    matches = _as_of_join(materialize(probes), intervals, period_days)
    best_match = F.max(struct("n_labels", "n_segments", *VERDICT_COLUMNS)).alias(
        "entry"
    )

    keyed_captures = captures.drop(*VERDICT_COLUMNS).select(
        visit_key, struct("*").alias("capture")
    )
    joined_df = join_lookup(
        keyed_captures, matches.groupBy("visit").agg(best_match), ["visit"], stored=True
    )
    blocked = coalesce("entry.blocked", lit(False)).alias("blocked")
    return joined_df.select(
        "capture.*", blocked, *(f"entry.{name}" for name in VERDICT_COLUMNS[1:])
    )


def _as_of_join(probes: DataFrame, intervals: DataFrame, period_days: int) -> DataFrame:
    """Join each probe to each list's latest interval as of the fetch time, if it is still valid.

    Probes and intervals are unioned and sorted by time within each partition rather than joined
    pairwise, so the cost per rule is the sum of its captures and entries, not their product.
    """
    replicated_df = materialize(_replicate_intervals(intervals, probes, period_days))
    window_keys = ["list_name", *_PARTITION_KEYS]
    interval_starts = replicated_df.select(
        *window_keys,
        col("valid_from").alias("at"),
        struct(*VERDICT_COLUMNS).alias("entry"),
    )
    list_partitions = replicated_df.select(window_keys).distinct()
    probes_per_list = probes.join(list_partitions, _PARTITION_KEYS).withColumnRenamed(
        "fetched_at", "at"
    )
    window = Window.partitionBy(window_keys).orderBy("at", isnotnull("visit"))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        interval_starts.unionByName(probes_per_list, allowMissingColumns=True)
        .withColumn("entry", last("entry", ignorenulls=True).over(running_window))
        .select("visit", "at", "n_labels", "n_segments", "entry.*")
        .filter(f"visit IS NOT NULL AND {_overlap_condition('at', 'at')}")
    )


def _replicate_intervals(
    intervals: DataFrame, probes: DataFrame, period_days: int
) -> DataFrame:
    """Replicate each interval to every period and salt bucket whose probes it could match."""
    partition_ranges = probes.groupBy(_PARTITION_KEYS).agg(
        F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")
    )
    partition_ranges = materialize(
        partition_ranges.join(intervals.select("rule").distinct(), "rule")
    )
    rule_ranges = partition_ranges.groupBy("rule").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    overlapping_df = join_lookup(intervals, rule_ranges, ["rule"], stored=True).filter(
        _overlap_condition("first", "last")
    )
    overlap_bounds = greatest("valid_from", "first"), least("valid_to", "last")
    periods = explode(
        sequence(*(_period_index(bound, period_days) for bound in overlap_bounds))
    ).alias("period")
    replicated_df = overlapping_df.select(*VERDICT_COLUMNS, periods).join(
        partition_ranges, ["rule", "period"]
    )
    return replicated_df.filter(_overlap_condition("first", "last")).drop(
        "first", "last"
    )


def _overlap_condition(start_col: str, end_col: str) -> str:
    return f"valid_from <= {end_col} AND (valid_to IS NULL OR valid_to > {start_col})"


def _explode_candidate_rules(
    visits: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each visit into the rules that could match it, up to the lists' maximum depth."""
    is_numeric_host = "forall(labels, label -> label RLIKE '^[0-9]+$')"
    suffix_lengths = f"sequence(1, least(size(labels), {max_labels}))"
    host_depths = explode(
        expr(f"if({is_numeric_host}, array(size(labels)), {suffix_lengths})")
    )
    path_depths = explode(expr(f"sequence(0, least(size(segments), {max_segments}))"))
    rule = _format_rule(
        F.slice("labels", -col("n_labels"), "n_labels"),
        F.slice("segments", 1, "n_segments"),
    )
    candidates = visits.withColumn("n_labels", host_depths).withColumn(
        "n_segments", path_depths
    )
    return candidates.select(
        "visit", "fetched_at", "n_labels", "n_segments", rule.alias("rule")
    )


def _parse_url(column: str) -> tuple[Column, Column]:
    """Parse a URL into its host ``labels`` and path ``segments``."""
    host = btrim(lower(regexp_extract(column, _URL_PATTERN, 1)), lit("*."))
    path = regexp_extract(column, _URL_PATTERN, 2)
    return (
        array_remove(split(host, r"\."), "").alias("labels"),
        array_remove(split(path, "/"), "").alias("segments"),
    )


def _format_rule(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _period_index(column: Column | str, period_days: int) -> Column:
    return floor(unix_seconds(column) / (period_days * 86_400))
