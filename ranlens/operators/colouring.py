"""Distributed graph colouring in which no two members of a group share a colour.

Conflicts are given as groups, not pairs, so a group of n members needs n rows instead of n^2.
In each iteration, every unresolved node proposes a colour and keeps it if it has the highest
priority for that colour in all its groups (after Luby, 1986). Priorities are hashes, so the result
is deterministic, and each iteration resolves a constant fraction of the nodes on average.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from ranlens.workspace import materialize, materialize_measuring

_WORD_BITS = 64


def recolour(nodes: DataFrame, memberships: DataFrame, num_colours: int) -> DataFrame:
    """Assign each ``node`` a ``colour`` below ``num_colours``, unique within each ``group``.

    A node gets its preferred colour (``wish``) unless it is out of range or assigned to another
    member of one of its groups. The colour is null only if the other members use every colour.
    """
    mask_cols = [f"taken_{index}" for index in range(-(-num_colours // _WORD_BITS))]
    memberships = materialize(memberships.distinct())
    group_counts = memberships.groupBy("node").agg(F.count("*").alias("groups"))
    pending = nodes.join(group_counts, "node", "left").selectExpr(
        "node",
        "wish",
        "coalesce(groups, 0) AS groups",
        *(f"0L AS {name}" for name in mask_cols),
    )
    assignments = []
    for iteration in count():
        proposals = materialize(
            pending.withColumn(
                "colour", _propose_colour(mask_cols, num_colours, iteration)
            )
        )
        result, metrics = materialize_measuring(
            _resolve_conflicts(proposals, memberships, iteration),
            losers=count_if(~col("settled")),
        )
        assignments.append(result.filter("settled").select("node", "colour"))
        if not metrics["losers"]:
            return reduce(DataFrame.unionByName, assignments)
        pending = _mark_used_colours(
            result.filter("NOT settled"), assignments[-1], memberships, mask_cols
        )


def _propose_colour(mask_cols: list[str], num_colours: int, iteration: int) -> Column:
    """Return the preferred colour if free, else a pseudorandom free colour, else null."""

    def is_free(colour: str) -> str:
        mask = f"array({', '.join(mask_cols)})[CAST({colour} DIV {_WORD_BITS} AS INT)]"
        return f"getbit({mask}, {colour} % {_WORD_BITS}) = 0"

    free_colours = f"filter(sequence(0, {num_colours - 1}), c -> {is_free('c')})"
    fallback = f"array_min(transform({free_colours}, c -> struct(xxhash64(node, {iteration}, c), c AS colour)))"
    is_preferred_free = f"wish BETWEEN 0 AND {num_colours - 1} AND {is_free('wish')}"
    return expr(f"if({is_preferred_free}, wish, {fallback}.colour)")


def _resolve_conflicts(
    proposals: DataFrame, memberships: DataFrame, iteration: int
) -> DataFrame:
    """Flag resolved nodes as ``settled``, giving preferred colours priority over fallbacks."""
    priority = expr(f"struct(NOT colour <=> wish, xxhash64({iteration}, node), node)")
    win_counts = (
        memberships.join(proposals.filter("colour IS NOT NULL"), "node")
        .groupBy("group", "colour")
        .agg(F.min(priority)["node"].alias("node"))
        .groupBy("node")
        .agg(F.count("*").alias("wins"))
    )
    return proposals.join(win_counts, "node", "left").selectExpr(
        "* EXCEPT (wins)", "colour IS NULL OR coalesce(wins, 0) = groups AS settled"
    )


def _mark_used_colours(
    pending: DataFrame,
    assigned: DataFrame,
    memberships: DataFrame,
    mask_cols: list[str],
) -> DataFrame:
    """Add newly assigned colours to the bitmasks of pending nodes in the same groups."""
    colour_bit = f"shiftleft(1L, colour % {_WORD_BITS})"
    group_masks = (
        memberships.join(assigned, "node")
        .groupBy("group")
        .agg(
            *(
                expr(
                    f"bit_or(if(colour DIV {_WORD_BITS} = {index}, {colour_bit}, 0L)) AS new_{name}"
                )
                for index, name in enumerate(mask_cols)
            )
        )
    )
    return (
        pending.join(memberships, "node")
        .join(group_masks, "group", "left")
        .groupBy("node", "wish", "groups")
        .agg(
            *(
                expr(f"bit_or({name} | coalesce(new_{name}, 0)) AS {name}")
                for name in mask_cols
            )
        )
    )
