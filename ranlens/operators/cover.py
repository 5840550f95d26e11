"""Greedy maximum coverage for candidates that each overlap few others."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, inline, struct


def greedy_cover(covers: DataFrame, picks: int, overlapping: int) -> DataFrame:
    """Pick candidates one by one, each with the greatest weight of items not covered yet.

    ``covers`` has a row for each ``candidate`` and ``item`` it covers, with the item's positive
    ``weight``; a candidate covers a bounded number of items and shares any with at most
    ``overlapping`` candidates, itself included. Ties take the smallest candidate.

    All picks but the last lower the gain of at most ``(picks - 1) * overlapping`` candidates. Among
    one more than that many best candidates, one therefore keeps its gain and beats all the rest.
    The cluster ranks the candidates once, and only that shortlist is played through.
    """

    def play(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        uncovered = pd.concat(frames) if frames else pd.DataFrame()
        for pick in range(1, picks + 1):
            if uncovered.empty:
                return
            best = uncovered.groupby("candidate")["weight"].sum().idxmax()
            taken = uncovered[uncovered["candidate"] == best]
            uncovered = uncovered[~uncovered["item"].isin(taken["item"])]
            yield pd.DataFrame(
                [(pick, best, taken["weight"].sum(), len(taken))],
                columns=["pick", "candidate", "gain", "items"],
            )

    shortlist = (
        covers.groupBy("candidate")
        .agg(
            F.sum("weight").alias("gain"),
            collect_list(struct("item", "weight")).alias("all"),
        )
        .orderBy(desc("gain"), "candidate")
        .limit((picks - 1) * overlapping + 1)
    )
    return (
        shortlist.select("candidate", inline("all"))
        .coalesce(1)
        .mapInPandas(play, "pick int, candidate bigint, gain bigint, items bigint")
    )
