"""A probabilistic suffix tree (Ron, Singer and Tishby, 1996), stored as one DataFrame per level.

Level n holds the (n + 1)-grams. Each n-gram is both a stored next ``symbol`` for its ``prefix``
context and a context for the next level. A context's parent is its suffix, formed by dropping the
oldest symbol. The ``key`` of a unigram is the symbol itself; longer n-grams use a hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, ln

from ranlens.llm.arrays import GOLDEN_RATIO_64, mix64
from ranlens.workspace import materialize

# End-of-text symbol, which also serves as the context for the first word of a text.
END = 0

# Absolute discount subtracted from each stored count and assigned to the parent distribution.
DISCOUNT = 0.75


def compute_ngram_keys(prefixes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Compute each n-gram's key from its prefix key and last symbol."""
    return mix64(
        mix64(prefixes.view(np.uint64) + GOLDEN_RATIO_64) + symbols.view(np.uint64)
    ).view(np.int64)


def iter_ngram_keys(
    symbols: np.ndarray, max_order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to ``max_order``, yield the keys of the n-grams ending at each position and a
    mask of those within a single text. ``symbols`` must consist of complete texts.
    """
    keys = symbols
    within_text = np.ones(len(symbols), bool)
    yield keys, within_text
    continues_text = np.roll(symbols, 1) != END
    for _ in range(1, max_order):
        keys = compute_ngram_keys(np.roll(keys, 1), symbols)
        yield keys, within_text
        within_text = np.roll(within_text, 1) & continues_text


class SuffixTree:
    """Smoothed next-symbol distributions of the contexts that differ from their parents.

    ``root`` holds the ``count`` and probability (``chance``) of each ``symbol``. Each higher level
    in ``levels`` holds the ``key``, ``prefix``, ``symbol`` and ``count`` of its n-grams.

    Stored symbols get discounted probabilities; other symbols share the remaining mass by backing
    off to the parent. A context is ``retained`` if its count times its KL divergence from the
    parent exceeds ``divergence`` nats per stored symbol, or if it has a retained child.
    """

    def __init__(self, root: DataFrame, levels: Sequence[DataFrame], divergence: float):
        self._levels = [
            root.selectExpr("*", "symbol AS key", "0L AS prefix", "0L AS suffix")
        ]
        for ngrams in levels:
            self._levels.append(
                materialize(_smooth_probabilities(ngrams, self._levels[-1]))
            )
        self.retained: list[DataFrame] = []
        required_parents = self._levels[0].select("prefix").limit(0)
        for ngrams in self._levels[:0:-1]:
            required_flags = required_parents.withColumn("needed", lit(True))
            context_stats = _compute_context_stats(ngrams).join(
                required_flags, "prefix", "left"
            )
            retained_contexts = materialize(
                context_stats.filter(f"needed OR total * nats > {divergence} * stored")
            )
            self.retained.insert(0, retained_contexts)
            required_parents = retained_contexts.selectExpr(
                "parent AS prefix"
            ).distinct()

    def gains(self) -> DataFrame:
        """Return each n-gram's ``key`` and ``count``, and its contribution to the log10 probability
        of its last symbol (``own_gain``) and of the next symbol (``next_gain``).

        The gains sum to the log10 probability ratio of the longest retained context to the root.
        """
        gain_dfs = [
            self._levels[0]
            .selectExpr("key", "count", "0D AS own", "0D AS next")
            .limit(0)
        ]
        for ngrams, contexts in zip(self._levels[1:], self.retained):
            retained_ngrams = ngrams.join(contexts.select("prefix", "escape"), "prefix")
            gain_dfs += [
                retained_ngrams.selectExpr(
                    "key", "count", "log10(chance / inherited / escape)", "0D"
                ),
                contexts.selectExpr("prefix", "total", "0D", "log10(escape)"),
            ]
        return (reduce(DataFrame.union, gain_dfs).groupBy("key", "count")).agg(
            F.sum("own").alias("own_gain"), F.sum("next").alias("next_gain")
        )


def _smooth_probabilities(ngrams: DataFrame, lower_order: DataFrame) -> DataFrame:
    """Add each n-gram's smoothed (``chance``) and parent-context (``inherited``) probabilities."""
    totals = lower_order.selectExpr(
        "key AS prefix", "count AS total", "suffix AS parent"
    )
    contexts = (
        ngrams.groupBy("prefix").agg(count("*").alias("stored")).join(totals, "prefix")
    )
    parent_probs = lower_order.selectExpr(
        "prefix AS parent", "symbol", "key AS suffix", "chance AS inherited"
    )
    return (
        ngrams.join(contexts, "prefix").join(parent_probs, ["parent", "symbol"])
    ).selectExpr(
        "*",
        f"(count - {DISCOUNT}D + {DISCOUNT}D * stored * inherited) / total AS chance",
    )


def _compute_context_stats(ngrams: DataFrame) -> DataFrame:
    """Compute each context's backoff weight (``escape``) and KL divergence (``nats``)."""
    sums = ngrams.groupBy("prefix", "parent", "total", "stored").agg(
        expr("sum(count) AS covered"),
        expr("greatest(1 - sum(inherited), 1e-12) AS others_in_parent"),
        expr("sum(chance * ln(chance / inherited)) AS nats"),
    )
    backoff_weight = expr(
        f"{DISCOUNT}D * stored / total + (1 - covered / total) / others_in_parent"
    )
    kl_divergence = col("nats") + backoff_weight * col("others_in_parent") * ln(
        backoff_weight
    )
    return sums.withColumns({"escape": backoff_weight, "nats": kl_divergence}).drop(
        "covered", "others_in_parent"
    )
