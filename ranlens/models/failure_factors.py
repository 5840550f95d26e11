"""Estimate the effects of procedure, core node, tracking area and hour on the log-odds of failure.

The model is a logistic regression with a unit ridge penalty on every effect except the intercept.
Events are pre-aggregated by all four factors into two weighted rows per combination, so each
iteration scales with the number of combinations rather than the number of events.

MLlib holds its coefficients on the driver, so it fits only the most frequent terms. If corrupt node
or area names add more terms, the fit is refined using DataFrames, which scale to any cardinality.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    log1p,
    signum,
    zeroifnull,
)

from ranlens.operators.lookup import join_lookup
from ranlens.signalling.events import is_attributed, is_success
from ranlens.workspace import IterationState, keeping_only_result, materialize_measuring

FACTORS = ("event_name", "mme_info", "tac", "local_hour")

# A term is a factor and one of its values, written "factor=value".
_INTERCEPT = "intercept="
_TERM_POSITIONS = range(len(FACTORS) + 1)

MAX_COMMON_TERMS = 100_000

# Refinement stops once a full pass reduces the loss by less than this fraction.
_TOLERANCE = 1e-4


def fit_failure_effects(
    events: DataFrame, common_terms: int = MAX_COMMON_TERMS
) -> DataFrame:
    """Return event and failure counts and the fitted ``effect`` per ``factor`` and ``factor_value``.

    Every value is fitted; ``common_terms`` only limits how many are held on the driver.
    """
    terms_sql = ", ".join(f"concat('{factor}=', {factor})" for factor in FACTORS)
    combinations, totals = materialize_measuring(
        events.filter(is_attributed())
        .groupBy(*FACTORS)
        .agg(count("*").alias("event_count"), count_if(~is_success()).alias("failures"))
        .selectExpr(f"array({terms_sql}) AS terms", "event_count", "failures"),
        events=expr("coalesce(sum(event_count), 0)"),
        failures=expr("coalesce(sum(failures), 0)"),
    )
    effects = _fit_common_terms(combinations, common_terms, **totals)
    effects_df = events.sparkSession.createDataFrame(
        pa.table({"term": list(effects), "effect": list(effects.values())})
    )
    combinations = combinations.withColumn("terms", array_append("terms", _INTERCEPT))
    if len(effects) > common_terms:
        effects_df = _refine_effects(combinations, effects_df)
    return (
        combinations.withColumn("term", explode("terms"))
        .groupBy("term")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.sum("failures").alias("failures"),
        )
        .join(effects_df, "term", "full")
        .fillna(0)
        .selectExpr(
            "substring_index(term, '=', 1) AS factor",
            "substring(term, instr(term, '=') + 1) AS factor_value",
            "* EXCEPT (term)",
        )
    )


def _fit_common_terms(
    combinations: DataFrame, most: int, events: int, failures: int
) -> dict[str, float]:
    """Fit the intercept and the effects of the top ``most`` terms, ranked by combination count."""
    if failures in (0, events):
        # With only one class, effects are unidentifiable and the intercept has no finite optimum.
        return {_INTERCEPT: math.log((failures + 0.5) / (events - failures + 0.5))}
    encoder = CountVectorizer(inputCol="terms", outputCol="features", vocabSize=most)
    encoder = encoder.fit(combinations)
    training_df = encoder.transform(combinations).selectExpr(
        "features",
        "stack(2, 1, failures, 0, event_count - failures) AS (label, weight)",
    )
    # Spark averages the loss over the events, so divide the penalty by the event count too.
    model = LogisticRegression(
        weightCol="weight", regParam=1 / events, standardization=False, maxIter=500
    ).fit(training_df.filter("weight > 0"))
    coefficients = model.coefficients.toArray().tolist()
    return {_INTERCEPT: model.intercept, **dict(zip(encoder.vocabulary, coefficients))}


@keeping_only_result
def _refine_effects(combinations: DataFrame, effects: DataFrame) -> DataFrame:
    """Refine the ``effect`` of every ``term`` by block coordinate descent with Newton steps.

    Each event has only one value per factor, so all values of a factor can be updated in parallel.
    """
    fit_state = IterationState()
    step_state = IterationState()
    df = combinations
    for position in _TERM_POSITIONS:
        df, _ = fit_state.store(_with_effects(df, position, effects))
    loss_reduction, loss = math.inf, 0.0
    while loss_reduction > _TOLERANCE * loss:
        loss_reduction = 0.0
        for position in _TERM_POSITIONS:
            steps, metrics = step_state.store(
                _compute_newton_steps(df, position),
                gain=F.sum("gain"),
                loss=F.sum("loss"),
            )
            df, _ = fit_state.store(_with_effects(df, position, steps))
            loss_reduction = loss_reduction + metrics["gain"]
            loss = metrics["loss"]
    stack_args = ", ".join(
        f"terms[{position}], effect_{position}" for position in _TERM_POSITIONS
    )
    return df.selectExpr(
        f"stack({len(_TERM_POSITIONS)}, {stack_args}) AS (term, effect)"
    ).distinct()


def _with_effects(df: DataFrame, position: int, effects: DataFrame) -> DataFrame:
    keyed_df = df.withColumn("term", col("terms")[position])
    joined_df = join_lookup(
        keyed_df, effects.select("term", "effect"), ["term"], stored=True
    )
    return joined_df.withColumn(f"effect_{position}", zeroifnull("effect")).drop(
        "term", "effect"
    )


def _compute_newton_steps(df: DataFrame, position: int) -> DataFrame:
    """Return the ``loss``, updated ``effect`` and expected ``gain`` for each ``term`` of a factor.

    A Newton step s is damped to log(1 + s). The curvature of the logistic loss grows by at most a
    factor of e per unit, so the damped step never overshoots the optimum.
    """
    log_odds = expr(" + ".join(f"effect_{i}" for i in _TERM_POSITIONS))
    probability = 1 / (1 + exp(-log_odds))
    events = col("event_count")
    failures = col("failures")
    term_stats = df.groupBy(col("terms")[position].alias("term")).agg(
        F.max(f"effect_{position}").alias("effect"),
        F.sum(events * log1p(exp(log_odds)) - failures * log_odds).alias("loss"),
        F.sum(events * probability - failures).alias("slope"),
        F.sum(events * probability * (1 - probability)).alias("curvature"),
    )
    penalty = (col("term") != _INTERCEPT).cast("int")
    gradient = col("slope") + penalty * col("effect")
    step = signum(gradient) * log1p(F.abs(gradient) / (col("curvature") + penalty))
    return term_stats.select(
        "term",
        "loss",
        (col("effect") - step).alias("effect"),
        (gradient * step / 2).alias("gain"),
    )
