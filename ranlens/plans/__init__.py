"""Built-in analysis plans.

Each plan takes a SparkSession and a directory of input tables and returns a DataFrame. Plans that
write output use ``<target>/<plan name>``, or a temporary directory under ``spark.checkpoint.dir``
if no ``target`` is given. The ``sql`` directory contains the equivalent plain SQL queries.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ranlens.plans import (
    cells,
    events,
    grid_tables,
    inputs,
    kpis,
    maps,
    models,
    planning,
    streams,
)

_PLAN_MODULES = (
    kpis,
    events,
    inputs,
    grid_tables,
    maps,
    cells,
    planning,
    models,
    streams,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plan functions, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
