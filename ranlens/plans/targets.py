"""Output paths for the plans."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ranlens.workspace import new_folder


def get_output_folder(spark: SparkSession, target: str | None, plan_name: str) -> str:
    """Return a plan-specific subfolder of ``target``, to avoid overwriting other data there."""
    return f"{target or new_folder(spark, 'plan')}/{plan_name}"
