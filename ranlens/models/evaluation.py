"""Evaluate a model against a naive baseline on held-out rows."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from ranlens.sources.filesystem import HadoopPath

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """Model and baseline errors for the metric ``measure``; both are ``None`` if ``rows`` is 0."""

    measure: str
    rows: int
    error: float | None
    baseline_error: float | None

    @classmethod
    def of(
        cls, holdout_df: DataFrame, measure: str, error: Column, baseline_error: Column
    ) -> Evaluation:
        return cls(measure, *holdout_df.agg(count("*"), error, baseline_error).first())

    def report(self, spark: SparkSession, output_dir: str) -> None:
        """Log the evaluation and write it to ``evaluation.json`` in ``output_dir``."""
        log.info("%s", self)
        HadoopPath(spark, f"{output_dir}/evaluation.json").write_text(
            json.dumps(asdict(self))
        )

    def __str__(self) -> str:
        if not self.rows:
            return "no held-out rows"
        return (
            f"{self.measure} on {self.rows} held-out rows: "
            f"{self.error:.2f} (baseline {self.baseline_error:.2f})"
        )
