"""A merge-on-read table to which each micro-batch adds only its own rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ranlens.sources.filesystem import HadoopPath
from ranlens.sources.tables import empty_table, overwrite_table


@dataclass(frozen=True)
class LayeredTable:
    """A table that stores changes as layers and uses ``merge`` to combine their rows.

    Compaction is tiered: the layers mirror the digits of the batch count in base ``fan_in``, and
    ``fan_in`` layers at one level compact into one at the next. Each row is therefore rewritten
    O(log n) times, and reads scan few layers. Only the batch count is committed, and a new layer
    never overwrites one it supersedes, so a crash leaves the table at a batch boundary.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    fan_in: int = 8

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.merge(self._rows(self._layers(self._batches())))

    def add(self, changes_df: DataFrame, batch_id: int) -> bool:
        """Commit the changes of zero-based ``batch_id``. Return False if already committed."""
        batch_count = self._batches()
        if batch_id == batch_count - 1:
            return False
        if batch_id != batch_count:
            raise ValueError(
                f"{self.path} holds {batch_count} batches; it is another checkpoint's."
            )
        layers_before = self._layers(batch_id)
        layers_after = self._layers(batch_id + 1)
        (new_layer,), to_compact = (
            layers_after - layers_before,
            layers_before - layers_after,
        )
        layer_df = (
            self.merge(changes_df.unionByName(self._rows(to_compact)))
            if to_compact
            else changes_df
        )
        overwrite_table(layer_df, new_layer)
        self._counter().write_text(str(batch_id + 1))
        return True

    def _layers(self, batch_count: int) -> set[str]:
        return {
            f"{self.path}/layer-{level}-{index}"
            for level in range(batch_count.bit_length())
            for index in range(batch_count // self.fan_in**level % self.fan_in)
        }

    def _rows(self, layers: set[str]) -> DataFrame:
        if not layers:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*sorted(layers))

    def _batches(self) -> int:
        return int(self._counter().read_text(otherwise="0"))

    def _counter(self) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/_batches")
