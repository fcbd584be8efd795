"""Log-structured tables that append each batch as a layer, so write cost scales with batch size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from takerate import files
from takerate.sources.tables import empty_table

FAN_IN = 8
LAYER_MARKER_PREFIX = "_layer_"


class LayeredTable:
    """A table of Parquet layers with LSM-style tiered compaction.

    Every eighth batch is compacted with the previous seven, every eighth resulting layer with the
    previous seven at its level, and so on. A row is rewritten once per level, and a million batches
    leave fewer than fifty directories. A layer is committed once its marker file exists, and only
    ever overwrites a layer that was already compacted. Concurrent writers are not supported.

    Readers must deduplicate to the latest version of each row. ``compact`` may drop superseded
    versions during compaction. Layers are sorted by ``order`` so that filters on those columns can
    skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        order: Sequence[str],
        compact: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._order = order
        self._compact = compact

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return self._position()[1]

    def has(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        return self.last_batch() >= batch_id

    def read(self) -> DataFrame:
        """Read all active layers."""
        return self._read(self._layers(self._position()[0]))

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append a batch, unless it or a later one has already been committed."""
        n_batches, last_batch_id = self._position()
        if batch_id <= last_batch_id:
            return
        current_layers = self._layers(n_batches)
        next_layers = self._layers(n_batches + 1)
        rows_to_compact = self._read(current_layers - next_layers)
        rows = rows.to(rows_to_compact.schema)
        if current_layers - next_layers:
            rows = self._compact(rows.union(rows_to_compact)).orderBy(*self._order)
        else:
            rows = rows.sortWithinPartitions(*self._order)
        (layer_dir,) = next_layers - current_layers
        rows.write.mode("overwrite").parquet(layer_dir)
        files.touch(
            self.spark, f"{layer_dir}/{LAYER_MARKER_PREFIX}{n_batches + 1}_{batch_id}"
        )

    def _position(self) -> tuple[int, int]:
        """Return the number of committed batches and the latest batch ID."""
        markers = files.list_nested_markers(self.spark, self.path, LAYER_MARKER_PREFIX)
        return max(
            (tuple(map(int, marker.split("_"))) for marker in markers), default=(0, -1)
        )

    def _layers(self, n_batches: int) -> set[str]:
        layer_dirs, level = set(), 0
        while n_batches:
            n_batches, n_layers = divmod(n_batches, FAN_IN)
            layer_dirs |= {
                f"{self.path}/level-{level}-{slot}" for slot in range(n_layers)
            }
            level += 1
        return layer_dirs

    def _read(self, layer_dirs: set[str]) -> DataFrame:
        if not layer_dirs:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*sorted(layer_dirs))
