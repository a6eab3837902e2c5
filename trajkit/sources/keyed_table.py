"""A persistent Parquet table that supports merging batches by key."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from trajkit.sources.files import HadoopFileSystem, glob_escape
from trajkit.sources.tables import read_parquet

MAX_PARTS = 12

_READABLE_VERSIONS = 10
_SIZE_RATIO = 4


class KeyedTable:
    """A merge-on-read table, stored as parts that ``combine`` reduces to one row per key.

    ``combine`` must give the same result on all rows at once as on the partial results of any partitioning of them.
    A merge writes its reduced batch as a new part and then commits a version file listing the current parts, so its
    cost scales with the batch size. Files are immutable, so an interrupted merge leaves the previous version readable.
    When there are more than ``max_parts`` parts, the newest are compacted together, stopping at the first part that
    is several times larger than their total. This keeps write amplification low.

    Assumes a single writer at a time. A writer deletes only the parts that it wrote itself, once they have been
    unreferenced for ten versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        max_parts: int = MAX_PARTS,
    ):
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._root = root
        self._schema = schema
        self._keys = keys
        self._combine = combine
        self._max_parts = max_parts
        self._last_used: dict[str, int] = {}

    def _state(self) -> dict:
        version_files = self._files.glob(f"{glob_escape(self._root)}/version-*.json")
        return (
            self._files.read_json(version_files[-1])
            if version_files
            else {"version": 0, "last_batch": -1, "parts": []}
        )

    def _rows_of(self, parts: list[dict]) -> DataFrame:
        return read_parquet(
            self._spark,
            self._schema,
            [f"{self._root}/{part['folder']}" for part in parts],
        )

    def _write(self, df: DataFrame) -> dict:
        part_dir = f"data-{uuid.uuid4().hex}"
        part_path = self._files.claim(f"{self._root}/{part_dir}")
        # Sort by key so that key lookups can skip data using Parquet statistics.
        self._combine(df).sortWithinPartitions(*self._keys).write.parquet(
            part_path, mode="append"
        )
        self._last_used[part_dir] = -_READABLE_VERSIONS
        return {"folder": part_dir, "bytes": self._files.size(part_path)}

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the latest committed version, applying ``key_filter`` before the shuffle that combines the parts."""
        parts = self._state()["parts"]
        df = key_filter(self._rows_of(parts))
        return self._combine(df) if len(parts) > 1 else df

    def merge(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Merge a batch into the table.

        Pass increasing ``batch_id`` values if ``combine`` is not idempotent (a sum, for example), so that batches
        that were already merged are skipped.
        """
        state = self._state()
        if batch_id is not None and batch_id <= state["last_batch"]:
            # Consume the batch anyway: a streaming query only commits its state once the batch has been read.
            batch_df.write.format("noop").mode("append").save()
            return
        state["parts"] = self._compacted([*state["parts"], self._write(batch_df)])
        state["version"] += 1
        if batch_id is not None:
            state["last_batch"] = batch_id
        self._files.write_json(
            f"{self._root}/version-{state['version']:010d}.json", state
        )
        self._clear_unused(state)

    def _compacted(self, parts: list[dict]) -> list[dict]:
        if len(parts) <= self._max_parts:
            return parts
        start = len(parts) - 2
        while start and parts[start - 1]["bytes"] < _SIZE_RATIO * sum(
            part["bytes"] for part in parts[start:]
        ):
            start -= 1
        return [*parts[:start], self._write(self._rows_of(parts[start:]))]

    def _clear_unused(self, state: dict) -> None:
        active_dirs = {part["folder"] for part in state["parts"]}
        for part_dir, version in list(self._last_used.items()):
            if part_dir in active_dirs:
                self._last_used[part_dir] = state["version"]
            elif version <= state["version"] - _READABLE_VERSIONS:
                self._files.release(f"{self._root}/{part_dir}")
                del self._last_used[part_dir]
