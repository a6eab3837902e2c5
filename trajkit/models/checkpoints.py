"""Step-numbered checkpoints for a training loop."""

import uuid
from collections import deque

from pyspark.sql import SparkSession

from trajkit.sources.files import HadoopFileSystem, glob_escape

_STATE_FILE = "state.json"


def _parse_step(folder: str) -> int:
    return int(folder.rpartition("-")[2])


class CheckpointManager:
    """Manages ``checkpoint-<step>`` folders under ``out_dir``. A checkpoint is complete once its state file exists.

    Only the latest ``keep`` checkpoints of a fit are retained. Older ones written by this instance are deleted. Those
    written before a resume are moved to ``_replaced`` instead, because output from earlier runs is never deleted.
    """

    def __init__(self, spark: SparkSession, out_dir: str, keep: int = 5):
        if keep < 1:
            raise ValueError("At least one checkpoint must be kept.")
        self._files = HadoopFileSystem(spark)
        self._out_dir = out_dir
        self._keep = keep
        self._fit_id = uuid.uuid4().hex
        self._inherited: deque[str] = deque()
        self._own: deque[str] = deque()

    def _complete(self) -> list[str]:
        state_files = self._files.glob(
            f"{glob_escape(self._out_dir)}/checkpoint-*/{_STATE_FILE}"
        )
        return sorted(
            (path.removesuffix(f"/{_STATE_FILE}") for path in state_files),
            key=_parse_step,
        )

    def resume(self, folder: str) -> dict:
        """Resume the fit that wrote this checkpoint and return its state."""
        state = self.state(folder)
        self._fit_id = state.get("fit_id", self._fit_id)
        prior_checkpoints = (
            path for path in self._complete() if _parse_step(path) <= state["step"]
        )
        self._inherited = deque(
            path
            for path in prior_checkpoints
            if self.state(path).get("fit_id") == self._fit_id
        )
        return state

    def begin(self, step: int) -> str:
        """Return a new folder in which to save the model for ``step``."""
        return self._files.claim(
            self._files.vacate(f"{self._out_dir}/checkpoint-{step}")
        )

    def finish(self, folder: str, state: dict) -> None:
        """Commit a checkpoint by writing its ``state``, then evict the oldest checkpoints beyond the retention limit."""
        self._files.write_json(
            f"{folder}/{_STATE_FILE}",
            {"step": _parse_step(folder), "fit_id": self._fit_id, **state},
        )
        self._own.append(folder)
        while self._inherited and len(self._inherited) + len(self._own) > self._keep:
            self._files.vacate(self._inherited.popleft())
        if len(self._own) > self._keep:
            self._files.release(self._own.popleft())

    def state(self, folder: str) -> dict:
        """Read a checkpoint's saved state, including its ``step``."""
        return self._files.read_json(f"{folder}/{_STATE_FILE}")

    def latest(self) -> str | None:
        """Return the complete checkpoint with the highest step, or None if there is none."""
        return max(self._complete(), key=_parse_step, default=None)
