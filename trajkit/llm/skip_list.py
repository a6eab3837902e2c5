"""An indexable skip list (Pugh, 1990) over the units of a text, with each level (lane) stored as a few arrays.

Every link stores the number of units, code points and bytes it spans. A search by rank advances along the top level as
far as it can without exceeding the rank, drops down a level, and repeats. The accumulated widths give the start offset
of the unit.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Each node is promoted to the next level with probability 1 / _PROMOTION_FACTOR.
_PROMOTION_FACTOR = 16


@dataclass(frozen=True)
class Lane:
    """One skip list level: each node's link ``widths`` (one array per measure) and its index in the level ``below``."""

    widths: Sequence[np.ndarray]
    below: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.widths[0])

    def express_lane(self, rng: np.random.Generator) -> "Lane":
        is_promoted = (
            rng.integers(_PROMOTION_FACTOR, size=len(self), dtype=np.uint8) == 0
        )
        is_promoted[0] = True
        nodes = np.flatnonzero(is_promoted)
        return Lane(
            [np.add.reduceat(widths, nodes, dtype=np.uint32) for widths in self.widths],
            nodes,
        )


@dataclass(frozen=True)
class SkipList:
    """An indexable skip list. ``lanes`` is ordered from the bottom level, which has one node per unit, to the top."""

    lanes: Sequence[Lane]

    @classmethod
    def build(
        cls, code_points: np.ndarray, n_bytes: np.ndarray, seed: int = 0
    ) -> "SkipList":
        """Build a skip list from per-unit widths. The seed affects the level structure but not query results."""
        rng = np.random.default_rng(seed)
        lanes = [Lane([np.ones(len(n_bytes), np.uint8), code_points, n_bytes])]
        while len(lanes[-1]) > _PROMOTION_FACTOR:
            lanes.append(lanes[-1].express_lane(rng))
        return cls(lanes)

    def seek(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of code points and bytes in the first ``rank`` units, vectorized over ``ranks``."""
        offsets, nodes = np.zeros((3, len(ranks)), np.int64), np.zeros(
            len(ranks), np.int64
        )
        for lane in reversed(self.lanes):
            active = np.arange(len(ranks))
            while len(active := active[nodes[active] < len(lane)]):
                active = active[
                    offsets[0, active] + lane.widths[0][nodes[active]] <= ranks[active]
                ]
                offsets[:, active] += np.array(
                    [widths[nodes[active]] for widths in lane.widths]
                )
                nodes[active] += 1
            if lane.below is not None:
                # A search that has passed the last link is at the end of every level.
                nodes = np.append(lane.below, len(self.lanes[0]))[
                    np.minimum(nodes, len(lane))
                ]
        return offsets[1], offsets[2]
