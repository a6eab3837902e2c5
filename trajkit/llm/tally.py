"""Count keys across all blocks of a corpus, then send per-key statistics back to the blocks that contain them.

Most bigrams in a corpus occur only once, so one row per key would make the shuffles many times larger than the text.
Instead, each block emits its distinct keys in a few packed lists. This also avoids skew: a hot key that appears in a
third of the corpus is one entry per block, like any other key.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from trajkit.llm.arrays import pack, pack_counts
from trajkit.llm.routing import (
    RESPONSE_SCHEMA,
    KEY_BATCH_SCHEMA,
    SENDER_FIELDS,
    Delivery,
    ShardRouter,
    sum_counts_by_key,
    build_responses,
    build_sender_index,
)
from trajkit.llm.steps import (
    repartition_round_robin,
    flat_map_rows,
    settle,
    flat_map_with_messages,
)

_SHARD_SUMS_SCHEMA = f"shard int, singles long, different long, total long, keys binary, counts binary, {SENDER_FIELDS}"


def _sum_shard(lists: pa.Table) -> pa.Table:
    """Sum a shard's counts by key, assign each distinct key a slot, and record the slots of each sender's keys."""
    keys, (counts,), slots = sum_counts_by_key(lists)
    # All keys with a count of 0 share slot 0, and all keys with a count of 1 share slot 1.
    is_repeated = counts > 1
    slots = np.where(is_repeated, np.cumsum(is_repeated) + 1, counts).astype(np.int32)[
        slots
    ]
    row = {
        "shard": lists["shard"][0],
        "singles": int((counts == 1).sum()),
        "different": int((counts > 0).sum()),
        "total": int(counts.sum()),
        "keys": pack(keys[:, is_repeated]),
        "counts": pack_counts(counts[is_repeated]),
    }
    return pa.Table.from_pylist([row | build_sender_index(lists, slots)])


@dataclass(frozen=True)
class Tally:
    """Materialized key counts, one row per shard. ``keys`` and ``counts`` hold keys with count > 1, in hash order."""

    sums: DataFrame
    delivery: Delivery

    @classmethod
    def of(cls, blocks: DataFrame, router: ShardRouter, count_fn: Callable) -> "Tally":
        """Count the keys in ``blocks``.

        ``count_fn`` maps a block's row to its distinct keys (an array with one row per key component) and their counts.
        """
        key_batches = flat_map_rows(
            blocks,
            lambda row: router.key_lists(row["block"].as_py(), *count_fn(row)),
            KEY_BATCH_SCHEMA,
        )
        delivery = Delivery.of(key_batches, router)
        sums = (
            repartition_round_robin(delivery.lists, "shard")
            .groupBy("shard")
            .applyInArrow(_sum_shard, _SHARD_SUMS_SCHEMA)
        )
        return cls(settle(sums, "none"), delivery)

    @property
    def stored(self) -> list[DataFrame]:
        return [self.sums, *self.delivery.relays]

    def totals(self) -> tuple[int, int, int]:
        """Return the number of singleton keys, the number of keys with a nonzero count, and the sum of all counts."""
        return self.sums.select(
            *(zeroifnull(F.sum(name)) for name in ("singles", "different", "total"))
        ).first()

    def answers(
        self, shard_stats: DataFrame, stats_fn: Callable[[pa.StructScalar], np.ndarray]
    ) -> DataFrame:
        """Return integer statistics (``answers``) for each key that a block sent, addressed to that block (``to``).

        ``stats_fn`` maps a shard's row of ``shard_stats`` to an integer matrix: one row for keys with a count of 0, one
        for keys with a count of 1, and one for each of the shard's remaining keys.
        """

        def respond(request: pa.StructScalar, stats: pa.Table) -> Iterator[dict]:
            return build_responses(request, stats_fn(stats.to_struct_array()[0]))

        requests = self.sums.select("shard", "senders", "slots")
        return self.delivery.returned(
            flat_map_with_messages(
                requests, "shard", shard_stats, "shard", respond, RESPONSE_SCHEMA
            )
        )
