"""Route packed key batches to the shards that own them, and route the responses back, with a bounded fan-out.

If every sender wrote to every shard, the number of batches would grow quadratically with the corpus, and each would
shrink to a single key. Instead, a sender partitions its keys into at most ``fan_out`` shard ranges. A batch for a range
with several shards goes to a relay, which aggregates the batches of several senders and partitions the result again.
The number of batches per hop is thus linear in the corpus size, and a hot key arrives a bounded number of times.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trajkit.llm.arrays import (
    groups,
    sizes_to_offsets,
    pack,
    pack_counts,
    splitmix64_mix,
    unpack,
    unpack_counts,
)
from trajkit.llm.steps import (
    repartition_round_robin,
    flat_map_rows,
    settle,
    flat_map_with_messages,
)

# Three hops reach sixteen million shards.
FAN_OUT = 256
KEY_BATCH_SCHEMA = "shard int, sender long, size int, keys binary, counts binary"
RESPONSE_SCHEMA = "to long, shard int, answers binary"
SENDER_FIELDS = "senders array<long>, slots array<binary>"

_RELAY_SCHEMA = f"shard int, size long, keys binary, counts binary, {SENDER_FIELDS}"


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash for each column of 64-bit key parts. A single-part key is used as its own hash."""
    hashes = keys[0]
    for part in keys[1:]:
        hashes = splitmix64_mix(splitmix64_mix(hashes) + part)
    return hashes


def _unpack_row_keys(row: pa.StructScalar) -> np.ndarray:
    return unpack(row["keys"], np.uint64).reshape(-1, row["size"].as_py())


def _unpack_row_counts(row: pa.StructScalar) -> np.ndarray:
    return unpack_counts(row["counts"]).reshape(-1, row["size"].as_py())


def sum_counts_by_key(lists: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys in hash order, their summed counts, and each input key's slot (index) in the result."""
    rows = lists.to_struct_array()
    keys = np.hstack(list(map(_unpack_row_keys, rows)))
    counts = np.hstack(list(map(_unpack_row_counts, rows)))
    _, first_indices, slots = np.unique(
        _hash_keys(keys), return_index=True, return_inverse=True
    )
    return (
        keys[:, first_indices],
        np.array([np.bincount(slots, weights) for weights in counts], np.int64),
        slots,
    )


def build_sender_index(lists: pa.Table, slots: np.ndarray) -> dict:
    """Return the sender ids and per-sender slots that a receiver needs to respond to these key batches."""
    bounds = pairwise(sizes_to_offsets(lists["size"].to_numpy()))
    return {
        "senders": lists["sender"].to_numpy(),
        "slots": [pack_counts(slots[start:end]) for start, end in bounds],
    }


def build_responses(
    receiver: pa.StructScalar, values_by_slot: np.ndarray
) -> Iterator[dict]:
    """Yield one response per sender, containing the rows of ``values_by_slot`` for the keys it sent."""
    for sender, slots in zip(receiver["senders"].values, receiver["slots"].values):
        yield {
            "to": sender,
            "shard": receiver["shard"],
            "answers": pack_counts(values_by_slot[unpack_counts(slots)]),
        }


@dataclass(frozen=True)
class ShardRouter:
    """Routes keys to a fixed number of ``shards``. Keys, counts and responses are arrays with one column per key."""

    shards: int
    fan_out: int = FAN_OUT

    def __post_init__(self):
        if self.fan_out < 2:
            raise ValueError("The fan-out must be at least 2.")

    @property
    def widths(self) -> list[int]:
        """The number of shards per range at each hop. The last width is always 1."""
        num_hops = next(n for n in count(1) if self.fan_out**n >= self.shards)
        branching_factor = next(n for n in count(1) if n**num_hops >= self.shards)
        return [
            branching_factor**remaining_hops
            for remaining_hops in reversed(range(num_hops))
        ]

    def _ranges_of(self, keys: np.ndarray, hop: int) -> np.ndarray:
        shard_ids = _hash_keys(keys) % np.uint64(self.shards)
        return (shard_ids // np.uint64(self.widths[hop])).astype(
            np.min_scalar_type(self.shards)
        )

    def key_lists(
        self, sender: int, keys: np.ndarray, counts: np.ndarray, hop: int = 0
    ) -> Iterator[dict]:
        """Yield a key batch per non-empty shard range. Senders are spread over a range's relays, one per shard."""
        width = self.widths[hop]
        relay_offset = (
            sender if hop else int(splitmix64_mix(np.array([sender], np.uint64))[0])
        ) % width
        for range_id, indices in groups(self._ranges_of(keys, hop)):
            payload = {
                "size": len(indices),
                "keys": pack(keys[:, indices]),
                "counts": pack_counts(counts[..., indices]),
            }
            yield {
                "shard": range_id * width + relay_offset,
                "sender": sender,
                **payload,
            }

    def in_key_order(
        self, answers: pa.Table, keys: np.ndarray, hop: int = 0
    ) -> np.ndarray:
        """Unpack the responses to one sender's ``key_lists`` and reorder them to match ``keys``."""
        values = np.concatenate(
            [unpack_counts(packed) for packed in answers.sort_by("shard")["answers"]]
        )
        ordered = np.empty((len(values) // keys.shape[1], keys.shape[1]), values.dtype)
        ordered[:, np.argsort(self._ranges_of(keys, hop), kind="stable")] = (
            values.reshape(keys.shape[1], -1).T
        )
        return ordered


def _aggregate_relay(lists: pa.Table) -> pa.Table:
    keys, counts, slots = sum_counts_by_key(lists)
    aggregated = {
        "shard": lists["shard"][0],
        "size": keys.shape[1],
        "keys": pack(keys),
        "counts": pack_counts(counts),
    }
    return pa.Table.from_pylist([aggregated | build_sender_index(lists, slots)])


def _forward_requests(
    routes: ShardRouter, hop: int, relay: pa.StructScalar
) -> Iterator[dict]:
    return routes.key_lists(
        relay["shard"].as_py(), _unpack_row_keys(relay), _unpack_row_counts(relay), hop
    )


def _forward_responses(
    routes: ShardRouter, hop: int, relay: pa.StructScalar, answers: pa.Table
) -> Iterator[dict]:
    return build_responses(
        relay, routes.in_key_order(answers, _unpack_row_keys(relay), hop).T
    )


@dataclass(frozen=True)
class Delivery:
    """Key batches at their destination shards (``lists``) and the materialized ``relays`` of each intermediate hop."""

    routes: ShardRouter
    relays: list[DataFrame]
    lists: DataFrame

    @classmethod
    def of(cls, lists: DataFrame, routes: ShardRouter) -> "Delivery":
        """Route the batches produced by ``key_lists`` to their destination shards."""
        relays = []
        for hop in range(1, len(routes.widths)):
            relays.append(
                settle(
                    repartition_round_robin(lists, "shard")
                    .groupBy("shard")
                    .applyInArrow(_aggregate_relay, _RELAY_SCHEMA),
                    "none",
                )
            )
            lists = flat_map_rows(
                relays[-1].drop("senders", "slots"),
                partial(_forward_requests, routes, hop),
                KEY_BATCH_SCHEMA,
            )
        return cls(routes, relays, lists)

    def returned(self, answers: DataFrame) -> DataFrame:
        """Route the shards' responses back through the relays, so that ``to`` identifies the original sender."""
        for hop, relay_df in reversed(list(enumerate(self.relays, 1))):
            responses_df = answers.withColumn("to", answers["to"].cast("int"))
            forward_fn = partial(_forward_responses, self.routes, hop)
            answers = flat_map_with_messages(
                relay_df.drop("counts"),
                "shard",
                responses_df,
                "to",
                forward_fn,
                RESPONSE_SCHEMA,
            )
        return answers
