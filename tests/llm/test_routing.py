from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from trajkit.llm.arrays import unpack_counts
from trajkit.llm.routing import ShardRouter, sum_counts_by_key
from trajkit.llm.tally import Tally


@pytest.mark.parametrize("shards", [8, 50, 512])
def test_messages_per_hop_scale_linearly_with_shard_count(shards):
    """Every sender has a key for every shard, so direct routing would need a quadratic number of messages."""
    router = ShardRouter(shards, fan_out=8)
    keys = np.arange(shards, dtype=np.uint64)[None]
    state = {sender << 33: (keys, np.ones(shards, int)) for sender in range(shards)}
    for hop in range(len(router.widths)):
        received = defaultdict(list)
        for sender, keys_and_counts in state.items():
            messages = list(router.key_lists(sender, *keys_and_counts, hop))
            assert len(messages) <= 8
            for row in messages:
                received[row["shard"]].append(row)
        assert sum(map(len, received.values())) <= 8 * shards
        assert max(map(len, received.values())) <= 3 * 8
        state = {
            shard: sum_counts_by_key(pa.Table.from_pylist(messages))[:2]
            for shard, messages in received.items()
        }
    assert {
        shard: (shard_keys.item(), total.item())
        for shard, (shard_keys, total) in state.items()
    } == {shard: (shard, shards) for shard in range(shards)}


def test_blocks_receive_global_key_counts_through_two_relays(spark, cluster_like):
    rng = np.random.default_rng(0)
    router = ShardRouter(shards=19, fan_out=3)
    blocks = {block: [7, *rng.integers(0, 90, block).tolist()] for block in range(25)}
    totals = Counter(key for keys in blocks.values() for key in keys)

    def count_keys(row):
        keys, counts = np.unique(row["keys"].as_py(), return_counts=True)
        return keys.astype(np.uint64)[None], counts

    tally = Tally.of(
        spark.createDataFrame(list(blocks.items()), "block long, keys array<long>"),
        router,
        count_keys,
    )
    assert len(tally.delivery.relays) == 2
    assert tally.totals() == (
        list(totals.values()).count(1),
        len(totals),
        totals.total(),
    )
    counts_df = tally.sums.select("shard", "counts")
    responses = tally.answers(
        counts_df,
        lambda shard: np.append([0, 1], unpack_counts(shard["counts"]))[:, None],
    ).toArrow()
    for block, keys in blocks.items():
        requested_keys = np.unique(keys).astype(np.uint64)
        (received_counts,) = router.in_key_order(
            responses.filter(pc.field("to") == block), requested_keys[None]
        )
        assert received_counts.tolist() == [totals[key] for key in requested_keys]


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="fan-out"):
        ShardRouter(shards=5, fan_out=1)
