"""Near-duplicate embedding detection: retrieve candidates from binary-code hash tables, then rerank by exact cosine.

Pairs are never materialised as rows. Each task compares the members of a size-bounded tile of one bucket and emits
each member's link count, plus just enough edges to preserve connectivity. A pair that collides in several tables is
assigned to the first, so it is counted once without tracking the pairs already seen.

A dense cluster (``crowd``) of similar vectors would collide in many tables. Vectors near a centre taken from a large
bucket are therefore compared only with non-members in the hash tables, and with each other once, exactly, in dedicated
tiles. Those within half the threshold angle of the centre form the cluster's ``core``. They are guaranteed to match
each other, so they are linked without comparison.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_prepend,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    nullif,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from trajkit.llm.arrays import sizes_to_offsets, sizes_to_group_ids, run_boundaries
from trajkit.llm.binary_codes import BinaryCoder, normalize_rows
from trajkit.llm.components import connected_components, local_connected_components
from trajkit.llm.steps import settle
from trajkit.llm.vectors import to_list_array, to_padded_matrix, is_finite
from trajkit.operators.relational import repartition_by_keys
from trajkit.operators.skew import broadcast_or_salted_join
from trajkit.sources.tables import create_small_dataframe

SAMPLE_ROWS = 20_000
ROWS_PER_CHUNK = 512

_BUCKET_KEYS = ["table", "key"]
_MATCH_SCHEMA = "id long, links long, root long"
_ROWS_PER_SLICE = 2048
# Clusters beyond this limit hold too small a share of the rows to cause stragglers, so they use regular tiles.
_MAX_DENSE_CLUSTERS = 1024
_NO_GROUP = -1
# Virtual hash table in which a vector's key is its dense cluster id.
_DENSE_CLUSTER_TABLE = -1
# A single-chunk tile compares all pairs. A two-chunk tile compares only pairs from opposite sides.
_ONLY_SIDE, _LEFT_SIDE, _RIGHT_SIDE = 0, -1, 1


def _fit_coder(
    distinct_df: DataFrame, threshold: float, recall: float, sample_rows: int, seed: int
) -> BinaryCoder:
    n_rows, dim = distinct_df.select(count("*"), F.max(size("vector"))).first()
    sampled_df = distinct_df.filter(
        pmod(xxhash64("id", lit(seed)), lit(n_rows)) < sample_rows
    )
    sample = sampled_df.orderBy("id").limit(sample_rows).toArrow()["vector"]
    # Scale the key length with the row count so that a bucket holds about two unrelated vectors at any data size.
    key_bits = max(8, math.ceil(math.log2(n_rows)) - 1)
    return BinaryCoder.fit(
        normalize_rows(to_padded_matrix(sample, max(dim, 2))),
        key_bits,
        threshold,
        recall,
        seed,
    )


def _with_codes(distinct_df: DataFrame, coder: BinaryCoder) -> DataFrame:
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_SLICE):
                codes = coder.codes(
                    normalize_rows(
                        to_padded_matrix(
                            batch.slice(start, _ROWS_PER_SLICE), len(coder.centre)
                        )
                    )
                )
                fields = to_list_array(coder.keys(codes)), to_list_array(
                    coder.sketches(codes)
                )
                yield pa.StructArray.from_arrays(fields, ["keys", "sketch"])

    code = arrow_udf(encode, "keys array<long>, sketch array<long>")("vector")
    return distinct_df.withColumn("code", code).select(*distinct_df.columns, "code.*")


def _with_dense_clusters(
    encoded_df: DataFrame, dim: int, threshold: float, least_size: int
) -> DataFrame:
    """Add the dense cluster ids ``crowd`` and ``core``. Centres come from the largest buckets of the first hash table."""
    buckets = encoded_df.groupBy(col("keys")[0]).agg(
        count("*").alias("size"), F.min("id").alias("id")
    )
    large_buckets = buckets.filter(col("size") > least_size).orderBy(desc("size"), "id")
    if not (centre_ids := [row.id for row in large_buckets.take(_MAX_DENSE_CLUSTERS)]):
        return encoded_df.withColumns({"crowd": lit(_NO_GROUP), "core": lit(_NO_GROUP)})
    centres = normalize_rows(
        to_padded_matrix(
            encoded_df.filter(col("id").isin(centre_ids))
            .toArrow()
            .sort_by("id")["vector"],
            dim,
        )
    )
    min_cosines = {"crowd": threshold**2, "core": math.sqrt((1 + threshold) / 2) + 1e-9}

    def assign_clusters(vectors: pa.Array) -> pa.Array:
        cosines = normalize_rows(to_padded_matrix(vectors, dim)) @ centres.T
        first_match = (cosines >= min_cosines["crowd"]).argmax(axis=1).astype(np.int32)
        centre_cosines = cosines[np.arange(len(first_match)), first_match]
        labels = [
            np.where(centre_cosines >= min_cosine, first_match, _NO_GROUP)
            for min_cosine in min_cosines.values()
        ]
        return pa.StructArray.from_arrays(labels, list(min_cosines))

    clustered_df = encoded_df.withColumn(
        "groups", arrow_udf(assign_clusters, "crowd int, core int")("vector")
    )
    return settle(clustered_df.select(*encoded_df.columns, "groups.*"))


def _resolved_group() -> Column:
    """Return the group whose internal pairs are skipped in the current ``table`` because they are resolved elsewhere."""
    return (
        when(col("table") == _DENSE_CLUSTER_TABLE, col("core"))
        .otherwise(col("crowd"))
        .alias("settled")
    )


def _count_core_links(encoded_df: DataFrame) -> DataFrame:
    """Count each member's links to the rest of its core. At most ``_MAX_DENSE_CLUSTERS`` cores are broadcast."""
    members = encoded_df.filter(col("core") != _NO_GROUP)
    cores = members.groupBy("core").agg(
        F.sum("copies").alias("size"), F.min("id").alias("root")
    )
    return members.join(broadcast(cores), "core").selectExpr(
        "id", "size - copies AS links", "root"
    )


def _find_skewed_buckets(entries: DataFrame, rows_per_chunk: int) -> DataFrame:
    """Return the buckets with more than ``rows_per_chunk`` entries.

    ``main`` is the largest resolved group, ``open_chunks`` the chunk count for members outside it, and ``chunks`` the
    total chunk count.
    """
    group_size = when(col("settled") != _NO_GROUP, struct("count", "settled"))
    sizes = (
        entries.groupBy(*_BUCKET_KEYS, "settled")
        .count()
        .groupBy(*_BUCKET_KEYS)
        .agg(F.sum("count"), F.max(group_size))
    )
    skewed = sizes.toDF(*_BUCKET_KEYS, "size", "main").filter(
        col("size") > rows_per_chunk
    )
    open_chunks = ceil((col("size") - zeroifnull("main.count")) / rows_per_chunk)
    chunks = open_chunks + ceil(zeroifnull("main.count") / rows_per_chunk)
    return skewed.select(*_BUCKET_KEYS, "main.settled", open_chunks, chunks).toDF(
        *_BUCKET_KEYS, "main", "open_chunks", "chunks"
    )


def _build_tiles(encoded_df: DataFrame, rows_per_chunk: int) -> DataFrame:
    """Return each tile's ``table`` and ``members``. A skewed bucket gets one tile per unresolved pair of chunks."""
    keys = posexplode(array_prepend("keys", col("crowd").cast("long"))).alias(
        *_BUCKET_KEYS
    )
    entries = (
        encoded_df.select("*", keys)
        .filter(col("key") != _NO_GROUP)
        .withColumn("table", col("table") - 1)
    )
    entries = entries.select("id", "sketch", *_BUCKET_KEYS, _resolved_group())
    skewed = settle(_find_skewed_buckets(entries, rows_per_chunk))
    entries = broadcast_or_salted_join(
        entries, skewed, _BUCKET_KEYS, ["id"], "left", lit(64)
    ).fillna(1, ["open_chunks", "chunks"])
    is_main = col("settled") == col("main")
    open_chunks = col("open_chunks")
    chunks = col("chunks")
    id_hash = xxhash64("id")
    other_chunk = col("other")
    own_chunk = when(
        is_main, open_chunks + pmod(id_hash, chunks - open_chunks)
    ).otherwise(pmod(id_hash, open_chunks))
    n_replicas = nullif(when(is_main, open_chunks).otherwise(chunks), lit(0))
    side = (
        when(own_chunk < other_chunk, _LEFT_SIDE)
        .when(own_chunk > other_chunk, _RIGHT_SIDE)
        .otherwise(_ONLY_SIDE)
    )
    replicated = entries.withColumn(
        "other", explode(sequence(lit(0), n_replicas - 1))
    ).select(
        *_BUCKET_KEYS,
        least(own_chunk, other_chunk).alias("left"),
        greatest(own_chunk, other_chunk).alias("right"),
        struct("settled", "id", side.alias("side"), "sketch").alias("member"),
    )
    tile_keys = [*_BUCKET_KEYS, "left", "right"]
    members = sort_array(collect_list("member")).alias("members")
    min_group = array_min("members.settled")
    max_group = array_max("members.settled")
    has_unresolved_pairs = (size("members") > 1) & (
        (min_group == _NO_GROUP) | (min_group < max_group)
    )
    return (
        repartition_by_keys(replicated, *tile_keys)
        .groupBy(*tile_keys)
        .agg(members)
        .filter(has_unresolved_pairs)
    )


def _find_candidates(tiles: DataFrame, radius: int) -> DataFrame:
    """Return ``tile``, ``table``, ``id`` and ``side`` for members with a neighbour within the Hamming radius.

    Every member of a dense cluster tile is a candidate.
    """

    def filter_by_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten()
            sizes = batch["members"].value_lengths().to_numpy()
            sketches = to_padded_matrix(members.field("sketch")).view(np.uint64)
            side = members.field("side").to_numpy()
            tile_ids = sizes_to_group_ids(sizes)
            group_ids = members.field("settled").to_numpy()
            is_candidate = batch["table"].to_numpy()[tile_ids] == _DENSE_CLUSTER_TABLE
            # Members are sorted by resolved group, so each member's comparisons start after its own group.
            bounds = run_boundaries(tile_ids, group_ids)
            end = sizes_to_offsets(sizes)[1:][tile_ids]
            start = np.where(
                group_ids == _NO_GROUP,
                np.arange(len(members)) + 1,
                np.repeat(bounds[1:], np.diff(bounds)),
            )
            # Vectorised across tiles: each iteration compares every active member with its next potential neighbour.
            active, step = np.flatnonzero(~is_candidate), 0
            while len(active := active[start[active] + step < end[active]]):
                pairs = np.array([active, start[active] + step])
                step = step + 1
                pairs = pairs[
                    :, (side[pairs].sum(axis=0) == 0) & ~is_candidate[pairs].all(axis=0)
                ]
                is_candidate[
                    pairs[
                        :,
                        np.bitwise_count(sketches[pairs[0]] ^ sketches[pairs[1]]).sum(
                            axis=1
                        )
                        <= radius,
                    ]
                ] = True
            candidates = pa.StructArray.from_arrays(
                members.flatten()[1:3], ["id", "side"]
            ).filter(is_candidate)
            offsets = sizes_to_offsets(
                np.bincount(tile_ids[is_candidate], minlength=len(batch))
            ).astype(np.int32)
            filtered = pa.record_batch(
                {
                    "table": batch["table"],
                    "members": pa.ListArray.from_arrays(offsets, candidates),
                }
            )
            yield filtered.filter(np.diff(offsets) > 0)

    filtered_tiles = tiles.select("table", "members").mapInArrow(
        filter_by_sketch, "table int, members array<struct<id: long, side: int>>"
    )
    # Deduplicate tiles with identical members, since all their pairs are assigned to the earliest table.
    distinct_tiles = filtered_tiles.groupBy(
        "members", col("table") == _DENSE_CLUSTER_TABLE
    ).agg(F.min("table").alias("table"))
    return distinct_tiles.select(
        xxhash64("members").alias("tile"), "table", inline("members")
    )


def _rerank_tile(members: pa.StructArray, threshold: float) -> pa.RecordBatch:
    ids, side, group_ids, copies = (
        members.field(name).to_numpy() for name in ("id", "side", "settled", "copies")
    )
    pair_mask = np.triu(
        (side[:, None] == -side)
        & ((group_ids[:, None] != group_ids) | (group_ids == _NO_GROUP)),
        1,
    )
    for earlier_keys in to_padded_matrix(members.field("earlier_keys")).T:
        if pair_mask.any():
            pair_mask &= earlier_keys[:, None] != earlier_keys
    if pair_mask.any():
        unit_vectors = normalize_rows(to_padded_matrix(members.field("vector")))
        pair_mask &= unit_vectors @ unit_vectors.T >= threshold
    n_links = (pair_mask | pair_mask.T) @ copies
    root = local_connected_components(*np.nonzero(pair_mask), len(ids))
    return pa.record_batch({"id": ids, "links": n_links, "root": ids[root]}).filter(
        n_links > 0
    )


def _rerank(
    candidates: DataFrame, encoded_df: DataFrame, threshold: float
) -> DataFrame:
    """Verify candidates by exact cosine. Return the ``links`` count and local component ``root`` per tile and matched ``id``."""

    def rerank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.concat_batches(
                [
                    _rerank_tile(members.values, threshold)
                    for members in batch["members"]
                ]
            )

    earlier_keys = F.slice("keys", 1, greatest("table", lit(0))).alias("earlier_keys")
    member = struct("id", "side", _resolved_group(), "copies", earlier_keys, "vector")
    joined = candidates.join(encoded_df, "id").select(
        "table", "tile", member.alias("member")
    )
    tiles = repartition_by_keys(joined, "table", "tile").groupBy("table", "tile")
    return tiles.agg(collect_list("member").alias("members")).mapInArrow(
        rerank_partition, _MATCH_SCHEMA
    )


def group_similar_embeddings(
    df: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.97,
    sample_rows: int = SAMPLE_ROWS,
    rows_per_chunk: int = ROWS_PER_CHUNK,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` (the smallest id in its component) and ``kept``
    (whether the row has that id).

    Two ``embedding`` values are linked if they are retrieved as candidates and their double-precision cosine
    similarity is at least ``threshold``. The codes are trained on at most ``sample_rows`` vectors, but all vectors are
    indexed and no bucket is truncated. The number of hash tables is chosen to achieve ``recall`` for pairs exactly at
    the threshold. Exact duplicates are always linked and are indexed once. Each task compares about twice
    ``rows_per_chunk`` vectors at a time.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, have no links. Shorter vectors are
    zero-padded. Rows with a null id are dropped. Duplicate rows count once, and if an id has several valid vectors,
    the lexicographically smallest is used. Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall must lie between 0 and 1.")
    is_valid = is_finite("embedding") & exists("embedding", lambda value: value != 0)
    input_df = df.select(
        col("vec_id").cast("long"), when(is_valid, col("embedding")).alias("vector")
    )
    vectors = (
        input_df.dropna(subset="vec_id")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    # Use two hashes so that collisions are negligible even with trillions of vectors.
    digest = struct(
        xxhash64("vector").alias("first"), xxhash64(lit(1), "vector").alias("second")
    )
    vectors = settle(
        vectors.withColumn("digest", when(col("vector").isNotNull(), digest))
    )
    dedup_aggs = (
        F.min("vec_id").alias("id"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
    )
    distinct_df = settle(
        vectors.dropna(subset="digest").groupBy("digest").agg(*dedup_aggs)
    )

    matches = create_small_dataframe(df.sparkSession, [], _MATCH_SCHEMA)
    if not distinct_df.isEmpty():
        coder = _fit_coder(distinct_df, threshold, recall, sample_rows, seed)
        encoded_df = settle(_with_codes(distinct_df.drop("digest"), coder))
        encoded_df = _with_dense_clusters(
            encoded_df, len(coder.centre), threshold, least_size=rows_per_chunk // 4
        )
        candidates = _find_candidates(
            _build_tiles(encoded_df, rows_per_chunk), coder.sketch_radius
        )
        matches = settle(
            _rerank(candidates, encoded_df, threshold).union(
                _count_core_links(encoded_df)
            )
        )
    components = connected_components(matches.select("id", "root")).withColumnRenamed(
        "node", "id"
    )
    link_counts = (
        matches.groupBy("id").agg(F.sum("links").alias("links")).join(components, "id")
    )
    n_links = (zeroifnull("links") + col("copies") - 1).alias("n_links")
    min_id = coalesce("component", "id").alias("least")
    duplicates = settle(
        distinct_df.join(link_counts, "id", "left")
        .select("digest", n_links, min_id)
        .filter(col("n_links") > 0)
    )
    component_id = coalesce("least", "vec_id")
    return broadcast_or_salted_join(
        vectors.drop("vector"), duplicates, ["digest"], ["vec_id"], "left", lit(96)
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )
