"""Exact top-k inner product search over a table of M-trees."""

import itertools
import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    arrow_udf,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from trajkit.llm.mtree import ENTRY_SCHEMA, MTree, build_tree
from trajkit.llm.root_page import ASSIGNMENT_SCHEMA, RootPage
from trajkit.llm.steps import repartition_round_robin, settle
from trajkit.llm.vectors import to_padded_matrix, is_finite
from trajkit.operators.relational import repartition_by_keys
from trajkit.sources.scratch import release_materialized
from trajkit.sources.tables import create_small_dataframe

VECTORS_PER_TREE = 16_384
QUERIES_PER_BLOCK = 16_384
# Limits the size of the root page and of every table broadcast in this module, as each has one row per region.
MAX_REGIONS = 1024
SAMPLES_PER_REGION = 16

_REGION_SCHEMA = "region int, first_tree int, trees int"
_MATCH_SCHEMA = "query_id long, vec_id long, score long"


def quantise_vector(vector: Column | str, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite component."""
    return when(
        is_finite(vector),
        transform(vector, lambda value: floor(value.cast("double") * scale)),
    )


def _deduplicate_valid_vectors(df: DataFrame, id_col: str) -> DataFrame:
    """Drop rows with a null id, vector or component, and keep the lexicographically smallest vector for each id."""
    typed_df = df.select(col(id_col).cast("long"), col("vector").cast("array<long>"))
    valid_df = typed_df.filter(col(id_col).isNotNull() & is_finite("vector"))
    return valid_df.groupBy(id_col).agg(F.min("vector").alias("vector"))


def _assign_tree(id_col: str) -> Column:
    """Assign each row to one of its region's trees by hashing ``id_col``."""
    return (col("first_tree") + pmod(xxhash64(id_col), "trees")).cast("int")


def _fit_root(vectors: DataFrame, vectors_per_tree: int, max_regions: int) -> RootPage:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, value: acc + value.cast("double") * value
    )
    count, dim, max_squared_norm = vectors.select(
        F.count("*"), F.max(size("vector")), F.max(squared_norm)
    ).first()
    num_regions = min(math.ceil(count / vectors_per_tree), max_regions)
    sample_size = SAMPLES_PER_REGION * num_regions
    id_hash = xxhash64("vec_id")
    sample = (
        vectors.filter(pmod(id_hash, lit(max(count, 1))) < 2 * sample_size)
        .orderBy(id_hash)
        .limit(sample_size)
    )
    return RootPage.fit(
        to_padded_matrix(sample.toArrow()["vector"], dim or 0),
        math.sqrt(max_squared_norm or 0),
        num_regions,
    )


@dataclass(frozen=True)
class MTreeIndex:
    """A distributed M-tree index: all tree ``entries``, the tree range of each of the ``regions``, and a ``root`` page.

    Each vector is assigned to the region with the nearest centre, then to one of that region's trees by hashing its id.
    The number of trees scales with the region's size, so trees stay small even when many vectors are similar.
    """

    entries: DataFrame
    regions: DataFrame
    root: RootPage

    @classmethod
    def build(
        cls,
        df: DataFrame,
        page_size: int = 128,
        vectors_per_tree: int = VECTORS_PER_TREE,
        max_regions: int = MAX_REGIONS,
    ) -> "MTreeIndex":
        """Build an index of the integer ``vector`` column, keyed by ``vec_id``.

        Centres are fitted on ``SAMPLES_PER_REGION`` vectors per region, and radii are computed from all vectors. Rows
        with a null id, vector or component are dropped. Rows are deduplicated by id, and other columns are ignored.
        """
        if page_size < 4:
            raise ValueError("A page must have room for four entries.")

        def build_tree_entries(group: pa.Table) -> pa.Table:
            entries = build_tree(group.select(["vec_id", "vector"]), page_size)
            return entries.append_column(
                "tree", pa.repeat(group["tree"][0], len(entries))
            ).append_column("region", pa.repeat(group["region"][0], len(entries)))

        vectors = settle(_deduplicate_valid_vectors(df, "vec_id"))
        root = _fit_root(vectors, vectors_per_tree, max_regions)
        assigned = vectors.withColumn(
            "place", arrow_udf(root.places, ASSIGNMENT_SCHEMA)("vector")
        )
        assigned = settle(assigned.select("vec_id", "vector", "place.*"))
        num_trees = ceil(F.count("*") / vectors_per_tree).alias("trees")
        region_stats = sorted(
            assigned.groupBy("region")
            .agg(num_trees, F.max("distance").alias("radius"))
            .collect()
        )
        tree_offsets = itertools.accumulate(
            (row.trees for row in region_stats), initial=0
        )
        region_rows = [
            row.asDict() | {"first_tree": offset}
            for row, offset in zip(region_stats, tree_offsets)
        ]
        regions = create_small_dataframe(df.sparkSession, region_rows, _REGION_SCHEMA)
        partitioned = repartition_round_robin(
            assigned.join(broadcast(regions), "region").withColumn(
                "tree", _assign_tree("vec_id")
            ),
            "tree",
        )
        entries = settle(
            partitioned.groupBy("tree").applyInArrow(
                build_tree_entries, f"{ENTRY_SCHEMA}, tree int, region int"
            )
        )
        release_materialized(vectors, assigned)
        return cls(
            entries,
            regions,
            root.covering({row.region: row.radius for row in region_stats}),
        )

    def _visit(
        self, probes: DataFrame, k: int, skip_own: bool, queries_per_block: int
    ) -> DataFrame:
        """Run each row's query against its ``targets``, a subset of the ``trees`` in its ``region``.

        A task holds one tree and one block of queries at a time, so each tree is replicated once per query block.
        """

        def search_tree(entries: pa.Table, query_block: pa.Table) -> pa.Table:
            if len(entries) and len(query_block):
                return MTree(entries).search(query_block, k, skip_own)
            return pa.schema(
                dict.fromkeys(["query_id", "vec_id", "score"], pa.int64())
            ).empty_table()

        num_blocks = ceil(
            F.sum(size("targets") / col("trees")) / queries_per_block
        ).alias("blocks")
        active_regions = (
            probes.groupBy("region")
            .agg(num_blocks)
            .filter(col("blocks") > 0)
            .toArrow()
            .to_pylist()
        )
        block_counts = broadcast(
            create_small_dataframe(
                probes.sparkSession, active_regions, "region int, blocks int"
            )
        )
        block_ids = explode(sequence(lit(0), col("blocks") - 1))
        entries = (
            self.entries.join(block_counts, "region")
            .withColumn("block", block_ids)
            .drop("region", "blocks")
        )
        query_block_id = pmod(F.hash("query_id"), "blocks").alias("block")
        queries = probes.join(block_counts, "region").select(
            "query_id",
            "vector",
            "floor",
            query_block_id,
            explode("targets").alias("tree"),
        )
        entry_groups, query_groups = (
            repartition_by_keys(df, "tree", "block").groupBy("tree", "block")
            for df in (entries, queries)
        )
        return entry_groups.cogroup(query_groups).applyInArrow(
            search_tree, _MATCH_SCHEMA
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own: bool = False,
        queries_per_block: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` of each query's top ``k`` inner products.

        Each query first searches one tree in its nearest region. The k-th score found there is a lower bound for the
        full search, which prunes every region whose covering radius rules out such a score.

        Ties are broken by the smaller ``vec_id``, and a query with fewer than ``k`` candidates returns all of them.
        ``skip_own`` excludes the vector with the query's id. Shorter vectors are zero-padded. Queries are validated and
        deduplicated like indexed rows. The result is empty if either side is empty. Raises an error if scores could
        overflow a long.
        """
        if k < 1:
            raise ValueError("At least one result must be asked for.")

        def search_targets(routed_queries: DataFrame, targets: Column) -> DataFrame:
            probes = routed_queries.join(broadcast(self.regions), "region").withColumn(
                "targets", targets
            )
            return self._visit(probes, k, skip_own, queries_per_block)

        valid_queries = settle(
            _deduplicate_valid_vectors(queries, "query_id").withColumn(
                "home", arrow_udf(self.root.homes, "int")("vector")
            )
        )
        initial_queries = valid_queries.withColumns(
            {"region": col("home"), "floor": lit(None).cast("long")}
        )
        initial_matches = settle(
            search_targets(initial_queries, array(_assign_tree("query_id")))
        )

        lower_bounds = initial_matches.groupBy("query_id").agg(
            when(F.count("*") == k, F.min("score")).alias("floor")
        )
        candidate_regions = arrow_udf(self.root.within_reach, "array<int>")(
            "vector", "floor"
        )
        bounded_queries = settle(
            valid_queries.join(lower_bounds, "query_id", "left").withColumn(
                "reached", candidate_regions
            )
        )
        release_materialized(valid_queries)
        all_trees = sequence("first_tree", col("first_tree") + col("trees") - 1)
        searched_tree = when(
            col("region") == col("home"), _assign_tree("query_id")
        ).otherwise(-1)
        remaining_matches = search_targets(
            bounded_queries.withColumn("region", explode("reached")),
            array_remove(all_trees, searched_tree),
        )
        # Spark also applies the rank limit before the shuffle.
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return (
            initial_matches.union(remaining_matches)
            .select("query_id", rank.alias("rank"), "vec_id", "score")
            .filter(col("rank") <= k)
        )
