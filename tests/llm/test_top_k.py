import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tests.llm.corpus import run_corpus_sql, with_conflicting_columns
from trajkit.llm import queries, queries_sql
from trajkit.llm.mtree import MTree, build_tree
from trajkit.llm.root_page import RootPage
from trajkit.llm.top_k import MTreeIndex, quantise_vector


def reference_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


def search_single_tree(matrix, query_ids, page_size):
    tree = MTree(
        build_tree(
            pa.table({"vec_id": range(len(matrix)), "vector": matrix.tolist()}),
            page_size,
        )
    )
    query_columns = {
        "query_id": query_ids,
        "vector": matrix[query_ids].tolist(),
        "floor": pa.nulls(len(query_ids), pa.int64()),
    }
    actual = [
        tuple(row.values())
        for row in tree.search(pa.table(query_columns), 5, skip_own=True).to_pylist()
    ]
    expected = reference_top_k(dict(enumerate(matrix.tolist())), query_ids, 5)
    assert sorted(actual) == sorted(
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    )
    return tree


def test_query_matches_sql(spark, sample_dir):
    assert_same_rows(
        queries.exact_top_k(spark, sample_dir),
        run_corpus_sql(queries_sql.EXACT_TOP_K, sample_dir),
    )


@pytest.mark.parametrize("largest", [0, 1, 100, 10**9])
@pytest.mark.parametrize("page_size", [4, 32])
def test_tree_search_is_exact_with_ties_and_beyond_double_precision(largest, page_size):
    matrix = np.random.default_rng(largest).integers(-largest, largest + 1, (700, 3))
    search_single_tree(matrix, list(range(0, 700, 9)), page_size)


def test_pruning_skips_most_dot_products_on_clustered_vectors():
    rng = np.random.default_rng(0)
    matrix = rng.integers(-1000, 1000, (40, 16))[np.arange(8000) % 40] + rng.integers(
        -30, 30, (8000, 16)
    )
    assert search_single_tree(matrix, list(range(50)), 64).computed < 0.2 * 50 * 8000


@given(
    st.lists(st.tuples(*[st.integers(-4, 4)] * 3), min_size=1, max_size=30),
    st.sampled_from([0, 1, 10**8]),
)
@settings(deadline=None, database=None, max_examples=200)
def test_root_page_never_prunes_vector_at_score_threshold(vectors, scale):
    matrix = np.array(vectors) * scale
    root = RootPage.fit(matrix[::2], np.linalg.norm(matrix, axis=1).max(), regions=8)
    assignments = root.places(pa.array(matrix.tolist())).to_pylist()
    root = root.covering(
        dict(
            sorted(
                (assignment["region"], assignment["distance"])
                for assignment in assignments
            )
        )
    )
    for query in [*matrix[:3], np.array([0, 0, 0]), np.array([1, -2, 0])]:
        candidate_regions = root.within_reach(
            pa.array([query.tolist()] * len(matrix)), pa.array(matrix @ query)
        ).to_pylist()
        assert all(
            assignment["region"] in regions
            for assignment, regions in zip(assignments, candidate_regions)
        )


def test_index_prunes_distant_regions_and_splits_duplicates_across_trees(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    matrix = rng.integers(-1000, 1000, (12, 16))[np.arange(3000) % 12] + rng.integers(
        -30, 30, (3000, 16)
    )
    matrix[:1000] = matrix[0]
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(3000), "vector": matrix.tolist()})
    )
    index = MTreeIndex.build(vectors_df, page_size=16, vectors_per_tree=100)
    tree_sizes = (
        index.entries.filter("child < 0")
        .groupBy("tree")
        .count()
        .toArrow()["count"]
        .to_pylist()
    )
    assert sum(tree_sizes) == 3000 and max(tree_sizes) < 150

    target_counts = []
    original_visit = MTreeIndex._visit

    def visit_and_count(self, visits, *args):
        target_counts.append(visits.select(F.sum(F.size("targets"))).first()[0])
        return original_visit(self, visits, *args)

    monkeypatch.setattr(MTreeIndex, "_visit", visit_and_count)
    result_df = index.search(
        vectors_df.filter("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id"),
        5,
        skip_own=True,
    )
    assert sorted(result_df.collect()) == list(
        reference_top_k(dict(enumerate(matrix.tolist())), range(0, 3000, 50), 5)
    )
    assert sum(target_counts) < 0.25 * 60 * len(tree_sizes)


def test_edge_case_rows_match_brute_force_across_trees_and_blocks(spark, cluster_like):
    vectors = dict(
        enumerate(
            np.random.default_rng(0).integers(-3, 4, (150, 4)).tolist(), start=-10
        )
    )
    vectors |= dict.fromkeys(range(200, 280), [3, 3, 3, 3]) | {
        300: [],
        301: [0] * 4,
        302: [9],
        303: [1] * 7,
    }
    rows = [
        *vectors.items(),
        (5, vectors[5]),
        (None, [9] * 4),
        (400, None),
        (401, [9, None, 9, 9]),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )
    index = MTreeIndex.build(vectors_df, page_size=8, vectors_per_tree=50)
    result_df = index.search(
        vectors_df.withColumnRenamed("vec_id", "query_id"),
        3,
        skip_own=True,
        queries_per_block=100,
    )
    assert sorted(result_df.collect()) == sorted(reference_top_k(vectors, vectors, 3))


@pytest.mark.parametrize(
    ("size", "expected"), [(0, []), (1, []), (2, [(0, 1, 1, -256), (1, 1, 0, -256)])]
)
def test_handles_fewer_than_k_candidates(spark, size, expected):
    rows = [(0, [1.0]), (1, [-0.001])][:size] + [
        (7, [float("nan")]),
        (8, [float("-inf")]),
        (9, [None]),
        (10, None),
    ]
    vectors_df = spark.createDataFrame(rows, "vec_id long, x array<float>").select(
        "vec_id", quantise_vector("x").alias("vector")
    )
    result_df = MTreeIndex.build(vectors_df).search(
        vectors_df.withColumnRenamed("vec_id", "query_id"), 5, skip_own=True
    )
    assert sorted(result_df.collect()) == expected
