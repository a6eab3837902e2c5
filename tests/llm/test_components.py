import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import reference_components
from trajkit.llm.components import connected_components, local_connected_components


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
@settings(deadline=None, database=None)
def test_local_connected_components_match_reference(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert dict(
        enumerate(local_connected_components(left, right, 20))
    ) == reference_components(range(20), edges)


def test_long_chain_and_star_spanning_multiple_tasks(spark):
    nodes = random.Random(0).sample([f"n{i}" for i in range(160)], 160)
    edges = [*zip(nodes[:60], nodes[1:61]), *((nodes[61], node) for node in nodes[62:])]
    degenerate_edges = [
        ("alone", "alone"),
        ("alone", None),
        (None, None),
        edges[0],
        edges[1][::-1],
    ]
    edges_df = spark.createDataFrame(
        random.Random(1).sample(
            edges + degenerate_edges, len(edges + degenerate_edges)
        ),
        "a string, b string",
    )
    assert dict(
        connected_components(edges_df, links_per_task=60).collect()
    ) == reference_components(nodes, edges)
