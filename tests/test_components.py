"""Tests for connected components on edge-case graph topologies."""

import itertools
import random
from unittest import mock

from ticklake.operators import components


def get_component_labels(spark, edges: list[tuple[int, int]]) -> dict[int, int]:
    symmetric_edges = [*edges, *(edge[::-1] for edge in edges)]
    edges_df = spark.createDataFrame(symmetric_edges, "node long, neighbour long")
    return dict(
        components.connected_components(
            components.materialize(edges_df, "graph")
        ).collect()
    )


def test_path_graph_with_ascending_ids_converges_in_few_iterations(spark):
    with mock.patch.object(
        components, "materialize", wraps=components.materialize
    ) as materialize_spy:
        assert get_component_labels(
            spark, list(itertools.pairwise(range(500)))
        ) == dict.fromkeys(range(500), 0)
    assert materialize_spy.call_count < 25


def test_hubs_self_loops_and_random_edges_match_naive_union_find(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(80)]
    edges += [(999, leaf) for leaf in range(300, 400)] + [(500, 500), edges[0]]
    expected = {node: node for edge in edges for node in edge}
    for edge in edges:
        min_label, max_label = sorted(expected[node] for node in edge)
        expected = {
            node: min_label if label == max_label else label
            for node, label in expected.items()
        }
    assert get_component_labels(spark, edges) == expected


def test_empty_graph_has_no_labels(spark):
    assert get_component_labels(spark, []) == {}
