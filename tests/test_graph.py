import random
from collections import defaultdict

import pytest

from pitchframe.operators.graph import connected_components, page_rank
from tests.support import plans_that_run, collect_rows


def make_graph(spark, nodes, edges):
    return (
        spark.createDataFrame([(node,) for node in nodes], "node long"),
        spark.createDataFrame(edges, "source long, target long, weight long"),
    )


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    chain = random.Random(0).sample(range(1_000, 9_000), 500)
    star = [-(2**63), 2**63 - 1, *range(100)]
    edges = (
        [(a, b, 1) for a, b in zip(chain, chain[1:])]
        + [(leaf, 0, 1) for leaf in star]
        + [(501, 501, 1)]
    )

    components = defaultdict(set)
    for node, component in collect_rows(
        connected_components(*make_graph(spark, [*chain, *star, 500, 501], edges))
    ):
        components[component].add(node)
    assert sorted(components.values(), key=min) == [set(star), {500}, {501}, set(chain)]


def test_star_graphs_centred_on_min_node_converge_in_one_iteration(spark):
    nodes_df, edges_df = make_graph(
        spark, range(600), [(node, node % 3, 1) for node in range(600)]
    )
    with plans_that_run(spark) as plans:
        labels = dict(collect_rows(connected_components(nodes_df, edges_df)))
    assert labels == {node: node % 3 for node in range(600)}
    assert len([plan for plan in plans if "min_by" in plan]) == 1


def test_page_rank_with_weighted_edges_and_dangling_nodes(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 0, 1)]
    scores = [0.25] * 4
    for _ in range(5):
        contributions = [scores[1], 0.75 * scores[0], 0.25 * scores[0], 0]
        scores = [
            0.15 / 4 + 0.85 * (contribution + (scores[2] + scores[3]) / 4)
            for contribution in contributions
        ]
    result = page_rank(*make_graph(spark, range(4), edges), iterations=5, damping=0.85)
    assert dict(collect_rows(result)) == pytest.approx(
        dict(enumerate(scores)), rel=1e-12
    )


def test_graphs_without_edges_or_nodes(spark):
    assert sorted(
        collect_rows(connected_components(*make_graph(spark, [1, 2], [])))
    ) == [(1, 1), (2, 2)]
    assert dict(
        collect_rows(page_rank(*make_graph(spark, [1, 2], []), 2, 0.85))
    ) == pytest.approx({1: 0.5, 2: 0.5})
    assert page_rank(*make_graph(spark, [], []), 2, 0.85).isEmpty()
