"""Tests that compare graph algorithms with reference solutions."""

import random

import numpy as np
import pytest

from doorstep.operators import graph
from doorstep.queries.sessions import listing_pagerank
from tests.compare import defined_rows, collect_sorted_tuples
from tests.tables import make_df


def reference_pagerank(edges: list[tuple], damping: float = 0.85) -> dict[str, float]:
    """Compute PageRank by solving its linear system directly."""
    node_index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for source, target, weight in edges:
        weights[node_index[target], node_index[source]] = weight
    weights[:, weights.sum(0) == 0] = 1
    teleport = np.full(len(node_index), (1 - damping) / len(node_index))
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                np.eye(len(node_index)) - damping * weights / weights.sum(0), teleport
            ),
        )
    )


def test_connected_components_of_chain_star_and_pair(spark):
    chain = [f"c{i:03}" for i in range(300)]
    star = [f"s{i:03}" for i in range(100)]
    edges = [*zip(chain, chain[1:]), *(("s050", leaf) for leaf in star)]
    edges += [("q", "p"), ("p", "q"), ("x", "x"), ("y", None)]
    components_df = graph.connected_components(
        make_df(spark, edges, "u string, v string"), "u", "v"
    )
    groups = (chain, ["p", "q"], star)
    assert collect_sorted_tuples(components_df) == [
        (node, group[0], len(group)) for group in groups for node in group
    ]


def test_pagerank_large_graph_path_with_partitioned_hub(spark, monkeypatch):
    monkeypatch.setattr(graph, "_FEW_LINKS", 0)
    rng = random.Random(6)
    pairs = {("hub", str(node)) for node in range(30)}
    pairs |= {(str(rng.randrange(20)), str(rng.randrange(30))) for _ in range(60)}
    edges = [(*pair, rng.randrange(1, 9)) for pair in sorted(pairs)]
    edges_df = make_df(spark, edges, "from_id string, to_id string, weight int")
    scores = dict(
        collect_sorted_tuples(graph.pagerank(edges_df, damping=0.6, links_per_part=4))
    )
    assert scores == pytest.approx(reference_pagerank(edges, 0.6), rel=1e-7)


def test_pagerank_converges_with_mostly_dangling_nodes(spark):
    edges = [("hub", str(node), 1 + node % 2) for node in range(200)]
    scores_df = graph.pagerank(
        make_df(spark, edges, "from_id string, to_id string, weight int"), damping=0.5
    )
    assert dict(collect_sorted_tuples(scores_df)) == pytest.approx(
        reference_pagerank(edges, 0.5), rel=1e-7
    )


def test_listing_pagerank_matches_reference(spark, awkward_tables):
    transitions = defined_rows(awkward_tables, "listing_transitions")
    edges = [(row["from_id"], row["to_id"], row["n_moves"]) for row in transitions]
    assert dict(
        collect_sorted_tuples(listing_pagerank(spark, awkward_tables))
    ) == pytest.approx(reference_pagerank(edges), rel=1e-7)
