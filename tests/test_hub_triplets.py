"""Tests for shuffle and scan volume of triplet supersteps on a graph with a hub."""

from hopweave import Graph
from hopweave.operators.pregel import active_triplets, edges_by_vertex
from hopweave.plans.layers import LayeredState
from hopweave.plans.skew import HOT_KEY_ROWS_SETTING
from tests.helpers import (
    make_graph,
    collect_sorted,
    scanned_rows,
    shuffled_rows,
    make_df,
)


def test_edges_to_hub_are_not_shuffled(cluster):
    pairs = [*((leaf, 0) for leaf in range(1, 301) for _ in range(10)), (1, 2)]
    graph = make_graph(cluster, pairs)
    values = graph.ids.selectExpr("id", "id + 5 AS value")
    with edges_by_vertex(graph, "out") as adjacency, LayeredState(values) as state:
        triplets = active_triplets(adjacency, state, "out")
        assert sorted(triplets.collect()) == sorted(
            (a, b, a + 5, b + 5) for a, b in pairs
        )
        assert max(shuffled_rows(triplets)) < len(pairs) / 3


def test_first_superstep_shuffles_each_edge_once(cluster):
    edges = [(a, b, a * b) for a in range(30) for b in range(30)]
    graph = Graph.from_edges(make_df(cluster, "src dst attr", edges))
    with edges_by_vertex(graph, "either") as adjacency, LayeredState(
        graph.ids
    ) as state:
        triplets = active_triplets(adjacency, state, "either")
        assert max(shuffled_rows(triplets)) == len(edges)
        assert sorted(triplets.collect()) == edges


def test_later_superstep_scans_edges_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    session.conf.set(HOT_KEY_ROWS_SETTING, "1000")
    pairs = [*((leaf, 0) for leaf in range(2, 202) for _ in range(100)), (1, 0), (2, 1)]
    graph = make_graph(session, pairs)
    values = graph.ids.selectExpr("id", "id + 5 AS value")
    with edges_by_vertex(graph, "either") as adjacency, LayeredState(values) as state:
        state.apply(make_df(session, "id value", [(1, -1)]))
        triplets = active_triplets(adjacency, state, "either")
        assert graph.hubs and len(pairs) <= scanned_rows(triplets) < 1.1 * len(pairs)
        assert collect_sorted(triplets) == [(1, 0, -1, 5), (2, 1, 7, -1)]
