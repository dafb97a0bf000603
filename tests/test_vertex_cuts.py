"""Test that operators respect the requested partitioning and that results do not depend on it."""

import random
from collections import Counter
from itertools import pairwise, product

import pytest

from hopweave import Graph
from hopweave.operators import cohesion, components, layout, traversal, triangles
from hopweave.operators.pregel import min_propagation_program, superstep
from tests import brute_force
from tests.datasets import make_adversarial_edges
from tests.helpers import final_plan, make_graph, collect_sorted, shuffled_rows, make_df

pytestmark = pytest.mark.usefixtures("side_by_side")

PAIRS = [edge[:2] for edge in make_adversarial_edges(random.Random(4))]
NEIGHBORS = brute_force.build_neighbors(PAIRS)


@pytest.mark.parametrize("strategy", layout.STRATEGIES)
def test_undirected_links_are_built_in_one_exchange(spark, strategy):
    graph = make_graph(spark, PAIRS).partition_edges(strategy, 6)
    plan = final_plan(graph.placed_links())
    assert plan.count("Exchange") == plan.count("Exchange shufflepartitionid") == 1
    expected_links = [(a, b) for a in NEIGHBORS for b in NEIGHBORS[a] if a < b]
    assert sorted(graph.simple.links.collect()) == sorted(expected_links)
    assert len(graph.simple.links.inputFiles()) == 6
    assert triangles.list_triangles(graph.simple).count() == len(
        brute_force.triangles(NEIGHBORS)
    )


@pytest.mark.parametrize("direction", ["out", "in"])
def test_messages_are_sent_from_their_edge_partition(cluster, direction):
    graph = make_graph(cluster, PAIRS).partition_edges("grid", 4)
    partitioned_edges = graph.placed_edges.selectExpr(
        "src", "dst", "spark_partition_id()"
    ).collect()
    endpoint_cols = ("src", "dst") if direction == "out" else ("dst", "src")
    with graph.adjacency(direction) as adjacency:
        messages_df = adjacency.scatter(graph.ids.selectExpr("id", "true AS active"))
        actual = (
            messages_df.selectExpr(*endpoint_cols, "spark_partition_id()")
            .filter("dst IS NOT NULL")
            .collect()
        )
    assert sorted(actual) == sorted(
        {edge for edge in partitioned_edges if edge[0] != edge[1]}
    )


def test_superstep_shuffles_vertex_replicas_but_not_edges(cluster):
    graph = make_graph(cluster, product(range(100), repeat=2)).partition_edges(
        "grid", 9
    )
    state = cluster.range(100).selectExpr("id", "id AS label", "true AS active")
    with graph.adjacency("out") as adjacency:
        next_state = superstep(
            adjacency, min_propagation_program(label="label"), state.columns
        )(state)
        merged_count, replica_count, routed_count = shuffled_rows(next_state)
    # Each vertex sends from one grid row and receives from one column, plus a record for its state.
    assert (
        routed_count == 100
        and replica_count == 100 * (3 + 1)
        and merged_count <= 100 * (3 + 1)
    )
    assert {row.label for row in next_state.collect()} == {0}


def test_edges_are_deduplicated_before_repartitioning(cluster):
    edges = cluster.range(0, 3_000, 1, 4).selectExpr("if(id % 3 = 0, 0, id) AS src")
    graph = Graph.from_edges(edges.selectExpr("src", "src + 1 AS dst")).partition_edges(
        "random", 4
    )
    assert max(shuffled_rows(graph.placed_links())) == 2_001


@pytest.mark.parametrize("strategy", layout.STRATEGIES)
def test_triplets_are_built_in_their_edge_partition(cluster, strategy):
    ages = {vertex: vertex % 7 or None for vertex in [*list(NEIGHBORS)[::2], 123_456]}
    people_df = make_df(cluster, "id age", ages.items()).toDF("id", "years.old")
    graph = Graph(people_df, make_df(cluster, "src dst", PAIRS)).partition_edges(
        strategy, 5
    )
    partitioned_edges = graph.placed_edges.selectExpr(
        "*", "spark_partition_id()"
    ).collect()
    expected = [
        (src, dst, ages.get(src), ages.get(dst), partition_id)
        for src, dst, partition_id in partitioned_edges
    ]
    triplets = graph.triplets.selectExpr("*", "spark_partition_id() AS part")
    assert triplets.columns == ["src", "dst", "src_years.old", "dst_years.old", "part"]
    assert collect_sorted(triplets) == sorted(expected, key=repr)


def test_grid_partitioned_triplets_shuffle_edges_only_once(cluster):
    edges = make_df(cluster, "src dst", product(range(40), repeat=2))
    graph = Graph(cluster.range(40).selectExpr("id", "-id AS value"), edges)
    assert shuffled_rows(graph.triplets).count(1_600) == 2
    *vertex_shuffle_sizes, edge_shuffle_size = sorted(
        shuffled_rows(graph.partition_edges("grid", 9).triplets)
    )
    # Each vertex is replicated to one row and one column of the grid, five partitions in total.
    assert edge_shuffle_size == 1_600 and max(vertex_shuffle_sizes) == 40 * 5


def test_triplets_avoid_shuffle_for_small_vertex_table(spark):
    graph = Graph(make_df(spark, "id age", [(1, 30)]), make_df(spark, "src dst", PAIRS))
    assert not shuffled_rows(graph.partition_edges("grid", 4).triplets)


@pytest.mark.parametrize("strategy", layout.STRATEGIES)
def test_components_are_independent_of_partition_strategy(strained_spark, strategy):
    isolated_vertex_df = make_df(strained_spark, "id", [(123_456,)])
    graph = Graph(isolated_vertex_df, make_df(strained_spark, "src dst", PAIRS))
    components_df = components.connected_components(graph.partition_edges(strategy, 7))
    reachable = {
        vertex: brute_force.distances(NEIGHBORS, [vertex]) for vertex in NEIGHBORS
    }
    expected = [
        (vertex, min(members), len(members)) for vertex, members in reachable.items()
    ]
    assert sorted(components_df.collect()) == sorted([*expected, (123_456, 123_456, 1)])


def test_grid_partitioning_bounds_labels_shuffled_by_contraction(cluster):
    edges = make_df(cluster, "src dst", product(range(40), repeat=2))
    label_shuffle_size, edge_shuffle_size = shuffled_rows(
        components.contract(edges, (), 0, layout.VertexCut("grid", 9))
    )
    assert edge_shuffle_size == 1_600 and label_shuffle_size <= 40 * 5
    assert (
        label_shuffle_size < shuffled_rows(components.contract(edges, (), 0, None))[0]
    )


def test_derived_graphs_preserve_vertex_cut(spark):
    graph = make_graph(spark, PAIRS).partition_edges("grid", 7)
    derived = (
        graph.map_vertices(n="id").subgraph("n > 3").join_vertices(graph.smallest_id)
    )
    assert derived.cut == layout.VertexCut("grid", 7)
    assert derived.placed_edges.rdd.getNumPartitions() == 7
    assert derived.partition_edges(None).cut is None


def test_search_prunes_visited_vertices_from_partitions(strained_spark):
    pairs = [*((0, leaf) for leaf in range(10, 60)), *pairwise(range(6))]
    graph = make_graph(strained_spark, pairs).partition_edges("random", 3)
    expected = brute_force.distances(brute_force.build_neighbors(pairs), [0])
    assert sorted(traversal.hop_distances(graph).collect()) == sorted(expected.items())


def test_iteration_with_custom_grouping_supports_vertex_cut(spark):
    cores = cohesion.core_numbers(make_graph(spark, PAIRS).partition_edges("source", 2))
    assert sorted(cores.collect()) == sorted(
        brute_force.core_numbers(NEIGHBORS).items()
    )


def test_cut_metrics_match_partition_assignments(spark):
    edges = make_df(spark, "src dst", PAIRS)
    expected = []
    cuts = [
        layout.VertexCut("grid", 9),
        layout.VertexCut("grid", 2),
        layout.VertexCut("source", 9),
    ]
    for cut in cuts:
        partitioned_edges = layout.assign_partitions(
            edges, cut.strategy, cut.parts
        ).collect()
        max_partition_size = max(
            Counter(edge.part for edge in partitioned_edges).values()
        )
        replicas = {
            (endpoint, edge.part) for edge in partitioned_edges for endpoint in edge[:2]
        }
        replica_counts = Counter(vertex for vertex, _ in replicas)
        metrics = (
            max_partition_size,
            len(replica_counts),
            replica_counts.total(),
            max(replica_counts.values()),
        )
        expected.append((cut.strategy, cut.parts, *metrics))
    assert collect_sorted(layout.compare_cuts(edges, cuts)) == sorted(expected)
