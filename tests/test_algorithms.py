"""Tests for algorithm options and graph topologies not covered by the built-in queries."""

import random
from collections import Counter
from itertools import combinations, pairwise, permutations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hopweave.operators import (
    cliques,
    cohesion,
    components,
    landmarks,
    neighbors,
    patterns,
    spanning,
    suggestions,
    traversal,
)
from hopweave.operators.pregel import (
    VertexProgram,
    min_propagation_program,
    pregel,
    pregel_on_triplets,
)
from tests import brute_force
from tests.datasets import make_adversarial_edges
from tests.helpers import make_graph, collect_sorted, make_df

pytestmark = pytest.mark.usefixtures("side_by_side")

ADVERSARIAL_EDGES = make_adversarial_edges(random.Random(3))
PAIRS = [edge[:2] for edge in ADVERSARIAL_EDGES]
NEIGHBORS = brute_force.build_neighbors(PAIRS)


def test_long_path_across_partitions_is_one_component(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "400b")
    graph = make_graph(session, [*pairwise(range(2_000)), (5_000, 5_001)])
    assert collect_sorted(components.component_sizes(graph)) == [(0, 2_000), (5_000, 2)]


def test_bfs_has_no_depth_limit(spark):
    distances = traversal.hop_distances(make_graph(spark, pairwise(range(40))), root=8)
    assert dict(distances.collect()) == {
        vertex: abs(vertex - 8) for vertex in range(40)
    }


def test_bfs_is_correct_as_frontier_crosses_broadcast_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    tail = pairwise([3_000, *range(-1, -9, -1)])
    pairs = [
        *((0, leaf) for leaf in range(1, 3_001)),
        *pairwise(range(1, 3_001)),
        *tail,
    ]
    distances = traversal.hop_distances(make_graph(session, pairs), root=1)
    assert sorted(distances.collect()) == sorted(
        brute_force.distances(brute_force.build_neighbors(pairs), [1]).items()
    )


def test_bfs_respects_direction_and_rejects_unknown_root(spark):
    graph = make_graph(spark, [(1, 2), (2, 3), (4, 2)])
    assert dict(traversal.hop_distances(graph, 2, "in").collect()) == {
        1: 1,
        2: 0,
        3: None,
        4: 1,
    }
    with pytest.raises(ValueError, match="root 7 is not a vertex"):
        traversal.hop_distances(graph, 7)


def test_multi_source_bfs_supports_more_roots_than_bitmask_width(spark):
    assert len(NEIGHBORS) > 64
    graph = make_graph(spark, PAIRS)
    distances = {root: brute_force.distances(NEIGHBORS, [root]) for root in NEIGHBORS}
    expected = [(root, *item) for root in distances for item in distances[root].items()]
    assert sorted(landmarks.distances_from_each(graph, graph.ids).collect()) == sorted(
        expected
    )


def test_custom_vertex_program_with_sum_merge_and_initial_message(spark):
    graph = make_graph(spark, [(1, 2), (1, 3), (2, 4), (3, 4), (1, 4)])
    count_walks = VertexProgram(
        initial_message={"arrived": "bigint(id = 1)"},
        send={"arrived": "nullif(fresh, 0)"},
        merge={"arrived": F.sum},
        update={"walks": F.col("walks") + F.col("arrived"), "fresh": "arrived"},
    )
    state = graph.ids.selectExpr("id", "0L AS walks", "0L AS fresh")
    with graph.adjacency("out") as adjacency:
        for max_steps, walks_to_4 in ((0, 0), (1, 1), (None, 3)):
            result = pregel(adjacency, state, count_walks, max_steps=max_steps)
            assert result.filter("id = 4").first().walks == walks_to_4


@pytest.mark.parametrize("session, max_steps", [("spark", None), ("strained_spark", 7)])
def test_pregel_is_correct_when_few_vertices_remain_active(
    request, monkeypatch, session, max_steps
):
    monkeypatch.setattr("hopweave.operators.pregel.QUIET_VERTICES", 0)
    pairs = [
        *pairwise([0, *range(9, 0, -1)]),
        *((100, leaf) for leaf in range(101, 200)),
    ]
    graph = make_graph(request.getfixturevalue(session), pairs)
    state = graph.ids.selectExpr("id", "id AS label", "-id AS untouched")
    with graph.adjacency() as adjacency:
        result = pregel(
            adjacency, state, min_propagation_program(label="label"), max_steps
        )
    path_rows = [(n, int(max_steps is not None and n in (1, 2)), -n) for n in range(10)]
    assert sorted(result.collect()) == path_rows + [
        (n, 100, -n) for n in range(100, 200)
    ]


@pytest.mark.parametrize(
    "active_direction, expected",
    [
        ("either", [2, 1, 0, 1, 2]),
        ("out", [None, 1, 0, 1, 2]),
        ("in", [2, 1, 0, 1, None]),
        ("both", [None, 1, 0, 1, None]),
    ],
)
def test_bfs_on_triplets_respects_active_direction(spark, active_direction, expected):
    graph = make_graph(spark, pairwise(range(5))).map_vertices(
        dist="if(id = 2, 0D, double('inf'))"
    )
    result = pregel_on_triplets(
        graph,
        initial_message="double('inf')",
        to_dst="if(src_dist + 1 < dst_dist, src_dist + 1, NULL)",
        to_src="if(dst_dist + 1 < src_dist, dst_dist + 1, NULL)",
        merge=F.min,
        update={"dist": "least(dist, message)"},
        active_direction=active_direction,
    ).vertices
    assert [
        None if d == float("inf") else d for _, d in sorted(result.collect())
    ] == expected


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_neighbor_lists_split_duplicates_across_pages(request, session):
    edges = [(1, 2)] * 7 + [(3, 1), (0, 1), (1, 1)] + [(4, 4)] * 30
    graph = make_graph(request.getfixturevalue(session), edges)
    pages = collect_sorted(
        neighbors.neighbor_lists(graph, page_size=3).filter("id IN (1, 4)")
    )
    assert pages == [
        (1, 0, [0, 2, 2]),
        (1, 1, [2, 2, 2]),
        (1, 2, [2, 2, 3]),
        (4, 0, []),
    ]
    assert set(graph.hubs.slices) == ({1, 4} if session == "strained_spark" else set())


def expected_suggestions(adjacency: brute_force.Neighbors) -> list[tuple]:
    expected = []
    for vertex, adjacent in adjacency.items():
        mutual_counts = Counter(
            v for u in adjacent for v in adjacency[u] - adjacent - {vertex}
        )
        top_candidates = sorted(
            mutual_counts.items(), key=lambda item: (-item[1], item[0])
        )[:3]
        expected += [
            (vertex, rank, *item) for rank, item in enumerate(top_candidates, start=1)
        ]
    return sorted(expected)


@pytest.mark.parametrize("session, hub_degree", [("spark", 10), ("strained_spark", 4)])
def test_suggestions_through_hubs_are_exact(request, session, hub_degree):
    simple_graph = make_graph(request.getfixturevalue(session), PAIRS).simple
    result = suggestions.suggest_links(simple_graph, 3, hub_degree)
    assert sorted(result.collect()) == expected_suggestions(NEIGHBORS)


def test_suggestions_with_many_overlapping_hubs(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "_HUBS_PER_PAGE", 3)
    rng = random.Random(0)
    pairs = [
        (n, hub)
        for n in range(100, 300)
        for hub in rng.sample(range(25), rng.randint(1, 7))
    ]
    result = suggestions.suggest_links(make_graph(spark, pairs).simple, 3, hub_degree=8)
    assert sorted(result.collect()) == expected_suggestions(
        brute_force.build_neighbors(pairs)
    )


def test_comparisons_scale_linearly_with_classes_per_hub(spark, monkeypatch):
    comparison_counts = []
    original = suggestions._classes_to_compare

    def classes_to_compare_spy(*args):
        comparison_counts.append((pairs := original(*args)).count())
        return pairs

    monkeypatch.setattr(suggestions, "_classes_to_compare", classes_to_compare_spy)
    for size in (240, 480):
        # All vertices share two hubs, some share a higher-degree hub, and each group of six has its own.
        pairs = [
            (n, hub) for n in range(size) for hub in (-1, -2, -10 - n % (size // 6))
        ]
        pairs += [(n, -3) for n in range(size // 2, 2 * size)]
        result = suggestions.suggest_links(
            make_graph(spark, pairs).simple, 3, hub_degree=5
        )
    assert sorted(result.collect()) == expected_suggestions(
        brute_force.build_neighbors(pairs)
    )
    assert comparison_counts[1] <= 2.1 * comparison_counts[0]


def test_split_searches_find_every_clique_once(spark):
    rng = random.Random(0)
    pairs = [pair for pair in combinations(range(22), 2) if rng.random() < 0.7]
    result = cliques.maximal_cliques(make_graph(spark, pairs).simple, steps_per_row=7)
    expected = brute_force.maximal_cliques(brute_force.build_neighbors(pairs))
    assert sorted(tuple(row.members) for row in result.collect()) == sorted(expected)


def test_clique_search_bounds_batch_size_for_vertex_with_many_cliques():
    edges = [[a, b] for a, b in combinations(range(36), 2) if a // 3 != b // 3]
    pending = [pa.record_batch({"u": [-1], "links": [[*edges]]})]
    num_cliques = 0
    num_searches = 0
    while pending:
        for batch in cliques._search_cliques([pending.pop()], steps=2**17):
            unfinished = batch.filter(batch["others"].is_null())
            assert len(batch) <= 4_096
            num_cliques = num_cliques + len(batch) - len(unfinished)
            num_searches = num_searches + len(unfinished)
            pending += [unfinished] if len(unfinished) else []
    assert num_cliques == 3**12 and num_searches > 4


def test_edge_partitioning_and_pregel_runs_can_be_chained(spark):
    graph = (
        make_graph(spark, [(1, 2), (2, 3)])
        .partition_edges("grid", 4)
        .map_vertices(n="1L")
    )
    options = {
        "to_dst": "src_n",
        "merge": F.sum,
        "update": {"n": "n + message"},
        "max_steps": 1,
    }
    for _ in range(2):
        graph = pregel_on_triplets(graph, **options)
    assert collect_sorted(graph.vertices) == [(1, 1), (2, 3), (3, 4)]


def test_spanning_forest_using_only_contraction(spark):
    edges = make_df(spark, "src dst attr", ADVERSARIAL_EDGES)
    forest = spanning.minimum_spanning_forest(edges)
    assert sorted(forest.collect()) == sorted(
        brute_force.spanning_forest(ADVERSARIAL_EDGES)
    )


def test_core_numbers_keep_decreasing_after_periphery_converges(spark):
    strip = [(n, n + offset) for n in range(26) for offset in (1, 2, 3)]
    pairs = [
        *strip,
        *combinations(range(40, 46), 2),
        *pairwise([0, 50, 51, 52]),
        (13, 40),
    ]
    cores = cohesion.core_numbers(make_graph(spark, pairs))
    expected = brute_force.core_numbers(brute_force.build_neighbors(pairs))
    assert sorted(cores.collect()) == sorted(expected.items())


def test_truss_prunes_strip_and_keeps_clique(spark):
    strip = [(n, n + offset) for n in range(10, 22) for offset in (1, 2, 3)]
    clique = list(combinations(range(7, 12), 2))
    truss_edges = cohesion.truss(make_graph(spark, strip + clique).edges, k=5)
    assert sorted(truss_edges.collect()) == [(a, b, 3) for a, b in clique]


@pytest.mark.parametrize(
    "session, required, forbidden",
    [
        ("spark", ["xy", "yx", "yz"], ["zx"]),
        ("strained_spark", ["xy", "yz", "zx", "wz"], []),
    ],
)
def test_custom_pattern_matches_brute_force(request, session, required, forbidden):
    rng = random.Random(0)
    edges = [(rng.randrange(10), rng.randrange(rng.choice([2, 10]))) for _ in range(50)]
    graph = make_graph(request.getfixturevalue(session), edges)
    constraints = ([tuple(edge) for edge in group] for group in (required, forbidden))
    matches = patterns.match_pattern(
        graph, *constraints, vertex_conditions={"y": "id <> 3"}
    )
    expected = []
    for ids in permutations(range(10), len(matches.columns)):
        bindings = dict(zip(matches.columns, ids))
        present = [
            edge
            for edge in required + forbidden
            if (bindings[edge[0]], bindings[edge[1]]) in edges
        ]
        expected += [ids] * (present == required and bindings["y"] != 3)
    assert expected and sorted(matches.collect()) == expected
