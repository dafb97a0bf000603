"""Tests for searches that traverse a whole region per round, and the underlying graph partitioning."""

import random
from collections import defaultdict
from itertools import combinations, pairwise
from threading import get_ident

import pytest
from pyspark.sql import SparkSession

from hopweave import Graph
from hopweave.operators import reachability, traversal
from hopweave.operators.partitioning import balanced_cut
from hopweave.operators.regions import REGION_SIZE_SETTING, Regions
from hopweave.plans.iteration import DEFAULT_HOPS_BY_LEVEL, HOPS_BY_LEVEL_SETTING
from hopweave.plans.layers import LayeredState
from hopweave.plans.skew import HOT_KEY_ROWS_SETTING
from tests import brute_force
from tests.expectations import cut_share
from tests.helpers import make_graph, collect_sorted, make_df

pytestmark = pytest.mark.usefixtures("side_by_side")


def make_shuffled_path(hops: int) -> list[tuple[int, int]]:
    """Return the edges of a path that starts at 0 and continues through random vertex IDs."""
    return list(pairwise([0, *random.Random(hops).sample(range(1, 10**9), hops)]))


def make_grid_edges(width: int, height: int) -> list[tuple[int, int]]:
    cells = range(width * height)
    return [*((n, n + 1) for n in cells if (n + 1) % width), *zip(cells, cells[width:])]


@pytest.fixture(scope="module")
def impatient(spark) -> SparkSession:
    """Return a session that switches to region-based search after three hops."""
    session = spark.newSession()
    session.conf.set(HOPS_BY_LEVEL_SETTING, "3")
    return session


@pytest.fixture(scope="module")
def log_rounds():
    """Yield a factory for a list that records each region-based round in the calling thread."""
    logs = defaultdict(list)
    original_apply = LayeredState.apply

    def create_log() -> list:
        logs[get_ident()] = []
        return logs[get_ident()]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            LayeredState,
            "apply",
            lambda *args: logs[get_ident()].append(original_apply(*args)),
        )
        yield create_log


@pytest.mark.parametrize("hops", [300, 30_000])
def test_long_path_converges_in_few_rounds(spark, log_rounds, hops):
    pairs = make_shuffled_path(hops)
    rounds = log_rounds()
    distances = traversal.hop_distances(make_graph(spark, pairs))
    expected = brute_force.distances(brute_force.build_neighbors(pairs), [0])
    assert sorted(distances.collect()) == sorted(expected.items())
    assert 1 < len(rounds) <= 12
    assert sum(progress.changed for progress in rounds) == hops - DEFAULT_HOPS_BY_LEVEL


@pytest.mark.parametrize(
    "session, strategy", [("strained_spark", None), ("spark", "grid")]
)
def test_search_forest_matches_bfs_including_tie_breaks(request, session, strategy):
    hub_edges = [(500, vertex) for vertex in (*range(60, 70), *range(501, 540))]
    pairs = [*make_grid_edges(4, 30), *hub_edges, *pairwise(range(-9, -1)), (900, 900)]
    graph = make_graph(request.getfixturevalue(session), pairs).partition_edges(
        strategy, 4
    )
    forest = traversal.search_forest(graph, with_parents=True, by_level=2)
    expected = brute_force.search_trees(brute_force.build_neighbors(pairs))
    assert collect_sorted(forest) == sorted(expected, key=repr)


@pytest.mark.parametrize("direction", ["either", "out"])
def test_search_stops_at_large_max_hops_in_few_rounds(impatient, log_rounds, direction):
    pairs = make_shuffled_path(2_000)
    rounds = log_rounds()
    result = traversal.hop_distances(
        make_graph(impatient, pairs), 0, direction, max_hops=700
    )
    hops = brute_force.distances(brute_force.build_neighbors(pairs), [0])
    assert dict(result.collect()) == {
        v: dist if dist <= 700 else None for v, dist in hops.items()
    }
    assert len(rounds) <= 12 and sum(progress.changed for progress in rounds) == 700 - 3


@pytest.mark.parametrize("max_hops", [0, 3])
def test_small_max_hops_skips_region_search(impatient, log_rounds, max_hops):
    graph = make_graph(impatient, pairwise(range(9)))
    rounds = log_rounds()
    result = traversal.hop_distances(graph, max_hops=max_hops).dropna()
    assert (
        collect_sorted(result) == [(n, n) for n in range(max_hops + 1)] and not rounds
    )


def test_nearest_root_breaks_ties_by_smallest_id(impatient):
    pairs = make_grid_edges(13, 13)
    roots = [0, 12, 84, 168]
    distances = [
        brute_force.distances(brute_force.build_neighbors(pairs), [root])
        for root in roots
    ]
    nearest = {
        v: min((dist[v], root) for root, dist in zip(roots, distances))
        for v in distances[0]
    }
    graph = make_graph(impatient, pairs)
    result = traversal.nearest_root(graph, make_df(impatient, "id", zip(roots)))
    assert sorted(result.collect()) == sorted(
        (v, root, dist) for v, (dist, root) in nearest.items()
    )


def test_cheapest_paths_match_dijkstra(impatient, log_rounds):
    rng, rounds = random.Random(0), log_rounds()
    edges = [(*pair, rng.choice([0, 1, 1, 9])) for pair in make_grid_edges(6, 20)]
    result = traversal.cheapest_paths(
        Graph.from_edges(make_df(impatient, "src dst attr", edges))
    )
    assert {row.id: row[1:] for row in result.collect()} == brute_force.cheapest_paths(
        edges, 0
    )
    assert rounds


def test_region_search_respects_edge_direction(impatient):
    ring = [*make_shuffled_path(200), (make_shuffled_path(200)[-1][1], 0)]
    graph = make_graph(impatient, [*ring, (0, -1)])
    in_neighbors = brute_force.build_neighbors(
        [edge[::-1] for edge in ring], directed=True
    )
    expected = brute_force.distances(in_neighbors, [0]) | {-1: None}
    assert dict(traversal.hop_distances(graph, 0, "in").collect()) == expected
    sizes = reachability.strong_components(graph).select("component", "size").distinct()
    assert collect_sorted(sizes) == [(-1, 1), (0, 201)]


def test_region_size_is_bounded_under_hub_skew(spark):
    session = spark.newSession()
    session.conf.set(REGION_SIZE_SETTING, "500")
    session.conf.set(HOT_KEY_ROWS_SETTING, "100")
    pairs = [*make_grid_edges(32, 32), *((-1, vertex) for vertex in range(1_024))]
    assignments = Regions(make_df(session, "src dst", pairs)).arcs
    assert sorted(assignments.drop("region").collect()) == sorted(pairs)
    sizes = dict(assignments.groupBy("region").count().collect())
    assert len(sizes) >= 8 and max(sizes.values()) <= 2 * 500


def test_balanced_cut_follows_communities_regardless_of_input_layout(
    spark, strained_spark
):
    ids = random.Random(0).sample(range(10**6), 120)
    cliques = [ids[start : start + 10] for start in range(0, 120, 10)]
    pairs = [
        *(pair for clique in cliques for pair in combinations(clique, 2)),
        *pairwise(ids[::10]),
    ]
    rows = collect_sorted(
        balanced_cut(make_graph(spark, pairs), parts=4, imbalance=0.3)
    )
    assert cut_share(brute_force.build_neighbors(pairs), rows, 4, most=39) < 0.1
    assert (
        collect_sorted(balanced_cut(make_graph(strained_spark, pairs[::-1]), 4, 0.3))
        == rows
    )


def test_balanced_cut_splits_star_evenly_with_zero_imbalance(spark):
    pairs = [(0, leaf) for leaf in range(1, 100)]
    rows = collect_sorted(balanced_cut(make_graph(spark, pairs), parts=7, imbalance=0))
    assert cut_share(brute_force.build_neighbors(pairs), rows, 7, most=15) > 0.8
    with pytest.raises(ValueError, match="parts must be at least 1"):
        balanced_cut(make_graph(spark, pairs), parts=0)
