"""Tests for multi-source searches, resumable searches and custom path programs on deep graphs."""

import random
from itertools import pairwise
from statistics import median_low

import pytest
from pyspark.sql import SparkSession

from hopweave import Graph
from hopweave.operators import landmarks, paths, spreading, traversal
from hopweave.operators.regions import Regions
from hopweave.plans.iteration import HOPS_BY_LEVEL_SETTING
from hopweave.plans.layers import LayeredState
from hopweave.plans.skew import HOT_KEY_ROWS_SETTING
from hopweave.sources.versioned import VersionedTable
from tests import brute_force
from tests.helpers import make_graph, collect_sorted, make_df
from tests.test_deep_searches import make_grid_edges, make_shuffled_path

pytestmark = pytest.mark.usefixtures("side_by_side")


def configure_region_switch(
    spark: SparkSession, hops: int, simulate_scale: bool = False
) -> SparkSession:
    """Return a new session that switches to region-based search after ``hops`` hops.

    ``simulate_scale`` forces large-table plans by disabling automatic broadcast joins and
    lowering the hot key threshold.
    """
    session = spark.newSession()
    session.conf.set(HOPS_BY_LEVEL_SETTING, str(hops))
    if simulate_scale:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set(HOT_KEY_ROWS_SETTING, "8")
    return session


@pytest.mark.parametrize("hops, strained, step", [(3, False, 1), (0, True, 11)])
def test_per_root_distances_match_single_source_bfs(spark, hops, strained, step):
    session = configure_region_switch(spark, hops, strained)
    hub_edges = [(500, vertex) for vertex in (40, *range(501, 600))]
    pairs = [*make_grid_edges(3, 25), *hub_edges, (-1, -2), (900, 900)]
    roots = [*range(0, 70, step), -1, 900]
    roots_df = make_df(session, "id", zip([*roots, 0, None, 12345]))
    actual = landmarks.distances_from_each(make_graph(session, pairs), roots_df)
    neighbors = brute_force.build_neighbors(pairs)
    expected = [
        (r, *item)
        for r in roots
        for item in brute_force.distances(neighbors, [r]).items()
    ]
    assert sorted(actual.collect()) == sorted(expected)


@pytest.mark.parametrize(
    "hops, strained, strategy", [(40, False, None), (2, True, "grid")]
)
def test_min_cost_root_matches_dijkstra(spark, hops, strained, strategy):
    session = configure_region_switch(spark, hops, strained)
    rng = random.Random(0)
    roots = [0, 1, 38]
    pairs = [*make_grid_edges(4, 10), *make_grid_edges(4, 3), (7, 7), (50, 51)]
    edges = [
        (*pair, rng.choice([0, 1, 1, 2, 9, 2**31 - 1, -1, None])) for pair in pairs
    ]
    graph = Graph.from_edges(make_df(session, "src dst attr", edges)).partition_edges(
        strategy, 4
    )
    actual = paths.min_cost_root(graph, make_df(session, "id", zip([*roots, None, 99])))
    expected = brute_force.cheapest_roots(
        edges, brute_force.build_neighbors(pairs), roots
    )
    assert collect_sorted(actual) == sorted(expected, key=repr)


def test_per_root_searches_respect_max_hops_within_region(spark):
    session = configure_region_switch(spark, 2)
    pairs = make_grid_edges(3, 40)
    roots = range(0, 120, 13)
    roots_df = make_df(session, "id", zip(roots))
    neighbors = brute_force.build_neighbors(pairs)
    actual = landmarks.distances_from_each(
        make_graph(session, pairs), roots_df, max_hops=17
    )
    unbounded = [
        (r, *item)
        for r in roots
        for item in brute_force.distances(neighbors, [r]).items()
    ]
    assert sorted(actual.collect()) == sorted(row for row in unbounded if row[2] <= 17)


@pytest.mark.parametrize("hops", [2, 40])
def test_vertices_over_cost_budget_are_unreached(spark, hops):
    session = configure_region_switch(spark, hops)
    rng = random.Random(1)
    pairs = make_grid_edges(3, 30)
    edges = [(*pair, rng.choice([0, 1, 2, 9])) for pair in pairs]
    graph = Graph.from_edges(make_df(session, "src dst attr", edges))
    unbounded = brute_force.cheapest_roots(
        edges, brute_force.build_neighbors(pairs), [0, 89]
    )
    budget = median_low(row[2] for row in unbounded)
    actual = paths.min_cost_root(
        graph, make_df(session, "id", [(0,), (89,)]), budget=budget
    )
    expected = [
        row if row[2] <= budget else (row[0], None, None, None) for row in unbounded
    ]
    assert {budget, None} <= {row[2] for row in expected}
    assert collect_sorted(actual) == sorted(expected, key=repr)


def test_path_program_follows_direction_and_preserves_other_attributes(spark):
    graph = make_graph(configure_region_switch(spark, 2), pairwise(range(200)))
    graph = graph.map_vertices(
        **{"my dist": "if(id = 150, 0, NULL)", "best": "-id", "gain": "'x'"}
    )
    actual = paths.minimize_over_paths(graph, {"my dist": "2"}, "in").vertices
    expected = [(v, 2 * (150 - v) if v <= 150 else None, -v, "x") for v in range(200)]
    assert sorted(actual.collect()) == expected


@pytest.mark.parametrize(
    "gains, fault",
    [({"dist": "-1"}, "negative"), ({"dist": "0.5"}, "integers"), ({}, "at least")],
)
def test_path_program_rejects_negative_fractional_or_missing_weights(
    spark, gains, fault
):
    with pytest.raises(ValueError, match=fault):
        paths.minimize_over_paths(
            make_graph(spark, [(1, 2)]).map_vertices(dist="id"), gains
        )


def test_scoped_state_keeps_one_row_per_id_and_scope(spark):
    with LayeredState(
        make_df(spark, "id run n", [(1, 0, 5), (1, 1, 6)]), ["run"]
    ) as state:
        for updates in ([(1, 1, 4)], [(2, 1, 9), (1, 1, 3)], [(2, 0, 7)]):
            state.apply(make_df(spark, "id run n", updates))
    assert collect_sorted(state.rows) == [(1, 0, 5), (1, 1, 3), (2, 0, 7), (2, 1, 9)]


def test_farthest_first_centers_builds_regions_once_on_deep_graph(spark, monkeypatch):
    calls, pairs = [], make_shuffled_path(600)
    monkeypatch.setattr(
        paths, "Regions", lambda arcs: calls.append(arcs) or Regions(arcs)
    )
    actual = spreading.farthest_first_centers(
        make_graph(configure_region_switch(spark, 1), pairs), 2
    )
    expected = brute_force.farthest_first(brute_force.build_neighbors(pairs), 2)
    assert sorted(actual.collect()) == sorted(expected)
    assert len(calls) == 1


def test_deep_search_resumes_from_last_saved_round_after_crash(
    spark, tmp_path, monkeypatch
):
    session = configure_region_switch(spark, 2)
    pairs = make_shuffled_path(600)
    original_add, row_counts = VersionedTable.add, []

    def add_then_crash(table, df, version=None):
        original_add(table, df, version)
        if version is None:
            row_counts.append(df.count())
            if len(row_counts) == 2:
                raise InterruptedError

    monkeypatch.setattr(VersionedTable, "add", add_then_crash)
    search_args = (
        make_graph(session, pairs),
        make_df(session, "id", [(0,)]),
        str(tmp_path),
    )
    with pytest.raises(InterruptedError):
        traversal.resumable_search(*search_args)
    assert traversal.resumable_search(*search_args, stop_at=3).count() == 4
    expected = sorted(
        brute_force.distances(brute_force.build_neighbors(pairs), [0]).items()
    )
    for _ in range(2):
        assert sorted(traversal.resumable_search(*search_args).collect()) == expected
    assert sum(row_counts) == 600 - 2 and len(row_counts) <= 12
