"""Tests that searches resumed from an earlier result propagate only improved values."""

from itertools import pairwise

from hopweave.operators import paths, pregel, spreading
from tests import brute_force
from tests.helpers import final_plan, make_graph


def test_search_with_few_senders_skips_inactive_vertices(spark, monkeypatch):
    monkeypatch.setattr(pregel, "QUIET_VERTICES", 100)
    original_superstep = pregel.superstep
    state_row_counts = []

    def superstep_spy(*args, **kwargs):
        step = original_superstep(*args, **kwargs)
        return lambda state: state_row_counts.append(state.count()) or step(state)

    monkeypatch.setattr(pregel, "superstep", superstep_spy)
    graph = make_graph(spark, pairwise(range(300))).map_vertices(
        dist="if(id = 299, 293, id)"
    )
    result = paths.minimize_over_paths(
        graph, {"dist": "1"}, senders="id = 299"
    ).vertices
    assert dict(result.collect()) == {v: min(v, 293 + 299 - v) for v in range(300)}
    assert max(state_row_counts) <= 4


def test_farthest_first_merges_messages_without_sort_aggregate(spark, monkeypatch):
    plans = []

    def pregel_spy(adjacency, state, program, **kwargs):
        step = pregel.superstep(adjacency, program, state.columns)
        plans.append(final_plan(step(state.selectExpr("*", "true AS active"))))
        return pregel.pregel(adjacency, state, program, **kwargs)

    monkeypatch.setattr(paths, "pregel", pregel_spy)
    pairs = [*pairwise([*range(8), 0]), (-5, -6), (20, 20)]
    result = spreading.farthest_first_centers(make_graph(spark, pairs), 3)
    expected = brute_force.farthest_first(brute_force.build_neighbors(pairs), 3)
    assert sorted(result.collect()) == sorted(expected)
    assert len(plans) == 3 and not any("SortAggregate" in plan for plan in plans)
