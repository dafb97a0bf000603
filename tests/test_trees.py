"""Test spanning forests and vertex depths, whose cost should scale with size rather than depth."""

import random
from itertools import pairwise

import pytest

from hopweave.operators import spanning, traversal, trees
from hopweave.operators.regions import REGION_SIZE_SETTING, region_offers
from hopweave.plans.checkpoints import Checkpoint
from tests import brute_force
from tests.datasets import LARGEST_ID, SMALLEST_ID
from tests.helpers import make_graph, collect_sorted, make_df


def make_mixed_forest() -> list[tuple[int, int]]:
    """Build a long branching path with a hub, small trees, an isolated vertex and duplicate edges."""
    rng = random.Random(0)
    ids = rng.sample(range(10**9), 1_500)
    branch_edges = [(ids[n], ids[rng.randrange(n)]) for n in range(1_000, 1_300)]
    hub_edges = [(ids[700], leaf) for leaf in ids[1_300:]]
    small_tree_edges = [
        (-1, -2),
        (-2, -1),
        (-3, -3),
        (LARGEST_ID, SMALLEST_ID),
        (LARGEST_ID, -4),
    ]
    return [*pairwise(ids[:1_000]), *branch_edges, *hub_edges, *small_tree_edges]


def expected_search_trees(pairs: list[tuple[int, int]]) -> list[tuple]:
    return sorted(
        brute_force.search_trees(brute_force.build_neighbors(pairs)), key=repr
    )


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Record the physical plan of each checkpointed DataFrame."""
    plans, original_store = [], Checkpoint._store

    def store_spy(self, df, /, *args, **metrics):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        original_store(self, df, *args, **metrics)

    monkeypatch.setattr(Checkpoint, "_store", store_spy)
    return plans


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_deep_trees_are_rooted_in_few_passes(request, stored_plans, session):
    graph = make_graph(request.getfixturevalue(session), make_mixed_forest())
    assert collect_sorted(
        traversal.search_forest(graph, with_parents=True)
    ) == expected_search_trees(make_mixed_forest())
    assert len(stored_plans) <= 25


def test_forest_search_tasks_respect_region_size_limit(spark, monkeypatch):
    session, arc_counts = spark.newSession(), []
    session.conf.set(REGION_SIZE_SETTING, "300")

    def region_offers_spy(arcs, seeds):
        arc_counts.append(arcs.count())
        return region_offers(arcs, seeds)

    monkeypatch.setattr(trees, "region_offers", region_offers_spy)
    forest = traversal.search_forest(make_graph(session, make_mixed_forest()))
    assert sorted(forest.collect()) == sorted(
        (v, r, d) for v, r, _, d in expected_search_trees(make_mixed_forest())
    )
    assert 0 < max(arc_counts) <= 300


@pytest.mark.parametrize(
    "pairs",
    [[(1, 1)], [(2, 1)], [*pairwise([1, 5, 2, 4, 1]), (7, 8), (9, 10)]],
    ids=["no link", "one link", "one cycle"],
)
def test_search_forest_handles_trivial_forests_and_single_cycle(spark, pairs):
    forest = traversal.search_forest(make_graph(spark, pairs), with_parents=True)
    assert collect_sorted(forest) == expected_search_trees(pairs)


def test_spanning_forest_breaks_ties_without_sort_aggregate(cluster, stored_plans):
    rng = random.Random(0)
    edges = [
        (rng.randrange(-15, 15), rng.randrange(-15, 15), rng.randrange(2))
        for _ in range(90)
    ]
    forest = spanning.minimum_spanning_forest(make_df(cluster, "src dst attr", edges))
    assert sorted(forest.collect()) == sorted(brute_force.spanning_forest(edges))
    assert not any("SortAggregate" in plan for plan in stored_plans)
