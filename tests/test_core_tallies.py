"""Tests that k-core decomposition keeps variable-length count state only for the dense core."""

import random
from itertools import combinations

from hopweave.operators import cohesion
from tests import brute_force
from tests.helpers import make_graph


def test_count_state_includes_only_high_core_vertices(spark, monkeypatch):
    original, states = cohesion._lower_claims, []

    def lower_claims_spy(adjacency):
        return lambda state: states.append(state) or original(adjacency)(state)

    monkeypatch.setattr(cohesion, "_lower_claims", lower_claims_spy)
    rng = random.Random(0)
    cliques = (range(8), range(10, 19), range(20, 32))
    pairs = [pair for clique in cliques for pair in combinations(clique, 2)]
    pairs += [(rng.randrange(90), rng.randrange(90)) for _ in range(120)]
    pairs += [(100, 101), (100, 102), (103, 103)]
    expected = brute_force.core_numbers(brute_force.build_neighbors(pairs))
    result = cohesion.core_numbers(make_graph(spark, pairs))
    assert sorted(result.collect()) == sorted(expected.items())
    assert {0, 1, 2, 7, 8, 11} <= set(expected.values())
    assert states[0].count() == sum(core >= 8 for core in expected.values())
