"""Tests for patterns that forbid an edge in one or both directions."""

import random
from itertools import permutations

from hopweave.operators import patterns
from hopweave.plans.skew import lookup_repeats
from tests.helpers import make_graph


def test_edge_forbidden_in_both_directions_uses_one_anti_join(spark, monkeypatch):
    def join_spy(df, lookup_df, on, how):
        join_types.append(how)
        return lookup_repeats(df, lookup_df, on, how)

    join_types = []
    edges = set(random.Random(0).sample(list(permutations(range(12), 2)), 45))
    monkeypatch.setattr(patterns, "lookup_repeats", join_spy)
    required = [("a", "b"), ("b", "c")]
    forbidden = [("a", "c"), ("b", "a"), ("c", "a")]
    matches = patterns.match_pattern(make_graph(spark, edges), required, forbidden)
    assert sorted(matches.collect()) == [
        (a, b, c)
        for a, b, c in permutations(range(12), 3)
        if {(a, b), (b, c)} <= edges and not {(a, c), (b, a), (c, a)} & edges
    ]
    assert join_types.count("left_anti") == 2
