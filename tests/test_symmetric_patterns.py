"""Test that patterns that are symmetric across all their variables are expanded only once."""

import random
from itertools import permutations

import pytest

from hopweave import Graph
from hopweave.operators import patterns
from tests.helpers import make_df

FOUR_CYCLE = "ab bc cd da"
EDGES = random.Random(0).sample(list(permutations(range(10), 2)), 48)
DIRTY_EDGES = [*EDGES[:9], (3, 3), (None, 4), (5, None), (None, None)]
# Vertex 1 is duplicated, 6 has a null age, and 7 to 9 are missing from the vertex table.
AGES = [
    (0, 31),
    (1, 40),
    (1, 40),
    (2, 50),
    (3, 60),
    (4, 35),
    (5, 30),
    (6, None),
    (None, 45),
]
EXPECTED_IDS_BY_FILTER = {
    "age > 30": {0, 1, 2, 3, 4},
    "age IS NULL": {6, 7, 8, 9},
    "id = 2": {2},
}


@pytest.mark.parametrize(
    "session, required, forbidden, conditions, searches",
    [
        ("spark", FOUR_CYCLE, "ac ca", {"a": "age > 30"}, 1),
        ("strained_spark", FOUR_CYCLE, "ac ca", {"a": "age > 30"}, 1),
        ("spark", "ab cd ea bc de", "bd", {"c": "age IS NULL"}, 1),
        ("spark", "ab ba bc cb ca ac", "", {}, 1),
        ("spark", "ab ba", "", {}, 1),
        ("spark", FOUR_CYCLE, "", {"b": "id = 2"}, 4),
        ("spark", "ab bc ca", "", {"a": "age > 30", "b": "age IS NULL"}, 3),
        ("spark", "ab bc ac", "", {"a": "age > 30"}, 3),
    ],
)
def test_finds_all_matches_with_expected_search_count(
    request, monkeypatch, session, required, forbidden, conditions, searches
):
    def branches_spy(root, *args, original_branches=patterns._branches):
        search_roots.append(root)
        return original_branches(root, *args)

    spark = request.getfixturevalue(session)
    search_roots = []
    monkeypatch.setattr(patterns, "_branches", branches_spy)
    graph = Graph(
        make_df(spark, "id age", AGES), make_df(spark, "src dst", EDGES + DIRTY_EDGES)
    )
    required, forbidden = (
        list(map(tuple, edges.split())) for edges in (required, forbidden)
    )
    matches_df = patterns.match_pattern(graph, required, forbidden, conditions)
    expected = []
    for ids in permutations(range(10), len(matches_df.columns)):
        bindings = dict(zip(matches_df.columns, ids))
        matched_edges = [
            (x, y)
            for x, y in required + forbidden
            if (bindings[x], bindings[y]) in EDGES
        ]
        if matched_edges == required and all(
            bindings[x] in EXPECTED_IDS_BY_FILTER[predicate]
            for x, predicate in conditions.items()
        ):
            expected.append(ids)
    assert expected and sorted(matches_df.collect()) == expected
    assert len(search_roots) == searches


@pytest.mark.parametrize("conditions", [{}, {"a": "age > 30"}])
def test_returns_no_matches_when_all_edges_are_filtered_out(spark, conditions):
    graph = Graph(make_df(spark, "id age", AGES), make_df(spark, "src dst", EDGES))
    cycle = list(map(tuple, FOUR_CYCLE.split()))
    matches_df = patterns.match_pattern(
        graph, cycle, (), conditions, edge_condition="src < 0"
    )
    assert matches_df.columns == list("abcd") and not matches_df.collect()
