"""Tests on small graphs with hand-computed expected results."""

from datetime import date

import pytest

from hopweave import Graph
from hopweave.operators import centrality, crawls, traversal, triangles
from hopweave.operators.component_reports import component_changes
from tests.helpers import make_graph, collect_sorted, make_df

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_pagerank_redistributes_dangling_vertex_score(spark):
    # Scores start at 1/2 and are 3/8 and 5/8 after one iteration. In the second iteration,
    # both vertices get 1/4 + 5/32, and vertex 2 gets another 3/16.
    scores = dict(
        centrality.pagerank(make_graph(spark, [(1, 2)]), 2, damping=0.5).collect()
    )
    assert scores == pytest.approx({1: 13 / 32, 2: 19 / 32})


def test_cheapest_paths_minimize_cost_then_hop_count(spark):
    edges = [
        (1, 2, 9),
        (1, 3, 1),
        (2, 3, 2),
        (2, 4, 0),
        (1, 4, 3),
        (4, 5, -1),
        (4, 6, None),
    ]
    graph = Graph.from_edges(make_df(spark, "src dst attr", edges))
    unreachable = [(5, None, None), (6, None, None)]
    reachable = [(1, 0, 0), (2, 3, 2), (3, 1, 1), (4, 3, 1)]
    assert collect_sorted(traversal.cheapest_paths(graph)) == reachable + unreachable


def test_directed_census_distinguishes_all_seven_triangle_types(spark):
    mutual = [(0, 1), (1, 0)]
    motifs = {
        "cycle": [(0, 1), (1, 2), (2, 0)],
        "transitive": [(0, 1), (1, 2), (0, 2)],
        "fan_out": [*mutual, (2, 0), (2, 1)],
        "fan_in": [*mutual, (0, 2), (1, 2)],
        "relay": [*mutual, (0, 2), (2, 1)],
        "two_mutual": [*mutual, (1, 2), (2, 1), (0, 2)],
        "all_mutual": [*mutual, (1, 2), (2, 1), (0, 2), (2, 0)],
    }
    counts = {motif: count for count, motif in enumerate(motifs, start=1)}
    edges = [
        (100 * count + 10 * i + (src + i) % 3, 100 * count + 10 * i + (dst + i) % 3)
        for motif, count in counts.items()
        for i in range(count)
        for src, dst in motifs[motif]
    ]
    assert (
        dict(triangles.directed_census(make_df(spark, "src dst", edges)).collect())
        == counts
    )


def test_churn_compares_only_consecutive_crawls(spark):
    first, second, third = (date(2024, 3, day) for day in (4, 11, 18))
    edges = {first: [(1, 2), (1, 2), (2, 3)], second: [(2, 1), (1, 2)], third: [(2, 3)]}
    rows = [(*edge, day) for day in edges for edge in edges[day]]
    churn = crawls.crawl_churn(
        spark.createDataFrame(rows, "src long, dst long, crawl_date date")
    )
    assert sorted(churn.collect()) == [
        (second, first, 0, 1, 2, 1, 1, 1),
        (third, second, 1, 1, 1, 1, 2, 0),
    ]


def test_component_changes_reports_simultaneous_split_and_merge(spark):
    old_graph = make_graph(spark, [(1, 2), (2, 3), (4, 5), (6, 7)])
    new_edges = make_df(spark, "src dst", [(1, 2), (3, 4), (4, 5), (0, 6), (6, 7)])
    assert collect_sorted(component_changes(old_graph, new_edges)) == [
        (1, 1, 2, True, False),
        (1, 3, 1, True, True),
        (4, 3, 2, False, True),
        (6, 0, 2, False, False),
    ]
