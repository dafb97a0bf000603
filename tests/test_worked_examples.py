"""Test small graphs whose results can be verified by hand. All people are fictional."""

import pytest

from hopweave import Graph
from hopweave.operators import components, degrees, report, traversal, triangles
from tests.helpers import make_graph, collect_sorted

# Six people (id, name, surname, age) and their contacts (src, dst, attr).
PEOPLE = [
    (1, "Alice", "Kensington", 28),
    (2, "Bob", "Kensington", 27),
    (3, "Charlie", "Hebdo", 65),
    (4, "David", "Hebdo", 42),
    (5, "Ed", "Guerrero", 55),
    (6, "Fran", "Souvignon", 50),
]
CONTACTS = [
    (2, 1, 7),
    (2, 4, 2),
    (3, 2, 4),
    (3, 6, 3),
    (4, 1, 1),
    (5, 2, 2),
    (5, 3, 8),
    (5, 6, 3),
]

THREE_COMPONENTS = [*(edge[:2] for edge in CONTACTS), (8, 7), (9, 8), (10, 11)]
TWO_COMPONENTS = [*THREE_COMPONENTS, (9, 10)]
FIVE_TRIANGLES = [
    *((1, 2), (2, 3), (3, 1), (3, 4), (3, 5), (4, 5), (6, 5)),
    *((7, 6), (6, 8), (7, 8), (7, 9), (9, 8), (8, 10), (10, 9)),
]
MULTIGRAPH = [(1, 2), (2, 1), (2, 3), (3, 1), (3, 1), (3, 3), (4, 5)]


@pytest.fixture(scope="module")
def people(spark) -> Graph:
    schema = "id bigint, name string, surname string, age int"
    return Graph.from_rows(spark, PEOPLE, CONTACTS, schema)


def test_report_lines(people):
    lines = collect_sorted(report.describe_people(people))

    def get_section(name: str) -> list[str]:
        return [line for section, line in lines if section == name]

    assert get_section("count") == ["The graph has 6 vertices"]
    assert get_section("vertex")[0] == "(1,(Alice,Kensington,28))"
    assert get_section("name") == [name for _, name, *_ in PEOPLE]
    assert (
        get_section("older")[0] == "Charlie Hebdo is 65 years old"
        and len(get_section("older")) == 4
    )
    assert len(get_section("edge")) == 8
    assert get_section("strong_edge") == [
        "There is an edge from Bob to Alice with value 7",
        "There is an edge from Ed to Charlie with value 8",
    ]
    assert get_section("degrees")[4:] == [
        "(5,(Ed,Guerrero,55,0,3))",
        "(6,(Fran,Souvignon,50,2,0))",
    ]


def test_people_graph_distances_and_triangle_counts(people):
    assert dict(traversal.hop_distances(people).collect()) == {
        1: 0,
        2: 1,
        4: 1,
        3: 2,
        5: 2,
        6: 3,
    }
    counts = dict(triangles.triangles_per_vertex(people).collect())
    assert counts == {1: 1, 2: 2, 3: 2, 4: 1, 5: 2, 6: 1}


def test_search_terminates_with_unreachable_vertices(spark):
    graph = make_graph(spark, THREE_COMPONENTS)
    unreachable_df = traversal.hop_distances(graph).filter("dist IS NULL")
    assert {row.id for row in unreachable_df.collect()} == {7, 8, 9, 10, 11}
    assert dict(components.component_sizes(graph).collect()) == {1: 6, 7: 3, 10: 2}


def test_search_forest_restarts_at_smallest_unvisited_id(spark):
    forest = traversal.search_forest(make_graph(spark, TWO_COMPONENTS))
    second_tree = forest.filter("root = 7").select("id", "dist")
    assert dict(second_tree.collect()) == {7: 0, 8: 1, 9: 2, 10: 3, 11: 4}
    assert collect_sorted(traversal.search_log(forest)) == [
        (1, 1, 6, 3, 5),
        (2, 7, 5, 4, 0),
    ]


def test_chain_of_triangles(spark):
    graph = make_graph(spark, FIVE_TRIANGLES)
    distances = sorted(traversal.hop_distances(graph).collect())
    assert [dist for _, dist in distances] == [0, 1, 1, 2, 2, 3, 4, 4, 5, 5]
    counts = sorted(triangles.triangles_per_vertex(graph).collect())
    assert [count for _, count in counts] == [1, 1, 2, 1, 1, 1, 2, 3, 2, 1]


@pytest.mark.parametrize(
    "edges, raw_count, true_count, list_count",
    [(TWO_COMPONENTS, 18, 3, 3), (FIVE_TRIANGLES, 30, 5, 5), (MULTIGRAPH, 16, 1, 2)],
)
def test_neighbor_lists_overcount_only_multigraphs(
    spark, edges, raw_count, true_count, list_count
):
    multiplicity_df = triangles.with_multiplicity(make_graph(spark, edges).edges)
    assert collect_sorted(triangles.neighbor_list_counts(multiplicity_df)) == [
        (raw_count, true_count, list_count)
    ]


def test_degrees_count_duplicate_edges_and_both_self_loop_endpoints(spark):
    degree_rows = collect_sorted(degrees.with_degrees(make_graph(spark, MULTIGRAPH)))
    assert degree_rows == [(1, 3, 1), (2, 1, 2), (3, 2, 3), (4, 0, 1), (5, 1, 0)]
