from collections import defaultdict
from itertools import product

import pytest
from pyspark import StorageLevel

from hopweave import Graph
from hopweave.operators import degrees, layout
from hopweave.queries.dataset import Dataset
from hopweave.schema import SchemaError
from tests.helpers import final_plan, collect_sorted, make_df


@pytest.fixture
def graph(spark) -> Graph:
    vertices = make_df(spark, "id age", [(1, 40), (1, 30), (2, None), (9, 50)])
    return Graph.from_tables(
        vertices, make_df(spark, "src dst", [(1, 2), (1, 2), (2, 3)])
    )


def test_vertices_are_deduplicated_and_include_unlisted_endpoints(graph):
    assert collect_sorted(graph.vertices) == [(1, 30), (2, None), (3, None), (9, 50)]


def test_schema_errors_identify_table_and_column(graph):
    with pytest.raises(
        SchemaError, match="vertex table: id must be bigint but is string"
    ):
        Graph.from_tables(graph.listed.selectExpr("string(id) AS id"), graph.edges)
    with pytest.raises(
        SchemaError, match="edge table: dst must be bigint but is missing"
    ):
        Graph.from_tables(graph.listed, graph.edges.drop("dst"))


def test_map_vertices_can_be_chained(graph):
    first = graph.map_vertices(dist="if(id = 3, 0, NULL)")
    second = first.map_vertices(dist="if(id = 9, 0, dist)")
    assert collect_sorted(second.vertices.drop("age")) == [
        (1, None),
        (2, None),
        (3, 0),
        (9, 0),
    ]


def test_join_vertices_fills_in_defaults(graph):
    joined = graph.join_vertices(degrees.in_degrees(graph), {"in_degree": 0})
    assert collect_sorted(joined.vertices) == [
        (1, 30, 0),
        (2, None, 2),
        (3, None, 1),
        (9, 50, 0),
    ]


def test_subgraph_filter_applies_to_unlisted_vertices(graph):
    filtered = graph.subgraph("age IS NULL")
    assert collect_sorted(filtered.edges) == [(2, 3)]
    assert collect_sorted(filtered.subgraph("age IS NULL").vertices) == [
        (2, None),
        (3, None),
    ]


def test_attribute_names_can_contain_spaces(graph):
    renamed = Graph.from_tables(graph.listed.toDF("id", "years old"), graph.edges)
    assert renamed.triplets.columns == ["src", "dst", "src_years old", "dst_years old"]


def test_persist_and_unpersist(graph):
    assert (
        graph.persist(StorageLevel.DISK_ONLY).edges.storageLevel
        == StorageLevel.DISK_ONLY
    )
    assert graph.unpersist().edges.storageLevel == StorageLevel.NONE


def test_triplets_support_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    triplets = Dataset(spark, awkward_dir).people_graph().triplets
    plan = final_plan(triplets.filter("attr > 5").select("src_name", "dst_name"))
    assert "GreaterThan(attr,5)" in plan
    assert "struct<id:bigint,name:string>" in plan and "surname" not in plan


@pytest.mark.parametrize("parts, most_per_vertex", [(1, 1), (7, 5), (9, 5), (12, 6)])
def test_grid_uses_all_partitions_and_bounds_vertex_replication(
    spark, parts, most_per_vertex
):
    edges = make_df(spark, "src dst", product(range(60), repeat=2))
    assignments = layout.repartition_edges(edges, "grid", parts).selectExpr(
        "*", "spark_partition_id()"
    )
    partitions_by_vertex = defaultdict(set)
    for src, dst, partition_id in assignments.collect():
        partitions_by_vertex[src].add(partition_id)
        partitions_by_vertex[dst].add(partition_id)
    assert set().union(*partitions_by_vertex.values()) == set(range(parts))
    assert max(map(len, partitions_by_vertex.values())) <= most_per_vertex


def test_layout_preserves_partition_count_and_rejects_unknown_strategy(graph):
    edges = graph.edges.repartition(5)
    assert layout.repartition_edges(edges, "random").rdd.getNumPartitions() == 5
    with pytest.raises(ValueError, match="strategy must be one of"):
        layout.assign_partitions(edges, "diagonal", 4)
