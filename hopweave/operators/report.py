"""Text reports for a graph of people. Values are rendered unchanged, and nulls as ``null``."""

from pyspark.sql import DataFrame

from hopweave.functions.text import template_to_sql
from hopweave.graph import Graph
from hopweave.operators.degrees import with_degrees
from hopweave.plans.checkpoints import materialize

# Report line templates.
COUNT_LINE = "The graph has {vertices} vertices"
VERTEX_LINE = "({id},({name},{surname},{age}))"
NAME_LINE = "{name}"
OLDER_LINE = "{name} {surname} is {age} years old"
EDGE_LINE = "There is an edge from {src_name} to {dst_name} with value {attr}"
DEGREES_LINE = "({id},({name},{surname},{age},{in_degree},{out_degree}))"


def count_vertices(graph: Graph) -> DataFrame:
    """Return one row with the number of ``vertices``."""
    return graph.ids.selectExpr("count(*) AS vertices")


def describe_edges(graph: Graph) -> DataFrame:
    """Return each edge with a ``line`` that describes it using the names of its endpoints."""
    return graph.triplets.selectExpr(
        "src", "dst", "attr", f"{template_to_sql(EDGE_LINE)} AS line"
    )


def describe_people(
    graph: Graph, age_threshold: int = 30, weight_threshold: int = 5
) -> DataFrame:
    """Build the report rows ``(section, line)`` in one pass over vertices and one over triplets."""
    vertices = materialize(with_degrees(graph))
    count_line = vertices.selectExpr("count(*) AS vertices").selectExpr(
        "'count'", template_to_sql(COUNT_LINE)
    )
    vertex_lines = vertices.selectExpr(f"""stack(4,
            'vertex', {template_to_sql(VERTEX_LINE)},
            'name', {template_to_sql(NAME_LINE)},
            'older', if(age > {age_threshold}, {template_to_sql(OLDER_LINE)}, NULL),
            'degrees', {template_to_sql(DEGREES_LINE)}
        ) AS (section, line)""")
    sections_expr = (
        f"if(attr > {weight_threshold}, array('edge', 'strong_edge'), array('edge'))"
    )
    edge_lines = describe_edges(graph).selectExpr(f"explode({sections_expr})", "line")
    return vertex_lines.filter("line IS NOT NULL").union(edge_lines).union(count_line)
