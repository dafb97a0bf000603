"""Jobs for topological layering, balanced graph partitioning and vertex colouring."""

from pyspark.sql import SparkSession

from hopweave.jobs.base import JobResult, publish_result
from hopweave.operators import coloring, layering, partitioning
from hopweave.plans.skew import skew_join
from hopweave.sources.edge_list import EdgeList
from hopweave.sources.tables import GraphTables


def layer_graph(spark: SparkSession, source: EdgeList, output: str) -> JobResult:
    """Compute each vertex's strongly connected component and topological layer."""
    layered = layering.layer_components(
        layering.with_strong_components(source.load(spark))
    )
    metrics = {
        "components": "count_if(id = component)",
        "layers": "nvl(max(layer) + 1, 0)",
    }
    return publish_result(layered.vertices, output, **metrics)


def cut_graph(
    spark: SparkSession,
    tables: GraphTables,
    output: str,
    parts: int,
    imbalance: float = 0.1,
    seed: int = 0,
) -> JobResult:
    """Split a graph into balanced partitions with a small edge cut and write it by partition.

    No partition exceeds the average size by more than ``imbalance``. Vertices are written to
    ``output/vertices`` and edges to ``output/edges``, each in its source vertex's partition.
    """
    graph = tables.load(spark)
    vertices = publish_result(
        partitioning.balanced_cut(graph, parts, imbalance, seed).hint(
            "rebalance", "part"
        ),
        f"{output}/vertices",
        ["part"],
        cut_share="nvl(try_divide(sum(cut_links), sum(links)), 0)",
    )
    src_partitions = vertices.rows.selectExpr("id AS src", "part")
    partitioned = skew_join(
        graph.edges.drop("part"), src_partitions, "src", hot=graph.hubs
    )
    edges = publish_result(
        partitioned.hint("rebalance", "part"),
        f"{output}/edges",
        ["part"],
        edges="count(*)",
    )
    sizes = dict(vertices.rows.groupBy("part").count().take(parts))
    return vertices.reporting(
        sizes=[sizes.get(part, 0) for part in range(parts)], **edges.report
    )


def color_vertices(
    spark: SparkSession, tables: GraphTables, output: str, seed: int = 0
) -> JobResult:
    """Colour a graph greedily, giving each vertex the lowest colour unused by its neighbours."""
    colored = coloring.greedy_colors(tables.load(spark), seed)
    return publish_result(colored, output, colors="nvl(max(color) + 1, 0)")
