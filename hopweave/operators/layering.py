"""Topological layering: condense strongly connected components and assign them to layers."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.graph import Graph
from hopweave.operators.pregel import VertexProgram, pregel
from hopweave.operators.reachability import strong_components
from hopweave.operators.regions import Regions
from hopweave.plans.checkpoints import materialize
from hopweave.plans.skew import skew_join, join_endpoints, materialize_for_broadcast

# Each vertex sends its message once, after all its predecessors have sent theirs (Kahn, 1962).
_LAYER_WHEN_READY = VertexProgram(
    send={"arrived": "1", "beyond": "layer + 1"},
    merge={"arrived": F.sum, "beyond": F.max},
    update={"waiting": "waiting - arrived", "layer": "greatest(layer, beyond)"},
    stay_active="waiting = arrived",
)


def with_strong_components(graph: Graph) -> Graph:
    """Add each vertex's strongly connected ``component``, identified by its smallest id."""
    return _with_vertex_attributes(
        graph, materialize(strong_components(graph).drop("size"))
    )


def condense(labelled_graph: Graph) -> Graph:
    """Build the condensation graph, with one vertex per ``component`` carrying its ``size``.

    Edges between components are deduplicated and use the same vertex cut as the input graph.
    """
    members = labelled_graph.vertices.select("id", "component")
    labelled_arcs = join_endpoints(labelled_graph.arcs, members)
    component_edges = labelled_arcs.selectExpr(
        "src_component AS src", "dst_component AS dst"
    ).filter("src <> dst")
    components = members.groupBy(F.expr("component AS id")).agg(
        F.expr("count(*) AS size")
    )
    condensed = Graph(
        materialize(components),
        materialize(component_edges.distinct()),
        cut=labelled_graph.cut,
    )
    condensed.arcs = condensed.edges
    return condensed.with_vertices(condensed.listed)


def layer_components(labelled_graph: Graph) -> Graph:
    """Add each vertex's component ``layer`` to the result of :func:`with_strong_components`."""
    layers = layer_vertices(condense(labelled_graph), known_acyclic=True).vertices
    component_layers = materialize_for_broadcast(
        layers.selectExpr("id AS component", "layer")
    )
    members = skew_join(
        labelled_graph.vertices.select("id", "component"), component_layers, "component"
    )
    return _with_vertex_attributes(
        labelled_graph, members.select("id", "component", "layer")
    )


def layer_vertices(graph: Graph, known_acyclic: bool = False) -> Graph:
    """Add each vertex's ``layer``, the number of edges on the longest path ending at it.

    Self-loops are ignored, and any other cycle raises ``ValueError``. Setting ``known_acyclic``
    skips the cycle check and allows deep layers to be computed in bulk.
    """
    # Sink vertices have no dependents, so they can be excluded from the supersteps.
    non_sinks = materialize(graph.arcs.selectExpr("src AS id").distinct())
    inner_arcs = materialize(
        skew_join(graph.arcs, non_sinks.toDF("dst"), "dst", "left_semi")
    )
    with graph.adjacency_of(inner_arcs) as adjacency:
        inbound = inner_arcs.selectExpr("dst AS id", "1 AS arcs")
        in_degrees = (
            inbound.union(non_sinks.selectExpr("id", "0")).groupBy("id").sum("arcs")
        )
        initial_state = in_degrees.toDF("id", "waiting").withColumn(
            "layer", F.expr("0L")
        )
        finish = (
            partial(_compute_remaining_layers, adjacency.arcs)
            if known_acyclic
            else None
        )
        state = pregel(
            adjacency,
            initial_state,
            _LAYER_WHEN_READY,
            senders="waiting = 0",
            finish=finish,
        )
    if not known_acyclic and (blocked_vertex := state.filter("waiting > 0").first()):
        raise ValueError(
            f"the graph has a cycle that leads to the vertex {blocked_vertex.id}"
        )
    layers = materialize_for_broadcast(state.select("id", "layer"))
    successor_layers = skew_join(
        graph.arcs, layers.toDF("src", "layer"), "src"
    ).selectExpr("dst", "layer + 1")
    candidate_layers = layers.union(successor_layers).union(
        graph.possible_loners.selectExpr("id", "0L")
    )
    max_layers = candidate_layers.groupBy("id").agg(F.expr("max(layer) AS layer"))
    return _with_vertex_attributes(graph, materialize(max_layers))


def _compute_remaining_layers(arcs: DataFrame, state: DataFrame) -> DataFrame:
    """Compute longest paths to pending vertices as shortest paths with an arc weight of -1."""
    pending_arcs = skew_join(
        arcs, state.filter("waiting > 0").selectExpr("id AS dst"), "dst", "left_semi"
    )
    reached = state.filter("layer > 0 OR waiting = 0").selectExpr(
        "id", "-layer AS height"
    )
    negated_layers = Regions(materialize(pending_arcs.select("src", "dst"))).spread(
        reached, height="-1"
    )
    return negated_layers.selectExpr("id", "-height AS layer")


def _with_vertex_attributes(graph: Graph, attributes: DataFrame) -> Graph:
    """Add or replace vertex columns from ``attributes``, which must have a row for every vertex."""
    other_attributes = graph.listed.drop(*attributes.columns[1:])
    has_only_id = other_attributes.columns == ["id"]
    return graph.with_vertices(
        attributes if has_only_id else other_attributes.join(attributes, "id", "right")
    )
