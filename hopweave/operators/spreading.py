"""Vertex programs for farthest-first k-center clustering and temporal earliest-arrival times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.graph import Graph, SimpleGraph
from hopweave.operators.components import connected_components
from hopweave.operators.paths import minimize_over_paths
from hopweave.operators.pregel import min_propagation_program, superstep
from hopweave.plans.checkpoints import materialize
from hopweave.plans.iteration import converge
from hopweave.plans.skew import skew_join, materialize_for_broadcast


def farthest_first_centers(graph: Graph, centers: int) -> DataFrame:
    """Select up to ``centers`` centres per component by farthest-first traversal.

    The first is the component's smallest id, and ties go to the smallest id (Gonzalez, 1985).
    Returns each vertex's ``id``, ``component``, nearest ``center`` (the earliest on ties), its
    ``center_no`` and the ``dist`` to it. Each search resumes from the previous distances, so it
    stops where an earlier centre is at least as close. Deep searches reuse one region layout.
    """
    if centers < 1:
        raise ValueError("centers must be at least 1")
    # Encode distance and centre in one rank, so messages are ordered by distance and then centre.
    increments = {"rank": str(centers)}
    vertices = connected_components(graph).selectExpr(
        "id", "component", "bigint(NULL) AS rank"
    )
    graph = graph.with_vertices(materialize(vertices)).map_vertices(
        chosen="id = component"
    )
    with graph.keeping_layouts() as graph:
        for center_no in range(1, centers + 1):
            if center_no > 1:
                unmarked = graph.with_vertices(graph.vertices.drop("chosen"))
                graph = unmarked.join_vertices(_select_next_centers(graph, centers))
            seeded = graph.map_vertices(rank=f"if(chosen, {center_no - 1}, rank)")
            graph = minimize_over_paths(seeded, increments, senders="chosen")
    nearest = graph.vertices.selectExpr(
        "id",
        "component",
        f"int(rank % {centers} + 1) AS center_no",
        f"rank DIV {centers} AS dist",
    )
    center_ids = materialize_for_broadcast(
        nearest.filter("dist = 0").selectExpr("component", "center_no", "id AS center")
    )
    assignments = skew_join(nearest, center_ids, "component", scope=["center_no"])
    return assignments.select("id", "component", "center", "center_no", "dist")


def earliest_arrivals(contacts: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the earliest ``arrival`` from each ``root`` at every other reachable ``id``.

    ``contacts (src, dst, time)`` are undirected edges, traversable only at their integer ``time``.
    Paths follow them in time order, may use several at the same time, and may wait at no cost.
    """
    temporal_graph = SimpleGraph.from_edges(
        contacts.dropna(subset="time"), scope=["time"]
    )
    root_ids = roots.select("id").dropna().distinct()
    state = root_ids.selectExpr(
        "id", "id AS root", f"{-(2**63)}L AS arrival", "true AS active"
    )
    program = min_propagation_program(arrival="if(time >= arrival, time, NULL)")
    with temporal_graph.adjacency() as adjacency:
        reached = converge(
            state, superstep(adjacency, program, state.columns, scope=["root"])
        )
    return reached.filter("id <> root").select("root", "id", "arrival")


def _select_next_centers(graph: Graph, centers: int) -> DataFrame:
    """Return each component's farthest non-centre ``id``, if any, flagged as ``chosen``."""
    candidates = graph.vertices.filter(f"rank >= {centers}")
    by_distance = candidates.groupBy("component", F.expr(f"rank DIV {centers} AS dist"))
    min_ids = by_distance.agg(F.expr("min(id) AS id"))
    farthest = min_ids.groupBy("component").agg(F.expr("max_by(id, dist) AS id"))
    return materialize(farthest.selectExpr("id", "true AS chosen"))
