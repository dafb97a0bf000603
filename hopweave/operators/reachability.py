"""Directed reachability: strongly connected components (SCCs) and bow-tie decomposition."""

import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import exprs
from hopweave.graph import Graph
from hopweave.operators.components import (
    component_labels,
    group_sizes,
    canonicalize_labels,
)
from hopweave.operators.degrees import edge_degrees
from hopweave.operators.pregel import smallest_by_direction
from hopweave.operators.traversal import directed_search
from hopweave.plans.checkpoints import Checkpoint, materialize
from hopweave.plans.iteration import hops_by_level, union_all
from hopweave.plans.skew import join_endpoints

_FIRST_MARK = "-9223372036854775808L"

# Below this vertex count, a sweep costs less than the pivot searches that would shrink its input.
_MANY_VERTICES = 20_000
# Pivot searches stop once their visited count exceeds this multiple of their frontier size.
_TAIL_RATIO = 16


def strong_components(graph: Graph) -> DataFrame:
    """Return each vertex's ``id``, ``component`` (the smallest id in its SCC) and SCC ``size``."""
    sweep_labels = [labels for labels, _ in _peel_components(graph)]
    if not sweep_labels:
        return graph.ids.selectExpr("id", "id AS component", "1L AS size")
    components = canonicalize_labels(union_all(sweep_labels), ["sweep"])
    ids = graph.arcs.selectExpr("explode(array(src, dst)) AS id").union(
        graph.possible_loners
    )
    members = ids.distinct().join(components, "id", "left")
    return members.selectExpr(
        "id", "nvl(component, id) AS component", "nvl(size, 1) AS size"
    )


def largest_strong_component(graph: Graph) -> DataFrame:
    """Return the ``id`` of each vertex in the largest SCC, breaking ties by smallest id."""
    sweep_labels = []
    for labels, has_majority in _peel_components(graph):
        sweep_labels.append(labels)
        if has_majority:
            break
    if sweep_labels:
        labels = union_all(sweep_labels)
        largest = (
            group_sizes(labels, ["sweep"]).orderBy(F.desc("size"), "component").first()
        )
        if largest["size"] > 1:
            return labels.filter(
                f"sweep = {largest.sweep} AND label = {largest.label}L"
            ).select("id")
    return graph.smallest_id


def bow_tie(graph: Graph) -> DataFrame:
    """Return each vertex's bow-tie ``region`` and its distance in ``hops`` from the largest SCC.

    The regions are ``core`` (the SCC itself), ``in`` (can reach the core), ``out`` (reachable from
    the core), ``attached`` (only weakly connected to it) and ``apart`` (disconnected from it).
    ``hops`` is null for the last two.
    """
    core = largest_strong_component(graph)
    distances = directed_search(graph, core, ["in", "out"]).filter(
        "dist > 0 OR direction = 'in'"
    )
    weak_components = materialize(component_labels(graph))
    core_label = (
        weak_components.join(core.limit(1), "id").selectExpr("max(label)").first()[0]
    )
    return (
        weak_components.withColumn("attached", F.col("label") == core_label)
        .join(distances, "id", "left")
        .selectExpr(
            "id",
            "if(dist = 0, 'core', nvl(direction, if(attached, 'attached', 'apart'))) AS region",
            "dist AS hops",
        )
    )


def _peel_components(graph: Graph) -> Iterator[tuple[DataFrame, bool]]:
    """Find SCCs in successive sweeps. Vertices that are never yielded are not on any cycle.

    Each sweep assigns every vertex a unique label and propagates the minimum forward and backward.
    If a vertex's two minimums are equal, that label identifies its SCC. Vertices of an unresolved
    SCC still share both labels, so only arcs whose endpoints have matching labels are kept for the
    next sweep. Labels are pseudo-random, which splits chains of SCCs in many places at once, except
    that the pivot (the vertex with the highest in-degree times out-degree) gets the smallest.

    Yields ``(id, label, sweep)`` and whether the pivot's SCC holds a majority of the sweep's
    vertices, in which case no later SCC can be as large.
    """
    arcs = graph.arcs
    for sweep in itertools.count():
        candidates = Checkpoint(
            edge_degrees(arcs).filter("in_degree > 0 AND out_degree > 0"),
            vertices="count(*)",
            pivot="max_by(id, double(in_degree) * out_degree)",
        )
        if not candidates.metrics["vertices"]:
            return
        ids = candidates.rows.selectExpr("id")
        arcs = materialize(join_endpoints(arcs, ids, "left_semi"))
        is_large = candidates.metrics["vertices"] >= _MANY_VERTICES
        propagate_labels = (
            _propagate_with_contracted_core if is_large else _propagate_min_labels
        )
        labels = Checkpoint(
            propagate_labels(
                Graph(ids, arcs, cut=graph.cut), candidates.metrics["pivot"], sweep
            ),
            with_pivot=f"count_if(upstream = {_FIRST_MARK} AND downstream = {_FIRST_MARK})",
        )
        resolved = labels.rows.filter("upstream = downstream")
        yield (
            resolved.selectExpr("id", "upstream AS label", f"{sweep} AS sweep"),
            2 * labels.metrics["with_pivot"] > candidates.metrics["vertices"],
        )
        arcs = materialize(
            join_endpoints(arcs, labels.rows.filter("upstream <> downstream"), "inner")
            .filter("src_upstream = dst_upstream AND src_downstream = dst_downstream")
            .selectExpr("src", "dst")
        )


def _propagate_min_labels(graph: Graph, pivot: int, sweep: int) -> DataFrame:
    # The hash of a single 64-bit value is one-to-one, so every vertex gets a unique label.
    label_expr = f"xxhash64({sweep}, id) ^ xxhash64({sweep}, {pivot}L) ^ {_FIRST_MARK}"
    start = graph.listed.selectExpr("id", f"{label_expr} AS value")
    return smallest_by_direction(graph, start, ["out", "in"]).toDF(
        "id", "upstream", "downstream"
    )


def _propagate_with_contracted_core(graph: Graph, pivot: int, sweep: int) -> DataFrame:
    """Run :func:`_propagate_min_labels` after contracting most of the pivot's SCC into the pivot.

    Any vertex that reaches or is reachable from that SCC gets the pivot's label anyway, so the
    labels are unchanged, and the supersteps avoid processing a giant component.
    """
    core = materialize(_find_pivot_core(graph, pivot))
    edges_with_pivot = join_endpoints(
        graph.edges, core.selectExpr("id", f"{pivot}L AS pivot"), hot=graph.hubs
    )
    contracted_edges = edges_with_pivot.selectExpr(
        "nvl(src_pivot, src) AS src", "nvl(dst_pivot, dst) AS dst"
    )
    remaining_vertices = graph.listed.join(core, "id", "left_anti")
    contracted_graph = Graph(
        materialize(remaining_vertices),
        Graph.from_edges(contracted_edges).arcs,
        cut=graph.cut,
    )
    core_labels = core.selectExpr(
        "id", f"{_FIRST_MARK} AS upstream", f"{_FIRST_MARK} AS downstream"
    )
    return _propagate_min_labels(contracted_graph, pivot, sweep).union(core_labels)


def _find_pivot_core(graph: Graph, pivot: int) -> DataFrame:
    """Return the ``id`` of other vertices found by both forward and backward BFS from the pivot.

    Each vertex is expanded once per search. The searches stop early to skip the long tail of
    small frontiers.
    """
    searches = {"from_pivot": "forward", "to_pivot": "backward"}
    message_exprs = [
        f"{search} AND {direction} AS {search}"
        for search, direction in searches.items()
    ]
    first_visit_exprs = exprs(
        *(f"nvl(bool_and(is_new) FILTER (WHERE {s}), false) AS {s}" for s in searches)
    )
    is_reached, visited_counts = " OR ".join(searches), dict.fromkeys(searches, 1)
    levels = [
        graph.spark.range(1).selectExpr(
            f"{pivot}L AS id", *(f"true AS {s}" for s in searches)
        )
    ]
    with graph.two_way_adjacency() as adjacency:
        for _ in range(hops_by_level(graph.spark)):
            messages = adjacency.scatter(levels[-1].selectExpr("*", "true AS active"))
            candidates = messages.selectExpr(
                "dst AS id", *message_exprs, "true AS is_new"
            ).filter(is_reached)
            visited = union_all(levels).selectExpr("*", "false AS is_new")
            frontier = (
                candidates.union(visited)
                .groupBy("id")
                .agg(*first_visit_exprs)
                .filter(is_reached)
            )
            level = Checkpoint(
                frontier, **{search: f"count_if({search})" for search in searches}
            )
            levels.append(level.rows)
            visited_counts = {
                search: visited_counts[search] + level.metrics[search]
                for search in searches
            }
            if all(
                level.metrics[search] * _TAIL_RATIO < visited_counts[search]
                for search in searches
            ):
                break
    reachability = (
        union_all(levels)
        .groupBy("id")
        .agg(*exprs(*(f"bool_or({s}) AS {s}" for s in searches)))
    )
    return reachability.filter(f"from_pivot AND to_pivot AND id <> {pivot}L").select(
        "id"
    )
