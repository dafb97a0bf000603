"""Connected components, with edge direction ignored.

The graph is contracted iteratively. Each task merges the vertices connected by its local edges.
When tasks assign different labels to a vertex, those labels are connected in the next, smaller
graph. Labels are chosen in pseudo-random order, so each pass removes at least a quarter of the
vertices in expectation and the number of passes is logarithmic regardless of graph diameter.
"""

import itertools
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import exprs
from hopweave.functions.contraction import label_chunks
from hopweave.graph import Graph
from hopweave.operators.layout import VertexCut
from hopweave.plans.checkpoints import Checkpoint, materialize
from hopweave.plans.skew import (
    HotKeys,
    skew_join,
    join_endpoints,
    materialize_for_broadcast,
)


def label_components(
    edges: DataFrame, scope: Sequence[str] = (), cut: VertexCut | None = None
) -> DataFrame:
    """Return each endpoint's ``id`` and ``label``, an arbitrary member of its component.

    Each value of the ``scope`` columns defines a separate graph; all are labelled in one run. If
    ``cut`` is given, the first pass merges within its partitions. Only that pass shuffles the
    input edges.
    """
    levels = []
    for seed in itertools.count():
        contracted = contract(edges, scope, seed, None if seed else cut)
        level = Checkpoint(contracted, unmerged="count_if(seen <> label)")
        levels.append(level.rows.filter("is_first").selectExpr("id", "label", *scope))
        if not level.metrics["unmerged"]:
            break
        edges = level.rows.filter("seen <> label").selectExpr(
            "seen AS src", "label AS dst", *scope
        )
    labels = levels.pop()
    while levels:
        label_mapping = materialize_for_broadcast(
            labels.selectExpr("id AS label", "label AS merged", *scope)
        )
        labels = skew_join(
            levels.pop(), label_mapping, "label", scope=scope
        ).selectExpr("id", "coalesce(merged, label) AS label", *scope)
    return labels


def group_sizes(labels: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the smallest id (``component``) and vertex count (``size``) for each ``label``."""
    aggregates = exprs("min(id) AS component", "count(*) AS size")
    return labels.groupBy(*exprs("label", *scope)).agg(*aggregates)


def canonicalize_labels(labels: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Replace each vertex's ``label`` with its group's ``component`` and ``size``."""
    labels = materialize(labels)
    joined = skew_join(
        labels,
        materialize_for_broadcast(group_sizes(labels, scope)),
        "label",
        scope=scope,
    )
    return joined.selectExpr("id", "component", "size", *scope)


def edges_with_self_loops(graph: Graph) -> DataFrame:
    """Return ``(src, dst)`` edges plus a self-loop per listed vertex to keep isolated vertices."""
    return graph.edges.selectExpr("src", "dst").union(
        graph.listed.selectExpr("id", "id")
    )


def component_labels(graph: Graph) -> DataFrame:
    """Run :func:`label_components` on all vertices, using the graph's vertex cut if it has one."""
    return label_components(edges_with_self_loops(graph), cut=graph.cut)


def component_sizes(graph: Graph) -> DataFrame:
    """Return one row per component, with ``component`` (its smallest id) and ``size``."""
    return group_sizes(component_labels(graph)).drop("label")


def connected_components(graph: Graph) -> DataFrame:
    """Return each vertex's ``id``, ``component`` (smallest member id) and component ``size``."""
    return canonicalize_labels(component_labels(graph))


def count_components(graph: Graph) -> DataFrame:
    """Return a single row with the counts of ``vertices`` and ``components``."""
    return component_sizes(graph).selectExpr(
        "nvl(sum(size), 0) AS vertices", "count(*) AS components"
    )


def size_distribution(graph: Graph) -> DataFrame:
    """Return the number of ``components`` of each ``size`` and their ``vertex_share``."""
    histogram = (
        component_sizes(graph).groupBy("size").agg(F.expr("count(*) AS components"))
    )
    # V vertices yield at most sqrt(2 * V) distinct sizes, so the unpartitioned window stays small.
    return histogram.selectExpr(
        "*", "size * components / sum(size * components) OVER () AS vertex_share"
    )


def changed_labels(
    labels: DataFrame,
    new_edges: DataFrame,
    fetch_members: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the rows to upsert into stored ``labels (id, component)`` when edges are added.

    Each stored component is treated as a single vertex, so the old edges are not needed. Edges
    that were already applied produce no rows. If ``fetch_members`` is provided to load the stored
    rows for given ``component`` values, ``labels`` only needs to cover the new edges' endpoints.
    """
    labelled_edges = materialize(
        join_endpoints(new_edges.selectExpr("src", "dst"), labels)
    )
    component_edges = labelled_edges.filter(
        "NOT nvl(src_component = dst_component, false)"
    ).selectExpr("nvl(src_component, src) AS src", "nvl(dst_component, dst) AS dst")
    component_mapping = materialize(
        canonicalize_labels(label_components(component_edges)).selectExpr(
            "id AS component", "component AS merged"
        )
    )
    new_vertices = (
        labelled_edges.selectExpr(
            "stack(2, src, src_component, dst, dst_component) AS (component, stored)"
        )
        .filter("stored IS NULL")
        .distinct()
    )
    inserts = component_mapping.join(new_vertices, "component", "left_semi").selectExpr(
        "component", "merged"
    )
    changed_components = component_mapping.filter("component <> merged")
    if fetch_members:
        labels = fetch_members(
            changed_components.join(new_vertices, "component", "left_anti")
        )
    updates = skew_join(labels, changed_components, "component", "inner")
    return updates.selectExpr("id", "merged AS component").union(inserts)


def contract(
    edges: DataFrame, scope: Sequence[str], seed: int, cut: VertexCut | None
) -> DataFrame:
    """Run one contraction pass.

    Returns a row per vertex and candidate label (``seen``), with the vertex's chosen ``label``.
    """
    oriented_edges = _orient_to_avoid_skew(edges, scope, deduplicate=seed > 0)
    if cut:
        partitioned = cut.place(
            oriented_edges.toDF("src", "dst", *scope), undirected=True
        )
        partitioned = partitioned.selectExpr("src AS a", "dst AS b", *scope)
    else:
        partitioned = oriented_edges.repartition(*exprs("a", *scope))
    vertex_window = f"OVER (PARTITION BY {', '.join(['id', *scope])} ORDER BY label)"
    return (
        # Sort to keep a vertex's edges in one chunk and make labels deterministic on task retry.
        partitioned.sortWithinPartitions(*exprs(*scope, "a", "b"))
        .mapInArrow(
            partial(label_chunks, seed=seed),
            oriented_edges.toDF("id", "label", *scope).schema,
        )
        .selectExpr(
            "id",
            *scope,
            "label AS seen",
            f"min(label) {vertex_window} AS label",
            f"row_number() {vertex_window} = 1 AS is_first",
        )
    )


def _orient_to_avoid_skew(
    edges: DataFrame, scope: Sequence[str], deduplicate: bool
) -> DataFrame:
    """Return the edges as ``(a, b)``, oriented to avoid skew on ``a``.

    An edge incident to a hub is keyed by its other endpoint. Hub-to-hub edges, which include all
    heavily duplicated edges, are few after deduplication. Other duplicates are harmless, and
    removing them is only worth a shuffle in contracted graphs, where most edges are duplicates.
    """
    hubs = HotKeys(edges, "src", "dst")
    swap_condition = (
        f"{hubs.contain('src')} OR (src > dst AND NOT {hubs.contain('dst')})"
    )
    oriented = edges.selectExpr(
        f"if({swap_condition}, dst, src) AS a",
        f"if({swap_condition}, src, dst) AS b",
        *scope,
    )
    if deduplicate:
        return oriented.distinct()
    return oriented.filter(f"NOT {hubs.contain('a')}").union(
        oriented.filter(hubs.contain("a")).distinct()
    )
