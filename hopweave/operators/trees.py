"""Compute depths and parents in a forest by tree contraction, at a cost independent of depth.

Each pass removes the leaves (rake) and splices out a third of the degree-2 vertices (compress), so
the link count drops by a constant fraction in expectation (Miller and Reif, 1985). The remaining
links are searched as one region. The removed vertices are then restored in reverse order, with
depths derived from their neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import exprs
from hopweave.graph import SimpleGraph, orient_edges
from hopweave.operators.regions import region_count, region_offers
from hopweave.plans.checkpoints import Checkpoint, materialize
from hopweave.plans.iteration import union_all
from hopweave.plans.skew import skew_join


def root_trees(
    forest: SimpleGraph, roots: DataFrame, with_parents: bool = False
) -> DataFrame:
    """Return each vertex's ``id``, ``root``, optional ``parent`` and ``dist`` from the root.

    ``forest`` must be acyclic. ``roots`` must be materialized and have exactly one ``id`` per tree.
    """
    start = roots.selectExpr("id", "id AS root", "0L AS dist")
    depths = _compute_depths(forest.links.selectExpr("a", "b", "1L AS hops"), start)
    if not with_parents:
        return depths
    children = forest.with_ends(depths, "inner").selectExpr(
        "if(a_dist > b_dist, a, b) AS id",
        "b_root AS root",
        "if(a_dist > b_dist, b, a) AS parent",
        "greatest(a_dist, b_dist) AS dist",
    )
    return materialize(children).unionByName(start, allowMissingColumns=True)


def _compute_depths(links: DataFrame, start: DataFrame) -> DataFrame:
    link_count, removals = links.count(), []
    # Each link accounts for three rows: two arcs and a vertex.
    links_per_region = link_count / region_count(links.sparkSession, 3 * link_count)
    while link_count > links_per_region:
        removals.append(
            materialize(_find_removable_vertices(links, start, seed=len(removals)))
        )
        contracted = Checkpoint(_contract_links(links, removals[-1]), links="count(*)")
        links = contracted.rows
        link_count = contracted.metrics["links"]
    depths = [start, materialize(_search_single_region(links, start))]
    for removed in reversed(removals):
        depths.append(
            materialize(_restore_removed_vertices(removed, union_all(depths)))
        )
    return union_all(depths)


def _find_removable_vertices(
    links: DataFrame, roots: DataFrame, seed: int
) -> DataFrame:
    """Return each ``id`` to remove in a pass, its neighbours ``a`` and ``b`` and the hops to them.

    ``b`` is null for leaves. A degree-2 vertex is removed only if its hash is smaller than both
    neighbours' hashes, so no two spliced vertices are adjacent. Roots are counted as having degree
    3 or more, so they are never removed.
    """
    endpoints = links.selectExpr(
        "stack(2, a, b, b, a) AS (id, other)", "hops", "1 AS links"
    )
    neighbor_aggs = exprs(
        "sum(links) AS links",
        "min(other) AS a",
        "min_by(hops, other) AS a_hops",
        "nullif(max(other), min(other)) AS b",
        "max_by(hops, other) AS b_hops",
    )
    id_hash, *neighbor_hashes = (
        F.xxhash64(F.lit(seed), name) for name in ("id", "a", "b")
    )
    return (
        endpoints.unionByName(
            roots.selectExpr("id", "3 AS links"), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(*neighbor_aggs)
        .filter(
            F.expr("links = 1")
            | F.expr("links = 2") & (id_hash < F.least(*neighbor_hashes))
        )
        .drop("links")
    )


def _contract_links(links: DataFrame, removed: DataFrame) -> DataFrame:
    """Return the links after one pass. A leaf next to a spliced vertex stays on the shortcut."""
    dropped = _incident_links(removed).selectExpr(
        "least(id, other) AS a", "greatest(id, other) AS b"
    )
    shortcuts = removed.filter("b IS NOT NULL").selectExpr(
        "a", "b", "a_hops + b_hops AS hops"
    )
    return links.join(dropped.hint("merge"), ["a", "b"], "left_anti").union(shortcuts)


def _search_single_region(links: DataFrame, start: DataFrame) -> DataFrame:
    """Compute the root and depth of each non-root vertex. ``links`` must fit in one region."""
    arcs = orient_edges(links, "either", ("a", "b"))
    arcs = arcs.selectExpr("0 AS region", "src", "dst", "hops AS dist", "0L AS root")
    connected_roots = start.join(arcs.selectExpr("src AS id"), "id", "left_semi")
    seeds = materialize(connected_roots.selectExpr("0 AS region", "id", "dist", "root"))
    return region_offers(arcs, seeds).select(*start.columns)


def _restore_removed_vertices(removed: DataFrame, depths: DataFrame) -> DataFrame:
    """Derive the root and depth of ``removed`` vertices from those remaining after their pass."""
    joined = skew_join(
        _incident_links(removed),
        depths.withColumnRenamed("id", "other"),
        "other",
        "inner",
    )
    return joined.groupBy("id").agg(
        *exprs("min(root) AS root", "min(dist + hops) AS dist")
    )


def _incident_links(removed: DataFrame) -> DataFrame:
    neighbors = removed.selectExpr(
        "id", "stack(2, a, a_hops, b, b_hops) AS (other, hops)"
    )
    return neighbors.filter("other IS NOT NULL")
