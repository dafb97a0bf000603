"""Balanced graph partitioning that keeps neighbours in the same partition.

Clusters are merged hierarchically: at each level, a cluster merges with its most densely connected
neighbour, so the cluster count at least halves. This yields a vertex ordering in which every
cluster at every level is a contiguous range, and the ordering is split at equal intervals (Aydin,
Bateni and Mirrokni, 2016). The allowed imbalance is used to align each split with a cluster
boundary. Every step is a join or an aggregation, and the partition size bound holds on any graph.
"""

import itertools
import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import exprs
from hopweave.graph import Graph, aggregate_links
from hopweave.operators.components import label_components
from hopweave.plans.checkpoints import Checkpoint, materialize
from hopweave.plans.ranking import running_sums
from hopweave.plans.skew import skew_join, join_endpoints, materialize_for_broadcast


def balanced_cut(
    graph: Graph, parts: int, imbalance: float = 0.1, seed: int = 0
) -> DataFrame:
    """Partition the graph and return each vertex's ``id``, ``part``, ``links`` and ``cut_links``.

    ``part`` is zero-based, and ``cut_links`` counts the links to other partitions. No partition has
    more than ``1 + imbalance`` times the average number of vertices, rounded up. The result is
    deterministic for a given ``seed``, regardless of how the input DataFrames are partitioned.
    """
    simple_graph = graph.simple
    sizes = graph.ids.selectExpr("id", "1L AS size")
    assignments = materialize(
        assign_by_locality(simple_graph.links, sizes, parts, imbalance, seed)
    )
    endpoints = simple_graph.with_ends(assignments).selectExpr(
        "stack(2, a, a_part, b, b_part) AS (id, part)", "a_part <> b_part AS is_cut"
    )
    counts = exprs("count(is_cut) AS links", "count_if(is_cut) AS cut_links")
    return (
        endpoints.unionByName(assignments, allowMissingColumns=True)
        .groupBy("id", "part")
        .agg(*counts)
    )


def assign_by_locality(
    links: DataFrame, sizes: DataFrame, parts: int, imbalance: float, seed: int = 0
) -> DataFrame:
    """Assign a ``part`` to each ``id`` in ``sizes (id, size)``, cutting few ``links (a, b)``.

    Sizes must be positive integers. A partition can exceed its size bound only by a vertex that is
    larger than the allowed imbalance.
    """
    if parts < 1 or not imbalance >= 0:
        raise ValueError("parts must be at least 1, and imbalance must not be negative")
    vertices = Checkpoint(sizes, total="nvl(sum(size), 1)")
    avg_size = Fraction(vertices.metrics["total"], parts)
    max_unsplit_size = (
        math.ceil(avg_size * (1 + Fraction(str(imbalance)))) - math.ceil(avg_size) + 1
    )
    levels, root_clusters = _build_cluster_hierarchy(
        links, vertices.rows, math.ceil(avg_size), seed
    )
    # ``path`` runs from the hierarchy root to the first cluster small enough to remain unsplit.
    cluster_paths = root_clusters.selectExpr("id", "array(id) AS path", "size AS whole")
    within_limit = f"whole <= {max_unsplit_size}"
    for level in reversed(levels):
        children = skew_join(
            level,
            materialize_for_broadcast(cluster_paths.withColumnRenamed("id", "parent")),
            "parent",
        )
        cluster_paths = children.selectExpr(
            "id",
            f"if({within_limit}, path, path || array(id)) AS path",
            f"if({within_limit}, whole, size) whole",
        )
    members = materialize(
        cluster_paths.selectExpr("*", "element_at(path, -1) AS leader")
    )
    start_offset = "CAST(stop - whole AS DECIMAL(20))"
    cluster_assignments = running_sums(
        members.filter("id = leader"), ["path"], {"stop": "whole"}
    ).selectExpr(
        "leader",
        f"int({start_offset} * {parts} DIV {vertices.metrics['total']}) AS part",
    )
    return skew_join(
        members.select("id", "leader"),
        materialize_for_broadcast(cluster_assignments),
        "leader",
    ).select("id", "part")


def _build_cluster_hierarchy(
    links: DataFrame, sizes: DataFrame, target_size: int, seed: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return each level's clusters ``(id, size, parent)``, bottom up, and the root clusters.

    A cluster's id is its smallest vertex id. It stops initiating merges at ``target_size``.
    """
    weighted_links = links.selectExpr("a", "b", "1L AS weight")
    levels = []
    for level in itertools.count():
        merge_edges = Checkpoint(
            _find_densest_neighbors(weighted_links, sizes, target_size, seed, level),
            size="count(*)",
        )
        if not merge_edges.metrics["size"]:
            return levels, sizes
        labelled = sizes.join(label_components(merge_edges.rows), "id", "left")
        labelled = materialize(
            labelled.selectExpr("id", "size", "nvl(label, id) AS label")
        )
        aggregations = exprs("min(id) AS parent", "sum(size) AS size")
        parents = materialize_for_broadcast(
            labelled.groupBy("label").agg(*aggregations)
        )
        levels.append(
            materialize_for_broadcast(
                skew_join(labelled, parents.drop("size"), "label").drop("label")
            )
        )
        sizes = parents.selectExpr("parent AS id", "size")
        parent_edges = join_endpoints(
            weighted_links, levels[-1].drop("size"), ends=("a", "b")
        )
        parent_edges = parent_edges.selectExpr(
            "a_parent AS src", "b_parent AS dst", "weight"
        )
        weighted_links = materialize(
            aggregate_links(parent_edges, "sum(weight) AS weight")
        )


def _find_densest_neighbors(
    weighted_links: DataFrame, sizes: DataFrame, target_size: int, *salt: int
) -> DataFrame:
    """Find the most densely connected ``dst`` for each cluster ``src`` below ``target_size``.

    Density is the number of links between two clusters divided by the product of their sizes.
    """
    return (
        join_endpoints(weighted_links, sizes, ends=("a", "b"))
        .selectExpr(
            "stack(2, a, b, a_size, b, a, b_size) AS (src, dst, size)",
            "weight / (double(a_size) * b_size) AS density",
            f"xxhash64({', '.join(map(str, salt))}, a, b) AS lot",
        )
        .filter(f"size < {target_size}")
        .groupBy("src")
        .agg(F.expr("max(struct(density, lot, dst)).dst AS dst"))
    )
