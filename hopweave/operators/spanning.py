"""Minimum spanning forest and bridge detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import exprs
from hopweave.graph import Graph, SimpleGraph, aggregate_links
from hopweave.operators.components import label_components
from hopweave.operators.traversal import search_forest
from hopweave.plans.checkpoints import Checkpoint, materialize
from hopweave.plans.iteration import union_all
from hopweave.plans.skew import skew_join, materialize_for_broadcast


def minimum_spanning_forest(edges: DataFrame, weight: str = "attr") -> DataFrame:
    """Return the links ``(a, b, weight)`` of the minimum spanning forest.

    Each link takes the minimum weight of its edges, and edges with a null weight are ignored. Ties
    are broken by the smaller ``a`` and then ``b``, which makes the forest unique.

    Uses Boruvka's algorithm: each tree selects its minimum-weight link to another tree and the
    graph is contracted, at least halving the tree count, until no links remain between trees. Links
    are sorted once, so each round shuffles and compares only their sort position, ``place``.
    """
    weighted = aggregate_links(
        edges.filter(f"{weight} IS NOT NULL"), f"min({weight}) AS weight"
    )
    ordered = weighted.orderBy("weight", "a", "b")
    links = materialize(ordered.withColumn("place", F.monotonically_increasing_id()))
    contracted = SimpleGraph(links.drop("weight"))
    forest = []
    min_link_aggs = exprs("min_by(dst, place) AS dst", "min(place) AS place")
    while True:
        min_links = materialize(contracted.arcs.groupBy("src").agg(*min_link_aggs))
        forest.append(min_links.select("place"))
        tree_labels = materialize(label_components(min_links))
        relabeled = contracted.with_ends(tree_labels).selectExpr(
            "a_label AS src", "b_label AS dst", "place"
        )
        remaining = Checkpoint(
            aggregate_links(relabeled, "min(place) AS place"), links="count(*)"
        )
        if not remaining.metrics["links"]:
            return materialize(
                links.join(union_all(forest), "place", "left_semi").drop("place")
            )
        contracted = SimpleGraph(remaining.rows)


def bridges(graph: Graph) -> DataFrame:
    """Find the links ``a < b`` whose removal splits a component.

    ``cut_off`` is the number of vertices on the smaller side of the split.

    A bridge is a search forest link that is the only link leaving the subtree below it.
    Each link gets a 128-bit fingerprint, and these are XORed over each subtree so that internal
    links cancel out (Pritchard and Thurimella, 2011). There are no false negatives; the false
    positive probability is 2^-128 per link.
    """
    hash_seeds = {"low": 1, "high": 2}

    def fingerprint_sql(x: str, y: str, half: str) -> str:
        return f"xxhash64({hash_seeds[half]}, least({x}, {y}), greatest({x}, {y}))"

    incident_hashes = graph.simple.arcs.groupBy(F.expr("src AS id")).agg(
        *exprs(
            *(
                f"bit_xor({fingerprint_sql('src', 'dst', half)}) AS {half}"
                for half in hash_seeds
            )
        )
    )
    forest = search_forest(graph, with_parents=True).drop("dist")
    subtrees = _aggregate_subtrees(forest.join(incident_hashes, "id"))
    is_bridge = " AND ".join(
        f"{half} = {fingerprint_sql('id', 'parent', half)}" for half in hash_seeds
    )
    component_sizes = materialize_for_broadcast(
        subtrees.filter("parent IS NULL").selectExpr("root", "size AS whole")
    )
    return skew_join(
        subtrees.filter(f"parent IS NOT NULL AND {is_bridge}"), component_sizes, "root"
    ).selectExpr(
        "least(id, parent) AS a",
        "greatest(id, parent) AS b",
        "least(size, whole - size) AS cut_off",
    )


def _aggregate_subtrees(vertices: DataFrame) -> DataFrame:
    """Compute the ``size`` and the XORs of ``low`` and ``high`` over each vertex's subtree.

    Uses pointer doubling: each pass adds a vertex's totals to the ancestor just beyond the depth
    they cover, then doubles that pointer's distance. A forest of depth d takes about log2(d) passes.
    """
    subtree_aggs = exprs(
        "sum(size) AS more", "bit_xor(low) AS more_low", "bit_xor(high) AS more_high"
    )
    state = vertices.selectExpr("*", "1L AS size", "parent AS ancestor")
    previous = None
    while True:
        checkpoint = Checkpoint(state, unfinished="count(ancestor)")
        if previous:
            previous.discard()
        if not checkpoint.metrics["unfinished"]:
            return checkpoint.rows
        active = checkpoint.rows.filter("ancestor IS NOT NULL")
        previous = checkpoint
        descendant_totals = active.groupBy(F.expr("ancestor AS id")).agg(*subtree_aggs)
        next_ancestors = active.selectExpr("id AS ancestor", "ancestor AS further")
        state = (
            skew_join(checkpoint.rows, next_ancestors, "ancestor", spread_by=["id"])
            .join(descendant_totals, "id", "left")
            .selectExpr(
                "id",
                "root",
                "parent",
                "further AS ancestor",
                "size + nvl(more, 0) AS size",
                "low ^ nvl(more_low, 0) AS low",
                "high ^ nvl(more_high, 0) AS high",
            )
        )
