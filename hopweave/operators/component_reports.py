"""Reports on connected components and how they change when the graph is modified."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import Expression, as_column, exprs
from hopweave.graph import Graph
from hopweave.operators.components import (
    component_labels,
    group_sizes,
    label_components,
    canonicalize_labels,
    edges_with_self_loops,
)
from hopweave.operators.degrees import neighbor_counts, out_degrees
from hopweave.operators.traversal import component_roots, deep_search, search_forest
from hopweave.operators.triangles import local_clustering
from hopweave.plans.checkpoints import Checkpoint, materialize
from hopweave.plans.ranking import collect_paged_lists, running_sums
from hopweave.plans.skew import (
    HotKeys,
    skew_join,
    join_endpoints,
    materialize_for_broadcast,
)


def member_lists(components: DataFrame, page_size: int = 1_000) -> DataFrame:
    """Return the sorted ``members`` of each ``component``, split into pages of bounded size."""
    entries = materialize_for_broadcast(
        components.selectExpr("component AS id", "id AS entry")
    )
    pages = collect_paged_lists(entries, page_size, HotKeys(entries, "id"))
    return pages.toDF("component", "page", "members")


def component_profile(graph: Graph) -> DataFrame:
    """Return summary statistics for each ``component``.

    The columns are ``vertices``, ``edges``, ``simple_edges``, ``triangles`` and ``hub`` (the
    highest-degree vertex).
    """
    return (
        component_labels(graph)
        .join(local_clustering(graph.simple), "id", "left")
        .join(out_degrees(graph), "id", "left")
        .fillna(0, ["degree", "triangles", "out_degree"])
        .groupBy("label")
        .agg(
            *exprs(
                "min(id) AS component",
                "count(*) AS vertices",
                "sum(out_degree) AS edges",
                "sum(degree) DIV 2 AS simple_edges",
                "sum(triangles) DIV 3 AS triangles",
                "min(struct(-degree, id)).id AS hub",
            )
        )
        .drop("label")
    )


def components_by_attribute(
    graph: Graph, key: Expression, *aggregates: Expression
) -> DataFrame:
    """Find components using only edges whose endpoints have the same non-null ``key``.

    Returns ``component``, ``key``, ``members`` and the ``aggregates`` over member attributes.
    """
    keyed_vertices = materialize(graph.listed.withColumn("key", as_column(key))).filter(
        "key IS NOT NULL"
    )
    edges = graph.edges.filter("src <> dst").selectExpr("src", "dst")
    keyed_edges = join_endpoints(
        edges, keyed_vertices.select("id", "key"), "inner", hot=graph.hubs
    )
    same_key_edges = materialize(
        keyed_edges.filter("src_key = dst_key").selectExpr("src", "dst")
    )
    return (
        label_components(same_key_edges)
        .join(keyed_vertices, "id")
        .groupBy("label", "key")
        .agg(*exprs("min(id) AS component", "count(*) AS members", *aggregates))
        .drop("label")
    )


def bipartite_components(graph: Graph) -> DataFrame:
    """Return ``vertices``, a ``bipartite`` flag and the size of each side per ``component``.

    A component has an odd cycle if and only if an edge connects vertices on the same BFS level.
    """
    forest = search_forest(graph)
    edges = join_endpoints(graph.edges.selectExpr("src", "dst"), forest, hot=graph.hubs)
    conflicts = edges.filter("src_dist = dst_dist").selectExpr("src_root", "NULL")
    return (
        forest.selectExpr("root AS component", "dist % 2 AS side")
        .union(conflicts)
        .groupBy("component")
        .agg(
            *exprs(
                "count(side) AS vertices",
                "bool_and(side IS NOT NULL) AS bipartite",
                "sum(side) AS odd",
            )
        )
        .selectExpr(
            "* EXCEPT (odd)",
            "if(bipartite, vertices - odd, NULL) AS even_side",
            "if(bipartite, odd, NULL) AS odd_side",
        )
    )


def diameter_bounds(graph: Graph) -> DataFrame:
    """Bound each component's diameter with a double-sweep BFS.

    The second sweep starts at the farthest vertex found by the first. ``end_a`` and ``end_b`` are
    ``lower_bound`` hops apart, which is the exact diameter for a tree. The diameter is at most
    twice the depth of either sweep.
    """
    farthest_expr = "max(struct(dist, id))"
    roots = component_roots(graph).selectExpr("id", "id AS component")
    with graph.adjacency() as adjacency:
        first_sweep = materialize(
            deep_search(adjacency, roots)
            .groupBy("component")
            .agg(*exprs("count(*) AS vertices", f"{farthest_expr} AS one"))
        )
        second_sweep = (
            deep_search(adjacency, first_sweep.selectExpr("one.id", "component"))
            .groupBy("component")
            .agg(F.expr(f"{farthest_expr} AS other"))
        )
    return first_sweep.join(second_sweep, "component").selectExpr(
        "component",
        "vertices",
        "least(one.id, other.id) AS end_a",
        "greatest(one.id, other.id) AS end_b",
        "other.dist AS lower_bound",
        "least(2 * one.dist, vertices - 1) AS upper_bound",
    )


def component_changes(old_graph: Graph, new_edges: DataFrame) -> DataFrame:
    """Map old components to new ones after replacing the graph's edges with ``new_edges``.

    Returns one row per ``old_component`` and ``new_component`` pair with shared ``vertices``.
    ``was_split`` flags split old components, and ``was_merged`` flags merged new components.
    """
    before = edges_with_self_loops(old_graph).selectExpr("*", "false AS is_new")
    after = new_edges.selectExpr("src", "dst", "true AS is_new")
    labels = canonicalize_labels(
        label_components(before.union(after), ["is_new"]), ["is_new"]
    )
    transitions = materialize(
        labels.groupBy("id")
        .agg(
            *exprs(
                "min(component) FILTER (WHERE NOT is_new) AS old_component",
                "nvl(min(component) FILTER (WHERE is_new), id) AS new_component",
            )
        )
        .filter("old_component IS NOT NULL")
        .groupBy("old_component", "new_component")
        .agg(F.expr("count(*) AS vertices"))
    )
    flagged = transitions
    for join_key, flag_col in (
        ("old_component", "was_split"),
        ("new_component", "was_merged"),
    ):
        flags = transitions.groupBy(join_key).agg(F.expr(f"count(*) > 1 AS {flag_col}"))
        flagged = skew_join(
            flagged, flags, join_key, hot=HotKeys(transitions, join_key)
        )
    return flagged.select(*transitions.columns, "was_split", "was_merged")


def simulate_hub_removal(
    graph: Graph, percents: Sequence[int] = (0, 1, 5)
) -> DataFrame:
    """Measure connectivity after removing the top ``removed_percent`` of vertices by degree.

    Returns ``removed``, ``components``, ``largest_component`` and ``singletons`` per percentage.
    All resulting subgraphs are labelled in a single run.
    """
    degrees = Checkpoint(neighbor_counts(graph), vertices="count(*)")
    ranks = running_sums(degrees.rows, [F.desc("degree"), "id"], {"place": "1"})
    ranks = materialize(ranks.selectExpr("id", "place"))
    removed_count_expr = f"{degrees.metrics['vertices']}L * removed_percent DIV 100"
    percent_col = F.explode(F.lit(list(percents))).alias("removed_percent")
    ranked_edges = graph.simple.with_ends(ranks).selectExpr(
        "a AS src", "b AS dst", "least(a_place, b_place) AS place"
    )
    remaining_edges = (
        ranked_edges.union(ranks.selectExpr("id", "id", "place"))
        .select("*", percent_col)
        .filter(f"place > {removed_count_expr}")
    )
    scope = ["removed_percent"]
    sizes = group_sizes(label_components(materialize(remaining_edges), scope), scope)
    return (
        sizes.select("removed_percent", "size")
        .union(graph.spark.range(1).select(percent_col, F.lit(0)))
        .groupBy("removed_percent")
        .agg(
            *exprs(
                f"{removed_count_expr} AS removed",
                "count_if(size > 0) AS components",
                "max(size) AS largest_component",
                "count_if(size = 1) AS singletons",
            )
        )
    )


def reindex_largest_component(graph: Graph) -> DataFrame:
    """Map each ``id`` in the largest component to a zero-based ``new_id``, in ascending id order.

    Ties on component size are broken by the smallest id.
    """
    labels = materialize(component_labels(graph))
    largest = group_sizes(labels).orderBy(F.desc("size"), "component").limit(1)
    members = labels.join(F.broadcast(largest), "label", "left_semi").select("id")
    return running_sums(members, ["id"], {"place": "1"}).selectExpr(
        "id", "place - 1 AS new_id"
    )
