"""Neighbour lists and queries on vertex pairs.

Each pair is expanded from its lower-degree endpoint, so a query involving a hub costs no more than
a query on the other endpoint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import exprs
from hopweave.graph import Graph, SimpleGraph, aggregate_links, orient_edges
from hopweave.operators.triangles import with_multiplicity
from hopweave.plans.checkpoints import materialize
from hopweave.plans.iteration import union_all
from hopweave.plans.ranking import collect_paged_lists
from hopweave.plans.skew import (
    HotKeys,
    is_broadcastable,
    skew_join,
    join_endpoints,
    lookup_repeats,
    materialize_for_broadcast,
)


def neighbor_lists(graph: Graph, page_size: int = 1_000) -> DataFrame:
    """Return each vertex's ``neighbors`` in ascending order, paginated by ``page``.

    Each edge to or from another vertex adds an entry. A vertex with no entries has one empty page.
    """
    entries = (
        orient_edges(graph.edges, "either")
        .selectExpr("src AS id", "nullif(dst, src) AS entry")
        .union(graph.listed.selectExpr("id", "NULL"))
    )
    return collect_paged_lists(entries, page_size, graph.hubs).toDF(
        "id", "page", "neighbors"
    )


def shared_neighbors(
    graph: SimpleGraph, pairs: DataFrame, degrees: DataFrame | None = None
) -> DataFrame:
    """Return one row ``(a, b, via)`` per common neighbour of the distinct ``pairs (a, b)``.

    Pass ``degrees`` if they are available for every endpoint; approximate values are sufficient.
    """
    oriented_pairs = _orient_by_degree(
        pairs, graph.degrees if degrees is None else degrees
    )
    closing_links = _closing_links(graph, oriented_pairs)
    return _join_closing_links(
        graph, oriented_pairs, _expand_first_hop(graph, oriented_pairs), closing_links
    ).selectExpr("a", "b", "via")


def pair_overlap(graph: SimpleGraph, pairs: DataFrame) -> DataFrame:
    """Compute ``adjacent``, ``common`` and ``adamic_adar`` for distinct ``pairs (a < b)``.

    Pairs that are not adjacent and have no common neighbour are omitted.
    """
    degrees = graph.degrees.selectExpr("id AS via", "degree")
    neighbor_degrees = skew_join(
        shared_neighbors(graph, pairs), degrees, "via", hot=graph.hubs
    )
    adjacent_pairs = pairs.join(graph.links, ["a", "b"], "left_semi").selectExpr(
        "a", "b", "NULL"
    )
    return (
        neighbor_degrees.selectExpr("a", "b", "degree")
        .union(adjacent_pairs)
        .groupBy("a", "b")
        .agg(
            *exprs(
                "bool_or(degree IS NULL) AS adjacent",
                "count(degree) AS common",
                "nvl(sum(1 / ln(degree)), 0) AS adamic_adar",
            )
        )
    )


def join_pair_results(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which has one row per pair ``a < b``, onto ``requests (src, dst)``."""
    keyed_requests = requests.selectExpr(
        "*", "least(src, dst) AS a", "greatest(src, dst) AS b"
    )
    return lookup_repeats(
        keyed_requests, materialize_for_broadcast(results), ["a", "b"], "left"
    ).drop("a", "b")


def common_neighbors(graph: SimpleGraph, requests: DataFrame) -> DataFrame:
    """Add :func:`pair_overlap` to ``requests (src, dst)``; null for null or equal endpoints."""
    overlap = pair_overlap(graph, materialize(aggregate_links(requests)))
    defaults = {"adjacent": "false", "common": "0", "adamic_adar": "0"}
    return join_pair_results(requests, overlap).withColumns(
        {
            name: F.expr(f"if(src <> dst, nvl({name}, {default}), NULL)")
            for name, default in defaults.items()
        }
    )


def root_neighbors(graph: Graph, roots: DataFrame) -> DataFrame:
    """Return one row per ``root`` and ``neighbor``, with the neighbour's attributes.

    ``edges`` counts the edges between the two, and ``common`` counts their common neighbours.
    """
    weighted_graph = with_multiplicity(graph.edges)
    root_ids = roots.selectExpr("id AS src").distinct()
    root_arcs = materialize(
        skew_join(
            weighted_graph.arcs, root_ids, "src", "left_semi", hot=weighted_graph.hubs
        )
    )
    common_counts = (
        shared_neighbors(weighted_graph, aggregate_links(root_arcs))
        .groupBy("a", "b")
        .count()
    )
    neighbor_stats = join_pair_results(root_arcs, common_counts).selectExpr(
        "src AS root", "dst AS neighbor", "copies AS edges", "nvl(count, 0) AS common"
    )
    attributes = graph.listed.withColumnRenamed("id", "neighbor")
    return skew_join(
        neighbor_stats, attributes, "neighbor", hot=HotKeys(root_arcs, "dst")
    )


def near_pairs(graph: SimpleGraph, pairs: DataFrame, max_hops: int) -> DataFrame:
    """Filter distinct ``pairs (a < b)`` to those within ``max_hops`` and add their ``hops``.

    Each pair's first hop is expanded once and reused for every walk length.
    """
    pairs = materialize(pairs)
    if max_hops == 1:
        return materialize(
            _connected_by_walk(graph, pairs, 1).selectExpr("a", "b", "1 AS hops")
        )
    oriented_pairs = _orient_by_degree(pairs, graph.degrees)
    steps = _short_walks(graph, oriented_pairs)
    if max_hops > 2:
        steps = materialize(steps)
    shortest = (
        steps.filter(f"hops <= {max_hops}")
        .groupBy("a", "b")
        .agg(F.expr("min(hops) AS hops"))
    )
    results = [materialize(shortest)]
    steps = steps.filter("hops IS NULL").drop("hops")
    for hops in range(3, max_hops + 1):
        steps = skew_join(
            steps, results[-1], "a", "left_anti", scope=["b"], hot=graph.hubs
        )
        steps = materialize(steps)
        connected_pairs = _connected_from_first_hop(graph, oriented_pairs, steps, hops)
        results.append(
            materialize(connected_pairs.selectExpr("a", "b", f"{hops} AS hops"))
        )
    return union_all(results)


def pair_separation(graph: Graph, requests: DataFrame, max_hops: int = 3) -> DataFrame:
    """Add ``status`` and ``hops`` to ``requests (src, dst)``.

    The status is ``near`` if the endpoints are at most ``max_hops`` apart, ``unknown`` if either is
    not a vertex, and ``far`` otherwise. ``hops`` is null unless the status is ``near``.
    """
    distances = near_pairs(
        graph.simple.with_counted_hubs(), aggregate_links(requests), max_hops
    )
    known_vertices = materialize_for_broadcast(
        _vertex_ids(graph).selectExpr("id", "true AS known")
    )
    flagged_requests = materialize(join_endpoints(requests, known_vertices))
    results = join_pair_results(flagged_requests, distances).withColumn(
        "hops", F.expr("if(src_known AND src = dst, 0, hops)")
    )
    status = """CASE WHEN hops IS NOT NULL THEN 'near'
                     WHEN src_known AND dst_known THEN 'far'
                     ELSE 'unknown' END AS status"""
    return results.select(*requests.columns, *exprs(status, "hops"))


def _vertex_ids(graph: Graph) -> DataFrame:
    """Return :attr:`Graph.ids`, reusing degrees if the graph is large enough to materialize them.

    The degrees cover every link endpoint, so only edges that do not form a link can add a vertex.
    """
    if is_broadcastable(graph.simple.links):
        return graph.ids
    known_ids = graph.listed.select("id").union(graph.simple.degrees.select("id"))
    return Graph(known_ids, graph.edges.filter("(src <> dst) IS NOT TRUE")).ids


def _orient_by_degree(pairs: DataFrame, degrees: DataFrame) -> DataFrame:
    """Add each pair's lower-degree (``quiet``) and higher-degree (``busy``) endpoint.

    Pairs with an endpoint missing from ``degrees`` are dropped.
    """
    return materialize_for_broadcast(
        join_endpoints(pairs, degrees, "inner", ends=("a", "b")).selectExpr(
            "a",
            "b",
            "if(a_degree <= b_degree, a, b) AS quiet",
            "if(a_degree <= b_degree, b, a) AS busy",
        )
    )


def _expand_first_hop(
    graph: SimpleGraph, oriented_pairs: DataFrame, direct: bool = False
) -> DataFrame:
    """Expand each pair from its lower-degree endpoint to that endpoint's neighbours ``via``.

    ``next_a <= next_b`` is the pair that remains to be connected. A hop straight to the other
    endpoint is included only if ``direct`` is set, and has ``next_a = next_b``.
    """
    arcs = graph.arcs.selectExpr("src AS quiet", "dst AS via")
    steps = skew_join(arcs, oriented_pairs, "quiet", "inner", hot=graph.hubs)
    return (steps if direct else steps.filter("via <> busy")).selectExpr(
        "a", "b", "via", "least(via, busy) AS next_a", "greatest(via, busy) AS next_b"
    )


def _closing_links(graph: SimpleGraph, oriented_pairs: DataFrame) -> DataFrame:
    """Return candidate second-hop links ``(next_a, next_b)``, possibly with duplicates."""
    if not is_broadcastable(oriented_pairs):
        return graph.links.selectExpr("a AS next_a", "b AS next_b")
    # With few pairs, shuffle only the links incident to their higher-degree endpoints.
    incident_arcs = graph.arcs.join(
        oriented_pairs.selectExpr("busy AS src"), "src", "left_semi"
    )
    return incident_arcs.selectExpr(
        "least(src, dst) next_a", "greatest(src, dst) next_b"
    )


def _join_closing_links(
    graph: SimpleGraph,
    oriented_pairs: DataFrame,
    steps: DataFrame,
    closing_links: DataFrame,
    how: str = "left_semi",
) -> DataFrame:
    """Join ``steps`` to ``closing_links`` on ``(next_a, next_b)``, as a semi join by default.

    A join key is skewed only if it pairs a hub with a frequently requested higher-degree endpoint.
    Those keys are salted, and only the few closing links with such keys are replicated per salt.
    """
    hot_endpoints = HotKeys(oriented_pairs, "busy")
    join_keys = ["next_a", "next_b"]
    if is_broadcastable(closing_links) or not graph.hubs or not hot_endpoints:
        return steps.join(closing_links, join_keys, how)
    cases = " ".join(
        f"WHEN {graph.hubs.contain(hub_col)} AND {hot_endpoints.contain(endpoint_col)} THEN {endpoint_col}"
        for hub_col, endpoint_col in (join_keys, reversed(join_keys))
    )
    hot_key_expr = f"CASE {cases} END"
    salted_steps = steps.selectExpr(
        "*", f"{hot_endpoints.one_slice(hot_key_expr, ['a', 'b'])} AS _slice"
    )
    replicated_links = closing_links.selectExpr(
        "*", f"explode({hot_endpoints.all_slices(hot_key_expr)}) AS _slice"
    )
    return salted_steps.join(replicated_links, [*join_keys, "_slice"], how)


def _short_walks(graph: SimpleGraph, oriented_pairs: DataFrame) -> DataFrame:
    """Return all first hops, with ``hops`` set for those that connect their pair within two links.

    ``hops`` is 1 if the hop reaches the other endpoint, 2 if one more link does, otherwise null.
    """
    links = _closing_links(graph, oriented_pairs).selectExpr("*", "2 AS hops")
    steps = _join_closing_links(
        graph,
        oriented_pairs,
        _expand_first_hop(graph, oriented_pairs, direct=True),
        links,
        "left",
    )
    return steps.selectExpr(
        "a", "b", "next_a", "next_b", "if(next_a = next_b, 1, hops) AS hops"
    )


def _connected_by_walk(graph: SimpleGraph, pairs: DataFrame, length: int) -> DataFrame:
    """Return the pairs connected by a walk of ``length`` links, assuming no shorter walk exists."""
    if length == 1:
        return pairs.join(graph.links, ["a", "b"], "left_semi")
    if length == 2:
        return shared_neighbors(graph, pairs).selectExpr("a", "b").distinct()
    oriented_pairs = _orient_by_degree(pairs, graph.degrees)
    steps = materialize(_expand_first_hop(graph, oriented_pairs).drop("via"))
    return _connected_from_first_hop(graph, oriented_pairs, steps, length)


def _connected_from_first_hop(
    graph: SimpleGraph, oriented_pairs: DataFrame, steps: DataFrame, length: int
) -> DataFrame:
    """Compute :func:`_connected_by_walk` from the already materialized first hops in ``steps``."""
    remaining_pairs = steps.selectExpr("next_a AS a", "next_b AS b").distinct()
    closing_pairs = materialize_for_broadcast(
        _connected_by_walk(graph, remaining_pairs, length - 1).toDF("next_a", "next_b")
    )
    return (
        _join_closing_links(graph, oriented_pairs, steps, closing_pairs)
        .selectExpr("a", "b")
        .distinct()
    )
