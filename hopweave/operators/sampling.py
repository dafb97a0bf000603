"""Sampling-based algorithms: triangle count estimation, landmark distances, and random walks.

Every random choice is a hash of the ``seed`` and the ids involved, so results are deterministic
across reruns and task retries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import exprs
from hopweave.graph import Graph, SimpleGraph, aggregate_links
from hopweave.operators.components import component_labels
from hopweave.operators.landmarks import distances_to, bidirectional_search
from hopweave.operators.neighbors import join_pair_results, near_pairs
from hopweave.plans.checkpoints import Checkpoint, materialize
from hopweave.plans.iteration import step_batches
from hopweave.plans.ranking import running_sums_per_key
from hopweave.plans.skew import (
    HotKeys,
    skew_join,
    join_endpoints,
    materialize_for_broadcast,
)

# Sampling one in this many edges is enough to identify high-degree vertices.
_DEGREE_SAMPLING = 16
# Sampled edges that give a relative standard error of 1 on a typical graph; an initial guess only.
_EDGES_PER_UNIT_ERROR = 48
# The sample variance misses unsampled outliers, so assume an extra vertex with this many triangles.
_UNSEEN_TRIANGLES = 100
# Distances up to this many hops are computed exactly, since landmarks overestimate them the most.
_EXACT_HOPS = 2


def estimate_triangles(
    graph: Graph,
    relative_error: float = 0.0125,
    absolute_error: float = 25,
    seed: int = 0,
) -> DataFrame:
    """Return a single row with an ``estimate`` of the triangle count.

    Each triangle is assigned to its lowest-degree vertex, which keeps counts small even for hubs.
    Triangles are counted exactly for a sample of vertices and divided by each vertex's sampling
    probability. That probability grows with the squared degree, so small, dense clusters are not
    missed. The sample is sized for a standard error of ``relative_error`` regardless of graph size,
    and grows until the observed error is within either that or ``absolute_error``.
    """
    edges = graph.edges.filter("src <> dst").selectExpr("src", "dst")
    edge_sample = edges.filter(f"pmod(xxhash64(src, dst), {_DEGREE_SAMPLING}) = 0")
    high_degree = materialize_for_broadcast(
        Graph.from_edges(edge_sample).ends.groupBy("id").count().filter("count > 2")
    )
    endpoints = ", ".join(
        f"struct(nvl({end}_count, 1) AS n, {end} AS id)" for end in ("src", "dst")
    )
    u = f"least({endpoints})"
    v = f"greatest({endpoints})"
    oriented_edges = Checkpoint(
        join_endpoints(edges, high_degree, hot=graph.hubs).selectExpr(
            f"{u}.id AS u", f"{v}.id AS v", f"pow({u}.n, 2) AS weight"
        ),
        edges="greatest(count(*), 1)",
    )
    # Variance scales inversely with sampling odds, not probability: it is 0 for a full sample.
    odds = _EDGES_PER_UNIT_ERROR / relative_error**2 / oriented_edges.metrics["edges"]
    sum_exprs = (
        "sum(triangles / chance)",
        "sum(pow(triangles / chance, 2) * (1 - chance))",
    )
    while True:
        fraction = odds / (1 + odds)
        triangle_counts = _count_sampled_triangles(oriented_edges.rows, fraction, seed)
        total, variance = triangle_counts.selectExpr(
            *(f"nvl({term}, 0)" for term in sum_exprs)
        ).first()
        variance += (_UNSEEN_TRIANGLES / fraction) ** 2 * (1 - fraction)
        variance_ratio = variance / max(relative_error * total, absolute_error) ** 2
        if variance_ratio <= 1:
            oriented_edges.discard()
            return graph.spark.range(1).selectExpr(f"{round(total)}L AS estimate")
        odds *= 1.5 * variance_ratio


def estimate_distances(
    graph: Graph, requests: DataFrame, slack: int = 2, proven_share: float = 0.9
) -> DataFrame:
    """Add ``connected`` (exact) and ``hops`` (an upper bound) to ``requests (src, dst)``.

    Lower and upper bounds on each pair are tightened until ``proven_share`` of the connected
    requests are guaranteed to be overestimated by at most ``slack``. Nearby pairs are computed
    exactly first. Next, paths through landmarks (each component's highest-degree vertices) are
    tried in growing batches while they make enough progress. Pairs that remain unresolved, as most
    do in a graph without hubs, fall back to bidirectional search.
    """
    simple = graph.simple
    labels = materialize(component_labels(graph))
    flagged_requests = materialize(
        join_endpoints(requests, labels).select(
            *requests.columns, F.expr("nvl(src_label = dst_label, false) AS connected")
        )
    )
    pairs = aggregate_links(flagged_requests.filter("connected"), "count(*) AS asked")
    exact_distances = near_pairs(simple, pairs.drop("asked"), _EXACT_HOPS)
    bounds = _update_bounds_from_search(
        pairs.selectExpr("*", "1L AS low", "bigint(NULL) AS high"),
        exact_distances,
        _EXACT_HOPS,
    )
    is_proven = f"nvl(high - low <= {slack}, false)"
    progress_metrics = {
        "proven": f"nvl(sum(if({is_proven}, asked, 0)) / sum(asked), 1)",
        "open": f"count_if(NOT {is_proven})",
    }
    candidates = labels.join(simple.degrees, "id")
    landmark_order = [F.desc("degree"), "id"]
    hot_labels = HotKeys(labels, "label")
    hot_endpoints = HotKeys(flagged_requests, "src", "dst")
    ranked = running_sums_per_key(
        candidates, "label", landmark_order, {"search": "1"}, hot_labels
    )
    with simple.adjacency() as adjacency:
        used_count, shortfall, should_continue = 0, proven_share, True
        while should_continue:
            target_count = max(4 * used_count, 1)
            landmarks = ranked.filter(
                f"search > {used_count} AND search <= {target_count}"
            )
            endpoints = bounds.filter(f"NOT {is_proven}").selectExpr(
                "explode(array(a, b)) AS id"
            )
            distances = materialize(
                distances_to(adjacency, landmarks, endpoints.distinct())
            )
            checkpoint = Checkpoint(
                _tighten_bounds(bounds, distances, hot_endpoints), **progress_metrics
            )
            new_shortfall = proven_share - checkpoint.metrics["proven"]
            should_continue = (
                0 < new_shortfall <= shortfall / 2
                and 4 * target_count < checkpoint.metrics["open"]
            )
            bounds, used_count, shortfall = checkpoint.rows, target_count, new_shortfall
        if shortfall > 0:
            for depth, found_pairs in bidirectional_search(
                adjacency, bounds.filter(f"NOT {is_proven}")
            ):
                checkpoint = Checkpoint(
                    _update_bounds_from_search(
                        checkpoint.rows, found_pairs, depth, is_proven
                    ),
                    **progress_metrics,
                )
                if checkpoint.metrics["proven"] >= proven_share:
                    break
    return join_pair_results(flagged_requests, checkpoint.rows).select(
        *flagged_requests.columns,
        F.expr("if(connected AND src = dst, 0, high) AS hops"),
    )


def random_walks(
    simple: SimpleGraph, walks: int = 2, steps: int = 8, seed: int = 0
) -> DataFrame:
    """Generate uniform random walks ``(id, walk_no, path)`` from every non-isolated vertex.

    Each vertex's arcs are indexed, and a walk joins on a randomly drawn index. Each step therefore
    matches a single arc, and walks at a hub are distributed across all of its arcs to avoid skew.
    """
    indexed_arcs = running_sums_per_key(
        simple.arcs.selectExpr("src", "dst"), "src", ["dst"], {"pick": "1"}, simple.hubs
    )
    dst_degrees = simple.degrees.selectExpr("id AS dst", "degree")
    arcs = materialize(skew_join(indexed_arcs, dst_degrees, "dst", hot=simple.hubs))
    state = simple.degrees.selectExpr(
        "id", f"explode(sequence(1, {walks})) AS walk_no", "array(id) AS path", "degree"
    )
    pick_expr = f"1 + pmod(xxhash64({seed}, id, walk_no, size(path)), degree) AS pick"
    for batch in step_batches(steps):
        state = materialize(state) if batch.start else state
        for _ in batch:
            state = (
                state.selectExpr(
                    "id", "walk_no", "path", "element_at(path, -1) AS src", pick_expr
                )
                .join(arcs, ["src", "pick"], "left")
                .selectExpr(
                    "id", "walk_no", "concat(path, array(dst)) AS path", "degree"
                )
            )
    return state.drop("degree")


def _count_sampled_triangles(
    oriented_edges: DataFrame, fraction: float, seed: int
) -> DataFrame:
    """Count the ``triangles`` assigned to each vertex ``u``, sampled with probability ``chance``."""
    sampled = oriented_edges.selectExpr(
        "u", "v", f"least(weight * double({fraction}), 1) AS chance"
    ).filter(f"pmod(xxhash64({seed}, u), {2**50}) < chance * {2**50}")
    adjacency_lists = materialize(
        sampled.groupBy("u", "chance").agg(F.expr("collect_set(v) AS targets"))
    )
    first_hop = adjacency_lists.filter("size(targets) > 1").selectExpr(
        "*", "explode(targets) AS v"
    )
    second_hop = (
        oriented_edges.selectExpr("u AS v", "v AS w")
        .join(first_hop.selectExpr("v").distinct(), "v", "left_semi")
        .groupBy("v")
        .agg(F.expr("collect_set(w) AS onward"))
    )
    return (
        skew_join(first_hop, second_hop, "v", "inner", spread_by=["u"])
        .groupBy("u", "chance")
        .agg(F.expr("sum(size(array_intersect(targets, onward))) AS triangles"))
    )


def _update_bounds_from_search(
    bounds: DataFrame, found_pairs: DataFrame, depth: int, skip_condition: str = "false"
) -> DataFrame:
    """Update ``bounds`` from ``found_pairs``; other pairs exceed ``depth`` hops or were skipped."""
    return bounds.join(found_pairs, ["a", "b"], "left").selectExpr(
        "a",
        "b",
        "asked",
        f"if({skip_condition}, low, greatest(low, least(high, hops, {depth + 1}))) AS low",
        "least(high, hops) AS high",
    )


def _tighten_bounds(
    bounds: DataFrame, distances: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Tighten ``bounds (a, b, asked, low, high)`` with the triangle inequality at each landmark."""
    to_a, to_b = (distances.toDF(end, "search", f"to_{end}") for end in "ab")
    joined = skew_join(
        skew_join(bounds, to_a, "a", hot=hot_keys),
        to_b,
        "b",
        scope=["search"],
        hot=hot_keys,
    )
    return joined.groupBy("a", "b", "asked").agg(
        *exprs(
            "max(greatest(low, abs(to_a - to_b))) AS low",
            "min(least(high, to_a + to_b)) AS high",
        )
    )
