"""Vertex centrality: PageRank, plus closeness and betweenness for a given set of roots."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import exprs
from hopweave.graph import Graph, SimpleGraph
from hopweave.operators.degrees import with_degrees
from hopweave.operators.landmarks import bitmask_search
from hopweave.plans.adjacency import Adjacency
from hopweave.plans.checkpoints import Checkpoint, materialize
from hopweave.plans.iteration import step_batches, union_all
from hopweave.plans.pinned import cached
from hopweave.plans.skew import HotKeys, skew_join


def pagerank(graph: Graph, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """Return each vertex's ``id`` and PageRank ``score`` after ``iterations`` synchronous updates.

    Duplicate edges count separately, and the score of dangling vertices is redistributed evenly.

    A score is the contribution ``received`` along incoming arcs plus a uniform teleport term,
    ``jump``, that brings the total to 1. Each iteration therefore shuffles only its messages, which
    hold one number each. Between checkpoints their sums stay cached, co-partitioned with the arcs.
    """
    degrees = Checkpoint(
        with_degrees(graph).select("id", "out_degree"), vertices="count(*)"
    )
    num_vertices = max(degrees.metrics["vertices"], 1)
    out_degrees = degrees.rows.toDF("src", "out_degree")
    pairs = graph.edges.groupBy("src", "dst").agg(F.expr("count(*) AS copies"))
    pairs = skew_join(
        pairs, out_degrees, "src", "inner", hot=HotKeys(graph.edges, "src")
    )
    arcs = materialize(pairs.selectExpr("src", "dst", "copies / out_degree AS share"))
    state = degrees.rows.selectExpr("id", "double(NULL) AS received")
    jump = 1 / num_vertices
    total_sql = "nvl(sum(received), 0)"
    prev_checkpoint = None
    with Adjacency(arcs, HotKeys(arcs, "src")) as adjacency:
        for batch in step_batches(iterations):
            with ExitStack() as caches:
                for iteration in batch:
                    state = _flow(adjacency, state, jump, damping)
                    if iteration == batch[-1]:
                        checkpoint = Checkpoint(state, flowed=total_sql)
                        state, total_received = (
                            checkpoint.rows,
                            checkpoint.metrics["flowed"],
                        )
                    else:
                        state = caches.enter_context(cached(state))
                        total_received = state.selectExpr(total_sql).first()[0]
                    jump = max(1 - total_received, 0) / num_vertices
            if prev_checkpoint:
                prev_checkpoint.discard()
            prev_checkpoint = checkpoint
    return state.selectExpr("id", f"{_score(jump)} AS score")


def closeness(distances: DataFrame) -> DataFrame:
    """Compute ``reached``, ``eccentricity``, ``closeness`` and ``harmonic`` for each ``root``."""
    return distances.groupBy("root").agg(
        *exprs(
            "count(*) - 1 AS reached",
            "max(dist) AS eccentricity",
            "nvl(try_divide(count(*) - 1, sum(dist)), 0) AS closeness",
            "nvl(sum(try_divide(1, dist)), 0) AS harmonic",
        )
    )


def betweenness(graph: Graph, roots: DataFrame) -> DataFrame:
    """Return each vertex's ``betweenness`` centrality over the shortest paths from ``roots``.

    Runs Brandes' algorithm for all roots at once: shortest paths are counted level by level, then
    dependencies (``credit``) are accumulated from the deepest level back to the first. Scores are
    not halved or normalised. A multi-source BFS with 64 roots per message first finds the arcs on
    shortest paths, so each root's path counts and dependencies propagate only along those arcs.
    """
    root_bits, visits = bitmask_search(graph, roots, None)
    level_masks = exprs(
        *(f"bit_or(if(dist % 3 = {r}, mask, 0)) AS ring{r}" for r in range(3))
    )
    reached = visits.groupBy("id", "batch").agg(
        *level_masks, F.expr("max(dist) AS dist")
    )
    # A node is a (vertex, root batch) pair. Checkpoint the ids so task retries cannot change them.
    with_node_ids = reached.selectExpr("*", "monotonically_increasing_id() AS node")
    nodes = Checkpoint(with_node_ids, depth="nvl(max(dist), 0)")
    root_nodes = root_bits.toDF("id", "batch", "bit").join(nodes.rows, ["id", "batch"])
    levels = [materialize(root_nodes.selectExpr("node AS id", "bit", "1D AS paths"))]
    dependency_aggs = exprs(
        "max(paths) AS paths", "nvl(max(paths) * sum(amount), 0) AS credit"
    )
    with _shortest_path_arcs(graph.simple, nodes.rows.drop("dist")) as adjacency:
        for _ in range(nodes.metrics["depth"]):
            counts = _send_level_messages(
                adjacency, levels[-1], "onward", "paths"
            ).groupBy("id", "bit")
            levels.append(materialize(counts.agg(F.expr("sum(amount) AS paths"))))
        dependencies = [levels.pop().selectExpr("*", "0D AS credit")]
        for level in reversed(levels[1:]):
            messages = _send_level_messages(
                adjacency, dependencies[-1], "back", "(1 + credit) / paths"
            )
            grouped = messages.unionByName(level, allowMissingColumns=True).groupBy(
                "id", "bit"
            )
            dependencies.append(materialize(grouped.agg(*dependency_aggs)))
    by_node = (
        union_all(dependencies).filter("credit <> 0").groupBy(F.expr("id AS node"))
    )
    scores = by_node.agg(F.expr("sum(credit) AS credit")).join(nodes.rows, "node")
    all_scores = graph.mentions.selectExpr("id", "0D AS credit").union(
        scores.select("id", "credit")
    )
    return all_scores.groupBy("id").agg(F.expr("sum(credit) AS betweenness"))


def _shortest_path_arcs(graph: SimpleGraph, nodes: DataFrame) -> Adjacency:
    """Build arcs between ``nodes``, with root bitmasks for the ``onward`` and ``back`` directions.

    A link's endpoints are at most one BFS level apart, so their distances modulo 3 are enough to
    determine which is closer to the root.
    """
    links = graph.links.select("a", "b")
    for end, scope in (("a", []), ("b", ["batch"])):
        end_nodes = nodes.toDF(
            end, "batch", f"{end}0", f"{end}1", f"{end}2", f"{end}_node"
        )
        links = skew_join(
            links,
            end_nodes,
            end,
            "inner",
            scope=scope,
            hot=graph.hubs,
            spread_by=["a", "b"],
        )
    masks = (
        " | ".join(f"({src}{r} & {dst}{(r + 1) % 3})" for r in range(3))
        + f" AS to_{dst}"
        for src, dst in ("ab", "ba")
    )
    path_links = links.selectExpr("a_node AS a", "b_node AS b", *masks).filter(
        "(to_a | to_b) <> 0"
    )
    path_links = materialize(path_links)
    both_directions = (
        "stack(2, a, b, to_b, to_a, b, a, to_a, to_b) AS (src, dst, onward, back)"
    )
    return Adjacency(
        path_links.selectExpr(both_directions), HotKeys(path_links, "a", "b")
    )


def _send_level_messages(
    adjacency: Adjacency, level: DataFrame, direction: str, amount: str
) -> DataFrame:
    """Send ``amount`` from each row of ``level`` along its root's arcs in ``direction``."""
    senders = level.selectExpr("id", "bit", f"{amount} AS amount", "true AS active")
    messages = adjacency.scatter(senders).filter(
        f"dst IS NOT NULL AND ({direction} & bit) <> 0"
    )
    return messages.selectExpr("dst AS id", "bit", "amount")


def _score(jump: float) -> str:
    return f"(nvl(received, 0) + double('{jump!r}'))"


def _flow(
    adjacency: Adjacency, state: DataFrame, jump: float, damping: float
) -> DataFrame:
    """Compute the next PageRank ``state (id, received)``; vertices with no in-arcs receive null."""
    scattered = adjacency.scatter(state.selectExpr("*", "true AS active"))
    # A vertex that gets a message gets one every iteration, so only the rest need their state row.
    messages = scattered.filter("dst IS NOT NULL OR received IS NULL")
    received = F.expr(f"double({damping}) * sum({_score(jump)} * share) AS received")
    return messages.groupBy(F.expr("coalesce(dst, id) AS id")).agg(received)
