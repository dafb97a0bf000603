"""Breadth-first search (BFS) jobs."""

from pyspark.sql import SparkSession

from hopweave.jobs.base import JobResult, Stopwatch, publish_result
from hopweave.operators import landmarks, paths, traversal
from hopweave.sources.edge_list import EdgeList
from hopweave.sources.tables import SEARCH_ROOTS, GraphTables, read_table


def hop_distances(
    spark: SparkSession,
    tables: GraphTables,
    output: str,
    root: int | None = None,
    max_hops: int | None = None,
) -> JobResult:
    """Compute each vertex's hop distance from ``root``, which defaults to the smallest id.

    Vertices more than ``max_hops`` away count as unreached.
    """
    stopwatch = Stopwatch()
    distances = traversal.hop_distances(tables.load(spark), root, max_hops=max_hops)
    result = publish_result(
        distances,
        output,
        root="min(if(dist = 0, id, NULL))",
        reached="count(dist)",
        unreached="count_if(dist IS NULL)",
        depth="max(dist)",
    )
    return result.reporting(elapsed_ms=stopwatch.lap())


def search_forest(spark: SparkSession, source: EdgeList, output: str) -> JobResult:
    """Build a BFS forest from an edge list and write each vertex's root and distance from it."""
    stopwatch = Stopwatch()
    graph = source.load(spark)
    load_ms = stopwatch.lap()
    result = publish_result(
        traversal.search_forest(graph), output, components="count_if(dist = 0)"
    )
    return result.reporting(load_ms=load_ms, search_ms=stopwatch.lap())


def search_log(spark: SparkSession, source: EdgeList, output: str) -> JobResult:
    """Count an edge list's components by repeated BFS and log what each traversal visited."""
    log = traversal.search_log(traversal.search_forest(source.load(spark)))
    return publish_result(log, output, components="count(*)")


def resumable_search(
    spark: SparkSession, source: EdgeList, output: str, stop_at: int | None = None
) -> JobResult:
    """Run BFS from the highest-degree vertex, saving progress so that a rerun can resume.

    If ``stop_at`` is set, the run ends once distances up to that level are known. Progress is saved
    to ``output/progress``, and the distances found so far are written to ``output/distances``.
    """
    distances = traversal.search_from_hub(
        source.load(spark), f"{output}/progress", stop_at
    )
    return publish_result(
        distances, f"{output}/distances", reached="count(dist)", depth="max(dist)"
    )


def distance_index(
    spark: SparkSession,
    tables: GraphTables,
    roots: str,
    output: str,
    max_hops: int | None = None,
) -> JobResult:
    """Write the distance from each ``root_id`` in the ``roots`` table to every reachable vertex.

    If ``max_hops`` is set, longer distances are excluded from the index.
    """
    root_ids = read_table(spark, roots, SEARCH_ROOTS).selectExpr("root_id AS id")
    distances = landmarks.distances_from_each(tables.load(spark), root_ids, max_hops)
    return publish_result(
        distances, output, roots="count_if(dist = 0)", distances="count(*)"
    )


def cheapest_roots(
    spark: SparkSession,
    tables: GraphTables,
    roots: str,
    output: str,
    budget: int | None = None,
) -> JobResult:
    """Assign each vertex to its minimum-cost ``root_id``, using edge values as weights.

    Vertices whose path cost exceeds ``budget`` count as unreached.
    """
    root_ids = read_table(spark, roots, SEARCH_ROOTS).selectExpr("root_id AS id")
    assignments = paths.min_cost_root(tables.load(spark), root_ids, budget=budget)
    return publish_result(
        assignments, output, reached="count(root)", unreached="count_if(root IS NULL)"
    )
