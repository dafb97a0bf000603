"""Breadth-first search (BFS) and weighted shortest paths.

Roots are DataFrames with an ``id`` column, so one search can start from millions of them.
Unreached vertices have null distances, and every search terminates without a limit. Deep searches
switch from one superstep per hop to traversing whole :mod:`regions <hopweave.operators.regions>`.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import Expression, exprs
from hopweave.graph import DIRECTIONS, Direction, Graph, SimpleGraph
from hopweave.operators.components import component_sizes
from hopweave.operators.degrees import neighbor_counts
from hopweave.operators.pregel import (
    Merge,
    VertexProgram,
    min_propagation_program,
    pregel,
    smallest_by_direction,
    superstep,
)
from hopweave.operators.regions import Regions
from hopweave.operators.trees import root_trees
from hopweave.plans.adjacency import Adjacency
from hopweave.plans.checkpoints import Checkpoint, materialize
from hopweave.plans.frontier import LevelSearch
from hopweave.plans.iteration import Step, hops_by_level
from hopweave.plans.ranking import running_sums
from hopweave.plans.skew import skew_join, join_endpoints
from hopweave.sources.versioned import VersionedTable, record_or_verify_fingerprints

CarriedColumns = Mapping[str, tuple[Expression, Merge]]

_DISTANCE_SCHEMA = "id bigint, dist bigint"


def search(
    adjacency: Adjacency,
    roots: DataFrame,
    *,
    scope: Sequence[str] = (),
    carry: CarriedColumns | None = None,
    max_hops: int | None = None,
) -> DataFrame:
    """Run BFS on an undirected ``adjacency`` and return ``id`` and ``dist`` of reached vertices.

    Each distinct value of the ``scope`` columns of ``roots`` defines an independent search.
    ``carry`` maps additional columns of ``roots`` to propagate to a pair: the message expression
    a vertex sends, and the aggregate a newly reached vertex uses to merge incoming messages.
    """
    make_step = partial(_search_step, scope=scope, carry=carry)
    return LevelSearch(make_step, single_visit=not scope).run(
        adjacency, roots, max_hops
    )


def deep_search(
    adjacency: Adjacency,
    roots: DataFrame,
    with_parents: bool = False,
    by_level: int | None = None,
    max_hops: int | None = None,
) -> DataFrame:
    """Run BFS like :func:`search`, but in far fewer iterations than hops.

    Returns ``id``, ``dist`` and optionally ``parent``. ``roots`` may have one extra 64-bit integer
    column. Each vertex gets that column's minimum among its nearest roots, and the smallest parent.
    The first ``by_level`` hops (default: ``spark.hopweave.hopsByLevel``) take one superstep each,
    and the remaining vertices are searched by region. Both phases stop at ``max_hops``.
    """
    labels = [name for name in roots.columns if name != "id"]
    if len(labels) > 1:
        raise ValueError(f"roots may have one column beside id, not {labels}")
    carry = {name: (name, F.min) for name in labels}
    if with_parents:
        roots, carry["parent"] = roots.selectExpr("*", "bigint(NULL) AS parent"), (
            "id",
            F.min,
        )
    by_level = hops_by_level(roots.sparkSession) if by_level is None else by_level
    by_level = by_level if max_hops is None else min(by_level, max_hops)
    bfs = LevelSearch(partial(_search_step, carry=carry), single_visit=True)
    near, depth = bfs.run_to(adjacency, roots, by_level)
    frontier = near.filter(f"dist = {by_level}")
    if depth < by_level or by_level == max_hops or frontier.isEmpty():
        return near
    arcs = (
        adjacency.without(near.filter(f"dist < {by_level}")).arcs
        if by_level
        else adjacency.arcs
    )
    far = (
        Regions(arcs)
        .within(max_hops)
        .spread(frontier, dist="1", **dict.fromkeys(labels, "0"))
    )
    if with_parents:
        far = materialize(far)
        dag = join_endpoints(arcs, far.select("id", "dist"), "inner").filter(
            "src_dist < dst_dist"
        )
        parents = dag.groupBy(F.expr("dst AS id")).agg(F.expr("min(src) AS parent"))
        far = materialize(far.join(parents, "id"))
    return near.unionByName(far.filter(f"dist > {by_level}"))


def directed_search(
    graph: Graph,
    roots: DataFrame,
    directions: Sequence[Direction],
    max_hops: int | None = None,
) -> DataFrame:
    """Return ``id``, ``direction`` and ``dist`` of reached vertices for all directions at once."""
    start = roots.selectExpr("id", "0L AS value")
    distances = smallest_by_direction(
        graph, start, directions, per_hop=1, limit=max_hops
    )
    return (
        distances.toDF("id", *directions)
        .unpivot("id", None, "direction", "dist")
        .dropna()
    )


def choose_root(graph: Graph, root: int | None = None) -> DataFrame:
    """Return one row with ``root``, which must be a vertex and defaults to the smallest id."""
    if root is None:
        return graph.smallest_id
    if graph.mentions.filter(F.col("id") == root).isEmpty():
        raise ValueError(f"the root {root} is not a vertex of the graph")
    return graph.spark.range(1).select(F.lit(root).cast("bigint").alias("id"))


def filter_known_roots(graph: Graph, roots: DataFrame) -> DataFrame:
    """Return the distinct values of ``roots.id`` that exist in the graph."""
    roots = roots.selectExpr("id").distinct()
    return skew_join(
        graph.mentions, roots, "id", "left_semi", hot=graph.hubs
    ).distinct()


def hop_distances(
    graph: Graph,
    root: int | None = None,
    direction: Direction = "either",
    max_hops: int | None = None,
) -> DataFrame:
    """Return each vertex's ``id`` and hop distance ``dist`` from the root, up to ``max_hops``."""
    start = choose_root(graph, root)
    if direction == "either":
        with graph.adjacency() as adjacency:
            reached = deep_search(adjacency, start, max_hops=max_hops)
    else:
        reached = directed_search(graph, start, [direction], max_hops).drop("direction")
    return graph.ids.join(reached, "id", "left")


def level_profile(graph: Graph, root: int | None = None) -> DataFrame:
    """Count ``vertices`` by ``direction`` and ``dist``, using -1 for unreached vertices."""
    reached = directed_search(graph, choose_root(graph, root), DIRECTIONS)
    totals = graph.ids.selectExpr("count(*) AS vertices").filter("vertices > 0")
    # Start the unreached count at the vertex total, then subtract one per reached vertex.
    direction_totals = totals.select(
        F.explode(F.lit(list(DIRECTIONS))), F.lit(-1), "vertices"
    )
    return (
        reached.selectExpr(
            "direction", "stack(2, dist, 1L, -1L, -1L) AS (dist, vertices)"
        )
        .union(direction_totals)
        .groupBy("direction", "dist")
        .agg(F.expr("sum(vertices) AS vertices"))
    )


def shortest_paths(graph: Graph, root: int | None = None) -> DataFrame:
    """Return ``id``, ``dist``, ``parent`` and the ``path`` from the root for each reached vertex.

    Ties between parents are broken by smallest id. The search propagates only that id. Paths are
    then built by pointer jumping: each iteration prepends an ancestor's path, doubling the length.
    """
    with graph.adjacency() as adjacency:
        tree = multi_source_search(
            adjacency, choose_root(graph, root), with_parents=True
        )
    state = tree.selectExpr(
        "id", "dist", "parent", "array(id) AS path", "parent AS ancestor"
    )
    current = Checkpoint(state, unfinished="count(ancestor)")
    while current.metrics["unfinished"]:
        prefix = current.rows.selectExpr(
            "id AS ancestor", "path AS front", "ancestor AS further"
        )
        state = skew_join(
            current.rows.filter("ancestor IS NOT NULL"), prefix, "ancestor"
        ).selectExpr(
            "id", "dist", "parent", "concat(front, path) AS path", "further AS ancestor"
        )
        state = state.union(current.rows.filter("ancestor IS NULL"))
        previous = current
        current = Checkpoint(state, unfinished="count(ancestor)")
        previous.discard()
    return current.rows.drop("ancestor")


def multi_source_search(
    adjacency: Adjacency,
    roots: DataFrame,
    with_parents: bool = False,
    by_level: int | None = None,
) -> DataFrame:
    """Run multi-source BFS and return ``id``, nearest ``root`` (smallest on ties) and ``dist``."""
    return deep_search(
        adjacency, roots.selectExpr("id", "id AS root"), with_parents, by_level
    )


def nearest_root(
    graph: Graph, roots: DataFrame, max_hops: int | None = None
) -> DataFrame:
    """Return each vertex's ``id``, nearest ``root`` and ``dist``.

    ``root`` and ``dist`` are null if no root is within ``max_hops``. Ties are broken by smallest
    root id. Roots that are not in the graph are ignored.
    """
    start = filter_known_roots(graph, roots).selectExpr("id", "id AS root")
    with graph.adjacency() as adjacency:
        reached = deep_search(adjacency, start, max_hops=max_hops)
    return graph.ids.join(reached, "id", "left")


def component_roots(graph: Graph) -> DataFrame:
    """Return the smallest ``id`` and the ``size`` of each connected component."""
    return materialize(component_sizes(graph).selectExpr("component AS id", "size"))


def search_forest(
    graph: Graph, with_parents: bool = False, by_level: int | None = None
) -> DataFrame:
    """Return each vertex's ``id``, ``root`` (its component's smallest id) and ``dist`` from it.

    This is equivalent to repeatedly running BFS from the smallest unvisited id. Computing the
    components first lets all searches run as a single :func:`deep_search`. If all components are
    :mod:`trees <hopweave.operators.trees>`, they are contracted before the search, unless the
    caller selected a plan by setting a cut or ``by_level``.
    """
    roots = component_roots(graph)
    if by_level is None and not graph.cut and _is_forest(graph, roots):
        return root_trees(graph.simple, roots, with_parents)
    with graph.adjacency() as adjacency:
        return multi_source_search(adjacency, roots, with_parents, by_level)


def search_log(forest: DataFrame) -> DataFrame:
    """Summarize a BFS forest as one row per search, numbered in ``root`` order.

    Each row has the ``run_no``, the number of vertices ``visited``, the search ``depth`` and the
    number of vertices remaining afterwards (``unvisited_after``).
    """
    runs = Checkpoint(
        forest.groupBy("root").agg(*exprs("count(*) AS visited", "max(dist) AS depth")),
        vertices="nvl(sum(visited), 0)",
    )
    return running_sums(
        runs.rows, ["root"], {"run_no": "1", "done": "visited"}
    ).selectExpr(
        "run_no",
        "root",
        "visited",
        "depth",
        f"{runs.metrics['vertices']} - done AS unvisited_after",
    )


def resumable_search(
    graph: Graph, roots: DataFrame, path: str, stop_at: int | None = None
) -> DataFrame:
    """Run a BFS that checkpoints to the directory ``path`` and resumes from any saved progress.

    Returns ``id`` and ``dist`` of the vertices found so far: all reachable vertices, or those
    within ``stop_at`` hops. Each level is saved as soon as it completes. Progress saved for a
    different graph or different roots is rejected. Without ``stop_at``, a deep search continues
    by region and saves every iteration, so that phase is also resumable.
    """
    roots = materialize(roots.select("id").distinct())
    record_or_verify_fingerprints(
        path, "a search", {"links": graph.simple.links, "roots": roots}
    )
    progress = VersionedTable(graph.spark, path, _DISTANCE_SCHEMA)
    progress.add(roots.selectExpr("id", "0L AS dist"), version=0)
    level = progress.version
    frontier, previous = (
        progress.read().filter(f"dist = {dist}") for dist in (level, level - 1)
    )
    if not frontier.isEmpty():
        by_level = hops_by_level(graph.spark) if stop_at is None else stop_at
        with graph.adjacency() as adjacency:
            bfs = LevelSearch(_search_step, single_visit=True, levels_per_query=1)
            for depth, reached in bfs.levels(
                adjacency, frontier, previous, level, by_level
            ):
                progress.add(reached, version=depth)
            if stop_at is None and progress.version >= by_level:
                bounds = VersionedTable(
                    graph.spark, f"{path}/bounds", _DISTANCE_SCHEMA, key=["id"]
                )
                _finish_by_regions(adjacency, progress, bounds)
    return progress.read()


def search_from_hub(graph: Graph, path: str, stop_at: int | None = None) -> DataFrame:
    """Return each vertex's ``dist`` from the highest-degree vertex via :func:`resumable_search`."""
    hub = neighbor_counts(graph).orderBy(F.desc("degree"), "id").limit(1)
    return graph.ids.join(resumable_search(graph, hub, path, stop_at), "id", "left")


def cheapest_paths(
    graph: Graph, root: int | None = None, cost: str = "attr"
) -> DataFrame:
    """Return each vertex's minimum ``cost`` from the root and the fewest ``hops`` at that cost.

    Edges are treated as undirected. Those whose integer ``cost`` is null or negative are excluded.
    """
    weighted = SimpleGraph.from_edges(
        graph.edges.filter(f"{cost} >= 0"), f"min({cost}) AS toll"
    )
    program = min_propagation_program(
        best="struct(best.cost + toll AS cost, best.hops + 1 AS hops)"
    )
    start = choose_root(graph, root).selectExpr(
        "id", "struct(0L AS cost, 0L AS hops) AS best"
    )
    with weighted.adjacency() as adjacency:

        def relax_by_regions(state: DataFrame) -> DataFrame:
            costs = state.select("id", "best.*")
            min_costs = Regions(adjacency.arcs).spread(costs, cost="toll", hops="1")
            return min_costs.selectExpr("id", "struct(cost, hops) AS best")

        reached = pregel(adjacency, start, program, finish=relax_by_regions)
    return graph.ids.join(reached.selectExpr("id", "best.*"), "id", "left")


def _is_forest(graph: Graph, roots: DataFrame) -> bool:
    """Return whether the graph is acyclic, i.e. each component has exactly ``size - 1`` links."""
    return graph.simple.links.count() == roots.selectExpr("sum(size - 1)").first()[0]


def _finish_by_regions(
    adjacency: Adjacency, progress: VersionedTable, bounds: VersionedTable
) -> None:
    """Search the remaining levels by region and append them to ``progress`` in one write.

    Distances can decrease until the last iteration, so each iteration is saved as upper ``bounds``.
    """
    level, near = progress.version, progress.read()
    frontier = near.filter(f"dist = {level}")
    if frontier.isEmpty():
        return
    start = frontier.unionByName(bounds.read().join(near, "id", "left_anti"))
    regions = Regions(adjacency.without(near.filter(f"dist < {level}")).arcs)
    far = Checkpoint(regions.spread(start, bounds.add, dist="1"), depth="max(dist)")
    # A version whose level is empty marks the search as complete for reruns.
    progress.add(far.rows.filter(f"dist > {level}"), version=far.metrics["depth"] + 1)


def _search_step(
    adjacency: Adjacency, scope: Sequence[str] = (), carry: CarriedColumns | None = None
) -> Step:
    propagated = {"dist": ("dist + 1", F.min), **(carry or {})}
    program = VertexProgram(
        send={f"new_{name}": value for name, (value, _) in propagated.items()},
        merge={f"new_{name}": merge for name, (_, merge) in propagated.items()},
        update={name: f"if(dist IS NULL, new_{name}, {name})" for name in propagated},
        stay_active="dist IS NULL",
    )
    return superstep(adjacency, program, list(propagated), scope)
