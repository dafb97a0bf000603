"""Multi-source BFS: an independent breadth-first search from each root.

Searches run in batches of 64, with one mask bit per search, so a single message serves all
searches in a batch that traverse an arc in the same step (Then et al., 2014). Roots are
DataFrames with an ``id`` column; duplicates, nulls and unknown ids are ignored. Deep searches
switch to traversing whole :mod:`regions <hopweave.operators.regions>`.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import exprs, quoted
from hopweave.graph import Graph
from hopweave.operators.regions import Regions
from hopweave.operators.traversal import filter_known_roots
from hopweave.plans.adjacency import Adjacency
from hopweave.plans.checkpoints import materialize
from hopweave.plans.frontier import LevelSearch
from hopweave.plans.iteration import Step, hops_by_level
from hopweave.plans.ranking import running_sums
from hopweave.plans.skew import HotKeys, skew_join

_SEARCHES_IN_MASK = (
    "explode(filter(sequence(0, 63), place -> bit_get(mask, place) = 1)) AS place"
)


def distances_from_each(
    graph: Graph, roots: DataFrame, max_hops: int | None = None
) -> DataFrame:
    """Return ``root``, ``id`` and ``dist`` for every vertex reachable from each root."""
    root_bits, masks = bitmask_search(graph, roots, max_hops)
    decoded = skew_join(masks, root_bits, "batch", "inner").filter("mask & bit <> 0")
    return decoded.selectExpr("root", "id", "dist")


def ego_subgraphs(graph: Graph, roots: DataFrame, hops: int = 2) -> DataFrame:
    """Return edges with both endpoints within ``hops`` of each ``root``, with both distances."""
    root_bits, masks = bitmask_search(graph, roots, hops)
    radii = range(hops + 1)
    radius_masks = exprs(
        *(f"bit_or(if(dist <= {r}, mask, 0)) AS within{r}" for r in radii)
    )
    neighborhoods = materialize(masks.groupBy("id", "batch").agg(*radius_masks))
    src_masks, dst_masks = (
        neighborhoods.toDF(endpoint, "batch", *(f"{endpoint}{r}" for r in radii))
        for endpoint in ("src", "dst")
    )
    outgoing_edges = skew_join(graph.edges, src_masks, "src", "inner", hot=graph.hubs)
    candidate_edges = skew_join(
        outgoing_edges, dst_masks, "dst", "inner", scope=["batch"], hot=graph.hubs
    )
    # An endpoint's distance is the number of the root's r-hop neighbourhoods that exclude it.
    distance_exprs = (
        " + ".join(f"int({endpoint}{r} & bit = 0)" for r in radii)
        + f" AS {endpoint}_dist"
        for endpoint in ("src", "dst")
    )
    return (
        skew_join(
            candidate_edges, root_bits, "batch", "inner", hot=HotKeys(masks, "batch")
        )
        .filter(f"src{hops} & dst{hops} & bit <> 0")
        .selectExpr("root", *map(quoted, graph.edges.columns), *distance_exprs)
    )


def distances_to(
    adjacency: Adjacency, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return ``id``, ``search`` and ``dist`` for the ``targets`` reached by each numbered search.

    ``sources`` holds the starting ``id`` values for each ``search``.
    """
    masks = _search_all_levels(adjacency, _start_masks(sources))
    target_visits = masks.join(targets, "id", "left_semi").selectExpr(
        "*", _SEARCHES_IN_MASK
    )
    return target_visits.selectExpr("id", "64 * batch + place AS search", "dist")


def bidirectional_search(
    adjacency: Adjacency, pairs: DataFrame
) -> Iterator[tuple[int, DataFrame]]:
    """Lazily run a bidirectional BFS for each row of ``pairs (a, b)``.

    Yields a distance bound and the ``a``, ``b`` and ``hops`` of pairs newly found within that
    bound. Previously yielded pairs may reappear with overestimated ``hops``.
    """
    indexed_pairs = materialize(
        pairs.selectExpr("a", "b", "monotonically_increasing_id() AS pair")
    )
    # A pair's two searches use the same bit, in batches 2n and 2n + 1.
    search_id_expr = "pair + pair DIV 64 * 64"
    sources = indexed_pairs.selectExpr(
        f"stack(2, a, {search_id_expr}, b, {search_id_expr} + 64) AS (id, search)"
    )
    frontier = materialize(_start_masks(sources).selectExpr("*", "0L AS dist"))
    bfs = LevelSearch(_bitmask_step, levels_per_query=1)
    for radius, discovered in bfs.levels(
        adjacency, frontier, frontier.limit(0), 0, None
    ):
        recent_visits = frontier.unionByName(discovered).select(
            "id", "batch", "mask", "dist"
        )
        visits_from_b = recent_visits.filter("batch % 2 = 1").withColumn(
            "batch", F.expr("batch - 1")
        )
        pair_distances = (
            recent_visits.join(
                visits_from_b.toDF("id", "batch", "b_mask", "b_dist"), ["id", "batch"]
            )
            .groupBy("batch", F.expr("dist + b_dist AS hops"))
            .agg(F.expr("bit_or(mask & b_mask) AS mask"))
            .selectExpr("*", _SEARCHES_IN_MASK)
            .groupBy(F.expr("32 * batch + place AS pair"))
            .agg(F.expr("min(hops) AS hops"))
        )
        yield 2 * radius, indexed_pairs.join(pair_distances, "pair").drop("pair")
        frontier = discovered.filter(f"dist = {radius}")


def bitmask_search(
    graph: Graph, roots: DataFrame, max_hops: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return each ``root``'s ``batch`` and ``bit``, and the ``mask`` per ``id`` and ``dist``."""
    # Contiguous indices keep the batches dense regardless of how the roots are partitioned.
    ranks = running_sums(
        materialize(filter_known_roots(graph, roots)), ["id"], {"place": "1"}
    )
    indexed_roots = ranks.selectExpr("id", "place - 1 AS n")
    root_bits = materialize(
        indexed_roots.selectExpr(
            "id AS root", "n DIV 64 AS batch", "shiftleft(1L, int(n % 64)) AS bit"
        )
    )
    with graph.adjacency() as adjacency:
        return root_bits, _search_all_levels(
            adjacency, root_bits.toDF("id", "batch", "mask"), max_hops
        )


def _start_masks(sources: DataFrame) -> DataFrame:
    mask = F.expr("bit_or(shiftleft(1L, int(search % 64))) AS mask")
    return sources.groupBy("id", F.expr("search DIV 64 AS batch")).agg(mask)


def _search_all_levels(
    adjacency: Adjacency, initial_masks: DataFrame, max_hops: int | None = None
) -> DataFrame:
    """Compute masks up to ``max_hops`` level by level, switching to regions for deep searches."""
    level_limit = hops_by_level(initial_masks.sparkSession)
    level_limit = level_limit if max_hops is None else min(level_limit, max_hops)
    shallow_masks, depth = LevelSearch(_bitmask_step).run_to(
        adjacency, initial_masks, level_limit
    )
    if (
        depth < level_limit
        or level_limit == max_hops
        or shallow_masks.filter(f"dist = {level_limit}").isEmpty()
    ):
        return shallow_masks
    visits = shallow_masks.selectExpr("*", _SEARCHES_IN_MASK)
    visits = visits.selectExpr("id", "64 * batch + place AS search", "dist")
    active_searches = materialize(
        visits.filter(f"dist = {level_limit}").select("search").distinct()
    )
    known_distances = skew_join(visits, active_searches, "search", "left_semi")
    regions = Regions(adjacency.arcs).within(max_hops)
    deep_visits = regions.spread_each(known_distances, dist="1").filter(
        f"dist > {level_limit}"
    )
    mask_exprs = "search DIV 64 AS batch", "shiftleft(1L, int(search % 64)) AS mask"
    return shallow_masks.unionByName(deep_visits.selectExpr("id", "dist", *mask_exprs))


def _bitmask_step(adjacency: Adjacency) -> Step:
    message_cols = exprs(
        "coalesce(dst, id) AS id",
        "batch",
        "if(dst IS NULL, dist, dist + 1) AS dist",
        "dst IS NOT NULL AS active",
        "mask",
    )
    keys = exprs("id", "batch", "dist", "active")
    lookback_window = (
        "PARTITION BY id, batch ORDER BY dist ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING"
    )
    merged_mask, first_visit_mask = exprs(
        "bit_or(mask) AS mask",
        f"mask & ~nvl(bit_or(mask) OVER ({lookback_window}), 0) AS mask",
    )

    def step(state: DataFrame) -> DataFrame:
        messages = adjacency.gather(adjacency.scatter(state).select(*message_cols))
        return (
            messages.groupBy(*keys)
            .agg(merged_mask)
            .select(*keys, first_visit_mask)
            .filter("mask <> 0")
        )

    return step
