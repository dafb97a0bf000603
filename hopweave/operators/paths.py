"""Vertex programs that sum values along paths of any length and keep the minimum.

This covers hop counts, costs, nearest sources and minimum labels. The result is independent of
message order, so a long run can switch from supersteps to region-based propagation.
"""

from collections.abc import Iterable, Mapping
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import Expression, as_column, quoted
from hopweave.graph import Direction, Graph, orient_edges
from hopweave.operators.pregel import min_propagation_program, pregel, null_above_limit
from hopweave.operators.regions import Regions
from hopweave.operators.traversal import filter_known_roots
from hopweave.plans.adjacency import Adjacency
from hopweave.plans.checkpoints import Checkpoint, materialize

_INTEGERS = ("tinyint", "smallint", "int", "bigint")


def minimize_over_paths(
    graph: Graph,
    gains: Mapping[str, str],
    direction: Direction = "either",
    senders: Expression = "true",
    limit: int | None = None,
) -> Graph:
    """Return the graph with each vertex's values minimized over all paths that reach it.

    ``gains`` maps integer vertex attributes, in comparison order, to SQL expressions over the edge
    columns that give the increment per edge. ``{"cost": "attr", "root": "0"}`` finds the minimum
    cost, breaking ties by smallest root. The attributes are returned as 64-bit integers. Paths are
    pruned where the first attribute would exceed ``limit``, so nothing beyond it is visited.

    A vertex with a null in any of these attributes has no value to propagate, and an edge with a
    null increment is not traversed. Self-loops are ignored, and any other edge that would decrease
    the values raises ``ValueError``. To update an earlier result incrementally, select the changed
    vertices with ``senders``; only their improvements are propagated. Inside ``keeping_layouts``,
    runs share their arcs and regions.
    """
    if not gains:
        raise ValueError("gains must name at least one attribute")
    _require_integers(graph.vertices.selectExpr(*map(quoted, gains)))
    _require_integers(graph.edges.selectExpr(*gains.values()))
    fields = [f"v{i}" for i in range(len(gains))]
    layout_key = (direction, *gains.values())
    best_exprs = _unpack_values("best", len(gains))
    gain_columns = {field: f"gain_{field}" for field in fields}
    totals = [
        f"{value} + {gain}" for value, gain in zip(best_exprs, gain_columns.values())
    ]
    initial_best = F.expr(f"{_pack_values(map(quoted, gains))} AS best")
    initial_state = graph.vertices.select(
        "id", initial_best, as_column(senders).alias("sends")
    )
    with graph.layouts.get(
        layout_key, partial(_min_weight_arcs, graph, gains, direction)
    ) as adjacency:

        def propagate_by_regions(state: DataFrame) -> DataFrame:
            arcs = adjacency.arcs.select("src", "dst", *gain_columns.values())
            seeds = state.select("id", *best_exprs).toDF("id", *fields)
            with graph.layouts.get(
                (Regions, layout_key), lambda: nullcontext(Regions(arcs))
            ) as regions:
                propagated = regions.within(limit).spread(seeds, **gain_columns)
            return propagated.selectExpr("id", f"{_pack_values(fields)} AS best")

        program = min_propagation_program(
            best=null_above_limit(limit, totals[0], _pack_values(totals))
        )
        non_null_state = initial_state.filter("best IS NOT NULL")
        final_state = pregel(
            adjacency,
            non_null_state,
            program,
            senders="sends",
            finish=propagate_by_regions,
        )
    joined = graph.vertices.join(
        final_state.selectExpr("id", "best AS _best"), "id", "left"
    )
    results = zip(gains, _unpack_values("_best", len(gains)))
    updated_columns = {
        name: F.expr(f"nvl({value}, {quoted(name)})") for name, value in results
    }
    return graph.with_vertices(
        materialize(joined.withColumns(updated_columns).drop("_best"))
    )


def min_cost_root(
    graph: Graph, roots: DataFrame, cost: str = "attr", budget: int | None = None
) -> DataFrame:
    """Return each vertex's ``id``, cheapest ``root``, ``cost`` and minimum ``hops`` at that cost.

    Ties are broken by smallest root id. Edges are treated as undirected, and skipped if their
    integer ``cost`` is null or negative. Unknown roots are ignored. A vertex gets nulls if it is
    unreachable from every root or its minimum cost exceeds ``budget``.
    """
    root_state = filter_known_roots(graph, roots).selectExpr(
        "id", "id AS root", "0L AS cost", "0L AS hops"
    )
    seeded_graph = graph.with_vertices(
        materialize(graph.ids.join(root_state, "id", "left"))
    )
    gains = {"cost": f"if({cost} >= 0, {cost}, NULL)", "root": "0", "hops": "1"}
    return minimize_over_paths(seeded_graph, gains, limit=budget).vertices


def _min_weight_arcs(
    graph: Graph, gains: Mapping[str, str], direction: Direction
) -> Adjacency:
    """Deduplicate parallel edges into one arc, keeping the minimum gains as ``gain_v0``...

    The gains are flattened because every superstep scans the cached arcs, and the scan is much
    slower with a struct column.
    """
    weighted_edges = graph.edges.selectExpr(
        "src", "dst", f"{_pack_values(gains.values())} AS gain"
    )
    arcs = orient_edges(
        weighted_edges.filter("src <> dst AND gain IS NOT NULL"), direction
    )
    checkpoint = Checkpoint(
        arcs.groupBy("src", "dst").agg(F.min("gain").alias("gain")),
        lowering=f"count_if(gain < {_pack_values(['0'] * len(gains))})",
    )
    if checkpoint.metrics["lowering"]:
        raise ValueError(f"{checkpoint.metrics['lowering']} arcs have a negative gain")
    gain_exprs = (
        f"{value} AS gain_v{i}"
        for i, value in enumerate(_unpack_values("gain", len(gains)))
    )
    return graph.adjacency_of(checkpoint.rows.selectExpr("src", "dst", *gain_exprs))


def _pack_values(values: Iterable[str]) -> str:
    """Build SQL that packs integer ``values`` into a struct ``(v0, v1...)``, null if any is null.

    A single value stays a scalar, so Spark can compute its minimum without sorting the messages.
    """
    bigint_exprs = [f"bigint({value})" for value in values]
    if len(bigint_exprs) == 1:
        return bigint_exprs[0]
    fields = ", ".join(f"{value} AS v{i}" for i, value in enumerate(bigint_exprs))
    return f"if({' OR '.join(f'{value} IS NULL' for value in bigint_exprs)}, NULL, struct({fields}))"


def _unpack_values(column: str, count: int) -> list[str]:
    """Build SQL for each of the ``count`` values packed into ``column`` by :func:`_pack_values`."""
    return [column] if count == 1 else [f"{column}.v{i}" for i in range(count)]


def _require_integers(df: DataFrame) -> None:
    if invalid_columns := [name for name, dtype in df.dtypes if dtype not in _INTEGERS]:
        raise ValueError(
            f"attributes and gains must be integers, but these are not: {invalid_columns}"
        )
