"""Searches that cover many hops per round, for graphs that are too deep for one superstep per hop.

Arcs are partitioned into size-bounded regions of neighboring vertices. In each round, every active
region relaxes its own arcs until convergence, and improved vertices activate the other regions in
which they have arcs (Yan et al., 2014, block-centric computation). The number of rounds is the
number of region boundaries that a shortest path crosses, and only active regions are read.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from copy import copy
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.functions.relaxation import relax_region, relax_searches
from hopweave.graph import aggregate_links
from hopweave.operators.partitioning import assign_by_locality
from hopweave.plans.checkpoints import Checkpoint, materialize
from hopweave.plans.layers import LayeredState
from hopweave.plans.pinned import pinned
from hopweave.plans.skew import HotKeys, materialize_for_broadcast

REGION_SIZE_SETTING = "spark.hopweave.regionSize"
DEFAULT_REGION_SIZE = 1_000_000
_MIN_REGIONS = 4
# Searches that share a task and its copy of a region. Each may return all the region's vertices.
SEARCHES_PER_TASK = 8

RoundCallback = Callable[[DataFrame], None] | None


class Regions:
    """Arcs ``(src, dst, ...)`` partitioned into regions, reusable across :meth:`spread` calls.

    The arcs must be distinct and materialized. The average region has at most
    ``spark.hopweave.regionSize`` arcs and vertices. A region exceeds twice that only if a single
    vertex fills it. Each arc is assigned to the region of its source, except that the arcs of a
    hot key are assigned to the regions of their targets.
    """

    def __init__(self, arcs: DataFrame):
        hubs = HotKeys(arcs, "src", "dst")
        keyed_arcs = arcs.selectExpr("*", f"if({hubs.contain('src')}, dst, src) AS id")
        arc_counts = keyed_arcs.selectExpr(
            "stack(3, id, 1, src, 0, dst, 0) AS (id, arcs)"
        )
        sizes = arc_counts.groupBy("id").agg(F.expr("sum(arcs) + 1 AS size"))
        vertices = Checkpoint(sizes, total="nvl(sum(size), 0)")
        num_regions = region_count(arcs.sparkSession, vertices.metrics["total"])
        # Exclude hubs: they connect to much of the graph, so their links do not indicate locality.
        non_hub_arcs = arcs.filter(
            f"NOT ({hubs.contain('src')} OR {hubs.contain('dst')})"
        )
        links = materialize(aggregate_links(non_hub_arcs))
        assignments = assign_by_locality(links, vertices.rows, num_regions, imbalance=1)
        assigned_arcs = keyed_arcs.join(
            materialize_for_broadcast(assignments.toDF("id", "region")), "id"
        ).drop("id")
        self.arcs = Checkpoint(assigned_arcs.repartition("region"), "region").rows
        self._limit: int | None = None

    def within(self, limit: int | None) -> Self:
        """Return a copy that prunes a path once its first value column would exceed ``limit``.

        Regions beyond the limit are never activated. The value must not decrease along an arc.
        """
        limited = copy(self)
        limited._limit = limit
        return limited

    def spread(
        self, start: DataFrame, on_round: RoundCallback = None, /, **costs: str
    ) -> DataFrame:
        """Return the minimum values over all paths from ``start (id, ...)``, per reachable ``id``.

        ``costs`` maps the 64-bit integer columns of ``start``, in comparison order, to SQL for the
        amount each arc adds. Arcs with a null cost are skipped. There must be no negative cycles.

        ``on_round`` is called with the rows improved in each round. After a failure, rerunning with
        those rows upserted into ``start`` gives the same result.
        """
        return self._spread(start, costs, (), on_round)

    def spread_each(self, start: DataFrame, /, **costs: str) -> DataFrame:
        """Run a separate :meth:`spread` for each ``search`` number in ``start``, in shared rounds.

        Each search stores state only for visited vertices and activates only regions it reaches.
        """
        return self._spread(start, costs, ["search"], None)

    def _spread(
        self,
        start: DataFrame,
        costs: Mapping[str, str],
        scope: Sequence[str],
        on_round: RoundCallback,
    ) -> DataFrame:
        cost_exprs = (f"bigint({cost}) AS {name}" for name, cost in costs.items())
        arcs = self.arcs.selectExpr("region", "src", "dst", *cost_exprs).dropna()
        vertex_regions = arcs.groupBy(F.expr("src AS id")).agg(
            F.expr("collect_set(region) AS regions")
        )
        vertex_regions = materialize(vertex_regions)
        output_cols = ["id", *scope, *costs]
        initial_state = (
            start.selectExpr(*output_cols, "-1 AS origin")
            .dropna()
            .join(vertex_regions, "id", "left")
        )
        with pinned(vertex_regions, "id") as routing_table, LayeredState(
            initial_state, scope
        ) as state:
            while True:
                # Skip the region that produced the update, since it has already propagated it.
                target_regions_expr = "explode(array_remove(regions, origin)) AS region"
                seeds = state.latest.selectExpr(
                    target_regions_expr, *scope, "id", *costs
                )
                active_regions = seeds.select(F.collect_set("region")).first()[0]
                if not active_regions:
                    return state.rows.select(*output_cols)
                active_arcs = arcs.filter(
                    f"region IN ({', '.join(map(str, active_regions))})"
                )
                candidates = region_offers(active_arcs, seeds, self._limit)
                state.apply(
                    _select_improved_values(candidates, state, list(costs)).join(
                        routing_table, "id", "left"
                    )
                )
                if on_round:
                    on_round(state.latest.select(*output_cols))


def region_count(spark: SparkSession, size: int) -> int:
    """Return the number of regions for a graph with ``size`` arcs and vertices in total."""
    region_size = spark.conf.get(REGION_SIZE_SETTING, str(DEFAULT_REGION_SIZE))
    return max(math.ceil(size / int(region_size)), _MIN_REGIONS)


def region_offers(
    arcs: DataFrame, seeds: DataFrame, limit: int | None = None
) -> DataFrame:
    """Relax each region from ``seeds (region, [search,] id, ...)`` and return candidate values."""
    group_keys, relax = ["region"], relax_region
    if seeds.columns[1] == "search":
        group_keys = ["region", "_batch"]
        relax = relax_searches
        seeds = seeds.selectExpr(f"search DIV {SEARCHES_PER_TASK} AS _batch", "*")
        arcs = arcs.join(materialize(seeds.select(*group_keys).distinct()), "region")
    cogrouped = arcs.groupBy(*group_keys).cogroup(seeds.groupBy(*group_keys))
    return cogrouped.applyInArrow(
        partial(relax, limit=limit), seeds.schema.toNullable()
    )


def _select_improved_values(
    candidates: DataFrame, state: LayeredState, value_cols: Sequence[str]
) -> DataFrame:
    """Return each vertex's best candidate and its ``origin`` region, if it improves the state."""
    best_candidates = candidates.groupBy("id", *state.scope).agg(
        F.min(F.struct(*value_cols, "region")).alias("offer")
    )
    candidate_cols, current_cols = (
        [f"{struct_col}.{name}" for name in value_cols]
        for struct_col in ("offer", "held")
    )
    return (
        state.attach(best_candidates, "id", "held")
        .filter(
            F.isnull(current_cols[0])
            | (F.array(*candidate_cols) < F.array(*current_cols))
        )
        .selectExpr("id", *state.scope, *candidate_cols, "offer.region AS origin")
    )
