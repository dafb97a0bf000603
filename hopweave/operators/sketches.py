"""Neighbourhood size estimation with HyperLogLog sketches.

Every vertex holds a fixed-size sketch of its ball: the vertices within h hops. Merging its
neighbours' sketches extends this to h + 1 hops (Boldi and Vigna, 2013) without enumerating vertex
pairs. A sketch with ``2 ** precision`` registers has a relative error of about
``1.04 / sqrt(2 ** precision)``; small sets are counted almost exactly. ``seed`` seeds the hash.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import exprs
from hopweave.graph import Graph, SimpleGraph
from hopweave.operators.communities import label_propagation
from hopweave.operators.components import label_components
from hopweave.plans.adjacency import Adjacency
from hopweave.plans.checkpoints import materialize, prompt_shuffle_cleanup
from hopweave.plans.clusters import ClusteredAdjacency
from hopweave.plans.iteration import (
    STEPS_PER_CHECKPOINT,
    Step,
    run_and_checkpoint,
    step_batches,
    union_all,
)
from hopweave.plans.mirrors import MirroredAdjacency
from hopweave.plans.skew import HotKeys, skew_join

# Label propagation iterations used to find the communities for a clustered layout.
_VOTES = 5
# The registers follow a 40-byte header. They are used only as a sort key when sending sketches.
_FIRST_REGISTERS = "substring(ball, 41, 64)"


def estimate_two_hop_reach(
    graph: Graph, precision: int = 11, seed: int = 0
) -> DataFrame:
    """Count each vertex's ``neighbors`` and estimate its ``reach`` (others within two hops)."""
    simple = graph.simple
    sketches = _initial_sketches(simple, precision, seed).selectExpr(
        "id AS src", "ball"
    )
    estimates = (
        skew_join(simple.arcs, sketches, "src", "inner", hot=simple.hubs)
        .groupBy(F.expr("dst AS id"))
        .agg(*exprs("count(*) AS degree", "hll_union_agg(ball) AS ball"))
        .selectExpr(
            "id", "degree", f"greatest(degree, {_cardinality_sql('ball')} - 1) AS reach"
        )
    )
    return estimates.join(graph.possible_loners.distinct(), "id", "full").selectExpr(
        "id", "nvl(degree, 0) AS neighbors", "nvl(reach, 0) AS reach"
    )


def estimate_ball_sizes(
    graph: Graph, max_hops: int, precision: int = 9, seed: int = 0
) -> DataFrame:
    """Estimate each vertex's ``sizes``: the vertex counts within 1, 2, ... hops, including itself.

    The first entry is exact and the array is non-decreasing. It ends at ``max_hops`` or once
    all sketches have converged.
    """
    simple = graph.simple
    state = _initial_state(simple, precision, seed).selectExpr(
        "*", "array(size) AS sizes"
    )
    with _sketch_adjacency(graph) as adjacency:
        step, previous = (
            _build_expansion_step(adjacency, sizes="array_append(sizes, grown)"),
            None,
        )
        for batch in step_batches(max_hops - 1):
            checkpoint = run_and_checkpoint(adjacency.place(state), step, len(batch))
            if previous:
                previous.discard()
            state, previous = checkpoint.rows, checkpoint
            if not checkpoint.metrics["active"]:
                break
    all_vertices = adjacency.originals(state).join(
        graph.possible_loners.distinct(), "id", "full"
    )
    return all_vertices.selectExpr("id", "nvl(sizes, array(1L)) AS sizes")


def hop_plot(
    graph: Graph, max_hops: int = 10, precision: int = 9, seed: int = 0
) -> DataFrame:
    """Estimate the number of ordered ``pairs`` at most ``hops`` apart, from 1 to ``max_hops``.

    ``effective`` flags the effective diameter: the first row to reach 90% of the final count.
    """
    sizes = estimate_ball_sizes(graph, max_hops, precision, seed)
    sum_exprs = (
        f"nvl(sum(sizes[least({h}, size(sizes) - 1)]), 0)" for h in range(max_hops)
    )
    return (
        sizes.selectExpr(f"array({', '.join(sum_exprs)}) AS totals")
        .selectExpr("totals", "posexplode(totals) AS (position, pairs)")
        .selectExpr(
            "position + 1 AS hops",
            "pairs",
            "position = size(filter(totals, n -> n < 0.9 * element_at(totals, -1))) AS effective",
        )
    )


def harmonic_centrality(graph: Graph, precision: int = 9, seed: int = 0) -> DataFrame:
    """Estimate each vertex's ``harmonic`` centrality: the sum of 1 / distance to all others.

    A vertex stops iterating once its sketch equals its component's sketch and has been propagated.
    """
    simple = graph.simple
    labels = materialize(label_components(simple.links.toDF("src", "dst")))
    sketch_agg = F.expr(f"hll_sketch_agg(xxhash64({seed}, id), {precision}) AS whole")
    component_sketches = materialize(labels.groupBy("label").agg(sketch_agg))
    hot_labels = HotKeys(labels, "label")
    state = _initial_state(simple, precision, seed).selectExpr(
        "*", "size - 1D AS harmonic"
    )
    state = state.join(labels, "id")
    converged = []
    previous = None
    # Complete sketches are no longer needed, so converged vertices keep only their scores.
    incomplete_sketch = F.expr(
        f"if({_sketch_changes_sql('ball', 'whole')}, ball, NULL)"
    )
    with _sketch_adjacency(graph) as adjacency:
        step = _build_expansion_step(
            adjacency, harmonic="harmonic + (grown - size) / (hops + 1)", label="label"
        )
        while True:
            checkpoint = run_and_checkpoint(
                adjacency.place(state), step, STEPS_PER_CHECKPOINT
            )
            if previous:
                previous.discard()
            if not checkpoint.metrics["active"]:
                break
            inactive = skew_join(
                checkpoint.rows.filter("NOT active"),
                component_sketches,
                "label",
                hot=hot_labels,
            )
            inactive = materialize(
                inactive.withColumn("ball", incomplete_sketch).drop("whole")
            )
            converged.append(inactive.filter("ball IS NULL"))
            state = checkpoint.rows.filter("active").unionByName(
                inactive.filter("ball IS NOT NULL")
            )
            previous = checkpoint
    scores = adjacency.originals(union_all([*converged, checkpoint.rows])).select(
        "id", "harmonic"
    )
    all_vertices = scores.join(graph.possible_loners.distinct(), "id", "full")
    return all_vertices.selectExpr("id", "nvl(harmonic, 0) AS harmonic")


@contextmanager
def _sketch_adjacency(graph: Graph) -> Iterator[Adjacency]:
    """Yield an adjacency for sketch propagation, cleaning up shuffle data at every checkpoint.

    Large graphs are clustered by community. In a graph with hubs, most sketches are nearly
    identical to a hub's, so they are instead sent sorted by their registers.
    """
    simple = graph.simple
    with prompt_shuffle_cleanup(graph.spark), simple.adjacency() as adjacency:
        if adjacency.is_small:
            yield adjacency
        elif simple.hubs:
            with MirroredAdjacency(
                simple.arcs, simple.hubs, "ball", _FIRST_REGISTERS
            ) as mirrored:
                yield mirrored
        else:
            with ClusteredAdjacency(
                simple.arcs, label_propagation(graph, _VOTES)
            ) as clustered:
                yield clustered


def _sketch_changes_sql(sketch: str, other: str) -> str:
    # Equal sets can serialize differently, so build both sides by a union from the same sketch.
    return f"hll_union({sketch}, {other}) <> hll_union({sketch}, {sketch})"


def _cardinality_sql(sketch: str) -> str:
    # The self-union makes the estimate depend only on the registers, not on insertion order.
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"


def _initial_sketches(simple: SimpleGraph, precision: int, seed: int) -> DataFrame:
    """Return each vertex's ``id``, ``degree`` and a sketch of itself and its neighbours."""
    self_sketch, neighbor_sketch = (
        f"hll_sketch_agg(xxhash64({seed}, {x}), {precision})" for x in ("src", "dst")
    )
    return simple.arcs.groupBy(F.expr("src AS id")).agg(
        *exprs(
            "count(*) AS degree", f"hll_union({self_sketch}, {neighbor_sketch}) AS ball"
        )
    )


def _initial_state(simple: SimpleGraph, precision: int, seed: int) -> DataFrame:
    sketches = _initial_sketches(simple, precision, seed)
    return sketches.selectExpr(
        "id", "ball", "degree + 1 AS size", "1 AS hops", "true AS active"
    )


def _build_expansion_step(adjacency: Adjacency, **column_updates: str) -> Step:
    """Build a step that expands each ball by one hop. Sketches are resent when a register changes.

    ``column_updates`` maps extra columns to SQL over the previous state and the new size ``grown``.
    """
    state_columns = ("ball", "size", "hops", *column_updates)
    merge_aggs = exprs(
        "hll_union_agg(ball) AS wider",
        *(
            f"any_value(if(dst IS NULL, {name}, NULL), true) AS {name}"
            for name in state_columns
        ),
    )
    sketch_updates = {
        "active": F.expr(_sketch_changes_sql("ball", "wider")),
        "ball": F.col("wider"),
    }
    reconcile_aggs = exprs(
        "hll_union_agg(ball) AS ball",
        "bool_or(active) AS active",
        *(f"any_value({name}) AS {name}" for name in state_columns if name != "ball"),
    )
    size_exprs = exprs(
        "*", f"if(active, greatest({_cardinality_sql('ball')}, size), size) AS grown"
    )
    next_state_exprs = exprs(
        *("id", "ball", "grown AS size", "hops + 1 AS hops", "active"),
        *adjacency.address,
        *(f"{value} AS {name}" for name, value in column_updates.items()),
    )

    def step(state: DataFrame) -> DataFrame:
        merged = adjacency.inboxes(state).agg(*merge_aggs).filter("hops IS NOT NULL")
        reconciled = adjacency.reconcile(
            merged.withColumns(sketch_updates), *reconcile_aggs
        )
        return reconciled.select(*size_exprs).select(*next_state_exprs)

    return step
