"""Pregel vertex programs: iteratively send messages along edges, merge them and update vertices.

All rules are SQL strings or Columns, so a superstep runs as generated code without Python workers.
"""

import itertools
import operator
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import Expression, as_column, exprs, quoted, wording
from hopweave.graph import Direction, Graph, when_direction
from hopweave.operators.messages import aggregate_messages
from hopweave.operators.regions import Regions
from hopweave.plans.adjacency import Adjacency
from hopweave.plans.checkpoints import Checkpoint, materialize
from hopweave.plans.cuts import PARTITION_COLUMN, CutAdjacency
from hopweave.plans.iteration import Step, hops_by_level, iterate, converge_with_status
from hopweave.plans.journal import JournaledState
from hopweave.plans.layers import STEP, LayeredState, StepProgress
from hopweave.plans.pinned import pinned
from hopweave.plans.skew import is_broadcastable

Merge = Callable[[Column], Column]

# Thresholds for sparse execution: the minimum number of vertices, in total and per active vertex.
QUIET_VERTICES = 50_000
QUIET_RATIO = 50
# A lower ratio is enough at the start of a run, since no vertices have been shuffled yet.
QUIET_START_RATIO = 10

# Per active direction: the edges an active vertex scans (outgoing, incoming or both) and the filter
# for those that send messages. An edge with two active endpoints must send only once.
_SENDING_EDGES = {
    "out": ("array(true)", "true"),
    "in": ("array(false)", "true"),
    "either": ("array(true, false)", "outgoing OR NOT far_active"),
    "both": ("array(true)", "far_active"),
}
# Orients an edge as an arc from one of its endpoints. Applying it again restores the edge.
_TURNED_ENDS = ("if(outgoing, src, dst) AS src", "if(outgoing, dst, src) AS dst")


@dataclass(frozen=True)
class VertexProgram:
    """A vertex program whose messages depend only on the sender and the arc.

    Attributes:
        send: Message fields, computed from the sender's state and the arc's columns. No message
            is sent if all fields are null.
        merge: For each field, the aggregate function that combines a receiver's messages.
        update: New values of state columns, computed from the old state and the merged fields.
            Applied only to vertices that received a message.
        stay_active: Whether a receiver sends in the next superstep, evaluated on the same inputs.
        initial_message: Field values that every vertex receives before the first superstep.

    State columns, arc columns and message fields must have different names.
    """

    send: Mapping[str, Expression]
    merge: Mapping[str, Merge]
    update: Mapping[str, Expression]
    stay_active: Expression = "true"
    initial_message: Mapping[str, Expression] | None = None


def min_propagation_program(**message_exprs: str) -> VertexProgram:
    """Build a program that keeps the minimum of each named state column and its incoming messages.

    For example, ``label="label"`` propagates labels and ``dist="dist + 1"`` counts hops.
    """
    improvement_conditions = (
        f"least({name}, new_{name}) IS DISTINCT FROM {name}" for name in message_exprs
    )
    return VertexProgram(
        send={f"new_{name}": expr for name, expr in message_exprs.items()},
        merge={f"new_{name}": F.min for name in message_exprs},
        update={name: f"least({name}, new_{name})" for name in message_exprs},
        stay_active=" OR ".join(improvement_conditions),
    )


def null_above_limit(
    limit: int | None, total: str, value_expr: str | None = None
) -> str:
    """Return SQL for ``value_expr`` (default ``total``), or null if ``total`` exceeds ``limit``."""
    value_expr = value_expr or total
    return (
        value_expr if limit is None else f"if({total} <= {limit}, {value_expr}, NULL)"
    )


def superstep(
    adjacency: Adjacency,
    program: VertexProgram,
    columns: Sequence[str],
    scope: Sequence[str] = (),
    resting: DataFrame | None = None,
) -> Step:
    """Build one superstep as a lazy transformation of state with ``columns`` and ``active``.

    A vertex missing from the state is added on its first message, initialized from its row in
    ``resting`` or else with nulls. Each value of the ``scope`` columns is an independent run.
    """
    value_cols = [name for name in columns if name not in ("id", "active", *scope)]
    fields = {name: as_column(value) for name, value in program.send.items()}
    is_message = F.expr("dst IS NOT NULL")
    row_filter = reduce(
        operator.or_, (value.isNotNull() for value in fields.values()), ~is_message
    )
    group_keys = exprs("coalesce(dst, id) AS id", *scope)
    agg_exprs = [
        F.expr("bool_or(dst IS NULL) AS _held"),
        *exprs(
            *(
                f"any_value(if(dst IS NULL, {n}, NULL), true) AS {n}"
                for n in map(quoted, value_cols)
            )
        ),
        *(
            program.merge[n](F.when(is_message, value)).alias(n)
            for n, value in fields.items()
        ),
    ]
    has_message = F.expr(" OR ".join(f"{name} IS NOT NULL" for name in fields))
    is_active = F.when(has_message & as_column(program.stay_active), True).otherwise(
        False
    )
    updated_cols = [
        *_build_update_columns(
            ["id", *scope, *value_cols], program.update, has_message
        ),
        is_active.alias("active"),
    ]
    if resting is not None:
        resting = resting.select(
            "id", *scope, F.struct(*map(quoted, value_cols)).alias("_rest")
        )
        restored_cols = {
            n: F.expr(f"if(_held, {quoted(n)}, _rest.{quoted(n)})") for n in value_cols
        }

    def step(state: DataFrame) -> DataFrame:
        aggregated = (
            adjacency.scatter(state)
            .filter(row_filter)
            .groupBy(*group_keys)
            .agg(*agg_exprs)
        )
        if resting is not None:
            aggregated = aggregated.join(resting, ["id", *scope], "left").withColumns(
                restored_cols
            )
        return aggregated.select(*updated_cols)

    return step


def pregel(
    adjacency: Adjacency,
    state: DataFrame,
    program: VertexProgram,
    max_steps: int | None = None,
    senders: Expression = "true",
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Run ``program`` on ``state (id, ...)`` until no message is sent or ``max_steps`` is reached.

    Vertices matching the ``senders`` condition send in the first superstep. Messages follow the
    direction of ``adjacency``, e.g. ``graph.adjacency("out")``. Most programs end with a long tail
    in which few vertices change. That phase uses sparse execution (see :func:`run_sparse_program`),
    as does an entire run that starts from few senders.

    ``finish`` is a fallback that computes the final state from any state, faster on deep graphs. A
    run without ``max_steps`` switches to it after ``spark.hopweave.hopsByLevel`` supersteps.
    """
    if program.initial_message:
        state = _apply_initial_message(state, program.initial_message, program.update)
    start = state.withColumn("active", as_column(senders).eqNullSafe(True))
    run = _run_supersteps
    if not (isinstance(senders, str) and senders == "true"):
        checkpoint = Checkpoint(start, size="count(*)", active="count_if(active)")
        start = checkpoint.rows
        run = (
            _resume_sparse_supersteps
            if _is_frontier_sparse(checkpoint, QUIET_START_RATIO)
            else _run_supersteps
        )
    if finish is None or max_steps is not None:
        return run(adjacency, start, program, max_steps)[0]
    state, converged = run(adjacency, start, program, hops_by_level(state.sparkSession))
    return state if converged else finish(state)


def run_program(
    graph: Graph,
    program: VertexProgram,
    direction: Direction = "either",
    max_steps: int | None = None,
    senders: Expression = "true",
) -> Graph:
    """Run :func:`pregel` on a graph's vertex attributes and return the updated graph."""
    with graph.adjacency(direction) as adjacency:
        return graph.with_vertices(
            pregel(adjacency, graph.vertices, program, max_steps, senders)
        )


def run_sparse_program(
    adjacency: Adjacency,
    stored: DataFrame,
    senders: DataFrame,
    program: VertexProgram,
    max_steps: int | None = None,
) -> DataFrame:
    """Run ``program`` from a small frontier of ``senders`` within the ``stored`` state.

    Only vertices that receive a message are shuffled and written, and only those and the senders
    are returned. The rest of the state is left in place.
    """
    return _run_sparse_supersteps(adjacency, stored, senders, program, max_steps)[0]


def pregel_on_triplets(
    graph: Graph,
    *,
    update: Mapping[str, Expression],
    merge: Merge,
    to_src: Expression | None = None,
    to_dst: Expression | None = None,
    initial_message: Expression | None = None,
    active_direction: Literal["out", "in", "either", "both"] = "either",
    max_steps: int | None = None,
    on_superstep: Callable[[StepProgress], None] | None = None,
    journal: str | None = None,
) -> Graph:
    """Run a program whose send rules can read both edge endpoints and return the updated graph.

    The state is the graph's vertex attributes, and ``update`` computes their new values from the
    old ones and the merged ``message``. After the first superstep an edge sends only if a message
    reached its source (``out``), its target (``in``), ``either`` or ``both``. The run ends when no
    message is sent or after ``max_steps``. ``on_superstep`` receives each superstep's progress.

    Edges are partitioned once, using the graph's cut if it has one. A superstep selects the edges
    of active vertices, looks up their other endpoints and writes only the vertices that received a
    message. This takes one more shuffle than :func:`pregel`, so prefer that where it is sufficient.

    With a ``journal`` directory, each superstep's updated vertices are also saved there, and a
    rerun resumes after the last saved superstep; ``max_steps`` includes the saved supersteps. A
    journal written for another graph, or for rules with different expression text, is rejected.
    """
    if active_direction not in _SENDING_EDGES:
        raise ValueError(f"active_direction must be one of {tuple(_SENDING_EDGES)}")
    start = graph.vertices
    updated_cols = _build_update_columns(start.columns, update, F.lit(True))
    if initial_message is not None:
        start = _apply_initial_message(start, {"message": initial_message}, update)
    agg_exprs = {"message": merge(F.expr("message"))}
    if journal is None:
        state = LayeredState(start)
    else:
        rules = [
            active_direction,
            *map(wording, (to_src, to_dst, agg_exprs["message"], *updated_cols)),
        ]
        rules_df = graph.spark.range(1).select(F.lit(repr(rules)).alias("rules"))
        state = JournaledState(
            start, journal, {"edges": graph.edges, "rules": rules_df}
        )
    if max_steps is not None and 0 <= max_steps < state.step:
        raise ValueError(
            f"{journal} has {state.step} supersteps already, more than max_steps"
        )
    if state.step and state.latest.isEmpty():
        return graph.with_vertices(state.rows)
    with edges_by_vertex(graph, active_direction) as adjacency, state:
        for _ in (
            itertools.count() if max_steps is None else range(state.step, max_steps)
        ):
            triplets = active_triplets(adjacency, state, active_direction)
            messages = aggregate_messages(
                triplets, agg_exprs, to_src=to_src, to_dst=to_dst
            )
            receivers = state.attach(
                messages.filter("message IS NOT NULL"), "id", "own"
            )
            progress = state.apply(
                receivers.select("own.*", "message").select(*updated_cols)
            )
            if on_superstep:
                on_superstep(progress)
            if not progress.changed:
                break
    return graph.with_vertices(state.rows)


def lowering(name: str, per_hop: Expression | int = 0) -> dict[str, Any]:
    """Return :func:`pregel_on_triplets` rules that propagate the minimum value of one attribute.

    Each endpoint is sent the other's value plus ``per_hop``, but only if its own is larger or null.
    """
    hop_cost = F.lit(per_hop) if isinstance(per_hop, int) else as_column(per_hop)

    def build_message(sender: str, receiver: str) -> Column:
        sender_value, receiver_value = (
            F.col(quoted(f"{endpoint}_{name}")) for endpoint in (sender, receiver)
        )
        return F.when(
            receiver_value.isNull() | (sender_value + hop_cost < receiver_value),
            sender_value + hop_cost,
        )

    return {
        "to_src": build_message("dst", "src"),
        "to_dst": build_message("src", "dst"),
        "merge": F.min,
        "update": {name: f"least({quoted(name)}, message)"},
    }


def edges_by_vertex(
    graph: Graph, active_direction: str
) -> AbstractContextManager[Adjacency]:
    """Return an adjacency with one arc from each endpoint that can activate an edge.

    Edge attributes are flat ``edge_...`` columns, so a superstep reads and shuffles only the
    columns that its rules reference.
    """
    direction_expr = f"explode({_SENDING_EDGES[active_direction][0]}) AS outgoing"
    aliases = {
        n: quoted(f"edge_{n}") for n in graph.edges.columns if n not in ("src", "dst")
    }
    edges = graph.edges.selectExpr(
        "src", "dst", *(f"{quoted(n)} AS {aliases[n]}" for n in aliases)
    )
    arc_exprs = [*_TURNED_ENDS, "outgoing", *aliases.values()]

    def build_adjacency() -> Adjacency:
        if graph.cut:
            exploded_edges = graph.cut.place(edges).selectExpr("*", direction_expr)
            return CutAdjacency(
                exploded_edges.selectExpr(*arc_exprs, PARTITION_COLUMN), graph.cut.parts
            )
        # A materialized row id distinguishes parallel edges and spreads them across a hub's slices.
        numbered_edges = materialize(
            edges.selectExpr("*", "monotonically_increasing_id() AS copy")
        )
        exploded_edges = numbered_edges.selectExpr("*", direction_expr)
        return Adjacency(
            exploded_edges.selectExpr(*arc_exprs, "copy"), graph.hubs, ["copy"]
        )

    return graph.layouts.get(direction_expr, build_adjacency)


def active_triplets(
    adjacency: Adjacency, state: LayeredState, active_direction: str
) -> DataFrame:
    """Return the :func:`edges_by_vertex` triplets that are active after the latest superstep."""
    attributes = [name for name in state.latest.columns if name != "id"]
    sender_cols = {name: quoted(f"near_{name}") for name in attributes}
    neighbor_cols = {name: f"far.{quoted(name)}" for name in attributes}
    sender_exprs = (f"{quoted(name)} AS {sender_cols[name]}" for name in attributes)
    senders = state.latest.selectExpr("id", "true AS active", *sender_exprs)
    active_arcs = adjacency.scatter(senders).filter("dst IS NOT NULL")
    if active_direction == "either" and not state.step:
        # All vertices are initially active, so every edge sends from its source.
        active_arcs = active_arcs.filter("outgoing")
    attach_neighbor = partial(state.attach, key="dst", name="far")
    joined = adjacency.with_targets(
        active_arcs, attach_neighbor, few=is_broadcastable(senders)
    )
    edge_cols = (
        F.expr(quoted(name)).alias(name.removeprefix("edge_"))
        for name in adjacency.arcs.columns
        if name.startswith("edge_")
    )
    endpoint_cols = (
        F.expr(f"if(outgoing, {outgoing_cols[name]}, {incoming_cols[name]})").alias(
            f"{endpoint}_{name}"
        )
        for endpoint, outgoing_cols, incoming_cols in (
            ("src", sender_cols, neighbor_cols),
            ("dst", neighbor_cols, sender_cols),
        )
        for name in attributes
    )
    flagged_arcs = joined.withColumn("far_active", F.expr(f"far.{STEP} = {state.step}"))
    sending_arcs = flagged_arcs.filter(_SENDING_EDGES[active_direction][1])
    return sending_arcs.select(*exprs(*_TURNED_ENDS), *edge_cols, *endpoint_cols)


def smallest_by_direction(
    graph: Graph,
    start: DataFrame,
    directions: Sequence[Direction],
    *,
    per_hop: int = 0,
    max_steps: int | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Propagate ``start (id, value)`` in several directions at once, adding ``per_hop`` per edge.

    Returns ``id`` and the minimum value per direction: ``value_out``, ``value_in`` or
    ``value_either``. Values above ``limit`` are not sent, and unreached vertices are omitted.
    Unlike ``max_steps``, ``limit`` lets a run on a deep graph switch to region-based propagation.
    """
    message_exprs = {
        f"value_{d}": when_direction(
            d, null_above_limit(limit, f"value_{d} + {per_hop}")
        )
        for d in directions
    }
    state = start.selectExpr("id", *(f"value AS {name}" for name in message_exprs))
    with graph.two_way_adjacency() as adjacency:

        def finish_by_regions(current_state: DataFrame) -> DataFrame:
            regions = Regions(adjacency.arcs).within(limit)
            direction_costs = (
                {f"value_{d}": when_direction(d, str(per_hop))} for d in directions
            )
            results = (
                regions.spread(current_state, **costs) for costs in direction_costs
            )
            return reduce(partial(DataFrame.join, on="id", how="full"), results)

        return pregel(
            adjacency,
            state,
            min_propagation_program(**message_exprs),
            max_steps,
            finish=finish_by_regions,
        )


def propagate_min_labels(
    graph: Graph, directions: Sequence[Direction], max_steps: int | None = None
) -> DataFrame:
    """Return the minimum id (``label``) within ``max_steps`` hops, per ``id`` and ``direction``."""
    start = graph.ids.selectExpr("id", "id AS value")
    min_labels = smallest_by_direction(graph, start, directions, max_steps=max_steps)
    return min_labels.toDF("id", *directions).unpivot("id", None, "direction", "label")


def _run_supersteps(
    adjacency: Adjacency,
    start: DataFrame,
    program: VertexProgram,
    max_steps: int | None,
) -> tuple[DataFrame, bool]:
    """Return the state after at most ``max_steps``, and whether it is known to have converged."""
    state, active_count = start.drop("active"), None
    for completed_steps, checkpoint in iterate(
        start, superstep(adjacency, program, state.columns), max_steps
    ):
        state = checkpoint.rows.drop("active")
        active_count = checkpoint.metrics["active"]
        if completed_steps != max_steps and _is_frontier_sparse(
            checkpoint, QUIET_RATIO
        ):
            remaining_steps = None if max_steps is None else max_steps - completed_steps
            return _resume_sparse_supersteps(
                adjacency, checkpoint.rows, program, remaining_steps
            )
    return state, active_count == 0


def _is_frontier_sparse(checkpoint: Checkpoint, ratio: int) -> bool:
    vertex_count = checkpoint.metrics["size"]
    active_count = checkpoint.metrics["active"]
    return active_count > 0 and vertex_count >= max(
        QUIET_VERTICES, active_count * ratio
    )


def _resume_sparse_supersteps(
    adjacency: Adjacency,
    stored: DataFrame,
    program: VertexProgram,
    max_steps: int | None,
) -> tuple[DataFrame, bool]:
    """Run the sparse equivalent of :func:`_run_supersteps` from the active rows of ``stored``."""
    state = stored.drop("active")
    frontier = stored.filter("active").drop("active")
    updates, converged = _run_sparse_supersteps(
        adjacency, state, frontier, program, max_steps
    )
    return updates.unionByName(state.join(updates, "id", "left_anti")), converged


def _run_sparse_supersteps(
    adjacency: Adjacency,
    stored: DataFrame,
    senders: DataFrame,
    program: VertexProgram,
    max_steps: int | None,
) -> tuple[DataFrame, bool]:
    with pinned(stored, "id") as base_state:
        step = superstep(adjacency, program, stored.columns, resting=base_state)
        return converge_with_status(
            senders.selectExpr("*", "true AS active"), step, max_steps
        )


def _build_update_columns(
    columns: Sequence[str], update: Mapping[str, Expression], has_message: Column
) -> list[Column]:
    if unknown_cols := set(update) - set(columns):
        raise ValueError(
            f"update names columns that the state lacks: {sorted(unknown_cols)}"
        )
    current_cols = {name: F.expr(quoted(name)) for name in columns}
    updated_cols = {
        name: F.when(has_message, as_column(value))
        .otherwise(current_cols[name])
        .alias(name)
        for name, value in update.items()
    }
    return list((current_cols | updated_cols).values())


def _apply_initial_message(
    state: DataFrame,
    message: Mapping[str, Expression],
    update: Mapping[str, Expression],
) -> DataFrame:
    state_with_message = state.withColumns(
        {name: as_column(value) for name, value in message.items()}
    )
    return state_with_message.select(
        *_build_update_columns(state.columns, update, F.lit(True))
    )
