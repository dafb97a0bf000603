"""Cohesive subgraphs: k-core decomposition and k-truss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import exprs
from hopweave.graph import Graph, SimpleGraph, aggregate_links
from hopweave.operators.degrees import neighbor_counts
from hopweave.operators.triangles import list_triangles
from hopweave.plans.adjacency import Adjacency
from hopweave.plans.checkpoints import Checkpoint, materialize
from hopweave.plans.iteration import STEPS_PER_CHECKPOINT, Step, chain_steps, union_all
from hopweave.plans.skew import HotKeys, is_broadcastable, skew_join

_SIDES = ("uv", "uw", "vw")

# Up to this core number, neighbour estimates are counted in one column per value.
_COUNTED_CORES = 8
_COUNTS = {k: f"from{k}" for k in range(2, _COUNTED_CORES + 1)}


def core_numbers(graph: Graph) -> DataFrame:
    """Return each vertex's ``id`` and ``core``, the largest k for which it is in the k-core.

    Each vertex's estimate starts at its degree and is lowered to the largest k such that k
    neighbours have an estimate of at least k, until convergence (Montresor, De Pellegrini and
    Miorandi, 2013). Each vertex keeps a histogram of its neighbours' estimates, so only decreased
    estimates are resent and a hub stores one entry per distinct estimate rather than per neighbour.

    Most vertices have small core numbers, so the first phase caps the estimates and counts them
    with plain sums. Only vertices at the cap enter a second phase with variable-length histograms.
    """
    degrees = materialize(neighbor_counts(graph))
    init_columns = "0L AS withdrawn", "true AS active"
    counts = (f"0L AS {name}" for name in _COUNTS.values())
    capped_core = f"least(degree, {_COUNTED_CORES}) AS core"
    empty_histogram = (
        "CAST(array() AS array<struct<claim: bigint, n: bigint>>) AS tally"
    )
    with graph.adjacency() as adjacency:
        initial = degrees.filter("degree > 1").selectExpr(
            "id", capped_core, *init_columns, *counts
        )
        estimates = _converge_core_estimates(
            initial, _lower_capped_estimates(adjacency)
        )
        at_cap = degrees.join(
            estimates.filter(f"core = {_COUNTED_CORES}"), "id", "left_semi"
        )
        dense = Checkpoint(at_cap.selectExpr("id", "degree AS core"), size="count(*)")
        results = [estimates.filter(f"core < {_COUNTED_CORES}")]
        if dense.metrics["size"]:
            dense_state = dense.rows.selectExpr("*", *init_columns, empty_histogram)
            results.append(
                _converge_core_estimates(dense_state, _lower_claims(adjacency))
            )
    return union_all([*results, degrees.filter("degree <= 1").toDF("id", "core")])


def truss(edges: DataFrame, k: int = 4) -> DataFrame:
    """Return the k-truss links ``a < b`` with their ``support``, the triangle count in the truss.

    Triangles are enumerated once, as triples of link ids. A link in fewer than k - 2 triangles is
    pruned along with those triangles, which may reduce the support of other links. While there are
    many links to prune, each pass rewrites the remaining triangles. Once they are few enough to
    broadcast, the rest of the cascade only scans the triangles.
    """
    if k < 3:
        raise ValueError("k must be at least 3")
    # Materialize the generated ids before use so task retries cannot change them.
    links = materialize(
        aggregate_links(edges).selectExpr("*", "monotonically_increasing_id() AS id")
    )
    triangles = Checkpoint(list_triangles(SimpleGraph(links), "id").select(*_SIDES))
    while True:
        supports = Checkpoint(
            _count_support(triangles.rows), weak=f"count_if(support < {k - 2})"
        )
        if not supports.metrics["weak"]:
            return links.join(supports.rows, "id").select("a", "b", "support")
        remaining = triangles.rows
        to_prune = _find_links_to_prune(triangles.rows, supports.rows, k - 2)
        hot_keys = HotKeys(triangles.rows, *_SIDES)
        for side in _SIDES:
            remaining = skew_join(
                remaining, to_prune.toDF(side), side, "left_anti", hot=hot_keys
            )
        previous = triangles
        triangles = Checkpoint(remaining)
        previous.discard()
        supports.discard()


def _count_support(triangles: DataFrame) -> DataFrame:
    """Return each link's ``id`` and ``support``, the number of ``triangles`` that contain it."""
    link_ids = triangles.select(F.explode(F.array(*_SIDES)).alias("id"))
    return link_ids.groupBy("id").agg(F.expr("count(*) AS support"))


def _find_links_to_prune(
    triangles: DataFrame, supports: DataFrame, min_support: int
) -> DataFrame:
    """Find links below ``min_support``, cascading the removals while the set can be broadcast."""
    to_prune = Checkpoint(
        supports.filter(f"support < {min_support}").select("id"), size="count(*)"
    )
    while is_broadcastable(to_prune.rows):
        flagged = triangles
        for side in _SIDES:
            pruned_ids = to_prune.rows.selectExpr(f"id AS lost_{side}")
            flagged = flagged.join(
                F.broadcast(pruned_ids), F.expr(f"{side} = lost_{side}"), "left"
            )
        removed_triangles = flagged.dropna(
            how="all", subset=[f"lost_{side}" for side in _SIDES]
        )
        lost_support = Checkpoint(_count_support(removed_triangles).toDF("id", "lost"))
        below_min = supports.join(lost_support.rows, "id").filter(
            f"support - lost < {min_support}"
        )
        previous = to_prune
        to_prune = Checkpoint(below_min.select("id"), size="count(*)")
        previous.discard()
        lost_support.discard()
        if to_prune.metrics == previous.metrics:
            break
    return to_prune.rows


def _converge_core_estimates(state: DataFrame, step: Step) -> DataFrame:
    """Apply ``step`` until no estimate decreases, and return ``id`` and ``core``.

    If no estimate drops below some k in a step, none will in later steps. Inactive vertices at or
    below k have then converged and are set aside, and iteration continues on the rest.
    """
    converged = []
    while True:
        updated = chain_steps(state, step, STEPS_PER_CHECKPOINT)
        checkpoint = Checkpoint(updated, floor="min(if(active, core, NULL))")
        if checkpoint.metrics["floor"] is None:
            return union_all([*converged, checkpoint.rows]).select("id", "core")
        is_pending = F.expr(f"active OR core > {checkpoint.metrics['floor']}")
        converged.append(checkpoint.rows.filter(~is_pending))
        state = checkpoint.rows.filter(is_pending)


def _lower_capped_estimates(adjacency: Adjacency) -> Step:
    """Build a capped :func:`_lower_claims` step; ``from3`` counts neighbour estimates >= 3."""
    state_value = "max(if(dst IS NULL, {}, NULL))".format
    delta = "sum(if(dst IS NULL, 0, int(core >= {0}) - int(withdrawn >= {0})))".format
    counts = exprs(
        *(f"{state_value(name)} + {delta(k)} AS {name}" for k, name in _COUNTS.items())
    )
    core_candidates = ", ".join(
        f"if({name} >= {k}, {k}L, 1L)" for k, name in _COUNTS.items()
    )
    core_exprs = exprs("*", f"greatest({core_candidates}) AS core")
    active_exprs = exprs("*", "core < withdrawn AS active")

    def step(state: DataFrame) -> DataFrame:
        merged = adjacency.inboxes(state).agg(
            F.expr(f"{state_value('core')} AS withdrawn"), *counts
        )
        return (
            merged.filter("withdrawn IS NOT NULL")
            .select(*core_exprs)
            .select(*active_exprs)
        )

    return step


def _lower_claims(adjacency: Adjacency) -> Step:
    """Build a :func:`core_numbers` step: updated vertices retract and replace their estimate."""
    updates = (
        "array(struct(core AS claim, 1L AS n), struct(withdrawn AS claim, -1L AS n))"
    )
    entry_exprs = exprs(
        "coalesce(dst, id) AS id",
        "if(dst IS NULL, core, NULL) AS own",
        f"inline_outer(if(dst IS NULL, tally, {updates}))",
    )
    # A hub's state rows are duplicated for each of its slices with no arcs, so use max, not sum.
    delta = "sum(if(own IS NULL, n, 0))"
    stored_count = "max(if(own IS NULL, 0, n))"
    estimate_aggs = exprs(f"{delta} + nvl({stored_count}, 0) AS n", "max(own) AS own")
    vertex_aggs = exprs(
        "max(own) AS own", "collect_list(if(n = 0, NULL, struct(claim, n))) AS all"
    )
    # Estimates at or above a vertex's own are equivalent, so they share one histogram bucket.
    top_count = "aggregate(all, 0L, (total, entry) -> total + if(entry.claim >= own, entry.n, 0))"
    lower_buckets = "sort_array(filter(all, entry -> entry.claim < own), false)"
    histogram = (
        f"array_prepend({lower_buckets}, struct(own AS claim, {top_count} AS n))"
    )
    histogram_exprs = exprs("id", "own", f"{histogram} AS tally")
    h_index = """aggregate(
        tally,
        struct(0L AS n, 0L AS k),
        (sum, entry) -> struct(
            sum.n + entry.n AS n, greatest(sum.k, least(entry.claim, sum.n + entry.n)) AS k
        )
    ).k"""
    core_exprs = exprs("id", f"{h_index} AS core", "own AS withdrawn", "tally")
    active_exprs = exprs("*", "core < withdrawn AS active")

    def step(state: DataFrame) -> DataFrame:
        messages = (
            adjacency.scatter(state)
            .select(*entry_exprs)
            .filter("claim > 0 OR own IS NOT NULL")
        )
        counts = adjacency.gather(messages).groupBy("id", "claim").agg(*estimate_aggs)
        per_vertex = counts.groupBy("id").agg(*vertex_aggs).filter("own IS NOT NULL")
        return (
            per_vertex.select(*histogram_exprs)
            .select(*core_exprs)
            .select(*active_exprs)
        )

    return step
