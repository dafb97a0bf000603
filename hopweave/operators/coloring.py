"""Assign different colours to adjacent vertices, for example to schedule conflict-free batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import exprs
from hopweave.graph import Graph
from hopweave.operators.pregel import VertexProgram, pregel
from hopweave.plans.checkpoints import materialize

_USED_COLORS = "array_union(taken, colors)"
_MIN_AVAILABLE_COLOR = (
    f"array_min(array_except(sequence(0, array_size({_USED_COLORS})), {_USED_COLORS}))"
)
_COLOR_WHEN_READY = VertexProgram(
    send={"arrived": "1", "colors": "color"},
    merge={
        "arrived": F.sum,
        "colors": lambda color: F.when(F.count(color) > 0, F.collect_set(color)),
    },
    update={
        "waiting": "waiting - arrived",
        "taken": f"if(waiting = arrived, NULL, {_USED_COLORS})",
        "color": f"if(waiting = arrived, {_MIN_AVAILABLE_COLOR}, NULL)",
    },
    stay_active="waiting = arrived",
)


def greedy_colors(graph: Graph, seed: int = 0) -> DataFrame:
    """Return each vertex's ``id``, number of ``neighbors`` and zero-based ``color``.

    The result matches sequential greedy colouring, which gives each vertex the smallest colour not
    yet used by a neighbour. A vertex is coloured as soon as its higher-priority neighbours are, so
    each link carries exactly one message (Jones and Plassmann, 1993). Vertices are ordered by the
    bit length of their degree, so hubs go first and fewer colours are needed, and then by a hash
    with ``seed``, which keeps dependency chains short (Hasenplaugh et al., 2014). A clique takes
    one superstep per member.
    """
    simple = graph.simple
    sort_key = "struct(-length(bin({0}_degree)), xxhash64({1}L, {0}))".format
    ordered = f"if({sort_key('a', seed)} < {sort_key('b', seed)}, array(a, b), array(b, a)) AS ends"
    pairs = simple.with_ends(simple.degrees).selectExpr(ordered)
    arcs = materialize(pairs.selectExpr("ends[0] AS src", "ends[1] AS dst"))
    initial_state = (
        arcs.selectExpr("stack(2, src, false, dst, true) AS (id, is_later)")
        .unionByName(graph.possible_loners, allowMissingColumns=True)
        .groupBy("id")
        .agg(*exprs("count(is_later) AS neighbors", "count_if(is_later) AS waiting"))
        .selectExpr("*", "if(waiting = 0, 0, NULL) AS color")
        .withColumn("taken", F.array().cast("array<int>"))
    )
    with graph.adjacency_of(arcs) as adjacency:
        colored = pregel(
            adjacency, initial_state, _COLOR_WHEN_READY, senders="waiting = 0"
        )
    return colored.select("id", "neighbors", "color")
