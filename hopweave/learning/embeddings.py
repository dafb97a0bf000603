"""Vertex embeddings by iterated random projection (Chen, Sultan, Tian, Chen and Skiena, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import exprs
from hopweave.graph import SimpleGraph
from hopweave.plans.iteration import converge


def compute_embeddings(
    graph: SimpleGraph, dimensions: int = 16, iterations: int = 4, seed: int = 0
) -> DataFrame:
    """Return the ``id`` and unit-length ``embedding`` of every non-isolated vertex.

    Vectors are initialized randomly. Each iteration sums a vertex's vector with its neighbours' and
    L2-normalizes the result, so vertices with overlapping neighbourhoods get similar embeddings.
    """
    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    norm_sql = f"sqrt({' + '.join(f'{x} * {x}' for x in dim_cols)})"
    group_key = F.expr("coalesce(dst, id) AS id")
    sum_exprs = exprs(*(f"sum({x}) AS {x}" for x in dim_cols))
    with_norm = exprs("*", f"{norm_sql} AS length")
    normalized = exprs(
        "id", *(f"{x} / length AS {x}" for x in dim_cols), "true AS active"
    )
    init_exprs = (
        f"xxhash64({seed}, {i}, id) / pow(2, 63) AS {x}" for i, x in enumerate(dim_cols)
    )
    initial_state = graph.degrees.selectExpr("id", *init_exprs, "true AS active")
    with graph.adjacency() as adjacency:

        def propagate(state: DataFrame) -> DataFrame:
            sums = adjacency.scatter(state).groupBy(group_key).agg(*sum_exprs)
            return sums.select(*with_norm).select(*normalized)

        vectors = converge(initial_state, propagate, iterations)
    return vectors.selectExpr("id", f"array({', '.join(dim_cols)}) AS embedding")
