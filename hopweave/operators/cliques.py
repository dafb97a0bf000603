"""Maximal clique enumeration: complete subgraphs that no other vertex can extend.

Triangles are grouped by their lowest-degree vertex, giving each vertex the links among its few
higher-degree neighbours; hubs get almost none. Each vertex enumerates the cliques in which it ranks
lowest and that no higher-ranked vertex extends. Such a clique is non-maximal exactly when it equals
another clique minus that clique's lowest-ranked member, so an anti-join removes it.

Even a small neighbourhood can contain very many cliques. Tasks emit them in bounded batches, and a
search that reaches its step limit returns its pending branches as rows for other tasks to resume.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hopweave.graph import SimpleGraph
from hopweave.operators.triangles import list_triangles
from hopweave.plans.buckets import shuffle_partitions
from hopweave.plans.checkpoints import Checkpoint
from hopweave.plans.iteration import union_all

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BATCH = 4_096
_ROWS_PER_SPLIT = 16

# A row is either a clique (``u`` plus ``others``) or a pending search of the ``vertices`` adjacent
# to ``u``. Vertex sets are bitmasks: one per vertex in ``neighbors``, and three per pending branch.
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "u": pa.int64(),
        "others": pa.list_(pa.int64()),
        "vertices": pa.list_(pa.int64()),
        "neighbors": pa.list_(pa.binary()),
        "branches": pa.list_(pa.list_(pa.binary())),
    }
)


def maximal_cliques(graph: SimpleGraph, steps_per_row: int = 2**17) -> DataFrame:
    """Return the sorted ``members`` and ``size`` of each maximal clique of three or more vertices.

    A search is split after ``steps_per_row`` branches, which does not affect the result.
    """
    searches = (
        list_triangles(graph)
        .groupBy("u")
        .agg(F.expr("collect_list(array(v, w)) AS links"))
    )
    search_fn = partial(_search_cliques, steps=steps_per_row)
    num_partitions = shuffle_partitions(searches.sparkSession)
    passes = []
    while not passes or passes[-1].metrics["unfinished"]:
        results = searches.mapInArrow(
            search_fn, from_arrow_schema(_SEARCH_RESULT_SCHEMA)
        )
        passes.append(Checkpoint(results, unfinished="count(branches)"))
        searches = (
            passes[-1]
            .rows.where("others IS NULL")
            .repartition(num_partitions, "u", "branches")
        )
    candidates = union_all([checkpoint.rows for checkpoint in passes]).where(
        "others IS NOT NULL"
    )
    cliques = candidates.selectExpr("sort_array(array_append(others, u)) AS members")
    non_maximal = (
        candidates.where("size(others) > 2").selectExpr("others AS members").distinct()
    )
    return cliques.join(non_maximal, "members", "left_anti").withColumn(
        "size", F.size("members")
    )


def _search_cliques(
    batches: Iterable[pa.RecordBatch], steps: int
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_struct_array())
    searches = (_init_search(row) if "links" in row else row.as_py() for row in rows)
    results = (
        result for search in searches for result in _bron_kerbosch(search, steps)
    )
    while chunk := list(islice(results, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _SEARCH_RESULT_SCHEMA)


def _init_search(row: pa.StructScalar) -> dict:
    vertices, src_idx = np.unique(row["links"].values.flatten(), return_inverse=True)
    dst_idx = src_idx.reshape(-1, 2)[:, ::-1].ravel()
    masks = np.zeros((len(vertices), len(vertices) // 8 + 1), np.uint8)
    np.bitwise_or.at(
        masks, (src_idx, -1 - dst_idx // 8), (1 << dst_idx % 8).astype(np.uint8)
    )
    return {
        "u": row["u"].as_py(),
        "vertices": vertices.tolist(),
        "neighbors": list(map(bytes, masks)),
        "branches": [[b"", _as_bytes(2 ** len(vertices) - 1), b""]],
    }


def _bron_kerbosch(search: dict, steps: int) -> Iterator[dict]:
    """Run Bron-Kerbosch with pivoting for up to ``steps`` branches, then split any pending work."""
    vertices = search["vertices"]
    neighbors = list(map(int.from_bytes, search["neighbors"]))
    branches = [tuple(map(int.from_bytes, branch)) for branch in search["branches"]]
    while branches and steps:
        (clique, candidates, excluded), steps = branches.pop(), steps - 1
        if not candidates | excluded:
            yield {
                "u": search["u"],
                "others": [vertices[member] for member in _iter_set_bits(clique)],
            }
        to_expand = candidates
        for pivot in _iter_set_bits(candidates | excluded):
            to_expand = min(
                to_expand, candidates & ~neighbors[pivot], key=int.bit_count
            )
            if to_expand.bit_count() <= 1:
                break
        for vertex in _iter_set_bits(to_expand):
            adjacent = neighbors[vertex]
            branches.append(
                (clique | 1 << vertex, candidates & adjacent, excluded & adjacent)
            )
            candidates = candidates ^ 1 << vertex
            excluded = excluded | 1 << vertex
    pending = [list(map(_as_bytes, branch)) for branch in branches]
    for offset in range(min(len(pending), _ROWS_PER_SPLIT)):
        yield search | {"branches": pending[offset::_ROWS_PER_SPLIT]}


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (mask & -mask).bit_length() - 1
        mask &= mask - 1


def _as_bytes(mask: int) -> bytes:
    return mask.to_bytes(mask.bit_length() // 8 + 1)
