"""Array kernel that runs shortest-path relaxation to convergence within one region.

Spark builds the regions, activates those that receive updates and passes messages between them.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of arcs relaxed per batch, to keep temporary arrays small relative to the region.
_SLICE_ARCS = 2**16


def relax_region(
    arcs: pa.Table, seeds: pa.Table, *, limit: int | None = None
) -> pa.Table:
    """Compute minimum path costs from ``seeds (region, id, *values)`` over a region's arcs.

    ``arcs (src, dst, *values)`` holds the weight added to each value, and costs are compared
    lexicographically in column order. The result has the columns of ``seeds`` and includes a seed
    only if its cost improved. The columns before ``id`` are constant across rows. A path is pruned
    when its first value would exceed ``limit``.
    """
    id_index = seeds.column_names.index("id")
    names = seeds.column_names[id_index + 1 :]
    ids = _sorted_unique(
        np.concatenate(
            [_sorted_unique(arcs[endpoint].to_numpy()) for endpoint in ("src", "dst")]
        )
    )
    src, dst = (_lookup_indices(arcs[endpoint], ids) for endpoint in ("src", "dst"))
    src_order = np.argsort(src).astype(np.int32)
    offsets = np.concatenate([[0], np.bincount(src, minlength=len(ids)).cumsum()])
    weights = _to_matrix(arcs, names)
    costs = np.zeros((len(ids), len(names)), np.int64)
    is_reached, is_improved, is_queued = np.zeros((3, len(ids)), bool)
    queue = _lookup_indices(seeds["id"], ids)
    costs[queue], is_reached[queue], is_queued[queue] = (
        _to_matrix(seeds, names),
        True,
        True,
    )
    while len(queue):
        degrees = offsets[queue[:_SLICE_ARCS] + 1] - offsets[queue[:_SLICE_ARCS]]
        degrees = degrees[: np.searchsorted(degrees.cumsum(), _SLICE_ARCS) + 1]
        frontier = queue[: len(degrees)]
        queue = queue[len(degrees) :]
        is_queued[frontier] = False
        out_arcs = np.arange(degrees.sum()) + np.repeat(
            offsets[frontier + 1] - degrees.cumsum(), degrees
        )
        out_arcs = src_order[out_arcs]
        if limit is not None:
            out_arcs = out_arcs[costs[src[out_arcs], 0] + weights[out_arcs, 0] <= limit]
        # Include current costs as the first candidates, so a tie does not count as an improvement.
        reached = dst[out_arcs][is_reached[dst[out_arcs]]]
        targets = np.concatenate([reached, dst[out_arcs]])
        candidate_costs = np.concatenate(
            [costs[reached], costs[src[out_arcs]] + weights[out_arcs]]
        )
        order = np.lexsort([*candidate_costs.T[::-1], targets])
        best_indices = order[np.diff(targets[order], prepend=-1) > 0]
        best_indices = best_indices[best_indices >= len(reached)]
        updated = targets[best_indices]
        costs[updated], is_reached[updated], is_improved[updated] = (
            candidate_costs[best_indices],
            True,
            True,
        )
        queue = np.concatenate([queue, updated[~is_queued[updated]]])
        is_queued[updated] = True
    keys = (pa.repeat(key[0], is_improved.sum()) for key in seeds.columns[:id_index])
    return pa.table(
        [*keys, ids[is_improved], *costs[is_improved].T], names=seeds.column_names
    )


def relax_searches(
    arcs: pa.Table, seeds: pa.Table, *, limit: int | None = None
) -> pa.Table:
    """Run :func:`relax_region` for each ``search`` in ``seeds``, sharing one copy of the arcs."""
    search_ids = seeds["search"].to_numpy()
    seed_groups = (
        seeds.filter(search_ids == search_id) for search_id in np.unique(search_ids)
    )
    return pa.concat_tables(
        relax_region(arcs, group, limit=limit) for group in seed_groups
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct ``values``. Sorting is many times faster than ``np.unique``."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _lookup_indices(column: pa.ChunkedArray, ids: np.ndarray) -> np.ndarray:
    """Return each value's index in ``ids``. Searching in sorted order avoids most cache misses."""
    indices = np.empty(len(column), np.int32)
    for start in range(0, len(column), _SLICE_ARCS):
        values = column.slice(start, _SLICE_ARCS).to_numpy()
        order = np.argsort(values)
        indices[start + order] = np.searchsorted(ids, values[order])
    return indices


def _to_matrix(table: pa.Table, names: list[str]) -> np.ndarray:
    matrix = np.empty((len(table), len(names)), np.int64)
    for index, name in enumerate(names):
        matrix[:, index] = table[name].to_numpy()
    return matrix
