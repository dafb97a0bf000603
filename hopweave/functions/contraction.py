"""Array kernels for graph contraction within a single task.

Spark partitions the links and combines the results. These functions only merge vertices connected
within one bounded chunk, which would otherwise take a shuffle per hop.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of links a task holds in memory at once, regardless of partition size.
CHUNK_LINKS = 2_000_000
# Number of rows processed or emitted at a time when the whole chunk is not needed.
_SLICE_ROWS = 2**16


def label_chunks(
    batches: Iterable[pa.RecordBatch], seed: int, chunk_links: int = CHUNK_LINKS
) -> Iterator[pa.RecordBatch]:
    """Map links ``(a, b, *scope)`` to ``(id, label, *scope)``, one row per vertex and chunk.

    Vertices connected within a chunk share a label: the id among them that comes first in a
    pseudo-random order. That order is the same in every task with the same ``seed``.
    """
    batches = iter(batches)
    while chunk := _next_chunk(batches, chunk_links):
        yield from _label_local_components(chunk, seed)
        del chunk


def _next_chunk(batches: Iterator[pa.RecordBatch], target_rows: int) -> pa.Table | None:
    """Read Arrow batches into a table of about ``target_rows`` rows; return None when exhausted."""
    buffered, num_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        num_rows += len(batch)
        if num_rows >= target_rows:
            break
    return pa.Table.from_batches(buffered) if num_rows else None


def _label_local_components(links: pa.Table, seed: int) -> Iterator[pa.RecordBatch]:
    scope = links.drop_columns(["a", "b"]).combine_chunks()
    endpoints, positions = _index_endpoints(links, scope, seed)
    roots = _min_component_labels(*endpoints, len(positions))
    ids = _endpoint_ids(links)
    for start in range(0, len(positions), _SLICE_ROWS):
        id_positions = positions[start : start + _SLICE_ROWS]
        label_positions = positions[roots[start : start + _SLICE_ROWS]]
        columns = [
            ids[id_positions],
            ids[label_positions],
            *scope.take(id_positions % len(links)).columns,
        ]
        yield from pa.table(
            columns, names=["id", "label", *scope.column_names]
        ).to_batches()


def _endpoint_ids(links: pa.Table) -> np.ndarray:
    return np.concatenate(
        [chunk.to_numpy() for chunk in links["a"].chunks + links["b"].chunks]
    )


def _index_endpoints(
    links: pa.Table, scope: pa.Table, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign a dense, zero-based vertex index to each distinct combination of id and scope.

    Within a scope, indices follow the pseudo-random order. Returns the indices of each link's two
    endpoints and, for each index, a position in :func:`_endpoint_ids` where that vertex occurs.
    """
    order, is_run_start = _sort_endpoints(links, seed)
    for column in scope.columns:
        scope_codes = np.tile(_dense_encode(column.chunk(0)), 2)
        run_ids = _run_ids(order, is_run_start)
        order = order[np.argsort(scope_codes[order], kind="stable")]
        is_run_start = _run_starts(order, run_ids) | _run_starts(order, scope_codes)
    return _run_ids(order, is_run_start).reshape(2, -1), order[is_run_start]


def _sort_endpoints(links: pa.Table, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return endpoint positions sorted by hashed id, and a mask of each id's first occurrence.

    Sorting takes a fraction of the memory that a hash table of the ids would.
    """
    hashes = _endpoint_ids(links).astype(np.int64, copy=False).view(np.uint64)
    for start in range(0, len(hashes), _SLICE_ROWS):
        hashes[start : start + _SLICE_ROWS] = _hash_ids(
            hashes[start : start + _SLICE_ROWS], seed
        )
    order = np.argsort(hashes).astype(np.int32)
    return order, _run_starts(order, hashes)


def _run_starts(order: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values in ``keys[order]``."""
    is_run_start = np.ones(len(order), bool)
    for start in range(1, len(order), _SLICE_ROWS):
        key_slice = keys[order[start - 1 : start + _SLICE_ROWS]]
        is_run_start[start : start + _SLICE_ROWS] = key_slice[1:] != key_slice[:-1]
    return is_run_start


def _run_ids(order: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    """Return each element's zero-based run id, indexed by its position before sorting."""
    run_ids = np.empty_like(order)
    run_ids[order] = np.cumsum(is_run_start, dtype=np.int32)
    run_ids -= 1
    return run_ids


def _dense_encode(values: pa.Array) -> np.ndarray:
    codes = values.dictionary_encode("encode").indices.to_numpy()
    return codes.astype(np.min_scalar_type(codes.max()))


def _min_component_labels(
    a: np.ndarray, b: np.ndarray, num_vertices: int
) -> np.ndarray:
    """Label each vertex with the smallest vertex index in its connected component."""
    parent = np.arange(num_vertices, dtype=a.dtype)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        a, b = parent[a], parent[b]
        is_unmerged = a != b
        a, b = a[is_unmerged], b[is_unmerged]
    return parent


def _hash_ids(ids: np.ndarray, seed: int) -> np.ndarray:
    """Apply a bijective hash to 64-bit ids, using the SplitMix64 constants."""
    hashes = ids.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)
