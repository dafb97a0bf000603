"""Per-source term counts, packed into two binary columns.

Spark writes, reads and shuffles arrays element by element, but copies binary values whole. The many
partial counts are therefore shuffled as ``sources`` (the concatenated source names) and ``uses``
(each name's byte length and count). Only the aggregated totals are expanded into rows.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

PACKED_SCHEMA = "sources binary, uses binary"

# Sorting is faster with the high-cardinality column first.
_KEY = ["term", "lang"]
_SOURCE_COUNT_DTYPE = np.dtype([("name_bytes", "<i4"), ("count", "<i8")])


class SourceCounts(NamedTuple):
    """Source ``names`` and ``counts`` in CSR layout; term ``n`` is ``firsts[n]:firsts[n + 1]``."""

    firsts: np.ndarray
    names: pa.Array
    counts: np.ndarray

    @classmethod
    def of_pairs(cls, pairs: np.ndarray, counts: np.ndarray, sources: pa.Array) -> Self:
        """Build from sorted, unique ``pairs`` (``term << 32 | source_index``) for all terms."""
        offsets = np.append(0, np.bincount(pairs >> 32).cumsum()).astype(np.int32)
        return cls(offsets, sources.take(pairs & 0xFFFFFFFF), counts)

    @classmethod
    def unpack(cls, rows: pa.RecordBatch) -> Self:
        """Deserialize the columns produced by :meth:`pack`."""
        entries = np.frombuffer(_concat_binary(rows["uses"]), _SOURCE_COUNT_DTYPE)
        name_offsets = np.append(0, entries["name_bytes"].cumsum())
        buffers = [None, pa.py_buffer(name_offsets), _concat_binary(rows["sources"])]
        names = pa.Array.from_buffers(pa.large_string(), len(entries), buffers).cast(
            pa.string()
        )
        offsets = (
            np.append(0, pc.binary_length(rows["uses"]).to_numpy().cumsum())
            // _SOURCE_COUNT_DTYPE.itemsize
        )
        return cls(offsets.astype(np.int32), names, entries["count"].copy())

    def pack(self) -> dict[str, pa.Array]:
        """Serialize to the :data:`PACKED_SCHEMA` columns, with one row per term."""
        entries = np.empty(len(self.counts), _SOURCE_COUNT_DTYPE)
        entries["name_bytes"], entries["count"] = (
            pc.binary_length(self.names),
            self.counts,
        )
        byte_offsets = self.firsts.astype(np.int64) * _SOURCE_COUNT_DTYPE.itemsize
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(entries.view(np.uint8)),
        ]
        packed = pa.Array.from_buffers(
            pa.large_binary(), len(byte_offsets) - 1, buffers
        )
        names = pa.ListArray.from_arrays(self.firsts, self.names.cast(pa.binary()))
        return {"sources": pc.binary_join(names, b""), "uses": packed.cast(pa.binary())}


def sum_partial_counts(partial_counts: DataFrame) -> DataFrame:
    """Aggregate packed rows by ``term`` and ``lang`` into ``sources`` and ``counts`` arrays.

    Rows are streamed in sorted order, so a task holds only one batch and one term's running totals.
    """
    sorted_counts = partial_counts.repartition(*_KEY).sortWithinPartitions(*_KEY)
    return sorted_counts.select(*_KEY, "sources", "uses").mapInArrow(
        lambda batches: map(_unpack_to_lists, merge_runs(batches)),
        "term binary, lang string, sources array<string>, counts array<bigint>",
    )


def merge_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge consecutive rows with the same ``term`` and ``lang`` into one packed row."""
    pending = []
    for batch in filter(len, batches):
        merged = _merge_batch(pa.concat_batches([*pending, batch]))
        pending = [merged[-1:]]
        if len(merged) > 1:
            yield merged[:-1]
    yield from pending


def _merge_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
    key_changes = (pc.not_equal(rows[name][1:], rows[name][:-1]) for name in _KEY)
    is_run_start = np.append(True, pc.or_(*key_changes).to_numpy(zero_copy_only=False))
    offsets, names, counts = SourceCounts.unpack(rows)
    sources = names.dictionary_encode()
    pairs = (
        np.repeat(is_run_start.cumsum() - 1, np.diff(offsets)) << 32
        | sources.indices.to_numpy()
    )
    order = np.argsort(pairs, kind="stable")
    group_starts = np.flatnonzero(np.diff(pairs[order], prepend=-1))
    sums = np.add.reduceat(counts[order], group_starts)
    packed = SourceCounts.of_pairs(
        pairs[order[group_starts]], sums, sources.dictionary
    ).pack()
    keys = {name: rows[name].filter(is_run_start) for name in _KEY}
    return pa.record_batch(keys | packed, schema=rows.schema)


def _unpack_to_lists(rows: pa.RecordBatch) -> pa.RecordBatch:
    offsets, *columns = SourceCounts.unpack(rows)
    lists = (pa.ListArray.from_arrays(offsets, values) for values in columns)
    return pa.record_batch(
        [*rows.select(_KEY).columns, *lists], [*_KEY, "sources", "counts"]
    )


def _concat_binary(values: pa.BinaryArray) -> pa.Buffer:
    return pc.binary_join(pa.ListArray.from_arrays([0, len(values)], values), b"")[
        0
    ].as_buffer()
