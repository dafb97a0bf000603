"""Tests for worker memory usage when contracting a partition, run without Spark."""

import tracemalloc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from hopweave.functions.contraction import label_chunks

CHUNK_SIZE = 300_000


def generate_sparse_edge_batches(
    num_edges: int, scoped: bool = False
) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(0)
    for start in range(0, num_edges, 10_000):
        a = np.arange(start, start + 10_000) // 5
        scope_columns = {"crawl": a % 4} if scoped else {}
        yield pa.record_batch(
            {"a": a, "b": rng.integers(0, 2**40, len(a)), **scope_columns}
        )


def measure_peak_bytes(num_edges: int, scoped: bool = False) -> int:
    # Warm up first so that lazy imports do not count toward peak memory.
    list(label_chunks(generate_sparse_edge_batches(1, scoped), 0))
    tracemalloc.start()
    try:
        assert (
            sum(
                map(
                    len,
                    label_chunks(
                        generate_sparse_edge_batches(num_edges, scoped), 0, CHUNK_SIZE
                    ),
                )
            )
            > num_edges
        )
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_peak_memory_per_edge_is_bounded():
    assert measure_peak_bytes(CHUNK_SIZE) < 60 * CHUNK_SIZE


def test_peak_memory_does_not_grow_with_chunk_count():
    assert measure_peak_bytes(4 * CHUNK_SIZE) < min(
        1.1 * measure_peak_bytes(CHUNK_SIZE), 60 * CHUNK_SIZE
    )


def test_output_batch_size_is_bounded():
    sizes = [
        len(batch)
        for batch in label_chunks(generate_sparse_edge_batches(CHUNK_SIZE), 0)
    ]
    assert sum(sizes) > CHUNK_SIZE and max(sizes) <= 2**16


def test_peak_memory_per_edge_is_bounded_with_multiple_scopes():
    assert measure_peak_bytes(2 * CHUNK_SIZE, scoped=True) < 70 * CHUNK_SIZE
