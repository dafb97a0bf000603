"""Tests for the partition-local contraction kernels, run without Spark."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hopweave.functions.contraction import label_chunks
from tests import brute_force
from tests.datasets import LARGEST_ID, SMALLEST_ID
from tests.expectations import as_tuples

ids = st.integers(-8, 8) | st.sampled_from([SMALLEST_ID, LARGEST_ID])
triples = st.lists(st.tuples(ids, ids, st.integers(-1, 2)), min_size=1, max_size=40)
no_deadline = settings(deadline=None, database=None)


def to_record_batches(
    rows: list[tuple], columns: list[str], size: int
) -> list[pa.RecordBatch]:
    return pa.table(list(map(list, zip(*rows))), names=columns).to_batches(size)


@no_deadline
@given(triples, st.integers(0, 5))
def test_single_chunk_labels_components_with_member_id_per_scope(edges, seed):
    output = pa.Table.from_batches(
        label_chunks(to_record_batches(edges, ["a", "b", "crawl"], 7), seed)
    )
    for crawl in {edge[2] for edge in edges}:
        neighbors = brute_force.build_neighbors(
            edge for edge in edges if edge[2] == crawl
        )
        components = brute_force.components(neighbors)
        labelled = [row[:2] for row in as_tuples(output) if row[2] == crawl]
        assert sorted(vertex for vertex, _ in labelled) == sorted(components)
        assert all(
            components[label] == components[vertex] for vertex, label in labelled
        )
        assert len({label for _, label in labelled}) == len(set(components.values()))


@no_deadline
@given(triples, st.integers(1, 5))
def test_multiple_chunks_preserve_connectivity(edges, chunk_size):
    pairs = [edge[:2] for edge in edges]
    output = pa.Table.from_batches(
        label_chunks(to_record_batches(pairs, ["a", "b"], 2), 0, chunk_size)
    )
    expected = brute_force.components(brute_force.build_neighbors(pairs))
    assert (
        brute_force.components(brute_force.build_neighbors(as_tuples(output)))
        == expected
    )
