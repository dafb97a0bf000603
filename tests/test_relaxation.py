"""Tests for the per-region edge relaxation kernel. These run without Spark."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from hopweave.functions import relaxation
from tests import brute_force
from tests.expectations import as_tuples


def test_peak_memory_is_bounded_when_all_vertices_are_active():
    src, dst, cost = np.random.default_rng(0).integers(0, 30_000, (3, 600_000))
    arcs = pa.table({"src": src, "dst": dst, "cost": cost, "hops": np.ones_like(src)})
    ids = np.unique(src)
    seeds = pa.table({"region": ids * 0, "id": ids, "cost": ids, "hops": ids * 0})
    tracemalloc.start()
    try:
        assert len(relaxation.relax_region(arcs, seeds))
        assert tracemalloc.get_traced_memory()[1] < 2 * arcs.nbytes
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("slice_arcs", [1, 7, 10_000])
def test_shortest_paths_are_independent_of_slice_size(monkeypatch, slice_arcs):
    monkeypatch.setattr(relaxation, "_SLICE_ARCS", slice_arcs)
    rng = random.Random(1)
    edges = [
        (n % 90, rng.randrange(120), rng.choice([0, 1, 9, 2**31])) for n in range(300)
    ]
    symmetric_edges = [
        (*pair, cost, 1) for a, b, cost in edges for pair in ((a, b), (b, a))
    ]
    arcs = pa.table(
        list(map(list, zip(*symmetric_edges))), names=["src", "dst", "cost", "hops"]
    )
    seeds = pa.table({"region": [3], "id": [0], "cost": [0], "hops": [0]})
    actual = {
        row[1]: row[2:] for row in as_tuples(relaxation.relax_region(arcs, seeds))
    }
    assert actual | {0: (0, 0)} == brute_force.cheapest_paths(edges, 0)


def test_arc_endpoints_are_looked_up_in_sorted_order(monkeypatch):
    original_searchsorted = np.searchsorted
    sorted_flags = []

    def spy_searchsorted(ids, values):
        sorted_flags.append(bool(np.all(np.diff(np.atleast_1d(values)) >= 0)))
        return original_searchsorted(ids, values)

    path = np.random.default_rng(0).permutation(200) - 100
    arcs = pa.table({"src": path[:-1], "dst": path[1:], "dist": np.ones(199, np.int64)})
    seeds = pa.table({"region": [0], "id": path[:1], "dist": [0]})
    monkeypatch.setattr(np, "searchsorted", spy_searchsorted)
    actual = dict(row[1:] for row in as_tuples(relaxation.relax_region(arcs, seeds)))
    assert actual == {vertex: dist for dist, vertex in enumerate(path) if dist}
    assert sorted_flags and all(sorted_flags)
