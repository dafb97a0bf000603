"""Tests for the per-batch I/O cost of the incremental hop distance job."""

import random
from itertools import pairwise

from hopweave.plans.checkpoints import Checkpoint
from hopweave.sources.versioned import VersionedTable
from hopweave.streaming import growth
from tests import brute_force
from tests.helpers import make_graph, make_df


def test_hop_checkpoints_only_improved_rows_and_scans_small_table(
    spark, tmp_path, monkeypatch
):
    def spy_checkpoint(df, **metrics):
        checkpoint = Checkpoint(df, **metrics)
        row_counts.append(checkpoint.rows.count())
        return checkpoint

    def spy_read(before=None, buckets=None):
        bucket_filters.append(buckets)
        return VersionedTable.read(job.arcs, before, buckets)

    leaves = random.Random(0).sample(range(100, 10**12), 400)
    old_edges = [*pairwise(range(8)), *((0, leaf) for leaf in leaves)]
    new_edges = [(0, 5), (7, 20), (30, 31), *pairwise(leaves)]
    row_counts = []
    bucket_filters = []
    job = growth.LiveDistances(make_graph(spark, old_edges), str(tmp_path))
    monkeypatch.setattr(growth, "Checkpoint", spy_checkpoint)
    monkeypatch.setattr(growth, "MAX_LAYERS", 2, raising=False)
    monkeypatch.setattr(job.arcs, "read", spy_read)
    job.absorb(make_df(spark, "src dst", new_edges), 1)
    graphs = [
        brute_force.build_neighbors(edges)
        for edges in (old_edges, old_edges + new_edges)
    ]
    before, after = (brute_force.distances(neighbors, [0]) for neighbors in graphs)
    expected = {vertex: (before.get(vertex), after.get(vertex)) for vertex in graphs[1]}
    assert {row.id: row[1:] for row in job.result().collect()} == expected
    assert row_counts == [2, 2, 1, 1, 0]
    assert bucket_filters[1:] == [None] * 4
