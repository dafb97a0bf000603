"""Test that a small cascade of k-truss edge removals does not shuffle unaffected triangles."""

from itertools import combinations

from hopweave.operators.cohesion import truss
from hopweave.plans.checkpoints import Checkpoint
from tests import brute_force
from tests.helpers import make_graph, shuffled_rows


def test_small_cascade_does_not_shuffle_unaffected_triangles(spark, monkeypatch):
    original_store = Checkpoint._store
    shuffle_sizes = []

    def store_spy(self, df, *args, **kwargs):
        shuffle_sizes.extend(shuffled_rows(df.select("*")))
        original_store(self, df, *args, **kwargs)

    monkeypatch.setattr(Checkpoint, "_store", store_spy)
    pairs = [
        *combinations(range(30), 2),
        *((n, n + d) for n in range(28, 36) for d in (1, 2)),
    ]
    neighbors = brute_force.build_neighbors(pairs)
    truss_df = truss(make_graph(spark, pairs).edges, 4)
    assert sorted(truss_df.collect()) == sorted(brute_force.truss(neighbors, 4))
    assert max(shuffle_sizes) < len(brute_force.triangles(neighbors)) / 2
