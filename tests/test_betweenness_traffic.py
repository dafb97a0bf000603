"""Tests for the shuffle volume of betweenness centrality with many roots."""

from itertools import combinations, pairwise

import pytest

from hopweave.operators.centrality import betweenness
from hopweave.plans.checkpoints import Checkpoint
from tests import brute_force
from tests.helpers import make_graph, shuffled_rows, make_df


def test_messages_are_sent_only_along_shortest_paths(cluster, monkeypatch):
    original_store = Checkpoint._store
    shuffle_row_counts = []

    def store_spy(checkpoint, df, *args, **kwargs):
        shuffle_row_counts.extend(shuffled_rows(df.select("*")))
        original_store(checkpoint, df, *args, **kwargs)

    monkeypatch.setattr(Checkpoint, "_store", store_spy)
    pairs = [
        *combinations(range(35), 2),
        *combinations(range(35, 70), 2),
        *pairwise([0, 35, 1]),
    ]
    roots = range(70)
    result = betweenness(
        make_graph(cluster, pairs), make_df(cluster, "id", zip(roots)).coalesce(1)
    )
    expected = brute_force.betweenness(brute_force.build_neighbors(pairs), roots)
    assert dict(result.collect()) == pytest.approx(expected)
    assert max(shuffle_row_counts) <= 3 * len(roots) * len(expected)
