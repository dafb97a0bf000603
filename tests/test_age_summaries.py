"""Tests for shuffle volume when aggregating neighbor ages."""

from itertools import combinations

from hopweave import Graph
from hopweave.learning import ages
from hopweave.plans.checkpoints import Checkpoint
from tests.helpers import shuffled_bytes, shuffled_rows, make_df


def test_shuffles_at_most_one_aggregation_buffer_per_person(cluster, monkeypatch):
    def checkpoint_spy(df, **metrics):
        shuffles.extend(zip(shuffled_rows(df), shuffled_bytes(df, compressed=False)))
        return Checkpoint(df, **metrics)

    shuffles = []
    monkeypatch.setattr(ages, "Checkpoint", checkpoint_spy)
    people = make_df(cluster, "id age", [(n, 30) for n in range(40)])
    edges = make_df(cluster, "src dst", combinations(range(40), 2))
    assert (
        ages.infer_ages(Graph.from_tables(people, edges, unique_ids=True)).count() == 40
    )
    assert (
        shuffles
        and sum(rows for rows, num_bytes in shuffles if num_bytes > 100 * rows) <= 40
    )
