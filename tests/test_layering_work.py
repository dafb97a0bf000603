"""Tests that dependency layering excludes the giant component and sinks from its supersteps."""

import random
from itertools import pairwise

import pytest

from hopweave.operators import layering, reachability
from hopweave.operators.pregel import pregel, smallest_by_direction
from tests.helpers import make_graph, collect_sorted


@pytest.mark.parametrize(
    "session, strategy", [("spark", None), ("strained_spark", "grid")]
)
def test_giant_scc_is_contracted_before_label_propagation(
    request, monkeypatch, session, strategy
):
    giant_ids, input_sizes = range(1, 21_000), []
    # This path is also part of the giant component, but exceeds the search depth limit.
    long_path = range(-7, 0)
    pairs = [
        *((0, n) for n in giant_ids),
        *((n, n // 200) for n in giant_ids),
        *pairwise([5, *long_path, 9]),
    ]
    pairs += [
        (-11, -12),
        (-12, -11),
        (-11, 3),
        (-21, -22),
        (-22, -21),
        (4, -21),
        (-30, -30),
    ]

    def spy_smallest_by_direction(graph, start, directions):
        input_sizes.append(start.count() + graph.edges.count())
        return smallest_by_direction(graph, start, directions)

    monkeypatch.setattr(
        reachability, "smallest_by_direction", spy_smallest_by_direction
    )
    graph = make_graph(request.getfixturevalue(session), pairs).partition_edges(
        strategy, 4
    )
    expected = [(n, -7, 21_007) for n in (*long_path, 0, *giant_ids)]
    expected += [
        (-11, -12, 2),
        (-12, -12, 2),
        (-21, -22, 2),
        (-22, -22, 2),
        (-30, -30, 1),
    ]
    assert sorted(reachability.strong_components(graph).collect()) == sorted(expected)
    assert max(input_sizes) < 50


def test_sink_layers_are_assigned_outside_supersteps(spark, monkeypatch):
    rng, input_sizes = random.Random(0), []
    parents = {sink: rng.choices(range(4), k=2) for sink in range(10, 500)}
    pairs = [
        *pairwise(range(4)),
        *((n, sink) for sink in parents for n in parents[sink]),
        (-1, -1),
    ]

    def spy_pregel(adjacency, state, *args, **kwargs):
        input_sizes.append((state.count(), adjacency.arcs.count()))
        return pregel(adjacency, state, *args, **kwargs)

    monkeypatch.setattr(layering, "pregel", spy_pregel)
    layered_graph = layering.layer_vertices(make_graph(spark, pairs))
    expected = (
        {-1: 0}
        | {n: n for n in range(4)}
        | {sink: max(parents[sink]) + 1 for sink in parents}
    )
    assert collect_sorted(layered_graph.vertices) == sorted(expected.items(), key=repr)
    assert input_sizes == [(4, 3)]
