"""Tests for the incremental triangle count job's reads and handling of edge-case events."""

from collections import Counter
from itertools import pairwise

import pytest

from hopweave import Graph
from hopweave.operators.neighbors import shared_neighbors
from hopweave.plans.checkpoints import Checkpoint
from hopweave.plans.skew import CountedHotKeys
from hopweave.sources import versioned
from hopweave.streaming import growth
from tests import brute_force
from tests.helpers import make_graph, collect_sorted, make_df

# A hub, a path through some of its leaves, a duplicate edge and a vertex with only a self-loop.
INITIAL_EDGES = [
    *((0, leaf) for leaf in range(1, 40)),
    *pairwise(range(1, 6)),
    (2, 1),
    (50, 50),
]


def count_triangles_per_vertex(edges: list[tuple[int, int]]) -> Counter:
    triangles = brute_force.triangles(brute_force.build_neighbors(edges))
    return Counter(vertex for triangle in triangles for vertex in triangle)


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_batch_reads_stored_arcs_once(request, session, tmp_path, monkeypatch):
    def spy_store(self, df, *args, original_store=Checkpoint._store):
        reads_arcs.append(any("/arcs/" in file for file in df.inputFiles()))
        original_store(self, df, *args)

    spark = request.getfixturevalue(session)
    reads_arcs = []
    job = growth.LiveTriangles(make_graph(spark, INITIAL_EDGES), str(tmp_path))
    monkeypatch.setattr(Checkpoint, "_store", spy_store)
    job.absorb(make_df(spark, "src dst", [(1, 3), (2, 3), (20, 21)]), 1)
    assert reads_arcs.count(True) == 1


def test_small_batch_keeps_only_incident_edges(spark, tmp_path):
    job = growth.LiveTriangles(make_graph(spark, INITIAL_EDGES), str(tmp_path))
    edges = job.nearby_links(
        make_df(spark, "id", [(n,) for n in (2, 3, *range(60, 99))]), 1
    )
    assert collect_sorted(edges) == [(0, 2), (0, 3), (1, 2), (2, 3), (3, 4)]


def test_degree_based_hubs_match_sampled_hubs(cluster):
    edges = [
        (hub, leaf)
        for hub, size in ((0, 900), (1, 150), (2, 60))
        for leaf in range(3, size)
    ]
    simple_graph = make_graph(cluster, edges).simple
    sampled = simple_graph.hubs.slices
    assert simple_graph.with_counted_hubs().hubs.slices == sampled and set(sampled) == {
        0,
        1,
    }


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_nulls_duplicates_and_empty_batches_add_no_triangles(
    request, session, tmp_path
):
    spark = request.getfixturevalue(session)
    vertices = make_df(spark, "id", [(1,), (1,), (70,)])
    graph = Graph(vertices, make_df(spark, "src dst", [*INITIAL_EDGES, (None, 5)]))
    job = growth.LiveTriangles(graph, str(tmp_path))
    edges = list(INITIAL_EDGES)
    dirty_batch = [
        (1, 3),
        (3, 1),
        (1, 3),
        (2, 3),
        (60, 60),
        (None, 7),
        (61, None),
        (62, 0),
        (62, 9),
    ]
    for version, batch in enumerate([dirty_batch, [(None, None)], dirty_batch], 1):
        events = make_df(spark, "src dst", batch).selectExpr("*", "'add' AS op")
        job.absorb(job.prepare(events), version)
        edges += [edge for edge in batch if None not in edge]
        before, after = count_triangles_per_vertex(
            INITIAL_EDGES
        ), count_triangles_per_vertex(edges)
        ids = brute_force.build_neighbors(edges, [70])
        assert sorted(job.result().collect()) == sorted(
            (v, after[v], after[v] - before[v]) for v in ids
        )


def expected_counts_after(
    new_edges: list[tuple[int, int]],
) -> list[tuple[int, int, int]]:
    before = count_triangles_per_vertex(INITIAL_EDGES)
    after = count_triangles_per_vertex(INITIAL_EDGES + new_edges)
    return sorted(
        (v, after[v], after[v] - before[v])
        for v in brute_force.build_neighbors(INITIAL_EDGES + new_edges)
    )


def test_batch_writes_deltas_without_reading_stored_counts(
    spark, tmp_path, monkeypatch
):
    job = growth.LiveTriangles(make_graph(spark, INITIAL_EDGES), str(tmp_path))
    input_files = []

    def spy_add(df, version, original_add=job.vertices.add):
        input_files.extend(df.inputFiles())
        original_add(df, version)

    monkeypatch.setattr(job.vertices, "add", spy_add)
    job.absorb(make_df(spark, "src dst", [(1, 3), (20, 21)]), 1)
    assert input_files and not any("/vertices/" in file for file in input_files)
    assert sorted(job.result().collect()) == expected_counts_after([(1, 3), (20, 21)])


def test_existing_and_new_hubs_are_detected_from_degrees(
    strained_spark, tmp_path, monkeypatch
):
    def spy_shared_neighbors(simple, pairs, degrees):
        calls.append((simple.hubs, dict(degrees.collect())))
        return shared_neighbors(simple, pairs, degrees)

    job = growth.LiveTriangles(make_graph(strained_spark, INITIAL_EDGES), str(tmp_path))
    calls = []
    monkeypatch.setattr(growth, "shared_neighbors", spy_shared_neighbors)
    new_hub_edges = [(99, leaf) for leaf in range(1, 21)]
    job.absorb(make_df(strained_spark, "src dst", new_hub_edges), 1)
    [(hubs, degrees)] = calls
    assert isinstance(hubs, CountedHotKeys) and set(hubs.slices) == {0, 99}
    assert degrees[99] == 20 and 0 not in degrees
    assert sorted(job.result().collect()) == expected_counts_after(new_hub_edges)


def test_deltas_add_to_stored_totals_and_survive_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_PARTIAL_VERSIONS", 2)
    job = growth.LiveTriangles(make_graph(spark, INITIAL_EDGES), str(tmp_path))
    new_edges = [(20, 21)]
    assert sorted(job.result().collect()) == expected_counts_after([])
    totals = [(0, 39, 5, 1), (20, 2, 1, 1), (21, 2, 1, 1)]
    job.vertices.add(make_df(spark, "id degree triangles gained", totals), 1)
    job.arcs.add(make_df(spark, "src dst", [(20, 21), (21, 20)]), 1)
    for version, edge in enumerate([(21, 22), (20, 22), (1, 3)], 2):
        job.absorb(make_df(spark, "src dst", [edge]), version)
        new_edges.append(edge)
        assert sorted(job.result().collect()) == expected_counts_after(new_edges)
