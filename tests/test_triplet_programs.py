"""Test Pregel programs whose messages depend on both edge endpoints, and their layered state."""

import random
from collections import Counter
from functools import partial
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from hopweave import Graph
from hopweave.operators.pregel import (
    active_triplets,
    edges_by_vertex,
    lowering,
    pregel_on_triplets,
)
from hopweave.plans import layers
from hopweave.plans.layers import LayeredState
from tests import brute_force
from tests.datasets import make_adversarial_edges
from tests.helpers import make_graph, collect_sorted, shuffled_rows, make_df

pytestmark = pytest.mark.usefixtures("side_by_side")

EDGES = [
    (src, dst, n % 5)
    for n, (src, dst, _) in enumerate(make_adversarial_edges(random.Random(5)))
]
# The message sums depend on both endpoints, on every duplicate edge and on which edges are active.
PROGRAM_EXPRESSIONS = {
    "to_dst": "if((src_n + dst_n + attr) % 4 = 0, src_n + attr, NULL)",
    "to_src": "if((src_n * dst_n + attr) % 7 = 0, dst_n + 1, NULL)",
    "merge": F.sum,
    "update": {"n": "(3 * n + message) % 101"},
    "initial_message": "5L",
}


def simulate(active_direction: str, steps: int) -> dict[int, int]:
    state = {
        vertex: (3 * (vertex % 11) + 5) % 101
        for vertex in brute_force.build_neighbors(EDGES)
    }
    messages = state
    for _ in range(steps):
        active, messages = set(messages), Counter()
        for src, dst, attr in EDGES:
            is_active = src in active, dst in active
            can_send = {
                "out": is_active[0],
                "in": is_active[1],
                "either": any(is_active),
                "both": all(is_active),
            }
            if can_send[active_direction] and (state[src] + state[dst] + attr) % 4 == 0:
                messages[dst] += state[src] + attr
            if can_send[active_direction] and (state[src] * state[dst] + attr) % 7 == 0:
                messages[src] += state[dst] + 1
        state = state | {
            vertex: (3 * state[vertex] + messages[vertex]) % 101 for vertex in messages
        }
    return state


@pytest.mark.parametrize(
    "session, strategy, active_direction",
    [
        ("strained_spark", None, "either"),
        ("strained_spark", "grid", "either"),
        ("spark", None, "in"),
        ("spark", "source", "out"),
        ("spark", "random", "both"),
    ],
)
def test_pregel_matches_sequential_simulation(
    request, session, strategy, active_direction
):
    edges = make_df(request.getfixturevalue(session), "src dst attr", EDGES)
    graph = (
        Graph.from_edges(edges)
        .partition_edges(strategy, 5)
        .map_vertices(n="pmod(id, 11)")
    )
    result = pregel_on_triplets(
        graph, **PROGRAM_EXPRESSIONS, active_direction=active_direction, max_steps=4
    )
    assert sorted(result.vertices.collect()) == sorted(
        simulate(active_direction, 4).items()
    )
    assert result.cut == graph.cut and result.edges is graph.edges


def test_journaled_program_resumes_after_crash(spark, tmp_path):
    def crash(progress):
        if progress.step == 2:
            raise InterruptedError

    graph = Graph.from_edges(make_df(spark, "src dst attr", EDGES)).map_vertices(
        n="pmod(id, 11)"
    )
    run = partial(
        pregel_on_triplets, **PROGRAM_EXPRESSIONS, max_steps=4, journal=str(tmp_path)
    )
    progress_log = []
    with pytest.raises(InterruptedError):
        run(graph, on_superstep=crash)
    resumed = run(graph.partition_edges("grid", 4), on_superstep=progress_log.append)
    assert sorted(resumed.vertices.collect()) == sorted(simulate("either", 4).items())
    assert [progress.step for progress in progress_log] == [3, 4]
    with pytest.raises(ValueError, match="more than max_steps"):
        run(graph, max_steps=3)


def test_completed_journal_reuses_result_and_rejects_different_graph(spark, tmp_path):
    def run(pairs):
        graph = make_graph(spark, pairs).map_vertices(
            label="id", **{"my tags": "map('id', id)"}
        )
        pregel_kwargs = lowering("label") | {
            "on_superstep": progress_log.append,
            "journal": str(tmp_path),
        }
        return collect_sorted(pregel_on_triplets(graph, **pregel_kwargs).vertices)

    progress_log = []
    assert run([(1, 2)]) == run([(1, 2)]) == [(1, 1, {"id": 1}), (2, 1, {"id": 2})]
    assert [progress.changed for progress in progress_log] == [1, 0]
    with pytest.raises(ValueError, match="a program with other edges"):
        run([(1, 2)] * 3)


def test_journal_rejects_changed_rules(spark, tmp_path):
    def run(**overrides):
        smaller_values = F.filter(F.array("src_n"), lambda x: x < F.col("dst_n"))
        rules = {
            "to_dst": F.array_min(smaller_values),
            "merge": F.min,
            "update": {"n": "message"},
        }
        return collect_sorted(
            pregel_on_triplets(
                graph, **rules | overrides, journal=str(tmp_path)
            ).vertices
        )

    graph = make_graph(spark, [(1, 2)]).map_vertices(n="id")
    assert run() == run() == [(1, 1), (2, 1)]
    changed_rules = {
        "to_src": "1L",
        "merge": F.max,
        "update": {"n": "-message"},
        "active_direction": "in",
    }
    for name, rule in changed_rules.items():
        with pytest.raises(ValueError, match="a program with other rules"):
            run(**{name: rule})


def test_late_superstep_writes_only_message_recipients(spark):
    pairs = [*((0, leaf) for leaf in range(100, 2_100)), *pairwise(range(9))]
    graph = make_graph(spark, pairs).map_vertices(dist="if(id = 0, 0L, NULL)")
    progress_log = []
    graph = pregel_on_triplets(
        graph, **lowering("dist", per_hop=1), on_superstep=progress_log.append
    )
    # The second superstep compacts the first superstep's large delta into the base layer.
    assert progress_log == [
        (1, 2_001, 2_001),
        (2, 1, 2_009),
        *((n, 1, 1) for n in range(3, 9)),
        (9, 0, 0),
    ]
    expected = brute_force.distances(brute_force.build_neighbors(pairs), [0])
    assert sorted(graph.vertices.collect()) == sorted(expected.items())


@pytest.mark.parametrize("strategy", [None, "grid"])
def test_late_superstep_does_not_shuffle_edges_or_inactive_vertices(cluster, strategy):
    graph = make_graph(cluster, pairwise(range(3_000))).partition_edges(strategy, 4)
    initial_df = graph.ids.selectExpr("id", "-id AS value")
    with edges_by_vertex(graph, "either") as adjacency, LayeredState(
        initial_df
    ) as state:
        state.apply(make_df(cluster, "id value", [(7, 70)]))
        triplets = active_triplets(adjacency, state, "either")
        assert collect_sorted(triplets) == [(6, 7, -6, 70), (7, 8, 70, -8)]
        assert max(shuffled_rows(triplets)) <= 3


def test_duplicate_edges_are_spread_across_partitions(cluster):
    graph = make_graph(cluster, [*[(0, 1)] * 1_000, *pairwise(range(2, 2_000))])
    with edges_by_vertex(graph, "out") as adjacency, LayeredState(graph.ids) as state:
        triplets = active_triplets(adjacency, state, "out")
        partition_sizes = Counter(triplets.selectExpr("spark_partition_id()").collect())
    assert partition_sizes.total() == 2_997 and max(partition_sizes.values()) < 600


def test_chained_searches_reuse_vertex_state_and_edge_layout(spark):
    vertices = [(n, f"vertex {n}") for n in range(1, 8)]
    edges = [(1, 2, 5), (3, 2, 1), (1, 3, 1), (5, 4, 2), (5, 6, 2)]
    graph = Graph.from_rows(spark, vertices, edges, "id bigint, `the name` string")
    root_layouts = []
    with graph.map_vertices(cost="bigint(NULL)").keeping_layouts() as graph:
        while (
            root := graph.vertices.filter("cost IS NULL").select(F.min("id")).first()[0]
        ):
            graph = graph.map_vertices(cost=f"if(id = {root}, 0, cost)")
            graph = pregel_on_triplets(graph, **lowering("cost", per_hop="attr"))
            with edges_by_vertex(graph, "either") as layout:
                root_layouts.append((root, layout))
    assert root_layouts == [(root, layout) for root in (1, 4, 7)]
    costs = [0, 2, 1, 0, 2, 4, 0]
    assert collect_sorted(graph.vertices) == [
        (*vertex, cost) for vertex, cost in zip(vertices, costs)
    ]
    assert graph.triplets.filter("src_cost + attr = dst_cost").count() == 3
    with edges_by_vertex(graph, "either") as new_layout:
        assert new_layout is not layout


def test_layer_merging_and_compaction_preserve_all_updates(spark, monkeypatch):
    monkeypatch.setattr(layers, "MAX_LAYERS", 2)
    expected = dict.fromkeys(range(40), 0)
    rows_written = []
    with LayeredState(make_df(spark, "id value", expected.items())) as state:
        for step in range(1, 8):
            updates = {step: step, step + 1: None}
            rows_written.append(
                state.apply(make_df(spark, "id value", updates.items())).written
            )
            expected |= updates
            joined_df = state.attach(spark.range(41).toDF("key"), "key", "own").filter(
                "own IS NOT NULL"
            )
            assert dict(joined_df.select("key", "own.value").collect()) == expected
            assert dict(state.latest.collect()) == updates
    assert rows_written == [2, 2, 4, 2, 6, 40, 2]
    assert sorted(state.rows.collect()) == sorted(expected.items())
