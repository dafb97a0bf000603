"""Tests for the shuffle size and disk usage of iterative sketch algorithms."""

import random
from itertools import combinations, pairwise
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from hopweave.operators import sketches
from hopweave.plans.checkpoints import materialize, scratch_path, scratch_scope
from hopweave.plans.iteration import chain_steps
from tests.helpers import make_graph, collect_sorted, shuffled_bytes


def test_long_run_retains_only_latest_sketches(spark):
    with scratch_scope(spark):
        actual = dict(
            sketches.harmonic_centrality(
                make_graph(spark, pairwise(range(12)))
            ).collect()
        )
        scratch_dir = Path(urlparse(scratch_path(spark, "probe")).path).parent
        tables = [pq.read_table(file) for file in scratch_dir.rglob("*.parquet")]
    assert (
        sum(len(t["ball"].drop_null()) for t in tables if "ball" in t.column_names)
        <= 12
    )
    expected = {v: sum(1 / abs(v - w) for w in range(12) if w != v) for v in range(12)}
    assert actual == pytest.approx(expected)


def test_sketch_adjacency_reduces_shuffle_for_cliques_with_same_results(cluster):
    ids = random.Random(0).sample(range(10**9), 1_200)
    cliques = [ids[start : start + 12] for start in range(0, len(ids), 12)]
    pairs = [
        *(pair for clique in cliques for pair in combinations(clique, 2)),
        *pairwise(ids[::12]),
    ]
    graph = make_graph(cluster, pairs)
    sketch_items = graph.ids.selectExpr("id", "explode(sequence(1, 600)) AS n")
    sketch_sql = (
        "SELECT id, hll_sketch_agg(xxhash64(id, n), 9) AS ball FROM {rows} GROUP BY id"
    )
    state = materialize(cluster.sql(sketch_sql, rows=sketch_items))
    state = state.selectExpr("*", "600L AS size", "1 AS hops", "true AS active")
    results, shuffle_sizes = [], []
    for layout in (graph.simple.adjacency(), sketches._sketch_adjacency(graph)):
        with layout as adjacency:
            step, stored_state = sketches._build_expansion_step(adjacency), materialize(
                adjacency.place(state)
            )
            expanded = step(step(adjacency.place(stored_state))).select("id", "size")
            # Measure the first run: a rerun rewrites cleaned-up shuffles and double-counts them.
            shuffle_sizes.append(shuffled_bytes(expanded))
            results.append(collect_sorted(expanded))
    assert results[0] == results[1]
    assert (
        len(shuffle_sizes[1]) == 3 and sum(shuffle_sizes[1]) < sum(shuffle_sizes[0]) / 2
    )


def test_sketch_adjacency_reduces_shuffle_for_hub_with_same_results(cluster):
    rng = random.Random(0)
    pairs = [(rng.randrange(3_000), rng.randrange(3_000)) for _ in range(5_000)]
    graph = make_graph(cluster, [*pairs, *((-1, vertex) for vertex in range(600))])
    state = materialize(sketches._initial_state(graph.simple, 9, 0))
    results, shuffle_sizes = [], []
    for layout in (graph.simple.adjacency(), sketches._sketch_adjacency(graph)):
        with layout as adjacency:
            expanded = chain_steps(
                adjacency.place(state), sketches._build_expansion_step(adjacency), 4
            )
            shuffle_sizes.append(sum(shuffled_bytes(expanded)))
            results.append(
                collect_sorted(
                    adjacency.originals(expanded).select("id", "size", "active")
                )
            )
    assert graph.simple.hubs and results[0] == results[1]
    assert shuffle_sizes[1] < 0.6 * shuffle_sizes[0]
