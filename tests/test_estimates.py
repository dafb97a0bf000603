"""Tests for accuracy, determinism and data leakage in approximate algorithms and ML models."""

import math
import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from hopweave import Graph
from hopweave.jobs.learning import predict_links
from hopweave.learning.ages import infer_ages
from hopweave.operators import sampling, sketches
from hopweave.plans.iteration import converge
from hopweave.queries.dataset import Dataset
from hopweave.queries.models import SCORING_STARTS
from tests import brute_force, datasets
from tests.expectations import assert_same_rows, success_rate
from tests.helpers import make_graph, collect_sorted, make_df

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_triangle_estimate_is_accurate_when_triangles_share_one_edge(spark):
    book_edges = [
        (0, 1),
        *((vertex, hub) for vertex in range(2, 20_002) for hub in (0, 1)),
    ]
    estimate = sampling.estimate_triangles(make_graph(spark, book_edges)).first()[0]
    assert estimate != 20_000 and estimate == pytest.approx(20_000, rel=0.05)


def test_triangle_estimate_is_accurate_for_small_clique_in_sparse_graph(spark):
    sparse_edges = [(n, n + offset) for n in range(100, 100_000) for offset in (1, 2)]
    graph = make_graph(spark, [*combinations(range(90), 2), *sparse_edges])
    estimate = sampling.estimate_triangles(graph).first()[0]
    assert estimate == pytest.approx(
        math.comb(90, 3) + len(sparse_edges) // 2 - 1, rel=0.05
    )


def test_landmarks_are_added_until_error_bound_is_met(spark):
    edges = [
        *pairwise(range(12)),
        *((6, leaf) for leaf in range(20, 24)),
        (0, 30),
        (0, 31),
    ]
    queries = [
        (a, b) for a in range(12) for b in range(a + 3, 12) if (a < 6) == (b < 6)
    ]
    estimates = sampling.estimate_distances(
        make_graph(spark, edges), make_df(spark, "src dst", queries)
    )
    assert (
        success_rate(
            0 <= row.hops - (row.dst - row.src) <= 2 for row in estimates.collect()
        )
        >= 0.9
    )


def test_distance_estimates_meet_error_bound_without_hubs(spark):
    rng = random.Random(0)
    cycles = (rng.sample(range(6_000), 6_000) for _ in range(2))
    pairs = [pair for cycle in cycles for pair in pairwise([*cycle, cycle[0]])]
    queries = [(rng.randrange(6_000), rng.randrange(6_000)) for _ in range(150)]
    neighbors = brute_force.build_neighbors(pairs)
    estimates = sampling.estimate_distances(
        make_graph(spark, pairs), make_df(spark, "src dst", queries)
    )
    errors = [
        r.hops - brute_force.distances(neighbors, [r.src])[r.dst]
        for r in estimates.collect()
    ]
    assert min(errors) >= 0 and success_rate(error <= 2 for error in errors) >= 0.9


def test_distance_estimates_are_exact_with_zero_tolerance(strained_spark):
    ring = make_graph(strained_spark, pairwise([*range(14), 0]))
    queries = make_df(strained_spark, "src dst", combinations(range(14), 2))
    for row in sampling.estimate_distances(
        ring, queries, slack=0, proven_share=1
    ).collect():
        assert row.hops == min(row.dst - row.src, 14 - row.dst + row.src)


def test_changed_sketch_propagates_without_cardinality_increase(spark):
    graph = make_graph(
        spark, [*((0, leaf) for leaf in range(100, 400)), *pairwise(range(8))]
    ).simple
    initial_state = sketches._initial_state(graph, 9, 0).withColumn(
        "size", F.lit(10**6)
    )
    with graph.adjacency() as adjacency:
        final_state = converge(initial_state, sketches._build_expansion_step(adjacency))
    assert (
        final_state.selectExpr(sketches._cardinality_sql("ball")).distinct().count()
        == 1
    )


def test_sketches_and_walks_are_independent_of_row_order(spark, strained_spark):
    rng = random.Random(0)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(1_500)]
    graph = make_graph(spark, pairs)
    reordered = make_graph(strained_spark, pairs[::-1])
    assert collect_sorted(sketches.estimate_ball_sizes(graph, 3)) == collect_sorted(
        sketches.estimate_ball_sizes(reordered, 3)
    )
    walks = collect_sorted(sampling.random_walks(graph.simple, steps=3))
    assert walks == collect_sorted(sampling.random_walks(reordered.simple, steps=3))
    assert walks != collect_sorted(sampling.random_walks(graph.simple, steps=3, seed=1))


def test_held_out_age_does_not_leak_into_own_prediction(spark):
    def predict(modified_id: int | None):
        ages = [(n, 119 if n == modified_id else 20 + n) for n in range(40)]
        edges = [*pairwise(range(40)), *((n, n) for n in range(40))]
        tables = make_df(spark, "id age", ages), make_df(spark, "src dst", edges)
        return {row.id: row for row in infer_ages(Graph.from_tables(*tables)).collect()}

    person = next(row for row in predict(None).values() if row.held_out)
    assert predict(person.id)[person.id].predicted_age == pytest.approx(
        person.predicted_age
    )


def test_future_labels_do_not_leak_into_link_scores(spark, awkward_dir, tmp_path):
    relabelled = [
        (*request[:4], 1 if str(request[3]) >= SCORING_STARTS else request[4])
        for request in datasets.make_adversarial_tables()["pair_requests"]
    ]
    dataset = Dataset(spark, awkward_dir)
    relabelled_path = datasets.write_table(
        tmp_path / "requests.parquet", "pair_requests", relabelled
    )
    baseline, modified = (
        predict_links(
            spark, dataset.people, requests_path, SCORING_STARTS, str(tmp_path / "out")
        )
        for requests_path in (dataset.path("pair_requests"), relabelled_path)
    )
    assert_same_rows(baseline.rows.collect(), modified.rows.collect())
    assert 0 <= baseline.report["auc"] <= 1 and modified.report["auc"] is None
