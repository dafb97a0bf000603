"""Tests that vertex-cut comparison computes exact counts with one aggregation group per vertex."""

from collections import Counter
from itertools import combinations

from hopweave.operators.layout import (
    STRATEGIES,
    VertexCut,
    assign_partitions,
    compare_cuts,
)
from tests.helpers import collect_sorted, shuffled_rows, make_df

PAIRS = [*combinations(range(60), 2), (3, 3), (70, 70), (0, 1)]


def test_uses_one_group_per_vertex_across_cuts_and_partitions(cluster):
    edges = make_df(cluster, "src dst", PAIRS)
    costs = compare_cuts(edges, [VertexCut(strategy, 16) for strategy in STRATEGIES])
    assert max(shuffled_rows(costs)) <= 64 * edges.rdd.getNumPartitions()


def test_replica_counts_are_exact_for_any_partition_count(spark):
    edges = make_df(spark, "src dst", PAIRS)
    expected = []
    cuts = [VertexCut("source", 1), VertexCut("grid", 64), VertexCut("random", 200)]
    for cut in cuts:
        assignments = assign_partitions(edges, cut.strategy, cut.parts).collect()
        replicas = Counter(
            v for v, _ in {(v, row.part) for row in assignments for v in row[:2]}
        )
        max_partition_size = max(Counter(row.part for row in assignments).values())
        counts = (
            max_partition_size,
            len(replicas),
            replicas.total(),
            max(replicas.values()),
        )
        expected.append((cut.strategy, cut.parts, *counts))
    assert collect_sorted(compare_cuts(edges, cuts)) == sorted(expected, key=repr)
    assert compare_cuts(edges.filter("src < 0"), cuts).isEmpty()
