"""Tests for the query plan properties that scalability depends on."""

import re
from collections import Counter
from itertools import accumulate, groupby
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from hopweave.operators.neighbors import shared_neighbors
from hopweave.operators.pregel import (
    active_triplets,
    edges_by_vertex,
    min_propagation_program,
    superstep,
)
from hopweave.plans import checkpoints
from hopweave.plans.adjacency import Adjacency
from hopweave.plans.buckets import read_buckets, write_with_surrogate_key, write_buckets
from hopweave.plans.checkpoints import (
    Checkpoint,
    materialize,
    scratch_path,
    scratch_scope,
)
from hopweave.plans.iteration import chain_steps, step_batches
from hopweave.plans.layers import LayeredState
from hopweave.plans.ranking import running_sums, running_sums_per_key
from hopweave.plans.skew import HotKeys, skew_join, join_endpoints, lookup_repeats
from hopweave.queries.neighborhoods import aggregate_neighbor_messages
from tests.helpers import final_plan, make_graph, collect_sorted, make_df

HUB = -7
# The hub key accounts for a third of the rows.
SKEWED = [(HUB if n % 3 == 0 else n % 400, n) for n in range(1_200)]


def largest_partition_fraction(df: DataFrame) -> float:
    sizes = Counter(row[0] for row in df.selectExpr("spark_partition_id()").collect())
    return max(sizes.values()) / sizes.total()


def get_input_dir(df: DataFrame) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(cluster, how):
    df = make_df(cluster, "key n", [*SKEWED, (None, 0), (HUB, 0)])
    lookup_df = make_df(cluster, "key value", [(HUB, 1), (HUB, 2), (5, 3), (None, 4)])
    assert collect_sorted(skew_join(df, lookup_df, "key", how)) == collect_sorted(
        df.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(cluster):
    df = make_df(cluster, "key n", SKEWED)
    lookup_df = make_df(cluster, "key value", [(HUB, 1)])
    assert list(HotKeys(df, "key").slices) == [HUB]
    assert largest_partition_fraction(df.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_partition_fraction(skew_join(df, lookup_df, "key")) < 1 / 6


def test_duplicate_edges_are_distributed_across_partitions(cluster):
    edges = cluster.range(0, 1_200, 1, 40).selectExpr(
        "if(id % 3 = 0, 0, id) AS src", "if(id % 3 = 0, 3, id + 1) AS dst"
    )
    vertices = cluster.range(1_000).selectExpr("id", "-id AS value")
    triplets = join_endpoints(edges, vertices)
    assert triplets.filter("src_value = 0 AND dst_value = -3").count() == 400
    assert largest_partition_fraction(triplets) < 1 / 4

    lookup_df = make_df(cluster, "src dst value", [(0, 3, 7), (1, 2, 8)])
    joined_df = lookup_repeats(edges, lookup_df, ["src", "dst"], "left")
    assert collect_sorted(joined_df) == collect_sorted(
        edges.join(lookup_df, ["src", "dst"], "left")
    )
    assert largest_partition_fraction(joined_df) < 1 / 4


def test_joining_few_edges_does_not_shuffle_large_vertex_table(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    vertices = session.range(100_000).selectExpr("id", "-id AS value")
    joined_df = join_endpoints(make_df(session, "src dst", [(1, 2), (2, -1)]), vertices)
    assert "Exchange hashpartitioning" not in final_plan(joined_df)
    assert collect_sorted(joined_df.select("src_value", "dst_value")) == [
        (-1, -2),
        (-2, None),
    ]


def test_adjacency_distributes_hub_messages_across_partitions(cluster):
    state = make_df(cluster, "id", [(HUB,)]).selectExpr("id", "true AS active")
    with Adjacency(make_df(cluster, "src dst", SKEWED)) as adjacency:
        messages = adjacency.scatter(state).filter("dst IS NOT NULL")
        assert messages.count() == len(SKEWED) // 3
        assert largest_partition_fraction(messages) < 1 / 4


def test_superstep_shuffles_once_without_repartitioning_arcs(cluster):
    arcs = make_df(cluster, "src dst", [(n, n + 1) for n in range(50)])
    state = arcs.selectExpr("src AS id", "src AS label", "true AS active")
    with Adjacency(arcs) as adjacency:
        step = superstep(
            adjacency, min_propagation_program(label="label"), state.columns
        )
        plan = final_plan(chain_steps(state, step, 3))
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)#.*ENSURE_REQUIREMENTS", plan
    )
    # One shuffle co-partitions the initial state with the arcs; then only messages are shuffled.
    assert len(shuffle_keys) == 1 + 3 and "src" not in shuffle_keys


def test_shared_neighbors_avoids_skew_when_hub_pairs_share_another_hub(cluster):
    hub_edges = [(hub, leaf) for hub in (0, 1) for leaf in range(2, 602)]
    simple_graph = make_graph(cluster, [(0, 1), *hub_edges]).simple
    neighbors_df = shared_neighbors(
        simple_graph, make_df(cluster, "a b", hub_edges[:600])
    )
    assert sorted(neighbors_df.collect()) == [(0, leaf, 1) for leaf in range(2, 602)]
    assert largest_partition_fraction(neighbors_df) < 1 / 4


def test_triplet_superstep_selects_only_edges_incident_to_active_vertices(cluster):
    graph = make_graph(cluster, [(n, n + 1) for n in range(50)])
    values = graph.ids.selectExpr("id", "-id AS value")
    with edges_by_vertex(graph, "either") as adjacency, LayeredState(values) as state:
        state.apply(values.filter("id IN (7, 8)"))
        triplets = active_triplets(adjacency, state, "either")
        assert collect_sorted(triplets) == [
            (6, 7, -6, -7),
            (7, 8, -7, -8),
            (8, 9, -8, -9),
        ]
        plan = final_plan(triplets)
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)#.*ENSURE_REQUIREMENTS", plan
    )
    # Active vertices are shuffled to join the cached edges. The matched edges and the state
    # updates are then each shuffled to join the cached base state.
    assert sorted(shuffle_keys) == ["dst", "dst", "id"] and "InMemoryTableScan" in plan


def test_message_aggregation_avoids_sort_aggregate(spark, awkward_dir):
    assert "SortAggregate" not in final_plan(
        aggregate_neighbor_messages(spark, awkward_dir)
    )


def test_running_sums_carry_across_range_partitions(cluster):
    sums_df = running_sums(
        make_df(cluster, "key n", SKEWED), ["n"], {"place": "1", "total": "n"}
    )
    expected = [
        (n, n + 1, total) for n, total in enumerate(accumulate(range(len(SKEWED))))
    ]
    assert sorted(sums_df.drop("key").collect()) == expected


def test_running_sums_per_key_splits_hot_key(cluster):
    df = make_df(cluster, "key n", SKEWED)
    ranked_df = running_sums_per_key(
        df, "key", ["n"], {"place": "1"}, HotKeys(df, "key")
    )
    groups = groupby(sorted(SKEWED), key=lambda row: row[0])
    expected = [
        (*row, rank) for _, group in groups for rank, row in enumerate(group, start=1)
    ]
    assert sorted(ranked_df.collect()) == expected
    assert largest_partition_fraction(ranked_df) < 1 / 4


def test_bucketed_table_groups_without_shuffle_and_leaves_no_catalog_entry(
    cluster, tmp_path
):
    write_buckets(make_df(cluster, "key n", SKEWED), f"{tmp_path}/rows", "key", 5)
    bucketed_df = read_buckets(cluster, f"{tmp_path}/rows", "key bigint", "key", 5)
    counts_df = bucketed_df.groupBy("key").count()
    assert dict(counts_df.collect()) == Counter(key for key, _ in SKEWED)
    assert "Exchange" not in final_plan(counts_df) and not cluster.catalog.listTables()


def test_surrogate_key_balances_buckets_and_limits_file_count(cluster):
    bucketed_df = write_with_surrogate_key(cluster.range(0, 240, 1, 3), "number")
    agg_df = bucketed_df.groupBy("number").agg({"id": "max"})
    assert sorted(row[1] for row in agg_df.collect()) == list(range(240))
    assert (
        "Exchange" not in final_plan(agg_df)
        and largest_partition_fraction(agg_df) < 1 / 10
    )
    assert len(bucketed_df.inputFiles()) <= 3 * 9


def test_step_batches_cover_each_step_once():
    assert [list(batch) for batch in step_batches(9, start=2)] == [
        [2, 3, 4, 5, 6],
        [7, 8],
    ]
    assert list(step_batches(0)) == []


def test_checkpoints_use_shared_dir_and_delete_only_their_own_files(spark):
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    checkpoint = Checkpoint(spark.range(4), total="sum(id)")
    with scratch_scope(spark):
        inner_dir = get_input_dir(materialize(spark.range(4)))
    outer_dir = get_input_dir(checkpoint.rows)
    assert checkpoint.metrics == {"total": 6}
    assert (
        outer_dir.is_relative_to(urlparse(shared_dir).path)
        and outer_dir.exists()
        and not inner_dir.exists()
    )
    checkpoint.discard()
    assert not outer_dir.exists() and outer_dir.parent.exists()


def test_step_checkpoint_deletes_intermediate_results(spark):
    intermediates = []

    def step() -> DataFrame:
        intermediates.append(materialize(spark.range(4)))
        return intermediates[0].selectExpr("sum(id) AS total")

    assert collect_sorted(Checkpoint.of_step(spark, step).rows) == [(6,)]
    assert not get_input_dir(intermediates[0]).exists()


def test_local_scratch_dir_requires_local_master(monkeypatch):
    def resolve_scratch_path(master: str) -> str:
        context = SimpleNamespace(
            master=master, applicationId="app", getCheckpointDir=lambda: None
        )
        return scratch_path(SimpleNamespace(sparkContext=context, conf={}), "table")

    monkeypatch.setenv(checkpoints.LOCAL_SCRATCH_VARIABLE, "/scratch")
    assert resolve_scratch_path("local[2]").startswith("/scratch/")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            resolve_scratch_path(master)
    monkeypatch.delenv(checkpoints.LOCAL_SCRATCH_VARIABLE)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_scratch_path("local[2]")
