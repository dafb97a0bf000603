"""Link prediction: rank each vertex's non-neighbours by their number of common neighbours.

A two-hop join through a low-degree vertex is cheap, but through a hub it is quadratic in the
degree, so hub candidates are pruned instead. Candidates whose only common neighbours with a vertex
are the same set of hubs tie and are ranked by id. Only the first few of such a pool can be
suggested: the requested count, plus any that may be excluded as the vertex itself or one of its
neighbours. The result is exact.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import exprs
from hopweave.graph import SimpleGraph
from hopweave.plans.checkpoints import Checkpoint, materialize
from hopweave.plans.iteration import union_all
from hopweave.plans.ranking import running_sums_per_key
from hopweave.plans.skew import (
    HotKeys,
    skew_join,
    lookup_repeats,
    materialize_for_broadcast,
)

# A vertex's adjacent hubs are split into arrays of about this size.
_HUBS_PER_PAGE = 1_000


def suggest_links(
    simple: SimpleGraph, count: int = 5, hub_degree: int = 256
) -> DataFrame:
    """Return the top ``count`` suggestions per vertex as ``(id, place, candidate, common)``.

    Ties go to the smaller candidate id. ``hub_degree`` affects only performance, not the result.
    """
    high_degree = simple.degrees.filter(f"degree > {hub_degree}")
    hubs = Checkpoint(high_degree.toDF("via", "degree"), hubs="count(*)")
    arcs = simple.arcs.selectExpr("src AS via", "dst AS id")
    non_hub_arcs = skew_join(arcs, hubs.rows, "via", "left_anti", hot=simple.hubs)
    two_hop_paths = non_hub_arcs.join(non_hub_arcs.toDF("via", "candidate"), "via")
    contributions = [
        two_hop_paths.selectExpr("id", "candidate", "1 AS common", "false AS linked"),
        simple.arcs.selectExpr(
            "src AS id", "dst AS candidate", "0 AS common", "true AS linked"
        ),
    ]
    if not hubs.metrics["hubs"]:
        return _best(_count_common_neighbors(contributions), count)

    hub_spokes = materialize(
        skew_join(arcs, hubs.rows, "via", "inner", hot=simple.hubs)
    )
    # Fingerprint a hub set of any size with two 64-bit XORs of its members' hashes.
    hub_set_aggs = exprs(
        "count(*) AS hubs",
        "struct(bit_xor(xxhash64(1, via)), bit_xor(xxhash64(2, via))) AS fingerprint",
        "max(struct(degree, via)).via AS busiest",
    )
    hub_sets = Checkpoint(hub_spokes.groupBy("id").agg(*hub_set_aggs), most="max(hubs)")
    page = F.pmod(
        F.xxhash64("via"), F.lit(math.ceil(hub_sets.metrics["most"] / _HUBS_PER_PAGE))
    )
    hub_pages = materialize(
        hub_spokes.groupBy("id", page.alias("page")).agg(
            F.expr("collect_list(via) AS hubs")
        )
    )
    candidate_limits = simple.degrees.selectExpr("id", f"degree + {count + 1} AS need")
    members = _group_by_hub_set(hub_sets.rows)
    class_pairs = _classes_to_compare(
        members.join(candidate_limits, "id"), hub_spokes, hub_degree
    )
    overlaps = _with_shared_hubs(class_pairs, hub_pages).filter("common >= 2")
    hub_candidates = _shared_hub_candidates(
        candidate_limits, hub_spokes, members, overlaps
    )
    contributions.append(
        hub_candidates.selectExpr("id", "candidate", "0 AS common", "false AS linked")
    )
    return _best(
        _with_shared_hubs(_count_common_neighbors(contributions), hub_pages), count
    )


def _count_common_neighbors(contributions: list[DataFrame]) -> DataFrame:
    return (
        union_all(contributions)
        .filter("id <> candidate")
        .groupBy("id", "candidate")
        .agg(*exprs("sum(common) AS common", "bool_or(linked) AS linked"))
        .filter("NOT linked")
    )


def _best(candidates: DataFrame, count: int) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY id ORDER BY common DESC, candidate) AS place"
    )
    return candidates.selectExpr("id", rank_expr, "candidate", "common").filter(
        f"place <= {count}"
    )


def _with_shared_hubs(pairs: DataFrame, hub_pages: DataFrame) -> DataFrame:
    """Add the number of shared hubs to ``common`` in ``pairs (id, candidate, common)``."""
    pairs = materialize(pairs)
    hot_keys = HotKeys(pairs, "id", "candidate")
    candidate_pages = hub_pages.toDF("candidate", "page", "their_hubs")
    joined = skew_join(
        skew_join(pairs, hub_pages, "id", hot=hot_keys),
        candidate_pages,
        "candidate",
        scope=["page"],
        hot=hot_keys,
    )
    shared_hub_count = "nvl(sum(array_size(array_intersect(hubs, their_hubs))), 0)"
    return joined.groupBy("id", "candidate").agg(
        F.expr(f"max(common) + {shared_hub_count} AS common")
    )


def _group_by_hub_set(hub_sets: DataFrame) -> DataFrame:
    """Group multi-hub vertices into classes by hub set; ``pool`` is the class's smallest ``id``."""
    multi_hub = hub_sets.filter("hubs >= 2")
    pools = materialize(multi_hub.groupBy("fingerprint").agg(F.expr("min(id) AS pool")))
    members = lookup_repeats(multi_hub, pools, ["fingerprint"], "inner")
    return materialize(members.select("id", "pool", "hubs", "busiest"))


def _classes_to_compare(
    members: DataFrame, hub_spokes: DataFrame, side: int
) -> DataFrame:
    """Return class pairs ``(id, candidate)`` that may yield a suggestion through two shared hubs.

    Pairs are generated in the pool of the lower-degree shared hub, which is neither class's
    highest-degree hub. Instead of being self-joined, an oversized pool is split by the
    higher-degree hubs that only some of its classes have. Classes that share none of those overlap
    no more than the whole pool does, so pairing them with its first few classes is sufficient.
    """
    class_aggs = exprs(
        "max(need) AS need", "max(hubs) AS hubs", "max(busiest) AS busiest"
    )
    classes = members.groupBy(F.expr("pool AS id")).agg(*class_aggs)
    class_hubs = materialize(
        classes.join(hub_spokes, "id").selectExpr("*", "struct(degree, via) hub")
    )
    entries = class_hubs.filter("via <> busiest").selectExpr(
        "via AS pool", "id", "need", "hubs", "hub"
    )
    pairs = [class_hubs.filter("via = busiest").selectExpr("id", "id AS candidate")]
    while not entries.isEmpty():
        pool_sizes = entries.groupBy("pool").agg(
            *exprs("count(*) AS size", "sum(hubs) AS spokes")
        )
        with_sizes = materialize(
            skew_join(entries, materialize_for_broadcast(pool_sizes), "pool")
        )
        oversized = with_sizes.filter(f"size > {side} AND spokes <= pow(size, 2)")
        split_pool_ids, entries = _split_pools(
            oversized, class_hubs.selectExpr("id", "hub AS busier")
        )
        pairs.append(
            _all_pairs(skew_join(with_sizes, split_pool_ids, "pool", "left_anti"), side)
        )
        if not split_pool_ids.isEmpty():
            requests = materialize(
                skew_join(with_sizes, split_pool_ids, "pool", "left_semi")
            )
            pairs.append(
                _take_smallest_members(
                    requests.select("id", "pool", "need"), requests.select("id", "pool")
                )
            )
    return union_all(pairs).distinct().selectExpr("*", "0 AS common")


def _split_pools(
    entries: DataFrame, class_hubs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the pools that can be split without adding pairs, and their subpools' entries."""
    expanded = materialize(
        skew_join(entries, class_hubs, "id", "inner").filter("busier > hub")
    )
    subpools = materialize(
        expanded.groupBy("pool", "size", "busier")
        .count()
        .filter("count BETWEEN 2 AND size - 1")
        .selectExpr("*", "monotonically_increasing_id() AS part")
    )
    costs = subpools.groupBy("pool").agg(F.expr("sum(pow(count / size, 2)) AS cost"))
    pools = entries.select("pool").distinct()
    split_pool_ids = materialize(
        pools.join(costs.filter("cost > 1"), "pool", "left_anti")
    )
    subpools = materialize_for_broadcast(
        skew_join(subpools, split_pool_ids, "pool", "left_semi").select(
            "pool", "busier", "part"
        )
    )
    reassigned = skew_join(expanded, subpools, "pool", "inner", scope=["busier"])
    return split_pool_ids, materialize(
        reassigned.selectExpr("part AS pool", "id", "need", "hubs", "busier hub")
    )


def _all_pairs(entries: DataFrame, side: int) -> DataFrame:
    """Generate all pairs within each pool, self-joining in tiles of about ``side`` by ``side``."""
    num_buckets = f"ceil(size / {side})"
    tiled = entries.selectExpr(
        "pool",
        f"pmod(xxhash64(id), {num_buckets}) AS x",
        f"explode(sequence(0, {num_buckets} - 1)) AS y",
        "id",
    )
    pairs = tiled.join(tiled.toDF("pool", "y", "x", "candidate"), ["pool", "x", "y"])
    return pairs.select("id", "candidate")


def _shared_hub_candidates(
    candidate_limits: DataFrame,
    hub_spokes: DataFrame,
    members: DataFrame,
    overlaps: DataFrame,
) -> DataFrame:
    """Return the ``(id, candidate)`` pairs that could be suggested based on shared hubs alone.

    Candidates come from the neighbours of each of a vertex's hubs. To cover those with multiple
    shared hubs, they also come from each class that shares at least two hubs with the vertex.
    """
    by_hub = hub_spokes.selectExpr("id", "via AS pool")
    by_class = members.select("id", "pool")
    class_pairs = materialize(overlaps.selectExpr("id AS pool", "candidate AS other"))
    class_requests = skew_join(by_class, class_pairs, "pool", "inner").selectExpr(
        "id", "other AS pool"
    )
    return _take_smallest_members(by_hub.join(candidate_limits, "id"), by_hub).union(
        _take_smallest_members(class_requests.join(candidate_limits, "id"), by_class)
    )


def _take_smallest_members(requests: DataFrame, members: DataFrame) -> DataFrame:
    """Join ``requests (id, pool, need)`` to the ``need`` smallest ids in ``members (id, pool)``."""
    ranked = running_sums_per_key(
        members, "pool", ["id"], {"rank": "1"}, HotKeys(members, "pool")
    )
    # Using the rank's bit length as a join key reads at most twice the required members.
    tiered_members = ranked.selectExpr(
        "pool", "length(bin(rank)) AS tier", "rank", "id AS candidate"
    )
    tiered_requests = materialize(
        requests.selectExpr("*", "explode(sequence(1, length(bin(need)))) AS tier")
    )
    matched = skew_join(
        tiered_requests, tiered_members, "pool", "inner", scope=["tier"]
    )
    return matched.filter("rank <= need").selectExpr("id", "candidate")
