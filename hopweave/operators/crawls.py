"""Comparisons between crawls of one network. Edges have ``src``, ``dst`` and ``crawl_date``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import exprs
from hopweave.graph import SimpleGraph
from hopweave.operators.components import group_sizes, label_components
from hopweave.operators.triangles import neighbor_list_counts
from hopweave.plans.checkpoints import materialize

_SCOPE = ("crawl_date",)


def crawl_metrics(edges: DataFrame) -> DataFrame:
    """Compute graph size, component statistics and both triangle counts per crawl in one run."""
    pairs = materialize(
        edges.groupBy(
            *exprs("least(src, dst) AS a", "greatest(src, dst) AS b", *_SCOPE)
        ).agg(F.expr("count(*) AS copies"))
    )
    labels = label_components(pairs.selectExpr("a AS src", "b AS dst", *_SCOPE), _SCOPE)
    component_stats = (
        group_sizes(labels, _SCOPE)
        .groupBy(*_SCOPE)
        .agg(
            *exprs(
                "sum(size) AS vertices",
                "count(*) AS components",
                "max(size) AS largest",
            )
        )
    )
    edge_counts = pairs.groupBy(*_SCOPE).agg(F.expr("sum(copies) AS edges"))
    triangle_counts = neighbor_list_counts(SimpleGraph(pairs.filter("a < b"), _SCOPE))
    return (
        component_stats.join(edge_counts, "crawl_date")
        .join(triangle_counts, "crawl_date", "left")
        .selectExpr(
            "crawl_date",
            "vertices",
            "edges",
            "components",
            "largest AS largest_component",
            "nvl(triangles, 0) AS triangles",
            "nvl(list_triangles, 0) AS list_triangles",
        )
    )


def crawl_churn(edges: DataFrame) -> DataFrame:
    """Count peers and distinct edges added, removed and retained between consecutive crawls."""
    observations = edges.selectExpr(
        "crawl_date", "stack(3, src, dst, src, NULL, dst, NULL) AS (id, partner)"
    ).distinct()
    # Each window partition below has at most one row per crawl.
    last_seen_expr = (
        "lag(crawl_date) OVER (PARTITION BY id, partner ORDER BY crawl_date)"
    )
    retention_counts = materialize(
        observations.selectExpr(
            "crawl_date", "partner", f"{last_seen_expr} AS previous_date"
        )
        .groupBy("crawl_date", "previous_date")
        .agg(
            *exprs(
                "count_if(partner IS NULL) AS peers_kept",
                "count(partner) AS edges_kept",
            )
        )
    )
    crawl_totals = (
        retention_counts.groupBy("crawl_date")
        .agg(*exprs("sum(peers_kept) AS peers", "sum(edges_kept) AS edges"))
        .selectExpr("*", "lag(struct(*)) OVER (ORDER BY crawl_date) AS before")
        .filter("before IS NOT NULL")
        .selectExpr("*", "before.crawl_date AS previous_date")
    )
    return (
        crawl_totals.join(retention_counts, ["crawl_date", "previous_date"], "left")
        .fillna(0, ["peers_kept", "edges_kept"])
        .selectExpr(
            "crawl_date",
            "previous_date",
            "peers - peers_kept AS peers_joined",
            "before.peers - peers_kept AS peers_left",
            "peers_kept",
            "edges - edges_kept AS edges_added",
            "before.edges - edges_kept AS edges_dropped",
            "edges_kept",
        )
    )
