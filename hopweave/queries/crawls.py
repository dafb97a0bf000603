"""Queries that compare crawls of the peer network."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.operators import crawls
from hopweave.queries.dataset import Dataset
from hopweave.queries.graph_sql import PEERS_CTES, components_cte

_PEERS = "peers AS MATERIALIZED (SELECT DISTINCT crawl_date, unnest([src, dst]) AS id FROM edges)"


def crawl_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's size, component stats, and exact and adjacency-list triangle counts."""
    return crawls.crawl_metrics(Dataset(spark, data_dir).crawled_edges())


CRAWL_METRICS_SQL = f"""{PEERS_CTES}, {_PEERS},
listed(crawl_date, src, dst, copies) AS MATERIALIZED (
    SELECT *, count(*) FROM (
        SELECT crawl_date, unnest([src, dst]), unnest([dst, src]) FROM edges WHERE src <> dst
    ) GROUP BY ALL
),
{components_cte("pieces", "peers", "listed", scope="crawl_date")},
sizes AS (SELECT crawl_date, count(*) AS size FROM pieces GROUP BY crawl_date, component),
hits AS (
    SELECT x.crawl_date, count(*) // 6 AS simple, sum(x.copies * y.copies) // 6 AS weighted
    FROM listed x JOIN listed y USING (crawl_date, src)
    SEMI JOIN listed z ON z.crawl_date = x.crawl_date AND z.src = x.dst AND z.dst = y.dst
    GROUP BY ALL
)
SELECT crawl_date, sum(size)::BIGINT AS vertices,
    (SELECT count(*) FROM edges e WHERE e.crawl_date = sizes.crawl_date) AS edges,
    count(*) AS components, max(size) AS largest_component, coalesce(max(simple), 0) AS triangles,
    coalesce(max(weighted), 0)::BIGINT AS list_triangles
FROM sizes LEFT JOIN hits USING (crawl_date) GROUP BY crawl_date
"""


def crawl_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the peers and edges added, removed and retained between consecutive crawls."""
    return crawls.crawl_churn(Dataset(spark, data_dir).crawled_edges())


CRAWL_CHURN_SQL = f"""{PEERS_CTES}, {_PEERS},
items AS (
    SELECT crawl_date, [id] AS item FROM peers UNION SELECT crawl_date, [src, dst] FROM edges
),
steps AS (
    SELECT crawl_date AS later, lag(crawl_date) OVER (ORDER BY crawl_date) AS earlier
    FROM edges GROUP BY crawl_date QUALIFY earlier IS NOT NULL
),
fates AS (
    SELECT later, earlier, len(item) = 1 AS peer, bool_or(crawl_date = later) AS is_there,
        bool_or(crawl_date = earlier) AS was_there
    FROM steps JOIN items ON crawl_date IN (earlier, later) GROUP BY later, earlier, item
)
SELECT later AS crawl_date, earlier AS previous_date,
    count(*) FILTER (peer AND NOT was_there) AS peers_joined,
    count(*) FILTER (peer AND NOT is_there) AS peers_left,
    count(*) FILTER (peer AND is_there AND was_there) AS peers_kept,
    count(*) FILTER (NOT peer AND NOT was_there) AS edges_added,
    count(*) FILTER (NOT peer AND NOT is_there) AS edges_dropped,
    count(*) FILTER (NOT peer AND is_there AND was_there) AS edges_kept
FROM fates GROUP BY ALL
"""
