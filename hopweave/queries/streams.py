"""Queries that run the streaming jobs over all available data in a dataset's feeds."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.queries.dataset import Dataset
from hopweave.queries.graph_sql import (
    ADDED_EDGES,
    LATEST_EVENTS,
    PEERS_CTES,
    PEOPLE_CTES,
    VALID_EVENTS,
    symmetric_edges_sql,
    graph_ctes,
    search_cte,
)
from hopweave.streaming.edge_feed import (
    HourlyActivity,
    LiveDegrees,
    ReciprocatedEdges,
    StrongTriplets,
)
from hopweave.streaming.edge_files import EdgeIngest, LiveComponents
from hopweave.streaming.growth import LiveDistances, LiveTriangles


def stream_edge_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest crawl files into distinct edges with occurrence counts and first/last seen dates."""
    dataset = Dataset(spark, data_dir)
    return EdgeIngest(spark, dataset.output()).catch_up(dataset.stream("edge_lines"))


STREAM_EDGE_FILE_INGEST_SQL = f"""{PEERS_CTES}
SELECT src, dst, count(*) AS sightings, min(crawl_date) AS first_seen, max(crawl_date) AS last_seen
FROM edges GROUP BY ALL
"""


def stream_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the peer graph's connected components as crawl files arrive."""
    dataset = Dataset(spark, data_dir)
    return LiveComponents(spark, dataset.output()).catch_up(
        dataset.stream("edge_lines")
    )


STREAM_COMPONENTS_SQL = f"{PEERS_CTES} SELECT id, component FROM components"


def stream_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update in- and out-degrees from out-of-order edge additions and removals."""
    dataset = Dataset(spark, data_dir)
    return LiveDegrees(spark, dataset.output()).catch_up(dataset.stream("edge_events"))


STREAM_DEGREES_SQL = f"""
WITH pairs AS MATERIALIZED (FROM {LATEST_EVENTS})
SELECT id, (SELECT count(*) FROM pairs WHERE op = 'add' AND dst = id) AS in_degree,
    (SELECT count(*) FROM pairs WHERE op = 'add' AND src = id) AS out_degree
FROM (SELECT DISTINCT unnest([src, dst]) AS id FROM pairs)
"""


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edge feed's additions, removals, distinct vertices and late events per hour."""
    dataset = Dataset(spark, data_dir)
    return HourlyActivity(spark, dataset.output()).catch_up(
        dataset.stream("edge_events")
    )


STREAM_HOURLY_ACTIVITY_SQL = f"""
SELECT event_time::DATE AS day, hour(event_time)::INT AS hour, count(*) FILTER (op = 'add') AS adds,
    count(*) FILTER (op = 'remove') AS removes,
    list_unique(list(src) || list(dst))::BIGINT AS vertices,
    count(*) FILTER (logged_at - event_time > INTERVAL 1 HOUR) AS late_events
FROM {VALID_EVENTS} GROUP BY ALL
"""


def stream_strong_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream added edges with a value above 5, enriched with the names of both endpoints."""
    dataset = Dataset(spark, data_dir)
    job = StrongTriplets(
        spark, dataset.output(), dataset.table("people"), stronger_than=5
    )
    return job.catch_up(dataset.stream("edge_events"))


STREAM_STRONG_TRIPLETS_SQL = f"""
SELECT DISTINCT event_id, src, dst, attr, s.name AS src_name, d.name AS dst_name
FROM {ADDED_EDGES} LEFT JOIN people s ON s.id = src LEFT JOIN people d ON d.id = dst WHERE attr > 5
"""


def stream_reciprocated_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find added edges whose reverse edge is added within the next 24 hours."""
    dataset = Dataset(spark, data_dir)
    job = ReciprocatedEdges(spark, dataset.output(), within_hours=24)
    return job.catch_up(dataset.stream("edge_events"))


STREAM_RECIPROCATED_EDGES_SQL = f"""
WITH adds AS (FROM {VALID_EVENTS} WHERE op = 'add' AND src <> dst)
SELECT x.event_id AS first_event, y.event_id AS answer_event, x.src, x.dst,
    date_diff('microsecond', x.event_time, y.event_time) AS wait_micros
FROM adds x JOIN adds y ON y.src = x.dst AND y.dst = x.src
WHERE (x.event_time, x.event_id) < (y.event_time, y.event_id)
    AND y.event_time <= x.event_time + INTERVAL 24 HOUR
"""


def stream_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each person's triangle count as edges are added to the stored graph."""
    dataset = Dataset(spark, data_dir)
    return LiveTriangles(dataset.people_graph(), dataset.output()).catch_up(
        dataset.stream("edge_events")
    )


_GROWN_EDGES = (
    f"SELECT src, dst FROM people_edges UNION ALL SELECT src, dst FROM {ADDED_EDGES}"
)

STREAM_TRIANGLES_SQL = f"""
SELECT id, grown.triangles, grown.triangles - coalesce(stored.triangles, 0) AS gained
FROM ({graph_ctes(_GROWN_EDGES, "SELECT id FROM people")} FROM corners) grown
LEFT JOIN ({PEOPLE_CTES} FROM corners) stored USING (id)
"""


def stream_hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update hop distances from the smallest id as new edges create shorter paths."""
    dataset = Dataset(spark, data_dir)
    return LiveDistances(dataset.people_graph(), dataset.output()).catch_up(
        dataset.stream("edge_events")
    )


STREAM_HOP_DISTANCES_SQL = f"""{PEOPLE_CTES},
all_arcs AS MATERIALIZED (SELECT src, dst FROM arcs UNION FROM {symmetric_edges_sql(ADDED_EDGES)}),
{search_cte("grown", "SELECT id, id FROM vertices ORDER BY id LIMIT 1", "all_arcs")}
SELECT id, from_first.dist AS start_dist, grown.dist
FROM (FROM vertices UNION SELECT src FROM all_arcs)
LEFT JOIN from_first USING (id) LEFT JOIN grown USING (id)
"""
