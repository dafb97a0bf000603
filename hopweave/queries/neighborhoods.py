"""Queries for degrees, adjacency lists and vertex pair lookups."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.functions.columns import min_id_by_rank
from hopweave.graph import Graph, SimpleGraph
from hopweave.operators import degrees, neighbors, suggestions
from hopweave.operators.messages import aggregate_messages
from hopweave.plans.buckets import shuffle_partitions
from hopweave.queries.dataset import Dataset
from hopweave.queries.graph_sql import MESH_CTES, PEERS_CTES, PEOPLE_CTES


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-degree of each person with at least one incoming edge."""
    return degrees.in_degrees(
        Graph.from_edges(Dataset(spark, data_dir).table("people_edges"))
    )


IN_DEGREES_SQL = (
    "SELECT dst AS id, count(*) AS in_degree FROM people_edges GROUP BY dst"
)


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-degree of each person with at least one outgoing edge."""
    return degrees.out_degrees(
        Graph.from_edges(Dataset(spark, data_dir).table("people_edges"))
    )


OUT_DEGREES_SQL = (
    "SELECT src AS id, count(*) AS out_degree FROM people_edges GROUP BY src"
)


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every person with their in-degree and out-degree."""
    return degrees.with_degrees(Dataset(spark, data_dir).people_graph())


VERTEX_DEGREES_SQL = f"""{PEOPLE_CTES}
SELECT id, name, surname, age, (SELECT count(*) FROM edges WHERE dst = id) AS in_degree,
    (SELECT count(*) FROM edges WHERE src = id) AS out_degree
FROM vertices LEFT JOIN people USING (id)
"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peer network's in-, out- and undirected degree distributions and their CCDFs."""
    return degrees.degree_distribution(Dataset(spark, data_dir).peer_graph())


DEGREE_DISTRIBUTION_SQL = f"""{PEERS_CTES},
histogram AS (
    SELECT kind, degree, count(*) AS vertices FROM (
        SELECT 'neighbors' AS kind, degree FROM degrees
        UNION ALL SELECT 'in', (SELECT count(*) FROM edges WHERE dst = id) FROM vertices
        UNION ALL SELECT 'out', (SELECT count(*) FROM edges WHERE src = id) FROM vertices
    ) GROUP BY ALL
)
SELECT *, (SELECT sum(t.vertices) FROM histogram t WHERE t.kind = h.kind AND t.degree >= h.degree)
    / (SELECT count(*) FROM degrees) AS share_at_least
FROM histogram h
"""


def top_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 people by degree, with their mean neighbor degree."""
    hubs = degrees.top_hubs(Dataset(spark, data_dir).people_graph(), 100)
    return hubs.selectExpr(
        "place", "id", "name", "surname", "neighbors", "mean_neighbor_degree"
    )


TOP_HUBS_SQL = f"""{PEOPLE_CTES}
SELECT (row_number() OVER (ORDER BY count(*) DESC, src))::INT AS place, src AS id, name, surname,
    count(*) AS neighbors, avg(degree) AS mean_neighbor_degree
FROM arcs JOIN degrees ON degrees.id = dst LEFT JOIN people ON people.id = src
GROUP BY src, name, surname QUALIFY place <= 100
"""


def neighbor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each person's sorted neighbor ids, including duplicates, in pages of 1,000."""
    return neighbors.neighbor_lists(Dataset(spark, data_dir).people_graph(), 1_000)


NEIGHBOR_LISTS_SQL = f"""{PEOPLE_CTES},
entries AS (
    SELECT src AS id, dst, (row_number() OVER (PARTITION BY src ORDER BY dst) - 1) // 1000 AS page
    FROM (SELECT src, dst, unnest(range(copies)) FROM arcs)
)
SELECT id, page::INT AS page, list(dst ORDER BY dst) AS neighbors FROM entries GROUP BY ALL
UNION ALL SELECT id, 0, [] FROM degrees WHERE degree = 0
"""


def neighbors_of_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search root's neighbors with their names, edge and common neighbor counts."""
    dataset = Dataset(spark, data_dir)
    root_neighbors = neighbors.root_neighbors(dataset.people_graph(), dataset.roots())
    return root_neighbors.selectExpr("root", "neighbor", "name", "edges", "common")


NEIGHBORS_OF_ROOTS_SQL = f"""{PEOPLE_CTES},
spokes AS MATERIALIZED (FROM arcs WHERE src IN (SELECT root_id FROM search_roots)),
shared AS (
    SELECT x.src, x.dst, count(*) AS common FROM spokes x JOIN arcs y ON y.src = x.dst
    SEMI JOIN spokes z ON z.src = x.src AND z.dst = y.dst GROUP BY ALL
)
SELECT src AS root, dst AS neighbor, name, copies AS edges, coalesce(common, 0) AS common
FROM spokes LEFT JOIN shared USING (src, dst) LEFT JOIN people ON id = dst
"""


def aggregate_neighbor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate neighbor ages per person by sending messages in both directions along each edge."""

    def build_age_message(side: str) -> str:
        return f"if({side}_age IS NOT NULL, struct({side}_age AS age, {side} AS sender), NULL)"

    return aggregate_messages(
        Dataset(spark, data_dir).people_graph().triplets.filter("src <> dst"),
        to_src=build_age_message("dst"),
        to_dst=build_age_message("src"),
        merge={
            "messages": "count(*)",
            "min_age": "min(message.age)",
            "max_age": "max(message.age)",
            "mean_age": "avg(message.age)",
            "oldest_neighbor": min_id_by_rank("-bigint(message.age)", "message.sender"),
        },
    )


AGGREGATE_NEIGHBOR_MESSAGES_SQL = f"""{PEOPLE_CTES}
SELECT dst AS id, sum(copies)::BIGINT AS messages, min(age) AS min_age, max(age) AS max_age,
    sum(age * copies) / sum(copies) AS mean_age,
    first(src ORDER BY age DESC, src) AS oldest_neighbor
FROM arcs JOIN people ON people.id = src WHERE age IS NOT NULL GROUP BY dst
"""


def older_contacts_on_grid_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each person's incoming edges from older people and compute the mean age difference."""
    graph = Dataset(spark, data_dir).people_graph()
    return aggregate_messages(
        graph.partition_edges("grid", shuffle_partitions(spark)).triplets,
        to_dst="if(src_age > dst_age, bigint(src_age) - dst_age, NULL)",
        merge={"contacts": "count(*)", "mean_lead": "avg(message)"},
    )


OLDER_CONTACTS_ON_GRID_CUT_SQL = """
SELECT dst AS id, count(*) AS contacts, avg(sender.age::BIGINT - receiver.age) AS mean_lead
FROM people_edges JOIN people sender ON sender.id = src JOIN people receiver ON receiver.id = dst
WHERE sender.age > receiver.age GROUP BY dst
"""


def pair_common_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested pair's adjacency flag, common neighbor count and Adamic-Adar index."""
    dataset = Dataset(spark, data_dir)
    requests = dataset.table("pair_requests").selectExpr("request_id", "src", "dst")
    simple_graph = SimpleGraph.from_edges(dataset.table("people_edges"))
    return neighbors.common_neighbors(simple_graph, requests).drop("src", "dst")


PAIR_COMMON_NEIGHBORS_SQL = f"""{PEOPLE_CTES},
shared AS (
    SELECT request_id, count(*) AS n, sum(1 / ln(degree)) AS weight
    FROM pair_requests r JOIN arcs x ON x.src = r.src JOIN degrees ON id = x.dst
    SEMI JOIN arcs y ON y.src = r.dst AND y.dst = x.dst
    WHERE r.src <> r.dst GROUP BY ALL
)
SELECT request_id, if(src <> dst, copies IS NOT NULL, NULL) AS adjacent,
    if(src <> dst, coalesce(n, 0), NULL) AS common,
    if(src <> dst, coalesce(weight, 0), NULL) AS adamic_adar
FROM pair_requests LEFT JOIN shared USING (request_id) LEFT JOIN arcs USING (src, dst)
"""


def pair_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degrees of separation for each requested pair, up to three hops."""
    dataset = Dataset(spark, data_dir)
    requests = dataset.table("pair_requests").selectExpr("request_id", "src", "dst")
    return neighbors.pair_separation(dataset.people_graph(), requests, 3).drop(
        "src", "dst"
    )


PAIR_SEPARATION_SQL = f"""{PEOPLE_CTES},
steps AS MATERIALIZED (SELECT src, dst, 1 AS n FROM arcs UNION ALL SELECT id, id, 0 FROM vertices),
ahead AS MATERIALIZED (
    SELECT request_id, y.dst AS middle, min(x.n + y.n) AS n
    FROM pair_requests r JOIN steps x ON x.src = r.src JOIN steps y ON y.src = x.dst GROUP BY ALL
),
behind AS MATERIALIZED (
    SELECT request_id, z.dst AS middle, n FROM pair_requests r JOIN steps z ON z.src = r.dst
),
near AS (
    SELECT request_id, min(ahead.n + behind.n) AS hops
    FROM ahead JOIN behind USING (request_id, middle) GROUP BY ALL
)
SELECT request_id,
    CASE WHEN hops IS NOT NULL THEN 'near'
         WHEN src IN (FROM vertices) AND dst IN (FROM vertices) THEN 'far'
         ELSE 'unknown' END AS status,
    hops
FROM pair_requests LEFT JOIN near USING (request_id)
"""


def neighbor_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to five new links per mesh vertex, ranked by common neighbor count."""
    simple_graph = SimpleGraph.from_edges(Dataset(spark, data_dir).table("mesh_edges"))
    return suggestions.suggest_links(simple_graph, 5)


NEIGHBOR_SUGGESTIONS_SQL = f"""{MESH_CTES}
SELECT x.src AS id,
    (row_number() OVER (PARTITION BY x.src ORDER BY count(*) DESC, y.dst))::INT AS place,
    y.dst AS candidate, count(*) AS common
FROM arcs x JOIN arcs y ON y.src = x.dst AND y.dst <> x.src
ANTI JOIN arcs z ON z.src = x.src AND z.dst = y.dst
GROUP BY x.src, y.dst QUALIFY place <= 5
"""
