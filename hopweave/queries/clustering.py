"""Queries for triangle counting, triangle enumeration and related cohesion metrics."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.graph import SimpleGraph
from hopweave.jobs import triangles as jobs
from hopweave.operators import cliques, cohesion, patterns, triangles
from hopweave.operators.changes import added_edges
from hopweave.queries.dataset import Dataset
from hopweave.queries.graph_sql import (
    ADDED_EDGES,
    MESH_CTES,
    PEERS_CTES,
    PEOPLE_CTES,
    graph_ctes,
)

# Joins each row of ``triangles t`` to its three edges in ``sides``.
_WITH_SIDES = """
JOIN sides ab ON (ab.a, ab.b) = (t.a, t.b)
JOIN sides ac ON (ac.a, ac.b) = (t.a, t.c)
JOIN sides bc ON (bc.a, bc.b) = (t.b, t.c)
"""


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles in the people graph."""
    edges = Dataset(spark, data_dir).table("people_edges")
    return triangles.count_triangles(SimpleGraph.from_edges(edges))


TRIANGLE_COUNT_SQL = f"{PEOPLE_CTES} SELECT count(*) AS triangles FROM triangles"


def triangles_per_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles per vertex in the people graph."""
    dataset = Dataset(spark, data_dir)
    return jobs.vertex_triangles(spark, dataset.people, dataset.output()).rows


TRIANGLES_PER_VERTEX_SQL = f"{PEOPLE_CTES} SELECT id, triangles FROM corners"


def triangles_on_random_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles per mesh vertex using random edge partitioning."""
    graph = Dataset(spark, data_dir).mesh_graph().partition_edges("random")
    return triangles.triangles_per_vertex(graph)


TRIANGLES_ON_RANDOM_CUT_SQL = f"{MESH_CTES} SELECT id, triangles FROM corners"


def edge_list_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact triangle count of the peer network."""
    return jobs.count_triangles(spark, Dataset(spark, data_dir).peers).rows


EDGE_LIST_TRIANGLE_COUNT_SQL = (
    f"{PEERS_CTES} SELECT count(*) AS triangles FROM triangles"
)


def neighbor_list_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the peer network's triangles from adjacency lists without deduplicating entries."""
    return jobs.count_triangles_by_lists(spark, Dataset(spark, data_dir).peers).rows


NEIGHBOR_LIST_TRIANGLE_COUNT_SQL = f"""{PEERS_CTES}
SELECT coalesce(sum(x.copies * y.copies), 0)::BIGINT AS raw_count, raw_count // 6 AS triangles
FROM arcs x JOIN arcs y USING (src) SEMI JOIN arcs z ON z.src = x.dst AND z.dst = y.dst
"""


def triangle_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each triangle in the people graph once, with its minimum edge strength."""
    return triangles.triangle_min_strengths(
        Dataset(spark, data_dir).table("people_edges")
    )


TRIANGLE_LISTING_SQL = f"""{PEOPLE_CTES},
sides(a, b, s) AS (SELECT least(src, dst), greatest(src, dst), max(attr) FROM edges GROUP BY ALL)
SELECT t.*, list_sort([ab.s, ac.s, bc.s], 'ASC', 'NULLS FIRST')[1] AS weakest
FROM triangles t {_WITH_SIDES}
"""


def edge_common_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the common neighbor count and Jaccard similarity of each adjacent pair of people."""
    edges = Dataset(spark, data_dir).table("people_edges")
    return triangles.link_overlap(SimpleGraph.from_edges(edges))


EDGE_COMMON_NEIGHBORS_SQL = f"""{PEOPLE_CTES},
sides AS (SELECT unnest([t.a, t.a, t.b]) AS a, unnest([t.b, t.c, t.c]) AS b FROM triangles t)
SELECT a, b, count(sides.a) AS common, common / (x.degree + y.degree - common) AS jaccard
FROM links LEFT JOIN sides USING (a, b) JOIN degrees x ON x.id = a JOIN degrees y ON y.id = b
GROUP BY a, b, x.degree, y.degree
"""


def clustering_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peer network's clustering coefficients by degree bucket."""
    edges = Dataset(spark, data_dir).peers.edges(spark)
    return triangles.clustering_by_degree(SimpleGraph.from_edges(edges))


CLUSTERING_BY_DEGREE_SQL = f"""{PEERS_CTES},
counted AS (
    SELECT degree, triangles, degree * (degree - 1) // 2 AS pairs
    FROM degrees JOIN corners USING (id) WHERE degree >= 2
)
SELECT (2 ** floor(log2(degree)))::BIGINT AS min_degree, count(*) AS vertices,
    sum(pairs)::BIGINT AS wedges, sum(triangles)::BIGINT AS closed, closed / wedges AS transitivity,
    avg(triangles / pairs) AS mean_clustering
FROM counted GROUP BY min_degree
"""


def directed_triangle_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people graph's triangles by triad type, such as cyclic, transitive or mutual."""
    return triangles.directed_census(Dataset(spark, data_dir).table("people_edges"))


DIRECTED_TRIANGLE_CENSUS_SQL = f"""{PEOPLE_CTES},
sides AS (
    SELECT least(src, dst) AS a, greatest(src, dst) AS b, max((src < dst)::INT) AS up,
        max((src > dst)::INT) AS down
    FROM edges GROUP BY ALL
),
profiles AS (
    SELECT list_sort([ab.up + ac.up, ab.down + bc.up, ac.down + bc.down]) AS sent,
        list_sort([ab.down + ac.down, ab.up + bc.down, ac.up + bc.up]) AS received
    FROM triangles t {_WITH_SIDES}
),
shapes(shape, sent, received) AS (
    VALUES ('cycle', [1, 1, 1], [1, 1, 1]), ('transitive', [0, 1, 2], [0, 1, 2]),
        ('fan_out', [1, 1, 2], [0, 2, 2]), ('fan_in', [0, 2, 2], [1, 1, 2]),
        ('relay', [1, 1, 2], [1, 1, 2]), ('two_mutual', [1, 2, 2], [1, 2, 2]),
        ('all_mutual', [2, 2, 2], [2, 2, 2])
)
SELECT shape, count(profiles.sent) AS triangles
FROM shapes LEFT JOIN profiles USING (sent, received) GROUP BY shape
"""


def truss_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges in the 4-truss of the people graph."""
    return cohesion.truss(Dataset(spark, data_dir).table("people_edges"), 4)


def daily_new_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the undirected edges and triangles the edge feed adds to the people graph per day."""
    dataset = Dataset(spark, data_dir)
    add_events = added_edges(dataset.table("edge_events")).filter(
        "event_time IS NOT NULL"
    )
    dated_edges = add_events.selectExpr("src", "dst", "date(event_time) AS day")
    return triangles.daily_triangle_growth(dataset.table("people_edges"), dated_edges)


_DATED_EDGES = f"""
SELECT src, dst, '-infinity'::DATE AS day FROM people_edges
UNION ALL SELECT src, dst, event_time::DATE FROM {ADDED_EDGES} WHERE event_time IS NOT NULL
"""

DAILY_NEW_TRIANGLES_SQL = f"""{graph_ctes(_DATED_EDGES)},
sides AS (
    SELECT least(src, dst) AS a, greatest(src, dst) AS b, min(day) AS day
    FROM edges WHERE src <> dst GROUP BY ALL
),
closed AS (SELECT greatest(ab.day, ac.day, bc.day) AS closed_on FROM triangles t {_WITH_SIDES})
SELECT day, count(*) AS new_links,
    (SELECT count(*) FROM closed WHERE closed_on = day) AS new_triangles,
    (SELECT count(*) FROM closed WHERE closed_on <= day) AS total_triangles
FROM sides WHERE isfinite(day) GROUP BY day
"""


def maximal_cliques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all maximal cliques of three or more vertices in the people graph."""
    return cliques.maximal_cliques(Dataset(spark, data_dir).people_graph().simple)


def open_strong_four_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find directed 4-cycles of strong edges where ``a`` is over 30 and not adjacent to ``c``."""
    return patterns.match_pattern(
        Dataset(spark, data_dir).people_graph(),
        required=[("a", "b"), ("b", "c"), ("c", "d"), ("d", "a")],
        forbidden=[("a", "c"), ("c", "a")],
        vertex_conditions={"a": "age > 30"},
        edge_condition="attr > 5",
    )


OPEN_STRONG_RINGS_SQL = """
WITH strong AS (SELECT DISTINCT src, dst FROM people_edges WHERE attr > 5 AND src <> dst),
halves AS (
    SELECT x.src, x.dst AS via, y.dst
    FROM strong x JOIN strong y ON y.src = x.dst AND y.dst <> x.src
)
SELECT there.src AS a, there.via AS b, back.src AS c, back.via AS d
FROM halves there
JOIN halves back ON back.src = there.dst AND back.dst = there.src AND back.via <> there.via
SEMI JOIN people ON id = there.src AND age > 30
ANTI JOIN people_edges x ON x.src = there.src AND x.dst = there.dst
ANTI JOIN people_edges y ON y.src = there.dst AND y.dst = there.src
"""
