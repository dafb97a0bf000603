"""Queries that build, filter, join and profile a property graph's vertices, edges and triplets."""

from pyspark.sql import DataFrame, SparkSession

from hopweave.jobs import exploration
from hopweave.operators import profiles, report
from hopweave.plans.skew import skew_join
from hopweave.queries.dataset import Dataset
from hopweave.queries.graph_sql import CLASSIFIED_LINES, MESH_CTES, PEOPLE_CTES


def property_graph_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the people graph's vertices, names, people over 30, edges and degrees as text."""
    dataset = Dataset(spark, data_dir)
    return exploration.explore(
        spark, dataset.people, dataset.peers, dataset.output()
    ).rows


PROPERTY_GRAPH_REPORT_SQL = f"""{PEOPLE_CTES},
shown AS (
    SELECT id, age AS years, coalesce(name, 'null') AS name, coalesce(surname, 'null') AS surname,
        coalesce(age::TEXT, 'null') AS age,
        (SELECT count(*) FROM edges WHERE dst = id) AS incoming,
        (SELECT count(*) FROM edges WHERE src = id) AS outgoing
    FROM vertices LEFT JOIN people USING (id)
),
sentences AS (
    SELECT attr, 'There is an edge from ' || s.name || ' to ' || d.name || ' with value '
        || coalesce(attr::TEXT, 'null') AS line
    FROM edges JOIN shown s ON s.id = src JOIN shown d ON d.id = dst
)
SELECT 'count' AS section, 'The graph has ' || count(*) || ' vertices' AS line FROM vertices
UNION ALL SELECT 'vertex', '(' || id || ',(' || concat_ws(',', name, surname, age) || '))'
    FROM shown
UNION ALL SELECT 'name', name FROM shown
UNION ALL SELECT 'older', concat_ws(' ', name, surname, 'is', age, 'years old')
    FROM shown WHERE years > 30
UNION ALL SELECT 'edge', line FROM sentences
UNION ALL SELECT 'strong_edge', line FROM sentences WHERE attr > 5
UNION ALL SELECT 'degrees',
    '(' || id || ',(' || concat_ws(',', name, surname, age, incoming, outgoing) || '))' FROM shown
UNION ALL SELECT 'file_count', count(DISTINCT id)::TEXT
    FROM (SELECT unnest([src, dst]) AS id FROM {CLASSIFIED_LINES} WHERE kind = 'edge')
"""


def build_graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mesh's vertex set from its raw tables, resolving duplicate and unlisted ids."""
    dataset = Dataset(spark, data_dir)
    return profiles.vertex_provenance(
        dataset.table("mesh_vertices"), dataset.table("mesh_edges")
    )


BUILD_GRAPH_VERTICES_SQL = f"""{MESH_CTES}
SELECT id, first(value ORDER BY value NULLS FIRST) AS value, count(listed.id) AS listed_rows,
    id IN (SELECT unnest([src, dst]) FROM edges) AS has_edges
FROM vertices LEFT JOIN mesh_vertices listed USING (id) GROUP BY id
"""


def vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people graph's vertices, including endpoints missing from the vertex table."""
    return report.count_vertices(Dataset(spark, data_dir).people_graph())


VERTEX_COUNT_SQL = f"{PEOPLE_CTES} SELECT count(*) AS vertices FROM vertices"


def vertex_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's name, or null if the vertex is missing from the vertex table."""
    return Dataset(spark, data_dir).people_graph().vertices.select("id", "name")


VERTEX_NAMES_SQL = (
    f"{PEOPLE_CTES} SELECT id, name FROM vertices LEFT JOIN people USING (id)"
)


def vertex_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices whose age is above 30."""
    return Dataset(spark, data_dir).people_graph().vertices.filter("age > 30")


VERTEX_FILTER_SQL = "SELECT id, name, surname, age FROM people WHERE age > 30"


def triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge with the name, surname and age of both endpoints."""
    return Dataset(spark, data_dir).people_graph().triplets


TRIPLETS_SQL = """
SELECT src, dst, attr, s.name AS src_name, s.surname AS src_surname, s.age AS src_age,
    d.name AS dst_name, d.surname AS dst_surname, d.age AS dst_age
FROM people_edges LEFT JOIN people s ON s.id = src LEFT JOIN people d ON d.id = dst
"""


def triplets_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the triplets whose edge value is above 5."""
    return Dataset(spark, data_dir).people_graph().triplets.filter("attr > 5")


TRIPLETS_FILTER_SQL = f"{TRIPLETS_SQL} WHERE attr > 5"


def triplets_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each edge as a sentence that names its endpoints."""
    return report.describe_edges(Dataset(spark, data_dir).people_graph())


TRIPLETS_TEXT_SQL = f"""
SELECT src, dst, attr, concat_ws(' ', 'There is an edge from', coalesce(src_name, 'null'), 'to',
    coalesce(dst_name, 'null'), 'with value', coalesce(attr::TEXT, 'null')) AS line
FROM ({TRIPLETS_SQL})
"""


def filter_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join people over 30 to their outgoing edges with a value above 5 and a target over 30."""
    subgraph = Dataset(spark, data_dir).people_graph().subgraph("age > 30", "attr > 5")
    outgoing_edges = subgraph.edges.withColumnRenamed("src", "id")
    with_edges = skew_join(outgoing_edges, subgraph.listed, "id", hot=subgraph.hubs)
    without_edges = subgraph.listed.join(
        outgoing_edges.select("id").distinct(), "id", "left_anti"
    )
    return without_edges.unionByName(with_edges, allowMissingColumns=True)


FILTER_SUBGRAPH_SQL = """
WITH kept AS (FROM people WHERE age > 30)
SELECT id, name, surname, age, dst, attr FROM kept
LEFT JOIN (FROM people_edges WHERE attr > 5 AND dst IN (SELECT id FROM kept)) ON src = id
"""


def simple_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse contacts to a simple undirected graph with per-direction counts and total weight."""
    return profiles.collapse_edges(Dataset(spark, data_dir).table("people_edges"))


SIMPLE_EDGES_SQL = """
SELECT least(src, dst) AS a, greatest(src, dst) AS b, count(*) FILTER (src < dst) AS forward_edges,
    count(*) FILTER (src > dst) AS backward_edges, sum(attr)::BIGINT AS attr_sum
FROM people_edges WHERE src <> dst GROUP BY ALL
"""


def graph_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people graph's unlisted endpoints, self-loops, parallel and reciprocal edges."""
    return profiles.quality_profile(Dataset(spark, data_dir).people_graph())


GRAPH_QUALITY_PROFILE_SQL = f"""{PEOPLE_CTES},
pairs AS (SELECT src, dst, count(*) AS copies FROM edges WHERE src <> dst GROUP BY ALL)
SELECT (SELECT count(*) FROM vertices) AS vertices, count(*) AS edges,
    (SELECT count(*) FROM vertices ANTI JOIN people USING (id)) AS unlisted_vertices,
    (SELECT count(*) FROM people WHERE id NOT IN (SELECT unnest([src, dst]) FROM edges))
        AS isolated_vertices,
    count(*) FILTER (src = dst) AS self_loops, count(*) FILTER (attr IS NULL) AS null_attr_edges,
    (SELECT coalesce(sum(copies - 1), 0)::BIGINT FROM pairs) AS parallel_edges,
    (SELECT count(*) // 2 FROM pairs x JOIN pairs y ON x.src = y.dst AND x.dst = y.src)
        AS reciprocal_pairs,
    (SELECT count(*) FROM links) AS simple_edges
FROM edges
"""


def age_group_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contacts between 10-year age groups, using -1 for null or out-of-range ages."""
    age_group_expr = "if(age BETWEEN 1 AND 120, age - age % 10, NULL)"
    return profiles.condense(
        Dataset(spark, data_dir).people_graph(), age_group_expr, default=-1
    )


AGE_GROUP_GRAPH_SQL = f"""
SELECT if(src_age BETWEEN 1 AND 120, src_age // 10 * 10, -1) AS src_group,
    if(dst_age BETWEEN 1 AND 120, dst_age // 10 * 10, -1) AS dst_group, count(*) AS edges,
    count(DISTINCT src) AS sources, count(DISTINCT dst) AS targets, avg(attr) AS mean_attr
FROM ({TRIPLETS_SQL}) GROUP BY ALL
"""


def vertex_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each person's degree, triangles, clustering, component and depth."""
    dataset = Dataset(spark, data_dir)
    return exploration.vertex_metrics(spark, dataset.people, dataset.output()).rows


VERTEX_METRICS_TABLE_SQL = f"""{PEOPLE_CTES}
SELECT id, degree AS neighbors, triangles,
    if(degree < 2, 0, triangles / (degree * (degree - 1) / 2)) AS clustering, root AS component,
    count(*) OVER (PARTITION BY root) AS component_size, dist AS depth
FROM degrees JOIN corners USING (id) JOIN forest USING (id)
"""
