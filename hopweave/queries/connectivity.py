"""Queries for connected and strongly connected components, bridges and spanning forests."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hopweave.graph import Graph
from hopweave.jobs import components as jobs
from hopweave.jobs import structure
from hopweave.operators import component_reports, components, reachability, spanning
from hopweave.operators.changes import EDGE_FEED
from hopweave.plans.buckets import shuffle_partitions
from hopweave.plans.checkpoints import materialize
from hopweave.queries.dataset import Dataset
from hopweave.queries.graph_sql import (
    ADDED_EDGES,
    MERGED_EDGES,
    MESH_CTES,
    PEERS_CTES,
    PEOPLE_CTES,
    symmetric_edges_sql,
    components_cte,
)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's component label (its minimum vertex id) and component size."""
    dataset = Dataset(spark, data_dir)
    return jobs.list_components(spark, dataset.people, dataset.output()).rows


CONNECTED_COMPONENTS_SQL = f"""{PEOPLE_CTES}
SELECT id, component, count(*) OVER (PARTITION BY component) AS size FROM components
"""


def component_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices and connected components in the people graph."""
    return components.count_components(Dataset(spark, data_dir).people_graph())


COMPONENT_COUNT_SQL = f"""{PEOPLE_CTES}
SELECT count(*) AS vertices, count(DISTINCT component) AS components FROM components
"""


def component_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sorted member ids of each component in the people graph, in pages of 1,000."""
    graph = Dataset(spark, data_dir).people_graph()
    return component_reports.member_lists(components.connected_components(graph), 1_000)


COMPONENT_MEMBERS_SQL = f"""{PEOPLE_CTES},
paged AS (
    SELECT *, (row_number() OVER (PARTITION BY component ORDER BY id) - 1) // 1000 AS page
    FROM components
)
SELECT component, page::INT AS page, list(id ORDER BY id) AS members FROM paged GROUP BY ALL
"""


def edge_list_component_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices and connected components in the peer network."""
    return jobs.count_components(spark, Dataset(spark, data_dir).peers).rows


EDGE_LIST_COMPONENT_COUNT_SQL = f"""{PEERS_CTES}
SELECT count(*) AS vertices, count(DISTINCT component) AS components FROM components
"""


def components_on_grid_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each peer's component and its size, merging within grid edge partitions first."""
    graph = (
        Dataset(spark, data_dir)
        .peer_graph()
        .partition_edges("grid", shuffle_partitions(spark))
    )
    return components.connected_components(graph)


COMPONENTS_ON_GRID_CUT_SQL = f"""{PEERS_CTES}
SELECT id, component, count(*) OVER (PARTITION BY component) AS size FROM components
"""


def component_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the peer network's connected components by size."""
    return components.size_distribution(Dataset(spark, data_dir).peer_graph())


COMPONENT_SIZE_DISTRIBUTION_SQL = f"""{PEERS_CTES}
SELECT size, count(*) AS components, sum(size) / (SELECT count(*) FROM vertices) AS vertex_share
FROM (SELECT count(*) AS size FROM components GROUP BY component) GROUP BY size
"""


def component_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each people component's size, edge and triangle counts, and highest-degree vertex."""
    return component_reports.component_profile(Dataset(spark, data_dir).people_graph())


COMPONENT_PROFILE_SQL = f"""{PEOPLE_CTES},
owned AS (
    SELECT id, degree, component, (SELECT count(*) FROM edges WHERE dst = id) AS edges,
        (SELECT count(*) FROM links WHERE a = id) AS links,
        (SELECT count(*) FROM triangles WHERE a = id) AS triangles
    FROM components JOIN degrees USING (id)
)
SELECT component, count(*) AS vertices, sum(edges)::BIGINT AS edges,
    sum(links)::BIGINT AS simple_edges, sum(triangles)::BIGINT AS triangles,
    first(id ORDER BY degree DESC, id) AS hub
FROM owned GROUP BY component
"""


def giant_component_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the peer network's largest component as a new edge list with ids reindexed from 0."""
    dataset = Dataset(spark, data_dir)
    return jobs.extract_largest_component(spark, dataset.peers, dataset.output()).rows


GIANT_COMPONENT_EXTRACT_SQL = f"""{PEERS_CTES},
giant AS (SELECT component FROM components GROUP BY ALL ORDER BY count(*) DESC, component LIMIT 1),
numbers AS (
    SELECT id, row_number() OVER (ORDER BY id) - 1 AS n FROM components JOIN giant USING (component)
)
SELECT DISTINCT src, dst, s.n AS new_src, d.n AS new_dst
FROM edges JOIN numbers s ON s.id = src JOIN numbers d ON d.id = dst
"""


def family_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of people with the same trimmed, lowercased surname."""
    families = component_reports.components_by_attribute(
        Dataset(spark, data_dir).people_graph(),
        "nullif(lower(trim(surname)), '')",
        "min(age) AS min_age",
        "max(age) AS max_age",
    )
    return families.selectExpr(
        "component", "key AS family_name", "members", "min_age", "max_age"
    )


FAMILY_COMPONENTS_SQL = f"""{PEOPLE_CTES},
named AS (SELECT id, age, lower(trim(surname, ' ')) AS family_name FROM people),
kin AS MATERIALIZED (
    SELECT src, dst FROM arcs JOIN named s ON s.id = src JOIN named d ON d.id = dst
    WHERE s.family_name = d.family_name AND s.family_name <> ''
),
{components_cte("families", "(SELECT DISTINCT src AS id FROM kin)", "kin")}
SELECT component, family_name, count(*) AS members, min(age) AS min_age, max(age) AS max_age
FROM families JOIN named USING (id) GROUP BY ALL
"""


def bipartite_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each mesh component is bipartite."""
    return component_reports.bipartite_components(Dataset(spark, data_dir).mesh_graph())


BIPARTITE_COMPONENTS_SQL = f"""{MESH_CTES},
odd_cycles AS (
    SELECT s.root FROM edges JOIN forest s ON s.id = src JOIN forest d ON d.id = dst
    WHERE (s.dist + d.dist) % 2 = 0
),
sides AS (
    SELECT root AS component, count(*) AS vertices, count(*) FILTER (dist % 2 = 0) AS even,
        root NOT IN (FROM odd_cycles) AS bipartite
    FROM forest GROUP BY root
)
SELECT component, vertices, bipartite, if(bipartite, even, NULL) AS even_side,
    if(bipartite, vertices - even, NULL) AS odd_side
FROM sides
"""


def component_diameter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diameter bounds for each mesh component, with a distant vertex pair as a witness."""
    return component_reports.diameter_bounds(Dataset(spark, data_dir).mesh_graph())


def hub_removal_resilience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fragmentation after removing the top 0%, 1% and 5% of peers by degree."""
    return component_reports.simulate_hub_removal(
        Dataset(spark, data_dir).peer_graph(), (0, 1, 5)
    )


HUB_REMOVAL_RESILIENCE_SQL = f"""{PEERS_CTES},
cuts AS (
    SELECT cut, (SELECT count(*) FROM vertices) * cut // 100 AS removed
    FROM (VALUES (0), (1), (5)) percents(cut)
),
ranked AS (SELECT id, row_number() OVER (ORDER BY degree DESC, id) AS place FROM degrees),
rest AS MATERIALIZED (SELECT cut, id FROM cuts JOIN ranked ON place > removed),
rest_arcs AS MATERIALIZED (SELECT cut, src, dst FROM arcs JOIN rest ON id = src),
{components_cte("pieces", "rest", "rest_arcs", scope="cut")},
sizes AS (SELECT cut, count(*) AS size FROM pieces GROUP BY cut, component)
SELECT cut AS removed_percent, removed, count(size) AS components,
    coalesce(max(size), 0) AS largest_component, count(*) FILTER (size = 1) AS singletons
FROM cuts LEFT JOIN sizes USING (cut) GROUP BY ALL
"""


def incremental_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored component labels before and after applying the feed's added edges."""
    dataset = Dataset(spark, data_dir)
    labels_path = dataset.output()
    old_df = jobs.store_labels(spark, dataset.people, labels_path).rows.toDF(
        "id", "old_component"
    )
    new_df = jobs.update_labels(spark, dataset.path("edge_events"), labels_path).rows
    return new_df.join(old_df, "id", "left").selectExpr(
        "id", "old_component", "component"
    )


INCREMENTAL_COMPONENTS_SQL = f"""{PEOPLE_CTES},
all_arcs AS MATERIALIZED (SELECT src, dst FROM arcs UNION FROM {symmetric_edges_sql(ADDED_EDGES)}),
{components_cte("grown", "(FROM vertices UNION SELECT src FROM all_arcs)", "all_arcs")}
SELECT id, components.component AS old_component, grown.component
FROM grown LEFT JOIN components USING (id)
"""


def component_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which components of the people graph merge or split after applying the edge feed."""
    dataset = Dataset(spark, data_dir)
    graph = dataset.people_graph()
    updated_edges = EDGE_FEED.apply(
        graph.edges.select("src", "dst"), dataset.table("edge_events")
    )
    return component_reports.component_changes(graph, materialize(updated_edges))


COMPONENT_CHANGES_SQL = f"""{PEOPLE_CTES},
new_arcs AS MATERIALIZED (FROM {symmetric_edges_sql(MERGED_EDGES)}),
{components_cte("changed", "(FROM vertices UNION SELECT src FROM new_arcs)", "new_arcs")}
SELECT o.component AS old_component, n.component AS new_component, count(*) AS vertices,
    count(*) OVER (PARTITION BY o.component) > 1 AS was_split,
    count(*) OVER (PARTITION BY n.component) > 1 AS was_merged
FROM components o JOIN changed n USING (id) GROUP BY o.component, n.component
"""


def strongly_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the peer network."""
    return reachability.strong_components(Dataset(spark, data_dir).peer_graph())


def bow_tie_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peer network's bow-tie decomposition: core, in, out and remaining regions."""
    return reachability.bow_tie(Dataset(spark, data_dir).peer_graph())


def topological_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each peer's strongly connected component and that component's topological layer."""
    dataset = Dataset(spark, data_dir)
    source = replace(dataset.peers, edge_strategy="grid")
    return structure.layer_graph(spark, source, dataset.output()).rows


def bridge_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the mesh's bridges: edges whose removal would disconnect a component."""
    return spanning.bridges(
        Graph.from_edges(Dataset(spark, data_dir).table("mesh_edges"))
    )


def minimum_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the mesh's minimum spanning forest."""
    return spanning.minimum_spanning_forest(
        Dataset(spark, data_dir).table("mesh_edges")
    )
