"""Breadth-first search (BFS) queries and the derived distance and centrality metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.graph import Graph
from hopweave.jobs import search
from hopweave.operators import centrality, degrees, landmarks, traversal
from hopweave.queries.dataset import Dataset
from hopweave.queries.graph_sql import (
    FROM_ROOTS_CTE,
    MESH_CTES,
    PEERS_CTES,
    PEOPLE_CTES,
    search_cte,
)


def bfs_hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mesh vertex's hop distance from the smallest id, or null if unreachable."""
    dataset = Dataset(spark, data_dir)
    return search.hop_distances(spark, dataset.mesh, dataset.output()).rows


BFS_HOP_DISTANCES_SQL = (
    f"{MESH_CTES} SELECT id, dist FROM vertices LEFT JOIN from_first USING (id)"
)


def bfs_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default BFS root of the people graph."""
    return traversal.choose_root(Dataset(spark, data_dir).people_graph())


BFS_ROOT_SQL = f"{PEOPLE_CTES} SELECT id FROM vertices ORDER BY id LIMIT 1"


def bfs_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people graph's initial BFS state: distance 0 at the root and null elsewhere."""
    graph = Dataset(spark, data_dir).people_graph()
    initialized = graph.join_vertices(
        traversal.choose_root(graph).selectExpr("id", "0L AS dist")
    )
    return initialized.listed.select("id", "dist")


BFS_INIT_SQL = f"""{PEOPLE_CTES}
SELECT id, if(id = min(id) OVER (), 0::BIGINT, NULL) AS dist FROM vertices
"""


def bfs_unreached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people who are unreachable from the smallest id."""
    distances = traversal.hop_distances(Dataset(spark, data_dir).people_graph())
    return distances.filter("dist IS NULL").select("id")


BFS_UNREACHED_SQL = (
    f"{PEOPLE_CTES} SELECT id FROM vertices ANTI JOIN from_first USING (id)"
)


def bfs_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each peer's root and distance, starting each BFS at the smallest unvisited id."""
    dataset = Dataset(spark, data_dir)
    return search.search_forest(spark, dataset.peers, dataset.output()).rows


BFS_FOREST_SQL = f"{PEERS_CTES} SELECT id, root, dist FROM forest"


def bfs_forest_by_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mesh vertex's root and distance, traversing a whole region per iteration."""
    return traversal.search_forest(Dataset(spark, data_dir).mesh_graph(), by_level=0)


BFS_FOREST_BY_REGIONS_SQL = f"{MESH_CTES} SELECT id, root, dist FROM forest"


def backbone_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backbone as rooted trees with vertex depths.

    The backbone is the mesh's minimum spanning forest, which has long paths.
    """
    return traversal.search_forest(
        Dataset(spark, data_dir).backbone(), with_parents=True
    )


def backbone_landmark_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a hop distance index from the backbone's eight highest-degree vertices."""
    backbone = Dataset(spark, data_dir).backbone()
    hubs = degrees.neighbor_counts(backbone).orderBy(F.desc("degree"), "id").limit(8)
    return landmarks.distances_from_each(backbone, hubs)


def backbone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each backbone vertex's nearest hub (top eight by degree) within 60 hops, if any."""
    backbone = Dataset(spark, data_dir).backbone()
    hubs = degrees.neighbor_counts(backbone).orderBy(F.desc("degree"), "id").limit(8)
    return traversal.nearest_root(backbone, hubs, max_hops=60)


def bfs_component_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per BFS run on the peer graph: its root and visited and unvisited counts."""
    dataset = Dataset(spark, data_dir)
    return search.search_log(spark, dataset.peers, dataset.output()).rows


BFS_COMPONENT_RUNS_SQL = f"""{PEERS_CTES}
SELECT row_number() OVER (ORDER BY root) AS run_no, root, count(*) AS visited, max(dist) AS depth,
    (sum(count(*)) OVER (ORDER BY root DESC) - count(*))::BIGINT AS unvisited_after
FROM forest GROUP BY root
"""


def bfs_component_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people graph's connected component count and maximum BFS depth."""
    forest = traversal.search_forest(Dataset(spark, data_dir).people_graph())
    return forest.selectExpr(
        "count_if(dist = 0) AS components", "nvl(max(dist), 0) AS depth"
    )


BFS_COMPONENT_COUNT_SQL = f"""{PEOPLE_CTES}
SELECT count(DISTINCT root) AS components, coalesce(max(dist), 0) AS depth FROM forest
"""


def bfs_level_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people at each BFS level for outgoing, incoming and undirected traversal."""
    return traversal.level_profile(Dataset(spark, data_dir).people_graph())


BFS_LEVEL_PROFILE_SQL = f"""{PEOPLE_CTES},
start AS (SELECT id FROM vertices ORDER BY id LIMIT 1),
turned AS (SELECT e.dst AS src, e.src AS dst FROM edges e),
{search_cte("forwards", "SELECT 'out', id FROM start", "edges")},
{search_cte("backwards", "SELECT 'in', id FROM start", "turned")},
reached AS (
    FROM forwards UNION ALL FROM backwards UNION ALL SELECT 'either', id, dist FROM from_first
)
SELECT root AS direction, dist, count(*) AS vertices FROM reached GROUP BY ALL
UNION ALL SELECT root, -1, (SELECT count(*) FROM vertices) - count(*) FROM reached GROUP BY root
"""


def bfs_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people graph's BFS tree: each reachable vertex's parent and path from the root."""
    return traversal.shortest_paths(Dataset(spark, data_dir).people_graph())


BFS_SHORTEST_PATHS_SQL = f"""{PEOPLE_CTES},
parents AS MATERIALIZED (
    SELECT dst AS child, first(src ORDER BY dist, src) AS parent
    FROM arcs JOIN from_first ON id = src WHERE dst <> root GROUP BY dst
),
paths(id, dist, parent, path) AS (
    SELECT id, dist, NULL::BIGINT, [id] FROM from_first WHERE dist = 0
    UNION ALL
    SELECT child, dist + 1, id, list_append(path, child) FROM paths JOIN parents p ON p.parent = id
)
FROM paths
"""


def bfs_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run BFS from the highest-degree peer, stop after two hops, then resume to completion."""
    dataset = Dataset(spark, data_dir)
    graph = dataset.peer_graph()
    checkpoint_dir = dataset.output()
    traversal.search_from_hub(graph, checkpoint_dir, stop_at=2)
    return traversal.search_from_hub(graph, checkpoint_dir)


BFS_RESUME_AFTER_STOP_SQL = f"""{PEERS_CTES},
{search_cte("from_hub", "SELECT id, id FROM degrees ORDER BY degree DESC, id LIMIT 1")}
SELECT id, dist FROM vertices LEFT JOIN from_hub USING (id)
"""


def nearest_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's nearest search root and the distance to it."""
    dataset = Dataset(spark, data_dir)
    return traversal.nearest_root(dataset.people_graph(), dataset.roots())


NEAREST_ROOT_SQL = f"""{PEOPLE_CTES}, {FROM_ROOTS_CTE}
SELECT id, first(root ORDER BY dist, root) AS root, min(dist) AS dist
FROM vertices LEFT JOIN from_roots USING (id) GROUP BY id
"""


def cheapest_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's minimum-cost search root, cost and hop count, weighted by edge value."""
    dataset = Dataset(spark, data_dir)
    return search.cheapest_roots(
        spark, dataset.people, dataset.path("search_roots"), dataset.output()
    ).rows


def landmark_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store an index of distances from each search root to every reachable person."""
    dataset = Dataset(spark, data_dir)
    return search.distance_index(
        spark, dataset.people, dataset.path("search_roots"), dataset.output()
    ).rows


LANDMARK_DISTANCES_SQL = (
    f"{PEOPLE_CTES}, {FROM_ROOTS_CTE} SELECT root, id, dist FROM from_roots"
)


def root_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each search root's reach, eccentricity, closeness and harmonic centrality."""
    dataset = Dataset(spark, data_dir)
    return centrality.closeness(
        landmarks.distances_from_each(dataset.people_graph(), dataset.roots())
    )


ROOT_CLOSENESS_SQL = f"""{PEOPLE_CTES}, {FROM_ROOTS_CTE}
SELECT root, count(*) FILTER (id <> root) AS reached, max(dist) AS eccentricity,
    coalesce(1 / avg(nullif(dist, 0)), 0) AS closeness,
    coalesce(sum(1 / nullif(dist, 0)), 0) AS harmonic
FROM from_roots GROUP BY root
"""


def root_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's betweenness centrality over shortest paths from the search roots."""
    dataset = Dataset(spark, data_dir)
    return centrality.betweenness(dataset.people_graph(), dataset.roots())


def weighted_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path costs from the mesh's smallest id, using edge values as weights."""
    return traversal.cheapest_paths(Dataset(spark, data_dir).mesh_graph())


WEIGHTED_SHORTEST_PATHS_SQL = f"""{MESH_CTES},
tolls AS (SELECT unnest([src, dst]) AS tail, unnest([dst, src]) AS head, attr FROM edges),
best(id, price) USING KEY (id) AS (
    (SELECT id, [0, 0]::BIGINT[] FROM vertices ORDER BY id LIMIT 1)
    UNION ALL
    SELECT head, offer FROM (
        SELECT head, min([price[1] + attr, price[2] + 1]) AS offer
        FROM best JOIN tolls ON tail = id WHERE attr >= 0 GROUP BY head
    ) LEFT JOIN recurring.best own ON own.id = head
    WHERE own.price IS NULL OR offer < own.price
)
SELECT id, price[1] AS cost, price[2] AS hops FROM vertices LEFT JOIN best USING (id)
"""


def ego_subgraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contact edges in each search root's two-hop ego network."""
    dataset = Dataset(spark, data_dir)
    return landmarks.ego_subgraphs(
        Graph.from_edges(dataset.table("people_edges")), dataset.roots(), 2
    )


EGO_SUBGRAPHS_SQL = f"""{PEOPLE_CTES}, {FROM_ROOTS_CTE},
leaving AS MATERIALIZED (FROM edges JOIN from_roots ON id = src WHERE dist <= 2)
SELECT s.root, src, dst, attr, s.dist::INT AS src_dist, d.dist::INT AS dst_dist
FROM leaving s JOIN from_roots d ON d.root = s.root AND d.id = dst WHERE d.dist <= 2
"""
