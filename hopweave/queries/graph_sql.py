"""Common table expressions (CTEs) shared by the queries' DuckDB statements.

Each ``*_CTES`` prefix defines, for one graph: ``edges``, ``vertices``, ``links`` (undirected edges
with ``a < b``), ``arcs`` (links in both directions), ``degrees``, ``triangles``, ``corners``
(triangle counts per vertex), ``components``, ``from_first`` (distances from the minimum id) and
``forest`` (distances from each component's root). DuckDB evaluates only the CTEs a query uses.
"""


def components_cte(name: str, vertices: str, arcs: str, scope: str = "") -> str:
    """Build CTE ``name(id, component)`` by min-label propagation, per ``scope`` value if given."""
    key_prefix = f"{scope}, " if scope else ""
    sender_prefix = f"sender.{key_prefix}" if scope else ""
    scope_cond = (
        (lambda t: f"AND {t}.{scope} = sender.{scope}") if scope else (lambda t: "")
    )
    return f"""
{name}({key_prefix}id, component) USING KEY ({key_prefix}id) AS (
    SELECT {key_prefix}id, id FROM {vertices}
    UNION ALL
    SELECT {sender_prefix}arc.dst, min(sender.component)
    FROM {name} sender
    JOIN {arcs} arc ON arc.src = sender.id {scope_cond("arc")}
    JOIN recurring.{name} receiver ON receiver.id = arc.dst {scope_cond("receiver")}
    WHERE sender.component < receiver.component
    GROUP BY ALL
)"""


def search_cte(name: str, roots_sql: str, arcs: str = "arcs") -> str:
    """Build CTE ``name(root, id, dist)`` by BFS from each ``(root, id)`` row of ``roots_sql``."""
    return f"""
{name}(root, id, dist) USING KEY (root, id) AS (
    SELECT *, 0::BIGINT FROM ({roots_sql})
    UNION ALL
    SELECT DISTINCT sender.root, arc.dst, sender.dist + 1
    FROM {name} sender
    JOIN {arcs} arc ON arc.src = sender.id
    ANTI JOIN recurring.{name} seen ON seen.root = sender.root AND seen.id = arc.dst
)"""


def symmetric_edges_sql(edges: str, scope: str = "") -> str:
    """Build a subquery that returns ``edges`` in both directions, deduplicated."""
    prefix = f"{scope}, " if scope else ""
    return f"(SELECT {prefix}src, dst FROM {edges} UNION SELECT {prefix}dst, src FROM {edges})"


def graph_ctes(
    edges_sql: str, vertices_sql: str = "SELECT src AS id FROM edges"
) -> str:
    """Build a graph's ``WITH`` clause from its edge and vertex queries."""
    return f"""
WITH RECURSIVE edges AS MATERIALIZED ({edges_sql}),
vertices AS ({vertices_sql} UNION SELECT src FROM edges UNION SELECT dst FROM edges),
links AS MATERIALIZED (
    SELECT least(src, dst) AS a, greatest(src, dst) AS b, count(*) AS copies
    FROM edges WHERE src <> dst GROUP BY ALL
),
arcs AS MATERIALIZED (
    SELECT a AS src, b AS dst, copies FROM links UNION ALL SELECT b, a, copies FROM links
),
degrees AS (SELECT id, count(dst) AS degree FROM vertices LEFT JOIN arcs ON src = id GROUP BY id),
triangles AS MATERIALIZED (
    WITH rising AS MATERIALIZED (
        SELECT src, dst FROM arcs JOIN degrees s ON s.id = src JOIN degrees d ON d.id = dst
        WHERE (s.degree, src) < (d.degree, dst)
    )
    SELECT ids[1] AS a, ids[2] AS b, ids[3] AS c FROM (
        SELECT list_sort([x.src, x.dst, y.dst]) AS ids
        FROM rising x JOIN rising y ON y.src = x.dst
        SEMI JOIN rising z ON z.src = x.src AND z.dst = y.dst
    )
),
corners AS (
    SELECT id, count(corner) AS triangles
    FROM vertices LEFT JOIN (SELECT unnest([a, b, c]) AS corner FROM triangles) ON corner = id
    GROUP BY id
),
{components_cte("components", "vertices", "arcs")},
{search_cte("from_first", "SELECT id, id FROM vertices ORDER BY id LIMIT 1")},
{search_cte("forest", "SELECT id, id FROM components WHERE id = component")}
"""


CLASSIFIED_LINES = r"""(
    SELECT * EXCLUDE (fields),
        CASE WHEN src IS NOT NULL AND dst IS NOT NULL THEN 'edge'
             WHEN starts_with(line, '#') OR list_max(fields) = '' THEN 'skipped'
             ELSE 'malformed' END AS kind
    FROM (
        SELECT *, regexp_split_to_array(line, '[ \t\n\v\f\r]+') AS fields,
            if(fields[1] SIMILAR TO '[+-]?[0-9]+', try_cast(fields[1] AS BIGINT), NULL) AS src,
            if(fields[2] SIMILAR TO '[+-]?[0-9]+', try_cast(fields[2] AS BIGINT), NULL) AS dst
        FROM edge_lines
    )
)"""

ADDED_EDGES = (
    "(FROM edge_events WHERE op = 'add' AND src IS NOT NULL AND dst IS NOT NULL)"
)

VALID_EVENTS = """(
    SELECT DISTINCT * FROM edge_events
    WHERE src IS NOT NULL AND dst IS NOT NULL AND event_time IS NOT NULL AND op IN ('add', 'remove')
)"""

LATEST_EVENTS = f"""(
    FROM {VALID_EVENTS}
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY event_time DESC, event_id DESC) = 1
)"""

MERGED_EDGES = f"""(
    SELECT src, dst, attr FROM people_edges ANTI JOIN {LATEST_EVENTS} USING (src, dst)
    UNION ALL SELECT src, dst, attr FROM {LATEST_EVENTS} WHERE op = 'add'
)"""

PEOPLE_CTES = graph_ctes("FROM people_edges", "SELECT id FROM people")
MESH_CTES = graph_ctes("FROM mesh_edges", "SELECT id FROM mesh_vertices")
PEERS_CTES = graph_ctes(
    f"SELECT src, dst, crawl_date FROM {CLASSIFIED_LINES} WHERE kind = 'edge'"
)

FROM_ROOTS_CTE = search_cte(
    "from_roots", "SELECT id, id FROM vertices SEMI JOIN search_roots ON root_id = id"
)
