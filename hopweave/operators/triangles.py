"""Triangles: sets of three mutual neighbours.

Every link is pointed at its better-connected end. A vertex is then left with at most sqrt(2 * E)
outgoing links (a hub with almost none), so they fit in one array, and each triangle is found
exactly once by intersecting two such arrays. Pairs of neighbours are never listed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import exprs
from hopweave.graph import Graph, SimpleGraph
from hopweave.plans.checkpoints import materialize
from hopweave.plans.skew import skew_join, materialize_for_broadcast

# Vertices with up to this many neighbours are ordered by id alone. Their arrays are short anyway,
# and the degrees of the others make a far smaller table to join.
_LOW_DEGREE = 32

TRIANGLE_SHAPES = (
    "cycle",
    "transitive",
    "fan_out",
    "fan_in",
    "relay",
    "two_mutual",
    "all_mutual",
)


def list_triangles(simple: SimpleGraph, side: str | None = None) -> DataFrame:
    """Every triangle once, as ``u``, ``v`` and ``w``, where ``u`` is its least-connected corner.

    If ``side`` names a column of the links, its three values are added as ``uv``, ``uw``, ``vw``.
    """
    closed = _wedge_lists(simple, side).selectExpr(
        "*", "explode(array_intersect(u_next, v_next)) AS w"
    )
    sides = (
        "uv",
        "element_at(u_sides, int(array_position(u_next, w))) AS uw",
        "element_at(v_sides, int(array_position(v_next, w))) AS vw",
    )
    return closed.selectExpr("u", "v", "w", *(sides if side else ()), *simple.scope)


def count_triangles(simple: SimpleGraph) -> DataFrame:
    """One row with the number of ``triangles``."""
    return list_triangles(simple).selectExpr("count(*) AS triangles")


def triangles_per_vertex(graph: Graph) -> DataFrame:
    """Every vertex's ``id`` and the number of ``triangles`` that contain it, 0 included."""
    corners = list_triangles(graph.simple).selectExpr(
        "explode(array(u, v, w)) AS id", "1 AS n"
    )
    everyone = (
        graph.simple.degrees.select("id")
        .union(graph.possible_loners)
        .selectExpr("id", "0")
    )
    return corners.union(everyone).groupBy("id").agg(F.expr("sum(n) AS triangles"))


def local_clustering(simple: SimpleGraph) -> DataFrame:
    """Per vertex with a neighbour: ``degree``, ``triangles``, ``wedges`` and ``clustering``.

    A wedge is a pair of neighbours; clustering is the share of them that are linked, or 0.
    """
    corners = list_triangles(simple).selectExpr("explode(array(u, v, w))", "NULL")
    return (
        simple.degrees.union(corners)
        .groupBy("id")
        .agg(*exprs("max(degree) AS degree", "count_if(degree IS NULL) AS triangles"))
        .selectExpr("*", "CAST(degree AS decimal(19)) * (degree - 1) / 2 AS wedges")
        .selectExpr("*", "nvl(try_divide(double(triangles), wedges), 0) AS clustering")
    )


def clustering_by_degree(simple: SimpleGraph) -> DataFrame:
    """Transitivity and mean local clustering per band of degrees between powers of two."""
    return (
        local_clustering(simple)
        .filter("degree >= 2")
        .groupBy(F.expr("shiftleft(1L, length(bin(degree)) - 1) AS min_degree"))
        .agg(
            *exprs(
                "count(*) AS vertices",
                "bigint(sum(wedges)) AS wedges",
                "sum(triangles) AS closed",
                "sum(triangles) / double(sum(wedges)) AS transitivity",
                "avg(clustering) AS mean_clustering",
            )
        )
    )


def with_multiplicity(edges: DataFrame, scope: Sequence[str] = ()) -> SimpleGraph:
    """The links with ``copies``, their number of edges in either direction."""
    return SimpleGraph.from_edges(edges, "count(*) AS copies", scope=scope)


def neighbor_list_counts(multi: SimpleGraph) -> DataFrame:
    """Count triangles as a walk over neighbour lists does when the lists keep repeated entries.

    Such a walk takes two entries of a vertex's list and counts a hit if they are linked, so a
    corner whose sides have x and y ``copies`` (see :func:`with_multiplicity`) gives 2xy hits.
    Returns the hits as ``raw_count``, a sixth of them as ``list_triangles``, and the true number
    of ``triangles``. The two agree unless there are parallel or opposite edges.
    """
    hits = "nvl(sum(2 * (uv * uw + uv * vw + uw * vw)), 0)"
    return (
        list_triangles(multi, "copies")
        .groupBy(*multi.scope)
        .agg(*exprs(f"{hits} AS raw_count", "count(*) AS triangles"))
        .selectExpr("*", "raw_count DIV 6 AS list_triangles")
    )


def triangle_min_strengths(edges: DataFrame, strength: str = "attr") -> DataFrame:
    """Every triangle as ``a < b < c`` with the strength of its ``weakest`` side.

    A side is as strong as its strongest edge. One without any value makes ``weakest`` null.
    """
    simple = SimpleGraph.from_edges(edges, f"max({strength}) AS strength")
    return list_triangles(simple, "strength").selectExpr(
        "least(u, v, w) AS a",
        "greatest(least(u, v), least(u, w), least(v, w)) AS b",
        "greatest(u, v, w) AS c",
        "if(uv IS NULL OR uw IS NULL OR vw IS NULL, NULL, least(uv, uw, vw)) AS weakest",
    )


def link_overlap(simple: SimpleGraph) -> DataFrame:
    """Per link: the ``common`` neighbours of its ends and the ``jaccard`` index of their sets."""
    sides = list_triangles(simple).selectExpr("stack(3, u, v, u, w, v, w) AS (x, y)")
    shared = sides.selectExpr(
        "least(x, y) AS a", "greatest(x, y) AS b", "1 AS n", "0L AS degrees"
    )
    links = simple.with_ends(simple.degrees).selectExpr(
        "a", "b", "0", "a_degree + b_degree"
    )
    return (
        shared.union(links)
        .groupBy("a", "b")
        .agg(*exprs("sum(n) AS common", "sum(n) / (sum(degrees) - sum(n)) AS jaccard"))
    )


def directed_census(edges: DataFrame) -> DataFrame:
    """The number of ``triangles`` of each ``shape`` in :data:`TRIANGLE_SHAPES`, 0 included."""
    # A side's flow is 1 towards its larger id, -1 towards its smaller id and 0 if it is mutual.
    simple = SimpleGraph.from_edges(
        edges, "max(int(src < dst)) - max(int(src > dst)) AS flow"
    )
    around = list_triangles(simple, "flow").selectExpr(
        "if(u < v, uv, -uv) AS x", "if(v < w, vw, -vw) AS y", "if(w < u, uw, -uw) AS z"
    )
    net_out_of_third_vertex = (
        "CASE 0 WHEN x THEN z - y WHEN y THEN x - z ELSE y - x END"
    )
    shape = f"""
        CASE abs(x) + abs(y) + abs(z)
            WHEN 3 THEN if(abs(x + y + z) = 3, 'cycle', 'transitive')
            WHEN 2 THEN decode({net_out_of_third_vertex}, 2, 'fan_out', -2, 'fan_in', 'relay')
            WHEN 1 THEN 'two_mutual'
            ELSE 'all_mutual'
        END"""
    shapes = edges.sparkSession.range(1).select(
        F.explode(F.lit(list(TRIANGLE_SHAPES))), F.lit(0)
    )
    return (
        around.selectExpr(f"{shape} AS shape", "1 AS n")
        .union(shapes)
        .groupBy("shape")
        .agg(F.expr("sum(n) AS triangles"))
    )


def daily_triangle_growth(edges: DataFrame, dated_edges: DataFrame) -> DataFrame:
    """Per ``day`` on which ``dated_edges (src, dst, day)`` add a link to ``edges``.

    Gives the day's ``new_links`` and ``new_triangles`` and the ``total_triangles`` by its end.
    """
    # Days are numbered, and the stored edges get a number before that of any date.
    outset = -(2**31)
    dated = dated_edges.selectExpr("src", "dst", "unix_date(day) AS day")
    stored = edges.select("src", "dst", F.lit(outset))
    simple = SimpleGraph.from_edges(dated.union(stored), "min(day) AS day")
    closings = list_triangles(simple, "day").selectExpr("greatest(uv, uw, vw)", "false")
    return (
        simple.links.selectExpr("day", "true AS is_link")
        .union(closings)
        .groupBy("day")
        .agg(
            *exprs(
                "count_if(is_link) AS new_links",
                "count_if(NOT is_link) AS new_triangles",
            )
        )
        # The window holds one row per calendar day.
        .selectExpr("*", "sum(new_triangles) OVER (ORDER BY day) AS total_triangles")
        .filter(f"day > {outset}")
        .withColumn("day", F.date_from_unix_date("day"))
    )


def _wedge_lists(simple: SimpleGraph, side: str | None) -> DataFrame:
    """Per link ``u -> v``: the targets of ``u`` that rank after ``v``, and those of ``v``."""
    scope = simple.scope
    lists = _outgoing_lists(simple, side)
    rest = "slice({}, position + 2, size(targets))".format
    u_sides = ("sides[position] AS uv", f"{rest('sides')} AS u_sides") if side else ()
    v_sides = ("sides AS v_sides",) if side else ()
    from_u = (
        lists.selectExpr("*", "posexplode(targets) AS (position, v)")
        .filter("position < size(targets) - 1")
        .selectExpr("u", "v", f"{rest('targets')} AS u_next", *u_sides, *scope)
    )
    from_v = lists.selectExpr("u AS v", "targets AS v_next", *v_sides, *scope)
    # An outer join can broadcast only the lists, never their much larger exploded form.
    return skew_join(from_u, from_v, "v", scope=scope, hot=simple.hubs, spread_by=["u"])


def _outgoing_lists(simple: SimpleGraph, side: str | None) -> DataFrame:
    """Per vertex ``u``: its higher-ranked neighbours in order of rank, and the sides to them."""
    busy = materialize_for_broadcast(simple.degrees.filter(f"degree > {_LOW_DEGREE}"))
    value = f", {side} AS side" if side else ""
    a, b = (
        f"struct(nvl({end}_degree, 0) AS degree, {end} AS id{value})" for end in "ab"
    )
    pointed = simple.with_ends(busy).selectExpr(
        f"least({a}, {b}).id AS u", f"greatest({a}, {b}) AS target", *simple.scope
    )
    lists = pointed.groupBy("u", *simple.scope).agg(
        F.expr("sort_array(collect_list(target)) AS t")
    )
    sides = ("t.side AS sides",) if side else ()
    return materialize(lists.selectExpr("u", "t.id AS targets", *sides, *simple.scope))
