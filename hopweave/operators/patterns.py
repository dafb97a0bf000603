"""Match small subgraph patterns, such as cycles, over distinct vertices.

Joining the pattern's edges sequentially would pair every incoming edge of a hub with every outgoing
edge. Instead, each match is rooted at its highest-degree vertex and expanded only to lower-degree
vertices (Chiba and Nishizeki, 1985). The resulting branches are joined on their shared vertices.

The root can bind to any pattern variable. A vertex-transitive pattern, such as a cycle, is expanded
from one variable only, and its automorphisms are then applied to generate the remaining matches.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import Expression
from hopweave.graph import Graph, aggregate_links
from hopweave.plans.checkpoints import Checkpoint, materialize
from hopweave.plans.iteration import union_all
from hopweave.plans.skew import (
    CountedHotKeys,
    HotKeys,
    skew_join,
    join_endpoints,
    lookup_repeats,
    materialize_for_broadcast,
)

PatternEdge = tuple[str, str]


def match_pattern(
    graph: Graph,
    required: Sequence[PatternEdge],
    forbidden: Sequence[PatternEdge] = (),
    vertex_conditions: Mapping[str, Expression] | None = None,
    edge_condition: Expression = "true",
) -> DataFrame:
    """Return one row per binding of pattern variables to distinct ids, with a column per variable.

    Each ``required`` pair of variables needs an edge from the first to the second that satisfies
    ``edge_condition``, and the pairs must form a connected pattern. A ``forbidden`` pair must have
    no edge at all in that direction. ``vertex_conditions`` filter variables by vertex attributes.
    """
    names = list(dict.fromkeys(name for edge in required for name in edge))
    conditions = dict(vertex_conditions or {})
    if not names or any(src == dst for src, dst in (*required, *forbidden)):
        raise ValueError("a pattern needs edges, each between two different names")
    if unknown := {*conditions, *(name for edge in forbidden for name in edge)} - set(
        names
    ):
        raise ValueError(f"no required edge has the names {sorted(unknown)}")

    edges = graph.edges.filter(edge_condition).filter("src <> dst").select("src", "dst")
    distinct_edges = Checkpoint(edges.distinct(), ends="2 * count(*)")
    degrees = materialize_for_broadcast(
        Graph.from_edges(distinct_edges.rows).ends.groupBy("id").count()
    )
    hubs = CountedHotKeys(distinct_edges.rows, "src", "dst", counts=degrees)
    edges_with_degrees = _with_endpoint_degrees(distinct_edges.rows, degrees, hubs)
    tables = {
        edge: edges_with_degrees.toDF(*edge, *(f"{name}_degree" for name in edge))
        for edge in required
    }
    candidates = {
        name: _filter_candidate_vertices(graph, condition, degrees)
        for name, condition in conditions.items()
    }

    # Matches generated by automorphisms can only be filtered at the end. That is worthwhile for a
    # single condition that an average match satisfies under some automorphism; more selective
    # conditions are better pushed down to the edges.
    can_defer_filter = len(candidates) < 2 and all(
        ids.metrics["ends"] * len(names) > distinct_edges.metrics["ends"]
        for ids in candidates.values()
    )
    if can_defer_filter and (automorphisms := _find_automorphisms(names, required)):
        base_matches = _join_all(_branches(names[0], tables, hubs))
        permuted_columns = F.stack(
            F.lit(len(automorphisms)),
            *(mapping[name] for mapping in automorphisms for name in names),
        )
        matches = _filter_by_candidates(
            base_matches.select(permuted_columns.alias(*names)), candidates, hubs
        )
    else:
        tables = {
            edge: _filter_by_candidates(table, candidates, hubs)
            for edge, table in tables.items()
        }
        matches = union_all(
            [_join_all(_branches(root, tables, hubs)) for root in names]
        )
    matches = matches.filter(
        " AND ".join(f"{x} <> {y}" for x, y in combinations(names, 2))
    )
    return _exclude_forbidden_edges(matches, graph.edges, forbidden).select(*names)


def _filter_candidate_vertices(
    graph: Graph, condition: Expression, degrees: DataFrame
) -> Checkpoint:
    """Checkpoint the ``degrees`` of vertices matching ``condition``, with their sum as ``ends``."""
    candidate_degrees = degrees.join(
        graph.vertices.filter(condition).select("id"), "id", "left_semi"
    )
    return Checkpoint(candidate_degrees, ends="nvl(sum(count), 0)")


def _filter_by_candidates(
    rows: DataFrame, candidates: Mapping[str, Checkpoint], hubs: HotKeys
) -> DataFrame:
    """Keep the rows in which each constrained variable is bound to one of its ``candidates``."""
    for name, ids in candidates.items():
        if name in rows.columns:
            rows = skew_join(
                rows, ids.rows.select("id").toDF(name), name, "left_semi", hot=hubs
            )
    return rows


def _find_automorphisms(
    names: Sequence[str], required: Sequence[PatternEdge]
) -> list[dict[str, str]]:
    """For each variable, find an automorphism of ``required`` that maps it to the first variable.

    Return an empty list if any variable has none.
    """
    edges = set(map(tuple, required))

    def extend_mapping(mapping: dict[str, str]) -> Iterator[dict[str, str]]:
        if any(
            (mapping[src], mapping[dst]) not in edges
            for src, dst in edges
            if src in mapping and dst in mapping
        ):
            return
        if not (unmapped := [name for name in names if name not in mapping]):
            yield mapping
        for target in (name for name in names if name not in mapping.values()):
            yield from extend_mapping(mapping | {unmapped[0]: target})

    automorphisms = []
    for name in names:
        if (mapping := next(extend_mapping({name: names[0]}), None)) is None:
            return []
        automorphisms.append(mapping)
    return automorphisms


def _exclude_forbidden_edges(
    rows: DataFrame, edges: DataFrame, pairs: Sequence[PatternEdge]
) -> DataFrame:
    """Drop rows with an edge along any of ``pairs``; a pair and its reverse share one anti join."""
    remaining_pairs = list(dict.fromkeys(map(tuple, pairs)))
    while remaining_pairs:
        pair = remaining_pairs.pop()
        rows = materialize(rows)
        if pair[::-1] in remaining_pairs:
            remaining_pairs.remove(pair[::-1])
            rows = rows.withColumns(
                {"_low": F.least(*pair), "_high": F.greatest(*pair)}
            )
            pair = ("_low", "_high")
            existing_edges = aggregate_links(edges)
        else:
            existing_edges = edges.select("src", "dst").distinct()
        rows = lookup_repeats(rows, existing_edges.toDF(*pair), pair, "left_anti")
    return rows


def _with_endpoint_degrees(
    edges: DataFrame, degrees: DataFrame, hubs: HotKeys
) -> DataFrame:
    """Add each endpoint's degree to the edges. Vertices are ranked by degree, then by id."""
    edges_with_degrees = join_endpoints(edges, degrees, hot=hubs)
    return materialize(
        edges_with_degrees.select("src", "dst", "src_count", "dst_count")
    )


def _branches(
    top: str, tables: Mapping[PatternEdge, DataFrame], hubs: HotKeys
) -> list[DataFrame]:
    """Return each pattern edge's candidate endpoints per binding of the root variable ``top``.

    Edges are expanded breadth-first, from the endpoint nearer the root. An edge incident to the
    root is omitted if a branch that extends it already implies it.
    """
    remaining_tables = dict(tables)
    queue = [top]
    candidates = {}
    branches = {}
    root_edges = {}
    for current in queue:
        for edge in [edge for edge in remaining_tables if current in edge]:
            neighbor = edge[edge[0] == current]
            if current == top:
                expanded = remaining_tables.pop(edge).withColumn(
                    "ceiling", F.col(f"{top}_degree")
                )
                root_edges.setdefault(neighbor, edge)
            else:
                expanded = skew_join(
                    remaining_tables.pop(edge),
                    candidates[current],
                    current,
                    "inner",
                    hot=hubs,
                )
                branches.pop(root_edges.get(current), None)
            tie_breaker = f"{neighbor}_degree = ceiling AND {neighbor} < {top}"
            expanded = expanded.filter(f"{neighbor}_degree < ceiling OR {tie_breaker}")
            branches[edge] = expanded.select(*dict.fromkeys([top, current, neighbor]))
            if neighbor not in queue:
                queue.append(neighbor)
                reached = expanded.select(top, "ceiling", neighbor)
                # The edges are distinct, so only multi-hop branches need deduplication.
                candidates[neighbor] = reached if current == top else reached.distinct()
    if remaining_tables:
        raise ValueError("the required edges must be connected")
    return list(branches.values())


def _join_all(branches: list[DataFrame]) -> DataFrame:
    """Join all branches, greedily picking the one that shares the most columns with the result."""
    joined = branches.pop()
    while branches:
        branches.sort(key=lambda branch: len(set(branch.columns) & set(joined.columns)))
        branch = branches.pop()
        join_keys = [name for name in branch.columns if name in joined.columns]
        joined = lookup_repeats(materialize(joined), branch, join_keys, "inner")
    return joined
