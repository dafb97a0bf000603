"""Expected results of every built-in query on a dataset.

A query with reference SQL must match the DuckDB result. For every other query, the method of the
same name compares it with a brute-force result or checks its invariants and error bounds.
"""

import math
import statistics
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import cached_property
from itertools import pairwise

import duckdb
import numpy as np
import pyarrow as pa

from hopweave.operators.layout import STRATEGIES
from hopweave.queries import graph_sql
from hopweave.queries.catalog import get_reference_sql
from hopweave.queries.dataset import TABLES
from hopweave.queries.models import SCORING_STARTS
from tests import brute_force

# Statistical guarantees hold only for graphs with at least this many vertices.
MIN_SAMPLE_SIZE = 1_000


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Compare rows as multisets, tolerating rounding error in floating-point sums."""

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(x, y) -> bool:
        if isinstance(x, float) and isinstance(y, float):
            return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-15) or repr(x) == repr(y)
        return x == y

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def success_rate(outcomes: Iterable[bool]) -> float:
    outcomes = list(outcomes)
    return sum(outcomes) / len(outcomes) if outcomes else 1.0


def roc_auc(positives: Iterable[float], negatives: Iterable[float]) -> float:
    """Return the area under the ROC curve, giving tied scores half credit."""
    positives = list(positives)
    negatives = np.sort(list(negatives))
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / (2 * len(negatives))


def cut_share(
    neighbors: brute_force.Neighbors, rows: list[tuple], num_partitions: int, most: int
) -> float:
    """Validate per-vertex counts and partition sizes, then return the fraction of edges cut."""
    partition = {row[0]: row[1] for row in rows}
    cut = {
        v: sum(partition[u] != partition[v] for u in adjacent)
        for v, adjacent in neighbors.items()
    }
    assert_same_rows(
        rows,
        [(v, partition[v], len(adjacent), cut[v]) for v, adjacent in neighbors.items()],
    )
    assert all(
        p in range(num_partitions) and n <= most
        for p, n in Counter(partition.values()).items()
    )
    return sum(cut.values()) / max(sum(map(len, neighbors.values())), 1)


def assert_greedily_colored(
    neighbors: brute_force.Neighbors, rows: list[tuple]
) -> None:
    colors = {vertex: color for vertex, _, color in rows}
    assert_same_rows(
        [row[:2] for row in rows], [(v, len(neighbors[v])) for v in neighbors]
    )
    for vertex, adjacent in neighbors.items():
        assert colors[vertex] == min(
            set(range(len(adjacent) + 1)) - {colors[u] for u in adjacent}
        )


class Expectations:
    def __init__(self, data_dir: str):
        self._connection = duckdb.connect()
        for name in TABLES:
            self._connection.sql(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )

    def check(self, name: str, result: pa.Table) -> None:
        statement = get_reference_sql(name)
        if statement is None:
            getattr(self, name)(as_tuples(result))
            return
        expected = pa.table(self._connection.sql(statement))
        assert [
            (f.name, f.type) for f in result.schema if not pa.types.is_list(f.type)
        ] == [(f.name, f.type) for f in expected.schema if not pa.types.is_list(f.type)]
        assert_same_rows(as_tuples(result), as_tuples(expected))

    def rows(self, statement: str) -> list[tuple]:
        return self._connection.sql(statement).fetchall()

    def _neighbors(self, ctes: str) -> brute_force.Neighbors:
        ids = [row[0] for row in self.rows(f"{ctes} FROM vertices")]
        return brute_force.build_neighbors(self.rows(f"{ctes} FROM edges"), ids)

    @cached_property
    def people(self) -> brute_force.Neighbors:
        return self._neighbors(graph_sql.PEOPLE_CTES)

    @cached_property
    def mesh(self) -> brute_force.Neighbors:
        return self._neighbors(graph_sql.MESH_CTES)

    @cached_property
    def peers(self) -> brute_force.Neighbors:
        return self._neighbors(graph_sql.PEERS_CTES)

    @cached_property
    def peer_edges(self) -> list[tuple]:
        return self.rows(f"{graph_sql.PEERS_CTES} SELECT src, dst FROM edges")

    @cached_property
    def mesh_levels(self) -> dict[int, Counter]:
        return {
            v: Counter(brute_force.distances(self.mesh, [v]).values())
            for v in self.mesh
        }

    def partition_edges_2d(self, rows):
        assert_same_rows([row[:3] for row in rows], self.rows("FROM people_edges"))
        groups = {
            pair for s, d, _, cell in rows for pair in ((s, cell // 4), (d, cell % 4))
        }
        assert len(groups) == len(dict(groups))
        sizes = Counter(group for _, group in groups)
        assert set(sizes) <= set(range(4))
        if len(groups) >= MIN_SAMPLE_SIZE:
            assert all(0.15 <= sizes[group] / len(groups) <= 0.35 for group in range(4))

    def partition_edges_random(self, rows):
        assert_same_rows([row[:3] for row in rows], self.rows("FROM people_edges"))
        assignments = {((src, dst), bucket) for src, dst, _, bucket in rows}
        assert len(assignments) == len(dict(assignments))
        sizes = Counter(bucket for _, bucket in assignments)
        assert set(sizes) <= set(range(16))
        if len(assignments) >= 10 * MIN_SAMPLE_SIZE:
            assert all(
                0.05 <= sizes[bucket] / len(assignments) <= 0.075
                for bucket in range(16)
            )

    def vertex_cut_costs(self, rows):
        edges = self.rows("FROM people_edges")
        num_endpoints = len(brute_force.build_neighbors(edges))
        assert sorted(row[0] for row in rows) == (sorted(STRATEGIES) if edges else [])
        for (
            strategy,
            num_partitions,
            max_edges,
            num_vertices,
            num_replicas,
            max_replicas,
        ) in rows:
            assert num_partitions == 16 and len(edges) / 16 <= max_edges <= len(edges)
            assert (
                num_endpoints
                == num_vertices
                <= num_replicas
                <= num_vertices * max_replicas
            )
            assert max_replicas <= (7 if strategy == "grid" else 16)

    def balanced_graph_cut(self, rows):
        cut_ratio = cut_share(self.mesh, rows, 16, most=-(-11 * len(self.mesh) // 160))
        assert cut_ratio <= 0.3 or len(rows) < MIN_SAMPLE_SIZE

    def graph_coloring(self, rows):
        assert_greedily_colored(self.people, rows)

    def topological_layers(self, rows):
        assert_same_rows(rows, brute_force.layers(self.peer_edges))

    def backbone_depths(self, rows):
        backbone = brute_force.spanning_forest(self.rows("FROM mesh_edges"))
        assert_same_rows(
            rows, brute_force.search_trees(brute_force.build_neighbors(backbone))
        )

    def backbone_landmark_distances(self, rows):
        tree = brute_force.build_neighbors(
            brute_force.spanning_forest(self.rows("FROM mesh_edges"))
        )
        roots = sorted(tree, key=lambda vertex: (-len(tree[vertex]), vertex))[:8]
        distances = {root: brute_force.distances(tree, [root]) for root in roots}
        assert_same_rows(
            rows,
            [(root, *entry) for root in roots for entry in distances[root].items()],
        )

    def backbone_catchments(self, rows):
        tree = brute_force.build_neighbors(
            brute_force.spanning_forest(self.rows("FROM mesh_edges"))
        )
        roots = sorted(tree, key=lambda vertex: (-len(tree[vertex]), vertex))[:8]
        distances = {root: brute_force.distances(tree, [root]) for root in roots}

        def find_nearest_root(vertex: int) -> tuple:
            candidates = [
                (dist[vertex], root)
                for root, dist in distances.items()
                if vertex in dist
            ]
            return min((c for c in candidates if c[0] <= 60), default=(None, None))[
                ::-1
            ]

        assert_same_rows(
            rows, [(vertex, *find_nearest_root(vertex)) for vertex in tree]
        )

    def cheapest_root(self, rows):
        edges = self.rows("SELECT src, dst, attr FROM people_edges")
        roots = [root for (root,) in self.rows("SELECT root_id FROM search_roots")]
        assert_same_rows(rows, brute_force.cheapest_roots(edges, self.people, roots))

    def core_numbers(self, rows):
        assert_same_rows(rows, brute_force.core_numbers(self.peers).items())

    def maximal_cliques(self, rows):
        cliques = brute_force.maximal_cliques(self.people)
        assert_same_rows(rows, [(list(clique), len(clique)) for clique in cliques])

    def farthest_first_centers(self, rows):
        assert_same_rows(rows, brute_force.farthest_first(self.mesh, 4))

    def earliest_arrival(self, rows):
        add_events_sql = (
            "SELECT src, dst, epoch_us(event_time) FROM edge_events WHERE op = 'add'"
        )
        contacts = [
            contact for contact in self.rows(add_events_sql) if None not in contact
        ]
        roots = self.rows("SELECT DISTINCT root_id FROM search_roots")
        arrivals = {
            root: brute_force.earliest_arrivals(contacts, root) for (root,) in roots
        }
        assert_same_rows(
            rows,
            [(root, *entry) for root in arrivals for entry in arrivals[root].items()],
        )

    def truss_edges(self, rows):
        assert_same_rows(rows, brute_force.truss(self.people, 4))

    def bridge_edges(self, rows):
        assert_same_rows(rows, brute_force.bridges(self.mesh))

    def minimum_spanning_forest(self, rows):
        assert_same_rows(
            rows, brute_force.spanning_forest(self.rows("FROM mesh_edges"))
        )

    def root_betweenness(self, rows):
        roots = {row[0] for row in self.rows("FROM search_roots")} & self.people.keys()
        assert_same_rows(rows, brute_force.betweenness(self.people, roots).items())

    def strongly_connected_components(self, rows):
        component = brute_force.strong_components(self.peer_edges)
        sizes = Counter(component.values())
        assert_same_rows(
            rows, [(vertex, label, sizes[label]) for vertex, label in component.items()]
        )

    def bow_tie_regions(self, rows):
        component = brute_force.strong_components(self.peer_edges)
        sizes = Counter(component.values())
        largest = min(sizes, key=lambda label: (-sizes[label], label), default=None)
        core = [vertex for vertex, label in component.items() if label == largest]
        regions = dict.fromkeys(self.peers, ("apart", None))
        regions |= dict.fromkeys(
            brute_force.distances(self.peers, core), ("attached", None)
        )
        for region, edges in (
            ("out", self.peer_edges),
            ("in", [e[::-1] for e in self.peer_edges]),
        ):
            distances = brute_force.distances(
                brute_force.build_neighbors(edges, directed=True), core
            )
            regions |= {
                v: (region if hops else "core", hops) for v, hops in distances.items()
            }
        assert_same_rows(
            rows, [(vertex, *assignment) for vertex, assignment in regions.items()]
        )

    def component_diameter_bounds(self, rows):
        component = brute_force.components(self.mesh)
        members = defaultdict(list)
        for vertex, label in component.items():
            members[label].append(vertex)
        assert_same_rows([row[:2] for row in rows], Counter(component.values()).items())
        for label, size, a, b, lower, upper in rows:
            diameter = max(max(self.mesh_levels[vertex]) for vertex in members[label])
            assert a <= b and component[a] == label
            assert brute_force.distances(self.mesh, [a])[b] == lower
            assert lower <= diameter <= upper <= 2 * lower
            if sum(len(self.mesh[vertex]) for vertex in members[label]) == 2 * (
                size - 1
            ):
                assert lower == diameter

    def modularity_communities(self, rows):
        community = dict(rows)
        intra_community = {
            v: {u for u in self.mesh[v] if community[u] == community[v]}
            for v in self.mesh
        }
        assert_same_rows(rows, brute_force.components(intra_community).items())
        if len(rows) >= MIN_SAMPLE_SIZE:
            assert brute_force.modularity(self.mesh, community) >= 0.8

    def approx_triangle_count(self, rows):
        [(estimate,)] = rows
        exact = len(brute_force.triangles(self.people))
        assert abs(estimate - exact) <= 0.05 * exact

    def approx_hop_plot(self, rows):
        distance_counts = Counter()
        for vertex in self.peers:
            distance_counts.update(brute_force.distances(self.peers, [vertex]).values())
        hops, pairs, diameter_flags = zip(*sorted(rows))
        assert hops == tuple(range(1, 11)) and list(pairs) == sorted(pairs)
        for max_hops, estimate in zip(hops, pairs):
            exact = sum(distance_counts[hop] for hop in range(max_hops + 1))
            assert abs(estimate - exact) <= 0.15 * exact
        effective_diameter = next(
            hop for hop, count in zip(hops, pairs) if count >= 0.9 * pairs[-1]
        )
        assert diameter_flags == tuple(hop == effective_diameter for hop in hops)

    def approx_two_hop_reach(self, rows):
        graph = self.people
        assert_same_rows([row[:2] for row in rows], [(v, len(graph[v])) for v in graph])
        assert all(
            reach >= degree and bool(reach) == bool(degree) for _, degree, reach in rows
        )
        exact = {
            v: len(graph[v].union(*(graph[u] for u in graph[v])) - {v}) for v in graph
        }
        assert (
            success_rate(
                abs(n - exact[v]) <= max(2, 0.1 * exact[v]) for v, _, n in rows
            )
            >= 0.95
        )

    def approx_harmonic_centrality(self, rows):
        exact = {
            vertex: sum(count / hops for hops, count in levels.items() if hops)
            for vertex, levels in self.mesh_levels.items()
        }
        assert_same_rows(
            [(v, x > 0) for v, x in rows], [(v, x > 0) for v, x in exact.items()]
        )
        assert (
            success_rate(abs(x - exact[v]) <= 0.15 * exact[v] for v, x in rows) >= 0.95
        )

    def approx_pair_distances(self, rows):
        requests = {row[0]: row[1:3] for row in self.rows("FROM pair_requests")}
        assert sorted(row[0] for row in rows) == sorted(requests)
        errors, hops_by_pair = [], {}
        for request_id, connected, hops in rows:
            src, dst = requests[request_id]
            exact = brute_force.distances(self.people, {src} & self.people.keys()).get(
                dst
            )
            assert connected == (exact is not None) == (hops is not None)
            assert hops_by_pair.setdefault(frozenset((src, dst)), hops) == hops
            if connected:
                assert hops >= exact and (hops == 0) == (src == dst)
                errors.append(hops - exact)
        assert success_rate(error <= 2 for error in errors) >= 0.9

    def random_walks(self, rows):
        neighbors = {
            vertex: sorted(adjacent)
            for vertex, adjacent in self.people.items()
            if adjacent
        }
        assert_same_rows(
            [row[:2] for row in rows], [(v, n) for v in neighbors for n in (1, 2)]
        )
        transitions_by_degree = defaultdict(Counter)
        for vertex, _, path in rows:
            assert len(path) == 9 and path[0] == vertex
            for src, dst in pairwise(path):
                transitions_by_degree[len(neighbors[src])][
                    neighbors[src].index(dst)
                ] += 1
        for degree, counts in transitions_by_degree.items():
            if counts.total() >= 5 * MIN_SAMPLE_SIZE:
                frequencies = [counts[rank] / counts.total() for rank in range(degree)]
                assert all(
                    abs(observed - 1 / degree) <= 0.03 for observed in frequencies
                )

    def link_prediction(self, rows):
        scoring_sql = f"FROM pair_requests WHERE requested_at >= '{SCORING_STARTS}'"
        labels = dict(self.rows(f"SELECT request_id, accepted {scoring_sql}"))
        assert sorted(request_id for request_id, _ in rows) == sorted(labels)
        assert all(0 <= probability <= 1 for _, probability in rows)
        rejected, accepted = (
            [p for r, p in rows if labels[r] == outcome] for outcome in (0, 1)
        )
        if len(rejected) + len(accepted) >= 300:
            assert roc_auc(accepted, rejected) >= 0.75

    def age_inference(self, rows):
        expected_ages = self.rows(
            "SELECT id, if(age BETWEEN 1 AND 120, age, NULL) FROM people"
        )
        assert_same_rows([row[:2] for row in rows], expected_ages)
        assert all(1 <= predicted <= 120 for *_, predicted in rows)
        labelled = [(age, predicted) for _, age, predicted in rows if age]
        if len(labelled) >= MIN_SAMPLE_SIZE:
            median = statistics.median(age for age, _ in labelled)
            error = sum(abs(age - predicted) for age, predicted in labelled)
            assert error <= 0.8 * sum(abs(age - median) for age, _ in labelled)

    def vertex_roles(self, rows):
        degrees_sql = get_reference_sql("vertex_degrees")
        triangles_sql = get_reference_sql("triangles_per_vertex")
        counts_sql = f"FROM ({degrees_sql}) JOIN ({triangles_sql}) USING (id)"
        expected = self.rows(
            f"SELECT id, in_degree, out_degree, triangles {counts_sql}"
        )
        assert_same_rows([row[:4] for row in rows], expected)
        assert len({row[1:] for row in rows}) == len({row[1:4] for row in rows})
        assert {row[4] for row in rows} <= set(range(5))
        if not rows:
            return
        points = np.log1p([row[1:4] for row in rows])
        _, roles = np.unique([row[4] for row in rows], return_inverse=True)
        centroids = np.array(
            [points[roles == role].mean(axis=0) for role in range(roles.max() + 1)]
        )
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assigned_sq_distances = sq_distances[np.arange(len(rows)), roles]
        assert success_rate(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.95
        if len(rows) >= MIN_SAMPLE_SIZE / 2:
            assert (
                assigned_sq_distances.sum()
                <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
            )

    def vertex_embeddings(self, rows):
        assert sorted(v for v, _ in rows) == sorted(
            v for v in self.mesh if self.mesh[v]
        )
        assert all(len(x) == 16 and math.isclose(math.hypot(*x), 1) for _, x in rows)
        if len(rows) >= MIN_SAMPLE_SIZE:
            vectors = {vertex: np.array(values) for vertex, values in rows}
            edge_scores = [
                vectors[v] @ vectors[u] for v in vectors for u in self.mesh[v]
            ]
            shuffled = np.random.default_rng(0).permutation(list(vectors))
            random_pair_scores = [
                vectors[v] @ vectors[u] for v, u in pairwise(shuffled)
            ]
            assert roc_auc(edge_scores, random_pair_scores) >= 0.9
