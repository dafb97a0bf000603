"""Single-machine reference implementations of graph algorithms, used to verify Spark results."""

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable
from graphlib import TopologicalSorter

Neighbors = dict[int, set[int]]


def build_neighbors(
    edges: Iterable[tuple], ids: Iterable[int] = (), directed=False
) -> Neighbors:
    neighbors = {vertex: set() for vertex in ids}
    for src, dst, *_ in edges:
        neighbors.setdefault(src, set()).update({dst} - {src})
        neighbors.setdefault(dst, set()).update(() if directed else {src} - {dst})
    return neighbors


def distances(neighbors: Neighbors, roots: Iterable[int]) -> dict[int, int]:
    """Return hop distances from the nearest root, in breadth-first order."""
    dist = dict.fromkeys(roots, 0)
    queue = list(dist)
    for vertex in queue:
        for neighbor in neighbors[vertex]:
            if neighbor not in dist:
                dist[neighbor] = dist[vertex] + 1
                queue.append(neighbor)
    return dist


def components(neighbors: Neighbors) -> dict[int, int]:
    labels = {}
    for vertex in sorted(neighbors):
        if vertex not in labels:
            labels |= dict.fromkeys(distances(neighbors, [vertex]), vertex)
    return labels


def strong_components(edges: list[tuple]) -> dict[int, int]:
    """Label strongly connected components by intersecting forward and backward reachability."""
    forward = build_neighbors(edges, directed=True)
    backward = build_neighbors([(dst, src) for src, dst, *_ in edges], directed=True)
    labels = {}
    for vertex in sorted(forward):
        if not forward[vertex] or not backward[vertex]:
            labels.setdefault(vertex, vertex)
            continue
        for member in (
            distances(forward, [vertex]).keys() & distances(backward, [vertex]).keys()
        ):
            labels[member], forward[member], backward[member] = vertex, set(), set()
    return labels


def triangles(neighbors: Neighbors) -> list[tuple[int, int, int]]:
    return [
        (a, b, c)
        for a in neighbors
        for b in neighbors[a]
        for c in neighbors[a] & neighbors[b]
        if a < b < c
    ]


def core_numbers(neighbors: Neighbors) -> dict[int, int]:
    remaining = {vertex: set(adjacent) for vertex, adjacent in neighbors.items()}
    core, k = {}, 0
    while remaining:
        to_remove = [
            vertex for vertex, adjacent in remaining.items() if len(adjacent) <= k
        ]
        for vertex in to_remove:
            core[vertex] = k
            for neighbor in remaining.pop(vertex):
                remaining[neighbor].discard(vertex)
        k += not to_remove
    return core


def truss(neighbors: Neighbors, k: int) -> list[tuple[int, int, int]]:
    while True:
        links = [(a, b) for a in neighbors for b in neighbors[a] if a < b]
        links_with_support = [
            (a, b, len(neighbors[a] & neighbors[b])) for a, b in links
        ]
        retained_links = [link for link in links_with_support if link[2] >= k - 2]
        if len(retained_links) == len(links):
            return retained_links
        neighbors = build_neighbors(retained_links)


def bridges(neighbors: Neighbors) -> list[tuple[int, int, int]]:
    rows = []
    for a, b in [(a, b) for a in neighbors for b in neighbors[a] if a < b]:
        if neighbors[a] & neighbors[b]:
            continue
        without_link = neighbors | {a: neighbors[a] - {b}, b: neighbors[b] - {a}}
        reachable = distances(without_link, [a])
        if b not in reachable:
            rows.append((a, b, min(len(reachable), len(distances(without_link, [b])))))
    return rows


def spanning_forest(edges: Iterable[tuple]) -> list[tuple[int, int, int]]:
    tree_by_vertex, forest = {}, []
    for weight, a, b in sorted(
        (w, min(s, d), max(s, d)) for s, d, w in edges if w is not None
    ):
        smaller, larger = sorted(
            (tree_by_vertex.setdefault(v, {v}) for v in (a, b)), key=len
        )
        if smaller is not larger:
            forest.append((a, b, weight))
            larger |= smaller
            tree_by_vertex |= dict.fromkeys(smaller, larger)
    return forest


def betweenness(neighbors: Neighbors, roots: Iterable[int]) -> dict[int, float]:
    """Compute betweenness centrality by enumerating every shortest path from ``roots``."""
    scores = dict.fromkeys(neighbors, 0.0)
    for root in roots:
        dist = distances(neighbors, [root])
        paths = {root: [(root,)]}
        for target in list(dist)[1:]:
            predecessors = [v for v in neighbors[target] if dist[v] < dist[target]]
            paths[target] = [(*path, target) for v in predecessors for path in paths[v]]
            for path in paths[target]:
                for vertex in path[1:-1]:
                    scores[vertex] += 1 / len(paths[target])
    return scores


def modularity(neighbors: Neighbors, community: dict[int, int]) -> float:
    volume = Counter()
    internal_degree = defaultdict(int)
    for vertex, adjacent in neighbors.items():
        volume[community[vertex]] += len(adjacent)
        internal_degree[community[vertex]] += sum(
            community[v] == community[vertex] for v in adjacent
        )
    total = volume.total()
    return sum(
        internal_degree[label] / total - (volume[label] / total) ** 2
        for label in volume
    )


def maximal_cliques(neighbors: Neighbors) -> list[tuple[int, ...]]:
    """Find maximal cliques of at least three vertices by extending triangles in id order."""
    cliques, maximal = triangles(neighbors), []
    for clique in cliques:
        common_neighbors = set.intersection(*(neighbors[member] for member in clique))
        cliques += [
            (*clique, vertex) for vertex in common_neighbors if vertex > clique[-1]
        ]
        maximal += [] if common_neighbors else [clique]
    return maximal


def farthest_first(neighbors: Neighbors, num_centers: int) -> list[tuple]:
    rows = []
    for root in set(components(neighbors).values()):
        nearest = {
            vertex: (d, 1, root) for vertex, d in distances(neighbors, [root]).items()
        }
        for rank in range(2, min(num_centers, len(nearest)) + 1):
            center = min(nearest, key=lambda vertex: (-nearest[vertex][0], vertex))
            for vertex, dist in distances(neighbors, [center]).items():
                nearest[vertex] = min(nearest[vertex], (dist, rank, center))
        rows += [
            (vertex, root, *reversed(assignment))
            for vertex, assignment in nearest.items()
        ]
    return rows


def earliest_arrivals(contacts: list[tuple], root: int) -> dict[int, int]:
    """Compute earliest arrival times from ``root`` with one BFS per timestamp, in time order."""
    contacts_by_time = defaultdict(list)
    arrivals = {root: None}
    for contact in contacts:
        contacts_by_time[contact[2]].append(contact)
    for time in sorted(contacts_by_time):
        graph = build_neighbors(contacts_by_time[time])
        arrivals = (
            dict.fromkeys(distances(graph, graph.keys() & arrivals.keys()), time)
            | arrivals
        )
    del arrivals[root]
    return arrivals


def search_trees(neighbors: Neighbors) -> list[tuple]:
    """Return (vertex, root, smallest parent, depth) for a BFS from each component's smallest id."""
    labels = components(neighbors)
    dist = distances(neighbors, set(labels.values()))
    parents = {v: [u for u in neighbors[v] if dist[u] < dist[v]] for v in neighbors}
    return [(v, labels[v], min(parents[v], default=None), dist[v]) for v in neighbors]


def cheapest_paths(edges: Iterable[tuple], root: int) -> dict[int, tuple[int, int]]:
    """Return each reachable vertex's minimum cost and the fewest hops at that cost (Dijkstra)."""
    adjacency = defaultdict(list)
    best = {}
    queue = [(0, 0, root)]
    for src, dst, weight in edges:
        adjacency[src].append((dst, weight))
        adjacency[dst].append((src, weight))
    while queue:
        cost, hops, vertex = heapq.heappop(queue)
        if vertex not in best:
            best[vertex] = cost, hops
            for neighbor, weight in adjacency[vertex]:
                heapq.heappush(queue, (cost + weight, hops + 1, neighbor))
    return best


def cheapest_roots(
    edges: list[tuple], ids: Iterable[int], roots: Iterable[int]
) -> list[tuple]:
    """Return (vertex, lowest-cost root, cost, fewest hops), running Dijkstra from each root."""
    valid_edges = [edge for edge in edges if edge[2] is not None and edge[2] >= 0]
    candidates = {vertex: [] for vertex in ids}
    for root in candidates.keys() & roots:
        for vertex, (cost, hops) in cheapest_paths(valid_edges, root).items():
            candidates[vertex].append((cost, root, hops))
    best = {
        vertex: min(paths, default=(None,) * 3) for vertex, paths in candidates.items()
    }
    return [(vertex, root, cost, hops) for vertex, (cost, root, hops) in best.items()]


def layers(edges: list[tuple]) -> list[tuple[int, int, int]]:
    """Return (vertex, strongly connected component, longest-path depth in the condensation DAG)."""
    labels = strong_components(edges)
    reversed_edges = [(labels[dst], labels[src]) for src, dst, *_ in edges]
    predecessors = build_neighbors(reversed_edges, directed=True)
    depth = {}
    for label in TopologicalSorter(predecessors).static_order():
        depth[label] = max(
            (depth[parent] + 1 for parent in predecessors[label]), default=0
        )
    return [(vertex, label, depth[label]) for vertex, label in labels.items()]
