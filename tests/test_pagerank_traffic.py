"""Tests for the shuffle size of a PageRank iteration."""

from collections import Counter

import pytest

from hopweave.operators import centrality
from tests.helpers import make_graph, shuffled_bytes, shuffled_rows

# Includes duplicate edges, a self-loop, a dangling vertex and a vertex with no incoming edges.
PAIRS = [(0, 1), (0, 1), (0, 2), (1, 2), (2, 2), (2, 1), (2, 3), (4, 0)]


def test_iteration_shuffles_only_id_and_score(cluster, monkeypatch):
    original_flow = centrality._flow
    bytes_per_row = []

    def spy_flow(*args):
        byte_counts = shuffled_bytes(original_flow(*args), compressed=False)
        row_counts = shuffled_rows(original_flow(*args))
        bytes_per_row.append(byte_counts[0] / row_counts[0])
        return original_flow(*args)

    monkeypatch.setattr(centrality, "_flow", spy_flow)
    out_degrees, scores = Counter(src for src, _ in PAIRS), dict.fromkeys(range(5), 0.2)
    for _ in range(7):
        contribs = {
            v: sum(scores[a] / out_degrees[a] for a, b in PAIRS if b == v)
            for v in scores
        }
        scores = {v: 0.03 + 0.85 * (contribs[v] + scores[3] / 5) for v in scores}
    assert dict(
        centrality.pagerank(make_graph(cluster, PAIRS), 7).collect()
    ) == pytest.approx(scores)
    # Each row takes 8 bytes per field plus 8 bytes for the null bitmap.
    assert bytes_per_row == [24] * 7
