"""Vertex-cut partitioning: assign every edge to one of a fixed number of partitions."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from hopweave.functions.columns import exprs
from hopweave.plans.cuts import PARTITION_COLUMN


def _grid_partition(src: str, dst: str, parts: int) -> str:
    """Build SQL for 2D grid partitioning, hashing sources to rows and destinations to columns.

    A vertex spans one row and one column, about 2 * sqrt(parts) cells, and a hub's edges are
    spread across them. If ``parts`` is not a perfect square, the last row may be shorter and
    receive fewer sources.
    """
    width = math.isqrt(parts - 1) + 1
    row = f"(pmod(xxhash64({src}), {parts}) DIV {width})"
    row_width = f"least({width}, {parts} - {row} * {width})"
    return f"{row} * {width} + pmod(xxhash64({dst}), {row_width} * {width}) DIV {width}"


STRATEGIES: dict[str, Callable[[str, str, int], str]] = {
    "grid": _grid_partition,
    "random": "pmod(xxhash64({0}, {1}), {2})".format,
    "random_undirected": "pmod(xxhash64(least({0}, {1}), greatest({0}, {1})), {2})".format,
    "source": "pmod(xxhash64({0}), {2})".format,
}


@dataclass(frozen=True)
class VertexCut:
    """A ``strategy`` that assigns edges to ``parts`` partitions based only on their endpoints.

    ``grid`` bounds vertex replication. ``random`` balances partition sizes, and
    ``random_undirected`` also co-locates reciprocal edges. ``source`` co-locates all edges from a
    vertex, so it only suits graphs without hubs. All strategies co-locate parallel edges.
    """

    strategy: str
    parts: int

    def __post_init__(self) -> None:
        if self.strategy not in STRATEGIES:
            raise ValueError(
                f"strategy must be one of {tuple(STRATEGIES)}, not {self.strategy!r}"
            )
        if self.parts < 1:
            raise ValueError("parts must be at least 1")

    @classmethod
    def of(cls, edges: DataFrame, strategy: str, parts: int | None = None) -> Self:
        """Create a vertex cut for ``edges``, defaulting to their current partition count."""
        return cls(
            strategy, max(edges.rdd.getNumPartitions(), 1) if parts is None else parts
        )

    def part(self, undirected: bool = False) -> str:
        """Return SQL for an edge's partition id, sorting the endpoints first if ``undirected``."""
        endpoints = (
            ("least(src, dst)", "greatest(src, dst)") if undirected else ("src", "dst")
        )
        return f"int({STRATEGIES[self.strategy](*endpoints, self.parts)})"

    def place(self, edges: DataFrame, undirected: bool = False) -> DataFrame:
        """Add :data:`PARTITION_COLUMN` and repartition using it as the Spark partition id."""
        assigned_edges = edges.selectExpr(
            "*", f"{self.part(undirected)} AS {PARTITION_COLUMN}"
        )
        return assigned_edges.repartitionById(self.parts, PARTITION_COLUMN)


def assign_partitions(
    edges: DataFrame, strategy: str, parts: int, column: str = "part"
) -> DataFrame:
    """Add ``column`` with each edge's :class:`VertexCut` partition id, from 0 to ``parts - 1``."""
    return edges.selectExpr("*", f"{VertexCut(strategy, parts).part()} AS {column}")


def repartition_edges(
    edges: DataFrame, strategy: str, parts: int | None = None
) -> DataFrame:
    """Repartition edges per :func:`assign_partitions`, keeping the partition count by default."""
    return VertexCut.of(edges, strategy, parts).place(edges).drop(PARTITION_COLUMN)


def compare_cuts(edges: DataFrame, cuts: Sequence[VertexCut]) -> DataFrame:
    """Estimate the cost of a superstep for each cut, keyed by ``strategy`` and ``parts``.

    ``most_edges`` is the edge count of the slowest task. ``copies`` is the total number of
    replicas of the ``vertices`` sent to partitions, and ``most_copies`` is the maximum for any one
    vertex. Returns no rows if ``edges`` is empty.
    """
    assignment_exprs = (f"'{cut.strategy}', {cut.parts}, {cut.part()}" for cut in cuts)
    assigned_edges = edges.selectExpr(
        "src",
        "dst",
        f"stack({len(cuts)}, {', '.join(assignment_exprs)}) AS (strategy, parts, part)",
    )
    cut_keys = ["strategy", "parts"]
    max_sizes = (
        assigned_edges.groupBy(*cut_keys, "part")
        .count()
        .groupBy(*cut_keys)
        .agg(*exprs("max(count) most_edges"))
    )
    return max_sizes.join(_count_replicas(edges, list(dict.fromkeys(cuts))), cut_keys)


def _count_replicas(edges: DataFrame, cuts: Sequence[VertexCut]) -> DataFrame:
    """Count ``vertices``, replicas (``copies``) and peak replication (``most_copies``) per cut.

    A vertex's partitions are encoded as bitmasks, so one group covers 64 partitions of every cut.
    """
    cuts_by_column = {f"part{i}": cut for i, cut in enumerate(cuts)}
    word_indices = ", ".join(f"{name} DIV 64" for name in cuts_by_column)
    endpoints = (
        edges.selectExpr(
            "src",
            "dst",
            *(f"{cut.part()} AS {name}" for name, cut in cuts_by_column.items()),
        )
        .selectExpr("*", f"explode(array_distinct(array({word_indices}))) AS word")
        .selectExpr("explode(array(src, dst)) AS id", "word", *cuts_by_column)
    )
    mask_exprs = (
        f"bit_or(if({name} DIV 64 = word, shiftleft(1L, {name} % 64), 0)) AS {name}"
        for name in cuts_by_column
    )
    total_exprs = (
        f"struct(sum({name}) AS copies, max({name}) AS most_copies) AS {name}"
        for name in cuts_by_column
    )
    stack_args = ", ".join(
        f"'{cut.strategy}', {cut.parts}, {name}" for name, cut in cuts_by_column.items()
    )
    return (
        endpoints.groupBy("id", "word")
        .agg(*exprs(*mask_exprs))
        .groupBy("id")
        .agg(*exprs(*(f"sum(bit_count({name})) AS {name}" for name in cuts_by_column)))
        .selectExpr("count(*) AS vertices", *total_exprs)
        .selectExpr(
            f"stack({len(cuts)}, {stack_args}) AS (strategy, parts, totals)", "vertices"
        )
        .select("strategy", "parts", "vertices", "totals.*")
    )
