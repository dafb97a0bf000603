"""Hot key detection and salted joins for skewed data, such as hubs or a giant component."""

import math
from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from hopweave import jvm
from hopweave.functions.columns import quoted
from hopweave.plans.checkpoints import materialize

HOT_KEY_ROWS_SETTING = "spark.hopweave.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# A key outside the top 1,000 holds less than 0.1% of the rows and is joined without salting.
MAX_HOT_KEYS = 1_000
_SAMPLED_ROWS_PER_HOT_KEY = 200
# Assumed row size, used to skip detection for tables smaller than a single hot key would be.
_BYTES_PER_ROW = 64
# Exact duplicates differ only in their source partition, which is stable across task retries.
_SOURCE_PARTITION_EXPR = "spark_partition_id() AS _origin"


class HotKeys:
    """Detects frequent values in one or more integer columns and builds SQL to salt them.

    A key is hot if its row count exceeds both ``spark.hopweave.hotKeyRows`` and half an average
    shuffle partition. Hot keys are detected from a sample on first use. Sampling affects only the
    partitioning, never the query result. An instance is falsy if there are no hot keys.
    """

    def __init__(self, rows: DataFrame, *columns: str):
        self._rows = rows
        self._columns = columns

    @cached_property
    def slices(self) -> dict[int, int]:
        """Mapping from each hot key to its number of salt buckets, a power of two."""
        conf = self._rows.sparkSession.conf
        min_hot_rows = int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
        keys_df = self._rows.selectExpr(*self._columns)
        if jvm.estimated_bytes(keys_df) < min_hot_rows * _BYTES_PER_ROW:
            return {}
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_hot_rows)
        counts = dict(
            keys_df.sample(fraction=fraction, seed=0)
            .selectExpr(f"explode(array({', '.join(self._columns)})) AS key")
            .filter("key IS NOT NULL")
            .rollup("key")
            .count()
            .filter(f"count >= {min_hot_rows * fraction}")
            .orderBy("count", ascending=False)
            .take(MAX_HOT_KEYS + 1)
        )
        sample_size = counts.pop(None, 0) / len(self._columns)
        num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        threshold = max(min_hot_rows * fraction, sample_size / num_partitions / 2)
        return {
            key: 4 * 2 ** math.ceil(math.log2(count / threshold))
            for key, count in counts.items()
            if count >= threshold
        }

    def __bool__(self) -> bool:
        return bool(self.slices)

    def contain(self, key: str) -> str:
        """Return a SQL predicate that checks whether ``key`` is hot."""
        return _in_list_sql(key, self.slices) if self else "false"

    def one_slice(self, key: str, spread_by: Sequence[str]) -> str:
        """Return SQL for a row's salt. It depends only on the row, so it is stable on retries."""
        hash_expr = f"xxhash64({', '.join(map(quoted, spread_by))})"
        return f"if({self.contain(key)}, int(pmod({hash_expr}, {self._slice_count(key)})), 0)"

    def all_slices(self, key: str) -> str:
        """Return SQL for the array of all possible salt values for ``key``."""
        return f"if({self.contain(key)}, sequence(0, {self._slice_count(key)} - 1), array(0))"

    def _slice_count(self, key: str) -> str:
        keys_by_bucket_count = groupby(
            sorted(self.slices, key=self.slices.get), self.slices.get
        )
        when_clauses = " ".join(
            f"WHEN {_in_list_sql(key, keys)} THEN {count}"
            for count, keys in keys_by_bucket_count
        )
        return f"CASE {when_clauses} ELSE 1 END" if when_clauses else "1"


class CountedHotKeys(HotKeys):
    """:class:`HotKeys` that uses precomputed key counts instead of sampling ``rows``.

    ``counts`` has two columns: a key and its total number of occurrences across ``columns``.
    """

    def __init__(self, rows: DataFrame, *columns: str, counts: DataFrame):
        super().__init__(rows, *columns)
        self._counts = counts.toDF("key", "n")

    @cached_property
    def slices(self) -> dict[int, int]:
        conf = self._rows.sparkSession.conf
        min_hot_rows = get_hot_key_threshold(self._rows.sparkSession)
        if (
            jvm.estimated_bytes(self._rows.selectExpr(*self._columns))
            < min_hot_rows * _BYTES_PER_ROW
        ):
            return {}
        # Aggregate infrequent keys under null, since only their total matters.
        counts = dict(
            self._counts.selectExpr(f"if(n >= {min_hot_rows}, key, NULL) AS key", "n")
            .groupBy("key")
            .sum("n")
            .orderBy("sum(n)", ascending=False)
            .take(MAX_HOT_KEYS + 1)
        )
        row_count = sum(counts.values()) / len(self._columns)
        threshold = max(
            min_hot_rows, row_count / int(conf.get("spark.sql.shuffle.partitions")) / 2
        )
        return {
            key: 4 * 2 ** math.ceil(math.log2(count / threshold))
            for key, count in counts.items()
            if key is not None and count >= threshold
        }


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count at which a key can be considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return jvm.estimated_bytes(df) <= jvm.broadcast_limit(df.sparkSession)


def materialize_for_broadcast(df: DataFrame) -> DataFrame:
    """Materialize a lookup table estimated too large to broadcast, so Spark sees its actual size.

    This avoids shuffling the large side of the join whenever the table turns out to be small.
    """
    return df if is_broadcastable(df) else materialize(df)


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    *,
    scope: Sequence[str] = (),
    hot: HotKeys | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows``, possibly skewed on an integer ``key``, to ``lookup_df`` with few rows per key.

    Spark broadcasts a small lookup table. Otherwise the rows of each hot key are salted with a hash
    of ``spread_by`` (default: all columns), and the lookup rows for that key are replicated to
    every salt bucket.

    ``how`` is an inner, left, semi or anti join, and ``scope`` lists additional join keys. Pass
    ``hot`` when ``rows`` are expensive to compute, because hot key detection scans them again.
    """
    join_keys = [key, *scope]
    hot = HotKeys(rows, key) if hot is None else hot
    if is_broadcastable(lookup_df) or not hot:
        return rows.join(lookup_df, join_keys, how)
    salted_df = rows.selectExpr(
        "*", f"{hot.one_slice(key, spread_by or rows.columns)} AS _slice"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode({hot.all_slices(key)}) AS _slice"
    )
    return salted_df.join(replicated_df, [*join_keys, "_slice"], how).drop("_slice")


def lookup_repeats(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run :func:`skew_join` on a composite key, where ``rows`` may have many exact duplicates."""
    key_expr, hot = _find_hot_composite_keys(rows, on)
    if is_broadcastable(lookup_df) or not hot:
        return rows.join(lookup_df, list(on), how)
    rows = rows.selectExpr("*", key_expr, _SOURCE_PARTITION_EXPR)
    lookup_df = lookup_df.selectExpr("*", key_expr)
    joined_df = skew_join(
        rows, lookup_df, "_key", how, scope=on, hot=hot, spread_by=["_origin"]
    )
    return joined_df.drop("_key", "_origin")


def join_endpoints(
    edges: DataFrame,
    vertices: DataFrame,
    how: str = "left",
    *,
    ends: tuple[str, str] = ("src", "dst"),
    scope: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join vertex attributes to both endpoints of each edge, as ``src_age``, ``dst_age``, etc.

    If the edge set is small, a large vertex table is first filtered with a semi join to avoid
    shuffling it.
    """
    hot = HotKeys(edges, *ends) if hot is None else hot
    if not is_broadcastable(vertices):
        endpoint_ids = edges.selectExpr(f"explode(array({', '.join(ends)})) AS id")
        if is_broadcastable(endpoint_ids):
            vertices = materialize(vertices.join(endpoint_ids, "id", "left_semi"))
    salt_columns = list(ends)
    if (
        not is_broadcastable(vertices)
        and hot
        and _find_hot_composite_keys(edges, ends)[1]
    ):
        edges = edges.selectExpr("*", _SOURCE_PARTITION_EXPR)
        salt_columns = [*ends, "_origin"]
    for endpoint in ends:
        column_mapping = {"id": endpoint, **{name: name for name in scope}}
        prefixed_vertices = vertices.toDF(
            *(
                column_mapping.get(name, f"{endpoint}_{name}")
                for name in vertices.columns
            )
        )
        edges = skew_join(
            edges,
            prefixed_vertices,
            endpoint,
            how,
            scope=scope,
            hot=hot,
            spread_by=salt_columns,
        )
    return edges.drop("_origin")


def _find_hot_composite_keys(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[str, HotKeys]:
    """Return the SQL that hashes ``columns`` into a single ``_key``, and that key's hot values."""
    key_expr = f"xxhash64({', '.join(columns)}) AS _key"
    return key_expr, HotKeys(rows.selectExpr(key_expr), "_key")


def _in_list_sql(key: str, values: Iterable[int]) -> str:
    return f"{key} IN ({', '.join(f'{value}L' for value in values)})"
