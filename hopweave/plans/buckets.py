"""Bucketed, sorted Parquet tables that avoid shuffles in joins and aggregations on the bucket key.

Spark reads bucketing metadata only from its catalog, so each directory is registered as an external
table for the duration of one call. Dropping the table leaves the files intact.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hopweave.plans.checkpoints import scratch_path

_BUCKETS_PER_TASK = 8


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_buckets(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write ``df`` to the new directory ``path``, bucketed by ``key`` with one file per bucket."""
    _save(df.repartition(num_buckets, key), path, key, num_buckets)


def read_buckets(
    spark: SparkSession, path: str, schema: str, key: str, num_buckets: int
) -> DataFrame:
    """Read a table written by :func:`write_buckets` with the same ``key`` and ``num_buckets``."""
    layout = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS"
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet {layout} LOCATION '{location}'"
        )
        return spark.table(name)


def write_with_surrogate_key(df: DataFrame, key: str) -> DataFrame:
    """Add a unique numeric surrogate ``key`` to a large DataFrame and write it bucketed by ``key``.

    No shuffle is needed. Each task assigns its rows round-robin to a few buckets, so it writes few
    files and fills them evenly. Each row has its own range of candidate keys and takes the first
    one that hashes to its assigned bucket.
    """
    spark = df.sparkSession
    num_buckets = shuffle_partitions(spark)
    path = scratch_path(spark, "buckets")
    task = "shiftright(_serial, 33)"
    offset = f"_serial % {2**33}"
    stride = 8 * num_buckets
    bucket = f"int(({task} * {_BUCKETS_PER_TASK} + {offset} % {_BUCKETS_PER_TASK}) % {num_buckets})"
    base = f"({task} * {2**20} + {offset}) * {stride}"
    bucket_ids = f"transform(sequence(1, {stride - 1}), n -> pmod(hash({base} + n), {num_buckets}))"
    checked_base = (
        f"if({offset} < {2**20}, {base}, raise_error('too many rows in one task'))"
    )
    keyed_df = df.selectExpr(
        "*", "monotonically_increasing_id() AS _serial"
    ).selectExpr(
        f"{checked_base} + array_position({bucket_ids}, {bucket}) AS {key}", *df.columns
    )
    _save(keyed_df, path, key, num_buckets)
    return read_buckets(
        spark, path, ", ".join(map(" ".join, keyed_df.dtypes)), key, num_buckets
    )


def _save(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    with _temporary_table(df.sparkSession) as name:
        writer.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
            name, format="parquet", path=path
        )


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    name = f"hopweave_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
