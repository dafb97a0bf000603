"""Wrappers for file system and plan size APIs that PySpark exposes only through JVM handles."""

from pyspark.sql import DataFrame, SparkSession


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: close for stored tables, far too high after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List paths matching a Hadoop glob pattern on any file system the session can access."""
    filesystem, path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in filesystem.globStatus(path) or []]


def depth(spark: SparkSession, location: str) -> int:
    """Return the number of components in the fully qualified path, including the last one."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).depth()


def stored_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    filesystem, path = _resolve_hadoop_path(spark, directory)
    return filesystem.getContentSummary(path).getLength()


def touch(spark: SparkSession, file: str) -> None:
    """Create an empty file."""
    filesystem, path = _resolve_hadoop_path(spark, file)
    filesystem.createNewFile(path)


def delete_tree(spark: SparkSession, directory: str) -> None:
    """Delete a directory recursively. Use only for scratch directories created by this run."""
    filesystem, path = _resolve_hadoop_path(spark, directory)
    filesystem.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
