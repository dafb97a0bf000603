"""Truncate lineage by writing intermediate results to the cluster's shared checkpoint directory.

A Parquet table survives executor loss, and reading it back gives the optimizer accurate size
statistics, so later joins broadcast it only if it really is small.
"""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from hopweave import jvm
from hopweave.functions.columns import exprs

LOCAL_SCRATCH_VARIABLE = "HOPWEAVE_LOCAL_SCRATCH"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


class Checkpoint:
    """Eagerly computes ``rows`` and writes them to a new scratch directory.

    ``metrics`` are aggregate SQL expressions. They are evaluated during the write, so a loop can
    check for convergence without rescanning its result. Filters on the ``partition_by`` columns
    benefit from partition pruning.
    """

    def __init__(self, rows: DataFrame, /, *partition_by: str, **metrics: str):
        self._store(
            rows, scratch_path(rows.sparkSession, "table"), *partition_by, **metrics
        )

    @classmethod
    def of_step(
        cls, spark: SparkSession, step: Callable[[], DataFrame]
    ) -> "Checkpoint":
        """Checkpoint the result of ``step`` and delete its intermediate scratch tables."""
        checkpoint = cls.__new__(cls)
        path = scratch_path(spark, "table")
        with scratch_scope(spark):
            checkpoint._store(step(), path)
        return checkpoint

    def _store(
        self, rows: DataFrame, path: str, /, *partition_by: str, **metrics: str
    ) -> None:
        self._spark, self._path = rows.sparkSession, path
        observed, observation = observe(rows, **metrics) if metrics else (rows, None)
        observed.write.parquet(path, partitionBy=list(partition_by) or None)
        reloaded = self._spark.read.schema(rows.schema).parquet(path)
        self.rows: DataFrame = (
            reloaded.select(*rows.columns) if partition_by else reloaded
        )
        self.metrics: dict[str, Any] = observation.get if observation else {}

    def discard(self) -> None:
        """Delete the checkpoint files. Call this only when no pending query depends on ``rows``."""
        jvm.delete_tree(self._spark, self._path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return a DataFrame that reads them back from shared storage."""
    return Checkpoint(rows).rows


def observe(rows: DataFrame, /, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics, collected by the next action on the returned DataFrame."""
    observation = Observation()
    metric_cols = exprs(*(f"{metric} AS {name}" for name, metric in metrics.items()))
    return rows.observe(observation, *metric_cols), observation


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared checkpoint directory."""
    parent = _scratch_scope.get() or _application_folder(spark)
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables written inside the block on exit.

    Results needed after the block must be written elsewhere before it exits. Graphs cache their
    derived tables, so create them inside the block too.
    """
    scope_dir = scratch_path(spark, "scope")
    token = _scratch_scope.set(scope_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        jvm.delete_tree(spark, scope_dir)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query in the block as soon as it finishes.

    Otherwise they remain until garbage collection triggers cleanup, even though shuffles upstream
    of a checkpoint are never read again.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and sc.master.partition("[")[0] == "local":
        checkpoint_dir = os.environ.get(LOCAL_SCRATCH_VARIABLE)
    if not checkpoint_dir:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach, "
            f"or {LOCAL_SCRATCH_VARIABLE} for a local session"
        )
    return f"{checkpoint_dir.rstrip('/')}/hopweave-{sc.applicationId}"
