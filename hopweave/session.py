"""Spark session builder with recommended settings. The jobs also work with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs reuse the same generated classes; cache them to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Adaptive query execution regenerates the plan description after every stage; keep it short.
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site of every Column slows plan construction in iterative jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A Python worker holds several copies of each Arrow batch, so lower the 64 MB default.
    ARROW_BATCH_SETTING: "4m",
}


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources are left to ``spark-submit``."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=options).getOrCreate()
