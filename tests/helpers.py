from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hopweave import Graph


def make_df(spark: SparkSession, columns: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of 64-bit integers with size statistics available to the optimizer."""
    arrays = [pa.array(values, pa.int64()) for values in zip(*rows)]
    return spark.createDataFrame(pa.table(arrays, names=columns.split()))


def make_graph(spark: SparkSession, edges: Iterable[tuple[int, int]]) -> Graph:
    return Graph.from_edges(make_df(spark, "src dst", edges))


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def shuffled_rows(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of rows written by each shuffle."""
    return _collect_plan_metrics(df, "ShuffleExchangeExec", "shuffleRecordsWritten")


def shuffled_bytes(df: DataFrame, compressed: bool = True) -> list[int]:
    """Execute ``df`` and return the size of each shuffle in bytes."""
    metric = "shuffleBytesWritten" if compressed else "dataSize"
    return _collect_plan_metrics(df, "ShuffleExchangeExec", metric)


def scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows read from files, before filtering."""
    return sum(_collect_plan_metrics(df, "FileSourceScanExec", "numOutputRows"))


def _collect_plan_metrics(df: DataFrame, operator: str, metric: str) -> list[int]:
    df.collect()
    values = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        node_type, children = node.getClass().getSimpleName(), node.children()
        values += (
            [node.metrics().apply(metric).value()] if node_type == operator else []
        )
        nodes += [node.executedPlan()] if node_type == "AdaptiveSparkPlanExec" else []
        nodes += [node.plan()] if node_type.endswith("QueryStageExec") else []
        nodes += [children.apply(index) for index in range(children.size())]
    return values
