"""Split a corpus, ordered by id, into shards of roughly equal byte size.

Document sizes are range-partitioned by id and summed per partition. A document's global offset is
the total of the preceding partitions plus a running sum within its own, so no task reads more than
one partition and the text column is excluded from the sort. Only the DataFrame API is used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopweave.llm.rows import ID_COLUMNS, ROW_ID_SQL, pack, unpack
from hopweave.llm.text import text_or_empty
from hopweave.plans.checkpoints import Checkpoint, materialize

_SORT_COLUMNS = ("doc_id", "text_crc32", "size", "serial")


def assign_shards(
    documents: DataFrame,
    shards: int,
    *,
    row_overhead: int = 8,
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Assign each document a 0-based ``shard`` and a contiguous, 0-based ``slot`` within it.

    Also returns ``size`` (the text's UTF-8 byte length plus ``row_overhead``) and ``text_crc32``. A
    document is assigned to the shard containing its midpoint, so each shard deviates from the
    target size by less than the largest document. A document larger than the target can leave
    shards empty.

    Null text has length 0 and checksum 0. Null ids sort first, ties are broken by checksum and
    size, and duplicate rows each get their own slot. Other columns are dropped unless listed in
    ``keep``. Empty input returns no rows.
    """
    if shards < 1 or row_overhead < 1:
        raise ValueError("shards and row_overhead must be at least 1")
    text = text_or_empty().cast("binary")
    size = F.length(text).cast("bigint") + row_overhead
    sized = Checkpoint(
        pack(
            documents,
            keep,
            doc_id="doc_id",
            size=size,
            text_crc32=F.crc32(text),
            serial=ROW_ID_SQL,
        ),
        total="nvl(sum(size), 1)",
    )
    doubled_midpoint = "CAST(2 * bytes_before + size AS DECIMAL(20))"
    assignments = materialize(
        _prefix_sums(sized.rows.select(*_SORT_COLUMNS)).selectExpr(
            "serial",
            "rows_before",
            f"int({doubled_midpoint} * {shards} DIV {2 * sized.metrics['total']}) AS shard",
        )
    )
    shard_starts = assignments.groupBy("shard").agg(F.min("rows_before").alias("first"))
    slots = assignments.join(F.broadcast(shard_starts), "shard")
    return unpack(
        sized.rows.join(slots, "serial"),
        "size",
        "text_crc32",
        "shard",
        slot="rows_before - first",
    )


def write_shards(documents: DataFrame, path: str, shards: int) -> None:
    """Write all columns plus ``slot`` as Parquet partitioned by ``shard``; ``path`` must not exist.

    Multiple tasks can write to one shard. Reading its files in name order gives rows in slot order.
    """
    packed = documents.select("doc_id", "text", F.struct("*").alias("document"))
    sharded = assign_shards(packed, shards, keep=["document"]).withColumnRenamed(
        "document", "row"
    )
    rows = unpack(sharded, "shard", "slot").repartitionByRange("shard", "slot")
    rows.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def _prefix_sums(sizes: DataFrame) -> DataFrame:
    """Add ``bytes_before`` and ``rows_before``, the exclusive prefix sums over the whole corpus."""
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    partitioned = sizes.repartitionByRange(*_SORT_COLUMNS)
    partitions = materialize(partitioned.withColumn("part", F.spark_partition_id()))
    totals = partitions.groupBy("part").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    offsets = totals.selectExpr(
        "part",
        "sum(bytes) OVER (ORDER BY part) - bytes AS byte_offset",
        "sum(rows) OVER (ORDER BY part) - rows AS row_offset",
    )
    window = (
        Window.partitionBy("part")
        .orderBy(*_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitions.join(F.broadcast(offsets), "part").withColumns(
        {
            "bytes_before": F.col("byte_offset")
            + F.sum("size").over(window)
            - F.col("size"),
            "rows_before": F.col("row_offset") + F.row_number().over(window) - 1,
        }
    )
