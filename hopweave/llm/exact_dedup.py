"""Exact text deduplication that avoids task skew from heavily duplicated texts.

A Misra-Gries summary finds candidate heavy-hitter digests, and an exact count verifies them and
selects the row to keep for each. This small result is broadcast, so duplicates of a frequent text
need no shuffle. Only the remaining rows are shuffled by digest. Uses only the DataFrame API.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopweave.llm.rows import ID_COLUMNS, ROW_ID_SQL, pack, unpack
from hopweave.llm.text import ascii_lower, text_or_empty
from hopweave.plans.checkpoints import Checkpoint, materialize

_SUMMARIES_PER_MERGE = 64


def mark_duplicates(
    documents: DataFrame, *, keep: Sequence[str] = ID_COLUMNS, counters: int = 1024
) -> DataFrame:
    """Group identical texts, ignoring ASCII case, and mark the largest ``doc_id`` as kept.

    Returns ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, the digest of the lowercased
    text. No shuffled group exceeds ``1 / (counters + 1)`` of the rows, and at most ``counters``
    rows are broadcast.

    Null texts are treated as empty strings. Exactly one row per group is ``kept``, even among
    identical rows. A null ``doc_id`` has the lowest priority, so ``keep_id`` is null only if every
    ID in the group is null. Other columns are ignored unless listed in ``keep``. Long texts are
    compared in full, and empty input returns no rows.
    """
    digests = pack(
        documents,
        keep,
        digest=F.unhex(F.sha2(ascii_lower(text_or_empty()), 256)),
        rank=f"struct(doc_id, xxhash64(text) AS tie, {ROW_ID_SQL} AS serial)",
        part=F.spark_partition_id(),
    )
    checkpoint = Checkpoint(digests, total="count(*)", last_part="nvl(max(part), 0)")
    df = checkpoint.rows
    candidates = misra_gries(df, counters, checkpoint.metrics["last_part"]).select(
        "digest"
    )
    heavy_hitters = materialize(
        df.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("rank").alias("winner"), F.count("*").alias("group_size"))
        .filter(
            F.col("group_size") > max(1, checkpoint.metrics["total"] // (counters + 1))
        )
    )
    digest_window = Window.partitionBy("digest")
    skewed_df = df.join(F.broadcast(heavy_hitters), "digest")
    non_skewed_df = df.join(
        F.broadcast(heavy_hitters), "digest", "left_anti"
    ).withColumns(
        {
            "winner": F.max("rank").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return unpack(
        skewed_df.unionByName(non_skewed_df),
        keep_id="winner.doc_id",
        group_size="group_size",
        kept="winner.serial = rank.serial",
        text_sha256="lower(hex(digest))",
    )


def misra_gries(df: DataFrame, counters: int, last_part: int) -> DataFrame:
    """Return at most ``counters`` rows ``(digest, count)``, including all heavy hitters in ``df``.

    Counts are underestimated by at most the row count divided by ``counters + 1``. Each partition
    (``part`` 0 to ``last_part``) is summarized independently, and the summaries are merged by tree
    aggregation (Agarwal et al., "Mergeable Summaries", 2012).
    """
    count_desc_window = (
        Window.partitionBy("part")
        .orderBy(F.desc("count"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # Subtracting the (counters + 1)-th largest count evicts that counter and all smaller ones.
    decrement = F.coalesce(
        F.nth_value("count", counters + 1).over(count_desc_window), F.lit(0)
    )
    summaries = df.selectExpr("part", "digest", "1L AS count")
    while True:
        summaries = (
            summaries.groupBy("part", "digest")
            .agg(F.sum("count").alias("count"))
            .withColumn("count", F.col("count") - decrement)
            .filter("count > 0")
        )
        if not last_part:
            return summaries.drop("part")
        summaries = summaries.withColumn(
            "part", F.expr(f"part DIV {_SUMMARIES_PER_MERGE}")
        )
        last_part //= _SUMMARIES_PER_MERGE
