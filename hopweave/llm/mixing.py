"""Mix sources to target weights, preferring high-quality documents when sampling from a source.

Each source is first repeated for as many full epochs as fit in its budget. The rest is filled by
weighted sampling without replacement (Efraimidis and Spirakis, 2006): each document gets an
exponentially distributed key divided by its quality weight, and documents are selected in key order
until their word count reaches the budget. Running sums are range-partitioned by key, so a large
source is spread over many tasks, and the number of sources can be large too.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import Expression, as_column
from hopweave.llm.rows import ID_COLUMNS, ROW_ID_SQL, pack, unpack
from hopweave.llm.text import text_or_empty, split_words
from hopweave.plans.checkpoints import Checkpoint, materialize
from hopweave.plans.ranking import running_sums
from hopweave.plans.skew import lookup_repeats

# Null-safe join key: a null source maps to a value that cannot collide with any other source.
_SOURCE_KEY = "nvl(concat('=', source), '')"


def lexical_diversity(text: Column) -> Column:
    """Return a heuristic quality weight: near 1 for prose and near 0 for one repeated word.

    This is the log of the distinct word count over the log of the total word count, which varies
    little with text length.
    """
    words = split_words(text_or_empty(text))
    return F.log(F.size(F.array_distinct(words)) + 2) / F.log(F.size(words) + 2)


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in name order, nulls last."""
    sources = materialize(documents.select("source").distinct())
    ranked = running_sums(sources, [F.asc_nulls_last("source")], {"place": "1"})
    index = ((F.col("place") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", F.lit([float(weight) for weight in cycle])[index].alias("weight")
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    quality: Expression = "1",
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Compute the ``copies`` of each document for a mix of ``share`` times the corpus word count.

    The budget is split by ``weights (source, weight)``. Each source is capped at ``max_epochs``
    times its word count, and any shortfall is redistributed to the others by weight. Returns the
    document ``size`` and ``source_size`` in words, the source's ``target``, ``copies`` and the words
    ``taken``. A source misses its target by at most half a document. Results are deterministic.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and
    duplicate weights are summed. Texts without words get no copies. Documents whose ``quality`` is
    null, NaN or not positive are sampled last. Duplicate rows are separate documents, ids may be
    null, and other columns are ignored unless listed in ``keep``. Long texts are never split, and
    empty input returns no rows.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    uniform = (F.shiftrightunsigned(row_hash, 12) + 0.5) / 2**52
    rows = materialize(
        pack(
            documents,
            keep,
            source=_SOURCE_KEY,
            size=F.size(split_words(text_or_empty())).cast("bigint"),
            key=F.try_divide(
                -F.log(uniform), F.greatest(as_column(quality), F.lit(0.0))
            ),
            draw=row_hash,
            serial=ROW_ID_SQL,
        )
    )
    order = [F.asc_nulls_last("key"), "draw", "serial"]
    cumulative = materialize(
        running_sums(rows.drop("row"), order, {"upto": "size"}, by=["source"])
    )
    targets = _allocate_word_budgets(rows, weights, share, max_epochs)
    full_epochs = "floor(target / source_size)"
    is_sampled = f"upto - size / 2 <= target - {full_epochs} * source_size"
    copies = F.expr(f"int(if(size = 0, 0, {full_epochs} + int({is_sampled})))")
    copy_counts = lookup_repeats(cumulative, targets, ["source"], "inner").withColumn(
        "copies", copies
    )
    mixed = rows.select("row", "serial").join(copy_counts, "serial")
    return unpack(
        mixed, "size", "source_size", "target", "copies", taken="size * copies"
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Explode the output of :func:`mix_sources` to one row per copy, with a 1-based ``epoch``."""
    return mixed.filter("copies > 0").withColumn(
        "epoch", F.expr("explode(sequence(1, copies))")
    )


def _allocate_word_budgets(
    rows: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target``, both in words."""
    weights = (
        weights.filter("weight > 0 AND weight < double('inf')")
        .groupBy(F.expr(_SOURCE_KEY).alias("source"))
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = Checkpoint(
        sizes.join(weights, "source", "left").selectExpr(
            "*", f"nvl2(weight, source_size * {max_epochs}, 0) AS cap"
        ),
        words="nvl(sum(source_size), 0)",
        caps="nvl(sum(cap), 0)",
    )
    # Water-filling: in descending cap / weight order, let each prefix of sources share the budget
    # left when the rest are at their caps. Words per unit of weight is the maximum over prefixes.
    prefix_sums = running_sums(
        sources.rows.filter("cap > 0"),
        [F.expr("cap / weight").desc(), "source"],
        {"open_weight": "weight", "open_cap": "cap"},
    )
    slack = sources.metrics["caps"] - share * sources.metrics["words"]
    words_per_weight = prefix_sums.select(
        F.max((F.col("open_cap") - slack) / F.col("open_weight"))
    ).first()[0]
    target = F.least(
        F.col("cap").cast("double"),
        F.expr("nvl(weight, 0)") * (words_per_weight or 0.0),
    )
    return sources.rows.select("source", "source_size", target.alias("target"))
