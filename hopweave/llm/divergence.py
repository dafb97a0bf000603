"""Measure term distribution divergence between the sources of a corpus, per language.

Each source has a smoothed probability for every frequent term in its language. The distance between
probabilities p and q is the triangular discrimination, ``(p - q)^2 / (p + q)``. All arithmetic
uses integers, so results do not depend on summation order.

Pairwise distances are computed in tiles to avoid a self-join on term. Each task receives a tile of
bounded size (one vocabulary slice for two panels of sources) and returns a partial sum per pair.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import exprs
from hopweave.llm.iceberg import FrequentTerms, frequent_terms
from hopweave.llm.text import text_or_empty
from hopweave.plans.checkpoints import materialize
from hopweave.plans.skew import lookup_repeats

# Fixed-point scale for probabilities, chosen so that a squared difference fits in 64 bits.
_WHOLE = 10**9
_GROUP = ("lang", "source")
_RANK = (
    "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank"
)


@dataclass(frozen=True)
class TilingConfig:
    """Approximate number of sources per panel and of (term, source) cells per tile."""

    panel_sources: int = 256
    cells: int = 2**18


def compute_source_divergence(
    documents: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    smoothing: int = 2,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Compute pairwise distances and overrepresented terms for each ``source`` in a ``lang``.

    A language's vocabulary is the V terms found in at least ``min_documents`` of its documents. In
    a source or language with N occurrences of those terms, a term seen ``count`` times has the
    fixed-point probability ``1 + floor(10^9 * (count + smoothing) / (N + smoothing * V))``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` lists
    every other source in the language with its distance summed over the vocabulary (0 if that is
    empty). Part ``term`` lists the ``top_terms`` terms in the source that are most overrepresented
    relative to the language. Ranks start at 1 in descending order of value, with ties broken by
    ``item`` in byte order.

    A null ``text``, ``lang`` or ``source`` is treated as an empty string, and sources with no terms
    are still compared. Duplicate rows count separately. Other columns, including ``doc_id``, are
    ignored. Long texts are not truncated, and empty input returns no rows. ``tiling`` does not
    affect the result.
    """
    if smoothing < 1:
        raise ValueError("smoothing must be at least 1")

    def prob_sql(count: str, total: str) -> str:
        return _fixed_point_ratio(
            f"{count} + {smoothing}", f"greatest({total} + {smoothing} * terms, 1)"
        )

    term_stats = frequent_terms(documents, min_documents)
    source_totals = materialize(_source_totals(documents, term_stats))
    observed_probs = lookup_repeats(
        term_stats.counts, source_totals, _GROUP, "inner"
    ).selectExpr(
        "*",
        f"{prob_sql('count', 'total')} AS p",
        f"{prob_sql('occurrences', 'lang_total')} AS q",
    )
    overrepresented = (
        observed_probs.filter("p > q")
        .withColumn("value", F.expr("(p - q) * (p - q) DIV (p + q)"))
        .selectExpr(*_GROUP, "'term' AS part", "term AS item", "value")
        .selectExpr("*", _RANK)
        .filter(f"rank <= {top_terms}")
    )
    unseen_probs = source_totals.selectExpr(
        "*", f"if(terms = 0, 1, {prob_sql('0', 'total')}) AS p"
    )
    return (
        _pairwise_distances(observed_probs, unseen_probs, tiling)
        .selectExpr("*", _RANK)
        .unionByName(overrepresented)
    )


def _fixed_point_ratio(part: str, total: str) -> str:
    """Build SQL for ``1 + floor(10^9 * part / total)``.

    Falls back to slower decimal arithmetic only where a bigint would overflow.
    """
    bigint_sql = f"bigint({part}) * {_WHOLE} DIV {total}"
    decimal_sql = f"CAST({part} AS DECIMAL(20)) * {_WHOLE} DIV {total}"
    return f"1 + if({part} <= {2**63 // _WHOLE}, {bigint_sql}, {decimal_sql})"


def _source_totals(documents: DataFrame, term_stats: FrequentTerms) -> DataFrame:
    """Return per-source ``total`` with per-language ``terms``, ``lang_total`` and ``sources``."""
    source_keys = documents.select(
        *(text_or_empty(name).alias(name) for name in _GROUP)
    )
    source_totals = materialize(
        term_stats.counts.select(*_GROUP, "count")
        .union(source_keys.selectExpr("*", "0L"))
        .groupBy(*_GROUP)
        .agg(F.sum("count").alias("total"))
    )
    lang_totals = (
        term_stats.vocabulary.selectExpr(
            "lang", "1 AS terms", "occurrences", "0 AS sources"
        )
        .union(source_totals.selectExpr("lang", "0", "0L", "1"))
        .groupBy("lang")
        .agg(
            *exprs(
                "sum(terms) terms",
                "sum(occurrences) lang_total",
                "sum(sources) sources",
            )
        )
    )
    return lookup_repeats(source_totals, materialize(lang_totals), ["lang"], "inner")


def _pairwise_distances(
    observed_probs: DataFrame, unseen_probs: DataFrame, tiling: TilingConfig
) -> DataFrame:
    """Compute ``pair`` rows from each source's probability ``p`` for observed and unseen terms."""
    num_panels = f"ceil(sources / {tiling.panel_sources})"
    num_cells = f"terms * least(sources, {2 * tiling.panel_sources})"
    num_slices = f"greatest(ceil({num_cells} / {tiling.cells}), 1)"
    common_cols = (*_GROUP, "p", "sources", "terms")
    probs = observed_probs.selectExpr(
        *common_cols, "number", f"pmod(xxhash64(number), {num_slices}) AS slice"
    ).union(
        unseen_probs.selectExpr(
            *common_cols, "NULL", f"explode(sequence(0, {num_slices} - 1))"
        )
    )
    panel = f"pmod(xxhash64(source), {num_panels})"
    other_panel = f"explode(sequence(0, {num_panels} - 1))"
    return (
        probs.selectExpr("*", f"{panel} AS panel", f"{other_panel} AS other")
        .selectExpr("*", "least(panel, other) AS low", "greatest(panel, other) AS high")
        .drop("sources", "other")
        .groupBy("lang", "slice", "low", "high")
        .applyInArrow(
            _compute_tile_distances,
            "lang string, one string, other string, value bigint",
        )
        .groupBy("lang", "one", "other")
        .agg(F.sum("value").alias("value"))
        .selectExpr("*", "stack(2, one, other, other, one) AS (source, item)")
        .selectExpr(*_GROUP, "'pair' AS part", "item", "value")
    )


def _compute_tile_distances(tile: pa.Table) -> pa.Table:
    """Compute the partial distance over one vocabulary slice for each source pair in the tile."""
    is_observed = pc.is_valid(tile["number"])
    observed = tile.filter(is_observed)
    sources = tile.filter(pc.invert(is_observed))
    names = sources["source"].combine_chunks()
    panels = sources["panel"].to_numpy()
    term_ids, col_idx = np.unique(observed["number"].to_numpy(), return_inverse=True)
    probs = np.repeat(sources["p"].to_numpy()[:, None], len(term_ids) + 1, axis=1)
    probs[pc.index_in(observed["source"], names).to_numpy(), col_idx] = observed[
        "p"
    ].to_numpy()
    # The last column represents a term unseen in both panels. The first slice counts the entire
    # vocabulary as unseen, and every slice subtracts the terms it observes.
    (metadata,) = sources.select(["slice", "terms", "low", "high"])[:1].to_pylist()
    unseen_weight = (0 if metadata["slice"] else metadata["terms"]) - len(term_ids)
    weights = np.append(np.ones(len(term_ids), np.int64), unseen_weight)
    pair_mask = np.triu(
        (panels[:, None] != panels) | (metadata["low"] == metadata["high"]), 1
    )
    distances = [
        (source_probs - probs[row_mask]) ** 2
        // (source_probs + probs[row_mask])
        @ weights
        for source_probs, row_mask in zip(probs, pair_mask)
    ]
    left_idx, right_idx = np.nonzero(pair_mask)
    pairs = {
        "one": names.take(left_idx),
        "other": names.take(right_idx),
        "value": np.concatenate(distances),
    }
    return pa.table({"lang": sources["lang"].take(left_idx), **pairs})
