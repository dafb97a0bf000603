"""Find terms with high document frequency using iterative prefix pruning.

Most distinct terms in a crawl are rare, and many are long. A term's document frequency cannot
exceed that of its prefix, so terms are first aggregated by their leading bytes. Prefixes below the
threshold are pruned, and the rest double in length at each level until they are complete terms. A
Bloom filter of the remaining prefixes drops other terms before any shuffle. Beyond a few million
prefixes its false positive rate rises, which affects performance but not correctness.

The texts are scanned once. Within a document, each prefix is attributed to its first term in byte
order. The ``opens`` column counts these attributions per term and level, so summing it by prefix
gives the exact document frequency.
"""

import itertools
from collections.abc import Iterable, Iterator
from functools import partial
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import exprs
from hopweave.llm.rows import ROW_ID_SQL
from hopweave.llm.source_counts import PACKED_SCHEMA, SourceCounts, sum_partial_counts
from hopweave.llm.terms import Terms, chunks
from hopweave.llm.text import text_or_empty
from hopweave.plans.checkpoints import Checkpoint, materialize
from hopweave.plans.iteration import union_all

CHUNK_BYTES = 16 * 2**20
_FIRST_PREFIX_BYTES = 4
# Size, in 64-bit words, of the broadcast Bloom filter of remaining prefixes.
_FILTER_WORDS = 2**18

_TALLY = (
    f"lang string, term binary, opens array<int>, occurrences bigint, {PACKED_SCHEMA}"
)


class FrequentTerms(NamedTuple):
    """Materialized vocabulary and per-source term counts.

    Attributes:
        vocabulary: One row per ``lang`` and frequent ``term``, with its ``documents`` and
            ``occurrences`` counts in that language and a unique ID, ``number``.
        counts: The same columns per ``source`` containing the term, plus that source's ``count``.
    """

    vocabulary: DataFrame
    counts: DataFrame


def frequent_terms(
    documents: DataFrame, min_documents: int, chunk_bytes: int = CHUNK_BYTES
) -> FrequentTerms:
    """Return the terms that occur in at least ``min_documents`` rows of their ``lang``.

    A term is a run of ASCII letters and non-ASCII characters, with ASCII letters lowercased. A null
    ``text``, ``lang`` or ``source`` is treated as an empty string, duplicate rows count as separate
    documents, and other columns are ignored. Long texts and terms are not truncated, and empty
    input returns no terms. Each task processes about ``chunk_bytes`` of text at a time.
    """
    partial_counts = Checkpoint(count_terms(documents, chunk_bytes))
    complete_terms = [
        level.filter("is_complete")
        for level in find_frequent_prefixes(partial_counts.rows, min_documents)
    ]
    vocabulary = materialize(
        union_all(complete_terms).selectExpr(
            "lang",
            "prefix AS term",
            "documents",
            "occurrences",
            f"{ROW_ID_SQL} AS number",
        )
    )
    counts = materialize(
        sum_partial_counts(
            _apply_bloom_filter(partial_counts.rows, "term", vocabulary, "term")
        )
        .join(vocabulary, ["term", "lang"])
        .selectExpr("*", "posexplode(sources) AS (place, source)")
        .selectExpr(*vocabulary.columns, "source", "counts[place] AS count")
    )
    partial_counts.discard()
    term_str = F.col("term").cast("string")
    return FrequentTerms(
        vocabulary.withColumn("term", term_str), counts.withColumn("term", term_str)
    )


def count_terms(documents: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Return partial counts, including per-level ``opens``, by chunk, ``lang`` and ``term``."""
    texts = documents.select(
        *(text_or_empty(name).alias(name) for name in ("lang", "source")),
        text_or_empty().cast("binary").alias("text"),
    )
    return texts.mapInArrow(
        partial(_count_chunk_terms, chunk_bytes=chunk_bytes), _TALLY
    )


def find_frequent_prefixes(
    partial_counts: DataFrame, min_documents: int
) -> Iterator[DataFrame]:
    """Yield one DataFrame per level with each ``lang`` and ``prefix`` meeting ``min_documents``.

    ``is_complete`` marks prefixes shorter than the level's width, which are complete terms.
    """
    candidates = partial_counts
    for level in itertools.count():
        width = _FIRST_PREFIX_BYTES << level
        frequent_prefixes = Checkpoint(
            candidates.groupBy(*exprs("lang", f"substring(term, 1, {width}) AS prefix"))
            .agg(
                *exprs(
                    f"sum(opens[{level}]) AS documents",
                    "sum(occurrences) AS occurrences",
                )
            )
            .filter(f"documents >= {min_documents}")
            .selectExpr("*", f"length(prefix) < {width} AS is_complete"),
            unfinished="count_if(NOT is_complete)",
        )
        yield frequent_prefixes.rows
        if not frequent_prefixes.metrics["unfinished"]:
            return
        long_terms = partial_counts.filter(f"length(term) >= {width}")
        incomplete = frequent_prefixes.rows.filter("NOT is_complete")
        candidates = _apply_bloom_filter(
            long_terms, f"substring(term, 1, {width})", incomplete, "prefix"
        )


def _apply_bloom_filter(
    rows: DataFrame, value: str, build_df: DataFrame, build_key: str
) -> DataFrame:
    """Filter ``rows`` on ``lang`` and ``value`` using a Bloom filter built from ``build_df``.

    The filter has a fixed size and is broadcast, so ``rows`` is not shuffled. False positives are
    below the frequency threshold and are dropped by the next count.
    """
    word_idx = f"pmod(_hash, {_FILTER_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (46, 52, 58)
    )
    bloom_filter = (
        build_df.selectExpr(f"xxhash64(lang, {build_key}) AS _hash")
        .groupBy(F.expr(f"{word_idx} AS word"))
        .agg(F.expr(f"bit_or({mask}) AS bits"))
    )
    probe_df = rows.selectExpr("*", f"xxhash64(lang, {value}) AS _hash")
    might_contain = F.expr(f"word = {word_idx} AND ({mask}) & ~bits = 0")
    return probe_df.join(F.broadcast(bloom_filter), might_contain).select(*rows.columns)


def _count_chunk_terms(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, chunk_bytes):
        indexed = pa.table({"lang": chunk["lang"], "row": np.arange(len(chunk))})
        by_lang = indexed.group_by("lang", use_threads=False).aggregate(
            [("row", "list")]
        )
        for row_indices in by_lang["row_list"]:
            texts = chunk.take(row_indices.values)
            terms = Terms(texts["text"], ascii_letters)
            if len(terms.distinct):
                yield from _count_language_terms(terms, texts).to_batches(
                    max_chunksize=2**15
                )


def _count_language_terms(terms: Terms, texts: pa.Table) -> pa.Table:
    """Compute the :func:`count_terms` rows for texts in a single language."""
    sort_idx = pc.sort_indices(terms.distinct).to_numpy()
    sorted_terms = terms.distinct.take(sort_idx)
    ranks = np.argsort(sort_idx)[terms.numbers]
    doc_idx = np.repeat(np.arange(len(texts)), np.diff(terms.borders))
    sources = texts["source"].combine_chunks().dictionary_encode()
    term_source_keys, counts = np.unique(
        ranks << 32 | sources.indices.to_numpy()[doc_idx], return_counts=True
    )
    doc_term_keys, _ = np.unique(doc_idx << 32 | ranks, return_counts=True)
    return pa.table(
        {
            "lang": pa.repeat(texts["lang"][0], len(sort_idx)),
            "term": sorted_terms.cast(pa.binary()),
            "opens": _count_first_prefix_occurrences(
                sorted_terms, doc_term_keys >> 32, doc_term_keys & 0xFFFFFFFF
            ),
            "occurrences": np.bincount(ranks),
            **SourceCounts.of_pairs(
                term_source_keys, counts, sources.dictionary
            ).pack(),
        }
    )


def _count_first_prefix_occurrences(
    sorted_terms: pa.Array, doc_idx: np.ndarray, ranks: np.ndarray
) -> pa.ListArray:
    """Count the documents in which each term is the first with its prefix, at each of its levels.

    Document ``doc_idx[n]`` contains term ``ranks[n]``. These pairs must be distinct and sorted.
    """
    lengths = pc.binary_length(sorted_terms).to_numpy()
    num_levels = 1 + np.searchsorted(
        _FIRST_PREFIX_BYTES << np.arange(32), lengths, side="right"
    )
    offsets = np.append(0, np.cumsum(num_levels)).astype(np.int32)
    counts = np.zeros(offsets[-1], np.int32)
    for level in range(num_levels.max()):
        prefixes = pc.binary_slice(sorted_terms, 0, _FIRST_PREFIX_BYTES << level)
        prefix_ids = prefixes.dictionary_encode().indices.to_numpy()[ranks]
        is_first = np.append(True, (np.diff(doc_idx) != 0) | (np.diff(prefix_ids) != 0))
        level_counts = np.bincount(ranks[is_first], minlength=len(num_levels))
        has_level = num_levels > level
        counts[offsets[:-1][has_level] + level] = level_counts[has_level]
        has_next_level = (num_levels > level + 1)[ranks]
        doc_idx = doc_idx[has_next_level]
        ranks = ranks[has_next_level]
    return pa.ListArray.from_arrays(offsets, counts)
