"""Sample documents that resemble a target corpus using importance resampling (Xie et al., 2023).

The corpus and target are each aggregated into hashed word n-gram counts. Their log ratio is a
fixed-size array, and a document's weight is the sum of its n-grams' entries, so scoring needs no
shuffle. Adding Gumbel noise and taking the top scores gives a weighted sample without replacement.
The noise is derived from a hash of the document ID, so results are reproducible.
"""

import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.llm.regular_sampling import rank_top_n
from hopweave.llm.rows import ID_COLUMNS, ROW_ID_SQL, pack, unpack
from hopweave.llm.terms import Terms, chunks
from hopweave.llm.text import text_or_empty
from hopweave.plans.checkpoints import Checkpoint

_WORD_CHARACTERS = ascii_letters + digits
# Logarithms are stored as fixed-point integers, so sums are exact regardless of order.
_SCALE = 1_000
_CHUNK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that maps n-grams of up to ``longest`` words into ``buckets`` by CRC-32.

    A word is a run of ASCII letters, digits and non-ASCII characters. Words are lowercased and
    joined by spaces before hashing.
    """

    longest: int = 3
    buckets: int = 10_000

    def count(self, documents: DataFrame) -> np.ndarray:
        """Count the n-grams in each hash bucket across all documents."""

        def count_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.buckets + 1, np.int64)
            for chunk in chunks(batches, _CHUNK_BYTES):
                for buckets in self._ending_at(Terms(chunk["text"], _WORD_CHARACTERS)):
                    counts += np.bincount(buckets, minlength=len(counts))
            nonzero_buckets = np.flatnonzero(counts[:-1])
            yield pa.record_batch(
                {"bucket": nonzero_buckets, "features": counts[nonzero_buckets]}
            )

        texts = documents.select(text_or_empty().cast("binary").alias("text"))
        partial_counts = texts.mapInArrow(
            count_partition, "bucket bigint, features bigint"
        )
        totals = partial_counts.groupBy("bucket").sum("features").toArrow()
        counts = np.zeros(self.buckets, np.int64)
        counts[totals[0].to_numpy()] = totals[1].to_numpy()
        return counts

    def weigh(self, text: Column, bucket_weights: np.ndarray) -> Column:
        """Return a struct of ``n_words``, ``n_features`` and ``weight`` (summed bucket weights)."""
        padded_weights = np.append(bucket_weights, 0)

        def compute_chunk_weights(chunk: pa.Table) -> pa.StructArray:
            words = Terms(chunk["text"], _WORD_CHARACTERS)
            position_weights = sum(
                padded_weights[buckets] for buckets in self._ending_at(words)
            )
            doc_weights = np.diff(
                np.append(0, np.cumsum(position_weights))[words.borders]
            )
            num_words = np.diff(words.borders)
            num_features = sum(
                np.maximum(num_words - offset, 0) for offset in range(self.longest)
            )
            columns = {
                "n_words": num_words,
                "n_features": num_features,
                "weight": doc_weights,
            }
            return pa.record_batch(columns).to_struct_array()

        @F.arrow_udf("n_words bigint, n_features bigint, weight bigint")
        def compute_weights(texts: pa.Array) -> pa.Array:
            text_chunks = chunks([pa.record_batch({"text": texts})], _CHUNK_BYTES)
            return pa.concat_arrays(
                [compute_chunk_weights(chunk) for chunk in text_chunks]
            )

        return compute_weights(text_or_empty(text).cast("binary"))

    def _ending_at(self, words: Terms) -> Iterator[np.ndarray]:
        """For each n, yield the bucket of the n-gram ending at each word, or ``buckets`` if none.

        Only distinct words are hashed. CRCs are linear, so the CRC of a longer n-gram is derived
        from the CRC of its prefix and the CRC and length of its last word.
        """
        vocab = words.distinct.to_numpy(zero_copy_only=False)
        space_crc = zlib.crc32(b" ")
        word_crcs = np.fromiter(map(zlib.crc32, vocab), np.uint32, len(vocab))
        lengths, length_idx = np.unique(
            pc.binary_length(words.distinct), return_inverse=True
        )
        suffix_crcs = word_crcs ^ _shift_crcs(
            np.full_like(word_crcs, space_crc),
            _build_crc_shift_tables(lengths),
            length_idx,
        )
        tables = _build_crc_shift_tables(lengths + 1)
        length_idx = length_idx[words.numbers]
        crcs = word_crcs[words.numbers]
        suffix_crcs = suffix_crcs[words.numbers]
        crosses_boundary = np.zeros(len(crcs) + self.longest, bool)
        for offset in range(self.longest):
            if offset:
                crcs = _shift_crcs(np.roll(crcs, 1), tables, length_idx) ^ suffix_crcs
                crosses_boundary[words.borders + offset - 1] = True
            yield np.where(
                crosses_boundary[: len(crcs)], self.buckets, crcs % self.buckets
            )


def log_ratios(target_counts: np.ndarray, corpus_counts: np.ndarray) -> np.ndarray:
    """Return each bucket's scaled target-to-corpus log probability ratio with add-one smoothing."""
    target = target_counts + 1.0
    corpus = corpus_counts + 1.0
    ratios = target * corpus.sum() / (corpus * target.sum())
    return np.array(
        [math.floor(_SCALE * math.log(ratio)) for ratio in ratios], np.int64
    )


def importance_resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    *,
    features: HashedNgrams = HashedNgrams(),
    seed: int = 42,
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Sample ``percent`` of documents with at least ``min_words``, weighted toward ``target``.

    Returns every row with ``n_features``, its log ``weight`` and Gumbel-perturbed ``score`` (both
    in thousandths), and its 1-based ``rank`` by descending score, which is null if not sampled. The
    sample size is rounded down. ``target`` needs only a ``text`` column and may be empty.

    Null and empty texts have no features and a weight of 0. Ties are broken by ascending
    ``doc_id``; null IDs sort last and get the same noise as an empty ID. Duplicate rows count
    separately and get consecutive ranks if sampled. Other columns are ignored unless listed in
    ``keep``. Long texts are not truncated, and empty input returns no rows.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    bucket_weights = log_ratios(features.count(target), features.count(documents))
    weighted = pack(
        documents,
        keep,
        id="bigint(doc_id)",
        sums=features.weigh(F.col("text"), bucket_weights),
    )
    id_hash = f"bigint(conv(left(sha2(concat('{seed}:', nvl(string(id), '')), 256), 8), 16, 10))"
    noise = f"floor({-_SCALE} * ln(-ln(({id_hash} + 0.5D) / {2**32})))"
    columns = (
        "row",
        "id",
        "sums.*",
        f"sums.weight + {noise} AS score",
        f"{ROW_ID_SQL} AS serial",
    )
    is_eligible = f"n_words >= {min_words}"
    scored = Checkpoint(
        weighted.selectExpr(*columns), eligible=f"count_if({is_eligible})"
    )
    sort_keys = scored.rows.filter(is_eligible).selectExpr(
        "-score AS lack", "bigint(id IS NULL) AS nameless", "nvl(id, 0) AS id", "serial"
    )
    sample_size = scored.metrics["eligible"] * percent // 100
    sampled = Checkpoint(
        rank_top_n(sort_keys, sample_size), lowest=f"nvl(-max(lack), {2**63 - 1})"
    )
    # Only rows at or above the lowest sampled score are shuffled for the rank join.
    is_candidate = F.expr(f"{is_eligible} AND score >= {sampled.metrics['lowest']}")
    ranks = sampled.rows.select("serial", "rank")
    ranked = scored.rows.filter(is_candidate).join(ranks, "serial", "left")
    result = ranked.unionByName(
        scored.rows.filter(~is_candidate), allowMissingColumns=True
    )
    return unpack(result, "n_features", "weight", "score", "rank")


def _build_crc_shift_tables(lengths: np.ndarray) -> np.ndarray:
    """Build flattened CRC shift lookup tables, indexed by length, byte position and byte value."""
    tables = np.zeros((len(lengths), 4, 1), np.uint32)
    zeros = [bytes(length) for length in lengths.tolist()]
    basis = [
        [zlib.crc32(run, 1 << bit) ^ zlib.crc32(run) for bit in range(32)]
        for run in zeros
    ]
    for bit in np.split(np.array(basis, np.uint32).reshape(-1, 4, 8), 8, axis=2):
        tables = np.concatenate([tables, tables ^ bit], axis=2)
    return tables.ravel()


def _shift_crcs(
    crcs: np.ndarray, tables: np.ndarray, length_idx: np.ndarray
) -> np.ndarray:
    """Return each CRC's contribution to the CRC after appending ``lengths[length_idx]`` bytes."""
    shifted = np.zeros_like(crcs)
    table_offsets = length_idx << 10
    for byte_pos in range(4):
        shifted ^= tables.take(
            table_offsets + (byte_pos << 8 | crcs >> 8 * byte_pos & 255)
        )
    return shifted
