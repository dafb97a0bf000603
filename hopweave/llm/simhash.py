"""Near-duplicate clustering with 64-bit SimHash fingerprints.

Fingerprints that differ in at most ``d`` bits have the same byte in at least ``8 - d`` of their
eight positions. An inverted index from (position, byte) to fingerprints generates candidate pairs.
Within a posting list, each pair's matching bytes are counted, pairs below that minimum are dropped,
and the rest are verified by Hamming distance.

A byte has only 256 values, so posting lists grow with the corpus. An oversized list is therefore
split on an additional byte position. This loses no pairs: a pair's ``k``-th matching position
(zero-based) is at most ``d + k``, and the list is split on every position up to that bound.
Identical fingerprints are deduplicated before indexing.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hopweave.functions.contraction import label_chunks
from hopweave.llm.classes import min_per_component
from hopweave.llm.rows import ID_COLUMNS, ROW_ID_SQL, pack, unpack
from hopweave.llm.text import map_texts
from hopweave.plans.checkpoints import Checkpoint, materialize
from hopweave.plans.iteration import union_all
from hopweave.plans.skew import lookup_repeats

_POSITIONS = 8
_HASH_SEED = 42
_LINKS_IN_MEMORY = 250_000
_SAMPLES_PER_LIST = 4
_BROADCAST_LISTS = 300_000
_POSTING_LIST_KEY = ["mask", "bytes"]


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a BIGINT fingerprint as the bitwise majority of the shingles' XXH64 hashes.

    A tie leaves the bit unset. Text with no words has fingerprint 0.
    """
    return map_texts(partial(_fingerprint, shingle_words=shingle_words), text, "bigint")


def simhash_clusters(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    keep: Sequence[str] = ID_COLUMNS,
    list_length: int = 64,
) -> DataFrame:
    """Cluster documents by linking fingerprints within Hamming distance ``max_distance``.

    Returns ``fingerprint``, ``component_id`` (the smallest ``doc_id`` in the connected component)
    and ``kept`` (true for exactly one row per component). Posting lists longer than roughly
    ``list_length`` are split, which affects only how the work is distributed.

    Null and blank texts have fingerprint 0 and are matched like any other text. A null ``doc_id``
    sorts last, so ``component_id`` is null only if no member has an id. Among duplicate rows, at
    most one is kept. Other columns are ignored unless listed in ``keep``. Long texts are hashed
    without truncation, and empty input returns no rows.
    """
    if not 0 <= max_distance < _POSITIONS:
        raise ValueError("max_distance must be from 0 to 7")
    rank = f"struct(doc_id IS NULL AS last, doc_id, xxhash64(text) AS tie, {ROW_ID_SQL} AS serial)"
    rows = materialize(
        pack(documents, keep, id=simhash(F.col("text"), shingle_words), rank=rank)
    )
    fingerprints = materialize(rows.groupBy("id").agg(F.min("rank").alias("least")))
    edges = _posting_lists(fingerprints, max_distance, list_length).mapInArrow(
        partial(_spanning_links, max_distance=max_distance), "src bigint, dst bigint"
    )
    representatives = min_per_component(
        fingerprints, materialize(edges.filter("src <> dst"))
    )
    return unpack(
        lookup_repeats(rows, representatives, ["id"], "inner"),
        fingerprint="id",
        component_id="least.doc_id",
        kept="least.serial = rank.serial",
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _posting_lists(
    fingerprints: DataFrame, max_distance: int, list_length: int
) -> DataFrame:
    """Group fingerprints that share ``bytes`` under a ``mask`` into short ``members`` arrays."""
    to_split = fingerprints.selectExpr("id", "0L AS mask", "-1 AS position")
    oversized = _find_oversized_lists(to_split, max_distance, list_length)
    finalized = []
    for last_position in range(max_distance, _POSITIONS):
        postings = _split_postings(to_split, last_position)
        if oversized.metrics["lists"] <= _BROADCAST_LISTS:
            postings = postings.join(
                F.broadcast(oversized.rows), _POSTING_LIST_KEY, "left"
            )
        else:
            postings = materialize(
                lookup_repeats(postings, oversized.rows, _POSTING_LIST_KEY, "left")
            )
        finalized.append(
            postings.filter("length IS NULL").selectExpr(
                *_POSTING_LIST_KEY, "0L AS tile", "id"
            )
        )
        to_split = postings.filter("length IS NOT NULL")
    lists = union_all([*finalized, _tile_postings(to_split, 8 * list_length)]).groupBy(
        *_POSTING_LIST_KEY, "tile"
    )
    return lists.agg(F.collect_list("id").alias("members")).filter("size(members) > 1")


def _find_oversized_lists(
    root_postings: DataFrame, max_distance: int, list_length: int
) -> Checkpoint:
    """Find oversized posting lists at every split depth in a single aggregation.

    Each ``length`` is estimated from a sample of the fingerprints. Sampling affects only where
    lists are split; any choice of splits finds the same pairs.
    """
    stride = max(list_length // _SAMPLES_PER_LIST, 1)
    levels = [root_postings.filter(f"pmod(xxhash64(0, id), {stride}) = 0")]
    for last_position in range(max_distance, _POSITIONS):
        levels.append(_split_postings(levels[-1], last_position))
    lengths = (
        union_all(levels[1:])
        .groupBy(*_POSTING_LIST_KEY)
        .agg((F.count("*") * stride).alias("length"))
    )
    return Checkpoint(lengths.filter(f"length > {list_length}"), lists="count(*)")


def _split_postings(postings: DataFrame, last_position: int) -> DataFrame:
    """Extend each posting's key by one byte, emitting a row for every possible next position."""
    positions = F.explode(F.expr(f"sequence(position + 1, {last_position})"))
    return (
        postings.select("id", "mask", positions.alias("position"))
        .withColumn("mask", F.expr("mask | shiftleft(255L, 8 * position)"))
        .withColumn("bytes", F.expr("id & mask"))
    )


def _tile_postings(postings: DataFrame, bucket_size: int) -> DataFrame:
    """Hash-bucket lists that cannot be split on another byte, with one ``tile`` per bucket pair."""
    num_buckets = f"ceil(length / {bucket_size})"
    return postings.selectExpr(
        "*",
        f"pmod(xxhash64(id), {num_buckets}) AS own",
        f"explode(sequence(0, {num_buckets} - 1)) AS other",
    ).selectExpr(
        *_POSTING_LIST_KEY,
        "shiftleft(least(own, other), 32) | greatest(own, other) AS tile",
        "id",
    )


def _spanning_links(
    lists: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges that form a path through each connected component of similar pairs.

    A path preserves the connectivity of the full set of pairs and avoids high-degree vertices.
    """
    for components in label_chunks(
        _find_similar_pairs(lists, max_distance), 0, _LINKS_IN_MEMORY
    ):
        ids, labels = (
            column.to_numpy() for column in components.sort_by("label").columns
        )
        same_label_as_prev = np.append(False, labels[1:] == labels[:-1])
        predecessors = np.where(same_label_as_prev, np.roll(ids, 1), labels)
        yield pa.record_batch([ids, predecessors], names=["src", "dst"])


def _find_similar_pairs(
    lists: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs in each posting list that differ in at most ``max_distance`` bits.

    Members are paired at increasing offsets, prefiltered by matching byte count, then verified by
    Hamming distance.
    """
    for batch in lists:
        members = batch["members"].flatten().to_numpy()
        lengths = batch["members"].value_lengths().to_numpy()
        list_ends = np.repeat(np.cumsum(lengths), lengths)
        indices = np.arange(len(members))
        for offset in range(1, lengths.max(initial=0)):
            indices = indices[indices + offset < list_ends[indices]]
            a, b = members[indices], members[indices + offset]
            matching_bytes = (
                (a.view(np.uint8) == b.view(np.uint8))
                .reshape(-1, _POSITIONS)
                .sum(axis=1)
            )
            is_candidate = matching_bytes >= _POSITIONS - max_distance
            a, b = a[is_candidate], b[is_candidate]
            is_similar = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            if is_similar.any():
                yield pa.record_batch([a[is_similar], b[is_similar]], names=["a", "b"])
