"""MinHash signatures and near-duplicate clustering with locality-sensitive hashing (LSH).

A signature holds the minimum hash of a text's shingles under each of many universal hash functions.
Two signatures match at a position with probability equal to the texts' Jaccard similarity. Texts
that match on a whole band share a bucket, and candidates within a bucket are verified using the
exact similarity of their shingle sets.

Candidate pairs are never materialized. Each task verifies a bounded slice of a bucket and returns
one link per text. One representative per cluster is then sliced and verified the same way, for as
long as each round halves the bucket. This connects a group of near-duplicates in time linear in its
size. Only texts still outside their bucket's largest cluster are verified against all its slices.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import exprs
from hopweave.llm.classes import min_per_component
from hopweave.llm.rows import ID_COLUMNS, ROW_ID_SQL, pack, unpack
from hopweave.llm.text import compress_text, shingle_hashes, text_or_empty
from hopweave.operators.components import label_components
from hopweave.plans.checkpoints import Checkpoint, materialize, prompt_shuffle_cleanup
from hopweave.plans.skew import skew_join, lookup_repeats

_PLACE_BYTES = 4
_SHINGLES_AT_ONCE = 1024
_TEXTS_PER_SLICE = 1024
_MATRIX_CELLS = 2**22
# Max candidates for prefiltering the corpus by broadcast join. Above this, all of it is shuffled.
_BROADCAST_KEYS = 2_000_000
_OWN_SLICE = "pmod(xxhash64(id, bucket, slices), slices) AS tile"


@dataclass(frozen=True)
class MinHash:
    """Computes signatures of ``bands * band_places`` hashes over lowercased word shingles.

    With the defaults, texts with a similarity of 0.8 share a band with probability 0.99995.
    """

    shingle_words: int = 5
    bands: int = 25
    band_places: int = 5
    seed: int = 0

    def shingle_set(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes."""
        hashes = np.sort(shingle_hashes(text, self.shingle_words))
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def signature(self, text: bytes) -> bytes:
        """Return the MinHash signature, with 4 bytes per position.

        Each position holds the minimum of ``a * shingle`` modulo 2^32 for a random odd ``a``.
        These permutations are a universal family (Dietzfelbinger et al., 1997).
        """
        keys = (shingle_hashes(text, self.shingle_words) >> 32).astype(np.uint32) | 1
        min_hashes = np.full(len(self._factors), 2**32 - 1, np.uint32)
        for start in range(0, len(keys), _SHINGLES_AT_ONCE):
            permuted = self._factors * keys[start : start + _SHINGLES_AT_ONCE]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return min_hashes.astype(">u4").tobytes()

    @cached_property
    def _factors(self) -> np.ndarray:
        shape = (self.bands * self.band_places, 1)
        return np.random.default_rng(self.seed).integers(0, 2**32, shape, np.uint32) | 1


def compute_signatures(texts: Column, hasher: MinHash = MinHash()) -> Column:
    """Compute a binary signature for each element of the ``texts`` array, treating null as empty.

    Signatures are cached for texts that repeat in nearby rows, as in a table of revisions.
    """

    @F.arrow_udf("array<binary>")
    def minhash_udf(rows: pa.Array) -> pa.Array:
        signature = lru_cache(maxsize=8)(hasher.signature)
        rows = rows.cast(pa.list_(pa.binary()))
        row_signatures = (
            [signature(text or b"") for text in row.as_py() or ()] for row in rows
        )
        return pa.array(row_signatures, rows.type)

    return minhash_udf(texts)


def estimate_jaccard(one: Column, other: Column) -> Column:
    """Estimate Jaccard similarity as the fraction of positions where two signatures match."""
    offsets = F.sequence(F.lit(1), F.length(one), F.lit(_PLACE_BYTES))
    width = F.lit(_PLACE_BYTES)
    matches = F.filter(
        offsets, lambda pos: one.substr(pos, width) == other.substr(pos, width)
    )
    return F.size(matches) / F.size(offsets)


def minhash_clusters(
    documents: DataFrame,
    threshold: float = 0.8,
    hasher: MinHash = MinHash(),
    *,
    keep: Sequence[str] = ID_COLUMNS,
    slice_bytes: int = 2 * 2**20,
) -> DataFrame:
    """Cluster documents that are transitively linked by a similarity of at least ``threshold``.

    Returns ``class_id``, the smallest ``doc_id`` in the cluster. Each task holds at most two slices
    of about ``slice_bytes`` of text; the slice size does not affect the result.

    Null and blank texts form one cluster, and duplicate rows share a cluster. ``class_id`` is null
    only if no member has an id. Other columns are ignored unless listed in ``keep``. Long texts are
    not truncated, and empty input returns no rows.
    """
    text = text_or_empty()
    digest = F.unhex(F.sha2(text, 256))
    weight = F.greatest(F.octet_length(text) / slice_bytes, F.lit(1 / _TEXTS_PER_SLICE))
    columns = {
        "digest": digest,
        "weight": weight,
        "signature": compute_signatures(F.array(text), hasher)[0],
    }
    hashed = pack(documents, keep, doc_id="doc_id", **columns)
    aggs = exprs(
        "min(doc_id) AS least", "min(weight) AS weight", "first(buckets) AS buckets"
    )
    with prompt_shuffle_cleanup(documents.sparkSession):
        rows = materialize(
            hashed.withColumn("buckets", _buckets(hasher)).drop("signature")
        )
        distinct = materialize(
            rows.groupBy("digest").agg(*aggs).selectExpr("*", f"{ROW_ID_SQL} id")
        )
        members = _find_lsh_candidates(distinct)
        candidates = distinct.join(members, "id", "left_semi").select("digest", "id")
        texts = _fetch_candidate_texts(
            candidates, documents.select(digest.alias("digest"), text.alias("text"))
        )
        verify = partial(
            _verified_links, texts=texts.rows, hasher=hasher, threshold=threshold
        )
        links = verify(members.selectExpr("*", _OWN_SLICE))
        if not (multi_slice := members.filter("slices > 1")).isEmpty():
            representatives = multi_slice
            while not (
                representatives := _select_representatives(representatives, links)
            ).isEmpty():
                links = links.union(verify(representatives.selectExpr("*", _OWN_SLICE)))
            links = links.union(verify(_build_cross_slice_tiles(multi_slice, links)))
        texts.discard()
        clusters = distinct.select("digest", "id").join(
            min_per_component(distinct, links), "id"
        )
        clusters = materialize(clusters.select("digest", "least"))
    return unpack(lookup_repeats(rows, clusters, ["digest"], "inner"), class_id="least")


def _buckets(hasher: MinHash) -> Column:
    width = hasher.band_places * _PLACE_BYTES
    bands = (
        F.substring("signature", 1 + band * width, width)
        for band in range(hasher.bands)
    )
    return F.array(
        *(F.xxhash64(F.lit(band_id), band) for band_id, band in enumerate(bands))
    )


def _find_lsh_candidates(distinct: DataFrame) -> DataFrame:
    """Run the LSH band join. Returns ``bucket``, ``id``, ``weight`` and ``slices`` per bucket."""
    entries = distinct.selectExpr(
        "explode(buckets) AS bucket", "id", "least(weight, 1) AS weight"
    )
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(
            *exprs(
                "count(*) AS texts",
                "sum(weight) AS weight",
                "bit_xor(xxhash64(id)) AS crowd",
            )
        )
        .filter("texts > 1")
        # Near-duplicates collide in many bands, so deduplicate buckets with identical members.
        .groupBy("crowd", "texts")
        .agg(*exprs("min(bucket) AS bucket", "ceil(max(weight)) AS slices"))
        .select("bucket", "slices")
    )
    return materialize(
        skew_join(entries, materialize(shared_buckets), "bucket", "inner")
    )


def _fetch_candidate_texts(candidates: DataFrame, texts: DataFrame) -> Checkpoint:
    """Join candidates to texts on ``digest``, returning ``id`` and compressed text (``packed``)."""
    checkpoint = Checkpoint(candidates, found="count(*)")
    if checkpoint.metrics["found"] <= _BROADCAST_KEYS:
        keys = F.broadcast(checkpoint.rows.select(F.xxhash64("digest").alias("key")))
        texts = texts.join(keys, F.xxhash64("digest") == F.col("key"), "left_semi")
    compressed = texts.select("digest", compress_text(F.col("text")).alias("packed"))
    return Checkpoint(
        compressed.dropDuplicates(["digest"])
        .join(checkpoint.rows, "digest")
        .drop("digest")
    )


def _with_cluster_labels(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add each member's cluster ``label``, based on the ``links`` found so far."""
    labelled = members.join(materialize(label_components(links)), "id", "left")
    return labelled.withColumn("label", F.expr("nvl(label, id)"))


def _select_representatives(members: DataFrame, links: DataFrame) -> DataFrame:
    """Select one member per cluster, in buckets where this at least halves the slice count."""
    multi_slice = members.filter("slices > 1")
    if multi_slice.isEmpty():
        return multi_slice
    aggs = exprs("min(id) AS id", "min_by(weight, id) AS weight")
    clusters = _with_cluster_labels(multi_slice, links).groupBy(
        "bucket", "slices", "label"
    )
    representatives = materialize(clusters.agg(*aggs))
    halved_buckets = (
        representatives.groupBy("bucket", F.col("slices").alias("before"))
        .agg(*exprs("count(*) AS classes", "ceil(sum(weight)) AS slices"))
        .filter("classes > 1 AND 2 * slices <= before")
        .select("bucket", "slices")
    )
    selected = skew_join(
        representatives.select("bucket", "id", "weight"),
        materialize(halved_buckets),
        "bucket",
        "inner",
    )
    return materialize(selected)


def _build_cross_slice_tiles(members: DataFrame, links: DataFrame) -> DataFrame:
    """Build tiles covering all pairs in a bucket, except pairs within its largest cluster."""
    labelled = materialize(_with_cluster_labels(members, links))
    unresolved_buckets = (
        labelled.groupBy("bucket", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            *exprs(
                "max_by(label, weight) AS main",
                "ceil(max(weight)) AS inside",
                "ceil(sum(weight) - max(weight)) AS outside",
            )
        )
        .filter("outside > 0")
    )
    hash_sql = "xxhash64(id, bucket)"
    own_slice = f"if(label = main, outside + pmod({hash_sql}, inside), pmod({hash_sql}, outside))"
    other_slices = "sequence(0, if(label = main, outside, outside + inside) - 1)"
    return (
        skew_join(labelled, materialize(unresolved_buckets), "bucket", "inner")
        .selectExpr(
            "bucket", "id", f"{own_slice} AS own", f"explode({other_slices}) AS other"
        )
        .selectExpr(
            "*", "shiftleft(least(own, other), 32) | greatest(own, other) AS tile"
        )
    )


def _verified_links(
    tiles: DataFrame, texts: DataFrame, hasher: MinHash, threshold: float
) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        # Connected components keys each link by its smaller id, so link to the cluster's largest.
        tile = tile.sort_by([("id", "descending")])
        decompress = zstandard.ZstdDecompressor().decompress
        shingle_sets = [
            hasher.shingle_set(decompress(blob)) for blob in tile["packed"].to_pylist()
        ]
        ids = tile["id"].to_numpy()
        roots = ids[_min_component_labels(_jaccard_matrix(shingle_sets) >= threshold)]
        return pa.table({"src": ids[ids != roots], "dst": roots[ids != roots]})

    grouped = (
        tiles.select("bucket", "tile", "id").join(texts, "id").groupBy("bucket", "tile")
    )
    return materialize(grouped.applyInArrow(verify_tile, "src bigint, dst bigint"))


def _jaccard_matrix(sets: list[np.ndarray]) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities from the incidence matrix of shared shingles."""
    sizes = np.array([len(shingles) for shingles in sets])
    _, shingle_ids, doc_freq = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingle_ids] > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    columns = np.cumsum(doc_freq > 1)[shingle_ids[is_shared]] - 1
    intersections = np.zeros((len(sets), len(sets)))
    num_columns = columns.max(initial=-1) + 1
    block_width = _MATRIX_CELLS // len(sets)
    for start in range(0, num_columns, block_width):
        in_block = (start <= columns) & (columns < start + block_width)
        incidence = np.zeros(
            (len(sets), min(block_width, num_columns - start)), np.float32
        )
        incidence[rows[in_block], columns[in_block] - start] = 1
        intersections += incidence @ incidence.T
    return intersections / (sizes[:, None] + sizes - intersections)


def _min_component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric boolean matrix with the smallest index in its component."""
    labels = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if labels[root] < 0 else []
        while len(frontier):
            labels[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
