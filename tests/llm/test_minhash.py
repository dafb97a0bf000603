import random

import pytest
from pyspark.sql import functions as F

from hopweave.llm import minhash
from hopweave.llm.minhash import (
    MinHash,
    estimate_jaccard,
    minhash_clusters,
    compute_signatures,
)
from tests.helpers import collect_sorted
from tests.llm import plain
from tests.llm.corpora import (
    Document,
    make_documents_df,
    mutate_text,
    texts_to_documents,
    generate_text,
)


def brute_force_clusters(rows: list[Document]) -> list[tuple]:
    ids = [doc_id for doc_id, _, _ in rows]
    shingle_sets = [set(plain.shingles(text, 5)) for _, text, _ in rows]
    cluster_ids = plain.cluster_ids(
        ids, shingle_sets, lambda a, b: plain.jaccard(a, b) >= 0.8
    )
    return sorted(zip(ids, cluster_ids), key=repr)


def test_clusters_match_brute_force(spark, awkward):
    assert collect_sorted(
        minhash_clusters(make_documents_df(spark, awkward))
    ) == brute_force_clusters(awkward)


def test_splitting_skewed_bucket_preserves_clusters(strained_spark, monkeypatch):
    """With a single one-row LSH band, most texts share a bucket but few pairs share a slice of it."""
    monkeypatch.setattr("hopweave.llm.minhash._BROADCAST_KEYS", 0)
    rng = random.Random(0)
    hasher = MinHash(bands=1, band_places=1)
    boilerplate = generate_text(rng, 100)
    originals = [
        f"{boilerplate} {generate_text(rng, rng.choice([2, 40]))}" for _ in range(40)
    ]
    texts = [*originals, *(f"{text} again" for text in originals)]
    hot_signature = hasher.signature(boilerplate.encode())
    rows = texts_to_documents(
        text for text in texts if hasher.signature(text.encode()) == hot_signature
    )
    expected = brute_force_clusters(rows)
    assert len(rows) > 40 and len({cluster_id for _, cluster_id in expected}) > 5
    clusters_df = minhash_clusters(
        make_documents_df(strained_spark, rows), hasher=hasher, slice_bytes=5_000
    )
    assert collect_sorted(clusters_df) == expected


def test_verification_scales_linearly_with_near_duplicate_count(spark, monkeypatch):
    verified_counts = []
    original_verify = minhash._verified_links

    def count_and_verify(tiles_df, **options):
        verified_counts[-1] += tiles_df.count()
        return original_verify(tiles_df, **options)

    monkeypatch.setattr(minhash, "_verified_links", count_and_verify)
    monkeypatch.setattr(minhash, "_TEXTS_PER_SLICE", 64)
    # The texts differ only in whitespace, so all their LSH bands are identical.
    text_expr = (
        "concat('one and the same short text', translate(bin(id), '01', ' \t')) AS text"
    )
    for count in (4_000, 8_000):
        verified_counts.append(0)
        clusters_df = minhash_clusters(
            spark.range(count).selectExpr("id AS doc_id", text_expr)
        )
        assert collect_sorted(clusters_df.groupBy("class_id").count()) == [(0, count)]
        assert verified_counts[-1] < 1.05 * count


def test_estimate_jaccard_approximates_exact_similarity(spark):
    rng = random.Random(0)
    text = generate_text(rng, 3_000)
    pairs = [
        (text, mutate_text(rng, text, num_edits))
        for num_edits in (0, 30, 150, 500, 3_000)
    ]
    pairs += [(None, ""), ("Two words", "two\twords"), ("one", "")]
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    signatures_df = pairs_df.select(compute_signatures(F.array("a", "b")).alias("s"))
    estimates = [
        row[0]
        for row in signatures_df.select(
            estimate_jaccard(F.col("s")[0], F.col("s")[1])
        ).collect()
    ]
    expected = [
        plain.jaccard(*(set(plain.shingles(text, 5)) for text in pair))
        for pair in pairs
    ]
    assert estimates == pytest.approx(expected, abs=0.12)
    assert [estimates[0], *estimates[-3:]] == [1, 1, 1, 0]
