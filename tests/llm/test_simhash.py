import random

import pytest

from hopweave.llm import queries
from hopweave.llm.simhash import simhash_clusters
from tests.helpers import collect_sorted
from tests.llm import plain
from tests.llm.corpora import make_documents_df, texts_to_documents

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_near_dedup_matches_brute_force(spark, awkward, awkward_corpus):
    ids = [doc_id for doc_id, _, _ in awkward]
    fingerprints = [plain.simhash(text) for _, text, _ in awkward]
    cluster_ids = plain.cluster_ids(
        ids, fingerprints, lambda a, b: (a ^ b).bit_count() <= 3
    )
    assert len(set(cluster_ids)) < len(set(fingerprints)) - 1
    rows = queries.simhash_near_dedup(spark, awkward_corpus).collect()
    expected = zip(
        ids, (f"{fingerprint:016x}" for fingerprint in fingerprints), cluster_ids
    )
    assert sorted((row[:3] for row in rows), key=repr) == sorted(expected, key=repr)
    components = plain.cluster_ids(
        range(len(ids)), fingerprints, lambda a, b: (a ^ b).bit_count() <= 3
    )
    retained_rows = [row for row in rows if row.kept]
    assert len(retained_rows) == len(set(components)) and all(
        r.doc_id == r.component_id for r in retained_rows
    )


@pytest.mark.parametrize(
    "session, distance, list_length", [("spark", 3, 2), ("strained_spark", 6, 8)]
)
def test_splitting_long_posting_lists_preserves_clusters(
    request, monkeypatch, session, distance, list_length
):
    # Use each text as its own fingerprint so the test can force collisions on specific bytes.
    monkeypatch.setattr(
        "hopweave.llm.simhash.simhash", lambda text, _: text.cast("bigint")
    )
    if session == "strained_spark":
        monkeypatch.setattr("hopweave.llm.simhash._BROADCAST_LISTS", 0)
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(20) for _ in range(150)]
    for _ in range(60):
        mutated_bytes = rng.sample(range(8), distance + rng.randrange(2))
        base = rng.choice([0, rng.getrandbits(64), *fingerprints[-2:]])
        fingerprints += [
            base,
            base ^ sum(1 << 8 * byte + rng.randrange(8) for byte in mutated_bytes),
        ]
    expected = plain.cluster_ids(
        range(270), fingerprints, lambda a, b: (a ^ b).bit_count() <= distance
    )
    signed_fingerprints = (str(value - (value >> 63 << 64)) for value in fingerprints)
    documents_df = make_documents_df(
        request.getfixturevalue(session), texts_to_documents(signed_fingerprints)
    )
    clusters_df = simhash_clusters(
        documents_df, max_distance=distance, list_length=list_length
    )
    assert dict(collect_sorted(clusters_df.select("doc_id", "component_id"))) == dict(
        enumerate(expected)
    )
