import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from hopweave.llm import queries
from hopweave.llm.importance import HashedNgrams, importance_resample
from hopweave.llm.regular_sampling import range_partition, rank_top_n
from tests.datasets import LARGEST_ID, SMALLEST_ID
from tests.helpers import collect_sorted, shuffled_rows, make_df
from tests.llm import plain
from tests.llm.corpora import (
    to_arrow_table,
    make_documents_df,
    texts_to_documents,
    generate_text,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain.lower(text))


def gumbel_noise(doc_id: int | None) -> int:
    id_hash = int(
        sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16
    )
    return math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))


def expected_resampling(
    rows, target, percent: int, min_words: int, max_ngram=3, size=10_000
) -> list[tuple]:
    def hash_ngrams(text: str | None) -> list[int]:
        words = tokenize(text)
        ngrams = (
            words[n : n + k]
            for k in range(1, max_ngram + 1)
            for n in range(len(words) - k + 1)
        )
        return [zlib.crc32(" ".join(ngram).encode()) % size for ngram in ngrams]

    hashed = [hash_ngrams(row[1]) for row in rows]
    s, t = (
        Counter(b for buckets in corpus for b in buckets)
        for corpus in (hashed, map(hash_ngrams, target))
    )
    s_total = s.total() + size
    t_total = t.total() + size
    log_ratios = {
        b: math.floor(1000 * math.log((t[b] + 1) * s_total / ((s[b] + 1) * t_total)))
        for b in s
    }
    scored, eligible = [], []
    for (doc_id, text, *_), buckets in zip(rows, hashed):
        weight = sum(log_ratios[bucket] for bucket in buckets)
        scored.append(
            [doc_id, len(buckets), weight, weight + gumbel_noise(doc_id), None]
        )
        eligible += scored[-1:] * (len(tokenize(text)) >= min_words)
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[4] = rank
    return sorted(map(tuple, scored), key=repr)


@pytest.mark.parametrize(
    "session, percent, min_words, shape",
    [("spark", 30, 20, (3, 10_000)), ("cluster", 100, 0, (5, 97))],
)
def test_resampling_matches_brute_force(
    request, awkward, session, percent, min_words, shape
):
    spark = request.getfixturevalue(session)
    target = [awkward[7][1], None, "One, TWO; élan 42"]
    input_dfs = make_documents_df(spark, awkward), make_documents_df(
        spark, texts_to_documents(target)
    )
    result_df = importance_resample(
        *input_dfs, percent, min_words, features=HashedNgrams(*shape)
    )
    assert collect_sorted(result_df) == expected_resampling(
        awkward, target, percent, min_words, *shape
    )


def test_query_matches_brute_force_on_sample_corpus(spark, data_root):
    corpus_dir = data_root / "sf0.001"
    documents = pq.read_table(corpus_dir / "documents.parquet").to_pydict()
    target = pq.read_table(corpus_dir / "benchmark.parquet")["text"].to_pylist()
    expected = expected_resampling(
        list(zip(documents["doc_id"], documents["text"])), target, 5, 20
    )
    assert (
        collect_sorted(queries.importance_resampling(spark, str(corpus_dir)))
        == expected
    )


def test_breaks_ties_by_smallest_id_and_handles_empty_target(spark):
    rows = texts_to_documents([None] * 400)
    assert len({gumbel_noise(doc_id) for doc_id, _, _ in rows}) < len(rows)
    result_df = importance_resample(
        make_documents_df(spark, rows[::-1]), make_documents_df(spark, []), 90, 0
    )
    assert collect_sorted(result_df) == expected_resampling(rows, [], 90, 0)


def test_samples_documents_similar_to_target(spark):
    rng = random.Random(0)
    rows = [(n, generate_text(rng, 60), "web") for n in range(95)]
    rows += [
        (n, " ".join(map(str, rng.choices(range(9), k=60))), "sums")
        for n in range(95, 100)
    ]
    target_df = make_documents_df(
        spark, texts_to_documents([" ".join(map(str, rng.choices(range(9), k=9_000)))])
    )
    result_df = importance_resample(
        make_documents_df(spark, rows), target_df, keep=["source", "score"]
    )
    assert collect_sorted(result_df.dropna().select("source", "rank")) == [
        ("sums", n) for n in range(1, 6)
    ]


def test_ranking_shuffles_only_sampled_documents(cluster):
    rng = random.Random(0)
    rows = texts_to_documents(
        generate_text(rng, rng.choice([5, 30])) for _ in range(1_000)
    )
    target = [generate_text(rng, 200)]
    result_df = importance_resample(
        make_documents_df(cluster, rows),
        make_documents_df(cluster, texts_to_documents(target)),
    )
    expected = expected_resampling(rows, target, 5, 20)
    assert collect_sorted(result_df) == expected
    assert max(shuffled_rows(result_df)) == sum(row[4] is not None for row in expected)


def test_empty_input_returns_empty_result_with_schema(spark, tmp_path):
    for name in ("documents", "benchmark"):
        pq.write_table(to_arrow_table([]), tmp_path / f"{name}.parquet")
    result_df = queries.importance_resampling(spark, str(tmp_path))
    assert result_df.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {dtype for _, dtype in result_df.dtypes} == {
        "bigint"
    } and result_df.isEmpty()


def test_partitions_are_balanced_and_ranks_exact_with_skewed_values(cluster):
    rng = random.Random(0)
    values = [
        SMALLEST_ID,
        LARGEST_ID,
        *(int(rng.paretovariate(0.5)) for _ in range(4_000)),
    ]
    keys = sorted((value, n) for n, value in enumerate([*values, *[7] * 2_000]))
    df = make_df(cluster, "value n", keys)
    sizes = dict(range_partition(df, 12).groupBy("segment").count().collect())
    assert len(sizes) == 12 and max(sizes.values()) <= 2 * len(keys) / 12
    for limit in (0, 1_234, 10_000):
        expected = [(*key, rank) for rank, key in enumerate(keys[:limit], start=1)]
        assert sorted(rank_top_n(df, limit).collect()) == expected
