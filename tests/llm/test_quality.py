import math
import random
import zlib
from collections import Counter
from functools import reduce
from itertools import pairwise

import duckdb
import numpy as np
import pytest
from xxhash import xxh32_intdigest

from hopweave.llm import quality, queries
from hopweave.llm.quality import TrainingConfig, _sample_examples, fit, score_quality
from tests.expectations import success_rate
from tests.helpers import collect_sorted
from tests.llm import plain
from tests.llm.corpora import make_documents_df, texts_to_documents, generate_text


def make_labelled_texts(count: int) -> list[tuple[str, int]]:
    """Generate (text, label) pairs, with every third text corrupted and labelled 0."""
    rng = random.Random(0)
    texts = [generate_text(rng, 40) for _ in range(count)]
    return [
        (text, 1) if n % 3 else (text.replace(" ", "%%% "), 0)
        for n, text in enumerate(texts)
    ]


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    corpus_dir = data_root / "sf0.01"
    labels = dict(
        duckdb.sql(
            f"SELECT doc_id, quality FROM '{corpus_dir}/labels.parquet'"
        ).fetchall()
    )
    scored_rows = queries.quality_classifier(spark, str(corpus_dir)).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    for label, min_recall in ((1, 0.98), (0, 0.85)):
        held_out_rows = [
            row
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert (
            len(held_out_rows) >= 5
            and success_rate(row.predicted == label for row in held_out_rows)
            >= min_recall
        )


def test_scores_are_independent_of_held_out_labels_and_row_order(spark, corpus_of):
    texts, labels = zip(*make_labelled_texts(30))
    flipped_labels = [
        label ^ (zlib.crc32(b"%d" % n) % 5 == 0) for n, label in enumerate(labels)
    ]
    assert flipped_labels != list(labels)
    edge_case_labels = [(None, 1), (1, None), (2, 7), (999, 0), (3, labels[3])]
    baseline_dir = corpus_of(texts_to_documents(texts), list(enumerate(labels)))
    perturbed_dir = corpus_of(
        texts_to_documents(texts)[::-1], [*enumerate(flipped_labels), *edge_case_labels]
    )
    assert collect_sorted(
        queries.quality_classifier(spark, baseline_dir)
    ) == collect_sorted(queries.quality_classifier(spark, perturbed_dir))


def test_edge_case_rows_are_scored_on_full_text(spark, awkward):
    examples = make_labelled_texts(30)
    model = fit([(text.encode(), label) for text, label in examples], TrainingConfig())
    (junk_text, _), (clean_text, _) = examples[:2]
    rows = [
        *awkward,
        (-1, clean_text * 50, None),
        (-2, clean_text * 50 + junk_text * 500, None),
    ]
    scored_rows = score_quality(
        make_documents_df(spark, rows), model, keep=["doc_id", "text"]
    ).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not row.text}) == 1
    assert [row.predicted for row in scored_rows if row.doc_id in (-1, -2)] == [1, 0]


def test_scores_default_to_one_half_without_labels(spark, awkward, awkward_corpus):
    scored_df = queries.quality_classifier(spark, awkward_corpus).select(
        "score", "predicted"
    )
    assert collect_sorted(scored_df) == [(0.5, 1)] * len(awkward)


def test_training_sample_respects_row_and_byte_limits(spark):
    documents_df = make_documents_df(
        spark, texts_to_documents(f"{n:0100}" for n in range(50)) * 2
    )
    labels_df = documents_df.selectExpr("doc_id", "1 AS label")
    assert (
        len(
            set(
                _sample_examples(
                    documents_df, labels_df, TrainingConfig(max_examples=7)
                )
            )
        )
        == 7
    )
    assert (
        len(_sample_examples(documents_df, labels_df, TrainingConfig(max_bytes=350)))
        == 3
    )


def test_weights_stay_finite_with_conflicting_labels_on_degenerate_texts():
    examples = [
        (text, label) for text in (b"", b"a", b"a " * 500) for label in (0, 1)
    ] * 20
    model = fit(examples, TrainingConfig())
    assert np.isfinite(model.vectors).all() and np.isfinite(model.output).all()


@pytest.mark.parametrize("count", [12, 2_400])
def test_fit_uses_each_example_once_per_epoch(monkeypatch, count):
    call_counts = Counter()
    original_features = quality._features
    monkeypatch.setattr(
        quality,
        "_features",
        lambda text: call_counts.update([text]) or original_features(text),
    )
    fit([(b"%d" % n, n % 2) for n in range(count)], TrainingConfig())
    assert len(call_counts) == count and set(call_counts.values()) == {
        TrainingConfig().epochs
    }


def expected_feature_buckets(text: str) -> list[int]:
    """Return the hash bucket of each word, word bigram and character n-gram of length 2 to 4."""
    multiplier, words = 0x9E3779B1, plain.words(text)
    hashes = [xxh32_intdigest(word.encode()) for word in words]
    hashes += [second - first for first, second in pairwise(hashes)]
    code_points = [ord(char) for char in " ".join(["", *words, ""])]
    for length in (2, 3, 4):
        ngrams = (
            code_points[start : start + length]
            for start in range(len(code_points) - length + 1)
        )
        hashes += [
            reduce(lambda acc, code: acc * multiplier + code, ngram) for ngram in ngrams
        ]
    return [value * multiplier % 2**32 >> 14 for value in hashes]


def test_scores_match_reference_sgd(spark):
    *examples, (held_out_text, _) = make_labelled_texts(10)
    config = TrainingConfig(epochs=2)
    rng = np.random.default_rng(0)
    embeddings, bias = np.zeros((2**18, 8)), np.zeros(2)
    output_weights = rng.normal(scale=8**-0.5, size=(8, 2))
    training_order = [
        index for _ in range(2) for index in rng.permutation(len(examples))
    ]

    def predict(text: str) -> tuple[np.ndarray, float]:
        hidden = embeddings[expected_feature_buckets(text)].mean(axis=0)
        negative_logit, positive_logit = hidden @ output_weights + bias
        return hidden, 1 / (1 + math.exp(negative_logit - positive_logit))

    for step, (text, label) in enumerate(examples[index] for index in training_order):
        hidden, score = predict(text)
        error = np.array([label - score, score - label]) * (
            1 - step / len(training_order)
        )
        for bucket in (buckets := expected_feature_buckets(text)):
            embeddings[bucket] -= (
                config.vector_learning_rate * output_weights @ error / len(buckets)
            )
        output_weights -= config.learning_rate * np.outer(hidden, error)
        bias -= config.learning_rate * error

    model = fit([(text.encode(), label) for text, label in examples], config)
    texts = [held_out_text, *(text for text, _ in examples)]
    scored_rows = sorted(
        score_quality(
            make_documents_df(spark, texts_to_documents(texts)), model
        ).collect()
    )
    assert [row.score for row in scored_rows] == pytest.approx(
        [predict(t)[1] for t in texts], abs=1e-4
    )
