"""A quality classifier based on subword embeddings (Joulin et al., "Bag of Tricks", 2016).

Words, word bigrams and character n-grams are hashed into an embedding table. A document is
represented by the mean of its feature embeddings, which a softmax layer maps to label probabilities.
Both layers are trained by stochastic gradient descent on a bounded sample of the labelled
documents. The model has a fixed size, so scoring a corpus requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from hopweave.llm.rows import ID_COLUMNS, pack, unpack
from hopweave.llm.text import map_texts, text_or_empty
from hopweave.plans.checkpoints import Checkpoint

_BUCKET_BITS = 18
_LONGEST_NGRAM = 4
# Fibonacci hashing multiplier (2^32 / golden ratio): mixes every bit of a hash into the high bits.
_SPREAD = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The driver collects at most ``max_examples`` texts and ``max_bytes``.

    Every sampled example is used once per epoch, regardless of the sample size or epoch count.
    """

    max_examples: int = 10_000
    max_bytes: int = 48 * 2**20
    dimensions: int = 8
    epochs: int = 5
    learning_rate: float = 0.05
    # Each embedding is averaged with thousands of others, which scales down its gradient.
    vector_learning_rate: float = 200.0
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """One embedding per feature bucket, plus the weights and biases of the softmax layer."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_quality_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a text-only classifier on ``labels (doc_id, label)``, where 1 is good and 0 is bad.

    Sampling is hash-based, so training is deterministic. Rows with a null id or any other label are
    skipped, duplicate rows count once, and a document with both labels yields an example for each.
    With no examples, the model scores every text 0.5.
    """
    return fit(_sample_examples(documents, labels, config), config)


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = 0.3,
    *,
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Return ``score`` (probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    Null and blank texts have no features, so their score depends only on the biases. Rows are
    scored independently, so identical texts get the same score. Other columns are ignored unless
    listed in ``keep``. Long texts are not truncated, and empty input returns no rows.
    """
    # The output layer is linear, so it can be applied to the embeddings before they are averaged.
    contrast = np.array([-1, 1], dtype=np.float32)
    margins = model.vectors @ model.output @ contrast
    bias = float(model.bias @ contrast)
    margin = (
        map_texts(partial(_mean_margin, margins=margins), F.col("text"), "double")
        + bias
    )
    scored = pack(documents, keep, score=1 / (1 + F.exp(-margin)))
    return unpack(scored, "score", predicted=(F.col("score") >= threshold).cast("int"))


def fit(examples: Sequence[tuple[bytes, int]], config: TrainingConfig) -> QualityModel:
    """Minimise cross-entropy with per-example SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(config.seed)
    vectors = np.zeros((2**_BUCKET_BITS, config.dimensions), dtype=np.float32)
    init_std = config.dimensions**-0.5
    output = rng.normal(scale=init_std, size=(config.dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, dtype=np.float32)
    example_order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(config.epochs)]
    )
    for step, index in enumerate(example_order):
        text, label = examples[index]
        buckets, counts = np.unique(
            np.concatenate([*_features(text)]), return_counts=True
        )
        freqs = (counts / counts.sum()).astype(np.float32)
        embeddings = vectors.take(buckets, axis=0)
        hidden = freqs @ embeddings
        logits = hidden @ output + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[label] -= 1
        error *= 1 - step / len(example_order)
        vectors[buckets] = embeddings - np.outer(
            freqs, config.vector_learning_rate * output @ error
        )
        output -= config.learning_rate * np.outer(hidden, error)
        bias -= config.learning_rate * error
    return QualityModel(vectors, output, bias)


def _features(text: bytes) -> Iterator[np.ndarray]:
    """Yield hash buckets for a text's words, word bigrams and character n-grams of each length."""
    words = text.split()
    hashes = np.fromiter(map(xxh32_intdigest, words), np.uint32, len(words))
    yield _buckets(hashes)
    # Bigrams use the hash difference, so all doubled words share an embedding, even unseen ones.
    yield _buckets(np.diff(hashes))
    padded = b" ".join([b"", *words, b""]).decode(errors="replace")
    ngrams = code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    for offset in range(1, _LONGEST_NGRAM):
        ngrams = ngrams[:-1] * _SPREAD + code_points[offset:]
        yield _buckets(ngrams)


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return hashes * _SPREAD >> 32 - _BUCKET_BITS


def _mean_margin(text: bytes, margins: np.ndarray) -> float:
    total, count = 0.0, 0
    for buckets in _features(text):
        total += float(margins.take(buckets).sum())
        count += len(buckets)
    return total / max(count, 1)


def _sample_examples(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> list[tuple[bytes, int]]:
    """Collect training examples, sampling ids first so that only sampled texts are shuffled."""
    sampled_labels = (
        labels.filter("label IN (0, 1)")
        .selectExpr("doc_id", "int(label) AS label")
        .distinct()
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64(F.lit(config.seed), "doc_id"), "label")
        .limit(config.max_examples)
    )
    texts = documents.select("doc_id", text_or_empty().cast("binary").alias("text"))
    sample = Checkpoint(
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .distinct()
        .selectExpr(
            "*", "xxhash64(text, label, doc_id) AS draw", "length(text) AS size"
        )
    )
    sizes = sample.rows.select("draw", "size").orderBy("draw").take(config.max_examples)
    remaining_bytes = config.max_bytes
    hash_literals = []
    for row_hash, size in sizes:
        if size <= remaining_bytes:
            remaining_bytes -= size
            hash_literals.append(f"{row_hash}L")
    selected = sample.rows.filter(
        f"draw IN ({', '.join(hash_literals) or 'NULL'})"
    ).select("text", "label")
    examples = sorted((bytes(text), label) for text, label in selected.collect())
    sample.discard()
    return examples
