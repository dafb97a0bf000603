"""Count tokens under a unigram tokenizer, scoring each distinct prefix only once.

A unigram tokenizer segments a pre-token into the pieces with the highest total score. The best
score of a prefix depends only on that prefix, so each task inserts the distinct pre-tokens from a
few megabytes of text into a trie and computes the Viterbi forward score once per node. A
pre-token's token count is stored at its terminal node, and a document's count is a sum of lookups.
No shuffle is required.

The forward pass processes nodes in bounded batches. Pre-tokens longer than the maximum trie depth
are continued individually in chunks, carrying over only the scores that the longest piece needs.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.llm.rows import ID_COLUMNS, pack, unpack
from hopweave.llm.text import text_or_empty

# SentencePiece's space marker, and its unknown-character penalty relative to the lowest score.
_SPACE = "▁"
_UNKNOWN_PENALTY = 10.0
# The first code points that take one, two, three and four bytes in UTF-8.
_UTF8_STEPS = (0, 0x80, 0x800, 0x10000)
_NODES_AT_ONCE = 2**15
_TRIE_DEPTH = 2**15
TRIE_BYTES = 2 * 2**20


def read_piece_scores(model_path: str) -> dict[str, float]:
    """Read the non-special pieces of a SentencePiece model and their log-probabilities.

    Unigram models store log-probabilities directly. BPE models store integer scores that only rank
    pieces by frequency, so their probabilities are estimated from the rank using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(index): model.get_score(index)
        for index in range(len(model))
        if not any(check(index) for check in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(scores, start=1)
    }


def count_tokens(
    documents: DataFrame,
    piece_scores: Mapping[str, float],
    *,
    keep: Sequence[str] = ID_COLUMNS,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return each document's ``n_tokens`` under the unigram model ``piece_scores``.

    Each text is prefixed with a space, and every space starts a pre-token. An out-of-vocabulary
    character counts as one token per UTF-8 byte. Ties between segmentations go to the one with the
    fewest tokens. ``trie_bytes`` is the approximate limit on the text in one trie, even within a
    single long document, and does not affect the counts.

    Null and empty texts have 0 tokens. Rows are counted independently, so duplicates and null ids
    need no special handling. Other columns are ignored unless listed in ``keep``. Long texts are
    not truncated, and empty input returns no rows.
    """
    model = UnigramModel(piece_scores, trie_bytes)

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(list(map(model.count, _slice_by_bytes(texts, trie_bytes))))
        )

    token_counts = pack(documents, keep, n_tokens=count(text_or_empty().cast("binary")))
    return unpack(token_counts, "n_tokens")


class Trie:
    """A prefix tree over non-empty strings, with nodes numbered in level order from root 0.

    Each node has a ``parent`` and a last ``character``. ``levels`` holds the offsets between
    depths, and ``terminals`` the node where each string ends. Sort the input so that all common
    prefixes are shared.
    """

    def __init__(self, strings: Sequence[str]):
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        end_offsets = np.cumsum(lengths)
        positions = np.arange(len(code_points))
        depths = positions - np.repeat(end_offsets - lengths, lengths)
        # Once a string diverges from the previous one, each remaining character is a new node.
        prev_lengths = np.repeat(np.append(0, lengths)[:-1], lengths)
        differs = (depths >= prev_lengths) | (
            code_points != code_points[positions - prev_lengths]
        )
        is_new = np.maximum.accumulate(positions * differs) >= positions - depths
        sort_keys = depths << 32 | positions
        node_keys = np.sort(sort_keys[is_new])
        self.character = np.append(0, code_points[node_keys & 0xFFFFFFFF])
        self.parent = np.append(0, np.searchsorted(node_keys, node_keys - 2**32))
        self.levels = (
            np.searchsorted(node_keys, np.arange(lengths.max(initial=0) + 1) << 32) + 1
        )
        self.terminals = np.searchsorted(
            node_keys, sort_keys[end_offsets - 1], side="right"
        )


class UnigramModel:
    """A unigram model that stores its pieces reversed in a trie for suffix matching."""

    def __init__(self, piece_scores: Mapping[str, float], trie_bytes: int = TRIE_BYTES):
        self._trie_bytes = trie_bytes
        self._longest = max(map(len, piece_scores), default=1)
        reversed_vocab = {piece[::-1]: score for piece, score in piece_scores.items()}
        pieces = sorted(reversed_vocab)
        trie = Trie(pieces)
        self._edges = np.append(-1, (trie.parent << 32 | trie.character)[1:])
        self._scores = np.full(len(self._edges), -np.inf)
        self._scores[trie.terminals] = [reversed_vocab[piece] for piece in pieces]
        self._unknown = min(reversed_vocab.values(), default=0.0) - _UNKNOWN_PENALTY

    def count(self, texts: pa.BinaryArray) -> np.ndarray:
        """Return the number of tokens in each UTF-8 text."""
        split = pc.split_pattern(pc.replace_substring(texts, _SPACE, " "), " ")
        words = split.flatten().dictionary_encode()
        order = pc.sort_indices(words.dictionary).to_numpy()
        batches = _slice_by_bytes(words.dictionary.take(order), self._trie_bytes)
        counts = np.empty(len(order), np.int64)
        counts[order] = np.concatenate(list(map(self._tokens_per_word, batches)))
        totals = np.add.reduceat(
            counts[words.indices.to_numpy()], split.offsets.to_numpy()[:-1]
        )
        return np.where(pc.binary_length(texts).to_numpy() > 0, totals, 0)

    def _tokens_per_word(self, sorted_words: pa.BinaryArray) -> np.ndarray:
        words = [
            _SPACE + word.decode(errors="replace")
            for word in sorted_words.to_numpy(False)
        ]
        trie = Trie([word[:_TRIE_DEPTH] for word in words])
        scores = self._forward(trie, np.zeros(1))
        word_scores = scores[trie.terminals]
        for index in [i for i, word in enumerate(words) if len(word) > _TRIE_DEPTH]:
            path = [trie.terminals[index]]
            while path[0] and len(path) <= self._longest:
                path.insert(0, trie.parent[path[0]])
            tail_scores = scores[path]
            for start in range(_TRIE_DEPTH, len(words[index]), _TRIE_DEPTH):
                chunk = Trie(
                    [words[index][start - len(tail_scores) + 1 : start + _TRIE_DEPTH]]
                )
                tail_scores = self._forward(chunk, tail_scores)[-self._longest - 1 :]
            word_scores[index] = tail_scores[-1]
        return -word_scores.imag

    def _forward(self, trie: Trie, initial_scores: np.ndarray) -> np.ndarray:
        """Compute each node's best ``score - tokens * 1j``, given the values of the first nodes.

        NumPy orders complex numbers lexicographically, so score ties go to the fewest tokens.
        """
        scores = np.zeros(len(trie.parent), complex)
        scores[: len(initial_scores)] = initial_scores
        for batch_start in range(len(initial_scores), len(scores), _NODES_AT_ONCE):
            batch = scores[batch_start : batch_start + _NODES_AT_ONCE]
            nodes, sources, weights = self._last_pieces(
                trie, batch_start + np.arange(len(batch))
            )
            offsets = np.append(0, np.cumsum(np.bincount(nodes - batch_start)))
            level_bounds = np.unique(np.clip(trie.levels - batch_start, 0, len(batch)))
            for start, stop in pairwise(level_bounds.tolist()):
                span = slice(offsets[start], offsets[stop])
                candidates = scores[sources[span]] + weights[span]
                batch[start:stop] = np.maximum.reduceat(
                    candidates, offsets[start:stop] - span.start
                )
        return scores

    def _last_pieces(self, trie: Trie, targets: np.ndarray) -> list[np.ndarray]:
        """Return the node, source and weight of each transition into consecutive ``targets``."""
        transitions = []
        nodes = targets
        sources = targets
        states = np.zeros_like(targets)
        while len(nodes):
            edge_keys = states << 32 | trie.character[sources]
            states = np.searchsorted(self._edges, edge_keys, side="right") - 1
            matched = (self._edges[states] == edge_keys) & (sources > 0)
            nodes = nodes[matched]
            sources = trie.parent[sources[matched]]
            states = states[matched]
            is_piece = self._scores[states] > -np.inf
            transitions.append(
                (
                    nodes[is_piece],
                    sources[is_piece],
                    self._scores[states[is_piece]] - 1j,
                )
            )
        unknown = np.delete(targets, transitions[0][0] - targets[0])
        byte_lengths = np.searchsorted(
            _UTF8_STEPS, trie.character[unknown], side="right"
        )
        transitions.append(
            (unknown, trie.parent[unknown], self._unknown - byte_lengths * 1j)
        )
        columns = [np.concatenate(column) for column in zip(*transitions)]
        order = np.argsort(columns[0], kind="stable")
        return [column[order] for column in columns]


def _slice_by_bytes(strings: pa.BinaryArray, size: int) -> Iterator[pa.BinaryArray]:
    """Split into consecutive slices of under ``size`` bytes, excluding each one's first string."""
    slice_ids = np.cumsum(pc.binary_length(strings).to_numpy()) // size
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(strings)]
    return (strings[start:stop] for start, stop in pairwise(boundaries))
