"""Remove every passage that occurs more than once in a corpus.

Grouping all word windows would shuffle several times the corpus size, even though most windows are
unique. A count-min sketch narrows them down to a few duplicate candidates:

1. Each block of documents builds a sketch of its windows, and the sketches are merged.
2. Windows with an estimated count of at least two are grouped exactly, by a 128-bit BLAKE2 digest
   of their words. The sketch never underestimates, so there are no false negatives.
3. Each block removes the words covered by its duplicate windows.

A window is counted by its *anchor* (minimizer): the half-length subwindow with the smallest hash.
Identical windows have identical anchors at different positions, so each still increments the same
counters. Adjacent windows usually share an anchor position and are counted once together, which
makes a block's sketch about ten times smaller.

A sketch small enough to broadcast would saturate on a large corpus, so this one scales with the
corpus. It is divided into *lines* of 4 rows by 16 counters that saturate at two, and all four of a
window's counters are in the same line. Each block emits only the lines it updated, so all shuffles
scale linearly with the text size.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hopweave.functions.columns import exprs
from hopweave.llm.blocks import BLOCK_BYTES, Block, Blocks
from hopweave.llm.rows import ID_COLUMNS
from hopweave.llm.text import slices, span_hashes

_SKETCH_ROWS = 4
# Gives about one false positive per 1,000 unique anchors, costing a digest for each of its windows.
_ANCHORS_PER_LINE = 2
_BYTES_PER_WORD = 6

# A line's 64 counters are stored as two bitmasks: count >= 1 (once) and count >= 2 (twice).
SKETCH_SCHEMA = "block bigint, line bigint, once bigint, twice bigint"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = 35,
    block_bytes: int = BLOCK_BYTES,
    *,
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that occurs more than once.

    All occurrences are removed, including those within a single document, and duplicates are
    detected on the original input. Returns ``text`` (the remaining words joined by single spaces),
    ``n_words``, ``n_removed`` and ``removed_spans`` (0-based ``(start, stop)`` word ranges).

    No words are removed from texts shorter than a window, including null and empty texts. Identical
    rows count as duplicates of each other. Ids may be null or non-unique, and other columns are
    dropped unless listed in ``keep``. Long texts are processed in full, and empty input returns no
    rows.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    blocks = Blocks(documents, block_bytes, keep)
    estimated_anchors = (
        blocks.text_bytes() / _BYTES_PER_WORD * 2 / (window_words // 2 + 2)
    )
    params = {
        "length": window_words,
        "lines": math.ceil(estimated_anchors / _ANCHORS_PER_LINE) + 1,
    }
    merged = merge_sketches(
        blocks.visit(partial(_sketch_block, **params), SKETCH_SCHEMA)
    )
    schema = "block bigint, high bigint, low bigint, windows bigint"
    unmatched = (
        blocks.revisit(merged, partial(_digest_candidates, **params), schema)
        .groupBy("high", "low")
        .agg(
            *exprs(
                "count(*) AS copies", "min(block) AS block", "min(windows) AS windows"
            )
        )
        .filter("copies = 1")
    )
    return blocks.finish(
        unmatched.select("block", "windows"),
        partial(_remove_repeated_spans, length=window_words),
        "text string, n_words bigint, n_removed bigint, "
        "removed_spans array<struct<start: bigint, stop: bigint>>",
    )


def build_sketch(hashes: np.ndarray, lines: int) -> dict[str, np.ndarray]:
    """Build a sparse sketch of 64-bit ``hashes``: ``once`` and ``twice`` per updated ``line``."""
    line, counters = _counter_indices(hashes, lines)
    cells, counts = np.unique(line << 6 | counters, return_counts=True)
    updated_lines, starts = np.unique(cells >> 6, return_index=True)
    once, twice = (
        np.bitwise_or.reduceat((counts > n) << (cells & 63), starts) for n in (0, 1)
    )
    return {"line": updated_lines, "once": once, "twice": twice}


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the sketches and return, for each ``block``, its lines that may contain a duplicate."""
    spec = "PARTITION BY line ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return (
        sketches.selectExpr(
            "*", f"nvl(bit_or(once) OVER ({spec} 1 PRECEDING), 0) AS before"
        )
        .selectExpr(
            "*",
            f"bit_or(twice | once & before) OVER ({spec} UNBOUNDED FOLLOWING) merged",
        )
        .filter(f"bit_count(once & merged) >= {_SKETCH_ROWS}")
        .selectExpr("block", "line", "merged AS twice")
    )


def may_repeat(hashes: np.ndarray, lines: int, merged: pa.Table) -> np.ndarray:
    """Return whether each hash has an estimated count of at least two in the ``merged`` sketch."""
    line, counters = _counter_indices(hashes, lines)
    twice = (
        merged["twice"].take(pc.index_in(line, merged["line"])).fill_null(0).to_numpy()
    )
    return (twice >> counters & 1).all(axis=0)


def _counter_indices(hashes: np.ndarray, lines: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's line index and, per sketch row, its counter index within that line."""
    hashes = hashes.view(np.int64)
    rows = np.arange(_SKETCH_ROWS)[:, None]
    return (hashes & 2**48 - 1) % lines, 16 * rows + (hashes >> 48 + 4 * rows & 15)


class _Windows:
    """Sliding word windows over a block's texts, addressed by block-wide word index."""

    def __init__(self, block: Block, length: int):
        normalized = [b" ".join([*text.split(), b""]) for text in block.texts]
        word_counts = [text.count(b" ") for text in normalized]
        self._length = length
        self._text = b"".join(normalized)
        spaces = np.flatnonzero(np.frombuffer(self._text, np.uint8) == ord(" "))
        self._offsets = np.append(0, spaces + 1)
        self.borders = np.cumsum([0, *word_counts])
        remaining_words = np.repeat(self.borders[1:], word_counts) - np.arange(
            len(spaces)
        )
        self.starts = np.flatnonzero(remaining_words >= length)

    def passages(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Yield the text of each ``[start, stop)`` word range, with a space after every word."""
        return slices(self._text, self._offsets[starts], self._offsets[stops])

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash at each anchor position and how many consecutive windows share it."""
        anchor_words = (self._length + 1) // 2
        hashes = span_hashes(
            self._text, self._offsets[:-anchor_words], self._offsets[anchor_words:]
        )
        minima = hashes.view(np.int64) >> 32 << 32 | np.arange(len(hashes))
        width = 1
        while step := min(width, self._length - anchor_words + 1 - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        positions, window_counts = np.unique(
            minima[self.starts] & 0xFFFFFFFF, return_counts=True
        )
        return hashes[positions], window_counts

    def digests(self, starts: np.ndarray) -> np.ndarray:
        """Return the 128-bit digests of the windows at ``starts`` as two rows of 64-bit halves."""
        texts = self.passages(starts, starts + self._length)
        digests = (blake2b(text, digest_size=16).digest() for text in texts)
        return np.fromiter(digests, "S16", len(starts)).view(np.int64).reshape(-1, 2).T


def _sketch_block(block: Block, length: int, lines: int) -> pa.Table:
    hashes, _ = _Windows(block, length).anchors()
    return block.tag(**build_sketch(hashes, lines))


def _digest_candidates(
    block: Block, merged: pa.Table, length: int, lines: int
) -> pa.Table:
    """Emit one row per candidate window and one per run of consecutive candidates.

    The ``windows`` column packs a start index and a count. Each run gets a synthetic digest that
    matches nothing, so the unmatched rows are the runs plus the false positives to subtract from
    them. These are far fewer than the duplicate windows.
    """
    windows = _Windows(block, length)
    hashes, window_counts = windows.anchors()
    starts = windows.starts[np.repeat(may_repeat(hashes, lines, merged), window_counts)]
    run_offsets = np.flatnonzero(np.diff(starts, prepend=-2) > 1)
    runs = starts[run_offsets] << 32 | np.diff(run_offsets, append=len(starts))
    high, low = windows.digests(starts)
    order = np.argsort(high)
    # Two occurrences are enough to detect a duplicate, so drop any further copies.
    is_extra = (high[order[2:]] == high[order[:-2]]) & (
        low[order[2:]] == low[order[:-2]]
    )
    selected = np.delete(order, 2 + np.flatnonzero(is_extra))
    return block.tag(
        high=np.concatenate([high[selected], np.full_like(runs, block.number)]),
        low=np.concatenate([low[selected], runs]),
        windows=np.concatenate([starts[selected] << 32 | 1, runs]),
    )


def _remove_repeated_spans(block: Block, unmatched: pa.Table, length: int) -> pa.Table:
    windows = _Windows(block, length)
    bincount = partial(np.bincount, minlength=windows.borders[-1] + 1)
    starts, counts = np.divmod(unmatched["windows"].to_numpy(), 2**32)
    duplicate_starts = np.flatnonzero(
        np.cumsum(bincount(starts) - bincount(starts + counts)) == 1
    )
    covered = (
        np.cumsum(bincount(duplicate_starts) - bincount(duplicate_starts + length)) > 0
    )
    texts, spans = [], []
    for doc_start, doc_stop in pairwise(windows.borders):
        span_bounds = np.flatnonzero(
            np.diff(covered[doc_start:doc_stop], prepend=False, append=False)
        )
        keep_bounds = np.concatenate([[doc_start], doc_start + span_bounds, [doc_stop]])
        texts.append(
            b"".join(windows.passages(keep_bounds[::2], keep_bounds[1::2]))[:-1]
        )
        spans.append([tuple(span) for span in span_bounds.reshape(-1, 2).tolist()])
    return pa.table(
        {
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "n_words": np.diff(windows.borders),
            "n_removed": [
                sum(stop - start for start, stop in removed) for removed in spans
            ],
            "removed_spans": pa.array(spans, _SPANS),
        }
    )
