"""Vectorized tokenization of text batches into dictionary-encoded terms."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead added to the text size, so that rows with empty text also fill a chunk.
_ROW_BYTES = 64


class Terms:
    """UTF-8 ``texts`` tokenized into lowercased runs of ``alphabet`` and non-ASCII characters.

    Attributes:
        distinct: The vocabulary of unique terms.
        numbers: Each token's index into ``distinct``, concatenated across texts.
        borders: Text offsets; text ``n`` has the tokens ``numbers[borders[n]:borders[n + 1]]``.
    """

    def __init__(self, texts: pa.ChunkedArray | pa.Array, alphabet: str):
        byte_map = bytes(
            byte if byte > 127 or chr(byte) in alphabet else 32 for byte in range(256)
        )
        normalized = b" ".join(texts.to_pylist()).translate(byte_map.lower())
        in_term = np.frombuffer(normalized, np.uint8) != ord(" ")
        bounds = np.flatnonzero(np.diff(in_term, prepend=False, append=False))
        starts = bounds[::2]
        offsets = np.append(0, np.cumsum(bounds[1::2] - bounds[::2]))
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(normalized.translate(None, b" ")),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
        self.distinct: pa.LargeBinaryArray = encoded.dictionary
        self.numbers: np.ndarray = encoded.indices.to_numpy()
        self.borders: np.ndarray = np.append(0, np.searchsorted(starts, text_ends))


def chunks(batches: Iterable[pa.RecordBatch], chunk_bytes: int) -> Iterator[pa.Table]:
    """Rebatch rows into tables of about ``chunk_bytes`` of ``text``, regardless of batch size."""
    pending, pending_bytes = [], 0
    for batch in batches:
        if not len(batch):
            continue
        cum_bytes = pending_bytes + np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        )
        bounds = [0, *np.flatnonzero(np.diff(cum_bytes // chunk_bytes, prepend=0)) + 1]
        for start, stop in pairwise(bounds):
            yield pa.Table.from_batches([*pending, batch[start:stop]])
            pending = []
        pending.append(batch[bounds[-1] :])
        pending_bytes = cum_bytes[-1] % chunk_bytes
    if any(map(len, pending)):
        yield pa.Table.from_batches(pending)
