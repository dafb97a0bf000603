"""Tokenization, shingling and lowercasing shared by all operators.

Words are delimited by ASCII whitespace (space, and tab through carriage return), and only A-Z are
lowercased. Tasks operate on UTF-8 ``bytes``, whose ``split`` and ``lower`` follow the same rules.
"""

from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^64 divided by the golden ratio. It is odd, so it has an inverse modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(column, F.lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace into an array of words."""
    return F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, using the much faster ``lower`` when the text is pure ASCII."""
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def map_texts(func: Callable[[bytes], Any], text: Column, return_type: str) -> Column:
    """Apply ``func`` to each text's UTF-8 bytes using an Arrow UDF."""

    @F.arrow_udf(return_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts])

    return map_batch(text_or_empty(text).cast("binary"))


def compress_text(text: Column) -> Column:
    """Compress each text into a Zstandard frame, reducing its shuffle size by well over half."""

    @F.arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor()
        return pa.array(
            (compressor.compress(text.as_py()) for text in texts), pa.binary()
        )

    return compress(text_or_empty(text).cast("binary"))


def shingle_hashes(text: bytes, length: int) -> np.ndarray:
    """Return a 64-bit hash for each shingle of ``length`` lowercased words.

    A shorter or empty text counts as a single shingle. Word hashes are computed from the prefix
    sums of a polynomial rolling hash, which avoids slicing out individual words.
    """
    data = np.frombuffer(b" " + text.lower() + b" ", np.uint8)
    is_space = (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)
    starts, stops = np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T
    if not len(stops):
        return np.zeros(1, np.uint64)
    powers = np.full(len(data), _HASH_BASE, np.uint64).cumprod()
    prefix_sums = (powers * (data + 1)).cumsum()
    inverse_powers = powers[~starts] * np.uint64(
        pow(_HASH_BASE_INVERSE, len(data), 2**64)
    )
    hashes = (prefix_sums[stops] - prefix_sums[starts]) * inverse_powers
    return _mix_hashes(
        np.correlate(_mix_hashes(hashes), powers[: min(length, len(hashes))])
    )


def span_hashes(text: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a 64-bit rolling hash of each ``text[start:stop]``, in constant time per span."""
    powers = np.full(len(text) + 1, _HASH_BASE, np.uint64).cumprod()
    prefix_sums = (powers * np.frombuffer(b" " + text, np.uint8)).cumsum()
    inverse_powers = powers[~starts] * np.uint64(
        pow(_HASH_BASE_INVERSE, len(text), 2**64)
    )
    return _mix_hashes(
        _mix_hashes((prefix_sums[stops] - prefix_sums[starts]) * inverse_powers)
    )


def slices(text: bytes, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
    """Yield ``text[start:stop]`` for each pair, without the cost of a Python frame per slice."""
    return map(text.__getitem__, map(slice, memoryview(starts), memoryview(stops)))


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> 32) * np.uint64(_HASH_BASE)
