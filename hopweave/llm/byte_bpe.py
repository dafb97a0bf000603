"""Byte-level BPE tokenizer with chunked encoding that matches encoding the full text."""

import json
import re
from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from hopweave.llm.text import slices

# Byte-level pre-tokenization pattern. BPE merges never cross a pre-token boundary.
_PRE_TOKEN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A space followed by one of these bytes starts a pre-token regardless of context, because none
# of them can be the leading byte of a UTF-8 whitespace character.
_WORD_START = re.compile(rb" [0-9A-Za-z\xc3-\xe0\xe4-\xf4]")
_OPENS_WORD = np.array([bool(_WORD_START.match(b" %c" % byte)) for byte in range(256)])
_SPACE = ord(" ")
# tiktoken is several times faster, but its regex engine overflows on very long pre-tokens.
_FAST_BYTES = 2**15

_HASH_WINDOW = 16
_BYTE_HASHES = np.random.default_rng(0).integers(2**32, size=256, dtype=np.uint32)


def split_chunks(text: bytes, mean_bytes: int) -> list[bytes]:
    """Split text into content-defined chunks by rolling hash, so duplicate passages split alike.

    A boundary may fall inside a word, but never inside a UTF-8 character. Every chunk except the
    last contains a word start, which limits how much is re-encoded when chunks are joined.
    """
    rolling_hashes = _BYTE_HASHES.take(np.frombuffer(text, np.uint8))
    span = 1
    while span < _HASH_WINDOW:
        rolling_hashes[span:] += rolling_hashes[:-span] << span
        span *= 2
    chunks = []
    start = 0
    min_boundary = _min_chunk_boundary(text, 0, mean_bytes)
    for boundary in np.flatnonzero(rolling_hashes < 2**32 // mean_bytes).tolist():
        if boundary >= min_boundary and text[boundary] & 0xC0 != 0x80:
            chunks.append(text[start:boundary])
            start = boundary
            min_boundary = _min_chunk_boundary(text, boundary, mean_bytes)
    return [*chunks, text[start:]]


def _min_chunk_boundary(text: bytes, start: int, mean_bytes: int) -> int:
    match = _WORD_START.search(text, start + mean_bytes // 8)
    return match.end() if match else len(text)


class ByteBpe:
    """Tokenizer built from ``tokenizer.json`` content, without truncation, padding or templates."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        _require_plain_byte_level(config)
        self._definition = definition
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        char_to_byte = _byte_alphabet()
        vocab = config["model"]["vocab"]
        pieces = {
            i: piece.translate(char_to_byte).encode("latin-1")
            for piece, i in vocab.items()
        }
        pieces |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        self._pieces = [
            pieces.get(token_id, b"") for token_id in range(max(pieces) + 1)
        ]

    @classmethod
    def from_file(cls, path: str) -> "ByteBpe":
        """Load a local file. Its content is serialized with tasks, so only the driver needs it."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def __getstate__(self) -> dict:
        return {
            name: vars(self)[name] for name in ("_definition", "_special", "_pieces")
        }

    @property
    def id_type(self) -> np.dtype:
        """The smallest integer dtype that fits every token ID."""
        return np.min_scalar_type(len(self._pieces) - 1)

    def encode(self, text: bytes) -> list[int]:
        """Encode UTF-8 text as token IDs. Special tokens in the text map to their reserved IDs.

        Uses ``tiktoken`` for short texts and ``tokenizers`` for long ones, with identical results.
        """
        decoded = text.decode(errors="replace")
        if len(text) > _FAST_BYTES:
            return self._robust.encode(decoded, add_special_tokens=False).ids
        if "<" in decoded:
            return self._fast.encode(decoded, allowed_special="all")
        return self._fast.encode_ordinary(decoded)

    def encode_all(self, texts: Iterable[bytes]) -> list[np.ndarray]:
        """Batch :meth:`encode` a few megabytes of texts, encoding each distinct word only once."""
        words, word_offsets = _split_words(
            [text.decode(errors="replace").encode() for text in texts]
        )
        word_dict = words.dictionary_encode()
        encoded = self._encode_words(word_dict.dictionary).take(word_dict.indices)
        ids = encoded.values.to_numpy()
        token_offsets = encoded.offsets.to_numpy()[word_offsets]
        return [ids[start:stop] for start, stop in pairwise(token_offsets.tolist())]

    def decode(self, lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token IDs, including special tokens. Invalid UTF-8 becomes U+FFFD."""
        pieces = pa.ListArray.from_arrays(
            lists.offsets, self._piece_array.take(lists.values)
        )
        texts = (
            text.as_py().decode(errors="replace")
            for text in pc.binary_join(pieces, b"")
        )
        return pa.array(texts, pa.string())

    def join(self, encodings: Iterable[list[int]]) -> list[int]:
        """Merge independently encoded chunks into the token IDs of the full text.

        Re-encodes a window around each chunk boundary, expanding it by one word on each side until
        the IDs converge. The window is aligned to word starts, so tokens outside it are correct.
        """
        ids: list[int] = []
        for chunk_ids in encodings:
            start = stop = len(ids)
            ids += chunk_ids
            converged = not start
            while not converged:
                start = self._word_start(ids, range(start - 1, 0, -1), 0)
                stop = self._word_start(ids, range(stop + 1, len(ids)), len(ids))
                reencoded = self.encode(self._spell(ids[start:stop]))
                converged = reencoded == ids[start:stop]
                ids[start:stop], stop = reencoded, start + len(reencoded)
        return ids

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode each run of words in one call, since merges never cross a word start."""
        word_offsets = np.append(0, pc.binary_length(words).to_numpy().cumsum())
        text = words.buffers()[2].to_pybytes()[: word_offsets[-1]]
        run_offsets = np.unique(
            np.append(0, word_offsets[~_word_starts(text)[word_offsets]])
        )
        encoded_runs = map(self.encode, slices(text, run_offsets[:-1], run_offsets[1:]))
        ids = np.fromiter(chain.from_iterable(encoded_runs), self.id_type)
        token_offsets = np.append(
            0, pc.binary_length(self._piece_array).to_numpy()[ids].cumsum()
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(token_offsets, word_offsets).astype(np.int32), ids
        )

    def _spell(self, ids: Sequence[int]) -> bytes:
        return b"".join(map(self._pieces.__getitem__, ids))

    def _word_start(self, ids: list[int], positions: range, default: int) -> int:
        pieces = self._pieces
        for pos in positions:
            if pieces[ids[pos]][0] == _SPACE and _WORD_START.match(
                self._spell(ids[pos : pos + 2])
            ):
                return pos
        return default

    @cached_property
    def _piece_array(self) -> pa.BinaryArray:
        return pa.array(self._pieces, pa.binary())

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        special_ids = set(self._special.values())
        ranks = {
            piece: i
            for i, piece in enumerate(self._pieces)
            if piece and i not in special_ids
        }
        return tiktoken.Encoding(
            "byte-level",
            pat_str=_PRE_TOKEN,
            mergeable_ranks=ranks,
            special_tokens=self._special,
        )

    @cached_property
    def _robust(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _word_starts(text: bytes) -> np.ndarray:
    """Return a boolean mask of word starts for byte offsets 0 through ``len(text)``."""
    byte_values = np.frombuffer(text + bytes(2), np.uint8)
    return (byte_values[:-1] == _SPACE) & _OPENS_WORD[byte_values[1:]]


def _split_words(texts: Sequence[bytes]) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts at word starts, returning a flat word array and the texts' offsets into it."""
    joined = b"".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = _word_starts(joined)
    # A trailing space must not start a word that continues into the next text.
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined)]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, buffers
    ), offsets.searchsorted(text_offsets)


def _byte_alphabet() -> dict[int, int]:
    """Map the vocabulary's placeholders (U+0100 onward) to bytes with no visible Latin-1 glyph."""
    escaped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return dict(enumerate(escaped, start=256))


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")]
        for pair in model.get("merges", [])
    ]
    requirements = {
        "a BPE model without dropout": model["type"] == "BPE"
        and not model.get("dropout"),
        "ids in the order of the merges": merge_ids == sorted(merge_ids),
        "no normalizer": not config["normalizer"],
        "the standard byte-level pre-tokenizer": pre_tokenizer.get("type")
        == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"],
        "added tokens of the form <name>": all(
            re.fullmatch(r"<\S+>", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        ),
    }
    if missing := [name for name, is_met in requirements.items() if not is_met]:
        raise ValueError(f"the tokenizer must have {', '.join(missing)}")
