"""Tokenize a corpus with byte-level BPE, deduplicating chunks so that each is encoded only once.

1. Each block of documents splits its texts into content-defined chunks and emits their digests.
2. Spark groups by digest. A chunk found in multiple blocks is encoded by one of them, and its token
   ids are joined back to all of them. Chunk text is never shuffled.
3. Each block encodes its remaining chunks once each, concatenates every document's chunks and fixes
   the tokens at chunk boundaries. The ids are identical to those from encoding the whole text.
"""

from collections.abc import Sequence
from functools import partial
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopweave.llm.blocks import BLOCK_BYTES, Block, Blocks
from hopweave.llm.byte_bpe import ByteBpe, split_chunks
from hopweave.llm.rows import ID_COLUMNS, pack, unpack
from hopweave.plans.checkpoints import materialize
from hopweave.plans.skew import lookup_repeats

CHUNK_BYTES = 512
_IDS = pa.list_(pa.int32())


def encode_documents(
    documents: DataFrame,
    bpe: ByteBpe,
    chunk_bytes: int = CHUNK_BYTES,
    block_bytes: int = BLOCK_BYTES,
    *,
    keep: Sequence[str] = ID_COLUMNS,
    round_trip: bool = False,
) -> DataFrame:
    """Return each document's token ``ids``, which do not depend on the chunk or block size.

    With ``round_trip``, the same worker also decodes the ids. This adds ``n_tokens``,
    ``ids_sha256`` (of the ids as little-endian uint32) and ``decoded_sha256`` (of the decoded text).

    Null or empty text yields no ids. Duplicate rows are preserved, document ids may be null, and
    other columns are ignored unless listed in ``keep``. Text is never truncated, and empty input
    yields empty output.
    """
    blocks = Blocks(documents, block_bytes, keep)
    digests = blocks.visit(
        partial(_list_chunk_digests, size=chunk_bytes), "block bigint, digest binary"
    )
    chunk_index = materialize(digests)
    # Assign each shared chunk to the containing block with the lowest hash to balance the load.
    owner_block = F.min_by("block", F.xxhash64("digest", "block")).alias("block")
    assignments = chunk_index.groupBy("digest").agg(
        F.count("*").alias("holders"), owner_block
    )
    encoded = blocks.revisit(
        assignments.filter("holders > 1").select("block", "digest"),
        partial(_encode_assigned_chunks, bpe=bpe, size=chunk_bytes),
        "digest binary, ids binary",
    )
    metrics_ddl = (
        "n_tokens bigint, ids_sha256 string, decoded_sha256 string, "
        if round_trip
        else ""
    )
    return blocks.finish(
        lookup_repeats(chunk_index, materialize(encoded), ["digest"], "inner"),
        partial(_assemble_token_ids, bpe=bpe, size=chunk_bytes, round_trip=round_trip),
        f"{metrics_ddl}ids array<int>",
    )


def decode_documents(
    encoded: DataFrame, bpe: ByteBpe, *, keep: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Decode each row's token ``ids`` into ``text``. Null ``ids`` decode to an empty string."""

    @F.arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return bpe.decode(token_ids)

    return unpack(pack(encoded, keep, text=decode("ids")), "text")


class _Chunks:
    """A block's distinct chunks keyed by digest, and each document as a list of digests."""

    def __init__(self, block: Block, size: int):
        self.texts: dict[bytes, bytes] = {}
        self.documents: list[list[bytes]] = []
        for text in block.texts:
            chunks = split_chunks(text, size)
            digests = [blake2b(chunk, digest_size=16).digest() for chunk in chunks]
            self.texts.update(zip(digests, chunks))
            self.documents.append(digests)


def _list_chunk_digests(block: Block, size: int) -> pa.Table:
    return block.tag(digest=list(_Chunks(block, size).texts))


def _encode_assigned_chunks(
    block: Block, assigned: pa.Table, bpe: ByteBpe, size: int
) -> pa.Table:
    texts = _Chunks(block, size).texts if len(assigned) else {}
    encodings = bpe.encode_all(
        [texts[digest] for digest in assigned["digest"].to_pylist()]
    )
    packed = (ids.tobytes() for ids in encodings)
    return pa.table(
        {"digest": assigned["digest"], "ids": pa.array(packed, pa.binary())}
    )


def _assemble_token_ids(
    block: Block, shared: pa.Table, bpe: ByteBpe, size: int, round_trip: bool
) -> pa.Table:
    chunks = _Chunks(block, size)
    shared_ids = (np.frombuffer(ids, bpe.id_type) for ids in shared["ids"].to_pylist())
    encodings = dict(zip(shared["digest"].to_pylist(), shared_ids))
    local_chunks = {
        digest: text for digest, text in chunks.texts.items() if digest not in encodings
    }
    encodings.update(zip(local_chunks, bpe.encode_all(local_chunks.values())))
    ids = (
        bpe.join(encodings[digest].tolist() for digest in digests)
        for digests in chunks.documents
    )
    token_ids = pa.array(ids, _IDS)
    return pa.table(
        {
            **(_round_trip_metrics(token_ids, bpe) if round_trip else {}),
            "ids": token_ids,
        }
    )


def _round_trip_metrics(token_ids: pa.ListArray, bpe: ByteBpe) -> dict[str, list]:
    return {
        "n_tokens": token_ids.value_lengths().to_pylist(),
        "ids_sha256": [
            sha256(ids.values.to_numpy().astype("<u4")).hexdigest() for ids in token_ids
        ],
        "decoded_sha256": [
            sha256(text.as_buffer()).hexdigest() for text in bpe.decode(token_ids)
        ],
    }
