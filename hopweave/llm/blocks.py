"""Document blocks of a few megabytes, for operators that make multiple passes over the text.

Each task packs its input rows into compressed blocks and writes them to buckets. The text is
therefore never shuffled, and every pass reads the same blocks, even after executor loss.
Intermediate results are cogrouped with their block, so only those results are shuffled.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hopweave.llm.rows import ID_COLUMNS, pack, unpack
from hopweave.llm.terms import chunks
from hopweave.llm.text import text_or_empty
from hopweave.plans.buckets import write_with_surrogate_key

BLOCK_BYTES = 4 * 2**20


class Block(NamedTuple):
    """A block's ``number`` with its documents' passthrough columns and UTF-8 ``texts``."""

    number: int
    rows: pa.ChunkedArray
    texts: list[bytes]

    def tag(self, **columns) -> pa.Table:
        """Build a table from ``columns``, prepending a ``block`` column with the block number."""
        table = pa.table(columns)
        return table.add_column(0, "block", pa.repeat(self.number, len(table)))


BlockTransform = Callable[[Block, pa.Table], pa.Table]


class Blocks:
    """The text and ``keep`` columns of ``documents``, stored in blocks of ``block_bytes``."""

    def __init__(
        self,
        documents: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        keep: Sequence[str] = ID_COLUMNS,
    ):
        texts = pack(documents, keep, text=text_or_empty().cast("binary"))
        packed = texts.mapInArrow(
            partial(_serialize_blocks, size=block_bytes), "bytes bigint, packed binary"
        )
        self._row = texts.schema["row"]
        self._stored = write_with_surrogate_key(packed, "block")
        self._grouped = self._stored.drop("bytes").groupBy("block")

    def text_bytes(self) -> int:
        """Return the total text size in bytes."""
        return self._stored.groupBy().sum("bytes").first()[0] or 0

    def visit(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows."""
        return self._grouped.applyInArrow(
            lambda packed: func(_deserialize_block(packed)), schema
        )

    def revisit(
        self, side_df: DataFrame, func: BlockTransform, schema: str | StructType
    ) -> DataFrame:
        """Cogroup the blocks with ``side_df`` by block number and apply ``func`` to each group."""
        cogrouped = self._grouped.cogroup(side_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda packed, side_rows: func(_deserialize_block(packed), side_rows),
            schema,
        )

    def finish(
        self, side_df: DataFrame, func: BlockTransform, schema: str
    ) -> DataFrame:
        """Run :meth:`revisit` and prepend the passthrough columns to the output.

        ``func`` must return one row per document, in the block's order.
        """

        def apply_with_passthrough(block: Block, side_rows: pa.Table) -> pa.Table:
            return func(block, side_rows).add_column(0, "row", block.rows)

        result_schema = StructType.fromDDL(schema)
        result_df = self.revisit(
            side_df, apply_with_passthrough, StructType([self._row, *result_schema])
        )
        return unpack(result_df, *result_schema.names)


def _serialize_blocks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for chunk in chunks(batches, size):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
            writer.write_table(chunk.combine_chunks())
        packed = sink.getvalue().to_pybytes()
        yield pa.record_batch({"bytes": [chunk["text"].nbytes], "packed": [packed]})


def _deserialize_block(table: pa.Table) -> Block:
    documents = pa.ipc.open_stream(table["packed"][0].as_buffer()).read_all()
    return Block(
        table["block"][0].as_py(), documents["row"], documents["text"].to_pylist()
    )
