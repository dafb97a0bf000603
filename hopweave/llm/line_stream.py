"""Streaming line deduplication, with each micro-batch added to a line index as one batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hopweave.llm.line_dedup import LineIndex, CommonLineRule
from hopweave.llm.rows import ID_COLUMNS, pack, unpack
from hopweave.sources.versioned import VersionedTable
from hopweave.streaming.base import StreamJob


class LineDedupStream(StreamJob):
    """Remove common lines from each document and append it to ``folder/cleaned`` exactly once.

    A document is deduplicated against all data up to and including its own micro-batch, and is
    never retracted. It therefore keeps lines that only become common later, and a common line is
    kept once in every batch that contains it under a larger ``doc_id``. Call ``index.clean`` at any
    time to deduplicate against all batches so far.

    Columns, nulls, duplicates, ties and long texts are handled as in ``remove_common_lines``. An
    empty stream produces no rows. The output table reserves the column name ``_version``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: CommonLineRule = CommonLineRule(),
        *,
        keep: Sequence[str] = ID_COLUMNS,
    ):
        if "_version" in map(str.lower, keep):
            raise ValueError("a column called _version cannot be kept")
        super().__init__(spark, folder)
        self.index = LineIndex(spark, f"{folder}/index", rule)
        self._keep = keep
        self._schema: str | None = None

    def prepare(self, stream: DataFrame) -> DataFrame:
        output_template = unpack(
            pack(stream, self._keep), text="''", n_lines="0L", n_dropped="0L"
        )
        self._schema = output_template.schema.toNullable().toDDL()
        return stream

    def absorb(self, batch: DataFrame, version: int) -> None:
        self._cleaned().add(
            self.index.add_and_clean(batch, version, keep=self._keep), version
        )

    def result(self) -> DataFrame:
        return self._cleaned().read()

    def _cleaned(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/cleaned", self._schema)
