"""Incrementally remove lines shared by many documents, such as menus and footers.

A :class:`LineIndex` stores the retained lines by digest, in runs with identical bucketing and sort
order. Each new batch is sort-merge anti-joined against the runs to drop lines already known to be
common, and the remainder is written as a new run. Once a level has enough runs, they are compacted
into one run at the next level, which also drops lines that have since become common. A batch's
digests are shuffled once, runs are never shuffled, and the number of runs grows logarithmically.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave import jvm
from hopweave.llm.rows import ID_COLUMNS, pack, unpack
from hopweave.llm.text import text_or_empty
from hopweave.plans.buckets import read_buckets, shuffle_partitions, write_buckets
from hopweave.plans.checkpoints import Checkpoint, materialize, scratch_path
from hopweave.plans.iteration import union_all
from hopweave.plans.skew import lookup_repeats, materialize_for_broadcast

# One entry per document (``holder``) and key: its line numbers and the document count it represents.
_ENTRY_SCHEMA = "digest binary, holder struct<doc_id: bigint, tie: bigint>, lines array<int>, documents int"
_HOLDER_SQL = "struct(bigint(doc_id) AS doc_id, xxhash64(nvl(text, '')) AS tie)"
_HOLDER_RANK_SQL = "row_number() OVER (PARTITION BY digest ORDER BY holder DESC)"
_RUN_MARKER = re.compile(
    r"(?P<path>.*/level(?P<level>\d+)-batches(?P<first>\d+)to(?P<last>\d+)"
    r"-buckets(?P<buckets>\d+)-(?P<rule>\w+)-\w+)/_SUCCESS"
)


@dataclass(frozen=True)
class CommonLineRule:
    """Thresholds for treating a line as common.

    The line's key must have at least ``min_characters`` and occur in at least ``min_documents``.
    The key is the line with surrounding whitespace stripped and ASCII letters lowercased.
    """

    min_characters: int = 20
    min_documents: int = 3

    def __post_init__(self) -> None:
        if self.min_documents < 1:
            raise ValueError("min_documents must be at least 1")

    def lines_by_digest(self, text: bytes) -> dict[bytes | None, list[int]]:
        """Group line numbers by the 128-bit digest of their key, with short keys under None."""
        line_numbers = defaultdict(list, {None: []})
        for line_no, line in enumerate(text.lower().split(b"\n")):
            key = line.strip()
            # A UTF-8 character is at most four bytes.
            num_chars = len(key[: 4 * self.min_characters].decode(errors="replace"))
            is_short = num_chars < self.min_characters
            line_numbers[
                None if is_short else blake2b(key, digest_size=16).digest()
            ].append(line_no)
        return line_numbers


class IndexRun(NamedTuple):
    """Index entries for batches ``first`` through ``last``, compacted ``level`` times."""

    first: int
    last: int
    level: int
    entries: DataFrame


class LineIndex:
    """Single-writer index of the lines retained across all batches, stored under ``folder``.

    Reopening the folder resumes the index, ignoring partially written runs. Runs superseded by a
    higher level are no longer read and can be expired. ``buckets`` only applies to a new index and
    defaults to the number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: CommonLineRule = CommonLineRule(),
        runs_per_level: int = 3,
        buckets: int | None = None,
    ):
        if runs_per_level < 2:
            raise ValueError("runs_per_level must be at least 2")
        self._spark = spark
        self._folder = folder
        self._runs_per_level = runs_per_level
        self._rule = rule
        self._rule_name = f"chars{rule.min_characters}docs{rule.min_documents}"
        self._buckets = buckets or shuffle_partitions(spark)
        self.runs: list[IndexRun] = []
        markers = filter(
            None, map(_RUN_MARKER.fullmatch, jvm.glob(spark, f"{folder}/*/_SUCCESS"))
        )
        for marker in sorted(
            markers, key=lambda run: (int(run["first"]), -int(run["level"]))
        ):
            if marker["rule"] != self._rule_name:
                raise ValueError(
                    f"{folder} holds an index for another rule: {marker['rule']}"
                )
            if int(marker["first"]) == self.next_batch:
                self._buckets = int(marker["buckets"])
                run_metadata = map(int, marker.group("first", "last", "level"))
                self.runs.append(IndexRun(*run_metadata, self._read(marker["path"])))

    @property
    def next_batch(self) -> int:
        """The lowest valid number for a new batch."""
        return self.runs[-1].last + 1 if self.runs else 0

    def add(self, documents: DataFrame, batch: int | None = None) -> None:
        """Index ``documents``. Reruns are idempotent given increasing ``batch`` numbers."""
        self.add_entries(build_line_entries(documents, self._rule), batch)

    def add_entries(self, entries: DataFrame, batch: int | None = None) -> None:
        """Like :meth:`add`, but take precomputed entries from :func:`build_line_entries`."""
        batch = self.next_batch if batch is None else batch
        if batch < self.next_batch:
            return
        self.runs.append(
            self._write(self.unsettled(entries), self.next_batch, batch, 0)
        )
        while len(runs := self._newest_level()) >= self._runs_per_level:
            merged = self._write(
                _union_runs(runs), runs[0].first, runs[-1].last, runs[0].level + 1
            )
            self.runs[-len(runs) :] = [merged]

    def unsettled(self, entries: DataFrame) -> DataFrame:
        """Drop batch entries for common lines that a run retains in an equal or larger holder."""
        # Spark also applies this limit before the shuffle, so very common lines do not cause skew.
        ranked = entries.selectExpr("*", f"{_HOLDER_RANK_SQL} AS place")
        pending = ranked.filter(f"place <= {self._rule.min_documents}").drop("place")
        pending = pending.repartition(self._buckets, "digest")
        for run in self.runs:
            common = run.entries.filter(f"documents >= {self._rule.min_documents}")
            common = common.selectExpr("digest AS known", "holder AS keeper").hint(
                "merge"
            )
            pending = pending.join(
                common, F.expr("digest = known AND holder <= keeper"), "left_anti"
            )
        return pending

    def clean(
        self, documents: DataFrame, *, keep: Sequence[str] = ID_COLUMNS
    ) -> DataFrame:
        """Clean ``documents`` as in :func:`remove_common_lines`, using all indexed batches.

        Documents that were never indexed keep all their lines.
        """
        entries = (
            _union_runs(self.runs)
            if self.runs
            else self._spark.createDataFrame([], _ENTRY_SCHEMA)
        )
        return self._judge(documents, entries, keep)

    def add_and_clean(
        self,
        documents: DataFrame,
        batch: int | None = None,
        *,
        keep: Sequence[str] = ID_COLUMNS,
    ) -> DataFrame:
        """Combine :meth:`add` and :meth:`clean`, optimized for a batch much smaller than the index.

        The batch's lines are hashed once, and only the matching index entries are shuffled.
        """
        entries = materialize(build_line_entries(documents, self._rule))
        self.add_entries(entries, batch)
        return self._judge(documents, self.sharing(entries), keep)

    def sharing(self, entries: DataFrame) -> DataFrame:
        """Return the index entries whose digest is in ``entries``. Requires at least one run."""
        digests = (
            entries.select("digest").distinct().repartition(self._buckets, "digest")
        )
        return _union_runs(self.runs).join(digests.hint("merge"), "digest", "left_semi")

    def _judge(
        self, documents: DataFrame, entries: DataFrame, keep: Sequence[str]
    ) -> DataFrame:
        """Rebuild ``documents`` from their retained lines, given all ``entries`` for their lines."""
        line_numbers = F.expr(
            "sort_array(array_distinct(flatten(collect_list(lines)))) AS staying"
        )
        retained = materialize_for_broadcast(
            self._staying(entries).groupBy("holder").agg(line_numbers)
        )
        rows = pack(documents, keep, holder=_HOLDER_SQL, text=text_or_empty())
        joined = lookup_repeats(rows, retained, ["holder"], "left")
        return unpack(
            joined.withColumn("lines", F.split("text", "\n")),
            text=r"nvl(array_join(transform(staying, number -> lines[number]), '\n'), text)",
            n_lines="bigint(array_size(lines))",
            n_dropped="bigint(nvl(array_size(lines) - array_size(staying), 0))",
        )

    def _newest_level(self) -> list[IndexRun]:
        return [run for run in self.runs if run.level == self.runs[-1].level]

    def _staying(self, entries: DataFrame) -> DataFrame:
        """Deduplicate common lines, keeping the largest holder's entry to represent the rest."""
        min_docs = self._rule.min_documents
        is_common = (
            f"sum(documents) OVER (PARTITION BY digest) >= {min_docs} AS is_common"
        )
        return (
            entries.selectExpr("*", f"{_HOLDER_RANK_SQL} AS place", is_common)
            .filter("place = 1 OR NOT is_common")
            .selectExpr(
                "digest",
                "holder",
                "lines",
                f"if(is_common, {min_docs}, documents) documents",
            )
        )

    def _write(self, entries: DataFrame, first: int, last: int, level: int) -> IndexRun:
        name = f"level{level}-batches{first}to{last}-buckets{self._buckets}-{self._rule_name}"
        path = f"{self._folder}/{name}-{uuid.uuid4().hex[:8]}"
        write_buckets(self._staying(entries), path, "digest", self._buckets)
        return IndexRun(first, last, level, self._read(path))

    def _read(self, path: str) -> DataFrame:
        return read_buckets(self._spark, path, _ENTRY_SCHEMA, "digest", self._buckets)


def remove_common_lines(
    documents: DataFrame,
    rule: CommonLineRule = CommonLineRule(),
    *,
    keep: Sequence[str] = ID_COLUMNS,
    batches: int = 4,
) -> DataFrame:
    """Drop each common line from all documents except the one with the largest ``doc_id``.

    Returns the remaining lines as ``text``, the original line count ``n_lines``, and ``n_dropped``.
    The input is loaded into a new :class:`LineIndex` in ``batches`` batches; the batch count does
    not affect the result.

    A null or empty text is one empty line. Every row counts as a document, including duplicates,
    and rows with the same id and text get the same result. Null ids sort first, and ties on id are
    broken by a hash of the text. Other columns are ignored unless listed in ``keep``. Long texts
    are not truncated, and empty input returns no rows.
    """
    spark = documents.sparkSession
    index = LineIndex(spark, scratch_path(spark, "lines"), rule)
    batch_col = F.expr(f"int(pmod(xxhash64(holder), {batches}))")
    entries = Checkpoint(
        build_line_entries(documents, rule).withColumn("batch", batch_col), "batch"
    )
    for batch_id in range(batches):
        index.add_entries(entries.rows.filter(f"batch = {batch_id}").drop("batch"))
    entries.discard()
    return index.clean(documents, keep=keep)


def build_line_entries(documents: DataFrame, rule: CommonLineRule) -> DataFrame:
    """Build one index entry per document and key.

    A document's short lines share a single entry with a document count of zero.
    """
    return_type = pa.list_(
        pa.struct({"digest": pa.binary(), "lines": pa.list_(pa.int32())})
    )

    @F.arrow_udf("array<struct<digest: binary, lines: array<int>>>")
    def hash_lines(texts: pa.Array) -> pa.Array:
        return pa.array(
            (list(rule.lines_by_digest(t.as_py()).items()) for t in texts), return_type
        )

    keyed = documents.select(
        F.expr(f"{_HOLDER_SQL} AS holder"), text_or_empty().alias("text")
    )
    return keyed.select(
        "holder", F.inline(hash_lines(F.col("text").cast("binary")))
    ).selectExpr(
        "nvl(digest, binary(string(holder))) AS digest",
        "holder",
        "lines",
        "int(digest IS NOT NULL) AS documents",
    )


def _union_runs(runs: Sequence[IndexRun]) -> DataFrame:
    # The Spark 4.1 planner assumes a union preserves bucketing, but a union of plain columnar scans
    # does not. The always-true filter forces a row-based union.
    return union_all([run.entries.filter("documents >= 0") for run in runs])
