"""Versioned output folders that are safe for reruns and replayed batches.

Every write goes to a new subfolder, such as ``v000000007-full-1f3a9c2e``, and is committed only
once Spark writes its ``_SUCCESS`` marker. Readers therefore never see an incomplete write, a job
can read the table it is replacing, and existing files are never modified or deleted.
"""

import math
import re
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from hopweave import jvm
from hopweave.functions.columns import exprs, quoted
from hopweave.plans.iteration import union_all
from hopweave.plans.skew import is_broadcastable

# Above this many partial versions, a keyed or bucketed table compacts its latest versions to limit
# the number of files opened per read.
MAX_PARTIAL_VERSIONS = 16

# Above this many point lookups, fall back to a full table scan.
MAX_LOOKUPS = 2**14
_LOOKUPS_PER_SCAN = 512
# Spark pushes a longer IN list down to Parquet as a single predicate, which prevents page skipping.
_LONGEST_PUSHED_LIST = 10
_SMALL_PAGES = {
    "parquet.page.row.count.limit": "128",
    "parquet.enable.dictionary": "false",
}
BYTES_PER_LOOKUP = 1_024

_MARKER = re.compile(
    r"(?P<path>.*/v(?P<number>\d+)-(?:(?P<full>full)|part|since(?P<since>\d+))-\w+)/_SUCCESS"
)

Buckets = Sequence[int] | None


class Version(NamedTuple):
    """A committed write containing the rows of versions ``since`` through ``number``."""

    number: int
    since: int
    path: str


class VersionedTable:
    """A single-writer Parquet table stored as numbered versions under ``folder``.

    With a ``key``, new rows are upserted, or aggregated with existing rows using the ``totals``
    expressions. Without one, they are appended. Neither mode reads the table to do so. With a
    ``schema``, a table that has not been written yet reads as empty.

    With ``bucket_by``, rows are sorted by bucket (a 32-bit hash of those columns) and stored in
    small pages. Parquet's page index then lets a lookup read about one page per value.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | None = None,
        key: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        totals: Sequence[str] = (),
    ):
        if bucket_by and not schema:
            raise ValueError("a bucketed table needs a schema")
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._key = list(key)
        self._bucket_by = list(bucket_by)
        self._totals = totals
        self._versions = list_versions(spark, folder)

    @property
    def version(self) -> int | None:
        """The latest version number, or None if the table has not been written."""
        return self._versions[-1].number if self._versions else None

    def read(self, before: int | None = None, buckets: Buckets = None) -> DataFrame:
        """Read the table or selected ``buckets``, optionally as it was before version ``before``."""
        versions = self._in_force(before)
        if not versions and self._schema is None:
            raise FileNotFoundError(f"no table has been written to {self._folder}")
        if len(versions) < 2:
            return self._load(versions, buckets).drop("_version")
        if buckets is not None or self._totals or not self._key:
            return self._combine(self._load(versions, buckets))
        base_df = self._load(versions[:1]).drop("_version")
        changes = self._load(versions[1:])
        return self._combine(changes).unionByName(
            base_df.join(changes, self._key, "left_anti")
        )

    def uncombined(self, before: int | None = None) -> DataFrame:
        """Read rows without the merge by key in :meth:`read`, so any filter can be pushed down."""
        return self._load(self._in_force(before)).drop("_version")

    def matching(
        self,
        lookup_df: DataFrame,
        before: int | None = None,
        lookup_cost: int = BYTES_PER_LOOKUP,
        keep_missing: bool = False,
    ) -> DataFrame:
        """Return rows matching ``lookup_df`` on ``bucket_by``, reading only the relevant buckets.

        A row that an upsert has moved to another bucket may still match its old value.
        With ``keep_missing``, each unmatched lookup key produces a row with nulls.
        """
        keys_df = lookup_df.select(*self._bucket_by).distinct()
        buckets = (
            self.buckets_of(lookup_df, lookup_cost) if self._in_force(before) else ()
        )
        stored_df = self.read(before, buckets)
        matched_df = stored_df.join(keys_df, self._bucket_by, "left_semi")
        if not keep_missing:
            return matched_df
        # Prefiltering with the semi join only helps if it avoids shuffling the unmatched rows.
        return keys_df.join(
            matched_df if is_broadcastable(keys_df) else stored_df,
            self._bucket_by,
            "left",
        )

    def buckets_of(
        self, lookup_df: DataFrame, lookup_cost: int = BYTES_PER_LOOKUP
    ) -> Buckets:
        """Return the sorted buckets for ``lookup_df``, or None if there are too many to look up.

        ``lookup_cost`` is the cost of one lookup, expressed as bytes of a full table scan.
        """
        max_lookups = min(MAX_LOOKUPS, self._bytes(self._in_force()) // lookup_cost)
        rows = (
            lookup_df.selectExpr(self.bucket(*self._bucket_by))
            .distinct()
            .take(max_lookups + 1)
        )
        return (
            sorted(bucket for (bucket,) in rows) if len(rows) <= max_lookups else None
        )

    @staticmethod
    def bucket(*columns: str) -> str:
        """Return the SQL expression for the bucket of the ``bucket_by`` values in ``columns``."""
        return f"hash({', '.join(columns)})"

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows``, unless ``version`` is already committed."""
        if (number := self._unwritten(version)) is not None:
            self._write(rows, number, since=0)

    def add(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert or append ``rows`` (at most one per key), unless ``version`` is committed."""
        if (number := self._unwritten(version)) is None:
            return
        if to_compact := self._due_for_merging():
            union_df = self._load(to_compact).unionByName(
                rows.withColumn("_version", F.lit(number))
            )
            self._write(self._combine(union_df), number, to_compact[0].since)
        else:
            self._write(rows, number, since=number if self._versions else 0)

    def _unwritten(self, version: int | None) -> int | None:
        next_number = _next_version_number(self._versions)
        return (
            next_number
            if version is None
            else version if version >= next_number else None
        )

    def _in_force(self, before: int | None = None) -> list[Version]:
        """Return the active versions (those not superseded by a later one), oldest first."""
        versions = []
        limit = math.inf if before is None else before
        for version in reversed(self._versions):
            if version.number < limit:
                versions = [version, *versions]
                limit = version.since
        return versions

    def _due_for_merging(self) -> list[Version]:
        """Select the latest versions to compact, stopping at one over twice their combined size.

        Each row is thus rewritten only a logarithmic number of times, and large tables only rarely.
        """
        candidates = self._in_force()
        if len(candidates) <= MAX_PARTIAL_VERSIONS or not (
            self._key or self._bucket_by
        ):
            return []
        candidates, to_compact = candidates[:-2], candidates[-2:]
        while candidates and self._bytes(candidates[-1:]) <= 2 * self._bytes(
            to_compact
        ):
            to_compact.insert(0, candidates.pop())
        return to_compact

    def _bytes(self, versions: Sequence[Version]) -> int:
        return sum(jvm.stored_bytes(self._spark, version.path) for version in versions)

    def _combine(self, rows: DataFrame) -> DataFrame:
        """Merge versions by key, if any, applying ``totals`` or else keeping the latest row."""
        columns = [quoted(name) for name in rows.drop("_version").columns]
        if not self._key:
            return rows.select(*columns)
        if self._totals:
            return rows.groupBy(*self._key).agg(*exprs(*self._totals))
        latest_row = F.max_by(F.struct(*columns), "_version").alias("row")
        return rows.groupBy(*self._key).agg(latest_row).select("row.*")

    def _write(self, rows: DataFrame, number: int, since: int) -> None:
        writer = rows.write
        if self._bucket_by:
            meta_cols = (
                f"{self.bucket(*self._bucket_by)} AS _bucket",
                f"{number}L AS _version",
            )
            # Sorting by the data columns as well lets a skewed bucket span multiple files.
            sorted_df = rows.selectExpr("*", *meta_cols).orderBy(
                "_bucket", *map(quoted, rows.columns)
            )
            writer = sorted_df.write.options(**_SMALL_PAGES)
        self._versions.append(
            _save(writer.format("parquet"), self._folder, number, since)
        )

    def _load(self, versions: Sequence[Version], buckets: Buckets = None) -> DataFrame:
        """Read ``versions``, tagging each row with the ``_version`` it was last written in."""
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        if not versions or (buckets is not None and not buckets):
            return self._spark.createDataFrame(
                [], f"{self._schema}, _version bigint"
            ).limit(0)
        if not self._bucket_by:
            version_dfs = (
                (reader.parquet(path), F.lit(number)) for number, _, path in versions
            )
            return union_all(
                [df.withColumn("_version", number) for df, number in version_dfs]
            )
        reader = reader.schema(f"{self._schema}, _bucket int, _version bigint")
        df = reader.parquet(*(version.path for version in versions))
        if buckets is not None:
            offsets = range(0, len(buckets), _LOOKUPS_PER_SCAN)
            batches = (
                buckets[offset : offset + _LOOKUPS_PER_SCAN] for offset in offsets
            )
            df = union_all([df.filter(_bucket_filter_sql(batch)) for batch in batches])
        return df.drop("_bucket")


def list_versions(spark: SparkSession, folder: str) -> list[Version]:
    """List the committed versions under ``folder``, oldest first."""
    markers = filter(
        None, map(_MARKER.fullmatch, jvm.glob(spark, f"{folder}/v[0-9]*/_SUCCESS"))
    )
    return sorted(
        Version(
            int(m["number"]),
            0 if m["full"] else int(m["since"] or m["number"]),
            m["path"],
        )
        for m in markers
    )


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the path of the latest version under ``path``, or ``path`` itself if unversioned."""
    versions = list_versions(spark, path)
    if versions and versions[-1].since:
        raise ValueError(f"{path} has partial versions; open it as a VersionedTable")
    return versions[-1].path if versions else path


def record_or_verify_fingerprints(
    folder: str, run_type: str, inputs: Mapping[str, DataFrame]
) -> None:
    """Record each input's fingerprint in ``folder``, or verify it against the recorded one.

    Inputs must not contain duplicate rows. ``run_type`` describes the run in the error message.
    """
    fingerprints = union_all(
        [
            df.selectExpr(
                f"'{name}' AS input", "nvl(bit_xor(xxhash64(*)), 0) AS fingerprint"
            )
            for name, df in inputs.items()
        ]
    )
    table = VersionedTable(fingerprints.sparkSession, f"{folder}/inputs")
    if table.version is None:
        table.replace(fingerprints)
    elif mismatches := set(fingerprints.take(len(inputs))) - set(
        table.read().take(len(inputs))
    ):
        names = " and ".join(sorted(row.input for row in mismatches))
        raise ValueError(
            f"{folder} holds the progress of {run_type} with other {names}"
        )


def publish_files(
    rows: DataFrame, folder: str, file_format: str, partition_by: Sequence[str] = ()
) -> str:
    """Write ``rows`` as a new full version in ``folder`` and return the output path."""
    writer = rows.write.format(file_format).partitionBy(*partition_by)
    number = _next_version_number(list_versions(rows.sparkSession, folder))
    return _save(writer, folder, number, since=0).path


def publish(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as a new full Parquet version in ``folder`` and read it back."""
    path = publish_files(rows, folder, "parquet", partition_by)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def publish_model(spark: SparkSession, model: MLWritable, folder: str) -> str:
    """Save ``model`` as a new full version in ``folder`` and return the path to load it from."""
    path = _new_version_path(
        folder, _next_version_number(list_versions(spark, folder)), since=0
    )
    model.save(path)
    jvm.touch(spark, f"{path}/_SUCCESS")
    return path


def _bucket_filter_sql(buckets: Sequence[int]) -> str:
    """Build a binary-search predicate over sorted ``buckets`` that fully pushes down to Parquet."""
    if len(buckets) <= _LONGEST_PUSHED_LIST:
        return f"_bucket IN ({', '.join(map(str, buckets))})"
    low = buckets[: len(buckets) // 2]
    high = buckets[len(buckets) // 2 :]
    is_low = f"_bucket < {high[0]}"
    is_high = f"_bucket >= {high[0]}"
    return f"({is_low} AND {_bucket_filter_sql(low)} OR {is_high} AND {_bucket_filter_sql(high)})"


def _new_version_path(folder: str, number: int, since: int) -> str:
    kind = "full" if not since else "part" if since == number else f"since{since}"
    return f"{folder}/v{number:09d}-{kind}-{uuid.uuid4().hex[:8]}"


def _next_version_number(versions: Sequence[Version]) -> int:
    return versions[-1].number + 1 if versions else 0


def _save(writer: DataFrameWriter, folder: str, number: int, since: int) -> Version:
    path = _new_version_path(folder, number, since)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(path)
    return Version(number, since, path)
