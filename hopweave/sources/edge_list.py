"""Read and write edge-list text files, with one ``src dst`` pair per line.

A line is an *edge* if it is not indented and its first two fields, split on ASCII whitespace,
are 64-bit integers; extra fields are ignored. It is *skipped* if it starts with ``#`` or is
blank. Any other line is *malformed*. Lines may end with LF, CR or CRLF.
"""

import re
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave import jvm
from hopweave.functions.columns import exprs, quoted
from hopweave.graph import Graph
from hopweave.plans.checkpoints import materialize
from hopweave.sources.tables import read_table
from hopweave.sources.versioned import resolve_current_path, publish_files

_EDGE_PATTERN = r"^([+-]?[0-9]+)\s+([+-]?[0-9]+)(?:\s|\z)"
_SKIPPED_PATTERN = r"^(?:#|\s*\z)"
_DATE_IN_NAME_PATTERN = r"([0-9]{4})-?([0-9]{2})-?([0-9]{2})"

_SPLIT_KEY = ["file_name", "split_start"]
_LINES_BEFORE_SPLIT = (
    "sum(lines) OVER (PARTITION BY file_name ORDER BY split_start) - lines"
)


@dataclass(frozen=True)
class EdgeList:
    """The location and load options of an edge list.

    ``layout`` is ``text`` for text files (a file, directory tree or glob, optionally compressed)
    or ``table`` for a Parquet archive of such files with ``file_name`` and ``line`` columns.
    A malformed line fails the load unless ``drop_malformed`` is set. ``canonical`` orients each
    edge with its smaller id first; duplicates are kept either way. ``edge_strategy`` and
    ``edge_parts`` configure vertex-cut partitioning; see :meth:`Graph.partition_edges`.
    """

    path: str
    layout: Literal["text", "table"] = "text"
    drop_malformed: bool = False
    canonical: bool = False
    edge_strategy: str | None = None
    edge_parts: int | None = None

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read the raw lines as ``file_name``, ``line`` and any extra archive columns.

        For text files, ``file_name`` is relative to the deepest directory in ``path`` before any
        wildcard, and ``split_start`` is the byte offset of the line's input split.
        """
        if self.layout == "table":
            return read_table(
                spark, self.path, {"file_name": "string", "line": "string"}
            )
        path = resolve_current_path(spark, self.path)
        base_depth = jvm.depth(spark, re.sub(r"[^/]*[*?\[{].*", "", path) or ".")
        rel_path_pattern = f"'^[^/]*(?://[^/]*)?+(?:/[^/]+){{{base_depth}}}/(.*)'"
        rel_path = (
            f"nullif(regexp_extract(_metadata.file_path, {rel_path_pattern}), '')"
        )
        return spark.read.text(path, recursiveFileLookup=True).selectExpr(
            f"url_decode(replace(nvl({rel_path}, _metadata.file_name), '+', '%2B')) AS file_name",
            "value AS line",
            "_metadata.file_block_start AS split_start",
        )

    def edges(self, spark: SparkSession) -> DataFrame:
        """Read edges as ``src``, ``dst`` and ``attr`` (always 1, as the format is unweighted)."""
        return self.as_edges(
            parse_edges(self.lines(spark), drop_malformed=self.drop_malformed)
        )

    def as_edges(self, parsed_df: DataFrame) -> DataFrame:
        """Convert already parsed lines to the format returned by :meth:`edges`."""
        endpoints = (
            ("least(src, dst)", "greatest(src, dst)")
            if self.canonical
            else ("src", "dst")
        )
        return parsed_df.selectExpr(
            f"{endpoints[0]} AS src", f"{endpoints[1]} AS dst", "1 AS attr"
        )

    def load(self, spark: SparkSession) -> Graph:
        """Build the graph, eagerly materializing its edges so the text is parsed only once."""
        graph = Graph.from_edges(materialize(self.edges(spark)))
        return graph.partition_edges(self.edge_strategy, self.edge_parts)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` (``edge``, ``skipped`` or ``malformed``) and the parsed ``src`` and ``dst``."""
    src, dst = (
        f"try_cast(nullif(regexp_extract(line, r'{_EDGE_PATTERN}', {group}), '') AS bigint)"
        for group in (1, 2)
    )
    # The stack() generator stops the optimizer from inlining the regex in every downstream filter.
    parsed_df = lines.selectExpr("*", f"stack(1, {src}, {dst}) AS (src, dst)")
    return parsed_df.selectExpr(
        "*",
        f"""CASE WHEN src IS NOT NULL AND dst IS NOT NULL THEN 'edge'
                 WHEN line RLIKE r'{_SKIPPED_PATTERN}' THEN 'skipped'
                 ELSE 'malformed' END AS kind""",
    )


def parse_edges(lines: DataFrame, *, drop_malformed: bool = False) -> DataFrame:
    """Return the edge lines, with ``line`` parsed into ``src`` and ``dst``.

    Unless ``drop_malformed`` is set, any action that hits a malformed line fails and reports it.
    """
    predicate = "kind = 'edge'"
    if not drop_malformed:
        source_name = "file_name" if "file_name" in lines.columns else "'the edge list'"
        error_message = f"concat('Malformed line in ', {source_name}, ': ', line)"
        predicate = (
            f"if(kind = 'malformed', isnull(raise_error({error_message})), {predicate})"
        )
    other_columns = [quoted(name) for name in lines.columns if name != "line"]
    return (
        classify_lines(lines).filter(predicate).selectExpr("src", "dst", *other_columns)
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Report each file's line counts by kind, first malformed line number and whether it loads.

    ``lines`` must be the unmodified output of :meth:`EdgeList.lines`. Archives provide ``line_no``.
    For text, the line number is the position in the input split plus the lines in earlier splits.
    """
    aggregates = exprs(
        "count(*) AS lines",
        "count_if(kind = 'edge') AS edges",
        "count_if(kind = 'skipped') AS skipped",
        "count_if(kind = 'malformed') AS malformed",
        "min(line_no) FILTER (WHERE kind = 'malformed') AS first_malformed",
    )
    if "line_no" in lines.columns:
        file_stats = classify_lines(lines).groupBy("file_name").agg(*aggregates)
    else:
        first_malformed = F.expr(f"{_LINES_BEFORE_SPLIT} + first_malformed - first + 1")
        totals = (
            f"sum({name}) AS {name}"
            for name in ("lines", "edges", "skipped", "malformed")
        )
        file_stats = (
            classify_lines(lines.withColumn("line_no", F.monotonically_increasing_id()))
            .groupBy(*_SPLIT_KEY)
            .agg(*aggregates, F.expr("min(line_no) AS first"))
            .withColumn("first_malformed", first_malformed)
            .groupBy("file_name")
            .agg(*exprs(*totals, "min(first_malformed) AS first_malformed"))
        )
    return file_stats.selectExpr("*", "malformed = 0 AS loadable")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return ``file_name``, ``line_no``, ``line`` and ``fault`` for each malformed line.

    ``fault`` is the first match among ``indented``, ``one_field``, ``bad_src`` and ``bad_dst``.
    Lines are numbered as in :func:`validate_files`.
    """
    if "line_no" in lines.columns:
        malformed_df = classify_lines(lines).filter("kind = 'malformed'")
    else:
        # Aggregate each split's valid lines into one row so the text is read once and not shuffled.
        malformed_col = F.expr(
            "if(kind = 'malformed', struct(place, line), NULL) AS bad"
        )
        grouped_df = materialize(
            classify_lines(lines.withColumn("place", F.monotonically_increasing_id()))
            .groupBy(*_SPLIT_KEY, malformed_col)
            .agg(*exprs("count(*) AS lines", "min(place) AS first"))
        )
        splits = grouped_df.groupBy(*_SPLIT_KEY).agg(
            *exprs("sum(lines) AS lines", "min(first) AS first")
        )
        offsets = splits.selectExpr(
            *_SPLIT_KEY, f"{_LINES_BEFORE_SPLIT} - first + 1 AS shift"
        )
        malformed_df = grouped_df.join(offsets, _SPLIT_KEY).filter("bad IS NOT NULL")
        malformed_df = malformed_df.selectExpr(
            "file_name", "bad.place + shift AS line_no", "bad.line"
        )
    fault_sql = r"""CASE
        WHEN line RLIKE r'^\s' THEN 'indented'
        WHEN line NOT RLIKE r'\s\S' THEN 'one_field'
        WHEN try_cast(regexp_extract(line, r'^([+-]?[0-9]+)\s') AS bigint) IS NULL THEN 'bad_src'
        ELSE 'bad_dst' END AS fault"""
    return malformed_df.selectExpr("file_name", "line_no", "line", fault_sql)


def write_edge_list(edges: DataFrame, folder: str) -> str:
    """Publish edges as tab-separated text in ``folder`` and return the output path."""
    return publish_files(edges.select(F.concat_ws("\t", "src", "dst")), folder, "text")


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the text files arriving in ``folder`` as ``file_name``, ``crawl_date`` and ``line``.

    The crawl date is parsed from the file name, as in ``peers-20240304.txt``, and falls back to
    the file's modification date.
    """
    reader = spark.readStream.schema("value string")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    digits = f"replace(regexp_extract(_metadata.file_name, r'{_DATE_IN_NAME_PATTERN}', 0), '-')"
    date_from_name = f"try_to_timestamp({digits}, 'yyyyMMdd')"
    return reader.text(folder).selectExpr(
        "_metadata.file_name AS file_name",
        f"date(coalesce({date_from_name}, _metadata.file_modification_time)) AS crawl_date",
        "value AS line",
    )
