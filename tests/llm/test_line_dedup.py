import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.errors import StreamingQueryException

from hopweave.llm import queries
from hopweave.llm.line_dedup import (
    LineIndex,
    CommonLineRule,
    build_line_entries,
    remove_common_lines,
)
from hopweave.llm.line_stream import LineDedupStream
from tests.helpers import final_plan, collect_sorted, shuffled_rows
from tests.llm import plain
from tests.llm.corpora import (
    Document,
    to_arrow_table,
    make_documents_df,
    texts_to_documents,
    generate_text,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

FOOTER = "All rights reserved by nobody"


@pytest.fixture(scope="module")
def pages(awkward) -> list[Document]:
    """Return the edge-case rows plus documents that share lines with varying case and whitespace."""
    rng = random.Random(0)
    shared_lines = [
        *(generate_text(rng, rng.randint(1, 6)) for _ in range(80)),
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
    ]
    templates = ("{}", "{}", " \t{}\r", "{}\v\f", " {}")

    def generate_line() -> str:
        text = rng.choice(templates).format(
            rng.choice([*shared_lines, *shared_lines[-4:] * 3, FOOTER])
        )
        return text.replace("t", "T") if rng.random() < 0.3 else text

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 9))) for _ in range(60)
    ]
    long_text = "\n".join([FOOTER, "x"] * 30_000)
    return [
        *awkward,
        *((1_000 + n, text, "web") for n, text in enumerate([long_text, *texts])),
    ]


def without_common_lines(rows: list[Document], rule: CommonLineRule) -> list[tuple]:
    def normalize(line: str) -> str:
        return plain.lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(list)
    for doc_id, text, _ in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        for line_key in set(map(normalize, (text or "").split("\n"))):
            doc_ids_by_line[line_key].append(doc_id)
    keep_id_by_line = {
        line_key: ids[-1]
        for line_key, ids in doc_ids_by_line.items()
        if len(line_key) >= rule.min_characters and len(ids) >= rule.min_documents
    }
    cleaned = []
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if keep_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        cleaned.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sorted(cleaned, key=repr)


@pytest.mark.parametrize(
    "session, rule, batches",
    [
        ("cluster", CommonLineRule(), 4),
        ("spark", CommonLineRule(19, 2), 1),
        ("spark", CommonLineRule(25, 6), 7),
    ],
)
def test_remove_common_lines_matches_brute_force(
    request, pages, session, rule, batches
):
    documents_df = make_documents_df(request.getfixturevalue(session), pages)
    expected = without_common_lines(pages, rule)
    assert sum(row[3] > 0 for row in expected) > 3
    assert (
        collect_sorted(remove_common_lines(documents_df, rule, batches=batches))
        == expected
    )


def test_query_matches_duckdb_sql(spark, pages, corpus_of):
    connection = duckdb.connect().register("documents", to_arrow_table(pages))
    expected = connection.sql(queries.LINE_DEDUP_SQL).fetchall()
    assert collect_sorted(queries.line_dedup(spark, corpus_of(pages))) == sorted(
        expected, key=repr
    )


def test_duplicate_rows_get_same_result_and_id_ties_resolve_to_one_text(spark):
    rows = [
        (7, FOOTER, "a"),
        (7, FOOTER, "b"),
        (7, f"{FOOTER}\n", "c"),
        (None, FOOTER, "d"),
    ]
    cleaned_df = remove_common_lines(
        make_documents_df(spark, rows), keep=["source", "text"], batches=2
    )
    assert cleaned_df.columns == ["source", "text", "n_lines", "n_dropped"]
    assert [row.n_dropped for row in sorted(cleaned_df.collect())] in (
        [0, 0, 1, 1],
        [1, 1, 0, 1],
    )


def test_reopened_index_resumes_and_compacts_runs_by_level(spark, tmp_path):
    rows = [(n, f"{FOOTER}\nline {n // 2:020}", None) for n in (3, 9, 1, 5, 2)]
    index_dir = str(tmp_path / "it's an index")
    levels = []
    for batch_index, row in enumerate(rows):
        index = LineIndex(spark, index_dir, runs_per_level=2, buckets=2 + batch_index)
        for _ in range(2):
            index.add(make_documents_df(spark, [row]), batch=10 * batch_index + 3)
        levels.append([run.level for run in index.runs])
        if batch_index in (1, 2, 4):
            cleaned_df = index.clean(make_documents_df(spark, rows[: batch_index + 1]))
            assert collect_sorted(cleaned_df) == without_common_lines(
                rows[: batch_index + 1], CommonLineRule()
            )
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]
    assert collect_sorted(
        index.clean(make_documents_df(spark, [(0, FOOTER, None)]))
    ) == [(0, FOOTER, 1, 0)]
    with pytest.raises(ValueError, match="another rule"):
        LineIndex(spark, index_dir, CommonLineRule(min_documents=2))


def test_partially_written_run_is_ignored(spark, tmp_path):
    (tmp_path / "level0-batches0to0-buckets3-chars20docs3-0a1b2c3d").mkdir()
    index = LineIndex(spark, str(tmp_path))
    assert index.next_batch == 0
    assert collect_sorted(index.clean(make_documents_df(spark, [(1, None, None)]))) == [
        (1, "", 1, 0)
    ]


def test_batch_anti_join_does_not_shuffle_bucketed_runs(cluster, tmp_path):
    index = LineIndex(cluster, str(tmp_path))
    for start_id in (10_000, 20_000):
        index.add(
            make_documents_df(cluster, [(start_id + n, FOOTER, None) for n in range(3)])
        )
    entries_df = build_line_entries(
        make_documents_df(cluster, texts_to_documents([FOOTER] * 3_000)),
        CommonLineRule(),
    )
    unmatched_df = index.unsettled(entries_df.filter("documents > 0"))
    plan = final_plan(unmatched_df)
    assert Counter(re.findall(r"SortMergeJoin.*(LeftAnti)|(Bucketed: true)", plan)) == {
        ("LeftAnti", ""): 2,
        ("", "Bucketed: true"): 2,
    }
    (shuffled_count,) = shuffled_rows(unmatched_df)
    assert unmatched_df.isEmpty() and shuffled_count < 100


def expected_incremental_results(batches: list[list[Document]]) -> list[list[tuple]]:
    """Deduplicate each batch's lines against itself and earlier batches. IDs must not span batches."""
    seen_rows, results = [], []
    for batch in batches:
        seen_rows, ids = [*seen_rows, *batch], {row[0] for row in batch}
        results.append(
            [
                row
                for row in without_common_lines(seen_rows, CommonLineRule())
                if row[0] in ids
            ]
        )
    return results


def split_into_batches(rows: list[Document], num_batches: int) -> list[list[Document]]:
    return [
        [row for row in rows if (row[0] or 0) % num_batches == n]
        for n in range(num_batches)
    ]


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_batch_is_deduplicated_against_all_previous_batches(
    request, pages, tmp_path, session
):
    spark = request.getfixturevalue(session)
    batches = [*split_into_batches(pages, 4), []]
    index = LineIndex(spark, str(tmp_path), buckets=5)
    cleaned = [
        collect_sorted(index.add_and_clean(make_documents_df(spark, batch)))
        for batch in batches
    ]
    assert cleaned == expected_incremental_results(batches)


def test_batch_lookup_shuffles_only_matching_index_entries(cluster, tmp_path):
    index = LineIndex(cluster, str(tmp_path))
    rows = texts_to_documents(f"{n:020}" for n in range(2_000))
    for batch in split_into_batches(rows, 2):
        index.add(make_documents_df(cluster, batch))
    matched_df = index.sharing(
        build_line_entries(make_documents_df(cluster, rows[:3]), CommonLineRule())
    )
    # Each document has an entry for its line and one for its short lines.
    assert matched_df.count() == 6 and max(shuffled_rows(matched_df)) == 6


def test_stream_processes_each_document_exactly_once_after_crash(
    spark, pages, tmp_path
):
    class CrashingStream(LineDedupStream):
        def absorb(self, batch, version):
            self.index.add(batch, version)
            raise InterruptedError

    def run_stream(stream_cls=LineDedupStream):
        stream_df = spark.readStream.schema(
            make_documents_df(spark, []).schema
        ).parquet(str(input_dir))
        return stream_cls(
            spark, str(tmp_path / "job"), keep=["doc_id", "a.b"]
        ).catch_up(stream_df)

    input_dir = tmp_path / "inbox"
    batches = split_into_batches(pages, 2)
    input_dir.mkdir()
    empty_df = run_stream()
    assert empty_df.columns == ["doc_id", "a.b", "text", "n_lines", "n_dropped"]
    assert empty_df.isEmpty()
    for batch in batches:
        make_documents_df(spark, batch).write.parquet(str(input_dir), mode="append")
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            run_stream(CrashingStream)
        cleaned_df = run_stream()
    first, second = expected_incremental_results(batches)
    assert collect_sorted(cleaned_df.drop("a.b")) == sorted([*first, *second], key=repr)
