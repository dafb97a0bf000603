import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hopweave.llm import divergence, iceberg, queries
from hopweave.llm.divergence import TilingConfig, compute_source_divergence
from hopweave.llm.source_counts import SourceCounts, merge_runs
from hopweave.llm.terms import Terms, chunks
from tests.helpers import collect_sorted
from tests.llm import plain
from tests.llm.corpora import CLASHING_NAMES, generate_text

pytestmark = pytest.mark.usefixtures("side_by_side")

SCHEMA = pa.schema({"lang": pa.string(), "source": pa.string(), "text": pa.string()})


@pytest.fixture(scope="module")
def rows(awkward) -> list[tuple]:
    rng = random.Random(0)
    langs = ["en"] * 6 + ["fr"] * 3 + [None, ""]
    long_term = "Ü" + "long" * 300
    return [
        *((rng.choice(langs), source, text) for _, text, source in awkward),
        *(
            ("en", f"site{n % 7}", f"{generate_text(rng, 40)} {long_term}")
            for n in range(30)
        ),
        *(("en", "web", f"{long_term}{'abcdefghijkl'[n]}") for n in range(12)),
        *(
            ("en", "silent", "123 ..."),
            ("xx", "a", "rare"),
            ("xx", "b", None),
            ("yy", "only", "z"),
        ),
    ]


def to_arrow_table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def terms_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", plain.lower(text))


def expected_divergence(
    rows: list[tuple], min_documents: int, top_terms: int
) -> list[tuple]:
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        counts[lang or ""][source or ""].update(terms_of(text))
        doc_freqs[lang or ""].update(set(terms_of(text)))

    def normalize(term_counts: Counter, vocab: list[str]) -> dict[str, int]:
        total = sum(term_counts[term] + 2 for term in vocab)
        return {term: 1 + 10**9 * (term_counts[term] + 2) // total for term in vocab}

    def score_terms(p: dict[str, int], q: dict[str, int]) -> dict[str, int]:
        return {term: (p[term] - q[term]) ** 2 // (p[term] + q[term]) for term in p}

    expected = []
    for lang, sources in counts.items():
        vocab = [
            term for term, freq in doc_freqs[lang].items() if freq >= min_documents
        ]
        q = normalize(sum(sources.values(), Counter()), vocab)
        for source, term_counts in sources.items():
            p, others = normalize(term_counts, vocab), sources.keys() - {source}
            pairs = {
                other: sum(score_terms(p, normalize(sources[other], vocab)).values())
                for other in others
            }
            terms = {
                t: score
                for t, score in score_terms(p, q).items()
                if term_counts[t] and p[t] > q[t]
            }
            for part, values, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda item: (-item[1], item[0].encode())
                )[:limit]
                expected += [
                    (lang, source, part, *item, rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return sorted(expected, key=repr)


@pytest.mark.parametrize(
    "session, min_documents, tiling",
    [
        ("spark", 10, TilingConfig()),
        ("strained_spark", 2, TilingConfig(panel_sources=3, cells=900)),
    ],
)
def test_divergence_matches_brute_force(request, rows, session, min_documents, tiling):
    extra_cols = (
        F.lit(0).alias(name) for name in (*CLASHING_NAMES, "term", "item", "value")
    )
    documents_df = request.getfixturevalue(session).createDataFrame(
        to_arrow_table(rows)
    )
    result_df = compute_source_divergence(
        documents_df.select("*", *extra_cols), min_documents, 4, tiling=tiling
    )
    assert collect_sorted(result_df) == expected_divergence(rows, min_documents, 4)


@pytest.mark.parametrize("count", [None, 0])
def test_query_matches_reference_sql(spark, tmp_path, rows, count):
    pq.write_table(to_arrow_table(rows[:count]), tmp_path / "documents.parquet")
    connection = duckdb.connect().register("documents", to_arrow_table(rows[:count]))
    expected = connection.sql(queries.SOURCE_DIVERGENCE_SQL).fetchall()
    result_df = queries.source_divergence(spark, str(tmp_path))
    assert result_df.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert result_df.columns[:4] == ["lang", "source", "part", "item"]
    assert collect_sorted(result_df) == sorted(expected, key=repr)


@pytest.mark.parametrize("filter_words", [1, 2**18])
def test_each_level_filters_prefixes_by_document_frequency(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(iceberg, "_FILTER_WORDS", filter_words)
    rng = random.Random(1)
    texts = [generate_text(rng, 200) for _ in range(40)]
    documents_df = spark.createDataFrame(
        to_arrow_table([("en", "web", text) for text in texts])
    )
    levels = list(
        iceberg.find_frequent_prefixes(
            iceberg.count_terms(documents_df, chunk_bytes=5_000), 3
        )
    )
    assert len(levels) == 3
    for prefixes_df, min_length, width in zip(levels, (0, 4, 8), (4, 8, 16)):
        doc_freqs = Counter()
        for terms in map(terms_of, texts):
            doc_freqs.update(
                {t[:width] for t in map(str.encode, terms) if len(t) >= min_length}
            )
        expected = {prefix: freq for prefix, freq in doc_freqs.items() if freq >= 3}
        assert {
            bytes(row.prefix): row.documents for row in prefixes_df.collect()
        } == expected


def test_bloom_filter_drops_terms_with_pruned_prefixes(spark):
    terms_df = spark.range(5_000).selectExpr(
        "'en' AS lang", "binary(string(id)) AS term"
    )
    filtered_df = iceberg._apply_bloom_filter(
        terms_df, "term", terms_df.limit(100), "term"
    )
    assert filtered_df.count() == 100


def test_scaled_counts_exceeding_int64_stay_exact(spark, monkeypatch):
    counts_df = spark.createDataFrame(
        [("en", term, 4 * 10**12, n, term, 4 * 10**12) for n, term in enumerate("ab")],
        "lang string, term string, occurrences bigint, number bigint, source string, count bigint",
    )
    frequent = iceberg.FrequentTerms(counts_df.drop("source", "count"), counts_df)
    monkeypatch.setattr(divergence, "frequent_terms", lambda *_: frequent)
    result_df = compute_source_divergence(counts_df.select("lang", "source")).filter(
        "part = 'pair'"
    )
    assert {row.value for row in result_df.collect()} == {
        2 * ((10**9 - 1) ** 2 // (10**9 + 1))
    }


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.text("aZé🙂 9\x00[", max_size=90), max_size=4)),
    st.integers(1, 400),
)
def test_extracted_terms_are_independent_of_chunk_size(batches, chunk_bytes):
    actual = []
    arrays = [pa.array(texts, pa.binary()) for texts in batches]
    for chunk in chunks(
        (pa.record_batch({"text": texts}) for texts in arrays), chunk_bytes
    ):
        assert (
            sum(len(text) + 64 for text in chunk["text"].to_pylist()[:-1]) < chunk_bytes
        )
        terms = Terms(chunk["text"], "aZ")
        term_lists = pa.ListArray.from_arrays(
            terms.borders, terms.distinct.take(terms.numbers)
        )
        actual += [
            [term.decode() for term in doc_terms]
            for doc_terms in term_lists.to_pylist()
        ]
    assert actual == [terms_of(text) for texts in batches for text in texts]


TERM_COUNTS = st.dictionaries(
    st.text("aé\x00", max_size=2), st.integers(1, 2**50), min_size=1
)
PARTIAL_COUNTS = st.lists(
    st.tuples(st.binary(max_size=1), st.text("e", max_size=1), TERM_COUNTS)
)


@settings(deadline=None, database=None)
@given(PARTIAL_COUNTS, st.integers(1, 9))
def test_packed_counts_merge_across_batch_boundaries(partial_counts, batch_size):
    expected, rows = defaultdict(Counter), []
    for term, lang, by_source in sorted(partial_counts, key=lambda row: row[:2]):
        expected[term, lang].update(by_source)
        counts = SourceCounts.of_pairs(
            np.arange(len(by_source)), [*by_source.values()], pa.array([*by_source])
        )
        rows.append(pa.record_batch({"term": [term], "lang": [lang], **counts.pack()}))
    starts = range(0, len(rows), batch_size)
    actual = []
    for merged in merge_runs(
        pa.concat_batches(rows[n : n + batch_size]) for n in starts
    ):
        offsets, sources, counts = SourceCounts.unpack(merged)
        for row, row_slice in zip(merged.to_pylist(), map(slice, offsets, offsets[1:])):
            totals = dict(zip(sources[row_slice].to_pylist(), counts[row_slice]))
            actual.append(((row["term"], row["lang"]), totals))
    assert actual == list(expected.items())
