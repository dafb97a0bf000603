"""Tests for behaviour shared by the built-in queries and for parity with their DuckDB SQL."""

import duckdb
import pytest

from hopweave.llm import queries
from hopweave.llm.minhash import minhash_clusters
from tests.helpers import collect_sorted
from tests.llm.corpora import to_arrow_table, make_documents_df

EXPECTED_SCHEMAS = {
    queries.substring_dedup: "n_words bigint, n_removed bigint, kept_sha256 string",
    queries.simhash_near_dedup: "fingerprint string, component_id bigint, kept boolean",
    queries.quality_classifier: "held_out boolean, score double, predicted int",
    queries.balanced_shards: (
        "size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    ),
    queries.exact_dedup: "keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    queries.token_counts: "n_tokens bigint",
    queries.source_mix: "size bigint, source_size bigint, target double, taken bigint, copies int",
    queries.bpe_round_trip: "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.line_dedup: "n_lines bigint, n_dropped bigint, kept_sha256 string",
}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_corpus_returns_expected_schema_and_no_rows(spark, corpus_of, query):
    result_df = query(spark, corpus_of([]))
    assert (
        ", ".join(map(" ".join, result_df.dtypes))
        == f"doc_id bigint, {EXPECTED_SCHEMAS[query]}"
    )
    assert result_df.collect() == []


def test_empty_corpus_has_no_near_duplicate_clusters(spark):
    assert minhash_clusters(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.substring_dedup, queries.SUBSTRING_DEDUP_SQL),
        (queries.exact_dedup, queries.EXACT_DEDUP_SQL),
    ],
    ids=["substring_dedup", "exact_dedup"],
)
def test_query_matches_duckdb_sql(spark, awkward, awkward_corpus, query, statement):
    expected = (
        duckdb.connect().register("documents", to_arrow_table(awkward)).sql(statement)
    )
    assert collect_sorted(query(spark, awkward_corpus)) == sorted(
        expected.fetchall(), key=repr
    )
