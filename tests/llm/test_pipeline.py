import random
from collections import Counter

import pytest

import corpus_pipeline
from hopweave.llm import presets
from hopweave.plans.checkpoints import materialize
from tests.helpers import final_plan, collect_sorted
from tests.llm import plain
from tests.llm.corpora import generate_text

CLEAN = range(1_000, 1_040)
JUNK = range(2_000, 2_020)


@pytest.fixture(scope="module")
def folder(corpus_of, awkward) -> str:
    """Write a corpus of edge-case rows plus labelled clean and corrupted texts; return its path."""
    rng = random.Random(1)
    clean_rows = [(n, generate_text(rng, 50), "wiki") for n in CLEAN]
    junk_rows = [
        (n, generate_text(rng, 50).upper().replace(" ", "!! "), "web") for n in JUNK
    ]
    return corpus_of(
        [*awkward, *clean_rows, *junk_rows],
        [(n, int(n in CLEAN)) for n in (*CLEAN, *JUNK)],
    )


@pytest.fixture(scope="module")
def steps(spark, folder) -> dict[str, tuple[list, list]]:
    """Return the input and output rows of each pipeline stage, keyed by stage name."""
    documents_df = presets.table(spark, folder, "documents")
    stage_rows = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = documents_df
        documents_df = materialize(stage(spark, documents_df, folder))
        stage_rows[name] = input_df.collect(), documents_df.collect()
    return stage_rows


def test_all_stages_except_last_preserve_columns_and_values(steps):
    for before, after in list(steps.values())[:-1]:
        assert after[0].__fields__ == before[0].__fields__ and set(after) <= set(before)


def test_quality_filter_drops_junk_and_keeps_clean_documents(steps):
    retained_ids = {row.doc_id for row in steps["quality_classifier"][1]}
    assert retained_ids.issuperset(CLEAN) and retained_ids.isdisjoint(JUNK)


def test_exact_dedup_keeps_one_copy_of_each_text(steps):
    before, after = (
        [plain.lower(row.text) for row in rows] for rows in steps["exact_dedup"]
    )
    assert sorted(after) == sorted(set(before)) and len(after) < len(before)


def test_near_dedup_keeps_one_document_per_cluster(steps):
    before, after = steps["simhash_near_dedup"]
    fingerprints = [plain.simhash(row.text) for row in before]
    cluster_ids = plain.cluster_ids(
        range(len(before)), fingerprints, lambda a, b: (a ^ b).bit_count() <= 3
    )
    assert sorted(cluster_ids[before.index(row)] for row in after) == sorted(
        set(cluster_ids)
    )
    assert len(after) < len(before)


def test_source_mix_upsamples_small_sources_and_downsamples_large_source(steps):
    before, after = steps["source_mix"]
    assert max(Counter(after).values()) == 3 and set(after) < set(before)


def test_all_mixed_rows_are_tokenized_and_match_end_to_end_run(
    spark, folder, steps, tokenizer
):
    before, after = steps["bpe_round_trip"]
    expected = sorted(
        ((row.doc_id, tokenizer.encode(row.text).ids) for row in before), key=repr
    )
    assert sorted(((row.doc_id, row.ids) for row in after), key=repr) == expected
    assert (
        collect_sorted(corpus_pipeline.run(spark, folder).select("doc_id", "ids"))
        == expected
    )


def test_exact_dedup_shuffles_texts_and_decisions_once_each(cluster, folder):
    documents_df = presets.table(cluster, folder, "documents")
    plan = final_plan(corpus_pipeline.drop_exact_copies(cluster, documents_df, folder))
    assert plan.count("Exchange hashpartitioning") == 2


def test_source_mix_spreads_heavily_duplicated_row_across_partitions(
    cluster, corpus_of
):
    rng = random.Random(2)
    unique_rows = [(n, generate_text(rng, 3), "web") for n in range(1, 2_000)]
    corpus_dir = corpus_of([*unique_rows, *[(0, "the same row", "web")] * 2_000])
    documents_df = presets.table(cluster, corpus_dir, "documents")
    mixed_df = corpus_pipeline.mix_sources(cluster, documents_df, corpus_dir)
    assignments = mixed_df.selectExpr(
        "doc_id", "spark_partition_id() AS task"
    ).collect()
    rows_per_partition = Counter(row.task for row in assignments if row.doc_id == 0)
    assert (
        rows_per_partition.total() == 2_000 and max(rows_per_partition.values()) < 1_500
    )


def test_rows_differing_only_by_microsecond_or_null_position_remain_distinct(spark):
    documents_df = spark.range(5).selectExpr(
        *("1L AS doc_id", "'the same words' AS text", "'web' AS source"),
        "timestamp_micros(int(id = 1)) AS seen",
        "map('fetched', timestamp_micros(int(id = 2))) AS times",
        "if(id = 3, array(NULL, 1), array(1, NULL)) AS scores",
        *("if(id = 4, 'x', NULL) AS one", "if(id = 4, NULL, 'x') AS other"),
    )
    assert collect_sorted(
        corpus_pipeline.mix_sources(spark, documents_df, "unused")
    ) == collect_sorted(documents_df)


def test_empty_corpus_returns_no_rows(spark, corpus_of):
    assert corpus_pipeline.run(spark, corpus_of([])).collect() == []
