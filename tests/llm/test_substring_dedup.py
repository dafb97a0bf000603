import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from hopweave.llm.blocks import Block, Blocks
from hopweave.llm.substring_dedup import (
    may_repeat,
    merge_sketches,
    remove_repeated_passages,
    build_sketch,
)
from tests.helpers import final_plan, collect_sorted, shuffled_rows
from tests.llm import plain
from tests.llm.corpora import make_documents_df, texts_to_documents, generate_text

pytestmark = pytest.mark.usefixtures("side_by_side")


@pytest.mark.parametrize(
    "length, block_bytes", [(35, 2**22), (3, 20_000), (1, 100_000)]
)
def test_remove_repeated_passages_matches_brute_force(
    spark, awkward, length, block_bytes
):
    expected = []
    repeated_positions = plain.repeated_positions(
        [text for _, text, _ in awkward], length
    )
    for (doc_id, text, _), removed in zip(awkward, repeated_positions):
        retained_words = [
            word
            for position, word in enumerate(plain.words(text))
            if position not in removed
        ]
        expected.append(
            (
                doc_id,
                " ".join(retained_words),
                len(retained_words) + len(removed),
                len(removed),
                sorted(removed),
            )
        )
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, awkward), length, block_bytes
    )
    actual = [
        (*row[:4], [p for span in row[4] for p in range(*span)])
        for row in deduped_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_windows_do_not_span_documents_and_are_case_sensitive(spark):
    texts = ["a b", "c d", "x a b c y", "p q r s", "P q\tr\ns t", "z z z z"]
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, texts_to_documents(texts)), 3
    )
    deduped_texts = [
        text for _, text in sorted(deduped_df.select("doc_id", "text").collect())
    ]
    assert deduped_texts == ["a b", "c d", "x a b c y", "p", "P t", ""]


def test_passthrough_columns_stay_aligned_regardless_of_partitioning(spark, awkward):
    session = spark.newSession()
    session.conf.set("spark.sql.exchange.reuse", "false")
    range_partitioned_df = make_documents_df(session, awkward).repartitionByRange(
        5, "doc_id"
    )
    deduped_df = remove_repeated_passages(
        range_partitioned_df, 35, 10_000, keep=["source", "a.b", "doc_id", "text"]
    )
    assert deduped_df.columns[:4] == ["source", "a.b", "doc_id", "text"]
    repeated_positions = plain.repeated_positions([text for _, text, _ in awkward], 35)
    expected = [
        (doc_id, source, len(removed))
        for (doc_id, _, source), removed in zip(awkward, repeated_positions)
    ]
    assert collect_sorted(deduped_df.select("doc_id", "source", "n_removed")) == sorted(
        expected, key=repr
    )


def test_shuffle_excludes_text_and_scales_linearly_with_block_count(spark):
    rng, shuffled_counts = random.Random(0), []
    for count in (50, 100):
        texts = [generate_text(rng, 300) for _ in range(count)]
        documents_df = make_documents_df(spark, texts_to_documents(texts + texts[::10]))
        deduped_df = remove_repeated_passages(documents_df, block_bytes=1_000)
        assert final_plan(deduped_df).count("Bucketed: true") == 3
        shuffled_counts.append(sum(shuffled_rows(deduped_df)))
    assert (
        shuffled_counts[1] == pytest.approx(2 * shuffled_counts[0], rel=0.1)
        and shuffled_counts[1] < 110 * 300 / 3
    )


def test_duplicate_rows_do_not_skew_blocks_or_partitions(cluster):
    text = generate_text(random.Random(0), 20)
    blocks = Blocks(make_documents_df(cluster, [(1, text, None)] * 6_000), 10_000)
    block_sizes_df = blocks.visit(
        lambda block: block.tag(rows=[len(block.texts)]), "block long, rows long"
    )
    rows_per_partition = dict(
        block_sizes_df.groupBy(F.spark_partition_id()).sum("rows").collect()
    )
    assert max(row.rows for row in block_sizes_df.collect()) <= 10_000 / len(text)
    assert (
        sum(rows_per_partition.values()) == 6_000
        and max(rows_per_partition.values()) <= 6_000 / 6
    )


@pytest.mark.parametrize("lines, most_mistakes", [(50, 1), (25_000, 0.005)])
def test_merged_sketches_have_no_false_negatives_and_bounded_false_positives(
    spark, lines, most_mistakes
):
    unique_hashes = np.random.default_rng(0).integers(
        2**64, size=50_000, dtype=np.uint64
    )
    hashes = np.concatenate([unique_hashes[:10], unique_hashes, unique_hashes[:500]])
    chunks = np.array_split(hashes, 7)
    sketches = [
        Block(n, None, []).tag(**build_sketch(chunk, lines))
        for n, chunk in enumerate(chunks)
    ]
    merged = merge_sketches(spark.createDataFrame(pa.concat_tables(sketches))).toArrow()
    merged_by_block = [
        merged.filter(pc.field("block") == n) for n in range(len(chunks))
    ]
    is_candidate = np.concatenate(
        [
            may_repeat(chunk, lines, sketch)
            for chunk, sketch in zip(chunks, merged_by_block)
        ]
    )
    assert (
        is_candidate == may_repeat(hashes, lines, pa.table(build_sketch(hashes, lines)))
    ).all()
    is_duplicate = np.isin(hashes, unique_hashes[:500])
    assert (
        is_candidate[is_duplicate].all()
        and 0 < is_candidate[~is_duplicate].mean() <= most_mistakes
    )
