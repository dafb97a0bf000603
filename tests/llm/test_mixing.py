import math
import random
import struct
from collections import Counter
from itertools import cycle

import pytest
from xxhash import xxh64_intdigest

from hopweave.llm import presets
from hopweave.llm.mixing import mix_sources, explode_copies
from tests.helpers import collect_sorted
from tests.llm import plain
from tests.llm.corpora import make_documents_df, generate_text

pytestmark = pytest.mark.usefixtures("side_by_side")


def assert_meets_targets(rows: list, sizes: Counter, targets: dict) -> None:
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = int(target // max(sizes[source], 1))
        assert all(
            row.copies in ((epochs, epochs + 1) if row.size else (0,))
            for row in source_rows
        )
    assert all(row.taken == row.size * row.copies and row.copies <= 3 for row in rows)


def test_cyclic_weights_meet_targets_regardless_of_data_layout(
    spark, strained_spark, awkward
):
    sizes = Counter()
    for _, text, source in awkward:
        sizes[source] += len(plain.words(text))
    weights = dict(zip([*sorted(sizes.keys() - {None}), None], cycle([1, 2, 3])))
    mixed_df = presets.build_default_mix(
        make_documents_df(spark, awkward), keep=["doc_id", "source"]
    )
    assert_meets_targets(
        mixed_df.collect(), sizes, plain.allocate_targets(sizes, weights)
    )
    reversed_mix_df = presets.build_default_mix(
        make_documents_df(strained_spark, awkward[::-1]), keep=["doc_id", "source"]
    )
    assert collect_sorted(reversed_mix_df) == collect_sorted(
        mixed_df
    ) and mixed_df.count() == len(awkward)


@pytest.mark.parametrize("share", [0.9, 5.0])
def test_excess_budget_is_redistributed_and_unweighted_sources_are_not_sampled(
    spark, share
):
    sizes = Counter({"tiny": 2, "small": 20, "large": 200, "zero": 10, "unlisted": 10})
    rows = [
        (1, "same words", source) for source in sizes for _ in range(sizes[source] // 2)
    ]
    weights = {
        "tiny": 5.0,
        "small": 1.0,
        "large": 2.0,
        "zero": 0.0,
        "blank": 1.0,
        "absent": 9.0,
    }
    sizes["blank"] = 0
    mixed_df = mix_sources(
        make_documents_df(spark, [*rows, (2, None, "blank")]),
        spark.createDataFrame(weights.items(), "source string, weight double"),
        share=share,
        keep=["source"],
    )
    assert_meets_targets(
        mixed_df.collect(), sizes, plain.allocate_targets(sizes, weights, share)
    )
    tiny_source_df = explode_copies(mixed_df).filter("source = 'tiny'")
    assert collect_sorted(tiny_source_df.select("epoch")) == [(1,), (2,), (3,)]


def test_documents_are_sampled_in_proportion_to_quality(spark):
    quality_expr = "array(1D, 4D, 0D, -1D, NULL, double('nan'))[id % 6] AS quality"
    documents_df = spark.range(30_000).selectExpr(
        "id doc_id", "'word' text", "'web' source", quality_expr
    )
    weights_df = spark.sql("SELECT 'web' AS source, 1 AS weight")
    mixed_df = mix_sources(documents_df, weights_df, "quality", share=0.02)
    sample_counts = Counter(
        row.doc_id % 6 for row in explode_copies(mixed_df).collect()
    )
    assert sample_counts.keys() == {0, 1} and sample_counts.total() == 600
    assert sample_counts[1] / sample_counts[0] == pytest.approx(4, rel=0.25)


def test_copy_counts_match_sort_based_weighted_sampling(spark):
    rng = random.Random(0)
    rows = [
        (n, generate_text(rng, rng.randint(1, 60)), rng.choice("aaaabbc"))
        for n in range(200)
    ]
    sizes = Counter(source for _, text, source in rows for _ in plain.words(text))

    def sampling_key(row: tuple) -> float:
        row_hash, words = 42, plain.words(row[1])
        for part in (struct.pack("<i", 0), struct.pack("<q", row[0]), row[1].encode()):
            row_hash = xxh64_intdigest(part, row_hash)
        lexical_diversity = math.log(len(set(words)) + 2) / math.log(len(words) + 2)
        return -math.log(((row_hash >> 12) + 0.5) / 2**52) / lexical_diversity

    expected = {}
    for source, target in plain.allocate_targets(
        sizes, {"a": 1, "b": 2, "c": 3}
    ).items():
        epochs, budget = divmod(target, sizes[source])
        for doc_id, text, _ in sorted(
            (row for row in rows if row[2] == source), key=sampling_key
        ):
            expected[doc_id] = epochs + (len(plain.words(text)) / 2 <= budget)
            budget -= len(plain.words(text))
    mixed_df = presets.build_default_mix(make_documents_df(spark, rows)).select(
        "doc_id", "copies"
    )
    assert dict(mixed_df.collect()) == expected and len(set(expected.values())) > 2
