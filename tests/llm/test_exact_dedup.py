import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from hopweave.llm.exact_dedup import mark_duplicates, misra_gries
from tests.helpers import final_plan, collect_sorted, make_df
from tests.llm import plain
from tests.llm.corpora import make_documents_df

pytestmark = pytest.mark.usefixtures("side_by_side")


@pytest.mark.parametrize("counters", [1, 5, 1024])
def test_matches_group_by_text_for_any_sketch_size(spark, awkward, counters):
    groups = defaultdict(list)
    for doc_id, text, _ in awkward:
        groups[sha256(plain.lower(text).encode()).hexdigest()].append(doc_id)
    expected = []
    for digest, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        expected += [
            (doc_id, ids[0], len(ids), not n, digest) for n, doc_id in enumerate(ids)
        ]
    marked_df = mark_duplicates(make_documents_df(spark, awkward), counters=counters)
    assert collect_sorted(marked_df) == sorted(expected, key=repr)


def test_heavy_hitter_duplicates_are_not_shuffled(spark):
    documents_df = spark.range(0, 900, 1, 3).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    marked_df = mark_duplicates(documents_df, counters=8).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    assert len({row.task for row in marked_df.collect() if row.group_size == 300}) == 3
    assert "Python" not in final_plan(marked_df)


def test_misra_gries_keeps_size_and_error_bounds_after_two_merges(spark):
    rng = random.Random(0)
    rows = [(rng.randrange(100), int(rng.paretovariate(0.5))) for _ in range(5_000)]
    summary = dict(
        misra_gries(make_df(spark, "part digest", rows), 9, last_part=99).collect()
    )
    assert 0 < len(summary) <= 9
    for digest, count in Counter(digest for _, digest in rows).items():
        assert count - len(rows) / 10 <= summary.get(digest, 0) <= count
