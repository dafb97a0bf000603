import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from hopweave.llm.sharding import assign_shards, write_shards
from tests.helpers import final_plan, collect_sorted
from tests.llm.corpora import CLASHING_NAMES, make_documents_df, texts_to_documents

pytestmark = pytest.mark.usefixtures("side_by_side")


@pytest.mark.parametrize("session, shards", [("spark", 1), ("strained_spark", 24)])
def test_shard_assignment_matches_global_cumulative_sum(
    request, awkward, session, shards
):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, _ in awkward]
    sorted_rows = sorted(
        (i is not None, i or 0, zlib.crc32(b), len(b) + 8, i) for i, b in encoded
    )
    total_size = sum(row[3] for row in sorted_rows)
    offset = 0
    shard_counts = Counter()
    expected = []
    for _, _, checksum, size, doc_id in sorted_rows:
        shard = int((offset + size / 2) / total_size * shards)
        expected.append((doc_id, size, checksum, shard, shard_counts[shard]))
        shard_counts[shard] += 1
        offset += size
    sharded_df = assign_shards(
        make_documents_df(request.getfixturevalue(session), awkward), shards
    )
    assert collect_sorted(sharded_df) == sorted(expected, key=repr)
    assert "Python" not in final_plan(sharded_df)


def test_duplicate_rows_are_split_evenly_across_shards(spark):
    sharded_df = assign_shards(make_documents_df(spark, [(7, "same", None)] * 240), 24)
    assert sorted(sharded_df.select("shard", "slot").collect()) == [
        divmod(n, 10) for n in range(240)
    ]


def test_write_shards_preserves_all_documents_in_order(spark, tmp_path):
    documents_df = make_documents_df(
        spark, texts_to_documents("ä" * (n % 7) for n in range(100))
    )
    write_shards(documents_df, f"{tmp_path}/shards", 4)
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert len({file.parent for file in files}) == 4
    tables = [pq.ParquetFile(file).read() for file in files]
    assert [doc_id for table in tables for doc_id in table["doc_id"].to_pylist()] == [
        *range(100)
    ]
    assert set(tables[0].column_names) == {
        "doc_id",
        "text",
        "source",
        *CLASHING_NAMES,
    } - {"shard"}
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(documents_df.limit(0), f"{tmp_path}/shards", 4)
