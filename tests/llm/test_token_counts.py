import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

import hopweave
from hopweave.llm import presets, token_counts
from hopweave.llm.token_counts import (
    Trie,
    UnigramModel,
    count_tokens,
    read_piece_scores,
)
from tests.helpers import collect_sorted
from tests.llm.corpora import make_documents_df


def segmentations(word: str, scores: dict[str, float], unk_score: float):
    """Yield the score and negated token count of every segmentation of ``word``."""
    if not word:
        yield 0, 0
    for stop in range(1, len(word) + 1):
        prefix = word[:stop]
        if prefix in scores or stop == 1:
            score, num_tokens = (
                (scores[prefix], 1)
                if prefix in scores
                else (unk_score, len(prefix.encode()))
            )
            for suffix_score, neg_suffix_count in segmentations(
                word[stop:], scores, unk_score
            ):
                yield score + suffix_score, neg_suffix_count - num_tokens


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("▁abé", min_size=1, max_size=4), st.integers(-9, -1), max_size=15
    ),
    st.lists(st.text(" abé🙂", max_size=9), min_size=1, max_size=6),
    st.lists(st.sampled_from([1, 2, 3, 5, 2**15]), min_size=3, max_size=3),
)
def test_counts_match_brute_force_segmentation(scores, texts, limits):
    unk_score = min(scores.values(), default=0) - 10
    expected = [
        -sum(
            max(segmentations(f"▁{word}", scores, unk_score))[1]
            for word in text.split(" ")
            if text
        )
        for text in texts
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_counts, "_NODES_AT_ONCE", limits[0])
        patch.setattr(token_counts, "_TRIE_DEPTH", limits[1])
        counts = UnigramModel(scores, trie_bytes=limits[2]).count(
            pa.array(texts, pa.binary())
        )
    assert counts.tolist() == expected
    assert UnigramModel(scores).count(pa.array(texts, pa.binary())).tolist() == expected


def test_memory_is_bounded_for_five_megabyte_text_without_spaces():
    script = """
import re, pyarrow as pa
from hopweave.llm.token_counts import UnigramModel
model = UnigramModel({"▁": -1, **{"─" * length: -1 for length in range(1, 17)}})
print(*model.count(pa.array(["─" * 1_700_001], pa.binary())))
print(re.search(r"VmHWM:\\s*(\\d+) kB", open("/proc/self/status").read())[1])
"""
    root = Path(hopweave.__file__).parents[1]
    stdout = subprocess.check_output([sys.executable, "-c", script], cwd=root)
    num_tokens, peak_rss_kb = map(int, stdout.split())
    assert num_tokens == 1 + 1_700_000 // 16 + 1 and peak_rss_kb < 400_000


@pytest.mark.parametrize("trie_bytes", [1_000, 2**21])
def test_counts_match_tokenizers_library(spark, awkward, trie_bytes):
    scores = read_piece_scores(presets.tokenizer_file("piece_bpe_32k.model"))
    min_score = min(scores.values())
    byte_pieces = [(f"<0x{byte:02X}>", min_score) for byte in range(256)]
    reference_model = Unigram(
        [("<unk>", min_score), *scores.items(), *byte_pieces], 0, byte_fallback=True
    )
    expected = [
        (
            doc_id,
            (
                sum(
                    len(reference_model.tokenize(f"▁{word}"))
                    for word in text.split(" ")
                )
                if text
                else 0
            ),
        )
        for doc_id, text, _ in awkward
    ]
    counts_df = count_tokens(
        make_documents_df(spark, awkward), scores, trie_bytes=trie_bytes
    )
    assert collect_sorted(counts_df) == sorted(expected, key=repr)
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_trie_shares_nodes_for_common_prefixes():
    trie = Trie(["tea", "team", "ten", "to"])
    assert "".join(map(chr, trie.character[1:])) == "teoanm"
    assert trie.parent[1:].tolist() == [0, 1, 1, 2, 2, 4]
    assert trie.terminals.tolist() == [4, 6, 5, 3]
