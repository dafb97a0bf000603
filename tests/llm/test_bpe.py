import random
import struct
import sys
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hopweave.llm import byte_bpe, presets, queries
from hopweave.llm.bpe import decode_documents, encode_documents
from hopweave.llm.byte_bpe import ByteBpe, split_chunks
from hopweave.plans.skew import HOT_KEY_ROWS_SETTING
from tests.helpers import final_plan, collect_sorted
from tests.llm.corpora import make_documents_df, texts_to_documents, generate_text

FRAGMENTS = [
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\u00a0",
        "\u3000",
        "\u0085",
        "'s",
        "'",
        "ll",
        "...",
    ),
    *(
        "2024",
        "a",
        " the",
        "tokenization",
        "É",
        " Ж",
        "ǅ",
        "漢字",
        "🙂",
        "<|endoftext|>",
        "<|",
        "|>",
    ),
]


@pytest.fixture(scope="module")
def bpe() -> ByteBpe:
    return presets.load_byte_bpe()


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=60), st.integers(2, 24))
def test_chunked_encoding_matches_full_text_encoding(
    bpe, tokenizer, fragments, chunk_bytes
):
    text = "".join(fragments)
    chunks = split_chunks(text.encode(), chunk_bytes)
    assert "".join(chunk.decode() for chunk in chunks) == text
    assert (
        bpe.join(map(bpe.encode, chunks))
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_whitespace_runs_match_reference_tokenizer(bpe, tokenizer):
    whitespace = [
        char for char in map(chr, range(sys.maxunicode + 1)) if char.isspace()
    ]
    for char in (*whitespace, "\u180e", "\u200b", "\ufeff"):
        for run in (
            char * 2,
            char * 5,
            f"\n\n{char}",
            f"{char}\n\n",
            f"{char} ",
            f"  {char}",
        ):
            text = f"a{run}b{run}'s{run}1{run}.{run}"
            assert (
                bpe.encode_all([text.encode()])[0].tolist()
                == tokenizer.encode(text).ids
            )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from([*map(str.encode, FRAGMENTS), b"\xc3", b"\xff"])))
)
def test_batch_encoding_matches_individual_encoding(bpe, tokenizer, fragments):
    texts = [b"".join(parts) for parts in fragments]
    expected = [tokenizer.encode(text.decode(errors="replace")).ids for text in texts]
    assert [ids.tolist() for ids in bpe.encode_all(texts)] == expected


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=60), st.integers(1, 40))
def test_short_and_long_text_encoders_match(bpe, fragments, repeats):
    text = "".join(fragment * repeats for fragment in fragments).encode()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(byte_bpe, "_FAST_BYTES", -1)
        long_encoder_ids = bpe.encode(text)
    assert len(text) <= byte_bpe._FAST_BYTES and bpe.encode(text) == long_encoder_ids


def test_chunk_boundaries_are_stable_across_prefixes():
    rng = random.Random(0)
    passage = generate_text(rng, 2_000)
    chunks_a, chunks_b = (
        split_chunks(f"{generate_text(rng, n)} {passage}".encode(), 256)
        for n in (10, 33)
    )
    assert sum(map(len, set(chunks_a) & set(chunks_b))) > 0.9 * len(passage.encode())


def test_chunk_shared_across_blocks_is_encoded_once(spark, bpe, tokenizer):
    rng = random.Random(0)
    passage = generate_text(rng, 300)
    texts = [
        f"{generate_text(rng, 20)} {passage} {generate_text(rng, 20)}"
        for _ in range(40)
    ]
    shared_chunk = split_chunks(passage.encode(), 64)[5]
    encode_count = spark.sparkContext.accumulator(0)

    class CountingBpe:
        join, id_type = bpe.join, bpe.id_type

        def encode_all(self, chunks):
            encode_count.add(list(chunks).count(shared_chunk))
            return bpe.encode_all(chunks)

    encoded_df = encode_documents(
        make_documents_df(spark, texts_to_documents(texts)), CountingBpe(), 64, 10_000
    )
    assert dict(encoded_df.collect()) == {
        n: tokenizer.encode(t).ids for n, t in enumerate(texts)
    }
    assert encode_count.value == 1


def test_hot_chunk_is_salted_and_round_trip_adds_no_arrow_udf(spark, bpe, tokenizer):
    session = spark.newSession()
    for name in ("spark.sql.autoBroadcastJoinThreshold", HOT_KEY_ROWS_SETTING):
        session.conf.set(name, "2")
    session.conf.set("spark.sql.exchange.reuse", "false")
    rows = [(n, "the same text", f"source {n}") for n in range(60)]
    documents_df = make_documents_df(session, rows).repartitionByRange(4, "doc_id")
    encoded_df = encode_documents(
        documents_df, bpe, block_bytes=1, keep=["source"], round_trip=True
    )
    plan = final_plan(encoded_df)
    assert "_slice" in plan and "ArrowEvalPython" not in plan
    ids = tokenizer.encode("the same text").ids
    assert {row.source: row.ids for row in encoded_df.collect()} == {
        row[2]: ids for row in rows
    }


def test_query_matches_tokenizers_library(spark, tokenizer, awkward, corpus_of):
    rows = [*awkward, (-1, " " * 1_100_000 + "end", None)]
    expected = []
    for doc_id, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append(
            (doc_id, len(ids), sha256(packed).hexdigest(), sha256(decoded).hexdigest())
        )
    assert collect_sorted(queries.bpe_round_trip(spark, corpus_of(rows))) == sorted(
        expected, key=repr
    )


def test_decode_handles_truncated_character_and_null(spark, bpe, tokenizer):
    truncated_ids = tokenizer.encode("a🦩").ids[:-1]
    encoded_df = spark.createDataFrame(
        [(1, truncated_ids), (2, None)], "doc_id bigint, ids array<int>"
    )
    assert collect_sorted(decode_documents(encoded_df, bpe)) == [
        (1, tokenizer.decode(truncated_ids)),
        (2, ""),
    ]


def test_rejects_tokenizer_incompatible_with_chunking():
    with pytest.raises(ValueError, match="no normalizer"):
        ByteBpe.from_file(presets.tokenizer_file("word_bpe_49k.json"))
