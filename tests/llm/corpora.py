"""Small test corpora that cover edge cases. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.datasets import LARGEST_ID, SMALLEST_ID

Document = tuple[int | None, str | None, str | None]

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# The operators' internal and output column names, plus some names that need quoting.
CLASHING_NAMES = (
    *(
        "row",
        "id",
        "rank",
        "serial",
        "part",
        "block",
        "draw",
        "digest",
        "key",
        "weight",
        "label",
    ),
    *(
        "size",
        "shard",
        "slot",
        "score",
        "Predicted",
        "kept",
        "copies",
        "epoch",
        "ids",
        "host",
    ),
    *("fingerprint", "n_tokens", "count", "column_3", "a.b", "odd `name"),
)

_SYLLABLES = ("ta", "ne", "ro", "mi", "su", "ka", "lo", "ver", "ción", "ü")
_COMMON_WORDS = ("the", "of", "and", "to", "in")


def generate_text(rng: random.Random, num_words: int) -> str:
    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_COMMON_WORDS)
        syllables = rng.choices(_SYLLABLES, k=rng.randint(2, 4))
        return "".join(syllables) + rng.choice(["", "", ",", "."])

    return " ".join(generate_word() for _ in range(num_words))


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_adversarial_documents(seed: int = 0) -> list[Document]:
    """Generate documents that cover edge cases.

    Includes exact and near duplicates, shared passages, unusual whitespace, nulls, repetition
    and very long text.
    """
    rng = random.Random(seed)
    base = generate_text(rng, 400)
    passage = generate_text(rng, 60)
    texts = [
        *(generate_text(rng, rng.randint(1, 150)) for _ in range(25)),
        *(
            mutate_text(rng, base, num_edits)
            for num_edits in (0, 0, 1, 1, 2, 4, 7, 9, 12, 40)
        ),
        *(
            f"{generate_text(rng, 50)}\n{passage}\t{generate_text(rng, n)}"
            for n in (0, 5, 90)
        ),
        *[generate_text(rng, 40)] * 25,
        *(
            None,
            None,
            "",
            " \t\n\v\f\r",
            "one",
            "One",
            "one  two",
            "ÉLAN",
            "élan",
            "ÉlAN",
        ),
        *(
            "a\u00a0b\u2003c\x1cd\u0085e",
            "\x00",
            "🙂" * 300,
            "<|endoftext|> x <|endoftext|>",
        ),
        base.replace("t", "T"),
        "again " * 90,
        generate_text(rng, 30_000),
        "x" * 70_000,
    ]
    sources = ["web"] * 5 + ["Books", "wiki", "", "ünï", None]
    rows = [(doc_id, text, rng.choice(sources)) for doc_id, text in enumerate(texts)]
    return [
        *rows,
        rows[3],
        rows[62],
        (4, generate_text(rng, 20), "wiki"),
        (None, texts[5], "web"),
        (None, "only without an id", None),
        (None, None, None),
        (SMALLEST_ID, texts[6], "web"),
        (LARGEST_ID, texts[6], "rare"),
    ]


def to_arrow_table(rows: Iterable[Document]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame with an extra column for each of :data:`CLASHING_NAMES`."""
    extra_cols = (F.lit(f"my {name}").alias(name) for name in CLASHING_NAMES)
    return spark.createDataFrame(to_arrow_table(rows)).select("*", *extra_cols)


def texts_to_documents(texts: Iterable[str | None]) -> list[Document]:
    return [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
