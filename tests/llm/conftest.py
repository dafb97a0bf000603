from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from hopweave.llm import presets
from tests.llm import corpora


def write_corpus(
    corpus_dir: Path, documents: list[corpora.Document], labels: list[tuple]
) -> str:
    table = corpora.to_arrow_table(documents)
    for name in corpora.CLASHING_NAMES:
        table = table.append_column(
            name, pa.array([f"my {name}"] * len(table), pa.string())
        )
    (corpus_dir / "documents.parquet").mkdir(parents=True)
    for part in range(3):
        rows = pa.array(range(part, len(table), 3), pa.int64())
        pq.write_table(
            table.take(rows), corpus_dir / f"documents.parquet/{part}.parquet"
        )
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    rows = [dict(zip(schema.names, label)) for label in labels]
    pq.write_table(pa.Table.from_pylist(rows, schema), corpus_dir / "labels.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="session")
def awkward() -> list[corpora.Document]:
    return corpora.make_adversarial_documents()


@pytest.fixture(scope="session")
def corpus_of(tmp_path_factory):
    """Return a factory that writes documents and labels to a new corpus directory."""
    return lambda documents, labels=(): write_corpus(
        tmp_path_factory.mktemp("corpus"), documents, labels
    )


@pytest.fixture(scope="session")
def awkward_corpus(corpus_of, awkward) -> str:
    return corpus_of(awkward)


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(presets.tokenizer_file("byte_bpe_50k.json"))
