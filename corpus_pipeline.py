"""From raw documents to token ids: quality filter, exact and near dedup, source mix, BPE.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory with
``documents.parquet`` and ``labels.parquet``. All stages but the last preserve the columns of
``docs``, regardless of their names. Every stage treats null text as empty, never truncates text,
accepts null ids and sources, and returns an empty result for empty input.

Run it with ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from hopweave.functions.columns import quoted
from hopweave.llm import presets
from hopweave.llm.bpe import encode_documents
from hopweave.llm.exact_dedup import mark_duplicates
from hopweave.llm.mixing import explode_copies
from hopweave.llm.quality import score_quality
from hopweave.llm.simhash import simhash_clusters
from hopweave.plans.checkpoints import Checkpoint, materialize, scratch_scope
from hopweave.plans.skew import lookup_repeats
from hopweave.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_LOSSLESS_JSON = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@presets.sizing_arrow_batches
def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled corpus and keep rows that score at least 0.3.

    Duplicate rows get the same score, so they are kept or dropped together. Text is never
    truncated, and null or empty text is scored as having no features.
    """
    training_tables = presets.table(spark, sf_dir, "documents"), presets.table(
        spark, sf_dir, "labels"
    )
    packed_docs = docs.select("text", F.struct("*").alias("whole"))
    scored = score_quality(
        packed_docs,
        presets.fit_quality_model(*training_tables),
        threshold=0.3,
        keep=["whole"],
    )
    return scored.filter("predicted = 1").select("whole.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id.

    The full text is compared, and null equals the empty string. Identical rows collapse to one,
    null ids rank last, and ties on id are broken by a hash of the text.
    """
    return _select_sampled_rows(
        docs, mark_duplicates(_with_key(docs), keep=["key"]).filter("kept")
    )


@presets.sizing_arrow_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates.

    The full text is fingerprinted, and all texts without words form one cluster. Only one row is
    kept even if rows are identical or tie on id.
    """
    clusters = simhash_clusters(
        _with_key(docs), shingle_words=3, max_distance=3, keep=["key"]
    )
    return _select_sampled_rows(docs, clusters.filter("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times according to the source mix, skipping rows without words.

    Documents are never truncated. Duplicate rows are sampled individually, and ties on the
    sampling key are broken by a hash of id and text.
    """
    return _select_sampled_rows(
        docs, explode_copies(presets.build_default_mix(_with_key(docs), keep=["key"]))
    )


@presets.sizing_arrow_batches
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, token count, and digests of the ids and decoded text.

    Duplicate rows are preserved, text is never truncated, and null text produces no tokens.
    """
    return encode_documents(docs, presets.load_byte_bpe(), round_trip=True)


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet to the shared checkpoint directory and read by the
    next. After the write, the stage's scratch tables and the previous checkpoint are deleted.
    """
    docs = presets.table(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        checkpoint = Checkpoint.of_step(spark, partial(stage, spark, docs, sf_dir))
        if previous:
            previous.discard()
        docs, previous = checkpoint.rows, checkpoint
    return docs


def main() -> None:
    """Write the token ids of a corpus to a new Parquet directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus")
    parser.add_argument("output")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with scratch_scope(spark):
        run(spark, args.corpus).write.parquet(args.output)


def _key(docs: DataFrame) -> Column:
    """Build a surrogate row key, so operators can materialize their results without the text."""
    hash_inputs = []
    for field in docs.schema:
        column = F.col(quoted(field.name))
        # Maps and variants cannot be hashed, and hashing skips nulls, including nested ones.
        is_nested = isinstance(
            field.dataType, ArrayType | MapType | StructType | VariantType
        )
        hash_inputs += [
            column.isNull(),
            F.to_json(column, _LOSSLESS_JSON) if is_nested else column,
        ]
    return F.concat_ws(":", "doc_id", F.hex(F.xxhash64(*hash_inputs)))


def _with_key(docs: DataFrame) -> DataFrame:
    return docs.withColumn("key", _key(docs))


def _select_sampled_rows(docs: DataFrame, sampled: DataFrame) -> DataFrame:
    """Return each distinct row of ``docs`` once per occurrence of its ``key`` in ``sampled``.

    Deduplication and the join share one shuffle of the text. Hot keys are salted to limit skew.
    """
    keyed_docs = docs.select(_key(docs).alias("key"), F.struct("*").alias("whole"))
    keys = materialize(sampled.select("key"))
    return lookup_repeats(
        keys, keyed_docs.dropDuplicates(["key"]), ["key"], "inner"
    ).select("whole.*")


if __name__ == "__main__":
    main()
