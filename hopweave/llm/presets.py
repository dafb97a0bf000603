"""Operator presets used by the built-in queries and the corpus pipeline."""

import os
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.llm import mixing, quality
from hopweave.llm.byte_bpe import ByteBpe
from hopweave.llm.rows import ID_COLUMNS
from hopweave.llm.url_filter import UrlRule
from hopweave.session import ARROW_BATCH_SETTING, RECOMMENDED_SETTINGS

URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# Hold out 20% of the labels from training to evaluate the classifier.
HELD_OUT = "crc32(string(doc_id)) % 5 <=> 0"


def sizing_arrow_batches(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to set the recommended Arrow batch size unless one is already configured.

    This lets jobs that send text to Python run on sessions not created by ``build_session``.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
            spark.conf.set(
                ARROW_BATCH_SETTING, RECOMMENDED_SETTINGS[ARROW_BATCH_SETTING]
            )
        return job(spark, *args, **kwargs)

    return wrapper


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_byte_bpe(folder: str | None = None) -> ByteBpe:
    """Load the byte-level BPE tokenizer with a 50,257-token vocabulary."""
    return ByteBpe.from_file(tokenizer_file("byte_bpe_50k.json", folder))


def fit_quality_model(documents: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Train a classifier on the ``quality`` labels, excluding the :data:`HELD_OUT` split."""
    train_labels = labels.filter(f"NOT {HELD_OUT}").selectExpr(
        "doc_id", "quality AS label"
    )
    return quality.train_quality_model(documents, train_labels)


def build_default_mix(
    documents: DataFrame, keep: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Build a mix of the corpus's word count, with source weights 1, 2, 3, 1... and up to 3 epochs."""
    weights = mixing.cyclic_weights(documents, [1, 2, 3])
    diversity = mixing.lexical_diversity(F.col("text"))
    return mixing.mix_sources(
        documents, weights, diversity, share=1.0, max_epochs=3, keep=keep
    )
