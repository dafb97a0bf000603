"""Predefined queries over a corpus folder, with one row per document and hashes instead of text.

The ``*_SQL`` constants are the equivalent DuckDB queries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopweave.llm import presets
from hopweave.llm.bpe import encode_documents
from hopweave.llm.divergence import compute_source_divergence
from hopweave.llm.exact_dedup import mark_duplicates
from hopweave.llm.importance import importance_resample
from hopweave.llm.line_dedup import CommonLineRule, remove_common_lines
from hopweave.llm.quality import score_quality
from hopweave.llm.sharding import assign_shards
from hopweave.llm.simhash import simhash_clusters
from hopweave.llm.substring_dedup import remove_repeated_passages
from hopweave.llm.token_counts import count_tokens, read_piece_scores


@presets.sizing_arrow_batches
def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicated 35-word passages and return word counts and a hash of the cleaned text."""
    deduped = remove_repeated_passages(
        presets.table(spark, folder, "documents"), window_words=35
    )
    return deduped.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


SUBSTRING_DEDUP_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS length
    FROM placed
    WINDOW ahead AS (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT serial, place, word, length = 35 AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY serial ORDER BY place ROWS 34 PRECEDING) AS cut
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (cut) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (serial)
GROUP BY serial, doc_id
"""


@presets.sizing_arrow_batches
def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and cluster (Hamming distance <= 3)."""
    documents = presets.table(spark, folder, "documents")
    clusters = simhash_clusters(documents, shingle_words=3, max_distance=3)
    return clusters.withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


@presets.sizing_arrow_batches
def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    documents = presets.table(spark, folder, "documents")
    model = presets.fit_quality_model(documents, presets.table(spark, folder, "labels"))
    scored = score_quality(documents, model, threshold=0.3)
    return scored.selectExpr(
        "doc_id", f"{presets.HELD_OUT} AS held_out", "score", "predicted"
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of roughly equal byte size."""
    sharded = assign_shards(
        presets.table(spark, folder, "documents"), shards=24, row_overhead=8
    )
    # grown_shard is null: only key-based sharding can tell where a row moves when a shard is added.
    strategy_expr = "'bytes' AS law"
    grown_shard_expr = "int(NULL) AS grown_shard"
    return sharded.selectExpr(
        "doc_id", "size", "text_crc32", strategy_expr, "shard", "slot", grown_shard_expr
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return mark_duplicates(presets.table(spark, folder, "documents"))


EXACT_DEDUP_SQL = """
WITH digests AS (
    SELECT doc_id, sha256(translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    )) AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""


@presets.sizing_arrow_batches
def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens using a unigram model with a 32k SentencePiece vocabulary."""
    scores = read_piece_scores(presets.tokenizer_file("piece_bpe_32k.model"))
    return count_tokens(presets.table(spark, folder, "documents"), scores)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words each document contributes to a mix with source weights 1, 2 and 3."""
    mixed = presets.build_default_mix(presets.table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


@presets.sizing_arrow_batches
def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    documents = presets.table(spark, folder, "documents")
    return encode_documents(documents, presets.load_byte_bpe(), round_trip=True).drop(
        "ids"
    )


@presets.sizing_arrow_batches
def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines of 20+ characters found in 3+ documents; return counts and a text hash."""
    documents = presets.table(spark, folder, "documents")
    cleaned = remove_common_lines(
        documents, CommonLineRule(min_characters=20, min_documents=3)
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


LINE_DEDUP_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id,
           string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), placed AS (
    SELECT serial, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM placed
), judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT serial) OVER holders >= 3
              AND doc_id IS DISTINCT FROM max(doc_id) OVER holders AS dropped
    FROM keyed
    WINDOW holders AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY serial, doc_id
"""


@presets.sizing_arrow_batches
def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairwise source divergence and each source's top 10 overused terms, per language."""
    documents = presets.table(spark, folder, "documents")
    return compute_source_divergence(
        documents, min_documents=10, top_terms=10, smoothing=2
    )


SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS serial,
           coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS MATERIALIZED (
    SELECT serial, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT serial) >= 10
), lang_shares AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (n + 2) // sum(n + 2) OVER (PARTITION BY lang) AS q
    FROM kept
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), counts AS (
    SELECT lang, source, term, q, count(serial) AS n
    FROM sources JOIN lang_shares USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
), shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p
    FROM counts
), parts AS (
    SELECT lang, one.source, 'pair' AS part, other.source AS item,
           (one.p - other.p) * (one.p - other.p) // (one.p + other.p) AS gap
    FROM shares one JOIN shares other USING (lang, term) WHERE one.source <> other.source
    UNION ALL
    SELECT lang, one.source, 'pair', other.source, 0
    FROM sources one JOIN sources other USING (lang) WHERE one.source <> other.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares WHERE n > 0 AND p > q
), summed AS (
    SELECT lang, source, part, item, sum(gap)::BIGINT AS value FROM parts GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM summed
QUALIFY part = 'pair' OR rank <= 10
"""


@presets.sizing_arrow_batches
def importance_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's similarity to ``benchmark``, and its rank if in the 5% sample."""
    documents, target = (
        presets.table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return importance_resample(documents, target, percent=5, min_words=20, seed=42)
