"""Allow or block pages by URL using explicit rules, falling back to a trained model.

The model uses gradient-boosted trees on lexical URL features, so it also classifies hosts that are
not on any list. Parsing, feature extraction, training and scoring all use the DataFrame API, and
filtering requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.functions.columns import exprs
from hopweave.llm.boosting import BoostedTrees, BoostingParams, fit_trees
from hopweave.llm.rows import pack, unpack
from hopweave.llm.text import ascii_lower, text_or_empty
from hopweave.plans.checkpoints import Checkpoint

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

FEATURES = {
    "suspect_words": "suspect_words",
    "length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "host_digit_ratio": "regexp_count(host, '[0-9]') / greatest(length(host), 1)",
    "entropy": "url_entropy",
    "host_entropy": "host_entropy",
    "parameters": "regexp_count(query, '[^&;]+')",
    "query_length": "length(query)",
    "extension_length": "length(regexp_extract(path, '[.]([^./]*)$'))",
    "suffix_length": "length(suffix)",
    "suffix_block_rate": "suffix_block_rate",
    "suffix_share": "suffix_share",
    "section_block_rate": "section_block_rate",
}

# Rarer suffixes and sections are pooled, which also caps their broadcast tables at 1,000 rows.
_MIN_SHARE = 0.001
# Pseudo-count used to smooth each block rate towards the overall rate.
_SMOOTHING_URLS = 20
# A hostname word is suspect if it occurs in enough URLs and nearly all of them are blocked.
_IS_SUSPECT = "n >= 3 AND ones >= 0.95 * n"
_MAX_SUSPECT_WORDS = 10_000
_HOST_WORDS = "array_distinct(regexp_extract_all(host, '[a-z]{3,63}', 0))"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a ``host`` and its subdomains, limited to a ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlStatistics:
    """Statistics on URL components, computed from the labelled URLs.

    Attributes:
        rates: For the host ``suffix`` and the ``section`` (suffix plus first path directory), a
            table of block rates for frequent values and a default rate for all other values.
        suspect_words: The most frequent hostname words whose URLs are nearly always blocked.
    """

    rates: dict[str, tuple[DataFrame, float]]
    suspect_words: list[str]

    def with_features(self, parsed: DataFrame) -> DataFrame:
        """Add an array column of the :data:`FEATURES` to parsed URLs."""
        for part, (rate_lookup, default_rate) in self.rates.items():
            parsed = parsed.join(F.broadcast(rate_lookup), part, "left")
            parsed = parsed.fillna(
                {f"{part}_block_rate": default_rate, f"{part}_share": 0.0}
            )
        words_sql = ", ".join(f"'{word}'" for word in self.suspect_words) or "NULL"
        derived_columns = {
            "suspect_words": F.expr(
                f"size(filter({_HOST_WORDS}, word -> word IN ({words_sql})))"
            ),
            "url_entropy": _entropy("url"),
            "host_entropy": _entropy("host"),
        }
        features = F.array(*(F.expr(f"double({sql})") for sql in FEATURES.values()))
        return parsed.withColumns(derived_columns).withColumn("features", features)


@dataclass(frozen=True)
class UrlModel:
    """A trained URL classifier: the statistics used to build features and the boosted trees."""

    statistics: UrlStatistics
    trees: BoostedTrees


def train_url_model(
    labelled: DataFrame, params: BoostingParams = BoostingParams()
) -> UrlModel:
    """Train a model on all of ``labelled (url, label)``, where 1 means block and 0 means allow.

    Rows with any other label are dropped, and duplicates are counted each time. A model trained on
    no examples allows every URL.
    """
    valid_urls = labelled.filter("label IN (0, 1)").select(
        text_or_empty("url").alias("url"), F.col("label").cast("int")
    )
    urls = Checkpoint(
        _parse_urls(valid_urls),
        total="greatest(count(*), 1)",
        blocked="nvl(sum(label), 0)",
    )
    words = urls.rows.selectExpr(f"explode({_HOST_WORDS}) AS word", "label")
    suspect_words = (
        _count_labels(words, "word").filter(_IS_SUSPECT).orderBy(F.desc("n"), "word")
    )
    statistics = UrlStatistics(
        {
            part: _block_rates(urls.rows, part, **urls.metrics)
            for part in ("suffix", "section")
        },
        [row.word for row in suspect_words.take(_MAX_SUSPECT_WORDS)],
    )
    trees = fit_trees(statistics.with_features(urls.rows), params)
    urls.discard()
    return UrlModel(statistics, trees)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    threshold: float = 0.5,
    *,
    keep: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Classify each ``url``: return ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lower-cased,
    and the path from there to ``?`` or ``#``. The longest matching rule applies, with ties broken
    by rule order. If none matches, ``rule`` is null and the page is blocked when its score exceeds
    ``threshold``.

    A null URL or one without ``://`` has an empty host and path and is classified by the model.
    Rows are classified independently, including duplicates. Other columns are ignored unless listed
    in ``keep``. Long URLs are not truncated, and empty input returns no rows.
    """
    parsed = _parse_urls(pack(pages, keep, url=text_or_empty("url")))
    scored = model.trees.predict(model.statistics.with_features(parsed))
    model_verdict = F.when(F.col("probability") > threshold, "block").otherwise("allow")
    return unpack(
        scored.withColumn("ruling", _evaluate_rules(rules, model_verdict)),
        "host",
        "path",
        rule="ruling[0]",
        verdict="ruling[1]",
        block_score="probability",
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return each ``url`` with its ``host`` and rule-based ``verdict``, null if no rule matches."""
    parsed = _parse_urls(pages.select(text_or_empty("url").alias("url")))
    return parsed.select(
        "url", "host", _evaluate_rules(rules, F.lit(None))[1].alias("verdict")
    )


def _evaluate_rules(rules: Sequence[UrlRule], default_verdict: Column) -> Column:
    """Return ``[rule name, verdict]`` for the longest match, or ``[null, default_verdict]``."""
    rule_cases = [
        F.when(_matches_rule(rule), F.array(F.lit(str(rule)), F.lit(rule.verdict)))
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    return F.coalesce(*rule_cases, F.array(F.lit(None), default_verdict.cast("string")))


def _matches_rule(rule: UrlRule) -> Column:
    matches_host = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
    return matches_host & F.col("path").startswith(rule.path)


def _parse_urls(urls: DataFrame) -> DataFrame:
    host, path, query = (
        F.regexp_extract("url", _HOST_PATH_QUERY, group) for group in (1, 2, 3)
    )
    parsed = urls.withColumns({"host": ascii_lower(host), "path": path, "query": query})
    suffix = F.substring_index(F.substring_index("host", ".", -1), ":", 1)
    section = F.concat(suffix, F.regexp_extract("path", "^/[^/]{1,63}/", 0))
    return parsed.withColumns({"suffix": suffix, "section": section})


def _block_rates(
    urls: DataFrame, part: str, total: int, blocked: int
) -> tuple[DataFrame, float]:
    """Return block rates and shares of frequent ``part`` values, and a pooled rate for the rest."""

    def smoothed_rate(num_blocked, num_urls):
        return (num_blocked + _SMOOTHING_URLS * blocked / total) / (
            num_urls + _SMOOTHING_URLS
        )

    frequent = Checkpoint(
        _count_labels(urls, part).filter(F.col("n") >= _MIN_SHARE * total),
        n="nvl(sum(n), 0)",
        ones="nvl(sum(ones), 0)",
    )
    rates = frequent.rows.select(
        part,
        smoothed_rate(F.col("ones"), F.col("n")).alias(f"{part}_block_rate"),
        (F.col("n") / total).alias(f"{part}_share"),
    )
    return rates, smoothed_rate(
        blocked - frequent.metrics["ones"], total - frequent.metrics["n"]
    )


def _count_labels(urls: DataFrame, column: str) -> DataFrame:
    return urls.groupBy(column).agg(*exprs("count(*) AS n", "sum(label) AS ones"))


def _entropy(column: str) -> Column:
    """Return the Shannon entropy of a string's characters, in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(column, character)) / F.length(column)
        return acc - probability * F.log2(probability)

    characters = F.array_distinct(F.regexp_extract_all(column, F.lit("(?s)."), 0))
    return F.aggregate(characters, F.lit(0.0), add_entropy_term)
