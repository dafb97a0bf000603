"""Tests for URL filtering. All hosts and URLs are synthetic."""

import math
import random
import re
from collections import Counter
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hopweave.llm.boosting import BoostingParams, fit_trees
from hopweave.llm.presets import URL_RULES
from hopweave.llm.url_filter import (
    FEATURES,
    UrlRule,
    _entropy,
    _parse_urls,
    filter_urls,
    train_url_model,
)
from tests.expectations import success_rate
from tests.helpers import final_plan, collect_sorted

MATCHED_URLS = {
    "http://a.example.net/en/1?x=/y": (
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://EXAMPLE.Net/en/": ("example.net", "/en/", "example.net/en/", "allow"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://example.net/en#/": ("example.net", "/en", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "x://net/\nb://c/": ("net", "/\nb://c/", "net/", "block"),
    "https://m.example.com/de/2": (
        "m.example.com",
        "/de/2",
        "example.com/de/",
        "block",
    ),
    "https://É.org/fr/": ("É.org", "/fr/", "org/fr/", "allow"),
}
UNMATCHED_URLS = {
    "http://example.net?/en/": ("example.net", ""),
    "http://example.net:80/en/": ("example.net:80", "/en/"),
    "http://planet/": ("planet", "/"),
    "http://long.example/" + "x" * 100_000: ("long.example", "/" + "x" * 100_000),
    "example.net/en/": ("", ""),
    "://": ("", ""),
    "": ("", ""),
    None: ("", ""),
}


def make_labelled_urls(seed: int, count: int) -> pa.Table:
    """Generate URLs, labelling numeric hosts, long query strings and the .test suffix as blocked."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        kind = rng.choice(["plain"] * 4 + ["digits", "parameters", "suffix"])
        name = "".join(
            rng.choices("0123456789" if kind == "digits" else "aeinrst", k=8)
        )
        suffix = "test" if kind == "suffix" else rng.choice(["site", "example"])
        query = "&".join(["k=v"] * (rng.randrange(3) + 5 * (kind == "parameters")))
        url = f"https://{name}.{suffix}/{'page/' * rng.randrange(4)}{rng.randrange(999)}?{query}"
        rows.append({"url": url, "label": int(kind != "plain")})
    return pa.Table.from_pylist([*rows, {"url": None, "label": None}])


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(
        spark.createDataFrame(make_labelled_urls(0, 600)), BoostingParams(trees=3)
    )


def test_longest_matching_rule_takes_precedence(spark, model):
    urls = [*MATCHED_URLS, *UNMATCHED_URLS] * 2
    columns = {"url": urls, "host": urls, "features": urls, "row": urls}
    pages_df = spark.createDataFrame(pa.table(columns))
    classified_df = filter_urls(pages_df, URL_RULES, model, keep=["url", "host"])
    rows = classified_df.collect()
    assert classified_df.columns == [
        "url",
        "host",
        "path",
        "rule",
        "verdict",
        "block_score",
    ]
    assert len(rows) == len(urls)
    assert {row.url: row[1:5] for row in rows if row.rule} == MATCHED_URLS
    assert {row.url: row[1:3] for row in rows if not row.rule} == UNMATCHED_URLS
    assert all(
        (row.verdict == "block") == (row.block_score > 0.5)
        for row in rows
        if not row.rule
    )


def test_first_rule_takes_precedence_when_lengths_tie(spark, model):
    pages_df = spark.createDataFrame(
        pa.table({"page_id": [1], "url": ["http://ab.site/de/"]})
    )
    rules = [UrlRule("allow", "ab.site"), UrlRule("block", "site", "/de/")]
    verdicts = [
        filter_urls(pages_df, ordered_rules, model).first().verdict
        for ordered_rules in (rules, rules[::-1])
    ]
    assert verdicts == ["allow", "block"]


def test_features_match_python_reference(spark, model):
    training_examples = [
        (urlsplit(r["url"]), r["label"])
        for r in make_labelled_urls(0, 600).to_pylist()[:-1]
    ]
    prior = success_rate(label for _, label in training_examples)

    def entropy(text: str) -> float:
        return -sum(
            n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
        )

    def smoothed_block_rate(labels: list[int]) -> float:
        return (sum(labels) + 20 * prior) / (len(labels) + 20)

    urls = [
        "https://a1.test.site/page/b.html?x=1&y;z#top",
        "http://test-7.test/",
        "x://é.example",
    ]
    parsed_df = _parse_urls(spark.createDataFrame(pa.table({"url": urls})))
    for url, features in (
        model.statistics.with_features(parsed_df).select("url", "features").collect()
    ):
        _, host, path, query, _ = urlsplit(url)
        suffix, is_page_path = host.rpartition(".")[2], path.startswith("/page/")
        suffix_examples = [
            (u, label)
            for u, label in training_examples
            if u.netloc.endswith(f".{suffix}")
        ]
        expected = {
            "suspect_words": "test" in host,
            **{"length": len(url), "host_length": len(host), "path_length": len(path)},
            **{
                "host_depth": host.count(".") + 1,
                "path_depth": len(re.findall("[^/]+", path)),
            },
            "digit_ratio": success_rate(map(str.isdigit, url)),
            "host_digit_ratio": success_rate(map(str.isdigit, host)),
            **{"entropy": entropy(url), "host_entropy": entropy(host)},
            **{
                "parameters": len(re.findall("[^&;]+", query)),
                "query_length": len(query),
            },
            **{
                "extension_length": len(path.partition(".")[2]),
                "suffix_length": len(suffix),
            },
            "suffix_block_rate": smoothed_block_rate(
                [label for _, label in suffix_examples]
            ),
            "suffix_share": len(suffix_examples) / len(training_examples),
            "section_block_rate": smoothed_block_rate(
                [
                    label
                    for u, label in suffix_examples
                    if ("page" in u.path) == is_page_path
                ]
            ),
        }
        assert dict(zip(FEATURES, features)) == pytest.approx(
            {k: +v for k, v in expected.items()}
        )


def test_trees_match_exhaustive_split_search(spark):
    rng = np.random.default_rng(0)
    params = BoostingParams(trees=3, depth=2)
    features = rng.exponential(size=(400, 3))
    labels = (features[:, 0] * features[:, 1] + rng.normal(size=400) / 4 > 0.6).astype(
        int
    )
    scaled = np.arcsinh(features)
    bins = np.floor(
        (scaled - scaled.min(axis=0)) / (np.ptp(scaled, axis=0) / params.bins)
    )
    margins = np.full(400, math.log((labels.sum() + 0.5) / (400.5 - labels.sum())))
    for _ in range(params.trees):
        p, leaves = 1 / (1 + np.exp(-margins)), [np.ones(400, bool)]

        def newton_step(mask: np.ndarray, p=p) -> float:
            return (labels - p)[mask].sum() / (
                (p * (1 - p))[mask].sum() + params.l2_penalty
            )

        def split_gain(split: tuple, p=p) -> float:
            return sum(newton_step(mask) * (labels - p)[mask].sum() for mask in split)

        for _ in range(params.depth):
            left_masks = [
                column <= threshold
                for column in bins.T
                for threshold in np.unique(column)
            ]
            best_splits = (
                max(
                    ((leaf & left, leaf & ~left) for left in left_masks), key=split_gain
                )
                for leaf in leaves
            )
            leaves = [child for split in best_splits for child in split]
        margins += sum(
            params.learning_rate * newton_step(leaf) * leaf for leaf in leaves
        )
    examples_df = spark.createDataFrame(
        pa.table({"features": features.tolist(), "label": labels})
    )
    predictions = fit_trees(examples_df, params).predict(examples_df).collect()
    assert [row.probability for row in predictions] == pytest.approx(
        1 / (1 + np.exp(-margins))
    )


def test_held_out_urls_are_classified_accurately_without_python_udfs_or_shuffle(
    spark, model
):
    held_out_df = spark.createDataFrame(make_labelled_urls(1, 300)).dropna()
    classified_df = filter_urls(held_out_df, [], model, keep=["label"])
    assert (
        success_rate(
            (row.verdict == "block") == row.label for row in classified_df.collect()
        )
        >= 0.98
    )
    assert not any(
        node in final_plan(classified_df) for node in ("Python", "hashpartitioning")
    )


def test_all_urls_are_allowed_without_training_labels(spark):
    pages_df = spark.createDataFrame(make_labelled_urls(0, 5))
    model = train_url_model(pages_df.filter("label = 7"))
    classified_df = filter_urls(pages_df, [], model, keep=["url"])
    assert collect_sorted(classified_df.select("verdict")) == [("allow",)] * 6
    assert filter_urls(pages_df.limit(0), URL_RULES, model, keep=["url"]).count() == 0


def test_single_tree_applies_newton_step(spark):
    examples_df = spark.range(8).selectExpr(
        "array(double(id), 1D) features", "int(id > 3) label"
    )
    model = fit_trees(examples_df, BoostingParams(trees=1, depth=1, learning_rate=1))
    # Each leaf has a gradient of 4 * 0.5 and a Hessian of 4 * 0.25, and the L2 penalty is 1.
    expected = [1 / (1 + math.e)] * 4 + [1 / (1 + 1 / math.e)] * 4
    assert [
        row.probability for row in model.predict(examples_df).collect()
    ] == pytest.approx(expected)


def test_entropy_counts_code_points(spark):
    texts_df = spark.range(1).select(
        F.explode(F.lit(["", "aaa", "a🙂\n.", "aabc"])).alias("text")
    )
    assert [row[0] for row in texts_df.select(_entropy("text")).collect()] == [
        0,
        0,
        2,
        1.5,
    ]
