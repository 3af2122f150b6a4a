"""Matching rules take precedence; other URLs are classified from the labels of their host, domain and suffix."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from doorstep.llm import url_reputation
from doorstep.llm.queries import url_verdicts
from doorstep.llm.url_reputation import (
    ALLOW,
    BLOCK,
    UrlRule,
    compute_host_reputation,
    classify_urls,
)
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import collect_sorted_by_id
from tests.tables import make_df


def make_pages(spark, urls):
    return make_df(spark, list(enumerate(urls)), "page_id bigint, url string")


def make_labelled_pages(spark, label_counts: dict[str, tuple[int, int]]):
    """Build labelled pages from (bad, good) page counts per host."""
    rows = [(None, True), ("no host", True), ("http://unlabelled.net/", None)]
    for host, (n_bad, n_good) in label_counts.items():
        rows += [
            (f"http://{host}/", label) for label in [True] * n_bad + [False] * n_good
        ]
    return make_df(spark, rows, "url string, bad boolean")


def test_parses_edge_case_urls_and_matches_rules(spark, tmp_path):
    cases = {
        "https://WWW.Example.ORG/es/a?b=/c#d": (
            "www.example.org",
            "/es/a",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/123": (
            "example.org",
            "/en/123",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "ftp://org/": ("org", "/", "org/", ALLOW),
        "http://a.org?x=/": ("a.org", "", None, ALLOW),
        "http://a.org:80/": ("a.org:80", "/", None, ALLOW),
        "a/b?c://É.COM/de/\n://x": ("É.com", "/de/\n://x", "com/de/", BLOCK),
        "http://telecom/de/": ("telecom", "/de/", None, ALLOW),
        "file:///es/": ("", "/es/", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    make_pages(spark, cases).write.parquet(f"{tmp_path}/pages.parquet")
    classified_df = url_verdicts(spark, str(tmp_path))
    assert classified_df.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    assert [row[1:5] for row in collect_sorted_tuples(classified_df)] == list(
        cases.values()
    )


HOST_LABEL_COUNTS = {
    **{
        f"h{host}.spam{domain}.biz": (19, 1) for host in range(4) for domain in range(8)
    },
    **{
        f"h{host}.fine{domain}.co.uk": (1, 19)
        for host in range(4)
        for domain in range(8)
    },
}


@pytest.mark.parametrize(
    "further_records, verdicts",
    [
        (
            {},
            {
                "new.unseen.biz/": BLOCK,
                "h0.spam0.biz/about": ALLOW,
                "new.unseen.co.uk/": ALLOW,
                "10.0.0.1/": ALLOW,
            },
        ),
        (
            {f"h{host}.rogue.co.uk": (19, 1) for host in range(6)}
            | {"unlucky.fine0.co.uk": (2, 0)},
            {
                "me@new.rogue.co.uk.:8080/": BLOCK,
                "new.fine0.co.uk/": ALLOW,
                "unlucky.fine0.co.uk/": ALLOW,
            },
        ),
        (
            {"reformed.spam0.biz": (5, 300), "huge.fine1.co.uk": (3_000, 0)},
            {
                "reformed.spam0.biz/": ALLOW,
                "huge.fine1.co.uk/": BLOCK,
                "new.fine1.co.uk/": ALLOW,
            },
        ),
    ],
    ids=["suffix", "domain", "own record"],
)
def test_domain_and_suffix_priors_dominate_until_host_has_enough_labels(
    spark, further_records, verdicts
):
    urls_df = make_pages(spark, [f"http://{address}" for address in verdicts])
    labelled_df = make_labelled_pages(spark, HOST_LABEL_COUNTS | further_records)
    classified_df = classify_urls(
        urls_df, labelled_df, [UrlRule(ALLOW, "spam0.biz", "/about")]
    )
    assert (
        dict(
            zip(
                verdicts,
                (
                    row["verdict"]
                    for row in collect_sorted_by_id(classified_df, "page_id")
                ),
            )
        )
        == verdicts
    )


def test_shrinkage_reduces_error_and_lower_bound_has_expected_coverage(spark):
    rng = random.Random(6)
    true_rates = {}
    label_counts = {}
    for domain in range(80):
        domain_rate = rng.betavariate(2, 3)
        for host in (f"h{i}.d{domain}.com" for i in range(8)):
            true_rates[host], n_pages = rng.betavariate(
                30 * domain_rate, 30 * (1 - domain_rate)
            ), rng.randrange(1, 12)
            n_bad = sum(rng.random() < true_rates[host] for _ in range(n_pages))
            label_counts[host] = n_bad, n_pages - n_bad
    reputation_df = compute_host_reputation(
        make_df(spark, [], "host string"), make_labelled_pages(spark, label_counts)
    )
    estimates = collect_sorted_tuples(reputation_df.filter("host LIKE 'h%'"))
    shrunk_error = sum((rate - true_rates[host]) ** 2 for host, rate, _ in estimates)
    raw_error = sum(
        (n_bad / (n_bad + n_good) - true_rates[host]) ** 2
        for host, (n_bad, n_good) in label_counts.items()
    )
    assert shrunk_error < raw_error / 3
    assert (
        0.9
        <= np.mean(
            [lower_bound <= true_rates[host] for host, _, lower_bound in estimates]
        )
        <= 0.99
    )


@pytest.mark.parametrize("alpha, beta", [(3, 3), (8, 2), (40, 25), (300, 900)])
def test_wilson_lower_bound_approximates_beta_quantile(spark, alpha, beta):
    lower_bound = url_reputation._wilson_lower_bound(
        F.lit(alpha / (alpha + beta)), F.lit(alpha + beta + 1), 0.95
    )
    quantile = np.quantile(np.random.default_rng(1).beta(alpha, beta, 200_000), 0.05)
    assert spark.range(1).select(lower_bound).first()[0] == pytest.approx(
        quantile, abs=0.5 / (alpha + beta)
    )


def test_only_rules_block_without_labels_and_block_wins_ties(spark):
    rules = [UrlRule(ALLOW, "a.net", "/x"), UrlRule(BLOCK, "a.net", "/x")]
    rows = [(1, "http://a.net/x"), (1, "http://a.net/x"), (None, "http://a.net/y")]
    urls_df = make_df(spark, rows, "page_id int, url string")
    colliding_columns_df = urls_df.withColumns(
        dict.fromkeys(["host", "path", "rule", "verdict", "id"], F.lit(0))
    )
    classified_df = classify_urls(
        colliding_columns_df, make_labelled_pages(spark, {}), rules
    )
    assert collect_sorted_tuples(classified_df.select("page_id", "verdict")) == [
        (None, ALLOW),
        (1, BLOCK),
        (1, BLOCK),
    ]
    assert classify_urls(
        urls_df.limit(0), make_labelled_pages(spark, {}).limit(0)
    ).isEmpty()
