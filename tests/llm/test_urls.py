"""Tests for URL parsing, rules and host reputation. All URLs and labels are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import struct

from spinledger.llm import urls
from spinledger.llm.host_reputation import host_reputation, classify_urls
from spinledger.llm.queries import URL_RULES
from tests.builders import collect_sorted_rows
from tests.llm.corpora import create_df, add_conflicting_columns


def create_pages_df(spark, labelled_urls):
    rows = [(n, url, is_bad) for n, (url, is_bad) in enumerate(labelled_urls)]
    return add_conflicting_columns(
        create_df(spark, "page_id long, url string, is_bad boolean", rows)
    )


def make_labelled_urls(host: str, bad_count: int, good_count: int = 0) -> list[tuple]:
    return [
        (f"http://{host}/", is_bad)
        for is_bad in [None, *[True] * bad_count, *[False] * good_count]
    ]


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/" + "x" * 100_000
    cases = {
        "https://WWW.Example.com/en/1?q=/": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
        ),
        "https://a.www.example.com/en/#/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "https://awww.example.com/en/": ("awww.example.com", "/en/", "example.com/en/"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/"),
        f"://com{long_path}": ("com", long_path, "com/"),
        "x://a.net/es/\n://b.com/": ("a.net", "/es/\n://b.com/", "net/es/"),
        "https://example.com?x=/en/": ("example.com", "", None),
        "https://É.example.com:80/en/": ("É.example.com:80", "/en/", None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages_df = create_pages_df(spark, [(url, None) for url in cases])
    verdicts = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    expected = [
        (n, *case, verdicts.get(case[2], "allow"))
        for n, case in enumerate(cases.values())
    ]
    result_df = classify_urls(
        pages_df.union(pages_df), host_reputation(pages_df), URL_RULES
    )
    assert collect_sorted_rows(
        result_df, "page_id", "host", "path", "rule", "verdict"
    ) == sorted(expected * 2)
    assert set(collect_sorted_rows(result_df, "bad_rate")) == {(0.5,)}


def test_extracts_suffix_and_registered_domain_from_host(spark):
    cases = {
        "a.b.example.co.uk": ("co.uk", "example.co.uk"),
        "me:word@www.example.org.:8080": ("org", "example.org"),
        "localhost": ("localhost", "localhost"),
        "192.0.2.7:80": ("", "192.0.2.7"),
        "[2001:db8::1]:443": ("", "[2001:db8::1]"),
        "": ("", ""),
    }
    domain_columns = urls.suffix_and_domain(urls.host_name("host"))
    result_df = create_df(spark, "host string", zip(cases)).select(
        "host", struct(*domain_columns)
    )
    assert {host: tuple(parts) for host, parts in result_df.collect()} == cases


def classify_with_baseline_hosts(spark, labelled_urls) -> dict[str, str]:
    """Return verdicts by host after adding eight good and three bad domains of six hosts each."""
    for domain in range(8):
        for host in range(6):
            labelled_urls += make_labelled_urls(f"h{host}.good{domain}.test", 1, 19)
            labelled_urls += make_labelled_urls(f"h{host}.bad{domain % 3}.test", 9, 1)
    pages_df = create_pages_df(spark, labelled_urls)
    rules = [urls.UrlRule(urls.ALLOW, "h0.bad2.test")]
    return dict(
        collect_sorted_rows(
            classify_urls(pages_df, host_reputation(pages_df), rules), "host", "verdict"
        )
    )


def test_hosts_with_few_labels_inherit_domain_reputation(spark):
    labelled_urls = make_labelled_urls("new.bad0.test", 0) + make_labelled_urls(
        "unlucky.good0.test", 1
    )
    verdicts = classify_with_baseline_hosts(spark, labelled_urls)
    assert (verdicts["new.bad0.test"], verdicts["unlucky.good0.test"]) == (
        "block",
        "allow",
    )
    assert (verdicts["h0.bad2.test"], verdicts["h1.bad2.test"]) == ("allow", "block")


def test_host_with_many_labels_overrides_domain_prior_without_skewing_it(spark):
    labelled_urls = make_labelled_urls("hacked.good1.test", 5000) + make_labelled_urls(
        "honest.bad1.test", 0, 200
    )
    verdicts = classify_with_baseline_hosts(
        spark, labelled_urls + make_labelled_urls("new.good1.test", 0)
    )
    assert (verdicts["hacked.good1.test"], verdicts["honest.bad1.test"]) == (
        "block",
        "allow",
    )
    assert (verdicts["new.good1.test"], verdicts["h0.bad1.test"]) == ("allow", "block")


def test_shrinkage_reduces_error_and_bounds_have_expected_coverage(spark):
    rng = np.random.default_rng(0)
    rates = {}
    labelled_urls = []
    for domain, mean in enumerate(rng.beta(2, 4, 60)):
        for host, rate in enumerate(rng.beta(20 * mean, 20 * (1 - mean), 12)):
            rates[site := f"h{host}.d{domain}.test"] = rate
            labelled_urls += make_labelled_urls(
                site, bad_count := rng.binomial(10, rate), 10 - bad_count
            )
    reputation = host_reputation(create_pages_df(spark, labelled_urls)).toPandas()
    true_rates = reputation["site"].map(rates)
    raw_mse = ((reputation["bad"] / reputation["labelled"] - true_rates) ** 2).mean()
    assert ((reputation["bad_rate"] - true_rates) ** 2).mean() < raw_mse / 2
    assert (reputation["bad_rate_low"] <= true_rates).mean() == pytest.approx(
        0.95, abs=0.07
    )
    assert (reputation["bad_rate_high"] >= true_rates).mean() == pytest.approx(
        0.95, abs=0.07
    )


def test_empty_input_returns_no_verdicts(spark):
    empty_df = create_pages_df(spark, [])
    assert collect_sorted_rows(classify_urls(empty_df, host_reputation(empty_df))) == []
