import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import read_parquet_rows
from tests.support import frame, collect_sorted_rows
from tillroll.llm.distributions import beta_lower_bound
from tillroll.llm.host_reputation import classify_urls, compute_site_reputation
from tillroll.llm.queries import URL_RULES, url_verdicts
from tillroll.llm.urls import extract_domain_and_suffix, site_name


def create_outcomes_df(spark, counts):
    rows = [
        (f"http://{site}/", int(page < n_bad))
        for site, (n_bad, n_pages) in counts.items()
        for page in range(n_pages)
    ]
    return frame(
        spark,
        "url string, bad int",
        [*rows, (None, 1), ("no host", 1), ("http://a.org/", None)],
    )


def pages(spark, urls):
    return frame(spark, "page_id bigint, url string", list(enumerate(urls)))


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://Shop.COM/": ("shop.com", "/", "com/", "allow"),
        "https://shop.com?x=/": ("shop.com", "", None, "allow"),
        "http://a.example.com/en/1#b": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://net/es/\nhttp://b.com/": (
            "net",
            "/es/\nhttp://b.com/",
            "net/es/",
            "block",
        ),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    conflicting_df = pages(spark, cases).selectExpr(
        "*", "1 AS host", "2 AS site", "3 AS verdict"
    )
    verdicts_df = classify_urls(
        conflicting_df.union(conflicting_df), create_outcomes_df(spark, {}), URL_RULES
    )
    assert collect_sorted_rows(
        verdicts_df, "page_id", "host", "path", "rule", "verdict"
    )[::2] == [(page_id, *expected) for page_id, expected in enumerate(cases.values())]


def test_extracts_registered_domain_and_suffix(spark):
    cases = {
        "me@a.b.shop.co.uk.:8080": ("shop.co.uk", "co.uk"),
        "www.shop.de": ("shop.de", "de"),
        "10.0.0.1:80": ("10.0.0.1", ""),
        "[::1]:80": ("[::1]", ""),
        "localhost": ("localhost", "localhost"),
    }
    hosts_df = frame(spark, "host string", [(host,) for host in cases])
    rows = hosts_df.select(
        "host", *extract_domain_and_suffix(site_name(col("host")))
    ).collect()
    assert {host: (domain, suffix) for host, domain, suffix in rows} == cases


@pytest.mark.usefixtures("as_if_large")
def test_sites_with_few_observations_shrink_towards_domain_prior(spark):
    counts = {f"s{n}.good{n % 6}.org": (n % 4, 30) for n in range(30)}
    counts |= {f"s{n}.spam.biz": (27 + n % 3, 30) for n in range(10)}
    counts |= {
        "unlucky.good0.org": (1, 1),
        "rotten.good1.org": (1900, 2000),
        "lucky.spam.biz": (0, 1),
    }
    expected = {
        "unlucky.good0.org": "allow",
        "rotten.good1.org": "block",
        "new.good1.org": "allow",
        "s1.spam.biz:8080": "block",
        "s2.spam.biz": "allow",
        "unknown.dev": "allow",
    }
    urls = [f"http://{host}/" for host in [*expected, "new.spam.biz", "lucky.spam.biz"]]
    verdicts_df = classify_urls(
        pages(spark, urls), create_outcomes_df(spark, counts), {"s2.spam.biz/": "allow"}
    )
    row_by_host = {row.host: row for row in verdicts_df.collect()}
    assert {host: row_by_host[host].verdict for host in expected} == expected
    assert (
        row_by_host["new.spam.biz"].bad_rate
        > row_by_host["lucky.spam.biz"].bad_rate
        > 0.5
        > row_by_host["new.good1.org"].bad_rate
    )


def test_shrinkage_reduces_error_and_lower_bound_is_calibrated(spark):
    rng = np.random.default_rng(0)
    true_rates = {
        f"s{n}.d{n % 5}.org": rng.beta(2 + 3 * (n % 5), 18 - 3 * (n % 5))
        for n in range(600)
    }
    counts = {site: (rng.binomial(12, rate), 12) for site, rate in true_rates.items()}
    estimates = compute_site_reputation(
        frame(spark, "site string", [(site,) for site in true_rates]),
        create_outcomes_df(spark, counts),
    ).collect()
    raw_mse = np.mean(
        [
            (n_bad / n_pages - true_rates[site]) ** 2
            for site, (n_bad, n_pages) in counts.items()
        ]
    )
    assert (
        np.mean([(row.bad_rate - true_rates[row.site]) ** 2 for row in estimates])
        < raw_mse / 2
    )
    assert 14 < estimates[0].alpha + estimates[0].beta - 12 < 28
    assert (
        0.92
        < np.mean([row.bad_rate_bound <= true_rates[row.site] for row in estimates])
        < 0.98
    )


def test_lower_bound_approximates_beta_quantile(spark):
    shapes = [
        (alpha, beta)
        for alpha in (0.2, 1.0, 3.0, 40.0, 5000.0)
        for beta in (0.2, 1.0, 3.0, 40.0, 5000.0)
    ]
    bound_col = beta_lower_bound(col("alpha"), col("beta"), 0.95)
    for alpha, beta, lower_bound in (
        frame(spark, "alpha double, beta double", shapes)
        .select("*", bound_col)
        .collect()
    ):
        tail_probability = np.mean(
            np.random.default_rng(0).beta(alpha, beta, 100_000) < lower_bound
        )
        assert tail_probability < 0.056 and (
            tail_probability > 0.044 or min(alpha, beta) < 1
        )


def test_classifies_every_page_without_python_udfs(spark, small_tables):
    verdicts_df = url_verdicts(spark, small_tables)
    assert collect_sorted_rows(verdicts_df, "page_id") == sorted(
        read_parquet_rows(small_tables, "pages", "page_id")
    )
    assert "Python" not in verdicts_df._jdf.queryExecution().toString()
    assert (
        classify_urls(
            pages(spark, []), create_outcomes_df(spark, {"a.org": (1, 2)})
        ).collect()
        == []
    )
