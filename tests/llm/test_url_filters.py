import numpy as np
import pytest

from churnkeel.llm.queries import URL_RULES, url_verdicts
from churnkeel.llm.url_filters import Rule, filter_urls
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_frame,
    with_colliding_columns,
)
from tests.support import read_pandas

URL_RULE_CASES = {
    "https://A.Example.NET/en/x?q=/de/#f": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "http://example.net?x=/": ("example.net", "", None, "allow"),
    "http://internet/": ("internet", "/", None, "allow"),
    "http://example.com/de/\n://x": (
        "example.com",
        "/de/\n://x",
        "example.com/de/",
        "block",
    ),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "://É.org/fr/#": ("É.org", "/fr/", "org/fr/", "allow"),
    "http://a.org/" + "x" * 200_000: ("a.org", "/" + "x" * 200_000, None, "allow"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def pages(spark, rows):
    return make_frame(spark, rows, url="string", bad="boolean")


def test_applies_longest_matching_rule_to_edge_case_duplicate_and_unlabelled_rows(
    spark,
):
    verdicts = filter_urls(
        with_colliding_columns(pages(spark, [(url,) for url in URL_RULE_CASES] * 2)),
        URL_RULES,
    ).collect()
    assert len(verdicts) == 2 * len(URL_RULE_CASES)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in verdicts
    } == URL_RULE_CASES
    assert_colliding_columns_preserved(verdicts)
    assert filter_urls(pages(spark, [])).isEmpty()


def test_hosts_use_registered_domain_prior_and_blocking_requires_evidence(spark):
    rows = [
        (f"http://h{host}.good{domain}.co.uk/", page == 0)
        for domain in range(8)
        for host in range(4)
        for page in range(10)
    ]
    rows += [
        (f"http://h{host}.spam.co.uk/", page > 0)
        for host in range(6)
        for page in range(10)
    ]
    rows += [("http://hacked.good0.co.uk/", True)] * 300 + [
        ("http://unlucky.good1.co.uk/", True)
    ]
    expected = {
        "http://unseen.spam.co.uk/": "block",
        "http://h0.spam.co.uk/trusted/": "allow",
        "http://me@HACKED.good0.co.uk.:8080/": "block",
        "http://unlucky.good1.co.uk/": "allow",
        "http://h0.good0.co.uk/": "allow",
        "http://unseen.co.uk/": "allow",
        "http://10.0.0.1/": "allow",
    }
    verdicts = filter_urls(
        pages(spark, rows + [(url,) for url in expected]),
        [Rule("allow", "spam.co.uk", "/trusted/")],
    )
    assert {
        row.url: row.verdict for row in verdicts.collect() if row.url in expected
    } == expected


def test_shrinkage_reduces_mse_and_lower_bound_has_nominal_coverage(spark):
    rng = np.random.default_rng(1)
    domain_rates = rng.beta(2, 5, 60)
    true_rates = {
        f"h{h}.d{d}.com": rng.beta(20 * rate, 20 * (1 - rate))
        for d, rate in enumerate(domain_rates)
        for h in range(10)
    }
    rows = [
        (f"http://{host}/", bool(bad))
        for host, rate in true_rates.items()
        for bad in rng.random(8) < rate
    ]
    hosts = (
        filter_urls(pages(spark, rows))
        .groupBy("host")
        .agg({"bad_rate": "max", "bad_rate_bound": "max"})
        .collect()
    )
    raw_rates = np.reshape([bad for _, bad in rows], (-1, 8)).mean(axis=1)
    shrinkage_mse = np.mean(
        [(row["max(bad_rate)"] - true_rates[row.host]) ** 2 for row in hosts]
    )
    assert shrinkage_mse < 0.45 * np.mean((raw_rates - list(true_rates.values())) ** 2)
    assert np.mean(
        [row["max(bad_rate_bound)"] <= true_rates[row.host] for row in hosts]
    ) == pytest.approx(0.95, abs=0.06)


def test_every_sample_page_gets_a_label_based_verdict(spark, small):
    verdicts = url_verdicts(spark, small).toPandas()
    assert sorted(verdicts.page_id) == sorted(read_pandas(small, "pages").page_id)
    assert (
        set(verdicts.verdict) == {"allow", "block"} and verdicts.bad_rate.nunique() > 10
    )
