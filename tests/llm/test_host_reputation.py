import re
from random import Random

import numpy as np
import pytest

from fxlake.llm import queries
from fxlake.llm.host_reputation import (
    UrlRule,
    classify_urls,
    label_junk_pages,
    fit_reputation,
)
from tests.llm.support import generate_words, sample, with_conflicting_columns
from tests.support import assert_rows, get_dataset_path, get_executed_plan, table


def pages(urls):
    return with_conflicting_columns(
        table("page_id bigint, url string", enumerate(urls))
    )


def reputation_of(outcomes):
    return fit_reputation(
        with_conflicting_columns(table("url string, bad boolean", outcomes))
    )


def make_host_outcomes(host, n_bad, n_good):
    return [(f"https://{host}/page", n < n_bad) for n in range(n_bad + n_good)]


def test_applies_rules_to_edge_case_urls_without_reputation_data(spark):
    long_path = "/" + "p" * 100_000
    cases = {
        "http://A.Example.NET/en/x?/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?x=/en/": ("example.net", "", None, "allow"),
        "x://net/a://b": ("net", "/a://b", "net/", "block"),
        "http://É.example.com/de/\n": (
            "É.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        "http://planet/": ("planet", "/", None, "allow"),
        f"http://a.org{long_path}": ("a.org", long_path, None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    empty_reputation = reputation_of([(None, True), ("http://a.net/", None)])
    classified = classify_urls(
        pages([*cases, *cases]), empty_reputation, queries.URL_RULES
    )
    assert_rows(
        classified.select("host", "path", "rule", "verdict"), [*cases.values()] * 2
    )
    tied_rules = [UrlRule("block", "a.b", "/"), UrlRule("allow", "b", "/cd")]
    assert (
        classify_urls(pages(["x://a.b/cd"]), empty_reputation, tied_rules)
        .first()
        .verdict
        == "block"
    )
    assert classify_urls(pages([]), empty_reputation).collect() == []


def test_reputation_propagates_down_domain_hierarchy(spark):
    outcomes = [
        row
        for n in range(24)
        for row in make_host_outcomes(f"h{n}.fine{n % 6}.co.uk", 1, 19)
    ]
    outcomes += [
        row for n in range(6) for row in make_host_outcomes(f"h{n}.junk.co.uk", 19, 1)
    ]
    outcomes += make_host_outcomes("unlucky.fine0.co.uk", 2, 0) + make_host_outcomes(
        "10.0.0.1", 200, 0
    )
    verdicts = {
        "user@H0.junk.co.uk.:8080": "block",
        "new.junk.co.uk": "block",
        "10.0.0.1": "block",
        "unlucky.fine0.co.uk": "allow",
        "new.co.uk": "allow",
        "new.example": "allow",
    }
    urls = [f"http://{host}/" for host in verdicts]
    reputation = reputation_of(outcomes)
    classified = classify_urls(pages(urls), reputation)
    assert_rows(classified.select("page_id", "verdict"), enumerate(verdicts.values()))
    allowlisted = classify_urls(
        pages(urls[1:2]), reputation, [UrlRule("allow", "junk.co.uk")]
    )
    assert allowlisted.first().verdict == "allow"


def test_shrinkage_reduces_bad_rate_estimation_error(spark):
    rng = Random(5)
    true_rates = {}
    raw_rates = {}
    outcomes = []
    for domain in range(40):
        mean = rng.uniform(0.05, 0.8)
        for host in (f"h{n}.d{domain}.com" for n in range(10)):
            true_rates[host] = rng.betavariate(20 * mean, 20 * (1 - mean))
            n_bad = sum(rng.random() < true_rates[host] for _ in range(8))
            raw_rates[host] = n_bad / 8
            outcomes += make_host_outcomes(host, n_bad, 8 - n_bad)
    sites = reputation_of(outcomes).filter("level = 'site'").collect()
    shrunk_rates = {site.name: site.bad_rate for site in sites}
    mse = [
        np.mean([(rates[h] - true_rates[h]) ** 2 for h in true_rates])
        for rates in (shrunk_rates, raw_rates)
    ]
    assert mse[0] < mse[1] / 2
    assert sites[0].weight - 8 == pytest.approx(20, rel=0.6)


def test_junk_labels_use_only_visible_text(spark):
    text = " ".join(generate_words(1, 80))
    rows = [
        ("clean", f"<script>{'$|' * 99}</script><!-- ### --><p>{text} &amp;</p>"),
        ("symbols", text.replace(" ", " | ")),
        ("short", "<p>few words</p>"),
        ("missing", None),
    ]
    labelled = label_junk_pages(table("url string, html string", rows))
    assert_rows(
        labelled,
        [("clean", False), ("symbols", True), ("short", True), ("missing", None)],
    )


def test_rules_on_sample_data(spark):
    def classify_page(page):
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        rules = sorted(queries.URL_RULES, key=lambda rule: -len(str(rule)))
        matches = [
            r
            for r in rules
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        decision = (str(matches[0]), matches[0].verdict) if matches else (None, "allow")
        return page["page_id"], host, path, *decision

    actual = queries.url_verdicts(spark, get_dataset_path("sf0.01")).drop(
        "bad_rate", "bad_rate_bound"
    )
    assert_rows(actual, map(classify_page, sample("pages")))
    assert not re.search("NestedLoop|Cartesian|Python", get_executed_plan(actual))
