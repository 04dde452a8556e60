import pytest
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows, create_df
from weatherwork.llm import queries, urls

SCHEMA = "page_id long, url string, spam boolean"


def run_classify_urls(spark, rows, rules=()):
    return urls.classify_urls(
        with_conflicting_columns(create_df(spark, SCHEMA, rows)), F.col("spam"), rules
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/en/" + "a" * 100_000
    cases = [
        (
            "http://A.Example.NET/en/1?q=/de/",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        (
            f"http://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/#x", "example.net", "/EN/", "net/", "block"),
        ("http://example.net?/", "example.net", "", None, "allow"),
        (
            "x://É.example.com/de/://y",
            "É.example.com",
            "/de/://y",
            "example.com/de/",
            "block",
        ),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        *[("example.net/", "", "", None, "allow"), (None, "", "", None, "allow")] * 2,
    ]
    actual_df = run_classify_urls(
        spark, [(None, case[0]) for case in cases], queries.URL_RULES
    )
    assert_same_rows(
        actual_df.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases],
    )


def test_hosts_with_few_pages_inherit_domain_reputation(spark, no_broadcasts):
    labels_by_host = {f"{n}.farm.co.uk": [True] * 19 + [False] for n in range(6)}
    labels_by_host |= {
        f"{n}.fine{n % 3}.co.uk": [False] * 19 + [True] for n in range(12)
    }
    labels_by_host |= {
        "new.farm.co.uk": [None],
        "unlucky.fine0.co.uk": [True],
        "me@0.farm.co.uk:8": [False],
    }
    rows = [
        (1, f"https://{host}/", is_spam)
        for host in labels_by_host
        for is_spam in labels_by_host[host]
    ]
    rows.append((2, "https://0.farm.co.uk/about", True))
    actual = run_classify_urls(
        spark, rows, [urls.Rule(urls.ALLOW, "uk", "/about")]
    ).collect()
    assert len(actual) == len(rows) and all(
        0 <= r.bad_rate_low <= r.bad_rate <= 1 for r in actual
    )
    blocked = {(row.host, row.path) for row in actual if row.verdict == "block"}
    assert blocked == {(host, "/") for host in labels_by_host if "farm" in host}


def test_single_site_uses_uniform_prior(spark):
    outcomes_df = create_df(
        spark, "site string, is_bad boolean", [("10.0.0.1", n < 7) for n in range(8)]
    )
    (row,) = urls.compute_site_reputations(outcomes_df).collect()
    # The 5% quantile of the beta distribution with parameters 8 and 2 is 0.571.
    assert (row.domain, row.bad_rate) == ("10.0.0.1", pytest.approx(0.8))
    assert row.bad_rate_low == pytest.approx(0.571, abs=0.025)


def test_weak_spam_labels(spark):
    rows = [
        (
            "http://roads.example/",
            "<script>if(a<b){$$$}</script><p>Words &amp; more</p>",
            False,
        ),
        ("http://a.example/", "<p>Buy$$$ now!!!</p>", True),
        ("http://best-casino.example/", None, True),
        (None, "<p></p>", None),
    ]
    pages_df = create_df(spark, "url string, html string, expected boolean", rows)
    assert_same_rows(
        pages_df.withColumn(
            "expected", urls.weak_spam_label(pages_df.url, pages_df.html)
        ),
        rows,
    )


def test_empty_input_returns_no_rows(spark):
    assert run_classify_urls(spark, []).count() == 0


def test_rule_verdicts_match_reference_sql(spark, data_root):
    verdicts_df = queries.page_verdicts(spark, str(data_root / "sf0.01"))
    rule_verdict_col = F.when(F.col("rule").isNotNull(), F.col("verdict")).alias(
        "verdict"
    )
    actual_df = verdicts_df.select("page_id", "host", "path", "rule", rule_verdict_col)
    assert_matches_sql(actual_df, queries.RULE_VERDICTS_SQL, data_root / "sf0.01")
