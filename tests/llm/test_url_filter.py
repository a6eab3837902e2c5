"""Tests for URL filtering. All hosts and pages are synthetic."""

import random
from collections import Counter

import pytest

from tests.helpers import assert_same_rows
from tests.llm.corpus import run_corpus_sql, with_conflicting_columns
from trajkit.llm import queries, queries_sql
from trajkit.llm.url_filter import classify_urls, create_rule_table
from trajkit.operators import skew


def judged(spark, pages, rules=queries.URL_RULES, **options):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pages, "page_id long, url string, html string")
    )
    return classify_urls(
        pages_df.selectExpr("*", "1 AS host", "2 AS verdict"),
        create_rule_table(spark, rules),
        **options,
    ).collect()


def canonical(target):
    return f'<link rel="canonical" href="{target}">'


def test_query_matches_sql_when_no_page_has_an_alias(spark, sample_dir):
    result_df = queries.url_verdicts(spark, sample_dir).drop("blocked_alias")
    assert_same_rows(
        result_df, run_corpus_sql(queries_sql.URL_RULE_VERDICTS, sample_dir)
    )


def test_rules_handle_edge_case_urls(spark):
    expected = {
        "HTTP://WWW.Example.NET/en/a?q=/x#f": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://a.net?/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://Ä.planet/\nx": ("Ä.planet", "/\nx", None, "allow"),
        "x?u=http://tie.test/a://b": ("tie.test", "/a://b", "tie.test/", "allow"),
        f"http://{'a.' * 50_000}net/": (f"{'a.' * 50_000}net", "/", "net/", "block"),
        "a.net/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [
        *queries.URL_RULES,
        ("block", "tie.test/"),
        ("allow", "TIE.test/"),
        ("block", "net/"),
    ]
    results = judged(spark, [(None, url, None) for url in expected] * 2, rules)
    assert Counter(tuple(row)[1:5] for row in results) == Counter(
        [*expected.values()] * 2
    )


@pytest.mark.parametrize("allow_covers_aliases", [False, True])
def test_block_propagates_to_aliases_except_allowlisted_pages(
    spark, cluster_like, monkeypatch, allow_covers_aliases
):
    if allow_covers_aliases:
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    pages = {
        "http://a.test/1": (
            "<META content='0; URL=/2?x=1&amp;y' HTTP-EQUIV=Refresh>",
            "block",
        ),
        "http://A.test/2?x=1&y#top": (
            "<link href=//spam.net/never-crawled rel='alternate canonical' />",
            "block",
        ),
        "http://b.test/moved": ("x" * 500_000, "block"),
        "http://example.net/en/": (canonical("http://other.net/"), "allow"),
        "http://c.test/": (
            canonical("http://example.net/en/"),
            "allow" if allow_covers_aliases else "block",
        ),
        "http://d.test/": (
            f"<!-- {canonical('//e.net/')} --><script>'{canonical('//e.net/')}'</script>",
            "allow",
        ),
        "http://f.test/": (
            canonical("http://[broken") + canonical("") + canonical("http://g.test/"),
            "allow",
        ),
        "http://h.test/": (
            '<link rel="stylesheet" href="http://canonical.net/">',
            "allow",
        ),
    }
    redirects = [
        ("http://b.test/moved", "http://hop.test/"),
        ("http://hop.test/", "http://a.test/1"),
    ]
    redirects_df = spark.createDataFrame(
        [*redirects, (None, "http://i.net/")], ["url", "target"]
    )
    options = {"redirects": redirects_df, "allow_covers_aliases": allow_covers_aliases}
    results = sorted(
        judged(
            spark,
            [(n, url, html) for n, (url, (html, _)) in enumerate(pages.items())],
            **options,
        )
    )
    assert [row.verdict for row in results] == [
        verdict for _, verdict in pages.values()
    ]
    assert [row.blocked_alias for row in results[:4]] == [
        "http://spam.net/never-crawled"
    ] * 3 + [None]


@pytest.mark.parametrize("allow_covers_aliases", [False, True])
def test_verdicts_on_random_link_graph_match_connected_components_reference(
    spark, allow_covers_aliases
):
    rng, rule_verdicts = random.Random(0), {
        f"http://spam.net/{n}": "block" for n in range(25)
    }
    rule_verdicts |= {f"http://example.net/en/{n}": "allow" for n in range(25)}
    urls = [*rule_verdicts, *(f"http://site{n}.test/" for n in range(350))]
    canonical_urls = {url: rng.choice(urls) for url in rng.sample(urls, 130)}
    redirects = [tuple(rng.sample(urls, 2)) for _ in range(60)]
    components = {url: {url} for url in urls}
    for url, target in [*canonical_urls.items(), *redirects]:
        merged = components[url] | components[target]
        components |= dict.fromkeys(merged, merged)

    def expected_verdict(url):
        if url in rule_verdicts:
            return rule_verdicts[url], None
        blocked_aliases = [
            alias for alias in components[url] if rule_verdicts.get(alias) == "block"
        ]
        allowed_by_alias = allow_covers_aliases and "allow" in map(
            rule_verdicts.get, components[url]
        )
        return (
            ("block", min(blocked_aliases))
            if blocked_aliases and not allowed_by_alias
            else ("allow", None)
        )

    pages = [
        (n, url, canonical(canonical_urls[url]) if url in canonical_urls else None)
        for n, url in enumerate(urls)
    ]
    redirects_df = spark.createDataFrame(redirects, ["url", "target"])
    results = sorted(
        judged(
            spark,
            pages,
            redirects=redirects_df,
            allow_covers_aliases=allow_covers_aliases,
        )
    )
    assert [(row.verdict, row.blocked_alias) for row in results] == list(
        map(expected_verdict, urls)
    )


def test_equivalent_urls_normalize_to_same_alias(spark):
    pages = {
        "http://a.test/": (canonical("https://spam.net"), "https://spam.net/"),
        "http://b.test/": (canonical("HTTPS://spam.net:443/x"), "https://spam.net/x"),
        "http://c.test/": (canonical("http://A.test:80"), "https://spam.net/"),
        "http://a.test#top": (None, "https://spam.net/"),
        "http://d.test/": (canonical("http://a.test:443/"), None),
        "http://e.test/": (canonical("http://a.test:8080/"), None),
    }
    results = sorted(
        judged(
            spark, [(n, url, html) for n, (url, (html, _)) in enumerate(pages.items())]
        )
    )
    assert [row.blocked_alias for row in results] == [
        alias for _, alias in pages.values()
    ]


def test_block_propagates_through_long_chain_and_high_degree_node(spark, cluster_like):
    chain = [
        (
            n,
            f"http://chain.test/{n}",
            canonical(f"/{n + 1}" if n < 999 else "//spam.net/"),
        )
        for n in range(1000)
    ]
    mirrors = [
        (n, f"http://mirror{n}.test/", canonical("http://chain.test/0"))
        for n in range(1000, 5000)
    ]
    unrelated = [
        (n, f"http://clean.test/{n}", canonical("/")) for n in range(5000, 6000)
    ]
    assert {
        row.page_id
        for row in judged(spark, chain + mirrors + unrelated)
        if row.verdict == "block"
    } == set(range(5000))


def test_empty_pages_and_rules_return_no_rows(spark):
    assert judged(spark, [], rules=[]) == []
