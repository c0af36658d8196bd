import random
import re

import pytest

from stablemate.llm import queries
from stablemate.llm.url_filter import (
    DEFAULT_VOCABULARY,
    Rule,
    Vocabulary,
    classify_urls,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    table,
    add_conflicting_columns,
)
from tests.support.compare import rows
from tests.support.plans import plan

PAGE_SCHEMA = "page_id long, url string"


def run_url_filter(spark, urls, *columns, **options):
    return [
        row[1:]
        for row in rows(
            classify_urls(table(spark, PAGE_SCHEMA, enumerate(urls)), **options),
            "page_id",
            *columns,
        )
    ]


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://Example.COM/en/a?b/c": (
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/porn": (
            "a.www.example.com",
            "/en/porn",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/#x": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "ftp://example.net/es/://x": ("example.net", "/es/://x", "net/es/", "block"),
        "http://É.example.net:80/es/": ("É.example.net:80", "/es/", None, "allow"),
        "example.net/es/xxx": ("", "", None, "block"),
    }
    assert run_url_filter(
        spark, cases, "host", "path", "rule", "verdict", rules=queries.URL_RULES
    ) == list(cases.values())


def test_equal_length_rules_prefer_longer_host_then_block(spark):
    rules = [
        Rule("block", "example", "/ab"),
        Rule("allow", "a.example", "/"),
        Rule("allow", "b"),
        Rule("block", "b"),
    ]
    assert run_url_filter(
        spark, ["x://a.example/ab", "x://b"], "verdict", rules=rules
    ) == [("allow",), ("block",)]
    with pytest.raises(ValueError, match="verdict"):
        run_url_filter(spark, [], rules=[Rule("maybe", "example")])


def test_large_blocklist_is_looked_up_by_host(spark):
    rules = [Rule("block", f"Site{n}.example") for n in range(100_000)] + [
        Rule("allow", "site7.example", "/open/")
    ]
    cases = {
        "http://a.b.c.SITE99999.example/": ("Site99999.example", "block"),
        f"http://{'a.' * 200_000}site7.example/open/door": (
            "site7.example/open/",
            "allow",
        ),
        "http://mysite7.example/": (None, "allow"),
        "http://site7.example.org/": (None, "allow"),
    }
    assert run_url_filter(spark, cases, "rule", "verdict", rules=rules) == list(
        cases.values()
    )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = {
        "http://example.org/XXX2": "block",
        "http://example.org/%70orn": "block",
        "http://example.org/specialist/essex/sextant": "allow",
        "http://example.org/adult-education": "allow",
        "http://casino.example.org/casino/casino": "allow",
        "http://casino-win.example.org/": "block",
        "http://example.org/free-cheap": "allow",
        "http://example.org/buy?free=cheap&hot": "block",
    }
    assert [verdict for (verdict,) in run_url_filter(spark, cases, "verdict")] == list(
        cases.values()
    )


def test_overlapping_terms_match_brute_force(spark):
    rng = random.Random(1)
    vocabulary = Vocabulary(
        ["abab", "b-a-b"], {"a": 0.25, "ab": 0.5, "b-a": 0.75, "bb": 1}
    )
    urls = [
        "".join(rng.choices("aAbbé-/1", k=rng.randint(0, 25))) for _ in range(2_000)
    ]

    def brute_force_classify(url):
        def find_matches(terms):
            return sorted(
                term
                for term in terms
                if re.search(f"(?<![abé]){term}(?![abé])", url.lower())
            )

        strict_terms = find_matches(vocabulary.strict)
        soft_terms = find_matches(vocabulary.soft)
        is_blocked = strict_terms or (
            len(soft_terms) > 1 and sum(map(vocabulary.soft.get, soft_terms)) >= 1
        )
        return strict_terms, soft_terms, "block" if is_blocked else "allow"

    actual = run_url_filter(
        spark, urls, "strict_terms", "soft_terms", "verdict", vocabulary=vocabulary
    )
    assert actual == list(map(brute_force_classify, urls))


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "://"),
        (3, "://"),
        (None, f"http://h/{'a/' * 500_000}%FF/xxx"),
    ]
    result = classify_urls(
        add_conflicting_columns(
            table(spark, PAGE_SCHEMA, edge_cases), "host", "verdict"
        )
    ).toArrow()
    expected = [
        *((page_id, "", "allow") for page_id in (1, 2, 3, 3)),
        (None, "h", "block"),
    ]
    assert rows(result, "page_id", "host", "verdict") == expected
    assert_conflicting_columns_preserved(result)
    assert run_url_filter(spark, []) == []
    assert run_url_filter(spark, ["xxx"], "verdict", vocabulary=Vocabulary([], {})) == [
        ("allow",)
    ]


def test_classifies_sample_pages_by_url_only(spark, sample_dir):
    result = queries.url_verdicts(spark, sample_dir)
    assert "html" not in plan(result) and "Exchange" not in plan(result)
    assert result.count() == queries.read_table(spark, sample_dir, "pages").count()
    for terms, verdict in rows(
        result.filter("rule IS NULL AND size(strict_terms) = 0"),
        "soft_terms",
        "verdict",
    ):
        assert (verdict == "block") == (
            len(terms) > 1 and sum(map(DEFAULT_VOCABULARY.soft.get, terms)) >= 1
        )
