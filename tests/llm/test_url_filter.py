"""All URLs in this file are synthetic test data."""

import random
import re
from collections import Counter
from itertools import combinations

from farelake.llm import url_filter
from farelake.llm.queries import URL_RULES
from tests.llm.corpus import collect_sorted_by_id, make_df, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string"
LABEL_SCHEMA = "url string, blocked boolean"


def _classify_urls(spark, urls: list, mined_rules_df=None):
    pages_df = with_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, enumerate(urls)), "host", "tokens", "verdict"
    )
    rules_df = make_df(
        spark,
        url_filter.LISTED_RULE_SCHEMA,
        [*URL_RULES, ("allow", "com", "/de/"), ("block", None, "/")],
    )
    rule_matches_df = url_filter.apply_listed_rules(
        url_filter.parse_urls(pages_df), rules_df
    )
    return url_filter.classify_urls(
        pages_df,
        rule_matches_df,
        mined_rules_df or make_df(spark, url_filter.MINED_RULE_SCHEMA, []),
    )


def test_longest_listed_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.ORG/es/1?x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.com/de/?to=http://example.org/": (
            "example.com",
            "/de/",
            "com/de/",
            "block",
        ),
        "http://É.example.com:80/de/\nx": (
            "É.example.com:80",
            "/de/\nx",
            None,
            "allow",
        ),
        f"x://{'a.' * 50_000}com/fr/": (
            f"{'a.' * 50_000}com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert (
        collect_sorted_by_id(
            _classify_urls(spark, [*cases] * 2), "host", "path", "rule", "verdict"
        )
        == [*cases.values()] * 2
    )


def _generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs. A URL is blocked if it contains "casino", or both "free" and "download"."""
    rng, urls = random.Random(seed), []
    for index in range(count):
        host = "-".join(
            rng.sample(["free", "news", "casino", "shop", "blog", "city", "wiki"], 2)
        )
        urls.append(
            f"https://{host}.example/{rng.choice(['download', 'story', 'about'])}/{index}"
        )
    return [
        (url, "casino" in url or ("free" in url and "download" in url)) for url in urls
    ]


def mine_rules_brute_force(
    labelled_urls: list[tuple[str, bool]], min_support: int
) -> dict[frozenset, int]:
    """Return the support of each minimal rule by counting every combination of up to three tokens."""
    total_counts = Counter()
    blocked_counts = Counter()
    for url, label in labelled_urls:
        parts = re.fullmatch("https://(?P<host>[^/]*)(?P<path>.*)", url).groupdict()
        tokens = {
            f"{name}:{word}"
            for name, part in parts.items()
            for word in re.findall("[a-z]+", part)
        }
        itemsets = [
            frozenset(subset)
            for size in (1, 2, 3)
            for subset in combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * label)
    strong_rules = {
        tokens
        for tokens, count in blocked_counts.items()
        if count >= min_support and count / total_counts[tokens] >= 0.95
    }
    return {
        tokens: blocked_counts[tokens]
        for tokens in strong_rules
        if not any(other < tokens for other in strong_rules)
    }


def test_mined_rules_match_brute_force_and_classify_unseen_urls(spark):
    labelled_urls = _generate_labelled_urls(19, 600)
    rules_df = url_filter.mine_block_rules(
        make_df(
            spark,
            LABEL_SCHEMA,
            [*labelled_urls, *labelled_urls[:1] * 300, ("x://y", None)],
        ),
        least_support=0.02,
    )

    expected = mine_rules_brute_force(labelled_urls, 12)
    assert {
        frozenset(rule.tokens): rule.support for rule in rules_df.collect()
    } == expected
    assert set(expected) == {
        frozenset({"host:casino"}),
        frozenset({"host:free", "path:download"}),
    }

    urls, labels = zip(
        *_generate_labelled_urls(20, 200), ("https://casino.example.org/listed", False)
    )
    assert collect_sorted_by_id(_classify_urls(spark, urls, rules_df), "verdict") == [
        "block" if label else "allow" for label in labels
    ]


def test_mines_rules_with_individually_uninformative_tokens_from_long_urls(spark):
    rng, labelled_urls = random.Random(22), []
    correlated_words = [first + second for first in "bcdn" for second in "aeiou"]
    for index in range(400):
        rule_words = [word for word in ("aa", "mm", "zz") if rng.random() < 0.5]
        blocked = len(rule_words) in (0, 3)
        words = rule_words + [
            word
            for word in correlated_words
            if rng.random() < (0.8 if blocked else 0.6)
        ]
        labelled_urls.append(
            (f"https://site.example/{'-'.join(words)}/{index}", blocked)
        )
    rules_df = url_filter.mine_block_rules(
        make_df(spark, LABEL_SCHEMA, labelled_urls), least_support=0.05
    )

    expected = mine_rules_brute_force(labelled_urls, 20)
    assert frozenset({"path:aa", "path:mm", "path:zz"}) in expected
    assert {
        frozenset(rule.tokens): rule.support for rule in rules_df.collect()
    } == expected


def test_mining_avoids_combinatorial_explosion_on_frequent_host_with_many_tokens(spark):
    query_string = "&".join(
        first + second for first in "abcdef" for second in "ghijklmnop"
    )
    labelled_urls = [
        (
            f"https://{'spam' if n % 3 else 'news'}.example/{n}?{query_string}",
            bool(n % 3),
        )
        for n in range(300)
    ]
    assert [
        rule.tokens
        for rule in url_filter.mine_block_rules(
            make_df(spark, LABEL_SCHEMA, labelled_urls)
        ).collect()
    ] == [["host:spam"]]


def test_mines_no_rules_without_blocked_examples(spark):
    assert (
        url_filter.mine_block_rules(
            make_df(spark, LABEL_SCHEMA, [("x://a", False), (None, True)])
        ).count()
        == 0
    )
