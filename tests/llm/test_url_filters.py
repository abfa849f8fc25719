import random
import re

import pytest

from tests.builders import table
from tests.comparison import assert_rows
from tests.llm.corpus import with_extra_columns
from zonemeter.llm.queries import URL_RULES
from zonemeter.llm.url_filters import index_rules, judge_urls

RULES_SCHEMA = "rule string, verdict string"


def apply_url_rules(spark, urls, rules, **options):
    return judge_urls(
        table(spark, "url string", [(url,) for url in urls]),
        table(spark, RULES_SCHEMA, rules),
        **options,
    )


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/de/" + "a/" * 20_000
    expected = [
        (
            "HTTP://WWW.Example.NET/en/x?y#z",
            "www.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://a.net?x=/", "a.net", "", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        ("http://a.com/?to=http://b.net/", "a.com", "/", None, "allow"),
        (
            f"x#://É\n.example.com{long_path}",
            "É\n.example.com",
            long_path,
            "example.com/de/",
            "block",
        ),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    assert_rows(
        apply_url_rules(spark, [row[0] for row in expected], URL_RULES), expected
    )


def matches_rule(rule, url):
    host, path_and_query = re.match(r"https://([^/?]*)(.*)", url).groups()
    rule_host, slash, rule_path = rule.removesuffix("$").partition("/")
    parts = rule_host or "*", slash + rule_path
    host_pattern, path_pattern = (
        re.escape(part).replace(r"\*", ".*") for part in parts
    )
    suffix = "" if rule.endswith("$") else ".*"
    return re.fullmatch(
        rf"(.*\.)?{host_pattern}", host, re.IGNORECASE
    ) and re.fullmatch(path_pattern + suffix, path_and_query)


def test_indexed_lookup_matches_brute_force(spark):
    rng = random.Random(1)

    def random_string(parts, max_parts):
        return "".join(rng.choices(parts, k=rng.randint(0, max_parts)))

    labels = ["a", "ad", "B", "."]
    segments = ["a", "ad", "X", "/", "?", ".", "(", "\\"]
    urls = [
        f"https://{random_string(labels, 4)}/{random_string(segments, 5)}"
        for _ in range(400)
    ]
    patterns = {
        f"{random_string([*labels, '*'], 3)}/{random_string([*segments, '*', '*'], 5)}{random_string('$', 1)}"
        for _ in range(300)
    }
    rules = [
        (rule, rng.choice(["allow", "block"]))
        for rule in sorted(patterns | {"ad", "a*B"})
    ]
    rules += [(rule, "block") for rule, _ in rules[::5]]

    def find_best_match(url):
        matching_rules = [rule for rule in rules if matches_rule(rule[0], url)]
        return min(
            matching_rules,
            key=lambda rule: (-len(rule[0]), rule[1] != "block", rule[0]),
            default=(None, "block"),
        )

    invalid_rules = [
        (None, "block"),
        ("", "block"),
        ("*/*********", None),
        ("*/*********", "maybe"),
    ]
    result_df = apply_url_rules(spark, urls, rules + invalid_rules, default="block")
    assert_rows(
        result_df.select("url", "rule", "verdict"),
        [(url, *find_best_match(url)) for url in urls],
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens_df = table(
        spark,
        "token string",
        [(token,) for token in [""] * 9 + ["com"] * 5 + ["shop"] * 2 + ["ads"] * 3],
    )
    token_by_rule = {
        "shop.com/ads/": "shop",
        "*.com/ads/ban": "ads",
        "com/ads/new$": "new",
        "*shop*/x*": "",
    }
    index_df = index_rules(
        table(spark, RULES_SCHEMA, [(rule, "block") for rule in token_by_rule]),
        tokens_df,
    )
    assert_rows(index_df.select("rule", "token"), token_by_rule.items())


def test_preserves_extra_columns_and_handles_empty_inputs(spark):
    pages_df = with_extra_columns(
        table(spark, "url string", [("http://a.net/",)]),
        "host",
        "address",
        "row",
        "token",
    )
    expected = (
        "http://a.net/",
        "address",
        "row",
        "token",
        "a.b c",
        "a.net",
        "/",
        None,
        "allow",
    )
    assert_rows(judge_urls(pages_df, table(spark, RULES_SCHEMA, [])), [expected])
    assert_rows(apply_url_rules(spark, [], URL_RULES), [])
    with pytest.raises(ValueError, match="default"):
        apply_url_rules(spark, [], [], default="maybe")
