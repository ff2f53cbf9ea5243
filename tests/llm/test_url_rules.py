"""Test URL rule matching against a brute-force reference implementation."""

import random
import re

from pyspark.sql import functions as F

from skyfurrow.llm import url_rules
from skyfurrow.llm.url_rules import ALLOW, BLOCK
from tests.llm.corpus import create_df, add_conflicting_columns
from tests.support import assert_rows

RULES = [
    ("net/", BLOCK, 0),
    ("example.net/en/", ALLOW, 0),
    ("Example.com/de", BLOCK, 0),
    ("example.com/de", ALLOW, None),
    ("*^bet^*", BLOCK, 0),
    ("ex*le.org/*/a+b", BLOCK, 2),
    ("*/*.zi", BLOCK, -1),
    ("shop.example.com", ALLOW, 1),
    (None, BLOCK, 9),
    ("org/", None, 9),
]


def matches_rule(rule: str, host: str, path: str) -> bool:
    def to_regex(pattern: str) -> str:
        token_boundary = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
        return "".join(
            {"*": ".*", "^": token_boundary}.get(c, re.escape(c)) for c in pattern
        )

    rule_host, slash, rule_path = rule.partition("/")
    domains = [host[i:] for i in range(len(host) + 1) if i == 0 or host[i - 1] == "."]
    host_matches = any(
        re.fullmatch(to_regex(rule_host.lower()), domain, re.DOTALL)
        for domain in domains
    )
    return host_matches and bool(re.match(to_regex(slash + rule_path), path, re.DOTALL))


def compute_expected_verdict(url: str | None) -> tuple:
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = url_match.groups() if url_match else ("", "")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    valid_rules = [(p or 0, len(r), v == BLOCK, r, v) for r, v, p in RULES if r and v]
    best_rule = max(
        (rule for rule in valid_rules if matches_rule(rule[3], host, path)),
        default=(None, ALLOW),
    )
    return host, path, *best_rule[-2:]


def test_indexed_lookup_matches_brute_force(spark, at_any_scale):
    rng = random.Random(2)
    labels = [
        "example",
        "EXAMPLE",
        "shop",
        "my-bet",
        "alphabet",
        "",
        "É",
        "a\nb",
        "u@example",
    ]
    suffixes = ["net", "com", "org", "net:80", "subnet", "net."]
    paths = [
        "",
        "/",
        "/en/",
        "/EN/",
        "/en",
        "/delta",
        "/x/a+b",
        "/x/aab",
        "/f.zip",
        "?/en/",
        "#/",
    ]
    urls = [
        f"http://{'.'.join([*rng.choices(labels, k=rng.randrange(3)), rng.choice(suffixes)])}{path}"
        for path in rng.choices(paths, k=1500)
    ]
    urls += [
        None,
        "",
        "example.net/",
        "://",
        "a://b://net/",
        "x://net/" + "long/" * 50_000,
    ] * 2
    rows = [(n % 900 or None, url) for n, url in enumerate(urls)]
    pages_df = add_conflicting_columns(
        create_df(spark, rows, "pages"), "token", "regex", "host", "Verdict"
    )

    verdicts_df = url_rules.apply_url_rules(
        pages_df, url_rules.create_rule_table(spark, RULES)
    )
    actual = verdicts_df.select(
        "page_id", "token", "row", "host", "path", "rule", "verdict"
    ).collect()
    assert_rows(
        actual, [(n, "mine", "mine", *compute_expected_verdict(url)) for n, url in rows]
    )
    assert len({row.rule for row in actual}) >= 7


def test_rules_are_joined_on_rarest_token_only(spark):
    host = F.format_string("site%d.example.com", "id").alias("host")
    urls_df = spark.range(300).select(host, F.lit("/en/page").alias("path"))
    rules_df = urls_df.selectExpr(
        "concat(host, '/en/') AS rule", "'block' AS verdict", "0 AS priority"
    )
    candidates = url_rules.join_candidate_rules(
        urls_df, url_rules.index_rules(rules_df, urls_df)
    ).collect()
    assert sorted(row.token for row in candidates) == sorted(
        f"site{n}" for n in range(300)
    )


def test_default_verdict_applies_without_rules(spark):
    pages_df = create_df(spark, [(1, "http://a.net/")], "pages")
    verdicts_df = url_rules.apply_url_rules(
        pages_df, url_rules.create_rule_table(spark, []), default=BLOCK
    )
    assert_rows(verdicts_df.select("rule", "verdict"), [(None, BLOCK)])
