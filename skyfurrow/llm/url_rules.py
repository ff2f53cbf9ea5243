"""Allow or block URLs with pattern rules, using a token index to limit the rules checked per URL.

A rule has the form ``host/path``. It matches URLs on that host or any subdomain whose path starts
with the rule's path. In either part, ``*`` matches any characters and ``^`` matches a token
boundary, where a token is a run of ASCII letters and digits. A rule without a slash matches any
path, including an empty one:

    example.net/en/     that site's English pages
    */wp-admin/         that directory on any host
    *^casino^*          any page of casino-win.example.com, but none of occasinos.example.com
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfurrow.functions.values import ColumnOrName, null_to_zero
from skyfurrow.llm.columns import (
    ascii_lower,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from skyfurrow.scaling.joins import join_lookup
from skyfurrow.sources.scratch import materialize
from skyfurrow.sources.tables import create_empty_table, create_literal_table

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_RULE_PATTERN = r"(?s)^([^/]*)(.*)"
_TOKEN_PATTERN = "[a-z0-9]+"
_TOKEN_BOUNDARY_PATTERN = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"

# A token next to a wildcard may match only part of a URL token, so it cannot be a join key.
_WHOLE_TOKEN_PATTERN = "(?<![a-z0-9*])[a-z0-9]++(?![*])"

# Added to every URL's tokens as the fallback join key for rules with no whole token.
_WILDCARD_TOKEN = ""


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(F.regexp_extract(text_or_empty(url), _URL_PATTERN, 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(text_or_empty(url), _URL_PATTERN, 2)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, int]]
) -> DataFrame:
    """Build the rule table for `apply_url_rules` from a short list of (rule, verdict, priority)."""
    rules = list(rules)
    if not rules:
        return create_empty_table(spark, "rule string, verdict string, priority int")
    return create_literal_table(
        spark, rules, {"rule": "string", "verdict": "string", "priority": "int"}
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule``, ``priority`` and ``verdict`` of the best match.

    ``rules`` has the columns ``rule``, ``verdict`` and ``priority`` and may be of any size. Among
    matching rules, the highest priority wins (null counts as 0), then the longest rule, then a
    block verdict, then the last in code-point order. Rules with a null pattern or verdict are
    ignored. Unmatched pages get a null rule and priority and the ``default`` verdict. A URL that
    is null or has no ``://`` has an empty host and path, and matches only all-wildcard rules.
    Duplicate rows are preserved, empty input returns no rows, and the new columns overwrite
    existing columns with the same names.
    """
    parsed_pages = pack_columns(pages, host=url_host(url_col), path=url_path(url_col))
    urls = materialize(parsed_pages.select("host", "path").distinct())
    candidates = join_candidate_rules(urls, index_rules(rules, urls))
    matches = candidates.filter(
        F.regexp_instr(F.concat("host", "path"), F.col("regex")) > 0
    )
    precedence = F.struct(
        "priority", F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
    )
    best_matches = matches.groupBy("host", "path").agg(F.max(precedence).alias("best"))
    verdicts = best_matches.select(
        "host", "path", "best.rule", "best.priority", "best.verdict"
    )
    result = join_lookup(parsed_pages, materialize(verdicts), ["host", "path"])
    result = result.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
    return unpack_columns(result, "host", "path", "rule", "priority", "verdict")


def index_rules(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Return each rule with its ``regex``, keyed by its least frequent ``token`` in ``urls``."""
    host = ascii_lower(F.regexp_extract("rule", _RULE_PATTERN, 1))
    path = F.regexp_extract("rule", _RULE_PATTERN, 2)
    trailing_wildcard = F.when(path == "", "").otherwise("*")
    tokens = F.regexp_extract_all(
        F.concat(ascii_lower("rule"), trailing_wildcard), F.lit(_WHOLE_TOKEN_PATTERN), 0
    )
    regex = F.concat(
        F.lit(r"(?s)^(?:[^/]*\.)?"),
        _wildcard_to_regex(host, anything="[^/]*"),
        F.lit("(?![^/])"),
        _wildcard_to_regex(path, anything=".*"),
    )
    rule_tokens = rules.dropna(subset=["rule", "verdict"]).select(
        "rule",
        "verdict",
        null_to_zero(F.col("priority")).alias("priority"),
        regex.alias("regex"),
        F.explode(
            F.when(F.size(tokens) > 0, tokens).otherwise(F.lit([_WILDCARD_TOKEN]))
        ).alias("token"),
    )
    distinct_tokens = materialize(rule_tokens.select("token").distinct())
    matched_tokens = join_lookup(
        _explode_tokens(urls).select("token"), distinct_tokens, ["token"], "left_semi"
    )
    with_counts = join_lookup(
        rule_tokens, materialize(matched_tokens.groupBy("token").count()), ["token"]
    )
    rarest_token = F.min_by(
        "token", F.struct(null_to_zero(F.col("count")), "token")
    ).alias("token")
    return materialize(
        with_counts.groupBy("rule", "verdict", "priority", "regex").agg(rarest_token)
    )


def join_candidate_rules(urls: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Join each (host, path) to the indexed rules keyed by any of its tokens.

    The index is broadcast if it is small enough. Otherwise, skewed tokens are salted.
    """
    return join_lookup(_explode_tokens(urls), rule_index, ["token"], "inner")


def _explode_tokens(urls: DataFrame) -> DataFrame:
    tokens = F.regexp_extract_all(
        ascii_lower(F.concat("host", "path")), F.lit(_TOKEN_PATTERN), 0
    )
    return urls.withColumn(
        "token", F.explode(F.array_append(F.array_distinct(tokens), _WILDCARD_TOKEN))
    )


def _wildcard_to_regex(pattern: Column, anything: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    with_boundaries = F.replace(escaped, F.lit("^"), F.lit(_TOKEN_BOUNDARY_PATTERN))
    return F.regexp_replace(with_boundaries, r"\*+", anything)
