"""Allow or block pages using URL rules, scaling to rule lists of any size.

A token is a maximal run of ASCII letters and digits. Each rule is indexed by one required token (a
token every matching URL must contain), choosing the one found in the fewest pages. Joining on a
URL's tokens then yields a few candidate rules, and only their regexes are evaluated.

There are two kinds of rule:

- A `site` rule, like `example.com/de/`, matches its host and all subdomains if the URL path starts
  with the rule's path. A rule without a path matches any path.
- A `pattern`, like `^casino^*.html`, matches case-insensitively anywhere after the scheme. `*`
  matches any text, and `^` matches either end of the URL or a single non-token character.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scene_ledger.llm.checkpoints import checkpoint
from scene_ledger.llm.documents import (
    KEY,
    document_key,
    text_or_empty,
    join_annotations,
    with_struct_fields,
)
from scene_ledger.operators.skew import salted_join

RULE_SCHEMA = "kind string, verdict string, rule string"
KINDS = ("site", "pattern")
VERDICTS = ("allow", "block")

# Catch-all token added to every URL. It is the join key for rules with no required token.
_ANY = ""


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` and its `rule_kind`, and the `verdict`.

    `pages` has `page_id` and `url`; `rules` follows `RULE_SCHEMA`. The host runs from the first
    `://` to `/`, `?` or `#` and is ASCII-lowercased; the path continues up to `?` or `#`.
    Precedence is site rules over patterns, then the longest rule, then `allow`, then the
    lexicographically greatest rule. If none matches, the rule is null and the verdict is `default`.

    A URL that is null or lacks `://` has an empty host and path. Rules that are null or empty, or
    have an unknown kind or verdict, are ignored. See `documents` for id and row edge cases.
    """
    url = text_or_empty("url")
    host = _ascii_lower(F.regexp_extract(url, r"://([^/?#]*)", 1))
    address = F.concat(host, F.regexp_extract(url, r"(?s)://[^/?#]*(.*)", 1))
    key = document_key("page_id", "url")
    url_tokens = F.regexp_extract_all(
        _ascii_lower(F.col("address")), F.lit("[a-z0-9]+"), 0
    )
    addresses = pages.select(*key, address.alias("address"))
    tokens = addresses.withColumn(
        "token", F.explode(F.array_union(url_tokens, F.lit([_ANY])))
    )

    rule_index = checkpoint(_build_rule_index(rules, tokens.groupBy("token").count()))
    matches = salted_join(tokens, rule_index, ["token"]).filter(
        F.regexp("address", "regex")
    )
    precedence = F.struct(
        (F.col("kind") == "site").alias("is_site"),
        F.length("rule").alias("length"),
        (F.col("verdict") == "allow").alias("allows"),
        "rule",
        "kind",
        "verdict",
    )
    best_matches = matches.groupBy(*KEY).agg(F.max(precedence).alias("best"))
    result = F.struct(
        host.alias("host"),
        F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1).alias("path"),
        F.col("rule.best.rule").alias("rule"),
        F.col("rule.best.kind").alias("rule_kind"),
        F.coalesce("rule.best.verdict", F.lit(default)).alias("verdict"),
    )
    return with_struct_fields(
        join_annotations(pages, best_matches, "rule", key), result
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _build_rule_index(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Return the deduplicated valid rules, each with its `regex` and rarest required `token`."""
    rule = F.col("rule")
    is_site = F.col("kind") == "site"
    is_supported = F.col("kind").isin(*KINDS) & F.col("verdict").isin(*VERDICTS)
    valid_rules = rules.filter(is_supported & (rule != ""))
    host = _ascii_lower(F.substring_index(rule, "/", 1))
    path = F.regexp_extract(rule, "(?s)/.*", 0)
    site_regex = F.concat(
        F.lit(r"\A(?:[^/?#]*\.)?"),
        _escape_regex(host),
        F.lit("(?![^/?#])"),
        _escape_regex(path),
    )
    # Wrap each part between wildcards in an atomic group to prevent backtracking once it matches.
    parts = F.replace(_escape_regex(rule), F.lit(r"\*"), F.lit(")(?>.*?"))
    parts = F.replace(parts, F.lit(r"\^"), F.lit(r"(?:\A|[^a-z0-9]|\z)"))
    pattern_regex = F.concat(F.lit(r"(?is)\A(?>.*?"), parts, F.lit(")"))

    # In these globs, `*` marks where a URL token may extend beyond the rule's literal text.
    site_glob = F.concat(host, F.lit("/"), _ascii_lower(path), F.lit("*"))
    pattern_glob = F.concat(F.lit("*"), _ascii_lower(rule), F.lit("*"))
    rule_glob = F.when(is_site, site_glob).otherwise(pattern_glob)
    required_tokens = F.regexp_extract_all(
        rule_glob, F.lit(r"(?<![a-z0-9*])[a-z0-9]++(?!\*)"), 0
    )
    regex = F.when(is_site, site_regex).otherwise(pattern_regex).alias("regex")
    rule_tokens = valid_rules.select(
        "kind",
        "verdict",
        "rule",
        regex,
        F.explode_outer(required_tokens).alias("token"),
    )
    with_counts = salted_join(
        rule_tokens.fillna(_ANY, "token"), token_counts, ["token"], "left"
    )
    rarest_token = F.min(F.struct("count", "token"))["token"].alias("token")
    return (
        with_counts.fillna(0, "count")
        .groupBy("kind", "verdict", "rule", "regex")
        .agg(rarest_token)
    )
