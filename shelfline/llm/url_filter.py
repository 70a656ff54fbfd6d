"""Apply allow and block rules to URLs, and propagate blocks to their aliases.

URLs are aliases if they are in the same connected component of the undirected graph of redirects
and canonical links. Implemented entirely with DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from shelfline.llm.components import connected_components
from shelfline.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*+)([^?#]*+)([^#]*+)"
# Match comments, scripts and styles only to skip any tags inside them.
_LINK_AND_META_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1|\z)|((?:link|meta)\s[^>]*+))"
)
_REFRESH_TARGET = r"""(?i)\A[\s\d.]*+[;,]\s*+(?:url\s*+=\s*+)?['"]?([^'"]*+)"""


def build_rule_table(spark: SparkSession, rules: Mapping[str, str]) -> DataFrame:
    """A table of `host`, `path` and `verdict` from rules like {"example.com/en/": "block"}."""
    entries = map_from_arrays(*(lit(list(part)) for part in (rules, rules.values())))
    return (
        spark.range(1, numPartitions=1)
        .select(explode(entries.cast("map<string, string>")).alias("rule", "verdict"))
        .selectExpr(
            "substring_index(rule, '/', 1) AS host",
            "regexp_extract(rule, '/.*', 0) AS path",
            "verdict",
        )
    )


def classify_urls(pages: DataFrame, rules: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, `rule`, `verdict` and `blocked_alias` per page.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest matching rule applies, with ties resolved to allow. A URL that matches no rule is
    blocked if a rule blocks any of its aliases, crawled or not; `blocked_alias` then holds the
    first such alias in sort order. An explicit allow always overrides an inherited block.

    `aliases` maps each `url` to a `target`, which may be relative. It can come from
    `extract_url_aliases`, a crawler's redirect log, or both. Scheme and fragment are ignored when
    comparing URLs. A URL that is null or lacks "://" has an empty host and path and is allowed.
    Duplicate rows each get a verdict. Other columns are ignored.
    """
    pages = pages.select(
        "page_id",
        "url",
        *_parse_host_and_path("url"),
        _normalize_url("url").alias("node"),
    )
    edges = aliases.select(
        "url", _resolve_url(col("url"), col("target")).alias("target")
    )
    components = connected_components(
        edges.select(_normalize_url("url"), _normalize_url("target"))
    )
    nodes = components.union(components.select("root", "root").distinct())
    parsed_nodes = nodes.select("*", *_parse_host_and_path(concat(lit("://"), "node")))
    blocked = _with_matching_rule(parsed_nodes, rules).filter(col("verdict") == BLOCK)
    blocked_components = blocked.groupBy("root").agg(expr("min(node) AS blocked_alias"))
    inherited_blocks = lookup_join(nodes, blocked_components, ["root"]).drop("root")
    return lookup_join(
        _with_matching_rule(pages, rules), inherited_blocks, ["node"], "left"
    ).selectExpr(
        "page_id",
        "url",
        "host",
        "path",
        "rule",
        f"coalesce(verdict, nvl2(blocked_alias, '{BLOCK}', '{ALLOW}')) AS verdict",
        "if(rule IS NULL, blocked_alias, NULL) AS blocked_alias",
    )


def extract_url_aliases(pages: DataFrame) -> DataFrame:
    """Extract (`url`, `target`) for every canonical link and meta refresh redirect in `html`."""
    matches = regexp_extract_all("html", lit(_LINK_AND_META_TAGS), 2)
    tags = pages.select("url", explode(matches).alias("tag"))
    refresh_target = regexp_extract(_extract_attribute("content"), _REFRESH_TARGET, 1)
    target = when(
        _extract_attribute("rel").rlike(r"(?i)(?<!\S)canonical(?!\S)"),
        _extract_attribute("href"),
    )
    target = target.when(
        lower(_extract_attribute("http-equiv")) == "refresh", refresh_target
    )
    target = replace(btrim(target, lit(" \t\r\n")), lit("&amp;"), lit("&"))
    candidate_tags = tags.filter(col("tag").rlike("(?i)canonical|refresh"))
    return candidate_tags.select("url", target.alias("target")).filter("target != ''")


def _with_matching_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching `rule` for `host` and `path` and its `verdict`; null if unmatched."""
    rules = rules.filter(
        col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
    ).select(
        _ascii_lower(col("host")).alias("domain"),
        expr("nvl(path, '') AS prefix"),
        "verdict",
    )
    max_labels = rules.selectExpr("max(size(split(domain, '[.]')))").first()[0] or 1
    domains = array(
        *(substring_index("host", ".", -n) for n in range(1, max_labels + 1))
    )
    candidates = df.select(
        "host", "path", explode(array_distinct(domains)).alias("domain")
    )
    matches = lookup_join(candidates, rules, ["domain"]).filter(
        "startswith(path, prefix)"
    )
    rule = concat("domain", "prefix")
    priority = struct(
        length(rule), col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    best = matches.groupBy("host", "path").agg(F.max(priority).alias("best"))
    best = best.select("host", "path", "best.rule", "best.verdict")
    return lookup_join(df, best, ["host", "path"], "left")


def _parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    host, path = (regexp_extract(coalesce(url, lit("")), _URL_PARTS, n) for n in (1, 2))
    return _ascii_lower(host).alias("host"), path.alias("path")


def _normalize_url(url_col: str) -> Column:
    """Return the URL's host, path and query in normalized form, or null if it has no host."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        child = array_append(acc, segment)
        return when(segment == ".", acc).when(segment == "..", parent).otherwise(child)

    host, path = _parse_host_and_path(url_col)
    segments = split(regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    resolved = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    path = when(path == "", "/").when(path.contains("/."), resolved).otherwise(path)
    return when(host != "", concat(host, path, regexp_extract(url_col, _URL_PARTS, 3)))


def _resolve_url(base: Column, target: Column) -> Column:
    def prepend_base(base_pattern: str, separator: str = "") -> Column:
        return concat(regexp_substr(base, lit(base_pattern)), lit(separator), target)

    return (
        when(target.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*+:"), target)
        .when(target.startswith("//"), prepend_base(":"))
        .when(target.startswith("/"), prepend_base("://[^/?#]*"))
        .when(target.startswith("?"), prepend_base("://[^?#]*"))
        .when(target.rlike(r"\A[^#]"), prepend_base("://[^/?#]*+(?:[^?#]*(?=/))?", "/"))
    )


def _extract_attribute(name: str) -> Column:
    pattern = rf"""(?i)\s{name}\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++))"""
    return concat(*(regexp_extract("tag", pattern, group) for group in (1, 2, 3)))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
