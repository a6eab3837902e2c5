"""Allow or block pages by URL, and propagate blocks to the aliases of blocked URLs."""

import html
import re
import string
from collections.abc import Sequence
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    get,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from trajkit.llm.components import connected_components
from trajkit.llm.steps import settle
from trajkit.operators.skew import broadcast_or_salted_join
from trajkit.sources.tables import create_small_dataframe

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_DEFAULT_PORT_PATTERN = r"^(?:(http://.*):80|(https://.*):443)\z"
# Comments and scripts are matched but not captured, so that any tags inside them are skipped.
_LINK_OR_META_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))"""
)
_REFRESH_PATTERN = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.IGNORECASE
)


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build a table of ``verdict``, ``host`` and ``path`` from rules such as ``("block", "example.com/de/")``."""
    if unknown_verdicts := {verdict for verdict, _ in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"A rule can {ALLOW} or {BLOCK}, but not {sorted(unknown_verdicts)}."
        )
    parsed_rules = ((verdict, *rule.partition("/")) for verdict, rule in rules)
    rows = [
        {"verdict": verdict, "host": host, "path": slash + rest}
        for verdict, host, slash, rest in parsed_rules
    ]
    return create_small_dataframe(
        spark, rows, "verdict string, host string, path string"
    )


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_host_and_path(url: Column | str) -> list[Column]:
    host, path = (
        coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    return [_lower_ascii(host).alias("host"), path.alias("path")]


def _normalise_url(url: str) -> Column:
    """Normalise a URL so that equivalent HTTP URLs compare equal. Return null if it has no host.

    Drops the fragment and the scheme's default port, lowercases the scheme and host, and turns an empty path into ``/``.
    """
    host, path = _extract_host_and_path(url)
    origin = concat(_lower_ascii(substring_index(url, "://", 1)), lit("://"), host)
    abs_path = when(path == "", "/").otherwise(path)
    normalised = concat(
        regexp_replace(origin, _DEFAULT_PORT_PATTERN, "$1$2"),
        abs_path,
        regexp_extract(url, _URL_PARTS_PATTERN, 3),
    )
    return when(host != "", normalised)


def _parse_alias_target(url: str, tag: str) -> str | None:
    """Return the target URL of a canonical link or meta refresh tag, or None for any other or malformed tag."""
    attrs = {
        name.lower(): html.unescape("".join(value))
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(tag))
    }
    if tag[:4].lower() == "link":
        target = "canonical" in attrs.get("rel", "").lower().split() and attrs.get(
            "href"
        )
    else:
        match = attrs.get(
            "http-equiv", ""
        ).lower() == "refresh" and _REFRESH_PATTERN.match(attrs.get("content", ""))
        target = match and match[1]
    try:
        return urljoin(url, target.strip()) if target else None
    except ValueError:
        return None


def extract_url_aliases(pages: DataFrame) -> DataFrame:
    """Return ``url`` and ``target`` for each canonical link and meta refresh redirect in the pages' ``html``."""

    def parse_targets(urls: pa.Array, tags: pa.Array) -> pa.Array:
        return pa.array(
            map(_parse_alias_target, urls.to_pylist(), tags.to_pylist()), pa.string()
        )

    tags = pages.select(
        "url",
        explode(regexp_extract_all("html", lit(_LINK_OR_META_PATTERN))).alias("tag"),
    )
    candidates = tags.filter(
        col("url").isNotNull() & col("tag").rlike("(?i)canonical|refresh")
    )
    return candidates.select(
        "url", arrow_udf(parse_targets, "string")("url", "tag").alias("target")
    )


def _with_matching_rule(
    df: DataFrame, rules: DataFrame, salt_cols: list[str]
) -> DataFrame:
    """Add a ``ruling`` struct with the ``rule`` and ``verdict`` of the longest rule matching ``host`` and ``path``.

    Rules are looked up once per distinct host, using an equi-join on its parent domains.
    """
    max_depth = rules.select(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array(
        *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
    )
    hosts = (
        df.select("host")
        .distinct()
        .withColumn("domain", explode(array_distinct(domains)))
    )
    rule_bytes = 96 + 3 * octet_length("ruling.rule")
    host_matches = broadcast_or_salted_join(
        hosts, rules, ["domain"], ["host"], "inner", rule_bytes
    )
    sorted_rules = sort_array(collect_set("ruling")).alias("rulings")
    rules_by_host = settle(
        host_matches.groupBy("host").agg(sorted_rules, F.sum(rule_bytes).alias("bytes"))
    )
    joined = broadcast_or_salted_join(
        df,
        rules_by_host,
        ["host"],
        salt_cols,
        "left",
        col("bytes") + octet_length("host"),
    )
    best_match = get(
        F.filter("rulings", lambda rule: col("path").startswith(rule["path"])), 0
    )
    return joined.select(*df.columns, best_match.alias("ruling"))


def _rank_rules(rules: DataFrame) -> DataFrame:
    """Return each rule's ``domain`` and a ``ruling`` struct that sorts longer rules first, then allow before block."""
    domain = _lower_ascii("host")
    path = coalesce("path", lit(""))
    rule = concat(domain, path)
    ranked_rule = struct(
        (-length(rule)).alias("rank"), "verdict", rule.alias("rule"), path.alias("path")
    )
    valid_rules = rules.filter(col("verdict").isin(ALLOW, BLOCK) & (col("host") != ""))
    return valid_rules.select(domain.alias("domain"), ranked_rule.alias("ruling"))


def _find_blocked_urls(
    links: DataFrame, rules: DataFrame, allow_covers_aliases: bool
) -> DataFrame:
    """Return each ``address`` connected to a blocked URL, with the smallest such URL as ``blocked_alias``."""
    nodes = connected_components(
        links.select(
            _normalise_url("url").alias("from"), _normalise_url("target").alias("to")
        )
    )
    matched = _with_matching_rule(
        nodes.select("*", *_extract_host_and_path("node")), rules, ["node"]
    )
    verdict = col("ruling.verdict")
    components = matched.groupBy("component").agg(
        F.min(when(verdict == BLOCK, col("node"))).alias("blocked_alias"),
        (count_if(verdict == ALLOW) > 0).alias("allowed"),
    )
    is_blocked = col("blocked_alias").isNotNull() & ~(
        col("allowed") & allow_covers_aliases
    )
    blocked = settle(components.filter(is_blocked).drop("allowed"))
    joined = broadcast_or_salted_join(
        nodes, blocked, ["component"], ["node"], "inner", _estimate_row_bytes(blocked)
    )
    return settle(joined.select(col("node").alias("address"), "blocked_alias"))


def _estimate_row_bytes(df: DataFrame) -> Column:
    return 64 + octet_length(concat(*df.columns))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    allow_covers_aliases: bool = False,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` for each page.

    A rule (see ``create_rule_table``) matches its host and all subdomains by path prefix. The longest matching rule
    wins, and ties go to allow. The host is everything between ``://`` and the path, including any port.

    Canonical links, meta refresh tags and the crawler's ``redirects`` (``url``, ``target``) group URLs into connected
    components, whether or not they were crawled. A page with no matching rule is blocked if its component contains a
    blocked URL, reported in ``blocked_alias``, and is otherwise allowed. An explicit allow always overrides such an
    inherited block for the page itself, and with ``allow_covers_aliases`` for its whole component. That option is off
    by default because any page can declare an allowed page as its canonical URL.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Null HTML yields no links, and rules
    without a host or verdict are ignored. Ids are passed through, so they may be null, and duplicate rows are
    preserved. Other columns are ignored, and empty input gives empty output.
    """
    rules = settle(_rank_rules(rules))
    links = extract_url_aliases(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    blocked = _find_blocked_urls(settle(links), rules, allow_covers_aliases)
    parsed_urls = pages.select(
        "page_id",
        *_extract_host_and_path("url"),
        _normalise_url("url").alias("address"),
    )
    matched = _with_matching_rule(parsed_urls, rules, ["page_id"])
    matched = broadcast_or_salted_join(
        matched, blocked, ["address"], ["page_id"], "left", _estimate_row_bytes(blocked)
    )
    inherited_block = when(col("ruling").isNull(), col("blocked_alias"))
    verdict = coalesce(
        "ruling.verdict", when(inherited_block.isNotNull(), BLOCK).otherwise(ALLOW)
    )
    return matched.select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        verdict.alias("verdict"),
        inherited_block.alias("blocked_alias"),
    )
