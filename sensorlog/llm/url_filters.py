"""Judge URLs by host and path rules, and carry the decisions over to aliases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .components import connected_components
from .staging import written

# (host, path prefix, verdict)
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL_TAG = r"(?i)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']([^\"'>]+)[\"']"
REFRESH_TAG = r"(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*([^\"'>\s]+)"


def url_host(url: Column) -> Column:
    """Host with ASCII letters lower-cased; empty for NULL or a text without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path as written, without query and fragment; empty for NULL or a text without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Struct (``rule``, ``verdict``) of the longest rule that fits, or NULL.

    A rule fits its host and all subdomains when the path starts with the rule's path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def canonical_url(url: Column) -> Column:
    """The address that servers commonly redirect ``url`` to.

    https, lower-case host, and no fragment, tracking parameter, ``.html`` or final slash.
    """
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|ref|gclid|fbclid)(=|$)")), "&")
    bare = F.regexp_replace(url_path(url), r"(\.html?|/+)$", "")
    return F.concat(F.lit("https://"), url_host(url), bare, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))


def alias_edges(pages: DataFrame) -> DataFrame:
    """Edges (``src``, ``dst``) from each page's address to those it stands for.

    Taken from the canonical link and the refresh redirect in the page, where it has them,
    and from the usual redirects of all these addresses. Linked addresses are nodes as they are
    written, so that rules see their whole paths.
    """
    url, target = F.col("url"), F.col("target")
    found = [F.regexp_extract("html", tag, 1) for tag in (CANONICAL_TAG, REFRESH_TAG)]
    # Exploded first, so that each page is searched only once.
    links = pages.where(url.contains("://")).select("url", F.explode(F.array_distinct(F.array(*found))).alias("link"))
    links = links.withColumn("target", absolute_url(F.col("link"), url))
    edges = [F.struct(a.alias("src"), b.alias("dst")) for a, b in ((url, canonical_url(url)), (url, target), (target, canonical_url(target)))]
    return links.select(F.inline(F.array(*edges))).where("src <> dst")


def absolute_url(link: Column, base: Column) -> Column:
    """``link`` as an address, if need be relative to the page at ``base``; NULL for an empty link."""
    origin = F.regexp_extract(base, r"^(?s:.*?)://[^/?#]*", 0)
    folder = F.concat(origin, F.regexp_replace(url_path(base), r"[^/]*$", ""))
    folder = F.when(folder == origin, F.concat(origin, F.lit("/"))).otherwise(folder)
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.startswith("//"), F.concat(F.regexp_extract(base, r"^((?s:.*?):)//", 1), link))
        .when(link.startswith("/"), F.concat(origin, link))
        .when(link != "", F.concat(folder, link))
    )


def judge_urls(pages: DataFrame, edges: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Verdict for every page (``page_id``, ``url``), with its host, path and own rule.

    A page without a fitting rule takes the decision of its aliases, the pages connected
    with it over ``edges`` (``src``, ``dst``): allowed if a rule allows any of them, else
    blocked if a rule blocks any, else allowed. Rows keep their number: repeated pages are
    judged alike, and a NULL or unreadable URL has no rule and no alias, so it is allowed.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    own = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    own = own.withColumn("found", match_rule(F.col("host"), F.col("path"), rules))
    known = connected_components(edges).withColumnRenamed("node", "address")
    known = known.withColumn("found", match_rule(url_host(F.col("address")), url_path(F.col("address")), rules))
    classes = written(known, "aliases")
    # 'allow' sorts before 'block', so the smallest verdict of a class is the one that counts.
    decided = classes.where("found IS NOT NULL").groupBy("component").agg(F.min("found.verdict").alias("inherited"))
    by_url = classes.where("found IS NULL").join(decided, "component").select(F.col("address").alias("url"), "inherited")
    return own.join(by_url, "url", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "inherited", F.lit("allow")).alias("verdict"),
    )


def filter_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the address of every crawled page."""
    pages = read_table(spark, tables_dir, "pages")
    return judge_urls(pages, alias_edges(pages))
