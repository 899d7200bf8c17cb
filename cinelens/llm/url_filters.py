"""URL rules whose decisions reach aliases: pages joined by redirects and canonical links are judged together."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelens.llm.components import components

#: Host and path of each rule, and its verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def host_of(url: Column | str) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def place_of(url: Column | str) -> Column:
    """Host and the rest of the url without its fragment, which names a page; a query may lead to another one."""
    rest = F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^#]*)", 1), F.lit(""))
    return F.struct(host_of(url).alias("host"), rest.alias("rest"))


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for the host or a parent domain whose path starts the page's path, or null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, _, rest = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{rest}"), F.lit(rule)))
    return F.coalesce(*fits)


def verdict_of(rule: Column, rules: dict[str, str]) -> Column:
    return reduce(lambda so_far, r: so_far.when(rule == r, rules[r]), rules, F.when(F.lit(False), ""))


def attribute(tag: Column | str, name: str) -> Column:
    """The value of an HTML tag's attribute without its quotes; empty if the tag has none."""
    value = F.regexp_extract(tag, rf"""(?i)[\s"'/]{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", 1)
    return F.trim(F.regexp_replace(value, r"""^["']|["']$""", ""))


def without_dots(path: Column) -> Column:
    """The path with its ``.`` and ``..`` steps taken."""
    steps = F.split(F.regexp_replace(path, r"(/\.{1,2})$", "$1/"), "/")
    return F.array_join(F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: (
        F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step))))), "/")


def resolved(url: Column | str, target: Column | str) -> Column:
    """The absolute url of a link ``target`` on the page ``url``; null if it leads to the page itself."""
    url, target = (F.col(c) if isinstance(c, str) else c for c in (url, target))
    place, rest = F.regexp_extract(target, r"^[^?#]*", 0), F.regexp_extract(target, r"^[^?#]*((?s:.*))", 1)
    folder = F.regexp_extract(path_of(url), r"^(?s:.*)/", 0)
    path = F.when(target.startswith("/"), place).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), place))
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(F.regexp_extract(url, r"^(?s:.*?:)(?=//)", 0), target))
            .when(place != "", F.concat(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*", 0), without_dots(path), rest)))


def page_links(pages: DataFrame) -> DataFrame:
    """``source`` and ``target`` urls of the canonical links and refresh redirects in the pages' HTML."""
    tags = pages.select("url", F.explode(F.regexp_extract_all("html", F.lit(r"(?i)<(?:link|meta)\b[^>]*>"), F.lit(0))).alias("tag"))
    canonical = F.col("tag").rlike(r"(?i)^<link") & attribute("tag", "rel").rlike(r"(?i)(?:^|\s)canonical(?:\s|$)")
    refresh = F.col("tag").rlike(r"(?i)^<meta") & (F.lower(attribute("tag", "http-equiv")) == "refresh")
    moved = F.trim(F.regexp_extract(attribute("tag", "content"), r"""(?i)^[\s\d.]*[;,]?\s*(?:url\s*=)?\s*["']?([^"']*)""", 1))
    return (tags.select("url", F.when(canonical, attribute("tag", "href")).when(refresh, moved).alias("to"))
            .select(F.col("url").alias("source"), resolved("url", "to").alias("target")).where("target LIKE '%://%'"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Host, path, rule and verdict of every page's url.

    A page with a rule has that rule's verdict.  Others take the verdict of their aliases, the urls that ``links``
    (``source``, ``target``) connect them with: allowed if any alias is explicitly allowed, else blocked if any is
    blocked, else allowed.  Urls that differ in their fragment alone are one.
    """
    urls = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"), place_of("url").alias("node"))
    judged = urls.withColumn("rule", rule_of(F.col("host"), F.col("path"), rules))
    both = links.select(place_of("source").alias("a"), place_of("target").alias("b")).where("a.host != '' AND b.host != ''")
    roots = components(both)
    members = roots.union(roots.select("root", "root")).distinct()
    own = verdict_of(rule_of(F.col("node.host"), F.regexp_extract("node.rest", r"^[^?]*", 0), rules), rules)
    groups = members.groupBy("root").agg(F.min(own).alias("shared"))  # "allow" sorts before "block"
    shared = members.join(groups, "root").select("node", "shared")
    verdict = F.coalesce(verdict_of(F.col("rule"), rules), "shared", F.lit("allow"))
    return judged.join(shared, "node", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"))
