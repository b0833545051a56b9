"""Allow and block rules for URLs that also reach a page's other addresses.

A page often has several addresses: redirects lead from one to the next, and canonical links
name the preferred one. Blocking an address should block its aliases, too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.operators.graph import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"^(?s:.*?)://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; '' without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, without query and fragment; '' without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, action): the longest rule that fits each distinct ``url``; urls without one are left out.

    A rule (``host``, ``path``, ``action``) fits its host and all subdomains where the url's
    path starts with the rule's path. Of equally long rules, an allow wins.
    """
    names = F.split(host_of(F.col("url")), r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(names)), lambda i: F.array_join(F.slice(names, i, F.size(names)), ".")
    )
    places = urls.select("url").distinct().select("url", path_of(F.col("url")).alias("url_path"), F.explode(suffixes).alias("host"))
    rule = F.concat("host", "path")
    best = F.max(F.struct(F.length(rule), F.col("action") == "allow", rule.alias("rule"), "action"))
    return (
        places.join(rules.select("host", "path", "action"), "host")
        .where(F.startswith("url_path", "path"))
        .groupBy("url")
        .agg(best.alias("best"))
        .select("url", "best.rule", "best.action")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) added or replaced.

    ``links`` (``from_url``, ``to_url``) are redirects and canonical links. A url's own rule
    decides, so an explicit allow stands whatever its aliases are. Without one, a url is
    blocked if a rule blocks any address that links connect it with, and allowed otherwise.
    Null urls have no rule and no aliases and are allowed. Repeated pages stay repeated.
    """
    links = links.select("from_url", "to_url")
    addresses = pages.select("url").union(links.select("from_url")).union(links.select("to_url")).where("url is not null")
    ruled = matching_rules(addresses, rules)
    alias = connected_components(links).withColumnRenamed("node", "url")
    group = F.coalesce("component", "url")
    blocked = (
        ruled.where("action = 'block'").join(alias, "url", "left").select(group.alias("group")).distinct()
    ).withColumn("alias_blocked", F.lit(True))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = (
        ruled.join(alias, "url", "full")
        .select("url", "rule", "action", group.alias("group"))
        .join(blocked, "group", "left")
        .select("url", F.struct("rule", "action", "alias_blocked").alias("judged"))
    )
    verdict = F.when(
        F.coalesce("judged.action", F.when(F.col("judged.alias_blocked"), F.lit("block"))) == "block",
        "block",
    ).otherwise("allow")
    return (
        pages.select(kept)
        .join(judged, "url", "left")
        .select(
            *[F.col(f"`{c}`") for c in kept],
            host_of(F.col("url")).alias("host"),
            path_of(F.col("url")).alias("path"),
            F.col("judged.rule").alias("rule"),
            verdict.alias("verdict"),
        )
    )
