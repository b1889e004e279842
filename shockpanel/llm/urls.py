"""Verdicts on URLs by pattern rules that are indexed by their rarest literal word.

A rule can only match a URL that holds all of its literal words. Each rule is filed under the one
that the fewest URLs hold; a URL's own words then fetch the few rules worth trying, and only those
run their regular expression. Everything is a DataFrame expression; rules are a table like any other.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Block links that only differ from others by tracking marks, downloads, and sites of no use as text.
URL_PATTERNS = [("*?utm_source=*", BLOCK), ("*&utm_source=*", BLOCK), ("*/login/*", BLOCK), ("*/casino/*", BLOCK), ("*/porn/*", BLOCK), ("*.exe", BLOCK), ("*.zip", BLOCK)]
_RULE_FIELDS = "rule string, verdict string, rank int, regex string, words array<string>"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _site_rule(rule: str, verdict: str) -> tuple:
    """A host and the beginning of a path, such as ``example.org/en/``; fits subdomains too."""
    host, slash, path = rule.partition("/")
    words = re.findall("[a-z0-9]+", host) + re.findall("(?<=[^A-Za-z0-9])[a-z0-9]+(?=[^A-Za-z0-9])", slash + path)
    return rule, verdict, len(rule), rf"(?s)\A(?:(?!://).)*://(?:[^/?#]*\.)?(?i:{re.escape(host)}){re.escape(slash + path)}", words


def _pattern_rule(pattern: str, verdict: str) -> tuple:
    """Text that the whole URL must equal, in any case of A-Z, with ``*`` for anything."""
    words = re.findall(r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])", pattern.lower())
    return pattern, verdict, 0, "(?si)\\A" + ".*".join(map(re.escape, pattern.split("*"))) + "\\z", words


def _words(url: Column) -> Column:
    """Distinct runs of letters and digits, and an empty one that fetches rules without a word."""
    return F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.lower(url), "[^a-z0-9]+")))


def url_verdicts(pages: DataFrame, site_rules: list[tuple[str, str]], patterns: list[tuple[str, str]] = URL_PATTERNS, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``site_rules`` are pairs such as ``("example.org/en/", "allow")``; the longest that fits decides.
    Otherwise a page is blocked if one of ``patterns`` says so and allowed if none fits; ``pattern``
    names it, and ``rule`` is null. A null URL, or one without ``://``, has an empty host and path
    and is allowed unless a pattern blocks it. Equal URLs are judged once. Columns of these names are
    replaced.
    """
    spark = pages.sparkSession
    kept = pages.drop("host", "path", "rule", "verdict", "pattern")
    rules = spark.createDataFrame([_site_rule(*r) for r in site_rules] + [_pattern_rule(*r) for r in patterns], _RULE_FIELDS)
    urls = kept.select(F.col(url).alias("_url")).where("_url IS NOT NULL").distinct().withColumn("_word", F.explode(_words(F.col("_url"))))

    # File each rule under the rarest of its words.
    listed = rules.withColumn("_word", F.explode(F.when(F.size("words") > 0, F.col("words")).otherwise(F.array(F.lit("")))))
    holders = urls.join(listed.select("_word").distinct(), "_word").groupBy("_word").agg(F.count(F.lit(1)).alias("_urls"))
    rarest = F.min_by("_word", F.struct(F.coalesce("_urls", F.lit(0)), "_word"))
    index = listed.join(holders, "_word", "left").groupBy("rule", "verdict", "rank", "regex").agg(rarest.alias("_word"))

    fitting = urls.join(index, "_word").where(F.expr("_url RLIKE regex"))
    strongest = F.max(F.struct("rank", (F.col("verdict") == ALLOW).alias("_allowed"), "rule", "verdict")).alias("_best")
    judged = fitting.groupBy("_url").agg(strongest)
    site = F.col("_best.rank") > 0
    found = kept.join(judged, kept[url] == judged["_url"], "left").withColumns({
        "host": host_of(F.col(url)),
        "path": path_of(F.col(url)),
        "rule": F.when(site, F.col("_best.rule")),
        "verdict": F.coalesce("_best.verdict", F.lit(ALLOW)),
        "pattern": F.when(~site, F.col("_best.rule")),
    })
    return found.drop("_url", "_best")
