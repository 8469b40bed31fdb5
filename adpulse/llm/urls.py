"""Allow and block rules for URLs, looked up by hashed host and path expressions.

A URL is expanded into every pair of a host suffix and a path prefix that a rule
could name.  The expressions meet the rules in an equi-join on a short hash
prefix; the full digest then confirms a match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.rows import without

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hex digits of the SHA-256 digest that the join compares.
SHORT = 8


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _prefixes(path: Column, most: Column) -> Column:
    """The prefixes of a path that end in a slash, up to ``most`` slashes."""
    parts = F.split(path, "/")
    slashes = F.least(F.size(parts) - 1, most)
    return F.when(
        path.startswith("/") & (slashes > 0),
        F.transform(F.sequence(F.lit(1), slashes), lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))),
    ).otherwise(F.array().cast("array<string>"))


def _suffixes(host: Column, most: Column) -> Column:
    """The host and its parent domains that have up to ``most`` labels."""
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), most)), lambda n: F.array_join(F.slice(labels, -n, n), ".")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` to ``pages``.

    ``rules`` has columns host, path and verdict; its paths start and end with a
    slash.  A rule fits its host and all subdomains when the URL's path starts
    with the rule's.  The longest host-and-path wins; of a rule listed with two
    verdicts, ``block`` wins.  URLs without a rule, null ones included, get
    ``default``.  A URL is expanded only as deep as the deepest rule goes, which
    loses no match.  Input columns with the four names are replaced.
    """
    expression = F.concat("host", "path")
    rules = (
        rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
    )
    depth = rules.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")) - 1)).first()
    labels, slashes = (F.lit(n or 0) for n in depth)
    named = rules.select(
        expression.alias("rule"), "verdict", F.sha2(expression, 256).alias("digest")
    ).withColumn("short", F.substring("digest", 1, SHORT))

    pages = without(pages, "host", "path", "rule", "verdict")
    urls = pages.where(F.col(url).isNotNull()).select(F.col(url).alias("judged")).distinct()
    found = (
        urls.select(
            "judged",
            F.explode(_suffixes(url_host(F.col("judged")), labels)).alias("host"),
            _prefixes(url_path(F.col("judged")), slashes).alias("paths"),
        )
        .select("judged", "host", F.explode("paths").alias("path"))
        .select("judged", F.sha2(expression, 256).alias("full"))
        .withColumn("short", F.substring("full", 1, SHORT))
        .join(named, "short")
        .where("full = digest")
        .groupBy("judged")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
    )
    return pages.join(found, F.col(url) == F.col("judged"), "left").select(
        *[pages[f"`{c}`"] for c in pages.columns],
        url_host(F.col(url)).alias("host"),
        url_path(F.col(url)).alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
