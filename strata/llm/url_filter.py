"""Judge URLs by a list of host and path rules.

A rule is a host and a path that starts and ends with a slash, such as ``example.com/en/``; it fits the host, its
subdomains and every path below.  Each URL is expanded into the host suffixes and path prefixes that a rule could have,
and these expressions are joined to the rules on the first four bytes of their SHA-256 digests.  Equal digests confirm
a match, and the longest matching rule decides.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import with_new

RULES = [  # verdict, host, path
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(list(rules), "verdict string, host string, path string")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host after ``://`` and the path up to a query or fragment; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*+", 0)
    path = F.regexp_extract(rest, "^[^/?#]*+([^?#]*+)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def _joined(parts: Column, start: Column, count: Column, by: str) -> Column:
    return F.array_join(F.slice(parts, start, count), by)


def expressions(host: Column, path: Column, labels: int, depth: int) -> tuple[Column, Column]:
    """The suffixes of a host with at most ``labels`` labels, and a path's prefixes of at most ``depth`` folders."""
    names, folders = F.split(host, r"\."), F.split(path, "/")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))),
                           lambda n: _joined(names, F.size(names) - n + 1, n, "."))
    some = F.size(folders) > 1
    prefixes = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(F.size(folders) - 1, F.lit(depth + 1)))),
                           lambda n: F.concat(_joined(folders, F.lit(1), n, "/"), F.lit("/")))
    return suffixes, F.when(some, prefixes)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """The pages with ``host``, ``path``, the deciding ``rule`` (null: none) and its ``verdict``, else ``default``.

    Of several matching rules the longest decides, then the one with the longer host; of equal rules with different
    verdicts, ``block`` does.  A null URL, or one without ``://``, has an empty host and path and matches no rule.
    Input columns named like the new ones are replaced.
    """
    host, path = host_and_path(F.col(url_col))
    pages = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    expression = F.concat("host", "path")
    rules = rules.where("host IS NOT NULL AND path LIKE '/%' AND path LIKE '%/'").select(
        "verdict", expression.alias("rule"), F.length("host").alias("host_length"), F.sha2(expression, 256).alias("digest"),
        F.size(F.split("host", r"\.")).alias("labels"), (F.size(F.split("path", "/")) - 2).alias("depth"))
    most = rules.agg(F.max("labels"), F.max("depth")).first()  # longer expressions can match nothing
    suffixes, prefixes = expressions(F.col("host"), F.col("path"), most[0] or 1, most[1] or 0)
    places = pages.select("host", "path").distinct()
    looked_up = (
        places.select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
        .select("host", "path", "suffix", F.explode("prefixes").alias("prefix"))
        .select("host", "path", F.concat("suffix", "prefix").alias("expression"))
        .withColumn("url_digest", F.sha2("expression", 256)).withColumn("short", F.substring("url_digest", 1, 8))
    )
    rules = rules.withColumn("short", F.substring("digest", 1, 8))
    found = looked_up.join(rules, "short").where("url_digest = digest").groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule"), "host_length", F.col("verdict") == "block", "rule", "verdict")).alias("best"))
    judged = pages.join(found, ["host", "path"], "left")
    return with_new(judged, "row", host=F.col("host"), path=F.col("path"), rule=F.col("best.rule"),
                    verdict=F.coalesce("best.verdict", F.lit(default)))
