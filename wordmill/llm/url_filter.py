"""Judge URLs by host and path rules.

A URL is expanded into the host suffixes and path starts that a rule could
name.  Each expression joins the rules on a short hash prefix; full digests
confirm the match, and the longest rule wins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

PREFIX = 8  # hexadecimal digits of a digest that the join compares

# (verdict, host, start of path)
DEFAULT_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, in lower case; empty if there is none."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """From the host's end to ``?`` or ``#``; empty if the URL has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rules_table(spark: SparkSession, rules=DEFAULT_RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "verdict string, host string, path string")


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` appended.

    ``rules`` has ``verdict``, ``host`` and ``path``.  A rule fits its host
    and all subdomains where the URL's path starts with the rule's.  The
    longest fitting rule decides; of equal rules ``block`` wins.  Without one,
    ``rule`` is null and the verdict is ``otherwise``.  Null URLs and those
    without ``://`` have an empty host and path, which no rule fits.  Columns
    of these names in ``pages`` are replaced; repeated rows stay.
    """
    added = ("host", "path", "rule", "verdict")
    kept = [F.col(c) for c in pages.columns if c.lower() not in added]
    urls = pages.select(*kept, url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))

    expression = F.concat_ws("", "host", "path")
    listed = rules.where("host != '' and path is not null").select(
        lower_ascii(F.col("host")).alias("host"), "path", "verdict")
    named = listed.select(
        expression.alias("rule"), "verdict", F.sha2(expression, 256).alias("digest"),
        F.substring(F.sha2(expression, 256), 1, PREFIX).alias("prefix"))
    # Only expressions of the shapes that rules have can match: how many
    # labels a host has, and how long a path is.
    shapes = listed.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).distinct().collect()

    def expanded(labels: int, length: int) -> Column:
        suffix = F.substring_index("host", ".", -labels)
        fits = (F.size(F.split("host", r"\.", labels)) >= labels) & (F.length("path") >= length)
        return F.when(fits, F.concat(suffix, F.substring("path", 1, length)))

    shaped = [expanded(*shape) for shape in shapes] or [F.lit(None).cast("string")]
    distinct = urls.where("host != ''").select("host", "path").distinct()
    expressions = distinct.select("host", "path", F.explode(F.array_compact(F.array(*shaped))).alias("expression"))
    digest = F.sha2("expression", 256)
    hits = (
        expressions.withColumn("full", digest).withColumn("prefix", F.substring("full", 1, PREFIX))
        .join(named, "prefix").where(F.col("full") == F.col("digest"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("n"), (F.col("verdict") == "block").alias("b"), "rule", "verdict")).alias("best"))
        .select(F.col("host").alias("_host"), F.col("path").alias("_path"), "best")
    )
    same = reduce(Column.__and__, [F.col("host") == F.col("_host"), F.col("path") == F.col("_path")])
    return urls.join(hits, same, "left").select(
        *[urls[c] for c in urls.columns], F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
