"""URL rules behind a blocked Bloom filter, in DataFrame operations only.

A rule names a host and the beginning of a path; it fits that host, its subdomains
and every path that starts so, and the longest rule that fits decides. A URL can
therefore only be met by a pair of one of its host's endings and one of its path's
beginnings, of the lengths that occur in the rules.

The rules' pairs are hashed into a blocked Bloom filter; ``blocks`` bounds its size
however long the list of rules is. Each URL tests its pairs there; those that pass are
joined with the rules on their exact text, which removes the filter's false positives.

Defined results: a URL that is NULL or has no ``://`` has an empty host and path
and fits no rule. Of equal rules ``allow`` wins over ``block``; rules with a NULL
host or path are ignored. Without a fitting rule a URL gets the default verdict.
Repeated rows each keep their result; other columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.bloom import may_be_in

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL, both empty where there is no ``://``."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    return F.translate(part(1), UPPER, LOWER), part(2)


def judge_urls(urls: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = "allow", blocks: int = 4096) -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` (host and path as one text, else NULL) and ``verdict``.

    ``rules`` has the columns host, path and verdict (allow or block).
    """
    rules = (rules.where("host is not null and path is not null").groupBy("host", "path")
             .agg(F.min("verdict").alias("verdict")))
    lengths = rules.agg(F.collect_set(F.length("path")))  # bounded by the longest path
    host, path = split_url(F.col(url))
    parsed = urls.select(key, host.alias("host"), path.alias("path"))

    labels = F.split("host", r"\.")
    pairs = (parsed.groupBy("host", "path").agg(F.lit(1).alias("one"))
             .withColumn("endings", F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
                 F.slice(labels, i, F.size(labels)), ".")))
             .select("host", "path", "endings", F.explode(lengths.scalar()).alias("length"))
             .where(F.col("length") <= F.length("path"))
             .select("host", "path", F.explode("endings").alias("rule_host"),
                     F.substring("path", F.lit(1), F.col("length")).alias("rule_path")))
    possible = pairs.where(may_be_in(["rule_host", "rule_path"], rules, ["host", "path"], blocks))
    exact = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    rule = F.concat("rule_host", "rule_path")
    found = (possible.join(exact, ["rule_host", "rule_path"])
             .groupBy("host", "path")
             .agg(F.max(F.struct(F.length(rule).alias("length"), rule.alias("rule"), "verdict")).alias("best")))
    return (parsed.join(found, ["host", "path"], "left")
            .select(key, "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
