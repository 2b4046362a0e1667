"""Allow and block lists for web pages, matched by hashed host and path expressions.

Every url is expanded into the expressions a rule could be written as: each
suffix of its host at a label border, joined with each prefix of its path that
is as long as some rule's path. Expressions meet rules by an equi-join on a
short hash, the full digest then confirms the match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?`, `#` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def _short_hash(digest: Column) -> Column:
    return F.substring(digest, 1, 8)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               page_id: str = "page_id", url: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every distinct pair of page id and url.

    `rules` holds (host, path, action): a rule fits its host and all subdomains
    when the url's path starts with the rule's path. The longest fitting rule,
    host and path together, gives the verdict; between equally long ones the
    alphabetically first, and `block` before `allow` for the same rule. Without a
    fitting rule `rule` is null and the verdict is `default`. A url that is null
    or has no `://` has an empty host and path, which no rule fits. Repeated rows
    give one result; an empty table gives none. Other columns are not used.
    """
    known = (rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("action"))
             .where("rule_host is not null and rule_path is not null and rule_host != ''")
             .withColumn("rule", F.concat("rule_host", "rule_path"))
             .withColumn("digest", _digest(F.concat_ws("\n", "rule_host", "rule_path"))))
    lengths = sorted(r[0] for r in known.select(F.length("rule_path")).distinct().collect())
    parts = (pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url")).distinct()
             .select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths])
                        if lengths else F.array().cast("array<string>"), lambda p: p.isNotNull())
    expressions = F.flatten(F.transform(suffixes, lambda h: F.transform(
        prefixes, lambda p: _digest(F.concat_ws("\n", h, p)))))
    asked = parts.withColumn("asked", F.explode_outer(expressions)).withColumn("short", _short_hash(F.col("asked")))
    fits = asked.join(known.withColumn("short", _short_hash(F.col("digest"))).drop("rule_host", "rule_path"),
                      "short", "left")
    rank = F.when(F.col("asked") == F.col("digest"),
                  F.struct((-F.length("rule")).alias("longest"), "rule", F.col("action") != "block", "action"))
    return (fits.groupBy("page_id", "url").agg(F.first("host").alias("host"), F.first("path").alias("path"),
                                               F.min(rank).alias("best"))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.action", F.lit(default)).alias("verdict")))
