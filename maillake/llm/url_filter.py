"""URL filtering: listed rules first, then gradient-boosted trees on the shape of the URL.

The trees learn from the URLs that the rules decide and judge the rest by length, depth, digits,
entropy, parameters and how often URLs with the same host suffix or first folder were blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maillake.llm.shared import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """A verdict on a host with all its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


SHAPE = ["url_length", "host_length", "host_labels", "depth", "digit_ratio", "hyphens",
         "entropy", "parameters", "host_suffix_blocked", "folder_blocked"]


def url_parts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` (null: empty), ``host`` and ``path``."""
    url = F.coalesce("url", F.lit(""))
    rest = F.when(F.locate("://", url) > 0, F.substr(url, F.locate("://", url) + 3)).otherwise("")
    return pages.select(
        "page_id", url.alias("url"),
        F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER).alias("host"),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"))


def matching_rule(rules: Sequence[UrlRule]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits ``host`` and ``path``, or null."""
    longest = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    fits = [F.when(((F.col("host") == r.host) | F.endswith(F.col("host"), F.lit(f".{r.host}")))
                   & F.startswith(F.col("path"), F.lit(r.path)),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in longest]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _entropy(text: Column) -> Column:
    chars = F.array_distinct(F.split(text, ""))

    def part(c: Column) -> Column:
        p = (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / F.length(text)
        return F.when(p > 0, -p * F.log2(p)).otherwise(0.0)

    return F.aggregate(F.transform(chars, part), F.lit(0.0), lambda a, b: a + b)


def url_shape(urls: DataFrame) -> DataFrame:
    """The measures of a URL, with its host suffix and first folder."""
    length = F.length("url")
    return urls.select(
        "*", length.alias("url_length"), F.length("host").alias("host_length"),
        F.size(F.split("host", r"\.")).alias("host_labels"),
        F.size(F.filter(F.split("path", "/"), lambda p: p != "")).alias("depth"),
        (1 - F.length(F.translate("url", "0123456789", "")) / F.greatest(length, F.lit(1))).alias("digit_ratio"),
        (length - F.length(F.translate("url", "-", ""))).alias("hyphens"),
        F.when(length > 0, _entropy(F.col("url"))).otherwise(0.0).alias("entropy"),
        (length - F.length(F.translate("url", "&=", ""))).alias("parameters"),
        F.substring_index("host", ".", -1).alias("suffix"),
        F.get(F.split("path", "/"), F.lit(1)).alias("folder"))


def _blocked_share(listed: DataFrame, column: str) -> DataFrame:
    """How often listed URLs with this value were blocked, shrunk towards one half."""
    share = (F.sum("label") + 1) / (F.count("*") + 2)
    counted = listed.filter(F.col(column).isNotNull()).groupBy(column).agg(share.alias(f"{column}_share"))
    return materialize(counted, f"blocked-{column}")


def filter_urls(pages: DataFrame, rules: Sequence[UrlRule], max_training: int = 20_000,
                trees: int = 10) -> DataFrame:
    """Host, path, rule and verdict of every page.

    The shares of blocked URLs per host suffix and first folder cover all URLs that a rule decides;
    unlisted values count as one half. The trees are trained on at most ``max_training`` different ones
    of them, half of each verdict, taken in hash order. If the rules decide no URL, or all of them alike,
    other URLs are allowed. URLs without "://", and null ones, have an empty host and path; repeated rows
    are judged each.
    """
    decided = url_parts(pages).withColumn("listed", matching_rule(rules))
    label = (F.col("listed.verdict") == "block").cast("double")
    listed = decided.filter("listed is not null").withColumn("label", label)
    different = listed.dropDuplicates(["url"])
    seen = materialize(reduce(DataFrame.unionByName, [
        different.filter(F.col("label") == verdict).orderBy(F.xxhash64("url"), "url").limit(max_training // 2)
        for verdict in (0, 1)]), "training-urls")
    result = ["page_id", "host", "path", F.col("listed.rule").alias("rule")]
    if seen.select("label").distinct().count() < 2:
        return decided.select(*result, F.coalesce("listed.verdict", F.lit("allow")).alias("verdict"))
    shares = [(c, _blocked_share(url_shape(listed), c)) for c in ("suffix", "folder")]

    def features(urls: DataFrame) -> DataFrame:
        for column, share in shares:
            urls = urls.join(share, column, "left")
        urls = urls.select("*", F.coalesce("suffix_share", F.lit(.5)).alias("host_suffix_blocked"),
                           F.coalesce("folder_share", F.lit(.5)).alias("folder_blocked"))
        return VectorAssembler(inputCols=SHAPE, outputCol="features").transform(urls)

    training = materialize(features(url_shape(seen)).select("features", "label"), "url-features")
    model = GBTClassifier(maxIter=trees, maxDepth=3, seed=7).fit(training)
    scored = model.transform(features(url_shape(decided)))
    learned = F.when(vector_to_array("probability")[1] >= 0.5, "block").otherwise("allow")
    return scored.select(*result, F.coalesce("listed.verdict", learned).alias("verdict"))
