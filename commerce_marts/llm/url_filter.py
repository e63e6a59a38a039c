"""Decide by its URL whether a page is fetched or left out.

Rules for hosts and paths come first. A rule holds for its host and all
subdomains when the URL's path starts with the rule's path, and of several
that hold the longest decides. All other URLs go to a logistic regression on
hashed character n-grams of host and path. It is trained from a small table
of labelled URLs (``url_examples.csv`` or one's own).

Only column functions and Spark's own learning library are used. A URL that
is null or has no ``://`` has an empty host and path.
"""

from __future__ import annotations

import csv
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.session import without_summary

GRAMS = (3, 4, 5)
BUCKETS = 1 << 14
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path


def host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, with A to Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _CAPITALS, _CAPITALS.lower())


def path(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def longest_rule(rules: Sequence[Rule]) -> Column:
    """(rule, verdict) of the longest rule that holds for the columns host and path, or null.

    Each rule becomes one branch of an expression, so this is meant for hundreds of rules, not for a list of all hosts.
    """
    branches = F
    for rule in sorted(rules, key=lambda r: (len(str(r)), len(r.host)), reverse=True):
        same_site = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        decision = F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        branches = branches.when(same_site & F.col("path").startswith(rule.path), decision)
    return F.lit(None).cast("struct<rule:string,verdict:string>") if branches is F else branches


def _with_grams(urls: DataFrame) -> DataFrame:
    """Adds ``grams`` to rows with host and path; all digits count as one, and the ends are marked."""
    text = F.concat(F.lit("^"), F.regexp_replace(F.concat("host", F.lit(" "), "path"), r"\d+", "0"), F.lit("$"))

    def grams(n: int) -> Column:
        # Reading characters from an array keeps the work in proportion to the URL's length.
        starts = F.sequence(F.lit(0), F.greatest(F.size("_chars") - n, F.lit(0)))
        return F.transform(starts, lambda i: F.concat_ws("", *(F.get("_chars", i + j) for j in range(n))))

    return urls.withColumn("_chars", F.split(text, "")).withColumn("grams", F.concat(*map(grams, GRAMS))).drop("_chars")


def read_examples(spark: SparkSession, file: str = os.path.join(os.path.dirname(__file__), "url_examples.csv")) -> DataFrame:
    """(url, label) rows of a small CSV file; labels are allow and block."""
    with open(file, newline="", encoding="utf-8") as lines:
        return spark.createDataFrame([(r["url"], r["label"]) for r in csv.DictReader(lines)], "url string, label string")


def learn(examples: DataFrame) -> LogisticRegressionModel:
    """Train on labelled URLs (url, label)."""
    urls = examples.select(host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), (F.col("label") == "block").cast("double").alias("label"))
    features = _hashing().transform(_with_grams(urls)).select("label", "features").cache()
    model = LogisticRegression(regParam=0.02, maxIter=60, standardization=False).fit(features)
    features.unpersist()
    return without_summary(examples.sparkSession, model)


def _hashing() -> HashingTF:
    return HashingTF(numFeatures=BUCKETS, binary=True, inputCol="grams", outputCol="features")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], model: LogisticRegressionModel) -> DataFrame:
    """(page_id, host, path, rule, verdict, block_probability) for every row of ``pages`` (page_id, url)."""
    urls = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    scored = model.transform(_hashing().transform(_with_grams(urls)))
    block = vector_to_array("probability")[1]
    decided = scored.withColumn("decision", longest_rule(rules))
    return decided.select(
        "page_id", "host", "path", "decision.rule",
        F.coalesce("decision.verdict", F.when(block >= 0.5, "block").otherwise("allow")).alias("verdict"),
        block.alias("block_probability"),
    )
