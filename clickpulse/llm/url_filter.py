"""URL filtering by rules and, where none fits, by a classifier of URL text."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 16
# Labelled URLs that the classifier is trained on, at most.
LABELLED_ROWS = 5_000


@dataclass(frozen=True)
class Rule:
    """``place`` is a host and the start of a path, as in ``example.org/en/``."""

    verdict: str
    place: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, start = self.place.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matched_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits as a struct of ``place`` and ``verdict``, or null."""
    ordered = sorted(rules, key=lambda r: len(r.place))
    none = F.lit(None).cast("struct<place:string,verdict:string>")
    return reduce(lambda rest, r: F.when(r.fits(host, path), F.struct(
        F.lit(r.place).alias("place"), F.lit(r.verdict).alias("verdict"))).otherwise(rest), ordered, none)


def _grams(text: Column, mark: str) -> Column:
    """All character n-grams of the text between two bars, marked with their part of the URL."""
    text = F.concat(F.lit("|"), text, F.lit("|"))
    return F.flatten(F.array(*(
        F.when(F.length(text) >= n, F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))),
            lambda i, n=n: F.concat(F.lit(mark), F.substr(text, i, F.lit(n))))).otherwise(F.array().cast("array<string>"))
        for n in GRAM_SIZES)))


def with_grams(urls: DataFrame, host: Column, path: Column) -> DataFrame:
    return urls.withColumn("grams", F.concat(_grams(host, "h"), _grams(path, "p")))


def train_classifier(labelled: DataFrame, labelled_rows: int = LABELLED_ROWS):
    """Fit logistic regression on hashed character n-grams.

    ``labelled`` has ``url`` and ``blocked`` (0 or 1); rows with a null are left
    out, and of the rest the ``labelled_rows`` first in hashed order are used.  Returns a
    model for ``with_grams``, or None where the labels don't have both values.
    """
    rows = labelled.where("url is not null and blocked is not null").select(
        "url", F.col("blocked").cast("double").alias("blocked")).orderBy(F.xxhash64("url"), "url", "blocked").limit(labelled_rows)
    if rows.select("blocked").distinct().count() < 2:
        return None
    counted = HashingTF(inputCol="grams", outputCol="features", numFeatures=BUCKETS, binary=True)
    fitted = LogisticRegression(featuresCol="features", labelCol="blocked", predictionCol="prediction", regParam=0.01, maxIter=50)
    return Pipeline(stages=[counted, fitted]).fit(with_grams(rows, host_of(F.col("url")), path_of(F.col("url"))))


def judge_urls(pages: DataFrame, rules: list[Rule], labelled: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every URL: ``page_id, host, path, rule, verdict``.

    The longest rule that fits decides; ``rule`` is its place.  Elsewhere the
    classifier trained on ``labelled`` decides, and without usable labels the
    URL is allowed.  A null URL, or one without ``://``, has an empty host and
    path and is judged like any other.  Every row gets a verdict of its own.
    """
    urls = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    urls = urls.withColumn("matched", matched_rule(rules, F.col("host"), F.col("path")))
    model = train_classifier(labelled)
    guess = F.lit("allow")
    if model is not None:
        urls = model.transform(with_grams(urls, F.col("host"), F.col("path")))
        guess = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return urls.select("page_id", "host", "path", F.col("matched.place").alias("rule"), F.coalesce("matched.verdict", guess).alias("verdict"))
