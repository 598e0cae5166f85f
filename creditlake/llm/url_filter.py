"""URL filter: host and path rules, and a learnt verdict for the URLs that no rule fits.

The learnt part is a logistic regression on hashed character n-grams of host and path,
fitted on a small table of labelled URLs. Everything runs as DataFrame expressions and
Spark ML transformers inside the JVM.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_FEATURES = 1 << 14
NGRAM_SIZES = (3, 4, 5)
MAX_LABELLED = 4000


@dataclass(frozen=True)
class UrlRule:
    """A host with all its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first "://" up to "/", "?", "#" or the end, A-Z lower-cased; else ''."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to "?", "#" or the end; '' without "://"."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null. Ties go to the longer host."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        chosen = F.when(fits, value).otherwise(chosen)
    return chosen


def _ngrams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, told apart by a prefix and with marked ends."""
    parts = []
    for mark, text in (("h", host), ("p", path)):
        padded = F.concat(F.lit("^"), text, F.lit("$"))
        for n in NGRAM_SIZES:
            starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - n + 1, F.lit(1)))
            parts.append(F.transform(starts, partial(_gram, mark, padded, n)))
    return F.concat(*parts)


def _gram(mark: str, text: Column, n: int, start: Column) -> Column:
    return F.concat(F.lit(mark), F.substr(text, start, F.lit(n)))


def _features(urls: DataFrame) -> DataFrame:
    hashing = HashingTF(numFeatures=N_FEATURES, binary=True, inputCol="_ngrams", outputCol="_features")
    return hashing.transform(urls.withColumn("_ngrams", _ngrams(F.col("_host"), F.col("_path"))))


def fit_url_model(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> LogisticRegressionModel | None:
    """Fit P(blocked) on labelled(url, blocked 0/1); at most max_labelled URLs, chosen by hash.

    Returns None if no URL is labelled. Null urls and labels take no part.
    """
    rows = (
        labelled.where("url is not null and blocked is not null")
        .select(url_host(F.col("url")).alias("_host"), url_path(F.col("url")).alias("_path"), F.col("blocked").cast("double").alias("label"))
        .distinct()
        .orderBy(F.xxhash64("_host", "_path"), "_host", "_path", "label")
        .limit(max_labelled)
    )
    train = _features(rows).select("label", "_features").cache()
    try:
        if train.isEmpty():
            return None
        return LogisticRegression(featuresCol="_features", regParam=1e-3, maxIter=40).fit(train)
    finally:
        train.unpersist()


def judge_urls(
    pages: DataFrame, rules: list[UrlRule], model: LogisticRegressionModel | None, keep: tuple[str, ...] = ("page_id",)
) -> DataFrame:
    """Verdict for each row's url: the longest fitting rule's, else the model's.

    Returns the `keep` columns, then host, path, rule (null if none fits), verdict ('allow' or
    'block') and p_block (the model's probability). Rows are never dropped: a null url or one
    without "://" has an empty host and path and is judged by the model on those; without a
    model p_block is null and the verdict 'allow'. Other columns of pages are ignored.
    """
    parts = pages.select(*(F.col(c) for c in keep), url_host(F.col("url")).alias("_host"), url_path(F.col("url")).alias("_path"))
    parts = parts.withColumns({"_host": F.coalesce("_host", F.lit("")), "_path": F.coalesce("_path", F.lit(""))})
    if model is None:
        scored = parts.withColumn("_p", F.lit(None).cast("double"))
    else:
        model.setProbabilityCol("_probability").setPredictionCol("").setRawPredictionCol("")
        scored = model.transform(_features(parts)).withColumn("_p", vector_to_array("_probability")[1])
    match = matching_rule(F.col("_host"), F.col("_path"), rules)
    learnt = F.when(F.col("_p") >= 0.5, "block").otherwise("allow")
    return scored.withColumn("_match", match).select(
        *keep,
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        F.col("_match.rule").alias("rule"),
        F.coalesce("_match.verdict", learnt).alias("verdict"),
        F.col("_p").alias("p_block"),
    )


def labelled_by_rules(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """The URLs that rules decide, as (url, blocked): a labelled table made of past decisions."""
    verdict = matching_rule(url_host(F.col("url")), url_path(F.col("url")), rules)["verdict"]
    return pages.select("url", (verdict == "block").cast("int").alias("blocked")).where("blocked is not null")
