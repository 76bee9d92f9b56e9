"""URL filters: fixed rules first, and a model of lexical features where none fits.

The model is gradient-boosted trees over what a URL looks like: its length,
depth, digits, entropy, parameters, and how common its host's suffix is and
how often that suffix is blocked. It learns from labelled URLs, for which the
URLs that the rules decide will do.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import Scratch, pages

TRAINING_URLS = 200_000
SUFFIX_SHARE = 1 / 1000  # of the labelled URLs, from which a suffix has statistics of its own
BLOCKED = "blocked"


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, where the path starts as given."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def url_host(url: Column) -> Column:
    """What stands between the first '://' and the next '/', '?' or '#', its ASCII letters in lower case."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to '?' or '#'."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    cases = [F.when((F.concat(F.lit("."), host).endswith(f".{r.host}")) & path.startswith(r.path),
                    F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered]
    return F.coalesce(*cases, F.lit(None))


def suffix(host: Column | str = "host") -> Column:
    return F.substring_index(host, ".", -1)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numbers that describe the look of a URL; all are 0 for an empty one."""
    length, query = F.char_length(url), F.regexp_extract(url, r"\?([^#]*)", 1)
    letters = F.array_distinct(F.split(url, ""))
    count = lambda c: (length - F.char_length(F.replace(url, c, F.lit("")))) / length
    return {
        "length": length,
        "host_length": F.char_length(host),
        "host_labels": F.size(F.split(host, r"\.")),
        "host_hyphens": F.regexp_count(host, F.lit("-")),
        "depth": F.regexp_count(path, F.lit("/[^/]")),
        "digit_ratio": F.coalesce(F.try_divide(F.regexp_count(url, F.lit("[0-9]")), length), F.lit(0)),
        "entropy": F.when(length > 0, F.aggregate(letters, F.lit(0.0), lambda a, c: a + F.when(
            c == "", 0.0).otherwise(-count(c) * F.log2(count(c))))).otherwise(0.0),
        "parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "&"))),
    }


class UrlModel(NamedTuple):
    """Fitted trees (or the only verdict known), and the statistics of common suffixes."""

    trees: GBTClassificationModel | None
    always_blocked: bool
    suffixes: DataFrame

    def features(self, urls: DataFrame) -> DataFrame:
        """Add ``features`` to rows of ``url``, ``host`` and ``path``."""
        known = urls.join(F.broadcast(self.suffixes), suffix() == F.col("suffix"), "left")
        text = F.coalesce("url", F.lit(""))
        columns = [*lexical_features(text, F.col("host"), F.col("path")).values(), F.coalesce("suffix_share", F.lit(0.0)),
                   F.coalesce("suffix_blocked", F.lit(0.5))]
        return known.withColumn("features", array_to_vector(F.array(*[c.cast("double") for c in columns]))).drop(
            *self.suffixes.columns)

    def judge(self, urls: DataFrame) -> DataFrame:
        """Add ``model_blocks``, the model's verdict, to rows of ``url``, ``host`` and ``path``."""
        if self.trees is None:
            return urls.withColumn("model_blocks", F.lit(self.always_blocked))
        return self.trees.transform(self.features(urls)).withColumn("model_blocks", F.col("prediction") == 1.0).drop(
            "features", "rawPrediction", "probability", "prediction")


def fit_url_model(labelled: DataFrame, *, training_urls: int = TRAINING_URLS, trees: int = 10, seed: int = 7) -> UrlModel:
    """Fit on ``url``, ``host``, ``path`` and ``blocked``; repeated URLs count once.

    Suffix statistics come from all labelled URLs; the trees learn from about
    ``training_urls`` of them, chosen by a hash. Both kinds of label weigh the
    same in total, so that a list of mostly blocked URLs does not block the
    unknown. Labels of one kind alone make every verdict that kind, and
    without labels nothing is blocked.
    """
    scratch = Scratch(labelled.sparkSession, "url-model")
    distinct = scratch.land(labelled.select("url", "host", "path", BLOCKED).distinct(), "labelled")
    n, blocked = distinct.agg(F.count("*"), F.count_if(BLOCKED)).first()
    weight = F.when(F.col(BLOCKED), n / (2 * max(blocked, 1))).otherwise(n / (2 * max(n - blocked, 1)))
    common = distinct.groupBy(suffix().alias("suffix")).agg(
        (F.count("*") / max(n, 1)).alias("suffix_share"),
        (F.sum(F.when(F.col(BLOCKED), weight).otherwise(0.0)) / F.sum(weight)).alias("suffix_blocked")).where(
        F.col("suffix_share") >= SUFFIX_SHARE)  # at most 1 / SUFFIX_SHARE rows
    model = UrlModel(None, blocked > 0, scratch.land(common, "suffixes"))
    if blocked in (0, n):
        return model
    chosen = distinct.where(F.pmod(F.xxhash64("url"), F.lit(1 << 30)) < int(min(1.0, training_urls / n) * (1 << 30)))
    rows = scratch.land(model.features(chosen).select("features", F.col(BLOCKED).cast("double").alias("label"),
                                                        weight.alias("weight")), "training")
    return model._replace(trees=GBTClassifier(maxIter=trees, maxDepth=4, weightCol="weight", seed=seed).fit(rows))


def judge_urls(urls: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per row of ``page_id`` and ``url``: ``host``, ``path``, the ``rule`` that fits and the ``verdict``.

    The longest fitting rule decides. Where none fits, ``rule`` is null and
    the model, trained on the URLs with a rule, decides. A null URL, or one
    without '://', has an empty host and path and is judged by the model.
    """
    parts = urls.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = parts.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    labelled = ruled.where("found IS NOT NULL").withColumn(BLOCKED, F.col("found.verdict") == "block")
    judged = fit_url_model(labelled).judge(ruled)
    return judged.select("page_id", "url", "host", "path", "found.rule", F.coalesce(
        "found.verdict", F.when(F.col("model_blocks"), "block").otherwise("allow")).alias("verdict"))


def page_verdicts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return judge_urls(pages(spark, data_dir).select("page_id", "url"))
