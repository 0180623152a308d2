"""Judging URLs by rules, and by boosted trees on how they are written.

Rules for hosts and paths decide first; the trees, trained on labelled URLs,
decide about the rest.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.staging import staged
from pulsekit.llm.words import let

FEATURES = [
    "url_length", "host_length", "path_depth", "subdomains", "digit_ratio", "hyphens", "entropy", "parameters",
    "suffix_rate", "suffix_weight",
]


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host with its subdomains and paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Add host (A-Z lower-cased) and path; both are empty without a ``://``."""
    at = F.instr("url", "://")
    rest = F.when(at > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), ascii_uppercase, ascii_lowercase)
    return urls.withColumns({
        "host": F.coalesce(host, F.lit("")),
        "path": F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit("")),
    })


def _entropy(text: Column) -> Column:
    """Bits per character."""
    def of(chars: Column) -> Column:
        size = F.size(chars).cast("double")
        share = lambda c: F.size(F.filter(chars, lambda x: x == c)) / size
        return F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))

    return F.when(F.char_length(text) > 0, let(F.split(text, ""), of)).otherwise(0.0)


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the features that the URL alone gives; null URLs count as empty."""
    url = F.coalesce("url", F.lit(""))
    without = lambda text, chars: F.char_length(text) - F.char_length(F.translate(text, chars, ""))
    length = F.char_length(url)
    return with_host_and_path(urls).withColumns({
        "url_length": length.cast("double"),
        "host_length": F.char_length("host").cast("double"),
        "path_depth": without(F.col("path"), "/").cast("double"),
        "subdomains": without(F.col("host"), ".").cast("double"),
        "digit_ratio": without(url, "0123456789") / F.greatest(length, F.lit(1)),
        "hyphens": without(F.col("host"), "-").cast("double"),
        "entropy": _entropy(F.col("host")),
        "parameters": F.when(F.contains(url, F.lit("?")), without(F.regexp_extract(url, r"\?([^#]*)", 1), "&") + 1).otherwise(0).cast("double"),
        "suffix": F.substring_index("host", ".", -1),
    })


@dataclass
class UrlJudge:
    """Trained trees with the suffix statistics they rely on."""

    model: PipelineModel
    suffixes: DataFrame
    rate: float

    def score(self, urls: DataFrame) -> DataFrame:
        """Add the judge's verdict for every URL as ``judged``."""
        rated = _with_suffixes(lexical_features(urls), self.suffixes, self.rate)
        verdict = F.when(F.col("_prediction") == 1, "block").otherwise("allow")
        return self.model.transform(rated).select(*urls.columns, "host", "path", verdict.alias("judged"))


def _with_suffixes(urls: DataFrame, suffixes: DataFrame, rate: float) -> DataFrame:
    return urls.join(F.broadcast(suffixes), "suffix", "left").fillna({"suffix_rate": rate, "suffix_weight": 0.0})


def train_judge(labelled: DataFrame, max_rows: int = 20_000, trees: int = 15, depth: int = 4) -> UrlJudge | None:
    """Fit the trees on (url, blocked), with ``max_rows`` rows at most; None without any.

    The rows are picked by a hash of the URL.  Suffix statistics (share blocked,
    drawn to the overall share where a suffix is rare, and log count) come
    from the same rows, so their table is no longer than that.
    """
    usable = labelled.where("url IS NOT NULL AND blocked IS NOT NULL").select("url", F.col("blocked").cast("double").alias("blocked"))
    sample = staged(lexical_features(usable.orderBy(F.xxhash64("url"), "url").limit(max_rows)), "url-labelled")
    rate = sample.agg(F.avg("blocked")).first()[0]
    if rate is None:
        return None
    suffixes = staged(
        sample.groupBy("suffix").agg(
            ((F.sum("blocked") + 10 * rate) / (F.count(F.lit(1)) + 10)).alias("suffix_rate"),
            F.log1p(F.count(F.lit(1))).alias("suffix_weight"),
        ),
        "url-suffixes",
    )
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="_features"),
        GBTClassifier(
            featuresCol="_features", labelCol="blocked", predictionCol="_prediction", maxIter=trees, maxDepth=depth, seed=5,
        ),
    ]
    rows = _with_suffixes(sample, suffixes, rate).select("blocked", *FEATURES).coalesce(4)
    return UrlJudge(Pipeline(stages=stages).fit(rows), suffixes, rate)


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """Return page_id, host, path, rule and verdict for every page.

    Of the rules that fit, the longest decides and is named; without one, rule
    is null and the trained judge decides.  Null URLs are judged as empty ones.
    Where nothing is labelled, pages without a rule are allowed.
    """
    judge, urls = train_judge(labelled), pages.select("page_id", "url")
    judged = judge.score(urls) if judge else with_host_and_path(urls).withColumn("judged", F.lit("allow"))
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host))) & F.startswith("path", F.lit(r.path))
        rule, verdict = F.when(fits, r.name).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, "judged").alias("verdict"))
