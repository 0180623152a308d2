"""Mixing documents so that their domains reach target shares of the tokens.

A classifier trained on labelled documents gives every document a probability
for each domain, not one label.  Nonnegative rates are then fitted so that the
expected tokens of each domain meet the targets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.staging import staged
from pulsekit.llm.words import word_array


def train_domains(labelled: DataFrame, max_rows: int = 10_000, features: int = 1 << 14) -> tuple[PipelineModel, list[str]]:
    """Fit a classifier of ``text`` on (text, domain); return it and the domains.

    It sees ``max_rows`` labelled rows at most, picked by a hash of the text.
    Rows without text or domain are left out.
    """
    usable = labelled.where("text IS NOT NULL AND domain IS NOT NULL").select("text", "domain")
    sample = staged(usable.orderBy(F.xxhash64("text"), "domain").limit(max_rows), "mix-labelled")
    domains = [row["domain"] for row in sample.select("domain").distinct().orderBy("domain").collect()]
    if not domains:
        raise ValueError("no labelled documents to learn the domains from")
    label = F.array_position(F.lit(domains), F.col("domain")) - 1
    words = RegexTokenizer(inputCol="text", outputCol="_words", pattern=r"[\x20\x09-\x0D]+")
    counts = HashingTF(inputCol="_words", outputCol="_counts", numFeatures=features, binary=True)
    model = LogisticRegression(
        featuresCol="_counts", labelCol="_label", probabilityCol="_probability", predictionCol="_prediction",
        rawPredictionCol="_raw", family="multinomial", regParam=0.01, maxIter=30,
    )
    return Pipeline(stages=[words, counts, model]).fit(sample.withColumn("_label", label.cast("double"))), domains


def fit_rates(tokens: DataFrame, targets: np.ndarray, max_steps: int = 50, tolerance: float = 1e-3) -> list[np.ndarray]:
    """Steps of a projected-gradient least-squares fit, to be given to ``rates``.

    ``tokens`` has n_tokens and posterior.  Rates start at one.  Each pass over
    the table sums the expected tokens of each domain, and the second moments
    of the posteriors of documents whose rate is above zero.  The miss against
    ``targets``, scaled by the inverse of these moments, is the next step;
    rates that would fall below zero stop there.  A step that leads away from
    the targets is replaced by one scaled by the moments of all documents,
    which always brings the fit closer.
    """
    size = len(targets)

    def measure(steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            reached, moments = np.zeros(size), np.zeros((size, size))
            for frame in frames:
                if len(frame):
                    posterior = np.stack(frame["posterior"].to_list())
                    weights = frame["n_tokens"].to_numpy(dtype=float)
                    rate = rates(posterior, steps)
                    reached += (weights * rate) @ posterior
                    moments += (posterior * (weights * (rate > 0))[:, None]).T @ posterior
            sums = np.concatenate([reached, moments.ravel()])
            yield pd.DataFrame({"at": np.arange(sums.size), "value": sums})

        parts = tokens.select("n_tokens", "posterior").mapInPandas(add, "at int, value double")
        sums = {row["at"]: row["value"] for row in parts.groupBy("at").agg(F.sum("value").alias("value")).collect()}
        values = np.array([sums.get(i, 0.0) for i in range(size + size * size)])
        return values[:size], values[size:].reshape(size, size)

    steps: list[np.ndarray] = []
    safe_scale = last_miss = None
    for _ in range(max_steps):
        reached, moments = measure(steps)
        miss, scale = targets - reached, np.linalg.pinv(moments)
        if safe_scale is None:
            safe_scale = scale
        if np.abs(miss).max() <= tolerance * targets.sum():
            break
        if last_miss is not None and miss @ safe_scale @ miss >= last_miss @ safe_scale @ last_miss:
            steps[-1], last_miss = safe_scale @ last_miss, None
        else:
            steps.append(scale @ miss)
            last_miss = miss
    return steps


def rates(posterior: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """Each document's rate after the given steps of the fit."""
    rate = np.ones(len(posterior))
    for step in steps:
        rate = np.maximum(0, rate + posterior @ step)
    return rate


def thinned_shares(wanted: np.ndarray, present: np.ndarray, whole: int) -> np.ndarray:
    """Target shares no higher than the present ones; domain ``whole`` gets the rest."""
    shares = np.minimum(wanted, present)
    shares[whole] = 0
    shares[whole] = 1 - shares.sum()
    return shares


def mixing_rates(
    documents: DataFrame, labelled: DataFrame, shares: dict[str, float], whole: str | None = None
) -> DataFrame:
    """Return doc_id, n_tokens, posterior, rate and copies for every document.

    ``labelled`` has text and domain; ``shares`` gives each domain's target
    share of all words (domains it does not name get none).  posterior maps
    domain to probability.  rate is how often the document should be seen on
    average; copies is that rate made whole by a fixed draw per doc_id, so that
    the mix can be written out.

    The mix has as many words as the documents.  With ``whole``, it has as many
    as give that domain's words a rate of about one, and each document most
    likely of that domain has one copy at least.  The other domains are then
    only thinned: a target share above the present one is lowered to it, and
    their documents have one copy at most.  Null and blank texts have no words:
    they get the posterior of an empty text, and weigh nothing in the fit.
    Where nothing is labelled, as in an empty table, every document is seen
    once and has no posterior.
    """
    if labelled.isEmpty():
        return documents.select(
            "doc_id",
            F.size(word_array(F.coalesce("text", F.lit("")))).cast("long").alias("n_tokens"),
            F.lit(None).cast("map<string,double>").alias("posterior"),
            F.lit(1.0).alias("rate"),
            F.lit(1).alias("copies"),
        )
    model, domains = train_domains(labelled)
    unknown = set(shares) - set(domains)
    if unknown:
        raise ValueError(f"no labelled documents for {sorted(unknown)}")
    prepared = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    scored = model.transform(prepared)
    tokens = staged(
        scored.select("doc_id", F.size("_words").cast("long").alias("n_tokens"), vector_to_array("_probability").alias("posterior")),
        "mix-posteriors",
    )
    wanted = np.array([shares.get(domain, 0.0) for domain in domains])
    wanted = wanted / wanted.sum()
    if whole is not None and not shares.get(whole):
        raise ValueError(f"{whole!r} has no target share")
    if whole is None:
        amount = tokens.agg(F.sum("n_tokens")).first()[0] or 0
    else:
        at = domains.index(whole)
        sums = tokens.agg(*(F.sum(F.col("n_tokens") * F.get("posterior", F.lit(i))) for i in range(len(domains)))).first()
        present = np.array([value or 0.0 for value in sums])
        if present.any():
            wanted = thinned_shares(wanted, present / present.sum(), at)
        amount = present[at] / wanted[at]
    steps = fit_rates(tokens, wanted * amount) if amount else []

    rate = F.lit(1.0)
    moved = F.aggregate(
        F.lit([list(map(float, step)) for step in steps]) if steps else F.array().cast("array<array<double>>"),
        rate,
        lambda now, step: F.greatest(
            F.lit(0.0),
            now + F.aggregate(F.zip_with("posterior", step, lambda p, s: p * s), F.lit(0.0), lambda total, x: total + x),
        ),
    )
    draw = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    copies = F.floor(F.col("rate") + draw).cast("int")
    if whole is not None:
        likely = F.get("posterior", F.lit(at)) == F.array_max("posterior")
        copies = F.when(likely, F.greatest(copies, F.lit(1))).otherwise(F.least(copies, F.lit(1)))
    return tokens.withColumn("rate", moved).select(
        "doc_id",
        "n_tokens",
        F.map_from_arrays(F.lit(domains), "posterior").alias("posterior"),
        "rate",
        copies.alias("copies"),
    )
