"""Near-duplicate texts by an inverted join over MinHash signature coordinates.

Documents are posted under each (coordinate, value) of their signature.  Every
list of texts is first compared with its most central one, which joins nearly
all copies of a text at once.  What a list still holds in separate components
is then compared across components, but only where two texts share one of
their rarest shingles.  Links are confirmed on full shingle sets and closed
into components.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.llm.components import connected_components
from pulsekit.llm.staging import broadcast_if_small, staged
from pulsekit.llm.words import run_hashes

FEATURES = "doc_id long, n_shingles long, set_id binary, signature array<long>"


@dataclass(frozen=True)
class NearCopies:
    """What counts as a near copy, and how candidates are found.

    ``shingle_words`` words make a shingle; texts are linked from
    ``percent`` shared shingles of all theirs.  A signature has
    ``coordinates`` values, each a hash of ``minima`` minima, so that
    unrelated texts rarely share one.  Pairs that agree on ``matches`` or more
    are compared.  With the defaults a pair at exactly 80 percent agrees on
    0.41 of 36 coordinates on average and is missed about twice in a million.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 36
    minima: int = 4
    matches: int = 3


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles, A-Z lower-cased.

    A text of fewer words has its whole sequence as one shingle.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    return np.unique(run_hashes(words, min(width, len(words)))) if words else np.empty(0, dtype=np.uint64)


class Signer:
    """Signatures of shingle sets."""

    def __init__(self, rule: NearCopies) -> None:
        draw = np.random.default_rng(11).integers(0, 1 << 63, size=(2, rule.coordinates * rule.minima), dtype=np.uint64)
        self.factors, self.shifts = draw[0] * np.uint64(2) + np.uint64(1), draw[1]
        self.shape = (rule.coordinates, rule.minima)
        self.weights = np.random.default_rng(12).integers(0, 1 << 63, size=rule.minima, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(self, shingles: np.ndarray, block: int = 2048) -> np.ndarray:
        least = np.full(len(self.factors), np.iinfo(np.uint64).max, dtype=np.uint64)
        for at in range(0, len(shingles), block):
            mixed = shingles[at : at + block, None] * self.factors
            mixed += self.shifts
            np.minimum(least, mixed.min(axis=0), out=least)
        return ((least.reshape(self.shape) >> np.uint64(7)) * self.weights).sum(axis=1, dtype=np.uint64).view(np.int64)


def _features(documents: DataFrame, rule: NearCopies) -> DataFrame:
    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        signer = Signer(rule)
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                shingles = shingle_set(text, rule.shingle_words)
                if len(shingles):
                    rows.append((doc_id, len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), signer.sign(shingles)))
                else:
                    rows.append((doc_id, 0, None, None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_id", "signature"])

    return staged(documents.select("doc_id", "text").mapInPandas(measure, FEATURES), "near-features")


def _postings(texts: DataFrame, rule: NearCopies) -> DataFrame:
    """(value, doc, center) for the values that several texts share.

    Texts that agree on ``matches`` values share one at least outside the
    ``matches - 1`` longest lists of each, so a text leaves those lists out.
    A list's center is the text whose own lists are longest together: the
    original of a group of edited copies shares most values with the others.
    """
    posted = texts.select(F.col("doc_id").alias("doc"), F.posexplode("signature").alias("_at", "_value")).select(
        "doc", F.xxhash64("_at", "_value").alias("value")
    )
    lists = posted.groupBy("value").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    of_doc = Window.partitionBy("doc")
    listed = posted.join(lists, "value").select(
        "doc",
        "value",
        F.row_number().over(of_doc.orderBy(F.desc("size"), F.desc("value"))).alias("_rank"),
        F.sum("size").over(of_doc).alias("_weight"),
    )
    kept = staged(listed.where(F.col("_rank") >= rule.matches), "near-listed")
    centers = kept.groupBy("value").agg(F.max_by("doc", F.struct("_weight", -F.col("doc"))).alias("center"), F.count(F.lit(1)).alias("_size"))
    return staged(kept.join(centers.where("_size > 1"), "value").select("value", "doc", "center"), "near-postings")


def _shingle_sets(documents: DataFrame, features: DataFrame, postings: DataFrame, rule: NearCopies) -> DataFrame:
    """Full shingle sets and signatures of the texts that are posted anywhere."""
    width = rule.shingle_words
    hashed = F.pandas_udf(lambda texts: texts.map(lambda t: shingle_set(t, width).view(np.int64)), "array<long>")
    posted = staged(postings.select(F.col("doc").alias("doc_id")).distinct(), "near-posted")
    texts = documents.select("doc_id", "text").join(broadcast_if_small(posted), "doc_id", "left_semi")
    return staged(
        texts.select("doc_id", hashed("text").alias("shingles")).join(features.select("doc_id", "signature"), "doc_id"),
        "near-sets",
    )


def _links(pairs: DataFrame, sets: DataFrame, rule: NearCopies) -> DataFrame:
    """The candidate pairs (a, b) that are near copies.

    Signatures are looked up rather than merged from the lists, and sort out
    most false candidates before any full set is moved.
    """
    signed = lambda name: sets.select(
        F.col("doc_id").alias(name), F.col("signature").alias(f"_s{name}"), F.size("shingles").alias(f"_n{name}")
    )
    agreed = F.size(F.filter(F.zip_with("_sa", "_sb", lambda x, y: x == y), lambda same: same))
    near_size = 100 * F.least("_na", "_nb") >= rule.percent * F.greatest("_na", "_nb")
    likely = staged(
        pairs.join(signed("a"), "a").join(signed("b"), "b").where(near_size & (agreed >= rule.matches)).select("a", "b"),
        "near-likely",
    )
    full = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"_{name}"))
    common = F.size(F.array_intersect("_a", "_b"))
    measured = likely.join(full("a"), "a").join(full("b"), "b").select("a", "b", common.alias("_common"), (F.size("_a") + F.size("_b")).alias("_all"))
    return staged(measured.where(100 * F.col("_common") >= rule.percent * (F.col("_all") - F.col("_common"))).select("a", "b"), "near-links")


def _across_components(members: DataFrame, sets: DataFrame, rule: NearCopies) -> DataFrame:
    """Pairs (a, b) of ``members`` (doc, component, weight) that may link two components.

    With all shingles in one order, rare ones first, two near copies share a
    shingle so early in both that enough others follow.  A text is posted under
    its early shingles, once for each class of sizes that its partner may have
    there.  In a group of copies the early shingles are a text's own edits, so
    lists stay short: common shingles come early only in texts close to the
    original, which are in one component already.
    """
    share = rule.percent / 100
    size_class = lambda size: F.floor(F.log(size) / math.log(1.05))
    held = sets.join(broadcast_if_small(members), sets["doc_id"] == members["doc"]).select(
        "doc", "component", "weight", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    known = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("_texts"), (F.min("component") < F.max("component")).alias("_mixed"))
    known = staged(known.where("_texts > 1"), "near-shingles")
    rare_first = Window.partitionBy("doc").orderBy(F.coalesce("_texts", F.lit(1)), "shingle")
    placed = held.join(broadcast_if_small(known, 500_000), "shingle", "left").withColumn("left", F.col("size") - F.row_number().over(rare_first) + 1)
    # Of both texts' shingles together, this share is common to two near copies at least.
    overlap = share / (1 + share) * (1 - 1e-9)
    least, most = F.col("size") * share, F.least(F.col("left") / overlap - F.col("size"), F.col("size") / share)
    partner = F.explode(F.sequence(size_class(least * (1 - 1e-9)), size_class(most * (1 + 1e-9))))
    own = size_class(F.col("size"))
    posted = (
        placed.where(F.col("_mixed") & (most >= least * (1 - 1e-9)))
        .withColumn("_partner", partner)
        .select("doc", "component", "weight", "size", "left", F.xxhash64("shingle", F.least(own, "_partner"), F.greatest(own, "_partner")).alias("key"))
    )
    posted = staged(posted, "near-rare")
    # The heaviest component of a key is only compared with the others, never with itself.
    ends = posted.groupBy("key").agg(
        F.max(F.struct("weight", "component")).alias("_top"), F.min("component").alias("_low"), F.max("component").alias("_high")
    )
    main = ends.where("_low < _high").select("key", F.col("_top.component").alias("_main"))
    mixed = staged(posted.join(main, "key"), "near-mixed")
    other = mixed.where("component <> _main").select("key", *[F.col(c).alias(f"_{c}") for c in ("doc", "component", "size", "left")])
    enough = F.least("left", "_left") >= overlap * (F.col("size") + F.col("_size"))
    return (
        mixed.join(other, "key")
        .where((F.col("component") != F.col("_component")) & enough)
        .select(F.least("doc", "_doc").alias("a"), F.greatest("doc", "_doc").alias("b"))
        .distinct()
    )


def _joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Components (node, component) after adding ``links`` (a, b) to ``roots``."""
    root = lambda name: roots.select(F.col("node").alias(name), F.col("component").alias(f"_{name}"))
    between = links.join(root("a"), "a", "left").join(root("b"), "b", "left").select(
        F.coalesce("_a", "a").alias("a"), F.coalesce("_b", "b").alias("b")
    )
    found = connected_components(between)
    onward = found.select(F.col("node").alias("component"), F.col("component").alias("_next"))
    known = roots.join(onward, "component", "left").select("node", F.coalesce("_next", "component").alias("component"))
    return staged(known.union(found.join(roots, "node", "left_anti").select("node", "component")), "near-roots")


def near_duplicates(documents: DataFrame, rule: NearCopies = NearCopies()) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for every document.

    component_id is the smallest doc_id reachable over links; kept marks that
    document.  Documents without words are linked with nothing; rows without
    a doc_id are left out.

    Equal shingle sets are merged first.  Links inside a component that is
    already connected are not looked for; no link between two components is
    lost, however large a group of copies is.
    """
    documents = documents.where("doc_id IS NOT NULL")
    features = _features(documents, rule)
    classes = staged(
        features.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first_id")), "near-classes"
    )
    postings = _postings(features.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id"), rule)
    sets = _shingle_sets(documents, features, postings, rule)
    central = postings.where("doc <> center").select(F.col("center").alias("a"), F.col("doc").alias("b")).distinct()
    roots = connected_components(_links(central, sets, rule))

    placed = postings.join(roots.withColumnRenamed("node", "doc"), "doc", "left").select("value", "doc", F.coalesce("component", "doc").alias("component"))
    placed = staged(placed, "near-placed")
    ends = placed.groupBy("value").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
    members = staged(placed.join(ends.where("_low < _high").select("value"), "value", "left_semi").select("doc", "component").distinct(), "near-apart")
    weights = members.groupBy("component").agg(F.count(F.lit(1)).alias("weight"))
    members = staged(members.join(weights, "component"), "near-members")
    roots = _joined(roots, _links(_across_components(members, sets, rule), sets, rule))

    named = classes.join(roots.withColumnRenamed("node", "first_id"), "first_id", "left")
    named = staged(named.select("set_id", F.coalesce("component", "first_id").alias("component_id")), "near-named")
    filled = features.where("set_id IS NOT NULL").select("doc_id", "n_shingles", "set_id").join(named, "set_id")
    blank = features.where("set_id IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (
        filled.select("doc_id", "n_shingles", "component_id")
        .union(blank)
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
