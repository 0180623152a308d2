"""How far the sources of a language differ in the words they use.

Each task folds whole documents into stripes: for a term, the number of its
documents and its occurrences in each source.  Full stripe tables are spilled
and merged by term, and the merged stripes give the differences directly, so no
row per word or per (term, source) pair is ever shuffled.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.llm.staging import staged

# A stripe names sources by their place among the sorted sources of the language.
STRIPES = "lang string, term string, documents long, sources array<int>, counts array<long>"
DIFFERENCES = "lang string, source string, part string, item string, value long"

# Letters of ASCII in lower case, bytes of other characters as they are, all else a gap.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms_of(text: str) -> list[bytes]:
    """Runs of letters and of characters beyond ASCII, A-Z lower-cased."""
    return text.encode("utf-8", "replace").translate(_TERM_BYTES).split()


def shares(counts: np.ndarray, totals: np.ndarray | int, terms: int, added: int = 5) -> np.ndarray:
    """Smoothed shares in billionths, rounded down, plus one.

    Divides three digits at a time, so 64 bits hold every step exactly up to
    9 * 10^15 occurrences.
    """
    whole = totals + added * terms
    share, rest = np.divmod(counts + added, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return share + 1


def term_stripes(documents: DataFrame, sources: dict[str, list[str]], min_documents: int, spill_terms: int = 2_000_000) -> DataFrame:
    """One merged stripe for every term in at least ``min_documents`` documents of a language.

    ``sources`` lists the sources of each language.  A task holds about
    ``spill_terms`` counts before it passes its stripes on.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, counts, held = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter)), 0
        for batch in batches:
            for lang, source, text in zip(*[column.to_pylist() for column in batch.columns]):
                terms, counted = terms_of(text), counts[lang][source]
                held -= len(counted)
                counted.update(terms)
                held += len(counted)
                found[lang].update(set(terms))
                if held > spill_terms:
                    yield from (_stripes(lang, found[lang], counts[lang], sources[lang]) for lang in found)
                    found, counts, held = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter)), 0
        yield from (_stripes(lang, found[lang], counts[lang], sources[lang]) for lang in found)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Equal terms follow each other; the last one of a batch may go on in the next."""
        last = None
        for batch in batches:
            rows = pa.concat_batches([last, batch]) if last else batch
            if rows.num_rows:
                differs = [pc.not_equal(rows[c].slice(1), rows[c].slice(0, rows.num_rows - 1)).to_numpy(zero_copy_only=False) for c in ("lang", "term")]
                group = np.concatenate([[0], np.cumsum(differs[0] | differs[1])])
                total = np.zeros(group[-1] + 1, dtype=np.int64)
                np.add.at(total, group, rows["documents"].to_numpy())
                yield _merged(rows, group, np.flatnonzero(total[:-1] >= min_documents), total)
                last = _merged(rows, group, group[-1:], total)
        if last and last["documents"][0].as_py() >= min_documents:
            yield last

    folded = documents.select("lang", "source", "text").mapInArrow(fold, STRIPES)
    ordered = folded.repartition("lang", "term").sortWithinPartitions("lang", "term")
    return staged(ordered.mapInArrow(merge, STRIPES), "audit-stripes")


def _stripes(lang: str, found: Counter, counts: dict[str, Counter], sources: list[str]) -> pa.RecordBatch:
    """A row for every term: its documents, and its occurrences by source."""
    # Numbered by first appearance, so the terms of ``found`` are 0, 1, 2, ...
    numbered = pa.array(chain(found, *counts.values()), pa.binary()).dictionary_encode()
    term = numbered.indices.to_numpy()[len(found) :]
    order = np.argsort(term, kind="stable")
    place = {source: i for i, source in enumerate(sources)}
    owner = np.repeat([place[source] for source in counts], [len(terms) for terms in counts.values()])
    number = np.fromiter(chain.from_iterable(terms.values() for terms in counts.values()), dtype=np.int64, count=len(term))
    ends = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=len(found)))])
    return _batch(pa.repeat(lang, len(found)), numbered.dictionary.cast(pa.string()), list(found.values()), ends, owner[order], number[order])


def _merged(rows: pa.RecordBatch, group: np.ndarray, wanted: np.ndarray, documents: np.ndarray) -> pa.RecordBatch:
    """One stripe for each of the ``wanted`` groups of rows."""
    rows = rows.take(pa.array(np.flatnonzero(np.isin(group, wanted))))
    of = np.searchsorted(wanted, group[np.isin(group, wanted)])
    owner = np.repeat(of, pc.list_value_length(rows["sources"]).to_numpy())
    places = rows["sources"].flatten().to_numpy().astype(np.int64)
    width = places.max(initial=0) + 1
    cells, at = np.unique(owner * width + places, return_inverse=True)
    counts = np.zeros(len(cells), dtype=np.int64)
    np.add.at(counts, at, rows["counts"].flatten().to_numpy())
    first = pa.array(np.searchsorted(of, np.arange(len(wanted))))
    ends = np.searchsorted(cells // width, np.arange(len(wanted) + 1))
    return _batch(rows["lang"].take(first), rows["term"].take(first), documents[wanted], ends, cells % width, counts)


def _batch(lang, term, documents, ends: np.ndarray, sources: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    lists = lambda values, kind: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))
    columns = [lang, term, pa.array(documents, pa.int64()), lists(sources, pa.int32()), lists(counts, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["lang", "term", "documents", "sources", "counts"])


def _differences(stripes: DataFrame, sources: dict[str, list[str]], cells: int = 2_000_000) -> DataFrame:
    """Partial sums between sources (part pair) and terms above the language's share (part term)."""
    counted = stripes.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("of"))
    terms = {row["lang"]: row["count"] for row in stripes.groupBy("lang").count().collect()}
    totals = {lang: np.zeros(len(names), dtype=np.int64) for lang, names in sources.items()}
    for lang, source, total in counted.groupBy("lang", "of.sources").agg(F.sum("of.counts")).collect():
        totals[lang][source] = total

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, rows in frame.groupby("lang"):
                names = np.array(sources[lang], dtype=object)
                step = max(1, cells // len(names))
                for at in range(0, len(rows), step):
                    part = rows.iloc[at : at + step]
                    counts = np.zeros((len(part), len(names)), dtype=np.int64)
                    row = np.repeat(np.arange(len(part)), part["sources"].map(len))
                    counts[row, np.concatenate(part["sources"].to_numpy())] = np.concatenate(part["counts"].to_numpy())
                    share = shares(counts, totals[lang], terms[lang])
                    usual = shares(counts.sum(axis=1), totals[lang].sum(), terms[lang])[:, None]
                    row, column = np.nonzero((counts > 0) & (share > usual))
                    above = (share - usual)[row, column]
                    yield pd.DataFrame({"lang": lang, "source": names[column], "part": "term", "item": part["term"].to_numpy()[row], "value": above})
                    for i, source in enumerate(names):
                        apart = np.abs(share - share[:, i : i + 1]).sum(axis=0)
                        others = np.arange(len(names)) != i
                        yield pd.DataFrame({"lang": lang, "source": source, "part": "pair", "item": names[others], "value": apart[others]})

    return staged(stripes.mapInPandas(compare, DIFFERENCES), "audit-differences")


def source_divergence(documents: DataFrame, min_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """Return lang, source, part, item, value and rank.

    Part ``pair`` ranks, for every source of a language, its other sources by
    the summed distance of their term shares.  Part ``term`` gives the terms
    that a source uses most above the language's share, ``top_terms`` at most.
    Shares are in billionths and exact; ties rank by item.  Only terms in at
    least ``min_documents`` documents of the language count.

    A null lang, source or text counts as an empty one.  Sources without terms
    are compared like others; in a language without kept terms all distances
    are 0.  Repeated documents count as often as they occur.  The driver holds
    the name and one number for each source of a language, far less than the result, which
    has a row for every two of them.
    """
    filled = documents.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    groups = staged(filled.select("lang", "source").distinct(), "audit-groups")
    sources = defaultdict(list)
    for lang, source in groups.orderBy("lang", "source").collect():
        sources[lang].append(source)
    found = _differences(term_stripes(filled, sources, min_documents), sources)

    others = groups.select("lang", F.col("source").alias("item"))
    none = groups.join(others, "lang").where("source <> item").select("lang", "source", "item", F.lit(0).cast("long").alias("value"))
    pairs = (
        found.where("part = 'pair'").select("lang", "source", "item", "value").union(none)
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    terms = found.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("rank", rank).select(*columns).union(terms.select(*columns))
