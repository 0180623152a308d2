"""Removing passages that an earlier document already holds.

A passage is a window of consecutive words.  Grouping every window of a corpus
would move more data than the corpus itself; a count-min sketch first finds
the few windows that may be repeated, and only those are grouped exactly.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.staging import broadcast_below, broadcast_if_small, staged
from pulsekit.llm.words import let, run_hashes, split_words, word_array

SKETCH_ROWS = (0xA24BAED4963EE407, 0x9FB21C651E98DF25)
SEGMENT_BITS = 20
MERGED_AT_ONCE = 16
CELLS = "row int, segment int, part long, cells binary"


def anchor_positions(grams: np.ndarray, span: int) -> np.ndarray:
    """For every run of ``span`` grams, the position of its smallest one.

    Equal windows hold equal grams, so they have the same anchor gram (ties go
    to the first); neighbouring windows mostly share theirs.  A window is thus
    never rarer than its anchor is common, and anchors are some 20 times fewer.
    """
    best, width = np.arange(len(grams)), 1
    while width < span:
        step = min(width, span - width)
        later, sooner = best[step:], best[: len(best) - step]
        best = np.where(grams[later] < grams[sooner], later, sooner)
        width += step
    return best


def window_anchors(words: list[bytes], window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashed grams of a text and each window's anchor position."""
    grams = run_hashes(words, gram)
    if len(words) < window:
        return grams, np.empty(0, dtype=np.int64)
    return grams, anchor_positions(grams, window - gram + 1)


def _cell_numbers(values: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (values * np.uint64(SKETCH_ROWS[row])) >> np.uint64(64 - bits)


def _pack(cells: np.ndarray, twice: np.ndarray) -> bytes:
    """Cell numbers in order, each with a last bit that says counted twice or more."""
    return zlib.compress(np.diff(cells.astype(np.uint32) << 1 | twice, prepend=np.uint32(0)).tobytes(), 1)


def _merge(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sum of several packed counters, which stop at two."""
    marked = np.concatenate([np.cumsum(np.frombuffer(zlib.decompress(p), np.uint32), dtype=np.uint32) for p in packed])
    cells, where = np.unique(marked >> 1, return_inverse=True)
    return cells, np.bincount(where, weights=1 + (marked & 1)) > 1


def repeated_anchor_sketch(documents: DataFrame, window: int, gram: int, bits: int) -> np.ndarray:
    """Bit maps, one per sketch row, of the cells that count two anchors or more.

    Every partition counts its anchors; the partitions' counters are merged
    ``MERGED_AT_ONCE`` at a time, by segments of the sketch.  The result has
    2 * 2**bits bits whatever the corpus holds.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [np.empty(0, dtype=np.uint64)]
        for frame in frames:
            for text in frame["text"]:
                grams, at = window_anchors(split_words(text), window, gram)
                found.append(grams[np.unique(at)])
        values, part, rows = np.concatenate(found), np.random.default_rng().integers(1 << 62), []
        for row in range(len(SKETCH_ROWS)):
            cells, times = np.unique(_cell_numbers(values, row, bits), return_counts=True)
            segments = cells >> np.uint64(SEGMENT_BITS)
            for segment in np.unique(segments):
                own = segments == segment
                rows.append((row, segment, part, _pack(cells[own] & np.uint64((1 << SEGMENT_BITS) - 1), times[own] > 1)))
        yield pd.DataFrame(rows, columns=["row", "segment", "part", "cells"])

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        first = frame.iloc[0]
        return pd.DataFrame([(first["row"], first["segment"], first["part"], _pack(*_merge(list(frame["cells"]))))], columns=frame.columns)

    parts = staged(documents.select("text").mapInPandas(count, CELLS), "passage-sketch")
    left = parts.select("part").distinct().count()
    while left > 1:
        left = -(-left // MERGED_AT_ONCE)
        grouped = parts.withColumn("part", F.pmod(F.xxhash64("part", F.lit(left)), F.lit(left)))
        parts = staged(grouped.groupBy("row", "segment", "part").applyInPandas(merge, CELLS), "passage-sketch")
    size = 1 << min(bits, SEGMENT_BITS)
    maps = np.zeros((len(SKETCH_ROWS), (1 << bits) // size, size // 8), dtype=np.uint8)
    for piece in parts.toLocalIterator():
        cells, twice = _merge([piece["cells"]])
        segment = np.zeros(size, dtype=bool)
        segment[cells[twice]] = True
        maps[piece["row"], piece["segment"]] = np.packbits(segment)
    return maps.reshape(len(SKETCH_ROWS), -1)


def _marked(maps: np.ndarray, values: np.ndarray, bits: int) -> np.ndarray:
    """Whether the sketch estimates each value's count as two or more."""
    found = np.ones(len(values), dtype=bool)
    for row, cells in enumerate(maps):
        at = _cell_numbers(values, row, bits)
        found &= (cells[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
    return found


def sketch_bits(text_bytes: int) -> int:
    """Bits for a sketch with some eight cells an anchor, which comes about every 100 bytes.

    From 13 GB of text on the sketch keeps its size of 256 MB and fills up;
    more single windows then go through to the exact grouping.
    """
    return min(30, max(20, (text_bytes // 12).bit_length()))


def repeated_windows(documents: DataFrame, window: int = 50, gram: int = 16, bits: int = 26) -> DataFrame:
    """Return (doc_id, starts): windows that also start in a smaller doc_id.

    starts holds the positions of their first words; documents without such
    windows have no row.  A fuller sketch (``bits`` small for the corpus) lets
    more single windows through to the exact grouping and changes no result.
    """
    maps = documents.sparkSession.sparkContext.broadcast(repeated_anchor_sketch(documents, window, gram, bits))

    def candidates(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keys, checks, docs, starts = [], [], [], []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                words = split_words(text)
                grams, at = window_anchors(words, window, gram)
                maybe = np.flatnonzero(_marked(maps.value, grams[at], bits)) if len(at) else at
                if len(maybe):
                    keys.append(run_hashes(words, window)[maybe])
                    checks.append(run_hashes(words, window, salt=1)[maybe])
                    docs.append(np.full(len(maybe), doc_id))
                    starts.append(maybe)
            if keys:
                yield pd.DataFrame({
                    "key": np.concatenate(keys).view(np.int64),
                    "check": np.concatenate(checks).view(np.int64).astype(np.int32),
                    "doc_id": np.concatenate(docs),
                    "start": np.concatenate(starts).astype(np.int32),
                })

    found = staged(
        documents.select("doc_id", "text").mapInPandas(candidates, "key long, check int, doc_id long, start int"),
        "passage-windows",
    )
    shared = (
        found.groupBy("key", "check")
        .agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last"))
        .where("_first < _last")
        .drop("_last")
    )
    later = found.join(staged(shared, "passage-shared"), ["key", "check"]).where("doc_id > _first")
    return later.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))


def merged_ranges(windows: DataFrame, window: int) -> DataFrame:
    """(doc_id, begins, ends): the word ranges that the windows at ``starts`` cover.

    Windows that overlap or touch are one range, so a near copy of any length
    has a few.
    """

    def edges(starts: Column) -> Column:
        begins = F.filter(starts, lambda at, i: (i == 0) | (at - F.get(starts, i - 1) > window))
        lasts = F.filter(starts, lambda at, i: F.coalesce(F.get(starts, i + 1) - at > window, F.lit(True)))
        return F.struct(begins.alias("begins"), F.transform(lasts, lambda at: at + window).alias("ends"))

    return windows.select("doc_id", let(F.array_sort("starts"), edges).alias("_edges")).select("doc_id", "_edges.*")


def cut_ranges(text: str, begins: np.ndarray, ends: np.ndarray) -> str:
    """The text without the words of the given ranges.

    What is left keeps its own white space; a line feed stands where words
    were taken out between two parts.
    """
    data = text.encode("utf-8", "replace")
    spans = np.array([match.span() for match in re.finditer(rb"[^\x20\x09-\x0D]+", data)])
    change = np.zeros(len(spans) + 1, dtype=np.int64)
    np.add.at(change, np.minimum(begins, len(spans)), 1)
    np.add.at(change, np.minimum(ends, len(spans)), -1)
    kept = np.concatenate([[False], np.cumsum(change[:-1]) == 0, [False]])
    edges = np.flatnonzero(kept[1:] != kept[:-1]).reshape(-1, 2)
    return b"\n".join(data[spans[first][0] : spans[last - 1][1]] for first, last in edges).decode()


def remove_repeated_passages(documents: DataFrame, window: int = 50, broadcast_bytes: int = 64 << 20) -> DataFrame:
    """Documents with ``text`` cut to what no smaller doc_id already holds.

    A word goes if any window of ``window`` words over it also starts in a
    document with a smaller doc_id, judged on the texts as given.  Texts
    without such a window, null ones included, stay as they are; a text that
    is repeated entirely becomes empty.  Other columns are kept, whatever their
    names.  Rows without a doc_id have no place in the order and stay as they are.
    The ranges to cut are broadcast up to ``broadcast_bytes``.
    """
    rows = documents.select("doc_id", "text", F.struct("*").alias("row"))
    documents = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    text = F.coalesce(F.col("text"), F.lit(""))
    hashes = [F.xxhash64(text).alias("_one"), F.xxhash64(F.lit("two"), text).alias("_two")]
    marks = staged(documents.select("doc_id", *hashes, F.octet_length(text).alias("_bytes")), "passage-marks")
    copied = marks.groupBy("_one", "_two").agg(F.min("doc_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    copies = staged(
        marks.join(staged(copied, "passage-copied"), ["_one", "_two"])
        .where("doc_id > _first").select("doc_id").distinct(),
        "passage-copies",
    )
    copies = broadcast_if_small(copies)
    bits = sketch_bits(marks.agg(F.sum("_bytes")).first()[0] or 0)
    windows = repeated_windows(documents.join(copies, "doc_id", "left_anti"), window, bits=bits)
    spans = staged(merged_ranges(windows, window), "passage-spans")
    # A row's fixed part, and two positions of four bytes for each range.
    spans = broadcast_below(spans, F.lit(80) + 8 * F.size("begins"), broadcast_bytes)

    cut = F.pandas_udf(
        lambda texts, begins, ends: pd.Series(
            [None if b is None else cut_ranges(t, b, e) for t, b, e in zip(texts, begins, ends)], dtype=object
        ),
        "string",
    )
    whole_copy = F.when(F.col("_copy"), F.size(word_array(F.col("text"))) >= window)
    left = F.when(whole_copy, F.lit("")).otherwise(F.coalesce("_cut", "text"))
    return (
        rows.join(copies.withColumn("_copy", F.lit(True)), "doc_id", "left")
        .join(spans, "doc_id", "left")
        .withColumn("_cut", cut(F.when(F.col("begins").isNotNull(), F.col("text")), "begins", "ends"))
        .select(F.col("row").withField("text", left).alias("row"))
        .select("row.*")
    )
