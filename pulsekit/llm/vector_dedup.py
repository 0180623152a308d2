"""Near-duplicate vectors by an epsilon grid order join.

Vectors are sorted by the grid cells of their leading principal coordinates
and cut into intervals.  Pairs of intervals are joined recursively, and parts
whose bounding boxes lie further apart than the distance bound are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.components import connected_components
from pulsekit.llm.staging import staged

# The leading coordinates, and the length of what they leave out: both bound the distance.
LEADING = ["p0", "p1", "p2", "p3", "rest"]


def principal_axes(vectors: DataFrame, sample_rows: int = 5000) -> np.ndarray:
    """Principal axes of a bounded sample; they steer the order, not the result."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toPandas()
    unit = _unit(np.stack(rows["embedding"].to_list()).astype(np.float64))
    if len(unit) < 2:
        return np.eye(unit.shape[1])
    return np.linalg.svd(np.cov(unit, rowvar=False).reshape(unit.shape[1], -1))[0]


def _unit(rows: np.ndarray) -> np.ndarray:
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class Forest:
    """Union-find over the positions of one task's vectors."""

    def __init__(self, size: int) -> None:
        self.parent = np.arange(size)

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def link(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)


class IntervalJoin:
    """Counts links between two intervals and joins linked vectors in a forest."""

    def __init__(self, vectors: np.ndarray, copies: np.ndarray, least: float, leaf: int = 512) -> None:
        self.vectors, self.copies, self.least, self.leaf = vectors, copies, least, leaf
        self.reach = 2 - 2 * least + 1e-9
        self.links = np.zeros(len(vectors), dtype=np.int64)
        self.forest = Forest(len(vectors))

    def join(self, a: slice, b: slice) -> None:
        """Join two ranges; ``a`` is ``b`` or lies wholly before it."""
        left, right = self.vectors[a], self.vectors[b]
        gap = np.maximum(0, np.maximum(left.min(0) - right.max(0), right.min(0) - left.max(0)))
        if gap @ gap > self.reach:
            return
        if max(len(left), len(right)) > self.leaf:
            halves = lambda s: (slice(s.start, (s.start + s.stop) // 2), slice((s.start + s.stop) // 2, s.stop))
            if a == b:
                first, second = halves(a)
                pairs = [(first, first), (first, second), (second, second)]
            elif len(left) >= len(right):
                pairs = [(half, b) for half in halves(a)]
            else:
                pairs = [(a, half) for half in halves(b)]
            for pair in pairs:
                self.join(*pair)
            return
        close = left @ right.T >= self.least
        if a == b:
            np.fill_diagonal(close, False)
        if not close.any():
            return
        self.links[a] += close @ self.copies[b]
        if a != b:
            self.links[b] += self.copies[a] @ close
        # Each column's first linked row and each row's first linked column connect
        # most of a group; what still differs is linked one by one.
        rows, columns = np.nonzero(close)
        while len(rows):
            for i in np.union1d(np.unique(columns, return_index=True)[1], np.unique(rows, return_index=True)[1]):
                self.forest.link(a.start + rows[i], b.start + columns[i])
            above = np.array([self.forest.root(i) for i in range(a.start, a.stop)])
            below = np.array([self.forest.root(i) for i in range(b.start, b.stop)])
            apart = above[rows] != below[columns]
            rows, columns = rows[apart], columns[apart]


def _in_grid_order(vectors: DataFrame, axes: np.ndarray, cell: float) -> DataFrame:
    """Add the leading principal coordinates and the length of the rest, and each
    vector's place (from 0) in the order of their grid cells."""
    def project(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            given = np.stack(frame["embedding"].to_list())
            leading = _unit(given.astype(np.float64)) @ axes[:, : len(LEADING) - 1]
            rest = np.sqrt(np.maximum(0, 1 - (leading * leading).sum(axis=1, keepdims=True)))
            leading = np.hstack([leading, np.zeros((len(leading), len(LEADING) - 1 - leading.shape[1])), rest])
            yield pd.DataFrame({
                "vec_id": frame["vec_id"], "copies": frame["copies"], "vector": [row.tobytes() for row in given],
                **dict(zip(LEADING, leading.T)),
            })

    columns = "vec_id long, copies long, vector binary, " + ", ".join(f"{p} double" for p in LEADING)
    projected = staged(vectors.mapInPandas(project, columns), "vector-coordinates")
    order = [F.floor(F.col(p) / cell) for p in LEADING] + [F.col("vec_id")]
    sorted_parts = projected.repartitionByRange(*order).sortWithinPartitions(*order)
    serial = staged(sorted_parts.withColumn("_serial", F.monotonically_increasing_id()), "vector-order")
    part = F.shiftright("_serial", 33)
    sizes = serial.groupBy(part.alias("_part")).count().orderBy("_part").collect()
    starts, total = [], 0
    for row in sizes:
        starts.append((row["_part"], total))
        total += row["count"]
    offsets = vectors.sparkSession.createDataFrame(starts, "_part long, _start long")
    return (
        serial.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn("place", F.col("_start") + F.col("_serial").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("_part", "_start", "_serial")
    )


def _near_intervals(placed: DataFrame, cell: float, reach: float) -> DataFrame:
    """Pairs of intervals (first <= second) whose leading coordinates may be close."""
    bounds = [f(p).alias(f"{name}_{p}") for p in LEADING for name, f in (("low", F.min), ("high", F.max))]
    boxes = placed.groupBy("interval").agg(*bounds)
    columns = lambda cells: F.explode(F.sequence(F.floor(F.col("low_p0") / cell) - cells, F.floor(F.col("high_p0") / cell) + cells))
    left = boxes.select(F.struct("*").alias("x"), columns(1).alias("column"))
    right = boxes.select(F.struct("*").alias("y"), columns(0).alias("column"))
    gap = lambda p: F.greatest(F.lit(0.0), F.col(f"x.low_{p}") - F.col(f"y.high_{p}"), F.col(f"y.low_{p}") - F.col(f"x.high_{p}"))
    apart = sum((gap(p) * gap(p) for p in LEADING), F.lit(0.0))
    return (
        left.join(right, "column")
        .where((F.col("x.interval") <= F.col("y.interval")) & (apart <= reach))
        .select(F.col("x.interval").alias("first"), F.col("y.interval").alias("second"))
        .distinct()
    )


def interval_size(rows: int, length: int) -> int:
    """Vectors in an interval: more for larger tables, up to 100 MB of them.

    Interval pairs grow with the square of their number, and each moves both
    intervals, so intervals grow with the square root of the rows.
    """
    return min(max(3000, 13 * math.isqrt(rows)), max(3000, 100_000_000 // (8 * length)))


def linked_vectors(vectors: DataFrame, least_cosine: float = 0.9, interval_rows: int | None = None) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for every vector.

    Two vectors of equal length are linked if their cosine, in double
    precision, is at least ``least_cosine``.  Null, empty and zero vectors and
    those with null or non-finite components are linked with nothing.  Repeated
    rows count as vectors of their own.  Lengths are joined one after the other.

    Equal vectors are merged first and counted.  A task joins two intervals of
    ``interval_rows`` vectors (see :func:`interval_size`) and returns a count
    and at most one link for each vector, however many pairs are close.  Every
    pair of intervals that may be close is joined, so the result is exact.  On
    data without structure in its leading coordinates that is most pairs.
    """
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fit = F.coalesce(~unusable & F.exists("embedding", lambda x: x != 0), F.lit(False))
    vectors = vectors.select("vec_id", "embedding")
    usable, alone = vectors.where(fit), vectors.where(~fit).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    lengths = sorted(row[0] for row in usable.select(F.size("embedding")).distinct().collect())
    linked = [_linked(usable.where(F.size("embedding") == length), length, least_cosine, interval_rows) for length in lengths]
    return reduce(DataFrame.union, linked, alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _linked(usable: DataFrame, length: int, least_cosine: float, interval_rows: int | None) -> DataFrame:
    """vec_id, n_links and component_id of usable vectors of one length."""
    merged = staged(
        usable.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")),
        "vector-distinct",
    )
    distinct = merged.withColumnRenamed("first_id", "vec_id")
    interval_rows = interval_rows or interval_size(distinct.count(), length)
    axes, cell, reach = principal_axes(distinct), math.sqrt(2 - 2 * least_cosine), 2 - 2 * least_cosine + 1e-9
    placed = _in_grid_order(distinct, axes, cell).withColumn("interval", F.floor(F.col("place") / interval_rows))
    pairs = staged(_near_intervals(placed, cell, reach), "vector-pairs")
    sides = pairs.withColumn("interval", F.explode(F.array_distinct(F.array("first", "second"))))
    number = np.float32 if "float" in dict(usable.dtypes)["embedding"] else np.float64

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("place", ignore_index=True)
        given = np.frombuffer(b"".join(frame["vector"]), dtype=number).reshape(len(frame), -1)
        work = IntervalJoin(_unit(given.astype(np.float64)) @ axes, frame["copies"].to_numpy(), least_cosine)
        split = int((frame["interval"] == frame["first"]).sum())
        one = slice(0, split)
        work.join(one, one if split == len(frame) else slice(split, len(frame)))
        linked = np.flatnonzero(work.links)
        ids = frame["vec_id"].to_numpy()
        return pd.DataFrame({"a": ids[linked], "b": ids[[work.forest.root(i) for i in linked]], "links": work.links[linked]})

    found = staged(
        placed.drop(*LEADING).join(sides, "interval").groupBy("first", "second").applyInPandas(join, "a long, b long, links long"),
        "vector-links",
    )
    counts = found.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("others"))
    components = connected_components(found).withColumnRenamed("node", "first_id")
    classes = staged(
        merged.join(counts, "first_id", "left").join(components, "first_id", "left").select(
            "embedding",
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n_links"),
            F.coalesce("component", "first_id").alias("component_id"),
        ),
        "vector-classes",
    )
    return usable.join(classes, "embedding").select("vec_id", "n_links", "component_id")
