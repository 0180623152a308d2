"""Stretches of a text that repeat the same few words over and over.

A run of period q holds a word on any grid of step 3q whose successor q words
on is equal.  From each such place the run's ends are found by two longest
common extensions, forward and backward.  An extension is answered in constant
time: a difference cover of the positions is sorted, two positions reach
sampled ones after a few compared words, and from there the smallest common
prefix between their ranks decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from pulsekit.llm.words import split_words

RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"

# Any difference modulo 13 is a difference of two of these.
MODULUS, COVER = 13, (0, 1, 3, 9)


def _steps_to_cover() -> np.ndarray:
    """For residues a, b: the fewest steps after which both positions are sampled."""
    steps = np.full((MODULUS, MODULUS), MODULUS)
    for a in range(MODULUS):
        for b in range(MODULUS):
            steps[a, b] = min(d for d in range(MODULUS) if (a + d) % MODULUS in COVER and (b + d) % MODULUS in COVER)
    return steps


STEPS = _steps_to_cover()


class Extensions:
    """Longest common extensions between positions of a word sequence.

    ``words`` holds word numbers from 1.  Positions past its end match nothing.
    """

    def __init__(self, words: np.ndarray) -> None:
        size = len(words)
        # Every word past the end is a new one, so all sampled suffixes differ.
        self.words = np.concatenate([words, words.max(initial=0) + 1 + np.arange(2 * MODULUS)])
        at = np.flatnonzero(np.isin(np.arange(size + MODULUS) % MODULUS, COVER))
        self.number = np.full(size + MODULUS, -1)
        self.number[at] = np.arange(len(at))
        ranks = self._ranks_by_words(at)
        following = np.append(self.number[np.minimum(at + MODULUS, size + MODULUS - 1)], -1)
        following[:-1][at + MODULUS >= size + MODULUS] = -1
        self._sort(at, ranks, following)

    def _ranks_by_words(self, at: np.ndarray) -> np.ndarray:
        """Ranks of the sampled suffixes by their first ``MODULUS`` words."""
        columns = [self.words[at + i] for i in range(MODULUS)]
        order = np.lexsort(columns[::-1])
        new = np.zeros(len(at), dtype=bool)
        for column in columns:
            new[1:] |= column[order][1:] != column[order][:-1]
        ranks = np.empty(len(at), dtype=np.int64)
        ranks[order] = np.cumsum(new)
        return ranks

    def _sort(self, at: np.ndarray, ranks: np.ndarray, following: np.ndarray) -> None:
        """Sort by twice as many words each round; keep each round's ranks for the common prefixes."""
        rounds = [(ranks, following)]
        while len(at) and ranks.max() + 1 < len(at):
            after = np.append(ranks, -1)[following[:-1]] + 1
            pair = ranks * (len(at) + 1) + after
            order = np.argsort(pair, kind="stable")
            ranks = np.empty(len(at), dtype=np.int64)
            ranks[order] = np.concatenate([[0], np.cumsum(np.diff(pair[order]) != 0)])
            following = following[following]
            rounds.append((ranks, following))
        self.rank = ranks
        order = np.argsort(ranks)
        left, right = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(left), dtype=np.int64)
        for level in range(len(rounds) - 1, -1, -1):
            ranks, following = rounds[level]
            same = (left >= 0) & (right >= 0) & (ranks[left] == ranks[right])
            common[same] += MODULUS << level
            left[same], right[same] = following[left[same]], following[right[same]]
        rest = np.flatnonzero((left >= 0) & (right >= 0))
        common[rest] += self._equal_words(at[left[rest]], at[right[rest]], np.full(len(rest), MODULUS))
        self.least = [common]
        while 2 ** len(self.least) <= len(common):
            last, half = self.least[-1], 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _equal_words(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many words from a and b on are equal, ``limit`` at most."""
        equal = np.zeros(len(a), dtype=np.int64)
        going = np.flatnonzero(limit > 0)
        for i in range(MODULUS):
            going = going[self.words[a[going] + i] == self.words[b[going] + i]]
            equal[going] += 1
            going = going[limit[going] > i + 1]
            if not len(going):
                break
        return equal

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from positions a on equal those from b on (a and b differ)."""
        steps = STEPS[a % MODULUS, b % MODULUS]
        equal = self._equal_words(a, b, steps)
        on = np.flatnonzero(equal == steps)
        x, y = self.rank[self.number[a[on] + steps[on]]], self.rank[self.number[b[on] + steps[on]]]
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp((high - low).astype(float))[1] - 1
        for i in np.unique(level):
            here = level == i
            table = self.least[i]
            equal[on[here]] += np.minimum(table[low[here]], table[high[here] - 2**i])
        return equal


def _repeated_places(words: np.ndarray, longest_period: int, powers: int, block: int = 500_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(position, period) of grid places whose word is equal one period on, in blocks."""
    places, held = [], 0
    for period in range(1, longest_period + 1):
        step = (powers - 1) * period
        hits = np.flatnonzero(words[:-period:step] == words[period::step])
        if len(hits):
            places.append((hits * step, np.full(len(hits), period)))
            held += len(hits)
        if held > block or (held and period == longest_period):
            yield tuple(map(np.concatenate, zip(*places)))
            places, held = [], 0


def runs_of(words: np.ndarray, longest: int, powers: int = 4, least: int = 6) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period.

    ``words`` numbers the words from 1; it may join several texts if distinct
    words part them, the ``longest`` of so many words.  A run has at least
    ``powers`` periods (two or more) and ``least`` words.  Its smallest period
    is given: a multiple finds the same stretch and is dropped.
    """
    forward = backward = None
    found = [np.empty((0, 3), dtype=np.int64)]
    for at, period in _repeated_places(words, longest // powers, powers):
        forward = forward or Extensions(words)
        backward = backward or Extensions(words[::-1])
        ends = at + period + forward.common(at, at + period)
        mirrored = len(words) - at
        begins = at - backward.common(mirrored, mirrored - period)
        long_enough = ends - begins >= np.maximum(powers * period, least)
        found.append(np.unique(np.stack([begins, ends - begins, period], axis=1)[long_enough], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    smallest = np.ones(len(runs), dtype=bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _batches(frame: pd.DataFrame, words: int) -> Iterator[list[tuple[int, list[bytes]]]]:
    """Texts with about ``words`` words together; a longer text stands alone."""
    batch, size = [], 0
    for doc_id, text in zip(frame["doc_id"], frame["text"]):
        found = split_words(text)
        if batch and size + len(found) > words:
            yield batch
            batch, size = [], 0
        batch.append((doc_id, found))
        size += len(found)
    if batch:
        yield batch


def _measured(batch: list[tuple[int, list[bytes]]]) -> Iterator[tuple]:
    numbers: dict = {}
    joined, offsets = [], []
    for place, (_, words) in enumerate(batch):
        offsets.append(len(joined))
        joined.extend([numbers.setdefault(word, len(numbers) + 1) for word in words])
        joined.append(numbers.setdefault(place, len(numbers) + 1))  # parts this text from the next
    runs = runs_of(np.array(joined, dtype=np.int64), max(len(words) for _, words in batch))
    bounds = np.searchsorted(runs[:, 0], [*offsets, len(joined)])
    for (doc_id, words), offset, low, high in zip(batch, offsets, bounds, bounds[1:]):
        own, kept = runs[low:high] - [offset, 0, 0], words
        if len(own):
            cover = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(cover, own[:, 0] + own[:, 2], 1)
            np.add.at(cover, own[:, 0] + own[:, 1], -1)
            kept = [words[i] for i in np.flatnonzero(np.cumsum(cover[:-1]) == 0)]
        rows = [dict(zip(("start", "length", "period"), run)) for run in own.tolist()]
        yield doc_id, len(words), rows, b" ".join(kept).decode()


def periodic_runs(documents: DataFrame, batch_words: int = 200_000) -> DataFrame:
    """Return doc_id, n_words, runs and collapsed for every document.

    A run is a stretch of six words or more with at least four periods, which
    no neighbouring word extends; ``runs`` lists them by start and period, word
    numbers from 0.  ``collapsed`` is the text with only the first period of
    every run, its words joined by one space.

    Null and blank texts have no runs and collapse to an empty text.  Repeated
    rows are each returned.  Short texts are examined together; memory grows
    with the longest single text.
    """

    def examine(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for batch in _batches(frame, batch_words):
                yield pd.DataFrame(list(_measured(batch)), columns=["doc_id", "n_words", "runs", "collapsed"])

    return documents.select("doc_id", "text").mapInPandas(examine, RUNS)
