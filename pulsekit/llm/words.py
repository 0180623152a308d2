"""Words of a text, as Spark expressions and as hashed runs inside tasks.

A word is a run of characters other than the ASCII white space (space, tab,
line feed, vertical tab, form feed, carriage return).  ``bytes.split`` of the
UTF-8 text cuts at exactly these, so both forms agree.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, size=(2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def without(text: Column, characters: str, instead: str = "") -> Column:
    """``text`` with each of a few characters removed or replaced.

    Plain replacement is several times faster than ``translate`` or a pattern.
    """
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(instead))
    return text


def word_array(text: Column) -> Column:
    """The words of ``text``; empty for blank texts."""
    return F.array_remove(F.split(without(text, WHITE_SPACE[1:], " "), " "), "")


def split_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").split() if text else []


def _step_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash step and of its inverse, modulo 2**64."""
    while len(_powers[0]) < n:
        for i, step in enumerate((_STEP, _STEP_INVERSE)):
            _powers[i] = np.concatenate([_powers[i], _powers[i] * (_powers[i][-1:] * step)])
    return _powers[0][:n], _powers[1][:n]


def run_hashes(words: list[bytes], width: int, salt: int = 0) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` consecutive words, by position.

    Prefix sums of a polynomial over the bytes give each run's hash in a few
    array operations.  ``salt`` 0 or 1 picks one of two independent hashes.
    Texts with fewer words have no run.
    """
    if len(words) < width:
        return np.empty(0, dtype=np.uint64)
    data = np.frombuffer(b" ".join(words), dtype=np.uint8)
    powers, inverse = _step_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[salt][data] * powers[:-1], out=sums[1:])
    gaps = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], gaps + 1])[: len(words) - width + 1]
    ends = np.concatenate([gaps, [len(data)]])[width - 1 :]
    mixed = (sums[ends] - sums[starts]) * inverse[starts]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))
