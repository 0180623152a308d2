"""Packing tokenized documents into fixed windows with little padding.

Minimum bin slack: for each window, a subset-sum over the remaining lengths
finds the multiset that fills it closest to capacity.  Only the histogram of
lengths matters, so the plan has a bounded size; pieces then find their places
by their rank among the pieces of equal length.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.numbering import numbered_in_groups
from pulsekit.llm.staging import staged
from pulsekit.llm.words import split_words

PIECES = "doc_id long, start long, length int, ids_crc32 long, doc_tokens long"
PLAN = "length int, first_rank long, end_rank long, uses int, first_sequence long, first_offset long"


# Letters of ASCII and Latin-1, then ASCII marks without the apostrophe, which may start a contraction.
PLAIN_WORD = re.compile(r"([a-zA-ZÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")


class WordEncoder:
    """Token ids of texts under a tokenizer that encodes each word by itself.

    For tokenizers that drop white space, a text's ids are its words' ids in
    order.  Ids of words and their halves seen before are kept as little-endian
    bytes, ``max_words`` in all (some 120 MB); then the memory starts anew.

    Most new words are letters followed by marks.  If the tokenizer lower-cases
    and parts these, as tried on a few words, both halves go straight to its
    merges: that takes a third of the time, and halves recur more than words.
    """

    def __init__(self, path: str, max_words: int = 800_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.merges, self.spelled = self.tokenizer.model, ByteLevel(add_prefix_space=False, use_regex=False)
        self.max_words = max_words
        self.known = KnownWords(self)
        self.halves: dict[str, bytes] = {"": b""}
        tried = ["Words", "Éß,", "a-", "(%)", "Zürich!?"]
        self.parted = [self._from_halves(word) for word in tried] == self._from_tokenizer(tried)

    def _from_tokenizer(self, words: list[str]) -> list[bytes]:
        return [_as_bytes(coded.ids) for coded in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _from_halves(self, word: str) -> bytes | None:
        """The ids of letters followed by marks; None for other words."""
        shape = PLAIN_WORD.fullmatch(word)
        return shape and self._half(shape[1].lower()) + self._half(shape[2])

    def _half(self, half: str) -> bytes:
        ids = self.halves.get(half)
        if ids is None:
            spelled = half if half.isascii() else self.spelled.pre_tokenize_str(half)[0][0]
            ids = self.halves[half] = _as_bytes([token.id for token in self.merges.tokenize(spelled)])
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, four bytes each."""
        if len(self.known) + len(self.halves) > self.max_words:
            self.known, self.halves = KnownWords(self), {"": b""}
        return [b"".join(map(self.known.__getitem__, split_words(text))) for text in texts]


class KnownWords(dict):
    """Ids of words, found at their first use."""

    def __init__(self, encoder: WordEncoder) -> None:
        self.encoder = encoder

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        ids = self.encoder._from_halves(text) if self.encoder.parted else None
        if ids is None:
            ids = self.encoder._from_tokenizer([text])[0]
        self[word] = ids
        return ids


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """This process's encoder, so that a worker's later tasks know the words of earlier ones."""
    return WordEncoder(path)


def cut_pieces(documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int, batch: int = 256) -> DataFrame:
    """Tokenize whole texts and cut each into full windows and a remainder."""
    end = end_id.to_bytes(4, "little")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer_path)
        for frame in frames:
            for at in range(0, len(frame), batch):
                part, rows = frame.iloc[at : at + batch], []
                for doc_id, ids in zip(part["doc_id"], encoder.encode(list(part["text"]))):
                    ids += end
                    count = len(ids) // 4
                    for start in range(0, count, capacity):
                        piece = ids[4 * start : 4 * (start + capacity)]
                        rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), count))
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return documents.select("doc_id", "text").mapInPandas(cut, PIECES)


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths that fills a window closest to capacity.

    It holds the largest length, so that hard pieces go first.  A bit set
    records the sums within reach; each step adds copies of one length and
    keeps the sums it reached first, which gives the counts back.
    """
    largest = max(counts)
    room = capacity - largest
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == largest), room // length)
        copies = 1
        while left > 0 and not reach >> room & 1:
            taken = min(copies, left)
            grown = (reach | reach << (length * taken)) & mask
            steps.append((length, taken, grown & ~reach))
            reach, left, copies = grown, left - taken, 2 * copies
        if reach >> room & 1:
            break
    chosen, total = {largest: 1}, reach.bit_length() - 1
    for length, taken, reached in reversed(steps):
        if reached >> total & 1:
            chosen[length] = chosen.get(length, 0) + taken
            total -= length * taken
    return chosen


def window_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Rows of ``PLAN`` that place every piece of the length histogram.

    A fill is repeated while its lengths last.  That at least halves one
    length's count each time, so the plan has at most capacity * log2(pieces)
    fills, whatever the corpus holds.
    """
    left = {length: count for length, count in counts.items() if count}
    used = dict.fromkeys(left, 0)
    plan, sequence = [], 0
    while left:
        fill = fullest(left, capacity)
        times = min(left[length] // uses for length, uses in fill.items())
        offset = 0
        for length, uses in sorted(fill.items(), reverse=True):
            plan.append((length, used[length], used[length] + uses * times, uses, sequence, offset))
            used[length] += uses * times
            left[length] -= uses * times
            offset += length * uses
            if not left[length]:
                del left[length]
        sequence += times
    return plan


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Place every token of every document in sequences of at most ``capacity``.

    Returns one row per piece: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id and offset.  A null text is empty and yields only the end
    token.  Repeated documents are packed as often as they occur; rows without
    a doc_id are left out.
    """
    documents = documents.where("doc_id IS NOT NULL")
    pieces = staged(cut_pieces(documents, tokenizer_path, capacity, end_id), "pack-pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = documents.sparkSession.createDataFrame(window_plan(counts, capacity), PLAN)
    ranked = numbered_in_groups(
        pieces.withColumn("_piece", F.struct("doc_id", "start")), "length", "_piece", "_rank"
    ).drop("_piece")
    fits = (F.col("_length") == F.col("length")) & (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("end_rank"))
    nth = F.col("_rank") - F.col("first_rank")
    return (
        ranked.withColumnRenamed("length", "_length")
        .join(F.broadcast(plan), fits)
        .select(
            "doc_id",
            "start",
            F.col("_length").cast("long").alias("length"),
            "ids_crc32",
            "doc_tokens",
            (F.col("first_sequence") + F.floor(nth / F.col("uses"))).cast("long").alias("sequence_id"),
            (F.col("first_offset") + (nth % F.col("uses")) * F.col("_length")).cast("long").alias("offset"),
        )
    )
