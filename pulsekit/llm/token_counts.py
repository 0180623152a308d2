"""Token counts of a document's sections from one encoding of the whole text.

Encoding sections one by one gives other tokens than training sees.  Here the
whole document is encoded once; the tokens' byte spans are then matched with
the sections' spans.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# The word pattern that the rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# More white space at once than the pattern's look-ahead can take; its last character opens the next token.
LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{10000,}")
SECTIONS = "doc_id long, section long, start_byte long, end_byte long, n_tokens long, n_shared long"


class SpanEncoder:
    """Encodes texts and gives each token's end as a byte offset."""

    def __init__(self, ranks_path: str) -> None:
        import tiktoken

        with open(ranks_path, "rb") as file:
            pairs = [line.split() for line in file]
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.unsplit = tiktoken.Encoding("unsplit", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)

    def encode(self, text: str) -> list[int]:
        """Token ids of the text, which may hold any amount of white space."""
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self.encoding.encode_ordinary(text[at : run.start()]) + self.unsplit.encode_ordinary(text[run.start() : end])
            at = end
        return ids + self.encoding.encode_ordinary(text[at:])

    def token_ends(self, text: str) -> np.ndarray:
        return np.cumsum(self.lengths[self.encode(text)])


def allocate(token_ends: np.ndarray, section_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and how many of them reach into another one.

    Sections lie end to end.  A token across a boundary counts for the section
    that holds most of its bytes; if two hold equally many, for the earlier.
    """
    starts = np.concatenate([[0], token_ends[:-1]]) if len(token_ends) else token_ends
    first = np.searchsorted(section_ends, starts, side="right")
    last = np.searchsorted(section_ends, token_ends, side="left")
    owner = first.copy()
    for i in np.flatnonzero(first != last):
        bounds = np.concatenate([[starts[i]], section_ends[first[i] : last[i]], [token_ends[i]]])
        owner[i] += int(np.argmax(np.diff(bounds)))
    count = len(section_ends)
    return np.bincount(owner, minlength=count), np.bincount(owner[first != last], minlength=count)


def section_ends(text: str, separator: str) -> np.ndarray:
    """Byte offsets where sections end; a separator belongs to the section before it."""
    parts = text.split(separator)
    sizes = [len(part.encode()) + len(separator.encode()) for part in parts]
    sizes[-1] -= len(separator.encode())
    return np.cumsum(sizes)


def count_section_tokens(documents: DataFrame, ranks_path: str, separator: str = "\n") -> DataFrame:
    """One row per section of every document, with its share of the tokens.

    Columns: doc_id, section (from 0), start_byte, end_byte, n_tokens and
    n_shared (tokens counted here that cross a boundary).  A document's
    n_tokens add up to the tokens of its whole text.  Empty sections have
    0 tokens; an empty or null text is one empty section.  Rows without a
    doc_id are left out, repeated ones counted each.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = SpanEncoder(ranks_path)
        for frame in frames:
            out: list[pd.DataFrame] = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ends = section_ends(text or "", separator)
                tokens, shared = allocate(encoder.token_ends(text or ""), ends)
                out.append((np.full(len(ends), doc_id), np.arange(len(ends)), np.concatenate([[0], ends[:-1]]), ends, tokens, shared))
            if out:
                yield pd.DataFrame(dict(zip(("doc_id", "section", "start_byte", "end_byte", "n_tokens", "n_shared"), map(np.concatenate, zip(*out)))))

    return documents.where("doc_id IS NOT NULL").select("doc_id", "text").mapInPandas(count, SECTIONS)
