"""Language of a text by a small convolutional network over its bytes.

The network slides filters of several widths over a window of bytes, keeps each
filter's largest response and weighs these into one probability a language.  It
is trained in numpy on a bounded number of labelled windows and then reads all
windows of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PREDICTIONS = "doc_id long, lang_pred string, score double"

# A-Z in lower case, ASCII digits and marks as spaces: only letters tell languages apart.
_LETTER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


@dataclass(frozen=True)
class Training:
    """What the network looks like and how much labelled text it may see.

    At most ``texts`` labelled texts a language, picked by a hash of their id,
    give ``windows`` windows of ``window`` bytes each, spread over the text.
    """

    window: int = 256
    widths: tuple[int, ...] = (2, 3, 4)
    filters: int = 16
    texts: int = 600
    windows: int = 3
    epochs: int = 6
    batch: int = 64
    rate: float = 0.003


def letters_of(text: str) -> np.ndarray:
    """The text's bytes, with one space for every stretch that holds no letters."""
    return np.frombuffer(b" ".join(text.encode("utf-8", "replace").translate(_LETTER_BYTES).split()), dtype=np.uint8)


def windows_of(data: np.ndarray, window: int) -> np.ndarray:
    """All bytes in rows of ``window``; the last one is filled up with zeros."""
    rows = max(1, -(-len(data) // window))
    padded = np.zeros(rows * window, dtype=np.uint8)
    padded[: len(data)] = data
    return padded.reshape(rows, window)


@dataclass
class ByteNetwork:
    """Filters as one table of weights a place and byte, then a softmax layer."""

    langs: list[str]
    filters: list[np.ndarray] = field(default_factory=list)
    shifts: list[np.ndarray] = field(default_factory=list)
    output: np.ndarray = None
    bias: np.ndarray = None

    @classmethod
    def fresh(cls, langs: list[str], rule: Training) -> ByteNetwork:
        rng = np.random.default_rng(5)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        return cls(
            langs,
            [draw(width, 256, rule.filters) for width in rule.widths],
            [np.zeros(rule.filters, dtype=np.float32) for _ in rule.widths],
            draw(len(rule.widths) * rule.filters, len(langs)),
            np.zeros(len(langs), dtype=np.float32),
        )

    def _responses(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each width: the filters' responses at every place of the windows, and their shifts."""
        for weights, shift in zip(self.filters, self.shifts):
            reach = rows.shape[1] - len(weights) + 1
            response = weights[0][rows[:, :reach]]
            for i in range(1, len(weights)):
                response += weights[i][rows[:, i : i + reach]]
            yield response, shift

    def largest(self, rows: np.ndarray) -> np.ndarray:
        """Each filter's largest response in every window, not below 0."""
        most = [response.max(axis=1) + shift for response, shift in self._responses(rows)]
        return np.maximum(np.concatenate(most, axis=1), 0)

    def log_shares(self, features: np.ndarray) -> np.ndarray:
        """Log probability of every language for each window."""
        score = features @ self.output + self.bias
        score -= score.max(axis=1, keepdims=True)
        return score - np.log(np.exp(score).sum(axis=1, keepdims=True))

    def _gradients(self, rows: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        features = self.largest(rows)
        places = [response.argmax(axis=1) for response, _ in self._responses(rows)]
        error = np.exp(self.log_shares(features))
        error[np.arange(len(rows)), wanted] -= 1
        error /= len(rows)
        back = (error @ self.output.T) * (features > 0)
        filters, shifts, at = [], [], 0
        for weights, place in zip(self.filters, places):
            part = back[:, at : at + weights.shape[2]]
            grown = np.zeros_like(weights)
            for i in range(len(weights)):
                np.add.at(grown[i], (np.take_along_axis(rows, place + i, axis=1), np.arange(weights.shape[2])), part)
            filters.append(grown)
            shifts.append(part.sum(axis=0))
            at += weights.shape[2]
        return [*filters, *shifts, features.T @ error, error.sum(axis=0)]

    def train(self, rows: np.ndarray, wanted: np.ndarray, rule: Training) -> None:
        """Adam steps over shuffled batches, the same on every run."""
        values = [*self.filters, *self.shifts, self.output, self.bias]
        mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        rng, step = np.random.default_rng(6), 0
        for _ in range(rule.epochs):
            order = rng.permutation(len(rows))
            for at in range(0, len(rows), rule.batch):
                step += 1
                part = order[at : at + rule.batch]
                for value, m, s, slope in zip(values, mean, square, self._gradients(rows[part], wanted[part])):
                    m += 0.1 * (slope - m)
                    s += 0.001 * (slope * slope - s)
                    value -= rule.rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)


def _labelled_windows(labelled: DataFrame, rule: Training) -> pd.DataFrame:
    """A bounded number of windows (lang, doc_id, bytes) of labelled texts."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for doc_id, lang, text in zip(frame["doc_id"], frame["lang"], frame["text"]):
                rows = windows_of(letters_of(text), rule.window)
                picked = np.unique(np.linspace(0, len(rows) - 1, rule.windows).astype(int))
                found.extend((lang, doc_id, rows[i].tobytes()) for i in picked if rows[i].any())
            yield pd.DataFrame(found, columns=["lang", "doc_id", "bytes"])

    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    picked = usable.select("doc_id", "lang").withColumn("_turn", turn).where(F.col("_turn") <= rule.texts).select("doc_id").distinct()
    chosen = usable.join(F.broadcast(picked), "doc_id", "left_semi")
    return chosen.mapInPandas(cut, "lang string, doc_id long, bytes binary").toPandas().sort_values(["lang", "doc_id", "bytes"])


def train_network(labelled: DataFrame, rule: Training = Training()) -> ByteNetwork | None:
    """A network for the languages of ``labelled`` (doc_id, text, lang); None if it has none."""
    found = _labelled_windows(labelled, rule)
    if found.empty:
        return None
    langs = sorted(found["lang"].unique())
    network = ByteNetwork.fresh(langs, rule)
    rows = np.frombuffer(b"".join(found["bytes"]), dtype=np.uint8).reshape(len(found), rule.window)
    network.train(rows, found["lang"].map({lang: i for i, lang in enumerate(langs)}).to_numpy(), rule)
    return network


def identify_languages(documents: DataFrame, labelled: DataFrame, rule: Training = Training(), block: int = 512) -> DataFrame:
    """Return doc_id, lang_pred and score for every document.

    The windows of a text vote by their summed log probabilities; ``score`` is
    the mean probability of the winner over the windows.  Every byte of the
    text is read, ``block`` windows at a time, whatever its length.

    Texts that are null or hold no letter are ``und`` with score 0, and so are
    all texts if nothing labelled was given.  Repeated rows are each returned.
    """
    network = train_network(labelled, rule)

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spoken = [i for i, text in enumerate(frame["text"]) if network and text and any(map(str.isalpha, text))]
            langs, scores = np.full(len(frame), "und", dtype=object), np.zeros(len(frame))
            waiting, size = [], 0
            for i in spoken:
                rows = windows_of(letters_of(frame["text"].iat[i]), rule.window)
                waiting.append((i, rows))
                size += len(rows)
                if size >= block or i == spoken[-1]:
                    for place, shares in _votes(network, waiting, block):
                        best = int(shares.sum(axis=0).argmax())
                        langs[place], scores[place] = network.langs[best], np.exp(shares[:, best]).mean()
                    waiting, size = [], 0
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": langs, "score": np.clip(scores, 0, 1)})

    return documents.select("doc_id", "text").mapInPandas(judge, PREDICTIONS)


def _votes(network: ByteNetwork, texts: list[tuple[int, np.ndarray]], block: int) -> Iterator[tuple[int, np.ndarray]]:
    """Log probabilities of all windows of each text."""
    rows = np.concatenate([rows for _, rows in texts])
    shares = np.concatenate([network.log_shares(network.largest(rows[at : at + block])) for at in range(0, len(rows), block)])
    ends = np.cumsum([len(rows) for _, rows in texts])
    for (place, own), end in zip(texts, ends):
        yield place, shares[end - len(own) : end].astype(float)
