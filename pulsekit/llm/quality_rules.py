"""Line-first cleaning of documents with Spark expressions only.

Every line is judged by itself (punctuation, navigation, boilerplate,
shouting); failing lines are removed, and a document that loses too much of
its text that way, is too short or repeats itself is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.words import WHITE_SPACE, let, without, word_array

SYMBOLS = "#*$%&|<>"
# Phrases of cookie notices, menus and page footers, in lower case.
BOILERPLATE = (
    "accept all cookies",
    "all rights reserved",
    "click here to",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "sign up for our newsletter",
    "terms of use",
    "this site uses cookies",
)
# Characters that end a sentence or the quotation or bracket around it.
LINE_ENDS = ".!?…:;,\"'”’»)]"


@dataclass(frozen=True)
class LineRules:
    """Limits of the line and document rules.

    ``min_words``: a document has at least so many words.
    ``max_repeat_percent``: of its words in repeated eight-word windows.
    ``phrase_words``: a line fails if it has a boilerplate phrase for every so
    many words or fewer; a long text may mention a few.
    ``min_line_words``: a line with fewer words fails if no mark ends it, as
    entries of menus and footers do; a text loses its headings with them.
    ``max_separators``: of ``|`` in a line; menus and flattened tables have more.
    ``shout_marks``: doubled exclamation marks in a line that count as shouting.
    ``mark_words``: separators and shouting fail a line only if it has one for
    every so many words or fewer.
    ``least_symbols``: in a line, from which it fails if it has more than one
    for every two words.
    ``max_lost_percent``: of a document's word characters on removed lines.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    phrase_words: int = 20
    min_line_words: int = 4
    max_separators: int = 2
    shout_marks: int = 3
    mark_words: int = 10
    least_symbols: int = 3
    max_lost_percent: int = 40


def _word_chars(text: Column) -> Column:
    return F.char_length(without(text, WHITE_SPACE))


def _count(text: Column, part: str) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(part), F.lit("")))) / len(part)


def _any_phrase(lower: Column) -> Column:
    return reduce(or_, (F.contains(lower, F.lit(phrase)) for phrase in BOILERPLATE))


def _repeated_words(words: Column, window: int = 8) -> Column:
    """Words covered by windows whose word sequence occurs twice or more.

    Windows are compared by hash: sorted with their positions, a repeated
    window has an equal neighbour.  Each repeated window covers the words up
    to the next repeated window's start, ``window`` at most.
    """

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts,
            lambda start, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - start, F.lit(window))),
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(ordered: Column) -> Column:
        same = lambda row, other: F.coalesce(row["hash"] == other["hash"], F.lit(False))
        found = F.filter(
            ordered,
            lambda row, i: same(row, F.get(ordered, i + 1)) | ((i > 0) & same(row, F.get(ordered, i - 1))),
        )
        return let(F.array_sort(F.transform(found, lambda row: row["at"])), covered)

    def from_windows(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(F.array_sort(placed), repeated)
        )

    def from_words(hashed: Column) -> Column:
        every = F.transform(hashed, lambda h, i: F.xxhash64(h, *(F.get(hashed, i + k) for k in range(1, window))))
        return let(F.slice(every, 1, F.size(hashed) - window + 1), from_windows)

    return F.when(F.size(words) <= window, F.lit(0)).otherwise(
        let(F.transform(words, lambda w: F.xxhash64(w)), from_words)
    )


def _line_passes(line: Column, rules: LineRules) -> Column:
    """Blank lines pass: they hold no text to judge.

    Marks count in proportion to the line, as a text without line breaks is one.
    """
    symbols = F.char_length(line) - F.char_length(without(line, SYMBOLS))
    words, lower = F.size(word_array(line)), F.lower(line)
    phrases = reduce(add, (_count(lower, phrase) for phrase in BOILERPLATE))
    separators, shouts = _count(line, "|"), _count(line, "!!")
    last = F.substring(F.rtrim(line, F.lit(WHITE_SPACE)), -1, 1)
    return ~(
        ((words > 0) & (words < rules.min_line_words) & ~F.contains(F.lit(LINE_ENDS), last))
        | (_any_phrase(lower) & (rules.phrase_words * phrases >= words))
        | ((separators > rules.max_separators) & (rules.mark_words * separators >= words))
        | ((shouts >= rules.shout_marks) & (rules.mark_words * shouts >= words))
        | ((symbols >= rules.least_symbols) & (2 * symbols > _count(line, " ") + 1))
    )


def _short_line(words: int) -> str:
    """Pattern of a line with fewer words and no mark at its end."""
    ends = "".join(f"\\{c}" for c in LINE_ENDS)
    return rf"(?:^|\n)[ \t\x0B\f\r]*(?:[^ \t-\r]+[ \t\x0B\f\r]+){{0,{words - 2}}}[^ \t-\r]*[^ \t-\r{ends}][ \t\x0B\f\r]*(?:\n|$)"


def _passing_lines(text: Column, rules: LineRules) -> Column:
    """Count and text of the lines that pass; most texts have nothing to look into."""
    suspect = (
        F.contains(text, F.lit("!!"))
        | (F.octet_length(without(text, SYMBOLS)) < F.octet_length(text))
        | _any_phrase(F.lower(text))
        | F.rlike(text, F.lit(_short_line(rules.min_line_words)))
    )
    lines = F.filter(F.split(text, "\n"), lambda line: _line_passes(line, rules))
    result = lambda count, kept: F.struct(count.cast("long").alias("lines"), kept.alias("text"))
    return F.when(suspect, let(lines, lambda kept: result(F.size(kept), F.array_join(kept, "\n")))).otherwise(
        result(_count(text, "\n") + 1, text)
    )


def judge_documents(documents: DataFrame, rules: LineRules = LineRules(), text: str = "text") -> DataFrame:
    """Add quality figures, the cleaned text and the verdict to each document.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, n_removed_lines, cleaned_text and kept; columns of the same
    names are replaced, all others kept.  A null text counts as empty: zero
    figures, not kept.  Repeated documents are judged alike.
    """
    figures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
               "n_removed_lines", "cleaned_text", "kept")
    body = F.coalesce(F.col(text), F.lit(""))
    filled = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    counts = let(
        word_array(body),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"), _repeated_words(words).cast("long").alias("n_repeat_words")
        ),
    )
    by_line = let(
        filled, lambda kept: (F.size(kept) - F.size(F.array_distinct(kept))).cast("long")
    )
    others = [c for c in documents.columns if c not in figures]
    measured = documents.select(
        F.struct(*others).alias("_row"),
        counts.alias("_counts"),
        _word_chars(body).cast("long").alias("word_chars"),
        (F.octet_length(body) - F.octet_length(without(body, SYMBOLS))).cast("long").alias("n_symbols"),
        by_line.alias("n_dup_lines"),
        (_count(body, "\n") + 1).cast("long").alias("_lines"),
        _passing_lines(body, rules).alias("_passed"),
    )
    n_words, n_repeat = F.col("_counts.n_words"), F.col("_counts.n_repeat_words")
    base_failed = (n_words < rules.min_words) | (100 * n_repeat > rules.max_repeat_percent * n_words)
    lost = F.when(F.col("_lines") == F.col("_passed.lines"), 0).otherwise(
        F.col("word_chars") - _word_chars(F.col("_passed.text"))
    )
    return measured.select(
        "_row.*",
        n_words.alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        n_repeat.alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (F.col("_lines") - F.col("_passed.lines")).alias("n_removed_lines"),
        F.col("_passed.text").alias("cleaned_text"),
        (~base_failed & (100 * lost <= rules.max_lost_percent * F.col("word_chars"))).alias("kept"),
    )
