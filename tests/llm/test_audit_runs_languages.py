"""Source differences, periodic runs and languages, against plain versions."""

from __future__ import annotations

import hashlib

import duckdb
import numpy as np
import pytest

from pulsekit.llm.language_id import Training, identify_languages
from pulsekit.llm.periodic_runs import Extensions, periodic_runs, runs_of
from pulsekit.llm.queries import run_digests, source_audit, text_languages
from pulsekit.llm.reference_sql import SOURCE_AUDIT
from pulsekit.llm.source_audit import shares, source_divergence, term_stripes

EMPTY = "doc_id long, text string, lang string, source string"


def by_sql(documents) -> list[tuple]:
    frame = documents.select("text", "lang", "source").toPandas()
    con = duckdb.connect()
    con.register("documents", frame)
    return sorted(con.execute(SOURCE_AUDIT).fetchall())


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("table_set", ["small_dir", "mid_dir", "odd_dir"])
def test_source_audit(spark, request, table_set):
    folder = request.getfixturevalue(table_set)
    found = source_audit(spark, folder)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert rows_of(found) == by_sql(spark.read.parquet(f"{folder}/documents.parquet"))


def test_source_audit_of_odd_rows(spark):
    """Made-up rows: nulls, ties, a language without kept terms and one with a single source."""
    rows = [("Tea tea, TEA2tea", "xx", "a"), ("tea milk été", "xx", "b"), (None, "xx", "c"), ("Milk\x00 tea Été", None, "a"), ("", None, None)]
    table = spark.createDataFrame([(*r, i, "part") for i, r in enumerate(rows * 31)], "text string, lang string, source string, doc_id int, part string")
    single = spark.createDataFrame([("only once", "yy", "a"), ("never twice", "yy", "b"), ("alone", "zz", "a")], "text string, lang string, source string")
    both = table.unionByName(single, allowMissingColumns=True)
    assert rows_of(source_divergence(both)) == by_sql(both)
    assert source_divergence(spark.createDataFrame([], EMPTY)).count() == 0


def test_spilled_stripes_change_nothing(documents):
    sources = {lang: [f"src{i}" for i in range(20)] for lang in ("de", "en", "es", "fr")}
    stripes = lambda size: sorted(map(tuple, term_stripes(documents, sources, 3, size).collect()))
    assert len(stripes(2_000_000)) > 100 and stripes(500) == stripes(2_000_000)


def test_shares_are_exact():
    counts = np.array([0, 1, 7 * 10**14, 10**15])
    whole = 3 * 10**15 + 5 * 10**6
    assert shares(counts, 3 * 10**15, 10**6).tolist() == [1 + 10**9 * (n + 5) // whole for n in counts.tolist()]


def plain_runs(words: list) -> list[tuple]:
    """Every stretch of equal words q apart, for all q; the smallest q of a stretch counts."""
    found: dict = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(6, 4 * q):
                found.setdefault((start, i + q - start), q)
            i += 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda run: (run[0], run[2]))


def looped_words(rng) -> list[int]:
    """Made-up words over a small alphabet, half of them periodic with a few changes."""
    size = int(rng.integers(0, 120))
    words = rng.integers(1, 4, size=size)
    if size and rng.random() < 0.5:
        words = np.resize(words[: rng.integers(1, 20)], size)
        words[rng.integers(0, size, size=2)] = rng.integers(1, 4, size=2)
    return words.tolist()


def test_runs():
    rng = np.random.default_rng(4)
    for _ in range(400):
        words = looped_words(rng)
        assert [tuple(r) for r in runs_of(np.array(words, dtype=np.int64), len(words)).tolist()] == plain_runs(words), words


def test_common_extensions():
    words = np.random.default_rng(5).integers(1, 3, size=300)
    words[150:280] = words[10:140]
    extensions = Extensions(words)
    a, b = np.triu_indices(300, 1)
    expected = [next((k for k in range(300 - j) if words[i + k] != words[j + k]), 300 - j) for i, j in zip(a, b)]
    assert extensions.common(a, b).tolist() == expected


def plain_digest(text: str | None) -> tuple:
    words = (text or "").encode().split()
    runs = plain_runs(words)
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    s, n, q = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None, None, None)
    lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
    kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
    return len(runs), s, n, q, runs and 1000 * n // q or None, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest()


def test_run_digests(spark, odd_texts, odd_documents):
    rng = np.random.default_rng(6)
    loops = spark.createDataFrame([(i, " ".join(f"w{k}" for k in looped_words(rng))) for i in range(200)], "doc_id long, text string")
    small = odd_documents.where("length(text) < 3000 OR text IS NULL")
    for table in (odd_texts.where("length(text) < 3000 OR text IS NULL"), small, loops):
        expected = sorted((r["doc_id"], *map(str, plain_digest(r["text"]))) for r in table.select("doc_id", "text").collect())
        assert sorted((r[0], *map(str, r[1:])) for r in run_digests(table).collect()) == expected


def test_runs_of_long_and_empty_tables(spark, odd_texts):
    long = periodic_runs(odd_texts.where("length(text) > 3000")).collect()
    assert [(r["n_words"], r["runs"]) for r in long] == [(30_000, [])] * 2
    assert periodic_runs(spark.createDataFrame([], EMPTY)).count() == 0


def test_languages_of_held_out_texts(spark, mid_dir):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang", "text")
    found = text_languages(spark, mid_dir)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"] and found.count() == documents.count()
    judged = found.where("held_out").join(documents.where("length(text) >= 40"), "doc_id").collect()
    assert len(judged) > 100
    assert sum(r["lang"] == r["lang_pred"] for r in judged) >= 0.97 * len(judged)
    assert all(0 <= r["score"] <= 1 for r in judged)


def test_languages_of_odd_texts(spark, odd_texts):
    """Texts made up for the test; without letters they have no language."""
    labelled = spark.createDataFrame(
        [(i, lang, text * 9) for i in range(40) for lang, text in (("aa", "kana tiki "), ("bb", "Über größe "))] + [(99, None, "x"), (98, "aa", None)],
        "doc_id long, lang string, text string",
    )
    rule = Training(texts=40, epochs=8)
    found = {r["doc_id"]: r for r in identify_languages(odd_texts, labelled, rule).collect()}
    assert [found[i]["lang_pred"] for i in range(3)] == ["und"] * 3 and found[0]["score"] == 0
    assert all(found[i]["lang_pred"] in ("aa", "bb") for i in range(3, 15))
    told = identify_languages(labelled.where("text IS NOT NULL AND lang IS NOT NULL"), labelled, rule)
    assert told.join(labelled.select("doc_id", "lang").distinct(), "doc_id").where("lang = lang_pred").count() >= 80
    marks = spark.createDataFrame([(1, "½ 12 %"), (2, "die größe über")], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in identify_languages(marks, labelled, rule).collect()} == {1: "und", 2: "bb"}
    assert {r["lang_pred"] for r in identify_languages(odd_texts, labelled.where("doc_id < 0"), rule).collect()} == {"und"}
    assert identify_languages(spark.createDataFrame([], EMPTY), labelled, rule).count() == 0
