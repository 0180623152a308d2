"""Query columns against plain versions, and input that is empty, equal or extreme."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import defaultdict

import pytest

import corpus_pipeline
from pulsekit.llm import queries
from pulsekit.llm.mixing import mixing_rates
from pulsekit.llm.token_counts import SpanEncoder, count_section_tokens
from pulsekit.llm.url_filter import UrlRule, judge_urls
from pulsekit.llm.vector_dedup import interval_size, linked_vectors

from . import plain

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def texts_in(spark, folder: str) -> dict:
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


@pytest.mark.parametrize("table_set", ["small_dir", "odd_dir"])
def test_passage_removal_columns(spark, request, table_set):
    folder = request.getfixturevalue(table_set)
    texts = texts_in(spark, folder)
    kept = plain.without_repeats(texts, 50)
    expected = {
        i: (len(plain.words_of(t)), len(plain.words_of(t)) - len(kept[i]), hashlib.sha256(b" ".join(kept[i])).hexdigest())
        for i, t in texts.items()
    }
    rows = queries.passage_removal(spark, folder).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in rows} == expected


def test_document_shard_columns(spark, small_dir):
    texts = texts_in(spark, small_dir)
    slots = defaultdict(list)
    for r in queries.document_shards(spark, small_dir).collect():
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 8, zlib.crc32(data), "bytes", None)
        slots[r["shard"]].append(r["slot"])
    assert set(slots) <= set(range(24)) and sum(map(len, slots.values())) == len(texts)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


def by_sections(encoder: SpanEncoder, text: str) -> list[int]:
    """Tokens of each line, byte by byte: a token goes to the line with most of its bytes."""
    line_of = [n for n, line in enumerate(text.split("\n")) for _ in line.encode() + b"\n"]
    counts, at = [0] * (text.count("\n") + 1), 0
    for end in encoder.token_ends(text).tolist():
        lines = line_of[at:end]
        counts[max(dict.fromkeys(lines), key=lines.count)] += 1
        at = end
    return counts


def test_tokens_of_each_section(spark, documents, odd_texts):
    encoder = SpanEncoder(RANKS)
    for table in (documents.where("doc_id % 5 = 0"), odd_texts.dropDuplicates(["doc_id"])):
        found = defaultdict(dict)
        for r in count_section_tokens(table, RANKS).collect():
            found[r["doc_id"]][r["section"]] = r["n_tokens"]
        for row in table.select("doc_id", "text").collect():
            counts = found[row["doc_id"]]
            assert [counts[i] for i in range(len(counts))] == by_sections(encoder, row["text"] or ""), row["doc_id"]


def test_any_amount_of_white_space_has_tokens(spark):
    encoder = SpanEncoder(RANKS)
    for text in ("a" + " " * 10_500 + "b", "a" + " " * 10_500, "\n" * 10_001 + "b c", "x" + " " * 10_000 + "\t7" + " " * 12_000):
        assert encoder.encode(text) == encoder.encoding.encode_ordinary(text)
    table = spark.createDataFrame([(1, "a" + " " * 1_000_000 + "b")], "doc_id long, text string")
    assert count_section_tokens(table, RANKS).first()["end_byte"] == 1_000_002


def test_equal_vectors_and_vectors_of_several_lengths(spark):
    rows = lambda vectors: linked_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in rows([[1.0, 2.0]] * 2)} == {0: (1, 0), 1: (1, 0)}
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in rows([[3.0], [1.0, 0.0], [4.0], [1.0, 0.1], [1.0, 0.0, 0.0], [-1.0]])} == {
        0: (1, 0), 1: (1, 1), 2: (1, 0), 3: (1, 1), 4: (0, 4), 5: (0, 5)
    }


def test_intervals_grow_with_the_table():
    assert interval_size(1_000, 64) == 3_000 and interval_size(10**6, 64) == 13_000
    assert 8 * 768 * interval_size(10**10, 768) <= 10**8


def test_nothing_labelled(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x"), (2, "http://b.com")], "page_id long, url string")
    labelled = spark.createDataFrame([], "url string, blocked int")
    judged = judge_urls(pages, labelled, [UrlRule("org", "/", "block")]).collect()
    assert sorted((r["page_id"], r["host"], r["rule"], r["verdict"]) for r in judged) == [(1, "a.org", "org/", "block"), (2, "b.com", None, "allow")]
    assert judge_urls(pages.limit(0), labelled, []).count() == 0
    docs = spark.createDataFrame([(1, "two words"), (2, None)], "doc_id long, text string")
    mixed = mixing_rates(docs, spark.createDataFrame([], "text string, domain string"), {"clean": 1.0}).collect()
    assert sorted((r["doc_id"], r["n_tokens"], r["copies"]) for r in mixed) == [(1, 2, 1), (2, 0, 1)]


def test_pipeline_of_an_empty_table(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
