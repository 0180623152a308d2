"""Text operators against plain versions, on odd rows and sample tables."""

from __future__ import annotations

import os
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest

from pulsekit.llm.minhash_dedup import NearCopies, near_duplicates
from pulsekit.llm.packing import WordEncoder, fullest, pack_documents, window_plan
from pulsekit.llm.quality_rules import BOILERPLATE, judge_documents
from pulsekit.llm.sharding import balanced_shards, longest_first
from pulsekit.llm.substring_dedup import merged_ranges, remove_repeated_passages
from pulsekit.llm.token_counts import SpanEncoder, allocate, count_section_tokens
from pulsekit.llm.words import run_hashes

from . import plain

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TABLES = ["odd_texts", "documents", "odd_documents"]


def texts_of(df) -> dict:
    return {r["doc_id"]: r["text"] for r in df.select("doc_id", "text").collect()}


@pytest.fixture(params=TABLES)
def table(request):
    return request.getfixturevalue(request.param)


def test_run_hashes_tell_sequences_apart():
    words = [b"a", b"b", b"a", b"b", b"ab", b"a", b"b"]
    hashes = run_hashes(words, 2)
    pairs = list(zip(words, words[1:]))
    assert len(hashes) == 6
    assert all((hashes[i] == hashes[j]) == (pairs[i] == pairs[j]) for i in range(6) for j in range(6))
    assert len(run_hashes(words, 8)) == 0


@pytest.mark.parametrize("width", [2, 5])
def test_near_copies(table, width):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(table, NearCopies(width)).collect()}
    assert found == plain.near_copies(texts_of(table), width, 80)


def test_near_copies_of_a_large_group(spark):
    """A chain of edits (made up): neighbours are near copies, its ends are not."""
    base = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join(f"edit{k}" if k < i else w for k, w in enumerate(base))) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(table).collect()}
    assert set(found.values()) == {0} and len(found) == 60


def test_removed_passages(table):
    texts = texts_of(table)
    expected = plain.without_repeats(texts, 50)
    cut = remove_repeated_passages(table)
    assert cut.columns == table.columns and cut.count() == table.count()
    for row in cut.select("doc_id", "text").collect():
        assert plain.words_of(row["text"]) == expected[row["doc_id"]], row["doc_id"]
        if expected[row["doc_id"]] == plain.words_of(texts[row["doc_id"]]):
            assert row["text"] == texts[row["doc_id"]]


def test_full_sketch_changes_no_result(documents):
    from pulsekit.llm.substring_dedup import repeated_windows

    spans = lambda bits: {r["doc_id"]: sorted(r["starts"]) for r in repeated_windows(documents, bits=bits).collect()}
    assert spans(20) == spans(27)


def test_near_copy_is_one_range(spark):
    """Its many repeated windows are stored as the range they cover."""
    windows = spark.createDataFrame([(1, list(range(340, -1, -1))), (2, [0, 50, 101, 7, 7])], "doc_id long, starts array<int>")
    found = {r["doc_id"]: (r["begins"], r["ends"]) for r in merged_ranges(windows, 50).collect()}
    assert found == {1: ([0], [390]), 2: ([0, 101], [100, 151])}


def test_ranges_above_the_limit_are_shuffled(table):
    expected = plain.without_repeats(texts_of(table), 50)
    cut = remove_repeated_passages(table, broadcast_bytes=-1)
    assert "SortMergeJoin" in cut._jdf.queryExecution().executedPlan().toString()
    assert {i: plain.words_of(t) for i, t in texts_of(cut).items()} == expected


def test_quality_figures(table):
    judged = judge_documents(table)
    assert set(table.columns) <= set(judged.columns)
    rows = judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept").collect()
    texts = texts_of(table)
    assert len(rows) == table.count()
    for row in rows:
        assert tuple(row)[1:7] == plain.quality_figures(texts[row["doc_id"]]), row["doc_id"]
        assert not (row["base_failed"] and row["kept"])


def test_failing_lines_go_and_sound_lines_stay(spark):
    prose = "A line of plain prose with enough words to be kept in the text."
    more = "Its second paragraph says something else, and says it in whole sentences."
    text = "\n".join([prose, "Home | News | Sport | Contact", "", more, "Please enable JavaScript to continue."])
    table = spark.createDataFrame([(1, text), (2, "Home | News | Sport | More\n" * 9 + prose * 2)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in judge_documents(table).collect()}
    assert rows[1]["kept"] and rows[1]["cleaned_text"] == "\n".join([prose, "", more])
    assert not rows[2]["kept"]


def test_menus_fail_by_their_short_lines(spark):
    """Texts made up for the test: an article under a menu and over a footer, and a menu alone."""
    prose = ["Short.", "He said \"no\"", "A line of prose may end without a mark", "Another one ends with one, as most of them do.", "", "Why?"] * 3
    menu, footer = ["Home", "About us", " Sign in\t", "News and sport"], ["Contact", "Careers", "Site map"]
    texts = ["\n".join([*menu, *prose, *footer]), "\n".join(menu * 9), "\n".join(prose)]
    rows = {r["doc_id"]: r for r in judge_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert rows[0]["cleaned_text"] == "\n".join(prose) and rows[0]["n_removed_lines"] == 7
    assert rows[1]["cleaned_text"] == "" and not rows[1]["kept"]
    assert rows[2]["cleaned_text"] == texts[2] and rows[2]["n_removed_lines"] == 0


def test_long_line_may_mention_boilerplate(spark):
    """One-line texts made up for the test: an article, the same with a few marks, and a menu."""
    article = [f"word{i}" for i in range(900)]
    mentions = list(article)
    for i, phrase in enumerate(BOILERPLATE):
        mentions[100 * i] = phrase
    marks = [w + " |" * (i % 200 == 0) + "!!" * (i % 200 == 100) for i, w in enumerate(article)]
    menu = [f"item{i} |  " for i in range(60)]
    footer = [f"Read our privacy policy and terms of use, part {i}." for i in range(9)]
    texts = [" ".join(words) for words in (mentions, marks, menu, footer)]
    rows = judge_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r["doc_id"]: (r["kept"], r["cleaned_text"]) for r in rows}
    assert found == {0: (True, texts[0]), 1: (True, texts[1]), 2: (False, ""), 3: (False, "")}


def test_packed_tokens_come_back(table):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = pack_documents(table, TOKENIZER).collect()
    pieces, sequences = defaultdict(set), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].add((r["start"], r["length"], r["ids_crc32"], r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text in texts_of(table).items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        at = 0
        for start, length, crc, total in sorted(pieces[doc_id]):
            assert start == at and total == len(ids)
            assert crc == zlib.crc32(struct.pack(f"<{length}I", *ids[start : start + length]))
            at += length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 4096
    tokens = sum(length for parts in sequences.values() for _, length in parts)
    assert len(sequences) <= -(-tokens // 4096) + 1
    assert set(sequences) == set(range(len(sequences)))


def test_fill_is_the_closest_possible():
    rng = np.random.default_rng(3)
    for _ in range(200):
        counts = {int(k): int(rng.integers(1, 4)) for k in rng.integers(1, 30, size=4)}
        fill = fullest(counts, 50)
        largest = max(counts)
        reach = {largest}
        for length, n in counts.items():
            reach = {r + k * length for r in reach for k in range(n + 1 - (length == largest))}
        assert sum(k * n for k, n in fill.items()) == max(r for r in reach if r <= 50)
        assert fill[largest] and all(n <= counts[k] for k, n in fill.items())


def test_plan_places_every_piece_once():
    counts = {4096: 3, 4000: 2, 96: 5, 1: 7, 2048: 3}
    placed = defaultdict(int)
    for length, first, end, *_ in window_plan(counts, 4096):
        assert placed[length] == first
        placed[length] = end
    assert dict(placed) == counts
    assert window_plan({}, 4096) == []


def test_word_ids_equal_whole_text_ids():
    encoder = WordEncoder(TOKENIZER, max_words=3)
    texts = ["Plain words, don't 'quote' 42!", "Ünïcode\x85and\u2028breaks", "", None, "again Plain words,"]
    for _ in range(2):
        for text, ids in zip(texts, encoder.encode(texts)):
            whole = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
            assert ids == struct.pack(f"<{len(whole)}I", *whole)


def test_halves_of_words_give_the_same_ids(documents):
    """All words of the sample, and some made up from letters and marks next to each other."""
    encoder = WordEncoder(TOKENIZER)
    assert encoder.parted
    words = {w for text in texts_of(documents).values() for w in plain.words_of(text)}
    pieces = ["a", "É", "ß", "Don", "_", "'s", "'", "...", "<|", "7", "x\u0301", "İ", "µ", "ŉ", "`~", ",\"", "\x00"]
    words |= {f"{a}{b}{c}".encode() for a in pieces for b in pieces for c in pieces}
    words = [w.decode() for w in words]
    whole = encoder.tokenizer.encode_batch(words, add_special_tokens=False)
    assert encoder.encode(words) == [struct.pack(f"<{len(w.ids)}I", *w.ids) for w in whole]


def test_special_token_in_a_text_is_one_id():
    ids = WordEncoder(TOKENIZER).encode(["<|endoftext|>", "a<|endoftext|>b"])
    assert ids[0] == struct.pack("<I", 49407) and len(ids[1]) == 12


def test_shards_are_even_and_keep_copies_together(table):
    rows = balanced_shards(table, shards=4).collect()
    texts = texts_of(table)
    assert len(rows) == table.count()
    load, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
        load[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[data].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(shards) == 1 for shards in homes.values())
    largest = max(sum(r["size"] for r in rows if (texts[r["doc_id"]] or "").encode() == data) for data in homes) if len(homes) < 50 else 0
    assert max(load.values()) <= max(largest, sum(load.values()) / 4 * 1.02)


def test_longest_first():
    assert longest_first([(0, 7), (1, 5), (2, 4), (3, 3), (4, 1)], 2) == {0: 0, 1: 1, 2: 1, 3: 0, 4: 1}


def test_section_tokens_add_up(table):
    encoder = SpanEncoder(RANKS)
    totals, sections = defaultdict(int), defaultdict(set)
    for r in count_section_tokens(table, RANKS).collect():
        totals[r["doc_id"]] += r["n_tokens"]
        sections[r["doc_id"]].add((r["section"], r["start_byte"], r["end_byte"]))
    copies = defaultdict(int)
    for r in table.select("doc_id").collect():
        copies[r["doc_id"]] += 1
    for doc_id, text in texts_of(table).items():
        assert totals[doc_id] == copies[doc_id] * len(encoder.encoding.encode_ordinary(text or ""))
        data, lines = (text or "").encode(), (text or "").split("\n")
        assert [data[a:b].decode().removesuffix("\n") for _, a, b in sorted(sections[doc_id])] == lines


def test_crossing_tokens_go_to_the_larger_part():
    tokens, shared = allocate(np.array([2, 6, 8, 12]), np.array([3, 7, 10, 12]))
    # Bytes 2-6 lie 1 to 3, 6-8 lie 1 to 1 (the earlier wins), 8-12 lie 2 to 2.
    assert tokens.tolist() == [1, 2, 1, 0] and shared.tolist() == [0, 2, 1, 0]


@pytest.mark.parametrize("columns", ["doc_id long, text string"])
def test_empty_tables(spark, columns):
    empty = spark.createDataFrame([], columns)
    assert near_duplicates(empty).count() == 0
    assert remove_repeated_passages(empty).count() == 0
    assert judge_documents(empty).count() == 0
    assert pack_documents(empty, TOKENIZER).count() == 0
    assert balanced_shards(empty, 3).count() == 0
    assert count_section_tokens(empty, RANKS).count() == 0
