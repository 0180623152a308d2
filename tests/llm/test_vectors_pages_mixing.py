"""Vector links, web captures, URL judging and domain mixing."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsekit.config import new_run_folder
from pulsekit.llm.capture_index import archive_and_read_back, look_up, read_records, url_key, write_archives, write_index
from pulsekit.llm.mixing import mixing_rates
from pulsekit.llm.queries import labelled_domains
from pulsekit.llm.url_filter import UrlRule, judge_urls, train_judge, with_host_and_path
from pulsekit.llm.vector_dedup import linked_vectors

from . import plain


def check_links(rows, vectors, least):
    usable = {i: np.asarray(v, float) for i, v in vectors.items() if v and None not in v and np.isfinite(v).all() and any(v)}
    ids = sorted(usable)
    unit = np.stack([usable[i] / np.linalg.norm(usable[i]) for i in ids])
    close = unit @ unit.T >= least
    np.fill_diagonal(close, False)
    roots = plain.groups_of(vectors, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(close))])
    links = dict.fromkeys(vectors, 0) | dict(zip(ids, close.sum(1).tolist()))
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in rows} == {
        i: (links[i], roots[i], roots[i] == i) for i in vectors
    }


@pytest.mark.parametrize("interval_rows", [40, 3000])
def test_linked_vectors(spark, interval_rows):
    """Made-up vectors: loose clusters, copies, scaled copies and unusable ones."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    rows = [(centres[i % 12] + rng.normal(scale=0.25, size=8)).tolist() for i in range(300)]
    rows += [rows[3]] * 5 + [[2 * x for x in rows[7]], None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    check_links(linked_vectors(table, interval_rows=interval_rows).collect(), dict(enumerate(rows)), 0.9)


def test_linked_vectors_of_table(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet").dropDuplicates(["vec_id"])
    vectors = {r["vec_id"]: r["embedding"] for r in table.collect()}
    check_links(linked_vectors(table).collect(), vectors, 0.9)
    assert linked_vectors(table.limit(0)).count() == 0


def test_captures_come_back(spark, odd_dir):
    pages = spark.read.parquet(f"{odd_dir}/pages.parquet").select("page_id", "url", "html").dropDuplicates(["page_id"])
    big, small = "<p>same</p>" * 200, "<p>short</p>"
    more = [(10**6 + i, u, h) for i, (u, h) in enumerate([(None, big), ("http://A.org/x y", big), ("no scheme", big), ("http://a.org", small), ("http://a.org", small), ("", None)])]
    pages = pages.union(spark.createDataFrame(more, pages.schema))
    given = {r["page_id"]: (r["html"] or "").encode() for r in pages.collect()}
    last = {}
    for page_id, payload in given.items():
        if len(payload) >= 1000:
            last[payload] = max(page_id, last.get(payload, -1))
    rows = archive_and_read_back(pages, new_run_folder(spark, "test-captures")).collect()
    assert len(rows) == len(given)
    for r in rows:
        payload = given[r["page_id"]]
        first = last.get(payload, r["page_id"])
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if first == r["page_id"] else ("revisit", first))
        assert r["payload"] is None or bytes(r["payload"]) == payload


def test_lookup_in_many_blocks(spark):
    pages = spark.range(500).select(
        F.col("id").alias("page_id"), F.concat(F.lit("http://h"), F.col("id") % 7, F.lit(".org/"), "id").alias("url"), F.col("id").cast("string").alias("html")
    )
    folder = new_run_folder(spark, "test-lookup")
    top = write_index(write_archives(pages, folder), folder, block_lines=9)
    wanted = pages.where("page_id % 50 = 3").select("page_id", "url").union(spark.createDataFrame([(1, "http://unknown.org/"), (2, "")], "page_id long, url string"))
    found = read_records(look_up(wanted, folder, top), folder).collect()
    assert {r["page_id"]: bytes(r["payload"]) for r in found} == {i: str(i).encode() for i in range(3, 500, 50)}


def test_url_keys_sort_by_domain():
    assert url_key("https://www.A.org/b?c#d") == "org,a,www)/b?c"
    assert url_key("https://a.org") == "org,a)/"
    assert url_key(None) == "-"


def test_hosts_and_paths(spark):
    urls = ["http://WWW.Ex.org/a/b?c#d", "http://Ä.org?x", "x://h#f/g", "no-scheme.org/a", "", None, "a://b://c/d\n/e"]
    rows = with_host_and_path(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    assert [(r["host"], r["path"]) for r in rows] == [
        ("www.ex.org", "/a/b"), ("Ä.org", ""), ("h", ""), ("", ""), ("", ""), ("", ""), ("b:", "//c/d\n/e"),
    ]


@pytest.fixture(scope="module")
def labelled_urls(spark):
    """Made-up URLs: blocked ones have hyphens and digits in their hosts."""
    rows = [(f"http://{'win-' if i % 4 == 0 else 'www.'}site{i * (i % 4 == 0)}.example.{'com' if i % 3 else 'org'}/en/{i}", int(i % 4 == 0)) for i in range(800)]
    return spark.createDataFrame([*rows, (None, 1), ("http://x.org/", None)], "url string, blocked int")


def test_trees_judge_unseen_urls(spark, labelled_urls):
    judge = train_judge(labelled_urls, trees=5)
    unseen = spark.createDataFrame([(f"https://win-more{i}.example.com/de/{i}", "block") for i in range(50)] + [(f"https://www.site.example.org/de/{i}", "allow") for i in range(50)], "url string, truth string")
    rows = judge.score(unseen).collect()
    assert np.mean([r["judged"] == r["truth"] for r in rows]) > 0.95


def test_longest_rule_wins(spark, labelled_urls):
    rules = [UrlRule("org", "/", "block"), UrlRule("a.org", "/en/", "allow")]
    pages = spark.createDataFrame(
        [(1, "http://b.A.org/en/x"), (2, "http://a.org/de"), (3, "http://xa.org/en/"), (4, "http://a.org"), (5, None)], "page_id long, url string"
    )
    rows = {r["page_id"]: r for r in judge_urls(pages, labelled_urls, rules).collect()}
    assert [(rows[i]["rule"], rows[i]["verdict"]) for i in (1, 2, 3)] == [("a.org/en/", "allow"), ("org/", "block"), ("org/", "block")]
    assert rows[4]["rule"] is None and rows[5]["rule"] is None and rows[5]["verdict"] in ("allow", "block")


def test_mix_meets_targets(spark, mid_dir):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet")
    shares = {"clean": 0.9, "low quality": 0.05, "toxic": 0.05}
    rows = mixing_rates(documents, labelled_domains(spark, mid_dir), shares).collect()
    total = sum(r["n_tokens"] for r in rows)
    assert len(rows) == 1000 and all(r["rate"] >= 0 for r in rows)
    for domain, share in shares.items():
        assert sum(r["n_tokens"] * r["rate"] * r["posterior"][domain] for r in rows) == pytest.approx(share * total, abs=0.005 * total)
    written = sum(r["copies"] * r["n_tokens"] for r in rows)
    assert written == pytest.approx(total, rel=0.1)


def test_rare_unwanted_documents_are_not_repeated(spark):
    """Made-up texts: one poor document among 200 sound ones, and far more toxic ones than wanted."""
    text = lambda kind, i: " ".join(f"{kind}{(i * 7 + k) % 40}" for k in range(30))
    kinds = {"clean": range(200), "low quality": range(200, 201), "toxic": range(201, 281)}
    rows = [(i, text(kind[:3], i)) for kind, ids in kinds.items() for i in ids]
    labelled = [(text(kind[:3], i), kind) for kind in kinds for i in range(40)]
    mixed = mixing_rates(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labelled, "text string, domain string"),
        {"clean": 0.8, "low quality": 0.15, "toxic": 0.05}, whole="clean",
    )
    copies = {r["doc_id"]: r["copies"] for r in mixed.collect()}
    assert all(copies[i] >= 1 for i in kinds["clean"])
    assert copies[200] <= 1 and max(copies[i] for i in kinds["toxic"]) <= 1
    assert sum(copies[i] for i in kinds["toxic"]) < 40
    assert sum(copies.values()) < 260


def test_mix_of_odd_texts(spark, odd_texts):
    labelled = spark.createDataFrame([("good plain text", "a"), ("bad text", "b"), (None, "a"), ("x", None)], "text string, domain string")
    assert mixing_rates(odd_texts, labelled, {"a": 1}).count() == odd_texts.count()
    assert mixing_rates(odd_texts.limit(0), labelled, {"a": 1}).count() == 0
    with pytest.raises(ValueError):
        mixing_rates(odd_texts, labelled, {"c": 1})
