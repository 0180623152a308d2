"""Corpus queries of ``(spark, data_dir)`` over the tables of web pages,
documents, labels and embeddings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.config import new_run_folder
from pulsekit.llm.capture_index import archive_and_read_back
from pulsekit.llm.language_id import identify_languages
from pulsekit.llm.minhash_dedup import NearCopies, near_duplicates
from pulsekit.llm.mixing import mixing_rates
from pulsekit.llm.packing import pack_documents
from pulsekit.llm.periodic_runs import periodic_runs
from pulsekit.llm.quality_rules import judge_documents
from pulsekit.llm.sharding import balanced_shards
from pulsekit.llm.source_audit import source_divergence
from pulsekit.llm.substring_dedup import remove_repeated_passages
from pulsekit.llm.token_counts import count_section_tokens
from pulsekit.llm.vector_dedup import linked_vectors
from pulsekit.llm.words import word_array

DOMAIN_SHARES = {"clean": 0.96, "low quality": 0.03, "toxic": 0.01}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then read all records back through the index."""
    pages = table(spark, data_dir, "pages")
    return archive_and_read_back(pages, new_run_folder(spark, "captures")).drop("payload")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """24 shards of nearly equal bytes, equal texts in one shard."""
    dealt = balanced_shards(table(spark, data_dir, "documents"), shards=24)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training sequences of 4096 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of earlier ones are cut."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    count = lambda name: F.size(word_array(F.coalesce(name, F.lit("")))).cast("long")
    cut = remove_repeated_passages(documents.withColumn("n_words", count("text")))
    kept = cut.select("doc_id", "n_words", word_array(F.coalesce("text", F.lit(""))).alias("kept"))
    n_removed = (F.col("n_words") - F.size("kept")).alias("n_removed")
    return kept.select("doc_id", "n_words", n_removed, F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"))


def labelled_domains(spark: SparkSession, data_dir: str, max_rows: int = 10_000) -> DataFrame:
    """(text, domain) of at most ``max_rows`` labelled documents, to train on.

    The labels are picked by a hash of doc_id before any text is joined, so
    they are few enough to broadcast.
    """
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low quality").otherwise("clean")
    labels = table(spark, data_dir, "labels").select("doc_id", domain.alias("domain"))
    picked = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return table(spark, data_dir, "documents").select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def domain_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates that bring the documents' domains to their target shares."""
    return mixing_rates(table(spark, data_dir, "documents"), labelled_domains(spark, data_dir), DOMAIN_SHARES)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(table(spark, data_dir, "documents"), NearCopies(shingle_words=2))


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return linked_vectors(table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and the verdict of the line rules for every document."""
    return judge_documents(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_removed_lines"
    )


def section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole."""
    return count_section_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return source_divergence(table(spark, data_dir, "documents"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document its number of periodic runs, the longest one, and digests of
    all runs and of the text with each run cut to its first period."""
    found = periodic_runs(documents)
    key = lambda run: F.struct(-run["length"], run["start"], run["period"])
    longest = F.reduce("runs", F.element_at("runs", 1), lambda best, run: F.when(key(run) < key(best), run).otherwise(best))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return (
        found.withColumn("_run", F.when(F.size("runs") > 0, longest))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "_run.start",
            "_run.length",
            "_run.period",
            F.floor(1000 * F.col("_run.length") / F.col("_run.period")).alias("exponent_milli"),
            F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them."""
    documents = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return identify_languages(documents, documents.where(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
