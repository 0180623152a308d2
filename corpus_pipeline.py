"""From raw documents to packed training sequences, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm.minhash_dedup import near_duplicates
from pulsekit.llm.mixing import mixing_rates
from pulsekit.llm.packing import pack_documents
from pulsekit.llm.quality_rules import judge_documents
from pulsekit.llm.queries import DOMAIN_SHARES, labelled_domains, table, tokenizer_file
from pulsekit.llm.staging import broadcast_if_small, staged
from pulsekit.llm.substring_dedup import remove_repeated_passages


def _with_text(documents: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with n_chars brought up to date."""
    return documents.withColumn("n_chars", F.char_length("text").cast("long")).select(*columns)


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, and failing lines of the others."""
    kept = judge_documents(docs).where("kept").withColumn("text", F.col("cleaned_text"))
    return _with_text(kept, docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    copies = staged(near_duplicates(docs).where("NOT kept").select("doc_id").distinct(), "pipeline-near-copies")
    return docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(*docs.columns)


def cut_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; texts left empty go."""
    cut = remove_repeated_passages(docs)
    return _with_text(cut.where("text <> ''"), docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Thin unwanted domains to their target shares.

    The mix is sized so that clean documents are seen about once, each at least
    once.  Documents of other domains are never repeated.
    """
    mixed = mixing_rates(docs, labelled_domains(spark, data_dir), DOMAIN_SHARES, whole="clean")
    changed = staged(mixed.where("copies <> 1").select("doc_id", "copies"), "pipeline-copies")
    copies = F.coalesce("copies", F.lit(1))
    return (
        docs.join(broadcast_if_small(changed), "doc_id", "left")
        .where(copies > 0)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
        .select(*docs.columns)
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all tokens in sequences of 4096."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", clean_lines),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_passages),
    ("domain mix", mix_domains),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each is written before the next."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
