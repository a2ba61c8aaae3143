"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns what the next one reads. A
stage's result is written as Parquet before the next begins, so a failed run
repeats one stage at most, and executors may be lost at any time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from freightlens.llm import mixing, packing, quality_rules, secret_scan, similar_texts
from freightlens.llm.tokens import definition_of
from freightlens.sources.workspace import fresh_dir, stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the latest quality policy, by a stored ledger."""
    ledger = stored(quality_rules.ledger(docs.select(*COLUMNS)), "quality-ledger")
    return ledger.filter(quality_rules.passes(2)).select(*COLUMNS)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of similar ones."""
    first = similar_texts.similar_groups(docs).filter("doc_id = component_id").select("doc_id")
    return docs.select(*COLUMNS).join(first, "doc_id", "left_semi")


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark."""
    ledger = fresh_dir(spark, "secret-ledger")
    docs = docs.select(*COLUMNS)
    secret_scan.scan_new(docs, ledger)
    clean = secret_scan.with_findings(docs, ledger).withColumn(
        "text", secret_scan.redacted(F.col("text"), F.col("findings")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target shares."""
    chosen = mixing.sampled(mixing.with_topics(docs)).filter("kept").select("doc_id")
    return docs.select(*COLUMNS).join(chosen, "doc_id", "left_semi")


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents and their places in sequences of 2048 tokens."""
    tokenizer = definition_of(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packing.pack_documents(docs, fresh_dir(spark, "pieces"), tokenizer)


STAGES = [
    ("quality rules", good_documents),
    ("similar texts", distinct_documents),
    ("secret scan", without_secrets),
    ("source mix", mixed_documents),
    ("sequence packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
