"""The corpus operators applied to the tables of a data folder.

Each function takes (spark, data_dir), applies one operator to its whole table
and returns a digest of the result. Data folders hold ``documents.parquet`` and
the other tables that the functions name.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from freightlens.llm import (language_model, mixing, nearest, packing, periodic_runs, quality_classifier, quality_rules,
                             secret_scan, similar_texts, token_counts, token_files)
from freightlens.llm.tokens import definition_of
from freightlens.sources.workspace import fresh_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer() -> str:
    return definition_of(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _joined(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a checksum of the spans, and the spans."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    ledger = fresh_dir(spark, "secret-ledger")
    secret_scan.scan_new(docs, ledger)
    found = secret_scan.with_findings(docs, ledger)
    count = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(_joined(F.col("findings")), 256).alias("base_sha256"),
                        _joined(F.col("findings")).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of every document, the failure bits, and the verdict of the latest policy."""
    rows = quality_rules.ledger(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~quality_rules.passes(1)).alias("base_failed"), quality_rules.passes(2).alias("kept"), "failed")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and tell each one's place, length and checksum."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, _tokenizer(), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens: each piece with its sequence and place."""
    placed = packing.pack_documents(_table(spark, data_dir, "documents"), fresh_dir(spark, "pieces"), _tokenizer())
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32", "sequence_id",
                         F.col("offset").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").filter(_fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    scores = quality_classifier.score(docs, quality_classifier.fit(docs, labels))
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its topic, its weight in the target mix, and whether it is sampled."""
    return mixing.sampled(mixing.with_topics(_table(spark, data_dir, "documents")))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, by word counts and by the model, learned from nine tenths of them."""
    docs = _table(spark, data_dir, "documents")
    return language_model.score(docs, _fold(10) != 0).withColumn("held_out", _fold(10) == 0)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all vectors for every vector whose id is divisible by 20."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set, its links, a similar document if there is one, and its group."""
    return similar_texts.similar_groups(_table(spark, data_dir, "documents"), count_links=True, name_links=True)


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a sequence of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = token_counts.count_tokens(_table(spark, data_dir, "documents"), path, words_alone=True)
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def run_digest(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every document: their number, the one with most periods, and checksums.

    Of equally many periods, the run that starts first counts, then the shortest period.
    """
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.reduce(F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.get("runs", F.lit(0)),
                    lambda a, b: F.when(more(b, a), b).otherwise(a))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return (periodic_runs.collapse_runs(docs).withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
