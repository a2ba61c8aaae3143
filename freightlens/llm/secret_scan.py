"""Scanning every version of every file for secrets, each distinct content once.

A version's content is addressed by its SHA-256. The ledger, a Parquet table,
has one row for each content and rule version that was ever scanned, also where
nothing was found. A scan reads only contents that lack a rule version, and
findings are then joined back to every path that ever held the content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from freightlens.llm.words import filled, slices
from freightlens.sources.workspace import path_exists


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Raise ``version`` with every change, so that known contents are scanned again."""

    kind: str
    pattern: str
    group: int = 0
    """The group whose length decides, the whole match by default."""
    least: int = 1
    """Shorter matches are dropped."""
    any_case: bool = False
    """Match the text with A-Z in lower case."""
    version: int = 1


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
         group=2, least=8, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

LEDGER_COLUMNS = "blob binary, kind string, version int, spans array<struct<start:int,end:int>>"
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def blob_id(text: str = "text") -> Column:
    """The address of a content; null is the empty content."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def scan_new(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> None:
    """Scan the contents of ``versions`` for the rule versions they were not scanned for, and add to the ledger."""
    spark = versions.sparkSession
    blobs = versions.select(blob_id().alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    current = F.concat_ws("@", "kind", "version")
    if path_exists(spark, ledger):
        names = [f"{r.kind}@{r.version}" for r in rules]
        done = (spark.read.parquet(ledger).filter(current.isin(names))
                .groupBy("blob").agg(F.collect_set(current).alias("done")))
        blobs = blobs.join(done, "blob", "left").filter(F.coalesce(F.size("done"), F.lit(0)) < len(rules))
    else:
        blobs = blobs.withColumn("done", F.lit(None).cast("array<string>"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            blob, done = rows.column("blob"), rows.column("done").to_pylist()
            texts = filled(rows.column("text"))
            as_written = texts.to_numpy(zero_copy_only=False)
            lowered = pc.ascii_lower(texts).to_numpy(zero_copy_only=False)
            for rule in rules:
                find = re.compile(rule.pattern).finditer
                own = [i for i, d in enumerate(done) if f"{rule.kind}@{rule.version}" not in (d or ())]
                source = lowered if rule.any_case else as_written
                spans = [[{"start": m.start(), "end": m.end()} for m in find(source[i])
                          if m.end(rule.group) - m.start(rule.group) >= rule.least] for i in own]
                yield pa.RecordBatch.from_pydict({
                    "blob": blob.take(pa.array(own, pa.int64())), "kind": pa.array([rule.kind] * len(own), pa.string()),
                    "version": pa.array([rule.version] * len(own), pa.int32()), "spans": pa.array(spans, SPANS)})

    (blobs.dropDuplicates(["blob"]).select("blob", "text", "done")
     .mapInArrow(scan, LEDGER_COLUMNS).write.mode("append").parquet(ledger))


def with_findings(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Every row of ``versions`` with ``findings``: (start, order, end, kind) by start, then by order of the rules.

    ``start`` and ``end`` count code points, the end exclusive. Contents without
    findings have an empty array. A column named ``findings`` is replaced.
    """
    order = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)))
    names = [f"{r.kind}@{r.version}" for r in rules]
    found = (versions.sparkSession.read.parquet(ledger)
             .filter(F.concat_ws("@", "kind", "version").isin(names) & (F.size("spans") > 0))
             .select("blob", "kind", F.explode("spans").alias("span"))
             .groupBy("blob").agg(F.sort_array(F.collect_set(F.struct(
                 "span.start", order[F.col("kind")].alias("order"), "span.end", "kind"))).alias("_found")))
    kept = [c for c in versions.columns if c != "findings"]
    joined = versions.select(*kept, blob_id().alias("_blob")).join(
        found.withColumnRenamed("blob", "_blob"), "_blob", "left")
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    return joined.select(*kept, F.coalesce("_found", none).alias("findings"))


def redacted(text: Column, findings: Column, mark: str = "[secret]") -> Column:
    """The text with every found span, overlapping ones as one, replaced by ``mark``."""
    state = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def replace(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        return F.struct(
            F.when(fresh, F.concat(state["done"], F.substring(text, state["at"] + 1, span["start"] - state["at"]),
                                   F.lit(mark))).otherwise(state["done"]).alias("done"),
            F.greatest(state["at"], span["end"]).alias("at"))

    return F.when(F.size(findings) == 0, text).otherwise(F.aggregate(
        findings, state, replace, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text)))))
