"""Token ids as word-aligned binary blocks.

A block holds the ids of whole documents as a run of 64-bit words. The low four
bits of a word are its selector, which says how many ids of which width fill
the other 60 bits. An id wider than 60 bits is escaped: its word only holds the
selector, and the id stands in a list behind the words. A file is a Parquet file
with one row per block, so that any file system Spark knows can hold it and a
reader can pick blocks by document id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from freightlens.llm.tokens import encoder, share_definition
from freightlens.llm.words import slices

#: Ids per word and bits per id of selectors 0 to 13.
PACKINGS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20),
            (2, 30), (1, 60))
ESCAPE = 15
BLOCK_IDS = 1 << 18

BLOCK_SCHEMA = pa.schema([
    ("part", pa.int32()), ("start_in_part", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("payload", pa.binary())])
BLOCK_COLUMNS = ("part int, start_in_part long, n_ids long, doc_ids array<long>, lengths array<long>, payload binary")


def pack(ids: np.ndarray) -> bytes:
    """Encode unsigned integers of up to 64 bits; a word takes as many of the next ids as fit."""
    ids = np.ascontiguousarray(ids, np.uint64)
    n = len(ids)
    choice = np.full(n, ESCAPE, np.int8)
    for selector in reversed(range(len(PACKINGS))):
        count, bits = PACKINGS[selector]
        # Between two ids that are too wide, a word can begin wherever enough narrow ones follow.
        wide = np.concatenate([[-1], np.flatnonzero(ids >> np.uint64(bits)), [n]])
        spare = np.diff(wide) - count
        long = spare > 0
        if not long.any():
            # Narrower words hold more ids and so need still longer runs.
            break
        edges = np.zeros(n + 1, np.int8)
        edges[wide[:-1][long] + 1] = 1
        edges[wide[:-1][long] + 1 + spare[long]] = -1
        choice[np.cumsum(edges[:-1], dtype=np.int8).view(bool)] = selector
    step = np.ones(16, np.int64)
    step[:len(PACKINGS)] = [count for count, _ in PACKINGS]
    following = memoryview(np.arange(n) + step[choice])
    at, heads = 0, []
    while at < n:
        heads.append(at)
        at = following[at]
    heads = np.array(heads, np.int64)
    selectors = choice[heads]
    words = selectors.astype(np.uint64)
    for selector in np.unique(selectors):
        if selector != ESCAPE:
            count, bits = PACKINGS[selector]
            own = selectors == selector
            shifts = np.arange(count, dtype=np.uint64) * np.uint64(bits) + np.uint64(4)
            words[own] |= np.bitwise_or.reduce(ids[heads[own][:, None] + np.arange(count)] << shifts, axis=1)
    escaped = ids[heads[selectors == ESCAPE]]
    return b"".join(x.astype("<u8").tobytes() for x in (np.array([len(words)]), words, escaped))


def unpack(payload: bytes) -> np.ndarray:
    """Decode what ``pack`` wrote."""
    data = np.frombuffer(payload, "<u8")
    words, escaped = data[1:1 + int(data[0])], data[1 + int(data[0]):]
    selectors = (words & np.uint64(15)).astype(np.int8)
    step = np.ones(16, np.int64)
    step[:len(PACKINGS)] = [count for count, _ in PACKINGS]
    ends = np.cumsum(step[selectors])
    ids = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for selector in np.unique(selectors):
        own = selectors == selector
        if selector == ESCAPE:
            ids[ends[own] - 1] = escaped
            continue
        count, bits = PACKINGS[selector]
        shifts = np.arange(count, dtype=np.uint64) * np.uint64(bits) + np.uint64(4)
        values = (words[own][:, None] >> shifts) & np.uint64((1 << bits) - 1)
        ids[(ends[own] - count)[:, None] + np.arange(count)] = values
    return ids


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, block_ids: int = BLOCK_IDS) -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending order of ``doc_id``.

    ``docs`` has ``doc_id`` (unique) and ``text``; further columns are ignored.
    A null text counts as empty and is written as the end id alone. Blocks end
    with the document that fills them, so a document never spans two blocks.
    ``tokenizer`` is the tokenizer's definition as JSON text.
    """
    shared = share_definition(docs.sparkSession, tokenizer)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_encoder = encoder(shared)
        part, start = TaskContext.get().partitionId(), 0
        doc_ids, lengths, held = [], [], []

        def block() -> pa.RecordBatch:
            ids, sizes = np.concatenate(held), np.concatenate(lengths)
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(
                (part, start, len(ids), np.concatenate(doc_ids), sizes, pack(ids)), BLOCK_SCHEMA.types)],
                schema=BLOCK_SCHEMA)

        for rows in slices(batches):
            ids, counts = text_encoder.encode(rows.column("text"))
            held.append(np.insert(ids, np.cumsum(counts), end_id))
            lengths.append(counts + 1)
            doc_ids.append(rows.column("doc_id").to_numpy(zero_copy_only=False))
            if (size := sum(map(len, held))) >= block_ids:
                yield block()
                start += size
                doc_ids, lengths, held = [], [], []
        if held:
            yield block()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, BLOCK_COLUMNS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    table = spark.read.parquet(path)
    sizes = table.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before = sizes.select("part", F.coalesce(F.sum("n_ids").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = unpack(row["payload"]).astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": starts + row["start_in_part"] + row["before"],
                    "ids": pa.array([data[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())})

    # One row per part: as many as the writing job had tasks.
    return table.join(F.broadcast(before), "part").mapInArrow(documents, "doc_id long, start long, ids binary")
