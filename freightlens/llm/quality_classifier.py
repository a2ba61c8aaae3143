"""Quality scores from hashed word n-grams.

Single words and word pairs are hashed into a fixed number of buckets; a logistic
regression over them is trained with follow-the-regularised-leader updates, which
leave most weights at zero. Scoring is a sparse dot product inside the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from freightlens.llm.samples import spread_sample
from freightlens.llm.words import mixed, slices, split_words, word_hashes

BUCKETS = 1 << 18


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, bucket and value of every distinct n-gram: its share of the text's n-grams, as a root.

    A word that repeats the one before it makes the same pair whatever the word
    is, because stuttering says more about quality than the word does. Every
    text, the empty one too, has a bias in bucket 0.
    """
    words = split_words(texts)
    hashes, owners = word_hashes(words), words.owners
    inside = owners[1:] == owners[:-1]
    first, second = hashes[:-1][inside], hashes[1:][inside]
    pairs = np.where(first == second, np.uint64(1), mixed(first) + second)
    every = np.concatenate([mixed(hashes), mixed(pairs)]) % np.uint64(BUCKETS - 1) + np.uint64(1)
    texts_of = np.concatenate([owners, owners[1:][inside]])
    keys, counts = np.unique(texts_of.astype(np.int64) * BUCKETS + every.astype(np.int64), return_counts=True)
    owner, bucket = keys // BUCKETS, keys % BUCKETS
    total = np.maximum(np.bincount(texts_of, minlength=len(texts)), 1)
    n = len(texts)
    return (np.concatenate([np.arange(n), owner]), np.concatenate([np.zeros(n, np.int64), bucket]),
            np.concatenate([np.ones(n), np.sqrt(counts / total[owner])]))


def train(examples: Iterator[tuple[int, float, np.ndarray, np.ndarray]], rate: float = 1.0, smoothing: float = 1.0,
          l1: float = 0.01, l2: float = 0.01) -> np.ndarray:
    """Weights after one follow-the-regularised-leader update for each (label, importance, buckets, values)."""
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(zs: np.ndarray, ns: np.ndarray) -> np.ndarray:
        return np.where(np.abs(zs) <= l1, 0, -(zs - np.sign(zs) * l1) / ((smoothing + np.sqrt(ns)) / rate + l2))

    for label, importance, buckets, values in examples:
        zs, ns = z[buckets], n[buckets]
        w = weights(zs, ns)
        gradient = importance * (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
        z[buckets] = zs + gradient - (np.sqrt(ns + gradient ** 2) - np.sqrt(ns)) / rate * w
        n[buckets] = ns + gradient ** 2
    return weights(z, n).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = 12_000, updates: int = 60_000) -> np.ndarray:
    """Train on labelled documents: at most ``max_examples``, the same random choice every time.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; null labels are left out).
    Both labels weigh the same in total, and each example is used until
    ``updates`` are made. Whole texts are read. Their n-grams are hashed by the tasks, and only the
    sample's buckets and values come to the driver.
    """
    known = labels.select("doc_id", F.col("label").cast("int")).dropna()
    sample = spread_sample(known, "doc_id", max_examples, known.count())
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            owner, bucket, value = features(part.column("text"))
            order = np.argsort(owner, kind="stable")
            ends = np.cumsum(np.bincount(owner, minlength=part.num_rows))[:-1]
            buckets, values = (np.split(a[order], ends) for a in (bucket.astype("<i4"), value.astype("<f4")))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "label": part.column("label"),
                "buckets": pa.array([b.tobytes() for b in buckets], pa.binary()),
                "values": pa.array([v.tobytes() for v in values], pa.binary())})

    found = rows.mapInArrow(hashed, "doc_id long, label int, buckets binary, values binary").toArrow()
    found = found.take(np.argsort(found["doc_id"].to_numpy(), kind="stable"))
    labelled = found["label"].to_numpy()
    if not len(labelled):
        return np.zeros(BUCKETS, np.float32)
    importance = len(labelled) / 2 / np.maximum(np.bincount(labelled, minlength=2), 1)
    examples = [(label, importance[label], np.frombuffer(b, "<i4"), np.frombuffer(v, "<f4")) for label, b, v in zip(
        labelled.tolist(), found["buckets"].to_pylist(), found["values"].to_pylist())]
    shuffled = np.random.default_rng(7)
    return train(examples[i] for _ in range(-(-updates // len(examples))) for i in shuffled.permutation(len(examples)))


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: label 1 is likelier) of every whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            owner, bucket, value = features(part.column("text"))
            total = np.bincount(owner, shared.value[bucket] * value, part.num_rows)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "score": 1 / (1 + np.exp(-np.clip(total, -35, 35)))})

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")
