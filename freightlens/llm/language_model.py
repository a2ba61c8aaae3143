"""A gated recurrent language model over words, trained and applied in numpy.

The most frequent words have outputs of their own, in classes of similar
frequency: a word's probability is that of its class times that of the word in
its class. All other words share one class, in which the corpus's word counts
decide, so every word of every text has a probability. Copies of the model are
trained by the tasks on their own documents and averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from freightlens.llm.words import slices, split_words
from freightlens.sources.workspace import fresh_dir

HIDDEN, CLASSES, IN_CLASS = 24, 64, 64
MODELLED = CLASSES * IN_CLASS
COUNTED = 60_000
STEPS, LANES = 16, 256
END = ""
"""The end of a text; no word is empty."""


@dataclass
class Counts:
    """Corpus counts: of the end and the most frequent words, and in sum."""

    words: pa.Array
    """``END`` first, then by falling count."""
    counts: np.ndarray
    tokens: int
    distinct: int


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in the texts, lower-cased; every text also has one ``END``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, limit=16 << 20):
            words = split_words(rows.column("text"))
            yield pa.RecordBatch.from_pydict({
                "word": pa.concat_arrays([words.vocabulary, pa.array([END])]),
                "n": np.append(np.bincount(words.codes, minlength=len(words.vocabulary)), rows.num_rows)})

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def start_model(counts: Counts) -> dict[str, np.ndarray]:
    """A model that predicts by frequency alone; the last row of each output layer is its bias."""
    random = np.random.default_rng(3)
    known = np.zeros(MODELLED)
    known[:len(counts.counts[:MODELLED])] = counts.counts[:MODELLED]
    grouped = known.reshape(CLASSES, IN_CLASS) + 0.1
    shape = lambda *s: (random.standard_normal(s) * 0.1).astype(np.float32)
    model = {"inputs": shape(MODELLED + 1, 3 * HIDDEN), "recurrent": shape(HIDDEN, 3 * HIDDEN),
             "to_class": np.zeros((HIDDEN + 1, CLASSES + 1), np.float32),
             "to_word": np.zeros((CLASSES, HIDDEN + 1, IN_CLASS), np.float32)}
    model["to_class"][-1] = np.log(np.append(grouped.sum(1), max(counts.tokens - known.sum(), 0.1)))
    model["to_word"][:, -1] = np.log(grouped)
    return model


# Arrays hold one text or word per column, so that numpy works along long rows.


def _step(model: dict, given: np.ndarray, state: np.ndarray) -> tuple:
    kept = model["recurrent"].T @ state
    gates = given[:2 * HIDDEN] + kept[:2 * HIDDEN]
    np.negative(gates, out=gates)
    np.exp(gates, out=gates)
    gates += 1
    np.reciprocal(gates, out=gates)
    update, reset = gates[:HIDDEN], gates[HIDDEN:]
    fresh = reset * kept[2 * HIDDEN:]
    fresh += given[2 * HIDDEN:]
    np.tanh(fresh, out=fresh)
    after = state - fresh
    after *= update
    after += fresh
    return after, update, reset, fresh, kept[2 * HIDDEN:]


def _exponentials(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """In place of the scores, their softmax but for a factor for each column, and these factors."""
    scores -= scores.max(0)
    np.exp(scores, out=scores)
    return scores, 1 / scores.sum(0)


def _predict(model: dict, states: np.ndarray, target: np.ndarray, learn: dict | None = None) -> tuple:
    """Natural log-probability of each target (its class alone for words outside the model), and state gradients."""
    group = np.minimum(target // IN_CLASS, CLASSES)
    order = np.argsort(group.astype(np.int8), kind="stable")
    group, place, columns = group[order], target[order] % IN_CLASS, np.arange(len(target))
    ends = np.append(0, np.cumsum(np.bincount(group, minlength=CLASSES + 1)))
    known = ends[CLASSES]
    sorted_states = np.ones((HIDDEN + 1, len(target)), np.float32)
    np.take(states, order, 1, out=sorted_states[:HIDDEN], mode="clip")
    parts = [(c, slice(ends[c], ends[c + 1])) for c in range(CLASSES) if ends[c] < ends[c + 1]]

    classes, whole = _exponentials(model["to_class"].T @ sorted_states)
    words = np.empty((IN_CLASS, known), np.float32)
    for c, own in parts:
        np.matmul(model["to_word"][c].T, sorted_states[:, own], out=words[:, own])
    words, share = _exponentials(words)
    logs = np.log(classes[group, columns] * whole + 1e-30)
    logs[:known] += np.log(words[place[:known], columns[:known]] * share + 1e-30)
    back = np.empty_like(order)
    back[order] = columns
    if learn is None:
        return logs[back], None

    classes *= whole
    words *= share
    classes[group, columns] -= 1
    words[place[:known], columns[:known]] -= 1
    learn["to_class"], learn["to_word"] = sorted_states @ classes.T, np.zeros_like(model["to_word"])
    sorted_pull, inner = model["to_class"][:-1] @ classes, np.empty((HIDDEN, known), np.float32)
    for c, own in parts:
        np.matmul(sorted_states[:, own], words[:, own].T, out=learn["to_word"][c])
        np.matmul(model["to_word"][c, :-1], words[:, own], out=inner[:, own])
    sorted_pull[:, :known] += inner
    return logs[back], sorted_pull.take(back, 1)


def _update(weights: np.ndarray, seen: np.ndarray, step: np.ndarray, rate: float) -> None:
    np.clip(step, -5, 5, out=step)
    seen += step * step
    step /= np.sqrt(seen + 1)
    step *= rate
    weights -= step


def _learn(model: dict, seen: dict, words: np.ndarray, targets: np.ndarray, state: np.ndarray, rate: float) -> np.ndarray:
    """One update by back-propagation through a window of (steps, lanes) words; targets below 0 are padding."""
    steps, lanes = words.shape
    given = np.ascontiguousarray(model["inputs"][words].transpose(0, 2, 1))
    trace, states = [], np.empty((HIDDEN, steps, lanes), np.float32)
    before = [state]
    for t in range(steps):
        trace.append(_step(model, given[t], before[-1]))
        before.append(trace[-1][0])
        states[:, t] = before[-1]
    states, real = states.reshape(HIDDEN, -1), np.flatnonzero(targets.ravel() >= 0)
    change: dict[str, np.ndarray] = {}
    if len(real) == targets.size:
        pull = _predict(model, states, targets.ravel(), change)[1]
    else:
        pull = np.zeros_like(states)
        pull[:, real] = _predict(model, states[:, real], targets.ravel()[real], change)[1]
    pull = pull.reshape(HIDDEN, steps, lanes)
    change["recurrent"] = np.zeros_like(model["recurrent"])
    back = np.zeros_like(state)
    into, through = given, np.empty((3 * HIDDEN, lanes), np.float32)
    for t in reversed(range(steps)):
        (_, update, reset, fresh, kept), here = trace[t], into[t]
        back += pull[:, t]
        carried = back * update
        inner = here[2 * HIDDEN:]
        np.subtract(back, carried, out=inner)
        np.multiply(carried, before[t] - fresh, out=here[:HIDDEN])
        here[:HIDDEN] *= 1 - update
        inner *= 1 - fresh * fresh
        through[2 * HIDDEN:] = inner * reset
        np.multiply(through[2 * HIDDEN:], kept, out=here[HIDDEN:2 * HIDDEN])
        here[HIDDEN:2 * HIDDEN] *= 1 - reset
        through[:2 * HIDDEN] = here[:2 * HIDDEN]
        change["recurrent"] += before[t] @ through.T
        back = model["recurrent"] @ through
        back += carried
    occurs = np.bincount(words.ravel()) > 0
    used, place = np.flatnonzero(occurs), (np.cumsum(occurs) - 1)[words.ravel()]
    step = np.empty((len(used), 3 * HIDDEN), np.float32)
    for i in range(3 * HIDDEN):
        step[:, i] = np.bincount(place, into[:, i].ravel())
    weights, squares = model["inputs"][used], seen["inputs"][used]
    _update(weights, squares, step, rate)
    model["inputs"][used], seen["inputs"][used] = weights, squares
    for name, step in change.items():
        _update(model[name], seen[name], step, rate)
    return before[-1]


def _modelled(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Places in the vocabulary; words outside it have its length."""
    return np.asarray(pc.fill_null(pc.index_in(words, value_set=vocabulary), len(vocabulary))).astype(np.int64)


def train(docs: DataFrame, counts: Counts, rate: float = 0.1) -> dict[str, np.ndarray]:
    """Train on all documents: each task on its own, then the tasks' models are averaged by their tokens.

    Documents follow one another in ``LANES`` long lanes, and every lane is read
    in windows of ``STEPS`` words, carrying its state along. Every window is
    learned from.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((counts.words[:MODELLED], start_model(counts)))

    def own_model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, first = shared.value
        model = {k: v.copy() for k, v in first.items()}
        seen = {k: np.zeros_like(v) for k, v in model.items()}
        learned = 0
        for rows in slices(batches):
            words = split_words(rows.column("text"))
            codes = _modelled(words.vocabulary, vocabulary)[words.codes]
            stream = np.insert(np.where(codes < len(vocabulary), codes, MODELLED), np.cumsum(words.counts), 0)
            lanes = min(LANES, max(1, len(stream) // STEPS))
            length = -(-len(stream) // lanes)
            targets = np.full(lanes * length, -1)
            targets[:len(stream)] = stream
            targets = targets.reshape(lanes, length).T
            inputs = np.vstack([np.zeros((1, lanes), int), np.maximum(targets[:-1], 0)])
            state = np.zeros((HIDDEN, lanes), np.float32)
            for at in range(0, length, STEPS):
                state = _learn(model, seen, inputs[at:at + STEPS], targets[at:at + STEPS], state, rate)
                learned += int((targets[at:at + STEPS] >= 0).sum())
        if learned:
            yield pa.RecordBatch.from_pydict({
                "learned": [learned],
                "weights": pa.array([np.concatenate([v.ravel() for v in model.values()]).tobytes()], pa.binary())})

    path = fresh_dir(spark, "language-models")
    docs.select("text").mapInArrow(own_model, "learned long, weights binary").write.parquet(path)

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, learned = 0.0, 0
        for batch in batches:
            for n, weights in zip(batch["learned"].to_pylist(), batch["weights"]):
                total, learned = total + np.frombuffer(weights.as_buffer(), np.float32) * float(n), learned + n
        if learned:
            yield pa.RecordBatch.from_pydict({"learned": [learned], "weights": pa.array(
                [(total / learned).astype(np.float32).tobytes()], pa.binary())})

    models = spark.read.parquet(path)
    while (n := models.count()) > 16:
        models = models.repartition(-(-n // 16)).mapInArrow(average, models.schema)
        models.write.parquet(path := fresh_dir(spark, "language-models"))
        models = spark.read.parquet(path)
    rows = models.collect()
    model = start_model(counts)
    if rows:
        mean = np.average([np.frombuffer(r.weights, np.float32) for r in rows], 0, [r.learned for r in rows])
        at = 0
        for name, value in model.items():
            model[name] = mean[at:at + value.size].reshape(value.shape).astype(np.float32)
            at += value.size
    return model


def _text_logs(model: dict, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Natural log-probability of each text from its word codes, the end not included.

    Texts are read side by side, longest first, in windows; the states go on
    from one window to the next until the text ends.
    """
    sizes = counts + 1
    stream = np.insert(codes, np.cumsum(counts), 0)
    starts = np.cumsum(sizes) - sizes
    order = np.argsort(-sizes, kind="stable")
    out = np.zeros(len(counts))
    for group in np.array_split(order, -(-len(order) // LANES)):
        first, size = starts[group], sizes[group]
        state = np.zeros((HIDDEN, len(group)), np.float32)
        word = np.zeros(len(group), np.int64)
        for at in range(0, int(size[0]), 64):
            states, targets, owners = [], [], []
            for t in range(at, min(at + 64, int(size[0]))):
                live = int(np.searchsorted(-size, -t, side="left"))
                state = _step(model, model["inputs"][word[:live]].T, state[:, :live])[0]
                word = stream[first[:live] + t]
                states.append(state)
                targets.append(word)
                owners.append(group[:live])
            logs, _ = _predict(model, np.hstack(states), np.concatenate(targets))
            out += np.bincount(np.concatenate(owners), logs, len(out))
    return out


def score(docs: DataFrame, training: Column) -> DataFrame:
    """Score every whole text, learning from the documents for which ``training`` is true.

    Returns ``doc_id`` (unique in ``docs``), ``n_tokens`` (words and the end),
    ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (by word counts) and ``score`` (by the model), both as log10
    of the text's probability. A null text is empty. Counts of the ``COUNTED``
    most frequent words go to all tasks; rarer words are looked up by a join.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "word-counts")
    word_counts(docs.filter(training)).write.parquet(path)
    table = spark.read.parquet(path)
    total, distinct = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = table.filter(F.col("word") != END).orderBy(F.desc("n"), "word").limit(COUNTED).toPandas()
    ends = table.filter(F.col("word") == END).first()
    counts = Counts(pa.array([END, *top["word"]], pa.string()),
                    np.array([ends.n if ends else 0, *top["n"]], np.int64), total, distinct)
    modelled = int(counts.counts[:MODELLED].sum())
    # Within the words outside the model, the corpus's counts decide.
    rare_total = total - modelled + 0.1 * (max(distinct - MODELLED, 0) + 1)
    model = train(docs.filter(training), counts)
    shared = spark.sparkContext.broadcast((counts.words, counts.counts, model))
    base_total = total + 0.1 * (distinct + 1)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, frequency, model = shared.value
        for rows in slices(batches):
            words = split_words(rows.column("text"))
            places = _modelled(words.vocabulary, vocabulary)
            codes, owners, n = places[words.codes], words.owners, rows.num_rows
            common = codes < len(vocabulary)
            count = frequency[codes[common]]
            unmodelled = codes[common] >= MODELLED
            add = lambda of, values=None: np.bincount(of, values, n)
            score = _text_logs(model, np.minimum(codes, MODELLED), words.counts) / np.log(10)
            score += add(owners[common][unmodelled], np.log10((count[unmodelled] + 0.1) / rare_total))
            # The words that need the join: each once for a text, as (place in the vocabulary of this slice, times).
            pairs, times = np.unique(owners[~common] * max(len(places), 1) + words.codes[~common], return_counts=True)
            owner, word = np.divmod(pairs, max(len(places), 1))
            ends = np.append(0, np.cumsum(np.bincount(owner, minlength=n)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "n_tokens": words.counts + 1,
                "n_known": add(owners[common]).astype(np.int64) + int(frequency[0] > 0),
                "base_score": (add(owners[common], np.log10((count + 0.1) / base_total))
                               + np.log10((frequency[0] + 0.1) / base_total)),
                "score": score,
                "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.vocabulary.take(pa.array(word))),
                "times": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(times, pa.int64()))})

    first = fresh_dir(spark, "text-scores")
    (docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, n_tokens long, n_known long, base_score double, "
                                              "score double, rare array<string>, times array<long>")
     .write.parquet(first))
    texts = spark.read.parquet(first)
    looked_up = (texts.select("doc_id", F.explode(F.arrays_zip("rare", "times")).alias("r"))
                 .select("doc_id", F.col("r.rare").alias("word"), F.col("r.times").alias("times"))
                 .join(table, "word", "left").withColumn("n", F.coalesce("n", F.lit(0))))
    rest = looked_up.groupBy("doc_id").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("known"),
        F.sum(F.col("times") * F.log10((F.col("n") + 0.1) / float(base_total))).alias("base"),
        F.sum(F.col("times") * F.log10((F.col("n") + 0.1) / float(rare_total))).alias("model"))
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return texts.drop("rare", "times").join(rest, "doc_id", "left").select(
        "doc_id", "n_tokens", plus("n_known", "known"), F.lit(total).cast("long").alias("train_tokens"),
        plus("base_score", "base"), plus("score", "model"))
