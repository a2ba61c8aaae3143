"""Finding passages that repeat over and over, such as lists that a crawler caught twice or looping model output.

A run is a stretch of words that are all equal to the word one period earlier, as
long as it can be, with at least four periods and six words. Periods are searched by
scale: for those from L to 2L - 1 the words are cut into blocks of L, and a
convolution compares each block with every place L to 2L - 1 words later at once.
It adds up squared differences of numbers that stand for the words, modulo a prime,
so a block that occurs again has a difference of exactly zero. A run of four periods
holds two neighbouring blocks that occur again at its period. These give the
distance and the place; the run's ends are then found by comparing words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from freightlens.llm.words import mixed, slices, split_words

#: A prime with roots of unity for transforms of up to 2^26 numbers: periods of up to 33 million words.
PRIME = np.uint64(7 * 2 ** 26 + 1)
GENERATOR = 3
PERIODS, LEAST_WORDS = 4, 6
#: Words that are transformed together, few enough for a processor's cache.
CHUNK = 1 << 13

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _reduced(values: np.ndarray) -> np.ndarray:
    return values - values // PRIME * PRIME


class Roots(dict):
    """By number and direction, as a column: so many powers of a root of unity of twice that order, computed once."""

    def __missing__(self, key: tuple[int, bool]) -> np.ndarray:
        (half, inverse), p = key, int(PRIME)
        root = pow(GENERATOR, (p - 1) // (2 * half), p)
        root = pow(root, p - 2, p) if inverse else root
        powers = np.ones((1, 1), np.uint64)
        while len(powers) < half:
            powers = np.concatenate([powers, _reduced(powers * np.uint64(pow(root, len(powers), p)))])
        self[key] = powers
        return powers


ROOTS = Roots()


def transformed(blocks: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each column followed by as many zeros, in bit-reversed order."""
    half, columns = blocks.shape
    out = np.concatenate([blocks, _reduced(blocks * ROOTS[half, False])])
    while half > 1:
        half //= 2
        pairs = out.reshape(-1, 2, half, columns)
        low, high = pairs[:, 0], pairs[:, 1]
        out, total = np.empty_like(pairs), low + high
        np.minimum(total, total - PRIME, out=out[:, 0])
        out[:, 1] = _reduced((low + PRIME - high) * ROOTS[half, False])
    return out.reshape(-1, columns)


def restored(spectra: np.ndarray) -> np.ndarray:
    """The first half of each column whose transform is given, times the length of the transform."""
    size, columns = spectra.shape
    half, out = 1, spectra
    while True:
        pairs = out.reshape(-1, 2, half, columns)
        low, high = pairs[:, 0], _reduced(pairs[:, 1] * ROOTS[half, True])
        if 2 * half == size:
            return _reduced(low + high).reshape(half, columns)
        out = np.empty_like(pairs)
        np.add(low, high, out=out[:, 0])
        np.subtract(low + PRIME, high, out=out[:, 1])
        half *= 2


def _negated(size: int) -> np.ndarray:
    """Where a bit-reversed transform holds the frequency opposite to each one."""
    order = np.arange(size)
    at = 1
    while at < size:
        order[at:2 * at] = order[at:2 * at][::-1].copy()
        at *= 2
    return order


def recurring_blocks(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks that occur again together with the next block, and the distance, from ``size`` to ``2 * size - 1``.

    ``values`` are numbers below the prime, in at least three whole blocks of ``size``.
    """
    blocks = values.reshape(-1, size)
    squares = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_reduced(values * values))])
    # The sum of squares of as many values as a block has, from each place on.
    norms = _reduced(squares[size:] - squares[:-size])
    found, last = [], np.zeros((size, 1), bool)
    step, opposite = max(CHUNK // size, 8), _negated(2 * size)
    for first in range(0, len(blocks) - 2, step):
        spectra = transformed(np.ascontiguousarray(blocks[first:first + step + 2].T))
        n = spectra.shape[1] - 2
        one, two = spectra[:, 1:-1], spectra[:, 2:]
        # Two blocks in a row: the second one, moved by half the transform, changes sign at odd frequencies.
        window = np.concatenate([one[:size] + two[:size], one[size:] + PRIME - two[size:]])
        products = restored(_reduced(window * spectra[opposite, :n]))
        own = norms[first * size:(first + n) * size:size]
        later = norms[(first + 1) * size:(first + n + 1) * size].reshape(n, size).T
        # Squared differences add up to both norms less twice the products.
        same = np.concatenate([last, _reduced((own + later) * np.uint64(size)) == products], axis=1)
        distance, block = np.nonzero(same[:, :-1] & same[:, 1:])
        found.append((block + first - 1, distance + size))
        last = same[:, -1:]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _stretches(codes: np.ndarray, low: np.ndarray, high: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Runs as rows of start, length and period, from the ranges in which words may equal those ``distance`` later."""
    out = []
    sizes = high - low + 1
    total = np.cumsum(sizes)
    at = 0
    while at < len(low):
        to = max(at + 1, int(np.searchsorted(total, total[at] - sizes[at] + (1 << 20), side="right")))
        size, of = sizes[at:to], np.repeat(np.arange(at, to), sizes[at:to])
        place = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size) + low[of]
        inside = place < high[of]
        same = inside & (codes[place] == codes[np.where(inside, place + distance[of], 0)])
        edge = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]).astype(np.int8)))
        start, length = edge[::2], edge[1::2] - edge[::2]
        period = distance[of[start]]
        kept = length + period >= np.maximum(PERIODS * period, LEAST_WORDS)
        out.append(np.stack([place[start], length + period, period], axis=1)[kept])
        at = to
    return np.concatenate(out) if out else np.zeros((0, 3), np.int64)


def find_runs(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All runs of several texts: rows of text, start, length and period, by text, start and period.

    ``codes`` are the words of all texts in a row as numbers, ``counts`` the words of each text.
    """
    ends = np.cumsum(counts)
    # Between two texts stands a number of its own, which no run can cross.
    codes = np.insert(codes.astype(np.int64), ends, codes.max(initial=0) + 1 + np.arange(len(counts)))
    starts = ends - counts + np.arange(len(counts))
    runs, size = np.zeros((0, 3), np.int64), 1
    while (long := counts >= max(PERIODS * size, LEAST_WORDS)).any():
        place = np.flatnonzero(np.repeat(long, counts + 1))
        own = codes[place]
        padding = np.arange(-len(own) % size + 2 * size) + codes[-1] + 1
        block, distance = recurring_blocks(mixed(np.concatenate([own, padding])) % PRIME, size)
        block, distance = (x[block * size + distance + 2 * size <= len(own)] for x in (block, distance))
        if len(runs) and len(block):
            # What lies in a run of a shorter period repeats that run's period and is no run of its own.
            runs = runs[np.argsort(runs[:, 0], kind="stable")]
            reach = np.append(0, np.maximum.accumulate(runs[:, 0] + runs[:, 1]))
            start = place[block * size]
            new = reach[np.searchsorted(runs[:, 0], start, side="right")] < start + 2 * size + distance
            block, distance = block[new], distance[new]
        if len(block):
            order = np.lexsort((block, distance))
            block, distance = block[order], distance[order]
            first = np.append(True, (np.diff(block) != 1) | (np.diff(distance) != 0))
            distance, low = distance[first], np.maximum(block[first] * size - size, 0)
            high = np.minimum(block[np.append(first[1:], True)] * size + 3 * size, len(own) - distance)
            found = _stretches(own, low, high, distance)
            found[:, 0] = place[found[:, 0]]
            runs = np.concatenate([runs, found])
        size *= 2
    text = np.searchsorted(starts, runs[:, 0], side="right") - 1
    runs = np.column_stack([text, runs[:, 0] - starts[text], runs[:, 1:]])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (structs of start, length and period, in words) and ``collapsed`` of every document.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored, and
    repeated rows stay repeated. ``collapsed`` is the text's words joined by one
    space, of each run only the first period. A null text counts as empty: it has
    no runs and an empty ``collapsed``.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            words = split_words(rows.column("text"), lower=False)
            runs = find_runs(words.codes, words.counts)
            before = np.concatenate([[0], np.cumsum(words.counts)])
            first = before[runs[:, 0]] + runs[:, 1]
            covered = np.zeros(len(words.codes) + 1, np.int64)
            np.add.at(covered, first + runs[:, 3], 1)
            np.add.at(covered, first + runs[:, 2], -1)
            kept = np.cumsum(covered[:-1]) == 0
            left = np.concatenate([[0], np.cumsum(kept)])[before]
            texts = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.vocabulary.take(pa.array(words.codes[kept])))
            number = np.searchsorted(runs[:, 0], np.arange(len(words.counts) + 1))
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"),
                pa.ListArray.from_arrays(pa.array(number, pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])),
                pc.binary_join(texts, " ")], ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
