"""Packing documents into training sequences of a fixed length.

Only the histogram of piece lengths matters for a good packing, and it has at
most as many entries as a sequence has places. So the driver plans on the
histogram alone, and tasks then look up where each piece belongs.

The plan is a configuration linear program: a configuration is a set of lengths
that fits one sequence, and the program asks how often to use each so that every
length is covered, with as few sequences as possible. It is solved by
multiplicative weights: lengths have prices, a knapsack dynamic program finds the
configurations worth most, these are used in fractions, and prices of lengths
that were covered more than others are multiplied down. Any prices also prove a
lower bound. The fractions are then rounded so that their running total is kept.
Pieces that rounding leaves over go, longest first, where they fit best.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from freightlens.llm.tokens import encoder, share_definition
from freightlens.llm.words import slices

PIECE_COLUMNS = "part int, doc_id long, piece int, start long, length int, place_in_part long, ids binary"


@dataclass(frozen=True)
class Run:
    """Pieces of one length, by rank, that fill the same places of successive sequences."""

    length: int
    first_rank: int
    first_sequence: int
    each: int
    """Pieces of this length in a sequence."""
    offset: int


class Knapsack:
    """For every room up to ``capacity``, what the lengths (with repeats) that fit it are worth at most."""

    def __init__(self, prices: np.ndarray, capacity: int):
        self.worth = np.zeros(capacity + 1)
        self.lengths = np.flatnonzero(prices > 0)
        self.prices = prices[self.lengths]
        self.fitting = np.searchsorted(self.lengths, np.arange(capacity + 1), side="right").tolist()
        for room in range(1, capacity + 1):
            self.worth[room] = self.worth[room - 1]
            if n := self.fitting[room]:
                self.worth[room] = max(self.worth[room], (self.prices[:n] + self.worth[room - self.lengths[:n]]).max())

    def best(self, room: int, lag: np.ndarray, slack: float) -> list[int]:
        """Lengths worth most in ``room``, up to ``slack`` for each; of equally good ones, those that lag most."""
        chosen = []
        while n := self.fitting[room]:
            worth = self.prices[:n] + self.worth[room - self.lengths[:n]]
            good = self.lengths[:n][worth >= self.worth[room] - slack]
            if not len(good):
                room -= 1
                continue
            length = int(good[lag[good].argmax()])
            chosen.append(length)
            room -= length
        return chosen


@dataclass(frozen=True)
class Solution:
    """How often to use each configuration, in fractions, and the fewest sequences that any packing needs."""

    amounts: dict[tuple[tuple[int, int], ...], float]
    """By (length, pieces of it) for each length of a configuration, longest first."""
    bound: float


def solve_program(wanted: np.ndarray, capacity: int, rounds: int = 4, rate: float = 0.003,
                  slack: float = 0.005) -> Solution:
    """Cover ``wanted[length]`` pieces of every length by fractions of configurations.

    Each round covers one more of ``rounds`` equal shares of all pieces, at the
    prices of that round; ``rate`` is how strongly prices follow the coverage, and
    configurations worth up to ``slack`` less for each piece count as equally good.
    """
    sizes = np.arange(capacity + 1)
    weights = np.ones(capacity + 1)
    covered = np.zeros(capacity + 1)
    amounts: dict[tuple[tuple[int, int], ...], float] = {}
    bound = 0.0
    for nth in range(1, rounds + 1):
        prices = np.where(wanted > 0, sizes * weights, 0)
        knapsack = Knapsack(prices, capacity)
        bound = max(bound, float(wanted @ prices / knapsack.worth[capacity]))
        goal = wanted * (nth / rounds)
        lag = 1 - covered / np.maximum(wanted, 1)
        for length in np.flatnonzero(wanted)[::-1].tolist():
            while (missing := goal[length] - covered[length]) > 1e-9 * wanted[length]:
                found = Counter([length, *knapsack.best(capacity - length, lag, slack * capacity)])
                # A length may run ahead of its share, but beyond what is wanted only if nothing else fits.
                ahead = [(wanted[k] - covered[k]) / each for k, each in found.items() if wanted[k] > covered[k]]
                times = min(missing / found[length], max(min(ahead), 0.02 * missing))
                configuration = tuple(sorted(found.items(), reverse=True))
                amounts[configuration] = amounts.get(configuration, 0.0) + times
                for k, each in found.items():
                    covered[k] += each * times
                    lag[k] = 1 - covered[k] / wanted[k]
        weights *= np.exp(-rate * np.clip(covered / np.maximum(goal, 1e-9) - 1, -1, 1))
    return Solution(amounts, bound)


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[Run]:
    """Where the pieces of each length go, by their rank among the pieces of that length.

    ``histogram`` has the number of pieces of each length from 1 to ``capacity``.
    """
    runs: list[Run] = []
    sequences = 0
    left = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    used = np.zeros(capacity + 1, np.int64)

    def use(configuration: Iterable[tuple[int, int]], times: int) -> None:
        nonlocal sequences
        offset = 0
        for length, each in configuration:
            runs.append(Run(length, int(used[length]), sequences, each, offset))
            used[length] += each * times
            left[length] -= each * times
            offset += each * length
        sequences += times

    if left[capacity]:
        use([(capacity, 1)], int(left[capacity]))
    if left.any():
        total, rounded = 0.0, 0
        for configuration, amount in solve_program(left.copy(), capacity).amounts.items():
            total += amount
            times = min(round(total) - rounded, *(int(left[k]) // each for k, each in configuration))
            rounded = round(total)
            if times > 0:
                use(configuration, times)

    bins: list[tuple[int, int]] = []
    contents: list[Counter[int]] = []
    for length in np.flatnonzero(left)[::-1].tolist():
        for _ in range(int(left[length])):
            at = bisect_left(bins, (length, -1))
            room, k = bins.pop(at) if at < len(bins) else (capacity, len(contents))
            if k == len(contents):
                contents.append(Counter())
            contents[k][length] += 1
            if room > length:
                insort(bins, (room - length, k))
    for found in contents:
        use(sorted(found.items(), reverse=True), 1)
    return runs


def write_pieces(docs: DataFrame, path: str, tokenizer: str, end_id: int, capacity: int) -> None:
    """Encode every text, add ``end_id`` and cut only what is longer than ``capacity`` into pieces.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored and a null
    text counts as empty. A piece's ``ids`` are little-endian unsigned 32-bit
    integers, and ``place_in_part`` is its rank among the pieces of its length
    that the same task wrote.
    """
    shared = share_definition(docs.sparkSession, tokenizer)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_encoder = encoder(shared)
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for rows in slices(batches):
            ids, counts = text_encoder.encode(rows.column("text"))
            data = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            sizes = counts + 1
            number = -(-sizes // capacity)
            owner = np.repeat(np.arange(len(sizes)), number)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
            start = piece * capacity
            length = np.minimum(sizes[owner] - start, capacity)
            begin = (np.cumsum(sizes) - sizes)[owner] + start
            place = pd.Series(length).groupby(length).cumcount().to_numpy() + seen[length]
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(np.full(len(owner), part), pa.int32()),
                "doc_id": rows.column("doc_id").take(pa.array(owner)), "piece": pa.array(piece, pa.int32()),
                "start": start, "length": pa.array(length, pa.int32()), "place_in_part": place,
                "ids": pa.array([data[a:a + n].tobytes() for a, n in zip(begin, length)], pa.binary())})

    docs.select("doc_id", "text").mapInArrow(pieces, PIECE_COLUMNS).write.parquet(path)


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that ``write_pieces`` wrote.

    Carries along whatever other columns ``pieces`` has. No pieces give no rows.
    """
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # At most one row for each length.
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = pd.DataFrame(plan_sequences(histogram, capacity), columns=list(Run.__dataclass_fields__), dtype="int64")
    table = runs.sort_values(["length", "first_rank"]).to_numpy()
    shared = pieces.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("sequence_id long, offset int")
    def spot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        # Ranks are below 2^48, so length and rank make one sortable number.
        sizes, ranks = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        keys = (shared.value[:, 0] << 48) + shared.value[:, 1]
        size, first, sequence, each, offset = shared.value[
            np.searchsorted(keys, (sizes << 48) + ranks, side="right") - 1].T
        nth = ranks - first
        return pd.DataFrame({"sequence_id": sequence + nth // each,
                             "offset": (offset + nth % each * size).astype(np.int32)})

    placed = pieces.join(before, ["part", "length"]).withColumn(
        "spot", spot("length", F.col("place_in_part") + F.col("before")))
    return placed.select(*pieces.columns, "spot.sequence_id", "spot.offset")


def pack_documents(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Write the pieces of all texts to ``path`` and return them, without their ids, with their places.

    A sequence's tokens are the ``ids`` of its pieces in order of ``offset``;
    ``path`` has them by ``part``, ``doc_id`` and ``piece``.
    """
    write_pieces(docs, path, tokenizer, end_id, capacity)
    pieces = docs.sparkSession.read.parquet(path)
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)
