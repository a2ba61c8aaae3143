"""Nearest vectors by inner product, from balanced posting lists.

Centroids come from splitting a bounded sample until every part is small, so the
lists are of similar size. A vector near a border is put in several lists. A
graph that links each centroid to its neighbours, held by every task, finds the
lists of a vector. A query follows the graph from its nearest centroid to all that
are not much farther, and is compared exactly with the vectors of their lists. How
much farther is read off the sample, whose nearest neighbours are known: clustered
vectors need few lists, evenly spread ones most.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from freightlens.llm.samples import spread_sample

SAMPLE = 40_000
LIST_SIZE = 250
BLOCK = 20_000
COPIES, BORDER = 2, 1.01
#: Share of the sample's nearest neighbours that a search must find, and how many queries measure it.
RECALL, TRIALS = 0.98, 500


@dataclass
class Graph:
    """Centroids, for each its nearest others, and how far vectors usually are from theirs."""

    centroids: np.ndarray
    links: np.ndarray
    radius: float

    def nearest(self, vectors: np.ndarray, width: int, rounds: int = 6) -> tuple[np.ndarray, np.ndarray]:
        """About the ``width`` nearest centroids of each vector and their distances, nearest first.

        Walks the graph from evenly spread centroids: the best found so far are
        replaced by better neighbours until nothing changes.
        """
        n = len(self.centroids)
        width = min(width, n)
        squares = (self.centroids ** 2).sum(1)
        start = np.unique(np.linspace(0, n - 1, max(width, min(n, 4 * int(n ** 0.5)))).astype(int))
        near = squares[start] - 2 * vectors @ self.centroids[start].T
        best = start[np.argsort(near, axis=1, kind="stable")[:, :width]]
        for _ in range(rounds):
            found = np.sort(np.hstack([best, self.links[best].reshape(len(best), -1)]), axis=1)
            near = squares[found] - 2 * np.einsum("nd,nkd->nk", vectors, self.centroids[found], optimize=False)
            near[:, 1:][found[:, 1:] == found[:, :-1]] = np.inf
            order = np.argsort(near, axis=1, kind="stable")[:, :width]
            now = np.take_along_axis(found, order, 1)
            near = np.take_along_axis(near, order, 1)
            if (now == best).all():
                break
            best = now
        return best, np.sqrt(np.maximum(near + (vectors ** 2).sum(1)[:, None], 0))

    def within(self, vectors: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Every vector's place with each centroid found at most ``reach`` times as far as its nearest.

        Spreads over the graph from the nearest centroids, and only from those
        within reach. A nearest centroid closer than ``radius`` counts as that
        far, so that a vector on a centroid still has others.
        """
        start, distance = self.nearest(vectors, 4)
        limit = reach * np.maximum(distance[:, 0], self.radius)
        seen = np.zeros((len(vectors), len(self.centroids)), bool)
        row, column = np.nonzero((distance <= limit[:, None]) | (np.arange(start.shape[1]) == 0))
        centroid = start[row, column]
        seen[row, centroid] = True
        found = [(row, centroid)]
        squares, own = (self.centroids ** 2).sum(1), (vectors ** 2).sum(1)
        while len(row):
            row, centroid = np.repeat(row, self.links.shape[1]), self.links[centroid].ravel()
            fresh = np.unique((row * len(self.centroids) + centroid)[~seen[row, centroid]])
            row, centroid = np.divmod(fresh, len(self.centroids))
            seen[row, centroid] = True
            near = squares[centroid] + own[row] - 2 * np.einsum("nd,nd->n", vectors[row], self.centroids[centroid])
            inside = near <= limit[row] ** 2
            row, centroid = row[inside], centroid[inside]
            found.append((row, centroid))
        return tuple(np.concatenate(part) for part in zip(*found))


    def places(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every vector's place with the lists that hold it: the nearest, and others about as near."""
        lists, distance = self.nearest(vectors, COPIES)
        row, column = np.nonzero(distance <= BORDER * distance[:, :1] + 1e-6)
        return row, lists[row, column]


def needed_reach(graph: Graph, sample: np.ndarray, k: int) -> float:
    """How much farther than the nearest centroid to search, so that ``RECALL`` of all neighbours are found.

    The sample is sparser than the table, so its neighbours are farther apart and
    the answer is on the safe side.
    """
    asked = sample[:TRIALS].copy()
    asked[:, -1] = 0
    scores = asked @ sample.T
    np.fill_diagonal(scores, -np.inf)
    k = min(k, len(sample) - 1)
    if k < 1:
        return 1.0
    neighbours = np.argpartition(-scores, k - 1, axis=1)[:, :k].ravel()
    squares = (graph.centroids ** 2).sum(1) - 2 * asked @ graph.centroids.T + (asked ** 2).sum(1)[:, None]
    distance = np.sqrt(np.maximum(squares, 0))
    ratio = distance / np.maximum(distance.min(1, keepdims=True), graph.radius)
    row, lists = graph.places(sample[neighbours])
    nearest = np.full(len(neighbours), np.inf)
    np.minimum.at(nearest, row, ratio[row // k, lists])
    return max(1.0, float(np.quantile(nearest, RECALL))) + 1e-3


def build_graph(sample: np.ndarray, lists: int, degree: int = 12) -> Graph:
    """Split the sample in two, largest part first, until there are ``lists`` parts; link their centres."""
    random = np.random.default_rng(5)
    parts = [np.arange(len(sample))]
    while len(parts) < lists:
        largest = max(range(len(parts)), key=lambda i: len(parts[i]))
        part = parts[largest]
        if len(part) < 2:
            break
        points = sample[part]
        along = points[random.integers(len(part))] - points[random.integers(len(part))]
        for _ in range(6):
            side = points @ along
            upper = side > np.median(side)
            if not upper.any() or upper.all():
                upper = np.arange(len(part)) < len(part) // 2
            along = points[upper].mean(0) - points[~upper].mean(0)
        parts[largest] = part[upper]
        parts.append(part[~upper])
    centroids = np.array([sample[p].mean(0) for p in parts], np.float32)
    squares = (centroids ** 2).sum(1)
    links = [np.argsort(squares - 2 * centroids[a:a + 512] @ centroids.T, axis=1)[:, :degree + 1]
             for a in range(0, len(centroids), 512)]
    radius = np.mean(np.concatenate([((sample[p] - c) ** 2).sum(1) for p, c in zip(parts, centroids)])) ** 0.5
    return Graph(centroids, np.concatenate(links), float(radius))


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, itself left out.

    Both have ``vec_id`` (unique) and ``embedding``, an array of numbers; other
    columns are ignored, and every query is also a row of ``vectors``. Vectors
    that are null, zero, of another length than most or that hold null or
    non-finite numbers take no part. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, in double precision; ties go to the smaller id.
    Equal vectors are searched once, and of equal vectors only the ``k`` + 1
    smallest ids can ever be an answer.
    """
    spark = vectors.sparkSession
    squared = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    usable = lambda rows: (rows.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
                           .withColumn("norm", squared)
                           .filter("norm > 0 and norm < double('Infinity')"))
    lengths = usable(vectors).groupBy(F.size("embedding").alias("size")).agg(
        F.count("*").alias("n"), F.max("norm").alias("norm")).orderBy(F.desc("n"), "size").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return spark.createDataFrame([], schema)
    # The missing length of each vector becomes one more number, so that the largest inner product is the nearest.
    proper = lambda rows: usable(rows).filter(F.size("embedding") == lengths["size"])
    first = Window.partitionBy("embedding").orderBy("vec_id")
    candidates = proper(vectors).withColumn("nth", F.row_number().over(first)).filter(F.col("nth") <= k + 1)
    asked = proper(queries)
    distinct = asked.groupBy("embedding").agg(F.min("vec_id").alias("asked"))

    sample = spread_sample(proper(vectors), "vec_id", SAMPLE, lengths["n"]).select("embedding", "norm").toArrow()
    longest = float(lengths["norm"])

    def extended(embedding: pa.Array, norm: np.ndarray) -> np.ndarray:
        return np.hstack([_matrix(embedding), np.sqrt(np.maximum(longest - norm, 0))[:, None]]).astype(np.float32)

    # Every list that a query visits gives it k answers to merge, so lists grow longer with the table.
    lists = int(np.clip(min(lengths["n"] // LIST_SIZE, lengths["n"] ** 0.5 / 4), 1, SAMPLE // 8))
    points = extended(sample["embedding"], sample["norm"].to_numpy())
    graph = build_graph(points, lists)
    reach = needed_reach(graph, points, k)
    shared = spark.sparkContext.broadcast((graph.centroids, graph.links, graph.radius))
    blocks = int(-(-lengths["n"] * COPIES // lists // BLOCK))

    def placed(query: bool):
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = Graph(*shared.value)
            for whole in batches:
                for at in range(0, whole.num_rows, 1000):
                    rows = whole.slice(at, 1000)
                    norm = rows.column("norm").to_numpy()
                    points = extended(rows.column("embedding"), norm)
                    if query:
                        points[:, -1] = 0
                        row, chosen = own.within(points, reach)
                    else:
                        row, chosen = own.places(points)
                    yield pa.RecordBatch.from_pydict({
                        "list": pa.array(chosen, pa.int32()),
                        "id": rows.column("id").take(pa.array(row)),
                        "embedding": rows.column("embedding").take(pa.array(row))})
        return place

    columns = "list int, id long, embedding array<float>"
    postings = (candidates.select(F.col("vec_id").alias("id"), "embedding", "norm")
                .mapInArrow(placed(False), columns)
                .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))))
    probes = (distinct.withColumn("norm", squared).select(F.col("asked").alias("id"), "embedding", "norm")
              .mapInArrow(placed(True), columns)
              .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))))

    def compare(probe: pa.Table, posting: pa.Table) -> pa.Table:
        if not probe.num_rows or not posting.num_rows:
            return pa.table({"asked": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        ask, found = (_matrix(t["embedding"]).astype(float) for t in (probe, posting))
        asked_ids, ids = probe["id"].to_numpy(), posting["id"].to_numpy()
        rows, columns = [], []
        for at in range(0, len(ask), 256):
            scores = ask[at:at + 256] @ found.T
            least = np.partition(scores, -min(k + 1, len(ids)), axis=1)[:, -min(k + 1, len(ids))]
            row, column = np.nonzero(scores >= least[:, None] - 1e-9)
            rows.append(row + at)
            columns.append(column)
        row, column = np.concatenate(rows), np.concatenate(columns)
        # Summed in the same order for every pair, so that equal vectors tie exactly.
        return pa.table({"asked": asked_ids[row], "vec_id": ids[column], "score": (ask[row] * found[column]).sum(1)})

    found = (probes.groupBy("list", "block").cogroup(postings.groupBy("list", "block"))
             .applyInArrow(compare, "asked long, vec_id long, score double"))
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
    answers = (found.dropDuplicates(["asked", "vec_id"]).withColumn("nth", F.row_number().over(best))
               .filter(F.col("nth") <= k + 1).groupBy("asked")
               .agg(F.sort_array(F.collect_list(F.struct("nth", "vec_id", "score"))).alias("found")))
    members = asked.select(F.col("vec_id").alias("query_id"), "embedding").join(distinct, "embedding")
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (members.join(answers, "asked").select("query_id", F.posexplode(others).alias("at", "x"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "x.vec_id", "x.score"))
