"""Groups of texts that share at least three quarters of their five-word shingles.

The join is exact. Sets of similar size hash their shingles into the same
segments, more of them than a pair of similar sets can differ in, so that a pair
agrees in a whole segment. A set has some segments to spare: it only asks in its
cheapest ones, those that the fewest other sets agree with, and most sets need
not ask at all. Pairs found this way whose sketches do not already tell them
apart are verified on their shingles.

Equal sets are one class throughout. In a segment that many sets share, a few
members are compared with all others first; pairs that are linked by then through
others need no comparison. To count links, every two sets of a group are compared,
a block of the group with another one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from freightlens.functions.indexing import dense_index
from freightlens.llm.words import mixed, slices, split_words, word_hashes
from freightlens.sources.workspace import stored

WORDS = 5
#: A slice holds at most this many texts, so that text and shingle fit one 64-bit number.
OWNER_BITS = 14
HASH_BITS = 64 - OWNER_BITS
SMALL, GROWTH = 32, 1.8
BANDS = np.unique((SMALL * GROWTH ** np.arange(40)).astype(np.int64))
#: Members of a shared segment that are compared with all others, round by round; the last round takes all.
PIVOTS = (2, 32, 1 << 62)
#: Sets of a block; a task compares two blocks.
BLOCK = 512
#: Shingles that are looked up at once when blocks are compared.
COLUMNS = 4096
#: 64-bit words of a sketch.
SKETCH = 8


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, as hashes in ascending order, and their number.

    A text of fewer than five words has its whole word sequence as one shingle;
    a text without words has none.
    """
    words = split_words(texts)
    hashes, counts = word_hashes(words), words.counts
    number = np.maximum(counts - WORDS + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), number)
    ends = np.cumsum(counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number) + (ends - counts)[owner]
    total = np.zeros(len(owner), np.uint64)
    padded = np.append(hashes, np.zeros(WORDS, np.uint64))
    for k in range(WORDS):
        inside = place + k < ends[owner]
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, padded[place + k] | np.uint64(1), np.uint64(0))
    keys = np.unique((owner.astype(np.uint64) << np.uint64(HASH_BITS)) | (mixed(total) >> np.uint64(OWNER_BITS)))
    return keys & np.uint64((1 << HASH_BITS) - 1), np.bincount(
        (keys >> np.uint64(HASH_BITS)).astype(np.int64), minlength=len(counts))


def _sums(values: np.ndarray, groups: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros(n, np.uint64)
    np.add.at(out, groups, values)
    return out


def class_keys(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 62-bit key of each set."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return (mixed(_sums(mixed(shingles), owner, len(sizes)) + sizes.astype(np.uint64)) >> np.uint64(2)).astype(np.int64)


def sketches(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A row of bits for each set: whether an odd number of its shingles fall on a bit.

    Two sets differ in at least as many shingles as their sketches do in bits.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    spot = mixed(~shingles)
    bits = np.zeros((len(sizes), SKETCH), np.uint64)
    word = ((spot >> np.uint64(6)) % np.uint64(SKETCH)).astype(np.int64)
    np.bitwise_xor.at(bits, (owner, word), np.uint64(1) << (spot & np.uint64(63)))
    return bits.view(np.int64)


def signatures(shingles: np.ndarray, sizes: np.ndarray, band: np.ndarray, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """Owner and signature of every segment that is not empty, with the segments of the given size band.

    In the lowest band every shingle is a segment of its own.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    limit = BANDS[band].astype(float)
    segments = (0.36 * limit + 1.5 * np.sqrt(limit) + 3).astype(np.int64)
    fine = band[owner] == 0
    scattered = mixed(shingles + np.uint64(salt))
    coarse_owner, coarse = owner[~fine], scattered[~fine]
    first = np.cumsum(np.where(band == 0, 0, segments)) - np.where(band == 0, 0, segments)
    segment = (coarse % segments[coarse_owner].astype(np.uint64)).astype(np.int64)
    n = int(np.where(band == 0, 0, segments).sum())
    place = first[coarse_owner] + segment
    subset = _sums(mixed(coarse), place, n)
    used = np.flatnonzero(np.bincount(place, minlength=n))
    of = np.repeat(np.arange(len(sizes)), np.where(band == 0, 0, segments))[used]
    name = ((used - first[of]) * len(BANDS) + band[of]).astype(np.uint64)
    return (np.concatenate([owner[fine], of]),
            np.concatenate([mixed(scattered[fine]), mixed(subset[used] + mixed(name))]))


def _needed(sizes: np.ndarray) -> np.ndarray:
    """One more than the shingles in which a set and a similar one, not larger, can differ."""
    return 2 * sizes // 7 + 1


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for rows in slices(batches):
        for at in range(0, rows.num_rows, 1 << OWNER_BITS):
            part = rows.slice(at, 1 << OWNER_BITS)
            yield part, *shingle_sets(part.column("text"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for every node of the links (``a``, ``b``).

    Links are moved towards ever smaller nodes until each component is a star.
    """
    both = lambda e: e.select("a", "b").union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    while True:
        least = Window.partitionBy("a")
        far = (both(edges).withColumn("least", F.least(F.col("a"), F.min("b").over(least)))
               .filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        near = (far.withColumn("least", F.min("b").over(least))
                .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                          F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
                .select("e.*").filter("a != b").distinct())
        after = stored(near, "links")
        key = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        if after.agg(F.count("*"), key).first() == edges.agg(F.count("*"), key).first():
            roots = after.select(F.col("b").alias("node")).distinct()
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                roots.select("node", F.col("node").alias("component")))
        edges = after


def similar_groups(docs: DataFrame, count_links: bool = False, name_links: bool = False) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to, of every document.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored.
    Texts are linked when their sets share three quarters of all their shingles,
    A-Z in any case. Null texts and texts without words are linked with nothing.
    ``name_links`` adds ``linked_to``, a document that each one was found to be
    similar to, or null: the first with the same set, and for that one the first of
    another set or else the last of its own. ``count_links`` adds ``n_links``, the
    number of documents that each is linked with.
    """
    docs = docs.select("doc_id", "text")
    salt = 0
    while True:
        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, shingles, sizes in _read(batches):
                owner, _ = signatures(shingles, sizes, np.searchsorted(BANDS, sizes), salt)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"), "n_shingles": sizes, "class": class_keys(shingles, sizes),
                    "spare": np.bincount(owner, minlength=len(sizes)) - _needed(sizes)})

        sets = stored(docs.mapInArrow(measure, "doc_id long, n_shingles long, class long, spare long"), "text-sets")
        # Shingles may, very rarely, fall into too few segments for some set; then all are dealt anew.
        if sets.filter("n_shingles > 2 and spare < 0").isEmpty():
            break
        salt += 1

    group, links, texts = _groups(docs, sets, salt)
    known = sets.join(group, "class", "left").withColumn("component", F.coalesce("component", "class"))
    columns = ["n_shingles"]
    if count_links:
        known = known.join(_link_counts(sets, group, texts), "class", "left").withColumn("n_links", F.coalesce("n_links", F.lit(0)))
        columns.append("n_links")
    if name_links:
        known = known.join(_nearest_classes(sets, links), "class", "left").withColumn(
            "linked_to", F.when(F.col("doc_id") == F.col("first"), F.col("other")).otherwise(F.col("first")))
        columns.append("linked_to")
    worded = known.filter("n_shingles > 0")
    smallest = worded.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (worded.join(smallest, "component").select("doc_id", *columns, "component_id")
            .union(known.filter("n_shingles = 0").select("doc_id", *columns, F.col("doc_id"))))


def _nearest_classes(sets: DataFrame, links: DataFrame) -> DataFrame:
    """``class``, its ``first`` document, and as ``other`` that of a linked class or else the last of its own."""
    first = sets.filter("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    both = links.select(F.col("a").alias("from"), F.col("b").alias("class")).union(links.select("b", "a"))
    others = both.join(first, "class").groupBy(F.col("from").alias("class")).agg(F.min("first").alias("other"))
    return first.join(others, "class", "left").select(
        "class", "first", F.coalesce("other", F.nullif("last", "first")).alias("other"))


def linked_copies(rows: pa.Table) -> pa.Table:
    """``class`` and ``others``, the documents of linked classes, for the ``shingles`` of one block or between two.

    Classes of different components are not compared; ``n`` counts the documents of each.
    """
    rows = rows.sort_by("component")
    component, block, n = (rows.column(c).to_numpy() for c in ("component", "block", "n"))
    shingles = rows.column("shingles").combine_chunks()
    sizes, values = shingles.value_lengths().to_numpy(), shingles.flatten().to_numpy()
    ends, others = np.cumsum(sizes), np.zeros(len(n), np.int64)
    start = np.flatnonzero(np.append(True, component[1:] != component[:-1]))
    first = block.min()
    for low, high in zip(start, np.append(start[1:], len(n))):
        one = np.flatnonzero(block[low:high] == first)
        other = one if block.max() == first else np.flatnonzero(block[low:high] != first)
        size = sizes[low:high]
        owner = np.repeat(np.arange(high - low), size)
        _, column, often = np.unique(values[ends[low] - size[0]:ends[high - 1]], return_inverse=True, return_counts=True)
        # What only one set holds is shared with none.
        owner, column = owner[often[column] > 1], (np.cumsum(often > 1) - 1)[column[often[column] > 1]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        both = np.zeros((len(one), len(other)))
        for at in range(0, int((often > 1).sum()), COLUMNS):
            part = slice(*np.searchsorted(column, (at, at + COLUMNS)))
            held = np.zeros((high - low, min(COLUMNS, int(column[-1]) + 1 - at)), np.float32)
            held[owner[part], column[part] - at] = 1
            both += held[one] @ held[other].T
        linked = 100 * both >= 75 * (size[one][:, None] + size[other] - both)
        if other is one:
            np.fill_diagonal(linked, False)
        else:
            others[low + other] = n[low + one] @ linked
        others[low + one] = linked @ n[low + other]
    return pa.table({"class": rows.column("class"), "others": others})


def _link_counts(sets: DataFrame, group: DataFrame, texts: DataFrame) -> DataFrame:
    """``class`` and ``n_links`` of its documents: the others of the class and all of the linked classes.

    Links lead to classes of the same component only. Components are cut into blocks
    in order of size, so that blocks whose sizes are too far apart are not compared.
    """
    sizes = sets.filter("n_shingles > 0").groupBy("class").agg(F.count("*").alias("n"), F.first("n_shingles").alias("size"))
    members = dense_index(group.join(sizes, "class"), [F.col("component"), F.col("size"), F.col("class")], "place")
    members = members.withColumn("block", F.floor(F.col("place") / BLOCK))
    blocks = members.groupBy("component", "block").agg(F.min("size").alias("least"), F.max("size").alias("most"))
    pairs = (blocks.select("component", F.col("block").alias("x"), "most")
             .join(blocks.select("component", F.col("block").alias("y"), "least"), "component")
             .filter("x <= y and 4 * most >= 3 * least")
             .select("component", "x", "y", F.explode(F.array_distinct(F.array("x", "y"))).alias("block")))
    linked = (members.join(pairs, ["component", "block"]).join(texts.select("class", "shingles"), "class")
              .select("x", "y", "class", "component", "block", "n", "shingles")
              .groupBy("x", "y").applyInArrow(linked_copies, "class long, others long")
              .groupBy("class").agg(F.sum("others").alias("others")))
    return sizes.join(linked, "class", "left").select(
        "class", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))


def _shared_segments(docs: DataFrame, salt: int) -> DataFrame:
    """Segments in which several classes agree: ``signature``, ``class``, ``own`` (of its own band), ``shared_by``."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shingles, sizes in _read(batches):
            band, keys = np.searchsorted(BANDS, sizes), class_keys(shingles, sizes)
            large = np.repeat(sizes > 2, sizes)
            shingles, band, keys, sizes = shingles[large], band[sizes > 2], keys[sizes > 2], sizes[sizes > 2]
            # As the smaller of a pair, a set may belong to the next band.
            up = sizes * 4 // 3 > BANDS[band]
            for own, chosen in ((1, np.ones(len(sizes), bool)), (0, up)):
                owner, signature = signatures(shingles[np.repeat(chosen, sizes)], sizes[chosen],
                                              band[chosen] + 1 - own, salt)
                yield pa.RecordBatch.from_pydict({
                    "signature": signature.view(np.int64), "member": keys[chosen][owner] * 2 + own})

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), np.int64)

        def agreeing(rows: np.ndarray) -> pa.RecordBatch:
            signature, member = rows
            start = np.flatnonzero(np.append(True, signature[1:] != signature[:-1])) if len(signature) else []
            size = np.diff(np.append(start, len(signature))).astype(np.int64)
            each = np.repeat(size, size)
            return pa.RecordBatch.from_pydict({
                "signature": signature[each > 1], "class": member[each > 1] >> 1,
                "own": (member[each > 1] & 1).astype(bool), "shared_by": each[each > 1]})

        for batch in batches:
            rows = np.hstack([held, np.stack([batch.column(c).to_numpy() for c in ("signature", "member")])])
            rows = rows[:, np.append(True, (rows[:, 1:] != rows[:, :-1]).any(0))]
            complete = np.searchsorted(rows[0], rows[0, -1])
            yield agreeing(rows[:, :complete])
            held = rows[:, complete:]
        yield agreeing(held)

    return stored(docs.mapInArrow(post, "signature long, member long").repartition("signature")
                   .sortWithinPartitions("signature", "member")
                   .mapInArrow(shared, "signature long, class long, own boolean, shared_by long"), "shared-segments")


def _groups(docs: DataFrame, sets: DataFrame, salt: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``class`` and ``component`` of every class that is linked with another one, the links found and the sets.

    Links (``a``, ``b``) are as many as join each component. Sets (``class``, ``shingles``)
    are those of all classes that may be linked.
    """
    spark: SparkSession = docs.sparkSession
    shared = _shared_segments(docs, salt)
    classes = sets.filter("n_shingles > 2").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.first("spare").alias("spare"), F.first("n_shingles").alias("size"))
    # Segments that a set has to itself are its cheapest and find nothing, so only what they leave is asked.
    cheapest = Window.partitionBy("class").orderBy(F.desc("shared_by"), "signature")
    asking = (shared.filter("own").withColumn("nth", F.row_number().over(cheapest))
              .join(classes.select("class", "spare", "size"), "class").filter("nth > spare")
              .select("signature", "class", "size"))
    turns = asking.withColumn("turn", F.row_number().over(Window.partitionBy("signature").orderBy("class")))
    turns = stored(turns, "asking")
    lists = stored(shared.select("signature", "class").join(turns.select("signature").distinct(), "signature", "left_semi")
                   .join(classes.select("class", "size"), "class"), "lists")
    wanted = lists.select("class").distinct().join(classes, "class").select("doc_id", "class")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, shingles, sizes in _read(batches):
            yield pa.RecordBatch.from_pydict({
                "class": rows.column("class"),
                "shingles": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()),
                                                     pa.array(shingles.view(np.int64))),
                "sketch": pa.FixedSizeListArray.from_arrays(sketches(shingles, sizes).ravel(), SKETCH).cast(
                    pa.list_(pa.int64()))})

    texts = stored(docs.join(wanted, "doc_id").mapInArrow(
        keep, "class long, shingles array<long>, sketch array<long>"), "candidates")
    # Similar sets differ in at most a seventh of their added sizes.
    apart = sum((F.bit_count(F.col("x_sketch")[k].bitwiseXOR(F.col("y_sketch")[k])) for k in range(SKETCH)), F.lit(0))
    links = spark.createDataFrame([], "a long, b long")
    compared = links
    group = spark.createDataFrame([], "class long, component long")
    done = 0
    for pivots in PIVOTS:
        at = lambda rows, name: (rows.join(texts.select("class", "sketch"), "class").join(group, "class", "left").select(
            "signature", F.col("sketch").alias(f"{name}_sketch"), F.col("class").alias(name), F.col("size").alias(f"{name}_size"),
            F.coalesce("component", "class").alias(f"{name}_component")))
        pairs = (at(turns.filter((F.col("turn") > done) & (F.col("turn") <= pivots)), "x").join(at(lists, "y"), "signature")
                 .filter("x_component != y_component and 4 * least(x_size, y_size) >= 3 * greatest(x_size, y_size)")
                 .filter(7 * apart <= F.col("x_size") + F.col("y_size"))
                 .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                 .distinct().join(compared, ["a", "b"], "left_anti"))
        pairs = stored(pairs, "pairs")
        if not pairs.isEmpty():
            one, other = (texts.select(F.col("class").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab")
            both = F.size(F.array_intersect("of_a", "of_b"))
            found = (pairs.join(one, "a").join(other, "b")
                     .filter(100 * both >= 75 * (F.size("of_a") + F.size("of_b") - both)).select("a", "b"))
            found = stored(found, "links")
            compared = compared.union(pairs)
            if not found.isEmpty():
                links = links.union(found)
                group = components(links).withColumnRenamed("node", "class")
        done = pivots
        if turns.filter(F.col("turn") > done).isEmpty():
            break
    return group, links, texts
