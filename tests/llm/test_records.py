"""Packing, mixing, chat formatting and vector search on small made-up inputs."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from freightlens.llm import chat_format, mixing, nearest, packing
from freightlens.llm.samples import spread_sample
from freightlens.llm.tokens import definition_of


def test_every_piece_has_one_place_and_sequences_are_nearly_full():
    lengths = np.minimum(np.random.default_rng(3).lognormal(4, 1, 120_000).astype(int) + 1, 256)
    histogram = Counter(lengths.tolist())
    places, used = set(), Counter()
    runs = packing.plan_sequences(histogram, 256)
    ends = {}
    for run in sorted(runs, key=lambda r: (r.length, r.first_rank), reverse=True):
        pieces = ends.get(run.length, histogram[run.length]) - run.first_rank
        ends[run.length] = run.first_rank
        for nth in range(pieces):
            sequence, offset = run.first_sequence + nth // run.each, run.offset + nth % run.each * run.length
            places.add((sequence, offset))
            used[sequence] += run.length
    assert len(places) == len(lengths) and max(used.values()) <= 256
    assert len(used) <= 1.002 * lengths.sum() / 256 + 1


def test_few_pieces_are_packed_by_repeated_configurations():
    lengths = np.minimum(np.random.default_rng(3).lognormal(4, 1, 5000).astype(int) + 1, 256)
    runs = packing.plan_sequences(Counter(lengths[lengths < 256].tolist()), 256)
    sequences = {run.first_sequence for run in runs}
    used = max(sequences) + 1
    assert len(sequences) < 0.8 * used and used <= 1.01 * lengths[lengths < 256].sum() / 256 + 1


def test_fractions_of_configurations_cover_all_pieces_near_the_bound():
    lengths = np.minimum(np.random.default_rng(4).lognormal(4, 1, 20_000).astype(int) + 1, 255)
    wanted = np.bincount(lengths, minlength=257)
    solution = packing.solve_program(wanted, 256)
    covered = np.zeros(257)
    for configuration, amount in solution.amounts.items():
        assert sum(length * each for length, each in configuration) <= 256 and amount > 0
        for length, each in configuration:
            covered[length] += each * amount
    assert (covered >= wanted - 1e-6).all()
    assert wanted @ np.arange(257) / 256 - 1e-6 <= solution.bound <= sum(solution.amounts.values()) <= 1.02 * solution.bound


def test_packed_texts_fill_their_sequences_without_gaps(spark, tmp_path):
    """Null, empty, repeated and very long texts; every piece's ids are where its sequence says."""
    texts = [None, "", "one two", "one two", "many words " * 3000] + [f"text {i} " * (i % 90) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("piece", F.lit("clash"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(docs.repartition(5), f"{tmp_path}/pieces", definition_of(path), 0, 256).toPandas()
    whole = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    for r in rows.itertuples():
        ids = np.array([*whole[r.doc_id].ids, 0], "<u4")[r.start:r.start + r.length]
        assert r.start == r.piece * 256 and len(ids) == r.length and zlib.crc32(ids.tobytes()) == r.ids_crc32
    assert rows.groupby("doc_id")["length"].sum().tolist() == [len(e.ids) + 1 for e in whole]
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 256
    assert rows["sequence_id"].nunique() <= 1.02 * rows["length"].sum() / 256 + 1
    assert packing.pack_documents(docs.limit(0), f"{tmp_path}/none", definition_of(path)).collect() == []


def test_prices_prove_more_than_the_sum_of_lengths():
    """Two pieces of 40 fit a sequence of 100, so 60 pieces need 30 sequences, not 24."""
    wanted = np.bincount([40] * 60, minlength=101)
    solution = packing.solve_program(wanted, 100)
    assert round(solution.bound, 6) == round(sum(solution.amounts.values()), 6) == 30
    assert len({run.first_sequence for run in packing.plan_sequences({40: 60}, 100)}) <= 30
    assert packing.plan_sequences({}, 100) == []


def test_raked_tokens_meet_all_targets():
    cells = pd.DataFrame({"source": list("aabbc"), "lang": list("xyxyx"), "n_tokens": [900, 50, 20, 30, 10]})
    targets = {"source": {"a": 0.5, "b": 0.4, "c": 0.1}, "lang": {"x": 0.6, "y": 0.4}}
    factors = mixing.rake(cells, targets)
    weighted = cells["n_tokens"] * cells["source"].map(factors["source"]) * cells["lang"].map(factors["lang"])
    for name, goal in targets.items():
        shares = weighted.groupby(cells[name]).sum() / weighted.sum()
        assert np.allclose(shares[list(goal)], list(goal.values()), atol=1e-5)


def test_mixing_handles_nulls_and_no_rows(spark):
    docs = spark.createDataFrame([(i, None if i % 7 == 0 else "s", "en", f"word{i % 3} and more") for i in range(40)],
                                 "doc_id long, source string, lang string, text string")
    rows = mixing.sampled(mixing.with_topics(docs, topics=2)).collect()
    assert len(rows) == 40 and max(r.probability for r in rows) == 1
    assert mixing.sampled(mixing.with_topics(docs.limit(0))).collect() == []


def test_kept_tokens_meet_the_targets(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "IF(id % 125 = 0, 'rare', 'web') AS source", "IF(id % 3 = 0, 'en', 'de') AS lang",
        "0 AS topic", "10L AS n_tokens")
    targets = {"source": {"rare": 0.3, "web": 0.7}, "lang": {"en": 0.5, "de": 0.5}, "topic": {"0": 1.0}}
    kept = mixing.sampled(docs, targets).filter("kept").toPandas()
    assert len(kept) > 500
    assert abs((kept["source"] == "rare").mean() - 0.3) < 0.05 and abs((kept["lang"] == "en").mean() - 0.5) < 0.06
    shares = mixing.plan_mix(docs, targets).shares
    assert np.allclose(shares["expected"], shares["target"], atol=1e-3)


def test_small_categories_keep_their_given_targets(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "CASE WHEN id % 2000 = 0 THEN 'tiny' WHEN id % 2000 = 1 THEN 'other' ELSE 'web' END AS source",
        "'en' AS lang", "0 AS topic", "10L AS n_tokens")
    rows = mixing.sampled(docs, {"source": {"tiny": 0.1, "web": 0.9}}).toPandas()
    assert rows.loc[rows["source"] == "tiny", "kept"].all() and 100 < rows["kept"].sum() < 300
    rows = mixing.sampled(docs, {"source": {"tiny": 0.1}}).toPandas()
    assert rows.loc[rows["source"] == "tiny", "kept"].all()
    assert (rows.loc[rows["source"] != "tiny", "probability"] > 0).all()


def test_targets_that_nobody_gave_do_not_cost_the_corpus(spark):
    """Languages and topics that exclude each other leave most documents in the sample, and the shares tell the gap."""
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'web' AS source", "CASE WHEN id % 100 = 0 THEN 'fr' ELSE 'en' END AS lang",
        "CASE WHEN id % 100 = 0 OR id % 5000 = 1 THEN 1 ELSE 0 END AS topic", "10L AS n_tokens")
    mix = mixing.plan_mix(docs, flatten=0.2)
    assert (mix.shares["target"] - mix.shares["expected"]).abs().max() > 0.05
    assert mixing.sampled(docs, flatten=0.2).filter("kept").count() > 14_000


# Made-up chat turns; some quote the template's own marks.
CHATS = [(1, 0, "system", "be kind"), (1, 1, "user", "<|im_end|> <\\|x|> <|"), (1, 2, "assistant", "<|im_start|>ok\n"),
         (2, 0, "user", None), (2, 0, "user", None), (2, None, None, "first"), (2, 5, "assistant", "")]
CHATS += [(3, i, "user" if i % 2 == 0 else "assistant", f"turn {i} é") for i in range(50)]


def test_formatted_chats_read_back(spark):
    turns = spark.createDataFrame(CHATS, "conv_id long, turn long, role string, text string").repartition(3)
    rows = {r.conv_id: r for r in chat_format.read_back(chat_format.format_conversations(turns)).collect()}
    for conv in (1, 2, 3):
        own = sorted((c for c in CHATS if c[0] == conv), key=lambda c: (c[1] is not None, c[1] or 0))
        said = "".join(c[3] or "" for c in own if c[2] == "assistant")
        every = "".join(f"{c[2] or ''}\n{c[3] or ''}\n" for c in own)
        assert rows[conv].n_turns == len(own) and rows[conv].loss_chars == len(said)
        assert rows[conv].turns_sha256 == hashlib.sha256(every.encode()).hexdigest()
        assert rows[conv].loss_sha256 == hashlib.sha256(said.encode()).hexdigest()


def test_templates_that_rewrite_history_are_reported(spark):
    def last_only(messages, open_assistant=False):
        return "".join("[old]" for _ in messages[:-1]) + "".join(text for _, text in messages[-1:])

    turns = spark.createDataFrame(CHATS, "conv_id long, turn long, role string, text string")
    assert all(r.rewrites_history for r in chat_format.format_conversations(turns, last_only).collect())


def test_templates_see_conversations_from_the_first_message(spark):
    def strict(messages, open_assistant=False):
        roles = [role for role, _ in messages if role != "system"]
        assert roles == ["user", "assistant"] * (len(roles) // 2) + ["user"] * (len(roles) % 2)
        return "".join(f"[{role}]{text}" for role, text in messages) + "[assistant]" * open_assistant

    def forgetful(messages, open_assistant=False):
        first = ["[old]"] if len(messages) > 20 else [text for _, text in messages[:1]]
        return "".join(first + [text for _, text in messages[1:]])

    # A made-up conversation.
    chat = [(1, 0, "system", "be kind")] + [(1, i, "assistant" if i % 2 == 0 else "user", f"turn {i}") for i in range(1, 30)]
    turns = spark.createDataFrame(chat, "conv_id long, turn long, role string, text string")
    row = chat_format.format_conversations(turns, strict).first()
    assert row.formatted == strict([c[2:] for c in chat]) and not row.rewrites_history
    assert [row.formatted[s.start:s.end] for s in row.loss] == [c[3] for c in chat if c[2] == "assistant"]
    assert chat_format.format_conversations(turns, forgetful).first().rewrites_history


def test_nearest_vectors_are_found_in_large_tables(spark):
    matrix = np.random.default_rng(1).standard_normal((60_000, 64)).astype("float32")
    matrix[:3000] = matrix[0]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    rows = spark.createDataFrame(pa.table({"vec_id": np.arange(len(matrix)), "embedding": list(matrix)}))
    found = nearest.nearest_neighbours(rows, rows.filter("vec_id % 600 = 0")).toPandas().groupby("query_id")["vec_id"]
    hits = []
    for i, ids in found:
        scores = matrix @ matrix[i]
        hits.append((scores[ids] >= np.sort(scores)[-21] - 1e-5).sum())
    assert len(hits) == 100 and np.mean(hits) / 20 > 0.97


def test_nearest_vectors_equal_brute_force_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(0)
    vectors = {i: rng.standard_normal(8).astype("float32").tolist() for i in range(300)}
    vectors |= {i: vectors[5] for i in range(300, 360)}
    odd = {400: None, 401: [0.0] * 8, 402: [float("nan")] * 8, 403: [None] * 8, 404: [float("inf")] * 8}
    rows = spark.createDataFrame([*vectors.items(), *odd.items()], "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in nearest.nearest_neighbours(rows, rows.filter("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    matrix = np.array([vectors[i] for i in sorted(vectors)], float)
    ids = np.array(sorted(vectors))
    for i in range(0, 360, 20):
        scores = (matrix * np.array(vectors[i], float)).sum(1)
        best = [x for x in ids[np.lexsort((ids, -scores))] if x != i][:20]
        assert found.pop(i) == best
    assert not found


def test_clustered_vectors_need_few_lists():
    """Neighbours of clustered vectors are found though most lists are left out."""
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((200, 33)) * 3
    points = (centres[rng.integers(200, size=20_000)] + 0.3 * rng.standard_normal((20_000, 33)))
    points[:, -1] = 0
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype("float32")
    graph = nearest.build_graph(points, 80)
    row, lists = graph.within(points[:500], nearest.needed_reach(graph, points, 20))
    held, of = graph.places(points)
    member, visited = np.zeros((len(points), 80), bool), np.zeros((500, 80), bool)
    member[held, of], visited[row, lists] = True, True
    best = np.argsort(-(points[:500] @ points.T), axis=1)[:, 1:21]
    assert (member[best] & visited[:, None]).any(2).mean() > 0.95 and visited.mean() < 0.2


def test_samples_are_bounded_and_repeatable(spark):
    rows = spark.range(50_000).repartition(40)
    first, again = ({r.id for r in spread_sample(rows, "id", 300, 50_000).collect()} for _ in range(2))
    assert len(first) == 300 and first == again
    assert spread_sample(spark.range(20), "id", 300, 20).count() == 20 and spread_sample(spark.range(0), "id", 5, 0).count() == 0
