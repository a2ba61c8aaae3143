"""Text operators against brute force on small made-up texts."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from freightlens.llm import (language_model, quality_classifier, quality_rules, queries, secret_scan, similar_texts,
                             token_files, tokens)

COLUMNS = "doc_id long, text string, n_words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASCII = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Random texts, copies with a few words changed, and odd ones; all made up for the tests."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)] + ["The", "é.", "ÉA", "###", "a,"]
    out: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "One\n", 5: "\x1cx y z", 6: "a b c d e"}
    for i in range(7, 60):
        out[i] = " ".join(rng.choices(words, k=rng.choice([5, 9, 30, 60, 200])))
    for i in range(60, 160):
        copy = (out[rng.randrange(7, 60)] or "").split(" ")
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        out[i] = " ".join(copy)
    out[160] = "same line here\n" * 30 + "\n\n"
    out[161] = "long " * 30_000
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], COLUMNS).repartition(5)


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(ASCII))


def test_similar_groups_equal_brute_force(docs, texts):
    sets = {}
    for i, text in texts.items():
        w = words_of(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group, links = {i: i for i in sets}, Counter()
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                links.update((i, j))
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.similar_groups(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    counted = similar_texts.similar_groups(docs, count_links=True).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in counted} == {
        i: (*found[i], links[i]) for i in sets}
    named = {r.doc_id: r for r in similar_texts.similar_groups(docs, name_links=True).collect()}
    for i, row in named.items():
        assert (row.n_shingles, row.component_id) == found[i] and (row.linked_to is None) == (links[i] == 0)
        if row.linked_to is not None:
            both = len(sets[i] & sets[row.linked_to])
            assert row.linked_to != i and 100 * both >= 75 * len(sets[i] | sets[row.linked_to])


def test_similar_documents_tell_all_their_links(spark, tmp_path, monkeypatch):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(80)]
    # Made-up copies that differ from each other in a few words, some of them twice.
    texts = [" ".join(base[:k] + [f"x{k}"] * rng.choice([1, 1, 2]) + base[k + 1:60 + k % 20]) for k in range(2, 40)]
    texts += texts[:5] + [" ".join(rng.choices(base, k=30)) for _ in range(5)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    sets = [{tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for t in texts]
    links = {i: sum(i != j and 100 * len(a & b) >= 75 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)}
    assert len(set(links.values())) > 4
    for block in (similar_texts.BLOCK, 7):
        monkeypatch.setattr(similar_texts, "BLOCK", block)
        assert {r.doc_id: r.n_links for r in queries.similar_documents(spark, str(tmp_path)).collect()} == links


def test_no_documents_have_no_groups(docs):
    assert similar_texts.similar_groups(docs.limit(0)).collect() == []
    assert similar_texts.similar_groups(docs.limit(0), count_links=True).collect() == []
    assert similar_texts.similar_groups(docs.limit(0)).collect() == []


def test_quality_measurements_equal_brute_force(docs, texts):
    rows = {r.doc_id: r for r in quality_rules.ledger(docs).collect()}
    for i, text in texts.items():
        w = WORD.findall(text or "")
        windows = [tuple(w[k:k + 8]) for k in range(len(w) - 7)]
        often = Counter(windows)
        covered = {k + j for k, x in enumerate(windows) if often[x] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_symbols, rows[i].n_dup_lines, rows[i].n_repeat_words) == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_ablation_counts_what_only_one_rule_rejects(spark):
    rows = spark.createDataFrame([(0,), (1,), (1,), (3,)], "failed long")
    found = {r.rule: (r.failing, r.only_here) for r in quality_rules.ablation(rows, 1).collect()}
    assert found == {"few_words": (3, 2), "repeated_passages": (1, 0)}


def test_secrets_are_scanned_once_and_found_at_every_path(spark, tmp_path):
    # Made-up credentials.
    key, token = "AKIA" + "B" * 16, "é Password = 'abcdefgh1'"
    versions = spark.createDataFrame(
        [("a", key), ("b", key), ("c", token), ("d", None), ("e", "secret: short"), ("f", "f" * 40)],
        "path string, text string")
    ledger = f"file://{tmp_path}/ledger"
    secret_scan.scan_new(versions, ledger)
    found = secret_scan.with_findings(versions, ledger)
    spans = {r.path: [(s.kind, s.start, s.end) for s in r.findings] for r in found.collect()}
    assert spans == {"a": [("access", 0, 20)], "b": [("access", 0, 20)], "c": [("assign", 2, 23)], "d": [], "e": [],
                     "f": [("hex", 0, 40)]}
    clean = {r.path: r.t for r in found.select(
        "path", secret_scan.redacted(F.col("text"), F.col("findings")).alias("t")).collect()}
    assert clean["c"] == "é [secret]'" and clean["e"] == "secret: short" and clean["d"] is None
    before = spark.read.parquet(ledger).count()
    secret_scan.scan_new(versions, ledger)
    assert spark.read.parquet(ledger).count() == before == 5 * 3
    newer = (*secret_scan.RULES[:2], secret_scan.Rule("hex", r"[0-9a-f]{39,}", version=2))
    secret_scan.scan_new(versions, ledger, newer)
    assert spark.read.parquet(ledger).count() == before + 5


def test_packed_words_round_trip():
    rng = np.random.default_rng(2)
    for ids in ([], [0], [2 ** 64 - 1, 5, 2 ** 60, 1], rng.integers(0, 50_000, 5000), rng.geometric(0.01, 3000)):
        ids = np.array(ids, np.uint64)
        assert (token_files.unpack(token_files.pack(ids)) == ids).all()


def test_token_files_hold_whole_texts_in_order(spark, docs, texts, tmp_path):
    definition = tokens.definition_of(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    path = f"file://{tmp_path}/tokens"
    token_files.write_token_files(docs, path, definition, end_id=2, block_ids=500)
    rows = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    tokenizer, start = tokens.TextEncoder(definition).tokenizer, 0
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert rows[i].start == start and np.frombuffer(rows[i].ids, "<u4").tolist() == ids
        start += len(ids)


def test_ids_equal_those_of_whole_texts():
    encoder = tokens.TextEncoder(tokens.definition_of(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    rng = random.Random(7)
    letters = [chr(c) for c in range(0x20, 0x3100)]
    strange = [text for c in letters for text in (f"AB{c}.", f"{c},", f"x{c}y.,.")]
    strange += ["".join(rng.choices([*letters, *".,.,  \n<|", "<|endoftext|>"], k=30)) for _ in range(2000)]
    ids, counts = encoder.encode(pa.array(strange))
    ends = np.cumsum(counts)
    for text, start, end in zip(strange, ends - counts, ends):
        assert ids[start:end].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_language_model_counts_and_learns(docs, texts):
    training = F.col("doc_id") % 4 != 0
    rows = {r.doc_id: r for r in language_model.score(docs, training).collect()}
    tokens_of = {i: [*words_of(t), ""] for i, t in texts.items()}
    counts = Counter(w for i, t in tokens_of.items() if i % 4 for w in t)
    total = sum(counts.values())
    for i, t in tokens_of.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in t)
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(t), sum(counts[w] > 0 for w in t), total)
    assert sum(r.score for r in rows.values()) > sum(r.base_score for r in rows.values())


def test_language_model_learns_along_the_slope_of_its_predictions():
    rng = np.random.default_rng(5)
    counts = language_model.Counts(pa.array([]), np.arange(5000, 0, -1), 20_000_000, 9000)
    model = {k: v + rng.normal(0, 0.1, v.shape) for k, v in language_model.start_model(counts).items()}
    states = rng.normal(0, 0.5, (language_model.HIDDEN, 40))
    targets = rng.integers(0, language_model.MODELLED + 1, 40)
    targets[:20] %= 70
    slopes = {}
    logs, pull = language_model._predict(model, states, targets, slopes)
    assert np.allclose(logs, language_model._predict(model, states, targets)[0])

    def slope(values, at, step=1e-2):
        values[at] += step
        above = language_model._predict(model, states, targets)[0].sum(dtype=float)
        values[at] -= 2 * step
        below = language_model._predict(model, states, targets)[0].sum(dtype=float)
        values[at] += step
        return (below - above) / (2 * step)

    for at in [(0, 0), (7, 19), (23, 39)]:
        assert math.isclose(pull[at], slope(states, at), rel_tol=0.01, abs_tol=2e-3)
    for at in [(0, 0), (5, language_model.CLASSES), (language_model.HIDDEN, 1)]:
        assert math.isclose(slopes["to_class"][at], slope(model["to_class"], at), rel_tol=0.01, abs_tol=2e-3)
    for at in [(0, 3, 5), (1, language_model.HIDDEN, 2)]:
        assert math.isclose(slopes["to_word"][at], slope(model["to_word"], at), rel_tol=0.01, abs_tol=2e-3)


def test_classifier_separates_held_out_texts(spark):
    rng = random.Random(1)
    good = [" ".join(rng.choices(["the", "cat", "sat", "on", "mats"], k=20)) for _ in range(200)]
    bad = [" ".join(rng.choices(["buy", "now", "the", "!!!", "$$$"], k=20)) for _ in range(60)]
    rows = [(i, t, int(i < 200)) for i, t in enumerate(good + bad)]
    docs = spark.createDataFrame([*rows, (999, None, None)], "doc_id long, text string, label int")
    weights = quality_classifier.fit(docs, docs.select("doc_id", "label").filter("doc_id % 3 != 0"), updates=2000)
    scores = {r.doc_id: r.score for r in quality_classifier.score(docs, weights).collect()}
    assert all((scores[i] >= 0.5) == bool(label) for i, _, label in rows if i % 3 == 0) and 0 <= scores[999] <= 1
