"""Periodic runs, token counts and conversation repair against brute force on small made-up inputs."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from freightlens.llm import conversation_repair, periodic_runs, queries, token_counts


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by comparing each word with the one a period later."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(rng: random.Random, kinds: int, size: int) -> list[int]:
    words: list[int] = []
    while len(words) < size:
        words += [rng.randrange(kinds) for _ in range(rng.choice([1, 2, 3, 7, 20]))] * rng.choice([1, 2, 4, 5, 9])
        words = words[:-1] if rng.random() < 0.3 else words
    return words


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(60):
        texts = [repetitive(rng, rng.choice([1, 2, 3, 50]), rng.choice([0, 3, 6, 40, 300])) for _ in range(6)]
        found = periodic_runs.find_runs(np.array(sum(texts, []), np.int64), np.array([len(t) for t in texts]))
        assert [tuple(r) for r in found.tolist()] == [(i, *r) for i, t in enumerate(texts) for r in runs_of(t)]


def test_blocks_recur_only_where_all_their_words_do():
    rng = np.random.default_rng(0)
    values = rng.integers(0, 2, 4096).astype(np.uint64)
    for size in (1, 4, 32, 256):
        block, distance = periodic_runs.recurring_blocks(values, size)
        expected = {(b, d) for b in range(len(values) // size - 3) for d in range(size, 2 * size)
                    if (values[b * size:(b + 2) * size] == values[b * size + d:(b + 2) * size + d]).all()}
        assert {x for x in zip(block.tolist(), distance.tolist()) if x[0] < len(values) // size - 3} == expected


def test_collapsed_texts_keep_the_first_period(spark):
    long = [f"w{i}" for i in range(700)] * 5 + ["end"]
    texts = {1: "a  b\na b a b a b a c", 2: None, 3: "", 4: "x " * 30_000, 5: "A a A a", 6: " ".join(long)}
    docs = spark.createDataFrame([(i, t, [1]) for i, t in texts.items()], "doc_id long, text string, runs array<int>")
    rows = {r.doc_id: r for r in periodic_runs.collapse_runs(docs.repartition(2)).collect()}
    assert {i: [tuple(r) for r in row.runs] for i, row in rows.items()} == {
        1: [(0, 9, 2)], 2: [], 3: [], 4: [(0, 30_000, 1)], 5: [], 6: [(0, 3500, 700)]}
    assert {i: row.collapsed for i, row in rows.items()} == {
        1: "a b c", 2: "", 3: "", 4: "x", 5: "A a A a", 6: " ".join(long[:700] + ["end"])}
    assert periodic_runs.collapse_runs(docs.limit(0)).collect() == []


def test_digest_names_the_run_with_most_periods(spark):
    text = "a b a b a b a b " + "c d e " * 5 + "f " * 6 + "g " * 6 + "end"
    docs = spark.createDataFrame([(1, text), (2, "plain")], "doc_id long, text string")
    first, second = queries.run_digest(docs).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (4, 23, 6, 1, 6000)
    lines = "0,8,2\n8,15,3\n23,6,1\n29,6,1\n"
    assert first.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"a b c d e f g end").hexdigest()
    assert (second.n_runs, second.start, second.exponent_milli) == (0, None, None)
    assert second.runs_sha256 == hashlib.sha256(b"").hexdigest()


@pytest.fixture(scope="module")
def strange() -> list[str | None]:
    """Texts of random letters of many scripts, marks, white space and control tokens; one long, one a single long word."""
    rng = random.Random(5)
    pool = [chr(rng.choice([rng.randrange(32, 127), rng.randrange(0xA0, 0x3000), rng.randrange(0x10000, 0x1F9FF), 32, 10]))
            for _ in range(5000)] + ["İ", "<|endoftext|>", " <|", "Σ", "'s", "\x85"] * 50
    texts = ["".join(rng.choices(pool, k=rng.randrange(60))) for _ in range(1500)]
    return [None, "", *texts, "ab cd  e " * 90_000, "xy" * 5000]


@pytest.mark.parametrize("name, words_alone", [("word_bpe_49k.json", True), ("word_bpe_49k.json", False),
                                               ("byte_bpe_50k.json", False), ("piece_bpe_32k.model", False)])
def test_counts_equal_those_of_whole_texts(spark, strange, name, words_alone):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(strange)], "doc_id long, text string, n_tokens string")
    rows = {r.doc_id: r for r in token_counts.count_tokens(docs, path, words_alone).collect()}
    with open(path, "rb") as file:
        encode = token_counts.TokenCounter(file.read(), words_alone).encode
    whole = [len(encode([t or ""])[0]) for t in strange]
    assert [rows[i].n_tokens for i in range(len(strange))] == whole
    assert [rows[i].n_bytes for i in range(len(strange))] == [len((t or "").encode()) for t in strange]
    assert token_counts.count_tokens(docs.limit(0), path, words_alone).collect() == []


def test_batches_have_about_equal_bytes():
    texts = ["é" * 10] * 100 + ["x" * 5000] + ["y"] * 10
    batches = list(token_counts.batches_of(texts, 200))
    assert sum(batches, []) == texts and all(len(b) == 1 or sum(len(t.encode()) for t in b) <= 200 for b in batches)


# Made-up chat turns below.
SAID = ["Fine.", "Why?", "cut off", " \n", "ok!"]


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """The best of all ways to edit a short conversation."""
    seen, costs = set(), []
    for role, text in turns:
        flaw = not text.strip() or (role, text) in seen
        seen.add((role, text))
        costs.append((flaw, 5 * (not text.rstrip().endswith((".", "!", "?")))))
    best = None
    for edits in itertools.product(["K", "D", "Ru", "Ra"], repeat=len(turns)):
        if any(flaw and e != "D" for (flaw, _), e in zip(costs, edits)):
            continue
        cost = sum({"K": 0, "D": 2}.get(e, 1) + (cut if e != "D" else 0) for (_, cut), e in zip(costs, edits))
        kept = [(e[0], {"K": r, "Ru": "user", "Ra": "assistant"}.get(e), t) for e, (r, t) in zip(edits, turns)]
        for inserted in ([], *([i] for i in itertools.product(range(len(turns) + 1), ("user", "assistant")))):
            rows = list(kept)
            for at, role in inserted:
                rows.insert(at, ("I", role, ""))
            left = [(role, text) for letter, role, text in rows if letter != "D"]
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in left)):
                found = cost + 5 * len(inserted), "".join(r[0] for r in rows), "\n".join(f"{r}:{t}" for r, t in left)
                best = min(best or found, found)
    return best


def test_repairs_are_the_cheapest_of_all(spark):
    rng = random.Random(3)
    chats = {i: [(rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), rng.choice(SAID) + str(k) * (k % 2)
                  + "." * rng.randrange(2)) for k in range(rng.randrange(1, 6))] for i in range(150)}
    rows = [(i, k, role, text, "clash") for i, chat in chats.items() for k, (role, text) in enumerate(chat)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string").repartition(3)
    found = {r.conv_id: r for r in conversation_repair.repair_conversations(turns).collect()}
    for i, chat in chats.items():
        cost, audit, text = cheapest(chat)
        assert (found[i].cost, found[i].audit) == (cost, audit), chat
        assert found[i].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_faults_are_counted_once_and_nulls_are_blank(spark):
    chat = [(None, "user", "First."), (1, "user", "Hi."), (1, "user", "Hi."), (4, None, None), (5, "assistant", "cut"),
            (5, "assistant", "cut"), (9, "assistant", "Bye!\n")]
    turns = spark.createDataFrame([(1, *t) for t in chat] + [(2, None, None, None)],
                                  "conv_id long, turn long, role string, text string")
    row, other = sorted(conversation_repair.repair_conversations(turns).collect())
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (5, 1, 2, 1, 6)
    assert (other.gaps, other.blank, other.cost, other.audit) == (0, 1, 2, "D")
    assert other.repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert conversation_repair.repair_conversations(turns.limit(0)).collect() == []


@pytest.mark.parametrize("roles", ["u", "ua", "uua", "uaas"])
def test_long_conversations_are_repaired_as_a_whole(roles):
    """Blocks give the same as one search that carries whole audits from turn to turn."""
    rng = random.Random(roles)
    turns = [(rng.choice(roles), rng.choice([None, None, None, "truncated", "blank"])) for _ in range(1500)]
    best = {"": (0, "")}
    for role, flaw in turns:
        after: dict = {}

        def offer(state, reading):
            after[state] = min(after.get(state, reading), reading)

        for state, (cost, audit) in best.items():
            offer(state, (cost + 2, audit + "D"))
            if flaw != "blank":
                extra = 5 if flaw else 0
                if to := conversation_repair.NEXT.get((state, role)):
                    offer(to, (cost + extra, audit + "K"))
                to = "a" if state == "u" else "u"
                offer(to, (cost + 1 + extra, audit + "R"))
        for _ in range(2):
            for state, (cost, audit) in list(after.items()):
                offer("a" if state == "u" else "u", (cost + 5, audit + "I"))
        best = after
    work = conversation_repair.Repair()
    for i, (role, flaw) in enumerate(turns):
        work.add(role, str(i), flaw)
    assert work.result()[:2] == min(best[s] for s in ("", "a") if s in best)
