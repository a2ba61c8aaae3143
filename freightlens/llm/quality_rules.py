"""Quality rules as a ledger of failure bits.

Every rule is evaluated once for each document. The ledger keeps the
measurements and one bit for each failed rule; policies are versioned masks over
these bits, so that a new policy, or the question what a rule costs, needs no
second look at the texts. Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

WINDOW = 8
SYMBOLS = "#*$%&|<>"
SPACE = r"[ \t-\r]+"


@dataclass(frozen=True)
class Rule:
    """Fails documents for which ``fails`` is true; the bit is its place in the list of rules."""

    name: str
    fails: Callable[[], Column]


RULES = (
    Rule("few_words", lambda: F.col("n_words") < 20),
    Rule("repeated_passages", lambda: 100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
    Rule("symbols", lambda: 100 * F.col("n_symbols") > 10 * F.col("n_words")),
    Rule("repeated_lines", lambda: 100 * F.col("n_dup_lines") > 30 * F.col("n_lines")),
    Rule("short_words", lambda: F.col("word_chars") < 2 * F.col("n_words")),
    Rule("long_words", lambda: F.col("word_chars") > 15 * F.col("n_words")),
    Rule("few_distinct_words", lambda: 100 * F.col("n_distinct_words") < 10 * F.least("n_words", F.lit(1000))),
)
#: Rules whose failure rejects a document, by version of the policy.
POLICIES = {
    1: ("few_words", "repeated_passages"),
    2: ("few_words", "repeated_passages", "symbols", "short_words", "long_words", "few_distinct_words"),
}


def mask(names: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """The bits of the named rules."""
    return sum(1 << i for i, rule in enumerate(rules) if rule.name in names)


def _doubled(hashes: str, step: int) -> Column:
    """Hashes of runs of twice ``step`` words from hashes of runs of ``step`` words."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))


def measure(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` and the measurements that the rules use; a null text has no words.

    ``n_repeat_words`` counts the words in eight-word windows found twice or
    more, ``n_dup_lines`` the lines with a word that equal an earlier line.
    Columns named like a measurement are replaced.
    """
    measures = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_distinct_words", "n_repeat_words")
    kept = [c for c in docs.columns if c not in measures]
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        *kept,
        F.filter(F.split(text, SPACE), lambda w: w != "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("_lines"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"))
    hashed = split.select(
        *kept, "n_symbols", F.transform("_words", lambda w: F.xxhash64(w)).alias("_one"),
        F.aggregate("_words", F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
        F.size("_words").cast("long").alias("n_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"))
    rest = [*kept, "n_symbols", "word_chars", "n_words", "n_lines", "n_dup_lines", "n_distinct_words"]
    windows = (hashed.select("*", F.size(F.array_distinct("_one")).cast("long").alias("n_distinct_words"))
               .select(*rest, _doubled("_one", 1).alias("_two"))
               .select(*rest, _doubled("_two", 2).alias("_four"))
               .select(*rest, F.when(F.col("n_words") > WINDOW, F.slice(
                   _doubled("_four", 4), 1, F.greatest(F.size("_four") - WINDOW + 1, F.lit(1)))).alias("_eight")))
    # Most texts repeat no window, which comparing distinct hashes shows without sorting.
    some = F.size(F.array_distinct("_eight")) < F.size("_eight")
    ordered = windows.withColumn("_ordered", F.when(some, F.sort_array(F.transform(
        "_eight", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    again = F.filter("_ordered", lambda w, i: (
        (w["hash"] == F.get("_ordered", i - 1)["hash"]) | (w["hash"] == F.get("_ordered", i + 1)["hash"])))
    covered = F.aggregate(
        F.sort_array(F.transform(again, lambda w: w["at"])),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("until")),
        lambda s, at: F.struct((s["words"] + at + WINDOW - F.greatest(at, s["until"])).alias("words"),
                               (at + WINDOW).alias("until")),
        lambda s: s["words"].cast("long"))
    return ordered.select(*rest, F.coalesce(covered, F.lit(0)).alias("n_repeat_words"))


def ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``measure`` and ``failed``: a bit for each rule that the document fails."""
    bits = [F.when(rule.fails(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(rules)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs).withColumn("failed", failed)


def passes(policy: int) -> Column:
    """Whether a row of the ledger passes a version of the policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(rows: DataFrame, policy: int) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it rejects.

    Counts the patterns of failure bits first, so only a few rows are compared
    with the rules.
    """
    active = mask(POLICIES[policy])
    patterns = (rows.groupBy(F.col("failed").bitwiseAND(F.lit(active)).alias("bits"))
                .agg(F.count("*").alias("n")).filter("bits != 0"))
    rules = F.array(*(F.struct(F.lit(rule.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, rule in enumerate(RULES) if rule.name in POLICIES[policy]))
    return (patterns.select("bits", "n", F.explode(rules).alias("r"))
            .filter(F.col("bits").bitwiseAND(F.col("r.bit")) != 0)
            .groupBy("r.rule").agg(F.sum("n").alias("failing"),
                                   F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_here")))
