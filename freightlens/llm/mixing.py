"""Mixing a corpus to target shares of sources, languages and topics.

Token weights are raked: each dimension in turn is scaled to its target shares
until all of them hold at once. Documents are then sampled with probabilities that
are raked as well, but never above 1, so that the kept tokens meet the targets too.
The sample is as large as the group with the fewest tokens for its target allows.
Targets that nobody gave are loosened until the sample keeps most of the corpus.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, Window, functions as F

from freightlens.sources.workspace import fresh_dir

REST = "(rest)"


def with_topics(docs: DataFrame, topics: int = 8, buckets: int = 64) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``n_tokens`` (words) and ``topic`` of every document.

    Topics are clusters of hashed word counts, found over all documents. As
    clusters tell languages apart first of all, a topic is a cluster's rank in its
    language: 0 for the one with most words, and so on. So every language has its part
    in every topic, and targets for both can be met together. A null text counts as
    empty. The counts are stored first, so texts are read once.
    """
    path = fresh_dir(docs.sparkSession, "word-counts")
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[ \t-\r]+"), lambda w: w != "")
    counted = Pipeline(stages=[HashingTF(numFeatures=buckets, inputCol="words", outputCol="counts"),
                               Normalizer(inputCol="counts", outputCol="features")])
    split = docs.select("doc_id", "source", "lang", words.alias("words"))
    (counted.fit(split).transform(split)
     .select("doc_id", "source", "lang", F.size("words").cast("long").alias("n_tokens"), "features")
     .write.parquet(path))
    features = docs.sparkSession.read.parquet(path)
    if features.isEmpty():
        return features.drop("features").withColumn("topic", F.lit(0))
    model = KMeans(k=topics, seed=11, maxIter=8, predictionCol="cluster").fit(features.select("features"))
    rows = model.transform(features).drop("features").withColumn("_lang", F.coalesce("lang", F.lit("(none)")))
    # At most ``topics`` rows for each language.
    largest = Window.partitionBy("_lang").orderBy(F.desc("n"), "cluster")
    ranks = (rows.groupBy("_lang", "cluster").agg(F.sum("n_tokens").alias("n"))
             .select("_lang", "cluster", (F.row_number().over(largest) - 1).alias("topic")))
    return rows.join(ranks, ["_lang", "cluster"]).drop("_lang", "cluster")


def rake(cells: pd.DataFrame, targets: Mapping[str, Mapping[str, float]], rounds: int = 200,
         tolerance: float = 1e-6) -> dict[str, dict[str, float]]:
    """A factor for every category of every dimension, so that weighted tokens meet all targets.

    ``cells`` has a column for each dimension and ``n_tokens``. Targets of
    categories without tokens are spread over the others.
    """
    codes = {d: pd.factorize(cells[d]) for d in targets}
    goals = {d: np.array([targets[d].get(c, 0.0) for c in codes[d][1]]) for d in targets}
    factors = {d: np.ones(len(codes[d][1])) for d in targets}
    tokens = cells["n_tokens"].to_numpy(float)
    total = tokens.sum()
    for _ in range(rounds if total else 0):
        worst = 0.0
        for d, (code, names) in codes.items():
            weighted = tokens * np.prod([factors[k][codes[k][0]] for k in codes], axis=0)
            now = np.bincount(code, weighted, len(names)) / total
            change = np.divide(goals[d] / goals[d].sum(), now, out=np.ones(len(names)), where=now > 0)
            factors[d] *= change
            worst = max(worst, float(np.abs(change - 1).max()))
        if worst < tolerance:
            break
    return {d: dict(zip(codes[d][1], factors[d])) for d in targets}


def _filling(tokens: np.ndarray, others: np.ndarray, code: np.ndarray, goals: np.ndarray) -> np.ndarray:
    """The factor of each category with which its cells, each kept at most whole, add up to its goal.

    ``others`` is the product of a cell's factors in the other dimensions. A
    category with too few tokens is kept whole.
    """
    factors = np.ones(len(goals))
    order = np.lexsort((-others, code))
    order = order[(tokens * others)[order] > 0]
    own, rate, group = tokens[order], others[order], code[order]
    whole = pd.Series(own).groupby(group).cumsum().to_numpy() - own
    rest = pd.Series((own * rate)[::-1]).groupby(group[::-1]).cumsum().to_numpy()[::-1]
    factor = (goals[group] - whole) / rest
    # The cells with the highest rates are kept whole, as few as will do.
    fits = np.flatnonzero(factor * rate <= 1)[::-1]
    factors[group[fits]] = factor[fits]
    full = np.bincount(group, own, len(goals)) <= goals * (1 + 1e-9)
    last = np.flatnonzero(np.append(group[1:] != group[:-1], True)[:len(group)])
    last = last[full[group[last]]]
    factors[group[last]] = (1 + 1e-9) / rate[last]
    return factors


def sampling_rates(cells: pd.DataFrame, targets: Mapping[str, Mapping[str, float]], rounds: int = 200,
                   tolerance: float = 1e-3) -> dict[str, dict[str, float]]:
    """A factor for every category of every dimension; a cell's product, up to 1, is its sampling probability.

    The expected tokens of the sample meet all targets, and it is about as large
    as that allows. Targets that contradict each other are met as nearly as in
    a small sample.
    """
    codes = {d: pd.factorize(cells[d]) for d in targets}
    tokens = cells["n_tokens"].to_numpy(float)
    if not tokens.sum():
        return {d: dict.fromkeys(codes[d][1], 1.0) for d in targets}
    present = {d: np.bincount(code, tokens, len(names)) for d, (code, names) in codes.items()}
    goals = {d: np.where(present[d] > 0, [targets[d].get(c, 0.0) for c in codes[d][1]], 0.0) for d in targets}
    goals = {d: g / g.sum() for d, g in goals.items()}

    def fitted(size: float) -> tuple[float, dict[str, np.ndarray]]:
        factors = {d: np.ones(len(g)) for d, g in goals.items()}
        worst = np.inf
        for _ in range(rounds):
            worst = 0.0
            for d, (code, _) in codes.items():
                others = np.prod([factors[k][codes[k][0]] for k in codes if k != d], axis=0) * np.ones(len(tokens))
                now = np.bincount(code, tokens * np.minimum(others * factors[d][code], 1), len(goals[d]))
                wanted = goals[d] > 0
                worst = max(worst, float(np.abs(now[wanted] / (size * goals[d][wanted]) - 1).max()))
                factors[d] = _filling(tokens, others, code, size * goals[d])
            if worst < tolerance / 10:
                break
        return worst, factors

    # No sample is larger than the scarcest category allows; in the smallest one no cell is kept whole.
    high = min(float((present[d][g > 0] / g[g > 0]).min()) for d, g in goals.items())
    raked = rake(cells, targets, rounds)
    weights = np.prod([cells[d].map(raked[d]).to_numpy(float) for d in targets], axis=0)[tokens > 0]
    low = min(high, tokens.sum() / max(float(weights.max()), 1.0))
    (worst, best), (error, factors) = fitted(low), fitted(high)
    allowed = max(tolerance, 1.05 * worst)
    if error <= allowed:
        best = factors
    else:
        while high > 1.01 * low:
            middle = (low * high) ** 0.5
            error, factors = fitted(middle)
            if error <= allowed:
                low, best = middle, factors
            else:
                high = middle
    return {d: dict(zip(codes[d][1], best[d].tolist())) for d in targets}


@dataclass(frozen=True)
class Mix:
    """How to weight and sample a corpus."""

    named: dict[str, list[str]]
    """The categories of each dimension that are not part of the rest."""
    weights: dict[str, dict[str, float]]
    rates: dict[str, dict[str, float]]
    shares: pd.DataFrame
    """``dimension``, ``category`` and its shares of the tokens: ``present``, ``target`` and ``expected`` in the sample."""


def _name(dimension: str) -> Column:
    return F.coalesce(F.col(dimension).cast("string"), F.lit("(none)"))


def _grouped(named: Sequence[str], column: Column) -> Column:
    return F.when(column.isin(list(named)), column).otherwise(F.lit(REST))


def _completed(given: Mapping[str, float], present: pd.Series) -> dict[str, float]:
    """Given targets, and for all other categories their part of what is missing to 1."""
    others = present[~present.index.isin(list(given))]
    missing = max(1 - sum(given.values()), 0.0)
    return {**given, **(others * (missing / max(others.sum(), 1e-300))).to_dict()}


def plan_mix(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None,
             dimensions: Sequence[str] = ("source", "lang", "topic"), flatten: float = 0.85,
             least_share: float = 0.001, least_kept: float = 0.75) -> Mix:
    """Weights and sampling rates for documents that have the dimensions and ``n_tokens``.

    A dimension without given targets aims at its present shares to the power
    of ``flatten``, which moves tokens from large categories to small ones. If that
    would leave less than ``least_kept`` of all tokens, the power is raised towards 1,
    at which everything is kept; the shares then tell how far the sample is from the
    target. Given targets are never loosened.
    Where targets are given, the categories without one share what is missing to
    1, in proportion to their tokens. Categories without a given target that have
    less than ``least_share`` of the tokens are raked as one, so that at most a
    thousand of them in each dimension reach the driver; their documents are
    weighted and sampled like all others. A null category is one of its own,
    ``(none)``.
    """
    totals = docs.groupBy(*(_name(d).alias(d) for d in dimensions)).agg(F.sum("n_tokens").alias("n_tokens"))
    everything = totals.agg(F.sum("n_tokens")).first()[0] or 0
    given = {d: dict((targets or {}).get(d) or {}) for d in dimensions}
    named = {d: [r[0] for r in totals.groupBy(d).agg(F.sum("n_tokens").alias("n"))
                 .filter((F.col("n") >= least_share * everything) | F.col(d).isin(list(given[d])))
                 .select(d).collect()] for d in dimensions}
    cells = (totals.groupBy(*(_grouped(named[d], F.col(d)).alias(d) for d in dimensions))
             .agg(F.sum("n_tokens").alias("n_tokens")).toPandas())
    present = {d: cells.groupby(d)["n_tokens"].sum() / max(everything, 1) for d in dimensions}

    def planned(power: float) -> tuple[dict, dict, pd.Series]:
        goals = {d: _completed(given[d], present[d]) if given[d] else (present[d] ** power).to_dict() for d in dimensions}
        rates = sampling_rates(cells, goals)
        rate = np.prod([cells[d].map(rates[d]).to_numpy(float) for d in dimensions], axis=0)
        return goals, rates, cells["n_tokens"] * np.minimum(rate, 1)

    goals, rates, kept = planned(flatten)
    aims = goals
    if kept.sum() < least_kept * everything and not all(given.values()):
        low, high = flatten, 1.0
        for _ in range(5):
            middle = (low + high) / 2
            low, high = (low, middle) if planned(middle)[2].sum() >= least_kept * everything else (middle, high)
        aims, rates, kept = planned(high)
    shares = pd.concat([pd.DataFrame({
        "dimension": d, "category": present[d].index, "present": present[d].to_numpy(float),
        "target": [goals[d].get(c, 0.0) / sum(goals[d].values()) for c in present[d].index],
        "expected": (kept.groupby(cells[d]).sum() / max(kept.sum(), 1e-300)).to_numpy(float)}) for d in dimensions])
    return Mix(named, rake(cells, aims), rates, shares.reset_index(drop=True))


def sampled(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None,
            dimensions: Sequence[str] = ("source", "lang", "topic"), flatten: float = 0.85,
            least_share: float = 0.001, least_kept: float = 0.75) -> DataFrame:
    """Add ``weight``, ``probability`` and ``kept`` to documents that have the dimensions and ``n_tokens``.

    ``plan_mix`` explains the arguments and tells the shares to expect. All
    tokens by ``weight``, and those of the kept documents as they are, have the
    target shares. The choice depends on ``doc_id`` alone; documents that share
    an id and a probability are kept or left together.
    """
    mix = plan_mix(docs, targets, dimensions, flatten, least_share, least_kept)
    out = docs.drop("weight", "probability", "kept")
    weight = rate = F.lit(1.0)
    for d in dimensions:
        table = docs.sparkSession.createDataFrame(
            [(k, float(v), float(mix.rates[d][k])) for k, v in mix.weights[d].items()] or [("", 1.0, 1.0)],
            f"_{d} string, _weight_{d} double, _rate_{d} double")
        out = out.withColumn(f"_{d}", _grouped(mix.named[d], _name(d))).join(F.broadcast(table), f"_{d}", "left")
        weight, rate = (x * F.coalesce(f"_{n}_{d}", F.lit(1.0)) for x, n in ((weight, "weight"), (rate, "rate")))
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 31)) / float(1 << 31)
    return (out.withColumn("weight", weight).withColumn("probability", F.least(rate, F.lit(1.0)))
            .withColumn("kept", draw < F.col("probability"))
            .drop(*(f"{p}{d}" for d in dimensions for p in ("_", "_weight_", "_rate_"))))
