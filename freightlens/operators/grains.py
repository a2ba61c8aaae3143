"""Aggregating one measure at several grains in a single pass.

Dashboards read one table with a ``grain`` column instead of a table per
breakdown. Each input row is expanded once per grain it takes part in (key
columns outside the grain set to null, rows with a null key for that grain
left out), and one ``groupBy(grain, keys)`` aggregates everything: one
shuffle for all grains instead of one or more per grain. The expansion
multiplies rows only before the partial (map-side) aggregation, which
collapses them again before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def expand_grains(df: DataFrame, grains: Mapping[str, Sequence[str]], key_columns: Sequence[str],
                  types: Mapping[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per (input row, grain): ``grain``, the key columns (nulled outside the
    grain) and the ``keep`` columns unchanged."""
    variants = []
    for name, keys in grains.items():
        fields = [F.lit(name).alias("grain")] + [
            F.col(c).alias(c) if c in keys else F.lit(None).cast(types[c]).alias(c) for c in key_columns]
        present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys], F.lit(True))
        variants.append(F.when(present, F.struct(*fields)))
    expanded = df.select(F.explode(F.array_compact(F.array(*variants))).alias("_grain"), *keep)
    return expanded.select("_grain.*", *keep)


def stack_grains(
    df: DataFrame,
    grains: Mapping[str, Sequence[str]],
    all_columns: Sequence[str],
    measures: Callable[[], list[Column]],
    types: Mapping[str, str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``df`` at every grain with one expansion and one aggregate.

    ``measures()`` returns the aggregate columns over the ``keep`` columns;
    key columns outside a grain come out null, and groups with a null key are
    dropped per grain.
    """
    expanded = expand_grains(df, grains, all_columns, types, keep)
    return expanded.groupBy("grain", *all_columns).agg(*measures())
