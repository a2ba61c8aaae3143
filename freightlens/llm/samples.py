"""Bounded samples of tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

GRAIN = 1 << 40


def spread_sample(rows: DataFrame, key: str, size: int, total: int) -> DataFrame:
    """``size`` of the ``total`` rows, or all if there are fewer, chosen by a hash of ``key``.

    The same rows give the same sample. Most others are left out where they are read,
    so what is sorted does not grow with the number of partitions.
    """
    share = (1.2 * size + 1000) / max(total, 1)
    if share < 1:
        rows = rows.filter(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(GRAIN)) < int(share * GRAIN))
    return rows.orderBy(F.xxhash64(key), key).limit(size)
