"""Numeric expressions: pt-BR text, guarded ratios and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from freightlens.functions.keys import NUMBER, col_


def ptbr_number(text: str | Column) -> Column:
    """Read pt-BR number text: every ``.`` is a thousands mark, ``,`` the decimal point.

    ``'3.591,42'`` gives 3591.42 and ``'35.5'`` gives 355; unreadable gives null.
    """
    t = F.translate(F.translate(F.trim(col_(text)), ".", ""), ",", ".")
    return F.when(t.rlike(NUMBER), t.try_cast("double"))


def zero_if_null(c: str | Column) -> Column:
    """A measure with null read as 0."""
    return F.coalesce(col_(c), F.lit(0.0))


def ratio_or_zero(num: Column, den: Column, scale: float = 1.0) -> Column:
    """``scale * num / den`` when ``den`` is positive, else 0."""
    return F.when(den > 0, F.lit(scale) * num / den).otherwise(F.lit(0.0))


def ratio_or_null(num: Column, den: Column, scale: float = 1.0) -> Column:
    """``scale * num / den`` when ``den`` is non-zero, else null."""
    return F.when(den != 0, F.lit(scale) * num / den)


def round_even(c: Column, places: int) -> Column:
    """Half-even rounding, done on the decimal form so 2.675 rounds like its text."""
    return F.bround(c, places)


def round_up(c: Column, places: int) -> Column:
    """Half-up rounding (the dashboard's rounding)."""
    return F.round(c, places)


def rounded_sum(c: str | Column, scale: int, places: int) -> Column:
    """Sum rounded half-even to ``places``, computed exactly in decimals.

    Each value is taken at its stated ``scale`` (3 for kilograms, 2 for
    money) and summed as a decimal, so the total, and which way a tie such as
    68.335 rounds, does not depend on how Spark partitioned or ordered the
    rows. The result is a double.
    """
    dec = col_(c).cast(DecimalType(18, scale))
    return F.bround(F.sum(dec), places).cast("double")
