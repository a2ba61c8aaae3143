"""Column expressions that turn typed-as-entered codes into join keys.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightlens.config import NO_PLATE, NULL_CUSTOMER


def col_(c: str | Column) -> Column:
    """A column by name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


#: Number text: Spark's own cast would also read ``3D`` and ``2F`` as numbers.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def trim_upper(c: str | Column) -> Column:
    """Trimmed, upper-cased text; null stays null."""
    return F.upper(F.trim(col_(c)))


def pad_code(c: Column, width: int = 2) -> Column:
    """Left-pad with zeros to ``width``; longer values are kept whole."""
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def strip_float_suffix(c: str | Column) -> Column:
    """Drop one trailing ``.0`` left by a spreadsheet that stored a code as float."""
    x = col_(c)
    return F.when(x.endswith(".0"), x.substr(F.lit(1), F.length(x) - 2)).otherwise(x)


def company_key(c: str | Column = "company") -> Column:
    """Company code as the invoice export should have typed it: ``9.0`` -> ``09``."""
    return pad_code(strip_float_suffix(F.trim(col_(c))))


def padded_company(c: str | Column = "company") -> Column:
    """Incident company code: trimmed and zero-padded only (``9.0`` stays)."""
    return pad_code(F.trim(col_(c)))


def customer_key(c: str | Column = "customer_code") -> Column:
    """Customer part of a delivery key: the code as text, ``.0`` dropped."""
    return F.coalesce(strip_float_suffix(F.trim(col_(c))), F.lit(NULL_CUSTOMER))


def as_number(c: str | Column) -> Column:
    """Number typed as text (surrounding spaces allowed); anything else, such as ``3D``, gives null."""
    text = F.trim(col_(c).cast("string"))
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def integral_code(c: str | Column) -> Column:
    """Integer value of a code typed as text or float; non-integral gives null.

    ``'123'`` and ``'123.0'`` give 123; ``'3.188'`` (a dotted code that is not a
    whole number) gives null, so it never matches anything.
    """
    text = F.trim(col_(c).cast("string"))
    # Decimal, because a double keeps only 15 digits of a long code.
    exact = F.when(text.rlike(NUMBER), text.try_cast("decimal(38,18)"))
    return F.when(exact == F.floor(exact), exact.try_cast("long"))


def plate_key(c: str | Column = "plate") -> Column:
    """Plate upper-cased with only A-Z and 0-9 kept; blank gives ``(sem placa)``."""
    cleaned = F.regexp_replace(F.upper(F.coalesce(col_(c), F.lit(""))), "[^A-Z0-9]", "")
    return F.when(cleaned == "", F.lit(NO_PLATE)).otherwise(cleaned)
