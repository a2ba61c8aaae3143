"""Place-name expressions for the geography view."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightlens.config import NAME_PARTICLES
from freightlens.functions.keys import col_, strip_float_suffix


def literal_map(mapping: Mapping[str, str]) -> Column:
    """A constant map expression (a handful of entries, evaluated in codegen)."""
    args: list[Column] = []
    for k, v in mapping.items():
        args += [F.lit(k), F.lit(v)]
    return F.create_map(*args)


def title_place(name: str | Column, particles: Iterable[str] = NAME_PARTICLES) -> Column:
    """Title case per word, with linking particles lower case after the first word.

    Runs of spaces collapse to one, so ``'SAO  BERNARDO DO CAMPO'`` gives
    ``'Sao Bernardo do Campo'``.
    """
    words = F.split(F.regexp_replace(F.lower(F.trim(col_(name))), r"\s+", " "), " ")
    plist = list(particles)
    shaped = F.transform(
        words,
        lambda w, i: F.when((i > 0) & w.isin(plist), w).otherwise(F.initcap(w)),
    )
    return F.array_join(shaped, " ")


def display_place(name: str | Column, overrides: Mapping[str, str],
                  particles: Iterable[str] = NAME_PARTICLES) -> Column:
    """Display name of an upper-case place: an override, else :func:`title_place`."""
    n = col_(name)
    if not overrides:
        return title_place(n, particles)
    return F.coalesce(F.try_element_at(literal_map(overrides), n), title_place(n, particles))


def postcode_digits(c: str | Column, width: int = 8) -> Column:
    """Postcode as digits only, a float ``.0`` removed first, zero-padded to ``width``."""
    raw = strip_float_suffix(F.trim(F.coalesce(col_(c), F.lit(""))))
    digits = F.regexp_replace(raw, r"[^0-9]", "")
    return F.when(F.length(digits) < width, F.lpad(digits, width, "0")).otherwise(digits)
