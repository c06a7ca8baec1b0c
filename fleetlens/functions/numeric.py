"""Numeric cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN counts as missing."""
    return F.when(~F.isnan(c), c)


# A whole decimal number, with an optional exponent; a cast alone would also accept 12d or 5f.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def number_from_text(text: Column) -> Column:
    """Trimmed text read as a double; anything that is not a plain number is null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_NUMBER), trimmed.try_cast("double"))


def as_double(c: Column, dtype: str) -> Column:
    """A double from a column of any type: strings are parsed, numbers cast, NaN nulled."""
    if dtype == "string":
        return number_from_text(c)
    return nan_to_null(c.cast("double"))


def round_half_even(x: Column, decimals: int = 2) -> Column:
    """Scale, round half to even, unscale: 98.125 at 2 decimals gives 98.12."""
    scale = float(10**decimals)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def clip(x: Column, lo: float, hi: float) -> Column:
    """Clip into [lo, hi]; null stays null."""
    return F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)
