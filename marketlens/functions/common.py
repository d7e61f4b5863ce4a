"""Small column helpers: symbol normalisation, guarded ratios, first words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm_symbol(col: Column | str) -> Column:
    """Ticker as compared across feeds: surrounding spaces removed, upper case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def pct(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100`` as a double, 0 unless the denominator is positive."""
    return F.when(denominator > 0, numerator.cast("double") / denominator.cast("double") * 100.0).otherwise(F.lit(0.0))


def first_word(col: Column) -> Column:
    """Text up to the first white space of any kind, after any in front ('' when blank or null)."""
    return F.coalesce(F.regexp_extract(col, r"(?U)^\s*(\S*)", 1), F.lit(""))


def nan_to_null(col: Column) -> Column:
    """A double column with NaN read as missing."""
    return F.nanvl(col, F.lit(None).cast("double"))


def zero_if_missing(col: Column) -> Column:
    """A double column with null and NaN read as 0.0."""
    return F.coalesce(nan_to_null(col), F.lit(0.0))


def money(col: Column, precision: int = 20) -> Column:
    """Money at two decimals and the given precision."""
    return col.cast(f"decimal({precision},2)")
