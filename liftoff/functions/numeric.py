"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(col: Column) -> Column:
    """Round to 2 decimals, half away from zero, as a double.

    Means of decimal data carry binary noise (1778.545 may be computed as
    1778.5449999999998); rounding to 9 places first removes that noise, so a true
    half rounds away from zero: 1778.545 gives 1778.55 and -0.125 gives -0.13.
    """
    return F.round(F.round(col.cast("double"), 9), 2)


def nan_to_null(col: Column) -> Column:
    """Turn a floating NaN into null; Spark otherwise treats NaN as a value above every number."""
    return F.when(~F.isnan(col), col)


def pct_mean(flag: Column) -> Column:
    """Mean of a 0/1 flag times 100, skipping nulls (null when no flag is set)."""
    return F.avg(flag.cast("double")) * F.lit(100.0)


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are present; null if < 2 pairs or a side is constant."""
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    return F.when(
        (F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0),
        sxy / F.sqrt(sxx * syy),
    )
