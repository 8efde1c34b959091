"""Numeric expressions: rounding as Python rounds, guarded percentages, NaN handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole text cell equal to one of these means "no value" (case-sensitive, no trimming).
NULL_SENTINELS = ("Infinity", "-Infinity", "inf", "-inf", "NaN", "nan")

# Plain decimal number, surrounding spaces allowed: 12, -3.5, .5, 1e6, +2.0E-3.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(x: Column | str) -> Column:
    """Round to two places the way Python's ``round(x, 2)`` does.

    Python rounds the exact binary value (2.675 is stored as 2.67499... and
    gives 2.67) with ties to even; ``format_number`` does the same, while
    Spark's ``round`` and ``bround`` round the decimal text. Thousands
    separators are removed before the cast, and adding 0.0 turns -0.0 into 0.0.
    NaN and infinities stay as they are, for the cleaning of a capture to count and remove.
    """
    x = _col(x)
    text = F.regexp_replace(F.format_number(x, 2), ",", "")
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.when(finite, text.cast("double") + F.lit(0.0)).otherwise(x)


def pct_change(start: Column, end: Column, otherwise: Column | float | None = 0.0) -> Column:
    """``(end - start) / start * 100`` when ``start > 0``, else ``otherwise``."""
    other = otherwise if isinstance(otherwise, Column) else F.lit(otherwise).cast("double")
    return F.when(start > 0, (end - start) / start * F.lit(100.0)).otherwise(other)


def nan_to_null(x: Column | str) -> Column:
    """NaN becomes NULL; other values pass."""
    x = _col(x)
    return F.when(~F.isnan(x), x)


def finite_or_null(x: Column | str) -> Column:
    """NaN, +infinity and -infinity become NULL; other values pass."""
    x = _col(x)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def is_bad_number(x: Column | str) -> Column:
    """True for NaN, +infinity or -infinity."""
    x = _col(x)
    return F.coalesce(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(False))


def parse_decimal(text: Column | str) -> Column:
    """A number when the whole text (spaces around allowed) is a plain decimal, else NULL.

    'Infinity', 'inf', 'NaN', 'N/A', '1d' and empty text give NULL: the text's
    shape is checked before the cast because Spark's cast accepts some of them.
    """
    text = _col(text)
    stripped = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(text.rlike(DECIMAL_TEXT), stripped.cast("double"))


def null_sentinel(text: Column | str) -> Column:
    """NULL when the whole cell is one of :data:`NULL_SENTINELS`, else the text."""
    text = _col(text)
    return F.when(~text.isin(*NULL_SENTINELS), text)


def exact_sum(x: Column | str) -> Column:
    """Sum of non-null values as DECIMAL to the eighth digit, which absorbs the error of products of prices and counts.

    With a value of 1e15 or more, infinities among them, the plain sum is taken.
    """
    x = _col(x)
    fits = F.abs(x) < 1e15
    total = F.sum(F.when(fits, x).try_cast("decimal(28,8)")).cast("double")
    return F.when(F.bool_and(fits), total).otherwise(F.sum(x))


def exact_mean(x: Column | str) -> Column:
    """Mean of non-null values, summed exactly (as DECIMAL to the twelfth digit) before one division.

    A floating sum depends on the order rows arrive in; summing prices as
    decimals makes the mean independent of partitioning, so a value rounded to
    cents afterwards is stable across runs and engines. Values of 1e15 and more,
    infinities among them, have no such decimal; with one of them the plain mean is taken.
    """
    x = _col(x)
    fits = F.abs(x) < 1e15
    total = F.sum(F.when(fits, x).try_cast("decimal(28,12)")).cast("double")
    return F.when(F.bool_and(fits), F.try_divide(total, F.count(x).cast("double"))).otherwise(F.avg(x))
