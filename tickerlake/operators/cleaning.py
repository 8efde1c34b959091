"""Cleaning of a snapshot before it is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions.numeric import finite_or_null, is_bad_number, null_sentinel, parse_decimal
from tickerlake.schemas import LONG_METRICS, NUMERIC_METRICS


def null_sentinels(df: DataFrame) -> DataFrame:
    """In every text column, NULL the cells that are exactly 'Infinity', '-Infinity', 'inf', '-inf', 'NaN' or 'nan'."""
    return df.select(*[
        null_sentinel(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields])


def coerce_numeric(df: DataFrame, columns=NUMERIC_METRICS) -> DataFrame:
    """Make the metric columns numeric where present; text that is not a plain number becomes NULL."""
    wanted = set(columns)
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in wanted:
            target = "bigint" if f.name in LONG_METRICS else "double"
            if isinstance(f.dataType, T.StringType):
                # Text goes through double first: '12.0' does not cast straight to a long.
                value = parse_decimal(c)
                c = F.when(F.abs(value) < 9.2e18, value).cast(target) if target == "bigint" else value
            elif target == "bigint" and not isinstance(f.dataType, (T.LongType, T.IntegerType)):
                c = F.when(~is_bad_number(c) & (F.abs(c) < 9.2e18), c).cast(target)
            else:
                c = c.cast(target)
        out.append(c.alias(f.name))
    return df.select(*out)


def null_infinities(df: DataFrame) -> DataFrame:
    """NULL every NaN, +infinity and -infinity in floating-point columns."""
    return df.select(*[
        finite_or_null(f.name).alias(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType))
        else F.col(f.name)
        for f in df.schema.fields])


def clean_snapshot(df: DataFrame) -> DataFrame:
    """Sentinel text to NULL, metrics made numeric, infinities to NULL: the stored form."""
    return null_infinities(coerce_numeric(null_sentinels(df)))


def count_bad_cells(df: DataFrame, columns=NUMERIC_METRICS) -> DataFrame:
    """One row per present metric column: cells that are NaN, +infinity or -infinity."""
    present = [c for c in columns if c in df.columns]
    counts = df.agg(*[F.count_if(is_bad_number(c)).alias(c) for c in present])
    pairs = ", ".join(f"'{c}', `{c}`" for c in present)
    return counts.selectExpr(f"stack({len(present)}, {pairs}) AS (column_name, bad_cells)")
