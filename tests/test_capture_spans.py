"""Captures at several dates from shared summaries: the same figures as from the bars, which are read once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import rows
from tickerlake.functions.dates import month_ends_between
from tickerlake.operators import metrics as X

DATES = month_ends_between(dt.date(2024, 1, 1), dt.date(2024, 12, 31))


def _figures(found) -> list[str]:
    """Rows with numbers to twelve digits: sums with a close too large for a decimal depend on their order beyond that."""
    return rows([float(f"{x:.12g}") if isinstance(x, float) else x for x in r] for r in found.collect())


@pytest.fixture(scope="module")
def bars(spark):
    """Made-up bars on most days of six years, with missing values, an infinite close, one too large for a decimal and short histories."""
    day, n = F.col("day"), F.col("id")
    found = spark.range(1, 2200).withColumn("day", F.date_sub(F.lit(dt.date(2024, 12, 31)), n.cast("int"))).crossJoin(
        spark.createDataFrame([("EVEN",), ("FLAT",), ("HUGE",), ("INF",), ("GAPS",), ("NEW",), ("GONE",)], "symbol string"))
    kept = (F.when(F.col("symbol") == "NEW", day >= dt.date(2024, 11, 28)).when(F.col("symbol") == "GONE", day < dt.date(2024, 5, 3))
            .otherwise(F.weekday(day) < 5))
    price = F.round(100 + F.pmod(n * 37, F.lit(1009)) / 8, 2)
    close = (F.when(F.col("symbol") == "FLAT", 1234567.89).when((F.col("symbol") == "HUGE") & (n == 700), 3e15)
             .when((F.col("symbol") == "INF") & (n == 250), float("inf")).when((F.col("symbol") == "GAPS") & (n % 3 > 0), None).otherwise(price))
    return found.filter(kept).select(
        "symbol", day.alias("trade_date"), (price - 1).alias("open"), (price + 2).alias("high"), (price - 2).alias("low"),
        close.alias("close"), F.when(n % 5 > 0, n * 10).alias("volume")).cache()


def test_shared_summaries_give_the_figures_of_the_bars(bars):
    spans = X.capture_spans(bars, DATES).cache()
    assert spans.count() == 7
    # What the captures share does not grow with the bars between the days on which their windows start and end.
    assert spans.agg(F.max(F.size("spans"))).first()[0] < bars.groupBy("symbol").count().agg(F.max("count")).first()[0] / 5
    for as_of in (DATES[4], DATES[-1]):
        quote = X.latest_quote(bars, as_of).drop("last_trade_date")
        want = quote.join(X.monthly_metrics(bars, as_of), "symbol").join(X.multi_period_metrics(bars, as_of), "symbol")
        got = X.span_metrics(spans, as_of)
        assert got.columns == want.columns
        assert _figures(got) == _figures(want)
