"""Month summaries: renewed by month, and as good as the bars for any date range."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import rows
from tickerlake.operators import metrics as X
from tickerlake.operators.bars import daily_bars
from tickerlake.plans import ingest
from tickerlake.schemas import SUMMARY_COLUMNS
from tickerlake.sources import tables
from tickerlake.sources import versions as VS


@pytest.fixture(scope="module")
def bars(spark, sf001):
    return daily_bars(tables.read_bar_feed(spark, sf001)).cache()


@pytest.mark.parametrize("as_of", [dt.date(2024, 12, 20), dt.date(2024, 2, 29), dt.date(2020, 1, 1)])
@pytest.mark.parametrize("period", ["3mo", "ytd", "5yr"])
def test_period_from_summaries_equals_period_from_bars(bars, as_of, period):
    start = X.trailing_period_start(period, as_of)
    got = X.summarised_period(X.month_summaries(bars), bars, start, as_of)
    assert rows(got.collect()) == rows(X.period_metrics(bars, as_of, period).collect())


def test_range_within_one_month(bars):
    start, end = dt.date(2024, 3, 5), dt.date(2024, 3, 14)
    got = X.summarised_period(X.month_summaries(bars).filter(F.lit(False)), bars, start, end)
    want = X.period_metrics(bars.filter(F.col("trade_date") >= F.lit(start)), end, "3mo")
    assert rows(got.collect()) == rows(want.collect())


def test_only_touched_months_are_renewed(spark, sf001, tmp_path):
    feed = tables.read_bar_feed(spark, sf001)
    out = str(tmp_path / "summaries")
    # Rows of two separate months arrive late, among them corrections of bars that were there before.
    late = F.trunc("bar_ts", "month").isin(dt.date(2021, 5, 1), dt.date(2023, 9, 1)) & (F.dayofmonth("bar_ts").between(10, 20))
    assert len(ingest.renew_month_summaries(feed.filter(~late), out)) == 72
    before = VS.parts(spark, out)
    assert ingest.renew_month_summaries(feed, out) == [dt.date(2021, 5, 1), dt.date(2023, 9, 1)]
    after = VS.parts(spark, out)
    assert {p for p in after if after[p] != before[p]} == {"feed", "months/2021-05-01", "months/2023-09-01"}
    stored = VS.read_part(spark, out, "months").select(*SUMMARY_COLUMNS)
    assert rows(stored.collect()) == rows(X.month_summaries(daily_bars(feed)).collect())
    assert ingest.renew_month_summaries(feed, out) == []


def test_feed_without_rows(spark, sf001, tmp_path):
    feed = tables.read_bar_feed(spark, sf001).limit(0)
    assert ingest.renew_month_summaries(feed, str(tmp_path / "none")) == []
