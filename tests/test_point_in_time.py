"""Jobs that look back in time: worked cases for restatements, the valuation backtest and the portfolio's history."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_root, rows
from tickerlake.operators import performance as PF
from tickerlake.operators.bars import bars_as_captured, bars_up_to, last_bar
from tickerlake.operators.metrics import restated_months
from tickerlake.plans import performance, valuation
from tickerlake.schemas import BAR_FEED
from tickerlake.sources import tables

UTC = dt.timezone.utc


def delivery(symbol, day, close, fetched, feed="panel"):
    """A made-up feed row of a bar in UTC with all prices at ``close``."""
    at = dt.datetime.combine(day, dt.time(), UTC)
    return (symbol, at, "UTC", close, close, close, close, 10, feed, fetched)


def march(day):
    return dt.date(2024, 3, day)


@pytest.fixture
def feed(spark):
    on_time, late = dt.datetime(2024, 3, 31, 23, 59, tzinfo=UTC), dt.datetime(2024, 4, 1, tzinfo=UTC)
    days = [march(d) for d in (4, 5, 6, 7, 8)]
    made = [delivery("SAME", d, 5.0, on_time) for d in days] * 2 + [delivery("SAME", days[0], 5.0, late)]
    made += [delivery("CORRECTED", d, 5.0, on_time) for d in days] + [delivery("CORRECTED", days[4], 6.0, late)]
    made += [delivery("LATE", d, 5.0, late) for d in days]
    # Four bars in time: March does not count yet, and February has none.
    made += [delivery("FIFTH", d, 5.0, on_time) for d in days[:4]] + [delivery("FIFTH", days[4], 5.0, late)]
    return spark.createDataFrame(made, BAR_FEED)


def test_only_changed_figures_are_restated(feed):
    end = dt.date(2024, 3, 29)
    got = restated_months(bars_as_captured(feed, end, end)).collect()
    assert {r.symbol: (r.old_close, r.new_close, r.old_days, r.new_days) for r in got} == {
        "CORRECTED": (5.0, 6.0, 5, 5), "LATE": (None, 5.0, None, 5), "FIFTH": (None, 5.0, None, 5)}


def test_last_bar_of_several_dates(feed):
    found = bars_up_to(feed, [march(3), march(5), march(31)])
    got = {r.symbol: r[1:] for r in found.select("symbol", *[last_bar(found.bars, F.lit(march(k)))["close"] for k in (3, 5, 31)]).collect()}
    assert got["CORRECTED"] == (None, 5.0, 6.0)


def test_later_cash_flows_and_pulls_change_no_earlier_verdict(spark, monkeypatch):
    root = f"{data_root()}/sf0.01"
    before = valuation.valuation_backtest(spark, root).filter("valued_on < '2023-12-01'").collect()
    lines, pulls = tables.read_cashflow_lines, tables.read_profile_pulls
    monkeypatch.setattr(tables, "read_cashflow_lines", lambda *a: lines(*a).filter("period_end < '2023-12-01'"))
    monkeypatch.setattr(tables, "read_profile_pulls", lambda *a: pulls(*a).filter("fetched_at < '2023-12-01'"))
    known_then = valuation.valuation_backtest(spark, root).filter("valued_on < '2023-12-01'").collect()
    assert before and rows(before) == rows(known_then)


def test_value_history_ends_at_the_portfolio_totals(spark):
    root = f"{data_root()}/sf0.001"
    days = sorted(performance.portfolio_value_history(spark, root).collect())
    assert days[-1].total_value == pytest.approx(performance.portfolio_totals(spark, root).first().total_end)
    assert max(r.of_peak for r in days) <= 1 and days[0].growth == pytest.approx(1)
    assert all(r.growth is None and r.of_peak is None for r in performance.portfolio_value_history(spark, root, investment=0.0).collect())


def test_closed_markets_keep_their_last_price(spark):
    bars = spark.createDataFrame(
        [("A", march(1), 10.0), ("A", march(4), 20.0), ("B", march(2), 5.0), ("B", march(3), 4.0), ("C", march(2), 0.0), ("D", march(2), None)],
        "symbol string, trade_date date, close double")
    got = PF.portfolio_value_history(bars, bars.select("symbol"), dt.date(2024, 3, 20), "30D")
    assert [tuple(r) for r in got.orderBy("trade_date").select("trade_date", "total_value", "of_peak", "priced").collect()] == [
        (march(1), 200.0, 1.0, 1), (march(2), 200.0, 1.0, 1), (march(3), 180.0, 0.9, 1), (march(4), 280.0, 1.0, 1)]


def test_beta_of_the_benchmark_and_of_scaled_prices(spark):
    closes = [10.0, 11.0, 9.0, 12.0, 12.5]
    made = [("MKT", march(k + 1), c) for k, c in enumerate(closes)] + [("SCALED", march(k + 1), 7 * c) for k, c in enumerate(closes)]
    made += [("FLAT", march(k + 1), 3.0) for k in range(5)] + [("GAP", march(1), 1.0), ("GAP", march(5), 2.0), ("ONE", march(2), 1.0)]
    bars = spark.createDataFrame(made, "symbol string, trade_date date, close double")
    got = {r.symbol: r for r in PF.benchmark_beta(bars, "MKT", dt.date(2024, 3, 20)).collect()}
    for name in ("MKT", "SCALED"):
        assert (got[name].returns, got[name].beta, got[name].correlation) == (4, pytest.approx(1), pytest.approx(1))
    assert got["FLAT"].beta == pytest.approx(0) and got["FLAT"].correlation is None
    assert (got["GAP"].returns, got["GAP"].beta) == (1, None) and "ONE" not in got
