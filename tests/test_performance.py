"""Equal-dollar portfolio: a worked period, totals and benchmark returns."""

from __future__ import annotations

import datetime as dt

import pytest

from tickerlake.operators import performance as P

D = dt.date


@pytest.fixture
def bars(spark):
    # Made-up closes: X doubles, Y halves, Z has a single close, W starts at zero.
    rows = [("X", D(2024, 1, 2), 10.0), ("X", D(2024, 3, 1), 15.0), ("X", D(2024, 6, 28), 20.0),
            ("X", D(2024, 7, 1), 99.0),
            ("Y", D(2024, 1, 3), 8.0), ("Y", D(2024, 2, 1), None), ("Y", D(2024, 6, 3), 4.0),
            ("Z", D(2024, 5, 5), 3.0), ("W", D(2024, 2, 2), 0.0), ("W", D(2024, 3, 3), 1.0)]
    return spark.createDataFrame(rows, "symbol string, trade_date date, close double")


def test_positions_and_totals(spark, bars):
    symbols = bars.select("symbol").distinct()
    pos = P.position_returns(bars, symbols, D(2024, 7, 1), period="6M")
    got = {r.symbol: r for r in pos.collect()}
    assert set(got) == {"X", "Y", "Z"}
    assert got["X"].end_value == pytest.approx(200.0) and got["X"].return_pct == pytest.approx(100.0)
    assert got["Y"].end_value == pytest.approx(50.0) and got["Y"].profit == pytest.approx(-50.0)
    assert got["Z"].return_pct == pytest.approx(0.0)
    tot = P.portfolio_totals(pos).first()
    assert tot.total_start == pytest.approx(300.0) and tot.total_end == pytest.approx(350.0)
    assert tot.total_return == pytest.approx(50.0 / 300.0)


def test_empty_portfolio_totals(spark, bars):
    pos = P.position_returns(bars, bars.select("symbol").filter("false"), D(2024, 7, 1))
    tot = P.portfolio_totals(pos).first()
    assert (tot.total_start, tot.total_end, tot.total_return, tot.profit) == (0.0, 0.0, None, 0.0)


def test_benchmarks_need_two_closes(spark, bars):
    got = {r.symbol: r for r in P.benchmark_returns(bars, ["X", "Z", "X"], D(2024, 7, 1)).collect()}
    assert set(got) == {"X"}
    assert got["X"].total_return == pytest.approx(1.0)
