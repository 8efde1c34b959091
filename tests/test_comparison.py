"""Worked cases for fifths by stored figures, industry indices, peers and the download plan."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from conftest import rows
from tickerlake.operators import comparison as C
from tickerlake.operators.bars import download_plan
from tickerlake.schemas import BAR_FEED

UTC = dt.timezone.utc
JAN, FEB, MAR = dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 29)
HISTORY = "YahooSymbolClean string, snapshot_date date, run_ts timestamp, current_price double, beta double, main_industry string"


def run(day, hour=21):
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=UTC)


def factor_rows(spark, made):
    history = spark.createDataFrame(made, HISTORY)
    dates = sorted({r[1] for r in made})
    return {(r.snapshot_date, r.fifth): (r.tickers, r.returns, r.mean_return_pct)
            for r in C.factor_test(history, dates, ["beta"]).collect()}


def test_fifths_share_ties_and_use_the_last_run(spark):
    made = [(f"T{i}", JAN, run(JAN), 10.0, float(i), None) for i in range(8)]
    made += [("T8", JAN, run(JAN), 10.0, 7.0, None), ("T9", JAN, run(JAN), 0.0, 7.0, None)]
    made += [("T0", JAN, run(JAN, 3), 10.0, 99.0, None), ("NAN", JAN, run(JAN), 10.0, float("nan"), None)]
    made += [(f"T{i}", FEB, run(FEB), 11.0, 0.0, None) for i in range(10) if i != 1]
    got = factor_rows(spark, made + made[:5])
    assert got[JAN, 1] == (2, 1, pytest.approx(10.0))  # T1 has no later price
    assert got[JAN, 4] == (4, 3, pytest.approx(10.0))  # three share the greatest value; T9 has no price above 0
    assert sum(n for n, _, _ in got.values()) == 10 and {d for d, _ in got} == {JAN}


def test_return_needs_the_very_next_snapshot(spark):
    made = [("GAP", JAN, run(JAN), 10.0, 1.0, None), ("GAP", MAR, run(MAR), 20.0, 1.0, None),
            ("OTHER", FEB, run(FEB), 10.0, 1.0, None)]
    assert factor_rows(spark, made)[JAN, 1] == (1, 0, None)


def test_later_snapshot_changes_no_earlier_index_row(spark):
    days = [dt.date(2024, 2, 1) + dt.timedelta(days=i) for i in range(40)]
    bars = spark.createDataFrame([(s, d, 10.0 + i * k) for k, s in enumerate("AB", 1) for i, d in enumerate(days)],
                                 "symbol string, trade_date date, close double")
    made = [("A", JAN, run(JAN), 1.0, 1.0, "Maps"), ("B", JAN, run(JAN), 1.0, 1.0, "Maps"), ("B", JAN, run(JAN, 3), 1.0, 1.0, "Drones")]
    later = [("A", FEB, run(FEB), 1.0, 1.0, "Drones")]
    before = C.industry_index(bars, spark.createDataFrame(made, HISTORY), [JAN])
    after = C.industry_index(bars, spark.createDataFrame(made + later, HISTORY), [JAN, FEB])
    early = F.col("trade_date") <= F.lit(FEB)
    assert rows(before.filter(early).collect()) == rows(after.filter(early).collect())
    first = before.orderBy("trade_date").first()
    assert (first.industry, first.members, first.level) == ("Maps", 2, pytest.approx(115.0))
    assert {r.industry for r in after.filter(~early).collect()} == {"Drones"}


def test_peers(spark):
    universe = spark.createDataFrame([(s, "Maps") for s in "ABCD"] + [("E", "Drones"), ("F", None)], "symbol string, industry string")
    profiles = spark.createDataFrame([("A", 1.0), ("B", 2.0), ("C", 2.0), ("D", 8.0), ("E", 5.0), ("F", 5.0)], "symbol string, beta double")
    got = {r.symbol: (r.peers, r.peer_median, r.lower_share) for r in C.peer_comparison(universe, profiles, ["beta"]).collect()}
    assert got == {"A": (4, 2.0, 0.0), "B": (4, 2.0, 0.25), "C": (4, 2.0, 0.25), "D": (4, 2.0, 0.75), "E": (1, 5.0, 0.0)}


def test_download_ranges(spark):
    def bar(symbol, day, close=1.0):
        at = dt.datetime(2024, 3, day, tzinfo=UTC)
        return (symbol, at, "UTC", 1.0, 1.0, 1.0, close, 10, "panel", at)

    week = range(4, 9)
    made = [bar("FULL", d) for d in week]
    made += [bar("HOLES", 4, None), bar("HOLES", 6), bar("HOLES", 8, None)]
    made += [bar("ENDED", 5), bar("OLD", 1), bar("UNLISTED", 4)]
    tickers = spark.createDataFrame([(s,) for s in ("FULL", "HOLES", "ENDED", "OLD", "NEW")], "symbol string")
    first, last = dt.date(2024, 3, 4), dt.date(2024, 3, 8)
    got = download_plan(tickers, spark.createDataFrame(made * 2, BAR_FEED), first, last).collect()

    def day(d):
        return dt.date(2024, 3, d)

    assert {tuple(r) for r in got} == {
        ("HOLES", day(4), day(5), 2, 1), ("HOLES", day(7), day(8), 2, 1), ("ENDED", day(6), day(8), 3, 3),
        ("OLD", first, last, None, None), ("NEW", first, last, None, None)}
    assert len(got) == 5


def test_tickers_without_bars_are_found_among_tickers(spark):
    made = [("X", dt.datetime(2024, 3, 4, tzinfo=UTC), "UTC", 1.0, 1.0, 1.0, 1.0, 10, "panel", dt.datetime(2024, 3, 5, tzinfo=UTC))]
    tickers = spark.createDataFrame([("X",), ("Y",)], "symbol string")
    plan = download_plan(tickers, spark.createDataFrame(made, BAR_FEED), dt.date(2024, 3, 4), dt.date(2024, 3, 6))
    search = plan._jdf.queryExecution().optimizedPlan().toString().split("Join LeftAnti")[1]
    # One row per ticker, not one per bar, is compared with the list.
    assert re.search(r"Aggregate \[symbol#\d+, exchange_tz#\d+\]", search)
