"""Daily bars from the raw feed: the delivery preference, local dates and the laws of the upsert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickerlake.functions.numeric import exact_mean
from tickerlake.operators import bars as B
from tickerlake.schemas import BAR_FEED

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


# Feed rows made up for the test: repeats, a later correction, a NaN close,
# a single/panel tie and a Tokyo bar stamped at local midnight.
FEED = [
    ("AAA", ts(2024, 3, 1, 14, 30), "America/New_York", 10.0, 11.0, 9.0, 10.5, 100, "panel", ts(2024, 3, 2)),
    ("AAA", ts(2024, 3, 1, 14, 30), "America/New_York", 10.0, 11.0, 9.0, 10.5, 100, "panel", ts(2024, 3, 2)),
    ("AAA", ts(2024, 3, 1, 14, 30), "America/New_York", 10.0, 11.5, 9.0, 10.9, 120, "panel", ts(2024, 3, 9)),
    ("AAA", ts(2024, 3, 4, 14, 30), "America/New_York", 10.0, 11.0, 9.0, float("nan"), 90, "panel", ts(2024, 3, 5)),
    ("BBB", ts(2024, 3, 4, 14, 30), "America/New_York", 5.0, 6.0, 4.0, 5.5, 10, "panel", ts(2024, 3, 5)),
    ("BBB", ts(2024, 3, 4, 14, 30), "America/New_York", 5.0, 6.0, 4.0, 5.4, 10, "single", ts(2024, 3, 5)),
    ("CCC", ts(2024, 2, 29, 15, 0), "Asia/Tokyo", 1.0, 1.0, 1.0, 1.0, 1, "panel", ts(2024, 3, 1)),
    ("aaa ", ts(2024, 3, 1, 14, 30), "America/New_York", 1.0, 1.0, 1.0, 1.0, 1, "panel", ts(2024, 3, 2)),
]


def feed(spark, rows=FEED):
    return spark.createDataFrame(rows, BAR_FEED)


def as_dict(df):
    return {(r.symbol, r.trade_date): r for r in df.collect()}


def test_latest_delivery_wins(spark):
    got = as_dict(B.daily_bars(feed(spark)))
    assert got[("AAA", dt.date(2024, 3, 1))].close == 10.9
    assert got[("AAA", dt.date(2024, 3, 1))].volume == 120


def test_single_feed_beats_panel_at_same_fetch(spark):
    assert as_dict(B.daily_bars(feed(spark)))[("BBB", dt.date(2024, 3, 4))].close == 5.4


def test_nan_close_is_null_and_kept(spark):
    row = as_dict(B.daily_bars(feed(spark)))[("AAA", dt.date(2024, 3, 4))]
    assert row.close is None and row.volume == 90


def test_local_date_and_exact_symbols(spark):
    got = as_dict(B.daily_bars(feed(spark)))
    assert ("CCC", dt.date(2024, 3, 1)) in got
    assert ("aaa ", dt.date(2024, 3, 1)) in got
    assert len(got) == 5


def test_older_delivery_and_row_order_change_nothing(spark):
    base = sorted(map(tuple, B.daily_bars(feed(spark)).collect()))
    older = FEED + [("AAA", ts(2024, 3, 1, 14, 30), "America/New_York", 99.0, 99.0, 99.0, 99.0, 9, "single",
                     ts(2024, 3, 1))]
    assert sorted(map(tuple, B.daily_bars(feed(spark, older)).collect())) == base
    shuffled = feed(spark, list(reversed(FEED))).repartition(3)
    assert sorted(map(tuple, B.daily_bars(shuffled).collect())) == base


def test_nearest_close_ties_take_earlier_bar(spark):
    bars = B.daily_bars(feed(spark, [
        ("X", ts(2024, 1, 2, 15), "UTC", 1.0, 1.0, 1.0, 1.0, 1, "panel", ts(2024, 2, 1)),
        ("X", ts(2024, 1, 4, 15), "UTC", 2.0, 2.0, 2.0, 2.0, 1, "panel", ts(2024, 2, 1)),
        ("X", ts(2024, 1, 8, 15), "UTC", 3.0, 3.0, 3.0, 3.0, 1, "panel", ts(2024, 2, 1)),
    ]))
    targets = spark.createDataFrame([("X", dt.date(2024, 1, 3)), ("X", dt.date(2024, 1, 7)),
                                     ("X", dt.date(2023, 12, 1)), ("Y", dt.date(2024, 1, 3))],
                                    "symbol string, target_date date")
    got = {(r.symbol, r.target_date): (r.bar_date, r.close) for r in B.nearest_close(bars, targets).collect()}
    assert got[("X", dt.date(2024, 1, 3))] == (dt.date(2024, 1, 2), 1.0)
    assert got[("X", dt.date(2024, 1, 7))] == (dt.date(2024, 1, 8), 3.0)
    assert got[("X", dt.date(2023, 12, 1))] == (dt.date(2024, 1, 2), 1.0)
    assert got.get(("Y", dt.date(2024, 1, 3)), (None, None)) == (None, None)


def test_nearest_close_repeated_targets_match_brute_force(spark):
    rows_in = [("X", ts(2024, 1, d, 15), "UTC", float(d), float(d), float(d), float(d), d, "panel", ts(2024, 2, 1))
               for d in (2, 5, 9, 10, 20)]
    rows_in.append(("X", ts(2024, 1, 15, 15), "UTC", None, None, None, None, 1, "panel", ts(2024, 2, 1)))
    bars = B.daily_bars(feed(spark, rows_in))
    # Most targets repeat one hot date, as a skewed request list would.
    asked = [("X", dt.date(2024, 1, 15))] * 50 + [("X", dt.date(2024, 1, d)) for d in range(1, 32)] * 2
    asked += [("Y", dt.date(2024, 1, 3))] * 3
    targets = spark.createDataFrame(asked, "symbol string, target_date date").repartition(4)
    got = sorted(tuple(r) for r in B.nearest_close(bars, targets).collect())

    priced = [(r.trade_date, r.close) for r in bars.collect() if r.close is not None]
    expected = []
    for sym, day in asked:
        best = min(((abs((d - day).days), d, c) for d, c in priced), default=None) if sym == "X" else None
        expected.append((sym, day, best[1] if best else None, best[2] if best else None))
    assert got == sorted(expected, key=lambda r: (r[0], r[1], r[2] or dt.date.min, r[3] or 0.0))

    # Targets with a missing symbol or date still get one row each.
    odd = spark.createDataFrame(asked[:3] + [(None, dt.date(2024, 1, 3)), ("X", None), ("X", None)],
                                "symbol string, target_date date")
    assert B.nearest_close(bars, odd).count() == 6


def test_nearest_close_never_broadcasts_its_targets(spark):
    bars = B.daily_bars(feed(spark))
    # A few tickers exploded to many dates: the planner takes the result for as small as the list of tickers.
    days = F.sequence(F.lit(dt.date(2020, 1, 1)), F.lit(dt.date(2024, 12, 31)))
    targets = bars.select("symbol").distinct().select("symbol", F.explode(days).alias("target_date"))
    found = B.nearest_close(bars, targets)
    assert len(found.collect()) == targets.count()
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_last_bars_equal_the_last_daily_bars(spark):
    end = dt.date(2100, 1, 1)
    want = {}
    for r in sorted(B.daily_bars(feed(spark)).collect(), key=lambda r: r.trade_date):
        want[r.symbol] = (r.trade_date, r.close, r.volume)
    assert {r.symbol: (r.trade_date, r.close, r.volume) for r in B.last_bars(feed(spark), end).collect()} == want


def test_mean_has_no_largest_value(spark):
    rows = [("a", 1e15), ("a", 3e15), ("b", float("inf")), ("b", 1.0), ("c", 0.123456789), ("c", 0.123456787), ("d", None), ("e", 2.0), ("e", None)]
    got = spark.createDataFrame(rows, "k string, x double").groupBy("k").agg(exact_mean("x").alias("m")).collect()
    assert {r.k: r.m for r in got} == {"a": 2e15, "b": float("inf"), "c": 0.123456788, "d": None, "e": 2.0}
