"""Streaming upsert of the feed: late rows, corrections, replays and restarts give the batch result."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from test_bars import FEED, feed, ts

from tickerlake.operators import bars as B
from tickerlake.streaming import bars as S


def table_rows(df):
    return sorted(map(tuple, df.collect()))


def test_merge_in_any_split_equals_batch(spark):
    folder = tempfile.mkdtemp(prefix="stream-merge-")
    table = os.path.join(folder, "bars")
    expected = table_rows(B.daily_bars(feed(spark)))
    # Newest deliveries first, so the older correction arrives late.
    for part in (FEED[2:3], FEED[5:], FEED[:2], FEED[3:5]):
        S.append_feed_batch(feed(spark, part), table)
    assert table_rows(S.read_bars(spark, table)) == expected
    S.append_feed_batch(feed(spark, FEED[:2]), table)
    assert table_rows(S.read_bars(spark, table)) == expected
    S.compact_bars(spark, table, table + "_compact")
    assert table_rows(S.read_bars(spark, table + "_compact")) == expected


def test_batch_broken_off_midway_is_replayed_without_loss(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="stream-crash-")
    landing, table, monthly, checkpoint = (os.path.join(folder, n) for n in ("landing", "bars", "monthly", "checkpoint"))

    def run():
        query = S.monthly_bar_stream(S.feed_stream(spark, landing), table, monthly, checkpoint)
        query.awaitTermination()

    feed(spark, FEED[:3]).write.mode("append").parquet(landing)
    run()
    feed(spark, FEED[3:]).write.mode("append").parquet(landing)
    with monkeypatch.context() as patch:
        # The bars are stored, then the batch dies before its months are.
        patch.setattr(S, "refresh_monthly", lambda *a: 1 / 0)
        with pytest.raises(StreamingQueryException):
            run()
    run()
    bars = B.daily_bars(feed(spark))
    assert table_rows(S.read_bars(spark, table)) == table_rows(bars)
    assert table_rows(S.read_monthly(spark, monthly)) == table_rows(S.monthly_ohlcv(bars))


def test_stream_with_restart(spark, sf001):
    from tickerlake.sources import tables

    folder = tempfile.mkdtemp(prefix="stream-run-")
    landing, table, monthly = (os.path.join(folder, n) for n in ("landing", "bars", "monthly"))
    checkpoint = os.path.join(folder, "checkpoint")
    raw = tables.read_bar_feed(spark, sf001)
    cut = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    for part in (raw.filter(raw.fetched_at < cut), raw.filter(raw.fetched_at >= cut)):
        part.write.mode("append").parquet(landing)
        query = S.monthly_bar_stream(S.feed_stream(spark, landing, max_files_per_trigger=1), table, monthly,
                                     checkpoint)
        query.awaitTermination()
        assert query.exception() is None
    bars = B.daily_bars(raw)
    assert table_rows(S.read_bars(spark, table)) == table_rows(bars)
    assert table_rows(S.read_monthly(spark, monthly)) == table_rows(S.monthly_ohlcv(bars))


def test_batch_writes_one_file_a_month(spark, sf001):
    from tickerlake.sources import tables

    table = os.path.join(tempfile.mkdtemp(prefix="stream-files-"), "bars")
    S.append_feed_batch(tables.read_bar_feed(spark, sf001).repartition(8), table)
    files = [len([f for f in names if f.endswith(".parquet")]) for _, _, names in os.walk(table)]
    assert sum(files) == sum(1 for n in files if n) == 72


def test_monthly_ohlcv_worked(spark):
    rows = [("X", ts(2024, 1, 2, 15), "UTC", 1.0, 5.0, 0.5, 2.0, 10, "panel", ts(2024, 2, 1)),
            ("X", ts(2024, 1, 3, 15), "UTC", 2.0, None, 0.1, None, None, "panel", ts(2024, 2, 1)),
            ("X", ts(2024, 2, 1, 15), "UTC", 3.0, 3.0, 3.0, 3.0, None, "panel", ts(2024, 2, 2))]
    got = {r.month: r for r in S.monthly_ohlcv(B.daily_bars(feed(spark, rows))).collect()}
    jan = got[dt.date(2024, 1, 1)]
    assert (jan.open, jan.high, jan.low, jan.close, jan.volume, jan.bars) == (1.0, 5.0, 0.1, None, 10, 2)
    assert got[dt.date(2024, 2, 1)].volume == 0
