"""Physical plans: filters reach the feed scan, no Python runs per row, one scan of the bars."""

from __future__ import annotations

import datetime as dt

from tickerlake.plans import capture, screen
from tickerlake.plans.common import bars


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bar_bounds_are_pushed_to_the_scan(spark, sf01):
    text = plan(bars(spark, sf01, start=dt.date(2024, 1, 1), end=dt.date(2024, 6, 30)))
    scan = next(line for line in text.splitlines() if "FileScan parquet" in line)
    pushed = scan.split("PushedFilters: ")[1]
    assert "GreaterThanOrEqual(bar_ts" in pushed


def test_no_python_in_the_main_jobs(spark, sf01):
    for df in (capture.monthly_snapshot_capture(spark, sf01), screen.stock_screen(spark, sf01)):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_capture_scans_the_feed_once(spark, sf01):
    text = plan(capture.multi_period_metrics(spark, sf01))
    assert text.count("FileScan parquet") == 1
