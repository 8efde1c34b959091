"""The snapshot backfill: every month end stored once, equal to a direct capture, resumable."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest

from conftest import rows
from tickerlake.functions.dates import month_ends_between
from tickerlake.plans import capture, history
from tickerlake.sources import snapshots as SN
from tickerlake.sources import versions as VS


def _files(out: str, day: dt.date) -> dict[str, float]:
    found = glob.glob(os.path.join(out, "**", f"snapshot_date={day.isoformat()}", "*.parquet"), recursive=True)
    return {f: os.path.getmtime(f) for f in found}


def test_backfill_resumes_and_matches_direct_captures(spark, sf001):
    out = tempfile.mkdtemp(prefix="backfill-") + "/snapshots"
    first, mid, last = dt.date(2024, 9, 1), dt.date(2024, 10, 31), dt.date(2024, 12, 31)

    # A single capture on a day that is no month end shares the history.
    history.write_snapshot(spark, sf001, dt.date(2024, 10, 15), out=out)
    # A run that stops after October, then the full run resumes from there.
    history.snapshot_backfill(spark, sf001, first, mid, out=out)
    early = month_ends_between(first, mid)
    before = {d: _files(out, d) for d in early}
    assert all(before.values())
    summary = history.snapshot_backfill(spark, sf001, first, last, out=out)
    assert {d: _files(out, d) for d in early} == before

    dates = month_ends_between(first, last)
    got = {r.snapshot_date: (r.rows, r.tickers_with_metrics) for r in summary.collect()}
    assert sorted(got) == dates
    n_master = spark.read.parquet(os.path.join(sf001, "companies.parquet")).count()
    for d in dates:
        direct = capture.monthly_snapshot_capture(spark, sf001, d)
        summary_row = capture.capture_summary(spark, sf001, d).first()
        assert got[d] == (n_master, summary_row.tickers_with_metrics)
        stored = SN.read_snapshot_date(spark, out, d).select(*direct.columns)
        assert rows(stored.collect()) == rows(direct.collect())


def test_day_gate_stores_only_on_the_last_weekday(spark, sf001):
    out = tempfile.mkdtemp(prefix="gate-") + "/snapshots"
    skipped = history.capture_day_gate(spark, sf001, dt.date(2024, 11, 28), out=out).collect()
    assert [tuple(r) for r in skipped] == [(False, None, None, None, None)]
    assert not glob.glob(os.path.join(out, "**", "*.parquet"), recursive=True)

    month_end = dt.date(2024, 11, 29)
    saved = history.capture_day_gate(spark, sf001, month_end, out=out).collect()
    expected = capture.capture_summary(spark, sf001, month_end).first()
    assert [tuple(r) for r in saved] == [(True, *expected)]
    assert _files(out, month_end)


def test_versions_are_whole_and_can_be_returned_to(spark, sf001, tmp_path):
    out = str(tmp_path / "versions")
    report = history.versioned_history(spark, sf001, out=out).collect()
    assert history.versioned_history(spark, sf001, out=out).count() == len(report)
    current = VS.read_part(spark, out, "history")
    latest = history.latest_run_per_date(spark, sf001)
    assert rows(current.select(*latest.columns).collect()) == rows(latest.collect())
    first = rows(VS.read_part(spark, out, "history", 1).collect())
    assert VS.return_to(spark, out, 1) == len(report) + 1
    assert rows(VS.read_part(spark, out, "history").collect()) == first
    with pytest.raises(ValueError):
        VS.return_to(spark, out, 99)
