"""The nightly run: one ingest, six tables equal to their jobs, reruns and published versions."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from conftest import data_root, rows
from tickerlake.plans import capture, history, ingest, nightly, performance, screen, valuation
from tickerlake.sources import tables
from tickerlake.sources import versions as VS

AS_OF = dt.date(2024, 12, 20)


@pytest.fixture(scope="module", params=["odd"])
def run(request, spark, tmp_path_factory):
    """(tables root, output folder, report, feed scans) of one run."""
    root, out = os.path.join(data_root(), request.param), str(tmp_path_factory.mktemp("nightly"))
    scans, read = [], tables.read_bar_feed
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tables, "read_bar_feed", lambda *a: scans.append(a) or read(*a))
        report = nightly.nightly_refresh(spark, root, out=out)
    return root, out, report, len(scans)


def test_one_ingest_serves_every_table(run):
    assert run[3] == 1


def test_tables_equal_their_jobs(spark, run):
    root, out, report, _ = run
    jobs = {"bars": ingest.daily_bars, "profiles": capture.latest_profiles, "snapshot": capture.monthly_snapshot_capture,
            "screen": screen.stock_screen, "positions": performance.performance_report, "valuation": valuation.valuation_screen}
    counts = {r.table_name: (r.rows, r.symbols) for r in report.collect()}
    for name, job in jobs.items():
        want = job(spark, root)
        got = nightly.read_nightly(spark, root, name, out)
        assert rows(got.select(*want.columns).collect()) == rows(want.collect()), name
        if name not in ("bars", "snapshot"):
            assert counts[name] == (want.count(), want.select("symbol").distinct().count())
    summary = capture.capture_summary(spark, root).first()
    assert counts["snapshot"] == (summary.records, summary.tickers_with_metrics)


def test_a_rerun_changes_nothing_and_other_dates_stay(spark, run):
    root, out, report, _ = run
    before = {t: rows(nightly.read_nightly(spark, root, t, out).collect()) for t in nightly.TABLES}
    first = VS.latest_version(spark, out)
    assert rows(nightly.nightly_refresh(spark, root, out=out).collect()) == rows(report.collect())
    assert {t: rows(nightly.read_nightly(spark, root, t, out).collect()) for t in nightly.TABLES} == before
    nightly.nightly_refresh(spark, root, dt.date(2024, 11, 29), out=out)
    dates = {r[0] for r in nightly.read_nightly(spark, root, "snapshot", out).select("snapshot_date").distinct().collect()}
    assert dates == {dt.date(2024, 11, 29), AS_OF}
    assert rows(nightly.read_nightly(spark, root, "screen", out, first).collect()) == before["screen"]


def test_a_failed_run_leaves_the_tables_as_they_were(spark, run, monkeypatch):
    root, out, _, _ = run
    before = VS.parts(spark, out)
    monkeypatch.setattr(nightly, "stock_screen", lambda *a, **k: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        nightly.nightly_refresh(spark, root, out=out)
    assert VS.parts(spark, out) == before
