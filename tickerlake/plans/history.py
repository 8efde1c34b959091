"""Jobs over the snapshot history: storing captures, reruns, the latest copy and trends."""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tickerlake import config
from tickerlake.functions.dates import as_date, last_weekday_of_month_py, month_ends_between
from tickerlake.operators import comparison as C
from tickerlake.operators import history as H
from tickerlake.operators import snapshot as S
from tickerlake.operators.bars import bars_as_captured
from tickerlake.operators.cleaning import clean_snapshot
from tickerlake.operators.metrics import restated_months
from tickerlake.operators.universe import latest_capture
from tickerlake.plans.capture import capture_uncleaned, requested_spans
from tickerlake.plans.common import DEFAULT_AS_OF, bars
from tickerlake.sources import snapshots as SN
from tickerlake.sources import tables
from tickerlake.sources import versions as VS
from tickerlake.sources.store import materialize

_SHOWN = ["YahooSymbolClean", "snapshot_date", "run_ts", "current_price", "market_cap"]


def _archive(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_snapshot_archive(spark, root)


def snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot date and run of the archive: rows, tickers and beta cells."""
    return H.history_summary(_archive(spark, root))


def read_snapshot_month(spark: SparkSession, root: str, year: int = 2024, month: int = 6) -> DataFrame:
    """Every archive row of one calendar month."""
    return H.read_month(_archive(spark, root), year, month).select(*_SHOWN)


def latest_run_per_date(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows of the last run of each snapshot date."""
    return H.latest_run_per_date(_archive(spark, root)).select(
        "snapshot_date", "run_ts", "YahooSymbolClean", "current_price", "market_cap")


def latest_snapshot(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the most recent snapshot (latest date, latest run) at a fixed path and return it."""
    out = out or config.table_dir(spark, root, "latest_snapshot")
    SN.publish_latest(latest_capture(_archive(spark, root)), out)
    return spark.read.parquet(out).select("YahooSymbolClean", "companyName", "ticker", "current_price",
                                          "market_cap", "snapshot_date")


def industry_market_cap(spark: SparkSession, root: str) -> DataFrame:
    """Total market cap per snapshot date and main industry."""
    return H.industry_market_cap(_archive(spark, root))


def market_cap_changes(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month market-cap change per ticker, after reruns are resolved."""
    return H.market_cap_changes(H.latest_run_per_date(_archive(spark, root)))


def approx_tickers_per_industry(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct tickers per snapshot date and main industry."""
    return H.approx_tickers_per_industry(_archive(spark, root))


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of the monthly change per snapshot date."""
    return H.approx_return_quantiles(H.latest_run_per_date(_archive(spark, root)))


def _history_root(spark: SparkSession, root: str, out: str | None) -> str:
    return out or config.table_dir(spark, root, "snapshots")


def store_capture(spark: SparkSession, root: str, as_of: dt.date, out: str,
                  spans: DataFrame | None = None) -> Row:
    """Capture at ``as_of`` and store it as that date's partition, also when no ticker has metrics.

    Returns the capture's summary row (records, tickers requested, with
    metrics, failed), taken from the same capture that is stored.
    """
    raw = capture_uncleaned(spark, root, as_of, spans=spans).persist()
    try:
        summary = S.capture_summary(raw).first()
        SN.write_snapshot(clean_snapshot(raw.drop("_key", "_matched")), out, as_of)
        return summary
    finally:
        raw.unpersist()


def write_snapshot(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Store the capture of ``as_of`` in the dated history and return that date as read back."""
    as_of = as_date(as_of)
    out = _history_root(spark, root, out)
    store_capture(spark, root, as_of, out)
    return SN.read_snapshot_date(spark, out, as_of).select("row_no", "ticker", "snapshot_date", "year", "month")


def archive_snapshot(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                     run_ts: dt.datetime | None = None, out: str | None = None) -> DataFrame:
    """Keep a cleaned copy of this capture run under its run stamp; returns rows per stored run."""
    as_of = as_date(as_of)
    run_ts = run_ts or dt.datetime(as_of.year, as_of.month, as_of.day, 21, 0, 0, tzinfo=dt.timezone.utc)
    out = out or config.table_dir(spark, root, "snapshot_runs")
    capture = clean_snapshot(capture_uncleaned(spark, root, as_of).drop("_key", "_matched"))
    SN.archive_snapshot(capture, out, run_ts)
    return SN.read_archive(spark, out).groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"))


def capture_day_gate(spark: SparkSession, root: str, run_date: dt.date = dt.date(2024, 11, 29),
                     out: str | None = None) -> DataFrame:
    """The daily scheduled run: store a snapshot only on the last weekday of the month."""
    run_date = as_date(run_date)
    schema = ("saved boolean, records bigint, tickers_requested bigint, tickers_with_metrics bigint, "
              "tickers_failed bigint")
    if run_date != last_weekday_of_month_py(run_date.year, run_date.month):
        return spark.createDataFrame([(False, None, None, None, None)], schema)
    out = _history_root(spark, root, out)
    summary = store_capture(spark, root, run_date, out)
    return spark.createDataFrame([(True, *summary)], schema)


def snapshot_backfill(spark: SparkSession, root: str, first: dt.date = dt.date(2023, 1, 1),
                      last: dt.date = dt.date(2024, 12, 31), out: str | None = None,
                      concurrent_dates: int = 4) -> DataFrame:
    """Store the capture of every month end from ``first``'s month to ``last``'s, skipping stored dates.

    Each date is one idempotent partition write, so a run stopped midway is
    resumed by running again: dates already stored are not recomputed.
    The feed is ingested once for all missing dates, and its bars are summarised
    between the days on which any capture's figures start or end. The captures
    share these checkpointed summaries, so each bar is read once and not per date. Up to ``concurrent_dates``
    dates are captured at once as separate Spark jobs (each writes only its
    own partition), which overlaps their planning and fills the cluster when
    one date's job is small. Returns rows and tickers with metrics per stored date.
    """
    out = _history_root(spark, root, out)
    done = SN.stored_dates(spark, out)
    dates = month_ends_between(as_date(first), as_date(last))
    todo = [d for d in dates if d not in done]
    if todo:
        spans = materialize(requested_spans(spark, root, todo))
        with ThreadPoolExecutor(max_workers=max(1, int(concurrent_dates))) as pool:
            stored = [pool.submit(store_capture, spark, root, d, out, spans) for d in todo]
            for job in stored:
                job.result()
    # The history may hold other dates (single captures, earlier spans); the
    # summary covers the month ends of this span only.
    hist = SN.read_history(spark, out).filter(F.col("snapshot_date").isin(dates))
    return hist.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("rows"),
                                             F.count_distinct("ticker").alias("tickers_with_metrics"))



def snapshot_restatements(spark: SparkSession, root: str, delay_days: int = 3, first: dt.date = dt.date(2023, 1, 1),
                          last: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Month-end figures that bars fetched ``delay_days`` or more after their capture have changed since."""
    dates = month_ends_between(as_date(first), as_date(last))
    return restated_months(bars_as_captured(tables.read_bar_feed(spark, root), dates[0], dates[-1], delay_days))


def _snapshot_dates(archive: DataFrame) -> list[dt.date]:
    """All snapshot dates of the archive, one a month or so."""
    return sorted(r.snapshot_date for r in archive.select("snapshot_date").distinct().collect())


def snapshot_factor_test(spark: SparkSession, root: str) -> DataFrame:
    """Which stored figures foretold returns: mean price change to the next snapshot per fifth of the tickers."""
    archive = _archive(spark, root)
    return C.factor_test(archive, _snapshot_dates(archive))


def industry_index(spark: SparkSession, root: str) -> DataFrame:
    """Daily equal-weighted price index of every industry, with the members known at the time."""
    archive = _archive(spark, root)
    return C.industry_index(bars(spark, root), archive, _snapshot_dates(archive))


def versioned_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish every capture run of the archive as a version of the snapshot history and report on each version.

    A run replaces the snapshot dates it brings. Runs already published are left
    alone, so a stopped job goes on where it ended. Every version is read with
    ``versions.read_part(spark, out, "history", version)``.
    """
    out = out or config.table_dir(spark, root, "versioned_history")
    archive = _archive(spark, root).withColumn("run", F.unix_micros("run_ts")).withColumn("day", F.col("snapshot_date").cast("string"))
    done = {r.label for r in VS.versions(spark, out).select("label").distinct().collect()}
    # One row per stored run and date.
    found = archive.select("run", "day").distinct().collect()
    new = sorted({r.run for r in found if str(r.run) not in done})
    if new:
        folder = uuid.uuid4().hex
        archive.filter(F.col("run").isin(new)).write.partitionBy("run", "day").parquet(f"{out}/{folder}")
        brought = {run: {f"history/{r.day}": f"{folder}/run={run}/day={r.day}" for r in found if r.run == run} for run in new}
        VS.publish(spark, out, [(str(run), brought[run]) for run in new])
    return _version_report(spark, out)


def _version_report(spark: SparkSession, out: str) -> DataFrame:
    """Counts of every version from one reading of the stored files: a part counts in each version that lists it."""
    listed = VS.versions(spark, out)
    paths = sorted(r.path for r in listed.select("path").distinct().collect())
    place = F.regexp_extract(F.col("_metadata.file_path"), r"([0-9a-f]{32}/run=[^/]*/day=[^/]*)/[^/]*$", 1)
    stored = spark.read.option("mergeSchema", "true").parquet(*[f"{out}/{p}" for p in paths])
    counts = stored.groupBy(place.alias("path"), "snapshot_date", "YahooSymbolClean").agg(F.count(F.lit(1)).alias("_rows"))
    current = listed.agg(F.max("version")).first()[0]
    return (listed.join(counts, "path").groupBy("version", "label")
            .agg(F.count_distinct("snapshot_date").alias("snapshot_dates"), F.sum("_rows").alias("rows"),
                 F.count_distinct("YahooSymbolClean").alias("tickers"))
            .select("version", F.timestamp_micros(F.col("label").cast("long")).alias("run_ts"), "snapshot_dates", "rows", "tickers",
                    (F.col("version") == current).alias("is_current")))
