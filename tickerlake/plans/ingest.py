"""Feed ingestion jobs: clean daily bars and checks of the raw feed."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import config
from tickerlake.functions.dates import as_date
from tickerlake.functions.text import blank_to_null
from tickerlake.operators import bars as B
from tickerlake.operators import metrics as X
from tickerlake.operators.snapshot import history_window
from tickerlake.plans.common import DEFAULT_AS_OF, DEFAULT_BENCHMARKS, bars
from tickerlake.schemas import BAR_COLUMNS, SUMMARY_COLUMNS
from tickerlake.sources import tables
from tickerlake.sources import versions as VS
from tickerlake.sources.store import write_table


def daily_bars(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest the raw feed into the bars table: one latest delivery per ticker and local date.

    The table is written partitioned by trade year and replaced on every run,
    so a rerun never duplicates bars. Returns the table as read back.
    """
    out = out or config.table_dir(spark, root, "bars")
    result = B.daily_bars(tables.read_bar_feed(spark, root)).withColumn("trade_year", F.year("trade_date"))
    write_table(result, out, partition_by=["trade_year"])
    return spark.read.parquet(out).select(*BAR_COLUMNS, "fetched_at")


def bar_feed_quality(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate the raw feed per ticker and write the report table; returns it as read back."""
    out = out or config.table_dir(spark, root, "bar_feed_quality")
    write_table(B.bar_feed_quality(tables.read_bar_feed(spark, root)), out)
    return spark.read.parquet(out)


def bars_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Panel bars, with single-ticker downloads for tickers lacking a complete panel bar."""
    return B.bars_with_fallback(B.bars_by_feed(tables.read_bar_feed(spark, root)))


def utc_bar_dates(spark: SparkSession, root: str) -> DataFrame:
    """Bars dated by the UTC date of their feed row, flagging those that move a day."""
    return B.utc_bar_dates(tables.read_bar_feed(spark, root))


def month_end_dates(spark: SparkSession, root: str) -> DataFrame:
    """Trade dates that are the last weekday of their month: the snapshot saving days."""
    return B.month_end_dates(tables.read_bar_feed(spark, root))


def bar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing exchange days in each ticker's history and the longest run of them."""
    return B.bar_gaps(tables.read_bar_feed(spark, root))


def download_plan(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The date ranges to download next: what each master ticker and benchmark lacks of the capture's history."""
    listed = tables.read_companies(spark, root).select(blank_to_null("YahooSymbolClean").alias("symbol")).dropna()
    benchmarks = F.explode(F.array(*[F.lit(b) for b in DEFAULT_BENCHMARKS.split(",")])).alias("symbol")
    tickers = listed.union(spark.range(1).select(benchmarks)).distinct()
    return B.download_plan(tickers, tables.read_bar_feed(spark, root), *history_window(as_of))


def renew_month_summaries(feed: DataFrame, out: str) -> list[dt.date]:
    """Bring the summaries stored under ``out`` up to the feed; returns the months that were renewed.

    The feed only grows. Its rows are counted and summed up per month, and the
    months that differ from the last renewal are summarised anew from their
    bars and published together, so readers see all of them or none.
    """
    spark = feed.sparkSession
    seen = {r.month: r for r in VS.read_part(spark, out, "feed").collect()} if VS.latest_version(spark, out) else {}
    now = B.feed_months(feed).collect()  # one row per calendar month
    changed = sorted(r.month for r in now if r != seen.get(r.month))
    if changed:
        folder = uuid.uuid4().hex
        fresh = X.month_summaries(B.bars_of_months(feed, changed)).withColumn("of", F.col("month").cast("string"))
        fresh.hint("rebalance", "of").write.partitionBy("of").parquet(f"{out}/{folder}/months")
        spark.createDataFrame(now).coalesce(1).write.parquet(f"{out}/{folder}/feed")
        VS.publish(spark, out, [(f"{len(changed)} months", {"feed": f"{folder}/feed"} | {
            f"months/{m}": f"{folder}/months/of={m}" for m in changed})])
    return changed


def month_summaries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The stored summary of every ticker and month, after renewing the months that new deliveries touch.

    With it ``metrics.summarised_period`` answers any date range from one row a month and the bars of the two edge months.
    """
    out = out or config.table_dir(spark, root, "month_summaries")
    feed = tables.read_bar_feed(spark, root)
    renew_month_summaries(feed, out)
    if not VS.latest_version(spark, out):  # a feed without rows
        return X.month_summaries(B.daily_bars(feed))
    return VS.read_part(spark, out, "months").select(*SUMMARY_COLUMNS)


def monthly_return_history(spark: SparkSession, root: str) -> DataFrame:
    """Month-by-month close-to-close return of every ticker."""
    return B.monthly_return_history(bars(spark, root))


def nearest_close(spark: SparkSession, root: str, targets: DataFrame) -> DataFrame:
    """Nearest close in either direction for each (symbol, target_date) of ``targets``."""
    return B.nearest_close(bars(spark, root), targets)


def reporting_month_bars(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each ticker's reporting-month bars at ``as_of``."""
    as_of = as_date(as_of)
    return B.reporting_month_bars(bars(spark, root, start=as_of - dt.timedelta(days=62), end=as_of), as_of)
