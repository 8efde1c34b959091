"""The nightly run: one ingest of the bar feed refreshes every stored table.

The feed is by far the largest input, so it is reduced once to a bars table that
remembers what panel and single downloads delivered. The snapshot, the screen,
the positions and the valuation all read that table, and the six results are
published together: readers never see tonight's screen beside yesterday's prices.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import config
from tickerlake.functions.dates import as_date
from tickerlake.operators.bars import bars_by_feed
from tickerlake.operators.cleaning import clean_snapshot
from tickerlake.operators.profiles import latest_profiles
from tickerlake.plans.capture import capture_uncleaned
from tickerlake.plans.common import DEFAULT_AS_OF
from tickerlake.plans.performance import performance_report
from tickerlake.plans.screen import stock_screen
from tickerlake.plans.valuation import valuation_screen
from tickerlake.schemas import BAR_COLUMNS
from tickerlake.sources import tables
from tickerlake.sources import versions as VS
from tickerlake.sources.store import write_table

TABLES = ("bars", "profiles", "snapshot", "screen", "positions", "valuation")


def nightly_root(spark: SparkSession, root: str, out: str | None = None) -> str:
    return out or config.table_dir(spark, root, "nightly")


def read_nightly(spark: SparkSession, root: str, name: str, out: str | None = None, version: int | None = None) -> DataFrame:
    """One of the :data:`TABLES` as last published, or as of an earlier version; ``snapshot`` holds every stored date."""
    table = VS.read_part(spark, nightly_root(spark, root, out), name, version)
    return table.select(*BAR_COLUMNS, "fetched_at") if name == "bars" else table


def nightly_refresh(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Refresh bars, profiles, snapshot, screen, positions and valuation at ``as_of`` and report on each.

    The snapshot replaces that of the same date and leaves other dates; every
    other table is replaced whole. The report has a row per table: its rows and
    distinct symbols, for the snapshot the tickers with metrics.
    """
    as_of = as_date(as_of)
    out, run = nightly_root(spark, root, out), uuid.uuid4().hex
    base = f"{out}/{run}"
    ingest = bars_by_feed(tables.read_bar_feed(spark, root)).withColumn("trade_year", F.year("trade_date"))
    write_table(ingest, f"{base}/bars", partition_by=["trade_year"])
    by_feed = spark.read.schema(ingest.schema).parquet(f"{base}/bars")
    daily = by_feed.drop("feed", "other")

    def snapshot() -> DataFrame:
        capture = clean_snapshot(capture_uncleaned(spark, root, as_of, daily).drop("_key", "_matched"))
        return capture.withColumn("year", F.lit(as_of.year)).withColumn("month", F.lit(as_of.month))

    jobs = {
        "profiles": lambda: latest_profiles(tables.read_profile_pulls(spark, root)),
        "snapshot": snapshot,
        "screen": lambda: stock_screen(spark, root, as_of, by_feed=by_feed),
        "positions": lambda: performance_report(spark, root, as_of, out=f"{base}/performance", daily=daily),
    }
    # Separate jobs from driver threads: their planning overlaps and small ones fill the cluster.
    with ThreadPoolExecutor(max_workers=len(jobs) + 1) as pool:
        running = [pool.submit(valuation_screen, spark, root, as_of, out=f"{base}/valuation", daily=daily)]
        running += [pool.submit(lambda name=name, job=job: write_table(job(), f"{base}/{name}")) for name, job in jobs.items()]
        for job in running:
            job.result()
    part = {"snapshot": f"snapshot/{as_of}"}
    VS.publish(spark, out, [(str(as_of), {part.get(t, t): f"{run}/{t}" for t in TABLES})])
    return nightly_report(spark, base)


def nightly_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows and distinct symbols of every table of one run."""
    def counted(name: str) -> DataFrame:
        table = spark.read.parquet(f"{base}/{name}")
        symbol = F.col("symbol")
        if name == "snapshot":
            # A master with a ticker column of its own leaves the captured one as ticker_current.
            captured = "ticker_current" if "ticker_current" in table.columns else "ticker"
            symbol = F.when(F.col("trading_days_in_month").isNotNull(), F.col(captured))
        return table.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(symbol).alias("symbols")).select(
            F.lit(name).alias("table_name"), "rows", "symbols")

    report = counted(TABLES[0])
    for name in TABLES[1:]:
        report = report.unionByName(counted(name))
    return report
