"""The monthly snapshot: master rows joined to captured metrics, plus capture bookkeeping."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.dates import CAPTURE_HISTORY_DAYS, as_date
from tickerlake.operators.master import ticker_column
from tickerlake.schemas import METRIC_COLUMNS


def capture_metric_rows(metrics: DataFrame, profile: DataFrame, as_of: dt.date) -> DataFrame:
    """The 57 capture fields per ticker: bar figures joined to the snapshot profile.

    A ticker without a profile keeps its bar figures; its name defaults to
    'N/A' and its currency to 'USD', the defaults the capture applies to any
    missing attribute.
    """
    joined = metrics.join(profile, "symbol", "left")
    fields = {
        "ticker": F.col("symbol"),
        "company_name": F.coalesce(F.col("company_name"), F.lit("N/A")),
        "currency": F.coalesce(F.col("currency"), F.lit("USD")),
        "snapshot_date": F.lit(as_date(as_of)),
    }
    return joined.select(*[fields.get(c, F.col(c)).alias(c) for c in METRIC_COLUMNS])


def join_snapshot(master: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left-join every master row to the metrics of its ticker.

    The master keeps all its rows (repeated tickers each get the metrics, a
    ticker without metrics gets NULLs). Names present on both sides get
    ``_original`` (master) and ``_current`` (metrics); Spark compares column
    names without case, so ``Ticker`` and ``ticker`` count as shared. When the
    master's ticker column is itself ``ticker``, the key appears once.
    ``master`` must carry ``_key`` (see ``with_ticker_key``); it and the
    ``_matched`` flag are kept for bookkeeping and dropped by the caller.
    """
    key_col = ticker_column(master.drop("_key"))
    master_cols = [c for c in master.columns if c != "_key"]
    metric_cols = [c for c in metrics.columns if not (c.lower() == key_col.lower())]
    lower_master = {c.lower() for c in master_cols}
    lower_metrics = {c.lower() for c in metric_cols}
    shared = lower_master & lower_metrics
    m = master.select(*[F.col(c).alias(f"{c}_original" if c.lower() in shared else c) for c in master_cols],
                      F.col("_key"))
    x = metrics.select(F.col("ticker").alias("_mkey"), F.lit(True).alias("_matched"),
                       *[F.col(c).alias(f"{c}_current" if c.lower() in shared else c) for c in metric_cols])
    joined = m.join(x, m["_key"].eqNullSafe(x["_mkey"]) & m["_key"].isNotNull(), "left").drop("_mkey")
    return joined


def history_window(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """First and last trade date the capture reads."""
    as_of = as_date(as_of)
    return as_of - dt.timedelta(days=CAPTURE_HISTORY_DAYS), as_of


def ticker_coverage(companies: DataFrame, dated_feed: DataFrame, as_of: dt.date, min_days: int = 5) -> DataFrame:
    """Per requested ticker, ``records``, its master rows, and ``outcome``: what a capture at ``as_of`` finds for it.

    'metrics' when its bars fill a reporting month, 'no_month_bars' when only
    older ones exist in the capture's history, else 'no_history'; NULL for the
    rows without ticker. The feed needs no ingest for this: one aggregate per
    symbol counts the distinct dates of the month, of which there are at most 31.
    ``companies`` carries ``_key`` and ``dated_feed`` the trade dates of the feed.
    """
    as_of = as_date(as_of)
    start, _ = history_window(as_of)
    d, month = F.col("trade_date"), F.lit(as_of.replace(day=1))
    days = (dated_feed.filter(d.between(F.lit(start), F.lit(as_of))).groupBy("symbol")
            .agg(F.size(F.collect_set(F.when(d >= month, d))).alias("_this"),
                 F.max((d >= F.add_months(month, -1)) & (d < month)).alias("_previous")))
    outcome = (F.when(F.col("_key").isNull(), F.lit(None)).when(F.col("symbol").isNull(), F.lit("no_history"))
               .when((F.col("_this") >= min_days) | F.col("_previous"), F.lit("metrics")).otherwise(F.lit("no_month_bars")))
    tickers = companies.groupBy("_key").agg(F.count(F.lit(1)).alias("records"))
    return tickers.join(days, F.col("_key") == F.col("symbol"), "left").select(F.col("_key").alias("ticker"), "records", outcome.alias("outcome"))


def failed_tickers(coverage: DataFrame) -> DataFrame:
    """Requested tickers without metrics: 'no_history' (no bar in the history) or 'no_month_bars'."""
    return coverage.filter(F.col("outcome") != "metrics").select("ticker", F.col("outcome").alias("reason"))


def coverage_summary(coverage: DataFrame) -> DataFrame:
    """One row: master records, distinct tickers requested, tickers with metrics and failed ones."""
    return coverage.agg(F.coalesce(F.sum("records"), F.lit(0)).alias("records"), F.count("ticker").alias("tickers_requested"),
                        F.count_if(F.col("outcome") == "metrics").alias("tickers_with_metrics"),
                        F.count_if(F.col("outcome") != "metrics").alias("tickers_failed"))


def capture_summary(capture: DataFrame) -> DataFrame:
    """One row: master records, distinct tickers requested, tickers with metrics and failed ones.

    Computed in one aggregate over the capture, which still carries ``_key`` and ``_matched``.
    """
    got = F.when(F.col("_matched"), F.col("_key"))
    s = capture.agg(F.count(F.lit(1)).alias("records"),
                    F.count_distinct("_key").alias("tickers_requested"),
                    F.count_distinct(got).alias("tickers_with_metrics"))
    return s.select("records", "tickers_requested", "tickers_with_metrics",
                    (F.col("tickers_requested") - F.col("tickers_with_metrics")).alias("tickers_failed"))
