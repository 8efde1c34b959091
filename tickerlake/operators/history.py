"""The snapshot history: reruns, the latest copy, industry totals and changes over time.

Per-date figures are grouped by date with partial aggregation; where rows of
one run must be kept, the (date, run) keys are aggregated first (one row per
date, a size bounded by the calendar) and joined back by broadcast, so no task
ever gathers all rows of a date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.dates import add_months


def latest_run_per_date(history: DataFrame) -> DataFrame:
    """Rows of the last capture run of each snapshot date (repeated rows kept)."""
    last = history.groupBy("snapshot_date").agg(F.max("run_ts").alias("run_ts"))
    return history.join(F.broadcast(last), ["snapshot_date", "run_ts"], "left_semi")


def read_month(history: DataFrame, year: int, month: int) -> DataFrame:
    """Rows whose snapshot date lies in the calendar month (all runs and repeats)."""
    first = dt.date(year, month, 1)
    d = F.col("snapshot_date")
    return history.filter((d >= F.lit(first)) & (d < F.lit(add_months(first, 1))))


def history_summary(history: DataFrame) -> DataFrame:
    """Per snapshot date and run: rows, non-null tickers and non-null beta cells."""
    beta = F.col("beta") if "beta" in history.columns else F.lit(None).cast("double")
    return history.groupBy("snapshot_date", "run_ts").agg(
        F.count(F.lit(1)).alias("rows"), F.count("ticker").alias("tickers"), F.count(beta).alias("beta_cells"))


def industry_market_cap(history: DataFrame) -> DataFrame:
    """Total market cap per snapshot date and main industry over every row (0 when all missing)."""
    keyed = history.dropna(subset=["snapshot_date", "main_industry"])
    return keyed.groupBy("snapshot_date", "main_industry").agg(
        F.coalesce(F.sum("market_cap"), F.lit(0)).cast("bigint").alias("total_market_cap"))


def market_cap_changes(history: DataFrame) -> DataFrame:
    """Month-over-month change of each ticker's market cap (largest value of the date's rows)."""
    caps = (history.filter(F.col("ticker").isNotNull() & F.col("market_cap").isNotNull())
            .groupBy("ticker", "snapshot_date").agg(F.max("market_cap").alias("market_cap")))
    prev = F.lag("market_cap").over(Window.partitionBy("ticker").orderBy("snapshot_date"))
    out = caps.withColumn("prev_market_cap", prev)
    change = F.when(F.col("prev_market_cap") > 0,
                    (F.col("market_cap") - F.col("prev_market_cap")) / F.col("prev_market_cap") * F.lit(100.0))
    return out.select("ticker", "snapshot_date", "market_cap", "prev_market_cap", change.alias("change_pct"))


def approx_tickers_per_industry(history: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct tickers per snapshot date and main industry (HyperLogLog++, ``rsd`` error)."""
    return (history.filter(F.col("main_industry").isNotNull())
            .groupBy("snapshot_date", "main_industry")
            .agg(F.approx_count_distinct("YahooSymbolClean", rsd).alias("tickers")))


def approx_return_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the monthly change per snapshot date, with the exact count.

    ``percentile_approx`` keeps a mergeable sketch per partition, so a date's
    values are never gathered; its rank error is at most ``1 / accuracy``.
    """
    x = F.col("monthly_pct_change")
    q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
    agg = (history.filter(x.isNotNull()).groupBy("snapshot_date")
           .agg(F.count(x).alias("n"), q.alias("_q")))
    return agg.select("snapshot_date", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                      F.col("_q")[2].alias("q75"))
