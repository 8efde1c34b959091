"""How companies compare: fifths by stored figures, industry indices and peers.

Ranks come from range-partitioned positions, so no task gathers all tickers of
a date or an industry.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.dates import date_after, date_before
from tickerlake.functions.numeric import finite_or_null
from tickerlake.operators.ranking import with_smaller

#: Stored figures that may foretell returns.
FACTORS = ("monthly_pct_change", "pct_change_3mo", "pct_change_ytd", "pct_change_1yr", "pe_ratio", "beta")
PEER_FIGURES = ("pe_ratio", "dividend_yield", "beta")


def factor_test(history: DataFrame, dates: list[dt.date], figures=FACTORS) -> DataFrame:
    """Tickers of every snapshot sorted into fifths by each figure, and the price change to the next snapshot per fifth.

    ``dates`` are all snapshot dates of ``history``; the last has no next one
    and no rows. Of a ticker's rows on a date those of its last run count, with
    the greatest finite value of each number. Equal values share a fifth.
    """
    def last_value(name):
        return F.max(F.struct("run_ts", finite_or_null(name).alias("value")))["value"].alias(name)

    by_date = Window.partitionBy("symbol").orderBy("snapshot_date")
    price, later = F.col("current_price"), F.col("_next")
    stored = (history.filter(F.col("YahooSymbolClean").isNotNull())
              .groupBy(F.col("YahooSymbolClean").alias("symbol"), "snapshot_date").agg(*[last_value(c) for c in ("current_price", *figures)])
              .withColumn("_next", F.lead(F.struct("snapshot_date", "current_price")).over(by_date))
              .withColumn("_after", date_after(F.col("snapshot_date"), dates)).filter(F.col("_after").isNotNull())
              .withColumn("return_pct", F.when((price > 0) & (later["snapshot_date"] == F.col("_after")),
                                               (later["current_price"] / price - 1) * 100)))
    long = stored.unpivot(["symbol", "snapshot_date", "return_pct"], list(figures), "figure", "value").filter(F.col("value").isNotNull())
    ranked = with_smaller(long, "value", "symbol", ["figure", "snapshot_date"])
    fifth = (F.lit(1) + F.floor(F.lit(5) * F.col("smaller") / F.col("number"))).cast("int").alias("fifth")
    return ranked.groupBy("figure", "snapshot_date", fifth).agg(
        F.count(F.lit(1)).alias("tickers"), F.count("return_pct").alias("returns"), F.avg("return_pct").alias("mean_return_pct"))


def industry_index(bars: DataFrame, history: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Daily index of every industry: the product of its members' mean returns, from 100.

    A day's members are the tickers of the latest snapshot before it, each in
    the industry that the snapshot's last run gave it, so later snapshots change
    no earlier day. ``dates`` are all snapshot dates of ``history``. Bars without a close above 0 are passed over.
    """
    close = F.col("close")
    previous = F.lag("close").over(Window.partitionBy("symbol").orderBy("trade_date"))
    returns = (bars.select("symbol", "trade_date", finite_or_null("close").alias("close")).filter(close > 0)
               .withColumn("_return", close / previous - 1).filter(F.col("_return").isNotNull())
               .withColumn("snapshot_date", date_before(F.col("trade_date"), dates)))
    ticker = F.col("YahooSymbolClean").alias("symbol")
    members = (history.filter(F.col("YahooSymbolClean").isNotNull())
               .groupBy(ticker, "snapshot_date", "run_ts").agg(F.min("main_industry").alias("industry"))
               .groupBy("symbol", "snapshot_date").agg(F.max_by("industry", "run_ts").alias("industry"))
               .filter(F.col("industry").isNotNull()))
    days = returns.join(members, ["symbol", "snapshot_date"]).groupBy("industry", "trade_date").agg(
        F.count(F.lit(1)).alias("members"), F.avg("_return").alias("day_return"))
    so_far = Window.partitionBy("industry").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("level", F.lit(100.0) * F.product(F.col("day_return") + 1).over(so_far))


def peer_comparison(universe: DataFrame, profiles: DataFrame, figures=PEER_FIGURES) -> DataFrame:
    """Every company's figures beside those of its industry: number of peers, exact median and the share of lower values.

    Peers are the companies of the same industry that have the figure, the company itself included.
    """
    groups = ["industry", "figure"]
    long = (universe.select("symbol", "industry").filter(F.col("industry").isNotNull()).join(profiles.select("symbol", *figures), "symbol")
            .unpivot(["symbol", "industry"], list(figures), "figure", "value").filter(F.col("value").isNotNull()))
    ranked = with_smaller(long, "value", "symbol", groups)
    twice = F.col("position") * 2 - F.col("number")
    medians = ranked.filter(twice.between(0, 2)).filter((F.col("number") % 2 == 0) | (twice == 1)).groupBy(*groups).agg(
        F.avg("value").alias("peer_median"))
    return ranked.join(medians, groups).select(
        "symbol", "industry", "figure", "value", F.col("number").alias("peers"), "peer_median",
        (F.col("smaller") / F.col("number")).alias("lower_share"))
