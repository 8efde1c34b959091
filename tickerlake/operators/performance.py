"""Equal-dollar portfolio performance against benchmarks.

Each figure is one aggregate per ticker over a date-pruned scan of the bars;
totals and ranks come from that small per-ticker result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.dates import as_date, calendar_period_start
from tickerlake.operators.bars import scan_bars
from tickerlake.operators.ranking import with_positions

POSITION_COLUMNS = ["symbol", "start_price", "end_price", "shares", "start_value", "end_value",
                    "return_pct", "profit"]


def period_closes(bars: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per ticker, first and last non-null close with ``start <= trade_date < end``, and their count."""
    d = F.col("trade_date")
    priced = bars.filter((d >= F.lit(as_date(start))) & (d < F.lit(as_date(end))) & F.col("close").isNotNull())
    return priced.groupBy("symbol").agg(F.min_by("close", d).alias("start_price"),
                                        F.max_by("close", d).alias("end_price"),
                                        F.count(F.lit(1)).alias("closes"))


def period_range(as_of: dt.date, period: str) -> tuple[dt.date, dt.date]:
    """[start, end) of a performance period ending at ``as_of`` (excluded)."""
    as_of = as_date(as_of)
    return calendar_period_start(period, as_of), as_of


def position_returns(bars: DataFrame, symbols: DataFrame, as_of: dt.date, period: str = "6M",
                     investment: float = 100.0) -> DataFrame:
    """Buy ``investment`` at the first close of the period and value it at the last.

    Tickers without a close in range, or with a first close <= 0, get no row;
    one close gives a 0% return. The return is NULL when ``investment <= 0``.
    """
    start, end = period_range(as_of, period)
    chosen = bars.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    closes = period_closes(chosen, start, end).filter(F.col("start_price") > 0)
    inv = F.lit(float(investment))
    shares = inv / F.col("start_price")
    end_value = shares * F.col("end_price")
    return closes.select(
        "symbol", "start_price", "end_price", shares.alias("shares"), inv.alias("start_value"),
        end_value.alias("end_value"),
        F.when(inv > 0, (end_value - inv) / inv * F.lit(100.0)).alias("return_pct"),
        (end_value - inv).alias("profit"))


def portfolio_totals(positions: DataFrame) -> DataFrame:
    """Start value, end value, profit and return as a fraction; no positions give zeros and a NULL return."""
    sums = positions.agg(F.coalesce(F.sum("start_value"), F.lit(0.0)).alias("total_start"),
                         F.coalesce(F.sum("end_value"), F.lit(0.0)).alias("total_end"))
    profit = F.col("total_end") - F.col("total_start")
    return sums.select("total_start", "total_end",
                       F.when(F.col("total_start") > 0, profit / F.col("total_start")).alias("total_return"),
                       profit.alias("profit"))


def benchmark_returns(bars: DataFrame, benchmarks: list[str], as_of: dt.date, period: str = "6M",
                      investment: float = 100.0) -> DataFrame:
    """First-to-last close return of each benchmark; needs two closes and a first close > 0."""
    start, end = period_range(as_of, period)
    listed = bars.filter(F.col("symbol").isin(list(dict.fromkeys(benchmarks))))
    closes = period_closes(listed, start, end).filter((F.col("closes") >= 2) & (F.col("start_price") > 0))
    ret = (F.col("end_price") - F.col("start_price")) / F.col("start_price")
    inv = F.lit(float(investment))
    return closes.select("symbol", ret.alias("total_return"), (inv * (F.lit(1.0) + ret)).alias("end_value"),
                         (inv * (F.lit(1.0) + ret) - inv).alias("profit"))


def portfolio_value_history(bars: DataFrame, symbols: DataFrame, as_of: dt.date, period: str = "6M",
                            investment: float = 100.0) -> DataFrame:
    """Value of the equal-dollar portfolio on every day of the period on which one of its positions trades.

    A position is worth its shares times its last close so far, and its start
    value before its first one. Each close therefore moves the total by its
    change since the position's previous close, and the totals are the running
    sum of these changes per day: markets closed on a day keep their prices
    without a row for every position and day.
    """
    start, end = period_range(as_of, period)
    by_date = Window.partitionBy("symbol").orderBy("trade_date")
    closes = (scan_bars(bars, symbols, start, end).filter(F.col("close").isNotNull())
              .withColumn("_first", F.first("close").over(by_date)).withColumn("_previous", F.lag("close").over(by_date))
              .filter(F.col("_first") > 0))
    inv = F.lit(float(investment))
    change = inv / F.col("_first") * (F.col("close") - F.coalesce("_previous", "close"))
    days = closes.groupBy("trade_date").agg(
        F.sum(change).alias("_change"), F.count_if(F.col("_previous").isNull()).alias("_begun"), F.count(F.lit(1)).alias("priced"))
    # One row per trading day of the period reaches these windows.
    so_far = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total_start = inv * F.sum("_begun").over(Window.partitionBy())
    valued = (days.withColumn("_start", total_start).withColumn("total_value", F.col("_start") + F.sum("_change").over(so_far))
              .withColumn("_peak", F.max("total_value").over(so_far)))
    total = F.col("total_value")
    return valued.select("trade_date", "total_value", F.when(inv > 0, total / F.col("_start")).alias("growth"),
                         F.when(inv > 0, total / F.col("_peak")).alias("of_peak"), "priced")


def benchmark_beta(bars: DataFrame, benchmark: str, as_of: dt.date, period: str = "5Y") -> DataFrame:
    """Beta and correlation of every ticker's returns with the benchmark's.

    Returns run between successive dates on which both have a close above zero,
    so a ticker that trades on other days is compared over equal spans. The
    benchmark's closes are one row per trading day and travel to the bars.
    """
    start, end = period_range(as_of, period)
    closes = scan_bars(bars, None, start, end, ["close"]).filter(F.col("close") > 0)
    market = closes.filter(F.col("symbol") == benchmark).select("trade_date", F.col("close").alias("_market"))
    by_date = Window.partitionBy("symbol").orderBy("trade_date")
    moves = closes.join(F.broadcast(market), "trade_date").select(
        "symbol", (F.col("close") / F.lag("close").over(by_date) - 1).alias("_own"),
        (F.col("_market") / F.lag("_market").over(by_date) - 1).alias("_market"))
    own, other = F.col("_own"), F.col("_market")
    figures = moves.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("_dates"), F.count(own).alias("returns"), F.covar_pop(own, other).alias("_covariance"),
        F.var_pop(other).alias("_variance"), (F.stddev_pop(own) * F.stddev_pop(other)).alias("_spread"),
        (F.min(own) < F.max(own)).alias("_moves"), (F.min(other) < F.max(other)).alias("_market_moves"))
    return figures.filter(F.col("_dates") >= 2).select(
        "symbol", "returns", F.when(F.col("_market_moves"), F.try_divide("_covariance", "_variance")).alias("beta"),
        F.when(F.col("_market_moves") & F.col("_moves"), F.try_divide("_covariance", "_spread")).alias("correlation"))


def rank_by_return(positions: DataFrame) -> DataFrame:
    """Positions numbered from 0 by falling return (missing last), ties by symbol."""
    ranked = with_positions(positions, [F.col("return_pct").desc_nulls_last(), F.col("symbol").asc()], name="rank")
    return ranked.withColumn("rank", (F.col("rank") - 1).cast("int"))


def relative_returns(positions: DataFrame, benchmarks: DataFrame, names: list[str]) -> DataFrame:
    """Each position's return minus each benchmark's, in percentage points.

    Every position row is tagged with the (short, fixed) list of benchmark
    names and joined to the benchmark returns by name.
    """
    tagged = positions.withColumn("benchmark", F.explode(F.array(*[F.lit(n) for n in dict.fromkeys(names)])))
    bench = benchmarks.select(F.col("symbol").alias("benchmark"),
                              (F.col("total_return") * F.lit(100.0)).alias("benchmark_pct"))
    joined = tagged.join(F.broadcast(bench), "benchmark")
    excess = F.col("return_pct") - F.col("benchmark_pct")
    return joined.select("symbol", "benchmark", "return_pct", "benchmark_pct", excess.alias("excess_pct"),
                         (excess > 0).alias("beats"))


def industry_performance(positions: DataFrame, universe: DataFrame) -> DataFrame:
    """Equal-dollar result per industry (NULL industry is a group) and its best symbol."""
    joined = positions.join(universe.select("symbol", "industry"), "symbol", "left")
    best = F.min_by("symbol", F.struct(F.col("return_pct").isNull(), -F.col("return_pct"), F.col("symbol")))
    agg = joined.groupBy("industry").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum("start_value").alias("total_start"),
        F.sum("end_value").alias("total_end"),
        best.alias("best_symbol"))
    ret = F.when(F.col("total_start") > 0, (F.col("total_end") - F.col("total_start")) / F.col("total_start"))
    return agg.select("industry", "positions", "total_start", "total_end", ret.alias("total_return"), "best_symbol")
