"""The performance job: equal-dollar positions, portfolio totals and benchmark returns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickerlake import config
from tickerlake.functions.text import symbol_list
from tickerlake.operators import performance as PF
from tickerlake.operators import universe as U
from tickerlake.plans.common import DEFAULT_AS_OF, DEFAULT_BENCHMARKS, bars
from tickerlake.plans.screen import universe
from tickerlake.sources.store import materialize, write_table


def _period_bars(spark: SparkSession, root: str, as_of: dt.date, period: str,
                 daily: DataFrame | None = None) -> DataFrame:
    start, end = PF.period_range(as_of, period)
    return bars(spark, root, start=start, end=end, daily=daily)


def position_returns(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, period: str = "6M",
                     investment: float = 100.0, country: str | None = None, industry: str | None = None,
                     exchange: str | None = None, symbols=(), daily: DataFrame | None = None) -> DataFrame:
    """Equal-dollar buy-and-hold result per universe ticker over the period.

    ``daily`` is a stored bars table; without it the feed is ingested.
    """
    chosen = U.filter_universe(universe(spark, root), country, industry, exchange, symbols)
    return PF.position_returns(_period_bars(spark, root, as_of, period, daily), chosen, as_of, period, investment)


def portfolio_totals(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, period: str = "6M",
                     investment: float = 100.0, **filters) -> DataFrame:
    """Totals of the equal-dollar portfolio."""
    return PF.portfolio_totals(position_returns(spark, root, as_of, period, investment, **filters))


def benchmark_returns(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, period: str = "6M",
                      investment: float = 100.0, benchmarks: str = DEFAULT_BENCHMARKS,
                      daily: DataFrame | None = None) -> DataFrame:
    """Return of each listed benchmark over the period."""
    return PF.benchmark_returns(_period_bars(spark, root, as_of, period, daily), symbol_list(benchmarks),
                                as_of, period, investment)


def performance_report(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, period: str = "6M",
                       investment: float = 100.0, benchmarks: str = DEFAULT_BENCHMARKS,
                       out: str | None = None, daily: DataFrame | None = None, **filters) -> DataFrame:
    """Ranked positions; the totals row and benchmark rows are written beside them as side outputs."""
    out = out or config.table_dir(spark, root, "performance")
    # One row per universe ticker, read by the totals and twice by the ranking:
    # checkpointed so the bars are aggregated once.
    positions = materialize(position_returns(spark, root, as_of, period, investment, daily=daily, **filters))
    write_table(PF.portfolio_totals(positions), f"{out}/totals")
    write_table(benchmark_returns(spark, root, as_of, period, investment, benchmarks, daily), f"{out}/benchmarks")
    return PF.rank_by_return(positions).select(*PF.POSITION_COLUMNS, "rank")


def benchmark_relative_returns(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                               period: str = "6M", investment: float = 100.0,
                               benchmarks: str = DEFAULT_BENCHMARKS, **filters) -> DataFrame:
    """Each position's return minus each benchmark's, in percentage points."""
    positions = position_returns(spark, root, as_of, period, investment, **filters)
    bench = benchmark_returns(spark, root, as_of, period, investment, benchmarks)
    return PF.relative_returns(positions, bench, symbol_list(benchmarks))


def industry_performance(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, period: str = "6M",
                         investment: float = 100.0) -> DataFrame:
    """Equal-dollar result per universe industry."""
    uni = universe(spark, root)
    positions = PF.position_returns(_period_bars(spark, root, as_of, period), uni, as_of, period, investment)
    return PF.industry_performance(positions, uni)


def portfolio_value_history(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, period: str = "6M",
                            investment: float = 100.0, country: str | None = None, industry: str | None = None,
                            exchange: str | None = None, symbols=(), daily: DataFrame | None = None) -> DataFrame:
    """Day-by-day value of the equal-dollar portfolio, its growth and its distance from the highest value so far."""
    chosen = U.filter_universe(universe(spark, root), country, industry, exchange, symbols)
    return PF.portfolio_value_history(_period_bars(spark, root, as_of, period, daily), chosen, as_of, period, investment)


def benchmark_beta(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, period: str = "5Y",
                   benchmark: str = "QZWLD", daily: DataFrame | None = None) -> DataFrame:
    """How strongly every ticker's returns follow the benchmark's over the period."""
    return PF.benchmark_beta(_period_bars(spark, root, as_of, period, daily), benchmark, as_of, period)
