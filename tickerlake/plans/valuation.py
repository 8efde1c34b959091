"""The valuation job: free cash flow, DCF value, margin of safety and their variants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import config
from tickerlake.functions.dates import add_months, as_date, month_ends_between, utc_date
from tickerlake.operators import valuation as V
from tickerlake.operators.bars import bars_up_to, first_date_from, last_bar, last_bars
from tickerlake.operators.metrics import latest_quote
from tickerlake.operators.profiles import latest_profiles
from tickerlake.plans.common import DEFAULT_AS_OF, bars
from tickerlake.sources import tables
from tickerlake.sources.store import write_table

# Grid of the sensitivity table: growth 0% to 6% and discount 6% to 14%, in steps of one point.
SENSITIVITY_GROWTHS = [round(0.01 * i, 2) for i in range(0, 7)]
SENSITIVITY_DISCOUNTS = [round(0.01 * i, 2) for i in range(6, 15)]


def cashflow_statements(spark: SparkSession, root: str) -> DataFrame:
    """One amount per ticker, period end and line item."""
    return V.cashflow_statements(tables.read_cashflow_lines(spark, root))


def free_cash_flow(spark: SparkSession, root: str) -> DataFrame:
    """Reported or derived free cash flow per ticker and period."""
    return V.free_cash_flow(cashflow_statements(spark, root))


def base_cash_flow(spark: SparkSession, root: str) -> DataFrame:
    """Starting cash flow, share count and usability per ticker."""
    profiles = latest_profiles(tables.read_profile_pulls(spark, root))
    return V.base_cash_flow(free_cash_flow(spark, root), profiles)


def dcf_valuation(spark: SparkSession, root: str, growth: float = 0.03, years: int = 10, discount: float = 0.10,
                  terminal_growth: float = 0.02) -> DataFrame:
    """Intrinsic value of every usable company."""
    return V.dcf_valuation(base_cash_flow(spark, root), growth, years, discount, terminal_growth)


def _quotes(spark: SparkSession, root: str, as_of: dt.date, daily: DataFrame | None = None) -> DataFrame:
    as_of = as_date(as_of)
    if daily is not None:
        return latest_quote(bars(spark, root, end=as_of, daily=daily), as_of)
    return latest_quote(last_bars(tables.read_bar_feed(spark, root), as_of), as_of)


def margin_of_safety(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, threshold: float = 0.30,
                     growth: float = 0.03, years: int = 10, discount: float = 0.10,
                     terminal_growth: float = 0.02) -> DataFrame:
    """Value per share against price, with a verdict."""
    values = dcf_valuation(spark, root, growth, years, discount, terminal_growth)
    return (V.margin_of_safety(values, _quotes(spark, root, as_of), threshold)
            .select("symbol", "value_per_share", "price", "margin", "verdict"))


def valuation_screen(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, threshold: float = 0.30,
                     growth: float = 0.03, years: int = 10, discount: float = 0.10,
                     terminal_growth: float = 0.02, out: str | None = None,
                     daily: DataFrame | None = None) -> DataFrame:
    """Value, price, margin and verdict for every ticker with cash-flow lines; writes the valuation table.

    ``daily`` is a stored bars table; without it prices come from the feed.
    """
    if int(years) < 1:
        raise ValueError(f"years must be at least 1, got {years}")
    out = out or config.table_dir(spark, root, "valuation")
    lines = tables.read_cashflow_lines(spark, root)
    tickers = lines.select("symbol").distinct()
    quotes = _quotes(spark, root, as_of, daily).select("symbol", F.col("current_price").alias("price"))
    known = (tickers.join(base_cash_flow(spark, root), "symbol", "left").join(quotes, "symbol", "left")
             .withColumn("usable", F.coalesce("usable", F.lit(False))))
    table = V.with_verdict(V.with_intrinsic_value(known, growth, years, discount, terminal_growth), threshold).select(
        "symbol", "base_fcf", "pv_fcf", "terminal_value", "intrinsic_value", "value_per_share", "price", "margin", "verdict")
    write_table(table, out)
    return spark.read.parquet(out)


def dcf_sensitivity(spark: SparkSession, root: str, years: int = 10, terminal_growth: float = 0.02) -> DataFrame:
    """Value per share of every usable company over the growth and discount grid."""
    return V.dcf_sensitivity(base_cash_flow(spark, root), SENSITIVITY_GROWTHS, SENSITIVITY_DISCOUNTS,
                             years, terminal_growth)


def implied_discount_rate(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, growth: float = 0.03,
                          years: int = 10, terminal_growth: float = 0.02) -> DataFrame:
    """Discount rate at which each company's value per share equals its price."""
    return V.implied_discount_rate(base_cash_flow(spark, root), _quotes(spark, root, as_of), growth, years,
                                   terminal_growth)


def _known_on(df: DataFrame, since: Column, dates: list[dt.date]) -> DataFrame:
    """A copy of every row for each of ``dates`` on or after the date ``since`` when it became known."""
    later = F.filter(F.array(*[F.lit(d) for d in dates]), lambda d: d >= since)
    return df.withColumn("valued_on", F.explode(later))


def valuation_backtest(spark: SparkSession, root: str, horizon: int = 6, threshold: float = 0.30,
                       first: dt.date = dt.date(2023, 1, 1), last: dt.date = dt.date(2024, 6, 30), growth: float = 0.03,
                       years: int = 10, discount: float = 0.10, terminal_growth: float = 0.02) -> DataFrame:
    """Verdicts of every month end with what was known then, and the mean return over the next ``horizon`` months.

    Cash flows count from the end of their period and profiles from the day of
    their pull. All dates are valued in one pass: annual statements and the last
    pull before each date are copied to the dates that know them, and every
    ticker carries its last bar before each date.
    """
    dates = month_ends_between(as_date(first), as_date(last))
    keys = ("valued_on", "symbol")
    items = (V.FREE_CASH_FLOW, V.OPERATING_CASH_FLOW, V.CAPITAL_EXPENDITURES)
    statements = cashflow_statements(spark, root).filter(F.col("line_item").isin(*items))
    flows = V.free_cash_flow(_known_on(statements, F.col("period_end"), dates), keys)
    pulled = tables.read_profile_pulls(spark, root).withColumn("_until", first_date_from(utc_date("fetched_at"), dates))
    newest = latest_profiles(pulled.filter(F.col("_until").isNotNull()), keys=("symbol", "_until"))
    profiles = latest_profiles(_known_on(newest, F.col("_until"), dates).drop("_until"), keys=keys)
    base = V.base_cash_flow(flows, profiles, keys=keys).filter("usable")
    values = V.with_intrinsic_value(base, growth, years, discount, terminal_growth)
    priced = values.join(bars_up_to(tables.read_bar_feed(spark, root), [x for d in dates for x in (d, add_months(d, horizon))]), "symbol")
    then, later = (last_bar(F.col("bars"), on) for on in (F.col("valued_on"), F.add_months("valued_on", horizon)))
    judged = V.with_verdict(priced.withColumns({"price": then["close"], "_later": later}), threshold).filter(F.col("verdict").isNotNull())
    change = F.when((F.col("price") > 0) & (F.col("_later.trade_date") > F.col("valued_on")),
                    (F.col("_later.close") - F.col("price")) / F.col("price") * F.lit(100.0))
    return (judged.withColumn("_return", change).groupBy("valued_on", "verdict")
            .agg(F.count(F.lit(1)).alias("companies"), F.count("_return").alias("returns"), F.avg("_return").alias("mean_return_pct")))
