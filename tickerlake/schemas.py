"""Declared schemas of the input tables and the column lists of the outputs."""

from __future__ import annotations

from pyspark.sql import types as T

BAR_FEED = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_ts", T.TimestampType()),
    T.StructField("exchange_tz", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

PROFILE_PULLS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("longName", T.StringType()),
    T.StructField("shortName", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("marketCap", T.LongType()),
    T.StructField("sharesOutstanding", T.LongType()),
    T.StructField("fiftyTwoWeekHigh", T.DoubleType()),
    T.StructField("fiftyTwoWeekLow", T.DoubleType()),
    T.StructField("trailingPE", T.StringType()),
    T.StructField("dividendYield", T.DoubleType()),
    T.StructField("beta", T.DoubleType()),
    T.StructField("recommendationKey", T.StringType()),
])

CASHFLOW_LINES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("period_end", T.DateType()),
    T.StructField("line_item", T.StringType()),
    T.StructField("amount", T.DoubleType()),
])

# Clean daily bars, key (symbol, trade_date).
BAR_COLUMNS = ["symbol", "trade_date", "open", "high", "low", "close", "volume"]
SUMMARY_COLUMNS = ["symbol", "month", "bars", "first_date", "last_date", "first_open", "first_close", "last_close", "high", "low",
                   "volume", "closes", "mean_close", "close_deviation"]
PRICE_FIELDS = ["open", "high", "low", "close", "volume"]

# Candidate ticker columns of a company master, in order of preference.
TICKER_COLUMNS = ("YahooSymbolClean", "symbol", "ticker", "Ticker")

# Six figures computed for each trailing period.
PERIOD_FIGURES = ("pct_change", "high", "low", "avg", "volume", "volatility")

MONTH_COLUMNS = [
    "monthly_open", "monthly_close", "monthly_high", "monthly_low", "monthly_volume",
    "monthly_pct_change", "monthly_avg_price", "monthly_volatility", "trading_days_in_month",
]

PROFILE_METRIC_COLUMNS = [
    "market_cap", "sector", "industry", "country", "currency", "exchange",
    "fifty_two_week_high", "fifty_two_week_low", "pe_ratio", "dividend_yield", "beta",
]


def period_columns(periods=("3mo", "6mo", "ytd", "1yr", "5yr")) -> list[str]:
    return [f"{fig}_{p}" for p in periods for fig in PERIOD_FIGURES]


# The 57 fields a capture records per ticker, in the stored order.
METRIC_COLUMNS = (
    ["ticker", "company_name", "current_price", "current_volume"]
    + MONTH_COLUMNS
    + period_columns()
    + PROFILE_METRIC_COLUMNS
    + ["snapshot_date", "data_start_date", "data_end_date"]
)

# The 47 numeric metric columns (17 plus six figures for five periods).
NUMERIC_METRICS = (
    ["current_price", "current_volume"]
    + MONTH_COLUMNS
    + period_columns()
    + ["market_cap", "fifty_two_week_high", "fifty_two_week_low", "pe_ratio", "dividend_yield", "beta"]
)

# Whole-number metrics (stored as bigint); the other numeric metrics are double.
LONG_METRICS = frozenset(
    ["current_volume", "monthly_volume", "trading_days_in_month", "market_cap"]
    + [f"volume_{p}" for p in ("3mo", "6mo", "ytd", "1yr", "5yr")]
)

# Universe columns used by the screen and the performance job.
RETURN_COLUMNS = ["monthly_pct_change", "pct_change_3mo", "pct_change_6mo",
                  "pct_change_ytd", "pct_change_1yr", "pct_change_5yr"]
UNIVERSE_COLUMNS = ["symbol", "company_name", "exchange", "country", "industry"] + RETURN_COLUMNS
