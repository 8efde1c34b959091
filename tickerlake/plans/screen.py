"""The screening job: universe, indicators, recommendations and notional positions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import config
from tickerlake.functions.dates import add_months, as_date
from tickerlake.operators import comparison as C
from tickerlake.operators import indicators as I
from tickerlake.operators import screen as SC
from tickerlake.operators import universe as U
from tickerlake.operators.bars import bars_by_feed, bars_with_fallback, scan_bars
from tickerlake.operators.profiles import end_of_day, latest_profiles, snapshot_profile
from tickerlake.plans.common import DEFAULT_AS_OF, bars
from tickerlake.sources import tables
from tickerlake.sources.store import materialize
from tickerlake.sources.exports import export_csv, export_json, read_csv_export, read_json_export


def universe(spark: SparkSession, root: str) -> DataFrame:
    """The analysis universe from the latest stored snapshot."""
    archive = tables.with_file_position(tables.read_snapshot_archive(spark, root))
    return U.company_universe(U.latest_capture(archive))


def company_universe(spark: SparkSession, root: str) -> DataFrame:
    """One clean row per symbol of the latest stored snapshot."""
    return universe(spark, root)


def filter_universe(spark: SparkSession, root: str, country: str | None = None, industry: str | None = None,
                    exchange: str | None = None, symbols=()) -> DataFrame:
    """Universe symbols matching the optional filters."""
    return U.filter_universe(universe(spark, root), country, industry, exchange, symbols)


def facet_values(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct filter values of the universe."""
    return U.facet_values(universe(spark, root))


def peer_comparison(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every company's price-earnings ratio, dividend yield and beta beside those of its industry."""
    return C.peer_comparison(universe(spark, root), snapshot_profile(tables.read_profile_pulls(spark, root), as_of))


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """SMA20 and SMA50 for every complete bar of every ticker."""
    return I.moving_averages(bars(spark, root))


def rsi_series(spark: SparkSession, root: str, period: int = 14) -> DataFrame:
    """RSI for every complete bar of every ticker."""
    return I.rsi_series(bars(spark, root), period)


def sma_crossover_events(spark: SparkSession, root: str) -> DataFrame:
    """Bars where SMA20 crosses SMA50."""
    return I.sma_crossover_events(bars(spark, root))


def _window_bars(spark: SparkSession, root: str, as_of: dt.date, months: int) -> DataFrame:
    as_of = as_date(as_of)
    return bars(spark, root, start=add_months(as_of, -months), end=as_of)


def latest_indicators(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Each ticker's last close with SMA20, SMA50 and RSI over the trailing months."""
    return I.latest_indicators(_window_bars(spark, root, as_of, months), as_of, months)


def _profiles_at(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    return latest_profiles(tables.read_profile_pulls(spark, root), end_of_day(as_of))


def recommendations(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Analyst label when the profile has one, else the technical signal, per ticker."""
    ind = latest_indicators(spark, root, as_of, months)
    return I.recommendations(ind, _profiles_at(spark, root, as_of)).select("symbol", "recommendation", "source")


def stock_screen(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, months: int = 6,
                 country: str | None = None, industry: str | None = None, exchange: str | None = None,
                 symbols=(), by_feed: DataFrame | None = None) -> DataFrame:
    """The screening table of the filtered universe at ``as_of``.

    Bars come from panel downloads, with single-ticker downloads for tickers
    lacking a complete panel bar in the window; indicators use the window's
    complete bars; each position is a notional 100 and weights sum to 100.
    ``by_feed`` is a stored bars table that remembers both feeds; without it
    the feed is ingested.
    """
    as_of = as_date(as_of)
    chosen = U.filter_universe(universe(spark, root), country, industry, exchange, symbols)
    start = add_months(as_of, -months)
    if by_feed is None:
        by_feed = bars_by_feed(tables.read_bar_feed(spark, root), start, as_of)
    recent = scan_bars(by_feed, start=start, end=as_of + dt.timedelta(days=1))
    window = bars_with_fallback(recent).join(chosen.select("symbol"), "symbol", "left_semi")
    ind = I.latest_indicators(window, as_of, months)
    rec = I.recommendations(ind, _profiles_at(spark, root, as_of))
    rows = chosen.join(rec, "symbol")
    # The weights read the positions twice (their total, then each row); the
    # checkpoint (one row per screened symbol) keeps the screen from running twice.
    positions = materialize(SC.notional_positions(rows).withColumn("as_of", F.lit(as_of)))
    return SC.portfolio_weights(positions, "as_of").select(*SC.SCREEN_COLUMNS)


def screen_sort(spark: SparkSession, root: str, column: str = "position_value", ascending: bool = False,
                then_by=()) -> DataFrame:
    """The default screen sorted by any column, with ordinals."""
    return SC.screen_sort(stock_screen(spark, root), column, ascending, then_by)


def screen_top_positions(spark: SparkSession, root: str, n: int = 20, column: str = "position_value",
                         ascending: bool = False) -> DataFrame:
    """The first ``n`` screen rows by position value."""
    return SC.top_n(stock_screen(spark, root), n, column, ascending)


def screen_totals(spark: SparkSession, root: str) -> DataFrame:
    """Number of screened positions and their total value."""
    return SC.screen_totals(stock_screen(spark, root))


def signal_counts_by_industry(spark: SparkSession, root: str) -> DataFrame:
    """Screened stocks per industry and recommendation."""
    return SC.signal_counts_by_industry(stock_screen(spark, root))


_EXPORT_COLUMNS = ["symbol", "ordinal", "price", "recommendation", "weight_pct"]


def export_screen_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the sorted screen as a CSV folder and return it as read back."""
    out = out or config.table_dir(spark, root, "screen_csv")
    sorted_screen = screen_sort(spark, root)
    export_csv(sorted_screen.orderBy("ordinal"), out)
    return read_csv_export(spark, out, sorted_screen.schema).select(*_EXPORT_COLUMNS)


def export_screen_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the sorted screen as JSON lines (nulls kept) and return it as read back."""
    out = out or config.table_dir(spark, root, "screen_json")
    sorted_screen = screen_sort(spark, root)
    export_json(sorted_screen.orderBy("ordinal"), out)
    return read_json_export(spark, out, sorted_screen.schema).select(*_EXPORT_COLUMNS)
