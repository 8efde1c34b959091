"""Company profiles: latest pull per ticker, snapshot attributes, recommendation changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.dates import as_date, utc_instant
from tickerlake.functions.numeric import finite_or_null, parse_decimal
from tickerlake.functions.text import empty_to_null


def latest_profiles(pulls: DataFrame, as_of: dt.datetime | None = None, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """The latest pull per ticker (fetched at or before ``as_of`` when given), values unchanged.

    The greatest ``fetched_at`` wins; pulls sharing it are ordered by their
    other fields, so the choice is deterministic and exact repeats change nothing.
    Wider ``keys``, such as a valuation date next to the symbol, keep one pull for each.
    """
    if as_of is not None:
        pulls = pulls.filter(F.col("fetched_at") <= F.lit(utc_instant(as_of)))
    others = [c for c in pulls.columns if c not in (*keys, "fetched_at")]
    latest = F.max(F.struct("fetched_at", *others)).alias("_p")
    return pulls.groupBy(*keys).agg(latest).select(*keys, "_p.*").select(*pulls.columns)


def end_of_day(as_of: dt.date) -> dt.datetime:
    """Last microsecond of ``as_of`` in UTC."""
    d = as_date(as_of)
    return utc_instant(d + dt.timedelta(days=1)) - dt.timedelta(microseconds=1)


def snapshot_profile(pulls: DataFrame, as_of: dt.date, keep_bad_numbers: bool = False) -> DataFrame:
    """Clean company attributes from each ticker's latest pull up to the end of ``as_of``.

    Name: long name, else short name, else 'N/A'; currency 'USD' when missing;
    the P/E ratio parsed only from plain decimal text; beta without NaN or
    infinities. With ``keep_bad_numbers`` NaN and infinite numbers are left for
    a later cleaning step to count and remove.
    """
    p = latest_profiles(pulls, end_of_day(as_of))

    def number(c):
        c = F.col(c) if isinstance(c, str) else c
        return c if keep_bad_numbers else finite_or_null(c)

    return p.select(
        "symbol",
        F.coalesce("longName", "shortName", F.lit("N/A")).alias("company_name"),
        F.col("marketCap").alias("market_cap"),
        "sector", "industry", "country",
        F.coalesce("currency", F.lit("USD")).alias("currency"),
        "exchange",
        number("fiftyTwoWeekHigh").alias("fifty_two_week_high"),
        number("fiftyTwoWeekLow").alias("fifty_two_week_low"),
        number(parse_decimal("trailingPE")).alias("pe_ratio"),
        number("dividendYield").alias("dividend_yield"),
        number("beta").alias("beta"),
    )


def recommendation_changes(pulls: DataFrame) -> DataFrame:
    """Pulls whose analyst key differs from the ticker's previous pull (empty text counts as missing).

    Repeated pulls are collapsed to distinct (symbol, fetched_at, key) before
    the window: a repeat that differs only in other fields can never be a
    change, and only three columns are shuffled instead of the whole profile.
    """
    w = Window.partitionBy("symbol").orderBy("fetched_at")
    keyed = (pulls.select("symbol", "fetched_at", empty_to_null("recommendationKey").alias("new_key"))
             .distinct()
             .withColumn("previous_key", F.lag("new_key").over(w))
             .withColumn("_has_prev", F.lag(F.lit(True)).over(w)))
    return (keyed.filter(F.col("_has_prev") & ~F.col("new_key").eqNullSafe(F.col("previous_key")))
            .select("symbol", "fetched_at", "previous_key", "new_key"))
