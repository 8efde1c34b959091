"""Company master: ticker key, requested tickers, duplicates and curation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.text import blank_to_null, trim_ws
from tickerlake.schemas import TICKER_COLUMNS


def ticker_column(companies: DataFrame) -> str:
    """The first of YahooSymbolClean, symbol, ticker, Ticker present in the master."""
    for name in TICKER_COLUMNS:
        if name in companies.columns:
            return name
    raise ValueError(f"company master has none of the ticker columns {', '.join(TICKER_COLUMNS)}")


def with_ticker_key(companies: DataFrame) -> DataFrame:
    """Add ``_key``: the fetch ticker, taken as is (untrimmed) from the first ticker column present."""
    return companies.withColumn("_key", F.col(ticker_column(companies)))


def distinct_tickers(companies: DataFrame) -> DataFrame:
    """Distinct non-null tickers to fetch; empty and blank text are kept as values."""
    key = F.col(ticker_column(companies))
    return companies.select(key.alias("ticker")).filter(F.col("ticker").isNotNull()).distinct()


def master_duplicates(companies: DataFrame) -> DataFrame:
    """Tickers (trimmed, empty as missing) on two or more master rows, with the number of distinct names."""
    ticker = blank_to_null("YahooSymbolClean").alias("ticker")
    return (companies.select(ticker, trim_ws("companyName").alias("_name"))
            .filter(F.col("ticker").isNotNull())
            .groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_name").alias("names"))
            .filter(F.col("rows") >= 2))


def curate_master(companies: DataFrame) -> DataFrame:
    """A clean master: one row per normalised ticker with standard text fields.

    ``companies`` must carry ``row_no`` (file order). The ticker is the trimmed
    market-data ticker, else the trimmed plain symbol; rows without one are
    dropped, and a repeated ticker keeps its first row in file order. Names,
    countries and labels are trimmed (empty becomes NULL); the country is put
    in title case, a code of up to three letters in capitals; the industry label is ``main_industry``, else the snake_case
    ``industry`` spelled as words; the exchange suffix of the ticker is split
    out at its last dot; headquarters are the ticker's first valid latitude/longitude pair.
    """
    cols = set(companies.columns)

    def opt(name: str):
        return F.col(name) if name in cols else F.lit(None).cast("string")

    ticker = F.coalesce(blank_to_null(opt("YahooSymbolClean")), blank_to_null(opt("symbol")))
    suffix = F.when(ticker.contains("."), F.substring_index(ticker, ".", -1))
    label = F.coalesce(blank_to_null(opt("main_industry")),
                       F.initcap(F.regexp_replace(blank_to_null(opt("industry")), "_", " ")))
    country = blank_to_null(opt("country"))
    lat, lon = F.col("HQ_Lat"), F.col("HQ_Lon")
    valid_hq = lat.between(-90, 90) & lon.between(-180, 180)
    curated = companies.select(
        "row_no",
        ticker.alias("ticker"),
        F.regexp_replace(ticker, r"\.[^.]*$", "").alias("base_symbol"),
        suffix.alias("exchange_suffix"),
        blank_to_null(opt("companyName")).alias("company_name"),
        blank_to_null(opt("exchange_code")).alias("exchange"),
        F.when(F.length(country) <= 3, F.upper(country)).otherwise(F.initcap(country)).alias("country"),
        blank_to_null(opt("industry")).alias("industry"),
        label.alias("main_industry"),
        blank_to_null(opt("sub_industry")).alias("sub_industry"),
        F.when(valid_hq, F.struct(lat.alias("hq_lat"), lon.alias("hq_lon"))).alias("hq"),
    ).filter(F.col("ticker").isNotNull())
    # First row of each ticker in file order, as an aggregate that combines
    # map-side, so a ticker repeated on many rows never gathers them in one task.
    rest = [c for c in curated.columns if c not in ("ticker", "hq")]
    first = F.min_by(F.struct(*rest), F.col("row_no"))
    located = F.min_by("hq", F.when(F.col("hq").isNotNull(), F.col("row_no")))
    return curated.groupBy("ticker").agg(first.alias("_first"), located.alias("_hq")).select("_first.row_no", "ticker", *[
        F.col(f"_first.{c}") for c in rest if c != "row_no"], "_hq.hq_lat", "_hq.hq_lon")


def resolve_tickers(companies: DataFrame, symbols: DataFrame) -> DataFrame:
    """Every master row with ``feed_symbol``, the feed symbol it means, and ``method``, the rule that found it.

    'exact': the ticker is a feed symbol as it stands; 'trimmed': it is one
    without the white space around it. A row without ticker goes by its plain
    symbol, compared with feed symbols less their exchange suffix: 'base' when
    one fits and 'ambiguous' when several do. Everything else is 'none'.
    ``symbols`` holds the distinct feed symbols, so no join adds rows.
    """
    ticker, plain = F.col("YahooSymbolClean"), blank_to_null("symbol")
    trimmed = blank_to_null("YahooSymbolClean")
    base = F.regexp_replace("symbol", r"\.[^.]*\z", "")
    listings = symbols.groupBy(base.alias("_base")).agg(F.count(F.lit(1)).alias("_listings"), F.min("symbol").alias("_only"))
    found = (companies.withColumns({"_trimmed": trimmed, "_plain": F.when(trimmed.isNull(), plain)})
             .join(symbols.select(F.col("symbol").alias("_exact")), ticker == F.col("_exact"), "left")
             .join(symbols.select(F.col("symbol").alias("_match")), F.col("_trimmed") == F.col("_match"), "left")
             .join(listings, F.col("_plain") == F.col("_base"), "left"))
    blank = F.col("_trimmed").isNull()
    method = (F.when(F.col("_exact").isNotNull(), "exact").when(F.col("_match").isNotNull(), "trimmed")
              .when(blank & (F.col("_listings") == 1), "base").when(blank & (F.col("_listings") > 1), "ambiguous").otherwise("none"))
    match = (F.when(F.col("method") == "exact", F.col("_exact")).when(F.col("method") == "trimmed", F.col("_match"))
             .when(F.col("method") == "base", F.col("_only")))
    return found.withColumn("method", method).withColumn("feed_symbol", match).select(*companies.columns, "feed_symbol", "method")
