"""The analysis universe: one clean row per symbol from the latest stored snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.text import blank_to_null
from tickerlake.operators.ranking import with_positions
from tickerlake.schemas import RETURN_COLUMNS, UNIVERSE_COLUMNS


def latest_capture(history: DataFrame) -> DataFrame:
    """Rows of the greatest snapshot date and, within it, of its latest run.

    The latest (date, run) pair is one row, so the semi join that keeps its
    rows broadcasts a table of proven size.
    """
    latest = history.agg(F.max(F.struct("snapshot_date", "run_ts")).alias("_m")).select("_m.*")
    return history.join(F.broadcast(latest), ["snapshot_date", "run_ts"], "left_semi")


def company_universe(snapshot: DataFrame) -> DataFrame:
    """One clean row per symbol from a snapshot whose ``row_no`` sorts its rows in file order.

    Symbol: the trimmed market-data ticker, else the trimmed plain symbol; a
    ticker made only of white space drops the row, as does a row without
    symbol. The first row of a symbol in file order wins. Name, exchange,
    country (plain, else ``_original``, else ``_current``) and industry (main,
    else plain) are trimmed with empty text as NULL; stored returns are copied.
    """
    cols = set(snapshot.columns)

    def opt(name: str, kind: str = "string"):
        return F.col(name) if name in cols else F.lit(None).cast(kind)

    clean = opt("YahooSymbolClean")
    fallback = blank_to_null(opt("symbol"))
    symbol = F.when(clean.isNull() | (clean == ""), fallback).otherwise(blank_to_null(clean))
    rows = snapshot.select(
        "row_no",
        symbol.alias("symbol"),
        blank_to_null(opt("companyName")).alias("company_name"),
        blank_to_null(opt("exchange_code")).alias("exchange"),
        F.coalesce(*[blank_to_null(opt(c)) for c in ("country", "country_original", "country_current")])
        .alias("country"),
        F.coalesce(blank_to_null(opt("main_industry")), blank_to_null(opt("industry"))).alias("industry"),
        *[opt(c, "double").cast("double").alias(c) for c in RETURN_COLUMNS],
    ).filter(F.col("symbol").isNotNull())
    first = F.min_by(F.struct(*[c for c in UNIVERSE_COLUMNS if c != "symbol"]), F.col("row_no"))
    return rows.groupBy("symbol").agg(first.alias("_u")).select("symbol", "_u.*")


def filter_universe(universe: DataFrame, country: str | None = None, industry: str | None = None,
                    exchange: str | None = None, symbols=()) -> DataFrame:
    """Rows matching every given equality (exact text; NULL never matches) and the symbol list if any."""
    out = universe
    for name, value in (("country", country), ("industry", industry), ("exchange", exchange)):
        if value is not None:
            out = out.filter(F.col(name) == F.lit(value))
    if symbols:
        out = out.filter(F.col("symbol").isin(list(symbols)))
    return out


def facet_values(universe: DataFrame) -> DataFrame:
    """Sorted distinct non-empty values of country, industry, exchange and symbol, with 1-based positions."""
    facets = ["country", "industry", "exchange", "symbol"]
    pairs = [x for f in facets for x in (F.lit(f), F.col(f))]
    values = (universe.select(F.stack(F.lit(len(facets)), *pairs).alias("facet", "value"))
              .filter(F.col("value").isNotNull() & (F.col("value") != ""))
              .distinct())
    ranked = with_positions(values, [F.col("value").asc()], ["facet"])
    return ranked.select("facet", "value", F.col("position").cast("int").alias("position"))

