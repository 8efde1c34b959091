"""The monthly snapshot capture and the jobs around it.

One capture reads the company master, six years of clean bars and the profile
pulls, and produces one row per master row with 57 captured fields. The bar
figures (reporting month, five trailing periods and the latest quote) come
together from one summary of each ticker's bars.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import config
from tickerlake.functions.dates import as_date, trailing_period_start
from tickerlake.operators import master as M
from tickerlake.operators import metrics as X
from tickerlake.operators import profiles as P
from tickerlake.operators import snapshot as S
from tickerlake.operators.bars import last_bars, restrict_feed
from tickerlake.operators.bars import stale_tickers as _stale_tickers
from tickerlake.operators.cleaning import clean_snapshot, coerce_numeric, count_bad_cells, null_sentinels
from tickerlake.plans.common import DEFAULT_AS_OF, bars
from tickerlake.sources import tables
from tickerlake.sources.store import materialize, table_exists, write_table


def master_with_order(spark: SparkSession, root: str) -> DataFrame:
    """The company master with ``row_no``, its 0-based position in file order."""
    return tables.with_file_order(tables.read_companies(spark, root))


def requested_spans(spark: SparkSession, root: str, dates: list[dt.date], daily: DataFrame | None = None) -> DataFrame:
    """The bars that captures at ``dates`` read, summarised once for all of them, of the tickers the master asks for."""
    requested = M.distinct_tickers(tables.read_companies(spark, root)).select(F.col("ticker").alias("symbol"))
    start, _ = S.history_window(min(dates))
    return X.capture_spans(bars(spark, root, start, max(dates), daily).join(requested, "symbol", "left_semi"), dates)


def capture_uncleaned(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                      daily: DataFrame | None = None, spans: DataFrame | None = None) -> DataFrame:
    """The capture before its cleaning, still carrying ``_key`` and ``_matched``.

    ``daily`` is an already ingested bars table covering the capture's history
    window; without it the bars are ingested from the feed under ``root``.
    ``spans`` are the :func:`requested_spans` of dates that include ``as_of``, for which no bars are read.
    """
    as_of = as_date(as_of)
    metrics = X.span_metrics(requested_spans(spark, root, [as_of], daily) if spans is None else spans, as_of)
    profile = snapshot_profile_raw(spark, root, as_of)
    rows = S.capture_metric_rows(metrics, profile, as_of)
    snap = S.join_snapshot(M.with_ticker_key(master_with_order(spark, root)), rows)
    return snap.withColumn("snapshot_date", F.lit(as_of))


def snapshot_profile_raw(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """Snapshot profile attributes with bad numbers kept (cleaning removes them later)."""
    return P.snapshot_profile(tables.read_profile_pulls(spark, root), as_of, keep_bad_numbers=True)


def monthly_snapshot_capture(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The cleaned monthly snapshot: every master row with its 57 captured fields.

    Master columns pass through (``row_no`` gives file order); names shared
    with the captured fields end in ``_original`` and ``_current``. Tickers
    without metrics keep their row with NULL fields; ``snapshot_date`` is
    ``as_of`` on every row.
    """
    return clean_snapshot(capture_uncleaned(spark, root, as_of).drop("_key", "_matched"))


def master_ticker_key(spark: SparkSession, root: str) -> DataFrame:
    """Every master row in file order with ``_key``, the ticker the capture fetches."""
    companies = master_with_order(spark, root)
    keyed = M.with_ticker_key(companies)
    return keyed.select("row_no", "_key", *[c for c in companies.columns if c != "row_no"])


def distinct_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null tickers the capture must fetch."""
    return M.distinct_tickers(tables.read_companies(spark, root))


def master_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Master tickers that occur on two or more rows."""
    return M.master_duplicates(tables.read_companies(spark, root))


def master_curation(spark: SparkSession, root: str) -> DataFrame:
    """The curated master: one row per normalised ticker with standard text fields."""
    return M.curate_master(master_with_order(spark, root))


def resolve_master_tickers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The feed symbol that each master row means and how it was found; rows without one are written to ``out`` whole."""
    out = out or config.table_dir(spark, root, "unresolved_tickers")
    symbols = tables.read_bar_feed(spark, root).select("symbol").distinct()
    resolved = materialize(M.resolve_tickers(master_with_order(spark, root), symbols))
    write_table(resolved.filter(F.col("feed_symbol").isNull()), out)
    return resolved.select("row_no", "feed_symbol", "method")


def stale_tickers(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                  max_age_days: int = 10) -> DataFrame:
    """Master tickers whose latest bar is older than ``max_age_days`` before ``as_of``, or missing."""
    as_of = as_date(as_of)
    tickers = M.distinct_tickers(tables.read_companies(spark, root))
    dates = restrict_feed(tables.read_bar_feed(spark, root), end=as_of).select("symbol", "trade_date")
    return _stale_tickers(tickers, dates, as_of, max_age_days)


def latest_quote(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each ticker's close and volume on its last bar on or before ``as_of``."""
    as_of = as_date(as_of)
    return X.latest_quote(last_bars(tables.read_bar_feed(spark, root), as_of), as_of)


def monthly_metrics(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each ticker's reporting-month figures at ``as_of``."""
    as_of = as_date(as_of)
    return X.monthly_metrics(bars(spark, root, start=as_of - dt.timedelta(days=62), end=as_of), as_of)


def period_metrics(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                   period: str = "3mo") -> DataFrame:
    """One trailing period's figures per ticker."""
    as_of = as_date(as_of)
    return X.period_metrics(bars(spark, root, start=trailing_period_start(period, as_of), end=as_of), as_of, period)


def multi_period_metrics(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The thirty trailing-period columns per ticker."""
    as_of = as_date(as_of)
    return X.multi_period_metrics(bars(spark, root, end=as_of), as_of)


def latest_profiles(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                    out: str | None = None) -> DataFrame:
    """Upsert the latest pull of every ticker into the profiles table and return the table.

    The table is merged with the new pulls by symbol (the later ``fetched_at``
    wins), checkpointed to cut its lineage and then rewritten, so reruns and
    replays of the same pulls leave it unchanged. With ``as_of`` the answer is the
    state at that time, from the pulls alone; the table is neither read nor changed.
    """
    if as_of is not None:
        return P.latest_profiles(tables.read_profile_pulls(spark, root), as_of)
    out = out or config.table_dir(spark, root, "profiles")
    pulls = tables.read_profile_pulls(spark, root)
    latest = P.latest_profiles(pulls)
    if table_exists(spark, out):
        current = spark.read.schema(pulls.schema).parquet(out)
        latest = materialize(P.latest_profiles(current.unionByName(latest)))
    write_table(latest, out)
    return spark.read.schema(pulls.schema).parquet(out)


def snapshot_profile(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Clean company attributes per ticker from its latest pull up to the end of ``as_of``."""
    return P.snapshot_profile(tables.read_profile_pulls(spark, root), as_of)


def recommendation_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes of the analyst recommendation between successive pulls of each ticker."""
    return P.recommendation_changes(tables.read_profile_pulls(spark, root))


def _coverage(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    dated = restrict_feed(tables.read_bar_feed(spark, root), S.history_window(as_of)[0], as_of)
    return S.ticker_coverage(M.with_ticker_key(tables.read_companies(spark, root)), dated, as_of)


def failed_tickers(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Requested tickers that got no metrics, with the reason."""
    return S.failed_tickers(_coverage(spark, root, as_of))


def capture_summary(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row: master records, tickers requested, tickers with metrics, tickers failed."""
    return S.coverage_summary(_coverage(spark, root, as_of))


def infinity_audit(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """NaN and infinite cells per numeric metric column, counted before the last cleaning step."""
    raw = capture_uncleaned(spark, root, as_of).drop("_key", "_matched")
    return count_bad_cells(coerce_numeric(null_sentinels(raw)))
