"""Daily bars: from the raw feed to one clean bar per ticker and trading date.

The raw feed repeats bars heavily (benchmarks are downloaded again for every
analysis session) and delivers corrections later. Every operator here
collapses rows with an aggregate keyed by ``(symbol, trade_date)``, which Spark
partially aggregates before the shuffle, so a ticker holding a large share of
the feed sends at most one row per bar and map task across the network. After
that, a ticker's history is bounded by the calendar (about 250 bars a year),
which keeps the per-ticker windows below small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.dates import add_months, as_date, feed_ts_bounds, is_last_weekday_of_month, last_weekday_of_month, local_date, utc_date
from tickerlake.functions.numeric import nan_to_null
from tickerlake.schemas import BAR_COLUMNS, PRICE_FIELDS
from tickerlake.sources.store import materialize

# Preference among deliveries of one bar: latest fetch, then a single-ticker
# download over a panel one, then the larger close, volume, high, low, open
# (struct ordering puts NULL below any value, so nulls lose).
_DELIVERY_ORDER = ["fetched_at", "_single", "close", "volume", "high", "low", "open", "bar_ts", "exchange_tz"]


def with_trade_date(feed: DataFrame) -> DataFrame:
    """Add ``trade_date``, the calendar date of ``bar_ts`` in the exchange's own zone.

    A NaN price is the feed's spelling of a missing value, so prices are read
    with NaN as NULL: aggregates then skip it and completeness tests see it.
    """
    prices = {c: nan_to_null(c) for c in ("open", "high", "low", "close")}
    return feed.withColumns(prices).withColumn("trade_date", local_date("bar_ts", "exchange_tz"))


def restrict_feed(feed: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Feed rows whose exchange-local trade date lies in [start, end] (either bound optional).

    A redundant bound on the raw ``bar_ts`` comes first so the Parquet scan can
    skip row groups; the exact test on the local date follows.
    """
    out = feed
    if start is not None or end is not None:
        lo, hi = feed_ts_bounds(as_date(start or dt.date(1, 1, 2)), as_date(end or dt.date(9999, 12, 29)))
        if start is not None:
            out = out.filter(F.col("bar_ts") >= F.lit(lo))
        if end is not None:
            out = out.filter(F.col("bar_ts") < F.lit(hi))
    out = with_trade_date(out)
    if start is not None:
        out = out.filter(F.col("trade_date") >= F.lit(as_date(start)))
    if end is not None:
        out = out.filter(F.col("trade_date") <= F.lit(as_date(end)))
    return out


def latest_delivery(dated_feed: DataFrame, extra: list[str]) -> DataFrame:
    """Keep the preferred delivery of every (symbol, trade_date) of feed rows already dated.

    ``extra`` names source columns carried along with the prices.
    """
    ordered = dated_feed.withColumn("_single", F.col("feed") == F.lit("single"))
    payload = F.struct(*[F.col(c) for c in PRICE_FIELDS + ["fetched_at"] + extra])
    best = F.max_by(payload, F.struct(*[F.col(c) for c in _DELIVERY_ORDER]))
    return (ordered.groupBy("symbol", "trade_date").agg(best.alias("_bar"))
            .select("symbol", "trade_date", "_bar.*"))


def last_bars(feed: DataFrame, end: dt.date) -> DataFrame:
    """Each ticker's last bar on or before ``end``, in its preferred delivery: one aggregate per ticker on the raw feed."""
    dated = restrict_feed(feed, end=end).withColumn("_single", F.col("feed") == F.lit("single"))
    best = F.max_by(F.struct("trade_date", *PRICE_FIELDS), F.struct("trade_date", *_DELIVERY_ORDER))
    return dated.groupBy("symbol").agg(best.alias("_bar")).select("symbol", "_bar.*")


def first_date_from(d: Column, dates: list[dt.date]) -> Column:
    """The first of ``dates`` on or after ``d``, NULL after the last."""
    return F.coalesce(*[F.when(d <= F.lit(x), F.lit(x)) for x in sorted(dates)])


def bars_up_to(feed: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Per ticker, ``bars``: what is needed to tell its last bar on or before any of ``dates``.

    The raw feed is reduced once to the last bar (in its preferred delivery) of
    every span between two of the dates, so no array is longer than ``dates``.
    :func:`last_bar` reads the answer for one of them.
    """
    dated = restrict_feed(feed, end=max(dates)).withColumn("_single", F.col("feed") == F.lit("single"))
    best = F.max_by(F.struct("trade_date", *PRICE_FIELDS), F.struct("trade_date", *_DELIVERY_ORDER))
    return (dated.groupBy("symbol", first_date_from(F.col("trade_date"), dates).alias("_span")).agg(best.alias("_bar"))
            .groupBy("symbol").agg(F.collect_list("_bar").alias("bars")))


def last_bar(bars: Column, on: Column) -> Column:
    """The bar of :func:`bars_up_to` that was a ticker's last on the date ``on``, NULL without one."""
    return F.array_max(F.filter(bars, lambda bar: bar["trade_date"] <= on))


def daily_bars(feed: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
               keep_source: bool = False) -> DataFrame:
    """One bar per (symbol, exchange-local trade_date): the latest delivery.

    Among deliveries of a bar the one with the latest ``fetched_at`` wins; ties
    prefer the 'single' feed over 'panel', then the larger close, volume, high,
    low and open. Values are carried unchanged (nulls and zero closes stay).
    Exact repeats and older deliveries change nothing, and the result does not
    depend on row order. ``keep_source`` also returns the chosen row's
    ``bar_ts``, ``exchange_tz`` and ``feed``.
    """
    extra = ["bar_ts", "exchange_tz", "feed"] if keep_source else []
    bars = latest_delivery(restrict_feed(feed, start, end), extra)
    return bars.select(*BAR_COLUMNS, "fetched_at", *extra)


def bars_as_captured(feed: DataFrame, first: dt.date, last: dt.date, delay_days: int = 3) -> DataFrame:
    """Bars of every month-end capture from ``first`` to ``last`` as known then (``old``) and as known now (``new``).

    A capture at the last weekday of a month reads that month and the one
    before, from what was fetched until ``delay_days`` later (00:00 UTC). A bar
    thus belongs to two captures, and one aggregate per bar finds its latest
    delivery for both of them and for today.
    """
    month = F.trunc("trade_date", "month")
    own, following = last_weekday_of_month(month), last_weekday_of_month(F.add_months(month, 1))

    def known(capture: Column) -> Column:
        return utc_date("fetched_at") < F.date_add(capture, delay_days)

    bar = F.struct(*[F.col(c) for c in _DELIVERY_ORDER])
    start = (as_date(first).replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    dated = restrict_feed(feed, start, last).withColumn("_single", F.col("feed") == F.lit("single"))
    states = dated.groupBy("symbol", "trade_date").agg(
        F.max(bar).alias("new"), F.max(F.when(known(own), bar)).alias("_own"), F.max(F.when(known(following), bar)).alias("_following"))
    captures = F.inline(F.array(F.struct(own.alias("snapshot_date"), F.col("_own").alias("old")),
                                F.struct(following.alias("snapshot_date"), F.col("_following").alias("old"))))
    return (states.select("symbol", "trade_date", "new", captures)
            .filter((F.col("trade_date") <= F.col("snapshot_date")) & F.col("snapshot_date").between(F.lit(as_date(first)), F.lit(as_date(last)))))


def complete_bars(bars: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Bars with every one of ``subset`` (default: open, high, low, close, volume) present."""
    return bars.dropna(subset=subset or PRICE_FIELDS)


def scan_bars(bars: DataFrame, symbols: DataFrame | None = None, start: dt.date | None = None,
              end: dt.date | None = None, columns: list[str] | None = None) -> DataFrame:
    """Rows of a bars table with ``start <= trade_date < end`` (end excluded), of the chosen symbols.

    A table partitioned by ``trade_year`` is read only in the years that the dates touch.
    """
    out = bars
    by_year = "trade_year" in bars.columns
    if start is not None:
        start = as_date(start)
        out = out.filter(F.col("trade_date") >= F.lit(start))
        out = out.filter(F.col("trade_year") >= start.year) if by_year else out
    if end is not None:
        end = as_date(end)
        out = out.filter(F.col("trade_date") < F.lit(end))
        out = out.filter(F.col("trade_year") <= end.year) if by_year else out
    if symbols is not None:
        out = out.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    if columns:
        out = out.select("symbol", "trade_date", *columns)
    return out


def feed_months(feed: DataFrame) -> DataFrame:
    """Per calendar month of the trading dates: the number of feed rows and a checksum that any further or changed row alters.

    Both are plain sums, so the feed is read once and only a row per month and task is shuffled.
    """
    row = F.xxhash64(*feed.columns).cast("decimal(20,0)")
    month = F.trunc(local_date("bar_ts", "exchange_tz"), "month").alias("month")
    return feed.groupBy(month).agg(F.count(F.lit(1)).alias("rows"), F.sum(row).cast("string").alias("checksum")).dropna(subset=["month"])


def bars_of_months(feed: DataFrame, months: list[dt.date]) -> DataFrame:
    """:func:`daily_bars` of the given months (their first days); the scan skips what lies between them."""
    runs: list[tuple[dt.date, dt.date]] = []
    for month in sorted(months):
        end = add_months(month, 1)
        runs = [*runs[:-1], (runs[-1][0], end)] if runs and runs[-1][1] == month else [*runs, (month, end)]
    near = F.lit(False)
    for first, end in runs:
        lo, hi = feed_ts_bounds(first, end)
        near = near | ((F.col("bar_ts") >= F.lit(lo)) & (F.col("bar_ts") < F.lit(hi)))
    return daily_bars(feed.filter(near)).filter(F.trunc("trade_date", "month").isin(months))


def bars_by_feed(feed: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """:func:`daily_bars` that also remember what the other feed delivered.

    ``feed`` names the feed of the chosen bar, and ``other`` holds the prices of
    the other feed's latest delivery of that bar, NULL where it has none. One
    ingest of this form answers both which bar is the latest and what panel or
    single downloads alone would have given.
    """
    dated = restrict_feed(feed, start, end).withColumn("_single", F.col("feed") == F.lit("single"))
    bar = F.struct(*[F.col(c) for c in _DELIVERY_ORDER])
    best = dated.groupBy("symbol", "trade_date").agg(
        F.max(F.when(~F.col("_single"), bar)).alias("_panel_bar"), F.max(F.when(F.col("_single"), bar)).alias("_single_bar"))
    panel, single = F.col("_panel_bar"), F.col("_single_bar")
    from_single = panel.isNull() | F.coalesce(single > panel, F.lit(False))

    def prices(of):
        return F.when(of.isNotNull(), F.struct(*[of[c].alias(c) for c in PRICE_FIELDS]))

    return (best.withColumn("_bar", F.when(from_single, single).otherwise(panel))
            .select("symbol", "trade_date", *[F.col("_bar")[c].alias(c) for c in [*PRICE_FIELDS, "fetched_at"]],
                    F.when(from_single, F.lit("single")).otherwise(F.lit("panel")).alias("feed"),
                    F.when(from_single, prices(panel)).otherwise(prices(single)).alias("other")))


def bars_with_fallback(by_feed: DataFrame) -> DataFrame:
    """Panel bars, with single-ticker downloads for tickers lacking any complete panel bar.

    ``by_feed`` comes from :func:`bars_by_feed`. A ticker with at least one
    complete panel bar keeps its complete panel bars; any other ticker takes all
    its single-download bars, incomplete ones included. ``source`` tells which.
    """
    own = F.struct(*PRICE_FIELDS)
    panel = F.when(F.col("feed") == "panel", own).otherwise(F.col("other"))
    single = F.when(F.col("feed") == "single", own).otherwise(F.col("other"))
    complete = panel.isNotNull()
    for c in PRICE_FIELDS:
        complete = complete & panel[c].isNotNull()
    covered = F.max("_complete").over(Window.partitionBy("symbol"))
    return (by_feed.select("symbol", "trade_date", panel.alias("_panel"), single.alias("_single"), complete.alias("_complete"))
            .withColumn("_covered", covered)
            .withColumn("_bar", F.when(~F.col("_covered"), F.col("_single")).when(F.col("_complete"), F.col("_panel")))
            .filter(F.col("_bar").isNotNull())
            .select("symbol", "trade_date", "_bar.*",
                    F.when(F.col("_covered"), F.lit("panel")).otherwise(F.lit("single")).alias("source")))


def reporting_month_bars(bars: DataFrame, as_of: dt.date, min_days: int = 5) -> DataFrame:
    """Per ticker, this month's bars up to ``as_of`` if there are ``min_days``, else last month's.

    ``month`` is the first day of the chosen month. Bars after ``as_of`` never
    count, and a ticker with neither month gets no rows, so one result can mix
    months across tickers.
    """
    as_of = as_date(as_of)
    this_month = as_of.replace(day=1)
    prev_month = (this_month - dt.timedelta(days=1)).replace(day=1)
    d = F.col("trade_date")
    recent = bars.filter((d >= F.lit(prev_month)) & (d <= F.lit(as_of)))
    n_this = F.count_if(d >= F.lit(this_month)).over(Window.partitionBy("symbol"))
    month = F.when(n_this >= min_days, F.lit(this_month)).otherwise(F.lit(prev_month))
    return (recent.withColumn("month", month)
            .filter(F.trunc(d, "month") == F.col("month"))
            .select("symbol", "trade_date", "month", "open", "high", "low", "close", "volume"))


def utc_bar_dates(feed: DataFrame) -> DataFrame:
    """Each daily bar with the UTC date of its chosen feed row, as a UTC-converting job dates it."""
    bars = daily_bars(feed, keep_source=True)
    utc = utc_date("bar_ts")
    return bars.select("symbol", "trade_date", utc.alias("utc_date"),
                       (utc != F.col("trade_date")).alias("shifted"))


def month_end_dates(feed: DataFrame) -> DataFrame:
    """Distinct trade dates that are the last weekday of their month (holidays ignored)."""
    dates = with_trade_date(feed).select("trade_date").distinct()
    return dates.filter(is_last_weekday_of_month(F.col("trade_date")))


def monthly_return_history(bars: DataFrame) -> DataFrame:
    """Month-by-month close-to-close return of every ticker over its whole history."""
    d = F.col("trade_date")
    month = F.trunc(d, "month").alias("month")
    monthly = (bars.groupBy("symbol", month)
               .agg(F.max_by("close", F.when(F.col("close").isNotNull(), d)).alias("last_close"),
                    F.count(F.lit(1)).alias("bars"))
               .filter(F.col("last_close").isNotNull()))
    prev = F.lag("last_close").over(Window.partitionBy("symbol").orderBy("month"))
    return (monthly.withColumn("prev_close", prev)
            .withColumn("return_pct", F.when(F.col("prev_close") > 0,
                                             (F.col("last_close") - F.col("prev_close"))
                                             / F.col("prev_close") * F.lit(100.0)))
            .select("symbol", "month", "last_close", "prev_close", "return_pct", "bars"))


def _by_ticker(rows: DataFrame) -> DataFrame:
    """Deal rows by ticker into as many tasks as the session's shuffle partitions.

    Rows of consecutive days compress so well that the partitions look small;
    merged by size they would leave the windows of most tickers to one task.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "symbol")


def _exchange_days(bar_days: DataFrame) -> DataFrame:
    """The dates on which any ticker of an exchange has a bar, numbered per exchange by ``day_no``."""
    by_exchange = Window.partitionBy("exchange_tz").orderBy("trade_date")
    return bar_days.select("exchange_tz", "trade_date").distinct().withColumn("day_no", F.row_number().over(by_exchange))


def bar_gaps(feed: DataFrame) -> DataFrame:
    """Trading days missing from each ticker's history, against the days its exchange traded.

    A ticker belongs to the smallest ``exchange_tz`` of its feed rows. An
    exchange's days are the trade dates on which any of its tickers has a bar;
    they are numbered per exchange (one row per exchange and day), each bar
    takes its day number, and the gaps between consecutive bars give the
    missing days and the longest run of them.
    """
    zone = F.min("_zone").over(Window.partitionBy("symbol"))
    bar_days = (_by_ticker(with_trade_date(feed).groupBy("symbol", "trade_date").agg(F.min("exchange_tz").alias("_zone")))
                .select("symbol", zone.alias("exchange_tz"), "trade_date"))
    seq = _by_ticker(bar_days.join(_exchange_days(bar_days), ["exchange_tz", "trade_date"]))
    gap = (F.col("day_no") - F.lag("day_no").over(Window.partitionBy("symbol").orderBy("trade_date"))
           - F.lit(1))
    return (seq.withColumn("gap", gap)
            .groupBy("symbol", "exchange_tz")
            .agg(F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
                 F.coalesce(F.sum("gap"), F.lit(0)).cast("bigint").alias("missing_days"),
                 F.coalesce(F.max("gap"), F.lit(0)).cast("bigint").alias("longest_gap"))
            .select("symbol", "exchange_tz", "first_date", "last_date", "missing_days", "longest_gap"))


def download_plan(tickers: DataFrame, feed: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The date ranges from ``start`` to ``end`` that each of ``tickers`` (``symbol``) lacks.

    From its first bar on, a ticker should have a complete bar on every day that
    its exchange traded (see :func:`bar_gaps`). Each unbroken run of days without
    one is a row, with the number of days and of those without any bar. A ticker
    without bars lacks the whole span; its counts are NULL. Runs are read off
    the numbers of the days between complete bars, so no calendar is laid out per ticker.
    """
    start, end = as_date(start), as_date(end)
    ticker = Window.partitionBy("symbol")
    running = ticker.orderBy("day_no")
    dated = with_trade_date(feed).withColumn("_single", F.col("feed") == F.lit("single"))
    latest = dated.groupBy("symbol", "trade_date").agg(F.min("exchange_tz").alias("_zone"), F.max(F.struct(*_DELIVERY_ORDER)).alias("_bar"))
    complete = F.lit(True)
    for c in PRICE_FIELDS:
        complete = complete & F.col("_bar")[c].isNotNull()
    best = _by_ticker(latest.select("symbol", "trade_date", "_zone", complete.alias("complete")))
    # Read three times below, so the feed behind it is reduced once.
    stored = materialize(best.select("symbol", F.min("_zone").over(ticker).alias("exchange_tz"), "trade_date", "complete")
                         .filter(F.col("trade_date") <= F.lit(end)))
    days = _exchange_days(stored)
    wanted = stored.filter(F.col("trade_date") >= F.lit(start)).join(tickers, "symbol", "left_semi")
    bars = wanted.join(days, ["exchange_tz", "trade_date"]).select("symbol", "exchange_tz", "day_no", "complete")
    # One row per ticker; its bars would all be sorted to find the tickers without any.
    known = wanted.select("symbol", "exchange_tz").distinct()
    # The day after the exchange's last one closes a run that lasts until the end.
    ends = known.join(
        days.groupBy("exchange_tz").agg((F.max("day_no") + 1).alias("day_no")), "exchange_tz").withColumn("complete", F.lit(True))
    runs = (_by_ticker(bars.unionByName(ends))
            # The running minimum is the first day too, and shares the sort of the other windows.
            .withColumns({"_first": F.min("day_no").over(running), "_partial": F.count_if(~F.col("complete")).over(running)})
            .filter("complete")
            .withColumns({"_from": F.coalesce(F.lag("day_no").over(running) + 1, "_first"),
                          "_partial": F.col("_partial") - F.coalesce(F.lag("_partial").over(running), F.lit(0))})
            .filter(F.col("_from") < F.col("day_no"))
            .withColumn("lacking_days", (F.col("day_no") - F.col("_from")).cast("bigint")))

    def date_of(number: Column, name: str) -> DataFrame:
        return days.select("exchange_tz", number.alias(name), F.col("trade_date").alias(f"{name}_date"))

    lacking = (runs.join(date_of(F.col("day_no"), "_from"), ["exchange_tz", "_from"])
               .join(date_of(F.col("day_no") + 1, "day_no"), ["exchange_tz", "day_no"])
               .select("symbol", F.col("_from_date").alias("from_date"), F.col("day_no_date").alias("to_date"), "lacking_days",
                       (F.col("lacking_days") - F.col("_partial")).alias("missing_bars")))
    none = F.lit(None).cast("bigint")
    new = tickers.select("symbol").join(known, "symbol", "left_anti").select(
        "symbol", F.lit(start).alias("from_date"), F.lit(end).alias("to_date"), none.alias("lacking_days"), none.alias("missing_bars"))
    return lacking.unionByName(new)


def bar_feed_quality(feed: DataFrame) -> DataFrame:
    """Per-ticker validation of the raw feed.

    rows: feed rows; bars: distinct trade dates; exact_repeats: rows beyond the
    first of identical rows; corrected_bars: bars delivered in two or more
    versions of (open, high, low, close, volume); null_close, zero_close and
    bad_range (high < low, or open or close outside [low, high]) are counted on
    the chosen daily bars, whose first and last dates close the row.
    Each stage collapses rows by a wider key before the next shuffle.
    """
    dated = with_trade_date(feed)
    all_cols = [c for c in feed.columns] + ["trade_date"]
    distinct_rows = dated.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("_n"))
    versions = (distinct_rows
                .withColumn("_single", F.col("feed") == F.lit("single"))
                .groupBy("symbol", "trade_date", *PRICE_FIELDS)
                .agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows"),
                     F.max(F.struct("fetched_at", "_single")).alias("_key")))
    order = F.struct(F.col("_key.fetched_at"), F.col("_key._single"),
                     *[F.col(c) for c in ["close", "volume", "high", "low", "open"]])
    per_bar = (versions.groupBy("symbol", "trade_date")
               .agg(F.sum("_rows").alias("_rows"), F.sum("_distinct_rows").alias("_distinct_rows"),
                    F.count(F.lit(1)).alias("_versions"),
                    F.max_by(F.struct("open", "high", "low", "close"), order).alias("_bar"))
               .select("symbol", "trade_date", "_rows", "_distinct_rows", "_versions", "_bar.*"))
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    all_present = o.isNotNull() & h.isNotNull() & lo.isNotNull() & c.isNotNull()
    bad = all_present & ((h < lo) | (o < lo) | (o > h) | (c < lo) | (c > h))
    return (per_bar.groupBy("symbol")
            .agg(F.sum("_rows").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("bars"),
                 (F.sum("_rows") - F.sum("_distinct_rows")).cast("bigint").alias("exact_repeats"),
                 F.count_if(F.col("_versions") >= 2).alias("corrected_bars"),
                 F.count_if(c.isNull()).alias("null_close"),
                 F.count_if(c == 0).alias("zero_close"),
                 F.count_if(bad).alias("bad_range"),
                 F.min("trade_date").alias("first_date"),
                 F.max("trade_date").alias("last_date")))


def stale_tickers(tickers: DataFrame, bars: DataFrame, as_of: dt.date, max_age_days: int = 10) -> DataFrame:
    """Tickers whose latest bar on or before ``as_of`` is older than ``max_age_days``, or missing."""
    as_of = as_date(as_of)
    last = (bars.filter(F.col("trade_date") <= F.lit(as_of))
            .groupBy("symbol").agg(F.max("trade_date").alias("last_trade_date")))
    joined = tickers.join(last, tickers["ticker"] == last["symbol"], "left")
    limit = F.lit(as_of - dt.timedelta(days=max_age_days))
    ltd = F.col("last_trade_date")
    return (joined.filter(ltd.isNull() | (ltd < limit))
            .select("ticker", ltd.alias("last_trade_date"),
                    F.datediff(F.lit(as_of), ltd).cast("int").alias("age_days")))


def nearest_close(bars: DataFrame, targets: DataFrame, unique_targets: bool = False) -> DataFrame:
    """As-of lookup in both directions: for each (symbol, target_date), the nearest bar with a close.

    Targets and bars are unioned into one date-ordered stream per ticker. The
    previous bar is carried forward with a running ``last(ignorenulls=True)``
    in ascending order and the next bar with the same running window in
    descending order (two sorts, each linear after sorting: a frame running to
    the end of the partition would be recomputed for every row). The closer
    of the two wins and a tie takes the earlier bar. There is no distance limit
    and no pairing of every target with every bar.

    The stream holds each distinct target date once, so a ticker's window
    partition is bounded by the calendar (one bar and one target per day)
    however many targets repeat a date. The answers are joined back to every
    target row; a hot key on that join meets a single answer row, which
    adaptive skew handling splits without copying data. Unique targets
    (``unique_targets=True``) skip the distinct and the join back.
    """
    priced = bars.filter(F.col("close").isNotNull()).select(
        "symbol", F.col("trade_date").alias("_d"), F.lit(None).cast("date").alias("target_date"),
        F.struct(F.col("trade_date").alias("bar_date"), F.col("close").alias("close")).alias("_bar"))
    keys = targets.select("symbol", "target_date")
    if not unique_targets:
        keys = keys.distinct()
    asks = keys.select(
        "symbol", F.col("target_date").alias("_d"), "target_date",
        F.lit(None).cast("struct<bar_date:date,close:double>").alias("_bar"))
    # Bars sort before targets of the same day in both directions, so a bar
    # on the target date is found both ways.
    stream = priced.withColumn("_t", F.lit(0)).unionByName(asks.withColumn("_t", F.lit(1)))
    running = (Window.unboundedPreceding, Window.currentRow)
    up = Window.partitionBy("symbol").orderBy("_d", "_t").rowsBetween(*running)
    down = Window.partitionBy("symbol").orderBy(F.col("_d").desc(), F.col("_t").asc()).rowsBetween(*running)
    near = (stream.withColumn("_before", F.last("_bar", ignorenulls=True).over(up))
            .withColumn("_after", F.last("_bar", ignorenulls=True).over(down))
            .filter(F.col("_t") == 1))
    gap_before = F.datediff(F.col("target_date"), F.col("_before.bar_date"))
    gap_after = F.datediff(F.col("_after.bar_date"), F.col("target_date"))
    pick = (F.when(F.col("target_date").isNull(), F.lit(None))
            .when(F.col("_before").isNull(), F.col("_after"))
            .when(F.col("_after").isNull(), F.col("_before"))
            .when(gap_after < gap_before, F.col("_after"))
            .otherwise(F.col("_before")))
    answers = near.select("symbol", "target_date", pick.getField("bar_date").alias("bar_date"),
                          pick.getField("close").alias("close"))
    if unique_targets:
        return answers
    # Null-safe keys, so a target with a missing symbol or date keeps its row.
    found = answers.select(F.col("symbol").alias("_s"), F.col("target_date").alias("_t"), "bar_date", "close")
    same = F.col("symbol").eqNullSafe(F.col("_s")) & F.col("target_date").eqNullSafe(F.col("_t"))
    # Both sides hold a row per target. Targets made by exploding a short list look small to the planner, which would broadcast them.
    return (targets.select("symbol", "target_date").hint("merge").join(found, same)
            .select("symbol", "target_date", "bar_date", "close"))
