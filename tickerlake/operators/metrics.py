"""Per-ticker activity figures: reporting month, trailing periods and latest quote.

The figures of a ticker come out of conditional aggregates. Each aggregate is
decomposable (min/max by date, sums, counts, variance buffers), so Spark
combines partial results on the map side. A capture takes the monthly figures,
the five trailing periods and the quote together from summaries of the bars
between the days on which these windows start and end, and captures at several
dates share the summaries (see :func:`capture_spans`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.dates import TRAILING_PERIODS, add_months, as_date, date_after, trailing_period_start
from tickerlake.functions.numeric import exact_mean, exact_sum, pct_change, round2
from tickerlake.schemas import PERIOD_FIGURES

def _d() -> Column:
    return F.col("trade_date")


def _when(cond: Column, name: str) -> Column:
    return F.when(cond, F.col(name))


def _month_aggs(cond: Column, tag: str, bar: str = "") -> list[Column]:
    """Raw aggregates of the bars matching ``cond``, named ``{tag}_*``; ``bar`` is the prefix of their price columns."""
    return [
        F.count_if(cond).alias(f"{tag}_n"),
        F.min_by(f"{bar}open", F.when(cond, _d())).alias(f"{tag}_open"),
        F.max_by(f"{bar}close", F.when(cond, _d())).alias(f"{tag}_close"),
        F.max(_when(cond, f"{bar}high")).alias(f"{tag}_high"),
        F.min(_when(cond, f"{bar}low")).alias(f"{tag}_low"),
        F.sum(_when(cond, f"{bar}volume")).alias(f"{tag}_volume"),
        exact_mean(_when(cond, f"{bar}close")).alias(f"{tag}_avg"),
        F.stddev_samp(_when(cond, f"{bar}close")).alias(f"{tag}_std"),
        F.min(F.when(cond, _d())).alias(f"{tag}_first"),
        F.max(F.when(cond, _d())).alias(f"{tag}_last"),
    ]


def _month_figures(pick) -> list[Column]:
    """Monthly figures from raw aggregates; ``pick(field)`` returns the chosen month's column."""
    open_, close = pick("open"), pick("close")
    return [
        open_.alias("monthly_open"),
        close.alias("monthly_close"),
        pick("high").alias("monthly_high"),
        pick("low").alias("monthly_low"),
        F.coalesce(pick("volume"), F.lit(0)).cast("bigint").alias("monthly_volume"),
        round2(pct_change(open_, close, 0.0)).alias("monthly_pct_change"),
        round2(pick("avg")).alias("monthly_avg_price"),
        round2(pick("std")).alias("monthly_volatility"),
        pick("n").cast("bigint").alias("trading_days_in_month"),
        pick("first").alias("data_start_date"),
        pick("last").alias("data_end_date"),
    ]


def _period_aggs(cond: Column, tag: str) -> list[Column]:
    return [
        F.count_if(cond).alias(f"{tag}_n"),
        F.min_by("close", F.when(cond, _d())).alias(f"{tag}_first"),
        F.max_by("close", F.when(cond, _d())).alias(f"{tag}_last"),
        F.max(_when(cond, "high")).alias(f"{tag}_high"),
        F.min(_when(cond, "low")).alias(f"{tag}_low"),
        exact_mean(_when(cond, "close")).alias(f"{tag}_avg"),
        F.sum(_when(cond, "volume")).alias(f"{tag}_volume"),
        F.stddev_samp(_when(cond, "close")).alias(f"{tag}_std"),
    ]


def _period_figures(tag: str, suffix: str = "") -> list[Column]:
    """The six period figures; all NULL below two bars."""
    def c(field: str) -> Column:
        return F.col(f"{tag}_{field}")

    enough = c("n") >= 2
    first, last = c("first"), c("last")
    values = {
        "pct_change": round2(pct_change(first, last, 0.0)),
        "high": round2(c("high")),
        "low": round2(c("low")),
        "avg": round2(c("avg")),
        "volume": F.coalesce(c("volume"), F.lit(0)).cast("bigint"),
        "volatility": round2(c("std")),
    }
    return [F.when(enough, values[f]).alias(f"{f}{suffix}") for f in PERIOD_FIGURES]


def _quote_aggs() -> list[Column]:
    return [
        F.max("trade_date").alias("last_trade_date"),
        F.max_by("close", _d()).alias("current_price"),
        F.max_by("volume", _d()).alias("current_volume"),
    ]


def _month_bounds(as_of: dt.date) -> tuple[dt.date, dt.date]:
    this_month = as_of.replace(day=1)
    prev_month = (this_month - dt.timedelta(days=1)).replace(day=1)
    return this_month, prev_month


def _reporting_month_aggs(as_of: dt.date) -> list[Column]:
    this_month, prev_month = _month_bounds(as_of)
    this = (_d() >= F.lit(this_month)) & (_d() <= F.lit(as_of))
    prev = (_d() >= F.lit(prev_month)) & (_d() < F.lit(this_month))
    return _month_aggs(this, "_t") + _month_aggs(prev, "_p")


def _reporting_month_pick(min_days: int, tag: str = ""):
    use_this = F.col(f"{tag}_t_n") >= min_days

    def pick(field: str) -> Column:
        return F.when(use_this, F.col(f"{tag}_t_{field}")).otherwise(F.col(f"{tag}_p_{field}"))

    has_month = use_this | (F.col(f"{tag}_p_n") > 0)
    return pick, has_month


def monthly_metrics(bars: DataFrame, as_of: dt.date, min_days: int = 5) -> DataFrame:
    """Figures of each ticker's reporting month (this month if it has ``min_days`` bars, else last).

    First open, last close, high, low, volume (0 when all missing), open-to-close
    change (0.0 unless the open is > 0), mean and sample deviation of the
    closes (those three rounded to cents as Python rounds), bar count and the
    first and last date.
    """
    as_of = as_date(as_of)
    _, prev_month = _month_bounds(as_of)
    recent = bars.filter((_d() >= F.lit(prev_month)) & (_d() <= F.lit(as_of)))
    agg = recent.groupBy("symbol").agg(*_reporting_month_aggs(as_of))
    pick, has_month = _reporting_month_pick(min_days)
    return agg.filter(has_month).select("symbol", *_month_figures(pick))


def restated_months(versions: DataFrame, min_days: int = 5) -> DataFrame:
    """Captures whose monthly figures changed between two states of the bars.

    ``versions`` has a row per (snapshot_date, symbol, trade_date) of the two
    months before each capture, with the bar as ``old`` and as ``new``, NULL
    where that state lacks it. Each state chooses its own reporting month.
    Without old figures the old values are NULL and the capture counts as changed.
    """
    this = _d() >= F.trunc("snapshot_date", "month")
    aggs, sides = [], {}
    for side in ("old", "new"):
        there = F.col(side).isNotNull()
        aggs += _month_aggs(there & this, f"{side}_t", f"{side}.") + _month_aggs(there & ~this, f"{side}_p", f"{side}.")
        pick, has_month = _reporting_month_pick(min_days, side)
        sides[side] = (has_month, {f: F.when(has_month, pick(f)) for f in ("open", "close", "high", "low", "n")}
                       | {"volume": F.when(has_month, F.coalesce(pick("volume"), F.lit(0)))})
    (had, old), (has, new) = sides["old"], sides["new"]
    same = had
    for f in old:
        same = same & old[f].eqNullSafe(new[f])
    shown = {"close": "close", "volume": "volume", "days": "n"}
    return (versions.groupBy("snapshot_date", "symbol").agg(*aggs).filter(has & ~same)
            .select("snapshot_date", "symbol", *[figures[f].alias(f"{side}_{name}") for name, f in shown.items()
                                                 for side, figures in (("old", old), ("new", new))]))


def period_metrics(bars: DataFrame, as_of: dt.date, period: str) -> DataFrame:
    """Close-to-close change, high, low, mean close, volume and close deviation over one trailing period.

    Bars with ``start <= trade_date <= as_of`` count; below two bars all six are NULL.
    """
    as_of = as_date(as_of)
    start = trailing_period_start(period, as_of)
    window = bars.filter((_d() >= F.lit(start)) & (_d() <= F.lit(as_of)))
    agg = window.groupBy("symbol").agg(*_period_aggs(F.lit(True), "_q"))
    return agg.select("symbol", *_period_figures("_q"))


def month_summaries(bars: DataFrame) -> DataFrame:
    """One row per ticker and calendar month with bars, holding all that :func:`summarised_period` needs of them.

    Aggregates skip nulls, and a month's volume is 0 when all are missing.
    """
    return bars.groupBy("symbol", F.trunc("trade_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("bars"), F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
        F.min_by("open", "trade_date").alias("first_open"), F.min_by("close", "trade_date").alias("first_close"),
        F.max_by("close", "trade_date").alias("last_close"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"), F.count("close").alias("closes"),
        exact_mean("close").alias("mean_close"), F.stddev_samp("close").alias("close_deviation"))


def summarised_period(summaries: DataFrame, bars: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The figures of :func:`period_metrics` from ``start`` to ``end``, both included, for any dates.

    Whole months come from ``summaries``; of ``bars`` only the two months at the
    edges are read, each summarised in turn. A ticker thus brings one row a month.
    """
    start, end = as_date(start), as_date(end)
    whole_from = start if start.day == 1 else add_months(start.replace(day=1), 1)
    whole_to = (end + dt.timedelta(days=1)).replace(day=1)
    whole = summaries.filter((F.col("month") >= F.lit(whole_from)) & (F.col("month") < F.lit(whole_to)))
    edges = bars.filter(_d().between(F.lit(start), F.lit(end)) & ((_d() < F.lit(whole_from)) | (_d() >= F.lit(whole_to))))
    total = F.col("mean_close") * F.col("closes")
    spread = F.struct("closes", "mean_close", "close_deviation")
    merged = whole.unionByName(month_summaries(edges)).groupBy("symbol").agg(
        F.sum("bars").alias("_q_n"), F.min_by("first_close", "first_date").alias("_q_first"),
        F.max_by("last_close", "last_date").alias("_q_last"), F.max("high").alias("_q_high"), F.min("low").alias("_q_low"),
        F.sum("volume").alias("_q_volume"), F.sum("closes").alias("_closes"), exact_sum(total).alias("_total"),
        F.collect_list(F.when(F.col("closes") > 0, spread)).alias("_months"))
    # Squared distances from the period's mean: those within each month and those of the months' own means.
    mean = F.try_divide("_total", "_closes")
    squares = F.aggregate("_months", F.lit(0.0), lambda done, m: done + m["closes"] * F.pow(m["mean_close"] - mean, 2)
                          + F.coalesce((m["closes"] - 1) * F.pow(m["close_deviation"], 2), F.lit(0.0)))
    deviation = F.when(F.col("_closes") > 1, F.sqrt(squares / (F.col("_closes") - 1)))
    return merged.withColumns({"_q_avg": mean, "_q_std": deviation}).select("symbol", *_period_figures("_q"))


def _periods_aggs(as_of: dt.date, periods) -> list[Column]:
    out: list[Column] = []
    for p in periods:
        cond = _d() >= F.lit(trailing_period_start(p, as_of))
        out += _period_aggs(cond, f"_{p}")
    return out


def _periods_figures(periods) -> list[Column]:
    out: list[Column] = []
    for p in periods:
        out += _period_figures(f"_{p}", f"_{p}")
    return out


def multi_period_metrics(bars: DataFrame, as_of: dt.date, periods=TRAILING_PERIODS) -> DataFrame:
    """The six period figures for every trailing period at once: one scan, one aggregate."""
    as_of = as_date(as_of)
    upto = bars.filter(_d() <= F.lit(as_of))
    agg = upto.groupBy("symbol").agg(*_periods_aggs(as_of, periods))
    return agg.select("symbol", *_periods_figures(periods))


def latest_quote(bars: DataFrame, as_of: dt.date) -> DataFrame:
    """Close and volume of each ticker's last bar on or before ``as_of`` (NULLs stay)."""
    as_of = as_date(as_of)
    return (bars.filter(_d() <= F.lit(as_of)).groupBy("symbol").agg(*_quote_aggs())
            .select("symbol", "last_trade_date", "current_price", "current_volume"))


def _capture_windows(as_of: dt.date, periods=TRAILING_PERIODS) -> dict[str, tuple[dt.date, dt.date]]:
    """First and last day of everything a capture at ``as_of`` looks at: this month, the one before and the trailing periods."""
    this_month, prev_month = _month_bounds(as_of)
    windows = {"t": (this_month, as_of), "p": (prev_month, this_month - dt.timedelta(days=1))}
    return windows | {p: (trailing_period_start(p, as_of), as_of) for p in periods}


def capture_spans(bars: DataFrame, dates: list[dt.date], periods=TRAILING_PERIODS) -> DataFrame:
    """One row per ticker with ``spans``: its bars, summarised from one day on which a capture window starts or ends to the next.

    Captures at any of ``dates`` are read from it by :func:`span_metrics`, so
    each bar is aggregated once, however many captures there are. Bars older
    than every window share a span. The number of spans is bounded by ``dates``.
    """
    windows = [w for d in dates for w in _capture_windows(d, periods).values()]
    starts = sorted({first for first, _ in windows} | {last + dt.timedelta(days=1) for _, last in windows})
    first, last = starts[0], max(dates)
    # Every day's span is found once and then looked up, since comparing each bar with all the starts costs more.
    days = (bars.sparkSession.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("trade_date"))
            .withColumn("_until", date_after(F.col("trade_date"), starts)))
    closes = F.count("close")
    fits = F.abs("close") < 1e15
    exact = F.sum(F.when(fits, F.col("close")).try_cast("decimal(28,12)")).cast("decimal(36,12)")
    spans = (bars.filter(_d() <= F.lit(last)).join(F.broadcast(days), "trade_date", "left").groupBy("symbol", "_until").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"), F.count(F.lit(1)).alias("bars"),
        F.min_by("open", "trade_date").alias("first_open"), F.min_by("close", "trade_date").alias("first_close"),
        F.max_by("close", "trade_date").alias("last_close"), F.max_by("volume", "trade_date").alias("last_volume"),
        F.max("high").alias("high"), F.min("low").alias("low"), F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"),
        closes.alias("closes"), F.coalesce(F.sum("close"), F.lit(0.0)).alias("total"),
        # NULL when a close is too large for it, see exact_mean.
        F.when(closes == 0, F.lit(0)).when(F.bool_and(fits), exact).cast("decimal(36,12)").alias("exact_total"),
        F.coalesce(F.var_pop("close") * closes, F.lit(0.0)).alias("squares")))
    fields = [c for c in spans.columns if c not in ("symbol", "_until")]
    return spans.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("spans"))


def _window_figures(spans: Column) -> Column:
    """The raw figures of the bars in ``spans``, a window's part of :func:`capture_spans`."""
    def total(field: str, kind: str) -> Column:
        return F.aggregate(spans, F.lit(0).cast(kind), lambda done, s: (done + s[field]).cast(kind))

    first, last, closes = F.get(spans, F.lit(0)), F.get(spans, F.size(spans) - 1), total("closes", "bigint")
    mean = F.coalesce(F.try_divide(total("exact_total", "decimal(36,12)").cast("double"), closes.cast("double")),
                      F.try_divide(total("total", "double"), closes.cast("double")))
    return F.struct(
        total("bars", "bigint").alias("n"), first["first_date"].alias("first_date"), last["last_date"].alias("last_date"),
        first["first_open"].alias("first_open"), first["first_close"].alias("first_close"),
        last["last_close"].alias("last_close"), last["last_volume"].alias("last_volume"),
        F.array_max(F.transform(spans, lambda s: s["high"])).alias("high"), F.array_min(F.transform(spans, lambda s: s["low"])).alias("low"),
        total("volume", "bigint").alias("volume"), closes.alias("closes"), mean.alias("avg"))


def _deviation(spans: Column, figures: Column) -> Column:
    """Sample deviation of the closes: squared distances within each span and those of the spans' own means from the window's."""
    def distance(s: Column) -> Column:
        return F.when(s["closes"] > 0, s["squares"] + s["closes"] * F.pow(s["total"] / s["closes"] - figures["avg"], 2)).otherwise(F.lit(0.0))

    squares = F.aggregate(spans, F.lit(0.0), lambda done, s: done + distance(s))
    return F.when(figures["closes"] > 1, F.sqrt(squares / (figures["closes"] - 1)))


def span_metrics(spans: DataFrame, as_of: dt.date, min_days: int = 5, periods=TRAILING_PERIODS) -> DataFrame:
    """:func:`capture_metrics` at ``as_of``, one of the dates that :func:`capture_spans` was given."""
    windows = _capture_windows(as_date(as_of), periods)

    def inside(first: dt.date, last: dt.date) -> Column:
        return F.filter("spans", lambda s: s["first_date"].between(F.lit(first), F.lit(last)))

    # Step by step, so that no step's result is computed again for each of its uses.
    found = (spans.select("symbol", F.array(*[inside(*w) for w in windows.values()]).alias("_within"))
             .withColumn("_figures", F.transform("_within", _window_figures))
             .withColumn("_std", F.zip_with("_within", "_figures", _deviation)))
    month = {"n": "n", "open": "first_open", "close": "last_close", "high": "high", "low": "low", "volume": "volume", "avg": "avg",
             "first": "first_date", "last": "last_date", "last_volume": "last_volume"}
    period = {"n": "n", "first": "first_close", "last": "last_close", "high": "high", "low": "low", "volume": "volume", "avg": "avg"}
    raw = []
    for i, name in enumerate(windows):
        raw += [F.col("_figures")[i][field].alias(f"_{name}_{tag}") for tag, field in (month if name in ("t", "p") else period).items()]
        raw.append(F.col("_std")[i].alias(f"_{name}_std"))
    pick, has_month = _reporting_month_pick(min_days)

    def quote(field: str) -> Column:
        # With a reporting month, the last bar of all is in this month or the one before.
        return F.when(F.col("_t_n") > 0, F.col(f"_t_{field}")).otherwise(F.col(f"_p_{field}"))

    return (found.select("symbol", *raw).filter(has_month)
            .select("symbol", quote("close").alias("current_price"), quote("last_volume").alias("current_volume"), *_month_figures(pick),
                    *_periods_figures(periods)))


def capture_metrics(bars: DataFrame, as_of: dt.date, min_days: int = 5,
                    periods=TRAILING_PERIODS) -> DataFrame:
    """Every bar-derived figure of the capture, the bars read once.

    ``bars`` should already be limited to the capture's history. Only tickers
    with a reporting month are returned; ``has_history`` is always true here.
    """
    as_of = as_date(as_of)
    return span_metrics(capture_spans(bars, [as_of], periods), as_of, min_days, periods)
