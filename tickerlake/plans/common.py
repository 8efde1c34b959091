"""Shared pieces of the jobs: default parameters, input scans and session set-up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickerlake.functions.dates import as_date
from tickerlake.operators.bars import daily_bars, scan_bars
from tickerlake.sources import tables

# Default effective date of the jobs and the benchmarks the tables carry.
DEFAULT_AS_OF = dt.date(2024, 12, 20)
DEFAULT_BENCHMARKS = "QZWLD,QZTEC"


def bars(spark: SparkSession, root: str, start: dt.date | None = None,
         end: dt.date | None = None, daily: DataFrame | None = None) -> DataFrame:
    """Clean daily bars, optionally limited to [start, end].

    They come from ``daily``, a bars table stored by an earlier ingest, when it
    is given, else from the feed under ``root``.
    """
    if daily is not None:
        return scan_bars(daily, start=start, end=end and as_date(end) + dt.timedelta(days=1))
    return daily_bars(tables.read_bar_feed(spark, root), start, end)

