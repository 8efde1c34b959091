"""Keep the bars table and monthly OHLCV current from the bar feed read as a stream.

The feed delivers bars late and corrects them later, so neither table can be
a running aggregate: a correction must replace a bar, not add to it. Both
tables only ever grow, and are reduced when they are read:

1. a micro-batch is dated, reduced to its preferred delivery per bar and
   appended to the bars table, which is partitioned by trade month;
2. readers keep the preferred delivery of every stored bar;
3. the months of the symbols in the batch are computed anew from the stored bars and
   appended to the monthly table with the number of the batch; readers keep
   the latest row of every symbol and month.

No stored file is ever replaced or removed, so a crash at any point loses
nothing, and a replayed batch adds rows that readers reduce to the same result.
A late row lands in an older month; none is dropped for being late.
:func:`compact_bars` writes the reduced bars as a new table when the old one has grown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerlake.operators import bars as B
from tickerlake.schemas import BAR_COLUMNS, BAR_FEED

_SOURCE = ["bar_ts", "exchange_tz", "feed"]


def _append(df: DataFrame, table: str, date: str) -> None:
    # Late rows reach back to old months: rows are gathered by month, or every task would write a file into each of them.
    (df.withColumn("trade_month", F.date_format(date, "yyyy-MM")).hint("rebalance", "trade_month").write.mode("append")
     .option("compression", "snappy").partitionBy("trade_month").parquet(table))


def append_feed_batch(batch: DataFrame, table: str) -> None:
    """Add the preferred deliveries among raw feed rows to the bars table at ``table``."""
    _append(B.latest_delivery(B.with_trade_date(batch), _SOURCE), table, "trade_date")


def stored_bars(spark: SparkSession, table: str, touched: DataFrame | None = None) -> DataFrame:
    """The preferred delivery of every stored bar with its source columns, or of the ``touched`` (symbol, trade_month) only.

    Only the partitions of touched months are read. Stored rows repeat a bar once
    a batch at most, so they are dealt by ticker right away; bars and months are
    then told apart without another shuffle.
    """
    rows = spark.read.parquet(table)
    if touched is not None:
        # One value per calendar month.
        months = [r[0] for r in touched.select("trade_month").distinct().collect()]
        rows = rows.filter(F.col("trade_month").isin(months)).join(touched, ["symbol", "trade_month"], "left_semi")
    return B.latest_delivery(rows.repartition("symbol"), _SOURCE)


def compact_bars(spark: SparkSession, table: str, target: str) -> None:
    """Write the bars of ``table`` without superseded deliveries as a new table at ``target``.

    The old table stays. A stopped stream can go on with ``target`` and its old checkpoint.
    """
    _append(stored_bars(spark, table), target, "trade_date")


def monthly_ohlcv(bars: DataFrame) -> DataFrame:
    """One row per symbol and calendar month of its bars.

    open of the first bar, close of the last, the highest high and lowest low
    (nulls skipped), the sum of non-null volumes (0 when none) and the count.
    """
    return (bars.groupBy("symbol", F.trunc("trade_date", "month").alias("month"))
            .agg(F.min_by("open", "trade_date").alias("open"),
                 F.max("high").alias("high"),
                 F.min("low").alias("low"),
                 F.max_by("close", "trade_date").alias("close"),
                 F.coalesce(F.sum("volume"), F.lit(0)).cast("long").alias("volume"),
                 F.count(F.lit(1)).alias("bars")))


def refresh_monthly(batch: DataFrame, bars_table: str, monthly_table: str, batch_id: int) -> None:
    """Compute the months that raw feed rows touch anew from the bars table and add them to the monthly table."""
    touched = B.with_trade_date(batch).select("symbol", F.date_format("trade_date", "yyyy-MM").alias("trade_month")).distinct()
    monthly = monthly_ohlcv(stored_bars(batch.sparkSession, bars_table, touched))
    _append(monthly.withColumn("batch_id", F.lit(batch_id).cast("long")), monthly_table, "month")


def feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed arriving as Parquet files in ``landing``, read as a stream with the feed schema."""
    reader = spark.readStream.schema(BAR_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _start(feed: DataFrame, merge, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = feed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def upsert_bar_stream(feed: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that adds every micro-batch of ``feed`` to the bars table."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        append_feed_batch(batch, table)

    return _start(feed, merge, checkpoint, available_now)


def monthly_bar_stream(feed: DataFrame, bars_table: str, monthly_table: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start the stream that adds each micro-batch to the bars table and refreshes its months."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        append_feed_batch(batch, bars_table)
        refresh_monthly(batch, bars_table, monthly_table, batch_id)
        batch.unpersist()

    return _start(feed, merge, checkpoint, available_now)


def read_bars(spark: SparkSession, table: str) -> DataFrame:
    """The bars table in its published columns."""
    return stored_bars(spark, table).select(*BAR_COLUMNS, "fetched_at")


def read_monthly(spark: SparkSession, table: str) -> DataFrame:
    """The monthly table in its published columns."""
    columns = ["open", "high", "low", "close", "volume", "bars"]
    latest = F.max_by(F.struct(*columns), "batch_id").alias("_latest")
    return spark.read.parquet(table).groupBy("symbol", "month").agg(latest).select("symbol", "month", "_latest.*")
