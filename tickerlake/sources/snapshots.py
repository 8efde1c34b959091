"""The snapshot history on disk.

Dated snapshots live under ``<root>`` partitioned by ``year``, ``month`` and
``snapshot_date``; writing a date replaces only that date's partition
(dynamic partition overwrite), so reruns are idempotent and other dates are
untouched. Run copies live under their own root partitioned by ``run_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions.dates import as_date, utc_instant
from tickerlake.sources.store import table_exists, write_table

# Partition values are read back with these types, not inferred.
_PARTITION_TYPES = {"year": "int", "month": "int", "snapshot_date": "date", "run_id": "string"}


def write_snapshot(snapshot: DataFrame, root: str, as_of: dt.date) -> None:
    """Store ``snapshot`` as the partition of ``as_of``, replacing any earlier copy of that date."""
    as_of = as_date(as_of)
    dated = (snapshot.withColumn("snapshot_date", F.lit(as_of))
             .withColumn("year", F.lit(as_of.year)).withColumn("month", F.lit(as_of.month)))
    write_table(dated, root, partition_by=["year", "month", "snapshot_date"], mode="overwrite", dynamic=True)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The whole dated history, schemas of older snapshots merged, partition columns typed."""
    return _typed(spark.read.option("mergeSchema", "true").option("basePath", root).parquet(root))


def _typed(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast(_PARTITION_TYPES[c]).alias(c) if c in _PARTITION_TYPES else F.col(c) for c in df.columns])


def read_snapshot_date(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """One stored date; only the files of its partition are opened."""
    as_of = as_date(as_of)
    partition = f"{root}/year={as_of.year}/month={as_of.month}/snapshot_date={as_of}"
    return _typed(spark.read.option("mergeSchema", "true").option("basePath", root).parquet(partition))


def stored_dates(spark: SparkSession, root: str) -> set[dt.date]:
    """Snapshot dates already in the history (read from the partition listing)."""
    if not table_exists(spark, root):
        return set()
    rows = read_history(spark, root).select("snapshot_date").distinct().collect()
    return {r[0] for r in rows}


def run_stamp(run_ts: dt.datetime) -> str:
    """``yyyyMMdd_HHmmss`` of a run time in UTC."""
    return utc_instant(run_ts).astimezone(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")


def archive_snapshot(snapshot: DataFrame, root: str, run_ts: dt.datetime) -> str:
    """Add a copy of ``snapshot`` for this run; a run within the same second replaces its copy."""
    stamp = run_stamp(run_ts)
    write_table(snapshot.withColumn("run_id", F.lit(stamp)), root, partition_by=["run_id"],
                mode="overwrite", dynamic=True)
    return stamp


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    return (spark.read.option("mergeSchema", "true").parquet(root)
            .withColumn("run_id", F.col("run_id").cast(T.StringType())))


def publish_latest(history: DataFrame, path: str) -> None:
    """Overwrite the fixed-path latest copy with ``history`` (already the latest rows)."""
    write_table(history, path, mode="overwrite")
