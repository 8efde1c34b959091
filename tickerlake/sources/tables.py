"""Scans of the input tables.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part files).
The feed, profile and cash-flow tables are read with declared schemas; the
company master and snapshots keep an open schema because their columns vary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet master or snapshot; a missing path raises an error."""
    return spark.read.parquet(path)


def read_bar_feed(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.BAR_FEED).parquet(table_path(root, "bar_feed"))


def read_profile_pulls(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.PROFILE_PULLS).parquet(table_path(root, "profile_pulls"))


def read_cashflow_lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.CASHFLOW_LINES).parquet(table_path(root, "cashflow_lines"))


def read_snapshot_archive(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(table_path(root, "snapshot_archive"))


def read_companies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(root, "companies"))


def with_file_order(df: DataFrame, name: str = "row_no") -> DataFrame:
    """Add the 0-based position of each row in file order (files by path, rows by index).

    Each file's row count is aggregated to one row per file, the running
    offsets are computed over that per-file table and joined back, so no task
    ever holds more than one file's rows. ``df`` must come straight from a
    Parquet scan, whose ``_metadata`` column gives the file and row index.
    """
    meta = df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row_index"))
    per_file = meta.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    # One row per file: the running sum is over file names, not over rows.
    offsets = per_file.select(
        "_file",
        (F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    out = (meta.join(F.broadcast(offsets), "_file")
           .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_row_index"))
           .drop("_file", "_row_index", "_offset"))
    return out.select(name, *[c for c in df.columns])


def with_file_position(df: DataFrame, name: str = "row_no") -> DataFrame:
    """Add ``name``: the (file path, row index) pair of each row, which sorts rows in file order.

    Enough wherever only the order matters (the first row of a key in file
    order): unlike :func:`with_file_order` it needs no count per file and no
    second scan. ``df`` must come straight from a Parquet scan.
    """
    position = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index"))
    return df.select(position.alias(name), *[c for c in df.columns])
