"""The company master delivered as CSV, and its conversion to Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.sources.store import write_table

# Reading a master: only an empty field is missing; words such as NA, N/A or
# null are tickers or names and stay text, and padding is kept.
_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "mode": "FAILFAST",
}

# Headquarters coordinates are numbers; every other master column is text.
NUMERIC_MASTER_COLUMNS = ("HQ_Lat", "HQ_Lon")


def read_master_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a master CSV with a header, typing coordinates as doubles and everything else as text.

    Without a schema, the header decides the columns: all are read as text
    (so no ticker is mistaken for a number or a missing value) and the
    coordinate columns are then cast to double.
    """
    reader = spark.read.options(**_READ_OPTIONS)
    if schema is not None:
        return reader.schema(schema).csv(path)
    raw = reader.option("inferSchema", "false").csv(path)
    return raw.select(*[F.col(c).cast("double").alias(c) if c in NUMERIC_MASTER_COLUMNS else F.col(c)
                        for c in raw.columns])


def write_master_csv(df: DataFrame, path: str) -> None:
    """Write a master as CSV: every text field quoted, inner quotes doubled, NULL as an empty field."""
    (df.write.mode("overwrite").option("header", "true").option("quoteAll", "true")
     .option("escape", '"').option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def csv_to_parquet(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Convert a master CSV to Snappy Parquet, read it back and count rows and columns on both sides."""
    source = read_master_csv(spark, src)
    write_table(source, dst)
    written = spark.read.parquet(dst)
    return spark.createDataFrame(
        [(source.count(), len(source.columns), written.count(), len(written.columns))],
        "source_rows bigint, source_columns bigint, written_rows bigint, written_columns bigint")
