"""File order of Parquet rows: the (file, index) key sorts rows as the global row numbers do."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tickerlake.functions.dates import date_stamps
from tickerlake.sources import tables


def test_file_position_sorts_like_file_order(spark):
    path = tempfile.mkdtemp(prefix="file-order-") + "/t.parquet"
    (spark.range(0, 500).withColumn("k", (F.col("id") * 7919 % 13).cast("int"))
     .repartition(5).write.parquet(path))
    numbered = tables.with_file_order(spark.read.parquet(path)).select("row_no", "id")
    keyed = tables.with_file_position(spark.read.parquet(path)).select("row_no", "id")
    by_number = [r.id for r in numbered.orderBy("row_no").collect()]
    by_position = [r.id for r in keyed.orderBy("row_no").collect()]
    assert by_number == by_position
    assert sorted(r.row_no for r in numbered.collect()) == list(range(500))

    # The first row of each key in file order is the same under both keys.
    def first(df):
        k = tables.read_table(spark, path)
        return {r.k: r.id for r in df.join(k.select("id", "k"), "id")
                .groupBy("k").agg(F.min_by("id", F.col("row_no")).alias("id")).collect()}
    assert first(numbered) == first(keyed)


def test_date_stamps_are_in_utc(spark):
    made = spark.sql("SELECT timestamp_micros(1734728399000000) AS ts").select(date_stamps(F.col("ts")).alias("s")).first().s
    assert tuple(made) == ("2024-12-20T20:59:59", "2024", "2024-12-20", "20241220_205959")
