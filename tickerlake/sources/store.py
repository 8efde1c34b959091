"""Parquet tables written by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite", dynamic: bool = False) -> None:
    """Write ``df`` as Snappy Parquet.

    With ``dynamic`` an overwrite replaces only the partitions present in
    ``df`` and leaves the others in place.
    """
    writer = df.write.mode(mode).option("compression", "snappy")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
    except Exception as err:  # Spark raises AnalysisException for a missing or empty path
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err) or "does not exist" in str(err):
            return False
        raise
    return True


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the session's checkpoint folder.

    Used before overwriting a table that ``df`` was read from: the checkpoint
    files live on the shared checkpoint folder, so losing an executor after
    this point does not lose the data.
    """
    from tickerlake.config import checkpoint_dir

    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
    return df.checkpoint(eager=True)
