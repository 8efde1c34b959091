"""Sets of tables that are published whole.

The files of a new version go to folders of their own. Rows appended to the
list of versions then name all its parts; they are one Parquet file, which Spark
moves into place in a single step, so readers see either the whole new version
or still the one before. Nothing is ever overwritten: a crash leaves unlisted
folders behind, and earlier versions stay readable until their storage expires.
One writer publishes at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.sources.store import table_exists

_SCHEMA = "version int, label string, part string, path string"


def _listed(root: str) -> str:
    return f"{root}/versions"


def versions(spark: SparkSession, root: str) -> DataFrame:
    """One row per version and part: version (from 1), its label, the part's name and its folder under ``root``."""
    if not table_exists(spark, _listed(root)):
        return spark.createDataFrame([], _SCHEMA)
    return spark.read.schema(_SCHEMA).parquet(_listed(root))


def latest_version(spark: SparkSession, root: str) -> int:
    """Number of the current version, 0 when nothing is published."""
    return versions(spark, root).agg(F.max("version")).first()[0] or 0


def parts(spark: SparkSession, root: str, version: int | None = None) -> dict[str, str]:
    """Folders of the parts of one version, the current one by default."""
    version = latest_version(spark, root) if version is None else version
    return {r.part: r.path for r in versions(spark, root).filter(F.col("version") == version).collect()}


def publish(spark: SparkSession, root: str, releases: list[tuple[str, dict[str, str]]]) -> int:
    """Publish one version per release, a label with its new parts; parts it does not bring stay as they were.

    The folders, relative to ``root``, must be complete. All releases appear at once. Returns the current version.
    """
    number = latest_version(spark, root)
    known, rows = parts(spark, root, number), []
    for label, new in releases:
        number, known = number + 1, known | new
        rows += [(number, label, part, path) for part, path in sorted(known.items())]
    if rows:
        spark.createDataFrame(rows, _SCHEMA).coalesce(1).write.mode("append").parquet(_listed(root))
    return number


def return_to(spark: SparkSession, root: str, version: int) -> int:
    """Make the parts of an earlier version current again, as a version of their own."""
    rows = versions(spark, root).filter(F.col("version") == version).collect()
    if not rows:
        raise ValueError(f"there is no version {version}")
    number = latest_version(spark, root) + 1
    again = [(number, r.label, r.part, r.path) for r in rows]
    spark.createDataFrame(again, _SCHEMA).coalesce(1).write.mode("append").parquet(_listed(root))
    return number


def read_part(spark: SparkSession, root: str, name: str, version: int | None = None) -> DataFrame:
    """The table published as ``name``, or all parts below ``name/`` together."""
    folders = [f"{root}/{path}" for part, path in sorted(parts(spark, root, version).items())
               if part == name or part.startswith(f"{name}/")]
    if not folders:
        raise ValueError(f"no part {name!r} is published under {root}")
    return spark.read.option("mergeSchema", "true").parquet(*folders)
