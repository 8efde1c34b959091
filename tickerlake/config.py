"""Where jobs keep their outputs and checkpoints.

Outputs go under ``spark.tickerlake.outputRoot`` when it is set, else under the
session's warehouse folder. Each input folder gets its own namespace there, so
two data sets never share a table. Lineage is cut in ``spark.checkpoint.dir``,
the shared folder a cluster names for checkpoints.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

OUTPUT_ROOT_KEY = "spark.tickerlake.outputRoot"


def _clean(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_ROOT_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/tickerlake"
    return root.rstrip("/")


def dataset_dir(spark: SparkSession, tables_root: str) -> str:
    """Output namespace for the data set read from ``tables_root``."""
    base = os.path.basename(os.path.normpath(_clean(tables_root))) or "tables"
    tag = re.sub(r"[^A-Za-z0-9_.-]", "_", base)
    digest = hashlib.sha1(os.path.normpath(tables_root).encode()).hexdigest()[:8]
    return f"{output_root(spark)}/{tag}-{digest}"


def table_dir(spark: SparkSession, tables_root: str, name: str) -> str:
    return f"{dataset_dir(spark, tables_root)}/{name}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``, a shared folder on a cluster).

    When the session names none, checkpoints go under the output root, which
    is itself shared storage.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return d or f"{output_root(spark)}/_checkpoints"
