"""From raw documents to packed training sequences, one written stage after another."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickerlake.config import table_dir
from tickerlake.llm.decontamination import drop_contaminated
from tickerlake.llm.near_duplicates import drop_near_duplicates
from tickerlake.llm.packing import pack_corpus
from tickerlake.llm.secret_scan import mask_secrets
from tickerlake.llm.toxicity import drop_toxic

STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents; each is written as Parquet and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    base = f"{table_dir(spark, sf_dir, 'corpus_pipeline')}/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
