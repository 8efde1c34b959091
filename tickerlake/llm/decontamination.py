"""Benchmark passages inside training documents.

Documents and benchmark items meet on pairs of adjacent words. In an alignment every
step from one matching word to the next either is such a shared pair or costs an edit,
so a score bounds from below how many pairs of the item the document must hold. Every
document that holds as many is confirmed by a Smith-Waterman alignment over whole words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.words import slices, split_words, windows

SEED_WORDS = 2
#: Items of fewer words are found only as a whole text.
LEAST_WORDS = 4
_WHOLE = np.uint64(0xD6E8FEB86659FD93)
MATCH, MISMATCH, GAP = 2, -1, -1
#: Share of an item's perfect alignment score from which a document counts as contaminated.
MIN_SCORE = 0.6


def align(text: np.ndarray, item: np.ndarray) -> int:
    """Best local alignment score of two word sequences; one vectorised row per word of the item."""
    ramp = np.arange(len(text) + 1) * -GAP
    row = np.zeros(len(text) + 1, dtype=np.int64)
    best = 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        np.maximum(new[1:], row[:-1] + np.where(text == word, MATCH, MISMATCH), out=new[1:])
        row = np.maximum.accumulate(new + ramp) - ramp
        best = max(best, int(row.max()))
    return best


def _seeds(items: bool):
    """Seeds of every text: its word pairs, and a seed of its own for a short text. A short item has only the latter."""
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part["text"], lower=True)
                short = words.counts < LEAST_WORDS
                hashes, owner, _ = windows(words, SEED_WORDS)
                whole, of, _ = windows(words, LEAST_WORDS, short=True)
                if items:
                    hashes, owner = hashes[~short[owner]], owner[~short[owner]]
                hashes, owner = np.concatenate([hashes, whole[short[of]] ^ _WHOLE]), np.concatenate([owner, of[short[of]]])
                order = np.argsort(owner, kind="stable")
                edges = pa.array(np.searchsorted(owner[order], np.arange(len(part) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(words.counts, pa.int64()), pa.ListArray.from_arrays(edges, pa.array(hashes[order].view(np.int64)))],
                    names=["id", "words", "seeds"])
    return seeds


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            text, item = split_words(part["text"], lower=True), split_words(part["item"], lower=True)
            scores = []
            for i in range(len(part)):
                words = item.hashes[item.first[i]:item.first[i + 1]]
                scores.append(align(text.hashes[text.first[i]:text.first[i + 1]], words) / (MATCH * len(words)))
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["item_id"], pa.array(scores, pa.float64())],
                                             names=["doc_id", "item_id", "score"])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score) of every document that holds a copy or an edited copy of an item.

    Null and empty texts match nothing, and neither do rows without an id.
    Items of fewer than four words are matched as a whole text; those of four or five words need two
    adjacent words in common. Of repeated rows the best score counts.
    """
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    schema = "id long, words long, seeds array<long>"
    in_items = (items.select(F.col("item_id").alias("id"), "text").mapInArrow(_seeds(True), schema)
                .select(F.col("id").alias("item_id"), "words", F.explode("seeds").alias("seed"))
                .groupBy("item_id", "seed").agg(F.count("*").alias("places"), F.min("words").alias("words")))
    in_docs = (texts.select(F.col("doc_id").alias("id"), "text").mapInArrow(_seeds(False), schema)
               .select(F.col("id").alias("doc_id"), F.explode("seeds").alias("seed")))
    shared = in_docs.join(in_items.select("seed").distinct(), "seed", "left_semi").distinct()
    # With m of n words matching, a score s takes at most MATCH * (m - s * n) edits, which leaves (MATCH * s - 1) * n - 1 pairs.
    pairs = (shared.join(in_items, "seed").groupBy("doc_id", "item_id").agg(F.sum("places").alias("places"), F.min("words").alias("words"))
             .where(F.col("places") + 1.001 >= (MATCH * MIN_SCORE - 1) * F.col("words")).select("doc_id", "item_id"))
    return (texts.join(pairs, "doc_id").join(items.withColumnRenamed("text", "item"), "item_id")
            .select("doc_id", "item_id", "text", "item")
            .mapInArrow(_aligned, "doc_id long, item_id long, score double").where(F.col("score") >= MIN_SCORE)
            .groupBy("doc_id", "item_id").agg(F.max("score").alias("score")))


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the alignment score of each pair."""
    return benchmark_matches(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: documents that contain a benchmark item go."""
    found = benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
