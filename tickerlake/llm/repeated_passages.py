"""Removal of passages that occur more than once in a corpus.

Every run of ``window`` words gets a Rabin-Karp hash. Documents are dealt into
buckets; a bucket sends its distinct hashes, packed, to the task that counts
them, and gets back those that start anywhere else. Overlapping repeated windows
merge into maximal intervals, which are removed. A passage that a third of all
documents share reaches the counting task once per bucket, not once per document.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.words import slices, split_words, windows

BUCKET_CHARS = 6_000_000


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Per row: doc_id, n_words, n_removed, spans (word intervals removed) and the kept text.

    Null and empty texts have no words and an empty kept text. Repeated rows
    are copies of each other, so their windows repeat. An empty table gives no rows.
    """
    spark = docs.sparkSession
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-chars // BUCKET_CHARS))
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int").alias("bucket"))

    def hashes_of(table: pa.Table):
        for batch in table.select(["text"]).combine_chunks().to_batches():
            for part in slices(batch):
                words = split_words(part["text"])
                yield part, words, *windows(words, window)

    def send(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        found = [h for _, _, h, _, _ in hashes_of(table)]
        values, counts = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
        target = (values % np.uint64(n)).astype(np.int32)
        order = np.argsort(target, kind="stable")
        edges = np.searchsorted(target[order], np.arange(n + 1))
        rows = [(p, order[a:b]) for p, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
        return pa.table({
            "bucket": pa.array([key[0].as_py()] * len(rows), pa.int32()),
            "part": pa.array([p for p, _ in rows], pa.int32()),
            "hashes": pa.array([values[i].tobytes() for _, i in rows], pa.binary()),
            "again": pa.array([np.packbits(counts[i] > 1).tobytes() for _, i in rows], pa.binary())})

    def count(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(x.as_py(), np.uint64) for x in table["hashes"]]
        again = [np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=len(s)).astype(bool)
                 for x, s in zip(table["again"], sent)]
        every = np.concatenate(sent)
        order = np.argsort(every, kind="stable")
        same = every[order][1:] == every[order][:-1]
        repeated = np.concatenate(again)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        cut = np.split(repeated, np.cumsum([len(s) for s in sent])[:-1])
        return pa.table({"bucket": table["bucket"].cast(pa.int32()),
                         "hashes": pa.array([s[r].tobytes() for s, r in zip(sent, cut)], pa.binary())})

    def mark(table: pa.Table, answers: pa.Table) -> pa.Table:
        repeated = np.sort(np.concatenate([np.zeros(0, np.uint64)] + [np.frombuffer(x.as_py(), np.uint64) for x in answers["hashes"]]))
        n_words, n_removed, spans, kept = [], [], [], []
        for part, words, hashes, _, at in hashes_of(table):
            place = np.searchsorted(repeated, hashes)
            hit = at[repeated[np.minimum(place, len(repeated) - 1)] == hashes] if len(repeated) else at[:0]
            step = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(step, hit, 1)
            np.add.at(step, hit + window, -1)
            gone = np.cumsum(step[:-1]) > 0
            for i, text in enumerate(part["text"].to_pylist()):
                mask = gone[words.first[i]:words.first[i + 1]]
                tokens = (text or "").encode().split()
                edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
                n_words.append(len(mask))
                n_removed.append(int(mask.sum()))
                spans.append(edges.reshape(-1, 2).tolist())
                kept.append(b" ".join(compress(tokens, ~mask)).decode())
        return pa.table({"doc_id": table["doc_id"], "n_words": pa.array(n_words, pa.int64()),
                         "n_removed": pa.array(n_removed, pa.int64()),
                         "spans": pa.array(spans, pa.list_(pa.list_(pa.int64()))), "text": pa.array(kept, pa.string())})

    sent = dealt.groupBy("bucket").applyInArrow(send, "bucket int, part int, hashes binary, again binary")
    answers = sent.groupBy("part").applyInArrow(count, "bucket int, hashes binary")
    return dealt.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(
        mark, "doc_id long, n_words long, n_removed long, spans array<array<long>>, text string")


def passage_removal_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing passages of 35 repeated words leaves of every document."""
    kept = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
