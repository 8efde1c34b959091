"""Token ids on disk in directly addressable codes.

An id is cut into chunks of ``CHUNK_BITS``. Level 0 holds the lowest chunk of
every id; a bitmap says which ids go on, and the next level holds the next chunk
of those alone. The number of set bits before each 64-bit word of a bitmap is
stored with it, so the place of any id on every level, and with it the id, is
found without decoding others. A block is one row of a Parquet table.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.config import table_dir
from tickerlake.llm.tokens import encode_texts

CHUNK_BITS = 8
END_ID = 2
SCHEMA = ("shard int, block int, n_tokens long, doc_ids array<long>, doc_starts array<long>, "
          "chunks array<binary>, bitmaps array<binary>, ranks array<binary>")


def encode_ids(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """(chunks, continuation bitmaps, rank directories), one of each per level."""
    chunks, bitmaps, ranks = [], [], []
    rest = ids.astype(np.uint32)
    while True:
        more = rest >= 1 << CHUNK_BITS
        chunks.append((rest & ((1 << CHUNK_BITS) - 1)).astype(np.uint8).tobytes())
        bits = np.zeros(-(-len(rest) // 64) * 64, dtype=bool)
        bits[:len(rest)] = more
        per_word = bits.reshape(-1, 64).sum(axis=1)
        bitmaps.append(np.packbits(bits, bitorder="little").tobytes())
        ranks.append((np.cumsum(per_word) - per_word).astype("<u4").tobytes())
        if not more.any():
            return chunks, bitmaps, ranks
        rest = rest[more] >> CHUNK_BITS


def read_ids(chunks: list[bytes], bitmaps: list[bytes], ranks: list[bytes], at: np.ndarray) -> np.ndarray:
    """The ids at the given places of a block, each found through the rank directories."""
    at = np.asarray(at, dtype=np.int64)
    ids, open_ = np.zeros(len(at), dtype=np.uint32), np.arange(len(at))
    for level, (chunk, bitmap, rank) in enumerate(zip(chunks, bitmaps, ranks)):
        ids[open_] |= np.frombuffer(chunk, np.uint8)[at].astype(np.uint32) << np.uint32(CHUNK_BITS * level)
        words = np.frombuffer(bitmap, "<u8")[at >> 6]
        bit = (at & 63).astype(np.uint64)
        more = (words >> bit) & np.uint64(1) == 1
        before = np.bitwise_count(words & ((np.uint64(1) << bit) - np.uint64(1)))
        at = (np.frombuffer(rank, "<u4")[at >> 6].astype(np.int64) + before)[more]
        open_ = open_[more]
        if not len(open_):
            break
    return ids


def write_token_store(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Write the ids of every document, each with an end id, in ascending doc_id order.

    Shards hold ascending ranges of doc_id, blocks ascending parts of a shard. A null or
    empty text is its end id alone; rows without doc_id come first; repeated rows are all stored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        for block, (part, encoded) in enumerate(encode_texts(batches, tokenizer)):
            sizes = np.array([len(e) + 1 for e in encoded])
            end = np.array([END_ID], dtype=np.uint32)
            ids = np.concatenate([x for e in encoded for x in (e, end)])
            row = {"shard": shard, "block": block, "n_tokens": len(ids), "doc_ids": part["doc_id"].to_pylist(),
                   "doc_starts": (np.cumsum(sizes) - sizes).tolist()}
            row |= dict(zip(("chunks", "bitmaps", "ranks"), encode_ids(ids)))
            yield pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("shard", pa.int32()), ("block", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("doc_starts", pa.list_(pa.int64())), *((c, pa.list_(pa.binary())) for c in ("chunks", "bitmaps", "ranks"))]))

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SCHEMA).write.mode("errorifexists").parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    blocks = spark.read.schema(SCHEMA).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    # One row per shard, not per document, so the running total over all shards is small.
    shards = shards.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("block")
    places = (blocks.select("shard", "block", "n_tokens")
              .withColumn("block_start", F.sum("n_tokens").over(within) - F.col("n_tokens"))
              .join(shards, "shard").select("shard", "block", (F.col("block_start") + F.col("shard_start")).alias("start")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                edges = np.append(row["doc_starts"], row["n_tokens"]).astype(np.int64)
                ids = read_ids(row["chunks"], row["bitmaps"], row["ranks"], np.arange(row["n_tokens"])).astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(edges[:-1] + row["start"]), pa.array(np.diff(edges)),
                     pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(edges, edges[1:])], pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.join(places, ["shard", "block"]).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_store_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the ids of every document and list what the files hold."""
    path = f"{table_dir(spark, sf_dir, 'token_store')}/{uuid.uuid4().hex}"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_store(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer, path)
    return read_token_store(spark, path)
