"""Best-fit packing of tokenised documents into training sequences.

Pieces are packed in groups of bounded size. Nearly full sequences are finished;
the others travel on as single items and are packed again in fewer groups, down
to a single one.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.tokens import encode_texts
from tickerlake.sources.store import materialize

LENGTH = 2048
END_ID = 0
#: Items that one task packs.
GROUP_ITEMS = 50_000
#: Share of the open sequences that a pass over several groups must save for another one to follow.
LEAST_SAVING = 0.001
#: Free tokens up to which a sequence is finished before the last pass.
NEARLY_FULL = 2


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of every item by best-fit decreasing: the fullest bin that still takes it, else a new one."""
    bins = np.zeros(len(sizes), dtype=np.int64)
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, used = 0, 0
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = free[room].pop()
            if not free[room]:
                open_rooms &= ~(1 << room)
        else:
            room, chosen, used = capacity, used, used + 1
        bins[i] = chosen
        if room > size:
            free[room - size].append(chosen)
            open_rooms |= 1 << (room - size)
    return bins


def _pieces(tokenizer: str, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, encoded in encode_texts(batches, tokenizer):
            rows = []
            for key, ids in zip(part["doc_id"].to_pylist(), encoded):
                ids = np.append(ids, np.array([END_ID], "<u4"))
                rows += [(key, k, a, len(ids[a:a + capacity]), zlib.crc32(ids[a:a + capacity].tobytes()))
                         for k, a in enumerate(range(0, len(ids), capacity))]
            columns = zip(*rows)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return cut


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = LENGTH) -> DataFrame:
    """Per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    A null or empty text is a document of its end token alone. Documents longer
    than a sequence are cut into full pieces and a rest. Repeated rows are packed
    once each. An empty table gives no rows.
    """
    pieces = materialize(docs.select("doc_id", "text").mapInArrow(
        _pieces(tokenizer, capacity), "doc_id long, piece int, start long, length long, ids_crc32 long")
        .withColumn("item", F.monotonically_increasing_id()))
    full = pieces.where(F.col("length") == capacity).select("item", F.col("item").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    items = pieces.where(F.col("length") < capacity).select(F.col("item").alias("id"), F.col("length").alias("fill"),
                                                            F.array("item").alias("members"), F.array("length").alias("lengths"))

    def pack(table: pa.Table) -> pa.Table:
        fill = table["fill"].to_numpy()
        bins = best_fit(fill, capacity)
        order = np.argsort(bins, kind="stable")
        edges = np.flatnonzero(np.diff(bins[order], prepend=-1, append=-1))
        members, lengths = table["members"].to_pylist(), table["lengths"].to_pylist()
        groups = [order[a:b] for a, b in zip(edges, edges[1:])]
        return pa.table({
            "id": pa.array([members[g[0]][0] for g in groups], pa.int64()),
            "fill": pa.array([int(fill[g].sum()) for g in groups], pa.int64()),
            "members": pa.array([[m for i in g for m in members[i]] for g in groups], pa.list_(pa.int64())),
            "lengths": pa.array([[m for i in g for m in lengths[i]] for g in groups], pa.list_(pa.int64()))})

    done, count = [], items.count()
    while count:
        groups = -(-count // GROUP_ITEMS)
        spread = items.withColumn("group", F.pmod(F.xxhash64("id", F.lit(count)), F.lit(groups)))
        packed = materialize(spread.groupBy("group").applyInArrow(pack, "id long, fill long, members array<long>, lengths array<long>"))
        done.append(packed.where(F.col("fill") >= capacity - NEARLY_FULL))
        items = packed.where(F.col("fill") < capacity - NEARLY_FULL)
        before, count = count, items.count()
        # Sequences that no longer fit into one group and hardly merge are full of pieces too large to share one.
        if groups == 1 or count > GROUP_ITEMS and count > (1 - LEAST_SAVING) * before:
            break
    for part in [*done, items]:
        offsets = F.expr("transform(sequence(1, size(members)), i -> struct(members[i - 1] AS item, id AS sequence_id, "
                         "aggregate(slice(lengths, 1, i - 1), 0L, (s, x) -> s + x) AS offset))")
        full = full.union(part.select(F.inline(offsets)))
    return pieces.join(full, "item").drop("item")


def packing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def pack_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: the packed sequences of what the earlier stages kept."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
