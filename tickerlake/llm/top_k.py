"""Exact top-k search by inner product with MaxScore.

A query's components are its terms. In every shard a term has a bound on what it
can add to a score. The terms with small bounds that together cannot lift a row
into the top k are non-essential: the postings of the others are traversed, and
non-essential ones are probed only for rows that are still competitive.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8_192
QUERY_ROWS = 4_096
_PROBE = 8


def max_score(postings: np.ndarray, low: np.ndarray, high: np.ndarray, query: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, scores) of at least the k best columns of ``postings`` (terms by rows), ties included; ``own`` rows are left out."""
    least, most = np.minimum(query * low, query * high), np.maximum(query * low, query * high)
    order = np.argsort(least - most, kind="stable")
    # What the terms after the first i can add at most.
    rest = np.append(np.cumsum(most[order][::-1])[::-1], 0)
    allowed = np.ones(postings.shape[1], dtype=bool)
    allowed[own] = False
    some = np.flatnonzero(allowed)[:8 * k]
    floor = np.partition(query @ postings[:, some], -k)[-k] if len(some) >= k else -np.inf
    base = np.cumsum(np.append(0, least[order]))
    essential = max(1, int(np.searchsorted(-(base + rest), -floor, side="right")))
    essential = min(essential, len(order))
    scores = query[order[:essential]] @ postings[order[:essential]]
    rows = np.flatnonzero(allowed & (scores + rest[essential] >= floor))
    scores = scores[rows]
    for a in range(essential, len(order), _PROBE):
        terms = order[a:a + _PROBE]
        scores = scores + query[terms] @ postings[np.ix_(terms, rows)]
        if len(rows) > k:
            left = rest[min(a + _PROBE, len(order))]
            still = scores + left >= floor
            rows, scores = rows[still], scores[still]
    return rows, scores


def top_k_inner_product(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of the k best rows for each query, ties to the smaller vec_id.

    Both tables have vec_id and ``codes``, an array of integers. Rows with a null in either, or with another
    number of components than the query, take no part; a query never finds its own vec_id. Repeated rows count once.
    """
    usable = "vec_id IS NOT NULL AND codes IS NOT NULL AND size(codes) > 0 AND NOT exists(codes, x -> x IS NULL)"
    vectors = vectors.select("vec_id", "codes").where(usable).distinct()
    queries = queries.select("vec_id", "codes").where(usable).distinct()
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    key = F.xxhash64("vec_id", "codes")
    left = vectors.select("vec_id", "codes", F.pmod(key, F.lit(shards)).alias("shard"),
                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.size("codes").alias("width"))
    right = queries.select("vec_id", "codes", F.explode(F.expr(f"sequence(0L, {shards - 1}L)")).alias("shard"),
                           F.pmod(key, F.lit(blocks)).cast("int").alias("block"), F.size("codes").alias("width"), key.alias("query_key"))

    def matrix(table: pa.Table) -> np.ndarray:
        codes = table["codes"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)
        # Doubles hold these sums exactly up to 2**53.
        small = not codes.size or float(np.abs(codes.astype(float)).max()) ** 2 * codes.shape[1] < 2.0 ** 52
        return codes.astype(float) if small else codes.astype(object)

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if len(rows) and len(asked):
            ids, postings = rows["vec_id"].to_numpy(), np.ascontiguousarray(matrix(rows).T)
            low, high = postings.min(axis=1), postings.max(axis=1)
            by_id = np.argsort(ids, kind="stable")
            for query_id, query_key, query in zip(asked["vec_id"].to_pylist(), asked["query_key"].to_pylist(), matrix(asked)):
                own = by_id[np.searchsorted(ids[by_id], query_id):np.searchsorted(ids[by_id], query_id, side="right")]
                found, scores = max_score(postings, low, high, query, own, k)
                best = sorted(zip((-scores).tolist(), ids[found].tolist()))[:k]
                out += [(query_id, query_key, i, -int(s)) for s, i in best]
        return pa.table({n: pa.array([r[i] for r in out], pa.int64()) for i, n in enumerate(["query_id", "query_key", "vec_id", "score"])})

    cell = ["shard", "block", "width"]
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(search, "query_id long, query_key long, vec_id long, score long")
    order = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantised(embeddings: DataFrame) -> DataFrame:
    """vec_id and codes, floor(256 x) of every component; vectors with a missing or non-finite component are left out."""
    finite = "embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('Infinity'))"
    return embeddings.where(finite).select("vec_id", F.expr("transform(embedding, x -> floor(256 * double(x)))").alias("codes"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    vectors = quantised(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return top_k_inner_product(vectors, vectors.where("vec_id % 50 = 0"))
