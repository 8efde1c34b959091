"""Compact codes for vectors: every part of a vector is replaced by the nearest entry of that part's codebook.

Codebooks are refined by Lloyd's algorithm in exact integer arithmetic. Each task
arranges its vectors in cover trees once; in every round a whole subtree takes one
entry where the triangle inequality allows no other, and cumulative sums give its
share of that entry's new mean. Only where entries are too close to tell does the
search go down to smaller subtrees and, at last, to single vectors.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.sources.store import materialize

#: Vectors of one set of trees, at most.
TREE_VECTORS = 4096
#: Subtrees of so many vectors or fewer are compared one by one.
LEAF = 16
#: Components from this size on have no place in the integer arithmetic.
COMPONENT_LIMIT = 4096.0


def integer_parts(vectors: np.ndarray, scale: int, parts: int) -> np.ndarray:
    """floor(scale * x) of every component, cut into consecutive parts: (parts, vectors, width), short parts padded with 0."""
    whole = np.floor(vectors.astype(np.float64) * scale).astype(np.int64)
    edges = [vectors.shape[1] * k // parts for k in range(parts + 1)]
    out = np.zeros((parts, len(vectors), max(np.diff(edges))), dtype=np.int64)
    for k in range(parts):
        out[k, :, :edges[k + 1] - edges[k]] = whole[:, edges[k]:edges[k + 1]]
    return out


def _ranges(lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    n = hi - lo
    return np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())


@dataclass
class CoverTrees:
    """A cover tree for each part over the same vectors.

    Every node is a run of ``points`` whose first one is its centre; ``radius`` reaches its farthest point.
    Children halve the radius and their centres lie farther apart than that.
    """

    order: np.ndarray
    points: np.ndarray
    lo: np.ndarray
    hi: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, parts: np.ndarray) -> CoverTrees:
        k, n, width = parts.shape
        points, order = parts.reshape(k * n, width), np.arange(k * n)
        lo, hi = np.arange(k) * n, np.arange(1, k + 1) * n
        radius = np.sqrt(np.square(points - np.repeat(points[lo], n, axis=0)).sum(axis=1).reshape(k, n).max(axis=1))
        levels = []
        while len(lo):
            inner = (hi - lo > LEAF) & (radius > 0)
            place = _ranges(lo[inner], hi[inner])
            group = np.repeat(np.arange(inner.sum()), (hi - lo)[inner])
            number, distance = cls._cover(points[place], group, radius[inner] / 2)
            moved = np.lexsort((number, group))
            points[place], order[place] = points[place[moved]], order[place[moved]]
            group, number, distance = group[moved], number[moved], distance[moved]
            first = np.flatnonzero((np.diff(group, prepend=-1) != 0) | (np.diff(number, prepend=-1) != 0))
            sizes = np.diff(np.append(first, len(place)))
            children = np.zeros(len(lo), dtype=np.int64)
            children[inner] = np.bincount(group[first], minlength=inner.sum())
            levels.append((lo, hi, radius, children))
            lo = place[first] if len(first) else first
            hi, radius = lo + sizes, np.maximum.reduceat(distance, first) if len(first) else distance
        lo, hi, radius, children = (np.concatenate(x) for x in zip(*levels))
        return cls(order.astype(np.int32), points.astype(np.int32), lo, hi, radius, k + np.cumsum(children) - children, children)

    @staticmethod
    def _cover(points: np.ndarray, group: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Within each group, (number of the centre that covers each point, distance to it); centres are the first points left over."""
        number, distance = np.zeros(len(points), dtype=np.int64), np.zeros(len(points))
        left, step = np.arange(len(points)), 0
        while len(left):
            own = group[left]
            first = np.flatnonzero(np.diff(own, prepend=-1))
            centre = np.repeat(left[first], np.diff(np.append(first, len(left))))
            gap = np.sqrt(np.square(points[left] - points[centre]).sum(axis=1))
            near = gap <= reach[own]
            number[left[near]], distance[left[near]] = step, gap[near]
            left, step = left[~near], step + 1
        return number, distance

    def assign(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of points with one nearest entry: (first point, end, entry). Ties go to the lower entry."""
        size = len(self.points) // len(books)
        found = []
        nodes = np.arange(len(books))
        while len(nodes):
            lo, hi, radius = self.lo[nodes], self.hi[nodes], self.radius[nodes]
            squares = self._squares(lo, books, size)
            entry = squares.argmin(axis=1)
            gaps = np.sqrt(squares)
            best = gaps[np.arange(len(nodes)), entry]
            gaps[np.arange(len(nodes)), entry] = np.inf
            sure = (radius == 0) | (best + 2 * radius < gaps.min(axis=1) * (1 - 1e-9))
            found.append((lo[sure], hi[sure], entry[sure]))
            leaf = ~sure & (self.children[nodes] == 0)
            single = _ranges(lo[leaf], hi[leaf])
            found.append((single, single + 1, self._squares(single, books, size).argmin(axis=1)))
            rest = nodes[~sure & ~leaf]
            nodes = _ranges(self.child[rest], self.child[rest] + self.children[rest])
        return tuple(np.concatenate(x) for x in zip(*found))

    def _squares(self, at: np.ndarray, books: np.ndarray, size: int) -> np.ndarray:
        """Squared distances of points to all entries of their part."""
        return np.square(self.points[at].astype(np.int64)[:, None] - books[at // size]).sum(axis=2)

    def sums(self, books: np.ndarray) -> np.ndarray:
        """(parts, entries, width + 1): sums of the points nearest to every entry, and their number."""
        lo, hi, entry = self.assign(books)
        size = len(self.points) // len(books)
        total = np.zeros((len(self.points) + 1, books.shape[2] + 1), dtype=np.int64)
        np.cumsum(np.column_stack([self.points, np.ones(len(self.points), dtype=np.int64)]), axis=0, out=total[1:])
        out = np.zeros((*books.shape[:2], books.shape[2] + 1), dtype=np.int64)
        np.add.at(out, (lo // size, entry), total[hi] - total[lo])
        return out

    def codes(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(vectors, parts) entries and each vector's squared distance to them."""
        lo, hi, entry = self.assign(books)
        size = len(self.points) // len(books)
        codes, errors = np.empty(len(self.points), dtype=np.int64), np.empty(len(self.points), dtype=np.int64)
        at = _ranges(lo, hi)
        entry = np.repeat(entry, hi - lo)
        codes[self.order[at]] = entry
        errors[self.order[at]] = np.square(self.points[at].astype(np.int64) - books[at // size, entry]).sum(axis=1)
        return codes.reshape(-1, size).T, errors.reshape(-1, size).sum(axis=0)


def _usable(vector: Column) -> Column:
    return F.forall(vector, lambda x: F.coalesce(F.abs(x) < COMPONENT_LIMIT, F.lit(False))) & (F.size(vector) > 0)


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
                     scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """(codes, codebooks) of the ``embedding`` column.

    The codes have a row for each usable row of ``vectors``: its other columns, ``code`` (one byte for each part) and
    ``error``, the squared distance in units of 1/scale. Columns of ``vectors`` named code or error are left out.
    Codebooks start from the vectors with the smallest vec_id (equal ids in the order of their vectors, missing ones
    last); with fewer vectors than entries they are shorter. Null and empty vectors, those with null, non-finite or
    huge components and those of another length than the first take no part. Without any the codes are empty.
    """
    if not 1 <= entries <= 256:
        raise ValueError(f"a codebook has 1 to 256 entries, got {entries}")
    usable = vectors.drop("code", "error").where(_usable(F.col("embedding")))
    start = [r.embedding for r in usable.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").collect()]
    start = [v for v in start if len(v) == len(start[0])]
    others = T.StructType([f for f in usable.schema if f.name != "embedding"])
    coded = T.StructType([*others, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    if not start:
        return vectors.sparkSession.createDataFrame([], coded), np.zeros((parts, 0, 0), dtype=np.int64)
    width = len(start[0])
    books = integer_parts(np.array(start), scale, parts)

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for a in range(0, len(whole), TREE_VECTORS):
                batch = whole.slice(a, TREE_VECTORS)
                values = batch["embedding"].flatten().to_numpy().reshape(-1, width)
                kept = [n for n in batch.schema.names if n != "embedding"]
                rows = pa.StructArray.from_arrays([batch[n] for n in kept], fields=[batch.schema.field(n) for n in kept])
                trees = pickle.dumps(CoverTrees.of(integer_parts(values, scale, parts)))
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(batch)], rows), pa.array([trees])], names=["rows", "trees"])

    planted = materialize(usable.where(F.size("embedding") == width).mapInArrow(
        plant, T.StructType([T.StructField("rows", T.ArrayType(others)), T.StructField("trees", T.BinaryType())])))
    for _ in range(rounds):
        books = _new_means(planted.select("trees"), books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, trees in enumerate(batch["trees"]):
                codes, errors = pickle.loads(trees.as_py()).codes(books)
                kept = batch["rows"][i].values
                yield pa.RecordBatch.from_arrays(
                    [*kept.flatten(), pa.array([c.tobytes() for c in codes.astype(np.uint8)]), pa.array(errors)], names=coded.names)

    return planted.mapInArrow(encode, coded), books


def _new_means(planted: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry becomes the floor of the mean of the parts nearest to it; unused entries stay."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((pickle.loads(t.as_py()).sums(books) for batch in batches for t in batch["trees"]), start=np.zeros(1, dtype=np.int64))
        if total.ndim > 1:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"])

    rows = planted.mapInArrow(add, "place long, value long").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros((*books.shape[:2], books.shape[2] + 1), dtype=np.int64)
    total.reshape(-1)[rows["place"].to_numpy()] = rows["value"].to_numpy()
    number = total[:, :, -1:]
    return np.where(number > 0, total[:, :, :-1] // np.maximum(number, 1), books)


def vector_code_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Code and error of every vector, the error of all vectors with its label and a checksum of the codebooks."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    codes, books = compress_vectors(vectors)
    codes = materialize(codes)
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
