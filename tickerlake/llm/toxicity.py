"""Toxicity scores from the nearest labelled examples.

Examples are TF-IDF vectors over the words that tell toxic from other examples
(a chi-squared test with counts over the examples). Equal vectors are
one entry of the index with its number of examples, so the index is small enough
to travel with the tasks: at most ``MAX_EXAMPLES`` labelled rows and
``MAX_TERMS`` words, at any corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.words import NON_ALPHANUMERIC, slices, split_words
from tickerlake.sources.store import materialize

#: Labelled documents that a model is fitted on, at most.
MAX_EXAMPLES = 20_000
#: Words of the vectors, at most.
MAX_TERMS = 4_096
#: Chi-squared value with one degree of freedom that a word must reach (p < 0.001).
MIN_CHI2 = 10.83
NEIGHBOURS = 15
#: Examples whose postings share one bound.
BLOCK = 64
FIRST_BLOCKS = 8


def _word_counts(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word hash, text number, occurrences) of the distinct words of a slice."""
    words = split_words(part["text"], lower=True, separators=NON_ALPHANUMERIC)
    owner = np.repeat(np.arange(len(part)), words.counts)
    order = np.lexsort((words.hashes, owner))
    hashes, owner = words.hashes[order], owner[order]
    new = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])])) if len(order) else order
    return hashes[new], owner[new], np.diff(np.append(new, len(order)))


class Vectors:
    """Unit TF-IDF vectors of texts over a fixed vocabulary of hashed words."""

    def __init__(self, terms: np.ndarray, idf: np.ndarray):
        order = np.argsort(terms)
        self.terms, self.idf = terms[order], idf[order]

    def of(self, part: pa.RecordBatch) -> Iterator[tuple[tuple[int, ...], tuple[int, ...]]]:
        """Per text the positions of its terms and their counts; both empty when it has none."""
        out = [((), ())] * len(part)
        if len(self.terms):
            hashes, owner, counts = _word_counts(part)
            place = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
            hit = self.terms[place] == hashes
            place, owner, counts = place[hit], owner[hit], counts[hit]
            edges = np.flatnonzero(np.diff(owner, prepend=-1, append=-1)) if len(owner) else []
            for a, b in zip(edges, edges[1:]):
                out[owner[a]] = (tuple(place[a:b].tolist()), tuple(counts[a:b].tolist()))
        return iter(out)

    def weigh(self, terms: tuple[int, ...], counts: tuple[int, ...]) -> np.ndarray:
        weight = (1 + np.log(np.array(counts, dtype=float))) * self.idf[list(terms)]
        return weight / np.linalg.norm(weight)


class NearestExamples:
    """Exact cosine search in an inverted index whose postings carry a maximum per block of entries."""

    def __init__(self, vectors: Vectors, examples: dict, base: float):
        """``examples``: {(terms, counts): (number, number of toxic ones)}; ``base``: score without a known word."""
        self.vectors, self.base, self.known = vectors, base, {}
        entries = sorted(k for k in examples if k[0])
        self.number = np.array([examples[k][0] for k in entries], dtype=float)
        self.toxic = np.array([examples[k][1] for k in entries], dtype=float)
        self.blocks = -(-len(entries) // BLOCK)
        sizes = [len(terms) for terms, _ in entries]
        term = np.array([t for terms, _ in entries for t in terms], dtype=np.int64)
        entry = np.repeat(np.arange(len(entries)), sizes)
        weight = np.concatenate([np.zeros(0), *(vectors.weigh(*e) for e in entries)])
        cell = term * self.blocks + entry // BLOCK
        order = np.argsort(cell, kind="stable")
        self.entry, self.weight = entry[order], weight[order]
        # Where the postings of every term and block begin, and the largest weight among them.
        self.edges = np.searchsorted(cell[order], np.arange(len(vectors.terms) * self.blocks + 1))
        self.maxima = np.zeros((len(vectors.terms), self.blocks))
        np.maximum.at(self.maxima.reshape(-1), cell, weight)

    def _cosines(self, terms: np.ndarray, weight: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entries, cosines) of the entries in ``blocks`` that share a term with the query."""
        cell = (terms[:, None] * self.blocks + blocks).reshape(-1)
        first = self.edges[cell]
        n = self.edges[cell + 1] - first
        at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        score = np.bincount(self.entry[at], self.weight[at] * np.repeat(np.repeat(weight, len(blocks)), n))
        found = np.flatnonzero(score)
        return found, score[found]

    @cached_property
    def _columns(self) -> tuple[np.ndarray, np.ndarray]:
        """Weights of the frequent words in every entry, and the row of each word among them (-1: not frequent).

        A word in a 16th of the entries is read faster as a column than as postings. The columns stay where they are used.
        """
        edges = self.edges[::self.blocks]
        frequent = np.flatnonzero(np.diff(edges) * 16 > len(self.number))
        row = np.full(len(self.vectors.terms), -1)
        row[frequent] = np.arange(len(frequent))
        columns = np.zeros((len(frequent), len(self.number)))
        for i, t in enumerate(frequent):
            columns[i, self.entry[edges[t]:edges[t + 1]]] = self.weight[edges[t]:edges[t + 1]]
        return columns, row

    def _all_cosines(self, terms: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """:meth:`_cosines` over all blocks, reading each word's postings in one piece."""
        columns, row = self._columns
        score = np.zeros(len(self.number))
        for t, w in zip(terms.tolist(), weight.tolist()):
            if row[t] >= 0:
                score += w * columns[row[t]]
            else:
                a, b = self.edges[t * self.blocks], self.edges[(t + 1) * self.blocks]
                score[self.entry[a:b]] += w * self.weight[a:b]
        found = np.flatnonzero(score)
        return found, score[found]

    def nearest(self, terms, counts) -> tuple[np.ndarray, np.ndarray]:
        """(entries, cosines) of the entries that hold the nearest examples, ties included.

        The blocks with the highest bounds are read first; of the others only those that can still reach the floor they set.
        """
        weight, terms = self.vectors.weigh(terms, counts), np.array(terms)
        bound = weight @ self.maxima[terms]
        order = np.argsort(-bound, kind="stable")
        found, score = self._cosines(terms, weight, order[:FIRST_BLOCKS])
        floor = self._floor(found, score)
        rest = order[FIRST_BLOCKS:]
        rest = rest[(bound[rest] > 0) & (bound[rest] >= floor - 1e-9)]
        if len(rest) * 8 > self.blocks:
            found, score = self._all_cosines(terms, weight)
            floor = self._floor(found, score)
        elif len(rest):
            more, more_score = self._cosines(terms, weight, rest)
            found, score = np.append(found, more), np.append(score, more_score)
            floor = self._floor(found, score)
        near = score >= floor - 1e-9
        return found[near], score[near]

    def _floor(self, found: np.ndarray, score: np.ndarray) -> float:
        """Cosine of the last of the nearest examples; 0 while there are fewer."""
        if len(score) > NEIGHBOURS:  # every entry holds at least one example
            top = np.argpartition(score, -NEIGHBOURS)[-NEIGHBOURS:]
            found, score = found[top], score[top]
        order = np.argsort(-score)
        last = int(np.searchsorted(np.cumsum(self.number[found[order]]), NEIGHBOURS))
        return float(score[order[last]]) if last < len(order) else 0.0

    def score(self, terms, counts) -> tuple[float, int]:
        """(score, neighbours voting): toxic share of the neighbours weighted by cosine, with one vote for the base rate."""
        if not terms:
            return self.base, 0
        if (terms, counts) not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            near, cosine = self.nearest(terms, counts)
            score = (cosine @ self.toxic[near] + self.base) / (cosine @ self.number[near] + 1)
            self.known[terms, counts] = (float(score), int(self.number[near].sum()))
        return self.known[terms, counts]


def fit(docs: DataFrame, labels: DataFrame) -> NearestExamples:
    """Index of the labelled examples among ``docs``; ``labels`` has doc_id and toxic.

    Rows without doc_id or label are no examples. Without any example every score is 0.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES))
    # At most MAX_EXAMPLES ids travel to the documents; their texts are read three times below.
    examples = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic")))

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, owner, _ = _word_counts(part)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), part["toxic"].take(pa.array(owner))], names=["word", "toxic"])

    n, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    a, b = F.col("t").cast("double"), (F.col("n") - F.col("t")).cast("double")
    c, d = toxic - a, (n - toxic) - b
    chi2 = n * (a * d - b * c) ** 2 / ((a + b) * (c + d) * (a + c) * (b + d))
    terms = ([] if not 0 < toxic < n else
             examples.mapInArrow(distinct_words, "word long, toxic int").groupBy("word")
             .agg(F.count("*").alias("n"), F.sum("toxic").alias("t")).where(F.col("n") < n)
             .withColumn("chi2", chi2).where(F.col("chi2") >= MIN_CHI2)
             .orderBy(F.desc("chi2"), "word").limit(MAX_TERMS).select("word", "n").collect())
    vectors = Vectors(np.array([r.word for r in terms], dtype=np.int64).view(np.uint64),
                      np.array([math.log((1 + n) / (1 + r.n)) + 1 for r in terms]))

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = list(vectors.of(part))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([t for t, _ in found], pa.list_(pa.int32())), pa.array([c for _, c in found], pa.list_(pa.int32())),
                     part["toxic"]], names=["terms", "counts", "toxic"])

    rows = (examples.mapInArrow(vectorise, "terms array<int>, counts array<int>, toxic int").groupBy("terms", "counts")
            .agg(F.count("*").alias("n"), F.sum("toxic").alias("t")).collect())
    entries = {(tuple(r.terms), tuple(r.counts)): (r.n, r.t) for r in rows}
    plain = entries.get(((), ()), (0, 0))
    return NearestExamples(vectors, entries, plain[1] / plain[0] if plain[0] else toxic / max(n, 1))


def toxicity_scores(docs: DataFrame, model: NearestExamples) -> DataFrame:
    """Every column of ``docs`` plus toxicity (0 to 1) and toxicity_votes, the number of neighbours behind it.

    A null, empty or unknown text gets the toxic share of the examples that have none of the model's words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("toxicity", "toxicity_votes")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [shared.value.score(t, c) for t, c in shared.value.vectors.of(part)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([s for s, _ in found], pa.float64()), pa.array([v for _, v in found], pa.int64())],
                    names=[*part.schema.names, "toxicity", "toxicity_votes"])

    schema = kept.limit(0).withColumns({"toxicity": F.lit(0.0), "toxicity_votes": F.lit(0).cast("long")}).schema
    return kept.mapInArrow(score, schema)


def _held_out() -> F.Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~_held_out()))
    return toxicity_scores(docs, model).select(
        "doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxicity_votes")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: documents with a toxicity of 0.5 or more go; every column stays as it is."""
    own = {n: f"input_{n}" for n in ("toxicity", "toxicity_votes") if n in docs.columns}
    model = fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~_held_out()))
    clean = toxicity_scores(docs.withColumnsRenamed(own), model).where("toxicity < 0.5").drop("toxicity", "toxicity_votes")
    return clean.withColumnsRenamed({v: k for k, v in own.items()}).select(*docs.columns)
