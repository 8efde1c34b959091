"""Log-probabilities of texts under a log-bilinear language model trained on the corpus itself.

The model predicts the class of each word from the words before it: every frequent
word is a class of its own, all others share one, inside which a word's share follows
its count. Probabilities therefore sum to one over every word there can be. Training
starts from the word frequencies and refines them by noise-contrastive estimation.
Word counts stay a Spark table; only a bounded number of frequent words and the
model's weights travel with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.words import slices, split_words
from tickerlake.sources.store import materialize

#: Classes of the model: the most frequent words, and one for all others.
CLASSES = 512
#: Frequent words whose counts travel with the tasks; counts of all others are joined.
CARRIED_WORDS = 1 << 18
#: Length of the word vectors.
DIMENSIONS = 16
#: Words before a word that predict it, next to the last one.
WINDOW = 16
#: Training passes over the documents are cut into so many shares, after each of which the tasks' weights are averaged.
ROUNDS = 3
BATCH = 1024
NOISE = 32
STEP = 0.1
#: Stands for the end of a text among the word hashes.
END = np.uint64(0)


def _sequences(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """(word hashes, each text followed by ``END``; where each text begins, with the total length last)."""
    words = split_words(part["text"], lower=True)
    return np.insert(words.hashes, words.first[1:], END), np.concatenate([[0], np.cumsum(words.counts + 1)])


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): occurrences of every word hash in ``text``, with one end for each text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                word, n = np.unique(_sequences(part)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The most frequent words in hash order, with their counts and classes, and the totals of all words."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    #: The class of all words without one of their own.
    rest: int
    tokens: int
    distinct: int

    @classmethod
    def of(cls, counts: DataFrame, classes: int, carried: int) -> Vocabulary:
        tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        top = counts.orderBy(F.desc("n"), "word").limit(carried).toArrow()
        words, n = (top[c].to_numpy() for c in ("word", "n"))
        order = np.argsort(words.view(np.uint64))
        rest = min(len(words), classes - 1)
        return cls(words.view(np.uint64)[order], n[order], np.minimum(order, rest), rest, tokens, distinct)

    @property
    def mass(self) -> float:
        return self.tokens + 0.5 * (self.distinct + 1)

    def class_masses(self) -> np.ndarray:
        """Smoothed count of every class; that of the rest includes words never seen."""
        own = self.classes < self.rest
        out = np.zeros(self.rest + 1)
        out[self.classes[own]] = self.counts[own] + 0.5
        out[self.rest] = self.mass - out.sum()
        return out

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(class, count) of words; the count is 0 for a word that is not carried."""
        if not len(self.words):
            return np.zeros(len(hashes), dtype=np.int16), np.zeros(len(hashes), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        hit = self.words[at] == hashes
        return np.where(hit, self.classes[at], self.rest).astype(np.int16), np.where(hit, self.counts[at], 0)


def _sum_rows(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``rows`` and the sum of the values of each."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    return rows[first], np.add.reduceat(values[order], first, axis=0)


class LogBilinear:
    """Scores of a class: its bias plus the product of its vector with the sum of the context's vectors.

    ``weights`` has a row for each class: the vector of the class as last word, as one of the words of the
    window, and as the word to predict, then its bias. ``squares`` holds the sums that set the step sizes.
    """

    def __init__(self, masses: np.ndarray):
        share = masses / masses.sum()
        self.log_noise = np.log(share * NOISE).astype(np.float32)
        self.cumulated = np.cumsum(share)
        self.weights = np.random.default_rng(0).normal(0, 0.1, (len(masses), 3 * DIMENSIONS + 1)).astype(np.float32)
        self.weights[:, 2 * DIMENSIONS:-1] = 0
        self.weights[:, -1] = np.log(share)
        self.squares = np.ones((len(masses), 4), dtype=np.float32)

    def _context(self, classes: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Context vector of every place; ``begins`` is where the text of each place begins."""
        last, window = self.weights[:, :DIMENSIONS], self.weights[:, DIMENSIONS:2 * DIMENSIONS]
        at = np.arange(len(classes))
        context = last[classes[at - 1]]
        context[at == begins] = 0
        sums = np.zeros((len(classes) + 1, DIMENSIONS), dtype=np.float32)
        np.cumsum(window[classes], axis=0, out=sums[1:])
        return context + (sums[at] - sums[np.maximum(begins, at - WINDOW)]) / WINDOW

    def _step(self, rows: np.ndarray, gradient: np.ndarray, columns: slice, kind: int) -> None:
        self.squares[rows, kind] += np.square(gradient).mean(axis=1)
        self.weights[rows, columns] += STEP * gradient / np.sqrt(self.squares[rows, kind])[:, None]

    def learn(self, classes: np.ndarray, begins: np.ndarray, draw: np.random.Generator) -> None:
        """One step of noise-contrastive estimation: tell each word from ``NOISE`` words drawn by frequency."""
        n = len(classes)
        target = self.weights[:, 2 * DIMENSIONS:]
        context = np.column_stack([self._context(classes, begins), np.ones(n, dtype=np.float32)])
        noise = np.minimum(np.searchsorted(self.cumulated, draw.random(NOISE)), len(target) - 1).astype(classes.dtype)
        true = np.einsum("ij,ij->i", context, target[classes]) - self.log_noise[classes]
        false = context @ target[noise].T - self.log_noise[noise]
        pull, push = 1 / (1 + np.exp(np.clip(true, -30, 30))), -1 / (1 + np.exp(-np.clip(false, -30, 30)))
        back = (pull[:, None] * target[classes] + push @ target[noise])[:, :-1]
        rows, gradient = _sum_rows(np.concatenate([classes, noise]), np.concatenate([pull[:, None] * context, push.T @ context]))
        # The gradient of a word's vectors comes from the places that it helps to predict: the next one and those of the window.
        at = np.arange(n)
        end = np.searchsorted(begins, begins, side="right")
        sums = np.concatenate([np.zeros((1, DIMENSIONS), dtype=np.float32), np.cumsum(back, axis=0)])
        window = (sums[np.minimum(end, at + 1 + WINDOW)] - sums[at + 1]) / WINDOW
        following = np.where((at + 1 < end)[:, None], np.roll(back, -1, axis=0), 0)
        seen, both = _sum_rows(classes, np.column_stack([following, window]))
        self._step(rows, gradient[:, :-1], slice(2 * DIMENSIONS, -1), 2)
        self._step(rows, gradient[:, -1:], slice(-1, None), 3)
        self._step(seen, both[:, :DIMENSIONS], slice(0, DIMENSIONS), 0)
        self._step(seen, both[:, DIMENSIONS:], slice(DIMENSIONS, 2 * DIMENSIONS), 1)

    def log_probabilities(self, classes: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of every class given the words before it in its text."""
        out = np.empty(len(classes))
        target = np.ascontiguousarray(self.weights[:, 2 * DIMENSIONS:-1].T)
        bias = self.weights[:, -1]
        for a in range(0, len(classes), BATCH):
            lead = min(a, WINDOW)
            part = classes[a - lead:a + BATCH]
            context = self._context(part, np.maximum(begins[a - lead:a + BATCH] - a + lead, 0))[lead:]
            scores = context @ target
            scores += bias
            own = scores[np.arange(len(scores)), part[lead:]]
            top = scores.max(axis=1)
            scores -= top[:, None]
            np.exp(scores, out=scores)
            out[a:a + BATCH] = own - top - np.log(scores.sum(axis=1))
        return out

    def state(self) -> np.ndarray:
        return np.column_stack([self.weights, self.squares]).astype(np.float64)

    def with_state(self, state: np.ndarray) -> LogBilinear:
        self.weights, self.squares = (np.ascontiguousarray(x, dtype=np.float32) for x in (state[:, :-4], state[:, -4:]))
        return self


@dataclass
class LanguageModel:
    """Word counts of the training documents, their frequent words and the trained predictor."""

    counts: DataFrame | None
    vocabulary: Vocabulary
    predictor: LogBilinear


def _train(docs: DataFrame, vocabulary: Vocabulary, predictor: LogBilinear, round_no: int) -> LogBilinear:
    """Every partition trains on its documents from the same start; the results are averaged by their number of words."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, predictor))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = shared.value
        model = LogBilinear(known.class_masses()).with_state(model.state())
        draw, seen = np.random.default_rng([round_no, TaskContext.get().partitionId()]), 0
        for batch in batches:
            for part in slices(batch):
                hashes, first = _sequences(part)
                classes, begins = known.look_up(hashes)[0], np.repeat(first[:-1], np.diff(first))
                for a in range(0, len(classes), BATCH):
                    model.learn(classes[a:a + BATCH], np.maximum(begins[a:a + BATCH] - a, 0), draw)
                seen += len(classes)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([(model.state() * seen).tobytes()]), pa.array([seen])], names=["state", "n"])

    start = predictor.state()
    total, n = (docs.select("text").mapInArrow(learn, "state binary, n long").rdd
                .map(lambda row: (np.frombuffer(row.state).reshape(start.shape), row.n))
                .treeAggregate((np.zeros_like(start), 0), lambda a, b: (a[0] + b[0], a[1] + b[1]), lambda a, b: (a[0] + b[0], a[1] + b[1])))
    return predictor.with_state(total / n) if n else predictor


def train_language_model(docs: DataFrame, classes: int = CLASSES, carried_words: int = CARRIED_WORDS) -> LanguageModel:
    """Fit a model with so many ``classes`` on every text of ``docs`` (null: empty).

    ``carried_words`` bounds what the tasks keep of the word counts, not which words count. Without any row it gives every text a probability of one, as nothing is known about words.
    """
    counts = materialize(word_counts(docs))
    vocabulary = Vocabulary.of(counts, classes, carried_words)
    predictor = LogBilinear(vocabulary.class_masses())
    for k in range(ROUNDS):
        predictor = _train(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == k), vocabulary, predictor, k)
    return LanguageModel(counts, vocabulary, predictor)


def text_log_probabilities(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens, n_known, frequency_log10 and model_log10.

    Tokens are the words of the whole text with A-Z in lower case, then its end; a null or empty text has only the
    end. ``n_known`` counts the tokens seen in training, ``frequency_log10`` is the log10 probability of the text by
    word frequency alone and ``model_log10`` that by the model. Repeated rows and rows without doc_id get their own
    scores; other columns of ``docs`` take no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(replace(model, counts=None))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, predictor = shared.value.vocabulary, shared.value.predictor
        rest_mass = np.log10(known.class_masses()[-1])
        for batch in batches:
            for part in slices(batch):
                hashes, first = _sequences(part)
                classes, counts = known.look_up(hashes)
                carried = counts > 0
                share = np.where(carried, np.log10(counts + 0.5), 0)
                log10 = predictor.log_probabilities(classes, np.repeat(first[:-1], np.diff(first))) / np.log(10)
                log10 += np.where(classes == known.rest, share - rest_mass, 0)
                others = np.concatenate([[0], np.cumsum(~carried)])[first].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.diff(first)), pa.array(np.add.reduceat(carried, first[:-1], dtype=np.int64)),
                     pa.array(np.add.reduceat(share - np.log10(known.mass), first[:-1])), pa.array(np.add.reduceat(log10, first[:-1])),
                     pa.ListArray.from_arrays(pa.array(others), pa.array(hashes[~carried].view(np.int64)))],
                    names=["doc_id", "n_tokens", "n_known", "frequency_log10", "model_log10", "others"])

    schema = "doc_id long, n_tokens long, n_known long, frequency_log10 double, model_log10 double, others array<long>"
    scored = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema)
                         .withColumn("row", F.monotonically_increasing_id()))
    # Words that are not carried add the logarithm of their own count, which is joined from the table of all words.
    others = (scored.select("row", F.explode("others").alias("word")).join(model.counts, "word", "left")
              .groupBy("row").agg(F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("log10")))
    more = F.coalesce("log10", F.lit(0.0))
    return scored.join(others, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("frequency_log10") + more).alias("frequency_log10"), (F.col("model_log10") + more).alias("model_log10"))


def language_model_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document; a fifth of the ids is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = train_language_model(docs.where(~held_out))
    return text_log_probabilities(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        F.col("frequency_log10").alias("base_score"), F.col("model_log10").alias("score"))
