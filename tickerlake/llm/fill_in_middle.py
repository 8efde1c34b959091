"""Documents rearranged for fill-in-the-middle training.

Cuts are drawn over characters or over units that keep runs of letters whole,
while texts are cut as UTF-8 bytes. A sparse index of the characters that take
more than one byte converts between the two, so plain ASCII costs nothing.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.words import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKER = re.compile(b"|".join(m.encode() for m in (PREFIX, SUFFIX, MIDDLE)))
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True

_SCHEMA = "doc_id long, text string, form string, units long, prefix_chars long, middle_chars long"


class MultibyteIndex:
    """Places and excess bytes of the characters of a UTF-8 buffer that take more than one byte."""

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self.chars = self.bytes - self.excess[:-1]

    def to_chars(self, cuts: np.ndarray) -> np.ndarray:
        """Characters before each byte offset."""
        return cuts - self.excess[np.searchsorted(self.bytes, cuts)]

    def to_bytes(self, cuts: np.ndarray) -> np.ndarray:
        """Byte offset of each character offset."""
        return cuts + self.excess[np.searchsorted(self.chars, cuts)]


def _draws(doc_id: int | None, seed: int) -> tuple[int, ...]:
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4))


def _unit_starts(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Byte offsets where a run of letters or any other character begins; no run crosses from one text to the next."""
    letter = _LETTER[data]
    inside = np.zeros(len(data), dtype=bool)
    inside[1:] = letter[1:] & letter[:-1]
    inside[edges[edges < len(data)]] = False
    return np.flatnonzero(~inside & ((data & 0xC0) != 0x80))


def _rearrange(part: pa.RecordBatch, unit: str, plain: int, suffix_first: int, seed: int) -> pa.RecordBatch:
    ids = part["doc_id"].to_pylist()
    texts = [t.encode() for t in part["text"].fill_null("").to_pylist()]
    buffer = b"".join(texts)
    data = np.frombuffer(buffer, dtype=np.uint8)
    edges = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    index = MultibyteIndex(data)
    if unit == "word":
        starts = np.append(_unit_starts(data, edges), len(data))
        first = np.searchsorted(starts, edges)
    else:
        first = index.to_chars(edges)
    units = np.diff(first)
    draws = np.array([_draws(i, seed) for i in ids], dtype=np.int64).reshape(-1, 4)
    picked = first[:-1, None] + np.sort(draws[:, :2] % (units[:, None] + 1), axis=1)
    cuts = starts[picked] if unit == "word" else index.to_bytes(picked)
    chars = np.diff(index.to_chars(np.column_stack([edges[:-1], cuts])), axis=1)
    forms, out = [], []
    for i, text in enumerate(texts):
        if not text or ids[i] is None or draws[i, 2] % 100 >= plain or _MARKER.search(text):
            forms.append("plain")
            out.append(text.decode())
            continue
        forms.append("spm" if draws[i, 3] % 100 < suffix_first else "psm")
        a, b = cuts[i] - edges[i]
        prefix, middle, suffix = (x.decode() for x in (text[:a], text[a:b], text[b:]))
        out.append(f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}" if forms[-1] == "spm" else
                   f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}")
    left = np.array([f == "plain" for f in forms], dtype=bool)
    return pa.RecordBatch.from_arrays(
        [part["doc_id"], pa.array(out, pa.string()), pa.array(forms, pa.string()), pa.array(units, pa.int64()),
         *(pa.array(chars[:, k], pa.int64(), mask=left) for k in (0, 1))],
        names=["doc_id", "text", "form", "units", "prefix_chars", "middle_chars"])


def fill_in_middle(docs: DataFrame, unit: str = "word", rearranged_pct: int = 90, suffix_first_pct: int = 20,
                   seed: int = 1) -> DataFrame:
    """One row per row of ``docs``: doc_id, the training ``text``, its form, units, prefix_chars and middle_chars.

    A text is cut at two places drawn from ``seed`` and doc_id, between characters (``unit="character"``) or
    without cutting runs of letters (``unit="word"``). ``psm`` texts are prefix, suffix, middle and ``spm`` ones
    suffix, prefix, middle, each part behind its marker. ``plain`` texts stay as they are: the share that is not
    rearranged, empty and null texts (both give an empty text), texts that hold a marker and rows without doc_id.
    Repeated rows give equal rows; other columns of ``docs`` take no part, whatever their names.
    """
    if unit not in ("word", "character"):
        raise ValueError(f"unit must be 'word' or 'character', got {unit!r}")

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield _rearrange(part, unit, rearranged_pct, suffix_first_pct, seed)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rearrange, _SCHEMA)


def original_text(text: Column, form: Column) -> Column:
    """The document behind a rearranged ``text`` of :func:`fill_in_middle`."""
    parts = F.split(text, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(text))


def fill_in_middle_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Form, cuts and checksums of every document's training text and of the text restored from it."""
    made = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def sha256(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    return made.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                       sha256(F.col("text")).alias("output_sha256"),
                       sha256(original_text(F.col("text"), F.col("form"))).alias("restored_sha256"))
