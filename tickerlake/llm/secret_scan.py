"""Secrets in texts: candidate strings judged by a random forest.

The forest learns from labelled findings, which ``labelled_findings`` makes up
from the formats of real keys and of the strings that are mistaken for them.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.words import slices

CANDIDATE = re.compile(r"(?<![A-Za-z0-9_+/\-])(?=[A-Za-z_+/\-]*[0-9])[A-Za-z0-9_+/\-]{16,}={0,2}")
#: Values given to names that speak of secrets, and passwords in URLs: of any length and any characters.
ASSIGNED = re.compile(r"(?i)(?:token|secret|passw(?:or)?d|passphrase|pwd|credentials?|api.?key|access.?key|private.?key|auth)[\w\-]{0,40}[\"']?\s{0,3}(?::=|=>|[:=])\s{0,3}"
                      r"(?:\"((?:[^\"\\\n]|\\.)+)\"|'((?:[^'\\\n]|\\.)+)'|([^\s\"',;][^\s\"',;]*))")
URL_PASSWORD = re.compile(r"://[^\s/:@\"']*:([^\s/\"']+)@")
#: Values that stand for a secret without being one: references, calls, types and blanks to fill in.
STAND_IN = re.compile(r"(?i)(?:none|null|nil|true|false|str|string|bytes|int|optional|required|undefined|changeme|x+|\*+|\.+)$|[$<{%\[(]|.*[(\[]|[a-z_]+(?:\.[a-z_]+)+$|your[_-]")
SECRET_WORDS = re.compile(r"(?i)token|secret|passw|pwd|credential|api.?key|access.?key|private|auth|bearer")
HARMLESS_WORDS = re.compile(r"(?i)commit|sha\d*|md5|checksum|digest|hash|uuid|build|revision|integrity|example|phone|card|order")
TEST_PATH = re.compile(r"(?i)test|example|sample|fixture|mock|docs?/")
MASK = "[SECRET]"
FINDINGS, TREES, DEPTH = 3_000, 25, 8


def candidates(text: str) -> list[tuple[int, int]]:
    """Distinct spans of ``text`` that may be secrets, in order; spans may overlap."""
    spans = {m.span() for m in CANDIDATE.finditer(text)} | {m.span(1) for m in URL_PASSWORD.finditer(text)}
    return sorted(spans | {m.span(m.lastindex) for m in ASSIGNED.finditer(text)})


def is_spoken(letters: str) -> bool:
    """True for letters that read like words: a vowel, and never more than five consonants in a row (three first, two last)."""
    first, *rest = re.split("[aeiou]+", letters.lower())
    return bool(rest) and len(first) <= 3 and len(rest[-1]) <= 2 and all(len(run) <= 5 for run in rest[:-1])


def features(value: str, before: str, after: str, path: str) -> list[float]:
    """Length, character transitions, dictionary coverage, path and neighbouring words of a candidate."""
    kinds = "".join("d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in value)
    switches = sum(a != b for a, b in zip(kinds, kinds[1:])) / max(1, len(kinds) - 1)
    near = {w.lower() for w in re.findall(r"[A-Za-z]{3,}", before + " " + after)}
    parts = re.findall(r"[A-Za-z]{4,}", value)
    spoken = sum(len(p) for p in parts if p.lower() in near or is_spoken(p))
    return [len(value), switches, kinds.count("d") / len(kinds), kinds.count("s") / len(kinds),
            len(set(value)) / len(value), spoken / len(value), bool(TEST_PATH.search(path)),
            bool(SECRET_WORDS.search(before)), bool(HARMLESS_WORDS.search(before)), bool(re.search(r"[=:]\s*[\"']?$", before)),
            before[-1:] in ("'", '"'), bool(re.search(r"://[^\s/:@]*:$", before)), bool(STAND_IN.match(value))]


def labelled_findings(n: int = FINDINGS, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Made-up findings with their labels: keys and tokens, and look-alikes such as checksums and numbers."""
    draw = random.Random(seed)
    text = lambda alphabet, size: "".join(draw.choices(alphabet, k=size))
    word = lambda: "".join(draw.choice("bcdfglmnprst") + draw.choice("aeiou") for _ in range(draw.randint(1, 4)))
    rows, labels = [], []
    for _ in range(n):
        secret = draw.random() < 0.5
        shape = draw.choice([lambda: text("0123456789abcdef", draw.choice([32, 40, 64])), lambda: text("0123456789ABCDEF", 40),
                             lambda: text(string.ascii_letters + string.digits, draw.randint(20, 48)),
                             lambda: text(string.ascii_uppercase + string.digits, 20)])
        prose = " ".join(word() for _ in range(4))
        names = ["token", "secret", "password", "api_key", "db_password", "auth_token", "client_secret", "PASSWORD", "passwd", "pwd"]
        if draw.random() < 0.4:
            # Passwords of any kind, against what else is written in their place.
            mixed = lambda: text(string.ascii_letters + string.digits + "!#$%&*+-.?@^_~", draw.randint(6, 20))
            spelled = lambda: word().capitalize() + text(string.digits, draw.randint(1, 4)) + word() + text("!#&?*-", draw.randint(0, 2)) + text(string.digits, draw.randint(0, 2))
            letters = lambda: text(string.ascii_letters, draw.randint(8, 40))
            if secret:
                value = draw.choice([mixed, spelled, letters, word])()
                quoted = draw.choice([f" = {chr(34)}", f"={chr(39)}", f": {chr(34)}"])
                plain = draw.choice(["=", ": ", " = "]) if not value.isalpha() or len(value) > 12 else quoted
                before = draw.choice([f"{prose} {draw.choice(names)}{draw.choice([quoted, plain])}", f"{prose} {draw.choice(['postgres', 'https', 'redis'])}://{word()}:"])
            else:
                value = draw.choice([lambda: draw.choice(["None", "null", "true", "str", "string", "changeme", "********", "xxxx"]), lambda: f"get_{word()}()",
                                     lambda: f"os.environ[{word()}]", lambda: "${" + word().upper() + "}", lambda: f"<{word()}>", lambda: f"self.{word()}", word, word])()
                before = f"{prose} {draw.choice(names)}{draw.choice([': ', ' = ', '='])}" + (draw.choice(["", chr(34)]) if STAND_IN.match(value) else "")
        elif secret:
            name = draw.choice(["token", "secret", "password", "api_key", "access_key", "auth_token", "client_secret", "TOKEN", "credentials"])
            value, before = shape(), f"{prose} {name}{draw.choice([' = ', '=', ': ', ' '])}{draw.choice(['', chr(34), chr(39)])}"
        elif draw.random() < 0.4:
            value, before = shape(), f"{prose} {draw.choice(['commit', 'sha256', 'md5', 'checksum', 'digest', 'build', 'revision'])}{draw.choice([' ', ': ', '='])}"
        else:
            value = draw.choice([lambda: text("0123456789", draw.randint(16, 20)), lambda: "-".join(word() for _ in range(6)) + text("0123456789", 2),
                                 lambda: "your_token_here_" + text("123", 3), lambda: "/".join(word() for _ in range(6)) + "1"])()
            before = prose + draw.choice([" ", " ", " token = ", ": "])
        path = draw.choice(["src/app.py", "config/prod.env", "web", "tests/fixtures/a.txt" if not secret else "deploy/run.sh"])
        rows.append(features(value, before, " ".join(word() for _ in range(3)), path))
        labels.append(secret)
    return np.array(rows, dtype=float), np.array(labels, dtype=float)


class RandomForest:
    """Classification trees on bootstrap samples, each split chosen among a few random features."""

    def __init__(self, x: np.ndarray, y: np.ndarray, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.trees = []
        for _ in range(TREES):
            rows = draw.integers(0, len(x), len(x))
            self.trees.append(self._grow(x[rows], y[rows], DEPTH, draw))

    def _grow(self, x, y, depth, draw):
        if depth == 0 or len(y) < 8 or y.min() == y.max():
            return float(y.mean())
        best = (np.inf, None, None)
        for f in draw.choice(x.shape[1], 4, replace=False):
            order = np.argsort(x[:, f], kind="stable")
            values, ones = x[order, f], np.cumsum(y[order])
            cut = np.flatnonzero(values[1:] > values[:-1])
            if len(cut):
                left = cut + 1.0
                right, a, b = len(y) - left, ones[cut], ones[-1] - ones[cut]
                impurity = a * (1 - a / left) + b * (1 - b / right)
                k = int(np.argmin(impurity))
                if impurity[k] < best[0]:
                    best = (impurity[k], f, (values[cut[k]] + values[cut[k] + 1]) / 2)
        if best[1] is None:
            return float(y.mean())
        low = x[:, best[1]] <= best[2]
        return int(best[1]), float(best[2]), self._grow(x[low], y[low], depth - 1, draw), self._grow(x[~low], y[~low], depth - 1, draw)

    def score(self, row: list[float]) -> float:
        total = 0.0
        for node in self.trees:
            while isinstance(node, tuple):
                node = node[2] if row[node[0]] <= node[1] else node[3]
            total += node
        return total / len(self.trees)


def scan_secrets(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Every column of ``docs``, with secrets in ``text`` masked, plus n_candidates and secrets (start, end, score).

    ``source`` is read as the path where the table has it. Null and empty texts have no findings and stay as they are.
    """
    forest = docs.sparkSession.sparkContext.broadcast(RandomForest(*labelled_findings()))
    kept = docs.drop("n_candidates", "secrets")
    has_path = "source" in kept.columns

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts, numbers, found = part["text"].to_pylist(), [], []
                paths = part["source"].to_pylist() if has_path else [None] * len(part)
                for i, text in enumerate(texts):
                    spans, n = [], 0
                    for a, b in candidates(text or ""):
                        n += 1
                        score = forest.value.score(features(text[a:b], text[max(0, a - 40):a], text[b:b + 40], str(paths[i] or "")))
                        if score >= threshold and spans and a < spans[-1]["end"]:
                            spans[-1] = {"start": spans[-1]["start"], "end": max(b, spans[-1]["end"]), "score": max(score, spans[-1]["score"])}
                        elif score >= threshold:
                            spans.append({"start": a, "end": b, "score": score})
                    for s in reversed(spans):
                        texts[i] = texts[i][:s["start"]] + MASK + texts[i][s["end"]:]
                    numbers.append(n)
                    found.append(spans)
                columns = dict(zip(part.schema.names, part.columns)) | {
                    "text": pa.array(texts, pa.string()), "n_candidates": pa.array(numbers, pa.int64()),
                    "secrets": pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))}
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    empty = F.expr("CAST(array() AS array<struct<start: bigint, end: bigint, score: double>>)")
    schema = kept.limit(0).withColumns({"n_candidates": F.lit(0).cast("long"), "secrets": empty}).schema
    return kept.mapInArrow(scan, schema)


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Candidates and confirmed secrets of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return scan_secrets(docs).select("doc_id", "n_candidates", F.size("secrets").alias("n_secrets"), "secrets")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: secrets are masked and n_chars, where the table has it, follows; every document and column stays."""
    own = {n: f"input_{n}" for n in ("n_candidates", "secrets") if n in docs.columns}
    masked = scan_secrets(docs.withColumnsRenamed(own))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return masked.drop("n_candidates", "secrets").withColumnsRenamed({v: k for k, v in own.items()}).select(*docs.columns)
