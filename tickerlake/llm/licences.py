"""Licences of files: by their own notice, else by the nearest directory above that has a licence file."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.words import slices
from tickerlake.sources.store import materialize

#: Notices by which files name their licence.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *[(f"{short}-{version}", text.format(name, version[0] if version.endswith(".0") else version))
      for short, name, versions in [("GPL", "GNU General", ["2.0", "3.0"]), ("LGPL", "GNU Lesser General", ["2.1", "3.0"]), ("AGPL", "GNU Affero General", ["3.0"])]
      for version in versions
      for text in ["This work is licensed under the {} Public License, version {}.", "{} Public License Version {}",
                   "under the terms of the {} Public License as published by the Free Software Foundation, either version {} of the License, or"]],
    *[(f"CC-{short}-4.0", text) for short, name in [
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
      for text in [f"Licensed under CC {short} 4.0.", f"{name} 4.0 International", f"Licensed under a Creative Commons {name} 4.0 International License."]],
    ("MIT", "MIT License"), ("ISC", "ISC License"), ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"), ("MPL-2.0", "Mozilla Public License Version 2.0"),
]
#: Whole licence texts, one file each, named by licence.
TEXTS = Path(__file__).with_name("licence_texts")
MIN_COSINE = 0.75
#: Whole texts are longer, and common words alone make them alike.
MIN_TEXT_COSINE = 0.9
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"
_NOTICE = re.compile(r"(?i)licen[cs]e|copyright|permission is hereby|redistribution and use|spdx")
_SPDX = re.compile(r"(?i)SPDX-License-Identifier:[ \t]*\(?([a-z0-9.+-]+(?:[ \t]+(?:or|and|with)[ \t]+[a-z0-9.+-]+)*)")
#: The conditions that part the two BSD licences, which open with the same sentence.
_BINARY, _NAMES = re.compile(r"(?i)redistributions\s+in\s+binary\s+form"), re.compile(r"(?i)neither\s+the\s+names?\b|names?\s+of\b[^.]*\bmay\s+not\s+be\s+used")
_DATE = re.compile(r",?\s+(?:\d{1,2}\s+)?[A-Z][a-z]+\s+\d{4}")
_WORD = re.compile(r"[a-z0-9]+")


class Templates:
    """Sparse TF-IDF vectors of the templates, and the nearest one to a text."""

    def __init__(self, templates: list[tuple[str, str]]):
        bags = [Counter(_WORD.findall(text.lower())) for _, text in templates]
        frequency = Counter(w for bag in bags for w in bag)
        self.unknown = math.log(1 + len(bags)) + 1
        self.idf = {w: math.log((1 + len(bags)) / (1 + n)) + 1 for w, n in frequency.items()}
        self.names, self.vectors = [n for n, _ in templates], [self._unit(b) for b in bags]

    def _unit(self, bag: Counter) -> dict[str, float]:
        weights = {w: n * self.idf.get(w, self.unknown) for w, n in bag.items()}
        norm = math.sqrt(sum(x * x for x in weights.values())) or 1.0
        return {w: x / norm for w, x in weights.items()}

    def nearest(self, text: str) -> tuple[str | None, float]:
        """(licence, cosine) of the template nearest to the whole of ``text``."""
        own, best = self._unit(Counter(_WORD.findall(text.lower()))), (None, 0.0)
        for name, vector in zip(self.names, self.vectors):
            cosine = round(sum(x * own.get(w, 0.0) for w, x in vector.items()), 9)
            if cosine > best[1]:
                best = (name, cosine)
        return best


class Licences:
    """The licence that a text names or is."""

    def __init__(self):
        self.notices = Templates(TEMPLATES)
        self.texts = Templates([(f.stem, f.read_text()) for f in sorted(TEXTS.glob("*.txt"))])

    def best(self, text: str | None) -> tuple[str | None, float]:
        """(licence, cosine) of ``text``: by its SPDX identifier, else by the nearest template.

        The title, the text as a whole, and each line that speaks of a licence are compared, the lines
        also together with the next one, since notices are often wrapped.
        """
        text = text or ""
        if not _NOTICE.search(text) and len(text) > 200:
            return None, 0.0
        if spdx := _SPDX.search(text):
            return re.sub(r"(?i)(-only|-or-later|\+)(?![\w.-])", "", spdx[1]), 1.0
        lines = [line for line in text.splitlines() if _WORD.search(line.lower())]
        found = [self.notices.nearest(part) for i, line in enumerate(lines) if i == 0 or _NOTICE.search(line)
                 for part in (line, " ".join(lines[i:i + 2]))]
        whole = self.texts.nearest(text) if len(lines) > 5 else (None, 0.0)
        if whole[1] >= MIN_TEXT_COSINE:
            # Licences that share most of their text differ in the title.
            title = self.notices.nearest(_DATE.sub("", " ".join(lines[:2])))
            return title if title[1] >= MIN_COSINE else whole
        name, cosine = max(found, key=lambda x: x[1], default=(None, 0.0))
        if cosine < MIN_COSINE:
            return None, cosine
        if name in ("BSD-2-Clause", "BSD-3-Clause") and _BINARY.search(text):
            name = "BSD-3-Clause" if _NAMES.search(text) else "BSD-2-Clause"
        return name, cosine


def scan_licences(files: DataFrame) -> DataFrame:
    """Per row of ``files`` (doc_id, path, text): doc_id, path, licence, cosine and licensed_by.

    ``licensed_by`` is the file's own path, or the directory whose licence file it inherits from;
    both it and ``licence`` are null where there is none. Null texts have no notice, null paths inherit
    nothing. Of several licence files in a directory the clearest counts.
    """
    known = files.sparkSession.sparkContext.broadcast(Licences())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [known.value.best(t) for t in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["path"], pa.array([n for n, _ in found], pa.string()),
                                                  pa.array([c for _, c in found], pa.float64())], names=["doc_id", "path", "own", "cosine"])

    # Three joins read the judgements; the texts are read once.
    judged = materialize(files.select("doc_id", "path", "text").mapInArrow(judge, "doc_id long, path string, own string, cosine double")
                         .withColumn("directory", F.regexp_replace("path", r"/?[^/]*$", "")))
    granted = (judged.where(F.col("own").isNotNull() & F.col("path").rlike(LICENCE_FILE)).groupBy("directory")
               .agg(F.max(F.struct("cosine", "own")).alias("best")).select(F.col("directory").alias("above"), F.col("best.own").alias("given")))
    # Directories, not files, look for their ancestors: a directory of a million files is one row.
    parts = F.split("directory", "/")
    above = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))
    inherited = (judged.select("directory").where("directory IS NOT NULL").distinct().select("directory", F.explode(F.array_distinct(above)).alias("above"))
                 .join(granted, "above").groupBy("directory").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "given")).alias("near")))
    return judged.join(inherited, "directory", "left").select(
        "doc_id", "path", F.coalesce("own", "near.given").alias("licence"), "cosine",
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("near.above")).alias("licensed_by"))
