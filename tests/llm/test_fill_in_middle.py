"""Fill-in-the-middle texts against a character-by-character version and exact round trips."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlake.llm.fill_in_middle import MultibyteIndex, fill_in_middle, original_text

TEXTS = [None, "", "a", "é", "plain words, and more", "naïve café – 東京 😀 end", "has <P> inside", "x<", "<S", "a\n\n b\tc",
         "😀" * 50, "word " * 40_000 + "é", "one" * 1000, " ", "ends with <", "1<2>3 <M"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(160)] + [(None, "no id", "x"), (4, TEXTS[4], "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, form string")


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    n = len(units)
    if doc_id is None or not text or re.search("<[PSM]>", text):
        return text, "plain", n, None, None
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if h[2] % 100 >= 90:
        return text, "plain", n, None, None
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", n, len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", n, len(prefix), len(middle)


def test_every_text_is_rearranged_as_drawn(docs):
    got = fill_in_middle(docs).collect()
    want = [(r.doc_id, *expected(r.doc_id, r.text)) for r in docs.collect()]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert {r.form for r in got} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("unit", ["word", "character"])
def test_texts_are_restored(docs, unit):
    made = fill_in_middle(docs, unit=unit, rearranged_pct=100, suffix_first_pct=50)
    back = made.select("doc_id", original_text(F.col("text"), F.col("form")).alias("text")).collect()
    want = [(r.doc_id, r.text or "") for r in docs.collect()]
    assert sorted(map(repr, map(tuple, back))) == sorted(map(repr, want))


def test_empty_table_and_unknown_unit(docs):
    assert fill_in_middle(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        fill_in_middle(docs, unit="line")


def test_index_converts_both_ways():
    text = "aé東b😀c" * 3
    index = MultibyteIndex(np.frombuffer(text.encode(), dtype=np.uint8))
    sizes = np.array([len(text[:k].encode()) for k in range(len(text) + 1)])
    assert (index.to_bytes(np.arange(len(text) + 1)) == sizes).all()
    assert (index.to_chars(sizes) == np.arange(len(text) + 1)).all()
