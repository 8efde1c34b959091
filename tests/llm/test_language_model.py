"""Language-model scores against counts by hand, normalisation over the whole vocabulary and held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tickerlake.llm import language_model as lm

SCHEMA = "doc_id long, text string, n_tokens int"


def made_up_text(seed, n=120):
    """Made-up prose in one of two vocabularies, so that the words before a word tell which one follows."""
    draw = random.Random(seed)
    stem = "xy"[seed % 2]
    return " ".join(f"{stem}{int(draw.paretovariate(0.6)) % 300}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, made_up_text(i), 0) for i in range(600)]
    odd = [(600, None, None), (601, "", 1), (602, " \n\t", 1), (603, "X1 x1 x1 É", 1), (604, "never seen", 1), (604, "never seen", 1), (None, "x1", 1)]
    return spark.createDataFrame(rows + odd, SCHEMA)


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_frequencies_equal_counts_and_held_out_texts_gain(docs):
    train = docs.where("doc_id % 5 != 1")
    # Few classes and carried words, so that the joined counts matter in small texts.
    model = lm.train_language_model(train, classes=20, carried_words=50)
    got = sorted(lm.text_log_probabilities(docs, model).collect(), key=repr)
    counts = Counter(t for r in train.collect() for t in tokens(r.text))
    mass = sum(counts.values()) + 0.5 * (len(counts) + 1)
    want = sorted(((r.doc_id, tokens(r.text)) for r in docs.collect()), key=lambda r: repr(r[0]))
    assert len(got) == len(want)
    by_id = {r.doc_id: r for r in got}
    for key, words in want:
        row = by_id[key]
        assert (row.n_tokens, row.n_known) == (len(words), sum(w in counts for w in words))
        assert row.frequency_log10 == pytest.approx(sum(math.log10((counts[w] + 0.5) / mass) for w in words))
    held_out = [r for r in got if r.doc_id is not None and r.doc_id % 5 == 1 and r.doc_id < 600]
    assert np.mean([r.model_log10 > r.frequency_log10 for r in held_out]) > 0.9


def test_probabilities_sum_to_one():
    masses = np.array([5.0, 3.0, 1.5, 40.5])
    model = lm.LogBilinear(masses)
    draw = np.random.default_rng(1)
    classes, begins = draw.integers(0, 4, 3000).astype(np.int16), np.repeat(np.arange(0, 3000, 100), 100)
    untrained = np.exp(model.log_probabilities(classes, begins))
    assert untrained == pytest.approx((masses / masses.sum())[classes], rel=1e-4)
    for a in range(0, 3000, 500):
        model.learn(classes[a:a + 500], begins[a:a + 500] - a, draw)
    # Any last word, after the same 30 words.
    last = np.concatenate([np.append(classes[:30], k) for k in range(4)]).astype(np.int16)
    p = np.exp(model.log_probabilities(last, np.repeat(np.arange(0, 124, 31), 31)))
    assert p[30::31].sum() == pytest.approx(1, rel=1e-5)


def test_a_text_scores_the_same_in_any_company():
    model = lm.LogBilinear(np.arange(1.0, 60.0))
    draw = np.random.default_rng(2)
    classes = draw.integers(0, 59, 5000).astype(np.int16)
    model.learn(classes[:1000], np.zeros(1000, dtype=np.int64), draw)
    alone = model.log_probabilities(classes[1500:], np.zeros(3500, dtype=np.int64))
    both = model.log_probabilities(classes, np.repeat([0, 1500], [1500, 3500]))
    assert both[1500:] == pytest.approx(alone, abs=1e-3)


def test_nothing_to_learn_from(docs):
    model = lm.train_language_model(docs.limit(0))
    assert lm.text_log_probabilities(docs.limit(0), model).collect() == []
    assert all(r.model_log10 == pytest.approx(0) == r.frequency_log10 and r.n_known == 0 for r in lm.text_log_probabilities(docs, model).collect())
