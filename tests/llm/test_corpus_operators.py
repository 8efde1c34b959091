"""Corpus operators against brute-force versions, round trips and made-up odd rows."""

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from tickerlake.llm import decontamination, licences, main_text, near_duplicates, packing, repeated_passages, secret_scan, token_store, tokens, top_k, toxicity

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def prose(n, seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=4)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base, edited = prose(120, 1), prose(120, 1).split()
    edited[50] = "other"
    texts = [base, base, " ".join(edited), None, "", " \n ", "two words", "Two  Words", prose(60, 2) + " " + base[:400], prose(9000, 3)]
    rows = [(i, t, "en", "src", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string, source string, n_chars long")


def test_repeated_windows_are_removed(docs):
    rows = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()]
    seen = Counter(tuple(w[k:k + 35]) for _, w in rows for k in range(len(w) - 34))
    want = []
    for key, w in rows:
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        want.append((key, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    got = repeated_passages.remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "text").collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_near_duplicates_share_a_component(docs):
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 9}
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_near_duplicates_inside_a_family_of_looser_copies_are_linked(spark):
    # 42 texts on one template: only 20 and 21 are close enough to each other, and neither is at an end of a bucket.
    draw, template, texts = random.Random(8), prose(400, 8).split(), []
    for i in range(42):
        words = list(template)
        for place in {20: range(5), 21: range(5, 10)}.get(i) or draw.sample(range(10, 80), 11):
            words[5 * place] = f"new{i}x{place}"
        texts.append((i, " ".join(words)))
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i for i in range(42)} | {21: 20}


def test_signatures_estimate_similarity():
    draw = np.random.default_rng(1)
    pool = draw.integers(0, 1 << 63, 1000).astype(np.uint64)
    both = near_duplicates.super_minhash(np.concatenate([pool[:800], pool[200:]]), np.repeat([0, 1], 800), 2)
    assert abs((both[0] == both[1]).mean() - 0.6) < 0.15


def test_edited_benchmark_copies_are_found(spark, docs):
    words = prose(40, 5).split()
    edited = words[:10] + ["changed"] + words[11:25] + words[27:]
    rows = [(100, prose(50, 6) + " " + " ".join(edited) + " " + prose(50, 7), "en", "s", 1), (None, " ".join(words), "en", "s", 1)]
    items = spark.createDataFrame([(1, " ".join(words)), (2, None), (3, ""), (None, "x")], "item_id long, text string")
    found = decontamination.benchmark_matches(docs.union(spark.createDataFrame(rows, docs.schema)), items).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(100, 1)]


@pytest.mark.parametrize("step, insert", [(4, False), (5, False), (7, False), (2, True)])
def test_copies_edited_throughout_are_found_beside_verbatim_ones(spark, step, insert):
    words = prose(40, 5).split()
    changed = [f"new{i}" if i % step == step - 1 else x for i, x in enumerate(words)]
    edited = [w for pair in zip(words, changed) for w in dict.fromkeys(pair)] if insert else changed
    texts = [" ".join(edited), *[prose(9, k) + " " + " ".join(words) for k in range(3)], prose(60, 9)]
    items = spark.createDataFrame([(1, " ".join(words)), (2, "two words")], "item_id long, text string")
    found = decontamination.benchmark_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (1, 1), (2, 1), (3, 1)]


@pytest.mark.parametrize("frequent", [0, 12])
def test_nearest_examples_equal_brute_force(frequent):
    """Random vectors with rare words only, and with words that many examples share."""
    rng = np.random.default_rng(frequent)
    size = 400
    vectors = toxicity.Vectors(np.arange(size, dtype=np.uint64), rng.uniform(1, 5, size))

    def made():
        terms = {*rng.choice(frequent or 1, frequent // 2, replace=False).tolist(), *rng.integers(12, size, 4).tolist()}
        return tuple(sorted(terms)), tuple(rng.integers(1, 4, len(terms)).tolist())

    examples = {made(): (int(rng.integers(1, 4)), 1) for _ in range(3000)}
    model = toxicity.NearestExamples(vectors, examples, 0.1)
    entries = sorted(examples)
    dense = np.zeros((len(entries), size))
    for i, e in enumerate(entries):
        dense[i, list(e[0])] = vectors.weigh(*e)
    for terms, counts in [made() for _ in range(100)]:
        cosine = dense[:, list(terms)] @ vectors.weigh(terms, counts)
        order = np.argsort(-cosine)
        floor = cosine[order[np.searchsorted(np.cumsum(model.number[order]), toxicity.NEIGHBOURS)]]
        near = (cosine >= floor - 1e-9) & (cosine > 0)
        votes = cosine[near] @ model.number[near]
        score, voting = model.score(terms, counts)
        assert voting == model.number[near].sum()
        assert score == pytest.approx((cosine[near] @ model.toxic[near] + 0.1) / (votes + 1))


def test_toxicity_learns_from_examples(spark):
    # Made-up texts: one rude word stands for toxic ones.
    rows = [(i, prose(20, i) + (" Moron!" if i % 4 == 0 else ""), i % 4 == 0) for i in range(200)]
    texts = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(x)) for i, _, x in rows if i < 150] + [(None, 1), (160, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.toxicity for r in toxicity.toxicity_scores(texts, toxicity.fit(texts, labels)).collect()}
    assert all((scores[i] >= 0.5) == x for i, _, x in rows) and scores[1000] < 0.5 and scores[1001] < 0.5
    assert toxicity.toxicity_scores(texts, toxicity.fit(texts, labels.limit(0))).where("toxicity = 0").count() == 202


def test_secrets_are_masked_and_numbers_stay(spark, docs):
    # The credential is made up for the test.
    text = 'we set token = "b44e15e09fd311c3cf3163b66d5a9875b883d8ce" here, card 9807915762804490'
    got = secret_scan.mask_secrets(spark, docs.union(spark.createDataFrame([(50, text, "en", None, len(text))], docs.schema)), "")
    rows = {r.doc_id: r for r in got.collect()}
    assert rows[50].text == 'we set token = "[SECRET]" here, card 9807915762804490' and rows[50].n_chars == len(rows[50].text)
    assert rows[3].text is None and rows[9].text == prose(9000, 3)


def test_secrets_of_any_length_and_characters_are_masked(spark):
    # All credentials are made up for the test.
    texts = {'password = "Tr0ub4dor&3"': 'password = "[SECRET]"', "see postgres://user:pa$s@host/db now": "see postgres://user:[SECRET]@host/db now",
             'api_key: "qWzKxPvTnRbLmGhJdFsC"': 'api_key: "[SECRET]"', "db_password=hX7!kq": "db_password=[SECRET]",
             **{t: t for t in ["password = None", "token = get_token()", "password: str", "the secret: practice", "password=${DB_PASSWORD}", "http://host:8080/a"]}}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {t: r.text for t, r in zip(texts, secret_scan.scan_secrets(rows).orderBy("doc_id").collect())} == texts


def test_licences_come_from_the_nearest_directory(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/x.py", "code"), (3, "a/b/c/COPYING", "Licensed under CC BY-NC 4.0."),
             (4, "a/b/c/d/y.py", None), (5, "z.py", ""), (6, None, "text")]
    got = licences.scan_licences(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()
    assert {r.doc_id: r.licence for r in got} == {1: "MIT", 2: "MIT", 3: "CC-BY-NC-4.0", 4: "CC-BY-NC-4.0", 5: None, 6: None}


@pytest.mark.parametrize("text, licence", [
    ("licensed under the GNU Lesser General Public License, version 3", "LGPL-3.0"), ("Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"),
    ("licensed under the GNU Affero General Public License, version 3", "AGPL-3.0"), ("Licensed under CC BY-ND 4.0", "CC-BY-ND-4.0"),
    ("# SPDX-License-Identifier: MIT", "MIT"), ("SPDX-License-Identifier: GPL-3.0-or-later", "GPL-3.0"), ("Released under the ISC License", "ISC"),
    ("# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 2 of the License, or", "GPL-2.0"),
    ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that\n"
     "2. Redistributions in binary form must reproduce the above copyright notice", "BSD-2-Clause"),
    ("GNU AFFERO GENERAL PUBLIC LICENSE\n Version 3, 19 November 2007\n\n" + (licences.TEXTS / "GPL-3.0.txt").read_text()[60:], "AGPL-3.0"),
    *[(f.read_text(), f.stem) for f in licences.TEXTS.glob("*.txt")],
    *[("Our terms\n" + "\n".join(f.read_text().strip().splitlines()[2:]), f.stem) for f in licences.TEXTS.glob("*.txt")],
    ("The licence fee is due in May.", None), ("All rights reserved. Copyright 2024 the authors.", None)])
def test_licences_are_told_apart(text, licence):
    assert licences.Licences().best(text)[0] == licence


def test_main_text_leaves_out_page_furniture(spark):
    page = ("<html><head><title>T</title></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav><div class=ad>Buy now</div>"
            "<article><h1>Head &amp; line</h1><p>First\n  text.</p><script>x()</script><p>Second.</p></article><footer>&copy; site</footer></body></html>")
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_main_text(rows).collect()}
    want = "Head & line\nFirst text.\nSecond."
    assert got == {1: (want, len(want)), 2: ("", 0), 3: ("", 0)}


@pytest.mark.parametrize("start", ["<head><meta charset=utf-8><title>T</title><body>", "<head><title>T</title>", "<body><form><select><option>One<option>Two</form>",
                                   "<body><select><option>One", "<body><noscript>Turn scripts on."])
def test_elements_left_open_do_not_swallow_the_page(start):
    found = main_text.blocks(f"<html>{start}<article><h1>Headline</h1><p>First text.</p></article></html>")
    assert found[-2:] == [("Headline", found[-2][1]), ("First text.", found[-1][1])] and "T" not in dict(found)
    assert not {"head", "select", "noscript"} & {*found[-2][1], *found[-1][1]}


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(3)
    codes = draw.integers(-4, 5, (400, 12))
    rows = [(i, c.tolist()) for i, c in enumerate(codes)]
    vectors = spark.createDataFrame([*rows, rows[7], (900, None), (901, [1, None])], "vec_id long, codes array<long>")
    got = top_k.top_k_inner_product(vectors, vectors.where("vec_id % 50 = 0")).collect()
    want = {(q, k + 1, i, -s) for q in range(0, 400, 50)
            for k, (s, i) in enumerate(sorted((-int(codes[i] @ codes[q]), i) for i in range(400) if i != q)[:5])}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_remembered_words_give_the_ids_of_the_whole_text():
    texts = ["", " \n\t", "It's  a test,\n\nisn't it?", "\u00dcber\u2003\u039f\u0394\u039f\u03a3 e\u0301 \u0301x 2024", "<|endoftext|> a<|endoftext|>b", "x" * 5000, "a\x1cb\x85c\r\nd", "\u4f60\u597d \U0001f600!"]
    for file in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder = tokens.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], file))
        want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert [x.tolist() for x in encoder.encode(texts)] == want
        assert [x.tolist() for x in encoder.encode(texts)] == want


def test_any_id_is_read_without_the_others():
    ids = np.random.default_rng(4).integers(0, 49408, 5000)
    at = np.array([4999, 0, 64, 63, 1234])
    assert token_store.read_ids(*token_store.encode_ids(ids), at).tolist() == ids[at].tolist()


def test_token_store_keeps_document_order(spark, docs, tmp_path):
    token_store.write_token_store(docs, TOKENIZER, str(tmp_path / "ids"))
    rows = token_store.read_token_store(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [0, 0, *range(1, 10)]
    assert [r.start for r in rows] == np.cumsum([0, *[r.n_tokens for r in rows]])[:-1].tolist()


def test_sequences_are_gapless_and_few(docs):
    rows = packing.pack_documents(docs, TOKENIZER, 512).collect()
    bins = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in bins.values():
        ends = np.cumsum([0, *[n for _, n in sorted(parts)]])
        assert [a for a, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 512
    assert packing.pack_documents(docs.limit(0), TOKENIZER).count() == 0


def test_few_documents_share_one_sequence_whatever_the_partitions(spark):
    rows = spark.createDataFrame([(i, "six made up words of text") for i in range(10)], "doc_id long, text string").repartition(7)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 200)
    try:
        assert len({r.sequence_id for r in packing.pack_documents(rows, TOKENIZER).collect()}) == 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("items", [50, 400])
def test_sequences_reach_the_lower_bound(spark, monkeypatch, items):
    # Small groups, so that open sequences travel through several passes.
    monkeypatch.setattr(packing, "GROUP_ITEMS", 100)
    draw = random.Random(items)
    rows = spark.createDataFrame([(i, prose(draw.randint(1, 90), i)) for i in range(items)], "doc_id long, text string")
    packed = packing.pack_documents(rows, TOKENIZER, 512).collect()
    bound = -(-sum(r.length for r in packed) // 512)
    assert bound <= len({r.sequence_id for r in packed}) <= 1.01 * bound + 1


def test_long_names_are_judged_in_linear_time():
    # Made-up identifiers, no secrets.
    began = time.perf_counter()
    for name in ["internationalizationConfigurationManagerStrength1", "a" * 100_000 + "1", "strength" * 12_500 + "1"]:
        secret_scan.features(name, "token = ", "", "src/app.py")
        assert secret_scan.candidates(f"token = {name}")
    assert time.perf_counter() - began < 3
    old = re.compile(r"(?i)(?:[^aeiou]{0,3}[aeiou]{1,2}[^aeiou]{0,2})+")
    draw = random.Random(5)
    for word in ("".join(draw.choices("aeBcdf", k=draw.randint(1, 12))) for _ in range(2000)):
        assert secret_scan.is_spoken(word) == bool(old.fullmatch(word))


def test_pipeline_stages_keep_columns_named_like_their_own(spark, sf001):
    rows = spark.createDataFrame([(1, "password = \"Tr0ub4dor&3x\"", "mine", 0.25), (2, "plain text", None, None)], "doc_id long, text string, secrets string, toxicity double")
    masked = {r.doc_id: r for r in secret_scan.mask_secrets(spark, rows, "").collect()}
    assert masked[1].secrets == "mine" and secret_scan.MASK in masked[1].text and masked[2].text == "plain text"
    clean = toxicity.drop_toxic(spark, rows, sf001)
    assert clean.columns == rows.columns and {r.toxicity for r in clean.collect()} <= {0.25, None}


@pytest.mark.parametrize("page, want", [
    ("<article><p>One</p><svg/><p>Two</p><svg viewBox=x /><p>Three</p></article>", ["One", "Two", "Three"]),
    ("<article><img alt=Bob's src=x><p>One</p><p>Two isn't</p></article>", ["One", "Two isn't"]),
    ("<div class='a > b'><p title=\"x > y\">One</p></div>", ["One"]), ("<p>1 < 2 and 3 > 2</p>", ["1 < 2 and 3 > 2"])])
def test_markup_that_is_common_on_pages(page, want):
    assert [text for text, _ in main_text.blocks(page)] == want


def test_a_list_inside_a_list_leaves_its_container_open():
    page = "<div class=comments><ul><li>a<ul><li>b<li>c</ul><li>d</ul><p>e<p>f</div><p>g"
    found = main_text.blocks(page)
    assert [t for t, _ in found] == list("abcdefg")
    assert [".comments" in path for _, path in found] == [True] * 6 + [False]
    assert found[3][1] == found[0][1]


def test_broken_markup_is_read_in_linear_time():
    began = time.perf_counter()
    for piece in ["<a \"", "<a b=\"", "<!", "<div>x", "</", "<a b='c", "<svg", "<p><b>", "<li>", "<!--"]:
        main_text.blocks(piece * (1_000_000 // len(piece)))
    assert time.perf_counter() - began < 60


def test_near_duplicate_groups_equal_brute_force(spark):
    """Random families of edited copies, compared pair by pair."""
    draw, texts = random.Random(11), []
    for family in range(12):
        base = prose(draw.randint(6, 150), 100 + family).split()
        for _ in range(draw.randint(1, 9)):
            words = list(base)
            for place in draw.sample(range(len(words)), draw.randint(0, 1 + len(words) // 25)):
                words[place] = f"w{draw.random()}"
            texts.append(" ".join(words[draw.randint(0, 2):]))
    draw.shuffle(texts)
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group)) and len(set(group)) < len(group)


def test_repeated_rows_leave_one_document(spark):
    rows = [(1, prose(30, 1)), (1, prose(30, 1)), (2, prose(30, 1)), (3, prose(30, 2)), (None, "x"), (None, "x")]
    left = near_duplicates.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(repr, left)) == sorted(map(repr, spark.createDataFrame([rows[0], *rows[3:]], "doc_id long, text string").collect()))


def test_plain_words_are_encoded_as_the_whole_tokenizer_does():
    tokenizer = tokens.load_encoder(TOKENIZER).tokenizer
    plain = tokens.PlainWords(tokenizer)
    words = ["Straße,", "ÉTÉ", "à.", "THE", "naïve", "it's", "x1", "Σ", "a,.", "İ", "<|endoftext|>", ","]
    got = plain.encode(words)
    assert plain.usable and set(got) == {"Straße,", "ÉTÉ", "à.", "THE", "naïve"}
    encoded = tokens.TextEncoder(TOKENIZER).encode([*words, " ".join(words)])
    assert [e.tolist() for e in encoded] == [tokenizer.encode(t, add_special_tokens=False).ids for t in [*words, " ".join(words)]]
    assert all(got[w] == e.tobytes() for w, e in zip(words, encoded) if w in got)


def test_texts_too_far_apart_by_their_own_shingles_are_not_compared(spark, monkeypatch):
    # 30 texts on one template, each with 70 of its 396 shingles changed: they meet in buckets, and none can be a near duplicate.
    draw, template, texts, compared = random.Random(3), prose(400, 8).split(), [], []
    for i in range(30):
        words = list(template)
        for place in draw.sample(range(1, 79), 14):
            words[5 * place] = f"new{i}x{place}"
        texts.append((i, " ".join(words)))
    similar = near_duplicates._similar
    monkeypatch.setattr(near_duplicates, "_similar", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert all(r.kept for r in got) and sum(compared) == 0


def test_a_large_family_is_not_compared_pair_by_pair(spark, monkeypatch):
    # 400 texts on one template, made up for the test: some are close to it, the others too far from it and from each other.
    draw, template, texts, compared = random.Random(4), prose(400, 8).split(), [(0, prose(400, 8))], []
    for i in range(1, 400):
        words = list(template)
        for place in draw.sample(range(1, 79), draw.randint(1, 20)):
            words[5 * place] = f"other{draw.randint(0, 40)}"
        texts.append((i, " ".join(words)))
    similar = near_duplicates._similar
    monkeypatch.setattr(near_duplicates, "_similar", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    sets = np.zeros((400, 400 * 400), np.float32)
    number = {}
    for i, text in texts:
        words = text.split()
        sets[i, [number.setdefault(tuple(words[k:k + 5]), len(number)) for k in range(len(words) - 4)]] = 1
    size, both = sets.sum(1), sets @ sets.T
    linked = 100 * both >= 75 * (size[:, None] + size - both)
    group = np.arange(400)
    for _ in range(400):
        group = np.where(linked, group, 400).min(1)
    assert got == dict(enumerate(group.tolist())) and 1 < len(set(got.values())) < 400
    # A few pairs a text, where all pairs of the family would be 80,000.
    assert sum(compared[1:]) < 5 * 400


def test_different_texts_with_one_doc_id_are_not_multiplied(spark):
    words = prose(300, 5).split()
    changed = [f"new{i}" if i % 20 == 0 else w for i, w in enumerate(words)]
    texts = [(1, " ".join(words)), (1, " ".join(words[:280])), (2, " ".join(changed)), (2, " ".join(changed[:290]))]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in got) == [1, 1, 2, 2]
