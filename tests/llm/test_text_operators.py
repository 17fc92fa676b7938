"""Operators on single texts: against plain Python, exact ids, or held-out accuracy. All texts are made up."""

from __future__ import annotations

import html
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from filingflow.llm import html_text, jobs, language_id, licenses, packing, quality_model, quality_rules, words
from filingflow.llm.words import shingle_sets, slices
from filingflow.sources.tables import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"
ODD = [None, "", " \n\t ", "a", "É ß 中文", "one two\nthree\x0bfour  five", "x" * 5000, "12 34 ###", "w " * 30_000]


def _texts(n: int, seed: int = 1) -> list[str | None]:
    pick = random.Random(seed)
    words = ["the", "Cat", "sat#", "on", "a", "mat.", "é|è", "\n", "dog\n", "ran"]
    return ODD + [" ".join(pick.choices(words, k=pick.randint(0, 60))) for _ in range(n)]


def test_shingles_match_a_plain_count():
    texts = _texts(200)
    found = [int(n) for s in slices(pa.array(texts, pa.string()), 300) for n in np.diff(shingle_sets(s)[1])]
    want = []
    for text in texts:
        words = re.findall(WORD, text or "")
        want.append(len({tuple(words[i : i + 5]) for i in range(len(words) - 4)}) if len(words) > 4 else min(1, len(words)))
    assert found == want


def test_quality_measurements_match_a_plain_count(spark):
    texts = _texts(150)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_words", F.lit("clash"))
    rows = quality_rules.rule_ledger(docs).select("doc_id", "n_words", "ledger").collect()
    assert {r["n_words"] for r in rows} == {"clash"} and len(rows) == len(texts)
    for row in rows:
        text, got = texts[row["doc_id"]] or "", row["ledger"]
        words = re.findall(WORD, text)
        seen, later = set(), 0
        for line in text.split("\n"):
            if re.search(WORD, line):
                later += line in seen
                seen.add(line)
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = {r: runs.count(r) for r in set(runs)} if len(runs) < 1000 else {r: 2 for r in set(runs)}
        repeated = {j for i, r in enumerate(runs) if counts[r] > 1 for j in range(i, i + 8)}
        assert (got["n_words"], got["word_chars"], got["n_symbols"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (got["n_dup_lines"], got["n_repeat_words"]) == (later, len(repeated))


def test_ablation_counts_documents_lost_to_one_rule(spark):
    few, twice = 1, 2
    rows = spark.createDataFrame([(0,), (few,), (few | twice,), (twice,), (twice,)], "failures long")
    assert {r["rule"]: (r["failed"], r["only"]) for r in quality_rules.ablation(rows, "base").collect()} == {
        "few_words": (2, 1), "repeated_words": (3, 2)}


def _language_rows(n: int):
    pick = random.Random(5)
    kinds = {"aa": ["bala", "kala", "mana"], "bb": ["strich", "pflock", "wurst"]}
    return [(i, " ".join(pick.choices(kinds[k], k=20)), k) for i in range(n) for k in [pick.choice("ab") * 2]]


def test_language_is_found_and_strange_text_rejected(spark):
    rows = _language_rows(200)
    model = language_id.fit(spark.createDataFrame(rows[:150], "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(t,) for _, t, _ in rows[150:]] + [(None,), ("12 !",), ("עברית",)], "t string")
    got = [r["r"] for r in asked.select(language_id.identify(F.col("t"), model).alias("r")).collect()]
    assert [r["lang"] for r in got[:50]] == [k for _, _, k in rows[150:]] and not any(r["rejected"] for r in got[:50])
    assert [r["lang"] for r in got[50:52]] == ["und", "und"] and all(r["rejected"] for r in got[50:])


def test_examples_without_letters_teach_nothing(spark):
    rows = _language_rows(150)
    plain = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    empty = [(1000 + i, t, k) for i, (t, k) in enumerate([("", "aa"), ("12 34", "aa"), ("...", "bb"), ("7", "cc")])]
    model = language_id.fit(spark.createDataFrame(rows + empty, "doc_id long, text string, lang string"))
    assert np.array_equal(model.centroids, plain.centroids) and np.linalg.norm(model.centroids, axis=1).min() > 0.99
    strange = spark.createDataFrame([("עברית",)], "t string").select(language_id.identify(F.col("t"), model).alias("r")).first()["r"]
    assert strange["rejected"]


def test_one_strange_example_does_not_open_a_language_to_all_texts(spark):
    rows = [*_language_rows(600), (1000, "ж", "aa")]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), clusters=1)
    assert model.floors.min() > 0.3


def test_nothing_to_learn_a_language_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language_id.fit(empty) is None
    found = spark.createDataFrame([("text",)], "t string").select(language_id.identify(F.col("t"), None).alias("r")).first()["r"]
    assert (found["lang"], found["score"], found["rejected"]) == ("und", 0.0, True)


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("plain words only", "plain words only"),
    ("<nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>one\n two<b>x</b></p><div class='ad'>buy</div><p>three</p></article><footer>c</footer>",
     "A & B one twox three"),
    ("<p>unclosed <b>tags<p>and <!-- no --> more<script>var a = '</p>';</script>", "unclosed tags and more"),
    ("<div id=comments>nice post</div><form>name</form>", ""),
    ("<body class='has-sidebar'><nav>Home</nav><p>one two</p></body>", "one two"),
    ("<div class='content-with-sidebar'><article class='post comments-open'><h1>A</h1><p>one two</p></article><div class=sidebar>x</div></div>",
     "A one two"),
    ("<div class='content-with-sidebar'><h1>A</h1><p>one two</p></div><div class=comments>nice</div>", "A one two"),
    ("<form id=page><main><h1>A</h1><p>one two</p></main></form>", "A one two"),
    ("<article><h1>A</h1><div class=ad>" + "<b>buy</b> now " * 30 + "</div><p>one two three</p><form>" + "name " * 60 + "</form><p>end</p></article>",
     "A one two three end"),
    ("<div class='widget Blog'><h3>A</h3><p>one two three four</p></div><div class=widget>tags</div>", "A one two three four"),
    ("<div class='content-with-sidebar'><h2>A</h2><p>one two three</p></div><div class=sidebar>x</div>", "A one two three"),
    ("<header><h1>Site</h1></header><div class='entry widget'><h2>A</h2><p>one two three four</p></div>", "A one two three four"),
    ("<div id='related-work'><h1>A</h1><p>one two three four</p></div><div class=related>more</div>", "A one two three four"),
    ("<p class=ad>buy now<p>one two three", "one two three"), ("<ul><li class=share>tweet<li>one two three</ul>", "one two three"),
    ("<h1><a href=x>One two</a></h1><p>three <a href=y>four</a></p><ul><li><a>Home</a><li><a>News</a></ul>", "One two three four"),
])
def test_main_text_of_small_pages(page, text):
    assert html_text.main_text(page, {}) == text


def test_long_pages_without_end_tags_are_read_in_one_pass():
    for page in ("<p>word <b>" * 200_000, "<div><i>word" * 200_000 + "</i>" * 200_000):
        started = time.process_time()
        assert html_text.main_text(page, {}).count("word") == 200_000
        assert time.process_time() - started < 30


def test_main_text_equals_the_marked_article(spark, sf0001):
    pages = spark.read.parquet(f"{sf0001}/pages.parquet")
    weights = html_text.learn_weights(pages)
    assert weights[".ad"] < -2 and weights["p"] > 0
    rows = pages.select("html", html_text.extract(F.col("html"), weights).alias("text")).collect()
    for r in rows:
        article = re.search("<article>(.*)</article>", r["html"], re.S)[1]
        article = re.sub("<br>|</?(?:p|h1|div)>", " ", re.sub("<!--.*?-->|</?b>", "", article, flags=re.S))
        assert r["text"] == " ".join(html.unescape(article).split())


def test_licences_by_notice_and_nearest_directory(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("a/b/c/COPYING", "Licensed under the Apache License, Version 2.0."),
             ("a/b/c/y.py", None), ("z.py", ""), ("a/own.py", "code\nLicensed under CC BY-NC 4.0.\ncode"), (None, "text")]
    got = {r["path"]: (r["licence"], r["origin"]) for r in licenses.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", "notice"), "a/b/x.py": ("MIT", "directory"), "a/b/c/COPYING": ("Apache-2.0", "notice"),
                   "a/b/c/y.py": ("Apache-2.0", "directory"), "z.py": (None, None), "a/own.py": ("CC-BY-NC-4.0", "notice"), None: (None, None)}


def test_documents_inherit_the_licence_file_of_their_source(spark):
    rows = [("LICENSE", "tool", "Released under the MIT License."), ("1", "tool", "code"), ("2", "tool/part", None), ("3", "tool", "Licensed under CC BY-NC 4.0."),
            ("4", "other", "code"), ("5", None, "code")]
    root = new_run_dir(spark, "made-up-documents")
    spark.createDataFrame(rows, "doc_id string, source string, text string").write.parquet(f"{root}/documents.parquet")
    got = {r["doc_id"]: (r["licence"], r["origin"]) for r in jobs.document_licences(spark, root).collect()}
    assert got == {"LICENSE": ("MIT", "notice"), "1": ("MIT", "directory"), "2": ("MIT", "directory"), "3": ("CC-BY-NC-4.0", "notice"),
                   "4": (None, None), "5": (None, None)}


GNU_HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""
BSD = """Copyright (c) 2020, Somebody. All rights reserved.
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""


@pytest.mark.parametrize(("text", "licence"), [
    ("// SPDX-License-Identifier: MIT", "MIT"), ("/* SPDX-License-Identifier: GPL-2.0-or-later OR Zlib */", "GPL-2.0 OR Zlib"),
    (GNU_HEADER.format("", 3), "GPL-3.0"), (GNU_HEADER.format("", 2), "GPL-2.0"), (GNU_HEADER.format("Lesser ", 2.1), "LGPL-2.1"),
    (GNU_HEADER.format("Affero ", 3), "AGPL-3.0"), ("Licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
    ("GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n" + "word " * 500 + "under version 3 of the GNU Affero General Public License", "GPL-3.0"),
    ("released under GPLv2", "GPL-2.0"), ("This code is under the GNU General Public License.", "GPL"),
    (BSD, "BSD-2-Clause"), (BSD + " Neither the name of the holder may be used to endorse or promote products derived from\n"
                            "this software without specific prior written permission.", "BSD-3-Clause"),
    ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\n"
     "copyright notice and this permission notice appear in all copies.", "ISC"),
    ("word " * 90 + "Licensed under the Apache License,\n * Version 2.0 (the License)" + " word" * 90, "Apache-2.0"),
    ("This Source Code Form is subject to the terms of the Mozilla Public\n License, v. 2.0.", "MPL-2.0"),
    ("Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-4.0"), ("https://creativecommons.org/licenses/by-nc-nd/3.0/", "CC-BY-NC-ND-3.0"),
    ("All rights reserved.", "reserved"), ("a licence to drive, with permission of the new owner", None), ("Licensed under the Foo License, Version 2.0.", None),
    ("Use of this source code is governed by a BSD-style license.", "BSD-3-Clause"), ("License: MIT", "MIT"),
])
def test_licences_of_headers_and_texts(spark, text, licence):
    found = spark.createDataFrame([(text,)], "t string").select(licenses.nearest_licence(F.col("t")).alias("r")).first()["r"]
    assert found["licence"] == licence


def test_quality_network_learns_and_is_calibrated():
    random_ = np.random.default_rng(2)
    x = random_.normal(size=(3000, 6))
    true = 1 / (1 + np.exp(-3 * x[:, 0] * x[:, 1]))
    y = (random_.random(3000) < true).astype(int)
    network = quality_model.train(x[:2000], y[:2000])
    p = network.probabilities(x[2000:])
    best = ((true[2000:] > 0.5) == y[2000:]).mean()  # no score can be right more often, but for chance
    assert ((p > 0.5) == y[2000:]).mean() > best - 0.05 and abs(p.mean() - y[2000:].mean()) < 0.06


def test_quality_features_of_odd_texts(spark):
    docs = spark.createDataFrame([(t,) for t in ODD], "text string")
    vectors = quality_model.word_vectors(docs)
    rows = docs.select(quality_model.document_features(F.col("text"), vectors).alias("f")).collect()
    assert all(len(r["f"]) == quality_model.FEATURES and np.isfinite(r["f"]).all() for r in rows)
    assert not any(rows[0]["f"]) and not any(rows[1]["f"])


def test_word_vectors_are_added_up_few_at_a_time(spark, monkeypatch):
    docs = spark.createDataFrame([(t,) for t in _texts(80)], "text string")
    whole = quality_model.word_vectors(docs.coalesce(1))
    monkeypatch.setattr(quality_model, "FAN", 2)
    assert np.allclose(quality_model.word_vectors(docs.repartition(11)), whole, atol=1e-5)


def test_packed_pieces_give_back_every_id(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    texts = [*_texts(60), "don't, it's <|endoftext|> İΣ ﬁ", "a\x00b", "one<|startoftext|>two <|endoftext|>, three"]
    assert {49406, 49407} <= set(plain.encode(texts[-1], add_special_tokens=False).ids)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(3, "a")], "doc_id long, text string")
    rows = packing.pack(docs, path, size=64, with_ids=True).collect()
    whole, places = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert len(r["ids"]) == r["length"] <= 64 and zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"]
        if r["doc_id"] != 3:
            assert r["start"] == len(whole.setdefault(r["doc_id"], []))
            whole[r["doc_id"]] += r["ids"]
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert whole == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts) if i != 3}
    for place in places.values():
        assert [o for o, _ in sorted(place)] == [sum(n for _, n in sorted(place)[:i]) for i in range(len(place))]
    assert len(places) <= -(-sum(r["length"] for r in rows) // 64) * 1.05 + 1


def test_documents_without_a_notice_have_no_licence(spark, sf001):
    found = jobs.document_licences(spark, sf001)
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    rows = found.join(texts, "doc_id").selectExpr(
        "licence is not null as has", "coalesce(text rlike '(?i)licensed under|released under|rights reserved', false) as says").collect()
    assert {(r["has"], r["says"]) for r in rows} == {(True, True), (False, False)}


@pytest.mark.parametrize("size", [7, 16, 50])
def test_long_texts_are_read_in_parts(monkeypatch, size):
    """A text read in parts has the same words, lines and measurements as one read whole."""
    pick = random.Random(size)
    pieces = ["a", "bb", "é#x", "Lange", "ZZ" * 30, " ", "\n", "\t"]
    for n in (1, 20, 300):
        text = "".join(pick.choice(pieces) + pick.choice([" ", "\n", ""]) for _ in range(n))
        column = pa.array([text + text[: n // 2] + "\n" + text + " " * 101])
        whole = next(words.slices(column))
        want = [whole.word_hashes()[0], whole.lines().hashes(), *quality_rules._measure(whole)]
        runs = np.concatenate([h for _, h in words.letter_runs(column)])
        with monkeypatch.context() as m:
            m.setattr(words, "SLICE_BYTES", size)
            m.setattr(quality_rules, "SLICE_BYTES", size)
            assert whole.long()
            got = [whole.word_hashes()[0], whole.long_line_hashes(), *quality_rules._measure(whole)]
            assert all((a == b).all() for a, b in zip(got, want, strict=True))
            assert (np.concatenate([h for _, h in words.letter_runs(column)]) == runs).all()
