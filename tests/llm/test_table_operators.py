"""Operators over whole tables, against brute force. All rows are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from filingflow.llm import curve_shards, jaccard, mixing, vector_links


def _union(keys, links):
    parent = {k: k for k in keys}

    def top(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {k: top(k) for k in keys}


def test_near_duplicates_match_all_pairs(spark):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    common = pick.choices(words, k=40)
    texts = {0: None, 1: "", 2: "One two", 3: "one TWO", 4: " . ", 5: "é two", 6: "É two"}
    for group in range(12):
        base = pick.choices(words, k=pick.randint(5, 120)) + common * (group % 2)
        for _ in range(pick.randint(1, 25)):
            copy = [w if pick.random() > 0.02 else pick.choice(words) for w in base]
            texts[len(texts)] = " ".join(copy)
    for _ in range(6):  # chains: each text an edited copy of the one before
        chain = pick.choices(words, k=pick.randint(30, 80))
        for _ in range(12):
            texts[len(texts)] = " ".join(chain)
            chain[pick.randrange(len(chain))] = pick.choice(words)
    sets = {}
    for k, text in texts.items():
        w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[k] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = {k: (len(sets[k]), c) for k, c in _union(sets, links).items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("key", F.lit(1))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_duplicates(docs).collect()} == want


def test_runs_of_a_large_table_are_even(spark):
    total = 60_000_000_001
    ends = [0, total - 1, *[total * s // 40 + d for s in range(1, 40) for d in (-1, 0, 1)]]
    rows = spark.createDataFrame([(e,) for e in ends], "at long").withColumns(curve_shards.even_runs("at", total, 40)).collect()
    for r in rows:
        first = next(i for i in range(r["at"] - r["slot"], total) if i * 40 // total == r["shard"])
        assert r["at"] * 40 // total == r["shard"] and r["at"] - first == r["slot"]


def test_near_duplicates_of_an_empty_table(spark):
    assert jaccard.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize(("leaf", "block"), [(1000, 5000), (20, 15)])
def test_vector_links_match_all_pairs(spark, leaf, block):
    random_ = np.random.default_rng(4)
    centres = random_.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + random_.normal(size=16) * 0.12).tolist(), i % 2) for i in range(240)]
    rows += [(500, None, 0), (501, [0.0] * 16, 0), (502, [float("nan")] * 16, 0), (503, [1.0, None], 0), (504, rows[0][1], None), (505, [], 1)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows[:240]}
    links = [(a, b) for a in unit for b in unit if a < b and a % 2 == b % 2 and unit[a] @ unit[b] >= 0.93]
    want = _union([r[0] for r in rows], links)
    frame = spark.createDataFrame(rows, "id long, v array<double>, kind int")
    got = {r["id"]: (r["n_links"], r["component_id"]) for r in vector_links.linked_vectors(frame, "id", "v", "kind", 0.93, leaf=leaf, block=block).collect()}
    assert {k: c for k, (_, c) in got.items()} == want
    assert {k: n for k, (n, _) in got.items()} == {k: sum(k in pair for pair in links) for k in want}


def test_copies_of_a_vector_and_repeated_rows(spark):
    a, b, far = [1.0, 0.0, 0.0], [1.0, 0.1, 0.0], [0.0, 0.0, 1e200]
    rows = [(9, a, 0), (3, a, 0), (3, a, 0), (7, b, 0), (2, a, 1), (8, far, 0), (None, far, 1), (4, None, 0), (4, None, 0)]
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], "id long, v array<double>, kind int, class string, leaves string").repartition(4)
    got = [tuple(r) for r in vector_links.linked_vectors(frame, "id", "v", "kind", 0.93).collect()]
    want = [(9, 3, 3), (3, 3, 3), (3, 3, 3), (7, 3, 3), (2, 0, 2), (8, 0, 8), (None, 0, None), (4, 0, 4), (4, 0, 4)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_vector_links_of_an_empty_table(spark):
    assert vector_links.linked_vectors(spark.createDataFrame([], "id long, v array<float>, kind int"), "id", "v", "kind", 0.93).count() == 0


@pytest.mark.parametrize(("n", "bits"), [(2, 3), (3, 2)])
def test_the_curve_visits_neighbouring_cells(spark, n, bits):
    cells = spark.range(1 << n * bits).select(*[F.expr(f"cast(shiftright(id, {bits * i}) & {(1 << bits) - 1} as int)").alias(f"c{i}") for i in range(n)])
    rows = cells.withColumn("h", curve_shards.hilbert_index(cells.columns, bits)).orderBy("h").collect()
    assert [r["h"] for r in rows] == list(range(1 << n * bits))
    points = np.array([r[:-1] for r in rows])
    assert (np.abs(np.diff(points, axis=0)).sum(1) == 1).all()


def test_shards_are_even_and_gapless(spark):
    rows = spark.createDataFrame([(i, None if i % 7 == 0 else f"s{i % 5}", i * i) for i in range(103)], "id long, name string, size long")
    slots: dict[int, list[int]] = {}
    for r in curve_shards.curve_shards(rows, ["name", "size"], "id", 10).collect():
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(slots) == list(range(10)) and {len(s) for s in slots.values()} == {10, 11}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BATCH", 40)
    pick = random.Random(6)
    rows = [(i, pick.choice(["a", "a", "a", "b", "c", None]), pick.randint(0, 50)) for i in range(600)]
    docs = spark.createDataFrame(rows, "id long, source string, size int")
    got = mixing.mix(docs, "id", "source", "size", [3, 1, 2], 1.5).collect()
    assert len(got) == 600 and all(0 <= r["copies"] <= 2 for r in got)
    targets = {r["source"]: r["target"] for r in got}
    assert abs(sum(targets.values()) - 1.5 * sum(s for _, _, s in rows)) < 1e-6
    for source, target in targets.items():
        own = [r for r in got if r["source"] == source]
        assert target <= 2 * own[0]["source_size"] and abs(sum(r["copies"] * r["size"] for r in own) - target) <= 50
    again = mixing.mix(docs.repartition(7), "id", "source", "size", [3, 1, 2], 1.5).collect()
    assert {r["id"]: r["copies"] for r in again} == {r["id"]: r["copies"] for r in got}


def test_mix_of_nothing(spark):
    assert mixing.mix(spark.createDataFrame([], "id long, source string, size int"), "id", "source", "size", [1]).count() == 0


def test_near_duplicates_in_chunks_of_like_keys(spark):
    """Chunks with the same keys, or with keys of the same sum, stay apart."""
    texts = {k: " ".join(f"w{k}-{i}" for i in range(20)) for k in range(4)}
    parts = [[0, 3], [1, 2], [0, 3], [1, 2]]
    rows = spark.sparkContext.parallelize([(k, texts[k]) for part in parts for k in part], len(parts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in jaccard.near_duplicates(docs).collect())
    assert got == [(k, 16, k) for k in range(4) for _ in range(2)]


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    text = {k: " ".join(f"w{k}-{i}" for i in range(20)) for k in range(3)}
    rows = [(0, text[0]), (0, text[0]), (0, text[0]), (1, text[1]), (5, text[1]), (5, text[1]), (2, text[2]), (7, None), (None, "a"), (None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["text"] or "") for r in got) == [
        (-1, "a"), (-1, "b"), (0, text[0]), (1, text[1]), (2, text[2]), (7, "")]


def test_language_filter_runs_one_python_step(spark):
    docs = spark.createDataFrame([(i, "the cat sat on the mat", "en", "a", 22) for i in range(20)], "doc_id long, text string, lang string, source string, n_chars int")
    for stage in (corpus_pipeline.known_languages, corpus_pipeline.good_texts):
        plan = stage(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1, plan
