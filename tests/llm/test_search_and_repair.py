"""Searches and repairs against brute force. All rows are made up."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from filingflow.llm import collision_search, conversations, impact_grid


@pytest.mark.parametrize("block", [100_000, 300])
def test_nearest_vectors_match_all_pairs(spark, block):
    random_ = np.random.default_rng(5)
    vectors = random_.normal(size=(1500, 12)) * random_.lognormal(sigma=0.3, size=(1500, 1))
    vectors[100:400] = vectors[100]  # copies
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(2000, None, "x"), (2020, [0.0] * 12, "x"), (2040, [float("nan")] * 12, "x"), (2060, [1.0, None], "x"), (2080, [], "x"), (None, [1.0] * 12, "x"), (2100, [1.0, 2.0], "x")]
    table = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, embedding array<double>, score string")
    found = collision_search.nearest_vectors(table, table.where("vec_id % 20 = 0"), "vec_id", "embedding", 20, block).collect()
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
        assert r["score"] == pytest.approx(vectors[r["query_id"]] @ vectors[r["vec_id"]], abs=1e-12)
    assert set(got) == set(range(0, 1500, 20)) and all(len(v) == 20 for v in got.values())
    assert sorted(r["rank"] for r in found if r["query_id"] == 0) == list(range(1, 21))
    right = 0
    for i, ids in got.items():
        scores = (vectors * vectors[i]).sum(1)
        want = sorted((j for j in range(1500) if j != i), key=lambda j: (-scores[j], j))[:20]
        right += len(set(want) & set(ids))
        if 100 <= i < 400 and want[0] < 400 and want[-1] >= 100 and scores[want[-1]] == scores[i]:
            assert ids == want  # among equal vectors the smallest ids
    assert right >= 0.95 * 20 * len(got)


def test_nearest_vectors_of_few_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.0]), (20, [1.0, 1.0])], "k long, v array<float>")
    found = collision_search.nearest_vectors(table, table, "k", "v").collect()
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in found} == {(1, 1, 20), (1, 2, 2), (2, 1, 1), (2, 2, 20), (20, 1, 1), (20, 2, 2)}
    assert collision_search.nearest_vectors(table.limit(0), table.limit(0), "k", "v").count() == 0


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranking(docs, items, count=10):
    terms = {i: Counter(_terms(t)) for i, t in docs}
    terms = {i: t for i, t in terms.items() if t}
    documents, total = len(terms), sum(sum(t.values()) for t in terms.values())
    out = set()
    for item, text in items:
        scores = []
        for i, t in terms.items():
            share = 10 + 90 * sum(t.values()) * documents // total
            score = 0
            for term in set(_terms(text)) & set(t):
                weight = floor(1000 * log((2 * documents + 2) / (2 * sum(term in other for other in terms.values()) + 1)))
                score += weight * (1_000_000_000 * t[term] // (1000 * t[term] + 8 * share))
            if score:
                scores.append((-score, i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:count], 1)}
    return out


def test_ranked_documents_match_brute_force(spark):
    pick = random.Random(6)
    words = [f"w{i}" for i in range(300)] + ["É", "naïve", "Wörter"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(pick.choices(words, weights, k=pick.randint(1, 80)))) for i in range(700)]
    docs += [(1000 + i, docs[5][1].upper().replace("É", "é") if i % 2 else docs[5][1]) for i in range(40)]  # copies
    docs += [(2000, None), (2001, ""), (2002, "-- !"), (2003, "w1 " * 400_000)]
    items = [(i, " ".join(pick.choices(words, k=pick.randint(1, 30)))) for i in range(25)] + [(50, docs[5][1]), (51, None), (52, "unseen"), (53, "-")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int")
    found = impact_grid.ranked_documents(table, spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect()} == _ranking(docs, items)


def test_ranked_documents_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert impact_grid.ranked_documents(docs.limit(0), items).count() == 0
    assert impact_grid.ranked_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r) for r in impact_grid.ranked_documents(docs, items).select("item_id", "rank", "doc_id").collect()] == [("x", 1, 1)]


def _all_repairs(turns):
    """Cost and edits of every repair that gives a sound conversation."""
    choices = []
    for initial, fault in turns:
        extra = 5 * (fault == conversations.TRUNCATED)
        left = [] if fault > conversations.TRUNCATED else [("K", extra, initial), ("R", 1 + extra, "u"), ("R", 1 + extra, "a")]
        choices.append([("D", 2, ""), *left])
    gaps = [("", 0, ""), ("I", 5, "u"), ("I", 5, "a"), ("II", 10, "ua"), ("II", 10, "au")]
    for own in itertools.product(*choices):
        for put in itertools.product(gaps, repeat=len(turns) + 1):
            steps = [s for pair in itertools.zip_longest(put, own) for s in pair if s]
            if re.fullmatch("(s?(ua)+)?", "".join(s[2] for s in steps)):
                yield sum(s[1] for s in steps), "".join(s[0] for s in steps)


def test_cheapest_repairs_match_all_repairs():
    pick = random.Random(7)
    cases = [[]] + [[(pick.choice("suuaax"), pick.choice([0, 0, 0, 1, 2, 3])) for _ in range(pick.randint(1, 3))] for _ in range(60)]
    for turns in cases:
        assert conversations.cheapest_repair(turns) == min(_all_repairs(turns)), turns


def test_repairs_in_parts_equal_repairs_at_once(monkeypatch):
    pick = random.Random(8)
    for size in (1, 2, 7):
        monkeypatch.setattr(conversations, "PART", size)
        for _ in range(80):
            turns = [(pick.choice(["system", "user", "user", "assistant", "tool"]), f"{i}", pick.choice([0, 0, 0, 1, 2])) for i in range(pick.randint(1, 30))]
            talk = conversations._Conversation(1)
            for i, (role, text, fault) in enumerate(turns):
                talk.add(i, role, text, fault)
            row = talk.row()
            cost, edits = conversations.cheapest_repair([(r[:1], f) for r, _, f in turns])
            after, _ = conversations.repaired_turns([t[:2] for t in turns], edits)
            digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in after).encode()).hexdigest()
            assert (row["cost"], row["audit"], row["repaired_sha256"]) == (cost, edits, digest)


def test_faults_of_conversations(spark):
    # made-up chat turns
    rows = [("a", 1, "system", "Be kind."), ("a", 2, "user", "Hi there."), ("a", 2, "user", "Hi there."), ("a", 5, "assistant", "Hello! \n"),
            ("b", None, None, None), ("b", 1, "user", "no end"), ("b", 2, "assistant", " \t"), ("c", None, "user", "Why?"), ("c", None, "assistant", "So.")]
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id string, turn int, role string, text string, cost int")
    found = {r["conv_id"]: r for r in conversations.repair_conversations(table).collect()}
    named = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert tuple(found["a"][c] for c in named) == (2, 0, 1, 0, 1, 2, "KKDK")
    assert tuple(found["b"][c] for c in named) == (0, 2, 0, 1, 1, 6, "DDD")
    assert tuple(found["c"][c] for c in named) == (0, 0, 0, 0, 0, 2, "RR")
    assert found["b"]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    assert found["a"]["repaired_sha256"] == hashlib.sha256(b"system:Be kind.\nuser:Hi there.\nassistant:Hello! \n").hexdigest()
    assert conversations.repair_conversations(table.limit(0)).count() == 0
