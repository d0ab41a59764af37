"""Ranked search against plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from cloakspark.llm.ranked_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _plain(docs: list[tuple], queries: list[tuple], top: int) -> list[tuple]:
    terms = [Counter(_terms(text)) for _, text in docs]
    n_docs, total = sum(map(bool, terms)), sum(sum(t.values()) for t in terms)
    df = Counter(t for c in terms for t in c)
    asked: dict = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(_terms(text))
    rows = []
    for item, wanted in asked.items():
        scored = []
        for (doc_id, _), held in zip(docs, terms):
            n, score = sum(held.values()), 0
            for t in wanted & set(held):
                m = 100 - 50 + 50 * n * n_docs // total
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                score += w * (1_000_000_000 * held[t] // (1000 * held[t] + 20 * m))
            if score and doc_id is not None:
                scored.append((-score, doc_id))
        rows += [(item, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scored)[:top])]
    return rows


def _found(spark, docs, queries, top) -> list[tuple]:
    docs = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, spot string").repartition(3)
    queries = spark.createDataFrame(queries, "item_id long, text string")
    return [tuple(r) for r in search(docs, queries, top).collect()]


def test_same_ranking_as_scoring_everything(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["Ñandú", "Éa", "x_y", "straße", "T1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(rng.choices(words, weights, k=rng.choice((1, 5, 30, 200)))) for _ in range(700)]
    texts += [None, "", " -- ", texts[3], texts[3], texts[3].upper(), "w1 " * 5000, " ".join(f"u{i}" for i in range(9000))]
    docs = [(i * 3, t) for i, t in enumerate(texts)] + [(None, texts[5])]
    queries = [(i, " ".join(rng.choices(words, k=rng.randint(1, 40)))) for i in range(30)]
    queries += [(100, texts[3]), (101, None), (102, "nowhere"), (103, "w299"), (103, "T1, w7"), (None, "straße")]
    for top in (1, 10):
        assert sorted(_found(spark, docs, queries, top), key=str) == sorted(_plain(docs, queries, top), key=str)


def test_nothing_to_search(spark):
    assert _found(spark, [], [(1, "a")], 5) == []
    assert _found(spark, [(1, None)], [(1, "a")], 5) == []
    assert _found(spark, [(1, "a")], [], 5) == []
    assert _found(spark, [(1, "a")], [(1, "a")], 5) == [(1, 1, 1, _plain([(1, "a")], [(1, "a")], 5)[0][3])]
