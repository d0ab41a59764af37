"""Collocations against plain counting, and tries against dictionaries."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from cloakspark.llm.phrases import collocations
from cloakspark.llm.tries import build_trie


def _plain(rows: list[tuple], longest: int, least: int, top: int) -> list[tuple]:
    times, n = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        held = times.setdefault(lang, Counter())
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                held.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, held in times.items():
        candidates = {p: a for p, a in held.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i : i + size]] = max(inside[p[i : i + size]], a)
        rows = []
        for p, a in candidates.items():
            if 100 * inside[p] >= 50 * a:
                continue
            cuts = [(1_000_000 * a * a // (held[p[:k]] * held[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            rows.append((-score, -a, " ".join(p).encode(), held[p[:k]], held[p[k:]]))
        for i, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top]):
            found.append((lang, i + 1, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(found)


def _found(spark, rows: list[tuple], **limits) -> list[tuple]:
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, text string, phrase string, n int")
    return sorted(map(tuple, collocations(docs.repartition(3), **limits).collect()))


def test_same_phrases_as_plain_counting(spark):
    rng = random.Random(4)
    words = ["New", "york", "the", "of", "Ärger", "im", "a", "b", "c", "d-e", "x" * 300, "😀", "I", "é"] + [f"w{i}" for i in range(60)]
    weights = [1 / (i + 2) for i in range(len(words))]
    gaps = [" "] * 20 + ["  ", "\t", ", ", "\n", " . ", ":", "\x0b", " "]
    rows = []
    for _ in range(600):
        text = "".join(rng.choices(words, weights)[0] + rng.choice(gaps) for _ in range(rng.randint(0, 60)))
        rows.append((rng.choice(["en", "en", "de", None]), text))
    rows += [("en", None), ("en", ""), ("fr", "only a few words"), ("en", " new york  city" * 40), (None, "new york city. " * 40)]
    rows += [("en", "the " * 30000), rows[0], rows[0]]
    for limits in ({"longest": 3, "top": 2000}, {"longest": 4, "top": 7}):
        assert _found(spark, rows, **limits) == _plain(rows, limits["longest"], 10, limits["top"])


def test_nothing_to_count(spark):
    assert _found(spark, []) == []
    assert _found(spark, [("en", None), (None, "few words")]) == []


def test_trie_accepts_its_phrases_only():
    rng = np.random.default_rng(2)
    # One word has many successors, which is the case that fills whole blocks.
    phrases = {(7, int(w)) for w in rng.integers(0, 1 << 62, 3000)} | {tuple(map(int, rng.integers(0, 40, 3))) for _ in range(5000)}
    phrases = sorted(phrases)
    trie, states = build_trie(np.array([w for p in phrases for w in p], np.uint64), np.array([len(p) for p in phrases]))
    assert len(set(states.tolist())) == len(phrases)
    numbers = {int(w): i for i, w in enumerate(trie.vocabulary)}
    known = dict(zip(phrases, states.tolist()))
    for phrase in phrases + [tuple(map(int, rng.integers(0, 45, 3))) for _ in range(5000)]:
        state = np.zeros(1, np.int32)
        for word in phrase:
            _, state = trie.step(state, np.full(len(state), numbers.get(word, -1)))
        if phrase in known:
            assert state.tolist() == [known[phrase]]
        else:
            assert not len(state)
