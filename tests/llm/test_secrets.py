"""Secrets against a plain Python scan. All keys and passwords here are made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

from cloakspark.llm import jobs
from cloakspark.llm.secrets import ALLOWED, KINDS, LEAST_BITS, WINDOW, find_secrets

VALUE = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def _plain(text: str | None) -> list[tuple[int, str, int]]:
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in VALUE.finditer(text) if len(m[1]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    for m in re.finditer(r"[A-Za-z0-9+/_-]+", text):
        run = m[0]
        if len(run) < WINDOW or any(re.search(p, run) for p in ALLOWED):
            continue
        least = next(bits for pattern, bits in LEAST_BITS if re.search(pattern, run))
        even = []
        for i in range(len(run) - WINDOW + 1):
            shares = [n / WINDOW for n in Counter(run[i : i + WINDOW]).values()]
            if -sum(p * math.log2(p) for p in shares) >= least:
                even.append(i)
        if even:
            spans.append((m.start() + even[0], 3, m.start() + even[-1] + WINDOW))
    return [(start, KINDS[kind], end) for start, kind, end in sorted(spans)]


def test_same_spans_as_a_plain_scan(spark):
    rng = random.Random(5)
    parts = [
        "password=", 'Token: "', "api_key = '", "APIKEY=", "secret=token", "abc12", "hunter2hunter2", " ", "\n", "é", "😀 ", ": ",
        "AKIA", "AKIAAKIA7", "Q7RZ", "0123456789abcdef", "deadbeef", "x" * 30, "thequickbrownfoxjumpsoverthelazydog", "==",
        "c0ffee00-1234-4abc-9def-0123456789ab", "/usr/local/share/documents/names", "example", "9Xk2+pQ7/zL4mN8vB1cR",
    ]
    texts = [None, "", " ", "AKIA" * 6, "secret=token: abcdef1", "A1b2C3d4E5f6G7h8J9k0", "password=" * 50]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(150)]
    texts += ["".join(rng.choices("0123456789abcdefXYZ+/_- ", (4,) * 23 + (1,), k=120)) for _ in range(40)]
    texts += ["word " * 20000 + "token=a1b2c3d4 " * 300, texts[8], texts[8]]
    docs = spark.createDataFrame([(i, t, "old", 1) for i, t in enumerate(texts)], "id int, text string, secrets string, row int")
    found = find_secrets(docs)
    assert found.columns == ["id", "text", "row", "secrets"]
    rows = {r["id"]: [tuple(s) for s in r["secrets"]] for r in found.collect()}
    assert len(rows) == len(texts)
    wrong = [(t, rows[i], _plain(t)) for i, t in enumerate(texts) if rows[i] != _plain(t)]
    assert not wrong, wrong[0]
    assert {kind for spans in rows.values() for _, kind, _ in spans} == set(KINDS)


def test_no_rows_and_no_python(spark):
    empty = find_secrets(spark.createDataFrame([], "text string"))
    assert empty.collect() == []
    plan = empty._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan


def test_digest_of_the_corpus_job(spark, odd_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = jobs.secret_spans(spark, odd_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = _plain(texts[row["doc_id"]])
        formal = [s for s in spans if s[1] != "entropy"]
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(s[1] == k for s in formal) for k in KINDS[:3]]
        written = [",".join(f"{kind}:{start}:{end}" for start, kind, end in some) for some in (formal, spans)]
        assert row["base_sha256"] == hashlib.sha256(written[0].encode()).hexdigest()
        assert row["spans"] == written[1]
