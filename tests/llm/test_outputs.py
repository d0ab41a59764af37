"""Packing, sharding, archive records and tool calls: round trips and laws that every result must keep."""

from __future__ import annotations

import json
import os
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cloakspark.llm.packing import Limits, SpanTokenizer, pack_documents
from cloakspark.llm.sharding import assign_shards
from cloakspark.llm.tool_calls import link_tool_calls
from cloakspark.llm.warc import derive_records, digest, page_text, write_records
from cloakspark.session import fresh_folder

TEXTS = [
    "Plain words, and more.", None, "", "  ", "Don't 'll ''s a-b x…, 12 été <|endoftext|>", "<|STARTOFTEXT|>A<|startoftext|> b <| endoftext|>", "long text " * 3000, "a", "a",
]


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_round_trip(spark, tokenizer_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = [(i, TEXTS[i % len(TEXTS)], i % 7, "x") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, context int, start string").repartition(3)
    limits = Limits(tokens=512, segments=9, loss_tokens=400)
    pieces = pack_documents(docs, tokenizer_path, limits, context_col="context").collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4")
        assert len(ids) == p["length"] > 0
        documents[p["doc_id"]].append((p["start"], ids, p["doc_tokens"]))
        bare = max(0, min(p["length"], p["doc_id"] % 7 - p["start"]))
        sequences[p["sequence_id"]].append((p["offset"], p["length"], p["length"] - bare))
    for i, text, *_ in rows:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        parts = sorted(documents[i], key=lambda part: part[0])
        assert np.concatenate([ids for _, ids, _ in parts]).tolist() == want
        assert [start for start, *_ in parts] == np.cumsum([0, *(len(ids) for _, ids, _ in parts[:-1])]).tolist()
        assert {total for *_, total in parts} == {len(want)}
    for places in sequences.values():
        places.sort()
        ends = np.cumsum([length for _, length, _ in places])
        assert [offset for offset, *_ in places] == [0, *ends[:-1]]
        assert ends[-1] <= 512 and len(places) <= 9 and sum(loss for *_, loss in places) <= 400


def test_tokenizer_memory(tokenizer_path):
    """A worker keeps the spans seen for its next tasks, so they must take little memory; and their ids stay right."""
    tokenizer = SpanTokenizer(tokenizer_path)
    texts = [" ".join(f"w{i:x}" for i in range(at, at + 1000)) for at in range(0, 60_000, 1000)]
    tracemalloc.start()
    try:
        for text in texts:
            tokenizer.encode(pa.array([text]))
        kept = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert len(tokenizer.known) >= 60_000
    assert kept < 60 * len(tokenizer.known)
    again = pa.array([texts[7], None, f"{texts[3]} unseen {texts[50]}"])
    ids, first = tokenizer.encode(again)
    plain = [tokenizer.tokenizer.encode(t or "", add_special_tokens=False).ids for t in again.to_pylist()]
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == plain


def test_packing_nothing(spark, tokenizer_path):
    assert pack_documents(spark.createDataFrame([], "doc_id int, text string"), tokenizer_path).count() == 0


def test_shards(spark):
    docs = spark.range(5000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 9 > 0, F.repeat(F.lit("é"), (F.col("id") % 5).cast("int"))).alias("text"),
        F.lit(1).alias("shard"),
    )
    docs = docs.union(docs.limit(10)).union(spark.createDataFrame([(None, None, 1)] * 2, "doc_id long, text string, shard int"))
    rows = assign_shards(docs).collect()
    assert len(rows) == 5012
    slots = defaultdict(list)
    for r in rows:
        text = ("é" * (r["doc_id"] % 5) if r["doc_id"] and r["doc_id"] % 9 else "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        assert r["grown_shard"] in (r["shard"], 8)
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(8))
    for taken in slots.values():
        assert sorted(taken) == list(range(len(taken))) and 500 < len(taken) < 760
    assert 400 < sum(r["grown_shard"] == 8 for r in rows) < 720
    fewer = {r["doc_id"]: r["shard"] for r in assign_shards(docs, 9).collect()}
    assert all(fewer[r["doc_id"]] == r["grown_shard"] for r in rows)
    assert assign_shards(docs.limit(0)).count() == 0


@pytest.mark.parametrize("shards", [1, 3, 5, 7, 9])
def test_one_more_shard_takes_documents_only_into_itself(spark, shards):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    rows = assign_shards(docs, shards).collect()
    assert {r["shard"] for r in rows} == set(range(shards))
    assert all(r["grown_shard"] in (r["shard"], shards) for r in rows)
    assert 0.7 < sum(r["grown_shard"] == shards for r in rows) * (shards + 1) / 4000 < 1.3
    larger = {r["doc_id"]: r["shard"] for r in assign_shards(docs, shards + 1, planned=min(shards, 8)).collect()}
    assert all(larger[r["doc_id"]] == r["grown_shard"] for r in rows)


PAGE = (
    "<html><head><title>A &amp; B</title><script>var x = '<p>';</script></head><body><!-- <b>no</b> --><p>One <b>two</b>"
    "&nbsp;three<br>4 &lt; 5</p><a class=x href='/next?a=1&amp;b=2'>Next</a><style>p{}</style></body></html>"
)


def test_archive_records(spark):
    columns = "record_id string, target_uri string, date string, http_headers string, payload string, payload_digest string, record int"
    rows = [
        ("<urn:uuid:1>", "http://a.example/", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: s\r\nbroken\r\nVia: a\r\nvia: b: c", PAGE, "sha1:GIVEN", 1),
        (None, None, None, None, None, None, 2),
        ("<urn:uuid:3>", "http://b.example/", None, "", "<!-- open " * 2000 + "<" * 5000, None, 3),
    ]
    records = derive_records(spark.createDataFrame(rows, columns))
    found = {(r["refers_to"], r["warc_type"]): r for r in records.collect()}
    assert len(found) == 6
    about = json.loads(found["<urn:uuid:1>", "metadata"]["content"])
    assert about["title"] == "A & B" and about["links"] == ["/next?a=1&b=2"] and about["headers"] == {"Server": "s", "Via": ["a", "b: c"]}
    text = found["<urn:uuid:1>", "conversion"]
    assert text["content"] == "One two three\n4 < 5\nNext" and text["source_digest"] == "sha1:GIVEN"
    assert found[None, "conversion"]["content"] == ""

    path = fresh_folder(spark, "archive")
    write_records(records.coalesce(1), path)
    whole = b"".join(r["content"] for r in spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).collect())
    data, seen = zlib.decompress(whole, 31), 0
    while data:  # read as an archive reader does: headers, then as many bytes as they announce
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        assert digest(rest[:size]) == fields["WARC-Block-Digest"] and rest[size : size + 4] == b"\r\n\r\n"
        data, seen = rest[size + 4 :], seen + 1
    assert seen == 6


def test_page_text_of_broken_pages():
    assert page_text("<p>a<p>b <i>c</i>d<script>never closed") == "a\nb cd"


def test_tool_calls(spark):
    # Invented calls: a chain out of order, a circle, repeated ids and arguments with every kind of fault.
    calls = [
        (1, "c3", "add", '{"b": 2, "a": 1}', ["c2", "c1"]), (1, "c2", "add", '{"a": 1.5, "b": "x"}', ["c1", "gone"]),
        (1, "c1", "add", '{"a": 1, "z": {"y": 1, "x": [2, 1]}}', None), (1, "c1", "add", '{"a": 1, "z": {"y": 1, "x": [2, 1]}}', None),
        (2, "r1", "add", "not json", ["r2"]), (2, "r2", "none", "{}", ["r1"]), (2, "s", "add", "[1]", ["s"]), (None, None, "add", None, None),
        (3, "n", None, None, []),
    ]
    calls = spark.createDataFrame(calls, "conv_id int, call_id string, tool string, arguments string, depends_on array<string>")
    results = spark.createDataFrame([("c1", "B"), ("c1", "A"), ("lost", "x"), (None, "y"), ("c2", None)], "call_id string, content string")
    schemas = [("add", "a", "integer", True), ("add", "b", "number", True), ("add", "b", "number", True), (None, "q", None, None)]
    schemas = spark.createDataFrame(schemas, "tool string, parameter string, type string, required boolean")
    linked = link_tool_calls(calls.withColumn("types", F.lit(0)), results, schemas)
    rows = {r["call_id"]: r for r in linked.collect()}
    assert {k: r["level"] for k, r in rows.items()} == {"c1": 0, "c2": 1, "c3": 2, "r1": None, "r2": None, "s": 0, "n": 0}
    assert {k: r["problems"] for k, r in rows.items()} == {
        "c1": ["missing b", "unknown z"], "c2": ["mistyped a", "mistyped b"], "c3": [], "r1": ["arguments are no object"],
        "r2": ["unknown tool"], "s": ["arguments are no object"], "n": ["unknown tool"],
    }
    assert rows["c1"]["message"] == '{"arguments":{"a":1,"z":{"x":[2,1],"y":1}},"id":"c1","name":"add","result":"A"}'
    assert {k for k, r in rows.items() if r["answered"]} == {"c1", "c2"}
    plan = linked._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert link_tool_calls(calls.limit(0), results.limit(0), schemas.limit(0)).count() == 0


def test_equal_call_ids_in_two_conversations(spark):
    """Made-up calls: both conversations number their calls from 0."""
    rows = [(1, "0", "a", "{}", None), (1, "1", "a", "{}", ["0"]), (2, "0", "a", '{"x": 1}', ["1"]), (2, "1", "a", "{}", None), (None, "0", "a", "{}", None)]
    calls = spark.createDataFrame(rows, "conv_id int, call_id string, tool string, arguments string, depends_on array<string>")
    results = spark.createDataFrame([(1, "0", "one"), (2, "0", "two"), (3, "1", "lost")], "conv_id int, call_id string, content string")
    schemas = spark.createDataFrame([("a", "x", "integer", False)], "tool string, parameter string, type string, required boolean")
    found = {(r["conv_id"], r["call_id"]): r for r in link_tool_calls(calls, results, schemas).collect()}
    assert {k: r["level"] for k, r in found.items()} == {(1, "0"): 0, (1, "1"): 1, (2, "0"): 1, (2, "1"): 0, (None, "0"): 0}
    assert {k: json.loads(r["message"]).get("result") for k, r in found.items() if r["answered"]} == {(1, "0"): "one", (2, "0"): "two"}
