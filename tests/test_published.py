"""Jobs that come back to published exports: nightly runs, erasure, rotated tokens; and CSV files with broken records."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cloakspark.plans import daily, erasure, exports, rotation
from cloakspark.sources.formats import SPARK_FORMAT
from cloakspark.sources.quarantine import quarantine_csv

T = dt.datetime(2024, 3, 1, 12, 0, 0)
ROOT = "/in"
BROWSE = "customer_id string, contact_id bigint, value string, event_date timestamp, url string, source_file string"


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _file(name: str) -> str:
    return f"{ROOT}/{name}_browse-data_processed.avro"


def _browse(spark, rows):
    return spark.createDataFrame([(s, c, "p", T, f"u{i}", _file(f)) for i, (s, c, f) in enumerate(rows)], BROWSE)


# ---------------------------------------------------------------- nightly runs


def _arrivals(spark):
    """Files a to d arrive on the days 1, 2, 2 and 5; a file that can't be routed comes on day 2, another on day 5."""
    days = {_file("a"): 1, _file("b"): 2, _file("c"): 2, f"{ROOT}/odd.csv": 2, f"{ROOT}/notes.txt": 4, _file("d"): 5,
            f"{ROOT}/odd.avro": 5}
    listing = [(path, False, 1, dt.datetime(2024, 3, day, 23, 59)) for path, day in days.items()]
    return spark.createDataFrame(listing, "path string, is_dir boolean, bytes long, modified timestamp")


def _days(report):
    return {r["path"].removeprefix(f"{ROOT}/")[:5]: (r["action"], r["run_day"].day if r["run_day"] else None)
            for r in report.collect()}


def test_missed_nights_are_made_up_as_if_run_one_by_one(spark):
    rows = {"browse": _browse(spark, [("s", 1, "a"), ("s", 1, "b"), ("s", 1, "b"), ("s", 1, "d")])}
    expected = {"a_bro": ("exported", 1), "b_bro": ("exported", 3), "c_bro": ("exported", 3), "odd.c": ("error", 2),
                "notes": ("skipped", 4), "d_bro": ("blocked", None), "odd.a": ("error", 5)}
    out, ledger = _scratch(), _scratch()
    at_once = daily.export_arrivals(spark, _arrivals(spark), rows, out, ledger, ROOT)
    assert _days(at_once) == expected
    assert {r["rows_written"] for r in at_once.filter("action = 'exported'").collect()} == {1, 2, 0}

    out, ledger = _scratch(), _scratch()
    for day in range(1, 6):
        report = daily.export_arrivals(spark, _arrivals(spark), rows, out, ledger, ROOT, through=dt.date(2024, 3, day))
        outputs = {n: os.stat(f"{out}/{n}").st_mtime_ns for n in os.listdir(out)}
        assert len(outputs) == (1 if day < 3 else 3)
    assert _days(report) == expected
    # The same day again changes nothing; a clear day lets the last dataset go.
    daily.export_arrivals(spark, _arrivals(spark), rows, out, ledger, ROOT, through=dt.date(2024, 3, 5))
    assert outputs == {n: os.stat(f"{out}/{n}").st_mtime_ns for n in os.listdir(out)}
    later = daily.export_arrivals(spark, _arrivals(spark), rows, out, ledger, ROOT, through=dt.date(2024, 3, 6))
    assert _days(later)["d_bro"] == ("exported", 6)


def test_no_arrivals(spark):
    report = daily.export_arrivals(spark, _arrivals(spark).limit(0), {}, _scratch(), _scratch(), ROOT)
    assert report.count() == 0


# ---------------------------------------------------------------- erasure

# Contact 1 asks to be erased. It was seen in session s, also used by contact 2 and without signing in.
VISITS = [("s", 1, "a"), ("s", 2, "a"), ("s", None, "a"), ("s", None, "b"), ("t", None, "b"), (None, None, "b"),
          ("S", None, "c"), ("t", 2, "c"), ("u", 1, "d"), ("u", None, "d")]


def _published(spark):
    rows, out = _browse(spark, VISITS), f"{_scratch()}/out"
    export = exports.trimmed_recipes()["browse"]
    exports.export_per_source(rows, export.recipe, out, "avro")
    return rows, out, export


def _urls(spark, out):
    return sorted(r["url"] for r in spark.read.format(SPARK_FORMAT["avro"]).load(out).collect())


def test_erasure_takes_contacts_and_their_anonymous_visits(spark):
    rows, out, export = _published(spark)
    requests = spark.createDataFrame([(1,), (1,), (None,), (99,)], "contact_id bigint")
    untouched = {n: os.stat(f"{out}/{n}").st_ino for n in os.listdir(out) if "_c_browse" in n}
    os.mkdir(f"{out}/_replaced-000007")  # left by an earlier erasure whose predecessors are deleted
    for _ in range(2):
        subjects = erasure.erased_subjects(requests, rows)
        report = erasure.erase_published(spark, rows, subjects, out, "browse", export)
        found = {r["source_file"][4]: tuple(r)[1:] for r in report.collect()}
        assert found == {"a": (3, 2, 1), "b": (3, 1, 2), "c": (2, 0, 2), "d": (2, 2, 0)}
        assert _urls(spark, out) == ["u1", "u4", "u5", "u6", "u7"]
    assert untouched == {n: os.stat(f"{out}/{n}").st_ino for n in os.listdir(out) if "_c_browse" in n}
    assert sorted(n for n in os.listdir(out) if n.startswith("_replaced"))[1:] == ["_replaced-000008", "_replaced-000009"]


# ---------------------------------------------------------------- rotated tokens


def test_rotation_keeps_groups_and_resumes(spark):
    base = _scratch()
    n = 200
    browse = spark.range(n * 2).select(
        (F.col("id") % n).cast("string").alias("contact_id"),
        F.when(F.col("id") % 5 > 0, (F.col("id") % 7).cast("string")).alias("customer_id"),
        F.col("id").alias("row"), F.concat(F.lit("site_id="), F.col("id") % 3).alias("output_name"),
    )
    orders = browse.select("contact_id", "row", "output_name").filter("row < 50")
    browse.write.partitionBy("output_name").format(SPARK_FORMAT["avro"]).save(f"{base}/browse")
    orders.write.partitionBy("output_name").parquet(f"{base}/orders")
    published = {
        "browse": rotation.Published(f"{base}/browse", "avro", {"contact_id": "contacts", "customer_id": "sessions"}),
        "orders": rotation.Published(f"{base}/orders", "parquet", {"contact_id": "contacts"}),
    }
    rotated = rotation.rotate_tokens(spark, published, f"{base}/new", f"{base}/tables", "seed")
    before = {r["row"]: r for r in browse.collect()}
    new = {r["row"]: r for r in rotation.read_published(spark, rotated["browse"]).collect()}
    assert len(new) == 2 * n
    for column, size in (("contact_id", n), ("customer_id", 7)):
        pairs = {(before[row][column], new[row][column]) for row in new} - {(None, None)}
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs}) == size
        assert {b for _, b in pairs} == {str(i) for i in range(size)}
    assert sum(before[row]["contact_id"] == new[row]["contact_id"] for row in new) <= 2 * n / 10
    for r in rotation.read_published(spark, rotated["orders"]).collect():
        assert r["contact_id"] == new[r["row"]]["contact_id"]

    # One dataset is missing, as after a stop: only that one is written again, with the stored token tables.
    (missing,) = [name for name in os.listdir(f"{base}/new/browse") if name.endswith("%3D1")]
    os.rename(f"{base}/new/browse/{missing}", f"{base}/aside")
    kept = {name: os.stat(f"{base}/new/browse/{name}").st_ino for name in os.listdir(f"{base}/new/browse")}
    again = rotation.rotate_tokens(spark, published, f"{base}/new", f"{base}/tables", "another seed is not used")
    assert {r["row"]: r for r in rotation.read_published(spark, again["browse"]).collect()} == new
    assert all(os.stat(f"{base}/new/browse/{name}").st_ino == inode for name, inode in kept.items())
    tables = rotation.token_tables(spark, published, f"{base}/tables", "seed")
    for r in rotation.old_and_new(spark, again["browse"], tables).collect():
        assert (r["old_contact_id"], r["old_customer_id"]) == (before[r["row"]]["contact_id"], before[r["row"]]["customer_id"])


# ---------------------------------------------------------------- malformed CSV


def test_malformed_records_are_kept_whole_and_apart(spark):
    # Made-up records: the broken ones have a field too many or too few, with quotes and line breaks inside.
    good = ['1,"a, ""b""\r\nc", x ', "2,,", '3,"back\\",""', "1,\"a, \"\"b\"\"\r\nc\", x "]
    bad = ['4,"two\nlines",z,more', "5", '6,"say ""hi"""']
    folder, out = _scratch(), f"{_scratch()}/out"
    for name, records in (("one", good[:2] + bad[:1]), ("two", bad[1:] + good[2:]), ("none", [])):
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8", newline="") as f:
            f.write("".join(f"{r}\n" for r in ["id,text,note.raw", *records]))
    with open(f"{folder}/other.csv", "w", encoding="utf-8") as f:
        f.write("id\n7\n8,9\n")
    narrow, wide = sorted(
        quarantine_csv(spark, [f"{folder}/{n}.csv" for n in ("one", "two", "none", "other")], out),
        key=lambda rows: len(rows.columns),
    )
    apart = wide.filter("quarantined")
    assert sorted(r["raw_record"] for r in apart.collect()) == sorted(bad)
    assert {(r["id"], r["text"], r["note.raw"]) for r in apart.collect()} == {(None, None, None)}
    sound = Counter((r["id"], r["text"], r["note.raw"], r["raw_record"]) for r in wide.filter("NOT quarantined").collect())
    assert sound == {("1", 'a, "b"\r\nc', " x ", None): 2, ("2", None, None, None): 1, ("3", "back\\", None, None): 1}
    assert {(r["id"], r["raw_record"]) for r in narrow.collect()} == {("7", None), (None, "8,9")}
