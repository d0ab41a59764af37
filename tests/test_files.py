"""Real files: round trips in the three formats, listings, routing of an incoming directory and its export."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cloakspark.plans import exports
from cloakspark.sources import  writers
from cloakspark.sources.formats import SPARK_FORMAT

T = dt.datetime(2024, 3, 1, 12, 0, 0)
ORDERS_SCHEMA = (
    "contact_id bigint, event_date timestamp, "
    "line_items array<struct<quantity: decimal(38,18), sku: string, total_price: decimal(38,18)>>, note string"
)
BROWSE_SCHEMA = "customer_id string, contact_id bigint, value string, event_date timestamp, url string, extra string"
# Made-up catalogue text with a quote, a comma, a line break and outer spaces, to exercise the CSV dialect.
PRODUCTS_CSV = (
    '"product_id","active","title","parent_child_type","description"\n'
    '"P-0001","true","Men\'s shirt, blue","variation","two\nlines"\n'
    '"P-0002","true","  padded  ","parent","say ""hi"""\n'
)


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _write_text(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def _orders(spark):
    item = (Decimal("1"), "sku-a", Decimal("9.5"))
    return spark.createDataFrame(
        [(1, T, [item, item], "x"), (None, T, [item], "y"), (2, T, [], "z")], ORDERS_SCHEMA
    )


def _browse(spark):
    return spark.createDataFrame(
        [("s-1", 1, "p1", T, "u1", "e"), (None, None, "p2", T, "u2", "e"), ("s-é", 3, None, T, None, "e")],
        BROWSE_SCHEMA,
    )


def test_existing_target_is_an_error(spark):
    path = f"{_scratch()}/once.parquet"
    writers.write_dataset(_orders(spark), path, "parquet")
    with pytest.raises(Exception, match="already exists"):
        writers.write_dataset(_orders(spark), path, "parquet")


def test_write_per_source_makes_one_folder_per_input(spark):
    out = f"{_scratch()}/out"
    which = F.when(F.col("contact_id") == 1, "/in/a.avro").otherwise("/in/b.avro")
    df = _browse(spark).withColumn("source_file", which)
    writers.write_per_source(df, out, "avro")
    names = sorted(n for n in os.listdir(out) if not n.startswith(("_", ".")))
    assert names == ["output_name=_in_a.avro", "output_name=_in_b.avro"]
    back = spark.read.format(SPARK_FORMAT["avro"]).load(f"{out}/output_name=_in_a.avro")
    assert back.count() == 1


def _incoming(spark, root: str) -> None:
    """The three dataset kinds plus entries the trimmed export skips."""
    _write_text(f"{root}/a_product_snapshots_1.csv", PRODUCTS_CSV)
    writers.write_dataset(_orders(spark), f"{root}/a_product_reconciled-orders_1.parquet", "parquet")
    writers.write_dataset(_browse(spark), f"{root}/a_browse-data_processed_1.avro", "avro")
    _write_text(f"{root}/notes.txt", "not data\n")
    _write_text(f"{root}/sub/a_product_snapshots_2.csv", PRODUCTS_CSV)


WRITTEN = {
    "products": "product_id string, title string, description string",
    "orders": "contact_id int, event_date timestamp, product_id string",
    "browse": "customer_id int, contact_id int, product_id string, event_date timestamp, url string",
}


def _read_back(spark, manifest, out, kind, schema=None):
    (rows,) = exports.read_exported(spark, manifest, out, kind, schema)
    return rows


def test_single_file_exports(spark):
    root = _scratch()
    _incoming(spark, root)
    out = _scratch() + "/one"
    result = exports.export_file_trimmed(spark, f"{root}/a_product_reconciled-orders_1.parquet", out)
    assert [(r["kind"], r["action"], r["rows_written"]) for r in result.collect()] == [("orders", "exported", 3)]
    assert _read_back(spark, result, out, "orders").count() == 3

    # Another file goes to the same folder; the same file again is an error.
    for name in ("a_product_snapshots_1.csv", "sub/a_product_snapshots_2.csv"):
        other = exports.export_file_trimmed(spark, f"{root}/{name}", out)
        assert [(r["action"], r["rows_written"]) for r in other.collect()] == [("exported", 2)]
    with pytest.raises(FileExistsError):
        exports.export_file_trimmed(spark, f"{root}/a_product_snapshots_1.csv", out)
    assert len(os.listdir(out)) == 3

    full = exports.export_file_full(spark, f"{root}/a_browse-data_processed_1.avro", _scratch() + "/full")
    assert [(r["kind"], r["rows_written"]) for r in full.collect()] == [("browse", 3)]
    refused = exports.export_file_full(spark, f"{root}/notes.txt", _scratch() + "/none")
    assert [r["action"] for r in refused.collect()] == ["error"]
