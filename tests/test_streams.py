"""Streams that stop and restart: files arrive in two waves, the second wave after a restart from the same
checkpoint. The final output must hold every row exactly once and equal the batch job over all rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from cloakspark.operators import dedupe
from cloakspark.plans import recipes
from cloakspark.plans.upsert import read_latest
from cloakspark.sources.formats import SPARK_FORMAT
from cloakspark.streaming import jobs as streaming
from tests.rowsets import diff, spark_rows


def _waves(spark, table_path: str, key_cols: list[str]):
    """The table split into three files by a hash of ``key_cols``; waves of two files, then one."""
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.read.parquet(table_path)
    part = F.pmod(F.xxhash64(*key_cols), F.lit(3))
    for i in range(3):
        df.filter(part == i).coalesce(1).write.parquet(f"{scratch}/stage/part={i}")
    return df, scratch


def _arrive(spark, scratch: str, i: int) -> None:
    """Publish one staged part into the watched folder, as an upstream writer would."""
    spark.read.parquet(f"{scratch}/stage/part={i}").coalesce(1).write.parquet(f"{scratch}/in/wave-{i}")


def _same(got, expected):
    problem = diff(spark_rows(got, expected.columns), spark_rows(expected, expected.columns))
    assert problem is None, problem


def test_browse_export_restarts_without_loss_or_repeats(spark, odd_dir):
    source, scratch = _waves(spark, f"{odd_dir}/browse_events.parquet", ["event_uuid", "customer_id"])
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    for wave in ([0, 1], [2]):
        for i in wave:
            _arrive(spark, scratch, i)
        stream = streaming.read_arriving(spark, f"{scratch}/in/*", source.schema, "parquet")
        streaming.run_to_end(lambda: streaming.stream_browse_export(stream, out, ck))
    got = spark.read.format(SPARK_FORMAT["avro"]).load(out)
    _same(got, recipes.browse_trimmed(source, "murmur3"))


def test_retry_filter_keeps_late_rows_and_drops_late_retries(spark, odd_dir):
    source, scratch = _waves(spark, f"{odd_dir}/browse_events.parquet", ["source_file", "received_at"])
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    for wave in ([2], [0, 1]):
        for i in wave:
            _arrive(spark, scratch, i)
        stream = streaming.read_arriving(spark, f"{scratch}/in/*", source.schema, "parquet")
        streaming.run_to_end(lambda: streaming.stream_drop_retries(stream, out, ck))
    got = spark.read.parquet(out)
    assert got.count() == source.select("event_uuid").distinct().count()
    _same(got, dedupe.drop_copies(source, ["event_uuid"]))


def test_order_upserts_reach_the_latest_versions_in_any_arrival_order(spark, odd_dir):
    source, scratch = _waves(spark, f"{odd_dir}/reconciled_orders.parquet", ["topic", "partition", "offset"])
    table, ck = f"{scratch}/latest", f"{scratch}/ck"
    for wave in ([1], [2, 0]):
        for i in wave:
            _arrive(spark, scratch, i)
        stream = streaming.read_arriving(spark, f"{scratch}/in/*", source.schema, "parquet")
        streaming.run_to_end(lambda: streaming.stream_order_upserts(stream, table, ck))
    _same(read_latest(spark, table), dedupe.latest_per_key(source, "order_id"))


def test_compaction_keeps_the_latest_rows_only(spark, odd_dir):
    from cloakspark.plans.upsert import compact_latest, upsert_latest

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    orders = spark.read.parquet(f"{odd_dir}/reconciled_orders.parquet")
    half = F.pmod(F.xxhash64("offset"), F.lit(2))
    upsert_latest(spark, orders.filter(half == 0), f"{scratch}/log")
    upsert_latest(spark, orders.filter(half == 1), f"{scratch}/log")
    compact_latest(spark, f"{scratch}/log", f"{scratch}/compact")
    compact = spark.read.parquet(f"{scratch}/compact")
    assert compact.count() == orders.select("order_id").distinct().count()
    _same(compact, read_latest(spark, f"{scratch}/log"))
