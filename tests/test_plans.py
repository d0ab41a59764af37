"""Shapes of the physical plans that matter at scale: pruned scans, pushed filters, partial aggregation, no
windows over whole groups, bounded broadcasts and no Python in the hot path."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from cloakspark import jobs
from cloakspark.operators import dedupe, surrogate
from cloakspark.plans import exports, recipes
from cloakspark.session import written


def _plan(df) -> str:
    # Adaptive execution shows its final plan only after a run; the plan before it shows every exchange.
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(small_dir):
    return small_dir


def test_browse_export_reads_only_the_needed_columns(spark, tables):
    browse = jobs.table(spark, tables, "browse_events")
    plan = _plan(recipes.browse_trimmed(browse, "murmur3"))
    schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    for kept in ("customer_id", "contact_id", "value", "event_date", "url"):
        assert kept in schema
    for dropped in ("ip", "user_agent", "event_uuid", "received_at", "site_id"):
        assert dropped not in schema
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_surrogate_exports_shuffle_only_the_needed_columns(spark, tables):
    mapping = spark.createDataFrame([("1", "0")], "key string, token string")
    exported = exports.surrogate_recipes(mapping, mapping)
    for kind, name, kept in (
        ("browse", "browse_events", {"customer_id", "contact_id", "value", "event_date", "url", "source_file"}),
        ("orders", "reconciled_orders", {"contact_id", "event_date", "line_items", "source_file"}),
    ):
        plan = _plan(exported[kind].recipe(jobs.table(spark, tables, name), ["source_file"]))
        (scanned,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
        assert set(re.findall(r"(\w+)#", scanned)) == kept


def test_filters_reach_the_scan(spark, tables):
    browse = jobs.table(spark, tables, "browse_events")
    plan = _plan(recipes.browse_trimmed(browse.filter(F.col("site_id") == 1), "murmur3"))
    assert "PushedFilters: [IsNotNull(site_id), EqualTo(site_id,1)]" in plan


def test_latest_version_is_one_partial_aggregation_without_a_window(spark, tables):
    orders = jobs.table(spark, tables, "reconciled_orders")
    plan = _plan(dedupe.latest_per_key(orders, "order_id"))
    assert "Window" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_" in plan


def test_copies_are_dropped_with_map_side_aggregation(spark, tables):
    plan = _plan(jobs.dedupe_browse_retries(spark, tables))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_" in plan


def test_collisions_aggregate_without_pairs(spark, tables):
    plan = _plan(jobs.token_collisions_sessions(spark, tables))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Python" not in plan


def test_a_mapping_is_broadcast_by_its_size_only(spark):
    rows = spark.createDataFrame([(i,) for i in range(50)], "k bigint")
    mapping = written(surrogate.surrogate_mapping(surrogate.distinct_identifiers(rows, "k"), "seed-p"), "mapping")
    assert "BroadcastHashJoin" in _plan(surrogate.surrogate_lookup(rows, "k", mapping))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10b")
    try:
        assert "BroadcastHashJoin" not in _plan(surrogate.surrogate_lookup(rows, "k", mapping))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_samples_limit_each_group_before_the_shuffle(spark, tables):
    lines = _plan(jobs.sample_per_file(spark, tables)).splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    partial = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line)
    # The tree prints the root first: the partial limit sits below the exchange, on the map side.
    assert partial > exchange
