"""Surrogate mappings: dense, one-to-one, seeded, stable under repartitioning, and strict on lookup."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from cloakspark.operators import surrogate

# Loyalty card codes with repeats, a missing code, and codes that differ by case or a leading zero only.
ROWS = [("007", 3.5), ("7", 1.0), (None, 2.0), ("ab", 4.0), ("AB", 4.0), ("7", 8.0), (None, 2.0)]
CODES = 4


@pytest.fixture(scope="module")
def values(spark):
    return spark.createDataFrame(ROWS, "id string, val double")


def _pairs(df, col, out):
    return [(r[col], r[out]) for r in df.select(col, out).collect()]


def test_surrogate_column_is_dense_and_one_to_one(values):
    out = surrogate.surrogate_column(values, "id", seed="s1")
    assert out.columns == ["id", "val", "id_anon"]
    assert dict(out.dtypes)["id_anon"] == "string"
    pairs = _pairs(out, "id", "id_anon")
    assert len(pairs) == len(ROWS)
    forward = {}
    for k, t in pairs:
        assert forward.setdefault(k, t) == t
    assert forward.pop(None) is None
    assert sorted(int(t) for t in forward.values()) == list(range(CODES))
    assert Counter(r["val"] for r in out.collect()) == Counter(v for _, v in ROWS)


def test_mapping_depends_on_seed_only(spark, values):
    keys = surrogate.distinct_identifiers(values, "id")
    a = {r["key"]: r["token"] for r in surrogate.surrogate_mapping(keys, "seed-a").collect()}
    again = {r["key"]: r["token"] for r in surrogate.surrogate_mapping(keys.repartition(5), "seed-a").collect()}
    assert a == again
    few_buckets = {r["key"]: r["token"] for r in surrogate.surrogate_mapping(keys, "seed-a", buckets=2).collect()}
    assert sorted(few_buckets.values(), key=int) == [str(i) for i in range(CODES)]


def test_shuffled_lookup_equals_broadcast_lookup(spark, values):
    mapping = surrogate.surrogate_mapping(surrogate.distinct_identifiers(values, "id"), "seed-b")
    small = Counter(_pairs(surrogate.surrogate_lookup(values, "id", mapping, out_col="t"), "id", "t"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = Counter(_pairs(surrogate.surrogate_lookup(values, "id", mapping, out_col="t"), "id", "t"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert small == big and big[(None, None)] == 2


def test_stored_mapping_follows_tables_and_seed(spark, odd_dir):
    from cloakspark import jobs

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("reconciled_orders", "browse_events"):
        rows = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        rows.filter("contact_id % 2 = 0").write.parquet(f"{folder}/{name}.parquet")
    half = {r["key"]: r["token"] for r in jobs.surrogate_mapping(spark, folder).collect()}
    rows.write.mode("append").parquet(f"{folder}/browse_events.parquet")
    more = {r["key"]: r["token"] for r in jobs.surrogate_mapping(spark, folder).collect()}
    assert set(half) < set(more) and sorted(map(int, more.values())) == list(range(len(more)))
    assert jobs.surrogate_lookup(spark, folder).count() > 0
    seed = spark.conf.get(jobs.SEED_CONF)
    spark.conf.set(jobs.SEED_CONF, "another")
    assert {r["key"]: r["token"] for r in jobs.surrogate_mapping(spark, folder).collect()} != more
    spark.conf.set(jobs.SEED_CONF, seed)
    assert {r["key"]: r["token"] for r in jobs.surrogate_mapping(spark, folder).collect()} == more


def test_lookup_of_unknown_key_fails(spark, values):
    mapping = spark.createDataFrame([("1", "0")], "key string, token string")
    with pytest.raises(PySparkException):
        surrogate.surrogate_lookup(values, "id", mapping).collect()


def test_lookup_in_place(spark, values):
    mapping = surrogate.surrogate_mapping(surrogate.distinct_identifiers(values, "id"), "seed-c")
    out = surrogate.surrogate_lookup(values, "id", mapping)
    assert out.columns == ["id", "val"]
    assert dict(out.dtypes)["id"] == "string"


def test_distinct_identifiers_counts_rows(spark):
    # Session ids that differ only by case and outer space stay distinct.
    df = spark.createDataFrame([("a",), ("A",), ("a ",), ("a",), (None,)], "s string")
    got = {r["key"]: r["n_rows"] for r in surrogate.distinct_identifiers(df, "s", count_rows=True).collect()}
    assert got == {"a": 2, "A": 1, "a ": 1}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.one_of(st.none(), st.text(max_size=6)), min_size=1, max_size=80),
       parts=st.integers(min_value=1, max_value=7))
def test_surrogates_are_a_bijection_onto_range(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(parts)
    out = surrogate.surrogate_column(df, "k", seed="prop", buckets=3).select("k", "k_anon").collect()
    assert len(out) == len(keys)
    distinct = {k for k in keys if k is not None}
    mapping = {r["k"]: r["k_anon"] for r in out if r["k"] is not None}
    assert set(mapping) == distinct
    assert sorted(int(t) for t in mapping.values()) == list(range(len(distinct)))
    assert all(r["k_anon"] is None for r in out if r["k"] is None)


def test_mapping_plan_ranks_within_buckets(spark, values):
    keys = surrogate.distinct_identifiers(values, "id")
    plan = surrogate.surrogate_mapping(keys, "seed-d")._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
    assert "hashpartitioning(bucket" in plan


def test_mapping_shuffles_its_keys_once(spark):
    keys = surrogate.distinct_identifiers(spark.range(500).selectExpr("id % 90 AS id"), "id")
    mapping = surrogate.surrogate_mapping(keys, "seed-e")
    assert sorted(int(r["token"]) for r in mapping.collect()) == list(range(90))
    final = mapping._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in final and final.count("Range (") == 1


def test_extended_mapping_keeps_issued_tokens_and_stays_dense(spark):
    old = spark.createDataFrame([(str(i),) for i in range(0, 300)], "key string")
    new = spark.createDataFrame([(str(i),) for i in range(200, 650)] + [(None,), ("200",)], "key string")
    stored = surrogate.surrogate_mapping(old, "seed-x")
    extended = surrogate.extend_mapping(stored, new, "seed-x")
    rows = {r["key"]: (r["token"], r["added"]) for r in extended.collect()}
    assert set(rows) == {str(i) for i in range(650)}
    issued = {r["key"]: r["token"] for r in stored.collect()}
    assert all(rows[k] == (t, False) for k, t in issued.items())
    assert sorted(int(t) for t, _ in rows.values()) == list(range(650))
    assert sorted(int(t) for t, added in rows.values() if added) == list(range(300, 650))
    again = {r["key"]: r["token"] for r in surrogate.extend_mapping(stored, new, "seed-x").collect()}
    assert again == {k: t for k, (t, _) in rows.items()}


def test_lookup_of_many_keys_sorts_no_rows(spark):
    mapping = spark.range(surrogate.FEW_KEYS + 1).selectExpr("string(id) AS key", "string(id + 1) AS token")
    found = surrogate.surrogate_lookup(spark.range(50).selectExpr("nullif(id, 7) AS id", "id AS row"), "id", mapping)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert {r["row"]: r["id"] for r in found.collect()} == {i: None if i == 7 else str(i + 1) for i in range(50)}


def test_surrogate_export_returns_what_it_wrote(spark, odd_dir):
    from cloakspark import jobs

    found = jobs.export_browse_surrogate(spark, odd_dir)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.columns == ["customer_id", "contact_id", "product_id", "event_date", "url"]
    rest = ["product_id", "event_date", "url"]
    rows = spark.read.parquet(f"{odd_dir}/browse_events.parquet").withColumnRenamed("value", "product_id")
    assert Counter(map(tuple, found.select(*rest).collect())) == Counter(map(tuple, rows.select(*rest).collect()))
    assert found.filter("contact_id IS NULL").count() == rows.filter("contact_id IS NULL").count()
