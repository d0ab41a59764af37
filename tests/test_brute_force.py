"""Jobs whose result plain SQL cannot state, checked against brute-force Python over the same input rows.

Tokens come from the plain-Python hashes of :mod:`tests.brute`; graph components from a union-find; estimates
against exact counts; samples against the rows of each input file.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cloakspark import jobs
from tests import brute
from tests.rowsets import diff, norm, spark_rows

FOLDERS = ["odd", "sf0.001"]


def _dir(folder: str) -> str:
    from tests.conftest import data_root

    return f"{data_root()}/{folder}"


def _expect(tuples) -> Counter:
    return Counter(tuple(norm(v) for v in t) for t in tuples)


def _check(df, columns, expected: Counter):
    problem = diff(spark_rows(df, columns), expected)
    assert problem is None, problem


def test_python_hashes_reproduce_known_values():
    assert brute.murmur3_text("") == 142593372
    assert brute.murmur3_text("abc") == 1322437556
    assert brute.murmur3_text("é") == 2119106806
    assert brute.murmur3_bigint(1) == -1712319331
    assert brute.murmur3_bigint(12345678) == 1402875301
    assert brute.poly31("Aa") == brute.poly31("BB") == 2112
    assert brute.poly31_bigint(-1) == 1444


# ---------------------------------------------------------------- token profiles


@pytest.mark.parametrize("folder", FOLDERS)
def test_token_collisions_sessions(spark, folder):
    ids = {r["customer_id"] for r in brute.rows(_dir(folder), "browse_events")} - {None}
    expected = []
    for method, fn in (("murmur3", brute.murmur3_text), ("poly31", brute.poly31)):
        by_token = defaultdict(list)
        for s in ids:
            by_token[fn(s)].append(s)
        for token, group in by_token.items():
            if len(group) > 1:
                ordered = sorted(group, key=lambda s: s.encode("utf-8"))
                expected.append((method, token, len(group), ordered[0], ordered[-1]))
    got = jobs.token_collisions_sessions(spark, _dir(folder))
    _check(got, ["method", "token", "n_ids", "min_id", "max_id"], _expect(expected))


@pytest.mark.parametrize("folder", FOLDERS)
def test_identity_components(spark, folder):
    browse = brute.rows(_dir(folder), "browse_events")
    sessions = {r["customer_id"] for r in browse} - {None}
    edges = [(("s", s), ("s", s)) for s in sessions]
    edges += [(("s", r["customer_id"]), ("c", r["contact_id"])) for r in browse
              if r["customer_id"] is not None and r["contact_id"] is not None]
    root_of = brute.components(edges)
    least, size = {}, Counter()
    for node, root in root_of.items():
        if node[0] == "c":
            least[root] = min(least.get(root, node[1]), node[1])
        else:
            size[root] += 1
    expected = [(s, least.get(root_of[("s", s)]), size[root_of[("s", s)]]) for s in sessions]
    got = jobs.identity_components(spark, _dir(folder))
    _check(got, ["customer_id", "component_contact", "component_size"], _expect(expected))


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_contacts_per_site_day(spark, folder):
    exact = defaultdict(set)
    for r in brute.rows(_dir(folder), "browse_events"):
        key = (r["site_id"], None if r["event_date"] is None else r["event_date"].date())
        exact[key]
        if r["contact_id"] is not None:
            exact[key].add(r["contact_id"])
    got = {(r["site_id"], r["event_day"]): r["distinct_contacts"]
           for r in jobs.approx_distinct_contacts_per_site_day(spark, _dir(folder)).collect()}
    assert set(got) == set(exact)
    for key, ids in exact.items():
        assert abs(got[key] - len(ids)) <= 0.05 * len(ids), (key, got[key], len(ids))


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_identifiers(spark, folder):
    d = _dir(folder)
    orders, browse = brute.rows(d, "reconciled_orders"), brute.rows(d, "browse_events")
    exact = {
        ("reconciled_orders", "contact_id"): {r["contact_id"] for r in orders},
        ("reconciled_orders", "order_id"): {r["order_id"] for r in orders},
        ("browse_events", "contact_id"): {r["contact_id"] for r in browse},
        ("browse_events", "customer_id"): {r["customer_id"] for r in browse},
    }
    got = {(r["table_name"], r["column_name"]): r["estimate"]
           for r in jobs.approx_distinct_identifiers(spark, d).collect()}
    assert set(got) == set(exact)
    for key, values in exact.items():
        n = len(values - {None})
        assert abs(got[key] - n) <= 0.02 * n, (key, got[key], n)


# ---------------------------------------------------------------- tokens of whole rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_tokenize_any_type(spark, folder):
    people = brute.rows(_dir(folder), "people")
    expected = [(r["name"], r["age"], brute.poly31(r["name"]), brute.poly31_bigint(r["age"])) for r in people]
    got = jobs.tokenize_any_type(spark, _dir(folder))
    _check(got, ["name", "age", "name_token", "age_token"], _expect(expected))


@pytest.mark.parametrize("folder", FOLDERS)
def test_audit_before_after_poly31(spark, folder):
    browse = brute.rows(_dir(folder), "browse_events")
    expected = [(r["event_uuid"], r["customer_id"], r["contact_id"], brute.poly31(r["customer_id"]),
                 brute.poly31_bigint(r["contact_id"])) for r in browse]
    got = jobs.audit_before_after_poly31(spark, _dir(folder))
    _check(got, ["event_uuid", "customer_id", "contact_id", "customer_token", "contact_token"], _expect(expected))


BROWSE_OUT = ["customer_id", "contact_id", "product_id", "event_date", "url"]


def _browse_export(rows, session, contact):
    return _expect((session(r["customer_id"]), contact(r["contact_id"]), r["value"], r["event_date"], r["url"])
                   for r in rows)


def _or_null(fn):
    return lambda v: None if v is None else fn(v)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "name,session,contact",
    [
        ("export_browse_murmur3", brute.murmur3_text, brute.murmur3_bigint),
        ("export_browse_poly31", brute.poly31, brute.poly31_bigint),
        ("export_browse_null_safe", _or_null(brute.murmur3_text), _or_null(brute.murmur3_bigint)),
    ],
)
def test_browse_exports(spark, folder, name, session, contact):
    browse = brute.rows(_dir(folder), "browse_events")
    got = getattr(jobs, name)(spark, _dir(folder))
    assert got.columns == BROWSE_OUT
    _check(got, BROWSE_OUT, _browse_export(browse, session, contact))


def _order_items(rows, contact):
    out = []
    for r in rows:
        for item in r["line_items"] or []:
            out.append((contact(r["contact_id"]), r["event_date"], None if item is None else item["sku"]))
    return _expect(out)


@pytest.mark.parametrize("folder", FOLDERS)
def test_export_orders_poly31(spark, folder):
    orders = brute.rows(_dir(folder), "reconciled_orders")
    got = jobs.export_orders_poly31(spark, _dir(folder))
    _check(got, ["contact_id", "event_date", "product_id"], _order_items(orders, brute.poly31_bigint))


@pytest.mark.parametrize("folder", FOLDERS)
def test_full_width_exports(spark, folder):
    d = _dir(folder)
    orders = brute.rows(d, "reconciled_orders")
    got = jobs.export_orders_full(spark, d)
    columns = [c for c in orders[0] if c != "source_file"]
    assert got.columns == columns
    expected = [tuple(brute.poly31_bigint(r[c]) if c == "contact_id" else r[c] for c in columns) for r in orders]
    _check(got, columns, _expect(expected))

    browse = brute.rows(d, "browse_events")
    got = jobs.export_browse_full(spark, d)
    columns = [c for c in browse[0] if c != "source_file"]
    assert got.columns == columns
    tokens = {"customer_id": brute.poly31, "contact_id": brute.poly31_bigint}
    expected = [tuple(tokens[c](r[c]) if c in tokens else r[c] for c in columns) for r in browse]
    _check(got, columns, _expect(expected))


# ---------------------------------------------------------------- samples


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,table,n", [("sample_per_file", "browse_events", 10),
                                          ("sample_per_file_orders", "reconciled_orders", 20)])
def test_samples_take_up_to_n_actual_rows_per_file(spark, folder, name, table, n):
    source = brute.rows(_dir(folder), table)
    columns = list(source[0])
    available = _expect(tuple(r[c] for c in columns) for r in source)
    per_file = Counter(r["source_file"] for r in source)
    got = getattr(jobs, name)(spark, _dir(folder))
    assert got.columns == columns
    taken = spark_rows(got, columns)
    assert not taken - available, "sampled rows that are not input rows"
    files = Counter()
    for row, k in taken.items():
        files[row[columns.index("source_file")]] += k
    assert files == Counter({f: min(n, k) for f, k in per_file.items()})


# ---------------------------------------------------------------- streams equal their batch jobs


def test_streams_catch_up_to_batch_results(spark):
    d = _dir("odd")
    browse = brute.rows(d, "browse_events")
    orders = brute.rows(d, "reconciled_orders")

    got = jobs.stream_browse_export(spark, d)
    _check(got, BROWSE_OUT, _browse_export(browse, brute.murmur3_text, brute.murmur3_bigint))

    got = jobs.stream_orders_export(spark, d)
    _check(got, ["contact_id", "event_date", "product_id"], _order_items(orders, brute.murmur3_bigint))

    deduped = jobs.stream_browse_dedupe(spark, d)
    batch = jobs.dedupe_browse_retries(spark, d)
    assert deduped.count() == len({r["event_uuid"] for r in browse})
    _check(deduped, batch.columns, spark_rows(batch, batch.columns))

    upserted = jobs.stream_order_upserts(spark, d)
    batch = jobs.latest_order_versions(spark, d)
    _check(upserted, batch.columns, spark_rows(batch, batch.columns))


def test_components_of_a_long_chain_converge(spark):
    # A chain of 1,200 alternating session and contact nodes, numbered out of order, plus a separate pair.
    order = [(i * 7919) % 1200 for i in range(1200)]
    rows = []
    for a, b in zip(order, order[1:]):
        if a % 2 == 0:
            rows.append((f"sess-{a}", b + 10_000))
    rows.append(("lonely", None))
    rows.append(("pair", 5))
    df = spark.createDataFrame(rows, "customer_id string, contact_id bigint")
    edges = [(("s", s), ("c", c)) for s, c in rows if c is not None] + [(("s", "lonely"), ("s", "lonely"))]
    root_of = brute.components(edges)
    least, size = {}, Counter()
    for node, root in root_of.items():
        if node[0] == "c":
            least[root] = min(least.get(root, node[1]), node[1])
        else:
            size[root] += 1
    sessions = {s for s, _ in rows}
    expected = _expect((s, least.get(root_of[("s", s)]), size[root_of[("s", s)]]) for s in sessions)
    from cloakspark.operators.identity import identity_components

    _check(identity_components(df), ["customer_id", "component_contact", "component_size"], expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_surrogate_mapping_refresh(spark, folder):
    d = _dir(folder)
    order_keys = {str(r["contact_id"]) for r in brute.rows(d, "reconciled_orders") if r["contact_id"] is not None}
    browse_keys = {str(r["contact_id"]) for r in brute.rows(d, "browse_events") if r["contact_id"] is not None}
    got = {r["key"]: (int(r["token"]), r["added"]) for r in jobs.surrogate_mapping_refresh(spark, d).collect()}
    assert set(got) == order_keys | browse_keys
    assert {k for k, (_, added) in got.items() if not added} == order_keys
    assert sorted(t for t, _ in got.values()) == list(range(len(got)))
    assert sorted(t for t, added in got.values() if not added) == list(range(len(order_keys)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_surrogate_directory_export_reports_the_trimmed_manifest(spark, folder):
    d = _dir(folder)
    got = jobs.export_directory_surrogate(spark, d)
    trimmed = jobs.export_directory_trimmed(spark, d)
    _check(got, trimmed.columns, spark_rows(trimmed, trimmed.columns))


def test_day_ordinal_with_bursts_ties_and_missing_times(spark):
    import datetime as dt

    from cloakspark.operators.coarsen import day_ordinal

    t0 = dt.datetime(2024, 5, 1, 23, 59, 59)
    rows = [("a", t0 + dt.timedelta(microseconds=i % 7)) for i in range(300)]  # a burst inside one second
    rows += [("a", t0 + dt.timedelta(seconds=1)), ("a", t0 - dt.timedelta(hours=5)), ("a", None), ("a", None)]
    rows += [(None, t0), (None, t0), ("b", t0 + dt.timedelta(days=1))]
    df = spark.createDataFrame(rows, "g string, t timestamp")

    def day(t):
        return None if t is None else t.date()

    expected = _expect(
        (g, day(t), 1 + sum(1 for g2, t2 in rows if g2 == g and day(t2) == day(t) and t is not None
                            and t2 is not None and t2 < t))
        for g, t in rows
    )
    got = day_ordinal(df, F.col("g"), "t", group_name="g")
    _check(got, ["g", "event_day", "day_ordinal"], expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_resumed_directory_export(spark, folder):
    d = _dir(folder)
    got = {r["path"]: r for r in jobs.export_directory_resume(spark, d).collect()}
    listed = [r["path"] for r in jobs.scan_path_filtered(spark, d).collect()]
    assert sorted(got) == sorted(listed)
    rows = Counter()
    for table, column in (("product_snapshots", "1"), ("reconciled_orders", "size(line_items)"), ("browse_events", "1")):
        read = spark.read.parquet(f"{d}/{table}.parquet").selectExpr("source_file", f"{column} AS n")
        for source, n in read.collect():
            # A file counts for the entry right below the incoming folder that holds it.
            rows["/".join((source or "").split("/")[:5])] += max(n or 0, 0)
    for path, r in got.items():
        if r["action"] == "exported":
            assert r["rows_written"] == rows[path]
            assert r["resume"] == ("kept" if r["kind"] == "products" else "written")
        else:
            assert r["rows_written"] is None and r["resume"] is None
    assert {r["action"] for r in got.values()} == {"exported", "error", "skipped"}
