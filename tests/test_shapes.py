"""Dataset recipes and shape operators on small hand-built rows, including the awkward ones."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cloakspark.operators import shape
from cloakspark.plans import recipes

ORDERS_SCHEMA = (
    "order_id string, contact_id bigint, event_date timestamp, "
    "line_items array<struct<quantity: decimal(38,18), sku: string, total_price: decimal(38,18)>>"
)
T = dt.datetime(2024, 3, 1, 12, 0, 0)


def _item(sku):
    return (Decimal("1"), sku, Decimal("2.5"))


ORDERS = [
    ("o1", 1, T, [_item("a"), _item("b")]),
    ("o2", 1, T, [_item("a"), _item("a")]),
    ("o3", 2, T, []),
    ("o4", 3, T, None),
    ("o5", 4, T, [None]),
    ("o6", None, T, [_item("c")]),
]


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame(ORDERS, ORDERS_SCHEMA)


def test_orders_items_murmur3(spark, orders):
    rows = recipes.orders_items(orders, "murmur3").collect()
    assert [c for c in recipes.orders_items(orders).columns] == ["contact_id", "event_date", "product_id"]
    token1 = spark.sql("SELECT hash(1L) AS t").first()["t"]
    token4 = spark.sql("SELECT hash(4L) AS t").first()["t"]
    got = Counter((r["contact_id"], r["product_id"]) for r in rows)
    assert got == Counter({(token1, "a"): 3, (token1, "b"): 1, (token4, None): 1, (42, "c"): 1})


def test_orders_items_poly31_keeps_null_contact(orders):
    rows = recipes.orders_items(orders, "poly31").collect()
    got = Counter((r["contact_id"], r["product_id"]) for r in rows)
    # poly31 of the decimal text: '1' is 49, '4' is 52.
    assert got == Counter({(49, "a"): 3, (49, "b"): 1, (52, None): 1, (None, "c"): 1})


def test_orders_items_with_order_id(orders):
    df = recipes.orders_items(orders, with_order_id=True)
    assert df.columns == ["order_id", "contact_id", "event_date", "product_id"]
    assert Counter(r["order_id"] for r in df.collect()) == Counter({"o1": 2, "o2": 2, "o5": 1, "o6": 1})


def test_flatten_line_items(orders):
    df = shape.flatten_line_items(orders)
    assert df.columns == ["order_id", "contact_id", "event_date", "quantity", "product_id", "total_price"]
    rows = df.collect()
    assert len(rows) == 6
    null_item = [r for r in rows if r["order_id"] == "o5"]
    assert len(null_item) == 1 and null_item[0]["quantity"] is None and null_item[0]["product_id"] is None


def test_explode_items_and_struct_field(orders):
    skus = shape.extract_struct_field(orders, "line_items", "sku", "skus")
    exploded = shape.explode_items(skus, "skus", "sku", keep=["order_id"])
    assert exploded.count() == 6


ITEMS = st.one_of(
    st.none(),
    st.lists(st.one_of(st.none(), st.tuples(st.just(Decimal("1")), st.text(max_size=3), st.just(Decimal("0")))),
             max_size=5),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(arrays=st.lists(ITEMS, min_size=1, max_size=30))
def test_item_rows_equal_sum_of_array_sizes(spark, arrays):
    rows = [(str(i), i, T, a) for i, a in enumerate(arrays)]
    df = spark.createDataFrame(rows, ORDERS_SCHEMA)
    expected = sum(len(a) for a in arrays if a is not None)
    assert recipes.orders_items(df).count() == expected
    assert shape.flatten_line_items(df).count() == expected


@pytest.mark.parametrize(
    "header,expected",
    [
        (["product_id", "active", "title", "parent_child_type"], ["product_id", "title"]),
        (["description", "cost", "title", "product_id"], ["description", "title", "product_id"]),
        (["product_id", "Title"], ["product_id"]),
    ],
)
def test_products_trimmed_allow_list(spark, header, expected):
    df = spark.createDataFrame([tuple(f"v{i}" for i in range(len(header)))], ", ".join(f"`{h}` string" for h in header))
    assert recipes.products_trimmed(df).columns == expected


def test_products_trimmed_without_allowed_columns_is_an_error(spark):
    df = spark.createDataFrame([("1", "true")], "cost string, active string")
    with pytest.raises(ValueError):
        recipes.products_trimmed(df)


BROWSE_SCHEMA = "customer_id string, contact_id bigint, value string, event_date timestamp, url string, extra string"


def test_browse_trimmed_drops_extra_and_tokenizes(spark):
    # Made-up session ids for the test, one non-ASCII and one missing.
    rows = [("s-1", 1, "p1", T, "u1", "x"), (None, None, "p2", T, "u2", "y"), ("sé", 5, None, T, None, "z")]
    df = spark.createDataFrame(rows, BROWSE_SCHEMA)
    out = recipes.browse_trimmed(df, "murmur3")
    assert out.columns == ["customer_id", "contact_id", "product_id", "event_date", "url"]
    got = {r["product_id"]: (r["customer_id"], r["contact_id"]) for r in out.collect()}
    assert got["p2"] == (42, 42)
    poly = {r["url"]: (r["customer_id"], r["contact_id"]) for r in recipes.browse_trimmed(df, "poly31").collect()}
    assert poly["u2"] == (None, None)
    assert poly[None] == (3798, 53)


def test_full_width_recipes_keep_columns(spark, orders):
    full = recipes.orders_full(orders)
    assert full.columns == orders.columns
    assert dict(full.dtypes)["contact_id"] == "int"
    assert recipes.full_width_by_format(orders, "parquet").columns == orders.columns
    with pytest.raises(ValueError):
        recipes.full_width_by_format(orders, "csv")


def test_project_helpers(spark):
    df = spark.createDataFrame([("a", "b", "c")], "x string, y string, z string")
    assert shape.project_select(df, ["z", "x"]).columns == ["z", "x"]
    assert shape.project_drop(df, ["y"]).columns == ["x", "z"]
    assert shape.project_alias(df, "x", "y").first()["y"] == "a"
