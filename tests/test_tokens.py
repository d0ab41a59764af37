"""Token expressions: known values, NULL handling and agreement with a plain-Python JVM string hash."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cloakspark.functions.tokens import murmur3_token, murmur3_token_or_null, poly31_token, token_expr

# Known tokens: (Spark SQL literal, Murmur3 with seed 42, JVM String.hashCode of the text form).
KNOWN_TOKENS = [
    ("CAST(NULL AS BIGINT)", 42, None),
    ("0L", -1670924195, 48),
    ("1L", -1712319331, 49),
    ("1", -559580957, 49),
    ("'1'", 1625004744, 49),
    ("-1L", -939490007, 1444),
    ("12345678L", 1402875301, -1861353340),
    ("''", 142593372, 0),
    ("'abc'", 1322437556, 96354),
    ("'Aa'", -1818961758, 2112),
    ("'BB'", -1254811808, 2112),
    ("'é'", 2119106806, 233),
    ("'😀'", 1877935379, 1772899),
]


def jvm_string_hash(text: str) -> int:
    """``h = 31 * h + u`` over UTF-16 code units, wrapped to a signed 32-bit int."""
    data = text.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i : i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


@pytest.mark.parametrize("literal,murmur3,poly31", KNOWN_TOKENS)
def test_known_tokens(spark, literal, murmur3, poly31):
    df = spark.sql(f"SELECT {literal} AS x")
    row = df.select(
        murmur3_token("x").alias("m"), poly31_token("x").alias("p"), murmur3_token_or_null("x").alias("n")
    ).first()
    assert row["m"] == murmur3
    assert row["p"] == poly31
    assert row["n"] == (None if literal.startswith("CAST(NULL") else murmur3)


def test_cast_makes_int_and_bigint_agree(spark):
    df = spark.sql("SELECT 7 AS i, 7L AS b")
    row = df.select(murmur3_token("i", "bigint").alias("i"), murmur3_token("b", "bigint").alias("b")).first()
    assert row["i"] == row["b"]


def test_token_expr_dispatch(spark):
    df = spark.sql("SELECT CAST(NULL AS STRING) AS x UNION ALL SELECT 'Aa'")
    got = df.select(
        token_expr("x", "murmur3").alias("m"),
        token_expr("x", "murmur3_or_null").alias("n"),
        token_expr("x", "poly31").alias("p"),
    ).collect()
    assert sorted([(r["m"], r["n"], r["p"]) for r in got], key=str) == sorted(
        [(42, None, None), (-1818961758, -1818961758, 2112)], key=str
    )
    with pytest.raises(ValueError):
        token_expr("x", "md5")


# Text drawn from the whole Unicode range, including characters outside the Basic Multilingual Plane.
TEXTS = st.lists(st.text(alphabet=st.characters(exclude_categories=["Cs"]), max_size=40), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_poly31_matches_plain_fold(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["p"] for r in df.select("i", poly31_token("t").alias("p")).collect()}
    assert got == {i: jvm_string_hash(t) for i, t in enumerate(texts)}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(numbers=st.lists(st.integers(min_value=-(1 << 63), max_value=(1 << 63) - 1), min_size=1, max_size=60))
def test_poly31_of_numbers_hashes_decimal_text(spark, numbers):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(numbers)], "i int, n bigint")
    got = {r["i"]: r["p"] for r in df.select("i", poly31_token("n").alias("p")).collect()}
    assert got == {i: jvm_string_hash(str(n)) for i, n in enumerate(numbers)}


def test_tokens_run_without_python(spark):
    df = spark.createDataFrame([("a", 1)], "s string, n bigint")
    plan = df.select(poly31_token("s"), murmur3_token("n"), murmur3_token_or_null("s"))._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "EvalPython" not in text
