"""Profiles that size dictionaries and measure what tokenization costs in linkage.

All of them are single aggregation passes with map-side partial aggregation; none collects rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cloakspark.functions.tokens import token_expr

# DataSketches HLL sizes: 2^14 slots give about 0.8% relative standard error, 2^16 about 0.4%.
GROUP_LG_K = 14
COLUMN_LG_K = 16


def _sketch_value(df: DataFrame, col: str) -> Column:
    """The value a sketch counts. The sketch skips empty strings, so text gets a one-letter prefix that keeps
    distinct values distinct and makes '' count like any other value."""
    if isinstance(df.schema[col].dataType, StringType):
        return F.concat(F.lit("v"), F.col(col))
    return F.col(col)


def approx_distinct_per_group(
    df: DataFrame, group_cols: Sequence, col: str, out_col: str = "distinct_count", lg_k: int = GROUP_LG_K
) -> DataFrame:
    """Estimated distinct non-null ``col`` values per group, as a double.

    Built on the DataSketches HLL sketch (``hll_sketch_agg``): it keeps small groups as exact lists of 32-bit
    coupons and switches to ``2^lg_k`` registers only as a group grows, so small groups are counted exactly
    instead of suffering the register collisions of plain HyperLogLog. Sketches merge, so each task builds
    partial sketches and only those cross the shuffle.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_value(df, col), lg_k))
    return df.groupBy(*group_cols).agg(estimate.cast("double").alias(out_col))


def approx_distinct_columns(
    tables: Sequence[tuple[str, DataFrame, Sequence[str]]], lg_k: int = COLUMN_LG_K
) -> DataFrame:
    """One row per (table, column): ``table_name``, ``column_name`` and the estimated distinct non-null count.

    Each table is scanned once, sketching all of its columns in the same aggregation.
    """
    parts = []
    for name, df, columns in tables:
        agg = df.agg(
            *[F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_value(df, c), lg_k)).alias(c) for c in columns]
        )
        rows = F.array(
            *[
                F.struct(
                    F.lit(name).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.col(c).cast("double").alias("estimate"),
                )
                for c in columns
            ]
        )
        parts.append(agg.select(F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def token_collisions(
    ids: DataFrame, col: str, methods: Sequence[str], cast: str | None = None
) -> DataFrame:
    """Tokens that two or more distinct non-null identifiers share, per method.

    Returns ``method``, ``token``, ``n_ids`` and the least and greatest identifier (``min_id``, ``max_id``;
    strings compare in UTF-8 byte order). Every method is computed in one pass over the distinct identifiers.
    """
    distinct = ids.select(F.col(col).alias("id")).filter(F.col("id").isNotNull()).distinct()
    per_method = F.array(
        *[F.struct(F.lit(m).alias("method"), token_expr(F.col("id"), m, cast).alias("token")) for m in methods]
    )
    tokens = distinct.select("id", F.inline(per_method))
    return (
        tokens.groupBy("method", "token")
        .agg(F.count(F.lit(1)).alias("n_ids"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))
        .filter(F.col("n_ids") >= 2)
    )


def join_coverage(
    left: DataFrame, right: DataFrame, col: str, method: str = "murmur3", cast: str = "bigint"
) -> DataFrame:
    """How well two tables still join on ``col`` before and after tokenization; one row.

    ``*_contacts`` count distinct non-null values of ``col`` in the left table, the right table and both;
    ``*_tokens`` the same for the tokens of every value (NULL included, as its token). One union, one
    aggregation by (kind, value) and one global aggregation: no join.
    """
    tagged = left.select(F.col(col).alias("v"), F.lit(1).alias("l"), F.lit(0).alias("r")).unionByName(
        right.select(F.col(col).alias("v"), F.lit(0).alias("l"), F.lit(1).alias("r"))
    )
    keyed = tagged.select(
        F.inline(
            F.array(
                F.struct(F.lit("id").alias("kind"), F.col("v").cast("bigint").alias("value")),
                F.struct(
                    F.lit("token").alias("kind"), token_expr(F.col("v"), method, cast).cast("bigint").alias("value")
                ),
            )
        ),
        "l",
        "r",
    ).filter(F.col("value").isNotNull())
    per_value = keyed.groupBy("kind", "value").agg(F.max("l").alias("l"), F.max("r").alias("r"))

    def count(kind: str, cond):
        return F.sum(F.when((F.col("kind") == kind) & cond, 1).otherwise(0)).cast("bigint")

    in_l, in_r = F.col("l") == 1, F.col("r") == 1
    return per_value.agg(
        count("id", in_l).alias("order_contacts"),
        count("id", in_r).alias("browse_contacts"),
        count("id", in_l & in_r).alias("shared_contacts"),
        count("token", in_l).alias("order_tokens"),
        count("token", in_r).alias("browse_tokens"),
        count("token", in_l & in_r).alias("shared_tokens"),
    )


def pair_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_name: str, right_name: str
) -> DataFrame:
    """Rows per key combination in each of two tables, for every combination present in either.

    A union and one grouped sum instead of a full outer join of two aggregates: partial aggregation folds hot
    keys (such as the shared token of every row without a contact) before the shuffle.
    """
    tagged = left.select(*keys, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*keys, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    return tagged.groupBy(*keys).agg(
        F.sum("_l").cast("bigint").alias(left_name), F.sum("_r").cast("bigint").alias(right_name)
    )
