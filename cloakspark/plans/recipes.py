"""Recipes: how each dataset kind is trimmed or tokenized for export.

Every recipe is one or two projections (plus one generator for orders), so an export is a single scan-to-write
stage with no shuffle. Identifiers are tokenized in the projection below the explode, so the hash runs once
per order rather than once per item. ``carry`` columns ride along unchanged at the end, for routing columns
such as the output folder name.

Trimmed outputs:

* products: those of ``product_id``, ``title`` and ``description`` present, in input order;
* orders: ``contact_id`` token, ``event_date``, ``product_id`` (each item's ``sku``), one row per item;
* browse: ``customer_id`` and ``contact_id`` tokens, ``product_id`` (the event's ``value``), ``event_date``,
  ``url``.

Full-width outputs keep every column and replace only identifiers: ``contact_id`` for orders, both
``customer_id`` and ``contact_id`` for browse. Product CSVs hold no customer data and pass through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakspark.functions.tokens import token_expr
from cloakspark.operators.shape import column, project_allowlist
from cloakspark.operators.tokenize import tokenize_columns

# Catalogue columns allowed in a trimmed product export.
PRODUCT_COLUMNS = ("product_id", "title", "description")
SOURCE = "source_file"


def _without(df: DataFrame, drop: Sequence[str], carry: Sequence[str]) -> list[Column]:
    return [column(c) for c in df.columns if c not in drop and c not in carry]


def products_trimmed(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Catalogue rows trimmed to :data:`PRODUCT_COLUMNS`; every row kept, whatever ``active`` says."""
    return project_allowlist(df, PRODUCT_COLUMNS, carry)


def products_passthrough(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Catalogue rows with every column of the file, unchanged."""
    return df.select(*_without(df, (SOURCE,), carry), *carry)


def orders_items(
    df: DataFrame, method: str = "murmur3", carry: Sequence[str] = (), with_order_id: bool = False
) -> DataFrame:
    """One row per line item: contact token, ``event_date`` and ``product_id`` (the item's sku).

    NULL and empty item arrays give no row; a NULL item gives a NULL ``product_id``; nothing is deduplicated.
    """
    lead = ["order_id"] if with_order_id else []
    tokenized = df.select(
        *lead,
        token_expr(F.col("contact_id"), method, "bigint").alias("contact_id"),
        F.col("event_date"),
        F.col("line_items").getField("sku").alias("_skus"),
        *carry,
    )
    return tokenized.select(*lead, "contact_id", "event_date", F.explode("_skus").alias("product_id"), *carry)


def browse_trimmed(df: DataFrame, method: str = "murmur3", carry: Sequence[str] = ()) -> DataFrame:
    """Browse rows with session and contact tokens, ``value`` exposed as ``product_id``, time and URL kept."""
    return df.select(
        token_expr(F.col("customer_id"), method, "string").alias("customer_id"),
        token_expr(F.col("contact_id"), method, "bigint").alias("contact_id"),
        F.col("value").alias("product_id"),
        F.col("event_date"),
        F.col("url"),
        *carry,
    )


def orders_full(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Every order column in input order, ``contact_id`` replaced by its poly31 token; arrays untouched."""
    return tokenize_columns(df.select(*_without(df, (SOURCE,), carry), *carry), ["contact_id"])


def browse_full(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Every browse column in input order, ``customer_id`` and ``contact_id`` replaced by poly31 tokens."""
    return tokenize_columns(df.select(*_without(df, (SOURCE,), carry), *carry), ["customer_id", "contact_id"])


def full_width_by_format(df: DataFrame, fmt: str, carry: Sequence[str] = ()) -> DataFrame:
    """The full-width policy of a format: Avro tokenizes both identifiers, Parquet the contact; CSV raises."""
    if fmt == "avro":
        return browse_full(df, carry)
    if fmt == "parquet":
        return orders_full(df, carry)
    raise ValueError("CSV catalogues hold no identifiers to tokenize; export them as a pass-through copy")
