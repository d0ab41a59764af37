"""Projections and array flattening.

Exploding ``line_items.sku`` reads only that leaf from Parquet. Flattening several item fields goes through
``inline(arrays_zip(...))`` over the field paths, which keeps nested column pruning to those fields; a plain
``explode`` of the whole struct would read every field of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """The column of exactly this name, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def project_allowlist(df: DataFrame, allowed: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Keep the allowed columns the input has, in input order; names match case-sensitively.

    Listed columns may be absent. An input holding none of them is an error, since an empty schema cannot be
    written. ``carry`` columns are appended unchanged (used for routing columns such as the source path).
    """
    allowed_set = set(allowed)
    kept = [c for c in df.columns if c in allowed_set and c not in carry]
    if not kept:
        raise ValueError(f"none of the allowed columns {list(allowed)} is present in {df.columns}")
    return df.select(*kept, *carry)


def project_select(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep named columns in the listed order; a missing one is an error."""
    return df.select(*names)


def project_alias(df: DataFrame, source: str, target: str) -> DataFrame:
    """Expose ``source`` as ``target`` with no cast, replacing any column named ``target``."""
    return df.withColumn(target, F.col(source))


def project_drop(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove the named columns and keep the rest."""
    return df.drop(*names)


def explode_items(df: DataFrame, array_col: str, out_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per array element; NULL and empty arrays give no row, NULL and repeated elements stay."""
    return df.select(*keep, F.explode(array_col).alias(out_col))


def extract_struct_field(df: DataFrame, struct_col: str, field: str, out_col: str | None = None) -> DataFrame:
    """Lift a struct field to a top-level column; a NULL struct gives NULL."""
    return df.withColumn(out_col or field, F.col(struct_col).getField(field))


# Item fields carried by the wide flatten, in output order, with their output names.
LINE_ITEM_FIELDS = (("quantity", "quantity"), ("sku", "product_id"), ("total_price", "total_price"))


def flatten_line_items(
    df: DataFrame,
    array_col: str = "line_items",
    fields: Sequence[tuple[str, str]] = LINE_ITEM_FIELDS,
    drop: Sequence[str] = ("source_file",),
) -> DataFrame:
    """Wide flatten: every column but the array (and ``drop``), then the chosen fields of each element.

    One row per element; NULL and empty arrays give none; a NULL element gives NULL in every field. Row count
    equals the sum of array sizes.
    """
    others = [c for c in df.columns if c != array_col and c not in drop]
    zipped = F.arrays_zip(*[F.col(array_col).getField(f).alias(out) for f, out in fields])
    return df.select(*others, F.inline(zipped))
