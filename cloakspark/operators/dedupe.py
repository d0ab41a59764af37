"""Dropping copies and keeping the latest version of a record.

Both are hash aggregations keyed by the record identity, so map-side partial aggregation folds copies before
the shuffle and no single group is ever collected into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_copies(df: DataFrame, key: Sequence[str], drop: Sequence[str] = ("source_file",)) -> DataFrame:
    """One row per distinct ``key``, for inputs where rows sharing a key are identical copies.

    ``drop`` columns (such as the file a copy was read from) are removed first, since copies may sit in
    different files.
    """
    return df.drop(*drop).dropDuplicates(list(key))


# Order of versions of one order: highest version, then latest observation, then highest message offset.
ORDER_VERSION_ORDER = ("version", "observed_date", "offset")


def latest_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str] = ORDER_VERSION_ORDER,
    drop: Sequence[str] = ("source_file",),
) -> DataFrame:
    """The row with the greatest ``order_by`` tuple for each ``key``, columns in input order.

    Implemented as ``max_by`` over a struct of the row, which aggregates partially on the map side. Rows that
    tie on the whole tuple are expected to be copies, so any one of them is the answer.
    """
    cols = [c for c in df.columns if c not in drop]
    rest = [c for c in cols if c != key]
    ranked = df.groupBy(key).agg(
        F.max_by(F.struct(*rest), F.struct(*[F.col(c) for c in order_by])).alias("_latest")
    )
    return ranked.select(*[F.col(key) if c == key else F.col("_latest").getField(c).alias(c) for c in cols])
