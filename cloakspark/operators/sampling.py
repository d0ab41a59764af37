"""Up to n rows from every group (for example every input file), for eyeballing inputs at scale.

The filter ``row_number() <= n`` lets Spark insert a partial group limit before the shuffle: each task keeps
at most n rows per group, so even a file holding a third of all rows ships only n rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(df: DataFrame, group_col: str, n: int, order_cols: Sequence[str]) -> DataFrame:
    """``min(n, rows of the group)`` actual rows per distinct ``group_col``, the first by ``order_cols``."""
    w = Window.partitionBy(group_col).orderBy(*order_cols)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") <= n).drop("_pick")
