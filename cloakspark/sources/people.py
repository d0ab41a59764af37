"""Person records from JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakspark.sources.readers import read_json_lines


def read_people(spark: SparkSession, path: str) -> DataFrame:
    """``name`` as text and ``age`` as bigint from JSON lines; a record without a field gives NULL there.

    The schema is inferred, as the records arrive without one; values are not trimmed or case-folded.
    """
    df = read_json_lines(spark, path)
    cols = set(df.columns)
    name = F.col("name").cast("string") if "name" in cols else F.lit(None).cast("string")
    age = F.col("age").cast("bigint") if "age" in cols else F.lit(None).cast("bigint")
    return df.select(name.alias("name"), age.alias("age"))
