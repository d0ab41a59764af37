"""Intermediate tables in the shared folder, and a fixed-size filter that spares most rows of a second read."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakspark.session import fresh_folder

FILTER_BITS = 1 << 24  # 2 MB
MOST_BITS = 1 << 27  # 16 MB, whatever the number of ids


def stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so later steps neither recompute nor lose it."""
    path = fresh_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, size: int = 4 << 20) -> Iterator[None]:
    """Meanwhile, jobs hand rows to Python workers in batches of about ``size`` bytes.

    By default a batch has up to 64 MB, which both sides of the connection hold, for every task of an executor.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(size))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def spare_name(df: DataFrame, name: str) -> str:
    """A name for a helper column that no column of a table has; Spark doesn't tell upper from lower case in names."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def spot_of(column: str) -> Column:
    """The place of an id in the filter, as column ``spot``."""
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)).alias("spot")


def filter_bits(ids: int, each: int = 16) -> int:
    """Places for a filter of so many ids: 16 or more each, up to a bound beyond which more other ids share one."""
    return min(MOST_BITS, max(FILTER_BITS, 1 << (each * ids).bit_length()))


def wanted_ids(spots: DataFrame, places: int = FILTER_BITS) -> np.ndarray:
    """A bit for each place taken by a wanted id. Other ids may share a place; joins later sort those out."""
    bit = F.expr("shiftleft(1L, cast(spot & 63 as int))")
    rows = spots.groupBy(F.shiftright("spot", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    words = np.zeros(places // 64, np.int64)
    words[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return words


def maybe_wanted(batch: pa.RecordBatch, wanted: np.ndarray) -> pa.RecordBatch:
    """The rows of a batch whose ``spot`` is taken in the filter."""
    spot = batch["spot"].to_numpy(zero_copy_only=False).astype(np.int64)
    return batch.filter(pa.array((wanted[spot >> 6] >> (spot & 63)) & 1).cast(pa.bool_()))
