"""A table holding the latest version of each record, maintained by idempotent upserts.

The table is an append-only Parquet log; its content is the latest row per key over the log. An upsert
appends only the incoming rows that beat the table's current row for their key (or whose key is new), so:

* a rerun with the same input appends nothing and leaves the table unchanged;
* a late, older version never replaces a newer one;
* replayed copies change nothing;
* no file is ever rewritten or deleted, so a stopped upsert leaves either no new committed files or all of
  them (Spark commits a write job at once), and rerunning it is safe.

An upsert reads the log's rows of the incoming keys only (a semi-join right after the scan), so its shuffle
grows with the incoming rows, not with the table. The candidate rows are checkpointed before the append, so
the job that reads the table's current state has finished before any file is added to it. Compaction
(writing the current state to a new path) is a plain ``read_latest(...).write``.

Streams use :func:`append_latest` instead: it never reads the log, so a micro-batch costs as much as its own rows.
A batch that runs twice adds rows that change nothing, and compaction removes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakspark.operators.dedupe import ORDER_VERSION_ORDER, latest_per_key
from cloakspark.session import checkpoint_root
from cloakspark.sources.paths import is_complete


def read_latest(
    spark: SparkSession, table_path: str, key: str = "order_id", order_by: Sequence[str] = ORDER_VERSION_ORDER
) -> DataFrame:
    """The table's content: the latest row per ``key`` over its log."""
    return latest_per_key(spark.read.parquet(table_path), key, order_by, drop=())


def compact_latest(
    spark: SparkSession,
    table_path: str,
    new_path: str,
    key: str = "order_id",
    order_by: Sequence[str] = ORDER_VERSION_ORDER,
) -> None:
    """Write the table's current content (one row per key) to ``new_path``, a fresh table whose log holds no
    superseded rows; the old log is left as it is. Point readers and upserts at ``new_path`` afterwards."""
    read_latest(spark, table_path, key, order_by).write.mode("errorifexists").parquet(new_path)


def append_latest(
    incoming: DataFrame,
    table_path: str,
    key: str = "order_id",
    order_by: Sequence[str] = ORDER_VERSION_ORDER,
    drop: Sequence[str] = ("source_file",),
) -> None:
    """Append the latest row per key of ``incoming`` without looking at the table; readers pick the latest."""
    latest_per_key(incoming, key, order_by, drop).write.mode("append").parquet(table_path)


def upsert_latest(
    spark: SparkSession,
    incoming: DataFrame,
    table_path: str,
    key: str = "order_id",
    order_by: Sequence[str] = ORDER_VERSION_ORDER,
    drop: Sequence[str] = ("source_file",),
) -> int:
    """Merge ``incoming`` into the table at ``table_path``; returns the number of rows appended."""
    checkpoint_root(spark)
    candidates = latest_per_key(incoming, key, order_by, drop)
    if not is_complete(spark, table_path):
        # A new table (or one whose first write stopped before committing): the incoming latest rows are its
        # content, written straight from the aggregation.
        candidates.write.mode("append").parquet(table_path)
        return spark.read.parquet(table_path).count()
    # Used twice below (keys and rows): materialize once rather than aggregate the incoming rows twice.
    candidates = candidates.checkpoint()
    rank = F.struct(*[F.col(c) for c in order_by])
    # Only log rows of incoming keys matter, and of them only the best rank per key: the semi-join drops the
    # rest right after the scan, so the shuffle carries the incoming keys, not the whole table.
    current = (
        spark.read.parquet(table_path)
        .join(candidates.select(key), key, "left_semi")
        .groupBy(key)
        .agg(F.max(rank).alias("_current_rank"))
        .withColumnRenamed(key, "_current_key")
    )
    candidates = (
        candidates.join(current, F.col(key) == F.col("_current_key"), "left")
        .filter(F.col("_current_key").isNull() | (rank > F.col("_current_rank")))
        .drop("_current_key", "_current_rank")
    )
    winners = candidates.checkpoint()
    appended = winners.count()
    if appended:
        winners.write.mode("append").parquet(table_path)
    return appended
