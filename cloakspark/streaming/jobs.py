"""Structured Streaming jobs over arriving input files.

Each job reads a folder of arriving files as an unbounded stream, keeps its progress in a checkpoint folder
and writes through an exactly-once sink:

* the exports are stateless projections appended to a file sink, whose commit log makes every micro-batch
  visible exactly once, so a restart after a stop neither loses nor repeats rows;
* the retry filter keeps the set of seen event ids in the state store. It uses no event-time watermark on
  purpose: a watermark would drop rows that arrive late, and late rows must be kept. The state therefore grows
  with the number of distinct events; run it with the RocksDB state store of
  :data:`cloakspark.session.RECOMMENDED_CONF`;
* the order upserts append every micro-batch's latest rows to the log of the latest-version table without reading
  it. Readers pick the latest row per key, so a micro-batch replayed after a failure changes nothing.

Arrival order and lateness never change the final result: it equals the batch job over all rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cloakspark.plans import recipes
from cloakspark.plans.upsert import append_latest
from cloakspark.sources.formats import SPARK_FORMAT


def read_arriving(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    base_path: str | None = None,
) -> DataFrame:
    """Stream of the rows of files arriving under ``path`` (a folder or a glob), with a fixed schema."""
    reader = spark.readStream.format(SPARK_FORMAT[fmt]).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.load(path)


def _start(stream: DataFrame, out_dir: str, fmt: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        stream.writeStream.format(SPARK_FORMAT[fmt])
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", out_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_browse_export(
    events: DataFrame, out_dir: str, checkpoint: str, method: str = "murmur3", available_now: bool = True
) -> StreamingQuery:
    """Append browse rows with session and contact tokens to an Avro folder."""
    return _start(recipes.browse_trimmed(events, method), out_dir, "avro", checkpoint, available_now)


def stream_orders_export(
    orders: DataFrame, out_dir: str, checkpoint: str, method: str = "murmur3", available_now: bool = True
) -> StreamingQuery:
    """Append one row per order line item, with the contact token, to a Parquet folder."""
    return _start(recipes.orders_items(orders, method), out_dir, "parquet", checkpoint, available_now)


def stream_drop_retries(
    events: DataFrame,
    out_dir: str,
    checkpoint: str,
    key: str = "event_uuid",
    drop: tuple[str, ...] = ("source_file",),
    available_now: bool = True,
) -> StreamingQuery:
    """Append each event once, however late its retries arrive, to a Parquet folder."""
    unique = events.drop(*drop).dropDuplicates([key])
    return _start(unique, out_dir, "parquet", checkpoint, available_now)


def stream_order_upserts(
    orders: DataFrame,
    table_path: str,
    checkpoint: str,
    key: str = "order_id",
    available_now: bool = True,
) -> StreamingQuery:
    """Add every micro-batch of order messages to the latest-version table at ``table_path``; compact it now and
    then with :func:`cloakspark.plans.upsert.compact_latest`."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        append_latest(batch, table_path, key)

    writer = orders.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_end(start: Callable[[], StreamingQuery]) -> None:
    """Start a query and wait until it has processed every file available at its start."""
    query = start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
