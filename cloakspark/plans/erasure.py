"""Erasing customers from exports that are already published, together with their anonymous browsing.

A published dataset holds tokens, and different customers can share one, so what must go is decided on the input rows:
every row of a requested contact, and every browse row without a contact whose session was also seen with a requested
one. Only the datasets that hold such rows are written anew, without them. Each then takes the old one's place.

The old dataset is moved into ``_replaced-<number>`` in the same folder, where no reader looks. Nothing is deleted:
remove these folders to complete the erasure, once no reader has an old dataset open. If a run stops between moving the
old dataset out and the new one in, the next run puts the old one back first. Run one erasure of a folder at a time.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakspark.plans.exports import KIND_FORMAT, Export
from cloakspark.session import written
from cloakspark.sources.paths import OutputFolder
from cloakspark.sources.writers import OUTPUT_NAME, output_name, write_per_source

REPLACED = "_replaced-"
# Rows with neither a contact nor a session match nothing; they are spread over this many values.
NOBODY_SPREAD = 4096


def _subject(session: Column | None) -> Column:
    """Whom a row belongs to: its contact, else its session, else nobody."""
    contact = F.concat(F.lit("contact:"), F.col("contact_id").cast("string"))
    nobody = F.concat(F.lit("nobody:"), F.pmod(F.xxhash64("event_date", "source_file"), F.lit(NOBODY_SPREAD)).cast("string"))
    return F.coalesce(contact, *([F.concat(F.lit("session:"), session)] if session is not None else []), nobody)


def erased_subjects(requests: DataFrame, browse: DataFrame) -> DataFrame:
    """Everyone to erase, in ``subject``: the requested contacts (``contact_id``) and the sessions they were seen in.

    Repeated and NULL requests are ignored. A session counts by its exact text, even if other contacts share it.
    """
    wanted = requests.select("contact_id").filter("contact_id IS NOT NULL").distinct()
    sessions = browse.filter("customer_id IS NOT NULL").join(wanted, "contact_id", "left_semi").select("customer_id")
    contact = F.concat(F.lit("contact:"), F.col("contact_id").cast("string")).alias("subject")
    session = F.concat(F.lit("session:"), F.col("customer_id")).alias("subject")
    return written(wanted.select(contact).union(sessions.distinct().select(session)), "erased")


def mark_erased(rows: DataFrame, subjects: DataFrame) -> DataFrame:
    """``rows`` with ``_erased``: true where they belong to one of ``subjects``. Browse rows have a ``customer_id``."""
    session = F.col("customer_id") if "customer_id" in rows.columns else None
    gone = subjects.select(F.col("subject").alias("_subject"), F.lit(True).alias("_gone"))
    marked = rows.withColumn("_subject", _subject(session)).join(gone, "_subject", "left")
    return marked.withColumn("_erased", F.col("_gone").isNotNull()).drop("_subject", "_gone")


def erase_published(
    spark: SparkSession, rows: DataFrame, subjects: DataFrame, published_dir: str, kind: str, export: Export
) -> DataFrame:
    """Take ``subjects`` out of the datasets that ``export`` made of ``rows``, one per ``source_file``.

    ``published_dir`` is a folder written by :func:`cloakspark.plans.exports.export_per_source`. Returns one row per
    ``source_file``: ``rows_before``, ``rows_erased``, and ``rows_exported``, the rows its dataset now holds.
    """
    folder = OutputFolder(spark, published_dir)
    restore_interrupted(folder)
    marked = mark_erased(rows, subjects)
    size = F.greatest(F.size("line_items.sku"), F.lit(0)) if export.per_item else F.lit(1)
    report = written(
        marked.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows_before"),
            F.count_if("_erased").alias("rows_erased"),
            F.sum(F.when(F.col("_erased"), 0).otherwise(size)).cast("bigint").alias("rows_exported"),
        ),
        "erasure-report",
    )
    affected = report.filter("rows_erased > 0").select("source_file")
    left = marked.filter("NOT _erased").drop("_erased").join(affected, "source_file", "left_semi")
    shaped = export.recipe(left.withColumn(OUTPUT_NAME, output_name("source_file")).drop("source_file"), [OUTPUT_NAME])
    earlier = [int(n.removeprefix(REPLACED)) for n in folder.names() if n.startswith(REPLACED)]
    replaced = f"{REPLACED}{max(earlier, default=0) + 1:06d}"
    folder.publish_empty(replaced)
    staging = f"_staging-{uuid.uuid4().hex[:12]}"
    write_per_source(shaped, f"{published_dir.rstrip('/')}/{staging}", KIND_FORMAT[kind], header=export.header, cluster=True)

    new, old = _datasets(folder, staging), _datasets(folder)
    for (name,) in affected.select(output_name("source_file")).toLocalIterator():
        if name not in old:  # orders without items have no dataset
            continue
        folder.publish(f"{replaced}/{old[name]}", old[name])
        if name in new:
            folder.publish(old[name], f"{staging}/{new[name]}")
        else:
            folder.publish_empty(old[name])
    folder.remove_staging(staging)
    return report


def restore_interrupted(folder: OutputFolder) -> None:
    """Put back each dataset that a stopped run moved out without moving its successor in, in its latest state."""
    there = folder.names()
    for replaced in sorted((n for n in there if n.startswith(REPLACED)), reverse=True):
        for name in folder.names(replaced) - there:
            folder.publish(name, f"{replaced}/{name}")
            there.add(name)


def _datasets(folder: OutputFolder, below: str = ".") -> dict[str, str]:
    """The datasets of a folder: their output names, and the names of their folders, in which Spark escapes signs."""
    prefix = f"{OUTPUT_NAME}="
    return {unquote(n.removeprefix(prefix)): n for n in folder.names(below) if n.startswith(prefix)}
