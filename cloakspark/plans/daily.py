"""The trimmed directory export as a nightly job: each run takes what arrived since the last one.

A ledger beside the outputs holds one folder per run with the datasets it exported and the day each belongs to. A run
that makes up for missed nights writes all of them at once but gives each dataset the day that a nightly run would
have exported it:

* a day on which an unroutable file arrived exports nothing, and its datasets wait for the next day;
* the unroutable file itself holds up no later day;
* a file that is listed only after its day was run goes out with the next run.

A run writes its datasets first and its ledger folder last, by one rename. After a stop in between, the rerun keeps the
datasets that are there and writes the others.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cloakspark.operators.coarsen import utc_day
from cloakspark.plans.exports import export_routed, route_trimmed, trimmed_recipes
from cloakspark.session import written
from cloakspark.sources.listing import direct_children
from cloakspark.sources.paths import OutputFolder

LEDGER_SCHEMA = "path string, run_day date, output_name string, rows_written bigint"
RUN_PREFIX = "through="


def export_days(errors: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """For each ``day`` from ``first`` to ``last``, the ``run_day`` on which datasets that wait since then go out.

    ``errors`` holds the days (``day``) on which unroutable files arrived. ``run_day`` is NULL if no later day is clear.
    There is one row per day, so ranking them in one task is cheap however many files arrive.
    """
    span = errors.sparkSession.range((last - first).days + 1)
    days = span.select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))
    marked = days.join(errors.select("day", F.lit(True).alias("_error")).distinct(), "day", "left")
    clear = F.when(F.col("_error").isNull(), F.col("day"))
    ahead = Window.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return marked.select("day", F.min(clear).over(ahead).alias("run_day"))


def read_ledger(spark: SparkSession, ledger_dir: str) -> tuple[DataFrame, dt.date | None]:
    """All exported datasets of earlier runs, and the last day that was run."""
    runs = [n for n in OutputFolder(spark, ledger_dir).names() if n.startswith(RUN_PREFIX)]
    if not runs:
        return spark.createDataFrame([], LEDGER_SCHEMA), None
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(*[f"{ledger_dir.rstrip('/')}/{name}" for name in runs])
    return ledger, dt.date.fromisoformat(max(runs).removeprefix(RUN_PREFIX))


def export_arrivals(
    spark: SparkSession,
    listing: DataFrame,
    datasets: Mapping[str, DataFrame | Sequence[DataFrame]],
    out_dir: str,
    ledger_dir: str,
    root: str,
    markers: Sequence[str] | None = None,
    through: dt.date | None = None,
    cluster: bool = False,
) -> DataFrame:
    """Run every day that the ledger lacks up to ``through`` (the last arrival's day if not given).

    ``listing`` has ``path`` and ``modified``, the time of arrival. Returns one row per entry that arrived by then:
    ``path``, ``kind``, ``action``, ``run_day``, ``output_name`` and ``rows_written``. ``action`` is ``exported``,
    ``error``, ``skipped``, or ``blocked`` for a dataset that still waits. ``run_day`` is the day an entry was exported,
    and for ``error`` and ``skipped`` the day it arrived.
    """
    children = direct_children(listing, root, markers)
    arrivals = children.select("path", utc_day(F.col("modified")).alias("day"))
    entries = written(route_trimmed(children).join(arrivals, "path"), "arrivals")
    if through is not None:
        entries = entries.filter(F.col("day") <= F.lit(through))
    ledger, done = read_ledger(spark, ledger_dir)
    first, last = entries.agg(F.min("day"), F.max("day")).first()
    start = done + dt.timedelta(days=1) if done else first
    end = through or last
    if start is not None and start <= end:
        days = export_days(entries.filter("action = 'error'").select("day"), start, end)
        waiting = entries.filter("action = 'exported'").join(ledger.select("path"), "path", "left_anti")
        waiting = waiting.withColumn("day", F.greatest("day", F.lit(start)))
        due = written(waiting.join(days, "day").filter("run_day IS NOT NULL").drop("day"), "due")
        manifest = export_routed(
            spark, due.drop("run_day"), datasets, out_dir, root, trimmed_recipes(), resume=True, cluster=cluster
        )
        run = manifest.join(due.select("path", "run_day"), "path").select("path", "run_day", "output_name", "rows_written")
        staged = f"_run-{uuid.uuid4().hex[:12]}"
        run.write.parquet(f"{ledger_dir.rstrip('/')}/{staged}")
        OutputFolder(spark, ledger_dir).publish(f"{RUN_PREFIX}{end.isoformat()}", staged)
        ledger, _ = read_ledger(spark, ledger_dir)

    found = entries.drop("output_name").join(ledger, "path", "left")
    waits = (F.col("action") == "exported") & F.col("run_day").isNull()
    return found.select(
        "path",
        "kind",
        F.when(waits, "blocked").otherwise(F.col("action")).alias("action"),
        F.when(F.col("action") == "exported", F.col("run_day")).otherwise(F.col("day")).alias("run_day"),
        "output_name",
        "rows_written",
    )
