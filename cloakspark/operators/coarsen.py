"""Coarsening event times to a day and the event's ordinal within that day.

The ordinal of a row is 1 + the number of rows of its (group, day) with an earlier time; equal times share an
ordinal, as ``rank()`` over (group, day) ordered by time would give. That window would sort a whole group in
one task, and one group (every row without a contact, or a shared account) may hold a large share of the rows.
The count of earlier rows is therefore built from bounded pieces:

* rows per (group, day, exact time) are counted with a partial aggregation, so a burst of rows sharing one
  timestamp folds on the map side;
* a running sum over the at most 86,400 seconds of a (group, day) gives the rows before each second, and a
  running sum over the distinct times inside one second gives the rows before each time within it;
* the ordinal of each time joins back to the rows by (group, day, time); adaptive execution splits a hot time.

No window ever spans more than the distinct seconds of a day or the distinct times of one second.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def day_ordinal(
    df: DataFrame,
    group: Column,
    time_col: str = "event_date",
    keep: Sequence[Column] = (),
    group_name: str = "group_key",
) -> DataFrame:
    """Replace ``time_col`` by ``event_day`` and ``day_ordinal`` (1 + earlier rows of the group that day).

    Output columns: ``group_name``, ``event_day``, ``day_ordinal`` (int), then ``keep``. The exact time is
    not output.
    """
    ts = F.col(time_col)
    base = df.select(group.alias(group_name), utc_day(ts).alias("event_day"), F.unix_micros(ts).alias("_micros"), *keep)
    day_keys = [group_name, "event_day"]
    per_time = (
        base.groupBy(*day_keys, "_micros")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_second", F.floor(F.col("_micros") / MICROS_PER_SECOND))
    )
    per_second = per_time.groupBy(*day_keys, "_second").agg(F.sum("_n").alias("_n"))
    before_second = per_second.select(
        *day_keys,
        "_second",
        (F.sum("_n").over(Window.partitionBy(*day_keys).orderBy("_second")) - F.col("_n")).alias("_before_second"),
    )
    before_time = per_time.select(
        *day_keys,
        "_second",
        "_micros",
        (F.sum("_n").over(Window.partitionBy(*day_keys, "_second").orderBy("_micros")) - F.col("_n")).alias(
            "_before_time"
        ),
    )
    ordinals = _join_null_safe(before_time, before_second, [*day_keys, "_second"]).select(
        *day_keys, "_micros", (F.col("_before_second") + F.col("_before_time") + 1).cast("int").alias("day_ordinal")
    )
    kept = [c for c in base.columns if c not in (*day_keys, "_micros")]
    return _join_null_safe(base, ordinals, [*day_keys, "_micros"]).select(*day_keys, "day_ordinal", *kept)


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join on ``keys`` where NULL matches NULL; the key columns appear once, from ``left``."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond).drop(*[f"_r_{k}" for k in keys])
