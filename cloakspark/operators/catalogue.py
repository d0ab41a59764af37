"""What the catalogue said about a product at the time it was bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloakspark.operators.leaks import utc_day
from cloakspark.session import written

DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def title_periods(snapshots: DataFrame) -> DataFrame:
    """The title of each product and the days it holds for: from ``since`` to the day before ``until``, null if open.

    The first title also holds for all days before its ``snapshot_date``. Snapshots without a product, a title or a
    calendar date written YYYY-MM-DD don't count. Of several titles on a day the first in byte order does.
    """
    day = F.when(F.col("snapshot_date").rlike(DATE), F.expr("try_cast(snapshot_date AS date)"))
    dated = snapshots.select("product_id", "title", day.alias("snapshot_date")).dropna()
    titles = dated.groupBy("product_id", "snapshot_date").agg(F.min("title").alias("title"))
    by_day = Window.partitionBy("product_id").orderBy("snapshot_date")  # a row a day at most, however many snapshots
    return titles.select(
        "*",
        F.when(F.row_number().over(by_day) > 1, F.col("snapshot_date")).alias("since"),
        F.lead("snapshot_date").over(by_day).alias("until"),
    )


def with_titles(purchases: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every purchase with the ``title`` in force on its UTC day, and the ``snapshot_date`` the title is from.

    ``purchases`` has ``event_date`` and ``product_id``; all its rows are kept once. Both new columns are null for
    products that no snapshot names, and for purchases without a time.
    """
    # Read back from storage, a product's periods can be matched against the pieces of a best-seller's purchases.
    periods = written(title_periods(snapshots), "title-periods").withColumnRenamed("product_id", "titled_id")
    day = utc_day(F.col("event_date"))
    # A day lies in one period only, so no purchase is repeated.
    in_force = (
        (F.col("product_id") == F.col("titled_id"))
        & (day >= F.coalesce("since", day))
        & (day < F.coalesce("until", F.date_add(day, 1)))
    )
    return purchases.join(periods, in_force, "left").select(*purchases.columns, "title", "snapshot_date")
