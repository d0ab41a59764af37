"""Publishing rows only in a form that several customers share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakspark.operators.leaks import url_pieces, utc_day
from cloakspark.session import written

# From fine to coarse; the last holds all days.
PERIODS = ("day", "week", "month", "all")


def _first_day(period: str) -> F.Column:
    if period == "all":
        return F.lit("1970-01-01").cast("date")  # any one day, the same for all
    return F.col("day") if period == "day" else F.trunc("day", period)


def coarsened_purchases(purchases: DataFrame, least: int = 5) -> DataFrame:
    """Purchases with their date made only so coarse that ``least`` customers bought the product in that period.

    ``purchases`` has ``contact_id`` (a token), ``event_date`` and ``product_id``. Equal purchases of a UTC day count once,
    rows without a product don't. Days are tried first, then weeks from Monday, months and all time, each with the
    purchases that the steps before left over. What is rare even then is withheld. Returned are ``contact_token``,
    ``product_id``, ``period`` and its first day, ``period_start``, null for all time.
    """
    bought = purchases.filter("product_id IS NOT NULL AND event_date IS NOT NULL").select(
        F.col("contact_id").alias("contact_token"), utc_day(F.col("event_date")).alias("day"), "product_id"
    )
    left = written(bought.distinct(), "purchases")
    published = []
    for period in PERIODS:
        dated = left.withColumn("start", _first_day(period))
        customers = dated.select("product_id", "start", "contact_token").distinct().groupBy("product_id", "start")
        # Written and read back, the groups can be matched against the pieces of a best-seller's purchases.
        common = written(customers.count().filter(F.col("count") >= least), "common-purchases")
        tried = written(dated.join(common, ["product_id", "start"], "left"), "tried-purchases")
        start = F.lit(None).cast("date") if period == "all" else F.col("start")
        published.append(
            tried.filter("count IS NOT NULL").select(
                "contact_token", "product_id", F.lit(period).alias("period"), start.alias("period_start")
            )
        )
        left = tried.filter("count IS NULL").select("contact_token", "day", "product_id")
    return reduce(DataFrame.union, published)


def without_telling_parameters(events: DataFrame, least: int = 5) -> DataFrame:
    """The events with only those URL parameters left that ``least`` known contacts have exactly so in their URLs.

    ``events`` has ``url`` and ``contact_id``; all its rows and columns are kept. What follows a ``#`` goes, and so do
    parameters that hold an e-mail address, however many contacts share it. Null URLs stay null.
    """
    pieces = events.select("contact_id", F.explode(url_pieces(F.col("url"))).alias("piece"))
    known = pieces.filter("contact_id IS NOT NULL AND NOT contains(piece, '@') AND NOT contains(piece, '%40')").distinct()
    common = known.groupBy("piece").count().filter(F.col("count") >= least).select("piece")
    common = written(common, "common-parameters")

    # Each different URL is put together once; a row's URL then finds its own.
    urls = events.select("url").distinct().select("url", F.posexplode(url_pieces(F.col("url"))).alias("at", "piece"))
    kept = urls.join(common, "piece").groupBy(F.col("url").alias("asked")).agg(
        F.array_sort(F.collect_list(F.struct("at", "piece"))).alias("kept")
    )
    kept = written(kept.select("asked", F.array_join("kept.piece", "&").alias("kept")), "safe-urls")
    page = F.substring_index(F.substring_index("url", "#", 1), "?", 1)
    url = F.concat(page, F.coalesce(F.concat(F.lit("?"), "kept"), F.lit("")))
    return events.join(kept, F.col("url") == F.col("asked"), "left").withColumn("url", url).select(*events.columns)
