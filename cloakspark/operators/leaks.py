"""What published exports still tell about single customers, and which of their references lead nowhere.

All of it is grouped in stages, each with partial sums before the shuffle, so no customer, product or URL parameter gathers
its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakspark.session import written

_DAY = 86_400_000_000


def utc_day(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone is."""
    micros = F.unix_micros(time)
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(_DAY))) / _DAY).cast("int"))


def reidentification_risk(purchases: DataFrame) -> DataFrame:
    """How easily each customer is recognised by someone who knows one purchase: its product and day.

    ``purchases`` has ``contact_id`` (a token), ``event_date`` and ``product_id``; repeated purchases count once, rows without
    a product don't. Returned per token: ``n_purchases``, ``n_unique``, those that nobody else made, and ``smallest_group``,
    the fewest customers that share one of them.
    """
    bought = purchases.filter("product_id IS NOT NULL").select(
        F.col("contact_id").alias("contact_token"), utc_day(F.col("event_date")).alias("day"), "product_id"
    )
    bought = written(bought.distinct(), "purchases")
    # Read back from storage, the sizes can be matched against the pieces of a product-day that many customers share.
    sizes = written(bought.groupBy("day", "product_id").agg(F.count("*").alias("size")), "purchase-groups")
    return bought.join(sizes, ["day", "product_id"]).groupBy("contact_token").agg(
        F.count("*").alias("n_purchases"), F.count_if(F.col("size") == 1).alias("n_unique"), F.min("size").alias("smallest_group")
    )


def url_pieces(url: Column) -> Column:
    """What stands between the ``&`` of a URL's query, in order; text is taken as it stands, nothing is decoded."""
    bare = F.substring_index(url, "#", 1)
    asked = F.regexp_extract(bare, r"(?s)^[^?]*\?(.*)$", 1)
    return F.filter(F.split(asked, "&", -1), lambda p: p != "")


def url_parameters(url: Column) -> Column:
    """The parameters of a URL, in order, as ``(name, value)``."""
    return F.transform(
        url_pieces(url),
        lambda p: F.struct(
            F.substring_index(p, "=", 1).alias("name"), F.regexp_extract(p, r"(?s)^[^=]*=(.*)$", 1).alias("value")
        ),
    )


def identifying_parameters(events: DataFrame) -> DataFrame:
    """The URL parameters of browse events, and how many of their values point to a single customer.

    ``events`` has ``url`` and ``contact_id``. Returned per ``parameter``: ``n_rows`` with it, ``n_values`` it has, ``n_single``
    values found with one known contact only, and ``n_exposed``, the contacts that those values give away.
    """
    pairs = F.coalesce(url_parameters(F.col("url")), F.array().cast("array<struct<name: string, value: string>>"))
    rows = events.select("contact_id", pairs.alias("pairs")).select(
        "contact_id", F.transform("pairs", lambda p: p["name"]).alias("names"), F.posexplode("pairs").alias("at", "pair")
    )
    # A row counts once for a name, however often the name stands in its URL.
    first = F.array_position("names", F.col("pair.name")) == F.col("at") + 1
    values = rows.groupBy(F.col("pair.name").alias("parameter"), F.col("pair.value").alias("value")).agg(
        F.count_if(first).alias("n"), F.min("contact_id").alias("least"), F.max("contact_id").alias("most")
    )
    contact = F.when(F.col("least") == F.col("most"), F.col("least")).alias("contact")
    contacts = values.groupBy("parameter", contact).agg(F.sum("n").alias("n"), F.count("*").alias("values"))
    return contacts.groupBy("parameter").agg(
        F.sum("n").alias("n_rows"),
        F.sum("values").alias("n_values"),
        F.coalesce(F.sum(F.when(F.col("contact").isNotNull(), F.col("values"))), F.lit(0)).alias("n_single"),
        F.count("contact").alias("n_exposed"),
    )


def _loosely(product: Column) -> Column:
    """A product id without outer spaces, and with A-Z as lower case."""
    return F.translate(F.trim(product), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def reference_gaps(ordered: DataFrame, browsed: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Product ids of orders and browse events that the catalogue lacks, and the ``catalogue_id`` probably meant.

    All three have a ``product_id``; nulls are ignored. ``order_rows`` and ``browse_rows`` count where an id occurs. The id
    meant differs in outer spaces and the case of A-Z only; of several, it is the first in byte order.
    """
    sides = ordered.select("product_id", F.lit(1).alias("o"), F.lit(0).alias("b")).union(
        browsed.select("product_id", F.lit(0), F.lit(1))
    )
    used = sides.filter("product_id IS NOT NULL").groupBy("product_id").agg(
        F.sum("o").alias("order_rows"), F.sum("b").alias("browse_rows")
    )
    known = catalogue.select("product_id").filter("product_id IS NOT NULL").distinct()
    meant = known.groupBy(_loosely(F.col("product_id")).alias("key")).agg(F.min("product_id").alias("catalogue_id"))
    lost = used.join(known, "product_id", "left_anti").withColumn("key", _loosely(F.col("product_id")))
    return lost.join(meant, "key", "left").select("product_id", "order_rows", "browse_rows", "catalogue_id")
