"""Exports coarsened or cut until no customer stands out, and purchases with the title in force."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cloakspark import jobs
from cloakspark.operators.anonymity import coarsened_purchases, without_telling_parameters
from cloakspark.operators.catalogue import with_titles


def _safe_urls(rows, least):
    """The URLs of ``(contact, url)`` rows, cut row by row."""

    def pieces(url):
        return [p for p in url.split("#")[0].partition("?")[2].split("&") if p]

    contacts = defaultdict(set)
    for contact, url in rows:
        if contact is not None and url is not None:
            for piece in pieces(url):
                contacts[piece].add(contact)
    safe = {p for p, known in contacts.items() if len(known) >= least and "@" not in p and "%40" not in p}
    cut = []
    for _, url in rows:
        if url is not None:
            kept = "&".join(p for p in pieces(url) if p in safe)
            url = url.split("#")[0].split("?")[0] + (f"?{kept}" if kept else "")
        cut.append(url)
    return Counter(cut)


def test_urls_keep_only_what_many_contacts_share(spark, odd_dir):
    # Made-up URLs; the address in them belongs to nobody.
    urls = ["/a?x=1&&y=2&x=1#top", "/a?x=1&id=7", "/a?mail=u%40example.com&x=1", "/b?", None, "/c#?x=1", "/d?q?x=1&x=1", ""]
    rows = [(c, url) for c in (1, 2, None) for url in urls] + [(3, "/a?y=2\n&x"), (3, "/a?y=2\n&x")]
    made = spark.createDataFrame(rows, "contact_id long, url string")
    cut = without_telling_parameters(made, 2)
    assert Counter(r["url"] for r in cut.collect()) == _safe_urls(rows, 2)
    again = Counter(r["url"] for r in without_telling_parameters(cut, 2).collect())
    assert again == _safe_urls(rows, 2)

    events = spark.read.parquet(f"{odd_dir}/browse_events.parquet").select("contact_id", "url")
    found = Counter(r["url"] for r in jobs.export_browse_safe_urls(spark, odd_dir).select("url").collect())
    assert found == _safe_urls([tuple(r) for r in events.collect()], 5)


def test_dates_are_only_as_exact_as_customers_share(spark):
    def bought(product, *days):
        return [(c, dt.datetime(2024, 3, *day), product) for c, day in enumerate(days)]

    # Monday to Sunday is 4 to 10 March.
    rows = bought("day", (4, 1), (4, 23)) + bought("week", (4,), (10,)) + bought("month", (10,), (11,)) + bought("rare", (4,))
    rows += [(0, dt.datetime(2024, 3, 5), "rare"), (1, None, "rare"), (1, dt.datetime(2024, 3, 4), None)]
    rows += [(0, dt.datetime(2024, 1, 1), "all"), (1, dt.datetime(2024, 2, 1), "all")]
    made = spark.createDataFrame(rows * 2, "contact_id int, event_date timestamp, product_id string")
    found = Counter((r["product_id"], r["period"], r["period_start"]) for r in coarsened_purchases(made, 2).collect())
    starts = {"day": dt.date(2024, 3, 4), "week": dt.date(2024, 3, 4), "month": dt.date(2024, 3, 1), "all": None}
    assert found == {(period, period, start): 2 for period, start in starts.items()}
    assert coarsened_purchases(made.limit(0)).isEmpty()


def test_titles_are_those_in_force(spark):
    snapshots = [("p", "second", "2024-03-05"), ("p", "b", "2024-03-02"), ("p", "a", "2024-03-02"), ("p", None, "2024-03-03"),
                 ("p", "no day", "2024-02-30"), ("p", "no date", "2024-3-4"), (None, "nothing", "2024-03-01"), ("p", "end", "2024-03-04\n")]
    made = spark.createDataFrame(snapshots, "product_id string, title string, snapshot_date string")
    days = {1: "a", 2: "a", 4: "a", 5: "second", 9: "second"}
    rows = [("p", dt.datetime(2024, 3, day, 23, 59)) for day in days] * 2 + [("P", dt.datetime(2024, 3, 5)), (None, None), ("p", None)]
    titled = with_titles(spark.createDataFrame(rows, "product_id string, event_date timestamp"), made)
    expected = Counter([("p", day, title) for day, title in days.items()] * 2 + [("P", 5, None), (None, None, None), ("p", None, None)])
    assert Counter(tuple(r) for r in titled.select("product_id", F.dayofmonth("event_date"), "title").collect()) == expected
