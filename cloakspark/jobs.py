"""Ready-to-run jobs over a folder of input tables, one function per job.

Every job takes a SparkSession and the folder that holds the input tables as Parquet (``<name>.parquet``):
``product_snapshots``, ``reconciled_orders``, ``browse_events``, ``file_listing`` and ``people``. Data rows
carry ``source_file``, the input file each row was read from, so per-file exports and directory routing work
on them exactly as on the files themselves (see :func:`cloakspark.plans.exports.read_manifest_datasets` for
reading real files into that shape). A table does not keep the rows of one file together, so per-file
exports of tables rebalance rows by output folder before writing.

Jobs that write do so under a fresh folder below the session's ``spark.checkpoint.dir`` and return what they
wrote, read back. Jobs that build surrogates use the session's seed, so their tokens agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakspark.functions.tokens import murmur3_token
from cloakspark.operators import (
    anonymity,
    audit,
    catalogue,
    coarsen,
    dedupe,
    identity,
    leaks,
    profile,
    sampling,
    shape,
    surrogate,
    tokenize,
)
from cloakspark.plans import daily, exports, recipes
from cloakspark.plans.upsert import compact_latest, read_latest, upsert_latest
from cloakspark.session import fresh_folder, written
from cloakspark.sources import listing as listing_ops
from cloakspark.sources.formats import SPARK_FORMAT
from cloakspark.sources.writers import OUTPUT_NAME
from cloakspark.streaming import jobs as streaming

# Where the listed incoming files sit and which path markers select them. The listing table is taken of this
# folder; a session can point the jobs elsewhere with the two settings below (markers comma-separated).
ROOT_CONF = "spark.cloakspark.incomingRoot"
MARKERS_CONF = "spark.cloakspark.incomingMarkers"
DEFAULT_ROOT = "/data/deid/incoming"
SEED_CONF = "spark.cloakspark.surrogateSeed"

ORDER_COPY_KEY = ["topic", "partition", "offset"]
BROWSE_COPY_KEY = ["event_uuid"]


def incoming_root(spark: SparkSession) -> str:
    """The incoming folder the listing describes."""
    return (spark.conf.get(ROOT_CONF, None) or DEFAULT_ROOT).rstrip("/")


def incoming_markers(spark: SparkSession) -> list[str]:
    """Substrings every selected incoming path must contain; none selects all."""
    return [m for m in (spark.conf.get(MARKERS_CONF, None) or "").split(",") if m]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _orders(spark, d):
    return table(spark, d, "reconciled_orders")


def _browse(spark, d):
    return table(spark, d, "browse_events")


def _products(spark, d):
    return table(spark, d, "product_snapshots")


def _listing(spark, d):
    return table(spark, d, "file_listing")


def _export(spark, rows, recipe, label, fmt, header=False) -> DataFrame:
    """Write ``rows`` through ``recipe`` per input file and return the exported rows.

    The returned frame recomputes the recipe from the input rather than listing thousands of small output
    folders; the recipe is deterministic, so it holds exactly the rows written.
    """
    exports.export_per_source(rows, recipe, fresh_folder(spark, label), fmt, header=header, cluster=True)
    return recipe(rows.drop("source_file"), [])


def _export_once(spark, rows, recipe, label, fmt) -> DataFrame:
    """Write ``rows`` through ``recipe`` per input file and read them back, so that costly lookups run only once."""
    out = fresh_folder(spark, label)
    exports.export_per_source(rows, recipe, out, fmt, cluster=True)
    return spark.read.format(SPARK_FORMAT[fmt]).schema(recipe(rows, []).schema).load(out).drop(OUTPUT_NAME)


# ---------------------------------------------------------------- versions and copies


def latest_order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every order message into a latest-version table keyed by order_id; return the table."""
    target = fresh_folder(spark, "latest-orders")
    upsert_latest(spark, _orders(spark, tables_dir), target)
    return read_latest(spark, target)


def dedupe_order_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message position (topic, partition, offset); every version of an order stays."""
    return dedupe.drop_copies(_orders(spark, tables_dir), ORDER_COPY_KEY)


def dedupe_browse_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per browse event id: collector retries dropped."""
    return dedupe.drop_copies(_browse(spark, tables_dir), BROWSE_COPY_KEY)


def export_orders_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item rows with Murmur3 contact tokens over the latest version of each order, written as Parquet."""
    latest = dedupe.latest_per_key(_orders(spark, tables_dir), "order_id")
    items = recipes.orders_items(latest, "murmur3", with_order_id=True)
    out = fresh_folder(spark, "orders-latest")
    items.write.parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- linkage and profiles


def _contact_ids(spark, d) -> DataFrame:
    return _orders(spark, d).select("contact_id").unionByName(_browse(spark, d).select("contact_id"))


def token_collisions_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Murmur3 tokens shared by two or more distinct contact ids across orders and browse."""
    found = profile.token_collisions(_contact_ids(spark, tables_dir), "contact_id", ["murmur3"], cast="bigint")
    return found.select("token", "n_ids", "min_id", "max_id")


def token_collisions_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens shared by two or more distinct session ids, for Murmur3 and poly31."""
    return profile.token_collisions(
        _browse(spark, tables_dir), "customer_id", ["murmur3", "poly31"], cast="string"
    ).select("method", "token", "n_ids", "min_id", "max_id")


def token_join_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct contacts and Murmur3 contact tokens per table and shared by both: one row."""
    return profile.join_coverage(_orders(spark, tables_dir), _browse(spark, tables_dir), "contact_id")


def view_to_purchase_by_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and purchases per (contact token, product) from the two pseudonymous exports."""
    views = recipes.browse_trimmed(_browse(spark, tables_dir)).select(
        F.col("contact_id").alias("contact_token"), "product_id"
    )
    buys = recipes.orders_items(_orders(spark, tables_dir)).select(
        F.col("contact_id").alias("contact_token"), "product_id"
    )
    views = views.filter(F.col("product_id").isNotNull())
    buys = buys.filter(F.col("product_id").isNotNull())
    return profile.pair_counts(views, buys, ["contact_token", "product_id"], "views", "purchases")


def day_ordinal_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Browse times coarsened to the UTC day and the event's ordinal within its contact's day."""
    browse = _browse(spark, tables_dir)
    return coarsen.day_ordinal(
        browse,
        murmur3_token(F.col("contact_id"), "bigint"),
        keep=[F.col("value").alias("product_id")],
        group_name="contact_token",
    )


def identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every session with the smallest contact of its connected component and the component's size."""
    return identity.identity_components(_browse(spark, tables_dir))


def approx_distinct_contacts_per_site_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct known contacts per site and UTC day."""
    browse = _browse(spark, tables_dir)
    return profile.approx_distinct_per_group(
        browse,
        [F.col("site_id"), coarsen.utc_day(F.col("event_date")).alias("event_day")],
        "contact_id",
        out_col="distinct_contacts",
    )


def approx_distinct_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values of the identifier columns of orders and browse."""
    return profile.approx_distinct_columns(
        [
            ("reconciled_orders", _orders(spark, tables_dir), ["contact_id", "order_id"]),
            ("browse_events", _browse(spark, tables_dir), ["contact_id", "customer_id"]),
        ]
    )


# ---------------------------------------------------------------- directory routing and exports


def _datasets(spark, d) -> dict[str, DataFrame]:
    return {"products": _products(spark, d), "orders": _orders(spark, d), "browse": _browse(spark, d)}


def export_directory_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed Murmur3 export of every selected incoming dataset, with its manifest."""
    return exports.export_directory_trimmed(
        spark, _listing(spark, tables_dir), _datasets(spark, tables_dir), fresh_folder(spark, "dir-trimmed"),
        incoming_root(spark), incoming_markers(spark), method="murmur3", cluster=True,
    )


def export_directory_trimmed_poly31(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed poly31 export of every selected incoming dataset, with its manifest."""
    return exports.export_directory_trimmed(
        spark, _listing(spark, tables_dir), _datasets(spark, tables_dir), fresh_folder(spark, "dir-poly31"),
        incoming_root(spark), incoming_markers(spark), method="poly31", cluster=True,
    )


def export_directory_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-width export of every selected incoming dataset, routed by suffix, with its manifest."""
    return exports.export_directory_full(
        spark, _listing(spark, tables_dir), _datasets(spark, tables_dir), fresh_folder(spark, "dir-full"),
        incoming_root(spark), incoming_markers(spark), cluster=True,
    )


def export_directory_surrogate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed export of every selected incoming dataset with the shared contact and session surrogates in
    place of hashes, with its manifest."""
    return exports.export_directory_surrogate(
        spark, _listing(spark, tables_dir), _datasets(spark, tables_dir), fresh_folder(spark, "dir-surrogate"),
        incoming_root(spark), shared_contact_mapping(spark, tables_dir), shared_session_mapping(spark, tables_dir),
        incoming_markers(spark), cluster=True,
    )


def export_directory_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A trimmed directory export stopped after its catalogues, then resumed; returns the resumed run's manifest with
    ``resume`` per dataset (``kept`` catalogues, ``written`` orders and browse). Unroutable entries are reported."""
    out, listing, datasets = fresh_folder(spark, "dir-resume"), _listing(spark, tables_dir), _datasets(spark, tables_dir)
    root, markers = incoming_root(spark), incoming_markers(spark)
    manifest = exports.route_trimmed(listing_ops.direct_children(listing, root, markers))
    exports.export_routed(
        spark, manifest.filter(F.col("kind") == "products"), datasets, out, root, exports.trimmed_recipes(),
        cluster=True,
    )
    return exports.export_directory_resume(spark, listing, datasets, out, root, markers, cluster=True)


def export_directory_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trimmed Murmur3 export, one run a day from the first to the last arrival: when each entry was exported."""
    return daily.export_arrivals(
        spark, _listing(spark, tables_dir), _datasets(spark, tables_dir), fresh_folder(spark, "dir-daily"),
        fresh_folder(spark, "dir-daily-ledger"), incoming_root(spark), incoming_markers(spark), cluster=True,
    )


def export_products_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows trimmed to the allowed columns, written as headerless CSV per input file."""
    products = _products(spark, tables_dir)
    exports.export_per_source(
        products, recipes.products_trimmed, fresh_folder(spark, "products"), "csv", cluster=True
    )
    return recipes.products_trimmed(products.drop("source_file"))


def export_products_passthrough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows copied unchanged, written as CSV with header per input file."""
    products = _products(spark, tables_dir)
    exports.export_per_source(
        products, recipes.products_passthrough, fresh_folder(spark, "products-copy"), "csv", header=True,
        cluster=True,
    )
    return recipes.products_passthrough(products)


def export_orders_murmur3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item rows with Murmur3 contact tokens, written as Parquet per input file."""
    return _export(
        spark, _orders(spark, tables_dir), lambda df, c: recipes.orders_items(df, "murmur3", c), "orders-m3", "parquet"
    )


def export_orders_poly31(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item rows with poly31 contact tokens, written as Parquet per input file."""
    return _export(
        spark, _orders(spark, tables_dir), lambda df, c: recipes.orders_items(df, "poly31", c), "orders-p31", "parquet"
    )


def export_browse_murmur3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Browse rows with Murmur3 session and contact tokens, written as Avro per input file."""
    return _export(
        spark, _browse(spark, tables_dir), lambda df, c: recipes.browse_trimmed(df, "murmur3", c), "browse-m3", "avro"
    )


def export_browse_poly31(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Browse rows with poly31 session and contact tokens, written as Avro per input file."""
    return _export(
        spark, _browse(spark, tables_dir), lambda df, c: recipes.browse_trimmed(df, "poly31", c), "browse-p31", "avro"
    )


def export_browse_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Browse rows with Murmur3 tokens where missing identifiers stay NULL, written as Avro per input file."""
    return _export(
        spark,
        _browse(spark, tables_dir),
        lambda df, c: recipes.browse_trimmed(df, "murmur3_or_null", c),
        "browse-m3-nulls",
        "avro",
    )


def export_orders_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order column with contact_id as its poly31 token, written as Parquet per input file."""
    return _export(spark, _orders(spark, tables_dir), recipes.orders_full, "orders-full", "parquet")


def export_browse_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every browse column with both identifiers as poly31 tokens, written as Avro per input file."""
    return _export(spark, _browse(spark, tables_dir), recipes.browse_full, "browse-full", "avro")


def flatten_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order column but the item array, plus each item's quantity, product and total price."""
    return shape.flatten_line_items(_orders(spark, tables_dir))


# ---------------------------------------------------------------- inspection


def sample_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten rows of every browse input file."""
    return sampling.sample_per_group(_browse(spark, tables_dir), "source_file", 10, ["event_uuid"])


def sample_per_file_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to twenty rows of every orders input file."""
    return sampling.sample_per_group(_orders(spark, tables_dir), "source_file", 20, ORDER_COPY_KEY)


def audit_before_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's contact next to its Murmur3 token."""
    return audit.audit_tokens(
        _orders(spark, tables_dir),
        ["offset", "order_id", "contact_id"],
        {"contact_token": ("contact_id", "murmur3", "bigint")},
    )


def audit_before_after_poly31(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Browse session and contact ids next to their poly31 tokens."""
    return audit.audit_tokens(
        _browse(spark, tables_dir),
        ["event_uuid", "customer_id", "contact_id"],
        {"customer_token": ("customer_id", "poly31", None), "contact_token": ("contact_id", "poly31", "bigint")},
    )


def tokenize_any_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person records with poly31 tokens of the text form of every field."""
    people = table(spark, tables_dir, "people").select("name", "age")
    return tokenize.tokenize_any_type(people, {"name": "name_token", "age": "age_token"})


# ---------------------------------------------------------------- listings


def scan_path_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct children of the incoming folder whose path holds every marker."""
    listing = _listing(spark, tables_dir)
    return listing_ops.direct_children(listing, incoming_root(spark), incoming_markers(spark)).select("path", "is_dir")


def scan_recursive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data files at any depth below the incoming folder, by case-sensitive extension."""
    return listing_ops.find_by_extension(_listing(spark, tables_dir), incoming_root(spark))


def scan_by_extension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The read format each listed entry's suffix selects."""
    return listing_ops.read_format_by_extension(_listing(spark, tables_dir))


# ---------------------------------------------------------------- surrogates


def _seed(spark: SparkSession) -> str:
    seed = spark.conf.get(SEED_CONF, None)
    if not seed:
        seed = surrogate.new_seed()
        spark.conf.set(SEED_CONF, seed)
    return seed


def shared_contact_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contact mapping over orders and browse together, written as a table.

    Seed and keys fix the tokens, so jobs of one session over the same tables agree. To keep issued tokens while
    the tables gain contacts, extend a stored mapping (see :func:`surrogate_mapping_refresh`).
    """
    keys = surrogate.distinct_identifiers(_contact_ids(spark, tables_dir), "contact_id")
    return written(surrogate.surrogate_mapping(keys, _seed(spark)), "contact-mapping")


def shared_session_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The session mapping over browse events, written as a table."""
    keys = surrogate.distinct_identifiers(_browse(spark, tables_dir), "customer_id")
    return written(surrogate.surrogate_mapping(keys, _seed(spark) + ":session"), "session-mapping")


def surrogate_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense random tokens for every distinct contact of orders and browse, stored as a table."""
    return shared_contact_mapping(spark, tables_dir)


def surrogate_mapping_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stored mapping of the orders' contacts, extended with the contacts first seen in browse events.

    The orders mapping is stored first, as an earlier export run would have left it; the refresh then adds
    tokens for browse-only contacts and stores the extended mapping as a new table, never touching the old
    one. Returns the extended mapping: ``key``, ``token`` and ``added`` (true for the refreshed keys).
    """
    seed = _seed(spark)
    stored_path = fresh_folder(spark, "contact-mapping-orders")
    order_keys = surrogate.distinct_identifiers(_orders(spark, tables_dir), "contact_id")
    surrogate.surrogate_mapping(order_keys, seed).write.parquet(stored_path)
    browse_keys = surrogate.distinct_identifiers(_browse(spark, tables_dir), "contact_id")
    extended_path = fresh_folder(spark, "contact-mapping-extended")
    surrogate.extend_mapping(spark.read.parquet(stored_path), browse_keys, seed).write.parquet(extended_path)
    return spark.read.parquet(extended_path)


def surrogate_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Browse rows with contact_id replaced through the shared mapping."""
    browse = _browse(spark, tables_dir).drop("source_file")
    return surrogate.surrogate_lookup(browse, "contact_id", shared_contact_mapping(spark, tables_dir))


def surrogate_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order row with contact_id_anon, a surrogate over the orders' own contacts."""
    orders = _orders(spark, tables_dir).drop("source_file")
    return surrogate.surrogate_column(orders, "contact_id", _seed(spark))


def distinct_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct session ids as exact text, with the number of rows holding each."""
    found = surrogate.distinct_identifiers(_browse(spark, tables_dir), "customer_id", count_rows=True)
    return found.select(F.col("key").alias("customer_id"), "n_rows")


def tokenize_side_by_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order contact next to its Murmur3 token and its surrogate."""
    orders = _orders(spark, tables_dir).select("offset", "contact_id")
    with_anon = surrogate.surrogate_column(orders, "contact_id", _seed(spark), out_col="mapped_id")
    return with_anon.select(
        "offset", "contact_id", murmur3_token(F.col("contact_id"), "bigint").alias("hashed_id"), "mapped_id"
    )


def export_orders_surrogate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item rows with contacts replaced by shared surrogates, written as Parquet per input file."""
    skus = F.col("line_items").getField("sku").alias("_skus")
    orders = _orders(spark, tables_dir).select("contact_id", "event_date", skus, "source_file")
    mapped = surrogate.surrogate_lookup(orders, "contact_id", shared_contact_mapping(spark, tables_dir))

    def items(df, carry):
        return df.select("contact_id", "event_date", F.explode("_skus").alias("product_id"), *carry)

    return _export_once(spark, mapped, items, "orders-surrogate", "parquet")


def export_browse_surrogate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Browse rows with contact and session surrogates, written as Avro per input file."""
    browse = _browse(spark, tables_dir).select("customer_id", "contact_id", "value", "event_date", "url", "source_file")
    contacts = surrogate.surrogate_lookup(browse, "contact_id", shared_contact_mapping(spark, tables_dir))
    both = surrogate.surrogate_lookup(contacts, "customer_id", shared_session_mapping(spark, tables_dir))
    return _export_once(
        spark,
        both,
        lambda df, c: df.select(
            "customer_id", "contact_id", F.col("value").alias("product_id"), "event_date", "url", *c
        ),
        "browse-surrogate",
        "avro",
    )


# ---------------------------------------------------------------- streams


def _arriving(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    d = tables_dir.rstrip("/")
    schema = table(spark, d, name).schema
    return streaming.read_arriving(spark, f"{d}/{name}.parque[t]", schema, "parquet", base_path=d)


def stream_browse_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous Murmur3 browse export to an Avro folder; returns the folder's rows once caught up."""
    out, ck = fresh_folder(spark, "stream-browse"), fresh_folder(spark, "stream-browse-ck")
    streaming.run_to_end(lambda: streaming.stream_browse_export(_arriving(spark, tables_dir, "browse_events"), out, ck))
    return spark.read.format(SPARK_FORMAT["avro"]).load(out)


def stream_orders_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous Murmur3 item export to a Parquet folder; returns the folder's rows once caught up."""
    out, ck = fresh_folder(spark, "stream-orders"), fresh_folder(spark, "stream-orders-ck")
    streaming.run_to_end(
        lambda: streaming.stream_orders_export(_arriving(spark, tables_dir, "reconciled_orders"), out, ck)
    )
    return spark.read.parquet(out)


def stream_browse_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous retry filter; returns each event once, once caught up."""
    out, ck = fresh_folder(spark, "stream-dedupe"), fresh_folder(spark, "stream-dedupe-ck")
    streaming.run_to_end(lambda: streaming.stream_drop_retries(_arriving(spark, tables_dir, "browse_events"), out, ck))
    return spark.read.parquet(out)


def stream_order_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous upserts into the latest-version order table; returns the compacted table once caught up."""
    target, ck = fresh_folder(spark, "stream-upserts"), fresh_folder(spark, "stream-upserts-ck")
    streaming.run_to_end(
        lambda: streaming.stream_order_upserts(_arriving(spark, tables_dir, "reconciled_orders"), target, ck)
    )
    compacted = fresh_folder(spark, "stream-upserts-compacted")
    compact_latest(spark, target, compacted)
    return spark.read.parquet(compacted)


# ---------------------------------------------------------------- what exports give away, and what they lack


def purchase_reidentification_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How easily each customer of the order export is recognised by someone who knows one of their purchases."""
    known = _orders(spark, tables_dir).filter("contact_id IS NOT NULL")
    return leaks.reidentification_risk(recipes.orders_items(known, "murmur3"))


def url_identifier_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The URL parameters of the browse export whose values point to single customers."""
    return leaks.identifying_parameters(_browse(spark, tables_dir))


def product_reference_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids in orders and browse events that no catalogue snapshot has, with the id probably meant."""
    ordered = _orders(spark, tables_dir).select(F.explode("line_items.sku").alias("product_id"))
    browsed = _browse(spark, tables_dir).select(F.col("value").alias("product_id"))
    return leaks.reference_gaps(ordered, browsed, _products(spark, tables_dir))


# ---------------------------------------------------------------- exports that give less away, and say more


def export_orders_k_anonymous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases of known customers, each dated only as exactly as five customers share; written as Parquet."""
    known = _orders(spark, tables_dir).filter("contact_id IS NOT NULL")
    return written(anonymity.coarsened_purchases(recipes.orders_items(known, "murmur3")), "orders-k-anonymous")


def export_browse_safe_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Murmur3 browse export without URL parameters that fewer than five contacts share; Avro per input file."""
    events = _browse(spark, tables_dir).select("customer_id", "contact_id", "value", "event_date", "url", "source_file")
    safe = written(anonymity.without_telling_parameters(events), "browse-safe-urls-rows")
    return _export(spark, safe, lambda df, c: recipes.browse_trimmed(df, "murmur3", c), "browse-safe-urls", "avro")


def purchases_with_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of the Murmur3 order export, each with the product title in force when it was bought."""
    return catalogue.with_titles(recipes.orders_items(_orders(spark, tables_dir), "murmur3"), _products(spark, tables_dir))
