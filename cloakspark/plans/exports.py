"""Export jobs: per-file exports of one dataset kind, and routed exports of a whole incoming directory.

A directory export works in three steps:

1. **Route.** The direct children of the root that contain every marker become the manifest. Each entry gets
   a kind, an action and an output name from path expressions alone. If any entry is an ``error``, nothing
   is written and every ``exported`` entry is reported ``blocked``, unless such entries may be set aside. This check
   and the one for existing outputs run before any write.
2. **Write.** The entry a row belongs to is the root plus the first path segment below it, so a folder entry (a
   Parquet dataset directory) collects the rows of the files inside it by an equi-join with the manifest. The rows
   of files with equal columns are one scan-to-write job into a staging folder, split by output name. Then each
   dataset moves to ``<out_dir>/<output_name>`` in one rename, so it is there whole or not at all, and files
   exported by separate calls can share an output folder.
3. **Report.** ``rows_written`` counts the rows, or the line items, of each dataset's input.

An existing output is an error. With ``resume=True`` existing outputs are kept and only the others are written, so a
rerun after a stop writes what is missing. Nothing is overwritten, and a run deletes only its own staging folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cloakspark.operators.shape import column
from cloakspark.operators.surrogate import surrogate_lookup
from cloakspark.plans import recipes
from cloakspark.session import written
from cloakspark.sources.listing import direct_children
from cloakspark.sources.paths import OutputFolder, is_directory, qualify
from cloakspark.sources.readers import read_tagged
from cloakspark.sources.writers import OUTPUT_NAME, output_name, write_per_source

# Trimmed export routing: (kind, path marker, case-sensitive suffix). The marker is tested on the whole path.
TRIMMED_ROUTES = (
    ("products", "product_snapshots", ".csv"),
    ("orders", "product_reconciled-orders", ".parquet"),
    ("browse", "browse-data_processed", ".avro"),
)
# Full-width export routing: the suffix alone decides the kind.
FULL_ROUTES = ((".csv", "products"), (".parquet", "orders"), (".avro", "browse"))
KIND_FORMAT = {"products": "csv", "orders": "parquet", "browse": "avro"}

MANIFEST_SCHEMA = "path string, kind string, action string, output_name string, rows_written bigint"

Recipe = Callable[[DataFrame, Sequence[str]], DataFrame]


class Export(NamedTuple):
    """How a kind is exported: its recipe, whether CSV gets a header, and if rows are its line items."""

    recipe: Recipe
    header: bool = False
    per_item: bool = False


def trimmed_recipes(method: str = "murmur3") -> dict[str, Export]:
    """Export of each kind for the trimmed export with the given token method."""
    return {
        "products": Export(recipes.products_trimmed),
        "orders": Export(lambda df, carry: recipes.orders_items(df, method, carry), per_item=True),
        "browse": Export(lambda df, carry: recipes.browse_trimmed(df, method, carry)),
    }


def full_recipes() -> dict[str, Export]:
    """Export of each kind for the full-width export."""
    return {
        "products": Export(recipes.products_passthrough, header=True),
        "orders": Export(recipes.orders_full),
        "browse": Export(recipes.browse_full),
    }


def surrogate_recipes(contacts: DataFrame, sessions: DataFrame) -> dict[str, Export]:
    """Trimmed recipes with surrogates from stored mappings in place of hashes.

    ``contacts`` and ``sessions`` are ``(key, token)`` mappings (see :mod:`cloakspark.operators.surrogate`);
    every dataset that shares ``contacts`` joins on one collision-free contact key. Orders are translated
    before the items are exploded, so the lookup runs once per order. Rows are trimmed before the lookups, which
    shuffle them. Products are trimmed as usual.
    """

    def orders(df: DataFrame, carry: Sequence[str]) -> DataFrame:
        first = df.select("contact_id", "event_date", F.col("line_items").getField("sku").alias("_skus"), *carry)
        mapped = surrogate_lookup(first, "contact_id", contacts)
        return mapped.select("contact_id", "event_date", F.explode("_skus").alias("product_id"), *carry)

    def browse(df: DataFrame, carry: Sequence[str]) -> DataFrame:
        trimmed = df.select(
            "customer_id", "contact_id", F.col("value").alias("product_id"), "event_date", "url", *carry
        )
        return surrogate_lookup(surrogate_lookup(trimmed, "contact_id", contacts), "customer_id", sessions)

    return {
        "products": Export(recipes.products_trimmed),
        "orders": Export(orders, per_item=True),
        "browse": Export(browse),
    }


def _ends_with_any(path: Column, suffixes: Sequence[str]) -> Column:
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | path.endswith(F.lit(s))
    return cond


def route_trimmed(entries: DataFrame) -> DataFrame:
    """Manifest of a trimmed export: kind by marker and suffix; ``error`` for a known suffix without its marker;
    ``skipped`` for any other suffix (``.CSV``, ``.csv.gz``, ``.txt``)."""
    path = F.col("path")
    kind = F.lit(None).cast("string")
    for name, marker, suffix in reversed(TRIMMED_ROUTES):
        kind = F.when(path.contains(F.lit(marker)) & path.endswith(F.lit(suffix)), F.lit(name)).otherwise(kind)
    known = _ends_with_any(path, [s for _, _, s in TRIMMED_ROUTES])
    return entries.select(path, kind.alias("kind")).select(
        "path",
        "kind",
        F.when(F.col("kind").isNotNull(), "exported").when(known, "error").otherwise("skipped").alias("action"),
        F.when(F.col("kind").isNotNull(), output_name(path)).alias("output_name"),
    )


def route_full(entries: DataFrame) -> DataFrame:
    """Manifest of a full-width export: kind by suffix alone; every other entry is an ``error``."""
    path = F.col("path")
    kind = F.lit(None).cast("string")
    for suffix, name in reversed(FULL_ROUTES):
        kind = F.when(path.endswith(F.lit(suffix)), F.lit(name)).otherwise(kind)
    return entries.select(path, kind.alias("kind")).select(
        "path",
        "kind",
        F.when(F.col("kind").isNotNull(), "exported").otherwise("error").alias("action"),
        F.when(F.col("kind").isNotNull(), output_name(path)).alias("output_name"),
    )


def entry_of(source: Column, root: str) -> Column:
    """The direct child of ``root`` that a file path lies in (the path itself for a direct child)."""
    prefix = root.rstrip("/") + "/"
    rest = F.substring(source, len(prefix) + 1, 1 << 30)
    return F.when(source.startswith(F.lit(prefix)), F.concat(F.lit(prefix), F.split(rest, "/").getItem(0)))


def export_routed(
    spark: SparkSession,
    manifest: DataFrame,
    datasets: Mapping[str, DataFrame | Sequence[DataFrame]],
    out_dir: str,
    root: str,
    kind_exports: Mapping[str, Export],
    source_col: str = "source_file",
    resume: bool = False,
    cluster: bool = False,
    skip_errors: bool = False,
) -> DataFrame:
    """Write every exported entry of ``manifest`` as its kind says and return the final manifest.

    ``datasets`` maps a kind to its rows, each tagged with ``source_col``: one frame, or one per distinct schema.
    Kinds without exported entries are not read. Set ``cluster`` when the rows of one file may be spread anywhere in
    a dataset (see ``write_per_source``). With ``skip_errors`` unroutable entries are only reported. The column
    ``resume`` tells whether an exported dataset was ``kept`` or ``written``.
    """
    manifest = written(manifest, "manifest")  # one row per dataset, used many times below
    out = out_dir.rstrip("/")
    counts = {(r["kind"], r["action"]): r["count"] for r in manifest.groupBy("kind", "action").count().collect()}
    exported = F.col("action") == "exported"
    if not skip_errors and any(action == "error" for _, action in counts):
        action = F.when(exported, "blocked").otherwise(F.col("action")).alias("action")
        nothing = [F.lit(None).cast("bigint").alias("rows_written"), F.lit(None).cast("string").alias("resume")]
        return manifest.select("path", "kind", action, "output_name", *nothing)

    folder = OutputFolder(spark, out)
    there = spark.createDataFrame([(name,) for name in folder.names()], "there string")
    found = manifest.filter(exported).join(there, F.col(OUTPUT_NAME) == F.col("there"), "left")
    state = F.when(F.col("there").isNull(), "written").otherwise("kept").alias("resume")
    found = written(found.select("path", "kind", OUTPUT_NAME, state).distinct(), "manifest")
    if not resume and (taken := found.filter("resume = 'kept'").first()):
        raise FileExistsError(f"output {out}/{taken[OUTPUT_NAME]} already exists")

    run = uuid.uuid4().hex[:12]
    writes, sizes = [], []
    for kind in sorted(kind for kind, action in counts if action == "exported"):
        if kind not in datasets:
            raise ValueError(f"no rows given for exported kind {kind!r}")
        export, frames = kind_exports[kind], datasets[kind]
        entries = found.filter(F.col("kind") == kind).select(F.col("path").alias("_entry"), OUTPUT_NAME, "resume")
        for rows in [frames] if isinstance(frames, DataFrame) else frames:
            tagged = rows.join(entries, entry_of(F.col(source_col), root) == F.col("_entry")).drop("_entry", source_col)
            items = F.greatest(F.size("line_items.sku"), F.lit(0)) if export.per_item else F.lit(1)
            sizes.append(tagged.groupBy(OUTPUT_NAME).agg(F.sum(items).cast("bigint").alias("_rows")))
            new = tagged.filter("resume <> 'kept'").drop("resume")
            writes.append((export.recipe(new, [OUTPUT_NAME]), KIND_FORMAT[kind], export.header))
    staging, prefix = f"_staging-{run}", f"{OUTPUT_NAME}="
    for i, (shaped, fmt, header) in enumerate(writes):
        write_per_source(shaped, f"{out}/{staging}/{i}", fmt, header=header, cluster=cluster)
        for name in folder.names(f"{staging}/{i}"):
            if name.startswith(prefix):
                folder.publish(unquote(name.removeprefix(prefix)), f"{staging}/{i}/{name}")
    # Datasets whose export has no rows become empty folders, so that a later run knows them.
    done = folder.names()
    for row in found.select(OUTPUT_NAME).toLocalIterator():
        if row[0] not in done:
            folder.publish_empty(row[0])
    folder.remove_staging(staging)

    rows_written = reduce(DataFrame.unionByName, sizes) if sizes else spark.createDataFrame([], "output_name string, _rows long")
    final = manifest.join(found.select("path", "resume"), "path", "left").join(rows_written, OUTPUT_NAME, "left")
    count = F.when(exported, F.coalesce("_rows", F.lit(0))).cast("bigint").alias("rows_written")
    return final.select("path", "kind", "action", "output_name", count, "resume")


def export_directory_trimmed(
    spark: SparkSession,
    listing: DataFrame,
    datasets: Mapping[str, DataFrame],
    out_dir: str,
    root: str,
    markers: Sequence[str] | None = None,
    method: str = "murmur3",
    resume: bool = False,
    cluster: bool = False,
) -> DataFrame:
    """Trimmed, tokenized export of the selected direct children of ``root``; returns the manifest.

    CSV outputs have no header, Parquet and Avro keep their formats. ``method`` is the token method of the
    orders and browse recipes.
    """
    manifest = route_trimmed(direct_children(listing, root, markers))
    return export_routed(
        spark, manifest, datasets, out_dir, root, trimmed_recipes(method), resume=resume, cluster=cluster
    ).drop("resume")


def export_directory_full(
    spark: SparkSession,
    listing: DataFrame,
    datasets: Mapping[str, DataFrame],
    out_dir: str,
    root: str,
    markers: Sequence[str] | None = None,
    resume: bool = False,
    cluster: bool = False,
) -> DataFrame:
    """Full-width export routed by suffix alone: CSV copied with header, Parquet and Avro with poly31 tokens."""
    manifest = route_full(direct_children(listing, root, markers))
    return export_routed(
        spark, manifest, datasets, out_dir, root, full_recipes(), resume=resume, cluster=cluster
    ).drop("resume")


def export_directory_surrogate(
    spark: SparkSession,
    listing: DataFrame,
    datasets: Mapping[str, DataFrame],
    out_dir: str,
    root: str,
    contacts: DataFrame,
    sessions: DataFrame,
    markers: Sequence[str] | None = None,
    resume: bool = False,
    cluster: bool = False,
) -> DataFrame:
    """The trimmed directory export, routed and checked the same way, with surrogate tokens from stored
    mappings instead of hashes; returns the manifest."""
    manifest = route_trimmed(direct_children(listing, root, markers))
    return export_routed(
        spark, manifest, datasets, out_dir, root, surrogate_recipes(contacts, sessions), resume=resume,
        cluster=cluster,
    ).drop("resume")


def export_directory_resume(
    spark: SparkSession,
    listing: DataFrame,
    datasets: Mapping[str, DataFrame],
    out_dir: str,
    root: str,
    markers: Sequence[str] | None = None,
    method: str = "murmur3",
    cluster: bool = False,
) -> DataFrame:
    """Rerun a trimmed directory export into ``out_dir`` after a stop; returns the manifest plus ``resume``.

    ``resume`` is ``kept`` for a dataset that was there, and ``written`` for one without output so far, such as a file
    that arrived since. It is NULL for other entries.
    Unroutable entries are reported as ``error`` and don't hold up the rest.
    """
    manifest = route_trimmed(direct_children(listing, root, markers))
    return export_routed(
        spark, manifest, datasets, out_dir, root, trimmed_recipes(method), resume=True, cluster=cluster,
        skip_errors=True,
    )


def read_manifest_datasets(spark: SparkSession, manifest: DataFrame) -> dict[str, list[DataFrame]]:
    """Rows of every exported entry of a manifest, read from the files themselves: per kind, one frame for each
    distinct schema, with ``source_file`` holding the file each row came from. Only paths reach the driver."""
    by_kind: dict[str, list[str]] = {}
    for row in manifest.filter(F.col("action") == "exported").select("kind", "path").toLocalIterator():
        by_kind.setdefault(row["kind"], []).append(row["path"])
    return {kind: read_tagged(spark, paths, KIND_FORMAT[kind]) for kind, paths in by_kind.items()}


def read_exported(
    spark: SparkSession, manifest: DataFrame, out_dir: str, kind: str, schema: StructType | str | None = None
) -> list[DataFrame]:
    """Rows of the written datasets of a kind, with the entry each was made from in ``source_file``: one frame per
    distinct schema, or one if ``schema`` is given (see :func:`cloakspark.sources.readers.read_tagged`)."""
    out = qualify(spark, out_dir.rstrip("/"))
    made = manifest.filter((F.col("action") == "exported") & (F.col("kind") == kind))
    # Stored, its size is known when the join is planned, so that the rows needn't be shuffled to meet a few names.
    made = written(
        made.select(F.concat(F.lit(f"{out}/"), OUTPUT_NAME).alias("_folder"), F.col("path").alias("_path")), "exported"
    )
    folders = [row[0] for row in made.select("_folder").toLocalIterator()]
    found = []
    for rows in read_tagged(spark, folders, KIND_FORMAT[kind], schema) if folders else []:
        columns = [column(c) for c in rows.columns if c != "source_file"]
        joined = rows.join(made, entry_of(F.col("source_file"), out) == F.col("_folder"))
        found.append(joined.select(*columns, F.col("_path").alias("source_file")))
    return found


def export_per_source(
    rows: DataFrame,
    recipe: Recipe,
    out_dir: str,
    fmt: str,
    header: bool = False,
    source_col: str = "source_file",
    mode: str = "errorifexists",
    cluster: bool = False,
) -> None:
    """Apply ``recipe`` and write one output folder per input file, in one job (see ``write_per_source`` for
    ``cluster``)."""
    shaped = recipe(rows.withColumn(OUTPUT_NAME, output_name(F.col(source_col))).drop(source_col), [OUTPUT_NAME])
    write_per_source(shaped, out_dir, fmt, mode=mode, header=header, cluster=cluster)


def _single_entry(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    """A one-entry listing of ``path`` (a file or a dataset folder) and the folder holding it."""
    qualified = qualify(spark, path.rstrip("/"))
    entry = spark.createDataFrame([(qualified, is_directory(spark, qualified))], "path string, is_dir boolean")
    return entry, qualified.rsplit("/", 1)[0]


def export_file_trimmed(
    spark: SparkSession, path: str, out_dir: str, method: str = "murmur3", resume: bool = False
) -> DataFrame:
    """Trimmed export of one dataset, routed by its marker and suffix like a directory entry; returns its
    one-row manifest. An unroutable known suffix writes nothing and reports ``error``."""
    entry, parent = _single_entry(spark, path)
    manifest = route_trimmed(entry)
    datasets = read_manifest_datasets(spark, manifest)
    return export_routed(spark, manifest, datasets, out_dir, parent, trimmed_recipes(method), resume=resume).drop("resume")


def export_file_full(spark: SparkSession, path: str, out_dir: str, resume: bool = False) -> DataFrame:
    """Full-width export of one dataset, routed by its suffix alone; returns its one-row manifest."""
    entry, parent = _single_entry(spark, path)
    manifest = route_full(entry)
    datasets = read_manifest_datasets(spark, manifest)
    return export_routed(spark, manifest, datasets, out_dir, parent, full_recipes(), resume=resume).drop("resume")
