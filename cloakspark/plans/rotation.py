"""Replacing the tokens of published exports by those of a new secret, from the exports alone.

The distinct tokens of a domain (contacts, or sessions) over all exports that share it are ranked anew with the new
seed, as identifiers are when a surrogate mapping is built. So each old token gets one new token, no two share one, and
raw identifiers are never read. These token tables link old exports to new ones: keep them as secret as the seed.

Rotated datasets go to a folder of their own, each by one rename. After a stop, the rerun uses the stored token tables
and writes only the datasets that are missing there, so none is rotated twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakspark.operators.surrogate import surrogate_lookup, surrogate_mapping
from cloakspark.sources.formats import SPARK_FORMAT
from cloakspark.sources.paths import OutputFolder
from cloakspark.sources.writers import OUTPUT_NAME, write_per_source


class Published(NamedTuple):
    """A folder with one dataset per input file, its format, and the token domain of each token column."""

    folder: str
    fmt: str
    domains: Mapping[str, str]


def read_published(spark: SparkSession, published: Published) -> DataFrame:
    """All rows of a published export, with the dataset each belongs to in ``output_name``."""
    # Unless told otherwise, Spark lists each dataset's folder in a task of its own.
    conf, key = spark.conf, "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = conf.get(key)
    conf.set(key, str(4 * spark.sparkContext.defaultParallelism))
    try:
        return spark.read.format(SPARK_FORMAT[published.fmt]).load(published.folder)
    finally:
        conf.set(key, before)


def token_tables(
    spark: SparkSession,
    exports: Mapping[str, Published],
    tables_dir: str,
    seed: str,
    rows: Mapping[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Per domain the table from old tokens (``key``) to new ones (``token``); a table that is there is used as it is.

    ``rows`` are those of the exports, if they have been read already: each reading lists every dataset's folder."""
    tables = OutputFolder(spark, tables_dir)
    found = {}
    for domain in sorted({d for e in exports.values() for d in e.domains.values()}):
        if domain not in tables.names():
            rows = rows or {name: read_published(spark, e) for name, e in exports.items()}
            columns = [
                rows[name].select(F.col(c).alias("key")) for name, e in exports.items() for c, d in e.domains.items()
                if d == domain
            ]
            keys = reduce(DataFrame.union, columns).filter("key IS NOT NULL").distinct()
            staged = f"_table-{uuid.uuid4().hex[:12]}"
            surrogate_mapping(keys, f"{seed}:{domain}").write.parquet(f"{tables_dir.rstrip('/')}/{staged}")
            tables.publish(domain, staged)
        found[domain] = spark.read.schema("key string, token string").parquet(f"{tables_dir.rstrip('/')}/{domain}")
    return found


def rotate_tokens(
    spark: SparkSession, exports: Mapping[str, Published], out_dir: str, tables_dir: str, seed: str
) -> dict[str, Published]:
    """Write every dataset of ``exports`` with new tokens below ``out_dir``, one folder per export; returns those.

    Columns other than tokens stay as they are, and NULL stays NULL. ``seed`` is the new secret; the same seed over the
    same exports gives the same tokens.
    """
    published = {name: read_published(spark, export) for name, export in exports.items()}
    tables = token_tables(spark, exports, tables_dir, seed, published)
    rotated = {}
    for name, export in exports.items():
        goal = f"{out_dir.rstrip('/')}/{name}"
        folder = OutputFolder(spark, goal)
        prefix = f"{OUTPUT_NAME}="
        done = [(unquote(n.removeprefix(prefix)),) for n in folder.names() if n.startswith(prefix)]
        rows = published[name]
        if done:
            rows = rows.join(spark.createDataFrame(done, f"{OUTPUT_NAME} string"), OUTPUT_NAME, "left_anti")
        for column, domain in export.domains.items():
            rows = surrogate_lookup(rows, column, tables[domain])
        staging = f"_staging-{uuid.uuid4().hex[:12]}"
        write_per_source(rows, f"{goal}/{staging}", export.fmt, cluster=True)
        folder.publish_all(staging, prefix)
        rotated[name] = export._replace(folder=goal)
    return rotated


def old_and_new(spark: SparkSession, rotated: Published, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of a rotated export with each token's former value in ``old_<column>``."""
    rows = read_published(spark, rotated)
    for column, domain in rotated.domains.items():
        back = tables[domain].select(F.col("token").alias("key"), F.col("key").alias("token"))
        rows = surrogate_lookup(rows, column, back, out_col=f"old_{column}")
    return rows
