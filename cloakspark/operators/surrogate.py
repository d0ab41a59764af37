"""Random, collision-free surrogate identifiers.

A surrogate mapping gives each of the n distinct keys of a column a different token from ``'0'`` to
``str(n - 1)``. The order is drawn from a secret seed: every key is ranked by ``sha2(seed + ':' + key)``.
A single global ranking would send every key to one task, so the ranking is split:

1. Keys go to one of ``buckets`` buckets by a prefix of their digest (uniform, whatever the key skew).
2. Within each bucket, keys are ranked by ``(digest, key)`` with ``row_number``.
3. A table with one row per bucket holds the number of keys in earlier buckets. It has at most ``buckets``
   rows, so it is the only part ranked in one partition, and it is broadcast.
4. token = offset of the bucket + rank within it - 1.

The result equals a global ranking by ``(bucket, digest, key)``. Everything is deterministic given the seed,
so a retried task recomputes the same tokens. Tokens change when the key set changes, so tables that must
join on surrogates share one stored mapping. The seed and the mapping are secrets; the seed is visible in
query plans, so plans of these jobs should not be published.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloakspark.operators.shape import column
from cloakspark.session import written

DEFAULT_BUCKETS = 4096
# NULL keys never match; they are spread over this many values so they do not all land in one task.
NULL_SPREAD = 4096
SPREAD_COLUMNS = 8
FEW_KEYS = 10_000


def new_seed() -> str:
    """A fresh random seed; pass the same seed again to rebuild the same mapping."""
    return secrets.token_hex(16)


def distinct_identifiers(df: DataFrame, col: str, count_rows: bool = False) -> DataFrame:
    """Distinct non-null values of ``col`` as text in ``key``, compared exactly (no case or space folding).

    With ``count_rows`` the result also has ``n_rows``, the number of input rows with that value. Partial
    aggregation folds repeats before the shuffle, so a key holding a third of the rows costs one row per
    map task.
    """
    key = F.col(col).cast("string").alias("key")
    keys = df.select(key).filter(F.col("key").isNotNull())
    if count_rows:
        return keys.groupBy("key").agg(F.count(F.lit(1)).alias("n_rows"))
    return keys.distinct()


def surrogate_mapping(keys: DataFrame, seed: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Mapping ``(key string, token string)`` over the distinct ``key`` values of ``keys``."""
    # An inner join with the offsets would have Spark test every row's digest for NULL before the keys are made distinct,
    # and on one side only, so that the keys would also be read and shuffled twice. Hence the filter and the left join.
    keys = keys.filter(F.col("key").isNotNull())
    digest = F.sha2(F.concat(F.lit(seed + ":"), F.col("key")), 256)
    hashed = keys.select(
        "key",
        digest.alias("digest"),
        (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int").alias("bucket"),
    )
    ranked = hashed.withColumn(
        "rank", F.row_number().over(Window.partitionBy("bucket").orderBy("digest", "key"))
    )
    counts = hashed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select(
        "bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("offset")
    )
    return ranked.join(F.broadcast(offsets), "bucket", "left").select(
        "key", (F.col("offset") + F.col("rank") - 1).cast("string").alias("token")
    )


def extend_mapping(mapping: DataFrame, keys: DataFrame, seed: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """A stored mapping plus tokens for the ``keys`` it lacks, with ``added`` marking the new rows.

    Issued tokens never change, so tables exported with the stored mapping keep joining tables exported with
    the extended one. With n keys already issued, the new keys get ``n .. n + k - 1`` in an order drawn from
    the seed and n, by the same bucketed ranking as :func:`surrogate_mapping`. The stored keys leave the
    shuffle through an anti-join; only their count reaches the driver.
    """
    issued = mapping.select("key", "token")
    n = issued.count()
    seen = keys.select("key").filter(F.col("key").isNotNull()).distinct()
    fresh = seen.join(issued.select("key"), "key", "left_anti")
    added = surrogate_mapping(fresh, f"{seed}:after:{n}", buckets).select(
        "key", (F.col("token").cast("bigint") + F.lit(n)).cast("string").alias("token")
    )
    return issued.withColumn("added", F.lit(False)).unionByName(added.withColumn("added", F.lit(True)))


def surrogate_lookup(df: DataFrame, col: str, mapping: DataFrame, out_col: str | None = None) -> DataFrame:
    """Translate ``col`` through ``mapping`` (``key``, ``token``), keeping every row.

    The key is the text form of ``col``. NULL stays NULL. A non-null key missing from the mapping is an error,
    never a silent NULL. Without ``out_col`` the column is replaced in place; otherwise the token is appended
    as ``out_col``. Give a stored mapping, as its keys are counted first. Spark may broadcast one of few keys. For others the
    join shuffles, adaptive execution splits hot keys, and rows without a key are spread. Tasks then hold their share of
    the mapping in memory, and needn't sort the rows, which are far wider.
    """
    key = F.col(col).cast("string")
    m = mapping.select(F.col("key").alias("_map_key"), F.col("token").alias("_map_token"))
    if mapping.limit(FEW_KEYS + 1).count() > FEW_KEYS:
        m = m.hint("shuffle_hash")
    plain = [column(c) for c, kind in df.dtypes if "<" not in kind and kind != "variant"]
    spot = F.pmod(F.hash(*plain[:SPREAD_COLUMNS], key), F.lit(NULL_SPREAD)).cast("string")
    spread = F.when(key.isNull(), F.concat(F.lit("\u0000"), spot)).otherwise(key)
    # With the flag, a column that is replaced needn't be shuffled beside its key.
    keyed = df.withColumns({"_join_key": spread, "_no_key": key.isNull()})
    joined = keyed.join(m, F.col("_join_key") == F.col("_map_key"), "left")
    token: Column = (
        F.when(F.col("_no_key"), F.lit(None).cast("string"))
        .when(F.col("_map_token").isNull(), F.raise_error(F.lit(f"surrogate mapping has no token for a {col} value")))
        .otherwise(F.col("_map_token"))
    )
    if out_col is None:
        return joined.select(*[token.alias(c) if c == col else F.col(c) for c in df.columns])
    return joined.select(*[F.col(c) for c in df.columns], token.alias(out_col))


def surrogate_column(
    df: DataFrame, col: str, seed: str | None = None, out_col: str | None = None, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Append ``<col>_anon``: the surrogate of ``col`` over this table's own distinct keys.

    The original column is kept. The mapping is written out, so Spark knows its size when it plans the lookup.
    """
    mapping = written(surrogate_mapping(distinct_identifiers(df, col), seed or new_seed(), buckets), "surrogates")
    return surrogate_lookup(df, col, mapping, out_col=out_col or f"{col}_anon")
