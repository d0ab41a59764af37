"""Assigning documents to shards by a hierarchical weighted hash tree.

Shards sit in racks and racks in regions. A document descends the tree by weighted draws: at each node every child
gets a draw, a hash of document and child turned into an exponential random number divided by the child's weight, and
the smallest draw wins. A child's weight is the number of shards below it, so documents spread evenly over shards.
Draws don't depend on other children: when a weight grows, documents move only into that child, and documents whose
path avoids it stay where they are. The tree grows by regions of one shard, so a new shard takes documents from all
others and nothing moves between those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_BUCKETS = 4096  # parts that a shard's documents are numbered in


def shard_tree(shards: int, planned: int = 8, fan_out: int = 2) -> list:
    """Nested lists of shard numbers: regions of racks of shards for the first ``planned`` ones, then a region each."""
    first = list(range(min(shards, planned)))
    racks = [first[i : i + fan_out] for i in range(0, len(first), fan_out)]
    regions = [racks[i : i + fan_out] for i in range(0, len(racks), fan_out)]
    return regions + [[[shard]] for shard in range(planned, shards)]


def _weight(node: list | int) -> int:
    return 1 if isinstance(node, int) else sum(_weight(child) for child in node)


def _least_shard(node: list | int) -> int:
    return node if isinstance(node, int) else _least_shard(node[0])


def descend(key: Column, node: list | int, level: int = 0) -> Column:
    """The shard that a key reaches from a node of the tree."""
    if isinstance(node, int):
        return F.lit(node)
    if len(node) == 1:
        return descend(key, node[0], level + 1)
    draws = []
    for i, child in enumerate(node):
        # A child is known by its level and first shard, which stay the same when the tree grows.
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(_least_shard(child))), 11)
        draw = -F.log((bits + 1) / F.lit(float((1 << 53) + 1))) / F.lit(float(_weight(child)))
        draws.append(F.struct(draw.alias("draw"), F.lit(i).alias("child")))
    winner = F.array_min(F.array(*draws))["child"]
    shard = descend(key, node[-1], level + 1)
    for i, child in enumerate(node[:-1]):
        shard = F.when(winner == i, descend(key, child, level + 1)).otherwise(shard)
    return shard


def assign_shards(
    docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text", planned: int = 8
) -> DataFrame:
    """One row per document: its id, ``size`` (bytes of the text plus one), ``text_crc32``, ``shard``, ``slot`` and
    ``grown_shard``, the shard it would have with one more shard.

    The first ``planned`` shards are laid out as a tree, any more are added one by one. So to add shards to fewer than
    eight, name the number that there were at first as ``planned``.

    The id and these two numbers alone decide; a null id counts as an id of its own. Slots number the documents of
    a shard from 0 without gaps: documents are counted in a fixed number of parts per shard, and each part is
    numbered on its own after the parts before it, so no task sees a whole shard. A null text has no bytes. Repeated
    rows get a slot each. Other columns are ignored.
    """
    planned = min(shards, planned)
    tree, grown = shard_tree(shards, planned), shard_tree(shards + 1, planned)
    key = F.coalesce(F.col("id").cast("string"), F.lit("null"))
    part = F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(SLOT_BUCKETS)).alias("part")
    shard = descend(key, tree).cast("int").alias("shard")
    ids = docs.select(F.col(id_col).alias("id"))
    counts = ids.select(shard, part).groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    ).select("id", "size", "text_crc32", shard, part, descend(key, grown).cast("int").alias("grown_shard"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "text_crc32", "size"))
    # The offsets are at most SLOT_BUCKETS rows per shard.
    numbered = rows.withColumn("place", place).join(F.broadcast(offsets), ["shard", "part"])
    return numbered.select(
        F.col("id").alias(id_col),
        "size",
        "text_crc32",
        "shard",
        (F.col("offset") + F.col("place") - 1).cast("bigint").alias("slot"),
        "grown_shard",
    )
