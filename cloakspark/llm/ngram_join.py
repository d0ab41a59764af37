"""Groups of near-copies: documents whose sets of word shingles overlap by a given share (Jaccard similarity).

The join never compares all pairs. It works on sketches:

1. The shingle space is cut into slices, and the 64-bit hashes of a document's shingles that fall in a slice are
   XORed into one word. A shingle that only one of two documents has changes one word at most, so the number of
   words that differ (their Hamming distance) is a lower bound of the symmetric difference of the two sets.
2. Two sets that are similar enough differ in few shingles, so by the pigeonhole principle some slices hold none
   of the differences and their words are equal. Slices are sized per band of set sizes to hold three to five
   shingles, and 80 of them are joined on. A pair exactly at the threshold finds no equal word with a probability
   below 10^-6, more similar pairs far less often; a slice with fewer than three shingles is no key, which keeps
   documents that merely share a common line apart. Sets of a few shingles are joined on each shingle.
3. Within the documents sharing a word, the one that shares most words with others is the pivot. Every document is
   compared exactly with its pivots. Only documents that fail that test are then compared with the pivot's other
   documents, in blocks, so a group of a million copies costs about a million comparisons.

Documents with equal shingle sets are one node from the start, so exact copies are never expanded into pairs.

Totals per word, pivot or group are written out before they are joined back, so that adaptive execution can split the
rows of a hot one over several tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cloakspark.llm.stored import filter_bits, maybe_wanted, spot_of, stored, wanted_ids
from cloakspark.llm.textarrays import SMALL_SLICE, mix, slices, split_words, windows
from cloakspark.operators.identity import connected_components

WORDS = 80  # sketch words joined on, per band
PER_SLICE = 5.3  # shingles per slice for the largest sets of a band
LEAST_IN_SLICE = 3  # fewer shingles make no key
SMALL = 12  # sets up to this size are joined on their shingles
BLOCK_BYTES = 4 << 20  # shingles of a block of documents that are compared with each other
BLOCK_ROWS = 2048


def _bands(percent: int) -> np.ndarray:
    """Lower ends of the size bands: sets similar enough lie in the same band or in neighbouring ones."""
    ratio = 100 / percent * 1.001
    return ratio ** np.arange(0, int(np.log(1 << 40) / np.log(ratio)) + 2)


def sketch_keys(shingles: np.ndarray, band: int, highest: float) -> np.ndarray:
    """The join keys of one set for one band: its sketch words, each bound to its slice and band."""
    n_slices = max(2, round(highest / PER_SLICE))
    if n_slices >= WORDS:  # the first slices are enough
        scrambled = mix(shingles)
        slot = ((scrambled >> np.uint64(32)) * np.uint64(n_slices)) >> np.uint64(32)
        kept = slot < WORDS
        values, slot = scrambled[kept], slot[kept]
    else:  # cut the space several times, each time differently
        seeds = mix(np.arange(1, -(-WORDS // n_slices) + 1, dtype=np.uint64))[:, None]
        values = mix(shingles[None, :] ^ seeds)
        slot = ((values >> np.uint64(32)) * np.uint64(n_slices)) >> np.uint64(32)
        slot = (slot + np.arange(len(seeds), dtype=np.uint64)[:, None] * np.uint64(n_slices)).ravel()
        values = values.ravel()
    if not len(slot):
        return values
    order = np.argsort(slot.astype(np.uint16), kind="stable")
    slot, values = slot[order], values[order]
    starts = np.flatnonzero(np.concatenate(([True], slot[1:] != slot[:-1])))
    words = np.bitwise_xor.reduceat(values, starts)
    full = np.diff(np.append(starts, len(slot))) >= LEAST_IN_SLICE
    return mix(words[full] ^ mix(slot[starts[full]] + np.uint64((band + 1) << 16)))


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, one without words has none."""
    words = split_words(texts, lower=True)
    grams = windows(words.hashes, size)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            found = np.sort(grams[a : b - size + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif b > a:
            yield windows(words.hashes[a:b], b - a) ^ np.uint64(b - a)
        else:
            yield np.zeros(0, np.uint64)


def _node(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _describe(size: int, percent: int) -> Callable:
    lows = _bands(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in slices(batch, "text", SMALL_SLICE):
                counts, nodes, keys = [], [], []
                for shingles in _sets(part["text"], size):
                    node, n = _node(shingles), len(shingles)
                    found = []
                    if n and node not in seen:  # copies within a task need their keys once
                        seen.add(node)
                        if n <= SMALL * 100 / percent:
                            found.append(mix(shingles))
                        if n > SMALL:
                            own = int(np.searchsorted(lows, n, "right")) - 1
                            found += [sketch_keys(shingles, b, lows[b + 1]) for b in (own, own + 1)]
                    counts.append(n)
                    nodes.append(node)
                    keys.append(np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64))
                if len(seen) > 1 << 20:
                    seen.clear()
                ends = np.concatenate(([0], np.cumsum([len(k) for k in keys]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()), pa.ListArray.from_arrays(ends, np.concatenate(keys))],
                    ["id", "n", "node", "keys"],
                )

    return run


def _packed_sets(size: int, wanted: np.ndarray) -> Callable:
    """Shingle sets, as bytes, of the documents whose id may be wanted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(maybe_wanted(batch, wanted), "text", SMALL_SLICE):
                sets = list(_sets(part["text"], size))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_node(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["node", "shingles"],
                )

    return run


def _similar(common: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (a + b - common)


def _compare_pairs(percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["shingles"], batch["pivot_shingles"]):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (a, b))
                both = np.sort(np.concatenate((x, y)))
                keep.append(bool(_similar(np.count_nonzero(both[1:] == both[:-1]), len(x), len(y), percent)))
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))

    return run


def _common_counts(rows: list[np.ndarray], columns: list[np.ndarray]) -> np.ndarray:
    """How many shingles each row set shares with each column set, by products of 0/1 matrices."""
    left, right = np.concatenate(rows), np.concatenate(columns)
    shared = np.intersect1d(left, right)
    of_row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    of_column = np.repeat(np.arange(len(columns)), [len(c) for c in columns])
    total = np.zeros((len(rows), len(columns)), np.float32)
    step = max(64, (1 << 23) // (len(rows) + len(columns)))
    for at in range(0, len(shared), step):
        some = shared[at : at + step]
        sides = []
        for values, owner, n in ((left, of_row, len(rows)), (right, of_column, len(columns))):
            spot = np.minimum(np.searchsorted(some, values), len(some) - 1)
            hit = some[spot] == values
            side = np.zeros((n, len(some)), np.float32)
            side[owner[hit], spot[hit]] = 1
            sides.append(side)
        total += sides[0] @ sides[1].T
    return total.astype(np.int64)


def _compare_block(percent: int) -> Callable:
    """Links between the two sides of a block; of several links between groups already joined, only the first."""

    def run(table: pa.Table) -> pa.Table:
        node = table["node"].to_numpy()
        sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in table["shingles"]]
        odd = table["odd"].to_numpy(zero_copy_only=False)
        rows, columns = np.flatnonzero(odd), np.flatnonzero(~odd)
        u, v = [], []
        if len(rows) and len(columns):
            size = np.array([len(s) for s in sets])
            common = _common_counts([sets[i] for i in rows], [sets[i] for i in columns])
            root = {int(n): int(n) for n in node}

            def top(x: int) -> int:
                while root[x] != x:
                    root[x] = x = root[root[x]]
                return x

            for i, j in np.argwhere(_similar(common, size[rows][:, None], size[columns][None, :], percent)):
                a, b = top(int(node[rows[i]])), top(int(node[columns[j]]))
                if a != b:
                    root[max(a, b)] = min(a, b)
                    u.append(a)
                    v.append(b)
        return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})

    return run


def _own_block(n_blocks: str) -> Column:
    """The one block, of as many as a column says, that a node belongs to."""
    return F.pmod(F.xxhash64("node"), F.col(n_blocks)).cast("int")


def _every_block(n_blocks: str) -> Column:
    """One row per block."""
    return F.explode(F.sequence(F.lit(0), F.col(n_blocks) - 1))


def _list_wanted(wanted: np.ndarray) -> Callable:
    """One row per key of a document that is taken in the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["keys"].flatten()
            spot = keys.to_numpy() & (len(wanted) * 64 - 1)
            kept = pa.array(np.flatnonzero(wanted[spot >> 6] >> (spot & 63) & 1))
            node = batch["node"].take(pc.list_parent_indices(batch["keys"]).take(kept))
            yield pa.RecordBatch.from_arrays([node, keys.take(kept)], ["node", "key"])

    return run


def keys_in_common(nodes: DataFrame, sharing: DataFrame) -> DataFrame:
    """The keys of ``nodes`` that may be in ``sharing``, one row each.

    Most keys belong to one document only. They are left out before the join, so that it needn't shuffle them.
    """
    bits = filter_bits(sharing.count())
    wanted = wanted_ids(sharing.select(F.col("key").bitwiseAND(F.lit(bits - 1)).alias("spot")), bits)
    return nodes.select("node", "keys").mapInArrow(_list_wanted(wanted), "node bigint, key bigint")


def _links(spark: SparkSession, docs: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """Enough links ``(u, v)`` between similar nodes to connect every group of them."""
    keys = nodes.select("node", F.explode("keys").alias("key"))
    sharing = keys.groupBy("key").agg(F.count("*").alias("sharing"), F.min("node").alias("a"), F.max("node").alias("b"))
    sharing = stored(spark, sharing.filter("a <> b").select("key", "sharing"), "word-counts")
    shared = stored(spark, keys_in_common(nodes, sharing).join(sharing, "key").distinct(), "shared-words")
    central = shared.groupBy("node").agg(F.sum("sharing").alias("weight"))
    pivots = shared.join(central, "node").groupBy("key").agg(F.max(F.struct("weight", "node"))["node"].alias("pivot"))
    near = shared.join(stored(spark, pivots, "pivots"), "key").filter("node <> pivot").select("pivot", "node").distinct()
    near = stored(spark, near, "near-pivots")

    compared = near.select("node").union(near.select("pivot")).distinct()
    picked = nodes.groupBy("node").agg(F.min("id").alias("id")).join(compared, "node").select(spot_of("id"))
    sets = docs.select("text", spot_of("id")).mapInArrow(
        _packed_sets(size, wanted_ids(picked)), "node bigint, shingles binary"
    )
    sets = stored(spark, sets.join(compared, "node", "left_semi").dropDuplicates(["node"]), "shingle-sets")

    pairs = near.join(sets, "node").join(sets.toDF("pivot", "pivot_shingles"), "pivot")
    pairs = pairs.select(F.col("node").alias("u"), F.col("pivot").alias("v"), "shingles", "pivot_shingles")
    direct = stored(spark, pairs.mapInArrow(_compare_pairs(percent), "u bigint, v bigint"), "pivot-links")

    # Documents outside their pivot's group so far may still be similar to another document of that pivot.
    groups = stored(spark, connected_components(direct).select("node", "root"), "pivot-groups")
    members = near.union(near.select("pivot", F.col("pivot").alias("node")).distinct())
    root = F.coalesce("root", "node").alias("root")
    members = members.join(groups, "node", "left").select("pivot", "node", root)
    pivot_root = groups.select(F.col("node").alias("pivot"), F.col("root").alias("pivot_root"))
    members = members.join(pivot_root, "pivot", "left")
    members = members.withColumn("odd", F.col("root") != F.coalesce("pivot_root", "pivot"))
    # A block compares all pairs at once, so many short texts need room, too.
    lengths = sets.select("node", F.greatest(F.length("shingles"), F.lit(BLOCK_BYTES // BLOCK_ROWS)).alias("bytes"))
    blocks = members.join(lengths, "node").groupBy("pivot").agg(
        F.count("*").alias("members"),
        F.ceil(F.sum("bytes") / BLOCK_BYTES).cast("int").alias("blocks"),
        F.ceil(F.sum(F.when(F.col("odd"), F.col("bytes")).otherwise(0)) / BLOCK_BYTES).cast("int").alias("odd_blocks"),
    )
    blocks = stored(spark, blocks.filter("members > 2 and odd_blocks > 0"), "blocks")
    open_members = members.join(blocks, "pivot")
    all_rows = open_members.select("pivot", "node", F.lit(False).alias("odd"), _own_block("blocks").alias("b"), _every_block("odd_blocks").alias("o"))
    odd_rows = open_members.filter("odd").select("pivot", "node", "odd", _every_block("blocks").alias("b"), _own_block("odd_blocks").alias("o"))
    blocked = all_rows.unionByName(odd_rows).join(sets, "node")
    rest = blocked.groupBy("pivot", "b", "o").applyInArrow(_compare_block(percent), "u bigint, v bigint")
    return direct.union(stored(spark, rest, "block-links"))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 75
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id of its group.

    A document's set holds the distinct runs of ``size`` words, A-Z lower-cased; a shorter text counts as one run.
    Documents link when their sets have ``percent`` percent of their union in common, and a group holds all that is
    reachable by links. Texts without words, null texts included, have an empty set and link with nothing. Rows
    repeated in the input are repeated in the result. A row without an id gets the group's smallest id, or null if
    no row of its group has one. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType(
        [docs.schema["id"], *(T.StructField(c, T.LongType()) for c in ("n", "node")), T.StructField("keys", T.ArrayType(T.LongType()))]
    )
    nodes = stored(spark, docs.mapInArrow(_describe(size, percent), schema), "sketches")
    groups = connected_components(_links(spark, docs, nodes, size, percent))
    found = nodes.filter("n > 0").groupBy("node").agg(F.min("id").alias("least"))
    found = found.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = stored(spark, found.groupBy("root").agg(F.min("least").alias("component")), "smallest-ids")
    labels = found.join(least, "root").select("node", "component")
    labelled = nodes.select("id", "n", F.when(F.col("n") > 0, F.col("node")).alias("node")).join(labels, "node", "left")
    return labelled.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"),
    )
