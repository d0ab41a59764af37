"""The best documents for each of many queries, without scoring every document in full.

The index holds a Bloom signature per document: a row of bits in which every term sets a few. Signatures are stored bit
by bit: a slice is one bit of up to 1,024 documents of similar size. The slices of a term, joined by AND, tell all
documents that may hold it, in one operation. They can name too many documents but never too few. A term found 2, 4 or 8
times is entered again under a name of its own, so that the slices also bound how often a term occurs.

1. Weighted sums of a query's slices give each document a score that its real one cannot exceed.
2. The documents with the highest bounds are scored exactly. The lowest of the best scores is the mark to reach.
3. Every document whose bound reaches the mark of some query is scored exactly; all others are proven to rank lower.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cloakspark.llm.stored import maybe_wanted, spot_of, stored, wanted_ids
from cloakspark.llm.textarrays import Words, mix, slices, split_words, translated

BLOCK_BYTES = 8 << 20  # text of the queries that are sent to the tasks at a time
ROW_DOCS = 1024
ROW_BITS = 1 << 25  # of a signature row, all documents together
WIDEST = 1 << 22  # bits of a signature; a document of a million terms and more fills it, which only loosens its bound
BITS_PER_TERM = 8
PROBES = 4
OFTEN = (1, 2, 4, 8)  # how many times a term must occur to be entered once more
PAIRS = 4096  # query terms summed at a time

_TERM_BYTES = np.arange(256, dtype=np.uint8)
for _first, _last in ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)):
    _TERM_BYTES[_first : _last + 1] = 0x20


def _terms(texts: pa.Array) -> Words:
    """Terms are runs of ASCII letters, digits and non-ASCII characters; case counts outside A-Z only."""
    return split_words(translated(texts, _TERM_BYTES), lower=True)


@dataclass
class Queries:
    """Some queries: their ids, the sorted hashes of all their terms, and which query (``item``) has which ``term``."""

    ids: list
    terms: np.ndarray
    item: np.ndarray
    term: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: pa.Array) -> Queries:
        numbers = {key: i for i, key in enumerate(dict.fromkeys(ids))}
        words = _terms(texts)
        terms, place = np.unique(words.hashes, return_inverse=True)
        owner = np.array([numbers[key] for key in ids], np.int64)[words.texts()]
        pairs = np.unique(owner * max(len(terms), 1) + place)
        return cls(list(numbers), terms, pairs // max(len(terms), 1), pairs % max(len(terms), 1))

    def found(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text, the term and the number of times it occurs there, for all query terms in some texts."""
        at = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
        hit = self.terms[at] == words.hashes
        keys, times = np.unique(words.texts()[hit] * len(self.terms) + at[hit], return_counts=True)
        return keys // len(self.terms), keys % len(self.terms), times


@dataclass
class Weights:
    """What scores depend on besides the document: documents and terms of the corpus, and each query term's weight."""

    docs: int
    words: int
    weight: np.ndarray

    def share(self, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """How much of a term's weight counts, in millionths, if it occurs so many times in a text of so many terms."""
        m = 50 + 50 * length * self.docs // self.words
        return 1_000_000_000 * times // (1000 * times + 20 * m)


def _count(queries: Queries):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(queries.terms) + 1, np.int64)  # the last place counts documents with any term
        total = 0
        for batch in batches:
            for part in slices(batch, "text"):
                words = _terms(part["text"])
                held[:-1] += np.bincount(queries.found(words)[1], minlength=len(queries.terms))
                held[-1] += np.count_nonzero(words.counts)
                total += len(words.hashes)
        term = np.flatnonzero(held)
        words = np.where(term == len(queries.terms), total, 0)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(held[term]), pa.array(words)], ["term", "docs", "words"])

    return run


def _weigh(texts: DataFrame, queries: Queries) -> Weights | None:
    counts = texts.select("text").mapInArrow(_count(queries), "term long, docs long, words long")
    rows = counts.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("words").alias("words")).toArrow().to_pylist()
    held = {row["term"]: row for row in rows}
    corpus = held.pop(len(queries.terms), None)
    if not corpus:
        return None
    n = corpus["docs"]
    found = np.zeros(len(queries.terms), np.int64)
    found[list(held)] = [row["docs"] for row in held.values()]
    weight = [math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in found.tolist()]
    return Weights(n, corpus["words"], np.array(weight, np.int64))


def _places(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
    """The bits that each term sets in a signature, one row a term."""
    h = mix((hashes >> np.uint64(20)) | np.uint64(level << 44))[:, None]
    steps = np.arange(PROBES, dtype=np.uint64)
    return ((h + steps * ((h >> np.uint64(32)) | np.uint64(1))) & np.uint64(width - 1)).astype(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of signatures of equal width; documents wait for others of their size until a row is full."""
    waiting: dict[int, list[tuple]] = {}

    def row(width: int, docs: list[tuple]) -> pa.RecordBatch:
        size = -(-len(docs) // 8) * 8
        bits = np.zeros((width, size), bool)
        for i, (_, _, entries) in enumerate(docs):
            for level, hashes in enumerate(entries):
                bits[_places(hashes << np.uint64(20), level, width).ravel(), i] = True
        ids = pa.array([d[0] for d in docs], id_type)
        columns = [
            pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), ids),
            pa.array([np.array([d[1] for d in docs], np.int64).tobytes()], pa.binary()),
            pa.array([width], pa.int32()),
            pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["ids", "lengths", "width", "bits"])

    id_type = None
    for batch in batches:
        id_type = batch["id"].type
        for part in slices(batch, "text"):
            words = _terms(part["text"])
            # Sorted by text and the first 44 bits of the hash, equal terms lie together. Should two terms be equal in
            # those bits, they count as one that occurs more often, which keeps the bound a bound.
            owner = words.texts().astype(np.uint64)
            keys, times = np.unique(owner << np.uint64(44) | words.hashes >> np.uint64(20), return_counts=True)
            ends = np.searchsorted(keys, np.arange(len(part) + 1, dtype=np.uint64) << np.uint64(44))
            keys &= np.uint64((1 << 44) - 1)
            ids = part["id"].to_pylist()
            for i in np.flatnonzero(words.counts).tolist():
                own, often = keys[ends[i] : ends[i + 1]], times[ends[i] : ends[i + 1]]
                entries = [own, *(own[often >= least] for least in OFTEN[1:])]
                need = BITS_PER_TERM * sum(map(len, entries))
                width = min(WIDEST, max(64, 1 << (need - 1).bit_length()))
                docs = waiting.setdefault(width, [])
                docs.append((ids[i], int(words.counts[i]), entries))
                if len(docs) >= min(ROW_DOCS, ROW_BITS // width):
                    yield row(width, waiting.pop(width))
    for width, docs in waiting.items():
        yield row(width, docs)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The signatures of all documents that have an id and a term, written to the shared folder."""
    texts = _texts(docs, id_col, text_col).filter("id IS NOT NULL")
    ids = T.StructField("ids", T.ArrayType(texts.schema["id"].dataType))
    rest = [T.StructField("lengths", T.BinaryType()), T.StructField("width", T.IntegerType()), T.StructField("bits", T.BinaryType())]
    return stored(docs.sparkSession, texts.select("id", "text").mapInArrow(_signatures, T.StructType([ids, *rest])), "signatures")


def _bounds(row: dict, queries: Queries, weights: Weights) -> Iterator[tuple[slice, np.ndarray]]:
    """The highest score that each document of a signature row can have, for some queries at a time."""
    length = np.frombuffer(row["lengths"], np.int64)
    bits = np.frombuffer(row["bits"], np.uint8).reshape(row["width"], -1)
    most = [np.minimum(next_ - 1, length) for next_ in OFTEN[1:]] + [length]
    shares = np.stack([weights.share(times, length) for times in most])
    gains = np.diff(shares, axis=0, prepend=0)
    maybe = []
    for level in range(len(OFTEN)):
        places = _places(queries.terms, level, row["width"])
        held = bits[places[:, 0]]
        for k in range(1, PROBES):
            held &= bits[places[:, k]]
        maybe.append(held)
    first = np.flatnonzero(np.diff(queries.item, prepend=-1))  # queries without terms have no pairs
    start = 0
    while start < len(first):
        stop = max(start + 1, int(np.searchsorted(first, first[start] + PAIRS, "right")) - 1)
        if first[start] + PAIRS >= len(queries.item):
            stop = len(first)
        end = first[stop] if stop < len(first) else len(queries.item)
        pairs = slice(int(first[start]), int(end))
        total = np.zeros((stop - start, len(length)), np.int64)
        term = queries.term[pairs]
        for held, gain in zip(maybe, gains):
            some = np.unpackbits(held[term], axis=1, count=len(length))
            sums = np.add.reduceat(some * weights.weight[term, None], first[start:stop] - first[start], axis=0)
            total += sums * gain
        yield slice(start, stop), total
        start = stop


def _likely(queries: Queries, weights: Weights, top: int):
    """The documents with the highest bounds for each query, among those of one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(np.unique(queries.item))
        best = np.zeros((count, top), np.int64)
        names = None
        id_type = None
        for batch in batches:
            for row in batch.to_pylist():
                id_type = batch["ids"].type.value_type
                ids = np.array(row["ids"])
                if names is None:
                    names = np.full((count, top), ids[0], ids.dtype if ids.dtype.kind in "iu" else object)
                for at, bound in _bounds(row, queries, weights):
                    scores = np.concatenate((best[at], bound), 1)
                    both = np.concatenate((names[at], np.broadcast_to(ids, bound.shape)), 1)
                    order = np.argpartition(-scores, top - 1, axis=1)[:, :top]
                    best[at] = np.take_along_axis(scores, order, 1)
                    names[at] = np.take_along_axis(both, order, 1)
        if names is not None:
            item, place = np.nonzero(best)
            columns = [pa.array(item), pa.array(names[item, place].tolist(), id_type), pa.array(best[item, place])]
            yield pa.RecordBatch.from_arrays(columns, ["item", "id", "bound"])

    return run


def _open(queries: Queries, weights: Weights, marks: np.ndarray):
    """The documents whose bound reaches the mark of some query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                reached = np.zeros(len(row["ids"]), bool)
                for at, bound in _bounds(row, queries, weights):
                    reached |= (bound >= marks[at, None]).any(0)
                ids = pa.array(row["ids"], batch["ids"].type.value_type)
                yield pa.RecordBatch.from_arrays([ids.filter(pa.array(reached))], ["id"])

    return run


def _score(queries: Queries, weights: Weights, wanted: np.ndarray, top: int, item_type: pa.DataType):
    """The best documents of one task for each query, by their exact scores; only ``wanted`` documents are read."""
    order = np.argsort(queries.term, kind="stable")
    by_term, first = queries.item[order], np.searchsorted(queries.term[order], np.arange(len(queries.terms) + 1))

    def best(item: np.ndarray, score: np.ndarray, ids: pa.Array) -> np.ndarray:
        table = pa.table({"item": item, "score": score, "id": ids})
        ranked = pa.compute.sort_indices(table, [("item", "ascending"), ("score", "descending"), ("id", "ascending")]).to_numpy()
        begins = np.flatnonzero(np.diff(item[ranked], prepend=-1))
        rank = np.arange(len(ranked)) - np.repeat(begins, np.diff(begins, append=len(ranked)))
        return ranked[rank < top]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item, score, ids = np.zeros(0, np.int64), np.zeros(0, np.int64), None
        for batch in batches:
            for part in slices(maybe_wanted(batch, wanted), "text"):
                words = _terms(part["text"])
                text, term, times = queries.found(words)
                gain = weights.weight[term] * weights.share(times, words.counts[text])
                # Every term counts for all queries that have it.
                size = np.diff(first)[term]
                pair = np.repeat(first[term] - np.cumsum(size) + size, size) + np.arange(size.sum())
                keys = np.repeat(text, size) * len(queries.ids) + by_term[pair]
                ranked = np.argsort(keys, kind="stable")
                keys = keys[ranked]
                begins = np.flatnonzero(np.diff(keys, prepend=-1))
                if not len(begins):
                    continue
                sums = np.add.reduceat(np.repeat(gain, size)[ranked], begins)
                keys, sums = keys[begins][sums > 0], sums[sums > 0]
                own = part["id"].take(pa.array(keys // len(queries.ids)))
                item, score = np.append(item, keys % len(queries.ids)), np.append(score, sums)
                ids = own if ids is None else pa.concat_arrays([ids, own])
                kept = best(item, score, ids)
                item, score, ids = item[kept], score[kept], ids.take(pa.array(kept))
        if ids is not None:
            columns = [pa.array(item), pa.array(queries.ids, item_type).take(pa.array(item)), ids, pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, ["item", "item_id", "id", "score"])

    return run


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), spot_of(id_col))


def _first(rows: DataFrame, by: list, top: int) -> DataFrame:
    """The first rows of each item, with their ``rank``. Spark cuts each task's rows to as many before it moves them."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*by))).filter(F.col("rank") <= top)


def _search(texts: DataFrame, index: DataFrame, queries: Queries, item_field: T.StructField, top: int) -> DataFrame | None:
    spark = texts.sparkSession
    weights = _weigh(texts, queries) if len(queries.terms) else None
    if not weights:
        return None
    id_field = T.StructField("id", texts.schema["id"].dataType)
    item_no = T.StructField("item", T.LongType())
    shape = T.StructType([item_no, T.StructField("item_id", item_field.dataType), id_field, T.StructField("score", T.LongType())])
    item_type = pa.string() if isinstance(item_field.dataType, T.StringType) else None
    named = texts.filter("id IS NOT NULL")

    def exact(wanted: DataFrame) -> DataFrame:
        found = named.mapInArrow(_score(queries, weights, wanted_ids(wanted.select(spot_of("id"))), top, item_type), shape)
        best = _first(found, [F.desc("score"), "id"], top)
        return stored(spark, best, "ranked")

    likely = index.mapInArrow(_likely(queries, weights, top), T.StructType([item_no, id_field, T.StructField("bound", T.LongType())]))
    seeds = exact(_first(likely, [F.desc("bound"), "id"], top))
    full = seeds.groupBy("item").agg(F.count("*").alias("n"), F.min("score").alias("least")).filter(F.col("n") == top).toArrow()
    present = np.unique(queries.item)
    marks = np.ones(len(queries.ids), np.int64)
    marks[full["item"].to_numpy()] = full["least"].to_numpy()
    return exact(index.mapInArrow(_open(queries, weights, marks[present]), T.StructType([id_field])))


def search(
    docs: DataFrame,
    queries: DataFrame,
    top: int = 50,
    item_col: str = "item_id",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The ``top`` best documents for every query: its id, ``rank`` from 1, the document's id and its ``score``.

    A document scores for each distinct term that it shares with a query: more for terms that few documents have, for
    terms that it repeats, and if it is short. Documents without a shared term aren't listed. Equal scores are ranked by
    document id. Queries with the same id are one query with the terms of all; a query without an id is one, too. A null
    text has no terms. Documents without an id count in the statistics but can't be listed. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = _texts(docs, id_col, text_col)
    asked = queries.select(F.col(item_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    index = build_index(docs, id_col, text_col)
    item_field = asked.schema["id"]
    result = spark.createDataFrame([], T.StructType([
        T.StructField(item_col, item_field.dataType), T.StructField("rank", T.IntegerType()),
        T.StructField(id_col, texts.schema["id"].dataType), T.StructField("score", T.LongType()),
    ]))
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        found = _search(texts, index, Queries.of(rows["id"].to_pylist(), rows["text"]), item_field, top)
        if found is not None:
            result = result.union(found.select("item_id", "rank", "id", "score"))
    return result
