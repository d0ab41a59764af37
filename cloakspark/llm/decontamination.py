"""Documents that contain benchmark items, even with other numbers, names or units put in.

Both sides are turned into templates: numbers, names (capitalised words inside a sentence) and units become typed
placeholders, other words are lower-cased. Every run of five template words is hashed, and the documents' runs are
looked up among those of the benchmark. Where enough of an item's runs turn up in a document, the placeholders are
compared: each value of the item must stand for one value in the document throughout. An item with its numbers
swapped passes that test; a text that only shares the item's sentence pattern does not.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cloakspark.llm.stored import spare_name
from cloakspark.llm.textarrays import SMALL_SLICE, mix, slices, split_words, windows

RUN = 5
LEAST_PERCENT = 50  # of an item's runs that a document must hold
BLOCK_BYTES = 32 << 20  # benchmark text that is looked up in one pass over the documents

UNITS = "% cm eur ft g h hours kg km lb m meters miles min minutes ml mm mph s sec seconds usd °c °f € $".split()

_DIGIT = np.zeros(256, bool)
_DIGIT[ord("0") : ord("9") + 1] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[ord("A") : ord("Z") + 1] = True
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[list(b".!?:\"|")] = True
_UNIT_HASHES = np.sort(split_words(pa.array(UNITS), lower=True).hashes)
_TYPED = mix(np.array([1, 2, 3], np.uint64))  # number, name, unit


class Templates:
    """Texts as template words: ``hashes`` with placeholders, ``slot`` (0: none) and the words themselves."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = split_words(texts, lower=True)
        n = len(words.hashes)
        self.slot = np.zeros(n, np.uint8)
        self.hashes = words.hashes.copy()
        if n:
            digits = np.add.reduceat(_DIGIT[words.data], words.starts, dtype=np.int64) > 0
            before = np.maximum(words.starts - 2, 0)
            opens = _SENTENCE_END[words.data[before]] | (words.data[np.maximum(words.starts - 1, 0)] == 0x0A)
            opens[words.first[:-1][words.counts > 0]] = True
            spot = np.minimum(np.searchsorted(_UNIT_HASHES, words.hashes), len(_UNIT_HASHES) - 1)
            self.slot[_CAPITAL[words.data[words.starts]] & ~opens] = 2
            self.slot[_UNIT_HASHES[spot] == words.hashes] = 3
            self.slot[digits] = 1
            marked = self.slot > 0
            self.hashes[marked] = _TYPED[self.slot[marked] - 1]
        self.runs = windows(self.hashes, RUN)

    def spans(self) -> Iterator[tuple[int, int]]:
        """The runs that lie inside each text."""
        for a, b in zip(self.words.first[:-1].tolist(), self.words.first[1:].tolist()):
            yield a, max(a, b - RUN + 1)


class Benchmark:
    """The runs of a block of benchmark items, sorted for lookup."""

    def __init__(self, items: pa.Table) -> None:
        self.ids = items["item"].combine_chunks()
        templates = Templates(items["text"])
        spans = list(templates.spans())
        at = np.concatenate([np.arange(a, b) for a, b in spans] or [np.zeros(0, np.int64)])
        self.sizes = np.array([b - a for a, b in spans], np.int64)
        item = np.repeat(np.arange(len(spans)), self.sizes)
        order = np.argsort(templates.runs[at], kind="stable") if len(at) else at
        self.runs, self.item, self.at = templates.runs[at][order] if len(at) else np.zeros(0, np.uint64), item[order], at[order]
        self.slot, self.values = templates.slot, templates.words.hashes
        self.hint = np.zeros(1 << 20, bool)
        self.hint[self.runs >> np.uint64(44)] = True

    def found_in(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, bool]]:
        """(text, item number, runs found, runs of the item, reworded) for each item that a text contains."""
        if not len(self.runs):
            return
        found = Templates(texts)
        hits = np.flatnonzero(self.hint[found.runs >> np.uint64(44)])
        left = np.searchsorted(self.runs, found.runs[hits], "left")
        count = np.searchsorted(self.runs, found.runs[hits], "right") - left
        hits, left, count = hits[count > 0], left[count > 0], count[count > 0]
        owner = found.words.texts()[hits]
        inside = hits + RUN <= found.words.first[owner + 1]
        matches = defaultdict(list)
        for text, at, a, n in zip(owner[inside].tolist(), hits[inside].tolist(), left[inside].tolist(), count[inside].tolist()):
            for k in range(a, a + n):
                matches[text, int(self.item[k])].append((at, int(self.at[k])))
        for (text, item), pairs in matches.items():
            runs = len({b for _, b in pairs})
            if 100 * runs >= LEAST_PERCENT * self.sizes[item] and (changed := self._swaps(found, pairs)) is not None:
                yield text, item, runs, int(self.sizes[item]), changed

    def _swaps(self, found: Templates, pairs: list[tuple[int, int]]) -> bool | None:
        """Whether placeholders hold other values than the item's; None if one value stands for several.

        An item may occur several times, with other values each time, so each place in the document is its own case
        and the item is found if one of them is consistent.
        """
        places = defaultdict(list)
        for at, own in pairs:
            places[at - own].append((at, own))
        best = max(len(p) for p in places.values())
        verdicts = []
        for place in places.values():
            if 2 * len(place) < best:
                continue
            swaps: dict[tuple[int, int], int] = {}
            fits = True
            for at, own in place:
                for k in range(RUN):
                    if kind := int(self.slot[own + k]):
                        value = int(found.words.hashes[at + k])
                        fits &= swaps.setdefault((kind, int(self.values[own + k])), value) == value
            if fits:
                verdicts.append(any(old != new for (_, old), new in swaps.items()))
        return all(verdicts) if verdicts else None


def _search(benchmark: Benchmark) -> Callable:
    names = ["id", "item", "runs_found", "runs_of_item", "reworded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SMALL_SLICE):
                rows = list(benchmark.found_in(part["text"]))
                text, item, runs, of, changed = zip(*rows) if rows else ([],) * 5
                ids = [part["id"].take(pa.array(text, pa.int64())), benchmark.ids.take(pa.array(item, pa.int64()))]
                counts = [pa.array(runs, pa.int64()), pa.array(of, pa.int64()), pa.array(changed, pa.bool_())]
                yield pa.RecordBatch.from_arrays(ids + counts, names)

    return run


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document and benchmark item that it contains: both ids, ``runs_found`` of the item's
    ``runs_of_item`` runs of template words, and ``reworded``, true if numbers, names or units were replaced.

    The benchmark is looked up in blocks of bounded size, each in one pass over the documents; the documents are never
    shuffled. Items of fewer than five words, null texts and rows without an id match nothing. Repeated documents
    are reported each. Other columns are ignored.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text"))
    items = items.filter("item IS NOT NULL AND text IS NOT NULL").distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.filter("id IS NOT NULL AND text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    fields = [texts.schema["id"], T.StructField("item", items.schema["item"].dataType)]
    fields += [T.StructField(c, T.LongType()) for c in ("runs_found", "runs_of_item")]
    schema = T.StructType([*fields, T.StructField("reworded", T.BooleanType())])
    found = None
    for block in range(blocks):
        part = Benchmark(items.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow())
        rows = texts.mapInArrow(_search(part), schema)
        found = rows if found is None else found.union(rows)
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def drop_leaking(docs: DataFrame, leaks: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents that no row of ``leaks`` names, with all their columns; rows without an id are kept."""
    gone = spare_name(docs, "gone")
    return docs.join(leaks.select(F.col(id_col).alias(gone)).distinct(), F.col(id_col) == F.col(gone), "left_anti")
