"""Packing tokenized documents into training sequences.

Each sequence has three limits at once: tokens, segments (pieces of documents) and tokens that bear loss. A sequence
is filled by the dot-product rule for vector bin packing (Panigrahy et al., "Heuristics for Vector Bin Packing",
2011): of the examples that fit, it takes the one whose demands, weighted by how scarce each resource is, best match
what the sequence has left. Examples may be cut, so what remains open at the end is filled with the start of another
example, whose rest waits for a later sequence.

Every task packs the documents of its own input split, a bounded pool at a time. Nothing is shuffled, and at most
the last sequence of a task stays partly empty.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cloakspark.llm.textarrays import _IS_SPACE, SMALL_SLICE, hash_spans, slices, text_bytes

END_ID = 1
POOL = 512  # examples to choose from
CACHED_SPANS = 1 << 20
ENCODED_AT_ONCE = 1 << 10  # spans; the tokenizer's answer takes some hundred times their size


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


_LETTER = np.zeros(256, bool)
_LETTER[ord("a") : ord("z") + 1] = _LETTER[ord("A") : ord("Z") + 1] = True
_SIGN = np.zeros(256, bool)
_SIGN[list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")] = True  # all ASCII signs but the apostrophe


class SpanTokenizer:
    """Encodes texts span by span and remembers the ids of spans seen before.

    For tokenizers that drop white space and split letters from signs before merging, such as word-level BPE: there
    the ids of a text are those of its spans, one after the other. A span ends at white space, and between an
    ASCII letter and a sign. Texts that hold the name of a special token, in whatever case, are encoded as a whole.
    """

    _loaded: dict[str, SpanTokenizer] = {}

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    @classmethod
    def of(cls, path: str) -> SpanTokenizer:
        """The tokenizer of a file, loaded once per worker process."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes of the spans seen, in ascending order
        self.entry = np.zeros(0, np.int32)  # the place of each one's ids
        self.first = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, hashes: np.ndarray, spans: list[str]) -> None:
        """Remember the ids of new spans, whose hashes come in ascending order.

        Plain arrays hold them, since a worker process keeps them for its next tasks, whatever those do.
        """
        found = []
        for start in range(0, len(spans), ENCODED_AT_ONCE):
            part = self.tokenizer.encode_batch_fast(spans[start : start + ENCODED_AT_ONCE], add_special_tokens=False)
            found += [np.array(e.ids, np.int32) for e in part]
        at = np.searchsorted(self.known, hashes)
        self.entry = np.insert(self.entry, at, np.arange(len(self.known), len(self.known) + len(found), dtype=np.int32))
        self.known = np.insert(self.known, at, hashes)
        ends = self.first[-1] + np.cumsum([len(ids) for ids in found])
        self.first = np.concatenate((self.first, ends))
        self.ids = np.concatenate((self.ids, *found))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text starts in them (and, last, the end)."""
        whole = np.zeros(len(texts), bool)
        for name in self.special:
            whole |= pc.fill_null(pc.match_substring(texts, name, ignore_case=True), False).to_numpy(zero_copy_only=False)
        if not whole.any():
            return self._encode_spans(texts)
        ids, bounds = self._encode_spans(pc.if_else(pa.array(whole), pa.scalar("", texts.type), texts))
        parts = np.split(ids, bounds[1:-1])
        for i in np.flatnonzero(whole):
            parts[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.int32)
        return np.concatenate(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts])))

    def _encode_spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = text_bytes(texts)
        inside = ~_IS_SPACE[data]
        begins = inside.copy()
        letter, sign = _LETTER[data], _SIGN[data]
        begins[1:] &= ~inside[:-1] | (letter[1:] & sign[:-1]) | (sign[1:] & letter[:-1])
        cut = bounds[:-1][bounds[:-1] < len(data)]
        begins[cut] |= inside[cut]
        starts = np.flatnonzero(begins)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        hashes, where, spans = np.unique(hash_spans(data, starts, lower=True), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_SPANS:
            self._forget()
        new = np.flatnonzero(np.searchsorted(self.known, hashes) == np.searchsorted(self.known, hashes, "right"))
        if len(new):
            raw = data.tobytes()
            ends = np.append(starts[1:], len(data))
            at = where[new]
            self._learn(
                hashes[new],
                [raw[a:b].decode("utf-8", "replace").strip(" \t\n\v\f\r") for a, b in zip(starts[at].tolist(), ends[at].tolist())],
            )
        entry = self.entry[np.searchsorted(self.known, hashes)][spans]
        lengths = self.first[entry + 1] - self.first[entry]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.first[entry] - ends + lengths, lengths) + np.arange(ends[-1])]
        return ids, np.concatenate(([0], ends))[np.searchsorted(starts, bounds)]


@dataclass
class Example:
    """The part of a document that still has to be placed."""

    doc: object
    ids: np.ndarray
    context: int  # leading ids without loss
    start: int = 0

    def demand(self) -> tuple[int, int, int]:
        left = len(self.ids) - self.start
        return left, 1, left - min(left, max(self.context - self.start, 0))


@dataclass
class Packer:
    """Places examples; each piece comes out as (doc, start, ids, tokens of its document, sequence, offset)."""

    limits: Limits
    sequence: int
    pool: list[Example] = field(default_factory=list)
    demands: np.ndarray = field(default_factory=lambda: np.zeros((0, 3)))

    def add(self, examples: list[Example]) -> None:
        self.pool += examples
        self.demands = np.concatenate((self.demands, np.array([e.demand() for e in examples], float).reshape(-1, 3)))

    def _take(self, i: int) -> Example:
        example, last = self.pool[i], self.pool.pop()
        if i < len(self.pool):
            self.pool[i] = last
            self.demands[i] = self.demands[len(self.pool)]
        self.demands = self.demands[: len(self.pool)]
        return example

    def fill(self) -> Iterator[tuple]:
        """Fill one sequence from the pool."""
        left = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
        whole = left.copy()
        offset = 0
        scarcity = self.demands.mean(0) / whole / whole**2
        while self.pool and left.min() >= 0 and left[0] > 0 and left[1] > 0:
            fits = (self.demands <= left).all(1)
            if fits.any() and (left[1] > 1 or self.demands[fits, 0].max() == left[0]):
                match = np.where(fits, self.demands @ (scarcity * left), -1)
                example = self._take(int(match.argmax()))
                length = len(example.ids) - example.start
            else:  # the last segment, or nothing fits: cut the longest example to what is left
                longest = int(self.demands[:, 0].argmax())
                example = self.pool[longest]
                length = int(min(left[0], self.demands[longest, 0], max(example.context - example.start, 0) + left[2]))
                if length <= 0:
                    break
                if length == self.demands[longest, 0]:
                    self._take(longest)
            yield example.doc, example.start, example.ids[example.start : example.start + length], len(example.ids), self.sequence, offset
            bare = min(length, max(example.context - example.start, 0))
            left -= (length, 1, length - bare)
            offset += length
            example.start += length
            if example.start < len(example.ids):
                self.demands[next(i for i, e in enumerate(self.pool) if e is example)] = example.demand()
        self.sequence += 1


def _pack(path: str, limits: Limits, end_id: int) -> Callable:
    def rows(pieces: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        doc, start, ids, total, sequence, offset = zip(*pieces)
        whole = [pa.array(v, pa.int64()) for v in (start, [len(i) for i in ids], total, sequence, offset)]
        packed = pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(doc, id_type), *whole, packed],
            ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = SpanTokenizer.of(path)
        packer = Packer(limits, TaskContext.get().partitionId() << 40)
        id_type = None
        pieces: list[tuple] = []
        for batch in batches:
            for part in slices(batch, "text"):
                id_type = part["id"].type
                examples = []
                for some in slices(part, "text", SMALL_SLICE):
                    ids, first = tokenizer.encode(some["text"])
                    examples += [
                        Example(doc, np.append(ids[a:b], np.int32(end_id)), max(n or 0, 0))
                        for doc, a, b, n in zip(some["id"].to_pylist(), first[:-1].tolist(), first[1:].tolist(), some["context"].to_pylist())
                    ]
                for at in range(0, len(examples), POOL):
                    packer.add(examples[at : at + POOL])
                    while len(packer.pool) > POOL:
                        pieces += packer.fill()
                if pieces:
                    yield rows(pieces, id_type)
                    pieces = []
        while packer.pool:
            pieces += packer.fill()
            if len(pieces) > POOL or not packer.pool:
                yield rows(pieces, id_type)
                pieces = []

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    limits: Limits = Limits(),
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
    context_col: str | None = None,
) -> DataFrame:
    """One row per placed piece of a document.

    A document's ids are those of its text, then ``end_id``; a null or empty text has that one id only. ``start`` and
    ``length`` say which of its ``doc_tokens`` ids the piece holds, ``sequence_id`` and ``offset`` where they went, and
    ``ids`` are the ids themselves as little-endian unsigned 32-bit integers. Every id lies in exactly one piece.

    ``context_col`` names a column with the number of leading ids that bear no loss, such as those of a prompt; null
    and missing count as 0. Rows repeated in the input are packed each; other columns are ignored. The tokenizer file
    must lie at the same path on every executor.
    """
    context = f"CAST(`{context_col}` AS bigint)" if context_col else "0L"
    rows = docs.selectExpr(f"`{id_col}` AS id", f"CAST(`{text_col}` AS string) AS text", f"{context} AS context")
    fields = [T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")]
    schema = T.StructType([rows.schema["id"], *fields, T.StructField("ids", T.BinaryType())])
    return rows.mapInArrow(_pack(tokenizer_path, limits, end_id), schema).withColumnRenamed("id", id_col)
