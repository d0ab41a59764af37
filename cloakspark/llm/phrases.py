"""Phrases whose words occur together far more often than apart, per language.

A phrase can't be more frequent than any part of it. So candidates grow word by word: a phrase is looked at only where the
phrase without its last word and the one without its first may both be frequent. Occurrences are first added up by hash
and by language. Phrases that share a hash only raise such a sum, so no frequent phrase is lost, and what stays below the
limit needs no further look.

The candidates that are left are counted exactly. They are cut into double-array tries of bounded size, which are sent to
all tasks, some at a time. There all words of a text advance through a trie at once, level by level, and the states in
which a phrase ends are counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloakspark.llm.stored import filter_bits, small_batches, stored, wanted_ids
from cloakspark.llm.textarrays import mix, slices, split_words, text_bytes, translated, windows
from cloakspark.llm.tries import Trie, build_trie

PHRASES_PER_TRIE = 1 << 18  # some 10 MB
TRIES_AT_ONCE = 16
HELD = 1 << 19  # hashes or states that a task gathers before it adds them up
SLICE_BYTES = 1 << 19  # text looked at together; a slice takes some 50 times as much memory
KNOWN = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
_BYTES[ord("A") : ord("Z") + 1] += 32
_BYTES[0x09] = 0x20
_BYTES[list(b".,;:!?\x0a\x0b\x0c\x0d")] = 0x0A  # what ends a piece; no phrase reaches over it


def _group_hashes(groups: pa.Array) -> np.ndarray:
    """A hash of each row's language."""
    names = groups.dictionary_encode()
    hashes = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in names.dictionary.to_pylist()]
    return np.array(hashes, np.uint64)[names.indices.to_numpy()]


class _Text:
    """The words of some texts, ``joined`` telling those that the next word of the same piece follows."""

    def __init__(self, part: pa.RecordBatch) -> None:
        texts = translated(part["text"], _BYTES)
        data, bounds = text_bytes(texts)
        # One space between words, so that equal phrases are equal bytes.
        kept = np.ones(len(data), bool)
        kept[1:] = (data[1:] != 0x20) | (data[:-1] != 0x20)
        bounds = np.concatenate(([0], np.cumsum(kept)))[bounds]
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data[kept])]
        self.words = split_words(pa.Array.from_buffers(pa.large_string(), len(part), buffers))
        self.owner, self.ends = self.words.texts(), self.words.ends()
        n = len(self.ends)
        self.joined = np.zeros(n, bool)
        if n:
            after = self.words.data[np.minimum(self.ends[:-1], len(self.words.data) - 1)] == 0x20
            self.joined[:-1] = after & (self.words.starts[1:] == self.ends[:-1] + 1) & (self.owner[1:] == self.owner[:-1])
        self.groups = _group_hashes(part["group"])

    def keys(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word of every phrase of so many words, and the phrase's hash, its language included."""
        whole = np.ones(max(len(self.ends) - size + 1, 0), bool)
        for k in range(size - 1):
            whole &= self.joined[k : k + len(whole)]
        at = np.flatnonzero(whole)
        return at, mix(windows(self.words.hashes, size)[at] ^ self.groups[self.owner[at]])

    def phrases(self, at: np.ndarray, size: int) -> pa.Array:
        """The phrases of so many words from some words on."""
        starts, ends = self.words.starts[at], self.ends[at + size - 1]
        offsets = np.concatenate(([0], np.cumsum(ends - starts)))
        data = self.words.data[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])]
        return pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _in_filter(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    spot = (keys & np.uint64(len(wanted) * 64 - 1)).astype(np.int64)
    return wanted[spot >> 6] >> (spot & 63) & 1 == 1


def _likely_at(text: _Text, size: int, shorter: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of so many words whose two parts of one word less may be frequent."""
    at, keys = text.keys(size)
    if shorter is None:
        return at, keys
    likely = np.zeros(len(text.ends) + 1, bool)
    begins, parts = text.keys(size - 1)
    likely[begins] = _in_filter(parts, shorter)
    both = likely[at] & likely[at + 1]
    return at[both], keys[both]


def _add_up(size: int, shorter: np.ndarray | None):
    """How often each phrase hash occurs."""

    def summed(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys, times = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        for at in range(0, len(keys), 1 << 16):
            some = slice(at, at + (1 << 16))
            yield pa.RecordBatch.from_arrays([pa.array(keys[some].view(np.int64)), pa.array(times[some])], ["key", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                held.append(_likely_at(_Text(part), size, shorter)[1])
                if sum(map(len, held)) >= HELD:
                    yield from summed(held)
        if held:
            yield from summed(held)

    return run


def _spell(likely: list[np.ndarray]):
    """The text of every phrase that may be frequent, once or a few times a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(KNOWN, np.uint64)  # the last phrase written for each place
        known[0] = 1
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                text = _Text(part)
                for size, wanted in enumerate(likely, 1):
                    at, keys = _likely_at(text, size, likely[size - 2] if size > 1 else None)
                    kept = _in_filter(keys, wanted)
                    keys, place = np.unique(keys[kept], return_index=True)
                    at = at[kept][place]
                    spot = keys & np.uint64(KNOWN - 1)
                    new = known[spot] != keys
                    known[spot] = keys
                    keys, at = keys[new], at[new]
                    group = part["group"].take(pa.array(text.owner[at]))
                    columns = [group, text.phrases(at, size).cast(pa.string()), pa.array(keys.view(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, ["group", "phrase", "key"])

    return run


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trie of a partition's phrases, below their languages, and the state that accepts each phrase."""
    batches = [b for b in batches if len(b)]
    if not batches:
        return
    rows = pa.Table.from_batches(batches).combine_chunks()
    words = split_words(rows["phrase"])
    sizes = words.counts + 1
    symbols = np.zeros(sizes.sum(), np.uint64)
    first = np.cumsum(sizes) - sizes
    symbols[first] = _group_hashes(rows["group"].combine_chunks())
    inner = np.ones(len(symbols), bool)
    inner[first] = False
    symbols[inner] = words.hashes
    trie, states = build_trie(symbols, sizes)
    number = hashlib.blake2b(f"{rows['group'][0]} {rows['phrase'][0]}".encode(), digest_size=7).digest()
    name = int.from_bytes(number)
    names = ["group", "phrase", "trie", "state", "vocabulary", "base", "check"]
    for start in range(0, len(rows), 1 << 16):
        part = rows.slice(start, 1 << 16)
        n = len(part)
        columns = [part["group"].combine_chunks(), part["phrase"].combine_chunks(), pa.array(np.full(n, name))]
        columns += [pa.array(states[start : start + n], pa.int64()), *(pa.nulls(n, pa.binary()) for _ in range(3))]
        yield pa.RecordBatch.from_arrays(columns, names)
    arrays = [pa.array([a.tobytes()], pa.binary()) for a in (trie.vocabulary, trie.base, trie.check)]
    columns = [pa.nulls(1, pa.string()), pa.nulls(1, pa.string()), pa.array([name]), pa.nulls(1, pa.int64()), *arrays]
    yield pa.RecordBatch.from_arrays(columns, names)


def _count(sent, longest: int):
    """How often each state of the sent tries is reached at the end of a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, tries = sent.value
        vocabulary = np.unique(np.concatenate([t.vocabulary for t in tries]))
        numbers = []  # of each word in each trie, -1 where it doesn't occur; the last place is for unknown words
        for trie in tries:
            own = np.full(len(vocabulary) + 1, -1, np.int32)
            own[np.searchsorted(vocabulary, trie.vocabulary)] = np.arange(len(trie.vocabulary))
            numbers.append(own)

        def places(hashes: np.ndarray) -> np.ndarray:
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            return np.where(vocabulary[at] == hashes, at, len(vocabulary))

        reached = [np.zeros(len(t.base), np.int64) for t in tries]
        ended: list[list[np.ndarray]] = [[] for _ in tries]

        def add_up(least: int) -> None:
            for total, states in zip(reached, ended):
                if sum(map(len, states)) > least:
                    total += np.bincount(np.concatenate(states), minlength=len(total))
                    states.clear()

        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                text = _Text(part)
                words, groups = places(text.words.hashes), places(text.groups)
                for trie, number, states_ended in zip(tries, numbers, ended):
                    roots = np.full(len(groups), -1)
                    some, states = trie.step(np.zeros(len(groups), np.int32), number[groups])
                    roots[some] = states
                    own = number[words]
                    at = np.flatnonzero((own >= 0) & (roots[text.owner] >= 0))
                    states = roots[text.owner[at]]
                    for k in range(longest):
                        on, states = trie.step(states, own[at + k])
                        at = at[on]
                        states_ended.append(states)
                        more = text.joined[at + k]
                        at, states = at[more], states[more]
                add_up(HELD // 2)
        add_up(0)
        for name, total in zip(names, reached):
            state = np.flatnonzero(total)
            columns = [pa.array(np.full(len(state), name)), pa.array(state), pa.array(total[state])]
            yield pa.RecordBatch.from_arrays(columns, ["trie", "state", "times"])

    return run


def _word_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            columns = [part["group"], pa.array(_Text(part).words.counts)]
            totals = pa.Table.from_arrays(columns, ["group", "n"]).group_by("group").aggregate([("n", "sum")])
            yield from totals.select(["group", "n_sum"]).rename_columns(["group", "n"]).to_batches()


def count_phrases(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """``(group, phrase, size, times)``: all phrases of up to ``longest`` words that occur ``least`` times in a group.

    ``texts`` holds ``group`` and ``text``, both never null.
    """
    spark = texts.sparkSession
    likely: list[np.ndarray] = []
    frequent = None
    for size in range(1, longest + 1):
        sums = texts.mapInArrow(_add_up(size, likely[-1] if likely else None), "key long, times long")
        keys = sums.groupBy("key").agg(F.sum("times").alias("times")).filter(F.col("times") >= least).select("key")
        keys = stored(spark, keys, "frequent-hashes")
        bits = filter_bits(keys.count())
        likely.append(wanted_ids(keys.select(F.col("key").bitwiseAND(F.lit(bits - 1)).alias("spot")), bits))
        frequent = keys if frequent is None else frequent.union(keys)
    spelled = texts.mapInArrow(_spell(likely), "group string, phrase string, key long")
    phrases = spelled.dropDuplicates().join(frequent, "key", "left_semi").select("group", "phrase").distinct()
    phrases = stored(spark, phrases, "candidates")
    parts = phrases.count() // PHRASES_PER_TRIE + 1
    shape = "group string, phrase string, trie long, state long, vocabulary binary, base binary, check binary"
    built = stored(spark, phrases.repartitionByRange(parts, "group", "phrase").mapInArrow(_build, shape), "tries")
    arrays = built.filter("base IS NOT NULL").select("trie", "vocabulary", "base", "check")
    names = sorted(row["trie"] for row in arrays.select("trie").collect())
    counts = spark.createDataFrame([], "trie long, state long, times long")
    for start in range(0, len(names), TRIES_AT_ONCE):
        some = arrays.filter(F.col("trie").isin(names[start : start + TRIES_AT_ONCE])).toArrow().to_pylist()
        kinds = (("vocabulary", np.uint64), ("base", np.int32), ("check", np.int32))
        tries = [Trie(*(np.frombuffer(row[c], kind) for c, kind in kinds)) for row in some]
        sent = spark.sparkContext.broadcast(([row["trie"] for row in some], tries))
        found = texts.mapInArrow(_count(sent, longest), "trie long, state long, times long")
        counts = counts.union(stored(spark, found.groupBy("trie", "state").agg(F.sum("times").alias("times")), "counts"))
        sent.unpersist()
    counted = built.filter("phrase IS NOT NULL").join(counts.filter(F.col("times") >= least), ["trie", "state"])
    return stored(spark, counted.select("group", "phrase", F.size(F.split("phrase", " ")).alias("size"), "times"), "phrases")


def _parts(phrase: str, size: str, shortest: int) -> F.Column:
    """All shorter phrases inside a phrase."""
    return F.expr(
        f"flatten(transform(sequence({shortest}, {size} - 1), n -> transform(sequence(1, {size} - n + 1), "
        f"i -> array_join(slice(split({phrase}, ' '), i, n), ' '))))"
    )


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    group_col: str = "lang",
    longest: int = 3,
    least: int = 10,
    share: int = 50,
    top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language whose words belong together most.

    Words are split at white space; upper-case A-Z count as lower-case, and no phrase reaches over a punctuation mark or
    a line break. Returned are the language, ``rank`` from 1, ``phrase``, how often it occurs (``a``), how often the two
    parts do that it is most loosely cut into (``l`` and ``r``), the words of the language (``n``) and ``score``: how much
    of its parts' occurrences the phrase makes up, ``a * a / (l * r)`` in millionths. Equal scores are ranked by ``a``,
    then by phrase. A phrase isn't listed if a longer one with it inside occurs in ``share`` percent of its places.

    Rows without a language count as language ``und``, null texts have no words. Repeated rows count each time. Other
    columns are ignored.
    """
    group = F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("group")
    texts = docs.select(group, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    with small_batches(docs.sparkSession):
        counts = count_phrases(texts, longest, least)
        totals = texts.mapInArrow(_word_totals, "group string, n long").groupBy("group").agg(F.sum("n").alias("n"))
        totals = stored(docs.sparkSession, totals, "word-totals")

    phrases = counts.filter("size > 1")
    words = F.split("phrase", " ")
    cut = phrases.select("group", "phrase", "times", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.withColumn("left", F.array_join(F.slice(words, 1, F.col("k")), " "))
    cut = cut.withColumn("right", F.array_join(F.slice(words, F.col("k") + 1, F.col("size")), " "))
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("group", F.col("phrase").alias(side), F.col("times").alias(name)), ["group", side])
    exact = {c: F.col(c).cast("decimal(15,0)") for c in ("times", "l", "r")}
    cut = cut.select(
        "*", (exact["times"] * exact["times"] * F.lit(1_000_000).cast("decimal(7,0)")).alias("up"), (exact["l"] * exact["r"]).alias("down")
    )
    loosest = F.min(F.struct(F.expr("up div down").alias("score"), "k", "l", "r")).alias("cut")
    scored = cut.groupBy("group", "phrase", F.col("times").alias("a")).agg(loosest)

    longer = counts.filter("size > 2").select("group", F.explode(F.array_distinct(_parts("phrase", "size", 2))).alias("phrase"), "times")
    longer = longer.groupBy("group", "phrase").agg(F.max("times").alias("within"))
    told = scored.join(longer, ["group", "phrase"], "left").filter(F.coalesce(100 * F.col("within") < share * F.col("a"), F.lit(True)))

    # First within 64 parts of a language, so that none is sorted in one task as a whole.
    by = [F.desc("cut.score"), F.desc("a"), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    told = told.withColumn("place", F.row_number().over(Window.partitionBy("group", part).orderBy(*by))).filter(F.col("place") <= top)
    told = told.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(*by)).cast("long")).filter(F.col("rank") <= top)
    return told.join(totals, "group").select(
        F.col("group").alias(group_col), "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
