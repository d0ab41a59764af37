"""Lines that repeat an earlier line of the corpus, word for word or with a few words changed.

A word changed is one replaced, inserted or deleted. Near-copies differ in one word, or in one for every 20 words of
the shorter line. In lines of a few words one word is much of what they say, so those repeat only word for word.

Near-copies of short lines are found by deletion neighbourhoods: a line's variants are its word sequences with one word
left out. Lines that differ in one word share the variant that leaves it out, so an equi-join on hashed variants finds
them. All lines at a variant are near-copies of its earliest one, so each is compared with that one only.

Longer lines may differ in more words. A changed word takes three of a line's runs of three words with it at most. So of
the rarest runs of a line, one more than its changes can take, near-copies have one in common. Lines are compared with the
earliest one at each of those runs first, which settles even large groups of near-copies. Lines that are no near-copy of
that are compared with all others there, first by a bitmap of their words.

Which runs are rare is told by counts of hashed runs. They needn't be exact, as any order that is the same for all lines
finds all near-copies; the rarest runs are taken because few other lines have them.

Variants are numerous, so they are made only for lines that can have a near-copy at all. With one word changed, the first
or the last half of a short line is still equal. In a long one, however the changes are spread, many words in a row stay
equal. Lines that share no half, or no such run, with another line are passed by.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cloakspark.llm.stored import filter_bits, small_batches, spare_name, stored, wanted_ids
from cloakspark.llm.textarrays import SPACES, mix, slices, split_words

LEAST_WORDS = 8  # shorter lines have no near-copies, only exact ones
LEAST_BYTES = 40  # a line with as many bytes in its words doesn't repeat by chance, however few words they are
WORDS_PER_CHANGE = 20
LONG_WORDS = 2 * WORDS_PER_CHANGE  # from here on, near-copies may differ in more words
COMMON_RUN = 8  # words in a row that near-copies of long lines have in common
SHARED_RUNS = 5  # one run in so many, rounded down, must be found elsewhere
RUNS_AROUND = 4  # of a line's runs, those count that have the smallest hash among so many on each side
RUN = 3  # words in a row at which long lines meet
COUNTS = 1 << 18  # counts of hashed runs
BLOCK = 4096  # so many lines at a run are compared with others in one piece
BITMAP = 4  # words of 64 bits
_BITS = [f"bits{i}" for i in range(BITMAP)]
PART_BYTES = 1 << 19  # lines are worked on in parts of so many bytes
KNOWN = 1 << 18

_UP = np.uint64(0xD1342543DE82EF95)
_DOWN = np.uint64(pow(0xD1342543DE82EF95, -1, 1 << 64))


class _Powers:
    """Growing powers and their inverses, computed again only for more words than before."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, base in (("up", _UP), ("down", _DOWN)):
                steps = np.full(2 * n, base)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


class _Lines:
    """The lines of some texts that have ``least`` words: text, line number, first word, number of words."""

    def __init__(self, texts: pa.Array, least: int = 1) -> None:
        words = split_words(texts)
        breaks = np.flatnonzero(words.data == 0x0A)
        before = np.searchsorted(breaks, words.starts)  # line breaks before each word, over all texts
        owner = words.texts()
        begins = np.ones(len(before), bool)
        begins[1:] = (before[1:] != before[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(begins)
        count = np.diff(first, append=len(before))
        kept = count >= least
        self.first, self.count = first[kept], count[kept]
        self.text = owner[self.first]
        self.number = before[self.first] - np.searchsorted(breaks, words.bounds[self.text])
        self.data, self.breaks, self.starts, self.words = words.data, breaks, words.starts, words
        # Sums of word hashes times growing powers: the hash of any run of words is a difference of two of them.
        n = len(words.hashes)
        up, self.down = _Powers.of(n + 1)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words.hashes * up[:n], dtype=np.uint64)))

    def run(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The hash of the words from ``a`` up to ``b``, before mixing."""
        return (self.sums[b] - self.sums[a]) * self.down[a]

    def whole(self) -> np.ndarray:
        return mix(self.run(self.first, self.first + self.count) + self.count.astype(np.uint64))

    def telling(self) -> np.ndarray:
        """Whether each line is too long to repeat by chance."""
        size = np.concatenate(([0], np.cumsum(self.words.ends() - self.starts)))
        return (self.count >= LEAST_WORDS) | (size[self.first + self.count] - size[self.first] >= LEAST_BYTES)

    def passages(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The copied-passage keys of each line that may repeat by chance: the line, a line of the passage, its hash.

        A passage is whole lines, the fewest from a line on, or up to one, that have ``LEAST_WORDS`` words. A line gets
        every passage from a line on that holds it, and the one that it ends. So if it stands in any longer copied
        passage, one of its own is copied. The second line tells equal passages of a text apart. All lines with words
        must be there.
        """
        short = ~self.telling()
        stop = self.first + self.count
        begin, end = self.words.first[self.text], self.words.first[self.text + 1]
        a = np.flatnonzero(self.first + LEAST_WORDS <= end)
        b = np.searchsorted(self.first, self.first[a] + LEAST_WORDS - 1, "right") - 1
        begun = self._passage(self.first[a], stop[b])
        size = b - a + 1
        inner = np.repeat(a - np.cumsum(size) + size, size) + np.arange(size.sum())
        held = short[inner]
        d = np.flatnonzero(short & (stop - LEAST_WORDS >= begin))
        c = np.searchsorted(self.first, stop[d] - LEAST_WORDS, "right") - 1
        ended = ~self._passage(self.first[c], stop[d])
        return (
            np.concatenate((inner[held], d)),
            np.concatenate((np.repeat(a, size)[held], d)),
            np.concatenate((np.repeat(begun, size)[held], ended)),
        )

    def _passage(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix(self.run(a, b) + (b - a).astype(np.uint64))

    def short(self) -> np.ndarray:
        """The lines that have near-copies with one word changed; one of just ``LONG_WORDS`` is short and long."""
        return np.flatnonzero((self.count >= LEAST_WORDS) & (self.count <= LONG_WORDS))

    def common(self) -> tuple[np.ndarray, np.ndarray]:
        """What a near-copy of a line has in common with it: the line, and the hash of the words.

        Of short lines, these are the first and last words, for both halves that a changed word may leave equal.
        """
        short = self.short()
        first, count = self.first[short], self.count[short]
        end = first + count
        keys = []
        for half in (count // 2, (count - 1) // 2):
            size = half.astype(np.uint64)
            keys += [mix(self.run(first, first + half) ^ size), ~mix(self.run(end - half, end) ^ size)]
        long = np.flatnonzero(self.count >= LONG_WORDS)
        size = self.count[long] - COMMON_RUN + 1
        line = np.repeat(long, size)
        at = self.first[line] + np.arange(len(line)) - np.repeat(np.cumsum(size) - size, size)
        runs = mix(self.run(at, at + COMMON_RUN))
        least = np.ones(len(runs), bool)
        for k in range(1, RUNS_AROUND + 1):
            same = line[k:] == line[:-k]
            least[k:] &= ~same | (runs[k:] < runs[:-k])
            least[:-k] &= ~same | (runs[:-k] <= runs[k:])
        return np.concatenate((np.tile(short, 4), line[least])), np.concatenate((*keys, runs[least]))

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """All runs of long lines: line and hash."""
        long = np.flatnonzero(self.count >= LONG_WORDS)
        size = self.count[long] - RUN + 1
        line = np.repeat(long, size)
        at = self.first[line] + np.arange(len(line)) - np.repeat(np.cumsum(size) - size, size)
        return line, mix(self.run(at, at + RUN))

    def rarest(self, often: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rarest different runs of long lines, one more than changed words can take: line and hash."""
        line, runs = self.runs()
        order = np.lexsort((runs, often[runs & np.uint64(COUNTS - 1)], line))
        line, runs = line[order], runs[order]
        new = np.ones(len(runs), bool)
        new[1:] = (runs[1:] != runs[:-1]) | (line[1:] != line[:-1])
        line, runs = line[new], runs[new]
        place = np.arange(len(line)) - np.searchsorted(line, line)
        kept = place <= RUN * (self.count[line] // WORDS_PER_CHANGE)
        return line[kept], runs[kept]

    def bitmaps(self, lines: np.ndarray) -> np.ndarray:
        """A bitmap of each line's words: one bit for each hash, set if an odd number of words have it.

        A changed word changes two bits at most.
        """
        size = self.count[lines]
        row = np.repeat(np.arange(len(lines)), size)
        word = self.words.hashes[self.first[lines][row] + np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)]
        bits = np.zeros((len(lines), BITMAP), np.uint64)
        np.bitwise_xor.at(bits, (row, (word >> np.uint64(6)) % np.uint64(BITMAP)), np.uint64(1) << (word & np.uint64(63)))
        return bits

    def variants(self, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The hashes of lines without each of their words; then the same with the place of the missing word."""
        piece = np.repeat(np.arange(len(first)), count)
        a, n = first[piece], count[piece]
        gap = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
        rest = (self.sums[a + n] - self.sums[a + gap + 1]) * self.down[a + 1]
        without = mix(self.run(a, a + gap) + rest + (n - 1).astype(np.uint64))
        return piece, without, mix(without ^ mix((gap << 32 | n).astype(np.uint64)))

    def line(self, i: int) -> bytes:
        a = int(self.starts[self.first[i]])
        stop = np.searchsorted(self.breaks, a)
        end = int(self.breaks[stop]) if stop < len(self.breaks) else len(self.data)
        last = self.first[i] + self.count[i]
        return self.data[a : min(end, int(self.starts[last])) if last < len(self.starts) else end].tobytes()


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _list_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", PART_BYTES):
            lines = _Lines(part["text"])
            columns = [part["id"].take(pa.array(lines.text)), pa.array(lines.number), _signed(lines.whole())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lines.telling())], ["id", "line", "hash", "telling"])


class _Recent:
    """Tells hashes that came before, as long as no other has taken their place; so copies are mostly passed by."""

    def __init__(self) -> None:
        self.hashes = np.zeros(KNOWN, np.uint64)

    def new(self, hashes: np.ndarray) -> np.ndarray:
        """The places of hashes that weren't there before."""
        hashes, at = np.unique(hashes, return_index=True)
        spot = hashes & np.uint64(KNOWN - 1)
        fresh = self.hashes[spot] != hashes
        self.hashes[spot] = hashes
        return np.sort(at[fresh])


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many runs of long lines have each hash, cut to the number of counts."""
    counts = np.zeros(COUNTS, np.int64)
    for batch in batches:
        for part in slices(batch, "words", PART_BYTES):
            _, runs = _Lines(part["words"].cast(pa.string()), LONG_WORDS).runs()
            counts += np.bincount((runs & np.uint64(COUNTS - 1)).astype(np.int64), minlength=COUNTS)
    at = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["at", "n"])


def _how_often(lines: DataFrame) -> np.ndarray:
    """The order of hashed runs by their number, in steps of about a tenth."""
    rows = lines.select("words").mapInArrow(_count_runs, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(COUNTS, np.uint8)
    often[rows["at"].to_numpy()] = np.minimum(255, 8 * np.log2(rows["n"].to_numpy().astype(float)))
    return often


def _list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    recent = _Recent()
    for batch in batches:
        for part in slices(batch, "text", PART_BYTES):
            lines = _Lines(part["text"], LEAST_WORDS)
            hashes = lines.whole()
            new = np.zeros(len(hashes), bool)
            new[recent.new(hashes)] = True
            line, runs = lines.common()
            kept = new[line]
            yield pa.RecordBatch.from_arrays([_signed(runs[kept]), _signed(hashes[line[kept]])], ["run", "hash"])


def _list_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", PART_BYTES):
            lines = _Lines(part["text"])
            line, at, hashes = lines.passages()
            numbers = [pa.array(lines.number[i]) for i in (line, at)]
            yield pa.RecordBatch.from_arrays(
                [part["id"].take(pa.array(lines.text[line])), *numbers, _signed(hashes)], ["id", "line", "at", "hash"]
            )


def _taken(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    spot = (keys & np.uint64(len(wanted) * 64 - 1)).astype(np.int64)
    return wanted[spot >> 6] >> (spot & 63) & 1 == 1


def _list_open(shared: np.ndarray):
    """The lines that share a run with another one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent = _Recent()
        for batch in batches:
            for part in slices(batch, "text", PART_BYTES):
                lines = _Lines(part["text"], LEAST_WORDS)
                line, runs = lines.common()
                total = np.bincount(line, minlength=len(lines.first))
                found = np.bincount(line[_taken(runs, shared)], minlength=len(lines.first))
                line = np.flatnonzero(found >= np.maximum(1, np.where(lines.count > LONG_WORDS, total // SHARED_RUNS, 1)))
                hashes = lines.whole()[line]
                new = recent.new(hashes)
                words = pa.array([lines.line(i) for i in line[new].tolist()], pa.binary())
                yield pa.RecordBatch.from_arrays([_signed(hashes[new]), words], ["hash", "words"])

    return run


def _list_keys(often: np.ndarray, shared: np.ndarray | None = None):
    """The keys at which near-copies meet: short lines and their variants, and the rarest runs of long ones.

    Lines with one word replaced share the variant without it, its place included. Of a line and one with a word more, the
    shorter one is a variant of the longer: there a word is ``missing``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "words", PART_BYTES):
                lines = _Lines(part["words"].cast(pa.string()))
                short = lines.short()
                piece, without, placed = lines.variants(lines.first[short], lines.count[short])
                long, runs = lines.rarest(often)
                keys = np.concatenate((lines.whole()[short], runs, placed, without))
                line = np.concatenate((short, long, short[piece], short[piece]))
                missing = np.arange(len(keys)) >= len(keys) - len(without)
                if shared is not None:
                    kept = _taken(keys, shared)
                    keys, line, missing = keys[kept], line[kept], missing[kept]
                for at in range(0, len(keys), 1 << 16):
                    own = slice(at, at + (1 << 16))
                    row = pa.array(lines.text[line[own]])
                    columns = [part[c].take(row) for c in part.schema.names if c != "words"]
                    names = [c for c in part.schema.names if c != "words"]
                    yield pa.RecordBatch.from_arrays([*columns, _signed(keys[own]), pa.array(missing[own])], [*names, "key", "missing"])

    return run


def _list_long(often: np.ndarray):
    """The long lines at each of their rarest runs, with their number of words and the bitmap of those."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "words", PART_BYTES):
                lines = _Lines(part["words"].cast(pa.string()), LONG_WORDS)
                line, runs = lines.rarest(often)
                bits = lines.bitmaps(np.arange(len(lines.first)))
                row = pa.array(lines.text[line])
                columns = [part["hash"].take(row), part["first"].take(row), _signed(runs), pa.array(lines.count[line])]
                columns += [_signed(np.ascontiguousarray(bits[line, i])) for i in range(BITMAP)]
                yield pa.RecordBatch.from_arrays(columns, ["hash", "first", "key", "size", *_BITS])

    return run


def words_changed(a: bytes, b: bytes) -> int | None:
    """How many words must be replaced, inserted or deleted to turn one line into the other; None if too many."""
    x, y = (line.translate(bytes.maketrans(SPACES, b" " * len(SPACES))).split() for line in (a, b))
    most = max(1, min(len(x), len(y)) // WORDS_PER_CHANGE)
    if max(len(x), len(y)) - (Counter(x) & Counter(y)).total() > most:
        return None  # so many words have no partner in the other line, whatever the order
    # For each shift between the lines, how far into x one gets with so many changes.
    reached: dict[int, int] = {}
    for changes in range(most + 1):
        further = {}
        for shift in range(-changes, changes + 1):
            i = max(reached.get(shift, -2) + 1, reached.get(shift - 1, -2), reached.get(shift + 1, -2) + 1) if changes else 0
            i = min(i, len(x), len(y) - shift)
            if i < 0 or i + shift < 0:
                continue
            while i < len(x) and i + shift < len(y) and x[i] == y[i + shift]:
                i += 1
            further[shift] = i
        if further.get(len(y) - len(x)) == len(x):
            return changes
        reached = further
    return None


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["words"].to_pylist(), batch["first_words"].to_pylist())
        changed = pa.array([words_changed(a, b) for a, b in pairs], pa.int32())
        columns = [batch["hash"], batch["first"], changed]
        yield pa.RecordBatch.from_arrays(columns, ["hash", "first", "changed"]).filter(changed.is_valid())


def _near_copies(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The lines of ``pairs`` (``hash``, ``first_hash``) that are near-copies, with the earliest place they repeat."""
    checked = (
        pairs.distinct()
        .join(texts.select("hash", "words"), "hash")
        .join(texts.select("hash", "first", "words").toDF("first_hash", "first", "first_words"), "first_hash")
        .select("hash", "first", "words", "first_words")
    )
    fields = [T.StructField("hash", T.LongType()), texts.schema["first"], T.StructField("changed", T.IntegerType())]
    found = checked.mapInArrow(_verify, T.StructType(fields))
    return found.groupBy("hash").agg(F.min(F.struct("first", "changed")).alias("near"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per line that repeats an earlier one: its document's id, ``line`` (from 0) and what it repeats.

    ``first_id`` and ``first_line`` name an earlier line, ``changed`` is the number of words that differ, 0 for an
    exact copy. Earlier means a smaller id, or a smaller line number in the same document. Lines are split at line feeds
    and compared by their words (white space is ignored, case is not). Every line that has a word is looked at;
    near-copies are told from eight words on, and differ in one word or in one for every 20 words of the shorter line.
    A line counts as repeated also if the earlier line is itself one.

    Null texts and rows without an id have no lines. Of rows with the same id and text, the lines are the same lines
    and repeat nothing by that alone. Other columns are ignored.
    """
    with small_batches(docs.sparkSession):
        found = _repeats(_texts(docs, id_col, text_col))
    return found.select(
        F.col("id").alias(id_col),
        "line",
        F.col("first.id").alias("first_id"),
        F.col("first.line").alias("first_line"),
        "changed",
    )


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return docs.filter("id IS NOT NULL AND text IS NOT NULL")


def _repeats(docs: DataFrame) -> DataFrame:
    """Each repeated line with the ``first`` place it repeats, and whether it is too ``telling`` to be a coincidence."""
    spark = docs.sparkSession
    id_field = docs.schema["id"]
    listed = T.StructType([id_field, *(T.StructField(c, T.LongType()) for c in ("line", "hash")), T.StructField("telling", T.BooleanType())])
    lines = stored(spark, docs.mapInArrow(_list_lines, listed), "lines")
    place = F.struct("id", "line")
    firsts = stored(spark, lines.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")), "first-lines")

    # Exact copies. The table of first places is read back from storage, so a line found in a large share of all
    # documents is split over many tasks by adaptive execution.
    copied = firsts.filter("first <> last").select("hash", "first")
    exact = lines.select("id", "line", "hash", "telling").join(copied, "hash").filter(place != F.col("first"))
    exact = exact.select("id", "line", "first", F.lit(0).alias("changed"), "telling")

    near = _open_lines(docs, firsts)
    changed = near.select("hash", "first").join(_changed_lines(near), "hash")
    changed = changed.select("first.id", "first.line", F.col("near.first").alias("first"), "near.changed")
    return exact.unionByName(changed.withColumn("telling", F.lit(True))).distinct()


def _shared(spark: SparkSession, rows: DataFrame, key: str, each: int = 16) -> np.ndarray:
    """A filter that lets pass the keys found in different lines."""
    shared = rows.groupBy(key).agg(F.min("hash").alias("a"), F.max("hash").alias("b")).filter("a <> b").select(key)
    shared = stored(spark, shared, "shared-keys")
    bits = filter_bits(shared.count(), each)
    return wanted_ids(shared.select(F.col(key).bitwiseAND(F.lit(bits - 1)).alias("spot")), bits)


def _open_lines(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """The different lines that may have near-copies, with their ``first`` place and their ``words``.

    The texts are read twice, so that all others needn't be kept or joined.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    shared = _shared(spark, texts.mapInArrow(_list_runs, "run long, hash long"), "run", each=256)
    listed = texts.mapInArrow(_list_open(shared), "hash long, words binary").dropDuplicates(["hash"])
    return stored(spark, listed.join(firsts.select("hash", "first"), "hash"), "open-lines")


def _changed_lines(near: DataFrame) -> DataFrame:
    """The near-copies among some lines: ``hash`` and the earliest place found that each repeats, ``near``.

    First every line is compared with the earliest line at each of its keys. That settles all short lines. Long lines that
    are no near-copy of those are then compared with all earlier lines at their runs.
    """
    spark = near.sparkSession
    often = _how_often(near)
    key = [T.StructField("key", T.LongType()), T.StructField("missing", T.BooleanType())]
    listed = near.select("hash", "words").mapInArrow(_list_keys(often), "hash long, key long, missing boolean")
    shared = _shared(spark, listed, "key")
    keyed = near.mapInArrow(_list_keys(often, shared), T.StructType([near.schema["hash"], near.schema["first"], *key]))
    keyed = stored(spark, keyed, "variants")
    whole, longer = (F.min(F.when(F.col("missing") == m, F.struct("first", "hash"))) for m in (False, True))
    keys = keyed.groupBy("key").agg(whole.alias("whole"), longer.alias("longer"), F.count("*").alias("n"))
    keys = stored(spark, keys.filter("n > 1 AND whole IS NOT NULL"), "variant-keys")
    met = F.explode(F.array("whole", F.when(~F.col("missing"), F.col("longer")))).alias("e")
    pairs = keyed.join(keys, "key").select("hash", "first", met).filter(F.col("e.first") < F.col("first"))
    found = stored(spark, _near_copies(pairs.select("hash", F.col("e.hash").alias("first_hash")), near), "near-lines")

    fields = [*near.select("hash", "first").schema, key[0], *(T.StructField(c, T.LongType()) for c in ("size", *_BITS))]
    long = near.mapInArrow(_list_long(often), T.StructType(fields))
    sizes = long.groupBy("key").agg(F.count("*").alias("n")).filter("n > 2")  # of two, one was compared with the other
    long = stored(spark, long.join(sizes, "key").withColumn("blocks", F.expr(f"1 + n div {BLOCK}")).drop("n"), "long-lines")
    # The earliest line with about the same words is nearly always a near-copy. The others are needed only if it is none.
    left = long.join(found, "hash", "left_anti")
    alike = _alike(left, long).groupBy("hash").agg(F.min(F.struct("before", "first_hash")).alias("e"))
    more = stored(spark, _near_copies(alike.select("hash", "e.first_hash"), near), "near-long-lines")
    rest = _alike(left.join(more, "hash", "left_anti"), long).select("hash", "first_hash")
    return found.union(more).union(_near_copies(rest, near))


def _alike(some: DataFrame, lines: DataFrame) -> DataFrame:
    """The earlier lines that have a run in common with some lines, and nearly the same words.

    The lines at a common run are dealt out in blocks, so that many tasks compare them.
    """
    some = some.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).alias("a")
    block = F.expr("pmod(hash, blocks)").alias("block")
    others = lines.select("key", block, F.col("hash").alias("first_hash"), F.col("first").alias("before"), "size", *_BITS).alias("b")
    most = f"(least(a.size, b.size) div {WORDS_PER_CHANGE})"
    differ = " + ".join(f"bit_count(a.{c} ^ b.{c})" for c in _BITS)
    near = F.expr(f"b.before < a.first AND abs(a.size - b.size) <= {most} AND {differ} <= 2 * {most}")
    met = (F.col("a.key") == F.col("b.key")) & (F.col("a.block") == F.col("b.block")) & near
    return some.join(others, met).select("a.hash", "b.first_hash", "b.before")


def _copied_passages(docs: DataFrame) -> DataFrame:
    """The short lines that stand in a passage found earlier, too."""
    id_field = docs.schema["id"]
    longs = [T.StructField(c, T.LongType()) for c in ("line", "at", "hash")]
    listed = stored(docs.sparkSession, docs.mapInArrow(_list_passages, T.StructType([id_field, *longs])), "passages")
    place = F.struct("id", "at")
    firsts = listed.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    copied = stored(docs.sparkSession, firsts.filter("first <> last").select("hash", "first"), "copied-passages")
    return listed.join(copied, "hash").filter(place != F.col("first")).select("id", "line")


def _without_lines(text_at: int):
    """Cut the lines listed in the column before the last out of the texts; the last lists all repeated lines, and texts
    that have nothing else left are dropped."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, kept = [], []
            for text, gone, known in zip(*(batch.column(c) for c in (text_at, batch.num_columns - 2, batch.num_columns - 1))):
                text, gone = text.as_py(), gone.as_py()
                if gone:
                    gone, known = set(gone), set(known.as_py())
                    left = [(i, line) for i, line in enumerate(text.split("\n")) if i not in gone]
                    text = "\n".join(line for _, line in left)
                    kept.append(any(i not in known and line.strip(SPACES.decode()) for i, line in left))
                else:
                    kept.append(True)
                texts.append(text)
            columns = batch.columns[:-2]
            columns[text_at] = pa.array(texts, columns[text_at].type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-2]).filter(pa.array(kept, pa.bool_()))

    return run


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the lines that repeat an earlier one; every column is kept.

    Lines of fewer than eight words and 40 bytes, such as a closing bracket or "Yes.", repeat by chance. They are
    removed only where they stand in a copied passage of eight words or more. A document that has nothing but repeated
    lines left after that is dropped. One that lost no line is kept as it is.
    """
    texts = _texts(docs, id_col, text_col)
    with small_batches(docs.sparkSession):
        repeats = _repeats(texts).select("id", "line", F.col("telling").alias("gone"))
        passages = _copied_passages(texts).select("id", "line", F.lit(True).alias("gone"))
    line = F.col("line").cast("int")
    row, gone, known = (spare_name(docs, name) for name in ("row", "gone", "known"))
    marked = repeats.union(passages).groupBy(F.col("id").alias(row)).agg(
        F.collect_set(F.when(F.col("gone"), line)).alias(gone), F.collect_set(line).alias(known)
    )
    joined = docs.join(marked.filter(F.size(gone) > 0), F.col(id_col) == F.col(row), "left")
    joined = joined.select(*docs.columns, gone, known)
    return joined.mapInArrow(_without_lines(docs.columns.index(text_col)), docs.schema)
