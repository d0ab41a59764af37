"""Toxicity scores from a string-kernel support vector machine that sees through disguised insults.

The kernel of two words sums over the letter sequences of length four that both contain, gaps allowed: a sequence
counts less the further it is spread (Lodhi et al., "Text Classification using String Kernels", 2002). A word with
inserted or missing letters so keeps most of its likeness. Before that, letters are brought to one case, digits that
stand in for letters are read as those, other signs are dropped and lone letters in a row are joined, so that
``i.d.i.o.t``, ``1d10t`` and ``i d i o t`` read as one word.

Training takes a bounded sample of labelled texts. The words that explain why texts are toxic are picked greedily: each
pick covers the most toxic texts not covered yet, with clean texts counted against it. They and words of clean
texts train a support vector machine on Nystroem features (likeness to a few hundred landmark words). The machine is
linear in those features, and the features are linear in the sequences, so the trained model folds into one weight
per letter sequence. A text scores as its most insulting word does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cloakspark.llm.hashedgrams import calibrate, probability
from cloakspark.llm.stored import spare_name
from cloakspark.llm.textarrays import slices, text_bytes

SPREAD = 6  # letters that a sequence of four may span
DECAY = 0.7  # weight lost per letter spanned
LANDMARKS = 300
WITNESSES = 4  # insults looked for in each toxic text
SLICE = 1 << 18  # bytes scored at once; small enough to stay in the processor's cache
_OFFSETS = list(combinations(range(1, SPREAD), 3))

# Codes of bytes: 1-26 letters, 27-31 second bytes of other letters, 0 dropped, 255 a space.
_CODES = np.zeros(256, np.uint8)
_CODES[ord("a") : ord("z") + 1] = _CODES[ord("A") : ord("Z") + 1] = np.arange(1, 27)
for _digit, _letter in {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a"}.items():
    _CODES[ord(_digit)] = _CODES[ord(_letter)]
_CODES[0x80:0xC0] = 27 + np.arange(64) % 5
_CODES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 255


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letter codes of texts, where each word starts in them, and the text of each word."""
    data, bounds = text_bytes(texts)
    codes = _CODES[data]
    breaks = codes == 255
    breaks[bounds[:-1][bounds[:-1] < len(data)]] = True  # a text's first byte ends the word before it
    kept = (codes > 0) & (codes < 255)
    word = np.cumsum(breaks)[kept]
    spot = np.flatnonzero(kept)
    codes = codes[kept]
    if not len(codes):
        return codes, np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
    owner = np.searchsorted(bounds, spot[starts], "right") - 1
    single = np.diff(starts, append=len(codes)) == 1
    joined = np.zeros(len(starts), bool)
    joined[1:] = single[1:] & single[:-1] & (owner[1:] == owner[:-1])
    return codes, starts[~joined], owner[~joined]


def _scale(lengths: np.ndarray) -> np.ndarray:
    """What a word of each length is divided by, so that long words don't outweigh short ones."""
    total = np.zeros(len(lengths))
    for offsets in _OFFSETS:
        total += DECAY ** (2 * offsets[-1]) * np.maximum(lengths - offsets[-1], 0)
    return np.sqrt(np.maximum(total, 1e-9))


def _sequences(codes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each way to spread four letters: their first positions, their numbers and their weight."""
    n = len(codes)
    left = np.repeat(np.append(starts[1:], n), np.diff(starts, append=n)) - np.arange(n)
    wide = codes.astype(np.int32)
    for a, b, c in _OFFSETS:
        at = np.flatnonzero(left > c)
        yield at, (wide[at] << 15) | (wide[at + a] << 10) | (wide[at + b] << 5) | wide[at + c], DECAY**c


def word_scores(codes: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The machine's output for each word, before its offset."""
    if not len(starts):
        return np.zeros(0)
    total = np.zeros(len(codes), np.float32)
    for at, number, weight in _sequences(codes, starts):
        total[at] += weights[number] * np.float32(weight)
    return np.add.reduceat(total, starts) / _scale(np.diff(starts, append=len(codes)))


@dataclass(frozen=True)
class ToxicityModel:
    """A weight per letter sequence, the machine's offset, and the calibration of a text's highest output."""

    weights: np.ndarray
    offset: float
    fit: tuple[float, float]

    def score(self, texts: pa.Array) -> np.ndarray:
        codes, starts, owner = letters(texts)
        return probability(_highest(word_scores(codes, starts, self.weights) + self.offset, owner, len(texts)), self.fit)


def _highest(scores: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """The highest word score of each text, -1 (a clearly clean word) at least."""
    best = np.full(n, -1.0)
    np.maximum.at(best, owner, scores)
    return best


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            codes, starts, owner = letters(part["text"])
            raw, ends = codes.tobytes(), np.append(starts[1:], len(codes)).tolist()
            words = [set() for _ in range(len(part))]
            for i, a, b in zip(owner.tolist(), starts.tolist(), ends):
                if b - a > 3:
                    words[i].add(raw[a:b])
            lists = pa.array([sorted(w) for w in words], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([part["label"], lists], ["label", "words"])


def telling_words(owner: np.ndarray, word: np.ndarray, labels: np.ndarray, n_words: int, least: int = 3) -> np.ndarray:
    """Words that explain the toxic texts: each pick is found in the most toxic texts not explained yet.

    A text counts as explained by :data:`WITNESSES` words, so that insults used together are all found. A clean text
    with the word counts against it ten times. Picks end when none explains ``least`` more texts.
    """
    toxic = labels[owner] == 1
    against = 10 * np.bincount(word[~toxic], minlength=n_words)
    gain = np.bincount(word[toxic], minlength=n_words) - against
    first = np.searchsorted(owner, np.arange(len(labels) + 1))
    texts_of = np.argsort(word, kind="stable")
    begin = np.searchsorted(word[texts_of], np.arange(n_words + 1))
    needed = np.where(labels == 1, WITNESSES, 0)
    picks = []
    while len(gain) and gain[best := int(gain.argmax())] >= least:
        picks.append(best)
        texts = owner[texts_of[begin[best] : begin[best + 1]]]
        needed[texts] -= 1
        for i in texts[needed[texts] == 0]:
            gain[word[first[i] : first[i + 1]]] -= 1
        gain[best] = 0
    return np.array(picks, np.int64)


def _kernel_rows(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letter sequences of words in sparse form: word, sequence number, weight."""
    codes = np.frombuffer(b"".join(words), np.uint8)
    lengths = np.array([len(w) for w in words])
    starts = np.cumsum(lengths) - lengths
    owner, scale = np.repeat(np.arange(len(words)), lengths), _scale(lengths)
    parts = [(owner[at], number, weight / scale[owner[at]]) for at, number, weight in _sequences(codes, starts)]
    return tuple(np.concatenate([p[k] for p in parts]) for k in range(3))


def _disguised(words: list[bytes], random: np.random.Generator) -> list[bytes]:
    """The words with one foreign letter put inside each."""
    spots = [random.integers(2, len(w) - 1) for w in words]
    return [w[:at] + bytes([int(random.integers(1, 27))]) + w[at:] for w, at in zip(words, spots)]


def _machine(good: list[bytes], bad: list[bytes], seed: int = 5) -> tuple[np.ndarray, float]:
    """Weights per letter sequence and offset of a support vector machine that tells bad words from good ones."""
    random = np.random.default_rng(seed)
    bad = bad + _disguised(bad, random) + _disguised(bad, random)
    words = bad + good
    side = np.where(np.arange(len(words)) < len(bad), 1.0, -1.0)
    half = LANDMARKS // 2
    chosen = np.concatenate(
        [random.permutation(np.flatnonzero(side == s))[:half] for s in (1.0, -1.0)]
    )
    owner, number, value = _kernel_rows(words)
    likeness = np.zeros((len(words), len(chosen)))
    table = np.zeros(1 << 20)
    for k, landmark in enumerate(chosen):
        own = owner == landmark
        np.add.at(table, number[own], value[own])
        likeness[:, k] = np.bincount(owner, value * table[number], len(words))
        table[number[own]] = 0
    spread, axes = np.linalg.eigh(likeness[chosen])
    solid = spread > 1e-6 * max(spread.max(), 1e-12)
    to_features = axes[:, solid] / np.sqrt(spread[solid])
    features = np.column_stack((likeness @ to_features, np.ones(len(words))))
    cost = np.where(side > 0, 10.0 * max(len(good) / len(bad), 1), 10.0)
    ridge = np.eye(features.shape[1])
    ridge[-1, -1] = 1e-6
    fit = np.zeros(features.shape[1])
    for _ in range(30):  # Newton steps on the squared hinge loss
        near = side * (features @ fit) < 1
        x, c = features[near], cost[near]
        new = np.linalg.solve(ridge + (x * c[:, None]).T @ x, x.T @ (c * side[near]))
        if np.allclose(new, fit, atol=1e-6):
            break
        fit = new
    share = to_features @ fit[:-1]
    for k, landmark in enumerate(chosen):
        own = owner == landmark
        np.add.at(table, number[own], share[k] * value[own])
    return table.astype(np.float32), float(fit[-1])


def train_toxicity(sample: DataFrame, good_words: int = 6000, hard_words: int = 3000) -> ToxicityModel:
    """Fit on a bounded sample of ``(text, label)`` rows, label 1 meaning toxic.

    Four fifths of the texts train the machine, twice: the second time with the toxic texts' words that the first
    one found and the clean words it took for insults. The rest calibrates the score. Where nothing tells toxic
    texts apart, or one class is missing, every text gets the score 0.05.
    """
    rows = sample.mapInArrow(_distinct_words, "label int, words array<binary>").toArrow().combine_chunks()
    labels = rows["label"].to_numpy().astype(np.int64)
    lists = rows["words"].combine_chunks() if len(rows) else pa.array([], pa.list_(pa.binary()))
    flat = lists.flatten().dictionary_encode()
    vocabulary, word = flat.dictionary, flat.indices.to_numpy()
    owner = np.repeat(np.arange(len(rows)), np.diff(lists.offsets.to_numpy()) if len(rows) else 0)
    fitting = np.arange(len(rows)) % 5 != 0
    used = fitting[owner]
    least = max(4, int(0.01 * labels.sum()))
    picks = telling_words(owner[used], word[used], np.where(fitting, labels, 0), len(vocabulary), least)
    clean = np.unique(word[used & (labels[owner] == 0)])
    nothing = ToxicityModel(np.zeros(1 << 20, np.float32), 0.0, (0.0, float(np.log(0.05 / 0.95))))
    if not len(picks) or not len(clean):
        return nothing

    def spell(ids: np.ndarray) -> list[bytes]:
        return vocabulary.take(pa.array(ids)).to_pylist()

    codes = np.frombuffer(b"".join(vocabulary.to_pylist()), np.uint8)
    lengths = np.diff(np.frombuffer(vocabulary.buffers()[1], np.int32)[: len(vocabulary) + 1])
    starts = np.cumsum(lengths) - lengths
    random = np.random.default_rng(3)
    good = random.permutation(clean)[:good_words]
    weights, offset = _machine(spell(good), spell(picks))
    scores = word_scores(codes, starts, weights) + offset
    hard = clean[np.argsort(-scores[clean], kind="stable")[:hard_words]]
    is_clean = np.zeros(len(vocabulary), bool)
    is_clean[clean] = True
    counts = np.bincount(word[used & (labels[owner] == 1)], minlength=len(vocabulary))
    found = np.flatnonzero((scores > 0.5) & ~is_clean & (counts > 1))
    weights, offset = _machine(spell(np.union1d(good, hard)), spell(np.union1d(picks, found)[: 2 * good_words]))
    best = _highest((word_scores(codes, starts, weights) + offset)[word], owner, len(rows))
    held = ~fitting if len(set(labels[~fitting].tolist())) == 2 else fitting | True
    return ToxicityModel(weights, offset, calibrate(best[held], labels[held]))


def _score(model: ToxicityModel, text: str, keep_below: float | None = None, helper: bool = False) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, SLICE):
                score = model.score(part[text])
                if keep_below is None:
                    yield pa.RecordBatch.from_arrays([part["id"], pa.array(score)], ["id", "score"])
                else:
                    kept = part.filter(pa.array(score < keep_below))
                    yield kept.drop_columns([text]) if helper else kept

    return run


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_below: float | None = None,
) -> DataFrame:
    """One row per document: its id and ``score``, the probability (0 to 1) that it is toxic.

    With ``keep_below``, the documents that score below it instead, with all their columns. Only the text is read, and
    all of it. A null text and one without words of four letters score as clean. Repeated rows are scored each.
    """
    text = F.col(text_col).cast("string")
    if keep_below is not None:
        if (text_col, "string") in docs.dtypes:  # sent to the tasks once, as texts are most of a row
            return docs.mapInArrow(_score(model, text_col, keep_below), docs.schema)
        name = spare_name(docs, "words")
        return docs.select("*", text.alias(name)).mapInArrow(_score(model, name, keep_below, helper=True), docs.schema)
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    schema = T.StructType([texts.schema["id"], T.StructField("score", T.DoubleType())])
    return texts.mapInArrow(_score(model, "text"), schema).withColumnRenamed("id", id_col)
