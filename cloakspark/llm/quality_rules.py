"""Quality rules: fixed limits on counted properties of a text, and a learned verdict for what they let through.

The learned part is a logistic regression over hashed words and byte runs, trained on rows labelled for quality.
A fifth of the sample calibrates it, so its output is a probability and the limit on it keeps its meaning when
the model is trained again. Texts are scored in Arrow batches where they are read; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cloakspark.llm.hashedgrams import BITS, calibrate, mean_weights, probability, training_rows
from cloakspark.llm.textarrays import Words, slices, split_words, windows

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
LEAST_PROBABILITY = 0.5

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class LogisticModel:
    """A weight per feature bucket and the calibration of the mean weight; without labels it accepts every text."""

    weights: np.ndarray
    fit: tuple[float, float]

    def score(self, words: Words) -> np.ndarray:
        return probability(mean_weights(words, self.weights), self.fit)


def train_logistic(sample: DataFrame, epochs: int = 12, rate: float = 0.5, batch: int = 32) -> LogisticModel:
    """Fit on a bounded sample of ``(text, label)`` rows by stochastic gradient steps with a rate per weight.

    With rows of one class only, or none, there is nothing to tell apart: every text gets that class (1 if none).
    """
    labels, buckets, shares = training_rows(sample)
    weights = np.zeros(1 << BITS, np.float32)
    if len(set(labels.tolist())) < 2:
        return LogisticModel(weights, (0.0, 10.0 if not len(labels) or labels[0] == 1 else -10.0))
    n_fit = max(1, len(labels) * 4 // 5)
    seen = np.full(1 << BITS, 1e-8, np.float32)
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    for _ in range(epochs):
        for at in range(0, n_fit, batch):
            rows = range(at, min(at + batch, n_fit))
            sizes = [len(buckets[i]) for i in rows]
            spot = np.concatenate([buckets[i] for i in rows])
            share = np.concatenate([shares[i] for i in rows]) * 100
            owner = np.repeat(np.arange(len(sizes)), sizes)
            z = np.bincount(owner, weights[spot] * share, len(sizes))
            wrong = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[at : at + len(sizes)]) * balance[at : at + len(sizes)]
            step = np.bincount(spot, wrong[owner] * share, 1 << BITS).astype(np.float32) / len(sizes)
            seen += step * step
            weights -= rate * step / np.sqrt(seen)
    scores = np.array([float(weights[b] @ s) for b, s in zip(buckets, shares)])
    held = slice(n_fit, None) if len(set(labels[n_fit:].tolist())) == 2 else slice(None)
    return LogisticModel(weights, calibrate(scores[held], labels[held]))


def _line_repeats(words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    counts = np.zeros(len(words.bounds) - 1, np.int64)
    data = words.data.tobytes()
    for i, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
        lines = data[a:b].split(b"\n")
        if len(lines) > 1 and len(set(lines)) < len(lines):
            full = [line for line in lines if line.strip()]
            counts[i] = len(full) - len(set(full))
    return counts


def _repeated_words(words: Words) -> np.ndarray:
    """Words covered by runs of five words that occur twice or more in their text."""
    counts = np.zeros(len(words.bounds) - 1, np.int64)
    grams = windows(words.hashes, REPEAT_WINDOW)
    for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        own = grams[a : b - REPEAT_WINDOW + 1] if b - a > REPEAT_WINDOW else grams[:0]
        ordered = np.sort(own)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            spot = np.minimum(np.searchsorted(twice, own), len(twice) - 1)
            hits = np.flatnonzero(twice[spot] == own)
            counts[i] = np.minimum(np.diff(hits, append=hits[-1] + REPEAT_WINDOW), REPEAT_WINDOW).sum()
    return counts


def count_properties(words: Words) -> dict[str, np.ndarray]:
    """The counted properties of each text, by the names in :data:`COUNTS`."""

    def per_text(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(marked)))[words.bounds])

    # Code points of words: bytes that neither continue a character nor are one of the six spaces.
    begins = (words.data & 0xC0) != 0x80
    spaces = (words.data == 0x20) | ((words.data >= 0x09) & (words.data <= 0x0D))
    return {
        "n_words": words.counts,
        "word_chars": per_text(begins & ~spaces),
        "n_symbols": per_text(_IS_SYMBOL[words.data]),
        "n_dup_lines": _line_repeats(words),
        "n_repeat_words": _repeated_words(words),
    }


def _judge(model: LogisticModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part["text"])
                counts = count_properties(words)
                n, repeated = counts["n_words"], counts["n_repeat_words"]
                failed = (n < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * n)
                p = model.score(words)
                columns = [counts[c].astype(np.int64) for c in COUNTS] + [failed, ~failed & (p >= LEAST_PROBABILITY), p]
                yield pa.RecordBatch.from_arrays(
                    [part["id"], *map(pa.array, columns)], ["id", *COUNTS, "base_failed", "kept", "probability"]
                )

    return run


def judge_quality(docs: DataFrame, model: LogisticModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the counted properties, ``base_failed``, ``kept`` and the model's probability.

    A text fails the fixed limits with fewer than 10 words, or when more than 20 percent of its words lie in runs of
    five words that it repeats. What passes is kept if the model's probability of good quality is 0.5 or more. A
    null or empty text has no words and fails. Repeated rows are judged each; other columns are ignored.
    """
    texts = docs.selectExpr(f"`{id_col}` AS id", f"CAST(`{text_col}` AS string) AS text")
    fields = [texts.schema["id"], *(T.StructField(c, T.LongType()) for c in COUNTS)]
    fields += [T.StructField(c, T.BooleanType()) for c in ("base_failed", "kept")]
    schema = T.StructType([*fields, T.StructField("probability", T.DoubleType())])
    return texts.mapInArrow(_judge(model), schema).withColumnRenamed("id", id_col)
