"""Hashed word and character n-grams of texts, for linear models over them.

A text's features are its words and its runs of four bytes (spaces included, so that word starts and ends count).
Each is hashed to a bucket: words to the lower half of the buckets, byte runs to the upper half. Each word also
counts in one of two fixed buckets, which tell whether it repeats one of the four words before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cloakspark.llm.textarrays import Words, slices, split_words

BITS = 18
RUN = 4
LOOK_BACK = 4


def _repeat_buckets(words: Words) -> np.ndarray:
    """1 for a word equal to one of the last few words of its text, else 0."""
    repeats = np.zeros(len(words.hashes), bool)
    owner = words.texts()
    for k in range(1, LOOK_BACK + 1):
        repeats[k:] |= (words.hashes[k:] == words.hashes[:-k]) & (owner[k:] == owner[:-k])
    return repeats.astype(np.int32)


def _word_buckets(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(65 - BITS)).astype(np.int32)


def _run_buckets(words: Words) -> np.ndarray:
    """The bucket of the run at each byte; a text's last bytes begin runs that reach into the next text."""
    data = np.concatenate((words.data, np.zeros(RUN - 1, np.uint8)))
    runs = np.lib.stride_tricks.sliding_window_view(data, RUN)
    runs = np.ascontiguousarray(runs).view("<u4").ravel()
    return ((runs * np.uint32(0x9E3779B1)) >> np.uint32(33 - BITS)).astype(np.int32) | np.int32(1 << (BITS - 1))


def _runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First and last (exclusive) byte that begins a run inside each text."""
    return words.bounds[:-1], np.maximum(words.bounds[1:] - RUN + 1, words.bounds[:-1])


def _sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of consecutive, possibly empty spans of an array."""
    sums = np.zeros(len(starts))
    filled = np.flatnonzero(ends > starts)
    if len(filled):
        edges = np.stack((starts[filled], ends[filled]), 1).ravel()
        sums[filled] = np.add.reduceat(np.append(values, 0), edges)[::2]
    return sums


def mean_weights(words: Words, weights: np.ndarray) -> np.ndarray:
    """The mean weight of each text's features; 0 for a text without any."""
    starts, ends = _runs(words)
    own = weights[_word_buckets(words)] + weights[_repeat_buckets(words)]
    total = _sums(own, words.first[:-1], words.first[1:])
    if len(words.data):
        total += _sums(weights[_run_buckets(words)], starts, ends)
    return total / np.maximum(2 * words.counts + ends - starts, 1)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part["text"])
            tokens, runs = _word_buckets(words), _run_buckets(words) if len(words.data) else np.zeros(0, np.int32)
            repeats = _repeat_buckets(words)
            rows = []
            for a, b, c, d in zip(words.first[:-1], words.first[1:], *_runs(words)):
                buckets, counts = np.unique(np.concatenate((tokens[a:b], repeats[a:b], runs[c:d])), return_counts=True)
                rows.append((buckets.tobytes(), (counts / max(counts.sum(), 1)).astype(np.float32).tobytes()))
            columns = [part["label"], *(pa.array([r[k] for r in rows], pa.binary()) for k in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["label", "buckets", "shares"])


def training_rows(sample: DataFrame) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Labels, feature buckets and feature shares of a bounded sample of ``(text, label)`` rows, in a fixed order."""
    rows = sample.mapInArrow(_counted, "label int, buckets binary, shares binary").toArrow()
    pairs = sorted(zip(rows["label"].to_pylist(), rows["buckets"].to_pylist(), rows["shares"].to_pylist()))
    order = np.random.default_rng(7).permutation(len(pairs))
    pairs = [pairs[i] for i in order]
    return (
        np.array([p[0] for p in pairs], np.float64),
        [np.frombuffer(p[1], np.int32) for p in pairs],
        [np.frombuffer(p[2], np.float32) for p in pairs],
    )


def calibrate(scores: np.ndarray, labels: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities (Platt scaling, fitted by Newton steps).

    Targets are drawn in from 0 and 1 by one imagined row of each class, which keeps separable scores finite.
    """
    n1, n0 = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    weight = np.where(labels == 1, 0.5 / max(n1, 1), 0.5 / max(n0, 1))
    scale = max(float(np.abs(scores).max(initial=0)), 1e-9)
    x = np.stack((scores / scale, np.ones(len(scores))), 1)
    fit = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        gradient = x.T @ (weight * (p - target)) + 1e-6 * fit
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        fit = fit - np.clip(np.linalg.solve(curve, gradient), -5, 5)
    return float(fit[0] / scale), float(fit[1])


def probability(scores: np.ndarray, fit: tuple[float, float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(fit[0] * scores + fit[1], -30, 30)))
