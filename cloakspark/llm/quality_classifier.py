"""Quality scores from supervised subword embeddings.

Every hashed word and byte run has a learned vector. A document is the average of its features' vectors, and a
softmax over that average gives the class. Vectors and output weights are trained together by stochastic gradient
descent in numpy on a bounded labelled sample. Since the output is linear in the average, each vector's part in
the decision is one number, computed once after training; scoring then averages those numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cloakspark.llm.hashedgrams import BITS, calibrate, mean_weights, probability, training_rows
from cloakspark.llm.textarrays import slices, split_words

DIMENSIONS = 8


@dataclass(frozen=True)
class EmbeddingModel:
    """``vectors`` per feature bucket, ``output`` weights per class, and the calibration of their difference."""

    vectors: np.ndarray
    output: np.ndarray
    fit: tuple[float, float]

    def bucket_scores(self) -> np.ndarray:
        """What each bucket adds to the score of class 1 over class 0."""
        return self.vectors @ (self.output[:, 1] - self.output[:, 0])


def train_embeddings(sample: DataFrame, epochs: int = 8, rate: float = 0.5, seed: int = 11) -> EmbeddingModel:
    """Fit on a bounded sample of ``(text, label)`` rows.

    With rows of one class only every text gets that class; without any rows every score is 0.5.
    """
    labels, buckets, shares = training_rows(sample)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (1 << BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output = np.zeros((DIMENSIONS, 2), np.float32)
    classes = set(labels.tolist())
    if len(classes) < 2:
        return EmbeddingModel(vectors, output, (0.0, 10.0 * (2 * labels[0] - 1) if classes else 0.0))
    n_fit = max(1, len(labels) * 4 // 5)
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    total = epochs * n_fit
    for epoch in range(epochs):
        for at, i in enumerate(random.permutation(n_fit)):
            step = rate * balance[i] * (1 - (epoch * n_fit + at) / total)
            bucket, share = buckets[i], shares[i]
            hidden = share @ vectors[bucket]
            z = hidden @ output
            wrong = np.exp(z - z.max())
            wrong /= wrong.sum()
            wrong[int(labels[i])] -= 1
            back = output @ wrong
            output -= (step * np.outer(hidden, wrong)).astype(np.float32)
            # A feature moves by its share of the text, scaled up so that long texts still train their features.
            vectors[bucket] -= (step * 30 * share)[:, None].astype(np.float32) * back.astype(np.float32)
    part = vectors @ (output[:, 1] - output[:, 0])
    scores = np.array([float(part[b] @ s) for b, s in zip(buckets, shares)])
    held = slice(n_fit, None) if len(set(labels[n_fit:].tolist())) == 2 else slice(None)
    return EmbeddingModel(vectors, output, calibrate(scores[held], labels[held]))


def _score(weights: np.ndarray, fit: tuple[float, float]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                score = probability(mean_weights(split_words(part["text"]), weights), fit)
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(score)], ["id", "score"])

    return run


def score_quality(docs: DataFrame, model: EmbeddingModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``score``, the probability (0 to 1) that its quality is good.

    Only the text is read. A null or empty text has no features and gets the score of an all-zero average.
    Repeated rows are scored each; other columns are ignored.
    """
    texts = docs.selectExpr(f"`{id_col}` AS id", f"CAST(`{text_col}` AS string) AS text")
    schema = T.StructType([texts.schema["id"], T.StructField("score", T.DoubleType())])
    scored = texts.mapInArrow(_score(model.bucket_scores().astype(np.float32), model.fit), schema)
    return scored.withColumnRenamed("id", id_col)
