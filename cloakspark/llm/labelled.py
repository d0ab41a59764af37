"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PER_CLASS = 3000
LONGEST = 20_000


def in_fold(id_col: Column, folds: int, fold: int) -> Column:
    """True for the ids of one of ``folds`` folds, told by the CRC-32 of the id as text; false for a null id."""
    return F.coalesce(F.pmod(F.crc32(id_col.cast("string")), F.lit(folds)) == fold, F.lit(False))


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    fold: tuple[int, int] | None = None,
    per_class: int = PER_CLASS,
    longest: int = LONGEST,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(text, label)`` for fitting: per class at most ``per_class`` labelled rows, picked by a hash of their id.

    ``fold`` = (folds, fold) names a fold that is kept out. Labels other than 0 and 1 are ignored, as are texts
    that are null or longer than ``longest`` characters. Only the picked ids, a bounded list, are sent to the
    tasks that read the texts, so texts are never shuffled.
    """
    rows = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    rows = rows.filter(F.col("id").isNotNull())
    if fold:
        rows = rows.filter(~in_fold(F.col("id"), *fold))
    picked = [
        rows.filter(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(per_class) for value in (0, 1)
    ]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return (
        texts.filter(F.length("text") <= longest)
        .join(F.broadcast(picked[0].union(picked[1])), "id")
        .select("text", "label")
    )
