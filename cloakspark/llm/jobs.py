"""Ready-made jobs over the tables of a corpus: ``documents``, ``labels`` and ``benchmark`` as Parquet in one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakspark.llm.decontamination import benchmark_leaks
from cloakspark.llm.labelled import in_fold, labelled_sample
from cloakspark.llm.line_dedup import repeated_lines
from cloakspark.llm.ngram_join import near_duplicate_groups
from cloakspark.llm.packing import pack_documents
from cloakspark.llm.phrases import collocations
from cloakspark.llm.quality_classifier import score_quality, train_embeddings
from cloakspark.llm.quality_rules import COUNTS, judge_quality, train_logistic
from cloakspark.llm.ranked_search import search
from cloakspark.llm.secrets import find_secrets, listed
from cloakspark.llm.sharding import assign_shards
from cloakspark.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from cloakspark.session import ship_package

TOXIC_FOLDS = (5, 0)  # folds by id, and the one that tests the model
QUALITY_FOLDS = (3, 1)
SHARDS = 8
TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the corpus; the session's workers get this package first, since most jobs run Python on them."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """The toxicity model trained on the labelled documents of a corpus, without the test fold."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return train_toxicity(labelled_sample(docs, labels, "toxic", TOXIC_FOLDS))


def _predicted(scored: DataFrame, folds: tuple[int, int]) -> DataFrame:
    return scored.select(
        "doc_id",
        in_fold(F.col("doc_id"), *folds).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; ``held_out`` marks those whose labels the model never saw."""
    docs = read_table(spark, tables_dir, "documents")
    return _predicted(score_toxicity(docs, toxicity_model(spark, tables_dir)), TOXIC_FOLDS)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document; ``held_out`` marks those whose labels the model never saw."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = train_embeddings(labelled_sample(docs, labels, "quality", QUALITY_FOLDS))
    return _predicted(score_quality(docs, model), QUALITY_FOLDS)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counted properties of every document and whether the quality rules keep it."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    judged = judge_quality(docs, train_logistic(labelled_sample(docs, labels, "quality")))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "probability")


def shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, and where one more shard would put it."""
    placed = assign_shards(read_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def repeated_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the corpus that repeats an earlier one."""
    return repeated_lines(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-copies that each document belongs to."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return benchmark_leaks(docs, benchmark)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its token ids.

    The environment variable TOKENIZER_DIR names the folder that holds the tokenizer file.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    packed = pack_documents(read_table(spark, tables_dir, "documents"), path)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets, with a checksum of those that are told by their form alone."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    formal = F.filter("secrets", lambda s: s["kind"] != "entropy")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")
    ]
    return found.select("doc_id", *counts, F.sha2(listed(formal), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return search(docs, benchmark)


def mined_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, tables_dir, "documents"))
