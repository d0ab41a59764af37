"""Classifiers by held-out accuracy, counted properties against plain Python, and benchmark items in documents."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cloakspark.llm import jobs
from cloakspark.llm.decontamination import benchmark_leaks, drop_leaking
from cloakspark.llm.labelled import labelled_sample
from cloakspark.llm.line_dedup import drop_repeated_lines
from cloakspark.llm.quality_classifier import score_quality, train_embeddings
from cloakspark.llm.quality_rules import COUNTS, judge_quality, train_logistic
from cloakspark.llm.toxicity import score_toxicity, train_toxicity
from tests.conftest import data_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [
    None, "", "  \n ", "a", "#$ | <b>\n#$ | <b>\n\n\n", "x y z u v " * 5, "é ü ß " * 12, "one\r\ntwo\r\none\r\n",
    "a b c d e f a b c d e g a b c d e", "word " * 30000,
]


def _counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, run in enumerate(runs) if len(words) < 100 and runs.count(run) > 1 for k in range(5)}
    seen, copies = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            copies += line in seen
            seen.add(line)
    n_repeated = len(words) if len(words) > 100 else len(repeated)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), copies, n_repeated


def test_counted_properties(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(ODD_TEXTS)], "doc_id int, text string, n_words int")
    labels = spark.createDataFrame([], "doc_id int, quality int")
    rows = judge_quality(docs, train_logistic(labelled_sample(docs, labels, "quality"))).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        want = _counts(ODD_TEXTS[row["doc_id"]])
        assert tuple(row[c] for c in COUNTS) == want
        assert row["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert row["kept"] != row["base_failed"]  # without labels every text that passes the limits is kept


@pytest.mark.parametrize("job", [jobs.toxicity_scores, jobs.quality_scores])
def test_held_out_accuracy(spark, job):
    tables = f"{data_root()}/sf0.1"
    label = "toxic" if job is jobs.toxicity_scores else "quality"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = job(spark, tables)
    held = scored.filter("held_out").join(labels, "doc_id")
    right = held.groupBy(label).agg(F.avg((F.col("predicted") == F.col(label)).cast("int")).alias("share")).collect()
    assert {r[label] for r in right} == {0, 1}
    assert min(r["share"] for r in right) > 0.85
    bounds = scored.agg(F.min("score"), F.max("score"), F.count("score"), F.count("*")).first()
    assert bounds[0] >= 0 and bounds[1] <= 1 and bounds[2] == bounds[3]


def test_disguised_insults(spark):
    # Invented sentences; the insults stand for the labelled ones of a real corpus.
    calm = "people walk along river under green trees while children count small boats near harbour".split()
    rows = [(" ".join(calm[i % 9 :] + calm[: i % 5]), 0) for i in range(60)]
    rows += [(" ".join(calm[i % 7 :] + [("blockhead", "nitwit", "numbskull")[i % 3]] + calm[: i % 4]), 1) for i in range(60)]
    model = train_toxicity(spark.createDataFrame(rows, "text string, label int"))
    bad = ["you n-i-t-w-i-t", "what a N I T W I T", "bl0ckhead", "blockxhead", "such numbskulls"]
    good = ["people count boats", None, "", "the river"]
    assert (model.score(pa.array(bad)) >= 0.5).all()
    assert (model.score(pa.array(good)) < 0.5).all()
    docs = spark.createDataFrame(list(enumerate(bad + good)), "doc_id int, text string").withColumn("score", F.lit("x"))
    assert {r[0] for r in score_toxicity(docs, model, keep_below=0.5).collect()} == set(range(len(bad), len(bad) + len(good)))


def test_training_without_rows_or_with_one_class(spark):
    docs = spark.createDataFrame([(1, "some text here"), (2, None)], "doc_id int, text string")
    for rows in ([], [("good words", 1)], [("bad words", 0)]):
        sample = spark.createDataFrame(rows, "text string, label int")
        for scored in (score_toxicity(docs, train_toxicity(sample)), score_quality(docs, train_embeddings(sample))):
            assert all(0 <= r["score"] <= 1 for r in scored.collect())


ITEM = "A train leaves the old station at 9 and travels 120 km to the coast with Maria and 14 friends on board"


def test_benchmark_items_with_other_values(spark):
    filler = "nobody had expected such weather in this part of the country before the harvest was over"
    docs = [
        (1, f"{filler}. {ITEM}. {filler}"),
        (2, f"{filler}. {ITEM.replace('120 km', '75 miles').replace('Maria', 'Peter').replace('9', '11')}. {filler}"),
        (3, filler),
        (4, None),
        (5, ""),
        (6, "A train leaves the old station"),
    ]
    docs = spark.createDataFrame(docs, "doc_id int, text string").withColumn("item_id", F.lit("other"))
    items = spark.createDataFrame([(7, ITEM), (8, None), (9, "too short"), (7, ITEM)], "item_id int, text string")
    leaks = benchmark_leaks(docs.drop("item_id"), items)
    assert {(r["doc_id"], r["item_id"], r["reworded"]) for r in leaks.collect()} == {(1, 7, False), (2, 7, True)}
    assert {r["doc_id"] for r in drop_leaking(docs, leaks).collect()} == {3, 4, 5, 6}
    assert benchmark_leaks(docs.drop("item_id"), items.limit(0)).count() == 0


def test_one_value_for_two_is_no_leak(spark):
    item = "first 10 apples then 20 pears then 10 apples again then 20 pears for the long road home"
    mixed = "first 5 apples then 6 pears then 7 apples again then 8 pears for the long road home"
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    docs = spark.createDataFrame([(1, item.replace("10", "3")), (2, mixed)], "doc_id int, text string")
    assert [r["doc_id"] for r in benchmark_leaks(docs, items).collect()] == [1]


def test_scores_ignore_the_rows_around(spark):
    """Made-up texts that end and begin with the same words, so that a look over the border would find repeats."""
    rows = [(i, " ".join(f"w{(i * k) % 7}" for k in range(1, 4 + i % 9)), i % 2) for i in range(300)]
    sample = spark.createDataFrame([r[1:] for r in rows], "text string, label int")
    embeddings, logistic = train_embeddings(sample), train_logistic(sample)
    found = []
    for order in (rows, rows[::-1]):
        docs = spark.createDataFrame([r[:2] for r in order], "doc_id int, text string").coalesce(1)
        scored = {r["doc_id"]: r["score"] for r in score_quality(docs, embeddings).collect()}
        judged = {r["doc_id"]: r["probability"] for r in judge_quality(docs, logistic).collect()}
        found.append([(scored[i], judged[i] or 0) for i in range(300)])
    assert found[0] == [pytest.approx(pair, abs=1e-9) for pair in found[1]]


def test_filters_keep_columns_with_any_name(spark):
    """Made-up columns that bear the names of helper columns."""
    names = ["gone", "known", "row", "words", "_text", "Text_"]
    docs = spark.createDataFrame([(1, "some plain words here", *names), (2, None, *names)], ["doc_id", "text", *names])
    labelled = spark.createDataFrame([], "text string, label int")
    kept = score_toxicity(docs, train_toxicity(labelled), keep_below=2.0)
    kept = drop_repeated_lines(drop_leaking(kept, spark.createDataFrame([(3,)], "doc_id int")))
    assert kept.columns == docs.columns and sorted(kept.collect()) == sorted(docs.collect())


def test_toxicity_filter_sends_texts_once(spark):
    """A text column goes to the tasks as it is; one of another type gets a copy as text, which is dropped again."""
    model = train_toxicity(spark.createDataFrame([], "text string, label int"))
    for kind, sent in (("string", 2), ("int", 3)):
        docs = spark.createDataFrame([(1, 7), (2, None)], "doc_id int, text int").withColumn("text", F.col("text").cast(kind))
        kept = score_toxicity(docs, model, keep_below=0.5)
        assert kept._jdf.queryExecution().analyzed().children().apply(0).output().size() == sent
        assert kept.schema == docs.schema and sorted(kept.collect()) == sorted(docs.collect())
