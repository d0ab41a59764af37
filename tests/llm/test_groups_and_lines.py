"""Near-copies of documents and lines against brute-force versions over small, awkward corpora."""

from __future__ import annotations

import random

import pytest

from cloakspark.llm.line_dedup import drop_repeated_lines, repeated_lines, words_changed
from cloakspark.llm.ngram_join import keys_in_common, near_duplicate_groups

SCHEMA = "doc_id bigint, text string, node string, id int, keys string"


def _corpus(seed: int) -> list[tuple]:
    """Invented texts: copies with more and more words changed, tiny ones, and rows that are easily mishandled."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for size in (6, 9, 14, 20, 40, 120, 400):
        for _ in range(4):
            base = [rng.choice(words) for _ in range(size)]
            texts.append(" ".join(base))
            for changes in range(1, 9):
                copy = list(base)
                for at in rng.sample(range(size), min(size, max(1, changes * size // 60))):
                    copy[at] = rng.choice(words)
                texts.append(" ".join(copy))
    shared = " ".join(rng.choice(words) for _ in range(12))
    texts += [f"{shared}\n" + " ".join(rng.choice(words) for _ in range(rng.randrange(3, 60))) for _ in range(40)]
    texts += [None, "", " \n\t", "one", "one", "ONE", "one two three four", "a b c d e", "A  b\nc d\te", "  x", "é " * 30]
    rng.shuffle(texts)
    return [(i * 7 % 1009, t, "x", 1, None) for i, t in enumerate(texts)]


def _shingles(text: str | None) -> frozenset:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def _groups(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    sets = {r[0]: _shingles(r[1]) for r in rows}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[a] < label[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[b] = label[a]
                    changed = True
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_those_of_all_pairs(spark, seed):
    rows = _corpus(seed)
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _groups(rows)


def test_groups_of_repeated_rows_and_null_ids(spark):
    text = "a text of six words exactly"
    rows = [(5, text), (5, text), (None, text), (3, text), (None, None), (9, None)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(((r[0] or 0, r[1], r[2] or 0) for r in found)) == [
        (0, 0, 0), (0, 2, 3), (3, 2, 3), (5, 2, 3), (5, 2, 3), (9, 0, 9),
    ]


def test_keys_of_one_document_are_left_out_before_the_join(spark):
    rows = [(node, [node * 1000 + i for i in range(-3, 60)] + [-7, 5] * (node % 50 == 0)) for node in range(-500, 500)]
    nodes = spark.createDataFrame([*rows, (500, [])], "node bigint, keys array<bigint>")
    sharing = spark.createDataFrame([(-7, 20), (5, 20)], "key bigint, sharing bigint")
    found = [tuple(r) for r in keys_in_common(nodes, sharing).collect()]
    wanted = {(node, key) for node, keys in rows for key in keys if key in (-7, 5)}
    assert wanted <= set(found) and len(found) < 100


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(empty).count() == 0
    assert repeated_lines(empty).count() == 0
    assert drop_repeated_lines(empty).columns == empty.columns


def _edits_apart(x: list[str], y: list[str]) -> bool:
    if x == y:
        return True
    if len(x) == len(y):
        return sum(a != b for a, b in zip(x, y)) == 1
    shorter, longer = sorted((x, y), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


@pytest.mark.parametrize("seed", [3, 4])
def test_lines_equal_those_of_all_pairs(spark, seed):
    rng = random.Random(seed)
    words = "a b c d e f".split()
    lines = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randrange(7, 14))]
        lines += [base, base, base[:3] + ["x"] + base[3:], base[:-1], ["y", *base[1:]], base[:6] + ["z"] + base[7:]]
    rng.shuffle(lines)
    rows = [(i, "\n".join("  ".join(line) for line in lines[4 * i : 4 * i + 4]) + "\n\nend", None, 2, "k") for i in range(18)]
    rows += [(100, None, None, 2, "k"), (101, "", None, 2, "k")]
    places = [(i, k, line.split()) for i, text, *_ in rows for k, line in enumerate((text or "").split("\n"))]
    places = [p for p in places if p[2]]
    want = {}
    for n, (i, k, line) in enumerate(places):
        before = [other for *_, other in places[:n]]
        if line in before:
            want[i, k] = 0
        elif len(line) >= 8 and any(_edits_apart(line, other) for other in before if len(other) >= 8):
            want[i, k] = 1
    docs = spark.createDataFrame(rows, SCHEMA)
    found = repeated_lines(docs).collect()
    assert {(r["doc_id"], r["line"]): r["changed"] for r in found} == want
    assert all((r["first_id"], r["first_line"]) < (r["doc_id"], r["line"]) for r in found)

    kept = {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs).collect()}
    for i, text, *_ in rows:
        texts = [] if text is None else text.split("\n")
        gone = {k for k, x in enumerate(texts) if (i, k) in want and len(x.split()) >= 8}
        left = [k for k in range(len(texts)) if k not in gone]
        if gone and all((i, k) in want or not texts[k].split() for k in left):
            assert i not in kept
        else:
            assert kept[i] == (None if text is None else "\n".join(texts[k] for k in left))


def test_short_lines(spark):
    """Made-up texts: short lines are removed with the passage they were copied in, and left where they stand alone."""
    poem = "Rain on the roof\nwind at the door\n\nand nobody home"
    licence = "Licensed under the Apache License, Version 2.0."
    unspaced = "\u96e8" * 20
    rows = [
        (1, f"{poem}\n{licence}\n{unspaced}\nYes."),
        (2, f"A new start\n{poem}\nNo.\nYes."),
        (3, f"Something else\n{licence}\n{unspaced}\nYes."),
        (4, poem),
        (5, f"{licence}\nYes."),
        (6, "Yes."),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {(r["doc_id"], r["line"]) for r in repeated_lines(docs).collect()}
    assert found == {(2, 1), (2, 2), (2, 4), (2, 6), (3, 1), (3, 2), (3, 3), (4, 0), (4, 1), (4, 3), (5, 0), (5, 1), (6, 0)}
    kept = {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs).collect()}
    assert kept == {1: rows[0][1], 2: "A new start\n\nNo.\nYes.", 3: "Something else", 6: "Yes."}


def test_short_line_inside_a_copied_passage(spark):
    """Made-up texts: the middle line neither begins nor ends eight copied words."""
    verse = "red sun rising\nover the hill\nday is here"
    docs = spark.createDataFrame([(1, f"Mine\n{verse}\nLast"), (2, f"Yours\n{verse}\nFinal")], "doc_id int, text string")
    assert {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs).collect()} == {
        1: f"Mine\n{verse}\nLast", 2: "Yours\nFinal",
    }


def _distance(x: list[str], y: list[str]) -> int:
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        last, row[0] = row[0], i
        for k, b in enumerate(y, 1):
            last, row[k] = row[k], min(row[k] + 1, row[k - 1] + 1, last + (a != b))
    return row[-1]


def test_long_lines_equal_those_of_all_pairs(spark):
    """Made-up lines with more and more words changed; all share a passage, so the first at an anchor is often no copy."""
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(20)]
    lines = []
    for size in (19, 20, 21, 40, 60, 110):
        for _ in range(3):
            base = passage + [f"w{rng.randrange(900)}" for _ in range(size)]
            lines.append(base)
            for changes in range(1, 9):
                copy = list(base)
                for _ in range(changes):
                    at = rng.randrange(len(copy))
                    copy[at : at + rng.randrange(2)] = [f"x{rng.randrange(900)}"] * rng.randrange(2)
                lines.append(copy)
    rng.shuffle(lines)
    want = set()
    for n, line in enumerate(lines):
        for other in lines[:n]:
            most = max(1, min(len(line), len(other)) // 20)
            apart = _distance(line, other)
            assert words_changed(*(" ".join(x).encode() for x in (line, other))) == (apart if apart <= most else None)
            if apart <= most:
                want.add(n)
    docs = spark.createDataFrame([(n, " ".join(line)) for n, line in enumerate(lines)], "doc_id bigint, text string")
    found = repeated_lines(docs).collect()
    assert {r["doc_id"] for r in found} == want and len(found) == len(want)
    assert all(r["changed"] == _distance(lines[r["doc_id"]], lines[r["first_id"]]) for r in found)


def test_near_copies_among_many_lines_with_a_common_passage(spark):
    """Made-up lines: forty share a passage, and each of the last ones is a near-copy of one that isn't the earliest."""
    rng = random.Random(6)
    passage = [f"p{i}" for i in range(45)]
    lines = [passage + [f"w{rng.randrange(9000)}" for _ in range(15)] for _ in range(40)]
    copies = []
    for line in lines[20:]:
        copy = list(line)
        for at in (47, 52, 57):  # so every run of words that only these two lines have is short
            copy[at] = f"x{rng.randrange(9000)}"
        copies.append(copy)
    docs = spark.createDataFrame([(n, " ".join(x)) for n, x in enumerate(lines + copies)], "doc_id bigint, text string")
    found = {r["doc_id"]: (r["first_id"], r["changed"]) for r in repeated_lines(docs).collect()}
    assert found == {40 + n: (20 + n, 3) for n in range(20)}
    assert {r["doc_id"] for r in drop_repeated_lines(docs).collect()} == set(range(40))


def test_words_changed():
    assert words_changed(b"a b c", b"a x c") == words_changed(b"a b c", b"a c") == 1 and words_changed(b"a b", b"a  b") == 0
    assert words_changed(b"a b c", b"b c a") is None and words_changed(b"a b c d", b"a b") is None
