"""Places in a text that look like passwords, access keys and other secrets.

Three kinds are told by their form: a value assigned to a telling name (``assign``), a cloud access key (``access``) and
a long hexadecimal number (``hex``). A fourth, ``entropy``, needs no telling form: a window slides over every long run of
key characters, and where its characters are spread as evenly as in a random string, the run holds a secret. How even
that is depends on the run's class of characters, since a random string of digits repeats more than one of letters.

Everything is an expression on the text's own row, so the scan needs no shuffle and no Python worker.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")  # spans that start together are listed in this order
VALUE = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SHORTEST_VALUE = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_NUMBER = r"[0-9a-f]{24,}"

WINDOW = 20
KEY_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
KEY_RUN = rf"[A-Za-z0-9+/_-]{{{WINDOW},}}"

# Bits of entropy that a window of random characters hardly ever falls short of, by the characters of the whole run.
LEAST_BITS = (
    (r"^[0-9]+$", 2.6),
    (r"^([0-9a-f]+|[0-9A-F]+)$", 2.9),
    (r"^([0-9a-z]+|[0-9A-Z]+)$", 3.5),
    (r"", 3.7),
)

# Runs that are no secrets however evenly their characters are spread.
ALLOWED = (
    r"^[A-Za-z]?[a-z]+$",  # a word
    r"^[A-Za-z]?[a-z]*([/_-]+[A-Za-z]?[a-z]*)+$",  # words joined to a path or a name
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # a universally unique id
    r"(?i)example|placeholder|changeme|abcdefgh|12345678",
)

_SCALE = 1_000_000  # entropies are summed as whole millionths, so that adding and taking away leaves no rounding error
_SPREAD = [round(_SCALE * n * math.log2(n)) if n else 0 for n in range(WINDOW + 1)]


def _located(text: Column, pattern: str, found: Column) -> Column:
    """``(start, end, match)`` of every match of a pattern, told by the lengths of the matches and what lies between."""
    between = F.split(text, pattern, -1)

    def place(state: Column, i: Column) -> Column:
        match = F.element_at(found, i)
        start = state["at"] + F.length(F.element_at(between, i))
        end = start + F.length(match)
        here = F.array(F.struct(start.alias("start"), end.alias("end"), match.alias("match")))
        return F.struct(end.alias("at"), F.concat(state["spans"], here).alias("spans"))

    none = F.expr("cast(array() AS array<struct<start: int, end: int, match: string>>)")
    begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    located = F.aggregate(F.sequence(F.lit(1), F.size(found)), begin, place, lambda state: state["spans"])
    return F.when(F.size(found) > 0, located).otherwise(none)


def _even_part(run: Column) -> Column:
    """``(first, last)``: from where to where the windows of a run are as even as random ones; null if none is.

    The entropy of a window follows from how often each character occurs in it. One step to the right adds one to a
    count and takes one from another.
    """
    characters = F.split(run, "")
    spread = F.array(*map(F.lit, _SPREAD))
    bits = F.coalesce(*(F.when(run.rlike(pattern), F.lit(bits)) for pattern, bits in LEAST_BITS))
    most = (F.lit(math.log2(WINDOW)) - bits) * WINDOW * _SCALE

    def step(state: Column, i: Column) -> Column:
        comes = F.instr(F.lit(KEY_CHARACTERS), F.element_at(characters, i))
        goes = F.when(i > WINDOW, F.instr(F.lit(KEY_CHARACTERS), F.element_at(characters, F.greatest(i - WINDOW, F.lit(1)))))
        goes = F.coalesce(goes, F.lit(0))  # place 0 of the counts stands for "none yet"
        more, fewer = F.get(state["counts"], comes), F.get(state["counts"], goes)
        change = F.get(spread, more + 1) - F.get(spread, more)
        change += F.when(goes > 0, F.get(spread, fewer - 1) - F.get(spread, fewer)).otherwise(0)
        total = state["total"] + F.when(comes == goes, 0).otherwise(change)
        counts = F.transform(
            state["counts"],
            lambda n, at: n + F.when(at == comes, 1).otherwise(0) - F.when((at == goes) & (goes > 0), 1).otherwise(0),
        )
        even = (i >= WINDOW) & (total <= most)
        return F.struct(
            counts.alias("counts"),
            total.alias("total"),
            F.coalesce(state["first"], F.when(even, i - WINDOW)).alias("first"),
            F.when(even, i).otherwise(state["last"]).alias("last"),
        )

    nothing = F.lit(None).cast("int")
    begin = F.struct(
        F.array_repeat(F.lit(0), len(KEY_CHARACTERS) + 1).alias("counts"),
        F.lit(0).alias("total"),
        nothing.alias("first"),
        nothing.alias("last"),
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.length(run)), begin, step, lambda state: F.struct(state["first"], state["last"])
    )


def _spans(kind: str, located: Column) -> Column:
    """Located matches as ``(start, kind, end)``, the kind by its place in the order of kinds."""
    order = F.lit(KINDS.index(kind))
    return F.transform(located, lambda m: F.struct(m["start"].alias("start"), order.alias("kind"), m["end"].alias("end")))


def find_secrets(docs: DataFrame, text_col: str = "text", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """The rows of ``docs``, each with its ``secrets``: an array of ``(start, kind, end)``, sorted by start, then kind.

    Places are counted in characters from 0, the end exclusive. Matches of one kind never overlap; those of different
    kinds may, since each kind is evidence of its own. ``allowed`` holds patterns of key runs that aren't reported as
    ``entropy``; it has no effect on the other kinds. A null text has no secrets. A column of ``docs`` that is called
    ``secrets`` is replaced; all others are kept, repeated rows too.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    patterns = {"assign": VALUE, "access": ACCESS_KEY, "hex": HEX_NUMBER, "entropy": KEY_RUN}
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "secrets")).alias("row")
    found = {kind: F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias(kind) for kind, pattern in patterns.items()}
    values = F.regexp_extract_all(text, F.lit(VALUE), F.lit(1)).alias("values")
    matched = docs.select(row, text.alias("text"), *found.values(), values)
    placed = matched.select("row", "values", *(_located(F.col("text"), patterns[k], F.col(k)).alias(k) for k in KINDS))
    assigned = F.filter("assign", lambda m, i: F.length(F.get("values", i)) >= SHORTEST_VALUE)
    runs = F.filter("entropy", lambda m: ~F.greatest(F.lit(False), *(m["match"].rlike(p) for p in allowed)))
    even = F.transform(runs, lambda m: F.struct(m["start"].alias("start"), _even_part(m["match"]).alias("part")))
    even = F.filter(even, lambda m: m["part"]["first"].isNotNull())
    even = F.transform(
        even,
        lambda m: F.struct((m["start"] + m["part"]["first"]).alias("start"), (m["start"] + m["part"]["last"]).alias("end")),
    )
    spans = F.concat(
        _spans("assign", assigned), _spans("access", F.col("access")), _spans("hex", F.col("hex")), _spans("entropy", even)
    )
    names = F.array(*map(F.lit, KINDS))
    named = F.transform(
        F.array_sort(spans),
        lambda s: F.struct(s["start"].alias("start"), F.get(names, s["kind"]).alias("kind"), s["end"].alias("end")),
    )
    return placed.select("row", named.alias("secrets")).select("row.*", "secrets")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
