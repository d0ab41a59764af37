"""Identifier tokens as built-in Spark column expressions.

Three token methods exist:

``murmur3``
    Spark's ``hash()``: 32-bit Murmur3 (x86_32) with seed 42. A bigint is hashed over its 8 little-endian
    bytes; a string over its UTF-8 bytes, whole 4-byte words first, then every remaining byte mixed as a word
    of its own, finished with the byte length. NULL gives the seed, 42, so every row without an identifier
    shares one token. The token depends on the column type (int 1, bigint 1 and ``'1'`` all differ), so callers
    cast to the type that every table agrees on first.

``murmur3_or_null``
    The same hash, except that a NULL identifier stays NULL.

``poly31``
    The JVM string hash: ``h = 31 * h + u`` over the UTF-16 code units of the text, modulo 2^32, read as a
    signed int. Numbers are hashed through their decimal text. NULL stays NULL. Collisions are easy
    (``'Aa'`` and ``'BB'`` share 2112).

All three are pure JVM expressions; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296
TWO_31 = 2147483648

TOKEN_METHODS = ("murmur3", "murmur3_or_null", "poly31")


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def murmur3_token(col: Column | str, cast: str | None = None) -> Column:
    """Spark's seeded Murmur3 hash of ``col``; NULL gives 42.

    ``cast`` names the type to hash as (``"bigint"`` for contact numbers, ``"string"`` for session ids) so that
    a table storing the identifier as int and another storing it as bigint still produce equal tokens.
    """
    c = _as_column(col)
    if cast is not None:
        c = c.cast(cast)
    return F.hash(c)


def murmur3_token_or_null(col: Column | str, cast: str | None = None) -> Column:
    """Murmur3 token that keeps NULL identifiers NULL instead of mapping them all to 42."""
    c = _as_column(col)
    if cast is not None:
        c = c.cast(cast)
    return F.when(c.isNotNull(), F.hash(c))


def poly31_token(col: Column | str) -> Column:
    """JVM string hash of the text form of ``col`` as an int; NULL stays NULL.

    The text is encoded as UTF-16BE and read four hex digits (one code unit) at a time, so characters outside
    the Basic Multilingual Plane contribute their two surrogate units exactly as the JVM does. The fold runs in
    a bigint that never overflows (31 * (2^32 - 1) + 65535 < 2^63), and the final value is shifted into the
    signed range before the cast so that ANSI mode never sees an overflow.
    """
    text = _as_column(col).cast("string")
    units = F.regexp_extract_all(F.hex(F.encode(text, "UTF-16BE")), F.lit("([0-9A-F]{4})"), 1)
    folded = F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda h, u: (h * 31 + F.conv(u, 16, 10).cast("bigint")) % TWO_32,
    )
    signed = F.when(folded >= TWO_31, folded - TWO_32).otherwise(folded)
    return F.when(text.isNotNull(), signed.cast("int"))


def token_expr(col: Column | str, method: str, cast: str | None = None) -> Column:
    """Token of ``col`` by ``method`` (one of :data:`TOKEN_METHODS`).

    ``cast`` applies to the Murmur3 methods; poly31 always hashes the decimal or plain text form.
    """
    if method == "murmur3":
        return murmur3_token(col, cast)
    if method == "murmur3_or_null":
        return murmur3_token_or_null(col, cast)
    if method == "poly31":
        c = _as_column(col)
        if cast is not None:
            c = c.cast(cast)
        return poly31_token(c)
    raise ValueError(f"unknown token method {method!r}; expected one of {TOKEN_METHODS}")
