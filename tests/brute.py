"""Plain-Python versions of the token functions and graph components, used as brute-force references."""

from __future__ import annotations

import pyarrow.parquet as pq

M32 = 0xFFFFFFFF
# Murmur3 x86_32 multiplication constants, the mixing constant of each round and the finalizer constants.
C1, C2 = 0xCC9E2D51, 0x1B873593
ROUND_ADD = 0xE6546B64
FMIX1, FMIX2 = 0x85EBCA6B, 0xC2B2AE35
SEED = 42


def _signed(h: int) -> int:
    return h - (1 << 32) if h >= (1 << 31) else h


def _rotl(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & M32


def _mix_k(k: int) -> int:
    return (_rotl((k * C1) & M32, 15) * C2) & M32


def _mix_h(h: int, k: int) -> int:
    return (_rotl(h ^ k, 13) * 5 + ROUND_ADD) & M32


def _fmix(h: int, length: int) -> int:
    h ^= length
    h ^= h >> 16
    h = (h * FMIX1) & M32
    h ^= h >> 13
    h = (h * FMIX2) & M32
    return h ^ (h >> 16)


def murmur3_text(text: str | None) -> int:
    """Murmur3 of the UTF-8 bytes: whole little-endian words, then each tail byte sign-extended as a word."""
    if text is None:
        return SEED
    data = text.encode("utf-8")
    whole = len(data) - len(data) % 4
    h = SEED
    for i in range(0, whole, 4):
        h = _mix_h(h, _mix_k(int.from_bytes(data[i : i + 4], "little")))
    for b in data[whole:]:
        h = _mix_h(h, _mix_k((b - 256 if b >= 128 else b) & M32))
    return _signed(_fmix(h, len(data)))


def murmur3_bigint(value: int | None) -> int:
    """Murmur3 of the 8 little-endian bytes of a 64-bit integer."""
    if value is None:
        return SEED
    v = value & 0xFFFFFFFFFFFFFFFF
    h = _mix_h(SEED, _mix_k(v & M32))
    h = _mix_h(h, _mix_k(v >> 32))
    return _signed(_fmix(h, 8))


def poly31(text: str | None) -> int | None:
    """``h = 31 * h + u`` over UTF-16 code units, wrapped to a signed 32-bit int; NULL stays NULL."""
    if text is None:
        return None
    data = text.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i : i + 2], "big")) & M32
    return _signed(h)


def poly31_bigint(value: int | None) -> int | None:
    return None if value is None else poly31(str(value))


def rows(tables_dir: str, name: str) -> list[dict]:
    """All rows of one input table, read without Spark."""
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def components(edges: list[tuple[str, int]]) -> dict:
    """Union-find over a bipartite graph of ``("s", session)`` and ``("c", contact)`` nodes."""
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    return {x: find(x) for x in parent}
