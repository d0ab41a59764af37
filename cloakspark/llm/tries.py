"""Double-array tries of word sequences, built and walked as numpy arrays.

A trie is two arrays. From state ``s`` the symbol ``c`` leads to ``t = base[s] ^ c``, if ``check[t] == s``. So one step of
millions of walkers is two array lookups. A word is three symbols, the bytes of its number in the trie's vocabulary: then
no state has over 256 successors, and all of them fit into one block of the arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BYTES = (16, 8, 0)  # how far to shift a word's number for each of its symbols


@dataclass
class Trie:
    """``vocabulary`` holds the sorted hashes of the words that occur in the trie; state 0 is the root."""

    vocabulary: np.ndarray
    base: np.ndarray
    check: np.ndarray

    def step(self, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow one word from each state: which walkers get on, and their new states."""
        alive = np.flatnonzero(words >= 0)
        states = states[alive]
        for shift in BYTES:
            ahead = self.base[states] ^ (words[alive] >> shift & 255)
            on = self.check[ahead] == states
            alive, states = alive[on], ahead[on]
        return alive, states


def build_trie(words: np.ndarray, sizes: np.ndarray) -> tuple[Trie, np.ndarray]:
    """The trie of some word sequences, and the state that accepts each.

    ``words`` holds the word hashes of all sequences, one after the other, ``sizes`` the number of words of each.
    """
    vocabulary, numbers = np.unique(words, return_inverse=True)
    if len(vocabulary) > 1 << 24:
        raise ValueError("a trie holds at most 16,777,216 different words")
    first = np.cumsum(sizes) - sizes
    # The plain tree: level by level, equal symbols after the same node are one node.
    node = np.zeros(len(sizes), np.int64)
    parents, symbols = [np.full(1, -1)], [np.zeros(1, np.int64)]
    count = 1
    for at in range(int(sizes.max(initial=0))):
        rest = np.flatnonzero(sizes > at)
        for shift in BYTES:
            symbol = numbers[first[rest] + at] >> shift & 255
            keys, place = np.unique(node[rest] << 8 | symbol, return_inverse=True)
            parents.append(keys >> 8)
            symbols.append(keys & 255)
            node[rest] = count + place
            count += len(keys)
    parent, symbol = np.concatenate(parents), np.concatenate(symbols)
    base, slot, length = _place(parent[1:], symbol[1:], count)
    check = np.full(length, -1, np.int32)
    check[slot[1:]] = slot[parent[1:]]
    bases = np.zeros(length, np.int32)
    bases[slot] = base
    return Trie(vocabulary, bases, check), slot[node]


def _place(parent: np.ndarray, symbol: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, int]:
    """A base for every node so that no two successors share a slot: random tries, those with most successors first."""
    order = np.argsort(parent, kind="stable")
    symbol = symbol[order]
    owners, first, size = np.unique(parent[order], return_index=True, return_counts=True)
    blocks = count // 160 + 2
    free = np.ones(blocks << 8, bool)
    free[0] = False  # the root
    claims = np.zeros(len(free), np.int64)
    base, slot = np.zeros(count, np.int64), np.zeros(count, np.int64)
    rng = np.random.default_rng(1)
    for most, least in ((256, 65), (64, 17), (16, 5), (4, 2), (1, 1)):
        left = np.flatnonzero((size <= most) & (size >= least))
        tries = 0
        while len(left):
            tries += 1
            if tries % 24 == 0:  # too crowded
                more = len(free) // 1024 + len(left) // 8 + 1 << 8
                free, claims = np.append(free, np.ones(more, bool)), np.append(claims, np.zeros(more, np.int64))
            n = size[left]
            begins = np.cumsum(n) - n
            child = np.repeat(first[left] - begins, n) + np.arange(n.sum())
            bases = rng.integers(0, len(free), len(left))
            slots = np.repeat(bases, n) ^ symbol[child]
            group = np.repeat(np.arange(len(left)), n)
            claims[slots] = group
            fits = np.logical_and.reduceat(free[slots] & (claims[slots] == group), begins)
            kept = np.repeat(fits, n)
            free[slots[kept]] = False
            base[owners[left[fits]]] = bases[fits]
            slot[order[child[kept]] + 1] = slots[kept]
            left = left[~fits]
    return base, slot, len(free)
