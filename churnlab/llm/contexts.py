"""Context trees over the bytes of words: next-byte costs with fall-back to shorter contexts.

A word is coded as its bytes and one end mark, seen from a start mark; contexts
do not reach past the start of the word.  So the cost of a text is the sum over
its words, and each distinct word is costed once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from churnlab.llm.words import word_bytes

# Bytes that never occur in UTF-8 text.
START, END = b"\xff", b"\xfe"
UNIFORM_BITS = 8.0


def byte_grams(words: pa.Array, longest: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For every byte after a start mark: the 1 to ``longest`` bytes that end there, packed in integers.

    Returns one key array per length (newest byte lowest), how many bytes each
    position can see of its own word, and the word of each position.
    """
    data, offsets = word_bytes(words, START, END)
    length = np.diff(offsets)
    word = np.repeat(np.arange(len(words)), length)
    depth = np.arange(len(data)) - np.repeat(offsets[:-1], length) + 1
    keys, key = [], np.zeros(len(data), np.int64)
    for n in range(longest):
        older = np.zeros(len(data), np.int64)
        older[n:] = data[:len(data) - n] if n else data
        key = key | (older << (8 * n))
        keys.append(key)
    return keys, depth, word


def suffix(keys: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes of packed keys."""
    return keys & ((1 << (8 * length)) - 1)


def find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of keys in a sorted table, and which of them are there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class ContextCosts:
    """Bits to code a byte after its longest known context, for one or more models at once.

    ``symbols[n]`` holds sorted keys of n + 1 bytes (context and next byte) with
    their bits per model; ``escapes[n]`` sorted contexts of n bytes with the bits
    of leaving them for the next shorter one.
    """

    def __init__(self, symbols: list[tuple[np.ndarray, np.ndarray]],
                 escapes: list[tuple[np.ndarray, np.ndarray]], models: int):
        self.symbols, self.escapes, self.models = symbols, escapes, models

    def of_words(self, words: pa.Array) -> np.ndarray:
        """Bits of each word (rows) under each model (columns)."""
        keys, depth, word = byte_grams(words, len(self.symbols))
        total = np.zeros((len(words), self.models))
        open_ = np.flatnonzero(depth > 1)  # the start mark itself is given
        for n in range(len(self.symbols) - 1, -1, -1):
            reach = depth[open_] > n
            now = open_[reach]
            table, bits = self.symbols[n]
            at, known = find(table, keys[n][now])
            self._add(total, word[now[known]], bits[at[known]])
            left = now[~known]
            table, bits = self.escapes[n]
            at, known = find(table, keys[n][left] >> 8)
            self._add(total, word[left[known]], bits[at[known]])
            open_ = np.concatenate([open_[~reach], left])
        self._add(total, word[open_], np.full((len(open_), self.models), UNIFORM_BITS))
        return total

    def _add(self, total: np.ndarray, word: np.ndarray, bits: np.ndarray) -> None:
        for model in range(self.models):
            total[:, model] += np.bincount(word, bits[:, model], len(total))
