"""Byte-level token ids from a rank file."""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import tiktoken

END_OF_DOCUMENT = 0
# Strings that are one token each, numbered after the ranks.
ADDED = ("<|endoftext|>",)
# How the vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content (base64 bytes and rank per line); built once per process."""
    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=merges,
                             special_tokens={token: len(merges) + i for i, token in enumerate(ADDED)})


# Very long white space, on which the encoding's own search gives up.
BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text; strings of added tokens are those tokens."""
    try:
        return encoding.encode(text, allowed_special="all")
    except ValueError:
        ids, done = [], 0
        for run in BLANKS.finditer(text):
            # White space leaves its last character to the word after it.
            last = run.end() == len(text) or text.startswith(ADDED, run.end())
            end = run.end() if last else run.end() - 1
            ids += encoding.encode(text[done:run.start()], allowed_special="all")
            ids += encoding._encode_single_piece(text[run.start():end])
            done = end
        return ids + encoding.encode(text[done:], allowed_special="all")
