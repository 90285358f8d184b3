"""Token ids of texts under a public byte-level BPE vocabulary.

Byte-level BPE never merges across the start of a word, and a word carries the
space before it. So a text is cut at its single spaces, and the ids of each
distinct piece are worked out once per worker and reused.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The vocabulary's split pattern.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPECIAL = "<|endoftext|>"
# A space that ends the text or stands before more white space joins it in one
# token, so such a text is not cut.
JOINED_SPACE = re.compile(r" (?:\s|\Z)")

MAX_CACHED = 1_000_000


def byte_ranks(tokenizer_file: str) -> dict[bytes, int]:
    """The vocabulary as byte strings with their ids, which are also merge ranks.

    Byte-level vocabularies write a byte that prints as its Latin-1 character
    and the others, in order, as the characters from U+0100.
    """
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    to_byte = {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    return {bytes(map(to_byte.__getitem__, token)): i for token, i in vocabulary.items() if token != SPECIAL}


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # The same merges without the cost of character offsets.
        self.merges = tiktoken.Encoding(
            "words", pat_str=PATTERN, mergeable_ranks=byte_ranks(tokenizer_file), special_tokens={})
        self.after_space: dict[str, bytes] = {}

    def _merged(self, text: str) -> bytes:
        return np.array(self.merges.encode_ordinary(text), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if SPECIAL in text:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if JOINED_SPACE.search(text):
            return self._merged(text)
        first, *rest = text.split(" ")
        known = self.after_space
        try:
            return self._merged(first) + b"".join([known[p] for p in rest])
        except KeyError:
            pass
        if len(known) > MAX_CACHED:
            known.clear()
        for part in set(rest).difference(known):
            known[part] = self._merged(f" {part}")
        return self._merged(first) + b"".join([known[p] for p in rest])


@functools.cache
def encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per worker process, so its lookups serve every batch."""
    return TextEncoder(tokenizer_file)
