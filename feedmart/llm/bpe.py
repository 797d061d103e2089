"""Fast ids of byte-level BPE tokenizers.

A single space before a non-space character always starts a new token. So a text can be cut at
its spaces, frequent words are looked up, and only the others are encoded, together in one call.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The split pattern of byte-level BPE vocabularies of this kind.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
CACHED_WORDS = 300_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BpeEncoder:
    """The ids that ``tokenizers`` gives for a byte-level BPE file, without its special tokens around."""

    def __init__(self, definition: str):
        self.full = Tokenizer.from_str(definition)
        model = json.loads(definition)
        self.specials = [t["content"] for t in model.get("added_tokens", [])]
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items()
                 if token not in set(self.specials)}
        self.quick = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.spaced = np.zeros(max(ranks.values()) + 1, bool)
        self.spaced[[i for token, i in ranks.items() if token[:1] == b" "]] = True
        self.words: dict[str, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.quick.encode_ordinary(text), "<u4")

    def encode(self, text: str) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit bytes."""
        if any(s in text for s in self.specials):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if LOOSE_SPACE.search(text):
            return self._encode(text).tobytes()
        first, *words = text.split(" ")
        found = list(map(self.words.get, words))
        if None in found:
            places = [k for k, ids in enumerate(found) if ids is None]
            ids = self._encode(" " + " ".join([words[k] for k in places]))
            data, starts = ids.tobytes(), (4 * np.flatnonzero(self.spaced[ids])).tolist()
            keep = len(self.words) < CACHED_WORDS
            for k, begin, end in zip(places, starts, [*starts[1:], len(data)]):
                found[k] = data[begin:end]
                if keep:
                    self.words[words[k]] = found[k]
        return self._encode(first).tobytes() + b"".join(found)


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> BpeEncoder:
    return BpeEncoder(definition)
