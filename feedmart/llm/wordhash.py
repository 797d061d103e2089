"""Vectorised word and shingle hashes for a batch of texts.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. All arithmetic is
modulo 2**64, so a text has the same hashes on every executor.
"""

from __future__ import annotations

import functools

import numpy as np

PIECE_BYTES = 1 << 20
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def _hash_piece(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of every word in ``data``."""
    raw = np.frombuffer(data, np.uint8)
    size = 1 << max(10, int(len(raw)).bit_length())
    up, down = _powers(size)
    edge = np.diff(np.concatenate(([True], _WHITE[raw], [True])).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    total = np.concatenate(([_U(0)], np.cumsum(_BYTE[raw] * up[:len(raw)], dtype=np.uint64)))
    return starts, mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: list[str | None]) -> list[np.ndarray]:
    """The word hashes of each text, in order; null texts have none."""
    out: list[np.ndarray] = []
    batch: list[bytes] = []
    size = 0

    def flush() -> None:
        starts, hashes = _hash_piece(b"\n".join(batch))
        ends = np.cumsum([len(x) + 1 for x in batch])
        out.extend(np.split(hashes, np.searchsorted(starts, ends[:-1])))
        batch.clear()

    for text in texts:
        data = (text or "").encode("utf-8", "replace").lower()
        if batch and size + len(data) > PIECE_BYTES:
            flush()
            size = 0
        if len(data) > PIECE_BYTES:
            parts, at = [], 0
            while at < len(data):
                end = at + PIECE_BYTES
                while end < len(data) and not _WHITE[data[end]]:
                    end += 1
                parts.append(_hash_piece(data[at:end])[1])
                at = end
            out.append(np.concatenate(parts))
        else:
            batch.append(data)
            size += len(data) + 1
    if batch:
        flush()
    return out


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes of all runs of ``width`` words, sorted.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    if len(words) == 0:
        return words
    width = min(width, len(words))
    last = len(words) - width + 1
    acc = np.full(last, width, np.uint64)
    for k in range(width):
        acc = mix(acc * _U(_BASE) + words[k:k + last])
    return np.unique(acc)
