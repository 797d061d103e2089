"""SentencePiece encoding and decoding for BPE models, as a streaming Viterbi search.

Every prefix of a text ends in exactly one piece of its encoding: the one that merging leaves apart
from the last piece before it. So the search keeps, for each position, a pointer to where that
piece starts. A piece reaches no further than the longest one of the vocabulary, and as soon as the pointers of
all positions in this window lead to one boundary, the ids before it are final and leave memory.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from feedmart.llm.batches import broadcast_to_tasks, slices

SPACE = "▁"
CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
COMMIT_EVERY = 64
CACHED_WORDS = 150_000
CACHED_PARTS = 250_000
CACHED_PAIRS = 300_000


class PieceCodec:
    """Ids and texts of a SentencePiece BPE model with byte fallback; the library only reads the file."""

    def __init__(self, model: bytes):
        source = SentencePieceProcessor(model_proto=model)
        every = range(source.get_piece_size())
        self.bytes = {int(source.id_to_piece(i)[1:-1], 16): i for i in every if source.is_byte(i)}
        plain = [i for i in every if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i))]
        self.ids = {source.id_to_piece(i): i for i in plain}
        # Merges with a lower rank come first.
        self.ranks = {source.id_to_piece(i): -source.get_score(i) for i in plain}
        # The pieces as a tree of characters; "" holds the piece that ends at a node.
        self.tree: dict = {}
        for piece in self.ids:
            node = self.tree
            for letter in piece:
                node = node.setdefault(letter, {})
            node[""] = piece
        # Neighbouring characters that some piece holds; between any others a text can be cut.
        self.joint = {a + b for piece in self.ids for a, b in zip(piece, piece[1:])}
        self.surface = [b""] * len(every)
        for piece, i in self.ids.items():
            self.surface[i] = piece.encode()
        for byte, i in self.bytes.items():
            self.surface[i] = bytes([byte])
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.follows: dict[str, dict[str, bool]] = {}
        self.known_pairs = 0
        self.last_merges: dict[str, tuple[str, ...] | None] = {}

    def halves(self, piece: str) -> tuple[str, ...] | None:
        """The two parts whose merge makes ``piece``; () for one character, None if merging never makes it."""
        if piece not in self.last_merges:
            parts = list(piece)
            while len(parts) > 2:
                joint = [self.ranks.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
                at = joint.index(min(joint))
                if joint[at] == np.inf:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            found = () if len(piece) == 1 else tuple(parts) if len(parts) == 2 and piece in self.ranks else None
            self.last_merges[piece] = found
        return self.last_merges[piece]

    def apart(self, left: str, right: str) -> bool:
        """Whether merging their joint text ends in exactly these two pieces.

        Takes back the merges inside both, the latest first. The parts that touch at any time must
        not have had a merge of their own that was due earlier; of equal merges the left is first.
        """
        due = np.inf
        while True:
            if self.ranks.get(left + right, np.inf) < due:
                return False
            a, b = self.halves(left), self.halves(right)
            if not a and not b:
                return True
            if a and (not b or self.ranks[left] > self.ranks[right]):
                due, left = self.ranks[left], a[1]
            else:
                due, right = self.ranks[right] + 0.5, b[0]

    def _follows(self, before: str, piece: str) -> bool:
        """Whether ``piece`` can come after ``before``, or first if that is empty."""
        return self.halves(piece) is not None and (not before or self.apart(before, piece))

    def _piece_ids(self, piece: str) -> list[int]:
        own = self.ids.get(piece)
        return [own] if own is not None else [self.bytes[b] for b in piece.encode("utf-8", "replace")]

    def search(self, text: str) -> Iterator[int]:
        """Ids of ``text``, given out as soon as they are final."""
        last, back = {0: ""}, {}  # per position: the piece that ends there, and its start
        done, size = 0, len(text)
        for start in range(size):
            before, node, end = last[start], self.tree, start
            follows = self.follows.get(before)
            if follows is None:
                follows = self.follows[before] = {}
            while node and end < size:
                node = node.get(text[end])
                end += 1
                if end in last:
                    continue
                piece = text[start] if end == start + 1 else node.get("") if node else None
                if piece is None:
                    continue
                fits = follows.get(piece)
                if fits is None:
                    fits = self._follows(before, piece)
                    if self.known_pairs < CACHED_PAIRS:
                        self.known_pairs += 1
                        follows[piece] = fits
                if fits:
                    last[end], back[end] = piece, start
            if (start + 1) % COMMIT_EVERY == 0 or start + 1 == size:
                alive = {k for k in last if k > start}
                while len(alive) > 1:  # the farthest path steps back until all meet
                    far = max(alive)
                    alive.remove(far)
                    alive.add(back[far])
                at = boundary = alive.pop()
                found = []
                while at > done:
                    found.append(last[at])
                    at = back[at]
                for piece in reversed(found):
                    yield from self._piece_ids(piece)
                last = {k: v for k, v in last.items() if k >= boundary}
                back = {k: v for k, v in back.items() if k > boundary}
                done = boundary

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a chunk as 32-bit numbers, cut where no piece can join its characters."""
        found, begin = [], 0
        for end in range(1, len(chunk) + 1):
            if end < len(chunk) and chunk[end - 1:end + 1] in self.joint:
                continue
            part, begin = chunk[begin:end], end
            ids = self.parts.get(part)
            if ids is None:
                ids = np.fromiter(self.search(part), np.int32).tobytes()
                if len(self.parts) < CACHED_PARTS and len(part) < 100:
                    self.parts[part] = ids
            found.append(ids)
        return b"".join(found)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text. No piece spans the start of a word, so frequent words are encoded once."""
        if not text:
            return np.zeros(0, np.int32)
        words = text.split(" ")
        if "" in words or SPACE in text:  # runs of spaces have pieces of their own
            found = map(self._chunk, CHUNK.findall(SPACE + text.replace(" ", SPACE)))
            return np.frombuffer(b"".join(found), np.int32)
        found = list(map(self.words.get, words))
        if None in found:
            for k, ids in enumerate(found):
                if ids is None:
                    word = words[k]
                    found[k] = ids = self._chunk(SPACE + word)
                    if len(self.words) < CACHED_WORDS and len(word) < 100:
                        self.words[word] = ids
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space that encoding puts in front."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.replace(SPACE, " ").removeprefix(" ")


@functools.lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _model(docs: DataFrame, path: str | None):
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return broadcast_to_tasks(docs.sparkSession, Path(path).read_bytes())


def encode_pieces(docs: DataFrame, id_col: str, text_col: str, model: str | None = None) -> DataFrame:
    """id, ``ids`` (the SentencePiece ids) and ``restored`` of every row.

    ``restored`` tells whether the ids decode to the same text; a text with the piece separator
    itself comes back with spaces. Null and empty texts have no ids. Repeated rows and null ids keep
    their own result row. ``model`` is the path of a BPE model; by default ``piece_bpe_32k.model`` in
    the folder that TOKENIZER_DIR names.
    """
    shared = _model(docs, model)

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(shared.value)
        for texts in slices(batches):
            texts = [t or "" for t in texts]
            ids = [own.encode(t) for t in texts]
            yield pd.DataFrame({"ids": ids, "restored": [own.decode(i) == t for i, t in zip(ids, texts)]})

    encoded = F.pandas_udf(encode, "ids array<int>, restored boolean")(F.col(text_col))
    return docs.select(F.col(id_col), encoded.alias("encoded")).select(id_col, "encoded.*")


def decode_pieces(rows: DataFrame, id_col: str, ids_col: str = "ids", model: str | None = None) -> DataFrame:
    """id and ``text`` of every row of ids; null and empty ids give an empty text."""
    shared = _model(rows, model)

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(shared.value)
        for many in slices(batches):
            yield pd.Series(["" if ids is None else own.decode(np.asarray(ids, np.int64)) for ids in many], dtype=object)

    return rows.select(F.col(id_col), F.pandas_udf(decode, "string")(F.col(ids_col)).alias("text"))
