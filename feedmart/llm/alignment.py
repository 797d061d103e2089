"""Alignment of the tokens that two tokenizers give the same texts.

Each tokenizer's tokens and the bytes they cover form an incidence matrix in compressed sparse rows.
Its product with the transposed matrix of the other tokenizer, row by row, links the tokens that
share a byte. Where tokens of both end at the same byte, the text falls into groups; the product of the
token-group matrices links the tokens of a group.

No token of either tokenizer spans the start of a word, so every different word of a batch is
aligned once, and texts add up their words.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from feedmart.llm.batches import broadcast_to_tasks
from feedmart.llm.bpe import LOOSE_SPACE, BpeEncoder, byte_letters
from feedmart.llm.groupjoin import join_groups
from feedmart.session import work_area

SPACE = "▁"
SLICE_CHARS = 5_000_000


def row_products(start: np.ndarray, column: np.ndarray, start_t: np.ndarray, column_t: np.ndarray,
                 width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of A·Bᵀ for two incidence matrices in compressed sparse rows.

    ``start`` and ``column`` are A's row starts and column numbers, ``start_t`` and ``column_t`` those
    of Bᵀ, whose rows have ``width`` columns. Each row of A gathers the rows of Bᵀ at its columns and
    adds up equal entries (Gustavson's method).
    """
    begin = start_t[column]
    met = start_t[column + 1] - begin
    row = np.repeat(np.repeat(np.arange(len(start) - 1), np.diff(start)), met)
    place = np.repeat(begin - np.cumsum(met) + met, met) + np.arange(len(row))
    entry = row * width + column_t[place]
    if np.any(entry[1:] < entry[:-1]):
        entry.sort()
    first = np.flatnonzero(np.concatenate(([True], entry[1:] != entry[:-1]))) if len(entry) else np.zeros(0, np.int64)
    return entry[first] // max(width, 1), entry[first] % max(width, 1), np.diff(np.append(first, len(entry)))


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def overlap_links(size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the A and B tokens that share bytes, and how many, from the tokens' byte lengths."""
    start_a, start_b = _starts(size_a), _starts(size_b)
    each = np.arange(start_a[-1] + 1)
    return row_products(start_a, each[:-1], each, np.repeat(np.arange(len(size_b)), size_b), len(size_b))


def token_groups(size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each A and each B token: a group ends where tokens of both end."""
    end_a, end_b = np.cumsum(size_a), np.cumsum(size_b)
    ends = np.intersect1d(end_a, end_b, assume_unique=True)
    return np.searchsorted(ends, end_a), np.searchsorted(ends, end_b)


def group_links(group_a: np.ndarray, group_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the A and B tokens that share a group."""
    groups = int(group_a[-1]) + 1 if len(group_a) else 0
    return row_products(np.arange(len(group_a) + 1), group_a, np.searchsorted(group_b, np.arange(groups + 1)),
                        np.arange(len(group_b)), len(group_b))


@dataclass
class UnitTable:
    """The different units (words, or whole texts) of a batch: numbers per unit, links as (A id, B id)."""

    ok: np.ndarray
    numbers: np.ndarray  # per unit: A tokens, B tokens, groups, links, links within groups
    links: np.ndarray  # the A id times 2**32 plus the B id, unit by unit
    groups: list[str]


class TokenPairEncoder:
    """Units of text in a byte-level BPE vocabulary (A) and in a SentencePiece model (B)."""

    def __init__(self, definition: str, model: bytes):
        self.bpe = BpeEncoder(definition)
        letters, vocabulary = byte_letters(), json.loads(definition)["model"]["vocab"]
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.pieces = SentencePieceProcessor(model_proto=model)
        names = [(i, self.pieces.id_to_piece(i)) for i in range(self.pieces.get_piece_size())]
        self.bytes_b = [bytes([int(p[1:-1], 16)]) if self.pieces.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in names]
        self.sizes = tuple(np.array(list(map(len, table))) for table in (self.bytes_a, self.bytes_b))
        longest = range(max(len(self.bytes_a), len(self.bytes_b)))
        # Ids as text, with what follows them: a token of the same side, the other side, a group, a unit.
        self.names = np.array([[f"{i}{mark}" for i in longest] for mark in ",|;\n"], object)

    def encode_a(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units, a space in front of each, and the number of ids per unit; words come before whole texts."""
        count = next((k for k, u in enumerate(units) if " " in u), len(units))
        encode = lambda text: np.array(self.bpe.quick.encode_ordinary(text), np.int32)
        ids = encode(" " + " ".join(units[:count])) if count else np.zeros(0, np.int32)
        lengths = np.diff(np.flatnonzero(np.append(self.bpe.spaced[ids], True)))
        whole = [encode(" " + u) for u in units[count:]]
        return np.concatenate([ids, *whole]), np.concatenate([lengths, np.array(list(map(len, whole)), np.int64)])

    def encode_b(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        every = self.pieces.encode(units, num_threads=1)
        lengths = np.array(list(map(len, every)))
        return np.fromiter(chain.from_iterable(every), np.int32, int(lengths.sum())), lengths

    def align(self, units: list[str]) -> UnitTable:
        """Align distinct non-empty units, words first. Those that the ids of a tokenizer do not spell out are not ``ok`` and have zeros."""
        raw = [(" " + u).encode("utf-8", "replace") for u in units]
        length = np.array(list(map(len, raw)))
        ok = np.ones(len(units), bool)
        sides = []
        for encode, table, size in zip((self.encode_a, self.encode_b), (self.bytes_a, self.bytes_b), self.sizes):
            ids, count = encode(units)
            spelt = np.diff(_starts(size[ids])[_starts(count)])
            if (spelt != length).any() or b"".join(map(table.__getitem__, ids.tolist())) != b"".join(raw):
                parts = np.split(ids, np.cumsum(count)[:-1])
                ok &= [b"".join(map(table.__getitem__, part.tolist())) == want for part, want in zip(parts, raw)]
            sides.append((ids, count))
        (a, count_a), (b, count_b) = [(ids[np.repeat(ok, count)], np.where(ok, count, 0)) for ids, count in sides]
        unit_a, unit_b = (np.repeat(np.arange(len(units)), count) for count in (count_a, count_b))
        size_a, size_b = self.sizes[0][a], self.sizes[1][b]
        at_a, at_b, _ = overlap_links(size_a, size_b)
        group_a, group_b = token_groups(size_a, size_b)
        ends = np.diff(group_a, append=-1) != 0
        groups, links, within = (np.bincount(unit, weights, len(units)).astype(np.int64) for unit, weights in (
            (unit_a[ends], None), (unit_a[at_a], None), (unit_a, np.bincount(group_b)[group_a] if len(a) else None)))
        return UnitTable(ok, np.stack([count_a, count_b, groups, links, within], 1), a[at_a].astype(np.int64) << 32 | b[at_b],
                         self._group_texts(a, b, group_a, group_b, unit_b, ok))

    def _group_texts(self, a, b, group_a, group_b, unit_b, ok) -> list[str]:
        """Per unit the ids of A, a bar and the ids of B in each group; groups part at semicolons."""
        if not len(a):
            return [""] * len(ok)
        per_a, per_b = np.bincount(group_a), np.bincount(group_b)
        words = np.empty(len(a) + len(b), object)
        words[np.arange(len(a)) + (np.cumsum(per_b) - per_b)[group_a]] = self.names[(np.diff(group_a, append=-1) != 0).astype(int), a]
        mark = np.where(np.diff(unit_b, append=-1) != 0, 3, np.where(np.diff(group_b, append=-1) != 0, 2, 0))
        words[np.arange(len(b)) + np.cumsum(per_a)[group_b]] = self.names[mark, b]
        texts = iter("".join(words.tolist()).split("\n"))
        return [next(texts) if fine else "" for fine in ok]


@functools.lru_cache(maxsize=1)
def token_encoder(definition: str, model: bytes) -> TokenPairEncoder:
    return TokenPairEncoder(definition, model)


def text_units(text: str | None) -> list[str]:
    """The words between single spaces; the whole text where white space follows a space or comes first."""
    words = text.split(" ") if text else []
    return [text] if "" in words or words and LOOSE_SPACE.search(text) else words


COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_group_links")


def align_texts(own: TokenPairEncoder, texts: list[str | None], digest: bool) -> list[pa.Array]:
    """Per text: its counts, its groups, and its different id pairs with how often it links them."""
    units = list(map(text_units, texts))
    place = {u: i for i, u in enumerate(sorted(dict.fromkeys(chain.from_iterable(units)), key=lambda u: " " in u))}
    table = own.align(list(place)) if place else UnitTable(np.zeros(0, bool), np.zeros((0, 5), np.int64), np.zeros(0, np.int64), [])
    codes = [np.fromiter(map(place.__getitem__, u), np.int64, len(u)) for u in units]
    codes = [c if table.ok[c].all() else c[:0] for c in codes]
    every, text_of = np.concatenate([*codes, np.zeros(0, np.int64)]), np.repeat(np.arange(len(texts)), list(map(len, codes)))
    numbers = np.zeros((len(texts), len(COUNTS)), np.int64)
    np.add.at(numbers, text_of, table.numbers[every])
    groups = [";".join(map(table.groups.__getitem__, c.tolist())) for c in codes]
    if digest:
        groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
    # The links of all words, text by text, as one number of text and id pair.
    pairs, pair = np.unique(table.links, return_inverse=True)
    begin, size = _starts(table.numbers[:, 3])[every], table.numbers[every, 3]
    at = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
    entry, times = np.unique(np.repeat(text_of, size) * max(len(pairs), 1) + pair[at], return_counts=True)
    offsets = pa.array(np.searchsorted(entry, np.arange(len(texts) + 1) * max(len(pairs), 1)), pa.int32())
    return [*map(pa.array, numbers.T), pa.array(groups, pa.string()),
            pa.ListArray.from_arrays(offsets, pa.array(pairs[entry % max(len(pairs), 1)] if len(pairs) else pairs)),
            pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int64)))]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``SLICE_CHARS`` bytes of text, or with one longer text."""
    sizes = np.array([len(t) if t else 0 for t in batch.column("text").to_pylist()])
    run = np.cumsum(sizes) // SLICE_CHARS
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(batch)]
    for at, end in zip(edges, edges[1:]):
        if at < end:
            yield batch.slice(at, end - at)


def align_tokens(docs: DataFrame, id_col: str, text_col: str, folder: str | None = None, digest: bool = False) -> DataFrame:
    """How the tokens of ``byte_bpe_50k.json`` (A) and ``piece_bpe_32k.model`` (B) line up in every text.

    Returns per row: the id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of tokens that share a
    byte), ``n_group_links`` (pairs of tokens in one group), ``groups`` (per group its A ids, a bar and its B
    ids, groups parted by semicolons; with ``digest`` the SHA-256 of that text), ``n_best`` (links whose
    id pair is linked in as many texts as any pair of its A id) and ``count_sum`` (in how many texts a
    link's id pair is linked, added up over the links).

    A space is put before the text for A, as B does itself; strings of special tokens are plain text.
    Null and empty texts, and those that the ids of A or B do not spell out byte by byte, have zeros
    and an empty text. Repeated rows count as texts of their own. ``folder`` holds both tokenizer
    files; by default it is the one that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    files = Path(folder or os.environ["TOKENIZER_DIR"])
    shared = broadcast_to_tasks(spark, ((files / "byte_bpe_50k.json").read_text(), (files / "piece_bpe_32k.model").read_bytes()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = token_encoder(*shared.value)
        for part in chain.from_iterable(map(_slices, batches)):
            yield pa.RecordBatch.from_arrays([part.column("id"), *align_texts(own, part.column("text").to_pylist(), digest)], names)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    names = ["id", *COUNTS, "groups", "pairs", "times"]
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, " + "".join(f"{c} long, " for c in COUNTS)
              + "groups string, pairs array<long>, times array<long>")
    root = work_area(spark, "alignment")
    rows.mapInArrow(align, schema).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{root}/texts")
    texts = spark.read.parquet(f"{root}/texts")
    # An A id has no more pairs than B has ids.
    same_a = Window.partitionBy(F.shiftright("pair", 32))
    (texts.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
     .withColumn("best", F.col("n") == F.max("n").over(same_a)).write.parquet(f"{root}/pairs"))
    linked = texts.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select(
        "row", F.col("x.pairs").alias("pair"), F.col("x.times").alias("times"))
    sums = join_groups(linked, spark.read.parquet(f"{root}/pairs"), ["pair"], most=100_000).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    return texts.join(sums, "row", "left").select(
        F.col("id").alias(id_col), *COUNTS, "groups", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")])
