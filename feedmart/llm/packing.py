"""Pack token sequences of fixed size as full as possible.

Only lengths matter for packing, and there are at most ``size`` different ones, so the plan is
made from one count per length, however many documents there are. For the longest open length
the planner looks for a single length, a pair or a triple of lengths whose sum is exactly the
gap left, and uses that combination as often as the counts allow. What has no exact complement
is filled with the largest length that fits, again and again. Every piece then finds its place
from its length and its number among the pieces of that length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.batches import broadcast_to_tasks, slices
from feedmart.llm.bpe import encoder
from feedmart.session import work_area

PIECES = "id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


class _Counts:
    """Available pieces per length, with an index of the lengths that pairs can sum to."""

    def __init__(self, counts: np.ndarray, size: int):
        self.left, self.size = counts.copy(), size
        self.open = self.left > 0
        self.pairs = np.zeros(size + 1, np.int64)
        for a in np.flatnonzero(self.open):
            self.pairs[a:] += self.open[:size + 1 - a]

    def take(self, lengths: list[int], times: int) -> None:
        for a in lengths:
            self.left[a] -= times
        for a in set(lengths):
            if self.open[a] and self.left[a] == 0:
                # Ordered pairs with the closed length on either side go from the index.
                self.pairs[a:] -= 2 * self.open[:self.size + 1 - a]
                if 2 * a <= self.size:
                    self.pairs[2 * a] += 1
                self.open[a] = False

    def times(self, lengths: list[int]) -> int:
        """How often the combination can be taken."""
        return min(int(self.left[a]) // lengths.count(a) for a in set(lengths))

    def pair(self, gap: int, beside: list[int]) -> list[int] | None:
        """Two lengths that sum to ``gap`` and are left ``beside`` others, the larger as large as possible."""
        if gap < 2 or not self.pairs[gap] or not self.times(beside):
            return None
        low = np.arange(1, gap // 2 + 1)
        for a in low[self.open[low] & self.open[gap - low]].tolist():
            if self.times([*beside, gap - a, a]):
                return [gap - a, a]
        return None

    def complement(self, gap: int, first: int) -> list[int] | None:
        """One, two or three open lengths that fill ``gap`` exactly beside a piece of ``first``."""
        if self.open[gap] and self.times([first, gap]):
            return [gap]
        if found := self.pair(gap, [first]):
            return found
        if gap >= 3:
            a = np.arange(gap - 2, 0, -1)
            for third in a[self.open[a] & (self.pairs[gap - a] > 0)]:
                if found := self.pair(gap - int(third), [first, int(third)]):
                    return [int(third), *found]
        return None

    def best_fit(self, gap: int, first: int) -> list[int]:
        """Fill ``gap`` beside a piece of ``first`` with the largest open length that fits, repeatedly."""
        spare, chosen = self.left.copy(), []
        spare[first] -= 1
        while len(fits := np.flatnonzero(spare[:gap + 1])):
            chosen.append(int(fits[-1]))
            spare[chosen[-1]] -= 1
            gap -= chosen[-1]
        return chosen


def packing_plan(counts: dict[int, int], size: int) -> pd.DataFrame:
    """Where the pieces of each length go: length, nth_from, sequence_from, offset.

    Pieces of a length are numbered from 0. From ``nth_from`` up to the next row of the same
    length, piece n lies in sequence ``sequence_from + n - nth_from`` at ``offset``. ``counts``
    maps lengths from 1 to ``size`` to numbers of pieces.
    """
    start = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        start[length] = n
    have, used, sequence, plan = _Counts(start, size), np.zeros(size + 1, np.int64), 0, []
    for first in range(size, 0, -1):
        while have.left[first]:
            gap = size - first
            lengths = [first]
            if gap:
                if found := have.complement(gap, first):
                    lengths += found
                else:
                    lengths += have.best_fit(gap, first)
            times = have.times(lengths)
            offset = 0
            for a in lengths:
                plan.append((a, int(used[a]), sequence, offset))
                used[a] += times
                offset += a
            have.take(lengths, times)
            sequence += times
    return pd.DataFrame(plan, columns=["length", "nth_from", "sequence_from", "offset"]).sort_values(["length", "nth_from"])


def cut_pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, size: int, end_id: int,
               keep_ids: bool = False) -> DataFrame:
    """Tokenize every text and cut it into pieces of at most ``size`` ids, its end id included.

    ``part`` and ``nth`` number the pieces of one length within each task. The tokenizer file is
    read once here and sent along, so executors need no copy of it.
    """
    definition = broadcast_to_tasks(docs.sparkSession, Path(tokenizer).read_text())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(definition.value).encode
        part, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for pdf in slices(batches):
            rows = []
            for key, text in zip(pdf["id"], pdf["text"]):
                ids = memoryview(encode(text or "") + end)
                total, at = len(ids) // 4, 0
                for piece in range(-(-total // size)):
                    length = (total - 1) % size + 1 if piece == 0 else size
                    own = ids[4 * at:4 * (at + length)]
                    row = (key, piece, at, length, zlib.crc32(own), part, int(seen[length]))
                    rows.append((*row, np.frombuffer(own, "<u4").astype(np.int32)) if keep_ids else row)
                    seen[length] += 1
                    at += length
            out = pd.DataFrame(rows, columns=columns)
            out["id"] = out["id"].astype("Int64")
            yield out

    schema = PIECES + (", ids array<int>" if keep_ids else "")
    columns = [c.split()[0] for c in schema.split(", ")]
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(cut, schema)


def pack_documents(docs: DataFrame, id_col: str, text_col: str, tokenizer: str | None = None, size: int = 2048,
                   end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Place every document, cut into pieces of at most ``size`` tokens, in training sequences.

    Returns per piece: the id, ``piece`` (from 0), ``start`` (tokens of its document before it),
    ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` and, if asked for, ``ids``. The first
    piece of a cut document is the short one. Null and empty texts are one piece with the end id.
    Repeated rows and null ids are packed like any other row. ``tokenizer`` is the path of a
    byte-level BPE file; by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = work_area(spark, "pieces")
    cut_pieces(docs, id_col, text_col, tokenizer, size, end_id, keep_ids).write.parquet(path)
    pieces = spark.read.parquet(path)
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Stored, so that its size is known: while it is small it goes to every task and the pieces stay where they are.
    first_path = work_area(spark, "first-pieces")
    per_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")).write.parquet(first_path)
    first = spark.read.parquet(first_path)
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = packing_plan(counts, size)
    # length and number in one sortable key
    starts = (plan["length"].to_numpy() << 44) + plan["nth_from"].to_numpy()
    shared = broadcast_to_tasks(spark, (starts, plan["sequence_from"].to_numpy(), plan["offset"].to_numpy()))

    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        begins, sequences, offsets = shared.value
        keys = (length.to_numpy() << 44) + nth.to_numpy()
        row = np.searchsorted(begins, keys, "right") - 1
        return pd.DataFrame({"sequence_id": sequences[row] + keys - begins[row], "offset": offsets[row]})

    placed = F.pandas_udf(place, "sequence_id long, offset long")
    return (pieces.join(first, ["length", "part"])
            .withColumn("place", placed("length", F.col("nth") + F.col("first")))
            .select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
                    "place.sequence_id", "place.offset", *(["ids"] if keep_ids else [])))
