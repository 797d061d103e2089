"""Files that hold one JSON array each, read by as many tasks as Spark splits them into.

Line breaks are free in JSON, so a file is read as the texts between its closing braces. Whether a brace,
comma or quote belongs to a string, and how deeply it is nested, follows from all of the file before it:

1. One pass sums up each split for both cases, starting inside or outside a string.
2. Added up over the earlier splits of its file, these sums give the state every split starts in.
3. A second pass cuts the splits into elements and stores them. Only elements that lie across splits are
   brought together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.functions.json_text import STRICT_JSON, is_json_value
from feedmart.session import ship_library, work_area
from feedmart.sources.documents import empty_files

_STEP = np.zeros(256, np.int8)
_STEP[[ord("["), ord("{")]] = 1
_STEP[[ord("]"), ord("}")]] = -1
_COMMA, _QUOTE = ord(","), ord('"')


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.Series, bool, bytes]]:
    """The text of each split, batch by batch: the first row's columns, whether a split starts, and the bytes."""
    current = None
    for pdf in batches:
        places = pdf["path"] + "\n" + pdf["block"].astype(str)
        for _, part in pdf.groupby((places != places.shift()).cumsum(), sort=False):
            row, place = part.iloc[0], places[part.index[0]]
            # Each text but a file's first follows a closing brace.
            brace = b"" if place != current and row["block"] == 0 else b"}"
            yield row, place != current, brace + b"}".join(part["value"])
            current = place


def _structure(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Each byte, escaped ones blanked, and whether the quotes up to it are odd in number."""
    codes = np.frombuffer(re.sub(rb"(?s)\\.", b"__", data), np.uint8)
    return codes, (np.cumsum(codes == _QUOTE, dtype=np.uint8) & 1).astype(bool)


def _sum_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per split: whether its quotes are odd in number, and how much deeper it ends if it starts outside or inside a string."""
    found: list[list] = []
    for row, starts, data in _runs(batches):
        if starts:
            found.append([*row[["path", "file_name", "size", "block"]], 0, 0, 0, 0])
        codes, odd = _structure(data)
        step = _STEP[codes]
        deeper = int(step[~odd].sum()), int(step[odd].sum())
        *split, quotes, outside, inside, size = found[-1]
        found[-1] = [*split, quotes ^ int(odd[-1:].sum()), outside + deeper[quotes], inside + deeper[1 - quotes], size + len(data)]
    yield pd.DataFrame(found, columns=["path", "file_name", "size", "block", "odd", "outside", "inside", "bytes"])


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The texts between the marks of the outer array: its brackets and the commas right inside it.

    ``mark`` is the character that ends a text, or empty at the end of a split. ``edge`` numbers the
    texts that may go on in another split: a split's first (0) and last (1).
    """
    name, block, depth, quoted, rest, first = "", 0, 0, False, b"", True

    def last() -> pd.DataFrame:
        return pd.DataFrame({"file_name": [name], "block": [block], "edge": [1], "mark": [""], "text": [rest]})

    for row, starts, data in _runs(batches):
        if starts:
            if name:
                yield last()
            name, block, depth, quoted, rest, first = row["file_name"], row["block"], row["depth"], bool(row["open"]), b"", True
        codes, odd = _structure(data)
        plain = odd == quoted
        step = np.where(plain, _STEP[codes], 0)
        level = depth + np.cumsum(step, dtype=np.int64)
        cuts = np.flatnonzero(plain & (((codes == _COMMA) | (step == 1)) & (level == 1) | (step == -1) & (level == 0)))
        if len(cuts):
            begins = np.concatenate([[0], cuts[:-1] + 1])
            texts = [data[a:b] for a, b in zip(begins.tolist(), cuts.tolist())]
            texts[0], rest = rest + texts[0], b""
            edge: list = [None] * len(cuts)
            edge[0], first = 0 if first else None, False
            yield pd.DataFrame({"file_name": name, "block": block, "edge": pd.array(edge, "Int32"),
                                "mark": [chr(codes[c]) for c in cuts], "text": texts})
            data = data[cuts[-1] + 1:]
        rest += data
        if len(codes):
            depth, quoted = int(level[-1]), quoted ^ bool(odd[-1])
    if name:
        yield last()


def read_json_arrays(spark: SparkSession, paths: list[str], ddl: str) -> DataFrame:
    """One row per element of the JSON arrays in the files ``paths``: ``file_name`` and the columns of ``ddl``.

    Fails and names the files that are not exactly one JSON array.
    """
    ship_library(spark)
    root = work_area(spark, "json-arrays")
    pieces = spark.read.option("lineSep", "}").text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("value"))
    # One row per split of the files.
    pieces.mapInPandas(_sum_up, "path string, file_name string, size long, block long, odd int, outside long, inside long, bytes long").write.parquet(f"{root}/splits")
    splits = spark.read.parquet(f"{root}/splits")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    states = splits.withColumn("open", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2)
    states = states.withColumn("deeper", F.when(F.col("open") == 1, F.col("inside")).otherwise(F.col("outside"))).select(
        "path", "block", "open", F.coalesce(F.sum("deeper").over(before), F.lit(0)).alias("depth"))
    known = F.coalesce("depth", F.raise_error(F.lit("the files were split differently in the second pass")).cast("long"))
    (pieces.join(F.broadcast(states), ["path", "block"], "left").withColumn("depth", known)
     .mapInPandas(_cut, "file_name string, block long, edge int, mark string, text binary")
     .withColumn("text", F.col("text").cast("string")).write.parquet(f"{root}/texts"))
    stored = spark.read.parquet(f"{root}/texts")

    # A text at the edge of a split goes on in the following ones, up to the first that ends with a mark.
    earlier = Window.partitionBy("file_name").orderBy("block", "edge").rowsBetween(Window.unboundedPreceding, -1)
    edges = stored.where("edge is not null").withColumn("nth", F.coalesce(F.count_if(F.col("mark") != "").over(earlier), F.lit(0)))
    parts = F.array_sort(F.collect_list(F.struct("block", "edge", "text")))
    joined = edges.groupBy("file_name", "nth").agg(
        F.max("mark").alias("mark"), F.array_join(F.transform(parts, lambda p: p["text"]), "").alias("text"))
    texts = stored.where("edge is null").select("file_name", "mark", "text").unionByName(joined.drop("nth"))

    mark, blank = F.col("mark"), F.col("text").rlike(r"^[ \t\r\n]*\z")
    right = F.when(mark.isin("[", ""), blank).when(mark == ",", is_json_value("text")).when(mark == "]", blank | is_json_value("text"))
    checked = texts.groupBy("file_name").agg(
        F.every(F.coalesce(right, F.lit(False))).alias("right"), F.count_if(mark == "[").alias("opened"), F.count_if(mark == "]").alias("closed"),
        F.count_if(mark == ",").alias("commas"), F.count_if((mark == "]") & blank).alias("without_last"))
    wrong = ~F.col("right") | (F.col("opened") != 1) | (F.col("closed") != 1) | ((F.col("commas") > 0) & (F.col("without_last") > 0))
    # The text reader drops a brace that ends a file and a byte-order mark, and leaves out empty files.
    cut_short = splits.groupBy("path").agg(F.max("file_name").alias("file_name"), (F.sum("bytes") != F.max("size")).alias("cut")).where("cut")
    broken = {r["file_name"] for r in checked.where(wrong).select("file_name").unionByName(cut_short.select("file_name")).collect()}
    broken |= {name for _, name, _, _ in empty_files(spark, paths)}
    if broken:
        raise ValueError(f"not a JSON array: {', '.join(sorted(broken))}")
    elements = texts.where(mark.isin(",", "]") & ~blank)
    return elements.select("file_name", F.from_json("text", ddl, STRICT_JSON).alias("row")).select("file_name", "row.*")
