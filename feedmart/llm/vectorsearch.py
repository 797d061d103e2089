"""Exact nearest vectors by inner product, pruned block by block.

Rows are dealt into shards, and inside a shard into blocks of neighbouring ids. A block keeps its
rows as one matrix, its forward index, and the largest and smallest value of every component. A
query's products with those bound what any row of the block can score, so blocks are taken in
order of that bound and a query is finished once the next bound is below its k-th best score.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.session import ship_library

EXACT = 2.0 ** 53


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Whole-number rows, the shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products as exact 64-bit integers; doubles serve while every sum stays below 2**53."""
    most = (np.abs(a).max(initial=0) + 1) * (np.abs(b).max(initial=0) + 1) * max(a.shape[1], 1)
    if most < EXACT:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def best_of_shard(query_ids: np.ndarray, queries: np.ndarray, row_ids: np.ndarray, rows: np.ndarray,
                  k: int, block: int) -> pd.DataFrame:
    """Each query's ``k`` best rows (score down, id up) other than itself: query_id, vec_id, score."""
    order = np.argsort(row_ids, kind="stable")
    row_ids, rows = row_ids[order], rows[order]
    starts = np.arange(0, len(rows), block)
    high, low = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = _products(np.maximum(queries, 0), high) + _products(np.minimum(queries, 0), low)
    turns = np.argsort(-bounds, axis=1, kind="stable")
    none = -(1 << 62)
    best = np.full((len(queries), k), none, np.int64)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max, np.int64)
    going = np.arange(len(queries))
    for turn in range(len(starts)):
        wanted = turns[going, turn]
        going = going[(bounds[going, wanted] >= best[going, -1]) | (best[going, -1] == none)]
        if not len(going):
            break
        wanted = turns[going, turn]
        for at in np.unique(wanted):  # all queries that want this block now
            asking = going[wanted == at]
            ids = row_ids[starts[at]:starts[at] + block]
            scores = _products(queries[asking], rows[starts[at]:starts[at] + block])
            scores[query_ids[asking][:, None] == ids] = none
            scores = np.concatenate([best[asking], scores], axis=1)
            ids = np.concatenate([best_ids[asking], np.broadcast_to(ids, (len(asking), len(ids)))], axis=1)
            if scores.shape[1] > 4 * k:  # keep all that reach the k-th score, ties included
                kth = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
                width = int((scores >= kth[:, None]).sum(1).max())
                some = np.argpartition(-scores, width - 1, axis=1)[:, :width]
                scores, ids = np.take_along_axis(scores, some, 1), np.take_along_axis(ids, some, 1)
            first = np.lexsort((ids, -scores), axis=1)[:, :k]
            best[asking] = np.take_along_axis(scores, first, 1)
            best_ids[asking] = np.take_along_axis(ids, first, 1)
    found = best > none
    return pd.DataFrame({"query_id": np.repeat(query_ids, found.sum(1)), "vec_id": best_ids[found], "score": best[found]})


def nearest_vectors(rows: DataFrame, is_query: str, id_col: str, vector_col: str, k: int = 10, scale: int = 1024,
                    shard_rows: int = 16384, query_rows: int = 4096, block: int = 256) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row that meets ``is_query``.

    Components x become floor(scale * x). Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller id, and a query is no candidate of its own. Rows with a null
    id or vector, or with a null or non-finite component, take no part; shorter vectors count as
    filled up with zeros. Repeated rows are one row. Queries and rows meet in groups of about
    ``query_rows`` by ``shard_rows``, so no task holds more.
    """
    ship_library(rows.sparkSession)
    whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (rows.withColumn("asks", F.coalesce(F.expr(is_query), F.lit(False)))
               .where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & whole)
               .select(F.col(id_col).cast("long").alias("id"), "asks",
                       F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v")))
    n, asked, width = vectors.agg(F.count("*"), F.count_if("asks"), F.max(F.size("v"))).first()
    shards, groups = max(1, math.ceil(n / shard_rows)), max(1, math.ceil(asked / query_rows))
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    group = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(groups)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    queries = vectors.where("asks").select("id", "v", group.alias("g"), every(shards).alias("s"))
    candidates = vectors.select("id", "v", every(groups).alias("g"), shard.alias("s"))

    def search(asking: pd.DataFrame, shard_of: pd.DataFrame) -> pd.DataFrame:
        asking, shard_of = asking.drop_duplicates("id"), shard_of.drop_duplicates("id")
        if asking.empty or shard_of.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return best_of_shard(asking["id"].to_numpy(), _matrix(asking["v"], width or 0),
                             shard_of["id"].to_numpy(), _matrix(shard_of["v"], width or 0), k, block)

    found = (queries.groupBy("g", "s").cogroup(candidates.groupBy("g", "s"))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", place).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
