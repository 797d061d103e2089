"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, components.

1. One pass over the texts gives each document's shingle set hash and the keys of its bands.
2. Documents with equal sets are one node from here on, whatever their number.
3. Nodes that share a band key form candidate families, by linking each to the key's smallest node.
4. Each family's texts meet in one task, where every link is confirmed on the full sets and a
   spanning forest is returned. A large family is cut into blocks first: then only one text of each
   group found is compared across blocks, and last those texts that still share a band key with
   another group.
5. The forests' components are the groups of near-duplicates.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.batches import release_memory, slices
from feedmart.llm.components import connected_components
from feedmart.llm.groupjoin import join_groups, split_by_keys
from feedmart.llm.wordhash import mix, shingles, word_hashes
from feedmart.session import ship_library, work_area

# The chance to miss a link at exactly the threshold similarity.
MISS = 1e-6
BATCH_SHINGLES = 50_000


def band_shape(similarity: float) -> tuple[int, int]:
    """Rows per band and number of bands, for a signature of about 180 values or fewer."""
    for rows in range(12, 1, -1):
        bands = math.ceil(math.log(MISS) / math.log1p(-similarity ** rows))
        if rows * bands <= 180:
            return rows, bands
    return 1, math.ceil(math.log(MISS) / math.log1p(-similarity))


def super_minhash(sets: list[np.ndarray], size: int) -> np.ndarray:
    """SuperMinHash signatures, one row per non-empty set.

    In step j each element offers a value between j and j + 1 to the j-th slot of its own random
    order of slots. A set is finished, often after a step or two, once all its slots hold values
    below the next step's. Values are fixed-point numbers with 32 fractional bits.
    """
    count = len(sets)
    best = np.full(count * size, np.uint64(1 << 63), np.uint64)
    element = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    base = np.repeat(np.arange(count), [len(s) for s in sets]) * size
    order = np.tile(np.arange(size, dtype=np.uint8 if size <= 256 else np.uint32), (len(element), 1))
    for step in range(size):
        draw = mix(element + np.uint64((2 * step + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        pick = step + ((draw >> np.uint64(32)) * np.uint64(size - step) >> np.uint64(32)).astype(np.int64)
        rows = np.arange(len(element))
        slot = order[rows, pick]
        order[rows, pick] = order[:, step]
        np.minimum.at(best, base + slot, (np.uint64(step) << np.uint64(32)) | (draw & np.uint64(0xFFFFFFFF)))
        open_sets = best.reshape(count, size).max(1) >= np.uint64(step + 1) << np.uint64(32)
        if not open_sets.any():
            break
        go_on = open_sets[base // size]
        if not go_on.all():
            element, base, order = element[go_on], base[go_on], order[go_on]
    return best.reshape(count, size)


def band_keys(sets: list[np.ndarray], rows: int, bands: int) -> np.ndarray:
    """One 64-bit key per band of each set; equal keys mean equal signature rows in that band."""
    out, at = [np.zeros((0, bands), np.int64)], 0
    while at < len(sets):
        end, total = at, 0
        while end < len(sets) and (end == at or total + len(sets[end]) <= BATCH_SHINGLES):
            total += len(sets[end])
            end += 1
        signature = super_minhash(sets[at:end], rows * bands).reshape(end - at, bands, rows)
        keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (end - at, bands))
        for k in range(rows):
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + signature[:, :, k])
        out.append(keys.view(np.int64))
        at = end
    return np.concatenate(out)


def _signed(width: int, rows: int, bands: int):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in slices(batches):
            sets = [shingles(w, width) for w in word_hashes(pdf["text"].tolist())]
            full = [k for k, s in enumerate(sets) if len(s)]
            keys: list = [None] * len(sets)
            for k, row in zip(full, band_keys([sets[k] for k in full], rows, bands)):
                keys[k] = row
            yield pd.DataFrame({
                "id": pdf["id"], "n_shingles": [len(s) for s in sets],
                "set_key": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                "bands": keys})
    return sign


def linked_groups(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The smallest id that each set reaches over links of at least ``percent`` Jaccard similarity.

    Walks from set to set. Each step intersects one set with all sets not yet reached at once,
    over an index of the shingles that several sets share.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(n), sizes)
    code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    shared = times[code] > 1
    owner, code = owner[shared], code[shared]
    own_start = np.searchsorted(owner, np.arange(n + 1))
    root, waiting = np.full(n, -1), np.ones(n, bool)

    def index(keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sets of each shingle, among those to keep."""
        use = np.flatnonzero(keep[owner])
        by_code = use[np.argsort(code[use], kind="stable")]
        return owner[by_code], np.searchsorted(code[by_code], np.arange(len(times) + 1))

    holders, starts = index(waiting)
    indexed = left = n
    for first in np.argsort(ids, kind="stable"):
        if not waiting[first]:
            continue
        root[first], waiting[first], left, todo = first, False, left - 1, [first]
        while todo and left:
            at = todo.pop()
            if left < indexed // 2:
                holders, starts = index(waiting)
                indexed = left
            mine = code[own_start[at]:own_start[at + 1]]
            begin, length = starts[mine], starts[mine + 1] - starts[mine]
            places = np.arange(length.sum()) + np.repeat(begin - np.cumsum(length) + length, length)
            common = np.bincount(holders[places], minlength=n)
            near = np.flatnonzero(waiting & (common > 0) & (100 * common >= percent * (sizes + sizes[at] - common)))
            root[near], waiting[near] = first, False
            left -= len(near)
            todo.extend(near)
    return ids[root]


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, width: int = 5, percent: int = 80,
                    task_shingles: int = 400_000) -> DataFrame:
    """Group documents whose word-shingle sets are at least ``percent`` % alike, directly or in a chain.

    Returns per row of ``docs``: the id, ``n_shingles`` (size of its set), ``component_id`` (the
    smallest id of its group) and ``kept`` (it is that smallest id). Null and empty texts have no
    shingles and are groups of their own. Rows that repeat an id are one document that has all
    their links. A null id takes part in nothing and has a null group. No task compares more
    than about ``task_shingles`` shingles at once; larger families are compared block by block.
    """
    spark = docs.sparkSession
    ship_library(spark)
    rows, bands = band_shape(percent / 100)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    root = work_area(spark, "near-duplicates")

    def save(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    schema = "id long, n_shingles long, set_key binary, bands array<long>"
    signed = save(texts.where("id is not null").mapInPandas(_signed(width, rows, bands), schema), "signatures")

    # Every document has the node of its set: the smallest id with the same set.
    sets = save(signed.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("node"), F.count("*").alias("n")), "sets")
    placed = save(join_groups(signed.select("id", "n_shingles", "set_key").where("set_key is not null"), sets, ["set_key"])
                  .select("id", "n_shingles", "node"), "nodes")
    keys = save(signed.join(sets.select(F.col("node").alias("id"), "set_key"), ["id", "set_key"], "left_semi")
                .select(F.col("id").alias("node"), F.explode("bands").alias("key")), "keys")
    buckets = keys.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("last"), F.count("*").alias("n")).where("b < last")
    candidates = join_groups(keys, save(buckets, "buckets"), ["key"]).select(F.col("node").alias("a"), "b")
    families = connected_components(candidates)
    sizes = placed.groupBy("id").agg(F.max("n_shingles").alias("n_shingles"))
    members = save(families.join(sizes, families.node == sizes.id).select("id", F.col("component").alias("family"), "n_shingles"), "families")

    def confirm(pdf: pd.DataFrame) -> pd.DataFrame:
        sets = []
        for at in range(0, len(pdf), 50):  # few texts at a time, so that only their shingles stay in memory
            sets += [shingles(w, width) for w in word_hashes(pdf["text"].iloc[at:at + 50].tolist())]
        full = np.array([len(s) > 0 for s in sets])
        ids = pdf["id"].to_numpy()[full]
        found = linked_groups(ids, [s for s in sets if len(s)], percent) if len(ids) else ids
        out = pd.DataFrame({"a": ids, "b": found})
        del sets
        release_memory()
        return out[out["a"] != out["b"]]

    def compare(some: DataFrame, across: bool) -> DataFrame:
        """Confirmed links within families. Large ones are cut into blocks, and only if ``across`` do different blocks meet."""
        weight = some.groupBy("family").agg(F.sum("n_shingles").alias("weight"))
        shared_tasks = max(1, math.ceil(4 * (some.agg(F.sum("n_shingles")).first()[0] or 0) / task_shingles))
        blocks = F.when(F.col("weight") > half, F.ceil(F.col("weight") / half)).otherwise(1).cast("int")
        own = F.pmod(F.xxhash64("id", F.lit(1)), F.col("blocks")).cast("int")
        tasks = some.join(weight.select("family", blocks.alias("blocks")), "family").withColumn("own", own)
        tasks = tasks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)) if across else F.col("own"))
        tasks = tasks.select("id", F.when(F.col("blocks") > 1, F.col("family")).alias("family"),
                             F.when(F.col("blocks") > 1, F.least("own", "other"))
                             .otherwise(F.pmod(F.xxhash64("family"), F.lit(shared_tasks)).cast("int")).alias("low"),
                             F.greatest("own", "other").alias("high"))
        # The members grow with the corpus, so texts meet them by id at every size, not by broadcast.
        # Texts without a family stay where they are.
        return split_by_keys(texts, some, "id")[0].join(tasks.hint("merge"), "id").groupBy("family", "low", "high").applyInPandas(confirm, "a long, b long")

    half = task_shingles // 2
    links = save(compare(members, False), "links-in-blocks")
    large = members.groupBy("family").agg(F.sum("n_shingles").alias("weight")).where(F.col("weight") > half)
    if not large.isEmpty():
        spread = save(members.join(large, "family", "left_semi"), "large")

        def grouped_members() -> DataFrame:
            groups = connected_components(links)
            return spread.join(groups, F.col("id") == F.col("node"), "left").select(
                "id", "family", "n_shingles", F.coalesce("component", "id").alias("group"))

        firsts = grouped_members().where("id = group").drop("group")
        links = links.unionByName(save(compare(firsts, True), "links-across-blocks"))
        grouped = save(grouped_members(), "groups")
        held = save(keys.join(grouped.select(F.col("id").alias("node"), "group"), "node"), "held-keys")
        mixed = save(held.groupBy("key").agg(F.min("group").alias("first"), F.max("group").alias("last"), F.count("*").alias("n"))
                     .where("first < last"), "mixed-keys")
        apart = join_groups(held.select("key", "node"), mixed, ["key"]).select(F.col("node").alias("id")).distinct()
        links = links.unionByName(save(compare(grouped.drop("group").join(apart, "id", "left_semi"), True), "links-of-the-rest"))

    repeated = placed.groupBy("id").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    same_id = placed.join(repeated, "id", "left_semi").select(F.col("id").alias("a"), F.col("node").alias("b"))
    groups = connected_components(links.unionByName(same_id))

    component = F.coalesce("component", "node", "id")
    every = placed.unionByName(signed.where("set_key is null").select("id", "n_shingles", F.lit(None).cast("long").alias("node")))
    grouped = every.join(groups.withColumnRenamed("node", "member"), F.col("node") == F.col("member"), "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept"))
    nameless = texts.where("id is null").select(
        F.col("id").alias(id_col), F.lit(None).cast("long").alias("n_shingles"),
        F.lit(None).cast("long").alias("component_id"), F.lit(True).alias("kept"))
    return grouped.unionByName(nameless)
