"""Phrases whose words occur together far more often than apart, per language.

1. Each task counts the word sequences of its texts and builds a weighted acyclic automaton from them
   in sorted order: a node per sequence of up to four words, its weight the number of occurrences.
2. Automata are cut at the same phrases everywhere, and those of one range of prefixes are united in
   one task, which adds up their weights. Only the few nodes on a cut have to be added up once more.
3. The automaton of all frequent phrases is composed with the cut phrases to find the counts of
   their parts.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.batches import broadcast_to_tasks, release_memory, slices
from feedmart.session import ship_library, work_area

LONGEST = 4
# Text is cut into pieces at these characters; a dot marks them all.
BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b".........")
SLICE_BYTES = 3 << 20
RANGE_BYTES = 8 << 20
CUT_SAMPLE_BYTES = 100_000
# Frequent phrases are composed in memory up to this number and joined beyond it.
SHARED_PHRASES = 2_000_000


@dataclass
class CountAutomaton:
    """A weighted acyclic automaton over words, one layer of nodes per word of a phrase.

    ``labels[d]`` are the words (places in ``words``, from 1 on) that lead to the nodes of layer d, in the order
    of their phrases; 0 ends a phrase early. ``fanout[d]`` is each node's number of children and
    ``weights`` the counts of the last layer, from which those of all nodes follow.
    """

    words: list[bytes]
    labels: list[np.ndarray]
    fanout: list[np.ndarray]
    weights: np.ndarray

    @classmethod
    def from_sequences(cls, words: list[bytes], grams: np.ndarray, counts: np.ndarray) -> CountAutomaton:
        """Build from rows of ``LONGEST`` word places (sorted ``words``), adding up the counts of equal rows."""
        high, low = (grams[:, k].astype(np.uint64) << np.uint64(32) | grams[:, k + 1].astype(np.uint64) for k in (0, 2))
        order = np.lexsort((low, high))
        grams = grams[order]
        new = np.concatenate((np.ones((min(len(grams), 1), LONGEST), bool), grams[1:] != grams[:-1]))
        new = np.logical_or.accumulate(new, 1)  # a node is new if any word up to its own differs
        starts = [np.flatnonzero(new[:, d]) for d in range(LONGEST)]
        fanout = [np.diff(np.searchsorted(below, np.append(above, len(grams)))) for above, below in zip(starts, starts[1:])]
        weights = np.add.reduceat(counts[order], starts[-1]) if len(grams) else counts
        return cls(words, [grams[s, d] for d, s in enumerate(starts)], fanout, weights)

    def first_leaves(self) -> list[np.ndarray]:
        """For the nodes of every layer, the place of the first node of the last layer below them."""
        below = [np.ones(len(self.weights), np.int64)]
        for fanout in reversed(self.fanout):
            below.insert(0, np.add.reduceat(below[0], _starts(fanout)[:-1]) if len(fanout) else below[0])
        return [_starts(b) for b in below]

    def sequences(self) -> np.ndarray:
        """The rows of word places that lead to the last layer, in order."""
        return np.stack([np.repeat(label, np.diff(first)) for label, first in zip(self.labels, self.first_leaves())], 1)

    def node_weights(self) -> list[np.ndarray]:
        """The weight of every node, layer by layer."""
        total = _starts(self.weights)
        return [np.diff(total[first]) for first in self.first_leaves()]

    def compose(self, phrases: np.ndarray) -> np.ndarray:
        """The weights of phrases given as rows of word places, ended by 0; 0 for unknown ones."""
        node, found, weights = np.zeros(len(phrases), np.int64), np.zeros(len(phrases), np.int64), self.node_weights()
        first, alive = np.array([0, len(self.labels[0])]), np.ones(len(phrases), bool)
        for d in range(LONGEST):
            parent = np.repeat(np.arange(len(first) - 1), np.diff(first))
            arcs = parent << 32 | self.labels[d]
            want = node << 32 | phrases[:, d]
            place = np.minimum(np.searchsorted(arcs, want), max(len(arcs) - 1, 0))
            alive &= (phrases[:, d] > 0) & (arcs[place] == want if len(arcs) else False)
            found = np.where(alive, weights[d][place] if len(arcs) else 0, np.where(phrases[:, d] > 0, 0, found))
            node = place
            if d < LONGEST - 1:
                first = _starts(self.fanout[d])
        return found

    def cut(self, begin: int, end: int, grams: np.ndarray) -> dict:
        """The part of the automaton from one last-layer node to another, as a row of plain columns."""
        used = np.zeros(len(self.words) + 1, bool)
        used[0] = used[grams[begin:end]] = True
        places = (np.cumsum(used) - 1).astype(np.uint32)
        own = [self.words[i - 1] for i in np.flatnonzero(used)[1:].tolist()]
        part = CountAutomaton.from_sequences(own, places[grams[begin:end]], self.weights[begin:end])
        return {"words": b" ".join(part.words), "nodes": [len(x) for x in part.labels], "labels": _packed(np.concatenate(part.labels)),
                "fanout": _packed(np.concatenate(part.fanout)), "weights": _packed(part.weights)}

    @classmethod
    def from_row(cls, row) -> CountAutomaton:
        nodes = np.cumsum(row.nodes)
        return cls(row.words.split(b" ") if row.words else [], np.split(_unpacked(row.labels), nodes[:-1]),
                   np.split(_unpacked(row.fanout), nodes[:-2]), _unpacked(row.weights))


def unite(automata: list[CountAutomaton]) -> CountAutomaton:
    """One automaton with the phrases of all and the sums of their weights."""
    words = sorted(set().union(*[a.words for a in automata]))
    place = {w: i for i, w in enumerate(words, 1)}
    grams = [np.array([0, *map(place.__getitem__, a.words)], np.uint32)[a.sequences()] for a in automata]
    return CountAutomaton.from_sequences(words, np.concatenate(grams), np.concatenate([a.weights for a in automata]))


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def _packed(numbers: np.ndarray) -> bytes:
    """Non-negative numbers in as few bytes each as the largest needs; the first byte tells how many."""
    kind = np.min_scalar_type(int(numbers.max())) if len(numbers) else np.dtype(np.uint8)
    return bytes([kind.itemsize]) + numbers.astype(kind).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.int64)


def count_words(texts: list[bytes]) -> tuple[CountAutomaton, np.ndarray]:
    """The automaton of all sequences of up to four words in one piece of a text, and its sequences."""
    marked = b".".join(texts).lower().translate(BREAKS).replace(b".", b" . ").split()
    codes, found = pd.factorize(np.array([b".", *marked, *[b"."] * LONGEST], object))
    order = np.argsort(found[1:])
    rank = np.zeros(len(found), np.uint32)
    rank[1 + order] = np.arange(1, len(found))
    code = rank[codes]
    grams = np.stack([code[k:len(code) - LONGEST + 1 + k] for k in range(LONGEST)], 1)
    grams = grams[grams[:, 0] > 0]
    grams *= np.logical_and.accumulate(grams > 0, 1)
    whole = CountAutomaton.from_sequences(found[1:][order].tolist(), grams, np.ones(len(grams), np.int64))
    return whole, whole.sequences()


def _place(words: list[bytes], phrase: list[bytes]) -> tuple[int, ...]:
    """The first row of word places that is not before ``phrase``."""
    row: list[int] = []
    for word in phrase:
        at = bisect_left(words, word) + 1
        row.append(at)
        if at > len(words) or words[at - 1] != word:
            break
    return tuple(row)


def _texts_by_language(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes]]]:
    """Texts of one language, about ``SLICE_BYTES`` at a time."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for pdf in slices(batches):
        for lang, text in zip(pdf["lang"], pdf["text"]):
            data = (text or "").encode("utf-8", "replace")
            held.setdefault(lang, []).append(data)
            size += len(data)
            if size > SLICE_BYTES:
                yield from held.items()
                held, size = {}, 0
                release_memory()
    yield from held.items()


def _range_cuts(rows: DataFrame) -> dict[str, list[list[bytes]]]:
    """Per language the sorted phrases at which all automata are cut into ranges of about equal size.

    They come from a sample of the texts that grows with the number of ranges, and only balance the
    tasks: any cuts give the same counts.
    """
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = math.ceil(total / RANGE_BYTES)
    if ranges < 2:
        return {}

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, texts in _texts_by_language(batches):
            whole, grams = count_words(texts)
            step = max(1, len(grams) * 2000 // max(sum(map(len, texts)), 1))
            picked = grams[np.arange(step // 2, len(grams), step)]
            phrases = [b" ".join([whole.words[i - 1] for i in row if i]) for row in picked]
            yield pd.DataFrame({"lang": lang, "phrase": phrases})

    part = rows.sample(min(1.0, ranges * CUT_SAMPLE_BYTES / total), seed=1)
    found = sorted((r["lang"], bytes(r["phrase"]).split(b" ")) for r in part.mapInPandas(sample, "lang string, phrase binary").collect())
    cuts: dict[str, list[list[bytes]]] = {}
    for k in range(1, ranges):
        if found:
            lang, phrase = found[k * len(found) // ranges]
            if phrase not in cuts.setdefault(lang, []):
                cuts[lang].append(phrase)
    return cuts


PARTS = "lang string, part int, words binary, nodes array<int>, labels binary, fanout binary, weights binary"
FOUND = "lang string, phrase string, size int, n long"


def frequent_phrases(docs: DataFrame, lang_col: str, text_col: str, least: int) -> DataFrame:
    """lang, phrase, size (in words) and n of all phrases of up to four words with ``least`` occurrences or more.

    The empty phrase (size 0) has the number of all words of its language.
    """
    spark = docs.sparkSession
    ship_library(spark)
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    cuts = broadcast_to_tasks(spark, _range_cuts(rows))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, texts in _texts_by_language(batches):
            whole, grams = count_words(texts)
            if not len(grams):
                continue
            edges = [0]
            for phrase in cuts.value.get(lang, []):
                want = _place(whole.words, phrase)
                edges.append(bisect_left(range(len(grams)), want, key=lambda i: tuple(grams[i, :len(want)].tolist())))
            edges.append(len(grams))
            parts = [{"lang": lang, "part": k, **whole.cut(a, b, grams)} for k, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
            del whole, grams
            yield pd.DataFrame(parts)

    def add_up(pdf: pd.DataFrame) -> pd.DataFrame:
        whole = unite([CountAutomaton.from_row(r) for r in pdf.itertuples()])
        grams, out = whole.sequences(), [("", 0, int(whole.weights.sum()))]
        for d, (weights, first) in enumerate(zip(whole.node_weights(), whole.first_leaves())):
            # The first and the last node of a range may go on in its neighbours.
            keep = weights >= least
            keep[[0, -1]] = True
            keep &= whole.labels[d] > 0
            for row, n in zip(grams[first[:-1][keep], :d + 1].tolist(), weights[keep].tolist()):
                out.append((b" ".join([whole.words[i - 1] for i in row]).decode("utf-8", "replace"), d + 1, n))
        del whole, grams
        release_memory()
        return pd.DataFrame(out, columns=["phrase", "size", "n"]).assign(lang=pdf["lang"].iloc[0])[["lang", "phrase", "size", "n"]]

    counted = rows.mapInPandas(build, PARTS).groupBy("lang", "part").applyInPandas(add_up, FOUND)
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))


def _phrase_automaton(known: pd.DataFrame) -> tuple[dict[bytes, int], CountAutomaton]:
    """The automaton of phrases with their counts, and the places of its words."""
    split = [p.encode().split(b" ") for p in known["phrase"]]
    words = sorted({w for phrase in split for w in phrase})
    place = {w: i for i, w in enumerate(words, 1)}
    grams = np.array([[*map(place.__getitem__, p), *[0] * (LONGEST - len(p))] for p in split], np.uint32)
    # A phrase ends as often as it occurs without going on as one of its longer phrases.
    longer = known["n"].where(known["size"] > 1, 0).groupby(known["phrase"].str.rpartition(" ")[0]).sum()
    ends = known["n"] - known["phrase"].map(longer).fillna(0).astype("int64")
    return place, CountAutomaton.from_sequences(words, grams, ends.to_numpy())


def composed_parts(phrases: DataFrame) -> DataFrame:
    """The phrases of two words or more, once per ``cut`` after a word, with the counts ``l`` and ``r`` of both parts."""
    known = phrases.toArrow().to_pandas()
    shared = broadcast_to_tasks(phrases.sparkSession, {lang: _phrase_automaton(own) for lang, own in known.groupby("lang")})

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for lang, own in pdf.groupby("lang"):
                place, automaton = shared.value[lang]
                split = [[*map(place.__getitem__, p.encode().split(b" "))] for p in own["phrase"]]
                for cut in range(1, LONGEST):
                    rows = [k for k, p in enumerate(split) if len(p) > cut]
                    if rows:
                        left, right = (automaton.compose(np.array([p + [0] * (LONGEST - len(p)) for p in side], np.int64))
                                       for side in ([split[k][:cut] for k in rows], [split[k][cut:] for k in rows]))
                        yield own.iloc[rows].assign(cut=cut, l=left, r=right)

    return phrases.where("size > 1").mapInPandas(look_up, FOUND + ", cut int, l long, r long")


def joined_parts(phrases: DataFrame) -> DataFrame:
    """What :func:`composed_parts` returns, by joins, for any number of phrases."""
    words, known = F.split("phrase", " "), phrases.select("lang", F.col("phrase").alias("part"), F.col("n").alias("count"))
    parts = phrases.where("size > 1").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    for name, part in (("l", F.slice(words, F.lit(1), F.col("cut"))), ("r", F.slice(words, F.col("cut") + 1, F.col("size")))):
        parts = parts.withColumn("part", F.array_join(part, " ")).join(known, ["lang", "part"]).drop("part").withColumnRenamed("count", name)
    return parts.select("lang", "phrase", "size", "n", "cut", "l", "r")


def collocations(docs: DataFrame, lang_col: str, text_col: str, least: int = 30, top: int = 2000, absorbed: int = 80,
                 shared_phrases: int = SHARED_PHRASES) -> DataFrame:
    """The strongest phrases of two to four words in each language.

    A-Z are lower-cased; words part at spaces and tabs, and no phrase spans one of ``.,;:!?`` or a line
    break. A phrase with ``least`` occurrences or more is scored by the Dice coefficient, in millionths
    rounded down, of its two parts, at the cut where that is lowest (the earliest of equals). It is
    dropped if it lies inside a longer one that has at least ``absorbed`` % of its occurrences.

    Returns the first ``top`` phrases per language by score, occurrences and text: lang, rank, phrase, a (its
    occurrences), l and r (those of its parts), n (all words of the language) and score. A null language
    is ``und``; null and empty texts have no words. Repeated rows count each time.
    """
    spark = docs.sparkSession
    path = work_area(spark, "phrases")
    frequent_phrases(docs, lang_col, text_col, least).write.parquet(path)
    found = spark.read.parquet(path)
    phrases, totals = found.where("size > 0"), found.where("size = 0").select("lang", F.col("n").alias("total"))
    parts = composed_parts(phrases) if phrases.count() <= shared_phrases else joined_parts(phrases)
    exact = lambda name: F.col(name).cast("decimal(20,0)")
    score = F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * exact("n"), exact("l") + exact("r"))
    scored = (parts.withColumn("score", score).groupBy("lang", "phrase")
              .agg(F.first("n").alias("a"), F.min(F.struct("score", "cut", "l", "r")).alias("m")).select("lang", "phrase", "a", "m.*"))
    words = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.col("size") - k + 1), lambda at: F.array_join(F.slice(words, at, k), " "))))
    longer = (phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * exact("longer") < absorbed * exact("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
