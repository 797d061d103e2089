"""Language identification by word frequency, backing off to character n-grams.

A word seen in training counts with its log frequency in each language. An unseen word counts
with the log frequencies of its 4-character pieces, or of ever shorter ones when none is known.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.batches import broadcast_to_tasks, slices

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
LONGEST_GRAM = 4
CACHED_WORDS = 200_000


@dataclass
class LanguageModel:
    """Languages, and per known word and n-gram one row of log frequencies."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    rows: np.ndarray
    _cache: dict[str, int] = field(default_factory=dict)
    _cached: np.ndarray | None = None

    def word_row(self, word: str) -> np.ndarray:
        """Log frequency of ``word`` in each language, by the longest pieces that are known."""
        at = self.words.get(word)
        if at is not None:
            return self.rows[at]
        padded = f" {word} "
        for n in range(min(LONGEST_GRAM, len(padded)), 0, -1):
            known = [i for k in range(len(padded) - n + 1) if (i := self.grams.get(padded[k:k + n])) is not None]
            if known:
                return self.rows[known].mean(0)
        return np.zeros(len(self.languages), np.float32)

    def _add(self, word: str) -> int:
        """Keep the word's row, while there is room, and return its place."""
        if self._cached is None:
            self._cached = np.zeros((CACHED_WORDS + 1, len(self.languages)), np.float32)
        at = len(self._cache)
        if at < CACHED_WORDS:
            self._cache[word] = at
            self._cached[at] = self.word_row(word)
            return at
        return -1

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the belief."""
        words = WORD.findall((text or "").lower())
        if not self.languages or not any(any(map(str.isalpha, w)) for w in words):
            return UNKNOWN, 0.0
        places = list(map(self._cache.get, words))
        total = np.zeros(len(self.languages))
        if None in places:
            for k, at in enumerate(places):
                if at is None:
                    places[k] = at = self._cache.get(words[k], -1)
                    if at < 0:
                        places[k] = at = self._add(words[k])
                    if at < 0:
                        total += self.word_row(words[k])
        at = np.array(places)
        total += self._cached[at[at >= 0]].sum(0, dtype=np.float64)
        # Long texts would always end at belief 1: count the evidence of 20 average words at most.
        belief = total / len(words) * min(len(words), 20)
        belief = np.exp(belief - belief.max())
        best = int(belief.argmax())
        return self.languages[best], float(belief[best] / belief.sum())


def fit(docs: DataFrame, id_col: str, text_col: str, lang_col: str, per_language: int = 1000) -> LanguageModel:
    """Learn from about ``per_language`` documents of each language, chosen by a hash of the id.

    Rows with a null text or language teach nothing.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.col(lang_col).cast("string").alias("lang")).where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((0, 0), np.float32))
    rates = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / counts[k]))])
    chance = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003
    words = (known.where(chance < rates[F.col("lang")])
             .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("term"))
             .groupBy("lang", "term").agg(F.count("*").alias("n")))
    padded = F.concat(F.lit(" "), "term", F.lit(" "))
    pieces = F.flatten(F.array(*[
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(padded) - n + 1, F.lit(1))),
                    lambda at, n=n: F.substring(padded, at, F.lit(n)))
        for n in range(1, LONGEST_GRAM + 1)]))
    grams = words.select("lang", F.explode(pieces).alias("term"), "n").groupBy("lang", "term").agg(F.sum("n").alias("n"))
    place = {k: i for i, k in enumerate(languages)}
    tables: list[dict[str, int]] = []
    rows: list[np.ndarray] = []
    for terms, least in ((words, 3), (grams, 2)):
        found = terms.where(F.col("n") >= least).toArrow().to_pandas()
        codes, names = pd.factorize(found["term"], sort=True)
        counted = np.full((len(names), len(languages)), 0.5)
        np.add.at(counted, (codes, found["lang"].map(place).to_numpy(int)), found["n"].to_numpy(float))
        first = sum(len(x) for x in rows)
        rows.append(np.log(counted / counted.sum(0)).astype(np.float32))
        tables.append({name: first + i for i, name in enumerate(names)})
    stacked = np.concatenate(rows)
    return LanguageModel(languages, tables[0], tables[1], stacked - stacked.max(1, keepdims=True))


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str, text_col: str) -> DataFrame:
    """id, ``lang_pred`` and ``score`` (0 to 1) of every row of ``docs``.

    A null text or one without a letter is ``und`` with score 0. Repeated rows and null ids keep
    their own result row; ties go to the first language by name.
    """
    shared = broadcast_to_tasks(docs.sparkSession, model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in slices(batches):
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    guess = F.pandas_udf(predict, "lang_pred string, score double")
    return docs.select(F.col(id_col).alias(id_col), guess(F.col(text_col)).alias("guess")).select(id_col, "guess.*")
