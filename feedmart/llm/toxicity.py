"""Toxicity by gradient-boosted trees over a few dense features, with isotonic calibration.

A lexicon is learned first: words and word beginnings that are many times as frequent among toxic
training documents as among others. Each text is then described by its lexicon densities, how
near these words stand to a second-person word, and its rates of capitals, punctuation and
letters replaced by symbols.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.batches import broadcast_to_tasks, slices
from feedmart.llm.sampling import labelled_sample

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6)
# Second-person words in English, German, French and Spanish.
YOU = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos "
                "tú ti tus usted ustedes vosotros".split())
NEAR_WORDS = 5
PIECE = 1 << 20
FEATURES = ["hits", "hit_rate", "distinct_hits", "near_you", "capitals", "punctuation", "marks", "obfuscated", "length"]

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_LETTER[128:] = True
_STAND_IN = np.isin(np.arange(256), list(b"013457@$*!|"))
_PUNCTUATION = np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))


def _byte_rates(text: str) -> tuple[float, float, float, float]:
    """Per byte: capitals, punctuation, exclamation and question marks, stand-ins inside words."""
    data = text.encode("utf-8", "replace")
    counts, hidden = np.zeros(256, np.int64), 0
    for at in range(0, len(data), PIECE):
        b = np.frombuffer(data[at:at + PIECE + 2], np.uint8)
        counts += np.bincount(b[:PIECE], minlength=256)
        letter = _LETTER[b]
        hidden += np.count_nonzero(letter[:-2] & _STAND_IN[b[1:-1]] & letter[2:])
    n = max(len(data), 1)
    return (counts[65:91].sum() / n, counts[_PUNCTUATION].sum() / n, (counts[33] + counts[63]) / n, hidden / n)


def describe(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """The feature values of a text, in the order of ``FEATURES``. Null counts as empty."""
    text = text or ""
    words = WORD.findall(text.lower())
    exact = lexicon.intersection(words)
    stems = {w for w in set(words) if any(f"{w[:n]}*" in lexicon for n in STEMS if len(w) >= n)}
    hits, near, kinds = 0, 0, exact | stems
    if kinds:
        last_you, last_hit = -NEAR_WORDS - 1, -NEAR_WORDS - 1
        for k, w in enumerate(words):
            if w in kinds:
                hits, last_hit = hits + 1, k
                near += k - last_you <= NEAR_WORDS
            elif w in YOU:
                last_you = k
                near += k - last_hit <= NEAR_WORDS
    n = max(len(words), 1)
    return [float(hits), hits / n, float(len(kinds)), near / n, *map(float, _byte_rates(text)), float(np.log1p(n))]


@dataclass
class ToxicityModel:
    """Lexicon (a trailing * marks a word beginning), trees and calibration; without labels, no trees."""

    lexicon: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: object | None


def learn_lexicon(sample: DataFrame, terms: int = 500, lift: float = 12.0, support: float = 0.01) -> frozenset[str]:
    """Words and word beginnings ``lift`` times as frequent among toxic documents as among others.

    Each must occur in a share of ``support`` of the toxic ones. Rates are per document, so one
    long document counts once.
    """
    toxic, clean = (F.col("label") == 1).cast("double"), (F.col("label") == 0).cast("double")
    n1, n0 = sample.agg(F.sum(toxic), F.sum(clean)).first()
    if not n1 or not n0:
        return frozenset()
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0)))
    stems = [F.transform(F.filter("words", lambda w, n=n: F.length(w) >= n),
                         lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("*"))) for n in STEMS]
    counted = (sample.select("label", words.alias("words"))
               .select("label", F.explode(F.array_distinct(F.concat("words", *stems))).alias("term"))
               .groupBy("term").agg(F.sum(toxic).alias("t"), F.sum(clean).alias("c"))
               .where((F.col("t") >= max(3.0, support * n1)) & (F.col("t") / n1 >= lift * (F.col("c") + 0.5) / n0)))
    found = {r["term"] for r in counted.orderBy(F.desc("t"), "term").limit(terms).collect()}
    return frozenset(w for w in found if not any(f"{w[:n]}*" in found for n in STEMS if n < len(w.rstrip("*"))))


def _features(docs: DataFrame, lexicon: frozenset[str], text: str, *keep: str) -> DataFrame:
    shared = broadcast_to_tasks(docs.sparkSession, lexicon)

    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in slices(batches):
            yield pd.Series([describe(t, shared.value) for t in texts])

    udf = F.pandas_udf(features, "array<double>")
    return docs.select(*keep, array_to_vector(udf(F.col(text))).alias("features"))


def fit(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
        per_label: int = 4000) -> ToxicityModel:
    """Learn from up to ``per_label`` toxic and as many other labelled documents.

    Three quarters of them grow the trees, the rest calibrate the scores.
    """
    sample = labelled_sample(labels, docs, id_col, text_col, label_col, per_label).persist()
    lexicon = learn_lexicon(sample)
    rows = _features(sample, lexicon, "text", "id", F.col("label").cast("double").alias("label"), "weight").coalesce(4).persist()
    calibrate = F.pmod(F.xxhash64("id", F.lit(7)), F.lit(4)) == 0
    grow = rows.where(~calibrate)
    sample_labels = grow.agg(F.countDistinct("label")).first()[0]
    trees = calibration = None
    if sample_labels == 2:
        trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=1, weightCol="weight",
                              featureSubsetStrategy="all").fit(grow)
        held = _margins(trees, rows.where(calibrate), "label", "weight")
        if held.agg(F.countDistinct("label")).first()[0] == 2:
            calibration = IsotonicRegression(featuresCol="margin", weightCol="weight").fit(held)
    rows.unpersist()
    sample.unpersist()
    return ToxicityModel(lexicon, trees, calibration)


def _margins(trees: GBTClassificationModel, rows: DataFrame, *keep: str) -> DataFrame:
    return trees.transform(rows).select(*keep, vector_to_array("probability")[1].alias("margin"))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str, text_col: str) -> DataFrame:
    """id and ``score`` (0 to 1, higher: toxic likelier) of every row of ``docs``.

    Null texts count as empty. Repeated rows and null ids keep their own result row; texts are read
    whole, and equal texts get equal scores. Without labels of both kinds every score is 0.
    """
    if model.trees is None:
        return docs.select(F.col(id_col), F.lit(0.0).alias("score"))
    rows = _features(docs, model.lexicon, text_col, F.col(id_col).alias("id"))
    scored = _margins(model.trees, rows, "id")
    if model.calibration is not None:
        scored = model.calibration.transform(scored).select("id", F.col("prediction").alias("margin"))
    return scored.select(F.col("id").alias(id_col), F.least(F.greatest("margin", F.lit(0.0)), F.lit(1.0)).alias("score"))
