"""Text quality by similarity-weighted votes of labelled documents.

Each text becomes a vector of byte-trigram and layout terms, projected on the main directions
(latent-semantic axes) of a labelled sample. The sample's vectors, a few megabytes of bounded
size, go to every task; there each batch of documents is multiplied with all of them in blocks,
and the nearest neighbours vote with their cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.batches import broadcast_to_tasks
from feedmart.llm.sampling import labelled_sample
from feedmart.llm.wordhash import word_hashes
from feedmart.session import ship_library

TRIGRAM_TERMS = 2048
LAYOUT_TERMS = 24
TERMS = TRIGRAM_TERMS + LAYOUT_TERMS
PIECE = 1 << 20


def _trigram_counts(data: bytes) -> np.ndarray:
    counts = np.zeros(TRIGRAM_TERMS, np.int64)
    for at in range(0, max(len(data) - 2, 0), PIECE):
        b = np.frombuffer(data[at:at + PIECE + 2], np.uint8).astype(np.uint32)
        h = b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA77) ^ b[2:] * np.uint32(0xC2B2AE3D)
        h = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        counts += np.bincount((h ^ (h >> np.uint32(12))) % TRIGRAM_TERMS, minlength=TRIGRAM_TERMS)
    return counts


def _layout(words: np.ndarray, data: bytes) -> np.ndarray:
    """Eighth-step memberships of the shares of repeated neighbours, new words and symbols."""
    n = max(len(words), 1)
    symbols = sum(data.count(s) for s in (b"|", b"!", b"#", b"$", b"%", b"&", b"*"))
    shares = (np.count_nonzero(words[1:] == words[:-1]) / n, len(np.unique(words)) / n, min(1.0, symbols / n))
    out = np.zeros(LAYOUT_TERMS, np.float32)
    for k, share in enumerate(shares):
        place = share * 7
        low = int(place)
        out[8 * k + low] += 1 - (place - low)
        if low < 7:
            out[8 * k + low + 1] += place - low
    return out


def term_matrix(texts: list[str | None]) -> np.ndarray:
    """One row of term weights per text: damped trigram counts, then the layout terms."""
    out = np.empty((len(texts), TERMS), np.float32)
    for row, text, words in zip(out, texts, word_hashes(texts)):
        data = (text or "").encode("utf-8", "replace")
        row[:TRIGRAM_TERMS] = np.log1p(_trigram_counts(data))
        row[TRIGRAM_TERMS:] = _layout(words, data)
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


@dataclass
class NeighbourVotes:
    """Projection, labelled vectors, their labels and weights, and the overall share of label 1."""

    scale: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    prior: float
    neighbours: int
    sharpness: float = 16.0

    def project(self, terms: np.ndarray) -> np.ndarray:
        x = terms * self.scale
        x[:, :TRIGRAM_TERMS] = _unit(x[:, :TRIGRAM_TERMS])
        return _unit(x @ self.axes)

    def score(self, texts: list[str | None], block: int = 512) -> np.ndarray:
        """Share of the neighbours' votes for label 1; without labelled rows, 0.5."""
        out = np.full(len(texts), self.prior)
        k = min(self.neighbours, len(self.vectors))
        for at in range(0, len(texts) if k else 0, block):
            likeness = self.project(term_matrix(texts[at:at + block])) @ self.vectors.T
            near = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
            votes = np.maximum(np.take_along_axis(likeness, near, 1), 0) ** self.sharpness * self.weights[near]
            total = votes.sum(1)
            ones = (votes * self.labels[near]).sum(1)
            out[at:at + block] = np.where(total > 1e-12, ones / np.maximum(total, 1e-12), self.prior)
        return np.clip(out, 0.0, 1.0)


def _term_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        terms = term_matrix(pdf["text"].tolist()).astype(np.float16)
        yield pd.DataFrame({"id": pdf["id"], "terms": [row.tobytes() for row in terms],
                            "label": pdf["label"], "weight": pdf["weight"]})


def fit(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
        per_label: int = 3000, dimensions: int = 64, neighbours: int = 15) -> NeighbourVotes:
    """Learn from up to ``per_label`` labelled documents of each label."""
    sample = labelled_sample(labels, docs, id_col, text_col, label_col, per_label)
    ship_library(sample.sparkSession)
    rows = sample.mapInPandas(_term_batches, "id long, terms binary, label int, weight double").toArrow().to_pandas()
    rows = rows.sort_values("id", kind="stable")
    if rows.empty:
        none = np.zeros((0, dimensions), np.float32)
        return NeighbourVotes(np.ones(TERMS, np.float32), np.zeros((TERMS, dimensions), np.float32), none,
                              np.zeros(0), np.zeros(0), 0.5, neighbours)
    terms = np.stack([np.frombuffer(x, np.float16) for x in rows["terms"]]).astype(np.float32)
    y, w = rows["label"].to_numpy(float), rows["weight"].to_numpy(float)
    scale = (np.log((1 + len(terms)) / (1 + (terms > 0).sum(0))) + 1).astype(np.float32)
    scale[TRIGRAM_TERMS:] = 0.5
    x = terms * scale
    x[:, :TRIGRAM_TERMS] = _unit(x[:, :TRIGRAM_TERMS])
    # Randomised subspace iteration finds the leading right singular vectors.
    start = np.random.default_rng(0).standard_normal((TERMS, dimensions + 16)).astype(np.float32)
    basis = np.linalg.qr(x @ start)[0]
    for _ in range(3):
        basis = np.linalg.qr(x @ (x.T @ basis))[0]
    axes = np.linalg.svd(basis.T @ x, full_matrices=False)[2][:dimensions].T.astype(np.float32)
    return NeighbourVotes(scale, axes, _unit(x @ axes).astype(np.float32), y, w,
                          float((w * y).sum() / w.sum()), neighbours)


def quality_scores(docs: DataFrame, model: NeighbourVotes, id_col: str, text_col: str) -> DataFrame:
    """id and ``score`` (0 to 1, higher: good quality likelier) of every row of ``docs``.

    Null texts count as empty. Repeated rows and null ids keep their own result row; texts of any
    length are read whole, and equal texts get equal scores.
    """
    shared = broadcast_to_tasks(docs.sparkSession, model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(texts.tolist()))

    scorer = F.pandas_udf(score, "double")
    return docs.select(F.col(id_col).alias(id_col), scorer(F.col(text_col)).alias("score"))
