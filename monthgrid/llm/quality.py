"""Text quality by the votes of the most similar labelled documents.

Documents become vectors of a latent semantic space: how often pairs of
neighbouring characters occur, and how often words and lines repeat, reduced to
the main directions of a labelled sample.  The sample's vectors go to every
worker; each document is compared with all of them, a block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthgrid.llm.corpus import ROWS, slices, text_of

#: Signs that count each for itself; other bytes share the code 0, capitals 1 and digits 2.
SIGNS = b"abcdefghijklmnopqrstuvwxyz \n\t.,;:!?'\"-_/\\()[]{}<>|#$%&*+=@~^`"
CODES = np.zeros(256, np.int64)
CODES[[*range(65, 91)]], CODES[[*range(48, 58)]] = 1, 2
CODES[[*SIGNS]] = np.arange(len(SIGNS)) + 3
N = int(CODES.max()) + 1
#: Pairs of codes, and four measures of repetition.
TERMS = N * N + 4


class Model(NamedTuple):
    """``directions`` maps terms to the latent space; ``vectors`` and ``labels`` are the labelled documents."""

    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def terms(text: str) -> np.ndarray:
    """The square roots of the terms' shares in a whole text: a vector of length about 1."""
    codes = CODES[np.frombuffer(text.encode(), np.uint8)]
    found = np.zeros(TERMS, np.float32)
    if len(codes) > 1:
        found[:-4] = np.sqrt(np.bincount(codes[:-1] * N + codes[1:], minlength=N * N) / (len(codes) - 1))
    words, lines = text.split(), text.split("\n")
    if words:
        same = sum(map(str.__eq__, words, words[1:])) / len(words)
        found[-4:] = np.sqrt([same, 1 - same, 1 - len(set(words)) / len(words), 1 - len(set(lines)) / len(lines)])
    return found


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 1500, dimensions: int = 64) -> Model:
    """Learn from at most ``per_class`` documents of each label.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1).  The sample is a fixed one by
    the hash of the ids, so that a rerun gives the same model.  Of several documents
    with the same id one counts, chosen by the hash of its text.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    sample = known.where("quality = 0").orderBy(*order).limit(per_class).union(known.where("quality = 1").orderBy(*order).limit(per_class))
    labelled = docs.select("doc_id", text_of().alias("text")).join(F.broadcast(sample), "doc_id")
    chosen = labelled.groupBy("doc_id", "quality").agg(F.min(F.struct(F.xxhash64("text"), "text"))["text"].alias("text"))  # 2 * per_class rows
    rows = chosen.select("quality", "text").mapInArrow(_terms, "quality int, terms binary").toArrow()
    found = np.frombuffer(b"".join(rows.column("terms").to_pylist()), np.float16).astype(np.float32).reshape(-1, TERMS)
    directions = _main_directions(found, dimensions)
    return Model(directions, _unit(found @ directions), rows.column("quality").to_numpy().astype(np.float32))


def _main_directions(rows: np.ndarray, n: int) -> np.ndarray:
    """The leading right singular vectors, by subspace iteration from a fixed start."""
    basis = np.random.default_rng(0).standard_normal((rows.shape[1], n + 16)).astype(np.float32)
    for _ in range(5):
        basis = np.linalg.qr(rows.T @ (rows @ basis))[0] if len(rows) else basis
    _, _, turn = np.linalg.svd(rows @ basis, full_matrices=False) if len(rows) else (0, 0, np.eye(n + 16, dtype=np.float32))
    return np.ascontiguousarray((basis @ turn.T)[:, :n])


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def score(model: Model, text: Column) -> Column:
    """How likely a text's label is 1, from 0 to 1.

    An empty or null text has no terms: all labelled documents vote alike for it.
    """

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        blocks = (texts.iloc[i : i + ROWS] for i in range(0, len(texts), ROWS))
        return pd.Series(np.concatenate([votes(model, np.array([terms(t) for t in block])) for block in blocks] or [np.empty(0)]), dtype=float)

    return scored(F.coalesce(text.cast("string"), F.lit("")))


def votes(model: Model, found: np.ndarray, neighbours: int = 15) -> np.ndarray:
    """The share of label 1 among the most similar labelled documents, weighted by similarity."""
    if not len(model.labels):
        return np.full(len(found), 0.5)
    alike = _unit(found @ model.directions) @ model.vectors.T
    k = min(neighbours, len(model.labels))
    return np.where(found.any(axis=1), _weighed(model, alike, k), model.labels.mean())


def _weighed(model: Model, alike: np.ndarray, k: int) -> np.ndarray:
    at = np.argpartition(alike, -k, axis=1)[:, -k:]
    weight = np.maximum(np.take_along_axis(alike, at, axis=1), 0).astype(np.float64) ** 8 + 1e-9
    return (weight * model.labels[at]).sum(axis=1) / weight.sum(axis=1)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = [terms(text).astype(np.float16).tobytes() for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("quality").cast(pa.int32()), pa.array(found, pa.binary())], ["quality", "terms"])
