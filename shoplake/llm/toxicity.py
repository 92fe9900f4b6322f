"""Toxicity scores from a sparse logistic regression trained by FTRL-proximal.

Features are the distinct words, word pairs and pairs with one word left out of a
text, hashed into ``2 ** BITS`` weights.  Each weight has a learning rate of
its own, and the L1 term keeps those without steady evidence at exactly zero, so
the trained model is a short list of weights that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.storage import stored
from shoplake.llm.words import SLICE_ROWS, mix, slices_of, texts_of, word_hashes

BITS = 20
TRAINING_ROWS = 20_000
PASSES = 5
LEAST_ROWS = 4       # features of fewer training rows are left out
ALPHA, BETA, L1, L2 = 1.0, 1.0, 10.0, 1.0


def features(text: bytes | None) -> np.ndarray:
    """Distinct feature numbers; number 0 is always there as the intercept."""
    words = word_hashes(text)
    near = mix(words[:-1] * np.uint64(3) + words[1:])
    skip = mix(words[:-2] * np.uint64(5) + words[2:])
    hashed = np.concatenate((words, near, skip)) >> np.uint64(64 - BITS)
    return np.unique(np.concatenate((np.zeros(1, dtype=np.int64), hashed.astype(np.int64))))


def fit(rows: list[np.ndarray], labels: np.ndarray, seed: int = 1) -> np.ndarray:
    """Weights after ``PASSES`` passes in shuffled order.  Rare features are taken out
    of ``rows`` itself, so that the features are not held twice."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    draw = np.random.default_rng(seed)
    support = np.zeros(1 << BITS, dtype=np.int32)
    for at in rows:
        support[at] += 1
    support[0] = LEAST_ROWS
    for i in range(0, len(rows), SLICE_ROWS):
        kept = [at[support[at] >= LEAST_ROWS] for at in rows[i : i + SLICE_ROWS]]
        rows[i : i + SLICE_ROWS] = np.split(np.concatenate(kept), np.cumsum([len(at) for at in kept])[:-1])

    def weights(at):
        pull = np.where(at == 0, 0.0, L1)
        short = np.maximum(np.abs(z[at]) - pull, 0.0)
        return -np.sign(z[at]) * short / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(PASSES):
        for i in draw.permutation(len(rows)):
            at = rows[i]
            w = weights(at)
            error = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            rate = (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / ALPHA
            z[at] += error - rate * w
            n[at] += error * error
    return weights(np.arange(1 << BITS))


def _fitter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, labels = [], []
    for batch in slices_of(batches):
        found = [features(text) for text in texts_of(batch)]
        # One array for all texts of a slice, at half the size, so the rest is free again.
        packed = np.concatenate(found, dtype=np.int32, casting="same_kind")
        rows += np.split(packed, np.cumsum([len(at) for at in found])[:-1])
        labels += batch.column("label").to_pylist()
    weights = fit(rows, np.array(labels, dtype=float))
    at = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], ["feature", "weight"])


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Learn from the texts of ``docs`` and the ``label`` (0 or 1; other values are
    left out) that ``labels`` gives their ``doc_id``.  One task fits the model, so
    at most ``max_rows`` labels are used, those with the lowest hash of their id.
    Returns ``feature`` and ``weight`` of the non-zero weights, at most
    ``2 ** BITS`` rows."""
    drawn = labels.filter("label in (0, 1)").select("doc_id", F.xxhash64("doc_id").alias("draw"), F.col("label").cast("int").alias("label"))
    drawn = drawn.orderBy("draw", "doc_id", "label").limit(max_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").orderBy("draw", "label", "text").limit(max_rows)
    return stored(sample.select("text", "label").coalesce(1).mapInArrow(_fitter, "feature bigint, weight double"), "toxicity-model")


def _scorer(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << BITS)
        weights[shared.value[0]] = shared.value[1]
        for batch in slices_of(batches):
            total = np.array([weights[features(text)].sum() for text in texts_of(batch)], dtype=float)
            scores = 1.0 / (1.0 + np.exp(-np.clip(total, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    return score


def score_toxicity(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``score`` (0 to 1, higher for toxic) to every row of ``docs``, replacing
    a column of that name.  Null and empty texts get the score of the intercept."""
    docs = docs.drop("score")
    rows = model.toPandas()  # at most 2 ** BITS weights
    shared = docs.sparkSession.sparkContext.broadcast((rows["feature"].to_numpy(np.int64), rows["weight"].to_numpy(float)))
    return docs.mapInArrow(_scorer(shared), T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def held_out(doc_id) -> F.Column:
    """A fixed fifth of all documents, never learned from."""
    return F.crc32(F.encode(F.coalesce(doc_id.cast("string"), F.lit("")), "UTF-8")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labelled documents outside the held-out fifth."""
    return train_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").alias("label")))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5)
    for every document."""
    scored = score_toxicity(docs.select("doc_id", "text"), toxicity_model(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, model: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that score below 0.5."""
    # Other columns get names of their own: the scorer adds ``score``.
    names = [name if name == "text" else f"_{name}" for name in docs.columns]
    return score_toxicity(docs.toDF(*names), model).filter("score < 0.5").drop("score").toDF(*docs.columns)
