"""Toxicity by logistic regression over hashed words, word pairs and skip-grams.

FTRL-proximal learns with a rate per coordinate and an L1 penalty, so most weights
are exactly zero and the model is small enough to send to every task.  A text's score
uses every n-gram of the whole text once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.words import as_bytes, mix, slab_words, slabs

FEATURE_BITS = 20


def term_features(texts: Iterable[bytes | None], bits: int = FEATURE_BITS) -> Iterator[np.ndarray]:
    """Each text's distinct hashed terms, adjacent pairs, and pairs with one term between."""
    shift = np.uint64(64 - bits)
    for part in slabs(texts):
        words, bounds = slab_words(part, terms=True)
        one = (words >> shift).astype(np.int32)
        pair = lambda gap: (mix(words[:-gap] * np.uint64(3) + mix(words[gap:] + np.uint64(gap))) >> shift).astype(np.int32)
        two, skip = pair(1), pair(2)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield np.unique(np.concatenate((one[a:b], two[a:max(a, b - 1)], skip[a:max(a, b - 2)])))


def fit_ftrl(rows: list[tuple[np.ndarray, int]], bits: int = FEATURE_BITS, passes: int = 12,
             alpha: float = 1.0, beta: float = 1.0, l1: float = 4.0, l2: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights (float32, mostly 0) and bias from rows of (features, label)."""
    size = (1 << bits) + 1                       # the last coordinate is the bias, without a penalty
    z, n = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray) -> np.ndarray:
        penalty = np.where(at == size - 1, 0.0, l1)
        w = -(z[at] - np.sign(z[at]) * penalty) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(z[at]) <= penalty, 0.0, w)

    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, label = np.append(rows[i][0], size - 1), rows[i][1]
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            sigma = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha
            z[at] += g - sigma * w
            n[at] += g * g
    w = weights(np.arange(size))
    return w[:-1].astype(np.float32), float(w[-1])


def fit_toxicity(sample: DataFrame, bits: int = FEATURE_BITS) -> tuple[np.ndarray, float]:
    """Fit on labelled documents (``text, label``), a sample of bounded size.

    Executors turn the texts into features; only those reach the driver.  Without rows
    the model scores every text 0.5.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f.tobytes() for f in term_features(as_bytes(batch.column("text")), bits)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column("label")], ["f", "label"])
    rows = sample.select("text", F.col("label").cast("int").alias("label")).mapInArrow(run, "f binary, label int").collect()
    rows = sorted((bytes(r.f), r.label) for r in rows)
    return fit_ftrl([(np.frombuffer(f, dtype=np.int32), label) for f, label in rows], bits)


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float], doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Per document ``doc_id, score`` (0 to 1, higher: more likely toxic).

    Null and empty texts have no features and get the score of the bias alone.
    """
    weights, bias = model
    at = np.flatnonzero(weights).astype(np.int32)
    sparse = docs.sparkSession.sparkContext.broadcast((len(weights), at, weights[at], bias))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, places, values, base = sparse.value
        table = np.zeros(size, dtype=np.float32)
        table[places] = values
        bits = size.bit_length() - 1
        for batch in batches:
            sums = np.array([table[f].sum(dtype=np.float64) for f in term_features(as_bytes(batch.column("text")), bits)])
            scores = 1 / (1 + np.exp(-np.clip(sums + base, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id long, score double")
