"""Quality by a factorisation machine over words, text structure and length.

Beside a weight, every feature has a short vector; the product of two features'
vectors weighs their occurring together.  All pairs are summed in linear time, as half
the difference between the square of the sum and the sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.words import as_bytes, slab_words, slabs

WORD_BITS = 14
_STEPS = 16                                   # steps that each statistic is divided into
_CLASSES = [np.isin(np.arange(256), [ord(c) for c in chars]) for chars in (
    "#*$%&<>", "|", "!?", ".,;:", "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "\n", "{}[]()=/\\_@~^")]
_STATISTICS = len(_CLASSES) + 4
SIZE = (1 << WORD_BITS) + _STATISTICS * _STEPS


def _statistics(text: bytes, words: np.ndarray) -> list[float]:
    """Shares between 0 and 1: kinds of characters, repeated words, word and text length."""
    count = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    n, size = len(words), max(1, len(text))
    distinct = len(np.unique(words)) / n if n else 0.0
    pairs = len(np.unique(words[1:] * np.uint64(3) + words[:-1])) / (n - 1) if n > 1 else 1.0
    shares = [min(1.0, 4 * count[c].sum() / size) ** 0.5 for c in _CLASSES]
    return [*shares, distinct, pairs, min(1.0, len(text) / max(1, n) / 20), min(1.0, np.log2(n + 1) / 16)]


def text_features(texts: Iterable[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text its features' numbers and values; the words' values shrink with their number."""
    for part in slabs(texts):
        hashes, bounds = slab_words(part)
        for text, a, b in zip(part, bounds[:-1].tolist(), bounds[1:].tolist()):
            words = np.unique((hashes[a:b] >> np.uint64(64 - WORD_BITS)).astype(np.int32))
            steps = (np.array(_statistics(text, hashes[a:b])) * (_STEPS - 1)).round().astype(np.int32)
            places = (1 << WORD_BITS) + np.arange(_STATISTICS, dtype=np.int32) * _STEPS + steps
            values = np.concatenate((np.full(len(words), 1 / np.sqrt(max(1, len(words)))), np.full(_STATISTICS, 0.5)))
            yield np.concatenate((words, places.astype(np.int32))), values.astype(np.float32)


def _raw_score(at: np.ndarray, x: np.ndarray, base: float, w: np.ndarray, v: np.ndarray) -> tuple[float, np.ndarray]:
    terms = v[at] * x[:, None]
    total = terms.sum(axis=0)
    return base + float(w[at] @ x) + 0.5 * float((total * total).sum() - (terms * terms).sum()), total


def fit_machine(rows: list[tuple[np.ndarray, np.ndarray, int]], rank: int = 8, passes: int = 8,
                rate: float = 0.1, l2: float = 1e-4) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and vectors from (features, values, label), by AdaGrad."""
    random = np.random.default_rng(11)
    base, seen = 0.0, 1.0
    w, v = np.zeros(SIZE, dtype=np.float32), random.normal(0, 0.01, (SIZE, rank)).astype(np.float32)
    sw, sv = np.ones(SIZE, dtype=np.float32), np.ones((SIZE, rank), dtype=np.float32)
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            at, x, label = rows[i]
            raw, total = _raw_score(at, x, base, w, v)
            g = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label
            gw = g * x + l2 * w[at]
            gv = g * (x[:, None] * total - v[at] * (x * x)[:, None]) + l2 * v[at]
            sw[at] += gw * gw
            sv[at] += gv * gv
            seen += g * g
            w[at] -= rate * gw / np.sqrt(sw[at])
            v[at] -= rate * gv / np.sqrt(sv[at])
            base -= rate * g / np.sqrt(seen)
    return base, w, v


def fit_quality(sample: DataFrame) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit on labelled documents (``text, label``), a sample of bounded size.

    Executors compute the features; without rows the model scores about 0.5.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(text_features(as_bytes(batch.column("text"))))
            yield pa.RecordBatch.from_arrays(
                [pa.array([a.tobytes() for a, _ in found], pa.binary()),
                 pa.array([x.tobytes() for _, x in found], pa.binary()), batch.column("label")], ["at", "x", "label"])
    rows = sample.select("text", F.col("label").cast("int").alias("label")).mapInArrow(
        run, "at binary, x binary, label int").collect()
    rows = sorted((bytes(r.at), bytes(r.x), r.label) for r in rows)
    return fit_machine([(np.frombuffer(a, dtype=np.int32), np.frombuffer(x, dtype=np.float32), y) for a, x, y in rows])


def score_quality(docs: DataFrame, model: tuple[float, np.ndarray, np.ndarray], doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Per document ``doc_id, score`` (0 to 1, higher: more likely good).

    Null and empty texts are scored by their statistics alone.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, w, v = sent.value
        for batch in batches:
            raw = np.array([_raw_score(at, x, base, w, v)[0] for at, x in text_features(as_bytes(batch.column("text")))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(raw, -30, 30))), pa.float64())], ["doc_id", "score"])
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id long, score double")
