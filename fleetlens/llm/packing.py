"""Token sequences of fixed capacity, packed by harmonic classes.

A piece longer than capacity/(k+1) and no longer than capacity/k is of class k, and
every sequence of that class holds k pieces.  Workers count their own pieces only; a
small table of counts then gives each piece its place, so no piece is ever compared
with another.  What a document has beyond full sequences is cut at powers of two,
which fill their classes exactly; only a last short piece can leave padding.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm.bpe import word_encoder
from fleetlens.operators.ordered import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
           "class long, worker int, nth long")


def piece_lengths(tokens: int, capacity: int, shortest: int) -> list[int]:
    """Full sequences, then halves, quarters and so on down to ``shortest``, then the rest."""
    lengths = [capacity] * (tokens // capacity)
    left, part = tokens % capacity, capacity // 2
    while part >= shortest and left:
        if left >= part:
            lengths.append(part)
            left -= part
        part //= 2
    return lengths + [left] if left else lengths


@lru_cache(maxsize=1)
def _tokenizer(folder: str | None) -> tuple[Tokenizer, list[str]]:
    tokenizer = Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return tokenizer, [t.content for t in tokenizer.get_added_tokens_decoder().values()]


def _token_ids(text: str, folder: str | None) -> bytes:
    """The tokenizer's ids; its special tokens' names in a text count as those tokens."""
    tokenizer, special = _tokenizer(folder)
    if any(name in text for name in special):
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
    return word_encoder(folder).encode(text)     # the same vocabulary, and much faster


def _cut(folder: str | None, capacity: int, shortest: int, end_id: int):
    names = [c.split()[0] for c in _PIECES.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = _token_ids(text or "", folder) + end_id.to_bytes(4, "little")
                start, tokens = 0, len(ids) // 4
                for length in piece_lengths(tokens, capacity, shortest):
                    kind = capacity // length
                    crc = zlib.crc32(ids[4 * start:4 * (start + length)])
                    rows.append((doc, start, length, crc, tokens, kind, worker, seen[kind]))
                    seen[kind] += 1
                    start += length
            columns = [pa.array(c, pa.int32() if n == "worker" else pa.int64())
                       for n, c in zip(names, zip(*rows))]
            if columns:
                yield pa.RecordBatch.from_arrays(columns, names)
    return run


def pack_documents(docs: DataFrame, folder: str | None = None, capacity: int = 1024, shortest: int = 128,
                   end_id: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per piece ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    Every document is tokenised whole and ends with ``end_id``; null and empty texts
    are that id alone.  Each id lies in exactly one piece.  ``capacity`` is a power of
    two.  ``offset`` is the piece's place in its sequence, without gaps from 0; an
    empty table gives no rows.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    pieces = materialize(docs.mapInArrow(_cut(folder, capacity, shortest, end_id), _PIECES))
    earlier = Window.partitionBy("class").orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.groupBy("class", "worker").agg(F.count("*").alias("n")).select(
        "class", "worker", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.col("before") + F.col("nth")
    placed = (pieces.join(starts, ["class", "worker"])
              .withColumn("sequence_id", F.floor(place / F.col("class")) * capacity + F.col("class") - 1))
    before = Window.partitionBy("sequence_id").orderBy("worker", "nth").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
