"""Byte-level BPE of whole texts, however long, and back to bytes.

Texts are read in overlapping chunks, so that a very long one is pre-tokenised by
many tasks.  Where two chunks overlap, both agree on the boundaries between
pre-tokens again after a few words; the text is cut at the first one they share, and
the pieces are encoded each on its own.  Decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=4)
def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Uneven(Exception):
    """White space beside a space: words can't be taken singly."""


class WordEncoder(dict):
    """Texts to token ids (little-endian unsigned 32-bit), keeping the ids of words seen before.

    Between a character and a following space there is always a pre-token boundary, so
    a text can be encoded word by word, each with the space before it.  Texts with runs
    of white space, where a boundary depends on what follows, are encoded whole.
    """

    def __init__(self, path: str, most_words: int = 400_000):
        super().__init__()
        self.most_words = most_words
        self.whole = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(path),
                                       special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Uneven
        if len(self) >= self.most_words:
            self.clear()
        ids = self[word] = np.array(self.whole(" " + word), dtype="<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        first, *words = text.split(" ")
        try:
            if words and (not first or first[-1].isspace()):
                raise _Uneven
            return np.array(self.whole(first), dtype="<u4").tobytes() + b"".join(map(self.__getitem__, words))
        except _Uneven:
            return np.array(self.whole(text), dtype="<u4").tobytes()


@lru_cache(maxsize=2)
def word_encoder(folder: str | None, name: str = RANKS_FILE) -> WordEncoder:
    """The process's encoder; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    return WordEncoder(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def _id_lists(found: list[bytes]) -> pa.Array:
    ends = np.cumsum([0] + [len(x) // 4 for x in found], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), dtype="<i4")))


def _encode(folder: str | None, keys: list[str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(folder)
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                ids = _id_lists([encoder.encode(t or "") for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([*(part.column(k) for k in keys), ids], [*keys, "ids"])
    return run


def _chunks(size: int, overlap: int):
    """Overlapping chunks of each text, with the pre-token boundaries at both ends."""
    pattern = regex.compile(SPLIT_PATTERN)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                for at in range(0, len(text), size):
                    yield pa.RecordBatch.from_pylist(
                        [{"doc_id": doc, "start": at, "text": text[at:at + size + overlap]}],
                        pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("text", pa.string())]))

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, tails = [], []
            for start, text in zip(batch.column("start").to_pylist(), batch.column("text").to_pylist()):
                # After white space a boundary can depend on the text beyond the cut.
                found = [m.start() for m in pattern.finditer(text) if m.start() and not text[m.start() - 1].isspace()]
                heads.append([start + x for x in found if x < overlap])
                tails.append([start + x for x in found if x >= size])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(heads, pa.list_(pa.int64())), pa.array(tails, pa.list_(pa.int64()))],
                [*batch.schema.names, "head", "tail"])
    return cut, mark


def encode_texts(docs: DataFrame, folder: str | None = None, doc_id: str = "doc_id", text: str = "text",
                 chunk_chars: int = 50_000, overlap_chars: int = 1_000) -> DataFrame:
    """Per document ``doc_id, ids`` (array of int), as the tiktoken library encodes the whole text.

    ``doc_id`` must be a unique long.  Null and empty texts have no ids; special tokens'
    names are ordinary text.  ``folder`` holds the rank file (default: TOKENIZER_DIR).
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    short = docs.where(~long).mapInArrow(_encode(folder, ["doc_id"]), "doc_id long, ids array<int>")

    cut, mark = _chunks(chunk_chars, overlap_chars)
    chunks = (docs.where(long).mapInArrow(cut, "doc_id long, start long, text string")
              .repartition("doc_id", "start")
              .mapInArrow(mark, "doc_id long, start long, text string, head array<long>, tail array<long>"))
    order = Window.partitionBy("doc_id").orderBy("start")
    shared = F.array_min(F.array_intersect("tail", F.lead("head").over(order)))
    chunks = chunks.withColumn("end", shared).withColumn("begin", F.lag("end").over(order))
    # Chunks that share no boundary (one endless word) stay in one piece.
    begin, end = F.coalesce("begin", "start"), F.coalesce("end", F.col("start") + chunk_chars)
    last = F.lead("start").over(order).isNull()
    pieces = chunks.select(
        "doc_id", "start", F.count("begin").over(order).alias("piece"),
        F.when(last, F.expr("substring(text, cast(coalesce(begin, start) - start + 1 as int))"))
        .otherwise(F.substring("text", (begin - F.col("start") + 1).cast("int"), (end - begin).cast("int"))).alias("text"))
    joined = lambda rows, field: F.transform(F.sort_array(F.collect_list(F.struct(*rows))), lambda x: x[field])
    pieces = pieces.groupBy("doc_id", "piece").agg(F.array_join(joined(["start", "text"], "text"), "").alias("text"))
    encoded = pieces.mapInArrow(_encode(folder, ["doc_id", "piece"]), "doc_id long, piece long, ids array<int>")
    return short.union(encoded.groupBy("doc_id").agg(F.flatten(joined(["piece", "ids"], "ids")).alias("ids")))


def decode_ids(encoded: DataFrame, folder: str | None = None) -> DataFrame:
    """Adds ``decoded`` (binary) to ``doc_id, ids``: the tokens' bytes, concatenated."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = load_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE))
        tokens = [token for token, _ in sorted(ranks.items(), key=lambda x: x[1])]
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                ids = part.column("ids")
                ends = ids.offsets.to_numpy()
                flat = ids.values.to_numpy()
                texts = [b"".join(map(tokens.__getitem__, flat[a:b].tolist())) for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, pa.array(texts, pa.binary())],
                                                 ["doc_id", "ids", "decoded"])
    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
