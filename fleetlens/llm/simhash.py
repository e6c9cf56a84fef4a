"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in few bits.

Fingerprints are compared through their bit counts.  Each is cut into 32 segments of two
bits, and the counts per segment place it on a grid.  Two fingerprints that differ in d bits
lie at most d steps apart there (Manhattan distance), so within 4 bits one half of the
segments is at most 2 steps apart, and both fingerprints are at most one step from a common
point.  Each fingerprint is therefore listed at its own point and at the neighbouring ones,
for both halves; fingerprints that share a point are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.scratch import Scratch
from fleetlens.llm.words import as_bytes

BITS_APART = 4
_SEED = 42
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_SEGMENTS = 16                        # of two bits, in half a fingerprint
_CHUNK = 1 << 16


def simhash(text: bytes | None, width: int = 4) -> int:
    """The text's fingerprint: each bit is set if most shingles of ``width`` words have it set."""
    words = (text or b"").translate(_LOWER).split()      # at ASCII white space, as this is bytes
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    n = max(1, len(words) - width + 1)
    starts = np.concatenate(([0], ends[:n - 1] + 1)).tolist()
    ends = ends[-n:].tolist()
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, n, _CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], _SEED)
                           for a, b in zip(starts[at:at + _CHUNK], ends[at:at + _CHUNK])], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def _fingerprints(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(t, width) for t in as_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())],
                                             ["doc_id", "fingerprint"])
    return run


def _points(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint at the grid points within one step of its own, for both halves."""
    ones = np.uint64(0x5555555555555555)
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy()
        bits = prints.view(np.uint64)
        counts = (bits & ones) + ((bits >> np.uint64(1)) & ones)
        places, owners = [], []
        for half in (0, 1):
            own = ((counts >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)).astype(np.int64) | half << 32
            places.append(own)
            owners.append(prints)
            for i in range(_SEGMENTS):
                count = own >> (2 * i) & 3
                for step, fits in ((1, count < 2), (-1, count > 0)):
                    places.append(own[fits] + (step << (2 * i)))
                    owners.append(prints[fits])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(places)), pa.array(np.concatenate(owners))],
                                         ["point", "fingerprint"])


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of each a and b; a group is named by its first member."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (shorter := label[label]).tobytes() != label.tobytes():
            label = shorter


def _compare(table: pa.Table) -> pa.Table:
    """Links that join all fingerprints of common points that differ in few bits.

    As many links as fingerprints at most: pairs already joined through others give none.
    """
    point, prints = table.column("point").to_numpy(), table.column("fingerprint").to_numpy()
    order = np.argsort(point, kind="stable")
    point = point[order]
    names, owner = np.unique(prints[order], return_inverse=True)
    bits, label = names.view(np.uint64), np.arange(len(names))
    at, step = np.arange(len(point)), 0
    while len(at):                                   # each with the next, the next but one ... of its point
        step += 1
        at = at[at + step < len(point)]
        at = at[point[at] == point[at + step]]
        a, b = owner[at], owner[at + step]
        close = np.bitwise_count(bits[a] ^ bits[b]) <= BITS_APART
        label = _merge(label, a[close], b[close])
    linked = label != np.arange(len(names))
    return pa.table({"a": pa.array(names[label[linked]]), "b": pa.array(names[linked])})


def simhash_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 4,
                       rows_per_task: int = 500_000, largest_point: int = 20_000) -> DataFrame:
    """Each document's fingerprint and the smallest document id reachable by links.

    ``docs`` needs a unique long id and a text column; others are ignored.  Words end at
    ASCII white space and A-Z are lower-cased; repeated shingles count each time; a text of
    fewer than ``width`` words is one shingle.  Texts that are null, empty or blank have the fingerprint
    zero, and link to each other and to others like any.  Fingerprints link at 4 or fewer differing
    bits.  Returns ``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``.

    ``largest_point``: where more fingerprints share a point, blocks of them are compared in tasks
    of their own.  No pair is left out.
    """
    keep = Scratch(docs.sparkSession, "simhash").keep
    docs = keep(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
                .mapInArrow(_fingerprints(width), "doc_id long, fingerprint long"))
    first = keep(docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    points = first.select("fingerprint").mapInArrow(_points, "point long, fingerprint long")
    # Every pair of blocks of a crowded point meets under a name of its own.
    crowded = points.groupBy("point").count().where(F.col("count") > largest_point).select(
        "point", F.ceil(F.col("count") / largest_point).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64(
        F.lit("blocks"), "point", F.least(block, other), F.greatest(block, other)))
    points = points.join(crowded, "point", "left").select(
        F.explode(F.coalesce(meetings, F.array("point"))).alias("point"), "fingerprint")
    tasks = max(32, 50 * first.count() // rows_per_task)
    links = (points.groupBy(F.pmod(F.xxhash64("point"), F.lit(tasks)).alias("task"))
             .applyInArrow(_compare, "a long, b long"))
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    named = first.join(groups, "fingerprint")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    names = first.join(named.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return docs.join(names, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
