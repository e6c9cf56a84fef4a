"""Shards of near-equal bytes that keep equal texts together.

Longest-processing-time scheduling: groups of equal texts go, largest first, to the
shard with the least load, which a heap finds.  Groups that are small beside a shard
are first dealt into packets of one size class by a hash, so the heap sees a bounded
number of items (classes times packets) however many documents there are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.ordered import materialize

# A group of more than this part of all bytes is placed on its own.
_LARGE = 4096


def assign_longest_first(sizes: list[tuple[object, int]], shards: int) -> dict[object, int]:
    """Each (name, size) to the least-loaded shard, largest size first, ties by name."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for name, size in sorted(sizes, key=lambda item: (-item[1], item[0])):
        load, shard = heapq.heappop(heap)
        placed[name] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def shard_by_bytes(docs: DataFrame, shards: int = 16, doc_id: str = "doc_id", text: str = "text",
                   packets: int = 256, rows_per_slice: int = 100_000) -> DataFrame:
    """Per document ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus one (null text: 1).  Equal texts share a
    shard, nulls counting as equal to each other; shard sizes are as near equal as
    that allows.  ``slot`` numbers a shard's documents from 0 without gaps.  The
    assignment depends on the documents alone, not on how Spark partitions them; an
    empty table gives no rows.
    """
    body = F.coalesce(F.encode(F.col(text), "UTF-8"), F.lit(b""))
    # The digest tells texts apart; a null is told apart from an empty text by its missing digest.
    rows = materialize(docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"), F.unhex(F.md5(F.encode(F.col(text), "UTF-8"))).alias("digest")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    large = F.col("bytes") * _LARGE > total
    groups = (rows.groupBy("digest").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
              .withColumn("class", F.when(large, -1).otherwise(F.floor(F.log2("bytes")).cast("int")))
              .withColumn("packet", F.when(large, F.xxhash64("digest"))
                          .otherwise(F.pmod(F.xxhash64("digest"), F.lit(packets)))))
    sums = groups.groupBy("class", "packet").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n")).collect()
    placed = assign_longest_first([((r["class"], r.packet), r.bytes) for r in sums], shards)
    spark = docs.sparkSession
    where = spark.createDataFrame([(*name, shard) for name, shard in placed.items()],
                                  "class int, packet long, shard int")
    groups = groups.join(F.broadcast(where), ["class", "packet"]).select("digest", "shard")

    # Slots: numbered within slices of a shard, after the rows of all earlier slices.
    slices = max(64, sum(r.n for r in sums) // (shards * rows_per_slice))
    rows = rows.join(groups, rows.digest.eqNullSafe(groups.digest)).select(
        "doc_id", "size", "text_crc32", "shard",
        F.pmod(F.xxhash64("doc_id"), F.lit(slices)).cast("int").alias("slice"))
    earlier = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "slice").agg(F.count("*").alias("n")).select(
        "shard", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32")
    return (rows.withColumn("nth", F.row_number().over(within)).join(starts, ["shard", "slice"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("nth") - 1).alias("slot")))
