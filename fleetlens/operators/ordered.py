"""Ordered per-key scans that stay balanced when one key holds much of the data.

A window partitioned by rover alone sends all of a rover's rows to one task, and
a rover that reports very often can hold a large share of the table.  These
helpers split each key's rows into buckets that are monotone in the scan order
(time windows, or balanced range slices of the order), scan within each
(key, bucket) partition, and carry the state across buckets through a small
per-bucket summary table.  Positions in a global order are computed the same
way: per range partition, plus an offset table with one row per partition.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.timecols import MICROS_PER_SECOND

_BK = "_scan_bucket"


def time_bucket(ts: Column, seconds: int) -> Column:
    """floor(ts / seconds) as a long; monotone in ts."""
    width = int(seconds) * MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(width))) / F.lit(width)).cast("long")


def with_prefix_max(df: DataFrame, keys: list[str], order: list[Column], value: Column,
                    bucket: Column, out: str) -> DataFrame:
    """``out`` = greatest ``value`` over strictly earlier rows of the same key.

    ``order`` must be a total order within a key and ``bucket`` non-decreasing
    along it.  Keys must be non-null.
    """
    d = df.withColumn(_BK, bucket).withColumn("_scan_v", value)
    within = Window.partitionBy(*keys, _BK).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    d = d.withColumn("_scan_in", F.max("_scan_v").over(within))
    summary = d.groupBy(*keys, _BK).agg(F.max("_scan_v").alias("_scan_bmax"))
    earlier = Window.partitionBy(*keys).orderBy(_BK).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, _BK, F.max("_scan_bmax").over(earlier).alias("_scan_before"))
    d = d.join(summary, [*keys, _BK], "left")
    return d.withColumn(out, F.greatest("_scan_in", "_scan_before")).drop(
        _BK, "_scan_v", "_scan_in", "_scan_before")


def range_bucket(df: DataFrame, keys: list[str], order: list[Column],
                 partitions: int | None = None) -> tuple[DataFrame, Column]:
    """Balanced scan buckets: contiguous, equally sized slices of (key, order).

    Range partitioning on the key and the order splits even one key holding a
    large share of the rows, or rows crowded into one instant, into slices of
    similar size; the slice number is non-decreasing along the order.  The
    slices are materialized so that every later use sees the same assignment.
    """
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = materialize(df.repartitionByRange(n, *[F.col(k) for k in keys], *order)
                         .withColumn("_range_bucket", F.spark_partition_id().cast("long")))
    return ranged, F.col("_range_bucket")


def with_previous(df: DataFrame, keys: list[str], order: list[Column], carry: list[str],
                  bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Adds ``prefix + c`` for each carried column: its value on the previous row of the key.

    The previous row is taken in ``order`` (a total order within a key);
    ``bucket`` must be non-decreasing along it.  The first row of a key gets nulls.
    """
    d = df.withColumn(_BK, bucket)
    within = Window.partitionBy(*keys, _BK).orderBy(*order)
    d = d.withColumn("_scan_pos", F.row_number().over(within))
    for c in carry:
        d = d.withColumn("_scan_lag_" + c, F.lag(c).over(within))
    last = F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*order))
    summary = d.groupBy(*keys, _BK).agg(last.alias("_scan_last"))
    earlier = Window.partitionBy(*keys).orderBy(_BK)
    summary = summary.select(*keys, _BK, F.lag("_scan_last").over(earlier).alias("_scan_before"))
    d = d.join(summary, [*keys, _BK], "left")
    for c in carry:
        d = d.withColumn(prefix + c, F.when(F.col("_scan_pos") == 1, F.col("_scan_before")[c])
                         .otherwise(F.col("_scan_lag_" + c)))
    return d.drop(_BK, "_scan_pos", "_scan_before", *["_scan_lag_" + c for c in carry])


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's reliable checkpoint folder.

    Used where a result feeds two branches of a plan: both then read the same
    stored rows, and a lost executor re-reads them instead of recomputing.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        from fleetlens.session import storage_root

        sc.setCheckpointDir(posixpath.join(storage_root(df.sparkSession), "rdd-checkpoints"))
    return df.checkpoint(eager=True)


def with_position(df: DataFrame, order: list[str], name: str = "rank",
                  partitions: int | None = None) -> DataFrame:
    """1-based position of each row in ascending ``order``, computed in parallel.

    Rows are range-partitioned on the order, each partition numbers its rows,
    and a table of per-partition counts (one row per partition, so its size is
    bounded by the partition count) supplies the offsets.  The input is
    materialized first so that the counting pass and the numbering pass see the
    same rows in the same partitions.
    """
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    tagged = materialize(df.repartitionByRange(n, *order)).withColumn(
        "_pos_part", F.spark_partition_id())
    counts = tagged.groupBy("_pos_part").agg(F.count(F.lit(1)).alias("_pos_n"))
    before = Window.orderBy("_pos_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pos_part", F.coalesce(F.sum("_pos_n").over(before), F.lit(0))
                            .alias("_pos_offset"))
    joined = tagged.join(F.broadcast(offsets), "_pos_part")
    local = Window.partitionBy("_pos_part").orderBy(*order)
    return (joined.withColumn(name, (F.col("_pos_offset") + F.row_number().over(local))
                              .cast("int")).drop("_pos_part", "_pos_offset"))


def with_running_sums(df: DataFrame, order: str, columns: list[str], partitions: int | None = None) -> DataFrame:
    """Each of ``columns`` replaced by its total over all rows up to this one in ``order``.

    Computed in parallel like ``with_position``; ``order`` must be unique.
    """
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    tagged = materialize(df.repartitionByRange(n, order).withColumn("_sum_part", F.spark_partition_id()))
    before = Window.orderBy("_sum_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = tagged.groupBy("_sum_part").agg(*[F.sum(c).alias(c) for c in columns])
    offsets = parts.select("_sum_part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias("_sum_" + c) for c in columns])
    local = Window.partitionBy("_sum_part").orderBy(order)
    rest = [c for c in df.columns if c not in columns]
    return tagged.join(F.broadcast(offsets), "_sum_part").select(
        *rest, *[(F.sum(c).over(local) + F.col("_sum_" + c)).alias(c) for c in columns])
