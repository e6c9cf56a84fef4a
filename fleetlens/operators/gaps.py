"""What the raw readings show only side by side: lost numbers and biased sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def missing_readings(parsed: DataFrame, slice_size: int = 100_000) -> DataFrame:
    """Gaps in each rover's sequence numbers: readings that never became usable telemetry.

    The rover is the message key, or the payload's rover id without one.  A rover's
    numbers are compared in slices of ``slice_size``, and each slice's last one with the
    first of the next slice, so a busy rover is never sorted in one piece.
    """
    numbers = parsed.select(F.coalesce("kafkaKey", "roverId").alias("roverId"), F.col("sequence").alias("n")).where(
        "roverId is not null and n is not null").distinct().withColumn("slice", F.floor(F.col("n") / slice_size))
    later = F.lead("first").over(Window.partitionBy("roverId").orderBy("slice"))
    slices = (numbers.groupBy("roverId", "slice").agg(F.min("n").alias("first"))
              .select("roverId", "slice", later.alias("later")))
    after = F.lead("n").over(Window.partitionBy("roverId", "slice").orderBy("n"))
    missing = F.col("firstAfter").cast("long") - F.col("lastBefore") - 1
    return (numbers.withColumn("after", after).join(slices, ["roverId", "slice"])
            .select("roverId", F.col("n").alias("lastBefore"), F.coalesce("after", "later").alias("firstAfter"))
            .withColumn("missing", missing).where("missing > 0"))


def sensor_bias_per_rover(readings: DataFrame, cells_per_degree: int = 200) -> DataFrame:
    """How much higher each rover's air sensor reads than other rovers' in the same cell and hour.

    Only sums per rover, cell and hour are compared, never single readings.  Readings
    that no other rover shares a cell and hour with don't count.
    """
    cell = [F.floor(F.col("latitude") * F.lit(float(cells_per_degree))).alias("y"),
            F.floor(F.col("longitude") * F.lit(float(cells_per_degree))).alias("x"),
            F.floor(F.unix_micros("eventTime") / 3_600_000_000).alias("hour")]
    own = (readings.where("roverId is not null and eventTime is not null and latitude is not null "
                          "and longitude is not null and airQualityRaw is not null")
           .groupBy("roverId", *cell).agg(F.count("*").alias("n"), F.sum("airQualityRaw").alias("total")))
    everyone = own.groupBy("y", "x", "hour").agg(F.sum("n").alias("all_n"), F.sum("total").alias("all_total"))
    others = (F.col("all_total") - F.col("total")) / (F.col("all_n") - F.col("n"))
    return (own.join(everyone, ["y", "x", "hour"]).where("all_n > n")
            .withColumn("deviation", F.col("total") - F.col("n") * others)
            .groupBy("roverId").agg(F.sum("n").alias("readings"), (F.sum("deviation") / F.sum("n")).alias("bias")))
