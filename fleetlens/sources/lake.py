"""The telemetry lake: parsed raw messages in Parquet, partitioned by event date.

Rows whose event time is unknown land in the default partition
(``eventDate=__HIVE_DEFAULT_PARTITION__``) and read back with a null date.

A lake that a stream writes is read by the stream's log of committed files, so rows
added there by other means would stay unseen.  Backfills go to a folder of their
own, and ``read_lake`` reads several folders as one lake.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetlens import schemas
from fleetlens.sources.stores import path_exists


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _date_range(df: DataFrame, start, end) -> DataFrame:
    if start is not None:
        df = df.where(F.col("eventDate") >= F.lit(_as_date(start)))
    if end is not None:
        df = df.where(F.col("eventDate") <= F.lit(_as_date(end)))
    if start is not None or end is not None:
        df = df.where(F.col("eventDate").isNotNull())
    return df


def write_lake(rows: DataFrame, path: str, mode: str = "append", columns: list[str] = schemas.LAKE.names) -> None:
    """Write lake rows (the 17 lake columns unless told otherwise) partitioned by eventDate.

    Refuses a folder that a stream writes to: readers wouldn't see the rows.
    """
    if path_exists(rows.sparkSession, f"{path.rstrip('/')}/_spark_metadata"):
        raise ValueError(f"{path} is written by a stream; write to another folder and read both")
    rows.select(*columns).write.mode(mode).partitionBy("eventDate").parquet(path)


def compact_lake(rows: DataFrame, path: str, file_bytes: int = 256 << 20, part_bytes: int = 32 << 20) -> None:
    """Write lake rows to a new folder in few files per date, each message once.

    Rows that differ in kafkaTimestamp only are copies that redelivery archived again; the
    earliest stays.  Copies are compared in parts of about ``part_bytes`` of text, so a task needs
    little memory however large the archive is.  What remains gets one file per ``file_bytes`` of each
    date's text, each file from a task of its own.
    """
    message = [c for c in schemas.LAKE.names if c != "kafkaTimestamp"]
    text = F.coalesce(F.octet_length("json"), F.lit(0)) + 100          # the other columns are short
    day = F.unix_date("eventDate")
    dates = rows.groupBy(day.alias("day")).agg(F.sum(text).alias("bytes")).collect()
    counts = [math.ceil(d.bytes / file_bytes) for d in dates]
    starts = [0, *accumulate(counts)]
    plan = rows.sparkSession.createDataFrame(
        [(d.day, n, start) for d, n, start in zip(dates, counts, starts)], "day int, files int, start int")
    parts = math.ceil(sum(d.bytes for d in dates) / part_bytes)
    once = (rows.withColumn("hash", F.xxhash64(*message)).repartition(max(parts, 1), "hash")
            .groupBy("hash", *message).agg(F.min("kafkaTimestamp").alias("kafkaTimestamp")))
    dealt = once.join(F.broadcast(plan), day.eqNullSafe(plan["day"])).repartitionById(
        max(starts[-1], 1), (F.col("start") + F.pmod("hash", "files")).cast("int"))
    write_lake(dealt, path, mode="errorifexists")


def lake_sink(rows: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Streaming append of lake rows; the file sink's log makes it exactly once."""
    return (rows.select(*schemas.LAKE.names).writeStream.format("parquet")
            .outputMode("append").partitionBy("eventDate")
            .option("path", path).option("checkpointLocation", checkpoint))


def read_lake(spark: SparkSession, path: str | list[str], start=None, end=None) -> DataFrame:
    """Lake rows of one or more folders, optionally only event dates in [start, end]
    (partitions pruned)."""
    folders = [path] if isinstance(path, str) else path
    lakes = [spark.read.schema(schemas.LAKE).parquet(folder) for folder in folders]
    return _date_range(reduce(DataFrame.unionByName, lakes), start, end)


def read_lake_stream(spark: SparkSession, path: str, start=None, end=None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Lake rows replayed as a stream, with the same date range rule."""
    from fleetlens.sources.topics import stream_source

    folder, name = stream_source(spark, path)
    reader = spark.readStream.schema(schemas.LAKE)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _date_range(reader.parquet(folder), start, end)
