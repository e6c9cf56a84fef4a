"""Message topics with Kafka's envelope columns.

In deployment the topics are Kafka topics (``servers`` and ``topic`` given).  A
captured topic, stored as Parquet files with the same envelope columns, is read
the same way in batch or as a file stream, which is how jobs are replayed and
tested.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetlens import schemas


def _kafka_options(servers: str, topic: str, extra: dict | None) -> dict:
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic}
    opts.update(extra or {})
    return opts


def stream_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """The folder to stream, and the file name to filter it by if ``path`` is a single file.

    Whether it is one is asked of the file system: a table stored as a folder of part
    files may carry any name, also one that ends in ``.parquet``.
    """
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(target) and fs.getFileStatus(target).isFile():
        return posixpath.dirname(path.rstrip("/")) or ".", posixpath.basename(path)
    return path, None


def read_topic(spark: SparkSession, path: str | None = None, *, servers: str | None = None,
               topic: str | None = None, options: dict | None = None,
               min_partitions: int | None = None, spread_over: int | None = None) -> DataFrame:
    """A topic as a batch DataFrame of envelopes (key, value, topic, partition, offset, timestamp).

    ``spread_over``: deal a captured topic out over so many partitions before its
    payloads are parsed; useful for a capture in one large row group.
    """
    if servers:
        opts = {"startingOffsets": "earliest", "endingOffsets": "latest"}
        if min_partitions:
            opts["minPartitions"] = str(min_partitions)
        opts.update(_kafka_options(servers, topic, options))
        return spark.read.format("kafka").options(**opts).load().select(*schemas.ENVELOPE.names)
    captured = spark.read.schema(schemas.ENVELOPE).parquet(path).select(*schemas.ENVELOPE.names)
    return captured.repartition(spread_over) if spread_over else captured


def read_topic_stream(spark: SparkSession, path: str | None = None, *,
                      servers: str | None = None, topic: str | None = None,
                      starting_offsets: str = "latest", max_files_per_trigger: int | None = None,
                      max_offsets_per_trigger: int | None = None,
                      min_partitions: int | None = None,
                      options: dict | None = None) -> DataFrame:
    """A topic as a streaming DataFrame of envelopes.

    From Kafka it starts at ``starting_offsets`` and tolerates lost offsets;
    afterwards the query's checkpoint decides where it resumes.  From captured
    files each new file is read once.
    """
    if servers:
        opts = {"startingOffsets": starting_offsets, "failOnDataLoss": "false"}
        if max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
        if min_partitions:
            opts["minPartitions"] = str(min_partitions)
        opts.update(_kafka_options(servers, topic, options))
        return (spark.readStream.format("kafka").options(**opts).load()
                .select(*schemas.ENVELOPE.names))
    folder, name = stream_source(spark, path)
    reader = spark.readStream.schema(schemas.ENVELOPE)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*schemas.ENVELOPE.names)


def write_topic(messages: DataFrame, *, path: str | None = None, servers: str | None = None,
                topic: str | None = None, batch_id: int = 0, partitions: int = 4) -> None:
    """Publish (key, value) messages in batch, to Kafka or to a captured-topic folder.

    A captured topic receives envelope rows (see ``as_envelopes``) in its
    ``batch_id=N`` folder, written once, so it reads back like the topic itself.
    """
    if servers:
        messages.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value") \
            .write.format("kafka").option("kafka.bootstrap.servers", servers) \
            .option("topic", topic).save()
    else:
        from fleetlens.sources.stores import write_version

        write_version(as_envelopes(messages, topic or "", batch_id, partitions), path, batch_id)


def as_envelopes(messages: DataFrame, topic: str, batch_id: int, partitions: int = 4) -> DataFrame:
    """(key, value) text messages as captured envelopes, as a broker would store them.

    The partition is chosen by key hash; offsets grow with the micro-batch id
    (batch x 2^40 plus a per-batch unique id) and the timestamp is the write time.
    """
    return messages.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.hash(F.col("key")), F.lit(int(partitions))).cast("int").alias("partition"),
        (F.lit(int(batch_id)).cast("long") * F.lit(1 << 40) + F.monotonically_increasing_id())
        .alias("offset"),
        F.current_timestamp().alias("timestamp"))


def topic_sink(messages: DataFrame, checkpoint: str, *, path: str | None = None,
               servers: str | None = None, topic: str | None = None,
               partitions: int = 4) -> DataStreamWriter:
    """A streaming writer appending (key, value) messages, with its own checkpoint.

    Kafka delivery is at least once.  A captured topic (``path``) receives
    envelope rows, one ``batch_id=N`` folder per micro-batch written once, so the
    capture can be read back like the topic itself (``read_topic``).
    """
    writer = messages.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if servers:
        return (writer.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic))
    from fleetlens.sources.stores import write_version

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_version(as_envelopes(batch, topic or "", batch_id, partitions), path, batch_id)

    return messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
