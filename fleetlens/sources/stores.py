"""Versioned stores written by streaming jobs, and recorded readings.

Plain Parquet has no upsert, so a store is a folder of versions: every
micro-batch writes the rows it changed into its own ``batch_id=N`` folder.  A
retried batch finds its folder already committed and writes nothing, so a
version is never stored twice and nothing is ever deleted.  Readers resolve the
newest version of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import schemas


def write_version(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store ``rows`` as version ``batch_id`` unless that version is already committed.

    The ``_SUCCESS`` marker appears last.  A folder without one is what a failed
    attempt left; the retry replaces this version's own rows, so none is stored twice.
    """
    target = version_path(path, batch_id)
    if path_exists(rows.sparkSession, f"{target}/_SUCCESS"):
        return
    rows.drop("batch_id").write.mode("overwrite").parquet(target)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a folder (and parents) if it does not exist yet."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def version_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={int(batch_id)}"


def read_versions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All stored versions with their ``batch_id``; empty when nothing is stored yet."""
    full = schema if "batch_id" in schema.names else T.StructType(
        [T.StructField("batch_id", T.LongType())] + schema.fields)
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def read_version(spark: SparkSession, path: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """One stored version (without batch_id); empty when that batch stored nothing."""
    location = version_path(path, batch_id)
    if batch_id < 0 or not path_exists(spark, location):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(location)


def read_state_versions(spark: SparkSession, *paths: str) -> DataFrame:
    """Stored fleet-state versions: batch_id, ingestTime and the 12 state fields.

    Several locations may be given, e.g. a compacted table and the versions
    written after it; resolving the newest batch per rover works across them.
    """
    return spark.read.schema(schemas.STORED_STATE).parquet(*paths)


def write_for_lookup(rows: DataFrame, path: str, key: str) -> None:
    """Write a new table from which rows of a few keys can be read without the rest.

    Files cover separate ranges of ``key`` and carry Bloom filters of it, so a reader skips
    those without the keys it asks for.
    """
    (rows.repartitionByRange(key).sortWithinPartitions(key).write.mode("errorifexists")
     .option(f"parquet.bloom.filter.enabled#{key}", "true").parquet(path))


def look_up(spark: SparkSession, path: str, schema: T.StructType, key: str, values: list) -> DataFrame:
    """The rows of the given keys in a table of ``write_for_lookup``; meant for up to some hundred keys."""
    return spark.read.schema(schema).parquet(path).where(F.col(key).isin(values))


def read_recorded_readings(spark: SparkSession, path: str) -> DataFrame:
    """Field-recorded readings with the raw record's 15 typed fields."""
    return spark.read.schema(schemas.RAW_RECORD).parquet(path)
