"""Intermediate tables in the shared storage folder, for jobs of several steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import fresh_location


class Scratch:
    """A new folder of Parquet tables, removed by ``clear`` or when the session's JVM ends.

    A written table survives lost executors and starts a fresh plan, so jobs that
    loop don't plan their whole history again in every turn.  Unlike a checkpoint, it
    is computed once and compressed.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = fresh_location(spark, name)
        self.tables = 0

    def _location(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def keep(self, df: DataFrame) -> DataFrame:
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        df.write.parquet(path)
        if self.tables == 1:
            folder, files = self._location()
            files.deleteOnExit(folder)
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        path, files = self._location()
        files.delete(path, True)
