"""Streaming sources and an exactly-once file sink.

``EpochSink`` is a ``foreachBatch`` target: micro-batch ``n`` is written to
``<root>/epoch=<n>`` in overwrite mode. After a stop, Structured Streaming
replays an unfinished micro-batch with the same id and the same input, so the
replay overwrites what the stopped attempt left, and every batch lands exactly
once. Readers then combine the epochs: all of them for appended rows, the
latest per key for updated aggregates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

EPOCH = "epoch"


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file, for streaming a table stored as one file.

    File stream sources watch folders or glob patterns, not single files.
    """
    path = path.rstrip("/")
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def table_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder (or glob) with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a path exists on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


class EpochSink:
    """Writes each micro-batch to its own epoch folder under ``root``, idempotently."""

    def __init__(self, root: str, transform: Callable[[DataFrame], DataFrame] | None = None):
        self.root = root.rstrip("/")
        self.transform = transform

    def epoch_path(self, epoch: int) -> str:
        return f"{self.root}/{EPOCH}={epoch}"

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        rows = self.transform(batch) if self.transform else batch
        rows.write.mode("overwrite").parquet(self.epoch_path(epoch))

    def read_all(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Every row of every epoch, with the ``epoch`` column."""
        with_epoch = StructType([*schema.fields, StructField(EPOCH, LongType())])
        if not path_exists(spark, self.root):
            return spark.createDataFrame([], with_epoch)
        # The epoch column comes from the folder names (partition discovery).
        return spark.read.schema(with_epoch).parquet(self.root)

    def read_appended(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """All rows appended over the epochs."""
        return self.read_all(spark, schema).drop(EPOCH)

    def read_latest(self, spark: SparkSession, schema: StructType, keys: list[str]) -> DataFrame:
        """Per key, the row of the latest epoch that updated it."""
        rows = self.read_all(spark, schema)
        w = Window.partitionBy(*keys).orderBy(F.desc(EPOCH))
        return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", EPOCH)

    def read_last_epoch(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The rows of the latest epoch (for complete-mode results)."""
        rows = self.read_all(spark, schema)
        last = rows.agg(F.max(EPOCH)).first()[0]
        return rows.where(F.col(EPOCH) == F.lit(last)).drop(EPOCH)


def run_available(
    frame: DataFrame, sink: EpochSink, checkpoint: str, output_mode: str = "append", name: str | None = None
) -> StreamingQuery:
    """Process everything available now, resuming from ``checkpoint``, then stop."""
    writer = (
        frame.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query
