"""Restartable loading of the raw event log, each source file exactly once.

A run finds the files that the ledger doesn't name yet and takes them in batches of
neighbouring paths:

1. the lines of a batch's files are judged and written, good and bad, to a folder
   of their own;
2. then the batch's files are appended to the ledger, with their counts and the
   name of that folder.

Only folders that the ledger names are ever read. What a stopped run left behind
is therefore ignored and its files are loaded again, and a stored folder is never
rewritten, whichever files arrive later. Byte-identical lines in different files are
different records and both load. Run one load at a time on a folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from playstar.schemas import STAGING_EVENTS, column_names
from playstar.session import stored
from playstar.sources import event_log

#: Files loaded and recorded together; a stopped run repeats at most so many.
FILES_PER_BATCH = 1024

LEDGER_SCHEMA = StructType(
    [
        StructField("file_path", StringType()),
        StructField("good_lines", LongType()),
        StructField("bad_lines", LongType()),
        StructField("batch", StringType()),
    ]
)
LINES_SCHEMA = StructType(
    [
        StructField("file_path", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
        StructField("reason", StringType()),
        *STAGING_EVENTS.fields,
        StructField("batch", StringType()),
    ]
)


class IncrementalLogLoader:
    """Loads raw log files into tables under ``root``, one file at most once."""

    def __init__(self, spark: SparkSession, root: str, paths: list[str], files_per_batch: int = FILES_PER_BATCH):
        self.spark = spark
        self.root = root.rstrip("/")
        self.paths = paths
        self.files_per_batch = files_per_batch

    @property
    def lines_path(self) -> str:
        return f"{self.root}/loaded_lines"

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/loaded_log_files"

    def _ledger(self) -> DataFrame:
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)

    def _lines(self) -> DataFrame:
        """Judged lines of all recorded batches."""
        lines = self.spark.read.schema(LINES_SCHEMA).parquet(self.lines_path)
        return lines.join(self._ledger().select("batch").distinct(), "batch", "left_semi")

    def ledger(self) -> DataFrame:
        """Loaded files with their line counts, one row per file."""
        return self._ledger().drop("batch")

    def staging_events(self) -> DataFrame:
        return event_log.good_rows(self._lines())

    def quarantine(self) -> DataFrame:
        return event_log.bad_rows(self._lines())

    def pending_files(self, log_lines: DataFrame) -> DataFrame:
        """Distinct source files not yet in the ledger."""
        files = log_lines.select("file_path").where(F.col("file_path").isNotNull()).distinct()
        return files.join(self._ledger().select("file_path"), "file_path", "left_anti")

    def load_batch(self, log_lines: DataFrame, files: DataFrame) -> None:
        """Load every line of ``files``: rows first, ledger entries last."""
        batch = f"load-{uuid.uuid4().hex}"
        judged = event_log.judge_lines(log_lines.join(files, "file_path", "left_semi"), self.paths)
        # The text is only kept where it is needed, to show what was wrong.
        text = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
        rows = judged.select("file_path", "line_no", text, "reason", *column_names(STAGING_EVENTS))
        folder = f"{self.lines_path}/batch={batch}"
        rows.write.parquet(folder)
        counts = self.spark.read.schema(rows.schema).parquet(folder).groupBy("file_path").agg(
            F.count_if(F.col("reason").isNull()).alias("good_lines"),
            F.count_if(F.col("reason").isNotNull()).alias("bad_lines"),
        )
        recorded = files.join(counts, "file_path", "left").select(
            "file_path", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("good_lines", "bad_lines")), F.lit(batch).alias("batch")
        )
        # One row per file of the batch, in one file, so that the batch is recorded as a whole or not at all.
        recorded.coalesce(1).write.mode("append").parquet(self.ledger_path)

    def run(self, log_lines: DataFrame, max_batches: int | None = None) -> DataFrame:
        """Load every pending file (or at most ``max_batches`` batches); return the ledger.

        A batch holds neighbouring paths, so its scan skips the parts of a
        sorted log that hold other files. The driver only receives the first
        and last path of each batch.
        """
        self._create_tables()
        pending = stored(self.pending_files(log_lines), "pending-files")
        n_batches = -(-pending.count() // self.files_per_batch)
        if n_batches:
            dealt = pending.repartitionByRange(n_batches, "file_path").withColumn("part", F.spark_partition_id())
            dealt = stored(dealt, "pending-files")
            ends = dealt.groupBy("part").agg(F.min("file_path").alias("first"), F.max("file_path").alias("last"))
            for part, first, last in ends.orderBy("part").collect()[:max_batches]:
                lines = log_lines.where(F.col("file_path").between(first, last))
                self.load_batch(lines, dealt.where(F.col("part") == part).select("file_path"))
        return self.ledger()

    def _create_tables(self) -> None:
        """Empty tables, unless there are some."""
        empty = self.spark.createDataFrame([], LINES_SCHEMA).drop("batch")
        empty.write.mode("ignore").parquet(f"{self.lines_path}/batch=none")
        self.spark.createDataFrame([], LEDGER_SCHEMA).write.mode("ignore").parquet(self.ledger_path)
