"""Warehouse tables that change together: all of a load's rows appear at once, or none do.

Every load writes its rows to new folders, one in each table it changes, and is then
recorded by one row of the ledger. Only recorded loads are ever read, so a stop leaves
the tables as they were. A load may also replace all earlier rows of some tables,
which switches them to their new version in the same step. One load may run at a time.

The store never removes files. ``unread_folders`` lists what stopped loads and replaced
versions left behind, for the storage's own clean-up.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from playstar.functions.conform import conform_to
from playstar.plans.warehouse import SIDE_TABLES
from playstar.schemas import TABLES, column_names

#: ``place`` numbers the loads in their order.
LEDGER = "place long, load string, label string, replaced array<string>, figures map<string,long>"


class StarStore:
    """The seven tables and their quarantines under ``root``, changed by recorded loads."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._load = uuid.uuid4().hex
        spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(f"{self.root}/ledger")
        for table in [*TABLES, *SIDE_TABLES]:
            spark.createDataFrame([], self.schema(table)).write.mode("ignore").parquet(f"{self.root}/{table}/load=none")

    @staticmethod
    def schema(table: str) -> StructType:
        return TABLES.get(table) or SIDE_TABLES[table]

    def ledger(self) -> DataFrame:
        """Recorded loads: place, folder name, label, tables whose earlier rows they replaced, and figures."""
        return self.spark.read.schema(LEDGER).parquet(f"{self.root}/ledger")

    def is_loaded(self, label: str) -> bool:
        return any(entry.label == label for entry in self.ledger().collect())

    def _loads(self, table: str) -> list[str]:
        """Loads whose rows the table shows. The ledger has one short row per load, so the driver can read it."""
        entries = self.ledger().collect()
        first = max((entry.place for entry in entries if table in entry.replaced), default=0)
        return [entry.load for entry in entries if entry.place >= first]

    def _stored(self, table: str) -> DataFrame:
        schema = StructType([*self.schema(table).fields, StructField("load", StringType())])
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}")

    def read(self, table: str) -> DataFrame:
        """The table's rows as of now; loads recorded later don't show in them."""
        return self._stored(table).where(F.col("load").isin(self._loads(table))).drop("load")

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write rows of the current load and return them as stored. They belong to the table once the load is recorded."""
        folder = f"{self.root}/{table}/load={self._load}"
        conform_to(rows, self.schema(table), table).write.parquet(folder)
        return self.spark.read.schema(self.schema(table)).parquet(folder)

    def record(self, label: str, replaced: tuple[str, ...] = (), figures: Mapping[str, int] | None = None) -> None:
        """End the current load: everything it wrote becomes part of the tables in one step."""
        place = max((entry.place for entry in self.ledger().collect()), default=0) + 1
        entry = self.spark.createDataFrame([(place, self._load, label, list(replaced), dict(figures or {}))], LEDGER)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/ledger")
        self._load = uuid.uuid4().hex

    def next_songplay_id(self) -> int:
        """An id above all stored ones, from the figures that loads keep."""
        return max((entry.figures.get("next_songplay_id", 0) for entry in self.ledger().collect()), default=0)

    def unread_folders(self, table: str) -> DataFrame:
        """Folders of the table that no reader needs: replaced rows and those of stopped loads."""
        folder = F.regexp_extract(F.input_file_name(), "^(.*/load=[^/]+)/", 1)
        return self._stored(table).where(~F.col("load").isin(self._loads(table))).select(folder.alias("folder")).distinct()

    def publish(self, database: str) -> None:
        """Name the seven tables in ``database`` for SQL, as views that follow the ledger."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        ledger = f"parquet.`{self.root}/ledger`"
        for table, schema in TABLES.items():
            columns = ", ".join(f"`{c}`" for c in column_names(schema))
            first = f"SELECT coalesce(max(place), 0) FROM {ledger} WHERE array_contains(replaced, '{table}')"
            self.spark.sql(
                f"CREATE OR REPLACE VIEW `{database}`.`{table}` AS SELECT {columns} FROM parquet.`{self.root}/{table}` "
                f"WHERE load IN (SELECT load FROM {ledger} WHERE place >= ({first}))"
            )


def totals(rows: Mapping[str, DataFrame]) -> dict[str, int]:
    """The number of rows of each table, in one job."""
    counts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n") for name, df in rows.items()]
    return dict(map(tuple, reduce(DataFrame.union, counts).collect()))
