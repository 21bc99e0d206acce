"""The warehouse tables as managed catalog tables, which SQL finds by name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.functions.conform import conform_to
from playstar.schemas import TABLES, column_names


class NamedTables:
    """The seven tables in one database, such as ``music.songplays``. Tables of other names are never touched."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def create(self, tables: Iterable[str] = TABLES) -> None:
        """Create the tables empty. One that exists is an error and keeps its rows."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        for table in tables:
            self.spark.catalog.createTable(self.name(table), source="parquet", schema=TABLES[table])

    def drop(self, tables: Iterable[str] = TABLES) -> None:
        """Drop the tables with their rows. A missing one is no error."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        for table in tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def reset(self) -> None:
        """Replace the tables, whatever they hold, with empty ones."""
        self.drop()
        self.create()

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows after fitting them to the table's columns and widths."""
        fitted = conform_to(rows, TABLES[table], table)
        fitted.select(*column_names(TABLES[table])).write.insertInto(self.name(table))

    def sizes(self) -> DataFrame:
        """``table_name, row_count, column_count`` of each table."""
        found = None
        for table in TABLES:
            rows = self.read(table)
            size = rows.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(table).alias("table_name"), "row_count", F.lit(len(rows.columns)).alias("column_count")
            )
            found = size if found is None else found.union(size)
        return found


def reset_counted(tables: NamedTables) -> DataFrame:
    """Reset the tables; returns the rows each held before, and its rows and columns afterwards."""
    before = tables.spark.createDataFrame(tables.sizes().select("table_name", "row_count").toArrow()).toDF("table_name", "rows_before")
    tables.reset()
    return before.join(tables.sizes(), "table_name")
