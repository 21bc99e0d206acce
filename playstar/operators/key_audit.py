"""Check keys that nothing enforces, from the number of rows per key value.

How many rows a join would give follows from these numbers too, so the audit never
builds the pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = {
    "staging_songs": "song_id",
    "songplays": "songplay_id",
    "users": "user_id",
    "songs": "song_id",
    "artists": "artist_id",
    "time": "start_time",
}
#: Columns of songplays and the tables whose column of the same name they point to.
REFERENCES = {"user_id": "users", "song_id": "songs", "artist_id": "artists", "start_time": "time"}


def audit_star_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Ten rows: repeated values of each declared key, and dangling references of songplays with the size of their join."""

    def per_value(table: str, column: str) -> DataFrame:
        return tables[table].groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))

    def row(kind: str, table: str, column: str, counts: DataFrame, violations, joined) -> DataFrame:
        total = lambda amount: F.coalesce(F.sum(amount), F.lit(0)).cast("long")
        return counts.agg(
            total(F.col("n")).alias("row_count"),
            total(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
            total(F.when(F.col("value").isNotNull(), violations)).alias("violations"),
            (F.lit(None).cast("long") if joined is None else total(joined)).alias("joined_rows"),
        ).select(F.lit(kind).alias("check_kind"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")

    checks = [row("key", t, c, per_value(t, c), (F.col("n") > 1).cast("int"), None) for t, c in KEYS.items()]
    for column, table in REFERENCES.items():
        held = per_value(table, column).withColumnRenamed("n", "held")
        counts = per_value("songplays", column).join(held, "value", "left")
        checks.append(row("reference", "songplays", column, counts, F.when(F.col("held").isNull(), F.col("n")), F.col("n") * F.col("held")))
    return reduce(DataFrame.union, checks)
