"""Checks that rows fit a declared schema before they are stored.

A check is built into the plan as a filter whose predicate raises, so it runs on
the executors as part of the same job as the write and cannot be pruned away
with an unused column. A failing check aborts the job, and with it the write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playstar.schemas import max_bytes


def too_wide(c: Column, limit: int) -> Column:
    """True when a string exceeds ``limit`` UTF-8 bytes."""
    return F.coalesce(F.octet_length(c) > F.lit(limit), F.lit(False))


def fail_if(df: DataFrame, bad: Column, message: Column | str) -> DataFrame:
    """Keep every row, but raise while scanning if any row satisfies ``bad``."""
    msg = F.lit(message) if isinstance(message, str) else message
    return df.where(F.when(F.coalesce(bad, F.lit(False)), F.raise_error(msg)).otherwise(F.lit(True)))


def enforce_widths(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Fail on any string value wider than its column's byte limit in ``schema``."""
    checks = []
    for field in schema.fields:
        limit = max_bytes(field)
        if limit is not None and field.name in df.columns:
            checks.append(
                F.when(too_wide(F.col(field.name), limit), F.lit(f"{table}.{field.name} exceeds {limit} bytes"))
            )
    if not checks:
        return df
    reason = F.coalesce(*checks)
    return fail_if(df, reason.isNotNull(), F.concat(F.lit("row does not fit: "), reason))


def conform_to(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select and cast ``df``'s columns into ``schema``'s order, checking widths."""
    out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return enforce_widths(out, schema, table)
