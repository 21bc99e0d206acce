"""Mixing sources to target weights by systematic sampling, in DataFrame operations only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORDS = r"[^\x20\x09-\x0D]+"
#: Documents of one source and size are numbered in so many slots, so that many equal ones spread over tasks.
SLOTS = 256


def with_size(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, the number of words in ``text`` (0 for NULL), and ``tie``, which orders equal sizes.

    Columns of these names are replaced.
    """
    size = F.coalesce(F.regexp_count(F.col("text"), F.lit(WORDS)), F.lit(0)).cast("long")
    return docs.withColumns({"size": size, "tie": F.xxhash64("doc_id", "text")})


def source_targets(levels: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Words that the mix takes from each source: ``key, source_size, target, rate``.

    Sources in code point order (NULL last) get ``weights`` in turn, repeating.
    All targets together are the size of all sources. None exceeds ``most``
    times its source; what is left is shared among the others by weight. That
    is a common level x with ``target = min(most * size, x * weight)``, and x is
    the largest level that results from taking the sources with the smallest
    ``size / weight`` as full, for any number of them.
    """
    sources = levels.groupBy("key", "source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    full = F.col("source_size") * float(most)
    by_need = Window.orderBy(F.col("full") / F.col("weight"), "place")
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    taken = F.coalesce(F.sum("full").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.select("key", "source_size", place.alias("place"), weight.alias("weight"), full.alias("full"))
        .withColumn("level", (F.sum("source_size").over(every) - taken) / open_weight)
        .withColumn("target", F.least("full", F.max("level").over(every) * F.col("weight")))
        .select(
            "key", "source_size", "target",
            F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
        )
    )


def mix_sources(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, seed: int = 1) -> DataFrame:
    """How often the mix takes each row: its columns with ``source_size, target, copies, taken`` added.

    ``sized`` comes from ``with_size``; it needs ``doc_id``, ``source``, ``size``
    and ``tie``. A document of a source that should give r times its words is
    expected r times. The expected copies are summed up within the source, in the
    order of document size, from one random start; a document is taken once for
    each whole number that the sum passes with it. So a source's total comes as
    near its target as whole documents allow, and no document is taken more than
    ``most`` times (rounded up). ``taken`` is ``copies * size``.

    The sum needs no pass over a source in one task: documents are counted by
    source, size and slot, the counts are summed up, and each document is only
    numbered within its slot. The same rows give the same mix, however they are
    partitioned. Sources themselves are ranked in one task.

    Other columns come back as they are, but for those named like the added ones.

    A NULL source is a source of its own. Texts without words are taken like
    others and add nothing. Repeated rows are separate documents; which of them
    are taken can't be told apart. No rows give no rows.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    kept = F.struct(*(c for c in sized.columns if c not in ("source_size", "target", "copies", "taken"))).alias("row")
    rows = sized.select(kept, "doc_id", "source", "size", "tie", key.alias("key"), F.pmod("tie", F.lit(SLOTS)).alias("slot"))
    slots = rows.groupBy("key", "source", "size", "slot").agg(F.count(F.lit(1)).alias("n"))
    levels = slots.groupBy("key", "source", "size").agg(F.sum("n").alias("n"))
    earlier = (Window.unboundedPreceding, -1)
    by_size = Window.partitionBy("key").orderBy("size").rowsBetween(*earlier)
    by_slot = Window.partitionBy("key", "size").orderBy("slot").rowsBetween(*earlier)
    starts = (
        slots.select("key", "size", "slot", F.coalesce(F.sum("n").over(by_slot), F.lit(0)).alias("slot_start"))
        .join(levels.select("key", "size", F.coalesce(F.sum("n").over(by_size), F.lit(0)).alias("start")), ["key", "size"])
        .join(source_targets(levels, weights, most), "key")
        .select("key", "size", "slot", "source_size", "target", "rate", (F.col("start") + F.col("slot_start")).alias("before"))
    )
    place = F.row_number().over(Window.partitionBy("key", "size", "slot").orderBy("tie", "doc_id"))
    offset = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    last = F.col("before") + F.col("place")
    passed = F.floor(last * F.col("rate") + offset) - F.floor((last - 1) * F.col("rate") + offset)
    return (
        rows.withColumn("place", place)
        .join(starts, ["key", "size", "slot"])
        # Rounding in the sums must not add a copy.
        .withColumn("copies", F.least(passed, F.ceil("rate")).cast("long"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select("row.*", "source_size", "target", "copies", "taken")
    )
