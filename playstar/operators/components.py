"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of one orderable type; order and repeats do not
    matter, and rows with a NULL or two equal ends link nothing. Returns
    ``node, component`` for each node with a link.

    Every round hangs the larger neighbours of a node on its smallest one, then
    each node's smaller neighbours too (alternating large and small stars).
    Paths halve in length each time, so a long chain settles in a few rounds.
    Each round is a partial-aggregated minimum and a join, so a node with very
    many links is never gathered in one task. Rounds end when the links no
    longer change: every component is then a star around its smallest node.
    """
    one, two = (F.col(c) for c in links.columns)
    stars = stored(
        links.select(F.greatest(one, two).alias("v"), F.least(one, two).alias("u"))
        .where(one.isNotNull() & two.isNotNull() & (one != two))
        .distinct(),
        "links",
    )
    before = None
    while before != (now := stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("v", "u"))).first()):
        before = now
        both = stars.unionByName(stars.select(F.col("u").alias("v"), F.col("v").alias("u")))
        lowest = both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
        large = both.where("u > v").join(lowest, "v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        lowest = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(lowest, "v").where("u <> m").select(F.col("u").alias("v"), F.col("m").alias("u"))
        stars = stored(small.union(lowest).distinct(), "links")
    return stars.select(F.col("v").alias("node"), F.col("u").alias("component")).union(
        stars.select("u", "u").distinct()
    )
