"""Approximate counting: distinct counts, quantiles and heavy hitters with bounded error.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``) with
2**14 buckets, a relative standard error of about 0.8%, so estimates stay well
inside 5%; small groups are kept as exact lists of 26-bit hash coupons, so their
counts are exact or nearly so. Quantiles use the
Greenwald-Khanna summary behind ``percentile_approx`` with a rank error of
1/10,000. Heavy hitters use a frequent-items sketch. All are mergeable sketches, so partial aggregates combine map-side
and no group is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.functions.calendar import event_day
from playstar.operators.popularity import logged_plays

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000
TRACKED_PAIRS = 24_576
QUANTILES = (0.5, 0.9, 0.99)


def distinct_estimate(c: F.Column, lg_k: int = HLL_LG_K) -> F.Column:
    """Aggregate: estimated number of distinct non-NULL values of ``c``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_daily_listeners(events: DataFrame) -> DataFrame:
    """Per calendar day: estimated distinct listeners (sketch)."""
    rows = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    return rows.groupBy(event_day("ts").alias("day")).agg(distinct_estimate(F.col("userId")).alias("active_users_est"))


def approx_song_listeners(events: DataFrame) -> DataFrame:
    """Per (song, artist) spelling: estimated distinct listeners (sketch)."""
    return logged_plays(events).groupBy("song", "artist").agg(
        distinct_estimate(F.col("userId")).alias("listeners_est")
    )


def approx_distinct_songs_per_user(events: DataFrame) -> DataFrame:
    """Estimated distinct (song, artist) pairs per user; the pair is hashed to 64 bits first."""
    return logged_plays(events).groupBy(F.col("userId").alias("user_id")).agg(
        distinct_estimate(F.xxhash64("song", "artist")).alias("songs_est")
    )


def approx_length_quantiles(events: DataFrame, quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of played length; each a value present in the data."""
    values = (
        events.where((F.col("page") == "PlaySong") & F.col("userId").isNotNull() & F.col("length").isNotNull())
        .select(F.col("length").cast("double").alias("length"))
    )
    est = values.agg(F.percentile_approx("length", list(quantiles), accuracy).alias("q"))
    levels = F.array(*[F.lit(float(q)) for q in quantiles])
    return est.select(F.posexplode("q").alias("i", "length_est")).select(
        F.element_at(levels, F.col("i") + 1).alias("quantile"), "length_est"
    )


def approx_top_songs(events: DataFrame, report_share: float = 0.0015) -> DataFrame:
    """(song, artist) pairs holding at least about ``report_share`` of all play events.

    One pass over the plays feeds a frequent-items sketch with room for
    ``TRACKED_PAIRS`` pairs, whatever the number of songs. Its counts are off by at most
    about 0.01% of all plays. Reporting at 0.15% so places every pair at or
    above 0.2% in the result and keeps every pair under 0.1% out.
    """
    most = int(1 / report_share) * 2  # more pairs than can have that share
    found = logged_plays(events).agg(
        F.expr(f"approx_top_k(to_json(struct(song, artist)), {most}, {TRACKED_PAIRS})").alias("top"),
        F.count(F.lit(1)).alias("total"),
    )
    pairs = found.select("total", F.inline("top")).where(F.col("count") >= F.col("total") * report_share)
    return pairs.select(
        F.from_json("item", "song string, artist string").alias("pair"), F.col("count").cast("double").alias("plays_est")
    ).select("pair.song", "pair.artist", "plays_est")
