"""How the service is used and paid for: concurrent streams, payouts, upgrade steps by platform, play cubes, songs in common."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstar.functions.calendar import MS_PER_DAY, MS_PER_HOUR, calendar_parts, floor_div
from playstar.operators.popularity import PLAY_PAGE, platform_of
from playstar.operators.quality import dedupe_events
from playstar.operators.star import SONGPLAYS_CTE_SQL, wall_clock_sql
from playstar.session import stored

#: Columns of the play cube, in the order in which subsets name them.
CUBE = ("year", "month", "weekday", "hour", "level")


def peak_concurrent_streams(events: DataFrame) -> DataFrame:
    """Per day the streams that ran in it, the most at one moment, and the first such moment.

    A stream runs from ``ts`` up to, not including, ``ts`` plus its length in whole
    milliseconds; lengths beyond a day don't count. Streams are cut at full hours, so
    each hour is counted on its own and no task needs a whole day. The number
    running changes only where a piece starts or ends.
    """
    length = F.floor(F.col("length").cast("double") * 1000)
    streams = (
        dedupe_events(events)
        .where((F.col("page") == PLAY_PAGE) & F.col("ts").isNotNull() & length.between(1, MS_PER_DAY))
        .select(F.col("ts").alias("start"), (F.col("ts") + length).alias("end"))
    )
    hours = F.sequence(floor_div(F.col("start"), MS_PER_HOUR), floor_div(F.col("end") - 1, MS_PER_HOUR))
    pieces = streams.select("start", "end", F.explode(hours).alias("hour")).select(
        "hour",
        F.greatest("start", F.col("hour") * MS_PER_HOUR).alias("from"),
        F.least("end", (F.col("hour") + 1) * MS_PER_HOUR).alias("to"),
        # A stream counts once per day: in its own first hour or in the day's.
        ((F.col("start") >= F.col("hour") * MS_PER_HOUR) | (F.pmod("hour", F.lit(24)) == 0)).cast("long").alias("first"),
    )
    changes = pieces.select(
        "hour",
        F.inline(
            F.array(
                F.struct(F.col("from").alias("at"), F.lit(1).alias("change"), "first"),
                F.struct(F.col("to").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("first")),
            )
        ),
    )
    moments = changes.groupBy("hour", "at").agg(F.sum("change").alias("change"), F.sum("first").alias("first"))
    running = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    # The largest number first, then the earliest moment.
    peak = F.max(F.struct("running", (-F.col("at")).alias("before")))
    return (
        moments.withColumn("running", running)
        .groupBy(F.date_from_unix_date(floor_div(F.col("hour"), 24).cast("int")).alias("day"))
        .agg(F.sum("first").alias("streams"), peak.alias("peak"))
        .select("day", "streams", F.col("peak.running").alias("peak"), (-F.col("peak.before")).alias("peak_from"))
    )


def artist_payouts(songplays: DataFrame, fee: float = 1.0) -> DataFrame:
    """Split each paying user's monthly fee among the artists they played, by plays; totals per artist and month."""
    parts = calendar_parts("start_time")
    plays = songplays.where((F.col("level") == "paid") & F.col("start_time").isNotNull())
    per_user = plays.groupBy(parts["year"].alias("year"), parts["month"].alias("month"), "user_id", "artist_id").agg(
        F.count(F.lit(1)).alias("plays")
    )
    all_plays = F.sum("plays").over(Window.partitionBy("year", "month", "user_id"))
    return per_user.withColumn("part", F.lit(float(fee)) * F.col("plays") / all_plays).groupBy("year", "month", "artist_id").agg(
        F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("listeners"), F.sum("part").alias("payout")
    )


def session_funnel_by_platform(events: DataFrame) -> DataFrame:
    """Sessions at each upgrade step per platform: all, offer opened, then confirmed, then a paid play by the same user.

    A confirmation counts from the session's first look at the offer on, and a paid play
    from the first such confirmation on. Both hold exactly when the user's last
    confirmation, or the last one before their last paid play, isn't earlier than that look.
    So two times per user decide, and sessions are never paired with confirmations.
    """
    known = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    when = lambda condition: F.max(F.when(condition, F.col("ts")))
    paid = known.groupBy("userId").agg(when((F.col("page") == PLAY_PAGE) & (F.col("level") == "paid")).alias("last_paid"))
    confirmed = (
        known.where("page = 'ConfirmPremium'")
        .join(paid, "userId")
        .groupBy("userId")
        .agg(F.max("ts").alias("confirmed"), when(F.col("ts") <= F.col("last_paid")).alias("confirmed_and_played"))
    )
    sessions = known.groupBy("sessionId", "userId", platform_of(F.col("userAgent")).alias("platform")).agg(
        F.min(F.when(F.col("page") == "GoPremium", F.col("ts"))).alias("opened")
    )
    counts = sessions.join(confirmed, "userId", "left").groupBy("platform").agg(
        F.count(F.lit(1)).alias("active"),
        F.count("opened").alias("opened"),
        F.count_if(F.col("confirmed") >= F.col("opened")).alias("confirmed"),
        F.count_if(F.col("confirmed_and_played") >= F.col("opened")).alias("paid_play"),
    )
    names = ["active", "opened", "confirmed", "paid_play"]
    steps = [
        F.struct(F.lit(i).alias("step"), F.lit(n).alias("step_name"), F.col(n).alias("sessions"), (F.col(before) - F.col(n)).alias("lost"))
        for i, (n, before) in enumerate(zip(names, names[:1] + names), 1)
    ]
    return counts.select("platform", F.inline(F.array(*steps)))


def listener_summaries(songplays: DataFrame) -> DataFrame:
    """Plays and a sketch of their listeners per year, month, weekday, hour and level; any groups of these can be merged."""
    parts = calendar_parts("start_time")
    cells = [parts[c].alias(c) for c in CUBE[:-1]]
    return songplays.where("start_time is not null").groupBy(*cells, "level").agg(
        F.count(F.lit(1)).alias("plays"), F.hll_sketch_agg("user_id", 12).alias("listeners")
    )


def plays_cube(summaries: DataFrame) -> DataFrame:
    """Plays and estimated listeners for every subset of ``CUBE``, from ``listener_summaries``.

    The estimate's standard error is about 1.6%; small groups are nearly exact.
    """
    names = [F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE]
    return summaries.cube(*CUBE).agg(
        F.concat_ws(",", *names).alias("grouped_by"),
        F.sum("plays").alias("plays"),
        F.hll_sketch_estimate(F.hll_union_agg("listeners")).cast("double").alias("listeners_est"),
    ).where("plays > 0").select("grouped_by", *CUBE, "plays", "listeners_est")


def songs_played_together(history: DataFrame, least: int = 10, share: float = 0.002) -> DataFrame:
    """Sets of songs that at least ``least`` accounts and a ``share`` of all accounts played.

    Sets grow by one song a round: two sets of an account that differ only in their last
    song give a larger one, which stays if enough accounts have it. Every part of a frequent set
    is frequent itself, so none is missed. ``lift`` compares the accounts that
    played all of a set with what chance would give.
    """
    plays = stored(history.where("account_id is not null").select("account_id", "song_id").distinct(), "songs-per-account")
    accounts = plays.select("account_id").distinct().count()
    least = max(least, math.ceil(share * accounts - 1e-9))
    counted = plays.groupBy("song_id").agg(F.count(F.lit(1)).alias("accounts")).where(F.col("accounts") >= least)
    songs = stored(counted.select("song_id", (F.col("accounts") / max(accounts, 1)).alias("chance"), F.monotonically_increasing_id().alias("last")), "songs")
    sets = songs.select(F.col("last").alias("set"), F.array("song_id").alias("songs"), "chance")
    held = plays.join(songs, "song_id").select("account_id", F.lit(-1).cast("long").alias("rest"), "last", F.col("last").alias("set"))
    held = stored(held, "sets-held")
    found = []
    while True:
        one, two = held.alias("one"), held.alias("two")
        same = [F.col(f"one.{c}") == F.col(f"two.{c}") for c in ("account_id", "rest")]
        longer = one.join(two, [*same, F.col("one.last") < F.col("two.last")]).select(
            "one.account_id", F.col("one.set").alias("rest"), "two.last"
        )
        frequent = longer.groupBy("rest", "last").agg(F.count(F.lit(1)).alias("accounts")).where(F.col("accounts") >= least)
        frequent = stored(frequent.withColumn("set", F.monotonically_increasing_id()), "frequent-sets")
        sets = frequent.join(sets.withColumnRenamed("set", "rest"), "rest").join(songs.withColumnRenamed("chance", "other"), "last")
        sets = sets.select("set", F.array_append("songs", F.col("song_id")).alias("songs"), (F.col("chance") * F.col("other")).alias("chance"), "accounts")
        sets = stored(sets, "song-sets")
        found.append(sets.select(F.array_sort("songs").alias("songs"), "accounts", (F.col("accounts") / max(accounts, 1) / F.col("chance")).alias("lift")))
        if frequent.isEmpty():
            return reduce(DataFrame.union, found)
        sets = sets.drop("accounts")
        held = stored(longer.join(frequent.drop("accounts"), ["rest", "last"]).select("account_id", "rest", "last", "set"), "sets-held")


PEAK_CONCURRENT_STREAMS_SQL = """
WITH streams AS (
    SELECT ts AS s, ts + CAST(floor(CAST(length AS DOUBLE) * 1000) AS BIGINT) AS e
    FROM (SELECT DISTINCT * FROM listen_events)
    WHERE page = 'PlaySong' AND ts IS NOT NULL AND floor(CAST(length AS DOUBLE) * 1000) BETWEEN 1 AND 86400000
), days AS (
    SELECT unnest(generate_series(CAST(floor(s / 86400000.0) AS BIGINT), CAST(floor((e - 1) / 86400000.0) AS BIGINT))) AS d, s, e
    FROM streams
), pieces AS (
    SELECT d, greatest(s, d * 86400000) AS s, least(e, (d + 1) * 86400000) AS e FROM days
), running AS (
    SELECT d, t, sum(sum(change)) OVER (PARTITION BY d ORDER BY t) AS n
    FROM (SELECT d, s AS t, 1 AS change FROM pieces UNION ALL SELECT d, e, -1 FROM pieces)
    GROUP BY d, t
), top AS (SELECT d, max(n) AS peak FROM running GROUP BY d)
SELECT DATE '1970-01-01' + CAST(d AS INTEGER) AS day, (SELECT count(*) FROM pieces p WHERE p.d = top.d) AS streams,
       CAST(peak AS BIGINT) AS peak, (SELECT min(t) FROM running r WHERE r.d = top.d AND r.n = top.peak) AS peak_from
FROM top"""

SESSION_FUNNEL_SQL = """
WITH known AS (
    SELECT *, CASE WHEN userAgent IS NULL THEN NULL WHEN contains(userAgent, 'iPhone') THEN 'iOS'
        WHEN contains(userAgent, 'Android') THEN 'Android' WHEN contains(userAgent, 'Windows') THEN 'Windows'
        WHEN contains(userAgent, 'Mac OS X') THEN 'Mac' WHEN contains(userAgent, 'Linux') OR contains(userAgent, 'X11') THEN 'Linux'
        ELSE 'Other' END AS platform
    FROM listen_events WHERE userId IS NOT NULL AND ts IS NOT NULL
), opened AS (
    SELECT sessionId, userId, platform, min(ts) FILTER (page = 'GoPremium') AS g FROM known GROUP BY ALL
), confirmed AS (
    SELECT *, (SELECT min(ts) FROM known k WHERE k.userId = o.userId AND page = 'ConfirmPremium' AND ts >= g) AS c FROM opened o
), played AS (
    SELECT *, (SELECT min(ts) FROM known k WHERE k.userId = o.userId AND page = 'PlaySong' AND level = 'paid' AND ts >= c) AS p
    FROM confirmed o
), counts AS (SELECT platform, count(*) AS a, count(g) AS b, count(c) AS c, count(p) AS d FROM played GROUP BY platform)
SELECT platform, 1 AS step, 'active' AS step_name, a AS sessions, 0 AS lost FROM counts
UNION ALL SELECT platform, 2, 'opened', b, a - b FROM counts
UNION ALL SELECT platform, 3, 'confirmed', c, b - c FROM counts
UNION ALL SELECT platform, 4, 'paid_play', d, c - d FROM counts"""


ARTIST_PAYOUTS_SQL = f"""
WITH {SONGPLAYS_CTE_SQL}, per_user AS (
    SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, user_id, artist_id, count(*) AS n
    FROM (SELECT *, {wall_clock_sql("start_time")} AS t FROM songplays WHERE level = 'paid' AND start_time IS NOT NULL)
    GROUP BY ALL
)
SELECT year, month, artist_id, CAST(sum(n) AS BIGINT) AS plays, count(*) AS listeners, sum(part) AS payout
FROM (SELECT *, n / sum(n) OVER (PARTITION BY year, month, user_id) AS part FROM per_user)
GROUP BY year, month, artist_id"""
