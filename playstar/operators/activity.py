"""User and session activity over the event log.

Every job here reads ``listen_events``-shaped rows. Per-user and per-session
results are aggregations with map-side partial aggregation; ordered-sequence
results (visits, level spells) use the skew-safe helpers in
``playstar.operators.sequences``, so the service account that holds a tenth of
all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstar.functions.calendar import MS_PER_DAY, event_day, floor_div, month_of, week_start, year_of
from playstar.operators.sequences import gap_sessions, value_runs
from playstar.operators.star import event_day_sql, wall_clock_sql

PLAY_PAGE = "PlaySong"
VISIT_GAP_MS = 1_800_000


def _known(events: DataFrame) -> DataFrame:
    """Rows with a user and a time."""
    return events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())


def _is_play() -> F.Column:
    return F.col("page") == PLAY_PAGE


def session_summary(events: DataFrame) -> DataFrame:
    """One row per session id: its user, first and last time, events, plays, distinct songs."""
    play = _is_play()
    pair = F.when(play & F.col("song").isNotNull() & F.col("artist").isNotNull(), F.struct("song", "artist"))
    return events.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.max("userId").alias("user_id"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.coalesce(play, F.lit(False))).alias("plays"),
        F.count_distinct(pair).alias("distinct_songs"),
    )


def user_visits(events: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Visits of each user: runs of events separated by at most ``gap_ms`` of inactivity."""
    rows = _known(events).select(F.col("userId").alias("user_id"), "ts", "page")
    visits = gap_sessions(
        rows,
        "user_id",
        "ts",
        gap_ms,
        {"events": F.lit(1), "plays": F.coalesce(_is_play(), F.lit(False)).cast("int")},
    )
    return visits.select(
        "user_id", F.col("start").alias("visit_start"), F.col("end").alias("visit_end"), "events", "plays"
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct users and their song-play events per calendar day."""
    rows = _known(events)
    return rows.groupBy(event_day("ts").alias("day")).agg(
        F.count_distinct("userId").alias("active_users"),
        F.count_if(F.coalesce(_is_play(), F.lit(False))).alias("play_events"),
    )


def monthly_active_users(events: DataFrame) -> DataFrame:
    """Per calendar month: distinct active users."""
    rows = _known(events)
    return rows.groupBy(year_of("ts").alias("year"), month_of("ts").alias("month")).agg(
        F.count_distinct("userId").alias("active_users")
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Users active in each week after the week of their first event, per cohort week."""
    weeks = _known(events).select(F.col("userId").alias("user_id"), week_start(event_day("ts")).alias("week"))
    user_weeks = weeks.distinct()
    cohorts = user_weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        user_weeks.join(cohorts, "user_id")
        .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return active.join(sizes, "cohort_week").select("cohort_week", "week_offset", "active_users", "cohort_size")


def listening_streaks(events: DataFrame) -> DataFrame:
    """Each user's longest run of consecutive days with a song play."""
    days = (
        _known(events)
        .where(_is_play())
        .select(F.col("userId").alias("user_id"), event_day("ts").alias("day"))
        .distinct()
    )
    w = Window.partitionBy("user_id").orderBy("day")
    islands = days.withColumn("_island", F.date_sub("day", F.row_number().over(w).cast("int")))
    streaks = islands.groupBy("user_id", "_island").agg(
        F.min("day").alias("start"), F.count(F.lit(1)).cast("int").alias("days")
    )
    return streaks.groupBy("user_id").agg(
        F.max("days").alias("longest_days"),
        F.min_by("start", F.struct(-F.col("days"), F.col("start"))).alias("streak_start"),
        F.sum("days").cast("long").alias("active_days"),
    )


def churned_users(events: DataFrame) -> DataFrame:
    """Users with a 'CancelDone' event: when they cancelled and how much they played before."""
    users = events.where(F.col("userId").isNotNull())
    cancel = F.col("page") == "CancelDone"
    per_user = users.groupBy(F.col("userId").alias("user_id")).agg(
        F.count_if(F.coalesce(cancel, F.lit(False))).alias("_cancels"),
        F.min(F.when(cancel, F.col("ts"))).alias("churn_ts"),
        F.count(F.lit(1)).alias("events"),
    ).where(F.col("_cancels") > 0)
    plays = users.where(_is_play() & F.col("ts").isNotNull()).select(F.col("userId").alias("user_id"), "ts")
    before = (
        plays.join(per_user.select("user_id", "churn_ts"), "user_id")
        .where(F.col("ts") < F.col("churn_ts"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("plays_before"))
    )
    return per_user.join(before, "user_id", "left").select(
        "user_id", "churn_ts", F.coalesce("plays_before", F.lit(0)).cast("long").alias("plays_before"), "events"
    )


def _leveled(events: DataFrame) -> DataFrame:
    return _known(events).where(F.col("level").isNotNull())


def users_current_level(events: DataFrame) -> DataFrame:
    """Each user's level at their latest event that carries one (smallest level on ties)."""
    rows = _leveled(events)
    latest = F.struct(-F.col("ts"), F.col("level"))
    return rows.groupBy(F.col("userId").alias("user_id")).agg(
        F.min_by("level", latest).alias("level"), F.max("ts").alias("as_of")
    )


def user_versions(events: DataFrame) -> DataFrame:
    """What the log says of each user at each time: ``user_id, start_time, version``.

    Where events of one time differ, that with the smallest level, surname, first name and gender counts, NULLs last.
    """
    order = [x for c in ("level", "lastName", "firstName", "gender") for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    known = events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    chosen = known.groupBy(F.col("userId").alias("user_id"), F.col("ts").alias("start_time")).agg(F.min(F.struct(*order)).alias("v"))
    version = F.struct(
        F.col("v.firstName").alias("first_name"), F.col("v.lastName").alias("last_name"), "v.gender", "v.level",
        F.col("start_time").alias("version_time"),
    )
    return chosen.select("user_id", "start_time", version.alias("version"))



def user_level_history(events: DataFrame) -> DataFrame:
    """One row per unbroken spell of a user at one level, with its start and the next spell's start."""
    rows = _leveled(events).select(F.col("userId").alias("user_id"), "ts", "level")
    runs = value_runs(rows, "user_id", "ts", "level")
    return runs.select(
        "user_id",
        "level",
        F.col("start").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        F.col("rows").alias("events"),
    )


def free_to_paid_conversion(events: DataFrame) -> DataFrame:
    """Users whose first events were all 'free' and who later played at 'paid'."""
    rows = _leveled(events)
    not_free_first = F.struct(F.col("ts"), (-(F.col("level") != "free").cast("int")).alias("nnf"))
    per_user = rows.groupBy(F.col("userId").alias("user_id")).agg(
        F.min("ts").alias("first_free_ts"),
        # The smallest (ts, -not_free) pair has -1 exactly when some row at the
        # first time has another level than 'free'.
        F.min(not_free_first).alias("_first"),
        F.min(F.when(F.col("level") == "paid", F.col("ts"))).alias("first_paid_ts"),
    )
    return per_user.where(
        (F.col("_first.nnf") == 0) & F.col("first_paid_ts").isNotNull() & (F.col("first_paid_ts") > F.col("first_free_ts"))
    ).select(
        "user_id",
        "first_free_ts",
        "first_paid_ts",
        floor_div(F.col("first_paid_ts") - F.col("first_free_ts"), MS_PER_DAY).alias("days_to_convert"),
    )


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Users at each step: active, opened the upgrade page, confirmed, then played as paid.

    A user confirmed if some 'ConfirmPremium' row is at or after their first
    'GoPremium' row, and played as paid if their last paid play is at or after
    the first such confirming row. One per-user aggregation gives the first
    upgrade-page time and the last paid play; one filtered pass over the
    confirmation rows gives the first confirming time.
    """
    rows = _known(events).select(F.col("userId").alias("user_id"), "ts", "page", "level")
    per_user = rows.groupBy("user_id").agg(
        F.min(F.when(F.col("page") == "GoPremium", F.col("ts"))).alias("open_ts"),
        F.max(F.when((F.col("page") == PLAY_PAGE) & (F.col("level") == "paid"), F.col("ts"))).alias("last_paid_ts"),
    )
    confirmed = (
        rows.where(F.col("page") == "ConfirmPremium")
        .join(per_user.where(F.col("open_ts").isNotNull()).select("user_id", "open_ts"), "user_id")
        .where(F.col("ts") >= F.col("open_ts"))
        .groupBy("user_id")
        .agg(F.min("ts").alias("confirm_ts"))
    )
    counts = per_user.join(confirmed, "user_id", "left").agg(
        F.count(F.lit(1)).alias("active"),
        F.count("open_ts").alias("opened"),
        F.count("confirm_ts").alias("confirmed"),
        F.count_if(F.col("last_paid_ts") >= F.col("confirm_ts")).alias("paid_play"),
    )
    steps = [(1, "active"), (2, "opened"), (3, "confirmed"), (4, "paid_play")]
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(no).cast("int").alias("step"), F.lit(name).alias("step_name"), F.col(name).alias("users"))
                    for no, name in steps
                ]
            )
        )
    )


def ads_per_free_user_month(events: DataFrame) -> DataFrame:
    """Ads served to the free tier per month, free listeners, and ads per free listener."""
    free = _known(events).where(F.col("level") == "free")
    return (
        free.groupBy(year_of("ts").alias("year"), month_of("ts").alias("month"))
        .agg(
            F.count_if(F.col("page") == "Ad").alias("ads"),
            F.count_distinct("userId").alias("free_users"),
        )
        .withColumn("ads_per_free_user", F.col("ads").cast("double") / F.col("free_users"))
    )


def latest_user_rows(events: DataFrame) -> DataFrame:
    """Per user, the attributes of the row with the greatest ts.

    Ties at that ts go to the smallest (level, lastName, firstName, gender) with
    NULLs last. Returns the users-dimension columns plus ``last_seen``.
    """
    rows = _known(events)

    def nulls_last(c: str) -> F.Column:
        return F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v"))

    key = F.struct(-F.col("ts"), nulls_last("level"), nulls_last("lastName"), nulls_last("firstName"), nulls_last("gender"))
    best = rows.groupBy(F.col("userId").alias("user_id")).agg(
        F.min_by(F.struct("firstName", "lastName", "gender", "level", "ts"), key).alias("_r")
    )
    return best.select(
        "user_id",
        F.col("_r.firstName").alias("first_name"),
        F.col("_r.lastName").alias("last_name"),
        F.col("_r.gender").alias("gender"),
        F.col("_r.level").alias("level"),
        F.col("_r.ts").alias("last_seen"),
    )


def merge_user_dimension(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: per user, keep whichever of the stored and the new row is newer.

    Both inputs have one row per user (``latest_user_rows`` columns). A user
    only in ``updates`` is inserted; a user in both takes the row with the
    greater ``last_seen``, ties broken like ``latest_user_rows``.
    """
    cols = ["first_name", "last_name", "gender", "level", "last_seen"]

    def nulls_last(c: str) -> F.Column:
        return F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v"))

    both = current.select("user_id", *cols).unionByName(updates.select("user_id", *cols))
    key = F.struct(-F.col("last_seen"), nulls_last("level"), nulls_last("last_name"), nulls_last("first_name"), nulls_last("gender"))
    merged = both.groupBy("user_id").agg(F.min_by(F.struct(*cols), key).alias("_r"))
    return merged.select("user_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


# Reference SQL (DuckDB dialect) over ``listen_events``, used by the tests.

_KNOWN_SQL = "SELECT * FROM listen_events WHERE userId IS NOT NULL AND ts IS NOT NULL"
_DAY = event_day_sql("ts")
_WALL = wall_clock_sql("ts")

SESSION_SUMMARY_SQL = """
SELECT sessionId AS session_id, max(userId) AS user_id, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) AS events, count(*) FILTER (WHERE page = 'PlaySong') AS plays,
       count(DISTINCT CASE WHEN page = 'PlaySong' AND song IS NOT NULL AND artist IS NOT NULL
                           THEN struct_pack(s := song, a := artist) END) AS distinct_songs
FROM listen_events GROUP BY sessionId"""

USER_VISITS_SQL = f"""
WITH r AS (SELECT userId AS user_id, ts, page FROM ({_KNOWN_SQL})),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800000 THEN 1 ELSE 0 END AS nv
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
v AS (SELECT *, sum(nv) OVER (PARTITION BY user_id ORDER BY ts, nv DESC ROWS UNBOUNDED PRECEDING) AS vid FROM g)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS events,
       count(*) FILTER (WHERE page = 'PlaySong') AS plays
FROM v GROUP BY user_id, vid"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_DAY} AS day, count(DISTINCT userId) AS active_users,
       count(*) FILTER (WHERE page = 'PlaySong') AS play_events
FROM ({_KNOWN_SQL}) GROUP BY 1"""

MONTHLY_ACTIVE_USERS_SQL = f"""
SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, count(DISTINCT userId) AS active_users
FROM (SELECT userId, {_WALL} AS t FROM ({_KNOWN_SQL})) GROUP BY 1, 2"""

RETENTION_COHORTS_SQL = f"""
WITH uw AS (SELECT DISTINCT userId AS u, CAST(date_trunc('week', {_DAY}) AS DATE) AS wk FROM ({_KNOWN_SQL})),
c AS (SELECT u, min(wk) AS cw FROM uw GROUP BY u),
s AS (SELECT cw, count(*) AS cohort_size FROM c GROUP BY cw)
SELECT c.cw AS cohort_week, CAST((uw.wk - c.cw) // 7 AS INTEGER) AS week_offset, count(*) AS active_users,
       s.cohort_size
FROM uw JOIN c USING (u) JOIN s ON s.cw = c.cw GROUP BY c.cw, uw.wk, s.cohort_size"""

LISTENING_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT userId AS u, {_DAY} AS day FROM ({_KNOWN_SQL}) WHERE page = 'PlaySong'),
i AS (SELECT u, day, day - CAST(row_number() OVER (PARTITION BY u ORDER BY day) AS INTEGER) AS isl FROM d),
s AS (SELECT u, isl, min(day) AS st, count(*) AS n FROM i GROUP BY u, isl)
SELECT u AS user_id, CAST(max(n) AS INTEGER) AS longest_days, first(st ORDER BY n DESC, st) AS streak_start,
       CAST(sum(n) AS BIGINT) AS active_days
FROM s GROUP BY u"""

CHURNED_USERS_SQL = """
WITH u AS (
    SELECT userId AS user_id, count(*) AS events, count(*) FILTER (WHERE page = 'CancelDone') AS c,
           min(ts) FILTER (WHERE page = 'CancelDone') AS churn_ts
    FROM listen_events WHERE userId IS NOT NULL GROUP BY 1)
SELECT user_id, churn_ts,
       (SELECT count(*) FROM listen_events e
        WHERE e.userId = u.user_id AND e.page = 'PlaySong' AND e.ts < u.churn_ts) AS plays_before,
       events
FROM u WHERE c > 0"""

USERS_CURRENT_LEVEL_SQL = f"""
SELECT userId AS user_id, first(level ORDER BY ts DESC, level) AS level, max(ts) AS as_of
FROM ({_KNOWN_SQL}) WHERE level IS NOT NULL GROUP BY 1"""

USER_LEVEL_HISTORY_SQL = f"""
WITH r AS (SELECT userId AS u, ts, level FROM ({_KNOWN_SQL}) WHERE level IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY u ORDER BY ts, level) AS rn FROM r),
g AS (SELECT *, CASE WHEN lag(level) OVER (PARTITION BY u ORDER BY rn) = level THEN 0 ELSE 1 END AS nv FROM o),
s AS (SELECT *, sum(nv) OVER (PARTITION BY u ORDER BY rn) AS sp FROM g),
p AS (SELECT u, sp, level, min(ts) AS vf, count(*) AS ev FROM s GROUP BY u, sp, level)
SELECT u AS user_id, level, vf AS valid_from, lead(vf) OVER (PARTITION BY u ORDER BY sp) AS valid_to, ev AS events
FROM p"""

FREE_TO_PAID_CONVERSION_SQL = f"""
WITH r AS (SELECT userId AS u, ts, level FROM ({_KNOWN_SQL}) WHERE level IS NOT NULL),
f AS (SELECT u, min(ts) AS ft FROM r GROUP BY u),
x AS (SELECT f.u, f.ft,
             (SELECT min(ts) FROM r WHERE r.u = f.u AND r.level = 'paid') AS fp,
             (SELECT bool_and(level = 'free') FROM r WHERE r.u = f.u AND r.ts = f.ft) AS all_free
      FROM f)
SELECT u AS user_id, ft AS first_free_ts, fp AS first_paid_ts, (fp - ft) // 86400000 AS days_to_convert
FROM x WHERE all_free AND fp > ft"""

UPGRADE_FUNNEL_SQL = f"""
WITH r AS (SELECT userId AS u, ts, page, level FROM ({_KNOWN_SQL})),
o AS (SELECT u, min(ts) AS ot FROM r WHERE page = 'GoPremium' GROUP BY u),
c AS (SELECT r.u, min(r.ts) AS ct FROM r JOIN o ON r.u = o.u
      WHERE r.page = 'ConfirmPremium' AND r.ts >= o.ot GROUP BY r.u),
p AS (SELECT DISTINCT r.u FROM r JOIN c ON r.u = c.u
      WHERE r.page = 'PlaySong' AND r.level = 'paid' AND r.ts >= c.ct)
SELECT 1 AS step, 'active' AS step_name, (SELECT count(DISTINCT u) FROM r) AS users
UNION ALL SELECT 2, 'opened', (SELECT count(*) FROM o)
UNION ALL SELECT 3, 'confirmed', (SELECT count(*) FROM c)
UNION ALL SELECT 4, 'paid_play', (SELECT count(*) FROM p)"""

ADS_PER_FREE_USER_MONTH_SQL = f"""
SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
       count(*) FILTER (WHERE page = 'Ad') AS ads, count(DISTINCT userId) AS free_users,
       count(*) FILTER (WHERE page = 'Ad') / count(DISTINCT userId) AS ads_per_free_user
FROM (SELECT userId, page, {_WALL} AS t FROM ({_KNOWN_SQL}) WHERE level = 'free') GROUP BY 1, 2"""

USER_DIMENSION_UPSERT_SQL = f"""
SELECT userId AS user_id,
       first(firstName ORDER BY ts DESC, level NULLS LAST, lastName NULLS LAST, firstName NULLS LAST, gender NULLS LAST) AS first_name,
       first(lastName ORDER BY ts DESC, level NULLS LAST, lastName NULLS LAST, firstName NULLS LAST, gender NULLS LAST) AS last_name,
       first(gender ORDER BY ts DESC, level NULLS LAST, lastName NULLS LAST, firstName NULLS LAST, gender NULLS LAST) AS gender,
       first(level ORDER BY ts DESC, level NULLS LAST, lastName NULLS LAST, firstName NULLS LAST, gender NULLS LAST) AS level,
       max(ts) AS last_seen
FROM ({_KNOWN_SQL}) GROUP BY 1"""


def level_changes_per_month(events: DataFrame) -> DataFrame:
    """Level changes per calendar month of the change: from-level, to-level and how many.

    A change happens where a user's level spell ends and the next begins
    (spells as in ``user_level_history``); it is dated by the next spell's start.
    """
    rows = _leveled(events).select(F.col("userId").alias("user_id"), "ts", "level")
    runs = value_runs(rows, "user_id", "ts", "level")
    w = Window.partitionBy("user_id").orderBy("start")
    changes = runs.withColumn("to_level", F.lead("level").over(w)).where(F.col("next_start").isNotNull())
    return changes.groupBy(
        year_of("next_start").alias("year"),
        month_of("next_start").alias("month"),
        F.col("level").alias("from_level"),
        "to_level",
    ).agg(F.count(F.lit(1)).alias("changes"))


LEVEL_CHANGES_PER_MONTH_SQL = f"""
WITH r AS (SELECT userId AS u, ts, level FROM ({_KNOWN_SQL}) WHERE level IS NOT NULL),
o AS (SELECT *, lag(level) OVER (PARTITION BY u ORDER BY ts, level) AS prev FROM r)
SELECT CAST(year({wall_clock_sql("ts")}) AS INTEGER) AS year, CAST(month({wall_clock_sql("ts")}) AS INTEGER) AS month,
       prev AS from_level, level AS to_level, count(*) AS changes
FROM o WHERE prev IS NOT NULL AND prev <> level GROUP BY 1, 2, 3, 4"""
