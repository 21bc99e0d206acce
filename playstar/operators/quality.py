"""Data-quality jobs: repeats, late and redelivered lines, spelling mismatches, column profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StringType

from playstar.functions.calendar import event_day
from playstar.functions.json_values import is_blank
from playstar.functions.text import normalize_text
from playstar.operators.star import matched_plays
from playstar.schemas import STAGING_EVENTS


#: Wide rows that one task compares, as a rule; about 100 MB.
ROWS_AT_ONCE = 100_000


def distinct_rows(rows: DataFrame, at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """One copy of each distinct row, NULL equal to NULL in every column.

    Equal rows meet in one of as many tasks as keep about ``at_once`` rows each. A plain
    ``distinct`` first gathers the different rows of each part of the input, however large.
    """
    # Equal floats may differ in their bits, so rows are dealt by the other columns.
    exact = [f.name for f in rows.schema.fields if not isinstance(f.dataType, FractionalType)]
    return rows.repartition(rows.count() // at_once + 1, *(exact or rows.columns)).distinct()


def dedupe_events(events: DataFrame) -> DataFrame:
    """One copy of each distinct event row, NULL equal to NULL in every column."""
    return distinct_rows(events)


def column_quality_profile(table: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, empty strings and distinct non-NULL values.

    The table is unpivoted into (column, value) pairs and reduced to one row per
    distinct value per column (with map-side combining) before counting, so the
    shuffle carries distinct values rather than every cell.
    """
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col(f.name).cast("string").alias("value"),
                    F.lit(isinstance(f.dataType, StringType)).alias("is_text"),
                )
                for f in table.schema.fields
            ]
        )
    )
    per_value = (
        table.select(cells.alias("c"))
        .select("c.*")
        .groupBy("column_name", "value", "is_text")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    order = {f.name: i for i, f in enumerate(table.schema.fields)}
    position = F.create_map(*[x for name, i in order.items() for x in (F.lit(name), F.lit(i))])
    return (
        per_value.groupBy("column_name")
        .agg(
            F.sum("n").cast("long").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
            F.coalesce(F.sum(F.when(F.col("is_text") & (F.col("value") == ""), F.col("n"))), F.lit(0))
            .cast("long")
            .alias("empties"),
            F.count("value").alias("distinct_values"),
        )
        .orderBy(position[F.col("column_name")])
    )


def redelivered_log_lines(log_lines: DataFrame) -> DataFrame:
    """Non-blank raw lines present two or more times, byte for byte, with first and last file."""
    lines = log_lines.where(~is_blank(F.col("line")))
    return (
        lines.groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("file_path").alias("first_file"),
            F.max("file_path").alias("last_file"),
        )
        .where(F.col("copies") >= 2)
    )


def file_day(file_path: Column) -> Column:
    """The delivery date YYYY-MM-DD in a log file name."""
    return F.to_date(F.regexp_extract(file_path, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def late_log_lines(judged_lines: DataFrame) -> DataFrame:
    """Good lines delivered in a file dated after their event's day, with days late.

    ``judged_lines`` is the output of the event-log judge (typed columns and
    ``reason`` per line).
    """
    good = judged_lines.where(F.col("reason").isNull() & F.col("ts").isNotNull())
    dated = good.select(
        "file_path", "line_no", event_day("ts").alias("event_day"), file_day(F.col("file_path")).alias("file_day")
    )
    return dated.where(F.col("file_day") > F.col("event_day")).withColumn(
        "days_late", F.datediff("file_day", "event_day").cast("int")
    )


def late_line_delay_profile(judged_lines: DataFrame) -> DataFrame:
    """Per collector, how many of its line texts first arrive so many days late, and the share up to then.

    A text that a collector delivers again counts once, with its smallest delay.
    """
    good = judged_lines.where(F.col("reason").isNull() & F.col("ts").isNotNull())
    # Texts are told apart by their SHA-256, so the texts themselves don't move.
    texts = good.groupBy(
        F.regexp_extract("file_path", r"([^/]*)$", 1).alias("file"), F.sha2("line", 256).alias("text")
    ).agg(F.max(event_day("ts")).alias("day"))
    collector = F.regexp_extract("file", r"^\d{4}-\d\d-\d\d-(.*)\.json$", 1)
    delays = texts.groupBy(collector.alias("collector"), "text").agg(
        F.min(F.datediff(file_day(F.col("file")), F.col("day"))).cast("int").alias("days_late")
    )
    counts = delays.groupBy("collector", "days_late").agg(F.count(F.lit(1)).alias("lines"))
    whole = Window.partitionBy("collector")
    so_far = F.sum("lines").over(whole.orderBy("days_late"))
    return counts.withColumn("share_within", so_far / F.sum("lines").over(whole))


def _with_match_key(spellings: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct spellings with their normalized forms ``_na`` and ``_nb``."""
    return spellings.select(a, b).distinct().select(
        a, b, normalize_text(F.col(a)).alias("_na"), normalize_text(F.col(b)).alias("_nb")
    )


def tolerant_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pairs of a logged-in event and a catalog row whose title and artist match after normalizing.

    The normalization runs in Python, but only once per distinct spelling on
    each side; events and catalog rows are then matched on the normalized keys
    with ordinary joins.
    """
    ev = events.where(F.col("userId").isNotNull() & F.col("song").isNotNull() & F.col("artist").isNotNull())
    ev_keys = _with_match_key(ev, "song", "artist")
    cat_keys = _with_match_key(catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull()), "title", "artist_name")
    ev_norm = ev.join(ev_keys, ["song", "artist"])
    cat_norm = catalog.join(cat_keys, ["title", "artist_name"]).select(
        F.col("_na").alias("_ca"), F.col("_nb").alias("_cb"), "song_id", "artist_id"
    )
    return ev_norm.join(cat_norm, (ev_norm["_na"] == cat_norm["_ca"]) & (ev_norm["_nb"] == cat_norm["_cb"]))


def normalized_songplays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Song plays matched tolerantly (case, outer blanks, Unicode composition)."""
    return tolerant_plays(events, catalog).select(
        F.col("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def unmatched_song_events(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Played spellings with no exact catalog match, flagged when a normalized match exists."""
    ev = events.where(F.col("userId").isNotNull() & F.col("song").isNotNull() & F.col("artist").isNotNull())
    spellings = ev.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("events"))
    exact = catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist")).distinct()
    unmatched = spellings.join(exact, ["song", "artist"], "left_anti")
    keyed = unmatched.select(
        "song", "artist", "events", normalize_text(F.col("song")).alias("_na"), normalize_text(F.col("artist")).alias("_nb")
    )
    cat_keys = _with_match_key(
        catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull()), "title", "artist_name"
    ).select("_na", "_nb").distinct().withColumn("_hit", F.lit(True))
    return keyed.join(cat_keys, ["_na", "_nb"], "left").select(
        "song", "artist", "events", F.coalesce(F.col("_hit"), F.lit(False)).alias("near_match")
    )


def song_length_mismatch(events: DataFrame, catalog: DataFrame, tolerance_s: float = 1.0) -> DataFrame:
    """Per catalog song: exact-match plays, and those whose played length differs by over ``tolerance_s``."""
    plays = matched_plays(events, catalog)
    off = F.col("length").isNull() | (
        F.abs(F.col("length").cast("double") - F.col("duration").cast("double")) > F.lit(tolerance_s)
    )
    return plays.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_if(F.coalesce(off, F.lit(True))).alias("mismatched")
    )


# Reference SQL (DuckDB dialect) over the landed tables.

DEDUPE_EVENTS_SQL = "SELECT DISTINCT * FROM listen_events"

REDELIVERED_LOG_LINES_SQL = """
SELECT line, count(*) AS copies, min(file_path) AS first_file, max(file_path) AS last_file
FROM log_lines WHERE NOT regexp_matches(line, '^\\s*$') GROUP BY line HAVING count(*) >= 2"""

SONG_LENGTH_MISMATCH_SQL = """
SELECT c.song_id, count(*) AS plays,
       count(*) FILTER (WHERE e.length IS NULL
                        OR abs(CAST(e.length AS DOUBLE) - CAST(c.duration AS DOUBLE)) > 1.0) AS mismatched
FROM listen_events e JOIN catalog_songs c ON c.title = e.song AND c.artist_name = e.artist
WHERE e.userId IS NOT NULL GROUP BY 1"""



def column_quality_profile_sql(columns: list[tuple[str, bool]], table: str = "listen_events") -> str:
    """Reference SQL for ``column_quality_profile`` over the given (column, is_text) list, in column order."""
    parts = []
    for name, is_text in columns:
        empties = f"count(*) FILTER (WHERE \"{name}\" = '')" if is_text else "0"
        parts.append(
            f"SELECT '{name}' AS column_name, count(*) AS rows, count(*) - count(\"{name}\") AS nulls, "
            f"CAST({empties} AS BIGINT) AS empties, count(DISTINCT \"{name}\") AS distinct_values FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_QUALITY_PROFILE_SQL = column_quality_profile_sql(
    [(f.name, isinstance(f.dataType, StringType)) for f in STAGING_EVENTS.fields]
)
