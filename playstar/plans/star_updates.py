"""Upkeep of a stored star: new months of logs, new folders of the catalog, and erased accounts.

Each update ends with the tables that one full build would give, apart from the
values of ``songplay_id``. All of its changes appear in one step (see ``star_store``),
so it may be stopped anywhere and run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.functions.conform import too_wide
from playstar.operators import star
from playstar.plans.star_store import StarStore, totals
from playstar.schemas import SONGS, max_bytes
from playstar.session import fresh_dir, stored
from playstar.sources import event_log, song_catalog
from playstar.sources.tables import event_paths, log_lines, song_files

#: Tables that hold rows about users.
PERSONAL = ("staging_events", "songplays", "users", "time")


def _judged_files(files: DataFrame) -> DataFrame:
    """Song files with their typed columns and what is wrong with them."""
    judged = song_catalog.judge_files(files)
    # Staging takes wider song ids than the songs table does.
    widest = max_bytes(SONGS["song_id"])
    wide = F.when(too_wide(F.col("song_id"), widest), F.lit(f"song_id exceeds {widest} bytes"))
    return stored(judged.withColumn("reason", F.coalesce("reason", wide)), "judged-files")


def new_rows(rows: DataFrame, known: DataFrame) -> DataFrame:
    """The distinct ``rows`` that ``known`` lacks, NULL equal to NULL.

    Both sides are sorted and merged: copying one of them to every task would bring it to the
    driver, once for each of many small loads.
    """
    there = known.toDF(*(f"_{c}" for c in known.columns)).hint("merge")
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in rows.columns))
    return rows.distinct().join(there, same, "left_anti")


def _write_songs(store: StarStore, judged: DataFrame) -> dict[str, DataFrame]:
    """Write good song files, their songs and new artists, and the bad files."""
    songs = store.write("staging_songs", song_catalog.good_rows(judged))
    store.write("songs", star.build_songs(songs))
    artists = store.write("artists", new_rows(star.build_artists(songs), store.read("artists")))
    bad = store.write("staging_songs_quarantine", song_catalog.bad_rows(judged))
    return {"songs": songs, "set_aside": bad, "new_artists": artists}


def _write_events(store: StarStore, judged: DataFrame) -> dict[str, DataFrame]:
    """Write good log lines, their new users and times, and the bad lines."""
    events = store.write("staging_events", event_log.good_rows(judged))
    bad = store.write("staging_events_quarantine", event_log.bad_rows(judged))
    users = store.write("users", new_rows(star.build_users(events), store.read("users")))
    times = new_rows(events.select(F.col("ts").alias("start_time")), store.read("time").select("start_time"))
    times = store.write("time", star.build_time(times.withColumnRenamed("start_time", "ts")))
    return {"events": events, "set_aside": bad, "new_users": users, "new_times": times}


def _write_plays(store: StarStore, events: DataFrame, songs: DataFrame) -> tuple[DataFrame, int]:
    """Write the plays of ``events`` that match ``songs``; returns them and an id above theirs."""
    start = store.next_songplay_id()
    plays = store.write("songplays", star.build_songplays(events, songs.hint("merge"), start))
    top = plays.agg(F.max("songplay_id")).first()[0]
    return plays, start if top is None else top + 1


def refresh_star_monthly(spark: SparkSession, data_dir: str, root: str | None = None, months: int | None = None) -> DataFrame:
    """Load the raw logs month by month into the store at ``root`` (a new one by default).

    Song files are loaded first and once. Each month adds its good lines, sets its bad ones
    aside, and adds only the plays, users and times that are new. Months that are already
    recorded are skipped; ``months`` ends the run after so many. Returns one row per month
    loaded so far.
    """
    store = StarStore(spark, root or fresh_dir(spark, "star-store"))
    paths = event_log.path_list(event_paths(spark, data_dir))
    if not store.is_loaded("catalog"):
        _write_songs(store, _judged_files(song_catalog.select_files(song_files(spark, data_dir))))
        store.record("catalog")
    month = F.substring("file_path", len(event_log.DEFAULT_LOG_PREFIX) + 1, 7)
    lines = event_log.select_lines(log_lines(spark, data_dir)).withColumn("label", month)
    # One short text per month reaches the driver.
    pending = lines.select("label").distinct().join(store.ledger(), "label", "left_anti")
    pending = [row.label for row in pending.select("label").orderBy("label").collect()][:months]
    # All lines that wait are judged in one job, however many months they cover.
    judged = stored(event_log.judge_lines(lines.where(F.col("label").isin(pending)), paths, keep=["label"]), "judged-lines")
    for month in pending:
        parts = _write_events(store, judged.where(F.col("label") == month))
        parts["new_songplays"], next_id = _write_plays(store, parts["events"], store.read("staging_songs"))
        store.record(month, figures=totals(parts) | {"next_songplay_id": next_id})
    return _figures(store, "month", "events", "set_aside", "new_songplays", "new_users", "new_times")


def extend_song_catalog(spark: SparkSession, data_dir: str, root: str | None = None, folders: int | None = None) -> DataFrame:
    """Load the song files folder by folder into the store at ``root`` (a new one by default).

    All log lines are loaded first and once. Each folder adds its songs, the artists that are
    new, and every play of its songs, however old. Folders that are already recorded are
    skipped; ``folders`` ends the run after so many. Returns one row per folder loaded so far.
    """
    store = StarStore(spark, root or fresh_dir(spark, "star-store"))
    if not store.is_loaded("log"):
        paths = event_log.path_list(event_paths(spark, data_dir))
        lines = event_log.select_lines(log_lines(spark, data_dir))
        _write_events(store, stored(event_log.judge_lines(lines, paths), "judged-lines"))
        store.record("log")
    files = song_catalog.select_files(song_files(spark, data_dir))
    below = F.expr(f"substr(path, {len(song_catalog.DEFAULT_SONG_PREFIX) + 1})")
    label = F.concat(F.lit("folder "), F.when(below.contains("/"), F.substring_index(below, "/", 1)).otherwise(""))
    # One short text per folder reaches the driver.
    pending = files.select(label.alias("label")).distinct().join(store.ledger(), "label", "left_anti")
    pending = [row.label for row in pending.select("label").orderBy("label").collect()][:folders]
    judged = _judged_files(files.where(label.isin(pending)))
    events = store.read("staging_events")
    for name in pending:
        parts = _write_songs(store, judged.where(label == name))
        parts["new_songplays"], next_id = _write_plays(store, events, parts["songs"])
        store.record(name, figures=totals(parts) | {"next_songplay_id": next_id})
    loaded = _figures(store, "folder", "songs", "set_aside", "new_artists", "new_songplays")
    return loaded.withColumn("folder", F.expr("substr(folder, 8)"))


def _figures(store: StarStore, label: str, *names: str) -> DataFrame:
    """One row per load that counted ``names``, in the order of the loads."""
    return store.ledger().where(F.col("figures")[names[0]].isNotNull()).orderBy("place").select(
        F.col("label").alias(label), *(F.col("figures")[name].alias(name) for name in names)
    )


def erase_closed_accounts(store: StarStore) -> DataFrame:
    """Delete every row about users who cancelled their account; returns rows before, deleted and left per table.

    An account is closed by an event whose page is 'CancelDone'. Its rows leave
    ``staging_events``, ``songplays`` and ``users``, whenever they arose, and times that no
    remaining event has leave ``time``. The four tables switch to their new rows in one
    step. Running it again deletes nothing. To be rid of the old files too, have the
    storage delete what ``store.unread_folders`` lists.
    """
    before = totals({table: store.read(table) for table in PERSONAL + ("staging_songs", "songs", "artists")})
    events = store.read("staging_events")
    closed = stored(events.where("page = 'CancelDone' and userId is not null").select("userId").distinct(), "closed-accounts")
    if not closed.isEmpty():
        events = store.write("staging_events", events.join(closed, "userId", "left_anti"))
        for table in ("songplays", "users"):
            rows = store.read(table)
            store.write(table, rows.join(closed, rows.user_id == closed.userId, "left_anti"))
        times, left = store.read("time"), events.select("ts").distinct()
        store.write("time", times.join(left, times.start_time.eqNullSafe(left.ts), "left_semi"))
        store.record("erased accounts", replaced=PERSONAL)
    after = totals({table: store.read(table) for table in before})
    rows = [(table, n, n - after[table], after[table]) for table, n in before.items()]
    return store.spark.createDataFrame(rows, "table_name string, rows_before long, rows_deleted long, row_count long")
