"""Analytics jobs over the landed event log and song catalog.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; plays are the
star schema's song plays (exact title and artist match) unless a job says
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.operators import activity, approximate, catalog, graph, key_audit, listening, ml, popularity, quality, sequences, star
from playstar.session import stored
from playstar.sources import event_log
from playstar.sources.tables import catalog_songs, event_paths, listen_events, log_lines, play_history


def _songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.matched_plays(listen_events(spark, data_dir), catalog_songs(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: its user, first and last event time, events, plays and distinct songs."""
    return activity.session_summary(listen_events(spark, data_dir))


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, visits split at more than 30 minutes without events, with their events and plays."""
    return activity.user_visits(listen_events(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day: distinct active users and their song-play events."""
    return activity.daily_active_users(listen_events(spark, data_dir))


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month: distinct active users."""
    return activity.monthly_active_users(listen_events(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention: users of each first-activity week still active in each later week."""
    return activity.retention_cohorts(listen_events(spark, data_dir))


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: longest run of consecutive days with a song play, its start, and active days."""
    return activity.listening_streaks(listen_events(spark, data_dir))


def churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who cancelled: when, how many songs they played before, and all their events."""
    return activity.churned_users(listen_events(spark, data_dir))


def users_current_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: the subscription level of their latest event that carries one."""
    return activity.users_current_level(listen_events(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: unbroken spells at one level, with start, the next spell's start and events."""
    return activity.user_level_history(listen_events(spark, data_dir))


def free_to_paid_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who started free and later paid, with both times and the days it took."""
    return activity.free_to_paid_conversion(listen_events(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users at each step of the upgrade path: active, opened, confirmed, played as paid."""
    return activity.upgrade_funnel(listen_events(spark, data_dir))


def ads_per_free_user_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: ads served to the free tier, free listeners, and ads per free listener."""
    return activity.ads_per_free_user_month(listen_events(spark, data_dir))


def top_songs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day: the five most played (song, artist) spellings."""
    return popularity.top_songs_per_day(listen_events(spark, data_dir))


def top_artists_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month: the ten artist ids with most song plays."""
    return popularity.top_artists_per_month(_songplays(spark, data_dir))


def song_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog song and week: plays, with the previous week's plays."""
    return popularity.song_weekly_trend(_songplays(spark, data_dir))


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often one song follows another as the next play of a session."""
    return popularity.next_song_transitions(listen_events(spark, data_dir))


def listeners_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (song, artist) spelling: distinct listeners and play events."""
    return popularity.listeners_per_song(listen_events(spark, data_dir))


def user_agent_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client platform derived from the user agent: events and distinct users."""
    return popularity.user_agent_platforms(listen_events(spark, data_dir))


def plays_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user home location: song-play events and distinct listeners."""
    return popularity.plays_by_location(listen_events(spark, data_dir))


def plays_by_level_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song plays per calendar month, split by the listener's level at play time."""
    return popularity.plays_by_level_month(_songplays(spark, data_dir))


def catalog_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year: distinct songs, distinct artists and mean duration."""
    return catalog.catalog_year_profile(catalog_songs(spark, data_dir))


def artist_geo_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct artists and songs per ten-degree latitude/longitude cell."""
    return catalog.artist_geo_grid(catalog_songs(spark, data_dir))


def song_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song ids whose catalog rows disagree, with rows and distinct variants."""
    return catalog.song_id_conflicts(catalog_songs(spark, data_dir))


def artist_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist ids with several attribute variants, and names shared by several ids."""
    return catalog.artist_conflicts(catalog_songs(spark, data_dir))


def artist_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per artist id with its most common name, location and coordinates."""
    return catalog.artist_conformed(catalog_songs(spark, data_dir))


def song_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per song id with its most common attributes, records and variants."""
    return catalog.song_conformed(catalog_songs(spark, data_dir))


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log with exact repeated rows removed."""
    return quality.dedupe_events(listen_events(spark, data_dir))


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event-log column: rows, NULLs, empty strings and distinct values."""
    return quality.column_quality_profile(listen_events(spark, data_dir))


def redelivered_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines delivered more than once, with copies and first and last file."""
    return quality.redelivered_log_lines(log_lines(spark, data_dir))


def late_log_lines(spark: SparkSession, data_dir: str, prefix: str = event_log.DEFAULT_LOG_PREFIX) -> DataFrame:
    """Good log lines delivered in a file dated after their event's day, with days late."""
    paths = event_log.path_list(event_paths(spark, data_dir))
    judged = event_log.judge_lines(event_log.select_lines(log_lines(spark, data_dir), prefix), paths)
    return quality.late_log_lines(judged)


def unmatched_song_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played spellings with no exact catalog match, flagged when a tolerant match exists."""
    return quality.unmatched_song_events(listen_events(spark, data_dir), catalog_songs(spark, data_dir))


def normalized_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song plays matched ignoring case, outer blanks and Unicode composition."""
    return quality.normalized_songplays(listen_events(spark, data_dir), catalog_songs(spark, data_dir))


def song_length_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog song: exact-match plays and those whose length differs by over a second."""
    return quality.song_length_mismatch(listen_events(spark, data_dir), catalog_songs(spark, data_dir))


def approx_daily_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day: estimated distinct listeners (sketch)."""
    return approximate.approx_daily_listeners(listen_events(spark, data_dir))


def approx_song_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (song, artist) spelling: estimated distinct listeners (sketch)."""
    return approximate.approx_song_listeners(listen_events(spark, data_dir))


def approx_distinct_songs_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: estimated distinct (song, artist) pairs played (sketch)."""
    return approximate.approx_distinct_songs_per_user(listen_events(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of played length (rank-error bounded)."""
    return approximate.approx_length_quantiles(listen_events(spark, data_dir))


def approx_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(song, artist) pairs above a share of all play events, with their counts."""
    return approximate.approx_top_songs(listen_events(spark, data_dir))


def listener_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users grouped into connected components of the user-artist graph."""
    return graph.listener_components(listen_events(spark, data_dir))


def artist_colisten_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of artists linked by shared listeners."""
    return graph.artist_colisten_rank(listen_events(spark, data_dir))


def listener_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities of users by modularity label propagation on the user-artist graph."""
    return graph.listener_communities(listen_events(spark, data_dir))


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of users with high overlap of the songs they played."""
    return graph.similar_listeners(listen_events(spark, data_dir))


def _report_area(of: str, area: float | None) -> None:
    print(f"{of}: " + ("only one outcome, no ROC area" if area is None else f"ROC area {area:.3f}"))


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn scores of the held-out fifth of users; prints their ROC area."""
    scores, area = ml.churn_model(listen_events(spark, data_dir))
    _report_area("Churn among held-out users", area)
    return scores


def upgrade_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores currently free users by their likelihood to upgrade soon; prints the ROC area for a past period."""
    scores, area = ml.upgrade_propensity(listen_events(spark, data_dir))
    _report_area("Upgrades in the last full period", area)
    return scores


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters users into listening segments from activity features."""
    return ml.user_segments(listen_events(spark, data_dir))


def song_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unplayed catalog songs per user from what their segment plays."""
    return ml.song_recommendations(listen_events(spark, data_dir), catalog_songs(spark, data_dir))


def unplayed_catalog_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog songs that no logged-in event played by exact match."""
    return popularity.unplayed_catalog_songs(listen_events(spark, data_dir), catalog_songs(spark, data_dir))


def artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist id: distinct listeners and their share of all listeners."""
    return popularity.artist_reach(_songplays(spark, data_dir))


def level_changes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: level changes from one spell to the next."""
    return activity.level_changes_per_month(listen_events(spark, data_dir))


def peak_concurrent_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day the most songs streaming at one moment, when that was first so, and the day's streams."""
    return listening.peak_concurrent_streams(listen_events(spark, data_dir))


def artist_payouts(spark: SparkSession, data_dir: str, fee: float = 1.0) -> DataFrame:
    """Per artist and month, their part of the fees of the paying users who played them."""
    return listening.artist_payouts(star.build_songplays(listen_events(spark, data_dir), catalog_songs(spark, data_dir)), fee)


def session_funnel_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that reach each upgrade step, per client platform."""
    return listening.session_funnel_by_platform(listen_events(spark, data_dir))


def plays_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and estimated listeners for every mix of year, month, weekday, hour and level, with subtotals."""
    plays = star.build_songplays(listen_events(spark, data_dir), catalog_songs(spark, data_dir))
    return listening.plays_cube(stored(listening.listener_summaries(plays), "listener-summaries"))


def songs_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every set of songs that many of the same accounts played."""
    return listening.songs_played_together(play_history(spark, data_dir))


def audit_star_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys and dangling references of a star built from the landed tables, with the sizes of its joins."""
    songs = catalog_songs(spark, data_dir)
    tables = star.build_star(listen_events(spark, data_dir), songs)
    keys = tables["songplays"].select("songplay_id", *key_audit.REFERENCES)
    return key_audit.audit_star_keys({**tables, "staging_songs": songs, "songplays": stored(keys, "songplay-keys")})


def _judged_lines(spark: SparkSession, data_dir: str, prefix: str = "") -> DataFrame:
    paths = event_log.path_list(event_paths(spark, data_dir))
    return event_log.judge_lines(event_log.select_lines(log_lines(spark, data_dir), prefix), paths)


def late_line_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collector, the share of its lines that arrive within so many days."""
    return quality.late_line_delay_profile(_judged_lines(spark, data_dir))


def plays_with_user_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each newly logged play with its user's name, gender and level as known at that time."""
    plays = _judged_lines(spark, data_dir).where("reason is null and page = 'PlaySong' and userId is not null and ts is not null")
    found = sequences.latest_before(
        plays.select("file_path", "line_no", F.col("userId").alias("user_id"), F.col("ts").alias("start_time")),
        activity.user_versions(listen_events(spark, data_dir)),
        "user_id",
        "start_time",
    )
    return found.select("file_path", "line_no", "user_id", "start_time", "version.*")
