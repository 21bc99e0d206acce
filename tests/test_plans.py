"""Physical plans have the shape the jobs are designed for."""

import pytest

from playstar.plans import analytics_jobs as A
from playstar.operators import star
from playstar.plans import star_jobs as J
from playstar.sources.tables import catalog_songs, listen_events
from tests.conftest import sf_dir


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def songplays(spark, data_dir):
    return star.build_songplays(listen_events(spark, data_dir), catalog_songs(spark, data_dir))


def users(spark, data_dir):
    return star.build_users(listen_events(spark, data_dir))


def times(spark, data_dir):
    return star.build_time(listen_events(spark, data_dir))


JOBS = [
    songplays, users, times, J.plays_by_user, J.plays_by_year, J.popular_artists,
    J.popular_songs, J.user_type_counts, A.user_visits, A.user_level_history, A.next_song_transitions,
    A.session_summary, A.top_songs_per_day, A.column_quality_profile, A.approx_song_listeners,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_product_or_row_at_a_time_python(spark, job):
    plan = plan_of(job(spark, sf_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_are_pruned_and_filtered(spark):
    plan = plan_of(songplays(spark, sf_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(userId)" in plan
    assert "ReadSchema: struct<artist:string,level:string,location:string,sessionId:int,song:string,ts:bigint" in plan
    assert "auth" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_reports_reduce_plays_before_joining(spark):
    plan = plan_of(J.plays_by_user(spark, sf_dir("sf0.001")))
    # Both sides of the join are aggregates keyed by user id, not one row per play.
    assert plan.count("HashAggregate") >= 4


def test_heavy_keys_are_windowed_by_range_slices(spark):
    plan = plan_of(A.user_visits(spark, sf_dir("sf0.001")))
    assert "Window" in plan and "_bucket" in plan and "rangepartitioning" in plan
