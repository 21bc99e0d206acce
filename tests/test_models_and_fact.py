"""The fact against its reference SQL, and the shape of the unsupervised and propensity models."""

import random

import pytest
from pyspark.sql import functions as F
from playstar.operators import star
from playstar.plans import analytics_jobs as A
from playstar.plans import star_jobs as J
from playstar.sources.tables import listen_events
from tests.conftest import sf_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_songplays_match_reference_sql_and_ids_are_distinct(spark, scale):
    data_dir = sf_dir(scale)
    plays = J.build_songplays(spark, data_dir)
    assert_same(plays.drop("songplay_id"), data_dir, star.BUILD_SONGPLAYS_SQL)
    ids = plays.agg(F.count("*"), F.count_distinct("songplay_id"), F.min("songplay_id")).first()
    assert ids[0] == ids[1] and ids[2] >= 0


def test_segments_cover_every_user_once_and_repeat(spark):
    data_dir = sf_dir("sf0.01")
    first = {r[0]: r[1] for r in A.user_segments(spark, data_dir).collect()}
    again = {r[0]: r[1] for r in A.user_segments(spark, data_dir).collect()}
    users = {r[0] for r in listen_events(spark, data_dir).where("userId is not null and ts is not null").select("userId").distinct().collect()}
    assert set(first) == users and first == again
    assert 1 < len(set(first.values())) <= 5


def test_propensity_scores_currently_free_users(spark):
    data_dir = sf_dir("sf0.01")
    scores = {r[0]: r[1] for r in A.upgrade_propensity(spark, data_dir).collect()}
    current = {r[0]: r[1] for r in A.users_current_level(spark, data_dir).collect()}
    assert scores and all(current[u] == "free" for u in scores)
    assert all(0.0 <= s <= 1.0 for s in scores.values())
    assert scores == {r[0]: r[1] for r in A.upgrade_propensity(spark, data_dir).collect()}


EVENTS = "userId int, ts long, level string, page string, sessionId int"
