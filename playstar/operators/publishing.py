"""Song plays in a form that outsiders may see: no names or ids, and no place that few listeners share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar.functions.calendar import event_day
from playstar.session import stored

_ROUNDS = 4


def listener_number(user_id: Column, secret: Column) -> Column:
    """A long that stands for a user. Equal ids give equal numbers, different ids different ones.

    The number is the id enciphered by a Feistel network over 64 bits whose round
    function is SHA-256 with the secret. A cipher can be reversed, so no two users
    share a number, but only with the secret. ``user_id`` is a 32-bit integer.
    """
    left, right = F.lit(0).cast("long"), user_id.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
    for i in range(_ROUNDS):
        digest = F.sha2(F.concat_ws(":", secret, F.lit(i), right), 256)
        left, right = right, left.bitwiseXOR(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"))
    return F.shiftleft(left, 32).bitwiseOR(right)


def shared_places(plays: DataFrame, least: int) -> tuple[DataFrame, bool]:
    """What each ``location`` of ``plays`` (``user_id, location``) may be called, so that ``least`` users share the name.

    A location that enough users play from keeps its name. The others take that of
    their region, the text after the last ``', '``, if enough users play from such
    locations there. Returns ``location, place`` for these two kinds, and whether the
    plays left over come from enough users to be shown without a place.

    Only distinct pairs of user and location are counted, so busy users and places cost no more than others.
    """
    pairs = stored(plays.select("user_id", "location").distinct(), "listener-places")
    enough = F.count_distinct("user_id") >= least
    towns = pairs.where("location is not null").groupBy("location").agg(enough.alias("enough")).where("enough")
    region = F.when(F.contains("location", F.lit(", ")), F.substring_index("location", ", ", -1))
    rest = pairs.join(towns, "location", "left_anti").withColumn("place", region)
    regions = rest.where("place is not null").groupBy("place").agg(enough.alias("enough")).where("enough")
    left_over = rest.join(regions, "place", "left_anti").agg(F.count_distinct("user_id")).first()[0]
    named = rest.join(regions, "place", "left_semi").select("location", "place").distinct()
    return towns.select("location", F.col("location").alias("place")).unionByName(named), left_over >= least


def plays_for_research(plays: DataFrame, secret: str, least: int = 5) -> DataFrame:
    """Plays (``user_id, start_time, location, song_id, artist_id``) without what could identify a listener.

    Each place, NULL included, stands for at least ``least`` listeners. Plays for
    which no such place exists are left out, as are plays without a time. The
    secret comes from a subquery, so that query plans and event logs don't show it.
    """
    plays = plays.where("start_time is not null")
    places, show_rest = shared_places(plays, least)
    named = plays.join(places, "location", "left" if show_rest else "inner")
    key = plays.sparkSession.createDataFrame([(secret,)], "secret string")
    return named.select(
        listener_number(F.col("user_id"), key.select("secret").scalar()).alias("listener"),
        event_day("start_time").alias("play_day"),
        "place",
        "song_id",
        "artist_id",
    )
