"""Stored stars that are updated in parts equal one full build, also after stops."""

import collections

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from playstar.operators import star
from playstar.plans import star_updates
from playstar.plans.named_tables import NamedTables, reset_counted
from playstar.plans.star_store import StarStore
from playstar.schemas import TABLES
from playstar.session import fresh_dir
from playstar.sources.tables import catalog_songs, listen_events
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """A few months of logs and a few folders of songs."""
    folder = str(tmp_path_factory.mktemp("landing"))
    source = sf_dir("sf0.01")
    read = lambda name: spark.read.parquet(f"{source}/{name}.parquet")
    read("log_lines").where("file_path < 'log_data/2020/03'").write.parquet(f"{folder}/log_lines.parquet")
    read("song_files").where("path < 'song_data/5' or path like 'song_data/O%'").write.parquet(f"{folder}/song_files.parquet")
    read("event_paths").write.parquet(f"{folder}/event_paths.parquet")
    return folder


def rows_of(df):
    """All rows, repeats included, but for the surrogate key."""
    return collections.Counter(map(repr, df.drop("songplay_id").collect()))


def assert_equal_tables(store, expected):
    for table in TABLES:
        assert rows_of(store.read(table)) == expected[table], table
    ids = store.read("songplays")
    assert ids.select("songplay_id").distinct().count() == ids.count()


def test_erased_accounts_leave_all_tables_in_one_step(spark):
    data_dir = sf_dir("odd")
    events, songs = listen_events(spark, data_dir), catalog_songs(spark, data_dir)
    store = StarStore(spark, fresh_dir(spark, "erasing"))
    for table, rows in {"staging_events": events, "staging_songs": songs, **star.build_star(events, songs)}.items():
        store.write(table, rows)
    assert store.read("users").count() == 0
    store.record("filled")
    store.publish("erasing")
    before = {table: rows_of(store.read(table)) for table in TABLES}
    ids = {r[0] for r in store.read("songplays").select("songplay_id").collect()}
    # Stopped before the switch, everything is as it was.
    store.write("users", store.read("users").limit(1))
    assert {table: rows_of(StarStore(spark, store.root).read(table)) for table in TABLES} == before

    store = StarStore(spark, store.root)
    result = {r.table_name: r for r in star_updates.erase_closed_accounts(store).collect()}
    closed = {r[0] for r in events.where("page = 'CancelDone' and userId is not null").select("userId").collect()}
    left = events.where(F.col("userId").isNull() | ~F.col("userId").isin(list(closed)))
    expected = {"staging_events": left, "staging_songs": songs, **star.build_star(left, songs)}
    assert closed and result.keys() == TABLES.keys()
    for table, rows in expected.items():
        assert rows_of(store.read(table)) == rows_of(rows) == rows_of(spark.table(f"erasing.{table}")), table
        assert result[table].row_count == rows.count() == result[table].rows_before - result[table].rows_deleted
        assert result[table].rows_before == sum(before[table].values())
    assert {r[0] for r in store.read("songplays").select("songplay_id").collect()} <= ids
    assert not any(r.rows_deleted for r in star_updates.erase_closed_accounts(store).collect())


def test_named_tables_are_dropped_created_and_reset(spark):
    tables = NamedTables(spark, "resetting")
    tables.drop()
    tables.create()
    spark.sql("CREATE TABLE resetting.other AS SELECT 1 AS one")
    tables.append("users", spark.createDataFrame([(1, "a", "b", "F", "free")], TABLES["users"]))
    with pytest.raises(AnalysisException):
        tables.create(["users"])
    assert spark.sql("SELECT count(*) FROM resetting.users").first()[0] == 1
    for held in (1, 0):
        result = {r.table_name: (r.rows_before, r.row_count, r.column_count) for r in reset_counted(tables).collect()}
        assert result == {t: (held if t == "users" else 0, 0, len(TABLES[t].fields)) for t in TABLES}
    assert spark.table("resetting.other").count() == 1
    tables.drop(["users"])
    tables.create(["users"])
    assert tables.read("users").schema == TABLES["users"]
