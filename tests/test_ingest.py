"""Load rules for raw JSON: scope by prefix, path mapping, type and width checks, failure and quarantine."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playstar.operators import star
from playstar.plans.warehouse import Warehouse
from playstar.sources import event_log, prefix_scan
from playstar.sources.incremental import IncrementalLogLoader
from playstar.session import fresh_dir
from tests import fixtures as fx


def good_event(**extra):
    # A made-up event line; tests override fields to make it bad in one way.
    fields = {"userId": "7", "firstName": "Ida", "level": "free", "ts": 1600000000000, "sessionId": 3, "page": "Home"}
    fields.update(extra)
    return fx.event_line(**fields)


def judge(spark, lines):
    return event_log.judge_lines(fx.log_lines_df(spark, lines), fx.PATHS)


def test_numbers_accept_quoted_and_whole_decimal_values(spark):
    row = event_log.good_rows(judge(spark, [good_event(userId="15", iteminSession=15.0, registration="1.6E12", length="")])).first()
    assert row["userId"] == 15 and row["iteminSession"] is None and row["registration"] == 1600000000000
    assert row["length"] is None
    # The path list maps position 5 from the differently cased key.
    row = event_log.good_rows(judge(spark, [good_event(itemInSession=4)])).first()
    assert row["iteminSession"] == 4


@pytest.mark.parametrize(
    "line,reason",
    [
        (good_event(userId="abc"), "userId"),
        (good_event(userId=3000000000), "userId"),
        (good_event(userId=1.5), "userId"),
        (good_event(gender="é" * 33), "gender exceeds 64 bytes"),
        (good_event(userAgent="x" * 513), "userAgent exceeds 512 bytes"),
        (good_event(length="fast"), "length"),
        ('{"userId":"7","ts":1600000000000', "not exactly one JSON object"),
        ('{"userId":"7"}{"userId":"8"}', "not exactly one JSON object"),
        ('{"userId":"7"},{"userId":"8"}', "not exactly one JSON object"),
        ('["not", "an", "object"]', "not exactly one JSON object"),
    ],
)
def test_bad_lines_are_judged_bad(spark, line, reason):
    bad = event_log.bad_rows(judge(spark, [good_event(), line])).collect()
    assert len(bad) == 1 and reason in bad[0]["reason"] and bad[0]["line"] == line


def test_blank_lines_are_neither_good_nor_bad(spark):
    judged = judge(spark, ["", "   ", "\t", good_event(), "\t " + good_event() + " \r"])
    assert judged.count() == 2 and judged.where("reason is null").count() == 2


def test_unknown_keys_ignored_and_key_case_matters(spark):
    row = event_log.good_rows(judge(spark, [good_event(extra_key=1, UserID=9)])).first()
    assert row["userId"] == 7
    row = event_log.good_rows(judge(spark, ['{"UserID":"9","ts":5}'])).first()
    assert row["userId"] is None and row["ts"] == 5


def test_nested_and_bracket_paths_resolve(spark):
    paths = list(fx.PATHS)
    paths[0] = "$.meta.names[1]"
    lines = fx.log_lines_df(spark, ['{"meta":{"names":["a","b"]},"userId":1}', '{"userId":2}'])
    got = {r["userId"]: r["artist"] for r in event_log.good_rows(event_log.judge_lines(lines, paths)).collect()}
    assert got == {1: "b", 2: None}


def test_path_list_must_match_columns(spark):
    with pytest.raises(ValueError):
        event_log.path_list(fx.event_paths_df(spark, fx.PATHS[:17]))
    with pytest.raises(ValueError):
        event_log.judge_lines(fx.log_lines_df(spark, [good_event()]), fx.PATHS + ["$['x']"])


def test_strict_load_fails_on_any_bad_line(spark):
    lines = fx.log_lines_df(spark, [good_event(), good_event(userId="n/a")])
    with pytest.raises(PySparkException, match="userId"):
        event_log.load_strict(lines, fx.PATHS, prefix="log_data/").collect()
    good = fx.log_lines_df(spark, [good_event(), good_event()])
    assert event_log.load_strict(good, fx.PATHS, prefix="log_data/").count() == 2


def test_scan_log_prefix_counts_lines(spark):
    lines = fx.log_files_df(
        spark,
        {
            "log_data/2020/10/2020-10-01-c000.json": [good_event(), " "],
            "log_data/2020/11/2020-11-01-c000.json": [good_event()],
            "log_data/2020/02/2020-02-01-c000.json": [good_event()],
            "log_data/2021/10/2021-10-01-c000.json": [good_event()],
        },
    )
    got = {r[0]: (r[1], r[2]) for r in prefix_scan.scan_log_prefix(lines, "log_data/2020/1").collect()}
    assert got == {"log_data/2020/10/2020-10-01-c000.json": (2, 1), "log_data/2020/11/2020-11-01-c000.json": (1, 0)}
    assert prefix_scan.scan_log_prefix(lines, "").count() == 4


def test_incremental_load_resumes_without_repeats(spark):
    files = {
        f"log_data/2020/01/2020-01-{d:02d}-c00{c}.json": [good_event(ts=1577836800000 + d), good_event(userId="bad"), ""]
        for d in range(1, 9)
        for c in range(2)
    }
    # A byte-identical line in two files loads twice.
    files["log_data/2020/01/2020-01-09-c000.json"] = [good_event(ts=1)]
    files["log_data/2020/01/2020-01-10-c000.json"] = [good_event(ts=1)]
    lines = fx.log_files_df(spark, files)
    root = fresh_dir(spark, "incremental")
    loader = IncrementalLogLoader(spark, root, fx.PATHS, files_per_batch=5)
    first = loader.run(lines, max_batches=1).count()
    assert 0 < first < len(files)
    # A stopped attempt left rows of files that it never recorded; they don't count.
    leftover = event_log.judge_lines(lines.join(loader.pending_files(lines), "file_path"), fx.PATHS)
    leftover.write.parquet(f"{loader.lines_path}/batch=stopped")
    ledger = {r[0]: (r[1], r[2]) for r in loader.run(lines).collect()}
    ledger_again = {r[0]: (r[1], r[2]) for r in loader.run(lines).collect()}
    assert ledger == ledger_again and len(ledger) == len(files)
    assert all(v == (1, 1) for k, v in ledger.items() if not k.endswith(("09-c000.json", "10-c000.json")))
    assert loader.staging_events().count() == 18
    assert loader.quarantine().count() == 16
    # A file that arrives alone for an already loaded day is added to the day's rows.
    late = fx.log_files_df(spark, {"log_data/2020/01/2020-01-03-c009.json": [good_event(ts=7)]})
    ledger = {r[0]: (r[1], r[2]) for r in loader.run(late).collect()}
    assert ledger["log_data/2020/01/2020-01-03-c009.json"] == (1, 0)
    assert loader.staging_events().count() == 19
    assert loader.quarantine().count() == 16


def test_strict_checks_survive_column_pruning(spark):
    # A count needs no columns, yet the bad line must still fail the job.
    lines = fx.log_lines_df(spark, [good_event(), good_event(userId=1.5)])
    with pytest.raises(PySparkException, match="userId"):
        event_log.load_strict(lines, fx.PATHS, prefix="log_data/").count()


def test_creating_a_table_that_exists_fails_and_keeps_its_rows(spark):
    wh = Warehouse(spark, fresh_dir(spark, "existing"))
    wh.create_tables(["songs"])
    wh.append("songs", spark.createDataFrame([("S1", "A1", "Title", 2000, 1.0)], wh.schema("songs")))
    with pytest.raises(PySparkException):
        wh.create_tables()
    assert wh.read("songs").count() == 1
