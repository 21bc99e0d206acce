"""Raw JSON files on storage load like the raw-text tables."""

import os

from playstar.plans.warehouse import Warehouse, run_etl
from playstar.session import fresh_dir
from playstar.sources import event_log, files
from tests import fixtures as fx


def write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_files_under_a_prefix_load_like_tables(spark, tmp_path):
    root = str(tmp_path / "landing")
    write(root, "log_data/2024/01/2024-01-01-c000.json", "\n".join(fx.EVENTS[:6]) + "\n")
    write(root, "log_data/2024/01/2024-01-02-c000.json", "\r\n".join(fx.EVENTS[6:]) + "\r\n\r\n")
    write(root, "log_data/2023/12/2023-12-31-c000.json", fx.EVENTS[0])
    for i, body in enumerate(fx.SONGS):
        write(root, f"song_data/A/{'AB'[i % 2]}/X/TR{i}.json", body)
    write(root, "jsonpaths.json", '{"jsonpaths": [' + ", ".join(f'"{p}"' for p in fx.PATHS) + "]}")

    lines = files.read_log_files(spark, root, "log_data/2024")
    got = {(r[0], r[1]): r[2] for r in lines.collect()}
    assert got[("log_data/2024/01/2024-01-01-c000.json", 1)] == fx.EVENTS[0]
    assert got[("log_data/2024/01/2024-01-02-c000.json", 4)] == fx.EVENTS[9]
    assert got[("log_data/2024/01/2024-01-02-c000.json", 5)] == ""
    assert len(got) == 11
    songs = files.read_song_files(spark, root, "song_data/A/A")
    assert sorted(r[0] for r in songs.collect()) == [f"song_data/A/A/X/TR{i}.json" for i in (0, 2, 4)]
    paths = event_log.path_list(files.read_json_paths(spark, os.path.join(root, "jsonpaths.json")))
    assert paths == fx.PATHS

    wh = Warehouse(spark, fresh_dir(spark, "from-files"))
    wh.create_tables()
    counts = dict(
        tuple(r)
        for r in run_etl(
            wh, files.read_log_files(spark, root, "log_data/2024"),
            files.read_json_paths(spark, os.path.join(root, "jsonpaths.json")),
            files.read_song_files(spark, root, "song_data/"), report=False,
        ).collect()
    )
    assert counts["staging_events"] == 10 and counts["songplays"] == 7 and counts["time"] == 8


def test_command_line_runs_the_whole_job(spark, tmp_path, capsys):
    from playstar import cli

    root = str(tmp_path / "in")
    write(root, "log_data/2024/01/2024-01-01-c000.json", "\n".join(fx.EVENTS) + "\n")
    for i, body in enumerate(fx.SONGS):
        write(root, f"song_data/A/B/C/TR{i}.json", body)
    write(root, "jsonpaths.json", '{"jsonpaths": [' + ", ".join(f'"{p}"' for p in fx.PATHS) + "]}")
    warehouse = str(tmp_path / "wh")
    assert cli.main(["create-tables", "--warehouse", warehouse]) == 0
    args = ["etl", "--warehouse", warehouse, "--input", root, "--jsonpaths", os.path.join(root, "jsonpaths.json")]
    assert cli.main(args) == 0
    assert cli.main(["analysis", "--warehouse", warehouse, "--limit", "2"]) == 0
    out = capsys.readouterr().out
    assert "Most played Songs" in out and "Low Tide" in out
    assert Warehouse(spark, warehouse).read("songplays").count() == 7


def test_log_files_stream_in_as_they_arrive(spark, tmp_path):
    from playstar.streaming import event_streams as S

    root = str(tmp_path / "incoming")
    write(root, "log_data/2024/01/2024-01-01-c000.json", "\n".join(fx.EVENTS[:5] + ['{"userId":"n/a"}']) + "\n")
    folders = S.StreamFolders(fresh_dir(spark, "file-stream"))
    S.start_log_ingest(files.stream_log_files(spark, root), folders, fx.PATHS)
    write(root, "log_data/2024/01/2024-01-02-c000.json", "\n".join(fx.EVENTS[5:]) + "\n\n")
    S.start_log_ingest(files.stream_log_files(spark, root), folders, fx.PATHS)
    counts = {r[0]: (r[1], r[2]) for r in S.log_ingest_result(spark, folders).collect()}
    assert counts == {
        "log_data/2024/01/2024-01-01-c000.json": (5, 1),
        "log_data/2024/01/2024-01-02-c000.json": (5, 0),
    }
