"""Command-line entry points, for ``spark-submit`` or ``python -m playstar``.

    python -m playstar create-tables --warehouse W
    python -m playstar etl --warehouse W --input ROOT [--events-prefix log_data/] [--songs-prefix song_data/]
                           [--jsonpaths ROOT/jsonpaths.json]
    python -m playstar analysis --warehouse W [--limit 35]

``create-tables`` replaces the seven tables with empty ones; ``etl`` loads the
JSON files under ``ROOT`` and appends to the tables (run ``create-tables``
first for a clean build); ``analysis`` prints the first rows of each report.
"""

from __future__ import annotations

import argparse
import sys

from playstar.operators import reports
from playstar.plans.warehouse import Warehouse, run_etl
from playstar.session import build_session
from playstar.sources import event_log, files, song_catalog
from playstar.sources.tables import EVENT_PATHS


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playstar", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    create = sub.add_parser("create-tables", help="drop and recreate the seven tables")
    create.add_argument("--warehouse", required=True)
    etl = sub.add_parser("etl", help="load JSON files, build the star schema, run the reports")
    etl.add_argument("--warehouse", required=True)
    etl.add_argument("--input", required=True, help="folder holding the event and song files")
    etl.add_argument("--events-prefix", default=event_log.DEFAULT_LOG_PREFIX)
    etl.add_argument("--songs-prefix", default=song_catalog.DEFAULT_SONG_PREFIX)
    etl.add_argument("--jsonpaths", help="JSONPaths file for the event log; default: keys named like the columns")
    analysis = sub.add_parser("analysis", help="print the first rows of every report")
    analysis.add_argument("--warehouse", required=True)
    analysis.add_argument("--limit", type=int, default=reports.REPORT_ROW_LIMIT)
    return parser


def main(argv: list[str] | None = None) -> int:
    """Run one command-line command; returns the exit status."""
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"playstar-{args.command}")
    wh = Warehouse(spark, args.warehouse)
    if args.command == "create-tables":
        wh.reset()
    elif args.command == "etl":
        if args.jsonpaths:
            paths = files.read_json_paths(spark, args.jsonpaths)
        else:
            paths = spark.createDataFrame(
                [(i + 1, f"$['{name}']") for i, name in enumerate(event_log.STAGING_EVENTS.fieldNames())], EVENT_PATHS
            )
        counts = run_etl(
            wh,
            files.read_log_files(spark, args.input, args.events_prefix),
            paths,
            files.read_song_files(spark, args.input, args.songs_prefix),
        )
        counts.show(truncate=False)
    else:
        for name, report in reports.report_suite(wh.star()):
            print(reports.REPORT_TITLES[name])
            report.show(args.limit, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
