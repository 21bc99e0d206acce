"""Load raw JSON Lines event logs into ``staging_events``.

The raw log is a table of lines (``file_path``, ``line_no``, ``line``). A load
selects the files whose path starts with a key prefix, skips blank lines, parses
every other line once, and fills the i-th column of ``staging_events`` from the
i-th JSON path of a path list, matching keys case-sensitively.

``judge_lines`` returns every non-blank line with its typed columns and a
``reason`` that is NULL for a good line. The strict load fails on the first bad
line; the quarantining load keeps good lines and sets the bad ones aside. Both
run entirely on the executors: the only value brought to the driver is the
fixed, 18-entry path list, which shapes the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar.functions.conform import fail_if
from playstar.functions.json_values import judge_records
from playstar.schemas import STAGING_EVENTS, column_names

DEFAULT_LOG_PREFIX = "log_data/"

# Columns that identify a raw line.
LINE_KEY = ["file_path", "line_no"]


def path_list(event_paths: DataFrame) -> list[str]:
    """The JSON paths in column order, checked against the staging schema.

    The list has one entry per ``staging_events`` column; a list of another
    length is an error raised before any job over the log starts.
    """
    rows = event_paths.orderBy("position").collect()
    n = len(STAGING_EVENTS.fields)
    positions = [r["position"] for r in rows]
    if positions != list(range(1, n + 1)):
        raise ValueError(f"path list must give positions 1..{n} once each, got {positions}")
    return [r["path"] for r in rows]


def in_prefix(path: Column, prefix: str) -> Column:
    """True for paths that start with ``prefix``, compared exactly; pushed to Parquet."""
    return path.startswith(prefix) if prefix else F.lit(True)


def select_lines(log_lines: DataFrame, prefix: str = DEFAULT_LOG_PREFIX) -> DataFrame:
    """Raw lines of the files whose path starts with ``prefix``."""
    return log_lines.where(in_prefix(F.col("file_path"), prefix))


def judge_lines(lines: DataFrame, paths: list[str], keep: list[str] | None = None) -> DataFrame:
    """Every non-blank line with its typed ``staging_events`` columns and ``reason``.

    ``reason`` is NULL for a good line and otherwise names the first rule it
    breaks. Typed columns of bad lines are NULL. ``keep`` names extra input
    columns to carry along.
    """
    return judge_records(lines, "line", LINE_KEY + (keep or []), paths, STAGING_EVENTS)


def load_strict(log_lines: DataFrame, paths: list[str], prefix: str = DEFAULT_LOG_PREFIX) -> DataFrame:
    """Typed staging rows of every line under ``prefix``; any bad line fails the job."""
    judged = judge_lines(select_lines(log_lines, prefix), paths)
    message = F.concat(
        F.lit("bad event record at "), F.col("file_path"), F.lit(":"), F.col("line_no").cast("string"),
        F.lit(": "), F.col("reason"),
    )
    checked = fail_if(judged, F.col("reason").isNotNull(), message)
    return checked.select(*column_names(STAGING_EVENTS))


def good_rows(judged: DataFrame) -> DataFrame:
    """Typed staging rows of the records judged good."""
    return judged.where(F.col("reason").isNull()).select(*column_names(STAGING_EVENTS))


def bad_rows(judged: DataFrame) -> DataFrame:
    """Records judged bad, with their text and reason."""
    return judged.where(F.col("reason").isNotNull()).select(*LINE_KEY, "line", "reason")
