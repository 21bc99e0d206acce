"""Read raw JSON files from storage into the line and file tables the loads judge.

A key prefix selects files the way object-store keys do: every file whose path
under ``root`` starts with the prefix, at any depth ('log_data/2020/1' selects
months 10 to 12). The prefix becomes a glob on the last path segment, and
``recursiveFileLookup`` descends into whatever the glob matches.

Log files are JSON Lines of any size; they are read in parts, and quarantined records
keep their file and line number. Song files hold one JSON object each, possibly
over many lines, and are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playstar.session import stored


def _prefix_glob(root: str, prefix: str) -> str:
    return f"{root.rstrip('/')}/{prefix}*"


def _read_whole_files(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """(path relative to ``root``, content) of every file under the prefix."""
    root = root.rstrip("/")
    files = (
        spark.read.option("recursiveFileLookup", "true")
        .text(_prefix_glob(root, prefix), wholetext=True)
        .select(F.input_file_name().alias("_uri"), F.col("value").alias("content"))
    )
    return _relative(files, root)


def _relative(files: DataFrame, root: str) -> DataFrame:
    """Replace the full file URI ``_uri`` by the key below ``root``, as ``path``."""
    anchor = root.rstrip("/").split("://", 1)[-1].split(":", 1)[-1].strip("/") + "/"
    at = F.locate(anchor, F.col("_uri"))
    key = F.when(at > 0, F.expr(f"substr(_uri, locate('{anchor}', _uri) + {len(anchor)})")).otherwise(F.col("_uri"))
    return files.select(key.alias("path"), "content")


def _split_lines(files: DataFrame) -> DataFrame:
    """(path, content) rows as numbered lines (``file_path``, ``line_no``, ``line``)."""
    body = F.regexp_replace(F.col("content"), r"\r?\n\z", "")
    lines = files.select(
        F.col("path").alias("file_path"),
        F.posexplode(F.split(body, r"\r?\n")).alias("pos", "line"),
    )
    return lines.select("file_path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def stream_log_files(spark: SparkSession, root: str, prefix: str = "", max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw log lines of JSON Lines files as they arrive under ``root``, as a stream.

    Each new file is read whole and split into numbered lines, so every
    micro-batch holds whole files.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.format("text").load(_prefix_glob(root.rstrip("/"), prefix) if prefix else root)
    return _split_lines(_relative(files.select(F.input_file_name().alias("_uri"), F.col("value").alias("content")), root))


def number_lines(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Lines of the text files under a prefix, read in parts: ``path, line_no, byte_start, line``.

    A line ends at a line feed and nowhere else. Lines are numbered from 1 and ``byte_start``
    counts the bytes before a line, both within its file. Spark cuts large files into
    parts that many tasks read. A task counts lines and bytes within each part; what
    comes before a part follows from the totals of the earlier ones.
    """
    meta = F.col("_metadata")
    parts = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(_prefix_glob(root, prefix)).select(
        meta["file_path"].alias("_uri"), meta["file_block_start"].alias("part"), F.col("value").alias("line")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, lines, size = None, 0, 0
        for batch in batches:
            uri, part = batch.column("_uri"), batch.column("part").to_numpy()
            # A task may read several parts, one after the other.
            files = uri.dictionary_encode().indices.to_numpy()
            edges = np.flatnonzero((np.diff(part) != 0) | (np.diff(files) != 0)) + 1
            ends = np.cumsum(pc.binary_length(batch.column("line").cast(pa.binary())).to_numpy().astype(np.int64) + 1)
            place, start = np.empty(len(part), np.int64), np.empty(len(part), np.int64)
            for low, high in zip([0, *edges], [*edges, len(part)]):
                if low == high:
                    continue
                if now != (here := (uri[low].as_py(), part[low])):
                    now, lines, size = here, 0, 0
                before = ends[low - 1] if low else 0
                place[low:high] = lines + np.arange(high - low)
                start[low:high] = size + np.concatenate([[0], ends[low : high - 1] - before])
                lines, size = lines + high - low, size + ends[high - 1] - before
            columns = [uri, batch.column("part"), pa.array(place), pa.array(start), batch.column("line")]
            yield pa.record_batch(columns, ["_uri", "part", "place", "start", "line"])

    # Stored, so that totals and lines come from the same parts.
    counted = stored(parts.mapInArrow(count, "_uri string, part long, place long, start long, line string"), "file-parts")
    totals = counted.groupBy("_uri", "part").agg(
        F.max(F.col("place") + 1).alias("lines"), F.max(F.col("start") + F.octet_length("line") + 1).alias("bytes")
    )
    before = Window.partitionBy("_uri").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_uri", "part", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("lines", "bytes"))
    )
    numbered = counted.join(offsets, ["_uri", "part"]).select(
        "_uri",
        F.struct((F.col("lines") + F.col("place") + 1).alias("line_no"), (F.col("bytes") + F.col("start")).alias("byte_start"), "line").alias("content"),
    )
    return _relative(numbered, root).select("path", "content.*")


def read_log_files(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Raw log lines (``file_path``, ``line_no``, ``line``) of the JSON Lines files under the prefix.

    Files of any size are read in parts. Lines are numbered from 1; a final line break does
    not add an empty line, and a carriage return before a line break is dropped.
    """
    return number_lines(spark, root, prefix).select(
        F.col("path").alias("file_path"), F.col("line_no").cast("int").alias("line_no"), F.regexp_replace("line", r"\r\z", "").alias("line")
    )


def read_song_files(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Raw song files (``path``, ``body``) under the prefix."""
    return _read_whole_files(spark, root, prefix).select("path", F.col("content").alias("body"))


def read_json_paths(spark: SparkSession, path: str) -> DataFrame:
    """A JSONPaths file ``{"jsonpaths": [...]}`` as the (position, path) table the event load uses."""
    text = spark.read.text(path, wholetext=True)
    return text.select(
        F.posexplode(F.from_json(F.col("value"), "jsonpaths array<string>").getField("jsonpaths")).alias("pos", "path")
    ).select((F.col("pos") + 1).cast("int").alias("position"), "path")
