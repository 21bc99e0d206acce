"""Web pages as WARC archives with a globally ordered index of captures.

Pages are written as WARC records by Spark's text writer. A page whose payload
another page has too becomes a revisit record that refers to it. Reading an archive
back gives a run: its captures, sorted by URL key and time. Runs are cut at common
boundaries, and each range of keys is merged from its slices by a loser tree, so
the ranges in order are the index of all archives.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.session import fresh_dir

CAPTURE = (
    "url_key string, captured_at string, page_id long, archive string, offset long, record_type string, "
    "payload_bytes long, payload_digest string, refers_to long"
)
_NAMES = [field.split(" ")[0] for field in CAPTURE.split(", ")]
_ARROW = pa.schema([(f.split()[0], pa.int64() if f.endswith("long") else pa.string()) for f in CAPTURE.split(", ")])
_LINE = "\r\n"
#: Captures that one task merges at a time, as a rule; about 100 MB.
RANGE_CAPTURES = 200_000


def write_archives(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write a WARC record for each row of ``pages`` (``page_id, url, html``) to new archives in the folder ``path``.

    The payload is the HTML in UTF-8, empty for NULL. Of pages with equal payloads
    of at least ``least_bytes`` bytes, that with the largest id is stored as
    response; the others are revisits without payload that name its id, digest and
    length. Rows that repeat the largest id are all responses. Rows without an id
    are responses unless a page with an id has their payload. ``captured_at`` is the
    time of the crawl.

    Equal payloads are matched by digest with partial aggregation, so a payload
    that a third of the pages share is no burden. Without pages no record is written.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    body = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), html.alias("payload"),
        F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).cast("long").alias("size"),
    )
    owners = body.select("page_id", "digest", "size").where(F.col("size") >= least_bytes)
    owners = owners.groupBy("digest").agg(F.max("page_id").alias("owner"), F.count(F.lit(1)).alias("n"))
    revisit = F.col("owner").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("owner"))
    payload = F.when(revisit, "").otherwise(F.col("payload"))
    # Blanks in URLs are escaped, so that no line break in them ends a header.
    header = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("owner").cast("string"), F.lit(">"))),
        F.when(revisit, F.concat(F.lit("X-Payload-Length: "), F.col("size").cast("string"))),
        F.concat(F.lit("Content-Length: "), F.octet_length(payload).cast("string")),
    ]
    record = F.concat(F.concat_ws(_LINE, *header), F.lit(_LINE * 2), payload, F.lit(_LINE))
    # A merge join moves each payload once, and adaptive execution gives its partitions, hence the archives, a like size.
    (
        body.join(owners.where("n > 1").select("digest", "owner").hint("merge"), "digest", "left")
        .select(record.alias("value"))
        .write.text(path, compression="gzip", lineSep=_LINE)
    )


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the last to the first, then path and query, in lower case."""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url.lower()
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def read_records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and payload of each record. Records are found by their stated length alone."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        headers = dict(line.split(": ", 1) for line in archive[at:end].decode().split(_LINE)[1:])
        begin = end + 4
        stop = begin + int(headers["Content-Length"])
        yield at, headers, archive[begin:stop]
        at = stop + 4  # two line breaks end a record


def _captures(name: str, archive: bytes) -> Iterator[tuple]:
    number = lambda urn: int(urn[10:-1]) if urn and urn != "<urn:page:>" else None
    for offset, headers, payload in read_records(archive):
        kind = headers["WARC-Type"]
        stated = bytes.fromhex(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
        if kind == "response" and hashlib.sha1(payload).digest() != stated:
            raise ValueError(f"damaged record in {name} at {offset}")
        yield (
            url_key(headers["WARC-Target-URI"]), headers["WARC-Date"],
            number(headers["WARC-Record-ID"]), name, offset, kind, int(headers.get("X-Payload-Length", len(payload))),
            base64.b32encode(stated).decode(), number(headers.get("WARC-Refers-To", "")),
        )


def _order(capture: tuple) -> tuple:
    """URL key, time, then place; no two captures are equal in it."""
    return capture[0], capture[1], capture[3], capture[4]


def merge_runs(runs: Iterable[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each step replays one path of matches from a leaf to the root."""
    heads = [iter(run) for run in runs]
    k = len(heads)
    now = [next(h, None) for h in heads]
    beats = lambda a, b: now[b] is None or now[a] is not None and _order(now[a]) <= _order(now[b])
    # Leaves are k..2k-1; an inner node keeps the loser of its match, node 0 the winner of all.
    tree, winner = [0] * max(k, 1), list(range(-k, k))
    for node in range(k - 1, 0, -1):
        a, b = winner[2 * node], winner[2 * node + 1]
        winner[node], tree[node] = (a, b) if beats(a, b) else (b, a)
    champion = winner[1] if k > 1 else 0
    while k and now[champion] is not None:
        yield now[champion]
        now[champion] = next(heads[champion], None)
        node = (champion + k) // 2
        while node:
            if beats(tree[node], champion):
                tree[node], champion = champion, tree[node]
            node //= 2


def capture_index(archives: DataFrame, ranges: int | None = None) -> DataFrame:
    """All captures of WARC files in order of URL key and time, with the columns of ``CAPTURE``.

    ``archives`` has ``path`` and ``content`` (gzip), as the ``binaryFile`` source
    reads them. Partitions are ranges of keys, in order, and sorted within. Boundaries
    come from a sample and also use time and place, so many captures of one URL spread
    over several ranges. There are as many ranges as keep each near ``RANGE_CAPTURES``
    captures, so a task's memory doesn't grow with the archives. A damaged payload is an error.
    Archives without records give no rows.
    """
    spark = archives.sparkSession

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                run = sorted(_captures(name.as_py(), gzip.decompress(content.as_py())), key=_order)
                yield pa.RecordBatch.from_pylist([dict(zip(_NAMES, c)) for c in run], _ARROW)

    path = fresh_dir(spark, "capture-runs")
    archives.select("path", "content").mapInArrow(index, CAPTURE).write.parquet(path)
    captures = spark.read.schema(CAPTURE).parquet(path)
    ranges = ranges or max(int(spark.conf.get("spark.sql.shuffle.partitions")), captures.count() // RANGE_CAPTURES)
    place = ["url_key", "captured_at", "archive", "offset"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for capture in zip(*(column.to_pylist() for column in batch.columns)):
                runs.setdefault(capture[3], []).append(capture)
        rows = []
        # A run's slice may arrive in pieces; sorting what is sorted in pieces takes linear time.
        for capture in merge_runs([sorted(run, key=_order) for run in runs.values()]):
            rows.append(dict(zip(_NAMES, capture)))
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_pylist(rows, _ARROW)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, _ARROW)

    return captures.repartitionByRange(ranges, *place).mapInArrow(merge, CAPTURE)
