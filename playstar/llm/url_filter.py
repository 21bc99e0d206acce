"""Block and allow lists for URLs, held in cascades of Bloom filters.

A Bloom filter is small, but lets some keys pass that aren't listed. Which ones is
known here, since the corpus holds every key that will ever be asked for. So a
second filter encodes the keys that pass the first by mistake, a third the listed
keys that pass the second by mistake, and so on until no mistake is left. A key is
listed if the number of filters it passes in a row is odd. For the corpus that is
exact, and the lookup is a few bit tests in place of a join with the list.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.llm.words import mix
from playstar.session import stored

#: Bits per key and bit tests per lookup of each filter: one stray key in ten passes.
BITS_PER_KEY, TESTS = 5, 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _places(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    """Bits of each key (a column each) in a filter of ``n_bits``; every level hashes anew."""
    tests = np.arange(1, TESTS + 1, dtype=np.uint64)[:, None] + np.uint64(level * TESTS)
    return mix(keys.view(np.uint64)[None, :] + tests * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(n_bits)


@dataclass
class FilterCascade:
    """Filters from the first to the last, as arrays of bits packed in bytes."""

    levels: list[np.ndarray] = field(default_factory=list)

    def passes(self, keys: np.ndarray, level: int) -> np.ndarray:
        bits = self.levels[level]
        at = _places(keys, level, len(bits) * 8)
        return ((bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)

    def __contains__(self, key: int) -> bool:
        return bool(self.contains(np.array([key], np.int64))[0])

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key (a signed 64-bit hash) is listed."""
        depth = np.zeros(len(keys), np.int64)
        going = np.arange(len(keys))
        for level in range(len(self.levels)):
            going = going[self.passes(keys[going], level)]
            depth[going] += 1
        return depth % 2 == 1


def build_cascade(listed: DataFrame, universe: DataFrame) -> FilterCascade:
    """The cascade that tells ``listed`` from all other keys of ``universe``; both have one column of 64-bit keys.

    Keys stay in Spark: each level is a pass over those that the last one let
    through by mistake, about a tenth of the level two before. The driver only
    receives the filters, whose size follows the list (about a byte a key), not
    the corpus. Repeated keys count once, NULL keys are ignored.
    """
    name = universe.columns[0]
    listed = stored(listed.toDF("key").where("key is not null").distinct(), "listed-keys")
    others = universe.select(F.col(name).alias("key")).where("key is not null").distinct()
    encoded, asked = listed, others.join(listed, "key", "left_anti")
    cascade = FilterCascade()
    while n := encoded.count():
        level = len(cascade.levels)
        n_bits = -(-n * BITS_PER_KEY // 8) * 8
        cascade.levels.append(_filter_of(encoded, level, n_bits))
        encoded, asked = stored(asked.where(_test(cascade, level)(F.col("key"))), "passing-keys"), encoded
    return cascade


def _filter_of(keys: DataFrame, level: int, n_bits: int) -> np.ndarray:
    @F.pandas_udf("array<long>")
    def places(key: pd.Series) -> pd.Series:
        return pd.Series(list(_places(key.to_numpy(np.int64), level, n_bits).T.astype(np.int64)))

    words = (
        keys.select(F.explode(places("key")).alias("bit"))
        .groupBy(F.expr("bit div 8").alias("byte"))
        .agg(F.expr("bit_or(shiftleft(1, cast(bit % 8 as int)))").alias("bits"))
        .toArrow()
    )
    filled = np.zeros(n_bits // 8, np.uint8)
    filled[words["byte"].to_numpy()] = words["bits"].to_numpy()
    return filled


def _test(cascade: FilterCascade, level: int):
    @F.pandas_udf("boolean")
    def passes(key: pd.Series) -> pd.Series:
        return pd.Series(cascade.passes(key.to_numpy(np.int64), level))

    return passes


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/ ? #`` or the end, A-Z folded; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``? #`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _keys(host: Column, path: Column, labels: int, folders: int) -> Column:
    """All rules that could fit: each domain the host lies in, with each folder the path lies in, longest first.

    Only domains of up to ``labels`` labels and ``folders`` folders are formed, as many as the longest rule has.
    """
    parts = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.least(F.size(parts), F.lit(labels)), F.lit(1), F.lit(-1)),
        lambda n: F.array_join(F.slice(parts, F.size(parts) - n + 1, n), "."),
    )
    steps = F.split(path, "/")
    depth = F.least(F.size(steps) - 1, F.lit(folders))
    prefixes = F.when(
        depth > 0,
        F.transform(F.sequence(depth, F.lit(1), F.lit(-1)), lambda n: F.concat(F.array_join(F.slice(steps, 1, n), "/"), F.lit("/"))),
    ).otherwise(F.array().cast("array<string>"))
    return F.flatten(F.transform(domains, lambda d: F.transform(prefixes, lambda p: F.concat(d, p))))


def judge_urls(pages: DataFrame, block: Iterable[str], allow: Iterable[str]) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` for its ``url``; columns of these names are replaced.

    A rule is a domain and a folder, such as ``example.com/en/`` or ``net/``. It
    fits the domain and its subdomains where the URL's path lies in the folder.
    The longest rule that fits decides; one on both lists allows. URLs without
    a rule are allowed and have the rule NULL, as are NULL or malformed URLs,
    whose host and path are empty. No rows give no rows.
    """
    lists = {"block": sorted({*block} - {*allow}), "allow": sorted({*allow})}
    rules = lists["block"] + lists["allow"]
    if wrong := [r for r in rules if "/" not in r or r[-1] != "/"]:
        raise ValueError(f"rules must be a domain and a folder that ends in '/': {wrong}")
    context = pages.sparkSession.sparkContext
    labels = max([r.split("/")[0].count(".") + 1 for r in rules], default=1)
    folders = max([r.count("/") for r in rules], default=1)
    pages = pages.drop("host", "path", "rule", "verdict")
    pages = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    keyed = pages.withColumn("_keys", _keys(F.col("host"), F.col("path"), labels, folders))
    universe = keyed.select(F.explode("_keys").alias("key")).distinct().select(F.xxhash64("key").alias("key"))
    universe = stored(universe, "url-keys")
    cascades = {}
    for verdict, listed in lists.items():
        own = pages.sparkSession.createDataFrame([(r,) for r in listed], "rule string").select(F.xxhash64("rule"))
        cascades[verdict] = build_cascade(own, universe)
    hashed = keyed.withColumn("_hashes", F.transform("_keys", lambda k: F.xxhash64(k)))
    new = [T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType())]
    return hashed.mapInArrow(_judge(context.broadcast(cascades)), T.StructType([*pages.schema.fields, *new]))


def _judge(cascades):
    """Arrow function: replaces each row's keys and their hashes by the longest listed key and its verdict."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, hashes = batch.column("_keys"), batch.column("_hashes").flatten().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(keys).to_numpy())
            flat = keys.flatten()
            rule, verdict = np.full(batch.num_rows, None, object), np.full(batch.num_rows, "allow", object)
            length = np.zeros(batch.num_rows, np.int64)
            for name, cascade in cascades.value.items():
                for i in np.flatnonzero(cascade.contains(hashes)):
                    key, at = flat[int(i)].as_py(), row[i]
                    if len(key) > length[at]:
                        rule[at], verdict[at], length[at] = key, name, len(key)
            own = batch.drop_columns(["_keys", "_hashes"])
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                [*own.schema.names, "rule", "verdict"],
            )

    return judge
